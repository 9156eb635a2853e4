"""Numeric expressions with explicit handling of nulls and division by zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GIB = 1024**3

# Floating-point sums vary slightly with row order, so amounts are compared at this precision.
COMPARISON_DECIMALS = 6
TOLERANCE = 10.0**-COMPARISON_DECIMALS


def divide_or_zero(dividend: Column, divisor: Column) -> Column:
    """Divide two columns, returning 0 for a zero divisor and null if either operand is null."""
    return F.when(dividend.isNotNull() & (divisor == 0), 0.0).otherwise(
        F.try_divide(dividend, divisor)
    )


def clip_lower(value: Column, lower_bound: float) -> Column:
    """Clip ``value`` to at least ``lower_bound``. Unlike ``greatest``, this preserves nulls."""
    return F.when(value < lower_bound, lower_bound).otherwise(value)


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_columns(*columns: str) -> list[Column]:
    """Return a :func:`sum_or_zero` aggregate for each column, aliased to the column name."""
    return [sum_or_zero(name).alias(name) for name in columns]


def safe_log1p(value: Column | str) -> Column:
    """Return ln(1 + ``value``), treating null and negative values as 0."""
    return F.log1p(F.greatest(value, F.lit(0)))


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp ``value`` to the given range; nulls become ``lower_bound``."""
    return F.least(F.greatest(value, F.lit(lower_bound)), F.lit(upper_bound))


def round_for_comparison(value: Column | str) -> Column:
    """Round ``value`` so that floating-point summation order does not affect ranking."""
    return F.round(value, COMPARISON_DECIMALS)


def array_median(values: Column) -> Column:
    """Return the exact median of a small array without nulls, or null if it is empty."""
    sorted_values = F.sort_array(values)
    size = F.size(values)
    lower_idx = ((size - 1) / 2).cast("int")
    upper_idx = (size / 2).cast("int")
    return (F.get(sorted_values, lower_idx) + F.get(sorted_values, upper_idx)) / 2


def deterministic_uniform(*key_columns: Column | str) -> Column:
    """Hash ``key_columns`` to a pseudorandom number in [0, 1).

    Unlike ``rand``, the result does not depend on row order and is stable across task retries.
    """
    return F.shiftrightunsigned(F.xxhash64(*key_columns), 11) / float(2**53)
