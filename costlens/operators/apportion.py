"""Exact monetary arithmetic: fixed-point sums and largest-remainder allocation.

Floating-point sums depend on row order, and rounded shares do not add up to the original amount.
This module uses integer arithmetic throughout to avoid both problems.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.operators.joins import lookup, with_reusable_shuffle
from costlens.operators.ordered import (
    group_sum,
    chunked_row_number,
    with_ordered_columns,
)

BILLION = 10**9
_INTEGER_DECIMAL_TYPE = "decimal(38, 0)"


def to_billionths(amount: Column | str) -> Column:
    """Convert a double to integer billionths via its shortest decimal, rounding half away from zero.

    Null and non-finite amounts return null. Amounts with 19 or more integer digits raise an error.
    """
    amount = F.col(amount) if isinstance(amount, str) else amount
    return (
        F.when(F.abs(amount) < math.inf, amount).cast("decimal(27, 9)") * BILLION
    ).cast(_INTEGER_DECIMAL_TYPE)


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor).cast(_INTEGER_DECIMAL_TYPE))


def rounded_quotient(dividend: Column, divisor: int) -> Column:
    """Divide an integer ``dividend`` by an even ``divisor``, rounding half away from zero to a long."""
    half = F.when(dividend < 0, -divisor // 2).otherwise(divisor // 2)
    return _integer_divide(dividend + half, divisor)


def apportion(
    df: DataFrame,
    keys: Sequence[str],
    amount_col: str,
    weight_col: str,
    tiebreak_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, each row's integer share of its group's ``amount_col``.

    Each row gets a quota proportional to its positive ``weight_col``, rounded towards zero. The
    remaining units go one each to the rows with the largest remainders. Ties go to the smallest
    ``tiebreak_col``, which must be unique within a group. Ranking uses evenly sized range
    partitions, so a large group is not processed by a single task.
    """
    df = with_reusable_shuffle(df)
    total = F.col("_total")
    totals = df.groupBy(*keys).agg(
        F.sum(F.col(weight_col).cast(_INTEGER_DECIMAL_TYPE)).alias("_total")
    )
    numerator = F.abs(F.col(amount_col).cast(_INTEGER_DECIMAL_TYPE)) * F.col(weight_col)
    with_shortfall = lookup(df, totals, keys).withColumn(
        "_shortfall", total - numerator % total
    )
    ranked = with_ordered_columns(
        with_shortfall,
        keys,
        ["_shortfall", tiebreak_col],
        _place=chunked_row_number(),
        _left=group_sum(numerator % total),
    )
    # The remainders sum to the number of unallocated units times the total weight.
    share = _integer_divide(numerator, total) + (
        F.col("_place") * total <= F.col("_left")
    ).cast("long")
    signed_share = F.when(F.col(amount_col) < 0, -share).otherwise(share)
    return ranked.select(*df.columns, signed_share.alias(output_col))
