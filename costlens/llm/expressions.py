"""Column expression helpers for row-level operators built on Spark's array functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark otherwise re-evaluates an expression at every reference, and per element inside a lambda.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def record(**fields: Column) -> Column:
    """Build a struct from the named ``fields``."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def inclusive_range(start: Column | int, end: Column, step: int = 1) -> Column:
    """Return the integers from ``start`` to ``end`` inclusive, or an empty array if ``end < start``."""
    start = F.lit(start)
    return F.when(end >= start, F.sequence(start, end, F.lit(step))).otherwise(
        F.array()
    )


def array_slice(values: Column, start: Column, size: Column) -> Column:
    """Return ``size`` elements of ``values`` from 1-based index ``start``. All must be in bounds.

    Inside a lambda, Spark's built-in ``slice`` copies the whole array first, so slicing once per
    element takes quadratic time.
    """
    return F.transform(
        inclusive_range(start, start + size - 1), lambda i: F.element_at(values, i)
    )


def prefix_sums(values: Column) -> Column:
    """Compute the inclusive prefix sums of ``values`` in O(log n) passes."""

    def scan_step(totals: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            totals, lambda total, i: total + F.zeroifnull(F.get(totals, i - stride))
        )

    def scan(array: Column) -> Column:
        levels = inclusive_range(0, F.length(F.bin(F.size(array))) - 1)
        return F.aggregate(levels, array, scan_step)

    return let(values, scan)


def unpack_row(df: DataFrame, **changes: Column) -> DataFrame:
    """Expand the ``row`` struct into columns, adding or replacing the fields given in ``changes``.

    Packing the input into ``row`` first lets an operator avoid collisions with input column names.
    """
    row = F.col("row")
    for name, value in changes.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")
