"""Exact quantiles for groups of any size.

Spark's built-in exact ``percentile`` holds all of a group's values in one task's memory. This module
counts the occurrences of each value first, then distributes the ranking across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.operators.ordered import group_sum, running_sum, with_ordered_columns


def ranked_values(
    df: DataFrame, keys: Sequence[str], value_col: str, *aggregates: Column
) -> DataFrame:
    """Return one row per group and distinct value, with its ``occurrences`` and ``aggregates``.

    Group the result by ``keys`` to compute a :func:`percentile` or the :func:`median`.
    """
    value_counts = df.groupBy(*keys, value_col).agg(
        F.count("*").alias("occurrences"), *aggregates
    )
    occurrences = F.col("occurrences")
    return with_ordered_columns(
        value_counts,
        keys,
        [value_col],
        at_or_below=running_sum(occurrences),
        group_rows=group_sum(occurrences),
    )


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate to the smallest value with at least ``percent``% of rows at or below it."""
    return F.min(
        F.when(
            F.col("at_or_below") * 100 >= F.col("group_rows") * percent,
            F.col(value_col),
        )
    )


def median(value_col: str) -> Column:
    """Aggregate to the median, averaging the two middle values if the row count is even."""
    upper = F.min(
        F.when(F.col("at_or_below") * 2 > F.col("group_rows"), F.col(value_col))
    )
    return (percentile(value_col, 50) + upper) / 2
