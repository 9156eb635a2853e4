"""Daily and hourly time series operators.

A series has at most one row per day or hour, so the time range bounds its window partition size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.numbers import array_median


def explode_range(start: Column, end: Column) -> Column:
    """Explode an inclusive date or integer range into rows; emit none if ``start > end``."""
    return F.explode(F.when(start <= end, F.sequence(start, end)))


def fill_nulls(
    df: DataFrame, keys: Sequence[str], time_col: str, columns: Sequence[str]
) -> DataFrame:
    """Forward-fill nulls in ``columns``, then backfill any leading nulls."""
    window = Window.partitionBy(*keys).orderBy(time_col)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # For leading nulls, the next non-null value is the first one in the partition.
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            name: F.coalesce(
                F.last(name, True).over(running_window),
                F.first(name, True).over(full_window),
            )
            for name in columns
        }
    )


def fill_gaps(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    start: Column | None = None,
    end: Column | None = None,
) -> DataFrame:
    """Forward-fill rows for missing time steps; ``is_observed`` marks the original rows.

    ``time_col`` is a date or integer column. If given, ``start`` and ``end`` extend the first and
    last rows to those bounds. Each row explodes into the steps it covers, avoiding a calendar join.
    """
    window = Window.partitionBy(*keys).orderBy(time_col)
    current_step = F.col(time_col)
    is_first = F.lag(time_col).over(window).isNull()
    ranges = df.withColumns(
        {
            "_own": current_step,
            "_from": (
                current_step
                if start is None
                else F.when(is_first, start).otherwise(current_step)
            ),
            "_to": F.coalesce(
                F.lead(time_col).over(window) - 1, current_step if end is None else end
            ),
        }
    )
    return (
        ranges.withColumn(time_col, explode_range(F.col("_from"), F.col("_to")))
        .withColumn("is_observed", F.col(time_col) == F.col("_own"))
        .drop("_own", "_from", "_to")
    )


def fill_gaps_with_zeros(
    df: DataFrame, keys: Sequence[str], time_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Like :func:`fill_gaps`, but set ``value_cols`` to 0 in added rows and where they are null."""
    zero_filled = {
        name: F.zeroifnull(F.when(F.col("is_observed"), F.col(name)))
        for name in value_cols
    }
    return fill_gaps(df, keys, time_col).withColumns(zero_filled)


def island_id(keys: Sequence[str], step: Column) -> Column:
    """Return a gaps-and-islands ID for each run of consecutive integer ``step`` values per key."""
    return step - F.row_number().over(Window.partitionBy(*keys).orderBy(step))


def explode_trailing_window(df: DataFrame, window_days: int) -> DataFrame:
    """Explode each row into ``window_days`` consecutive days, starting at its ``date``.

    Grouping the result by ``date`` aggregates a trailing window, even for days with no input row.
    """
    return df.withColumn(
        "date", explode_range(F.col("date"), F.col("date") + (window_days - 1))
    )


def with_baseline(
    df: DataFrame, keys: Sequence[str], value_col: str, window_days: int
) -> DataFrame:
    """Add a rolling baseline of ``value_col`` over the ``window_days`` days before each ``date``.

    Adds ``baseline_days``, ``baseline_median`` and ``baseline_deviation``, the median absolute
    deviation (MAD). Using medians prevents a past outlier from masking the next one.
    """
    trailing_window = (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date("date"))
        .rangeBetween(-window_days, -1)
    )
    values = F.col("_baseline")
    median = F.col("baseline_median")
    return (
        df.withColumn("_baseline", F.collect_list(value_col).over(trailing_window))
        .withColumns(
            {
                "baseline_days": F.size(values).cast("long"),
                "baseline_median": array_median(values),
            }
        )
        .withColumn("_baseline", F.transform(values, lambda x: F.abs(x - median)))
        .withColumn("baseline_deviation", array_median(values))
        .drop("_baseline")
    )
