"""Operators for time intervals split at hour boundaries.

An interval has ``start_ms`` and ``end_ms``, in epoch milliseconds, and spans the epoch hours
``first_hour`` through ``last_hour``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.numbers import sum_columns
from costlens.functions.times import HOUR_MS, MINUTE_MS
from costlens.operators.ordered import chunked_lead, running_sum, with_stepped_columns
from costlens.operators.series import explode_range


def as_intervals(df: DataFrame, start_ms: Column, end_ms: Column) -> DataFrame:
    """Add the interval columns for ``[start_ms, end_ms)``, keeping rows with a positive duration."""
    return df.filter(start_ms < end_ms).withColumns(
        {
            "start_ms": start_ms,
            "end_ms": end_ms,
            "first_hour": F.floor(start_ms / HOUR_MS),
            "last_hour": F.floor((end_ms - 1) / HOUR_MS),
        }
    )


def _clip_to_hour(hour: Column) -> tuple[Column, Column]:
    return F.greatest("start_ms", hour * HOUR_MS), F.least(
        "end_ms", (hour + 1) * HOUR_MS
    )


def overlap_ms(hour: Column) -> Column:
    """Return the interval's overlap with ``hour`` in milliseconds, negative if it is reversed."""
    start, end = _clip_to_hour(hour)
    return end - start


def split_by_hour(intervals: DataFrame) -> DataFrame:
    """Split intervals into slices by ``hour``, with ``slice_start``, ``slice_end`` and ``slice_ms``.

    Exploding each interval avoids a range join to a calendar table, which would test every hour.
    """
    start, end = _clip_to_hour(F.col("hour"))
    return intervals.withColumn(
        "hour", explode_range(F.col("first_hour"), F.col("last_hour"))
    ).withColumns({"slice_start": start, "slice_end": end, "slice_ms": end - start})


def _boundary_minutes(slices: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the segments in each slice's first and last minute, merging those with equal starts.

    ``since`` and ``until`` are a segment's start and end offsets within the hour. ``whole_minutes``
    is a bitmask of the fully covered minutes between a slice's first and last.
    """
    start, end = (
        F.col(bound) - F.col("hour") * HOUR_MS for bound in ("slice_start", "slice_end")
    )
    first, last = (
        F.floor(offset / MINUTE_MS).cast("int") for offset in (start, end - 1)
    )
    one = F.lit(1).cast("long")
    minute = F.col("minute")
    inner_mask = F.call_function("shiftleft", one, last) - F.call_function(
        "shiftleft", one, first + 1
    )
    return (
        slices.withColumn("minute", F.explode(F.array_distinct(F.array(first, last))))
        .groupBy(
            *keys, "hour", minute, F.greatest(start, minute * MINUTE_MS).alias("since")
        )
        .agg(
            F.max(F.least(end, (minute + 1) * MINUTE_MS)).alias("until"),
            F.bit_or(F.greatest(inner_mask, F.lit(0))).alias("whole_minutes"),
            F.count_if(minute == first).alias("slices"),
            F.sum(F.when(minute == first, F.col("slice_ms"))).alias("slice_ms"),
        )
    )


def coverage(slices: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key and ``hour``, count ``slices``, sum ``slice_ms`` and compute ``covered_ms``.

    ``covered_ms`` is the time covered by at least one slice. Unlike :func:`concurrency`, this
    carries no state between minutes, so it needs only one pass. Even for a skewed hour, a task
    sorts at most 60,000 of its rows.
    """
    minute_window = Window.partitionBy(*keys, "hour", "minute").orderBy("since")
    prev_max_end = F.max("until").over(
        minute_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    added_ms = F.greatest(F.col("until") - F.greatest("since", prev_max_end), F.lit(0))
    whole_minutes = F.col("whole_minutes")
    aggregates = F.bit_or(whole_minutes).alias("whole_minutes"), *sum_columns(
        "slices", "slice_ms"
    )

    def add_partial_minute(acc: Column, part: Column) -> Column:
        return acc + part["ms"] * (1 - F.getbit(whole_minutes, part["minute"]))

    covered_ms = F.aggregate(
        "parts", F.bit_count(whole_minutes).cast("long") * MINUTE_MS, add_partial_minute
    )
    return (
        _boundary_minutes(slices, keys)
        .withColumn("ms", added_ms)
        .groupBy(*keys, "hour", "minute")
        .agg(*aggregates, *sum_columns("ms"))
        .groupBy(*keys, "hour")
        .agg(*aggregates, F.collect_list(F.struct("minute", "ms")).alias("parts"))
        .select(*keys, "hour", "slices", "slice_ms", covered_ms.alias("covered_ms"))
    )


def slice_edges(slices: DataFrame) -> DataFrame:
    """Explode each slice into start (``edge`` = 1) and end (``edge`` = -1) events at ``at_ms``."""
    return slices.withColumn(
        "edge", F.explode(F.array(F.lit(1), F.lit(-1)))
    ).withColumn(
        "at_ms",
        F.when(F.col("edge") == 1, F.col("slice_start")).otherwise(F.col("slice_end")),
    )


def at_start(value: Column) -> Column:
    """Return ``value`` for start events only, so that an aggregate counts each slice once."""
    return F.when(F.col("edge") == 1, value)


def concurrency(
    slices: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    weight: Column | None = None,
) -> DataFrame:
    """Compute concurrency per key, ``hour`` and timestamp ``at_ms`` where a slice starts or ends.

    ``level`` is the number of active slices for the next ``lasts_ms``, which is null for the hour's
    last event. ``area`` is the level integrated over the hour up to that timestamp. Each slice
    counts as 1 unless ``weight`` is given; ``aggregates`` run over the events at each timestamp.

    Events are pre-aggregated per millisecond. A sweep line then processes each minute separately,
    with state carried over from earlier minutes, so no task needs more than 60,000 rows of a
    skewed hour.
    """
    delta = F.col("edge") if weight is None else F.col("edge") * weight
    change, at_ms = F.col("change"), F.col("at_ms")
    offset = at_ms - F.col("hour") * HOUR_MS
    events_by_time = slice_edges(slices).groupBy(*keys, "hour", at_ms)
    levels = with_stepped_columns(
        events_by_time.agg(F.sum(delta).alias("change"), *aggregates),
        [*keys, "hour"],
        "at_ms",
        MINUTE_MS,
        level=running_sum(change),
        moment=running_sum(change * offset),
        until=chunked_lead(at_ms),
    )
    measures = {
        "lasts_ms": F.col("until") - at_ms,
        "area": offset * levels.level - levels.moment,
    }
    return levels.withColumns(measures).drop("change", "moment", "until")
