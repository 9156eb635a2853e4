"""Hourly warehouse usage profiles that feed the optimization recommendations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.functions.history import size_step, spill_kind
from costlens.functions.numbers import clip_lower, sum_or_zero, sum_columns
from costlens.functions.times import HOUR_MS
from costlens.operators.intervals import concurrency, split_by_hour
from costlens.operators.joins import with_reusable_shuffle, union_by_name
from costlens.operators.series import fill_nulls
from costlens.plans.allocation import WAREHOUSE_HOUR
from costlens.plans.metering import warehouse_hours
from costlens.sources.schemas import WAREHOUSE_KEY
from costlens.warehouses.activity import get_distinct_runs

# Number of concurrent queries one cluster runs without queueing.
SLOTS_PER_CLUSTER = 8
# A warehouse's current size is the most frequent size over this many of its latest active hours.
RECENT_HOURS = 24


def credits_per_ms() -> Column:
    """Return the credits consumed per millisecond by one running cluster of size ``size_step``."""
    return F.pow(F.lit(2), "size_step") / HOUR_MS


def _aggregate_hourly_usage(history: DataFrame, metering: DataFrame) -> DataFrame:
    runs = get_distinct_runs(
        history,
        "cluster_number",
        "queued_overload_time",
        size_step=size_step("warehouse_size"),
        spill=spill_kind(),
    )
    slices = split_by_hour(with_reusable_shuffle(runs))
    slice_ms = F.col("slice_ms")
    spill = F.col("spill")
    durations = {
        "run_ms": slice_ms,
        "local_spill_ms": F.when(spill == "local", slice_ms),
        "remote_spill_ms": F.when(spill == "remote", slice_ms),
        "queue_ms": F.when(
            F.col("hour") == F.col("first_hour"), F.col("queued_overload_time")
        ),
    }
    usage_by_size = slices.groupBy(*WAREHOUSE_HOUR, "size_step").agg(
        F.max("cluster_number").alias("clusters"),
        *(F.sum(duration).alias(name) for name, duration in durations.items()),
    )
    known_size_runtime = F.when(
        F.col("size_step").isNotNull(), F.struct("run_ms", "size_step")
    )
    return (
        union_by_name(
            [
                usage_by_size,
                concurrency(slices, WAREHOUSE_KEY),
                warehouse_hours(metering),
            ]
        )
        .groupBy(*WAREHOUSE_HOUR)
        .agg(
            F.max(known_size_runtime)["size_step"].alias("size_step"),
            F.greatest(F.max("clusters"), F.lit(1)).alias("clusters"),
            F.zeroifnull(F.max("level")).alias("peak"),
            sum_or_zero(F.when(F.col("level") > 0, F.col("lasts_ms"))).alias("busy_ms"),
            *sum_columns(*durations, "compute_credits"),
        )
    )


def build_hourly_profile(history: DataFrame, metering: DataFrame) -> DataFrame:
    """Build one row for every warehouse-hour with usage or metering.

    Each row has the observed ``clusters`` and ``peak`` concurrency, the run, spill and queue times,
    and ``compute_credits``. ``idle_credits`` is the excess over what the clusters use while busy.
    ``size_step`` is the size with the most runtime in the hour, forward-filled if missing.
    ``current_step`` is the most frequent size in recent hours, so an outlier query does not change
    it. Both are null for a warehouse that never ran at a known size.
    """
    warehouse_window = Window.partitionBy(*WAREHOUSE_KEY)
    step = F.col("size_step")
    recency_rank = F.count(step).over(warehouse_window.orderBy(F.desc("hour")))
    recent_hour_count = F.count(F.when(F.col("recency") <= RECENT_HOURS, step))
    credits = F.col("compute_credits")
    busy_ms = F.col("busy_ms")
    credit_rate = F.coalesce(F.col("clusters") * credits_per_ms(), credits / HOUR_MS)
    hourly_usage = (
        _aggregate_hourly_usage(history, metering)
        .withColumn("recency", recency_rank)
        .withColumn(
            "votes", recent_hour_count.over(Window.partitionBy(*WAREHOUSE_KEY, step))
        )
        .withColumn(
            "current_step",
            F.max_by(step, F.struct("votes", "hour")).over(warehouse_window),
        )
        .drop("recency", "votes")
    )
    filled_usage = fill_nulls(hourly_usage, WAREHOUSE_KEY, "hour", ["size_step"])
    return filled_usage.withColumn(
        "idle_credits", clip_lower(credits - busy_ms * credit_rate, 0.0)
    )
