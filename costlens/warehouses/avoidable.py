"""Estimates of the credits saved by stopping a user's queries.

A user is charged a share of each hour's credits, but the warehouse keeps running as long as anyone
else is using it. Only time in which they were the sole active user is avoidable.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.functions.numbers import sum_or_zero, sum_columns
from costlens.functions.times import hour_start, utc_month
from costlens.operators.intervals import concurrency, split_by_hour
from costlens.operators.joins import lookup, union_by_name
from costlens.plans.allocation import WAREHOUSE_HOUR
from costlens.plans.metering import warehouse_hours
from costlens.session import stored
from costlens.sources.schemas import WAREHOUSE_KEY
from costlens.sources.tables import DataLocation, read_history, read_metering
from costlens.warehouses.activity import get_distinct_runs

_TAG_BASE = Decimal(2**66)


def _user_tag() -> Column:
    """Hash the user name to a tag, offset so that a sum of several tags exceeds any single tag."""
    return F.lit(_TAG_BASE) + F.xxhash64("user_name")


def _compute_user_runtime(history: DataFrame) -> DataFrame:
    """Compute each user's total (``run_ms``) and exclusive (``alone_ms``) time per warehouse-hour.

    The first sweep-line pass merges each user's overlapping runs. The second sums the tags of the
    active users, so the sum identifies the user whenever only one is active. Time shared by several
    users goes in a row with a null tag.
    """
    level = F.col("level")
    duration_ms = F.col("lasts_ms")
    slices = split_by_hour(get_distinct_runs(history, "user_name"))
    user_intervals = stored(
        concurrency(slices, [*WAREHOUSE_KEY, "user_name"])
        .filter(level > 0)
        .select(
            *WAREHOUSE_HOUR,
            "user_name",
            _user_tag().alias("tag"),
            F.col("at_ms").alias("slice_start"),
            (F.col("at_ms") + duration_ms).alias("slice_end"),
            (level * duration_ms).alias("run_ms"),
        )
    )
    busy_intervals = concurrency(
        user_intervals, WAREHOUSE_KEY, weight=F.col("tag")
    ).filter(level > 0)
    sole_user_tag = F.when(level < F.lit(_TAG_BASE * 3 / 2), level).alias("tag")
    return (
        union_by_name(
            [
                user_intervals,
                busy_intervals.select(
                    *WAREHOUSE_HOUR, sole_user_tag, duration_ms.alias("alone_ms")
                ),
            ]
        )
        .groupBy(*WAREHOUSE_HOUR, "tag")
        .agg(F.max("user_name").alias("user_name"), *sum_columns("run_ms", "alone_ms"))
    )


def compute_avoidable_credits(history: DataFrame, metering: DataFrame) -> DataFrame:
    """Compute credits attributed by runtime and by exclusive use, per warehouse, month and user."""
    user_runtime = stored(_compute_user_runtime(history))
    hourly_rates = (
        union_by_name([user_runtime, warehouse_hours(metering)])
        .groupBy(*WAREHOUSE_HOUR)
        .agg(
            F.try_divide(sum_or_zero("compute_credits"), F.sum("run_ms")).alias(
                "per_run_ms"
            ),
            F.try_divide(sum_or_zero("compute_credits"), F.sum("alone_ms")).alias(
                "per_busy_ms"
            ),
        )
    )
    return (
        lookup(
            user_runtime.filter(F.col("tag").isNotNull()), hourly_rates, WAREHOUSE_HOUR
        )
        .groupBy(
            *WAREHOUSE_KEY,
            utc_month(hour_start(F.col("hour"))).alias("month"),
            "user_name",
        )
        .agg(
            *sum_columns("run_ms"),
            F.sum("alone_ms").alias("sole_ms"),
            F.sum(F.col("run_ms") * F.col("per_run_ms")).alias("attributed_credits"),
            F.sum(F.col("alone_ms") * F.col("per_busy_ms")).alias("avoidable_credits"),
        )
    )


def avoidable_compute_credits(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Estimate the credits that stopping a user's queries would save while others keep running."""
    return compute_avoidable_credits(
        read_history(spark, data_dir), read_metering(spark, data_dir)
    )
