"""Warehouse utilization, concurrency and idle time reports.

A run is the interval from the end of a query's wait time to its end time. These reports cover the
full query history, including queries that cannot be costed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.functions.history import ran_on_known_warehouse, wait_ms
from costlens.functions.numbers import sum_columns
from costlens.functions.times import HOUR_MS, hour_date, hour_start
from costlens.operators.intervals import (
    as_intervals,
    at_start,
    concurrency,
    coverage,
    split_by_hour,
)
from costlens.operators.ordered import preceding_max, with_ordered_columns
from costlens.plans.allocation import WAREHOUSE_HOUR
from costlens.plans.metering import warehouse_hours
from costlens.sources.schemas import WAREHOUSE_KEY
from costlens.sources.tables import (
    DataLocation,
    deduplicate_queries,
    read_history,
    read_metering,
)


def to_run_intervals(history: DataFrame) -> DataFrame:
    """Return run intervals for the history rows with a positive runtime on a known warehouse."""
    return as_intervals(
        history.filter(ran_on_known_warehouse()),
        F.try_add(F.unix_millis("start_time"), wait_ms()),
        F.unix_millis("end_time"),
    )


def get_distinct_runs(
    history: DataFrame, *columns: str, **derived_columns: Column
) -> DataFrame:
    """Return deduplicated run intervals with the given ``columns`` and ``derived_columns``."""
    interval_columns = ("start_ms", "end_ms", "first_hour", "last_hour")
    return deduplicate_queries(
        to_run_intervals(history),
        "warehouse_id",
        *interval_columns,
        *columns,
        **derived_columns,
    )


def compute_hourly_utilization(history: DataFrame, metering: DataFrame) -> DataFrame:
    """Compute runtime, busy time and credits for every warehouse-hour with usage or metering."""
    measures = ["queries", "query_ms", "busy_ms"]
    slices = split_by_hour(get_distinct_runs(history))
    usage = coverage(slices, WAREHOUSE_KEY).toDF(*WAREHOUSE_HOUR, *measures)
    return (
        usage.join(warehouse_hours(metering), list(WAREHOUSE_HOUR), "full")
        .fillna(0, measures)
        .select(
            *WAREHOUSE_KEY,
            hour_start(F.col("hour")).alias("hour_start"),
            *measures,
            (F.col("busy_ms") / HOUR_MS).alias("utilization"),
            "compute_credits",
        )
    )


def warehouse_utilization(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Report utilization and credits for each warehouse-hour."""
    return compute_hourly_utilization(
        read_history(spark, data_dir), read_metering(spark, data_dir)
    )


def compute_daily_peak_concurrency(history: DataFrame) -> DataFrame:
    """Compute peak concurrency per warehouse and day, and the time it was first reached."""
    hour = F.col("hour")
    is_first_of_day = (hour == F.col("first_hour")) | (hour % 24 == 0)
    concurrency_levels = concurrency(
        split_by_hour(get_distinct_runs(history)),
        WAREHOUSE_KEY,
        F.count_if(at_start(is_first_of_day)).alias("queries"),
    )
    first_peak = F.max(F.struct("level", (-F.col("at_ms")).alias("earliness")))
    return concurrency_levels.groupBy(
        *WAREHOUSE_KEY, hour_date(hour).alias("date")
    ).agg(
        *sum_columns("queries"),
        first_peak["level"].alias("peak"),
        F.timestamp_millis(-first_peak["earliness"]).alias("peak_at"),
    )


def peak_concurrency(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Report the maximum number of concurrent queries per warehouse and day."""
    return compute_daily_peak_concurrency(read_history(spark, data_dir))


def find_idle_gaps(history: DataFrame) -> DataFrame:
    """Return each idle gap between a warehouse's runs, with the query that ended it.

    Runs are grouped by start millisecond, which also removes duplicates. A gap precedes a start
    time if all earlier runs ended before it.
    """
    start_ms = F.col("start_ms")
    idle_from = F.col("idle_from")
    run_starts = (
        to_run_intervals(history)
        .groupBy(*WAREHOUSE_KEY, start_ms)
        .agg(F.max("end_ms").alias("end_ms"), F.min("query_id").alias("next_query_id"))
    )
    busy_until = preceding_max(F.col("end_ms"))
    return (
        with_ordered_columns(
            run_starts, WAREHOUSE_KEY, ["start_ms"], idle_from=busy_until
        )
        .filter(idle_from < start_ms)
        .select(
            *WAREHOUSE_KEY,
            F.timestamp_millis(idle_from).alias("gap_start"),
            F.timestamp_millis(start_ms).alias("gap_end"),
            (start_ms - idle_from).alias("gap_ms"),
            "next_query_id",
        )
    )


def warehouse_idle_gaps(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """List each warehouse's idle gaps, to help tune its auto-suspend timeout."""
    return find_idle_gaps(read_history(spark, data_dir))
