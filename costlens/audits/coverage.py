"""Coverage audits for queries and hours that cannot be costed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.config import DEFAULT_CONFIG, CostingConfig
from costlens.functions.numbers import sum_columns
from costlens.functions.times import hour_start
from costlens.operators.joins import union_by_name
from costlens.operators.series import island_id
from costlens.plans.allocation import WAREHOUSE_HOUR, query_slices, with_hold_reason
from costlens.plans.costing import Costing
from costlens.plans.metering import metered_hours, metering_horizons
from costlens.sources.schemas import ACCOUNT, QUERY_KEY, WAREHOUSE_KEY
from costlens.sources.tables import (
    DataLocation,
    deduplicate_queries,
    read_history,
    read_metering,
)


def count_queries_by_readiness(
    history: DataFrame, metering: DataFrame, config: CostingConfig
) -> DataFrame:
    """Return each account's metering horizon and query counts by readiness status."""
    horizons = metering_horizons(metering)
    hold_reason = F.col("hold_reason")
    status_conditions = {
        "unfinished": hold_reason == "unfinished",
        "too_recent": hold_reason == "too_recent",
        "awaiting_metering": hold_reason.isin("no_metering", "past_horizon"),
        "ready": hold_reason.isNull(),
    }
    counts = (
        with_hold_reason(deduplicate_queries(history, "end_time"), horizons, config)
        .groupBy(ACCOUNT)
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in status_conditions.items()
            )
        )
    )
    by_account = union_by_name([horizons, counts]).groupBy(ACCOUNT)
    return by_account.agg(
        F.max("horizon").alias("horizon"), *sum_columns(*status_conditions)
    )


def metering_horizon(
    spark: SparkSession, data_dir: DataLocation, config: CostingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Report each account's metering horizon and the number of queries awaiting metering."""
    return count_queries_by_readiness(
        read_history(spark, data_dir), read_metering(spark, data_dir), config
    )


def uncosted_queries(
    spark: SparkSession, data_dir: DataLocation, config: CostingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """List every query excluded from costing, with the first applicable reason."""
    return (
        Costing.read(spark, data_dir, config)
        .assess()
        .select(*QUERY_KEY, "start_time", F.col("uncosted_reason").alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def find_metering_gaps(slices: DataFrame, metering: DataFrame) -> DataFrame:
    """Return ranges of consecutive hours where a warehouse has query slices but no metering."""
    unmetered_hours = (
        slices.filter(F.col("warehouse_id").isNotNull())
        .groupBy(*WAREHOUSE_HOUR)
        .agg(
            F.count_if(F.col("hour") == F.col("first_hour")).alias("begun"),
            F.count_if(F.col("hour") > F.col("first_hour")).alias("continued"),
            F.sum("slice_ms").alias("run_ms"),
        )
        .join(metered_hours(metering), list(WAREHOUSE_HOUR), "left_anti")
    )
    # A query spans consecutive hours, so it either starts within a gap or continues into the
    # gap's first hour. Each query is therefore counted once.
    query_count = F.sum("begun") + F.min_by("continued", "hour")
    return (
        unmetered_hours.withColumn("stretch", island_id(WAREHOUSE_KEY, F.col("hour")))
        .groupBy(*WAREHOUSE_KEY, "stretch")
        .agg(
            hour_start(F.min("hour")).alias("gap_start"),
            hour_start(F.max("hour") + 1).alias("gap_end"),
            F.count("*").alias("hours"),
            query_count.alias("queries"),
            F.sum("run_ms").alias("run_ms"),
        )
        .drop("stretch")
    )


def metering_gaps(
    spark: SparkSession, data_dir: DataLocation, config: CostingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find ranges of hours in which a warehouse ran queries but has no metering data."""
    metering = read_metering(spark, data_dir)
    slices = query_slices(
        read_history(spark, data_dir), metering_horizons(metering), config
    )
    return find_metering_gaps(slices, metering)
