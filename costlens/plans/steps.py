"""Intermediate costing results, for tracing a disputed figure back to its inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.config import DEFAULT_CONFIG, CostingConfig
from costlens.functions.times import hour_start
from costlens.plans.allocation import (
    has_ended,
    metered_slices,
    timed_queries,
    with_hold_reason,
)
from costlens.plans.costing import Costing
from costlens.plans.metering import metering_horizons
from costlens.plans.prices import candidate_prices
from costlens.sources.schemas import QUERY_KEY
from costlens.sources.tables import (
    DataLocation,
    read_balances,
    read_history,
    read_metering,
    read_rate_sheet,
)


def price_candidates(
    spark: SparkSession, data_dir: DataLocation, config: CostingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return daily regular and overage prices, flagging those that match the overage status."""
    rate_sheet = read_rate_sheet(spark, data_dir)
    balances = read_balances(spark, data_dir)
    return candidate_prices(rate_sheet, balances, config)


def query_timing(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Return each query's execution start after wait time, and whether it ran on a warehouse."""
    return timed_queries(read_history(spark, data_dir))


def eligible_queries(
    spark: SparkSession, data_dir: DataLocation, config: CostingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the queries eligible for costing: ended by the cutoff and covered by metering."""
    queries = timed_queries(read_history(spark, data_dir).filter(has_ended(config)))
    horizons = metering_horizons(read_metering(spark, data_dir))
    flagged_queries = with_hold_reason(queries, horizons, config)
    return flagged_queries.filter(F.isnull("hold_reason")).drop("hold_reason")


def priced_slices(
    spark: SparkSession, data_dir: DataLocation, config: CostingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Break down each query's compute cost by hour, with the hour's total cost at the same rate."""
    costing = Costing.read(spark, data_dir, config)
    rate = F.col("compute_rate")
    slices = costing.with_billing_day(
        metered_slices(costing.slices(), costing.metering)
    )
    return slices.filter("has_compute_price").select(
        *QUERY_KEY,
        hour_start(F.col("hour")).alias("hour_start"),
        "warehouse_id",
        rate,
        "slice_credits",
        (F.col("slice_credits") * rate).alias("slice_cost"),
        (F.col("hour_credits") * rate).alias("hour_cost"),
    )


def cloud_services_shares(
    spark: SparkSession, data_dir: DataLocation, config: CostingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each query's cloud-services cost with the daily totals and rate used to derive it."""
    queries = Costing.read(spark, data_dir, config).among(has_ended(config)).assess()
    return queries.filter(F.isnull("uncosted_reason")).select(
        *QUERY_KEY,
        "date",
        "credits_used_cloud_services",
        "day_cloud_credits",
        "day_billable_credits",
        "cloud_rate",
        "cloud_services_credits",
        "cloud_services_cost",
        "currency",
    )
