"""Reconciliation of query charges against metered usage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.config import DEFAULT_CONFIG, CostingConfig
from costlens.functions.numbers import divide_or_zero, sum_columns
from costlens.functions.times import hour_date, hour_start, utc_date
from costlens.operators.joins import lookup, union_by_name
from costlens.plans.allocation import metered_slices
from costlens.plans.costing import Costing, unbillable_day_reason
from costlens.plans.metering import daily_credits
from costlens.sources.schemas import ACCOUNT, ACCOUNT_DAY_KEY, QUERY_KEY, WAREHOUSE_KEY
from costlens.sources.tables import DataLocation


def trace_hours(costing: Costing) -> DataFrame:
    """Break down the ``metered_credits`` of each metered warehouse-hour.

    Credits count as ``attributed_credits`` for its ``costed_queries``, ``dropped_credits`` for
    queries on an unbillable day, or ``idle_credits`` if the hour has no query run time.
    """
    is_costed = unbillable_day_reason().isNull()
    slices = costing.among(F.col("warehouse_id").isNotNull()).slices()
    query_usage = costing.with_billing_day(slices).select(
        *WAREHOUSE_KEY,
        hour_start(F.col("hour")).alias("hour_start"),
        is_costed.cast("long").alias("costed_queries"),
        F.when(is_costed, F.col("slice_ms")).alias("costed_ms"),
        F.when(~is_costed, F.col("slice_ms")).alias("dropped_ms"),
    )
    metered_usage = costing.metering.select(
        *WAREHOUSE_KEY,
        F.col("start_time").alias("hour_start"),
        F.lit(1).alias("readings"),
        F.col("credits_used_compute").alias("metered_credits"),
    )
    credits = F.col("metered_credits")
    run_ms = F.col("costed_ms") + F.col("dropped_ms")

    def prorate_credits(duration_column: str) -> Column:
        return credits * divide_or_zero(F.col(duration_column), run_ms)

    return (
        union_by_name([query_usage, metered_usage])
        .groupBy(*WAREHOUSE_KEY, "hour_start")
        .agg(
            *sum_columns(
                "costed_queries",
                "costed_ms",
                "dropped_ms",
                "readings",
                "metered_credits",
            )
        )
        .filter(F.col("readings") > 0)
        .select(
            *WAREHOUSE_KEY,
            "hour_start",
            "costed_queries",
            "metered_credits",
            prorate_credits("costed_ms").alias("attributed_credits"),
            prorate_credits("dropped_ms").alias("dropped_credits"),
            F.when(run_ms == 0, credits).otherwise(0.0).alias("idle_credits"),
        )
    )


def compute_reconciliation(
    spark: SparkSession, data_dir: DataLocation, config: CostingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Break down daily compute credits into attributed, dropped and idle credits."""
    return (
        trace_hours(Costing.read(spark, data_dir, config))
        .groupBy(ACCOUNT, utc_date("hour_start").alias("date"))
        .agg(
            *sum_columns(
                "metered_credits",
                "attributed_credits",
                "dropped_credits",
                "idle_credits",
            )
        )
    )


def compare_cloud_services(costing: Costing) -> DataFrame:
    """Return metered, billable, reported and charged cloud-services credits per account and day.

    Queries are charged by their reported share of the metered total, so the total charged
    differs from the billable amount when ``reported_ratio`` is not 1.
    """
    attributed_credits = F.when(
        F.col("uncosted_reason").isNull(), F.col("cloud_services_credits")
    )
    query_totals = (
        costing.assess()
        .groupBy(*ACCOUNT_DAY_KEY)
        .agg(
            F.sum("credits_used_cloud_services").alias("reported_credits"),
            F.sum(attributed_credits).alias("attributed_credits"),
        )
    )
    metered_credits = F.col("cloud_services_credits").alias("metered_credits")
    return (
        daily_credits(costing.metering, costing.config)
        .select(*ACCOUNT_DAY_KEY, metered_credits, "billable_credits")
        .join(query_totals, list(ACCOUNT_DAY_KEY), "full")
        .fillna(0.0, ["reported_credits", "attributed_credits"])
        .withColumn(
            "reported_ratio", F.try_divide("reported_credits", "metered_credits")
        )
    )


def cloud_services_reconciliation(
    spark: SparkSession, data_dir: DataLocation, config: CostingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare the cloud-services credits that queries report with those metered and charged."""
    return compare_cloud_services(Costing.read(spark, data_dir, config))


def reprice_by_run_day(costing: Costing) -> DataFrame:
    """Return charged and repriced costs for queries with a metered hour outside their start date.

    Each slice is repriced at the rate of the day it ran, falling back to the start date's rate
    if that day has no price in the same currency.
    """
    start_day = utc_date("start_time")
    runs_outside_start_day = (hour_date(F.col("first_hour")) != start_day) | (
        hour_date(F.col("last_hour")) != start_day
    )
    slices = costing.with_billing_day(
        metered_slices(costing.slices(), costing.metering)
        .filter(runs_outside_start_day)
        .withColumn("run_day", hour_date(F.col("hour")))
    ).filter("has_compute_price")
    run_prices = costing.billing_days.filter("has_compute_price").select(
        ACCOUNT,
        F.col("date").alias("run_day"),
        F.struct("compute_rate", "compute_currency").alias("run_price"),
    )
    is_comparable = F.col("run_price").isNotNull() & F.col(
        "compute_currency"
    ).eqNullSafe(F.col("run_price.compute_currency"))
    run_rate = F.when(is_comparable, F.col("run_price.compute_rate")).otherwise(
        F.col("compute_rate")
    )
    credits = F.col("slice_credits")
    return (
        lookup(slices, run_prices, [ACCOUNT, "run_day"])
        .groupBy(*QUERY_KEY)
        .agg(
            F.bool_or(F.col("run_day") != F.col("date")).alias("crosses_midnight"),
            F.count_distinct("run_day").alias("days"),
            F.sum(credits).alias("compute_credits"),
            F.sum(credits * F.col("compute_rate")).alias("compute_cost"),
            F.sum(credits * run_rate).alias("repriced_cost"),
        )
        .filter("crosses_midnight")
        .drop("crosses_midnight")
    )


def midnight_repricing(
    spark: SparkSession, data_dir: DataLocation, config: CostingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare charges for queries that ran past midnight with their cost at each day's rate."""
    return reprice_by_run_day(Costing.read(spark, data_dir, config))
