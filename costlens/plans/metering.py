"""Hourly and daily metered credits and their cost, before allocation to queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.config import DEFAULT_CONFIG, CostingConfig
from costlens.functions.numbers import clip_lower, sum_or_zero
from costlens.functions.times import hour_number, is_on_the_hour, local_date, utc_date
from costlens.operators.joins import broadcast_if_small, union_by_name
from costlens.plans.prices import daily_rates, is_service, prices_for_service
from costlens.sources.schemas import ACCOUNT, ACCOUNT_DAY_KEY, WAREHOUSE_KEY
from costlens.sources.tables import DataLocation, read_metering

# Pricing columns in the output of billing_days.
PRICE_COLUMNS = (
    "has_compute_price",
    "compute_rate",
    "has_cloud_price",
    "cloud_rate",
    "currency",
)


def metering_horizons(metering: DataFrame) -> DataFrame:
    """Return a lookup table of each account's ``horizon``, the end of its last metered hour."""
    return broadcast_if_small(
        metering.groupBy(ACCOUNT).agg(F.max("end_time").alias("horizon"))
    )


def shareable_credits(metering: DataFrame) -> DataFrame:
    """Return allocatable metering rows: those that have a warehouse ID and start on the hour."""
    return metering.filter(
        F.col("warehouse_id").isNotNull() & is_on_the_hour("start_time")
    ).select(
        *WAREHOUSE_KEY,
        hour_number("start_time").alias("hour"),
        F.col("credits_used_compute").alias("hour_credits"),
    )


def metered_hours(metering: DataFrame) -> DataFrame:
    """Sum allocatable ``hour_credits`` per warehouse and ``hour``; null if all values are null."""
    return (
        shareable_credits(metering)
        .groupBy(*WAREHOUSE_KEY, "hour")
        .agg(F.sum("hour_credits").alias("hour_credits"))
    )


def warehouse_hours(metering: DataFrame) -> DataFrame:
    """Sum ``compute_credits`` per warehouse and start ``hour``, excluding null warehouse IDs."""
    return (
        metering.filter(F.col("warehouse_id").isNotNull())
        .groupBy(*WAREHOUSE_KEY, hour_number("start_time").alias("hour"))
        .agg(F.sum("credits_used_compute").alias("compute_credits"))
    )


def warehouse_days(metering: DataFrame) -> DataFrame:
    """Sum ``compute_credits`` per warehouse and UTC date, treating null credits as 0."""
    return metering.groupBy(*WAREHOUSE_KEY, utc_date("start_time").alias("date")).agg(
        sum_or_zero("credits_used_compute").alias("compute_credits")
    )


def daily_credits(metering: DataFrame, config: CostingConfig) -> DataFrame:
    """Aggregate credits per account and metered date. Also supports streaming DataFrames.

    Cloud services are free up to a fraction of the same day's compute credits;
    ``billable_credits`` is the excess. Unused allowance does not carry over.
    """
    excess = (
        F.col("cloud_services_credits")
        - F.col("compute_credits") * config.cloud_services_allowance
    )
    return (
        metering.groupBy(
            ACCOUNT, local_date("start_time", config.time_zone).alias("date")
        )
        .agg(
            F.sum("credits_used_compute").alias("compute_credits"),
            F.sum("credits_used_cloud_services").alias("cloud_services_credits"),
            F.max("end_time").alias("metered_through"),
        )
        .select(
            *ACCOUNT_DAY_KEY,
            "compute_credits",
            "cloud_services_credits",
            clip_lower(excess, 0.0).alias("billable_credits"),
            "metered_through",
        )
    )


def billing_days(
    daily_usage: DataFrame, prices: DataFrame, config: CostingConfig
) -> DataFrame:
    """Combine ``daily_usage`` and prices into a lookup table that queries join on start date.

    This way the queries, by far the largest table, are joined only once. A missing cloud-services
    rate or currency falls back to the account's latest cloud-services price.
    """
    price = F.struct("date", "effective_rate", "currency")
    service_prices = prices.select(
        *ACCOUNT_DAY_KEY,
        F.when(is_service(config.compute), price).alias("compute"),
        F.when(is_service(config.cloud_services), price).alias("cloud"),
    ).dropna("all", subset=["compute", "cloud"])
    # Each column has at most one value per account-day, so union + groupBy acts as an outer join.
    columns = (
        "compute",
        "cloud",
        "cloud_services_credits",
        "billable_credits",
        "metered_through",
    )
    return (
        union_by_name([service_prices, daily_usage])
        .repartition(ACCOUNT)
        .groupBy(*ACCOUNT_DAY_KEY)
        .agg(*(F.max(name).alias(name) for name in columns))
        .selectExpr("*", f"max(cloud) OVER (PARTITION BY {ACCOUNT}) AS latest")
        .selectExpr(
            *ACCOUNT_DAY_KEY,
            f"max(metered_through) OVER (PARTITION BY {ACCOUNT}) AS horizon",
            f"date = max(date) OVER (PARTITION BY {ACCOUNT}) AS is_last_day",
            "metered_through IS NOT NULL AS is_metered_day",
            "cloud_services_credits AS day_cloud_credits",
            "billable_credits AS day_billable_credits",
            "compute IS NOT NULL AS has_compute_price",
            "compute.effective_rate AS compute_rate",
            "compute.currency AS compute_currency",
            "latest IS NOT NULL AS has_cloud_price",
            "coalesce(cloud.effective_rate, latest.effective_rate) AS cloud_rate",
            "coalesce(cloud.currency, latest.currency) AS currency",
        )
    )


def price_hours(
    metering: DataFrame, prices: DataFrame, config: CostingConfig
) -> DataFrame:
    """Price each metered warehouse-hour at that day's compute rate, keeping unpriced hours."""
    return (
        metering.groupBy(*WAREHOUSE_KEY, F.col("start_time").alias("hour_start"))
        .agg(F.sum("credits_used_compute").alias("compute_credits"))
        .withColumn("date", utc_date("hour_start"))
        .join(prices_for_service(prices, config.compute), list(ACCOUNT_DAY_KEY), "left")
        .select(
            *WAREHOUSE_KEY,
            "hour_start",
            "compute_credits",
            "effective_rate",
            "currency",
            "is_overage_rate",
            (F.col("compute_credits") * F.col("effective_rate")).alias(
                "warehouse_cost"
            ),
        )
    )


def billable_cloud_services(
    spark: SparkSession, data_dir: DataLocation, config: CostingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Calculate each account's daily cloud-services credits in excess of the free allowance."""
    return daily_credits(read_metering(spark, data_dir), config).drop("metered_through")


def warehouse_hour_cost(
    spark: SparkSession, data_dir: DataLocation, config: CostingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Calculate the full cost of each metered warehouse-hour, including idle hours."""
    return price_hours(
        read_metering(spark, data_dir), daily_rates(spark, data_dir, config), config
    )
