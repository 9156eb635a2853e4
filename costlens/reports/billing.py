"""Provider-side billing reports: metered usage at daily prices, including idle hours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costlens.config import DEFAULT_CONFIG, CostingConfig, Service
from costlens.functions.numbers import TOLERANCE, sum_columns
from costlens.functions.times import utc_date
from costlens.operators.series import explode_trailing_window, island_id
from costlens.plans.metering import daily_credits, warehouse_hour_cost
from costlens.plans.prices import (
    daily_balances,
    daily_rates,
    filled_rate_sheet,
    prices_for_service,
)
from costlens.sources.schemas import ACCOUNT, ACCOUNT_DAY_KEY, WAREHOUSE_KEY
from costlens.sources.tables import DataLocation, read_balances, read_metering

_DAYS_PER_WEEK = 7


def _statement_line(service: Service, credits_col: str) -> Column:
    return F.struct(
        F.lit(service.service_type).alias("service_type"),
        F.lit(service.usage_type).alias("usage_type"),
        F.col(credits_col).alias("credits"),
    )


def monthly_statements(
    metering: DataFrame, prices: DataFrame, config: CostingConfig
) -> DataFrame:
    """Aggregate monthly credits and billed amount per account, service, currency and rate type.

    Unpriced days are kept as line items with a null currency, with no fallback to another day.
    """
    line_items = F.array(
        _statement_line(config.compute, "compute_credits"),
        _statement_line(config.cloud_services, "billable_credits"),
    )
    month = F.trunc("date", "month").alias("month")
    return (
        daily_credits(metering, config)
        .select(*ACCOUNT_DAY_KEY, F.inline(line_items))
        .join(prices, [*ACCOUNT_DAY_KEY, "service_type", "usage_type"], "left")
        .groupBy(ACCOUNT, month, "usage_type", "currency", "is_overage_rate")
        .agg(
            F.count("*").alias("days"),
            F.sum("credits").alias("credits"),
            F.sum(F.col("credits") * F.col("effective_rate")).alias("amount"),
        )
    )


def monthly_account_statement(
    spark: SparkSession, data_dir: DataLocation, config: CostingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Rebuild each account's monthly bill for reconciliation against the invoice."""
    prices = daily_rates(spark, data_dir, config)
    return monthly_statements(read_metering(spark, data_dir), prices, config)


def price_periods(
    metering: DataFrame, prices: DataFrame, config: CostingConfig
) -> DataFrame:
    """Group consecutive days with the same compute price into periods and sum their credits."""
    price_cols = ("effective_rate", "currency", "is_overage_rate")
    previous_rate = F.lag("effective_rate").over(
        Window.partitionBy(ACCOUNT).orderBy("valid_from")
    )
    return (
        prices_for_service(prices, config.compute)
        .withColumn("stretch", island_id([ACCOUNT, *price_cols], F.unix_date("date")))
        .join(daily_credits(metering, config), list(ACCOUNT_DAY_KEY), "left")
        .groupBy(ACCOUNT, *price_cols, "stretch")
        .agg(
            F.min("date").alias("valid_from"),
            F.max("date").alias("valid_to"),
            *sum_columns("compute_credits"),
        )
        .withColumn("previous_rate", previous_rate)
        .select(
            ACCOUNT,
            "valid_from",
            "valid_to",
            *price_cols,
            "previous_rate",
            "compute_credits",
        )
    )


def rate_change_periods(
    spark: SparkSession, data_dir: DataLocation, config: CostingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Collapse daily compute prices into constant-rate periods, with the credits billed in each."""
    prices = daily_rates(spark, data_dir, config)
    return price_periods(read_metering(spark, data_dir), prices, config)


def overage_premiums(
    hourly_costs: DataFrame, rates: DataFrame, config: CostingConfig
) -> DataFrame:
    """Calculate the premium paid for overage hours relative to the gap-filled regular ``rates``."""
    regular_rates = rates.filter(
        F.col("usage_type") == config.compute.usage_type
    ).select(
        *ACCOUNT_DAY_KEY, "currency", F.col("effective_rate").alias("regular_rate")
    )
    premium = F.col("compute_credits") * (
        F.col("effective_rate") - F.col("regular_rate")
    )
    return (
        hourly_costs.filter("is_overage_rate")
        .withColumn("date", utc_date("hour_start"))
        .join(regular_rates, [*ACCOUNT_DAY_KEY, "currency"])
        .filter(premium.isNotNull())
        .groupBy(*WAREHOUSE_KEY, F.trunc("date", "month").alias("month"), "currency")
        .agg(
            F.count("*").alias("hours"),
            F.sum("compute_credits").alias("compute_credits"),
            F.sum("warehouse_cost").alias("overage_cost"),
            F.sum(premium).alias("premium"),
        )
    )


def overage_premium(
    spark: SparkSession, data_dir: DataLocation, config: CostingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Report each warehouse's additional monthly cost due to overage pricing."""
    hourly_costs = warehouse_hour_cost(spark, data_dir, config)
    return overage_premiums(
        hourly_costs, filled_rate_sheet(spark, data_dir, config), config
    )


def _zero_if_negligible(effect: Column) -> Column:
    return F.when(F.abs(effect) < TOLERANCE, 0.0).otherwise(effect)


def decompose_weekly_changes(hourly_costs: DataFrame) -> DataFrame:
    """Decompose week-over-week cost changes into usage and price effects."""
    series_key = (*WAREHOUSE_KEY, "currency")
    window = Window.partitionBy(*series_key).orderBy("week")
    credits = F.col("credits")
    price = F.col("price")
    prev = F.col("before")
    return (
        hourly_costs.dropna(subset=["warehouse_id", "warehouse_cost"])
        .groupBy(*series_key, F.trunc(utc_date("hour_start"), "week").alias("week"))
        .agg(
            F.sum("compute_credits").alias("credits"),
            F.sum("warehouse_cost").alias("cost"),
        )
        .filter(credits > 0)
        .withColumn("price", F.col("cost") / credits)
        .withColumn(
            "before", F.lag(F.struct("week", "credits", "cost", "price")).over(window)
        )
        .filter(prev["week"] == F.col("week") - _DAYS_PER_WEEK)
        .select(
            *series_key,
            "week",
            "credits",
            "cost",
            prev["cost"].alias("previous_cost"),
            _zero_if_negligible((credits - prev["credits"]) * prev["price"]).alias(
                "usage_effect"
            ),
            _zero_if_negligible((price - prev["price"]) * credits).alias(
                "price_effect"
            ),
        )
    )


def weekly_cost_drivers(
    spark: SparkSession, data_dir: DataLocation, config: CostingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Split each warehouse's week-over-week cost change into usage and price effects."""
    return decompose_weekly_changes(warehouse_hour_cost(spark, data_dir, config))


def days_of_balance_left(balances: DataFrame, hourly_costs: DataFrame) -> DataFrame:
    """Divide each day's balance by the trailing 7-day average spend in the same currency."""
    daily_spend = hourly_costs.groupBy(
        "currency", utc_date("hour_start").alias("date")
    ).agg(F.sum("warehouse_cost").alias("cost"))
    burn_rates = (
        explode_trailing_window(daily_spend, _DAYS_PER_WEEK)
        .groupBy("date", "currency")
        .agg((F.sum("cost") / _DAYS_PER_WEEK).alias("daily_burn"))
    )
    balance = F.col("remaining_balance")
    daily_burn = F.col("daily_burn")
    days_left = F.when(balance <= 0, 0.0).when(daily_burn > 0, balance / daily_burn)
    return (
        balances.select("date", "currency", "remaining_balance")
        .join(burn_rates, ["date", "currency"], "left")
        .fillna({"daily_burn": 0.0})
        .withColumn("days_left", days_left)
    )


def balance_runway(
    spark: SparkSession, data_dir: DataLocation, config: CostingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate how long each day's prepaid balance will last at the trailing 7-day burn rate."""
    balances = daily_balances(read_balances(spark, data_dir), config)
    return days_of_balance_left(balances, warehouse_hour_cost(spark, data_dir, config))
