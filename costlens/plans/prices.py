"""The daily price list.

Published prices have gaps, and each service has a regular and an overage price. This module fills
the gaps and selects, for each day, the price that matches the prepaid balance's overage status.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costlens.config import DEFAULT_CONFIG, CostingConfig, Service
from costlens.operators.ranking import first_row_per_group
from costlens.operators.series import fill_gaps, fill_nulls
from costlens.sources.schemas import ACCOUNT, ACCOUNT_DAY_KEY
from costlens.sources.tables import DataLocation, read_balances, read_rate_sheet

BALANCE_COLUMNS = (
    "free_usage_balance",
    "capacity_balance",
    "on_demand_consumption_balance",
    "rollover_balance",
)
PRICE_FIELDS = ("service_type", "effective_rate", "currency")
_SERIES_KEY = (ACCOUNT, "usage_type")


def _filter_as_of(df: DataFrame, config: CostingConfig) -> DataFrame:
    return df.filter(F.col("date") <= config.as_of)


def daily_balances(balances: DataFrame, config: CostingConfig) -> DataFrame:
    """Return the remaining balance and overage flag of the latest contract for each day."""
    totals = _filter_as_of(balances, config).select(
        "date",
        "contract_number",
        "currency",
        reduce(add, map(F.col, BALANCE_COLUMNS)).alias("remaining_balance"),
    )
    sort_order = [
        F.desc_nulls_first("contract_number"),
        F.asc_nulls_last("remaining_balance"),
        F.asc_nulls_last("currency"),
    ]
    return first_row_per_group(totals, ["date"], sort_order).withColumn(
        "is_in_overage", F.col("remaining_balance") < 0
    )


def _balance_summary(balances: DataFrame, config: CostingConfig) -> Column:
    """Summarise the balance data needed for pricing in a scalar subquery that Spark runs once.

    The struct holds ``first_date``, ``latest_state`` and ``states``, a map of date to overage flag.
    """
    in_overage = F.col("is_in_overage")
    entry = F.when(F.col("date") >= config.calendar_start, F.struct("date", in_overage))
    summary = F.struct(
        F.min("date").alias("first_date"),
        F.max_by(in_overage, "date").alias("latest_state"),
        F.map_from_entries(F.collect_list(entry)).alias("states"),
    )
    return daily_balances(balances, config).agg(summary).scalar()


def _published_prices(
    rate_sheet: DataFrame, balance: Column, config: CostingConfig
) -> DataFrame:
    """Return one published price per account, usage type and day, starting at ``range_start``.

    An account's range starts once both price and balance data are available. If a day has multiple
    prices, the highest is kept.
    """
    first_price_date = F.min("date").over(Window.partitionBy(ACCOUNT))
    range_start = F.greatest(
        first_price_date, balance["first_date"], F.lit(config.calendar_start)
    )
    return (
        _filter_as_of(rate_sheet, config)
        .groupBy(*_SERIES_KEY, "date")
        .agg(
            F.max(F.struct("effective_rate", "service_type", "currency")).alias("price")
        )
        .select(*_SERIES_KEY, "date", "price.*", range_start.alias("range_start"))
        .filter("date >= range_start")
    )


def _fill_price_gaps(
    rate_sheet: DataFrame, balance: Column, config: CostingConfig
) -> DataFrame:
    published = _published_prices(rate_sheet, balance, config).withColumn(
        "rate_date", F.when(F.col("effective_rate").isNotNull(), F.col("date"))
    )
    imputed = fill_nulls(published, _SERIES_KEY, "date", [*PRICE_FIELDS, "rate_date"])
    return fill_gaps(
        imputed, _SERIES_KEY, "date", F.col("range_start"), F.lit(config.as_of)
    )


def filled_prices(
    rate_sheet: DataFrame, balances: DataFrame, config: CostingConfig
) -> DataFrame:
    """Return gap-filled daily price series, with each rate's source date in ``rate_date``."""
    daily = _fill_price_gaps(rate_sheet, _balance_summary(balances, config), config)
    return daily.select(*ACCOUNT_DAY_KEY, "usage_type", *PRICE_FIELDS, "rate_date")


def candidate_prices(
    rate_sheet: DataFrame, balances: DataFrame, config: CostingConfig
) -> DataFrame:
    """Return gap-filled prices with their ``base_usage_type`` and a ``match_balance`` flag.

    A day with a missing or null balance uses the latest overage status, not the previous day's.
    """
    balance = _balance_summary(balances, config)
    in_overage = F.coalesce(
        balance["states"][F.col("date")], balance["latest_state"], F.lit(False)
    )
    is_overage_rate = F.col("usage_type").startswith(config.overage_prefix)
    return _fill_price_gaps(rate_sheet, balance, config).select(
        *ACCOUNT_DAY_KEY,
        "usage_type",
        F.replace("usage_type", F.lit(config.overage_prefix)).alias("base_usage_type"),
        *PRICE_FIELDS,
        is_overage_rate.alias("is_overage_rate"),
        (is_overage_rate == in_overage).alias("match_balance"),
    )


def price_list(
    rate_sheet: DataFrame, balances: DataFrame, config: CostingConfig
) -> DataFrame:
    """Select the applicable price per account, day and service.

    If a service has only one price, it applies regardless of overage status.
    """
    service_key = (ACCOUNT, "service_type", "base_usage_type")
    selected_prices = first_row_per_group(
        candidate_prices(rate_sheet, balances, config),
        [*service_key, "date"],
        [F.desc("match_balance"), "usage_type"],
    )
    return selected_prices.select(
        *ACCOUNT_DAY_KEY,
        F.col("base_usage_type").alias("usage_type"),
        *PRICE_FIELDS,
        "is_overage_rate",
        (F.col("date") == F.max("date").over(Window.partitionBy(*service_key))).alias(
            "is_latest_rate"
        ),
    )


def is_service(service: Service) -> Column:
    """Return a predicate that matches the price list rows for ``service``."""
    return (F.col("service_type") == service.service_type) & (
        F.col("usage_type") == service.usage_type
    )


def prices_for_service(prices: DataFrame, service: Service) -> DataFrame:
    """Filter the price list to ``service``, returning one row per account and day."""
    return prices.filter(is_service(service)).select(
        *ACCOUNT_DAY_KEY, "effective_rate", "currency", "is_overage_rate"
    )


def balance_overage(
    spark: SparkSession, data_dir: DataLocation, config: CostingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Flag the days when the prepaid balance was overdrawn, which triggers overage prices."""
    balances = daily_balances(read_balances(spark, data_dir), config)
    return balances.withColumn(
        "is_latest", F.col("date") == balances.agg(F.max("date")).scalar()
    )


def filled_rate_sheet(
    spark: SparkSession, data_dir: DataLocation, config: CostingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the gap-filled rate sheet with the source date of each rate."""
    return filled_prices(
        read_rate_sheet(spark, data_dir), read_balances(spark, data_dir), config
    )


def daily_rates(
    spark: SparkSession, data_dir: DataLocation, config: CostingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """List the price that each account pays for each service on each day."""
    return price_list(
        read_rate_sheet(spark, data_dir), read_balances(spark, data_dir), config
    )
