"""Deterministic allocation of bills in whole cents that sum exactly to the billed totals."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.config import DEFAULT_CONFIG, CostingConfig
from costlens.functions.times import hour_start, local_date, utc_date, utc_month
from costlens.operators.apportion import (
    BILLION,
    apportion,
    to_billionths,
    rounded_quotient,
)
from costlens.operators.joins import lookup, union_by_name
from costlens.plans.allocation import has_ended, query_slices
from costlens.plans.costing import Costing
from costlens.plans.metering import metering_horizons
from costlens.plans.prices import price_list, prices_for_service
from costlens.session import stored
from costlens.sources.schemas import ACCOUNT, ACCOUNT_DAY_KEY, QUERY_KEY, WAREHOUSE_KEY
from costlens.sources.tables import BillingInputs, DataLocation, deduplicate_queries

_HOUR_KEY = [*WAREHOUSE_KEY, "hour_start"]
# One cent in fixed-point units, where credits and rates are each scaled by a billion.
_UNITS_PER_CENT = BILLION**2 // 100


def hourly_bills(metering: DataFrame, prices: DataFrame) -> DataFrame:
    """Return ``bill_cents`` and ``currency`` for each warehouse-hour with a finite cost.

    Each metering row's credits and the rate are first rounded to nine decimal places. The sum and
    product are then exact, and the result is rounded to cents once.
    """
    credits = F.col("credits_used_compute")
    rate = F.col("effective_rate")
    cents = rounded_quotient(F.col("credits") * to_billionths(rate), _UNITS_PER_CENT)
    return (
        metering.withColumns(
            {"hour_start": F.col("start_time"), "date": utc_date("start_time")}
        )
        .join(prices, list(ACCOUNT_DAY_KEY))
        .groupBy(*_HOUR_KEY, "currency", rate)
        .agg(
            F.sum(to_billionths(credits)).alias("credits"),
            F.max(F.abs(credits)).alias("largest"),
        )
        .filter(F.abs(F.col("largest") * rate) < math.inf)
        .select(*_HOUR_KEY, "currency", cents.alias("bill_cents"))
    )


def bill_queries(
    inputs: BillingInputs, config: CostingConfig, *columns: str
) -> DataFrame:
    """Allocate each hourly bill to its queries as ``cents``, keeping the given history ``columns``.

    An idle hour (no query run time) gets one row with a null ``query_id`` for its entire bill.
    """
    prices = prices_for_service(
        price_list(inputs.rate_sheet, inputs.balances, config), config.compute
    )
    slices = query_slices(
        inputs.history, metering_horizons(inputs.metering), config, *columns
    )
    billable_slices = (
        slices.filter(F.col("warehouse_id").isNotNull() & (F.col("slice_ms") > 0))
        .withColumn("hour_start", hour_start(F.col("hour")))
        .select(*_HOUR_KEY, "query_id", "slice_ms", *columns)
    )
    bills = stored(hourly_bills(inputs.metering, prices))
    billed_slices = stored(lookup(billable_slices, bills, _HOUR_KEY, "inner"))
    idle_hours = lookup(
        bills, billed_slices.select(*_HOUR_KEY).distinct(), _HOUR_KEY, "anti"
    ).withColumns({"slice_ms": F.lit(0).cast("long"), "cents": F.col("bill_cents")})
    return union_by_name(
        [
            apportion(
                billed_slices, _HOUR_KEY, "bill_cents", "slice_ms", "query_id", "cents"
            ),
            idle_hours,
        ]
    )


def _exact_sum(col_name: str) -> Column:
    """Sum a column in billionths; return null if all values are null or any is non-finite."""
    return F.when(F.max(F.abs(col_name)) < math.inf, F.sum(to_billionths(col_name)))


def daily_cloud_bills(costing: Costing) -> DataFrame:
    """The ``bill_cents`` and ``currency`` of each priced day's billable cloud services.

    ``metered`` is all its cloud services, in billionths of a credit. The allowance is taken off in
    that unit too. A day whose credits are unknown or not finite has no bill.
    """
    config = costing.config
    daily_totals = costing.metering.groupBy(
        ACCOUNT, local_date("start_time", config.time_zone).alias("date")
    ).agg(
        _exact_sum("credits_used_compute").alias("compute"),
        _exact_sum("credits_used_cloud_services").alias("metered"),
    )
    allowance = F.col("compute") * to_billionths(
        F.lit(float(config.cloud_services_allowance))
    )
    excess = rounded_quotient(F.col("metered") * BILLION - allowance, BILLION)
    cents = rounded_quotient(
        F.greatest(excess, F.lit(0)) * to_billionths("cloud_rate"), _UNITS_PER_CENT
    )
    return (
        daily_totals.dropna(subset=["compute", "metered"])
        .join(costing.billing_days, list(ACCOUNT_DAY_KEY))
        .select(
            *ACCOUNT_DAY_KEY,
            F.col("metered").cast("long"),
            "currency",
            cents.alias("bill_cents"),
        )
        .dropna(subset="bill_cents")
    )


def bill_cloud_services(costing: Costing) -> DataFrame:
    """Each billed day's ``cents`` for every query that started on it and reports cloud services.

    A query weighs its reported ``nanocredits``, or billionths of a credit. What was metered but
    reported by none has a row without a query, so nobody pays for it; a day without reports has
    only that row. Where the queries report more than was metered, they share just the bill.
    """
    config = costing.config
    weight = F.col("nanocredits")
    query_usage = deduplicate_queries(
        costing.history.filter(has_ended(config)),
        "end_time",
        date=local_date("start_time", config.time_zone),
        nanocredits=to_billionths("credits_used_cloud_services").cast("long"),
    )
    billable_queries = stored(
        lookup(query_usage.filter(weight > 0), costing.horizons, [ACCOUNT], "inner")
        .filter(F.col("end_time") <= F.col("horizon"))
        .select(*ACCOUNT_DAY_KEY, "query_id", weight)
    )
    bills = stored(daily_cloud_bills(costing))
    reported_usage = billable_queries.groupBy(*ACCOUNT_DAY_KEY).agg(
        F.sum(weight).alias("reported")
    )
    remainder = F.greatest(F.col("metered") - F.zeroifnull("reported"), F.lit(0))
    unreported_usage = (
        bills.join(reported_usage, list(ACCOUNT_DAY_KEY), "left")
        .filter((remainder > 0) | F.isnull("reported"))
        .select(*ACCOUNT_DAY_KEY, remainder.alias("nanocredits"))
    )
    line_items = lookup(
        union_by_name([billable_queries, unreported_usage]),
        bills.drop("metered"),
        ACCOUNT_DAY_KEY,
        "inner",
    )
    weighted_items = stored(
        line_items.withColumn("weight", F.greatest(weight, F.lit(1)))
    )
    allocations = apportion(
        weighted_items, ACCOUNT_DAY_KEY, "bill_cents", "weight", "query_id", "cents"
    )
    return allocations.drop("weight")


def cent_exact_bill(
    spark: SparkSession, data_dir: DataLocation, config: CostingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Allocate each warehouse-hour's bill to its queries in whole cents that sum exactly."""
    return bill_queries(BillingInputs.read(spark, data_dir), config)


def cent_exact_cloud_services(
    spark: SparkSession, data_dir: DataLocation, config: CostingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Allocate each day's cloud-services bill to its queries in whole cents that sum exactly."""
    return bill_cloud_services(Costing.read(spark, data_dir, config))


def cent_exact_query_totals(
    spark: SparkSession, data_dir: DataLocation, config: CostingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Give each query its compute and cloud services in whole cents that add up to all bills.

    A query has a row for each currency that it was billed in. Idle hours and unreported cloud
    services stand in one row per account and currency, without a query.
    """
    inputs = BillingInputs.read(spark, data_dir)
    components = {
        "compute_cents": bill_queries(inputs, config),
        "cloud_services_cents": bill_cloud_services(Costing.of(inputs, config)),
    }
    line_items = union_by_name(
        df.withColumn(name, F.col("cents")) for name, df in components.items()
    )
    # Repartition first: a query's line items are spread across partitions, so partial aggregation
    # before the shuffle would buffer every row and combine very few.
    line_items = line_items.repartition(*QUERY_KEY)
    return line_items.groupBy(*QUERY_KEY, "currency").agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in components),
        F.sum("cents").alias("query_cents"),
    )


def role_invoices(
    spark: SparkSession, data_dir: DataLocation, config: CostingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Aggregate monthly compute cost by role in whole cents, with a line item for idle hours."""
    line_items = bill_queries(BillingInputs.read(spark, data_dir), config, "role_name")
    month = utc_month("hour_start").alias("month")
    is_idle = F.isnull("query_id").alias("is_idle")
    return line_items.groupBy(ACCOUNT, month, "currency", is_idle, "role_name").agg(
        F.sum("slice_ms").alias("run_ms"), F.sum("cents").alias("cents")
    )
