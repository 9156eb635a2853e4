"""Costing by local calendar day in a given time zone.

The time zone determines when ``as_of`` and the lookback window start, which date's prices apply to
a query, and which metering rows share a daily free allowance. Metered hours remain UTC clock hours,
so a day with a daylight saving time (DST) transition has 23 or 25 of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.config import DEFAULT_CONFIG, CostingConfig
from costlens.functions.times import DAY_MS, HOUR_MS, local_date
from costlens.operators.joins import union_by_name
from costlens.plans.costing import Costing
from costlens.plans.enriched import COST_COLUMNS
from costlens.plans.metering import daily_credits
from costlens.sources.schemas import ACCOUNT, QUERY_KEY
from costlens.sources.tables import BillingInputs, DataLocation, read_metering

# One time zone far west of UTC and one far east.
COMPARED_ZONES = ("America/Los_Angeles", "Asia/Almaty")


def costs_in_zone(inputs: BillingInputs, config: CostingConfig, zone: str) -> DataFrame:
    """Return each query's costs using calendar days in ``zone``, with its start ``local_date``."""
    return (
        Costing.of(inputs, replace(config, time_zone=zone))
        .queries()
        .withColumns(
            {"zone": F.lit(zone), "local_date": local_date("start_time", zone)}
        )
        .select("zone", *QUERY_KEY, "local_date", *COST_COLUMNS, "currency")
    )


def credits_in_zone(metering: DataFrame, config: CostingConfig, zone: str) -> DataFrame:
    """Return metered credits, billable credits and day length per account and day in ``zone``."""
    start_ms, end_ms = (
        F.unix_millis(
            F.to_utc_timestamp(F.timestamp_millis(day.cast("long") * DAY_MS), zone)
        )
        for day in (F.unix_date("date"), F.unix_date("date") + 1)
    )
    return daily_credits(metering, replace(config, time_zone=zone)).select(
        F.lit(zone).alias("zone"),
        ACCOUNT,
        F.col("date").alias("local_date"),
        ((end_ms - start_ms) / HOUR_MS).alias("day_hours"),
        "compute_credits",
        "cloud_services_credits",
        "billable_credits",
    )


def local_day_costing(
    spark: SparkSession,
    data_dir: DataLocation,
    config: CostingConfig = DEFAULT_CONFIG,
    zones: Sequence[str] = COMPARED_ZONES,
) -> DataFrame:
    """Compute query costs per time zone, using local days for prices, allowance and cutoff."""
    inputs = BillingInputs.read(spark, data_dir)
    return union_by_name(costs_in_zone(inputs, config, zone) for zone in zones)


def local_day_credits(
    spark: SparkSession,
    data_dir: DataLocation,
    config: CostingConfig = DEFAULT_CONFIG,
    zones: Sequence[str] = COMPARED_ZONES,
) -> DataFrame:
    """Sum metered and billable credits per time zone and local day, which may not be 24 hours."""
    metering = read_metering(spark, data_dir)
    return union_by_name(credits_in_zone(metering, config, zone) for zone in zones)
