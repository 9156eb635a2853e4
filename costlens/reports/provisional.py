"""Cost estimates for queries that have finished but cannot be costed yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.config import DEFAULT_CONFIG, CostingConfig
from costlens.functions.history import ran_on_known_warehouse
from costlens.functions.times import local_date
from costlens.operators.joins import lookup
from costlens.plans.allocation import has_ended, with_hold_reason
from costlens.plans.costing import Costing
from costlens.session import stored
from costlens.sources.schemas import ACCOUNT, ACCOUNT_DAY_KEY, QUERY_KEY, WAREHOUSE_KEY
from costlens.sources.tables import DataLocation
from costlens.warehouses.activity import get_distinct_runs

# Grouping keys for finding comparable runs, from most to least specific.
_PEER_GROUP_KEYS = {
    "warehouse": (*WAREHOUSE_KEY, "warehouse_size"),
    "size": (ACCOUNT, "warehouse_size"),
    "account": (ACCOUNT,),
}


def _costed_usage(costing: Costing) -> DataFrame:
    """Sum the ``credits`` and ``run_ms`` of costed runs by warehouse and size."""
    run_ms = F.col("end_ms") - F.col("start_ms")
    return (
        costing.among(has_ended(costing.config) & ran_on_known_warehouse())
        .assess("warehouse_size")
        .filter(
            F.col("compute_credits").isNotNull() & F.col("metered_hours").isNotNull()
        )
        .filter(F.col("has_compute_price") & (run_ms > 0))
        .groupBy(*_PEER_GROUP_KEYS["warehouse"])
        .agg(F.sum("compute_credits").alias("credits"), F.sum(run_ms).alias("run_ms"))
    )


def _with_peer_rates(runs: DataFrame, usage: DataFrame) -> DataFrame:
    """Add ``basis`` and ``credits_per_ms`` from the most specific peer group; null if none."""
    for basis, keys in _PEER_GROUP_KEYS.items():
        rate = (F.sum("credits") / F.sum("run_ms")).alias("credits_per_ms")
        peer_rate = F.struct(F.lit(basis).alias("basis"), rate).alias(basis)
        runs = lookup(runs, usage.groupBy(*keys).agg(peer_rate), keys)
    return runs.withColumn("peers", F.coalesce(*_PEER_GROUP_KEYS)).select(
        "*", "peers.*"
    )


def _with_price(runs: DataFrame, costing: Costing) -> DataFrame:
    """Add the compute ``price`` for each run's start date, falling back to the account's latest."""
    daily_prices = costing.billing_days.filter("has_compute_price").select(
        *ACCOUNT_DAY_KEY, F.struct("compute_rate", "compute_currency").alias("price")
    )
    latest_prices = daily_prices.groupBy(ACCOUNT).agg(
        F.max_by("price", "date").alias("latest")
    )
    dated_runs = runs.withColumn(
        "date", local_date("start_time", costing.config.time_zone)
    )
    priced_runs = lookup(
        lookup(dated_runs, daily_prices, ACCOUNT_DAY_KEY), latest_prices, [ACCOUNT]
    )
    return priced_runs.withColumn("price", F.coalesce("price", "latest"))


def estimate_pending_costs(costing: Costing) -> DataFrame:
    """Estimate costs from peer rates for runs whose day or metering data is still incomplete."""
    pending = with_hold_reason(costing.history, costing.horizons, costing.config)
    pending = pending.filter(F.col("hold_reason").isin("too_recent", "past_horizon"))
    pending_runs = get_distinct_runs(pending, "warehouse_size", "start_time")
    run_ms = F.col("end_ms") - F.col("start_ms")
    credits = run_ms * F.col("credits_per_ms")
    return _with_price(
        _with_peer_rates(pending_runs, stored(_costed_usage(costing))), costing
    ).select(
        *QUERY_KEY,
        "warehouse_id",
        run_ms.alias("run_ms"),
        F.coalesce("basis", F.lit("none")).alias("basis"),
        credits.alias("estimated_credits"),
        (credits * F.col("price.compute_rate")).alias("estimated_cost"),
        F.col("price.compute_currency").alias("currency"),
    )


def provisional_query_cost(
    spark: SparkSession, data_dir: DataLocation, config: CostingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate the compute cost of finished queries that cannot be costed yet."""
    return estimate_pending_costs(Costing.read(spark, data_dir, config))
