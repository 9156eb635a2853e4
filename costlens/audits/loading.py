"""Audits that compare incrementally loaded costs with a full recomputation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.audits.reconciliation import trace_hours
from costlens.config import DEFAULT_CONFIG, CostingConfig
from costlens.functions.numbers import sum_or_zero, sum_columns
from costlens.functions.times import utc_date
from costlens.loads.replay import Schedule, simulate_loads
from costlens.operators.joins import broadcast_if_small, union_by_name
from costlens.plans.costing import Costing
from costlens.sources.schemas import ACCOUNT, QUERY_KEY, WAREHOUSE_KEY
from costlens.sources.tables import BillingInputs, DataLocation


def find_double_billed_hours(
    loads: Iterable[Costing], metering: DataFrame
) -> DataFrame:
    """Return the warehouse-hours charged to queries by more than one of the ``loads``."""
    hourly_credits = metering.groupBy(
        *WAREHOUSE_KEY, F.col("start_time").alias("hour_start")
    ).agg(sum_or_zero("credits_used_compute").alias("metered_credits"))
    return (
        union_by_name(map(trace_hours, loads))
        .filter(F.col("costed_queries") > 0)
        .groupBy(*WAREHOUSE_KEY, "hour_start")
        .agg(
            F.count("*").alias("loads"),
            F.sum("costed_queries").alias("queries"),
            F.sum("attributed_credits").alias("allocated_credits"),
        )
        .filter(F.col("loads") > 1)
        .join(hourly_credits, [*WAREHOUSE_KEY, "hour_start"])
    )


def split_hour_double_billing(
    spark: SparkSession,
    data_dir: DataLocation,
    config: CostingConfig = DEFAULT_CONFIG,
    schedule: Schedule | None = None,
) -> DataFrame:
    """Find hours billed more than once because their queries are split across loads."""
    inputs = BillingInputs.read(spark, data_dir)
    loads = [run.costing for run in simulate_loads(inputs, config, schedule)]
    return find_double_billed_hours(loads, inputs.metering)


def _simulate_loads(
    inputs: BillingInputs, config: CostingConfig, schedule: Schedule
) -> DataFrame:
    return union_by_name(run.loaded for run in simulate_loads(inputs, config, schedule))


def find_skipped_queries(costing: Costing, loaded: DataFrame) -> DataFrame:
    """Return costable queries missing from ``loaded``, up to each account's high watermark."""
    watermarks = broadcast_if_small(
        loaded.groupBy(ACCOUNT).agg(F.max("end_time").alias("mark"))
    )
    return (
        costing.queries("available_at")
        .join(watermarks, ACCOUNT)
        .filter(F.col("end_time") <= F.col("mark"))
        .join(loaded, list(QUERY_KEY), "left_anti")
        .select(
            *QUERY_KEY,
            "end_time",
            "available_at",
            (F.unix_millis("available_at") - F.unix_millis("end_time")).alias(
                "delay_ms"
            ),
            "query_credits",
            "query_cost",
            "currency",
        )
    )


def late_arrival_losses(
    spark: SparkSession,
    data_dir: DataLocation,
    config: CostingConfig = DEFAULT_CONFIG,
    schedule: Schedule | None = None,
) -> DataFrame:
    """List late-arriving queries that a load schedule permanently skips, with delay and cost."""
    inputs = BillingInputs.read(spark, data_dir)
    return find_skipped_queries(
        Costing.of(inputs, config), _simulate_loads(inputs, config, schedule)
    )


def compute_cost_drift(costing: Costing, loaded: DataFrame) -> DataFrame:
    """Compare ``loaded`` costs with recomputed costs per account, currency and end date.

    ``drift`` is the loaded cost minus the recomputed cost. Days with large drift need a backfill.
    """

    def select_metrics(queries: DataFrame, prefix: str) -> DataFrame:
        return queries.select(
            ACCOUNT,
            "currency",
            utc_date("end_time").alias("end_date"),
            F.lit(1).alias(f"{prefix}_queries"),
            F.col("query_cost").alias(f"{prefix}_cost"),
        )

    return (
        union_by_name(
            [
                select_metrics(loaded, "loaded"),
                select_metrics(costing.queries(), "fresh"),
            ]
        )
        .groupBy(ACCOUNT, "currency", "end_date")
        .agg(
            *sum_columns("loaded_queries", "fresh_queries", "loaded_cost", "fresh_cost")
        )
        .withColumn("drift", F.col("loaded_cost") - F.col("fresh_cost"))
    )


def load_cost_drift(
    spark: SparkSession,
    data_dir: DataLocation,
    config: CostingConfig = DEFAULT_CONFIG,
    schedule: Schedule | None = None,
) -> DataFrame:
    """Report how much a load schedule overcharges or undercharges per account and day."""
    inputs = BillingInputs.read(spark, data_dir)
    return compute_cost_drift(
        Costing.of(inputs, config), _simulate_loads(inputs, config, schedule)
    )
