"""Simulate the cost of different auto-suspend delays.

After its last query, a warehouse keeps consuming credits until the delay expires. A short delay
saves those credits, but more queries must wait for the warehouse to resume and run on a cold cache.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.functions.history import ran_on_known_warehouse, size_step
from costlens.sources.schemas import WAREHOUSE_KEY
from costlens.sources.tables import DataLocation, read_history
from costlens.warehouses.activity import find_idle_gaps
from costlens.warehouses.profile import credits_per_ms

DEFAULT_DELAYS_S = (60, 120, 300, 600, 1800)


def simulate_auto_suspend(history_df: DataFrame, delays_s: Sequence[int]) -> DataFrame:
    """Compute ``resumes`` and billed idle time per warehouse and delay from historical idle gaps.

    ``idle_credits`` assumes one cluster at the latest size, and is null if the size is unknown.
    """
    delay_ms = F.col("delay_s") * 1000
    simulation_df = (
        find_idle_gaps(history_df)
        .withColumn("delay_s", F.explode(F.lit(list(delays_s))))
        .groupBy(*WAREHOUSE_KEY, "delay_s")
        .agg(
            F.count("*").alias("pauses"),
            F.count_if(F.col("gap_ms") > delay_ms).alias("resumes"),
            F.sum(F.least("gap_ms", delay_ms)).alias("idle_ms"),
        )
    )
    latest_sizes_df = (
        history_df.filter(ran_on_known_warehouse())
        .groupBy(*WAREHOUSE_KEY, "warehouse_size")
        .agg(F.max("start_time").alias("last_used"))
        .groupBy(*WAREHOUSE_KEY)
        .agg(F.max(F.struct("last_used", "warehouse_size")).alias("latest"))
        .withColumn("size_step", size_step("latest.warehouse_size"))
    )
    return simulation_df.join(latest_sizes_df, list(WAREHOUSE_KEY)).select(
        *simulation_df.columns,
        (F.col("idle_ms") * credits_per_ms()).alias("idle_credits"),
    )


def suspend_delay_costs(
    spark: SparkSession,
    data_dir: DataLocation,
    delays_s: Sequence[int] = DEFAULT_DELAYS_S,
) -> DataFrame:
    """Report idle credits and resume counts for each warehouse and auto-suspend delay."""
    return simulate_auto_suspend(read_history(spark, data_dir), delays_s)
