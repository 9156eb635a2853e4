"""Recommend a size and cluster count for each warehouse.

A warehouse's credits are split into idle credits, which scale with size and cluster count, and busy
credits, which also reflect the shorter run time on a larger size. Resizing one step up or down is
recommended if it meets the savings threshold. Cluster count is based on observed queueing and
concurrency.

All hours are included. Hours that ran at a different size are first normalized to the current size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.config import DEFAULT_CONFIG, CostingConfig
from costlens.functions.history import WAREHOUSE_SIZES, size_name
from costlens.functions.numbers import clamp, sum_columns
from costlens.plans.prices import daily_rates, prices_for_service
from costlens.sources.schemas import ACCOUNT, WAREHOUSE_KEY
from costlens.sources.tables import DataLocation, read_history, read_metering
from costlens.warehouses.profile import SLOTS_PER_CLUSTER, build_hourly_profile


@dataclass(frozen=True)
class SizingPolicy:
    """Assumptions and thresholds for sizing recommendations.

    Attributes:
        speedup: Query speedup factor on the next size up.
        spill_speedup: Speedup factor for a query that spills to remote storage on the smaller of
            the two sizes. Local spills are assumed to become remote spills on the next size down.
        min_saving: Minimum fraction of a warehouse's credits that a resize must save.
        max_queue_share: Maximum ratio of overload queue time to run time. Above it, a warehouse
            gets an additional cluster and is not downsized.
        max_spill_share: Maximum fraction of run time spent in queries that spill remotely. Above
            it, a warehouse is not downsized.
        slots_per_cluster: Number of concurrent queries one cluster can run without queueing.
    """

    speedup: float = 1.7
    spill_speedup: float = 3.0
    min_saving: float = 0.05
    max_queue_share: float = 0.1
    max_spill_share: float = 0.1
    slots_per_cluster: int = SLOTS_PER_CLUSTER


def _normalize_to_current_size(hourly_df: DataFrame, policy: SizingPolicy) -> DataFrame:
    """Rescale hourly metrics to the current size; ``metered_credits`` keeps the actual credits."""
    size_delta = F.zeroifnull(F.col("current_step") - F.col("size_step"))
    time_factor = policy.speedup**-size_delta
    price_factor = 2**size_delta
    local_ms, remote_ms, idle_credits = map(
        F.col, ("local_spill_ms", "remote_spill_ms", "idle_credits")
    )
    # Upsizing by one step turns remote spills into local spills and eliminates local spills.
    local_spill_ms = (
        F.when(size_delta == 0, local_ms).when(size_delta == 1, remote_ms).otherwise(0)
    )
    remote_spill_ms = (
        F.when(size_delta == 0, remote_ms)
        .when(size_delta < 0, local_ms + remote_ms)
        .otherwise(0)
    )
    return hourly_df.withColumns(
        {
            "run_ms": F.col("run_ms") * time_factor,
            "queue_ms": F.col("queue_ms") * time_factor,
            "local_spill_ms": local_spill_ms * time_factor,
            "remote_spill_ms": remote_spill_ms * time_factor,
            "idle_credits": idle_credits * price_factor,
            "compute_credits": (
                idle_credits + (F.col("compute_credits") - idle_credits) * time_factor
            )
            * price_factor,
            "metered_credits": F.col("compute_credits"),
            "size_step": F.col("current_step"),
        }
    )


def _measure(hourly_df: DataFrame) -> DataFrame:
    """Aggregate hourly usage to one row per warehouse, with spill, queue and idle shares."""
    idle_share = F.try_divide(F.sum("idle_credits"), F.sum("compute_credits"))
    return hourly_df.groupBy(*WAREHOUSE_KEY, "size_step").agg(
        F.count("*").alias("hours"),
        F.max("clusters").alias("current_clusters"),
        F.max("peak").alias("peak_concurrency"),
        *(
            F.zeroifnull(F.try_divide(F.sum(f"{metric}_ms"), F.sum("run_ms"))).alias(
                f"{metric}_share"
            )
            for metric in ("local_spill", "remote_spill", "queue")
        ),
        clamp(idle_share, 0.0, 1.0).alias("idle_share"),
        *sum_columns("compute_credits", "metered_credits"),
    )


def _estimate_credit_ratio(
    size_delta: Column, cluster_ratio: Column, policy: SizingPolicy
) -> Column:
    """Return projected / current credits after resizing by -1, 0 or 1 and scaling the clusters."""
    idle_share = F.col("idle_share")
    remote_share = F.col("remote_spill_share")
    spill_share = F.when(
        size_delta < 0, remote_share + F.col("local_spill_share")
    ).otherwise(remote_share)
    time_factor = (
        spill_share / policy.spill_speedup**size_delta
        + (1 - spill_share) / policy.speedup**size_delta
    )
    return 2**size_delta * (idle_share * cluster_ratio + (1 - idle_share) * time_factor)


def _choose_size_change(is_congested: Column, policy: SizingPolicy) -> Column:
    step = F.col("size_step")
    can_downsize = ~is_congested & (
        F.col("remote_spill_share") <= policy.max_spill_share
    )
    upsize_ratio = F.when(
        step < len(WAREHOUSE_SIZES) - 1,
        _estimate_credit_ratio(F.lit(1), F.lit(1), policy),
    )
    downsize_ratio = F.when(
        (step > 0) & can_downsize, _estimate_credit_ratio(F.lit(-1), F.lit(1), policy)
    )
    best_ratio = F.least(upsize_ratio, downsize_ratio, F.lit(1 - policy.min_saving))
    return (
        F.when(best_ratio == upsize_ratio, 1)
        .when(best_ratio == downsize_ratio, -1)
        .otherwise(0)
    )


def recommend_sizes(
    hourly_df: DataFrame, policy: SizingPolicy = SizingPolicy()
) -> DataFrame:
    """Recommend a size and cluster count per warehouse, with supporting metrics and savings.

    The ``hours`` and ``compute_credits`` columns cover every active or metered hour.
    ``saved_credits`` is relative to running those hours at the current size, and is negative where
    a cluster is added to relieve queueing. Warehouses of unknown size only get a cluster count
    recommendation.
    """
    current_clusters = F.col("current_clusters")
    size_delta = F.col("move")
    recommended_clusters = F.col("recommended_clusters")
    is_congested = F.col("queue_share") > policy.max_queue_share
    required_clusters = F.ceil(
        F.greatest("peak_concurrency", F.lit(1)) / policy.slots_per_cluster
    )
    reasons = F.concat_ws(
        "; ",
        F.when(size_delta > 0, "larger: spills to remote storage"),
        F.when(size_delta < 0, "smaller: pays for more than it uses"),
        F.when(recommended_clusters > current_clusters, "more clusters: queries queue"),
        F.when(
            recommended_clusters < current_clusters, "fewer clusters: low concurrency"
        ),
    )
    savings_ratio = F.round(
        1
        - _estimate_credit_ratio(
            size_delta, recommended_clusters / current_clusters, policy
        ),
        12,
    )
    return (
        _measure(_normalize_to_current_size(hourly_df, policy))
        .withColumn("move", _choose_size_change(is_congested, policy))
        .withColumn(
            "recommended_clusters",
            F.when(is_congested, current_clusters + 1).otherwise(
                F.least(current_clusters, required_clusters)
            ),
        )
        .select(
            *WAREHOUSE_KEY,
            size_name(F.col("size_step")).alias("current_size"),
            size_name(F.col("size_step") + size_delta).alias("recommended_size"),
            current_clusters,
            recommended_clusters,
            F.nullif(reasons, F.lit("")).alias("reason"),
            "local_spill_share",
            "remote_spill_share",
            "queue_share",
            "idle_share",
            "peak_concurrency",
            "hours",
            F.col("metered_credits").alias("compute_credits"),
            (F.col("compute_credits") * savings_ratio).alias("saved_credits"),
        )
    )


def warehouse_rightsizing(
    spark: SparkSession,
    data_dir: DataLocation,
    config: CostingConfig = DEFAULT_CONFIG,
    policy: SizingPolicy = SizingPolicy(),
) -> DataFrame:
    """Recommend a size and cluster count per warehouse, with savings priced at the latest rate."""
    hourly_df = build_hourly_profile(
        read_history(spark, data_dir), read_metering(spark, data_dir)
    )
    recommendations_df = recommend_sizes(hourly_df, policy)
    latest_rates_df = prices_for_service(
        daily_rates(spark, data_dir, config).filter("is_latest_rate"), config.compute
    )
    saved_cost = F.col("saved_credits") * F.col("effective_rate")
    return recommendations_df.join(latest_rates_df, ACCOUNT, "left").select(
        *recommendations_df.columns, saved_cost.alias("saved_cost"), "currency"
    )
