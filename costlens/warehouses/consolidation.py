"""Recommendations for consolidating underutilized warehouses.

Only warehouses with the same account and size are merged, so no query gets slower. A merged pool
does the same work but shares idle time, saving all but the largest idle time in each shared hour.
Queueing does not increase if, in every hour, the members' combined peak concurrency fits within
one member's clusters.

Pools are built by iterative matching. They are sorted so that pools with similar billed hours are
close together, and each is compared with a few neighbors. Mutual best matches are merged. If a
round finds none, the next compares more distant pools, until no merge is possible.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costlens.functions.history import size_name
from costlens.functions.numbers import round_for_comparison, sum_columns
from costlens.functions.times import HOUR_MS
from costlens.operators.joins import lookup, union_by_name
from costlens.operators.ranking import first_row_per_group
from costlens.session import scratch_table, stored
from costlens.sources.schemas import ACCOUNT, WAREHOUSE_KEY
from costlens.sources.tables import DataLocation, read_history, read_metering
from costlens.warehouses.profile import SLOTS_PER_CLUSTER, build_hourly_profile

_GROUP_KEY = (ACCOUNT, "current_step")
_POOL_KEY = (*_GROUP_KEY, "pool")


@dataclass(frozen=True)
class MergePolicy:
    """Settings that control which warehouses may be merged.

    Attributes:
        max_utilization: Maximum fraction of its active hours that a candidate may be busy.
        max_queue_share: Maximum ratio of a candidate's queue time to its runtime.
        min_saved_credits: A merge must save more than this many credits.
        slots_per_cluster: Number of concurrent queries one cluster runs without queueing.
        partners_per_round: Number of candidate partners evaluated per pool in each round.
    """

    max_utilization: float = 0.25
    max_queue_share: float = 0.1
    min_saved_credits: float = 0.1
    slots_per_cluster: int = SLOTS_PER_CLUSTER
    partners_per_round: int = 8


def _find_underutilized_warehouses(
    hourly_profile: DataFrame, policy: MergePolicy
) -> DataFrame:
    """Return the underutilized warehouses of known size, each assigned to its own ``pool``."""
    return (
        hourly_profile.filter(F.col("current_step").isNotNull())
        .groupBy(*_GROUP_KEY, "warehouse_id")
        .agg(
            (F.avg("busy_ms") / HOUR_MS).alias("utilization"),
            (F.max("clusters") * policy.slots_per_cluster).alias("slots"),
            # MinHash: the more billed idle hours two warehouses share, the likelier it is to match.
            F.min(F.when(F.col("idle_credits") > 0, F.xxhash64("hour"))).alias(
                "sample_hour"
            ),
            *sum_columns("compute_credits", "idle_credits", "queue_ms", "run_ms"),
        )
        .filter(F.col("utilization") <= policy.max_utilization)
        .filter(F.col("queue_ms") <= F.col("run_ms") * policy.max_queue_share)
        .withColumn("pool", F.col("warehouse_id"))
    )


def _rank_pools(members: DataFrame) -> tuple[DataFrame, int]:
    """Renumber each group's pools from 1 in MinHash order; return the members and maximum rank."""
    with_min_hash = members.withColumn(
        "anchor", F.min("sample_hour").over(Window.partitionBy(*_POOL_KEY))
    )
    pool_rank = F.dense_rank().over(
        Window.partitionBy(*_GROUP_KEY).orderBy("anchor", "pool")
    )
    ranked_members, metrics = scratch_table(
        with_min_hash.withColumn("pool", pool_rank), longest=F.max("pool")
    )
    return ranked_members, metrics["longest"] or 0


def _aggregate_pool_hours(members: DataFrame, hourly_profile: DataFrame) -> DataFrame:
    """Aggregate the hourly profile per pool, as if its members were already merged."""
    slots = F.max("slots").over(Window.partitionBy(*_POOL_KEY)).alias("slots")
    return (
        hourly_profile.join(
            members.select(*WAREHOUSE_KEY, "pool", slots), list(WAREHOUSE_KEY)
        )
        .groupBy(*_POOL_KEY, "slots", "hour")
        .agg(
            F.sum("peak").alias("peak"),
            F.count_if(F.col("peak") > 0).alias("running"),
            F.count_if(F.col("compute_credits") > 0).alias("paying"),
            F.max("idle_credits").alias("idle"),
            (F.sum("idle_credits") - F.max("idle_credits")).alias("saving"),
        )
    )


def _find_mutual_matches(
    pool_hours: DataFrame, rank_offsets: range, policy: MergePolicy
) -> DataFrame:
    """Return the mutual best matches as (``pool``, ``partner``) pairs at these ``rank_offsets``."""
    partner_hours = pool_hours.select(
        *_GROUP_KEY,
        "hour",
        F.col("pool").alias("partner"),
        F.struct("peak", "idle", "slots").alias("other"),
    )
    partners = F.explode(F.array(*(F.col("pool") + offset for offset in rank_offsets)))
    peak = F.col("peak")
    partner_peak = F.col("other.peak")
    slots = F.greatest("slots", "other.slots")
    fits_capacity = (F.least(peak, partner_peak) == 0) | (peak + partner_peak <= slots)
    candidate_pairs = (
        pool_hours.withColumn("partner", partners)
        .join(partner_hours, [*_GROUP_KEY, "hour", "partner"])
        .groupBy(*_POOL_KEY, "partner")
        .agg(
            F.bool_and(fits_capacity).alias("fits"),
            F.sum(F.least("idle", "other.idle")).alias("saving"),
        )
        .filter(F.col("fits") & (F.col("saving") > policy.min_saved_credits))
        .withColumn("chooser", F.explode(F.array("pool", "partner")))
    )
    order_by = [round_for_comparison("saving").desc(), F.xxhash64("pool", "partner")]
    best_matches = first_row_per_group(
        candidate_pairs, [*_GROUP_KEY, "chooser"], order_by
    )
    return (
        best_matches.groupBy(*_POOL_KEY, "partner")
        .count()
        .filter(F.col("count") == 2)
        .drop("count")
    )


def _form_pools(
    candidates: DataFrame, hourly_profile: DataFrame, policy: MergePolicy
) -> DataFrame:
    """Merge the candidate warehouses into pools until no two pools can be merged."""
    (members, max_rank), min_offset = _rank_pools(candidates), 1
    while min_offset < max_rank:
        rank_offsets = range(min_offset, min_offset + policy.partners_per_round)
        matches = _find_mutual_matches(
            _aggregate_pool_hours(members, hourly_profile), rank_offsets, policy
        )
        matches, metrics = scratch_table(matches, merges=F.count("*"))
        min_offset = 1 if metrics["merges"] else rank_offsets.stop
        if metrics["merges"]:
            matched = lookup(members, matches, _POOL_KEY)
            reassigned = matched.withColumn("pool", F.coalesce("partner", "pool"))
            members, max_rank = _rank_pools(reassigned.drop("partner"))
    return members


def _summarize_pools(members: DataFrame, hourly_profile: DataFrame) -> DataFrame:
    """Summarize each multi-warehouse pool, choosing the member with the most slots as ``host``."""
    host_priority = F.when(
        F.isnotnull("warehouse_id"), F.struct("slots", "run_ms", "warehouse_id")
    )
    return (
        union_by_name([members, _aggregate_pool_hours(members, hourly_profile)])
        .groupBy(*_POOL_KEY)
        .agg(
            F.max(host_priority)["warehouse_id"].alias("host"),
            F.max("slots").alias("host_slots"),
            F.count("warehouse_id").alias("pool_warehouses"),
            F.sum("idle_credits").alias("pool_idle_credits"),
            F.zeroifnull(F.max(F.when(F.col("running") > 1, F.col("peak")))).alias(
                "shared_peak"
            ),
            F.count_if(F.col("paying") > 1).alias("shared_hours"),
            F.sum("saving").alias("pool_saving"),
        )
        .filter(F.col("pool_warehouses") > 1)
    )


def propose_merges(
    hourly_profile: DataFrame, policy: MergePolicy = MergePolicy()
) -> DataFrame:
    """Recommend an ``action`` for each underutilized warehouse: ``host``, ``merge`` or ``keep``.

    ``shared_peak`` is an upper bound on the pool's concurrency in hours when several members ran.
    Pool savings are allocated in proportion to idle credits, so ``saved_credits`` is additive.
    """
    hourly_profile = stored(hourly_profile)
    members = _form_pools(
        _find_underutilized_warehouses(hourly_profile, policy), hourly_profile, policy
    )
    host = F.col("host")
    action = F.when(host.isNull(), "keep").when(host == F.col("warehouse_id"), "host")
    saved_credits = (
        F.col("pool_saving") * F.col("idle_credits") / F.col("pool_idle_credits")
    )
    return lookup(members, _summarize_pools(members, hourly_profile), _POOL_KEY).select(
        *WAREHOUSE_KEY,
        size_name(F.col("current_step")).alias("warehouse_size"),
        "utilization",
        action.otherwise("merge").alias("action"),
        host.alias("merge_into"),
        "pool_warehouses",
        "shared_hours",
        "shared_peak",
        "host_slots",
        "compute_credits",
        F.zeroifnull(saved_credits).alias("saved_credits"),
    )


def warehouse_consolidation(
    spark: SparkSession, data_dir: DataLocation, policy: MergePolicy = MergePolicy()
) -> DataFrame:
    """Recommend underutilized warehouses that can be merged without increasing queueing."""
    hourly_profile = build_hourly_profile(
        read_history(spark, data_dir), read_metering(spark, data_dir)
    )
    return propose_merges(hourly_profile, policy)
