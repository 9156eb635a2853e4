"""Root cause analysis for spikes in an account's daily cost.

A trait is a single dimension value, such as a user, and a cause is a combination of traits. A
cause's excess cost is the cost of its queries on the spike day minus their mean on the preceding
non-spike days. Causes are selected greedily, scored by their share of the increase minus a penalty
for their share of the baseline cost, because a trait common to all queries covers the whole
increase but is uninformative. Queries matching a selected cause are excluded from later
iterations, so a day's causes never overlap.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costlens.config import DEFAULT_CONFIG, CostingConfig
from costlens.functions.numbers import round_for_comparison, sum_or_zero, sum_columns
from costlens.functions.times import utc_date
from costlens.operators.joins import broadcast_if_small, lookup, union_by_name
from costlens.operators.ranking import first_row_per_group
from costlens.operators.series import explode_range, with_baseline
from costlens.plans.costing import Costing
from costlens.reports.patterns import (
    example_query,
    pattern_digest,
    with_pattern,
    with_pattern_texts,
)
from costlens.session import checkpoint, stored
from costlens.sources.schemas import ACCOUNT, LONG, STRING
from costlens.sources.tables import DataLocation

DIMENSIONS = {
    "warehouse_id": LONG,
    "user_name": STRING,
    "query_tag": STRING,
    "pattern": STRING,
}
_ACCOUNT_CURRENCY_KEY = (ACCOUNT, "currency")
_DAY_KEY = (*_ACCOUNT_CURRENCY_KEY, "date")
_SPIKE_COLUMNS = (*_DAY_KEY, "day_cost", "usual_day_cost")


@dataclass(frozen=True)
class SpikePolicy:
    """Thresholds for detecting cost spikes and selecting their causes.

    Attributes:
        baseline_days: Length of the lookback window. Only days with queries form the baseline.
        min_baseline_days: Minimum number of baseline days required to flag a spike.
        min_ratio: A spike's cost must exceed this multiple of the baseline median.
        min_deviations: A spike must be more than this many median deviations above that median.
        min_jump: A spike must exceed the baseline cost by more than this monetary amount.
        min_share: Minimum share of the increase that a cause must explain, and minimum share of
            the day's cost that each of its traits must account for.
        breadth_penalty: Penalty weight for a cause's share of the baseline cost. At 0.8, a cause
            covering all queries scores the same as a new one explaining 20% of the increase, so it
            is reported only when the increase is that widely distributed.
        max_causes: Maximum number of causes to report per day.
    """

    baseline_days: int = 14
    min_baseline_days: int = 3
    min_ratio: float = 2.0
    min_deviations: float = 4.0
    min_jump: float = 1.0
    min_share: float = 0.05
    breadth_penalty: float = 0.8
    max_causes: int = 3


def _dimension_values() -> Column:
    return F.array(
        *(
            F.struct(
                F.lit(name).alias("dimension"), F.col(name).cast(STRING).alias("value")
            )
            for name in DIMENSIONS
        )
    )


def _find_spikes(segment_costs: DataFrame, policy: SpikePolicy) -> DataFrame:
    """Return the days with a cost spike, each with its baseline dates in ``ordinary_days``."""
    cost = F.col("day_cost")
    median = F.col("baseline_median")
    is_spike = (
        (F.col("baseline_days") >= policy.min_baseline_days)
        & (cost > median * policy.min_ratio)
        & (cost > median + F.col("baseline_deviation") * policy.min_deviations)
    )
    lookback = (
        Window.partitionBy(*_ACCOUNT_CURRENCY_KEY)
        .orderBy(F.unix_date("date"))
        .rangeBetween(-policy.baseline_days, -1)
    )
    daily_totals = segment_costs.groupBy(*_DAY_KEY).agg(
        F.sum("cost").alias("day_cost"), F.sum(F.abs("cost")).alias("turnover")
    )
    return (
        with_baseline(
            daily_totals, _ACCOUNT_CURRENCY_KEY, "day_cost", policy.baseline_days
        )
        .withColumns(
            {
                "ordinary_days": F.collect_list(F.when(~is_spike, F.col("date"))).over(
                    lookback
                ),
                "usual_day_cost": F.avg(F.when(~is_spike, cost)).over(lookback),
            }
        )
        .filter(is_spike & (cost - F.col("usual_day_cost") > policy.min_jump))
        .select(*_SPIKE_COLUMNS, "turnover", "ordinary_days")
    )


def _compare_with_baseline(
    segment_costs: DataFrame, spikes: DataFrame, policy: SpikePolicy
) -> DataFrame:
    """Aggregate each spike's ``cost`` and ``usual_cost`` by the ``traits`` above ``min_share``.

    At most 1 / ``min_share`` values per dimension can pass the threshold. This bounds both the
    collected list and the row count per spike, regardless of user and pattern cardinality.
    """
    major_traits = (
        lookup(segment_costs, spikes, _DAY_KEY, "inner")
        .withColumn("trait", F.explode(_dimension_values()))
        .groupBy(*_DAY_KEY, "turnover", F.xxhash64("trait").alias("trait_id"))
        .agg(F.sum("cost").alias("cost"))
        .filter(F.col("cost") > F.col("turnover") * policy.min_share)
        .groupBy(*_DAY_KEY)
        .agg(F.collect_list("trait_id").alias("large"))
    )
    comparison_days = lookup(major_traits, spikes, _DAY_KEY, "inner").select(
        *_SPIKE_COLUMNS,
        "large",
        F.size("ordinary_days").alias("days"),
        F.explode(F.array_append("ordinary_days", F.col("date"))).alias("spent_on"),
    )
    traits = F.filter(
        _dimension_values(), lambda trait: F.array_contains("large", F.xxhash64(trait))
    )
    is_spike_day = F.col("spent_on") == F.col("date")
    cost = F.col("cost")
    spending = segment_costs.withColumnRenamed("date", "spent_on")
    return (
        lookup(spending, comparison_days, [*_ACCOUNT_CURRENCY_KEY, "spent_on"], "inner")
        .groupBy(*_SPIKE_COLUMNS, traits.alias("traits"))
        .agg(
            sum_or_zero(F.when(is_spike_day, cost)).alias("cost"),
            sum_or_zero(F.when(~is_spike_day, cost / F.col("days"))).alias(
                "usual_cost"
            ),
        )
    )


def _select_top_causes(unexplained: DataFrame, policy: SpikePolicy) -> DataFrame:
    """Return each spike's highest-scoring ``cause`` among all observed trait combinations."""
    subset_masks = explode_range(F.lit(1), F.expr("shiftleft(1, size(traits)) - 1"))
    cause = F.filter("traits", lambda _, index: F.getbit("subset", index) == 1)
    share = F.col("share_of_jump")
    increase = F.col("day_cost") - F.col("usual_day_cost")
    candidates = (
        unexplained.withColumn("subset", subset_masks)
        .groupBy(*_SPIKE_COLUMNS, cause.alias("cause"))
        .agg(*sum_columns("cost", "usual_cost"))
        .withColumn("excess_cost", F.col("cost") - F.col("usual_cost"))
        .withColumn("share_of_jump", F.col("excess_cost") / increase)
        .filter(share >= policy.min_share)
    )
    baseline_share = F.zeroifnull(F.try_divide("usual_cost", "usual_day_cost"))
    score = round_for_comparison(share - baseline_share * policy.breadth_penalty)
    return first_row_per_group(
        candidates, _DAY_KEY, [score.desc(), F.size("cause").desc(), "cause"]
    )


def explain_spikes(
    queries: DataFrame, policy: SpikePolicy = SpikePolicy()
) -> DataFrame:
    """Return the causes of each daily cost spike, numbered in selection order.

    ``dimensions`` lists the columns that define a cause, which distinguishes an unused dimension
    from one whose value is null.
    """
    segment_costs = checkpoint(
        with_pattern(queries)
        .groupBy(
            *_ACCOUNT_CURRENCY_KEY, utc_date("start_time").alias("date"), *DIMENSIONS
        )
        .agg(sum_or_zero("query_cost").alias("cost"))
    )
    spikes = broadcast_if_small(_find_spikes(segment_costs, policy))
    unexplained = checkpoint(_compare_with_baseline(segment_costs, spikes, policy))
    selected_causes = []
    for position in range(1, policy.max_causes + 1):
        top_causes = checkpoint(_select_top_causes(unexplained, policy))
        selected_causes.append(top_causes.withColumn("position", F.lit(position)))
        unexplained = (
            lookup(
                unexplained, top_causes.select(*_DAY_KEY, "cause"), _DAY_KEY, "inner"
            )
            .filter(F.size(F.array_except("cause", "traits")) > 0)
            .drop("cause")
        )

    dimension_map = F.map_from_entries("cause")
    return union_by_name(selected_causes).select(
        *_SPIKE_COLUMNS,
        "position",
        F.array_join("cause.dimension", ", ").alias("dimensions"),
        *(
            dimension_map[name].cast(dtype).alias(name)
            for name, dtype in DIMENSIONS.items()
        ),
        "cost",
        "usual_cost",
        "excess_cost",
        "share_of_jump",
    )


def cost_spike_causes(
    spark: SparkSession,
    data_dir: DataLocation,
    config: CostingConfig = DEFAULT_CONFIG,
    policy: SpikePolicy = SpikePolicy(),
) -> DataFrame:
    """Attribute each daily cost spike to warehouses, users, query tags and statement patterns."""
    costing = Costing.read(spark, data_dir, config)
    queries = costing.queries(
        "warehouse_id", "user_name", "query_tag", pattern=pattern_digest()
    )
    queries = stored(
        queries.select(
            *_ACCOUNT_CURRENCY_KEY, "query_id", "start_time", "query_cost", *DIMENSIONS
        )
    )
    causes = explain_spikes(queries, policy)
    examples = (
        queries.join(causes, "pattern", "semi").groupBy("pattern").agg(example_query())
    )
    return with_pattern_texts(causes, examples, costing.history)
