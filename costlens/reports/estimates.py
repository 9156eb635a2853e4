"""Approximate reports that use sketches and sampling, accepting small errors to reduce shuffles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.config import DEFAULT_CONFIG, CostingConfig
from costlens.functions.numbers import TOLERANCE, deterministic_uniform
from costlens.functions.times import utc_date
from costlens.operators.series import explode_trailing_window
from costlens.plans.costing import Costing
from costlens.session import scratch_table
from costlens.sources.schemas import ACCOUNT, ACCOUNT_DAY_KEY, QUERY_KEY
from costlens.sources.tables import DataLocation, deduplicate_queries, read_history

_PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000
# 2^14 registers per HyperLogLog sketch give a standard error below 1%.
_SKETCH_BITS = 14
_STATEMENT_BUCKETS = 2**16


def cost_percentiles(queries: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 cost per account and query type, with rank error up to 0.0005."""
    estimates = F.percentile_approx(
        "query_cost", list(_PERCENTILES.values()), _RANK_ACCURACY
    )
    return (
        queries.filter(F.col("query_cost").isNotNull())
        .groupBy(ACCOUNT, "currency", "query_type")
        .agg(
            F.count("*").alias("queries"),
            *(estimates[index].alias(name) for index, name in enumerate(_PERCENTILES)),
        )
    )


def approx_cost_percentiles(
    spark: SparkSession, data_dir: DataLocation, config: CostingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate the median and tail cost of a query for each account and query type."""
    return cost_percentiles(Costing.read(spark, data_dir, config).queries("query_type"))


def _hll_sketch(column: str) -> Column:
    # Hash values first, because the sketch ignores empty strings as well as nulls.
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), _SKETCH_BITS
    )


def weekly_active_users(history: DataFrame) -> DataFrame:
    """Estimate trailing 7-day distinct users and sessions for each day an account was active.

    Daily HyperLogLog sketches, which are unaffected by duplicate rows, are merged over the window.
    """
    metrics = {"users_7d": "user_name", "sessions_7d": "session_id"}
    daily_sketches = (
        history.groupBy(ACCOUNT, utc_date("start_time").alias("date"))
        .agg(*(_hll_sketch(column).alias(name) for name, column in metrics.items()))
        .withColumn("active_on", F.col("date"))
    )
    return (
        explode_trailing_window(daily_sketches, 7)
        .groupBy(*ACCOUNT_DAY_KEY)
        .agg(
            F.max("active_on").alias("active_on"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in metrics
            ),
        )
        .filter(F.col("active_on") == F.col("date"))
        .drop("active_on")
    )


def approx_active_users(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Estimate each account's distinct users and sessions over a trailing week."""
    return weekly_active_users(read_history(spark, data_dir))


def frequent_statements(history: DataFrame, min_share: float) -> DataFrame:
    """Return exact counts for statements that make up roughly ``min_share`` or more of all queries.

    The first pass counts rows in a fixed number of hash buckets. A frequent statement's bucket must
    meet the threshold, so the second pass shuffles only the rows in those buckets. Only the total
    query count is approximate, with an error of about 1%.
    """
    bucketed = history.filter(F.col("query_text") != "").withColumn(
        "bucket", F.pmod(F.xxhash64("query_text"), F.lit(_STATEMENT_BUCKETS))
    )
    approx_total = F.hll_sketch_estimate(
        F.hll_sketch_agg(F.xxhash64(*QUERY_KEY), _SKETCH_BITS)
    )
    threshold = bucketed.agg(approx_total * min_share).scalar()
    candidates = bucketed.groupBy("bucket").count().filter(F.col("count") >= threshold)
    return (
        deduplicate_queries(
            bucketed.join(F.broadcast(candidates), "bucket", "left_semi"), "query_text"
        )
        .groupBy("query_text")
        .agg(F.count("*").alias("executions"))
        .filter(F.col("executions") >= threshold)
    )


def approx_heavy_statements(
    spark: SparkSession, data_dir: DataLocation, min_share: float = 0.00075
) -> DataFrame:
    """Find the most frequently executed statements (heavy hitters) across the organisation.

    The default includes every statement with at least 0.1% of all queries and none below 0.05%.
    """
    return frequent_statements(read_history(spark, data_dir), min_share)


def sample_by_credits(queries: DataFrame, size: int) -> DataFrame:
    """Sample about ``size`` queries, with inclusion ``probability`` proportional to credits.

    The sum of credits times ``weight`` is an unbiased estimate of total credits. Sampling is
    deterministic by query key, so a rerun selects the same queries.
    """
    credits = F.col("query_credits")
    population, metrics = scratch_table(
        queries.filter(credits > TOLERANCE).select(*QUERY_KEY, credits),
        total=F.sum(credits),
    )
    return (
        population.withColumn(
            "probability", F.least(size * credits / metrics["total"], F.lit(1.0))
        )
        .filter(deterministic_uniform(*QUERY_KEY) < F.col("probability"))
        .withColumn("weight", 1 / F.col("probability"))
    )


def cost_weighted_sample(
    spark: SparkSession,
    data_dir: DataLocation,
    config: CostingConfig = DEFAULT_CONFIG,
    size: int = 500,
) -> DataFrame:
    """Draw an audit sample that favours expensive queries, with weights to estimate the total."""
    return sample_by_credits(Costing.read(spark, data_dir, config).queries(), size)
