"""Wasted spend from failed queries, retries and repeated reads.

Statements are matched on the ``digest`` produced by ``text_digest`` to avoid shuffling query text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.config import DEFAULT_CONFIG, CostingConfig
from costlens.functions.history import has_failed, has_succeeded, ran_on_warehouse
from costlens.functions.numbers import sum_or_zero, sum_columns
from costlens.functions.text import text_digest
from costlens.functions.times import DAY_MS, utc_date
from costlens.operators.joins import lookup, with_share
from costlens.operators.ordered import (
    chunked_lead,
    chunked_lag,
    running_sum,
    with_ordered_columns,
)
from costlens.operators.ranking import top_rows
from costlens.plans.costing import Costing
from costlens.session import checkpoint
from costlens.sources.schemas import ACCOUNT, WAREHOUSE_KEY
from costlens.sources.tables import DataLocation

_SESSION_KEY = (ACCOUNT, "session_id")
_SUBMISSION_ORDER = ("start_time", "query_id")


def failure_totals(queries: DataFrame) -> DataFrame:
    """Return failed query cost per error code, with its share of the account's total cost."""
    latest_message = F.max_by("error_message", F.struct("end_time", "query_id"))
    group_keys = (ACCOUNT, "currency", "error_code")
    return (
        queries.groupBy(*group_keys, has_failed().alias("failed"))
        .agg(
            F.count("*").alias("queries"),
            F.count_distinct(F.when(has_failed(), F.col("user_name"))).alias("users"),
            *sum_columns("query_cost"),
            latest_message.alias("latest_message"),
        )
        .transform(with_share, "cost_share", "query_cost", [ACCOUNT, "currency"])
        .filter("failed")
        .select(
            *group_keys,
            "queries",
            "users",
            "query_cost",
            "cost_share",
            "latest_message",
        )
    )


def failed_query_cost(
    spark: SparkSession, data_dir: DataLocation, config: CostingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Report the cost of failed queries by error code."""
    columns = ("execution_status", "error_code", "error_message", "user_name")
    return failure_totals(Costing.read(spark, data_dir, config).queries(*columns))


def retry_chains(queries: DataFrame) -> DataFrame:
    """Return one row per sequence in which a session immediately retried a failed statement.

    ``queries`` must contain every query in a session, including uncosted ones.
    """
    failed_digest = F.when(has_failed(), F.col("digest"))
    ordered = with_ordered_columns(
        queries.filter(F.col("session_id").isNotNull()).select(
            *_SESSION_KEY,
            *_SUBMISSION_ORDER,
            "digest",
            "execution_status",
            "query_credits",
        ),
        _SESSION_KEY,
        _SUBMISSION_ORDER,
        failed_before=chunked_lag(failed_digest),
        sent_next=chunked_lead(F.col("digest")),
    )
    is_chain_start = ~F.coalesce(
        F.col("failed_before") == F.col("digest"), F.lit(False)
    )
    attempts = ordered.filter(
        ~is_chain_start | (failed_digest == F.col("sent_next"))
    ).select(
        *_SESSION_KEY,
        *_SUBMISSION_ORDER,
        "execution_status",
        "query_credits",
        is_chain_start.alias("opens"),
    )
    chain_id = running_sum(F.col("opens").cast("int"))
    return (
        with_ordered_columns(attempts, _SESSION_KEY, _SUBMISSION_ORDER, chain=chain_id)
        .groupBy(*_SESSION_KEY, "chain")
        .agg(
            F.max(F.when(F.col("opens"), F.col("query_id"))).alias("first_query_id"),
            F.count("*").alias("attempts"),
            F.max_by("execution_status", F.struct(*_SUBMISSION_ORDER)).alias(
                "final_status"
            ),
            sum_or_zero(F.when(has_failed(), F.col("query_credits"))).alias(
                "wasted_credits"
            ),
        )
        .select(
            ACCOUNT,
            "first_query_id",
            "session_id",
            "attempts",
            "final_status",
            "wasted_credits",
        )
    )


def retry_chain_cost(
    spark: SparkSession, data_dir: DataLocation, config: CostingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Report retried statements and the credits consumed by their failed attempts."""
    costing = Costing.read(spark, data_dir, config)
    # Most sessions have no failures and do not need to be sorted.
    failed_sessions = (
        costing.history.filter(has_failed()).select(*_SESSION_KEY).distinct()
    )
    credits = F.when(F.col("uncosted_reason").isNull(), F.col("query_credits"))
    queries = costing.assess(
        "session_id", "execution_status", digest=text_digest("query_text")
    )
    return retry_chains(
        lookup(queries, failed_sessions, _SESSION_KEY, "left_semi").withColumn(
            "query_credits", credits
        )
    )


def read_statement_digest() -> Column:
    """Return the statement digest for a successful SELECT run on a warehouse, otherwise null."""
    is_read = (F.col("query_type") == "SELECT") & has_succeeded() & ran_on_warehouse()
    return F.when(is_read & (F.col("query_text") != ""), text_digest("query_text"))


def _candidate_prior_results(reads: DataFrame) -> DataFrame:
    """Collect the results needed to detect repeated reads into ``answers``, per statement and date.

    A result exists in the 24 hours before a read if and only if the earliest result of the same day
    or the latest of the previous day falls in that window. Two of each are kept, because one may
    be the read itself.
    """
    end_micros = F.col("ended")
    is_prior_day = F.col("is_carried")
    candidates = reads.select(
        ACCOUNT,
        "digest",
        "query_id",
        "end_time",
        F.unix_micros("end_time").alias("ended"),
        F.explode(F.lit([False, True])).alias("is_carried"),
    ).withColumn("date", utc_date("end_time") + is_prior_day.cast("int"))
    sort_key = F.when(is_prior_day, -end_micros).otherwise(end_micros)
    return (
        top_rows(candidates, [ACCOUNT, "digest", "date", "is_carried"], [sort_key], 2)
        .groupBy(ACCOUNT, "digest", "date")
        .agg(F.collect_list(F.struct("query_id", "ended")).alias("answers"))
    )


def repeated_reads(queries: DataFrame) -> DataFrame:
    """Aggregate reads repeating a statement completed in the prior 24 hours, by warehouse and day.

    ``queries`` must have a ``digest`` column produced by :func:`read_statement_digest`.
    """
    reads = checkpoint(
        queries.filter(F.col("digest").isNotNull()).select(
            *WAREHOUSE_KEY,
            "query_id",
            "digest",
            "start_time",
            "end_time",
            "compute_credits",
        )
    )

    def is_recent_prior_result(result: Column) -> Column:
        age_micros = F.unix_micros("start_time") - result["ended"]
        return age_micros.between(1, DAY_MS * 1000) & (
            result["query_id"] != F.col("query_id")
        )

    dated_reads = reads.withColumn("date", utc_date("start_time"))
    repeat_credits = F.when(F.col("is_repeat"), F.col("compute_credits"))
    return (
        lookup(
            dated_reads, _candidate_prior_results(reads), [ACCOUNT, "digest", "date"]
        )
        .withColumn("is_repeat", F.exists("answers", is_recent_prior_result))
        .groupBy(*WAREHOUSE_KEY, "date")
        .agg(
            F.count("*").alias("reads"),
            F.count_if("is_repeat").alias("repeats"),
            sum_or_zero(repeat_credits).alias("repeat_credits"),
        )
    )


def repeated_query_cost(
    spark: SparkSession, data_dir: DataLocation, config: CostingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Report the compute credits spent on reads repeated within 24 hours."""
    costing = Costing.read(spark, data_dir, config)
    return repeated_reads(
        costing.queries("warehouse_id", digest=read_statement_digest())
    )
