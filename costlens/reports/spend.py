"""Query cost breakdowns by day, session, statement pattern and individual query."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costlens.config import DEFAULT_CONFIG, CostingConfig
from costlens.functions.numbers import round_for_comparison, sum_or_zero, sum_columns
from costlens.functions.times import utc_date
from costlens.operators.joins import broadcast_if_small
from costlens.operators.ordered import (
    group_size,
    chunked_row_number,
    with_ordered_columns,
)
from costlens.operators.ranking import top_rows
from costlens.operators.series import fill_gaps_with_zeros
from costlens.plans.costing import Costing
from costlens.reports.patterns import (
    example_query,
    pattern_digest,
    with_pattern,
    with_pattern_texts,
)
from costlens.session import stored
from costlens.sources.schemas import ACCOUNT, QUERY_KEY
from costlens.sources.tables import DataLocation

_ACCOUNT_CURRENCY_KEY = (ACCOUNT, "currency")


def daily_spend(queries: DataFrame) -> DataFrame:
    """Return gap-filled daily, rolling 7-day and month-to-date cost per account and currency."""
    daily_totals = queries.groupBy(
        *_ACCOUNT_CURRENCY_KEY, utc_date("start_time").alias("date")
    ).agg(F.count("*").alias("queries"), sum_or_zero("query_cost").alias("day_cost"))
    week_window = (
        Window.partitionBy(*_ACCOUNT_CURRENCY_KEY)
        .orderBy("date")
        .rowsBetween(-6, Window.currentRow)
    )
    month_window = Window.partitionBy(
        *_ACCOUNT_CURRENCY_KEY, F.trunc("date", "month")
    ).orderBy("date")
    return fill_gaps_with_zeros(
        daily_totals, _ACCOUNT_CURRENCY_KEY, "date", ["queries", "day_cost"]
    ).select(
        *daily_totals.columns,
        F.sum("day_cost").over(week_window).alias("cost_7d"),
        F.sum("day_cost").over(month_window).alias("month_to_date_cost"),
    )


def rolling_daily_spend(
    spark: SparkSession, data_dir: DataLocation, config: CostingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Report each account's daily cost with rolling 7-day and month-to-date totals."""
    return daily_spend(Costing.read(spark, data_dir, config).queries())


def session_totals(queries: DataFrame) -> DataFrame:
    """Return the time range, total cost and most expensive query of each client session."""
    cost_desc_key = F.struct(
        F.isnull("query_cost"), -round_for_comparison("query_cost"), "query_id"
    )
    return (
        queries.filter(F.col("session_id").isNotNull())
        .groupBy(ACCOUNT, "session_id", "currency")
        .agg(
            F.min("start_time").alias("first_start"),
            F.max("end_time").alias("last_end"),
            F.count("*").alias("queries"),
            F.count_if("ran_on_warehouse").alias("warehouse_queries"),
            *sum_columns("query_cost"),
            F.min(cost_desc_key)["query_id"].alias("costliest_query_id"),
        )
    )


def session_cost(
    spark: SparkSession, data_dir: DataLocation, config: CostingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Report each client session's total cost and most expensive query."""
    return session_totals(Costing.read(spark, data_dir, config).queries("session_id"))


def costliest_per_day(queries: DataFrame, history: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` queries by cost per account, currency and day.

    Queries are ranked without their text, which is joined from ``history`` for the top rows only.
    """
    partition_keys = (*_ACCOUNT_CURRENCY_KEY, "date")
    priced = queries.filter(F.col("query_cost").isNotNull()).select(
        *QUERY_KEY, "currency", utc_date("start_time").alias("date"), "query_cost"
    )
    top_queries = top_rows(
        priced,
        partition_keys,
        [round_for_comparison("query_cost").desc(), "query_id"],
        count,
    )
    detail_columns = ("user_name", "warehouse_name", "query_text")
    return (
        history.select(*QUERY_KEY, *detail_columns)
        .join(broadcast_if_small(top_queries), list(QUERY_KEY))
        .select(*partition_keys, "position", "query_id", *detail_columns, "query_cost")
        .distinct()
    )


def top_costly_queries(
    spark: SparkSession,
    data_dir: DataLocation,
    config: CostingConfig = DEFAULT_CONFIG,
    count: int = 10,
) -> DataFrame:
    """List each account's most expensive queries per day."""
    costing = Costing.read(spark, data_dir, config)
    return costliest_per_day(costing.queries(), costing.history, count)


def cost_bands(queries: DataFrame) -> DataFrame:
    """Sum query cost by currency and percentile band, from most to least expensive."""
    # The tie-breaker avoids skew by spreading many equal costs, such as zeros, across tasks.
    priced = queries.filter(F.col("query_cost").isNotNull()).select(
        "currency",
        (-F.col("query_cost")).alias("negated_cost"),
        F.hash(*QUERY_KEY).alias("tie_breaker"),
    )
    ranked = with_ordered_columns(
        priced,
        ["currency"],
        ["negated_cost", "tie_breaker"],
        rank=chunked_row_number(),
        n=group_size(),
    )
    currency_window = Window.partitionBy("currency")
    cumulative_share = F.try_divide(
        F.sum("band_cost").over(currency_window.orderBy("band")),
        F.sum("band_cost").over(currency_window),
    )
    return (
        ranked.groupBy(
            "currency", F.expr("int((100 * rank + n - 1) div n)").alias("band")
        )
        .agg(
            F.count("*").alias("queries"),
            F.sum(-F.col("negated_cost")).alias("band_cost"),
        )
        .withColumn("cumulative_share", cumulative_share)
    )


def cost_concentration(
    spark: SparkSession, data_dir: DataLocation, config: CostingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Report the cumulative share of cost from the top 1% of queries, the top 2% and so on."""
    return cost_bands(Costing.read(spark, data_dir, config).queries())


def pattern_totals(queries: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate query count, distinct users, credits and ``extra_aggs`` by account and pattern."""
    grouped = with_pattern(queries).groupBy(ACCOUNT, "pattern")
    return grouped.agg(
        F.count("*").alias("queries"),
        F.count_distinct("user_name").alias("users"),
        *sum_columns("query_credits"),
        *extra_aggs,
    )


def query_pattern_cost(
    spark: SparkSession, data_dir: DataLocation, config: CostingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Sum credits by statement pattern to surface cheap but very frequent queries."""
    costing = Costing.read(spark, data_dir, config)
    queries = costing.queries("user_name", pattern=pattern_digest())
    report = stored(pattern_totals(queries, example_query()))
    return with_pattern_texts(report.drop("example"), report, costing.history)
