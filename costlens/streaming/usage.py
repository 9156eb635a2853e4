"""Streaming aggregates of warehouse usage and user sessions, built from query history alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costlens.config import CostingConfig
from costlens.functions.numbers import sum_columns
from costlens.functions.times import MINUTE_MS, ONE_DAY, hour_start
from costlens.operators.intervals import split_by_hour
from costlens.operators.joins import union_by_name
from costlens.sources.schemas import (
    ACCOUNT,
    DOUBLE,
    LONG,
    QUERY_KEY,
    STRING,
    TIMESTAMP,
    WAREHOUSE_KEY,
    build_schema,
)
from costlens.streaming.job import StreamJob, append_new_queries
from costlens.warehouses.activity import to_run_intervals

_QUERY_KEY_FIELDS = dict.fromkeys(QUERY_KEY, STRING)
_RUN_SCHEMA = build_schema(
    **_QUERY_KEY_FIELDS,
    warehouse_id=LONG,
    start_time=TIMESTAMP,
    start_ms=LONG,
    end_ms=LONG,
    first_hour=LONG,
    last_hour=LONG,
)
_HOUR_SCHEMA = build_schema(
    account_locator=STRING,
    warehouse_id=LONG,
    hour_start=TIMESTAMP,
    queries=LONG,
    run_ms=LONG,
)
_SUBMISSION_SCHEMA = build_schema(
    **_QUERY_KEY_FIELDS,
    user_name=STRING,
    start_time=TIMESTAMP,
    execution_time=LONG,
    credits_used_cloud_services=DOUBLE,
)
_SESSION_SCHEMA = build_schema(
    account_locator=STRING,
    user_name=STRING,
    first_start=TIMESTAMP,
    last_start=TIMESTAMP,
    queries=LONG,
    execution_ms=LONG,
    reported_credits=DOUBLE,
)
_USER_KEY = (ACCOUNT, "user_name")
# A longer gap between consecutive query start times ends the session.
_SESSION_GAP_MICROS = 30 * MINUTE_MS * 1000


class HourlyRuntime(StreamJob):
    """Maintains query count and runtime per warehouse-hour without waiting for metering."""

    def __init__(self, spark: SparkSession, path: str, config: CostingConfig) -> None:
        super().__init__(spark, path, config)
        self.seen = self.table("runs", _RUN_SCHEMA, "start_time")
        self.result = self.table("hours", _HOUR_SCHEMA, "hour_start")

    def prepare(self, history: DataFrame) -> DataFrame:
        return to_run_intervals(history).select(*_RUN_SCHEMA.names)

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        append_new_queries(self.seen, batch_df, label)
        new_slices = split_by_hour(self.seen.last_batch()).select(
            *WAREHOUSE_KEY,
            hour_start(F.col("hour")).alias("hour_start"),
            F.lit(1).alias("queries"),
            F.col("slice_ms").alias("run_ms"),
        )
        affected_days = self.result.days_of(new_slices)
        by_hour = union_by_name([self.result.read(affected_days), new_slices]).groupBy(
            *WAREHOUSE_KEY, "hour_start"
        )
        self.result.replace(
            affected_days, by_hour.agg(*sum_columns("queries", "run_ms")), label
        )


def _merge_sessions(partial_sessions: DataFrame, group_id: Column) -> DataFrame:
    return (
        partial_sessions.withColumn("group", group_id)
        .groupBy(*_USER_KEY, "group")
        .agg(
            F.min("first_start").alias("first_start"),
            F.max("last_start").alias("last_start"),
            *sum_columns("queries", "execution_ms", "reported_credits"),
        )
        .drop("group")
    )


def update_sessions(sessions: DataFrame, queries: DataFrame) -> DataFrame:
    """Add new ``queries`` to ``sessions``, extending, merging or creating sessions as needed."""
    single_query_sessions = queries.select(
        *_USER_KEY,
        F.col("start_time").alias("first_start"),
        F.col("start_time").alias("last_start"),
        F.lit(1).alias("queries"),
        F.col("execution_time").alias("execution_ms"),
        F.col("credits_used_cloud_services").alias("reported_credits"),
    )
    # Queries in a time bucket as wide as the session gap always share a session. Pre-aggregating
    # by bucket leaves at most 48 rows per user and day for the window to sort.
    buckets = _merge_sessions(
        single_query_sessions,
        F.floor(F.unix_micros("first_start") / _SESSION_GAP_MICROS),
    )

    user_window = Window.partitionBy(*_USER_KEY).orderBy("first_start")
    prev_last_start = F.max("last_start").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (
        F.unix_micros("first_start") - F.unix_micros(prev_last_start)
        > _SESSION_GAP_MICROS
    )
    partial_sessions = union_by_name([sessions, buckets]).withColumn(
        "opens", is_new_session
    )
    return _merge_sessions(partial_sessions, F.count_if("opens").over(user_window))


class UserActivity(StreamJob):
    """Maintains user sessions: sequences of queries that start at most 30 minutes apart."""

    def __init__(self, spark: SparkSession, path: str, config: CostingConfig) -> None:
        super().__init__(spark, path, config)
        self.seen = self.table("queries", _SUBMISSION_SCHEMA, "start_time")
        self.result = self.table("bursts", _SESSION_SCHEMA, "last_start", monthly=True)

    def prepare(self, history: DataFrame) -> DataFrame:
        return history.filter(F.col("user_name").isNotNull()).select(
            *_SUBMISSION_SCHEMA.names
        )

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        append_new_queries(self.seen, batch_df, label)
        new_days = self.seen.last_periods()
        if not new_days:
            return
        # Sessions that ended more than one session gap before the earliest new query cannot change.
        start_date = min(new_days) - ONE_DAY
        affected_periods = [
            start_date,
            *(month for month in self.result.periods() if month > start_date),
        ]
        sessions = update_sessions(
            self.result.read(affected_periods), self.seen.last_batch()
        )
        self.result.replace(affected_periods, sessions, label)
