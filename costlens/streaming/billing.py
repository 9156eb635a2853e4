"""Live billing views computed from the metering stream alone."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from costlens.config import CostingConfig
from costlens.functions.numbers import TOLERANCE, sum_columns
from costlens.functions.times import utc_month
from costlens.plans.metering import daily_credits
from costlens.session import checkpoint, overridden
from costlens.sources.schemas import (
    ACCOUNT_DAY_KEY,
    DATE,
    DOUBLE,
    INTEGER,
    LONG,
    STRING,
    TIMESTAMP,
    WAREHOUSE_KEY,
    build_schema,
)
from costlens.streaming.job import StreamJob

DEFAULT_QUOTAS = (10, 100, 1000)
_STATE_PARTITIONS = 4

_DAY_SCHEMA = build_schema(
    account_locator=STRING,
    date=DATE,
    compute_credits=DOUBLE,
    cloud_services_credits=DOUBLE,
    billable_credits=DOUBLE,
    metered_through=TIMESTAMP,
)
_HOUR_SCHEMA = build_schema(
    account_locator=STRING,
    warehouse_id=LONG,
    month=DATE,
    start_time=TIMESTAMP,
    credits=DOUBLE,
)
_ALERT_SCHEMA = build_schema(
    account_locator=STRING,
    warehouse_id=LONG,
    month=DATE,
    quota=INTEGER,
    reached_at=TIMESTAMP,
    credits=DOUBLE,
)
_WAREHOUSE_MONTH_KEY = (*WAREHOUSE_KEY, "month")


class BillableCloudServices(StreamJob):
    """Keeps each account's daily billable cloud services. Its state is a row per account-day."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str, config: CostingConfig) -> None:
        super().__init__(spark, path, config)
        self.result = self.table("days", _DAY_SCHEMA, "date", monthly=True)

    def start(self, *arrivals: DataFrame, **trigger: Any) -> StreamingQuery:
        # A stream copies the session config at startup and keeps a state store per shuffle
        # partition. The session's count is sized for the history and far too high for this state.
        with overridden(self.spark, "spark.sql.shuffle.partitions", _STATE_PARTITIONS):
            return super().start(*arrivals, **trigger)

    def prepare(self, metering: DataFrame) -> DataFrame:
        return daily_credits(metering, self.config)

    def absorb(self, batch_df: DataFrame, batch_label: str) -> None:
        # State is only saved when the batch is evaluated, so materialize it once even on a replay.
        updates_df = checkpoint(batch_df)
        self.result.upsert(updates_df.select(*ACCOUNT_DAY_KEY), updates_df, batch_label)


def _sum_hourly_credits(hourly_df: DataFrame) -> DataFrame:
    return hourly_df.groupBy(*_WAREHOUSE_MONTH_KEY, "start_time").agg(
        *sum_columns("credits")
    )


def find_reached_quotas(hourly_df: DataFrame, quotas: Sequence[int]) -> DataFrame:
    """Find the first hour at which each warehouse's month-to-date ``credits`` reach each quota."""
    cumulative_window = Window.partitionBy(*_WAREHOUSE_MONTH_KEY).orderBy("start_time")
    return (
        _sum_hourly_credits(hourly_df)
        .withColumn("credits", F.sum("credits").over(cumulative_window))
        .withColumn("quota", F.explode(F.lit(list(quotas))))
        .filter(F.col("credits") >= F.col("quota") - TOLERANCE)
        .groupBy(*_WAREHOUSE_MONTH_KEY, "quota")
        .agg(
            F.min("start_time").alias("reached_at"),
            F.min_by("credits", "start_time").alias("credits"),
        )
    )


class CreditAlerts(StreamJob):
    """Maintains one alert per warehouse, month and compute quota reached.

    Late data can change an alert's ``reached_at``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        config: CostingConfig,
        quotas: Sequence[int] = DEFAULT_QUOTAS,
    ) -> None:
        super().__init__(spark, path, config)
        self.quotas = quotas
        self.hours = self.table("hours", _HOUR_SCHEMA, "month")
        self.result = self.table("alerts", _ALERT_SCHEMA, "month")

    def prepare(self, metering: DataFrame) -> DataFrame:
        return metering.filter(F.col("warehouse_id").isNotNull()).select(
            *WAREHOUSE_KEY,
            utc_month("start_time").alias("month"),
            "start_time",
            F.col("credits_used_compute").alias("credits"),
        )

    def absorb(self, batch_df: DataFrame, batch_label: str) -> None:
        self.hours.append(_sum_hourly_credits(batch_df), batch_label)
        affected_keys_df = (
            self.hours.last_batch().select(*_WAREHOUSE_MONTH_KEY).distinct()
        )
        affected_months_df = self.hours.read(self.hours.last_periods())
        hourly_df = affected_months_df.join(
            affected_keys_df, list(_WAREHOUSE_MONTH_KEY), "left_semi"
        )
        self.result.upsert(
            affected_keys_df, find_reached_quotas(hourly_df, self.quotas), batch_label
        )
