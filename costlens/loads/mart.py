"""A small daily cost mart for dashboards that reads its source only through the catalog."""

from __future__ import annotations

import uuid
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.config import DEFAULT_CONFIG, CostingConfig
from costlens.functions.numbers import sum_columns
from costlens.functions.sql import quote_identifier
from costlens.functions.times import ONE_DAY, date_range, utc_date, within_dates
from costlens.loads.replay import (
    Schedule,
    default_backfill_window,
    open_store,
    schedule_or_default,
    replay_loads,
)
from costlens.loads.restate import backfill
from costlens.loads.store import CostStore
from costlens.loads.upkeep import END_DATE_KEY
from costlens.operators.joins import broadcast_if_small
from costlens.plans.costing import Costing
from costlens.sinks.batch_table import BatchTable
from costlens.sources.schemas import (
    ACCOUNT,
    DATE,
    DOUBLE,
    INTEGER,
    LONG,
    STRING,
    build_schema,
)
from costlens.sources.tables import BillingInputs, DataLocation

_MART_SCHEMA = build_schema(
    account_locator=STRING,
    end_date=DATE,
    warehouse_id=LONG,
    currency=STRING,
    queries=LONG,
    users=LONG,
    query_credits=DOUBLE,
    query_cost=DOUBLE,
    refreshed_in=INTEGER,
)


def appended_days(store: CostStore) -> DataFrame:
    """Return the distinct account and ``end_date`` pairs appended by the last load of ``store``."""
    appended_df = store.enriched.last_batch()
    return appended_df.select(
        ACCOUNT, utc_date("end_time").alias("end_date")
    ).distinct()


class DailyCosts:
    """Totals per account, end date, warehouse and currency for the enriched table ``source``.

    The totals are stored at ``path`` and exposed as ``<source>_daily``. A refresh reads only the
    source files for the affected dates and sets ``refreshed_in`` to ``refresh_id`` on the rows it
    replaces.
    """

    def __init__(self, spark: SparkSession, path: str, source: str) -> None:
        self.spark = spark
        self.source = quote_identifier(f"{source}_by_date")
        self.table = BatchTable(
            spark, path, _MART_SCHEMA, "end_date", monthly=True, name=f"{source}_daily"
        )

    def refresh(self, keys_df: DataFrame, refresh_id: int) -> None:
        """Recompute and upsert the totals for the account and ``end_date`` pairs in ``keys_df``."""
        keys_df = broadcast_if_small(keys_df)
        source_df = self._read(self.table.days_of(keys_df)).join(
            keys_df, END_DATE_KEY, "semi"
        )
        self.table.upsert(
            keys_df, self._summarised(source_df, refresh_id), uuid.uuid4().hex
        )

    def refresh_range(self, start: date, end: date, refresh_id: int) -> None:
        """Overwrite all totals in ``[start, end)``, including days that no longer have any rows."""
        days = date_range(start, end - ONE_DAY)
        retained_df = self.table.read(days).filter(
            ~within_dates("end_date", [(start, end - ONE_DAY)])
        )
        recomputed_df = self._summarised(self._read(days), refresh_id)
        self.table.replace(
            days, retained_df.unionByName(recomputed_df), uuid.uuid4().hex
        )

    def _read(self, days: Collection[date]) -> DataFrame:
        return self.spark.table(self.source).filter(
            within_dates("end_date", zip(days, days))
        )

    @staticmethod
    def _summarised(df: DataFrame, refresh_id: int) -> DataFrame:
        return df.groupBy(*END_DATE_KEY, "warehouse_id", "currency").agg(
            F.count("*").alias("queries"),
            F.count_distinct("user_name").alias("users"),
            *sum_columns("query_credits", "query_cost"),
            F.lit(refresh_id).alias("refreshed_in"),
        )


def daily_cost_mart(
    spark: SparkSession,
    data_dir: DataLocation,
    config: CostingConfig = DEFAULT_CONFIG,
    schedule: Schedule | None = None,
    target: str | None = None,
    name: str | None = None,
) -> DataFrame:
    """Refresh the daily totals after each scheduled load and after a backfill, and return them."""
    inputs = BillingInputs.read(spark, data_dir)
    schedule = schedule_or_default(schedule, config)
    store = open_store(spark, target, name or f"enriched_{uuid.uuid4().hex}")
    mart = DailyCosts(spark, f"{store.path}/daily", store.name)
    for refresh_id, load in enumerate(schedule, 1):
        mart.refresh(
            appended_days(replay_loads(inputs, store, config, [load])), refresh_id
        )
    backfill_window = default_backfill_window(schedule[0])
    backfill(Costing.of(inputs, config), store, *backfill_window)
    # Run twice to simulate a scheduler retry.
    for _ in range(2):
        mart.refresh_range(*backfill_window, len(schedule) + 1)
    return spark.table(quote_identifier(mart.table.name))
