"""Roll up expired queries into monthly totals to bound the size of the enriched table.

A single commit removes the rows, references their totals and preserves their accounts' watermarks.
Each query is therefore counted exactly once even if expiry is interrupted, and no later load,
upsert or backfill reinserts it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.config import DEFAULT_CONFIG, CostingConfig
from costlens.functions.numbers import sum_columns
from costlens.functions.times import ONE_DAY, utc_month
from costlens.loads.incremental import (
    read_expired_watermarks,
    merge_watermarks,
    serialize_watermarks,
    read_watermarks,
    require_no_unfinished_load,
)
from costlens.loads.replay import (
    Schedule,
    open_store,
    schedule_or_default,
    replay_loads,
    with_last_load_retried,
)
from costlens.loads.store import CostStore
from costlens.operators.bounded import collect_max_timestamps
from costlens.operators.joins import union_by_name
from costlens.sinks.batch_table import BatchTable
from costlens.sources.schemas import (
    ACCOUNT,
    DATE,
    DOUBLE,
    LONG,
    STRING,
    TIMESTAMP,
    build_schema,
)
from costlens.sources.tables import BillingInputs, DataLocation

_GROUP_KEY = (ACCOUNT, "month", "warehouse_id", "currency")
_MEASURES = {
    "queries": LONG,
    "last_end": TIMESTAMP,
    "query_credits": DOUBLE,
    "query_cost": DOUBLE,
}
_TOTALS_SCHEMA = build_schema(
    account_locator=STRING, month=DATE, warehouse_id=LONG, currency=STRING, **_MEASURES
)


def _to_totals_schema(enriched: DataFrame) -> DataFrame:
    derived_columns = {
        "month": utc_month("start_time"),
        "queries": F.lit(1),
        "last_end": F.col("end_time"),
    }
    return enriched.withColumns(derived_columns).select(*_TOTALS_SCHEMA.names)


def _aggregate_totals(partial_totals: DataFrame, *extra_keys: str) -> DataFrame:
    return partial_totals.groupBy(*_GROUP_KEY, *extra_keys).agg(
        *sum_columns("queries"),
        F.max("last_end").alias("last_end"),
        *sum_columns("query_credits", "query_cost"),
    )


def expired_totals(store: CostStore) -> BatchTable:
    """Return the table of expired query totals by account, start month, warehouse and currency."""
    table = store.table("expired", _TOTALS_SCHEMA, "month")
    table.follow(store.enriched, "expired", replace=True)
    return table


def expire(store: CostStore, as_of: date, keep_days: int) -> list[str]:
    """Roll up queries that ended more than ``keep_days`` before ``as_of`` into the monthly totals.

    Reads only the expiring partitions and the totals for their months; retained rows are not
    rewritten. Unused files are deleted only if this ``store`` instance wrote them. Returns the
    unused directories left by earlier jobs.
    """
    if keep_days < 0:
        raise ValueError("keep_days must not be negative")
    require_no_unfinished_load(store)
    table = store.enriched
    totals = expired_totals(store)
    cutoff = as_of - keep_days * ONE_DAY
    if expiring_days := [day for day in table.periods() if day < cutoff]:
        expiring = _to_totals_schema(table.read(expiring_days))
        batch = totals.stage(
            _aggregate_totals(
                union_by_name([totals.read(totals.days_of(expiring)), expiring])
            )
        )
        max_end_times = collect_max_timestamps(
            totals.staged(batch), ACCOUNT, "last_end"
        )
        persistent_metadata = {
            "expired": batch,
            "expired_marks": serialize_watermarks(
                merge_watermarks(read_expired_watermarks(store), max_end_times)
            ),
            "kept_since": str(max(cutoff, store.kept_since())),
        }
        metadata = {
            key: value for key, value in table.commit.note.items() if key != "run"
        }
        metadata["marks"] = serialize_watermarks(read_watermarks(store))
        table.adopt(None, batch, expiring_days, persistent_metadata, **metadata)
        totals.follow(table, "expired", replace=True)
        table.remove_own_leftovers()
    return table.unused_folders()


def monthly_totals(store: CostStore) -> DataFrame:
    """Return the monthly totals of all queries ever loaded, split by ``is_expired``."""
    expired = expired_totals(store).read().withColumn("is_expired", F.lit(True))
    retained = _to_totals_schema(store.read()).withColumn("is_expired", F.lit(False))
    return _aggregate_totals(union_by_name([expired, retained]), "is_expired")


def enriched_retention(
    spark: SparkSession,
    data_dir: DataLocation,
    config: CostingConfig = DEFAULT_CONFIG,
    schedule: Schedule | None = None,
    target: str | None = None,
    keep_days: int = 7,
) -> DataFrame:
    """Apply retention after each scheduled load and return totals for expired and retained queries."""
    inputs = BillingInputs.read(spark, data_dir)
    store = open_store(spark, target)
    for load in with_last_load_retried(schedule_or_default(schedule, config)):
        expire(replay_loads(inputs, store, config, [load]), load.as_of, keep_days)
    return monthly_totals(store)
