"""Process newly arrived data and publish a change data feed for the enriched table.

A downstream replica that applies the feed's runs in order ends up with the same rows as the table.
The table, its cursor and the feed update atomically: an interrupted run updates all three or none.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, date, datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.config import DEFAULT_CONFIG, CostingConfig
from costlens.functions.numbers import TOLERANCE
from costlens.loads.arrivals import IncrementalInputs, IngestCursor, LoadedKeyIndex
from costlens.loads.incremental import read_watermarks
from costlens.loads.replay import (
    Schedule,
    nightly_schedule,
    open_store,
    with_last_load_retried,
)
from costlens.loads.restate import Restatement
from costlens.loads.store import CostStore
from costlens.operators.bounded import small_table
from costlens.plans.enriched import COST_COLUMNS
from costlens.sources.schemas import (
    ACCOUNT,
    BOOLEAN,
    DATE,
    DOUBLE,
    INTEGER,
    STRING,
    TIMESTAMP,
    build_schema,
)
from costlens.sources.tables import BillingInputs, DataLocation

_PUBLISHED_COLUMN_TYPES = {
    "query_credits": DOUBLE,
    "query_cost": DOUBLE,
    "currency": STRING,
}
_FEED_SCHEMA = build_schema(
    run=INTEGER,
    as_of=DATE,
    account_locator=STRING,
    query_id=STRING,
    change=STRING,
    is_late=BOOLEAN,
    **{
        f"{prefix}_{name}": data_type
        for name, data_type in _PUBLISHED_COLUMN_TYPES.items()
        for prefix in ("old", "new")
    },
)


def _has_amount_changed(amount: str) -> Column:
    new = F.col(amount)
    old = F.col(f"stored.{amount}")
    return ~new.eqNullSafe(old) & F.coalesce(F.abs(new - old) > TOLERANCE, F.lit(True))


def _build_feed_entries(
    changed_df: DataFrame, watermarks: Mapping[str, datetime]
) -> DataFrame:
    """Convert changed queries to feed entries, dropping updates with no cost or currency change."""
    has_currency_changed = ~F.col("currency").eqNullSafe(F.col("stored.currency"))
    is_insert = F.col("change") == "inserted"
    change_type = (
        F.when(is_insert, "insert")
        .when(F.col("change") == "removed", "delete")
        .when(
            reduce(or_, map(_has_amount_changed, COST_COLUMNS), has_currency_changed),
            "update",
        )
    )
    columns = {
        "change": change_type,
        "is_late": is_insert & (F.col("end_time") <= F.col("mark")).eqNullSafe(True),
        **{f"old_{name}": F.col(f"stored.{name}") for name in _PUBLISHED_COLUMN_TYPES},
        **{f"new_{name}": F.col(name) for name in _PUBLISHED_COLUMN_TYPES},
    }
    schema = build_schema(account_locator=STRING, mark=TIMESTAMP)
    watermarks_df = F.broadcast(
        small_table(changed_df.sparkSession, watermarks.items(), schema)
    )
    return (
        changed_df.join(watermarks_df, ACCOUNT, "left")
        .withColumns(columns)
        .dropna(subset="change")
    )


class ChangeFeed:
    """Keeps the enriched table of ``store`` equal to a full recompute and publishes its changes.

    Attributes:
        changes: One row per ``run`` and query that was inserted, deleted, or updated by more than
            1e-6. An insert ``is_late`` if it ends at or before its account's previous watermark.
    """

    def __init__(self, store: CostStore) -> None:
        self.store = store
        self.loaded = LoadedKeyIndex(store)
        self.changes = store.table("changes", _FEED_SCHEMA, "as_of")
        self.changes.follow(store.enriched, "changes")

    def advance(
        self,
        inputs: BillingInputs,
        config: CostingConfig,
        seen_at: datetime | None = None,
    ) -> DataFrame:
        """Process the data available at ``seen_at`` (default: now) and return the published changes.

        Only days affected by new rows, new prices or a later as-of date are read and costed.
        All days are recomputed if another job has written to the table or the config has changed.
        """
        config = config.on(config.as_of)
        table = self.store.enriched
        self.changes.follow(table, "changes")
        previous_cursor = self._cursor(config, seen_at)
        incremental_inputs = IncrementalInputs(
            inputs.visible_at(seen_at), config, previous_cursor or IngestCursor()
        )
        if previous_cursor:
            days, accounts = incremental_inputs.affected(self.loaded)
        else:
            days = {*incremental_inputs.spans.first_days, *table.periods()}
            accounts = None
        costing = incremental_inputs.costing(days)
        restatement = Restatement.of(
            costing, incremental_inputs.spans, days, accounts, self.store
        )

        watermarks = read_watermarks(self.store)
        audit_columns = {
            "run": F.lit(table.commit.number + 1),
            "as_of": F.lit(config.as_of),
        }
        entries_df = _build_feed_entries(restatement.changed, watermarks).withColumns(
            audit_columns
        )
        # All entries in a run share one date, so no repartitioning is needed.
        batch_id = self.changes.stage(entries_df, regroup=False)
        commit_metadata = {
            "cursor": incremental_inputs.after.to_note(),
            "rules": _config_fingerprint(config),
        }
        rewritten_days = restatement.apply(
            {"changes": batch_id}, watermarks, **commit_metadata
        )
        self.changes.follow(table, "changes")
        self.loaded.rebuild(rewritten_days)
        return self.changes.staged(batch_id)

    def _cursor(
        self, config: CostingConfig, seen_at: datetime | None
    ) -> IngestCursor | None:
        """Return the stored cursor, or ``None`` if this run cannot resume from it."""
        commit_metadata = self.store.enriched.commit.note
        if commit_metadata.get("rules") != _config_fingerprint(config):
            return None
        cursor = IngestCursor.from_note(commit_metadata["cursor"])
        seen_at = seen_at and seen_at.replace(tzinfo=seen_at.tzinfo or UTC)
        is_before_cursor = seen_at and any(
            seen_at < position for position in cursor.reached.values()
        )
        return None if is_before_cursor or config.as_of < cursor.as_of else cursor


def _config_fingerprint(config: CostingConfig) -> str:
    return repr(config.on(date.max))


def enriched_change_feed(
    spark: SparkSession,
    data_dir: DataLocation,
    config: CostingConfig = DEFAULT_CONFIG,
    schedule: Schedule | None = None,
    target: str | None = None,
) -> DataFrame:
    """Advance the feed for each scheduled run (default: three nightly runs) and return it."""
    inputs = BillingInputs.read(spark, data_dir)
    feed = ChangeFeed(open_store(spark, target))
    for run in with_last_load_retried(
        nightly_schedule(config.as_of) if schedule is None else schedule
    ):
        feed.advance(inputs, config.on(run.as_of), run.seen_at)
    return feed.changes.read().drop("run")
