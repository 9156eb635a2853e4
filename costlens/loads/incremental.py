"""Incremental load: cost and append the queries that ended after each account's watermark.

An account's watermark is the latest end time already stored. Metered hours are allocated within a
single load, so an hour that spans two loads is allocated twice, and a late-arriving query behind
the watermark is never loaded. :mod:`costlens.loads.restate` corrects both.

A load has three steps and can be interrupted and resumed at any point: it checkpoints its
watermarks, commits its rows, and commits its summary, which also clears the checkpoint.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, replace
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.config import CostingConfig
from costlens.functions.sql import any_of
from costlens.functions.times import (
    EPOCH,
    add_micros,
    timestamp_literal,
    local_midnight,
    overlapping_days,
    within_days,
)
from costlens.loads.rejects import quarantine_invalid_queries
from costlens.loads.store import CostStore
from costlens.operators.bounded import (
    collect_bounded,
    collect_max_timestamps,
    small_table,
)
from costlens.plans.costing import Costing, ended_spans
from costlens.sources.schemas import ACCOUNT, STRING, TIMESTAMP, build_schema
from costlens.sources.tables import BillingInputs, filter_by_accounts


def serialize_watermarks(watermarks: Mapping[str, datetime]) -> dict[str, str]:
    """Convert per-account watermarks to ISO 8601 strings for commit metadata."""
    return {account: watermark.isoformat() for account, watermark in watermarks.items()}


def deserialize_watermarks(serialized: Mapping[str, str]) -> dict[str, datetime]:
    """Parse the output of :func:`serialize_watermarks`."""
    return {
        account: datetime.fromisoformat(watermark)
        for account, watermark in serialized.items()
    }


def merge_watermarks(
    left: Mapping[str, datetime], right: Mapping[str, datetime]
) -> dict[str, datetime]:
    """Merge two mappings, keeping the latest watermark for each account."""
    return {
        **left,
        **{
            account: max(watermark, left.get(account, watermark))
            for account, watermark in right.items()
        },
    }


@dataclass(frozen=True)
class LoadRun:
    """The state needed to run or retry one load.

    Attributes:
        run_id: Identifies the commits of this load.
        as_of: Queries that ended before this date are loaded.
        seen_at: If given, rows that became available later are ignored.
        accounts: The accounts to load.
        marks: The watermark of every account that had rows before this load.
    """

    run_id: str
    as_of: date
    seen_at: datetime | None
    accounts: list[str]
    marks: dict[str, datetime]

    @property
    def lower_bounds(self) -> dict[str, datetime]:
        """The exclusive lower bound on query end time for each account."""
        return {account: self.marks.get(account, EPOCH) for account in self.accounts}

    def to_note(self) -> dict[str, Any]:
        """Serialize the run for commit metadata."""
        return {
            "run_id": self.run_id,
            "as_of": self.as_of.isoformat(),
            "seen_at": self.seen_at and self.seen_at.isoformat(),
            "accounts": self.accounts,
            "marks": serialize_watermarks(self.marks),
        }

    @classmethod
    def from_note(cls, serialized: Mapping[str, Any]) -> LoadRun:
        """Deserialize a run from the output of :meth:`to_note`."""
        return cls(
            serialized["run_id"],
            date.fromisoformat(serialized["as_of"]),
            serialized["seen_at"] and datetime.fromisoformat(serialized["seen_at"]),
            serialized["accounts"],
            deserialize_watermarks(serialized["marks"]),
        )


def get_distinct_accounts(df: DataFrame) -> list[str]:
    """Return the sorted distinct accounts in ``df``."""
    return sorted(
        row[ACCOUNT] for row in collect_bounded(df.select(ACCOUNT).distinct())
    )


def read_expired_watermarks(store: CostStore) -> dict[str, datetime]:
    """Return each account's latest end time among the rows removed by retention."""
    return deserialize_watermarks(
        store.enriched.commit.lasting.get("expired_marks", {})
    )


def read_watermarks(store: CostStore) -> dict[str, datetime]:
    """Return each account's latest end time across stored and expired rows."""
    table = store.enriched
    commit_metadata = store.enriched.commit.note
    days = None
    if "marks" in commit_metadata:
        return deserialize_watermarks(commit_metadata["marks"])
    if "run" in commit_metadata:
        # After a load, a watermark is unchanged or comes from the new rows, so read only those days.
        previous_watermarks = LoadRun.from_note(commit_metadata["run"]).marks.values()
        days = [
            *(watermark.date() for watermark in previous_watermarks),
            *table.last_periods(),
        ]
    return merge_watermarks(
        read_expired_watermarks(store),
        collect_max_timestamps(table.read(days), ACCOUNT, "end_time"),
    )


def compute_updated_watermarks(
    store: CostStore,
    previous: Mapping[str, datetime],
    batch_id: str,
    replaced_days: Collection[date] = (),
) -> dict[str, datetime]:
    """Compute the watermarks that apply after the staged batch overwrites ``replaced_days``.

    Other days are read only for accounts that lose all their rows on their watermark date.
    """
    table = store.enriched
    unaffected = {
        account: watermark
        for account, watermark in previous.items()
        if watermark.date() not in replaced_days
    }
    watermarks = merge_watermarks(
        unaffected, collect_max_timestamps(table.staged(batch_id), ACCOUNT, "end_time")
    )
    if regressed_accounts := [
        account
        for account in previous
        if watermarks.get(account, EPOCH).date() < previous[account].date()
    ]:
        remaining_df = filter_by_accounts(
            table.read(set(table.periods()) - set(replaced_days)), regressed_accounts
        )
        watermarks = merge_watermarks(
            watermarks, collect_max_timestamps(remaining_df, ACCOUNT, "end_time")
        )
    return merge_watermarks(read_expired_watermarks(store), watermarks)


def _bounds_table(
    spark: SparkSession, lower_bounds: Mapping[str, datetime]
) -> DataFrame:
    schema = build_schema(account_locator=STRING, lower_bound=TIMESTAMP)
    return small_table(spark, lower_bounds.items(), schema)


def _filter_metering_since(
    metering_df: DataFrame, lower_bounds: Mapping[str, datetime]
) -> DataFrame:
    """Keep metering from the date of each account's bound onward, using predicate pushdown."""
    accounts_by_day = defaultdict(list)
    for account, bound in lower_bounds.items():
        accounts_by_day[bound.date()].append(account)
    end_time = F.col("end_time")
    predicates = (
        F.col(ACCOUNT).isin(accounts) & (end_time >= timestamp_literal(day))
        for day, accounts in accounts_by_day.items()
    )
    return metering_df.filter(any_of(predicates))


def build_costing_after_bounds(
    inputs: BillingInputs, lower_bounds: Mapping[str, datetime], config: CostingConfig
) -> Costing:
    """Build the costing for the given accounts' queries that ended after their lower bound.

    Only days between an account's bound and its latest metered hour are scanned, and metering is
    limited to the days on which those queries ran. An account whose metering has stopped, or that
    has no cloud-services price and so is never costed, does not force every load to read old rows.
    """
    cloud_rates_df = inputs.rate_sheet.filter(
        F.col("service_type") == config.cloud_services.service_type
    )
    lower_bounds = {
        account: lower_bounds[account]
        for account in lower_bounds.keys() & get_distinct_accounts(cloud_rates_df)
    }
    recent_metering_df = _filter_metering_since(inputs.metering_for(), lower_bounds)
    metering_cutoffs = collect_max_timestamps(recent_metering_df, ACCOUNT, "end_time")
    pending_date_ranges = [
        (lower_bounds[account].date(), cutoff.date())
        for account, cutoff in metering_cutoffs.items()
        if lower_bounds[account] < cutoff
    ]
    bounds_df = _bounds_table(inputs.history.sparkSession, lower_bounds)
    history_df = (
        inputs.history.filter(within_days("end_time", pending_date_ranges))
        .join(F.broadcast(bounds_df), ACCOUNT)
        .filter(F.col("end_time") > F.col("lower_bound"))
        .drop("lower_bound")
    )
    spans = ended_spans(history_df, config)
    days = spans.days_billed(spans.first_days)
    metering_df = inputs.metering_for(overlapping_days(days, config.time_zone))
    inputs = replace(inputs, history=history_df, metering=metering_df)
    return Costing.of_days(inputs, config, days, metering_cutoffs.values())


def get_unfinished_load(store: CostStore) -> LoadRun | None:
    """Return the load that was started but not recorded as successful, if any."""
    checkpoint = store.runs.commit.note.get("started")
    return LoadRun.from_note(checkpoint) if checkpoint else None


def require_no_unfinished_load(store: CostStore) -> None:
    """Raise ``RuntimeError`` if a load is unfinished, since that blocks all other writes."""
    if get_unfinished_load(store):
        raise RuntimeError(f"{store.path} has an unfinished load; finish it first")


def start_load(
    store: CostStore,
    accounts: Iterable[str],
    as_of: date,
    seen_at: datetime | None = None,
) -> None:
    """Checkpoint a new load with the current watermarks before any data is written."""
    require_no_unfinished_load(store)
    run = LoadRun(
        uuid.uuid4().hex, as_of, seen_at, sorted(set(accounts)), read_watermarks(store)
    )
    store.runs.annotate(started=run.to_note())


def summarise(
    run: LoadRun,
    appended_df: DataFrame,
    statuses: Mapping[str, str],
    config: CostingConfig,
) -> DataFrame:
    """Return each account's bounds, appended totals and status (default: ``completed``)."""
    totals_df = appended_df.groupBy(ACCOUNT).agg(
        F.count("*").alias("rows_loaded"),
        F.sum("query_credits").alias("credits_loaded"),
    )
    rows = (
        (*account_bound, statuses.get(account_bound[0], "completed"))
        for account_bound in run.lower_bounds.items()
    )
    schema = build_schema(account_locator=STRING, lower_bound=TIMESTAMP, status=STRING)
    date_columns = {
        "as_of": F.lit(run.as_of),
        "upper_bound": local_midnight(run.as_of, config.time_zone),
    }
    accounts_df = small_table(appended_df.sparkSession, rows, schema)
    return (
        accounts_df.join(totals_df, ACCOUNT, "left").fillna(0).withColumns(date_columns)
    )


def load_window(inputs: BillingInputs, run: LoadRun, time_zone: str) -> DataFrame:
    """Return the end time range ``(after, through]`` that ``run`` can load per metered account."""
    metering_df = _filter_metering_since(
        inputs.visible_at(run.seen_at).metering_for(), run.lower_bounds
    )
    upper_bound = F.least(
        F.max("end_time"), add_micros(local_midnight(run.as_of, time_zone), -1)
    )
    bounds_df = _bounds_table(metering_df.sparkSession, run.lower_bounds).toDF(
        ACCOUNT, "after"
    )
    return bounds_df.join(
        metering_df.groupBy(ACCOUNT).agg(upper_bound.alias("through")), ACCOUNT
    )


def build_incremental_costing(
    inputs: BillingInputs, run: LoadRun, config: CostingConfig
) -> Costing:
    """Build the costing for the queries that ``run`` appends."""
    return build_costing_after_bounds(
        inputs.visible_at(run.seen_at), run.lower_bounds, config.on(run.as_of)
    )


def finish_load(
    inputs: BillingInputs,
    store: CostStore,
    config: CostingConfig,
    failed_accounts: Collection[str] = (),
    regroup: bool = True,
) -> DataFrame:
    """Run the checkpointed load with its saved date and watermarks, and return its summary.

    ``failed_accounts`` are reported as failed; ``inputs`` should contain no history for them.
    If the history was validated, queries with invalid values go to the rejects table instead.
    """
    run = get_unfinished_load(store)
    if run is None:
        raise RuntimeError(f"{store.path} has no load to finish")
    if not store.enriched.holds(run.run_id):
        costing = build_incremental_costing(
            quarantine_invalid_queries(inputs, store, run.as_of), run, config
        )
        enriched_df = costing.enriched(by_end_date=regroup).withColumn(
            "loaded_on", F.lit(run.as_of)
        )
        store.enriched.append(enriched_df, run.run_id, regroup=False, run=run.to_note())
    statuses = dict.fromkeys(failed_accounts, "failed")
    store.runs.append(
        summarise(run, store.enriched.last_batch(), statuses, config), run.run_id
    )
    return store.runs.last_batch()


def load_increment(
    inputs: BillingInputs,
    store: CostStore,
    config: CostingConfig,
    accounts: Iterable[str] | None = None,
    seen_at: datetime | None = None,
    regroup: bool = True,
) -> DataFrame:
    """Append the new queries of ``accounts`` (default: all) and return the load summary.

    Any interrupted load is finished first. ``regroup`` repartitions the new rows by end date to
    limit the files per date; a bucketed history can skip this and avoid shuffling wide rows.
    """
    if get_unfinished_load(store):
        finish_load(inputs, store, config)
    accounts = get_distinct_accounts(inputs.history) if accounts is None else accounts
    start_load(store, accounts, config.as_of, seen_at)
    return finish_load(inputs, store, config, regroup=regroup)
