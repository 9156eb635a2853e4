"""Replay a schedule of loads, each reading only the rows available at its run time.

Use a replay to rebuild a lost table as the scheduled loads would have written it, or to preview how
a schedule affects costs before deploying it.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, time
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.config import DEFAULT_CONFIG, CostingConfig
from costlens.functions.times import EPOCH, ONE_DAY, date_range, timestamp_literal
from costlens.loads.accounts import load_sources
from costlens.loads.incremental import (
    get_distinct_accounts,
    build_costing_after_bounds,
    load_increment,
)
from costlens.loads.restate import backfill, upsert
from costlens.loads.store import CostStore
from costlens.loads.upkeep import (
    END_DATE_KEY,
    FILE_BYTES,
    compact,
    count_files,
    daily_totals,
)
from costlens.operators.bounded import collect_max_timestamps
from costlens.plans.costing import Costing
from costlens.plans.enriched import BILLED_COLUMNS
from costlens.session import checkpoint, scratch_path, stored
from costlens.sources.bucketed import BucketedHistory
from costlens.sources.schemas import ACCOUNT, QUERY_KEY
from costlens.sources.tables import BillingInputs, DataLocation, read_history


@dataclass(frozen=True)
class ScheduledLoad:
    """A load up to ``as_of`` that reads the rows available at ``seen_at``, or all rows if None."""

    as_of: date
    seen_at: datetime | None = None

    def costing(self, inputs: BillingInputs, config: CostingConfig) -> Costing:
        """Build the costing for all inputs visible to this load."""
        return Costing.of(inputs.visible_at(self.seen_at), config.on(self.as_of))


Schedule = Sequence[ScheduledLoad]


def _build_night_schedule(prior_dates: Sequence[date], as_of: date) -> Schedule:
    loads = (
        ScheduledLoad(day, datetime.combine(day, time(2), UTC)) for day in prior_dates
    )
    return (*loads, ScheduledLoad(as_of))


def twice_monthly_schedule(as_of: date) -> Schedule:
    """Return the default schedule: the last two 1st/15th loads at 02:00 UTC, then one for ``as_of``."""
    recent_dates = date_range(as_of - 31 * ONE_DAY, as_of - ONE_DAY)
    prior_dates = [day for day in recent_dates if day.day in (1, 15)]
    return _build_night_schedule(prior_dates[-2:], as_of)


def nightly_schedule(as_of: date, num_runs: int = 3) -> Schedule:
    """Return ``num_runs - 1`` loads at 02:00 UTC on consecutive days, then one for ``as_of``."""
    return _build_night_schedule(
        [as_of - days_ago * ONE_DAY for days_ago in range(num_runs - 1, 0, -1)], as_of
    )


def with_last_load_retried(schedule: Schedule) -> Schedule:
    """Return ``schedule`` with its last load repeated to simulate a scheduler retry."""
    return (*schedule, *schedule[-1:])


def schedule_or_default(schedule: Schedule | None, config: CostingConfig) -> Schedule:
    """Return ``schedule``, defaulting to :func:`twice_monthly_schedule` for ``config.as_of``."""
    return twice_monthly_schedule(config.as_of) if schedule is None else schedule


def first_visible_load_number(schedule: Schedule) -> Column:
    """Return the 1-based index of the first load to which a row is visible, or null if none."""

    def is_visible(load: ScheduledLoad) -> Column:
        is_late = (
            F.col("available_at") > timestamp_literal(load.seen_at)
            if load.seen_at
            else F.lit(False)
        )
        return ~is_late.eqNullSafe(True)

    return F.coalesce(
        *(
            F.when(is_visible(load), load_number)
            for load_number, load in enumerate(schedule, 1)
        )
    )


def default_backfill_window(load: ScheduledLoad) -> tuple[date, date]:
    """Return the date range from seven days before ``load`` to four days after it.

    This covers its late-arriving queries and the hours split across loads.
    """
    return load.as_of - 7 * ONE_DAY, load.as_of + 4 * ONE_DAY


@dataclass(frozen=True)
class DryRun:
    """A scheduled load that is computed but not written to the store."""

    costing: Costing

    @cached_property
    def loaded(self) -> DataFrame:
        """The key, end time and cost of each query that the load would append."""
        columns = (*QUERY_KEY, "end_time", "query_cost", "currency")
        return checkpoint(self.costing.queries().select(*columns))


def simulate_loads(
    inputs: BillingInputs, config: CostingConfig, schedule: Schedule | None
) -> list[DryRun]:
    """Dry-run each load in ``schedule``, starting from an empty table, without reading wide rows."""
    runs: list[DryRun] = []
    watermarks = dict.fromkeys(get_distinct_accounts(inputs.rate_sheet), EPOCH)
    for load in schedule_or_default(schedule, config):
        if runs:
            watermarks |= collect_max_timestamps(runs[-1].loaded, ACCOUNT, "end_time")
        visible_inputs = inputs.visible_at(load.seen_at)
        runs.append(
            DryRun(
                build_costing_after_bounds(
                    visible_inputs, watermarks, config.on(load.as_of)
                )
            )
        )
    return runs


def replay_loads(
    inputs: BillingInputs, store: CostStore, config: CostingConfig, schedule: Schedule
) -> CostStore:
    """Append every load in ``schedule`` to ``store`` for all accounts in the history."""
    accounts = get_distinct_accounts(inputs.history)
    for load in schedule:
        load_increment(inputs, store, config.on(load.as_of), accounts, load.seen_at)
    return store


def open_store(
    spark: SparkSession, target: str | None, name: str | None = None
) -> CostStore:
    """Open the store at ``target``, or a new one in the shared scratch directory."""
    return CostStore(spark, target or scratch_path(spark, "costs"), name)


def incremental_load(
    spark: SparkSession,
    data_dir: DataLocation,
    config: CostingConfig = DEFAULT_CONFIG,
    schedule: Schedule | None = None,
    target: str | None = None,
) -> DataFrame:
    """Append the scheduled loads to ``target`` (a new store by default) and return the stored costs."""
    inputs = BillingInputs.read(spark, data_dir)
    store = open_store(spark, target)
    replay_loads(
        inputs,
        store,
        config,
        with_last_load_retried(schedule_or_default(schedule, config)),
    )
    return store.read().select(*BILLED_COLUMNS)


def _new_bucketed_history(spark: SparkSession) -> BucketedHistory:
    return BucketedHistory(
        spark, scratch_path(spark, "history"), f"history_{uuid.uuid4().hex}"
    )


def bucketed_history_enriched(
    spark: SparkSession, data_dir: DataLocation, config: CostingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Write the history to a bucketed table and enrich it without shuffling wide rows."""
    history = _new_bucketed_history(spark)
    history.append(read_history(spark, data_dir))
    return Costing.of(
        BillingInputs.read(spark, data_dir, history.rows()), config
    ).enriched()


def bucketed_load(
    spark: SparkSession,
    data_dir: DataLocation,
    config: CostingConfig = DEFAULT_CONFIG,
    schedule: Schedule | None = None,
    target: str | None = None,
) -> DataFrame:
    """Append each load's new rows to a bucketed history, load from it and return the costs."""
    rows = read_history(spark, data_dir)
    history = _new_bucketed_history(spark)
    schedule = schedule_or_default(schedule, config)
    store = open_store(spark, target)
    accounts = get_distinct_accounts(rows)
    for load_number, load in enumerate(schedule, 1):
        history.append(rows.filter(first_visible_load_number(schedule) == load_number))
        load_sources(
            accounts, history, data_dir, store, config.on(load.as_of), load.seen_at
        )
    return store.read().select(*BILLED_COLUMNS)


def load_summary(
    spark: SparkSession,
    data_dir: DataLocation,
    config: CostingConfig = DEFAULT_CONFIG,
    schedule: Schedule | None = None,
    target: str | None = None,
) -> DataFrame:
    """Append the scheduled loads and return the bounds and volume per load and account."""
    inputs = BillingInputs.read(spark, data_dir)
    store = open_store(spark, target)
    return replay_loads(
        inputs, store, config, schedule_or_default(schedule, config)
    ).runs.read()


def incremental_upsert(
    spark: SparkSession,
    data_dir: DataLocation,
    config: CostingConfig = DEFAULT_CONFIG,
    schedule: Schedule | None = None,
    target: str | None = None,
) -> DataFrame:
    """Upsert the scheduled loads and return the stored costs with the date each was first loaded."""
    inputs = BillingInputs.read(spark, data_dir)
    store = open_store(spark, target)
    for load in with_last_load_retried(schedule_or_default(schedule, config)):
        upsert(load.costing(inputs, config), store)
    return store.enriched.read().select(*BILLED_COLUMNS, "loaded_on")


def _load_and_backfill(
    inputs: BillingInputs,
    store: CostStore,
    config: CostingConfig,
    schedule: Schedule,
    days: tuple[date, date] | None,
) -> None:
    replay_loads(inputs, store, config, schedule)
    backfill(
        Costing.of(inputs, config),
        store,
        *(days or default_backfill_window(schedule[0])),
    )


def backfill_range(
    spark: SparkSession,
    data_dir: DataLocation,
    config: CostingConfig = DEFAULT_CONFIG,
    schedule: Schedule | None = None,
    target: str | None = None,
    days: tuple[date, date] | None = None,
) -> DataFrame:
    """Append the scheduled loads, backfill a date range and return all stored costs.

    ``days`` is a ``[start, end)`` range that defaults to the window around the first load.
    """
    inputs = BillingInputs.read(spark, data_dir)
    store = open_store(spark, target)
    _load_and_backfill(
        inputs, store, config, schedule_or_default(schedule, config), days
    )
    return store.read().select(*BILLED_COLUMNS)


def compact_enriched_table(
    spark: SparkSession,
    data_dir: DataLocation,
    config: CostingConfig = DEFAULT_CONFIG,
    schedule: Schedule | None = None,
    target: str | None = None,
    days: tuple[date, date] = (date.min, date.max),
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Load, backfill, compact ``days`` and retry the last load; return daily totals and file counts."""
    inputs = BillingInputs.read(spark, data_dir)
    store = open_store(spark, target)
    schedule = schedule_or_default(schedule, config)
    _load_and_backfill(inputs, store, config, schedule, None)
    files_before = stored(count_files(store, "files_before"))
    compact(store, *days, file_bytes)
    replay_loads(inputs, store, config, schedule[-1:])
    files_after = count_files(store, "files_after")
    return (
        daily_totals(store.read())
        .join(files_before, END_DATE_KEY)
        .join(files_after, END_DATE_KEY)
    )
