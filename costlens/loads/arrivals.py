"""Detect which stored costs may have changed, using only newly arrived rows.

A cursor tracks the ``available_at`` watermark. The watermark filter is pushed down to the scans,
so previously ingested files are skipped regardless of how old the queries in new files are. This
assumes append-only inputs; :mod:`costlens.loads.changes` also detects updated rows, using a full
scan.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.config import CostingConfig
from costlens.functions.history import earliest_cost_timestamp, is_finished
from costlens.functions.times import (
    ONE_DAY,
    date_range,
    timestamp_literal,
    overlapping_days,
    utc_date,
)
from costlens.loads.changes import checksum, find_changed_dates
from costlens.loads.incremental import (
    merge_watermarks,
    deserialize_watermarks,
    serialize_watermarks,
)
from costlens.loads.store import CostStore
from costlens.operators.bloom import build_bloom_filters, with_membership
from costlens.operators.bounded import (
    collect_bounded,
    collect_distinct_dates,
    collect_max_timestamps,
    small_table,
)
from costlens.operators.joins import union_by_name
from costlens.operators.series import explode_range
from costlens.plans.costing import Costing
from costlens.plans.metering import PRICE_COLUMNS, billing_days, daily_credits
from costlens.plans.prices import price_list
from costlens.plans.spans import DaySpans
from costlens.session import stored
from costlens.sources.schemas import (
    ACCOUNT,
    DATE,
    LONG,
    QUERY_KEY,
    STRING,
    build_schema,
)
from costlens.sources.tables import BillingInputs

_FILTER_SCHEMA = build_schema(end_date=DATE, words=LONG, word=LONG, bits=LONG)


class LoadedKeyIndex:
    """Bloom filters over the query keys in a store's enriched table, one per end date.

    Possible matches are verified against the table, so a missing or stale filter causes extra work
    but never drops a new query.
    """

    def __init__(self, store: CostStore) -> None:
        self.enriched = store.enriched
        self.filters = store.table(
            "key_filters", _FILTER_SCHEMA, "end_date", order=["word"]
        )

    def rebuild(self, days: Collection[date]) -> None:
        """Rebuild the Bloom filters for the given end dates from the stored rows."""
        if days:
            keys = self.enriched.read(days).withColumn("end_date", utc_date("end_time"))
            self.filters.replace(
                days, build_bloom_filters(keys, "end_date", QUERY_KEY), uuid.uuid4().hex
            )

    def unloaded(self, queries: DataFrame, days: Collection[date]) -> DataFrame:
        """Return the ``queries`` not yet stored. Each query's ``end_date`` must be in ``days``."""
        filters = self.filters.read(days)
        probed = stored(
            with_membership(queries, filters, "end_date", QUERY_KEY, "is_doubtful")
        )
        candidates = probed.filter("is_doubtful")
        loaded = self.enriched.read(
            collect_distinct_dates(candidates, F.col("end_date"))
        )
        parts = probed.filter("NOT is_doubtful"), candidates.join(
            loaded, list(QUERY_KEY), "anti"
        )
        return union_by_name(parts).drop("is_doubtful")


@dataclass(frozen=True)
class IngestCursor:
    """State summarising all rows ingested so far. Its size grows only with days and accounts.

    Attributes:
        as_of: The cutoff date of the computed costs.
        reached: The ``available_at`` watermarks of the history and metering tables.
        spans: The date range covered by the finished queries of each end date.
        first_days: For each account, the first day on which a finished query was running.
        horizons: For each account, the end of its last metered hour.
        prices: For each date, a checksum of all prices that apply to queries starting on it.
    """

    as_of: date = date.min
    reached: dict[str, datetime] = field(default_factory=dict)
    spans: DaySpans = field(default_factory=DaySpans)
    first_days: dict[str, date] = field(default_factory=dict)
    horizons: dict[str, datetime] = field(default_factory=dict)
    prices: dict[str, str] = field(default_factory=dict)

    def to_note(self) -> dict[str, Any]:
        """Serialize the cursor to plain values for commit metadata."""
        return {
            "as_of": str(self.as_of),
            "reached": serialize_watermarks(self.reached),
            "spans": self.spans.to_note(),
            "later_starts": sorted(
                list(map(str, days)) for days in self.spans.later_starts
            ),
            "first_days": {
                account: str(day) for account, day in self.first_days.items()
            },
            "horizons": serialize_watermarks(self.horizons),
            "prices": self.prices,
        }

    @classmethod
    def from_note(cls, metadata: Mapping[str, Any]) -> IngestCursor:
        """Deserialize a cursor from the output of :meth:`to_note`."""
        later_starts = (
            tuple(map(date.fromisoformat, days)) for days in metadata["later_starts"]
        )
        return cls(
            date.fromisoformat(metadata["as_of"]),
            deserialize_watermarks(metadata["reached"]),
            DaySpans.from_note(metadata["spans"]) | DaySpans(later_starts=later_starts),
            {
                account: date.fromisoformat(day)
                for account, day in metadata["first_days"].items()
            },
            deserialize_watermarks(metadata["horizons"]),
            metadata["prices"],
        )

    def beyond(self, table: str, df: DataFrame) -> DataFrame:
        """Keep rows whose ``available_at`` is null or after the watermark of ``table``, if any."""
        if table not in self.reached:
            return df
        arrival = F.col("available_at")
        return df.filter(
            arrival.isNull() | (arrival > timestamp_literal(self.reached[table]))
        )


def _first_date_by_account(queries: DataFrame) -> dict[str, date]:
    return dict(collect_bounded(queries.groupBy(ACCOUNT).agg(utc_date(F.min("since")))))


def _price_checksums(
    inputs: BillingInputs, first_days: Mapping[str, date], config: CostingConfig
) -> dict[str, str]:
    """Compute a checksum of the effective prices per date, including fallbacks to the latest day.

    The day before the calendar starts represents all earlier dates.
    """
    starts = (
        (name, max(day, config.calendar_start) - ONE_DAY)
        for name, day in first_days.items()
    )
    schema = build_schema(account_locator=STRING, date=DATE)
    calendar = small_table(inputs.history.sparkSession, starts, schema).withColumn(
        "date", explode_range(F.col("date"), F.lit(config.as_of))
    )
    unmetered = union_by_name(
        [daily_credits(inputs.metering.limit(0), config), calendar]
    )
    days = billing_days(
        unmetered, price_list(inputs.rate_sheet, inputs.balances, config), config
    )
    checksums = days.groupBy("date").agg(checksum(ACCOUNT, *PRICE_COLUMNS))
    return {str(day): str(value) for day, value in collect_bounded(checksums)}


class IncrementalInputs:
    """The rows of ``inputs`` not covered by cursor ``before``, and the updated cursor ``after``."""

    def __init__(
        self, inputs: BillingInputs, config: CostingConfig, before: IngestCursor
    ) -> None:
        self.inputs = inputs
        self.config = config
        self.before = before
        since = F.least(earliest_cost_timestamp(), "end_time").alias("since")
        history = before.beyond("history", inputs.history).filter(is_finished())
        history = history.select(
            *QUERY_KEY, since, "start_time", "end_time", "available_at"
        )
        metering = before.beyond("metering", inputs.metering).select(
            ACCOUNT, "start_time", "end_time", "available_at"
        )
        tables = {"history": history, "metering": metering}
        new_rows = stored(
            union_by_name(
                df.withColumn("table", F.lit(name)) for name, df in tables.items()
            )
        )
        self.queries = new_rows.filter("table = 'history'").withColumn(
            "end_date", utc_date("end_time")
        )
        self.metering = new_rows.filter("table = 'metering'")

        self._new_spans = DaySpans.of(self.queries, F.col("since"))
        self._new_horizons = collect_max_timestamps(self.metering, ACCOUNT, "end_time")
        first_days = [
            *before.first_days.items(),
            *_first_date_by_account(self.queries).items(),
        ]
        first_days = dict(sorted(first_days, reverse=True))
        self.after = IngestCursor(
            config.as_of,
            merge_watermarks(
                before.reached,
                collect_max_timestamps(new_rows, "table", "available_at"),
            ),
            before.spans | self._new_spans,
            first_days,
            merge_watermarks(before.horizons, self._new_horizons),
            _price_checksums(inputs, first_days, config),
        )
        self.spans = self.after.spans.through(config.as_of)

    def affected(self, key_index: LoadedKeyIndex) -> tuple[set[date], set[str] | None]:
        """Return the end dates and accounts (None for all) whose costs may have changed."""
        before = self.before
        after = self.after
        time_zone = self.config.time_zone
        new_queries = stored(
            key_index.unloaded(self.queries, self._new_spans.first_days)
        )
        # Adding a query changes the cost allocation of every hour that it ran in.
        new_spans = DaySpans.of(new_queries, F.col("since")).through(after.as_of)
        affected_days = new_spans.days_covered(new_spans.first_days)
        affected_days |= self.spans.days_covered(self._released_days())

        repriced_days = find_changed_dates(after.prices, before.prices)
        if (pre_calendar_day := self.config.calendar_start - ONE_DAY) in repriced_days:
            repriced_days |= {
                day for day in self.spans.first_days.values() if day < pre_calendar_day
            }
        lookback_starts = (
            self.config.on(before.as_of).lookback_start,
            self.config.lookback_start,
        )
        expired_days = date_range(*lookback_starts)[:-1]
        metered_days = collect_distinct_dates(self.metering, utc_date("start_time"))
        affected_days |= overlapping_days(
            {*repriced_days, *expired_days, *metered_days}, time_zone
        )

        if repriced_days or before.as_of != after.as_of:
            return self.spans.end_days(affected_days), None
        return self.spans.end_days(affected_days), {
            *_first_date_by_account(new_queries),
            *self._new_horizons,
        }

    def costing(self, end_days: Collection[date]) -> Costing:
        """Build a costing for ``end_days`` from their metering and each account's last hour."""
        days = self.spans.days_billed(end_days)
        return Costing.of_days(
            self.inputs, self.config, days, self.after.horizons.values()
        )

    def _released_days(self) -> set[date]:
        """Return the end dates of held queries made eligible by a later as-of date or horizon."""
        before = self.before
        after = self.after
        days = set()
        for account, first_day in before.first_days.items():
            old, new = before.horizons.get(account), after.horizons.get(account)
            was_cut_off = old and old.date() >= before.as_of - ONE_DAY
            if new != old or (was_cut_off and before.as_of < after.as_of):
                start_day = min(old.date(), before.as_of) if old else first_day
                days.update(
                    day
                    for day in self.spans.first_days
                    if start_day <= day <= new.date()
                )
                days.add(start_day)
        return overlapping_days(days, self.config.time_zone)
