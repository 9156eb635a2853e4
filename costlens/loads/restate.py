"""Restate stored costs to match the current inputs.

Late-arriving queries, late metering and price changes invalidate stored costs. The affected end
dates are recomputed and compared on a narrow projection. Wide rows are read and written only for
dates with changes, and shuffled only for hours with changes.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass
from datetime import date, datetime
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.functions.times import (
    ONE_DAY,
    date_range,
    hour_number,
    timestamp_literal,
    on_days,
    utc_date,
)
from costlens.loads.changes import InputChecksums
from costlens.loads.incremental import (
    compute_updated_watermarks,
    serialize_watermarks,
    require_no_unfinished_load,
)
from costlens.loads.store import CostStore
from costlens.operators.joins import broadcast_if_small
from costlens.plans.costing import Costing
from costlens.plans.enriched import COST_COLUMNS, attach_costs, end_date_shards
from costlens.plans.spans import DaySpans
from costlens.session import checkpoint
from costlens.sources.schemas import ACCOUNT, QUERY_KEY
from costlens.sources.tables import filter_by_accounts

CHANGE_TYPES = ("inserted", "updated", "removed")
# Smaller relative differences come from floating-point summation order, not from input changes.
_RELATIVE_TOLERANCE = 1e-11


def _is_unchanged(amount: str) -> Column:
    new = F.col(amount)
    stored = F.col(f"stored.{amount}")
    return F.coalesce(
        F.abs(new - stored) <= F.abs(new) * _RELATIVE_TOLERANCE, new.eqNullSafe(stored)
    )


def _diff_costs(
    new_costs: DataFrame, stored_costs: DataFrame, as_of: date
) -> DataFrame:
    """Full outer join new and stored costs and label each query's ``change`` (null if unchanged)."""
    same_currency = F.col("currency").eqNullSafe(F.col("stored.currency"))
    change_type = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(F.col("end_time").isNull(), "removed")
        .when(~reduce(and_, map(_is_unchanged, COST_COLUMNS), same_currency), "updated")
    )
    stored_struct = F.struct("end_time", *COST_COLUMNS, "currency", "loaded_on").alias(
        "stored"
    )
    return new_costs.join(
        stored_costs.select(*QUERY_KEY, stored_struct), list(QUERY_KEY), "full"
    ).withColumns(
        {
            "change": change_type,
            "end_time": F.coalesce("end_time", "stored.end_time"),
            "loaded_on": F.coalesce("stored.loaded_on", F.lit(as_of)),
        }
    )


@dataclass(frozen=True)
class Restatement:
    """An unapplied diff between stored and recomputed costs for a set of end dates."""

    costing: Costing
    accounts: Collection[str] | None
    store: CostStore
    compared: DataFrame

    @classmethod
    def of(
        cls,
        costing: Costing,
        spans: DaySpans,
        days: Collection[date],
        accounts: Collection[str] | None,
        store: CostStore,
    ) -> Restatement:
        """Recompute costs on ``days`` for ``accounts`` (all if None), skipping expired days."""
        require_no_unfinished_load(store)
        costing, days = costing.only(accounts), [
            day for day in days if day >= store.kept_since()
        ]
        new_costs = (
            costing.around(days, spans).queries().filter(on_days("end_time", days))
        )
        stored_costs = filter_by_accounts(store.enriched.read(days), accounts)
        return cls(
            costing,
            accounts,
            store,
            checkpoint(_diff_costs(new_costs, stored_costs, costing.config.as_of)),
        )

    @property
    def changed(self) -> DataFrame:
        """The queries to insert, update or remove."""
        return self.compared.filter(F.col("change").isNotNull())

    def apply(
        self,
        lasting: Mapping[str, Any] | None = None,
        marks: Mapping[str, datetime] | None = None,
        **metadata: Any,
    ) -> set[date]:
        """Rewrite the changed end-date partitions in a single commit and return their dates.

        If the current watermarks are passed as ``marks``, the updated ones are saved in the commit
        metadata so that later jobs do not have to scan for them.
        """
        table, batch = self.store.enriched, None
        if changed_days := table.days_of(self.changed):
            batch = table.stage(self._rows_of(changed_days), regroup=False)
        if marks is not None:
            new_watermarks = (
                compute_updated_watermarks(self.store, marks, batch, changed_days)
                if batch
                else marks
            )
            metadata["marks"] = serialize_watermarks(new_watermarks)
        if changed_days or (metadata and metadata != table.commit.note):
            table.adopt(batch, uuid.uuid4().hex, changed_days, lasting, **metadata)
        return changed_days

    def summary(self) -> DataFrame:
        """Count the changes of each type per end date."""
        return self.changed.groupBy(utc_date("end_time").alias("end_date")).agg(
            *(
                F.count_if(F.col("change") == change_type).alias(change_type)
                for change_type in CHANGE_TYPES
            )
        )

    def _rows_of(self, days: Collection[date]) -> DataFrame:
        """Build the replacement rows for these end dates, partitioned for writing.

        Only the (account, end hour) pairs with a changed query are re-enriched. The stored rows of
        all other hours and accounts are carried over without a shuffle.
        """
        end_hour = hour_number("end_time").alias("end_hour")
        ends_on_days = on_days("end_time", days)
        changed_hours = broadcast_if_small(
            self.changed.select(ACCOUNT, end_hour).distinct()
        )

        def join_changed_hours(df: DataFrame, how: str) -> DataFrame:
            return (
                df.select("*", end_hour)
                .join(changed_hours, changed_hours.columns, how)
                .drop("end_hour")
            )

        history = join_changed_hours(self.costing.history.filter(ends_on_days), "semi")
        costs = self.compared.filter(
            ends_on_days & ~F.col("change").eqNullSafe("removed")
        )
        shards = end_date_shards(history)
        enriched = attach_costs(
            history, join_changed_hours(costs, "semi"), "loaded_on", shards=shards
        )
        return enriched.unionByName(
            join_changed_hours(self.store.enriched.read(days), "anti")
        )


def upsert(
    costing: Costing, store: CostStore, accounts: Collection[str] | None = None
) -> DataFrame:
    """Synchronise the stored rows of ``accounts`` (all by default) with ``costing``.

    Only days and accounts whose inputs changed since the last upsert are recomputed. If another job
    has since written to the table, all are recomputed. Returns the change counts per end date.
    """
    checksums = InputChecksums.of(costing.only(accounts))
    selected_accounts = accounts and sorted(accounts)
    metadata = store.enriched.commit.note
    if "inputs" in metadata and metadata.get("selected") == selected_accounts:
        previous = InputChecksums(**metadata["inputs"])
        days = checksums.days_changed_since(previous)
        accounts = checksums.accounts_changed_since(previous)
    else:
        days = {*checksums.spans.first_days, *store.enriched.periods()}
    restatement = Restatement.of(costing, checksums.spans, days, accounts, store)
    restatement.apply(inputs=asdict(checksums), selected=selected_accounts)
    return restatement.summary()


def backfill(
    costing: Costing,
    store: CostStore,
    start: date,
    end: date,
    accounts: Collection[str] | None = None,
) -> DataFrame:
    """Recompute costs for queries of ``accounts`` (all by default) that ended in ``[start, end)``.

    Each hour's cost is allocated across all queries that ran in it, including those that ended
    outside the range, but no row outside the range changes. Returns the change counts per end date.

    Backfilling past an account's watermark advances it, so later loads skip any days in the gap.
    """
    if start >= end:
        raise ValueError("the range must end after it starts")
    days = date_range(start, end - ONE_DAY)
    costing = costing.only(accounts)
    backfill_spans = costing.among(on_days("end_time", days)).spans()
    earliest_day = min(backfill_spans.first_days.values(), default=start)
    spans = costing.among(F.col("end_time") >= timestamp_literal(earliest_day)).spans()
    restatement = Restatement.of(costing, spans, days, accounts, store)
    restatement.apply()
    return restatement.summary()
