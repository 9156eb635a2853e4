"""Concurrent loads into one store, coordinated only through optimistic commits.

A loader computes costs and stages its rows without locking, then attempts the next commit. If an
account's watermark has changed since the loader started, another loader has covered that account,
so its rows are excluded from the commit. A commit conflict rereads the watermarks but never
recomputes costs. Other job types must not write to the store while loaders are running.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.config import CostingConfig
from costlens.loads.incremental import (
    LoadRun,
    compute_updated_watermarks,
    serialize_watermarks,
    build_incremental_costing,
    read_watermarks,
    require_no_unfinished_load,
    summarise,
)
from costlens.loads.store import CostStore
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
from costlens.sources.tables import BillingInputs

_RECORD_SCHEMA = build_schema(
    as_of=DATE,
    loader=STRING,
    account_locator=STRING,
    lower_bound=TIMESTAMP,
    status=STRING,
    rows_loaded=LONG,
    credits_loaded=DOUBLE,
)


def loader_audit_table(store: CostStore) -> BatchTable:
    """Open the audit table: starting watermark, status and totals per finished loader and account."""
    audit_table = store.table("loaders", _RECORD_SCHEMA, "as_of")
    audit_table.follow(store.enriched, "loaders")
    return audit_table


class Loader:
    """A single load of ``accounts`` that snapshots their watermarks on construction.

    Each loader needs its own :class:`CostStore` instance. A loader that fails before committing
    leaves no visible data and can be replaced by a new one.
    """

    def __init__(
        self,
        name: str,
        store: CostStore,
        accounts: Iterable[str],
        config: CostingConfig,
        seen_at: datetime | None = None,
    ) -> None:
        self.name = name
        self.store = store
        self.config = config
        self._records = loader_audit_table(store)
        accounts = sorted(set(accounts))
        self.run = LoadRun(
            uuid.uuid4().hex, config.as_of, seen_at, accounts, read_watermarks(store)
        )

    def write(self, inputs: BillingInputs) -> str:
        """Cost and stage the new queries, and return the batch ID. Readers cannot see it yet."""
        costing = build_incremental_costing(
            inputs.only(self.run.accounts), self.run, self.config
        )
        enriched_df = costing.enriched(by_end_date=True).withColumn(
            "loaded_on", F.lit(self.run.as_of)
        )
        return self.store.enriched.stage(enriched_df, regroup=False)

    def commit(self, batch_id: str) -> DataFrame:
        """Commit the staged batch and report each account as completed or superseded."""
        table = self.store.enriched
        superseded_accounts = set()
        while True:
            self.store.runs.refresh()
            require_no_unfinished_load(self.store)
            self._records.follow(table, "loaders")
            watermarks, initial_watermarks = read_watermarks(self.store), self.run.marks
            changed_accounts = {
                account
                for account in self.run.accounts
                if watermarks.get(account) != initial_watermarks.get(account)
            }
            if changed_accounts - superseded_accounts:
                superseded_accounts |= changed_accounts
                remaining_df = table.staged(batch_id).filter(
                    ~F.col(ACCOUNT).isin(sorted(superseded_accounts))
                )
                batch_id = table.stage(remaining_df, regroup=False)

            statuses = dict.fromkeys(superseded_accounts, "superseded")
            summary_df = summarise(
                self.run, table.staged(batch_id), statuses, self.config
            )
            audit_batch_id = self._records.stage(
                summary_df.withColumn("loader", F.lit(self.name))
            )
            updated_watermarks = serialize_watermarks(
                compute_updated_watermarks(self.store, watermarks, batch_id)
            )
            with suppress(FileExistsError):
                table.adopt(
                    batch_id,
                    self.run.run_id,
                    lasting={"loaders": audit_batch_id},
                    marks=updated_watermarks,
                )
                break
        self._records.follow(table, "loaders")
        return self._records.staged(audit_batch_id)
