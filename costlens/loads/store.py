"""Target tables for loads, stored under a single root directory."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping
from datetime import date, datetime
from typing import Any
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType, TimestampNTZType

from costlens.config import CostingConfig
from costlens.operators.bounded import small_table
from costlens.plans.enriched import ENRICHED_SCHEMA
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

_logger = logging.getLogger(__name__)

_STORED_SCHEMA = StructType([*ENRICHED_SCHEMA, *build_schema(loaded_on=DATE)])
_RUN_SCHEMA = build_schema(
    as_of=DATE,
    account_locator=STRING,
    lower_bound=TIMESTAMP,
    upper_bound=TIMESTAMP,
    rows_loaded=LONG,
    credits_loaded=DOUBLE,
    status=STRING,
)
_FAILURE_SCHEMA = build_schema(
    account_locator=STRING, logged_at=TimestampNTZType(), message=STRING
)


class CostStore:
    """The tables that loads write to. A path that does not exist yet is treated as an empty store.

    If ``name`` is set, any session sharing the catalog can query the committed rows in SQL under
    that name. ``<name>_by_date`` adds ``end_date`` for partition pruning. The other tables are
    exposed as ``<name>_runs``, ``<name>_failures`` and so on. Every job that writes to the store
    must then pass the same name.

    Attributes:
        enriched: Enriched rows partitioned by end date, each with its ``loaded_on`` date.
        runs: The bounds used and volume appended for each completed load and account.
        failures: One row per failed account load.
    """

    def __init__(self, spark: SparkSession, path: str, name: str | None = None) -> None:
        self.spark = spark
        self.path = path
        self.name = name
        self.runs = self.table("runs", _RUN_SCHEMA, "as_of")
        self.failures = self.table("failures", _FAILURE_SCHEMA, "logged_at")
        self.enriched = BatchTable(
            spark,
            f"{path}/enriched",
            _STORED_SCHEMA,
            "end_time",
            order=(ACCOUNT, "start_time"),
            name=name,
            hidden=["loaded_on"],
            date_column="end_date",
        )

    def table(
        self, subdir: str, schema: StructType, partition_by: str, **options: Any
    ) -> BatchTable:
        """Return an auxiliary table stored alongside the enriched table."""
        path = f"{self.path}/{subdir}"
        view_name = self.name and f"{self.name}_{subdir}"
        return BatchTable(
            self.spark, path, schema, partition_by, name=view_name, **options
        )

    def read(self) -> DataFrame:
        """Read the enriched table, which has one row per costed query."""
        return self.enriched.read().drop("loaded_on")

    def kept_since(self) -> date:
        """Return the retention cutoff: the earliest end date that has not expired."""
        return date.fromisoformat(
            self.enriched.commit.lasting.get("kept_since", str(date.min))
        )

    def failed_in(self, run_id: str) -> list[str]:
        """Return the accounts logged as failed in any attempt of the current load."""
        metadata = self.failures.commit.note
        return metadata["accounts"] if metadata.get("run_id") == run_id else []

    def log_failures(
        self, run_id: str, causes: Mapping[str, str], config: CostingConfig
    ) -> None:
        """Log each failure cause with the current local time, once per load and account."""
        now = datetime.now(ZoneInfo(config.log_time_zone)).replace(tzinfo=None)
        logged_accounts = self.failed_in(run_id)
        entries = [
            (account, now, f"Batch Load Failed for the {account} - caused: {cause}")
            for account, cause in causes.items()
            if account not in logged_accounts
        ]
        for _, _, message in entries:
            _logger.warning(message)
        if entries:
            rows = small_table(self.spark, entries, _FAILURE_SCHEMA)
            accounts = {*logged_accounts, *causes}
            self.failures.append(
                rows, uuid.uuid4().hex, run_id=run_id, accounts=sorted(accounts)
            )
