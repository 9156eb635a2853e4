"""Exactly-once ingestion of query history, which feeds the incremental load."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from costlens.config import CostingConfig
from costlens.loads.incremental import load_increment
from costlens.loads.store import CostStore
from costlens.sources.schemas import HISTORY, QUERY_KEY, WORKLOAD_KEY
from costlens.sources.tables import BillingInputs, DataLocation
from costlens.streaming.job import StreamJob, find_duplicate_candidates


class HistoryLandingJob(StreamJob):
    """Stores deduplicated queries with all their columns, partitioned by month and account."""

    def __init__(self, spark: SparkSession, path: str, config: CostingConfig) -> None:
        super().__init__(spark, path, config)
        self.result = self.table(
            "history", HISTORY.schema, "start_time", monthly=True, by_account=True
        )

    def absorb(self, batch_df: DataFrame, label: str) -> None:
        shards = self.result.shards_for(batch_df, QUERY_KEY)
        existing_queries = find_duplicate_candidates(self.result, batch_df)
        new_queries = shards.join_distinct(
            batch_df, existing_queries, WORKLOAD_KEY, "anti"
        )
        self.result.append(new_queries, label, regroup=False)


def ingest_and_load(
    history: DataFrame,
    data_dir: DataLocation,
    store: CostStore,
    config: CostingConfig,
    seen_at: datetime | None = None,
) -> DataFrame:
    """Ingest new rows from the ``history`` stream, run one incremental load and return its summary.

    Whether a query can be costed depends on the metering in ``data_dir``, not on the stream, so
    queries are staged in the landing table and the load runs even when there are no new files. It
    runs after the last micro-batch so that hourly shares do not depend on batch boundaries.
    """
    landing_job = HistoryLandingJob(store.spark, f"{store.path}/received", config)
    landing_job.catch_up(history)
    inputs = BillingInputs.read(store.spark, data_dir, landing_job.read())
    return load_increment(inputs, store, config, seen_at=seen_at)
