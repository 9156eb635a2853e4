"""Base class and shared helpers for the streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from costlens.config import CostingConfig
from costlens.functions.times import on_days
from costlens.operators.ranking import deduplicate_wide_rows
from costlens.sinks.batch_table import FILE_BYTES, BatchTable
from costlens.sources.footers import fail_on_sentinels, with_sentinel_defaults
from costlens.sources.schemas import QUERY_KEY, InputTable


def read_parquet_stream(
    spark: SparkSession, path: str, table: InputTable, **options: str | int
) -> DataFrame:
    """Stream the Parquet files in ``path`` using the table's declared schema.

    A file missing a required column fails its micro-batch, which is retried on restart.
    ``options`` are passed to the file source; use ``maxBytesPerTrigger`` to split a large backlog.
    """
    stream_df = (
        spark.readStream.schema(with_sentinel_defaults(table))
        .options(**options)
        .parquet(path)
    )
    return fail_on_sentinels(stream_df, table)


def find_duplicate_candidates(table: BatchTable, queries: DataFrame) -> DataFrame:
    """Return the rows of ``table`` that could be duplicates of ``queries``.

    Duplicates are identical, so only the same dates need checking, regardless of arrival time.
    """
    days = table.days_of(queries)
    return table.read(days).filter(on_days(table.dated_by, days))


def append_new_queries(table: BatchTable, queries: DataFrame, label: str) -> None:
    """Deduplicate ``queries`` and append those not already in ``table``."""
    existing_keys = find_duplicate_candidates(table, queries).select(*QUERY_KEY)
    table.append(
        deduplicate_wide_rows(queries, QUERY_KEY).join(
            existing_keys, list(QUERY_KEY), "left_anti"
        ),
        label,
    )


class StreamJob(ABC):
    """Base class for a streaming job that stores its ``result`` table and checkpoint in ``path``.

    A new job on the same ``path`` resumes from the checkpoint. Spark replays the interrupted
    micro-batch, and any table that has already committed that batch skips it.
    """

    output_mode = "append"
    result: BatchTable

    def __init__(self, spark: SparkSession, path: str, config: CostingConfig) -> None:
        self.spark = spark
        self.path = path
        self.config = config
        self.tables: list[BatchTable] = []

    def table(
        self, name: str, schema: StructType, date_column: str, **layout_options: Any
    ) -> BatchTable:
        """Register and return a table stored under the job's path."""
        table = BatchTable(
            self.spark, f"{self.path}/{name}", schema, date_column, **layout_options
        )
        self.tables.append(table)
        return table

    def prepare(self, *arrivals: DataFrame) -> DataFrame:
        """Return a stream of the rows and columns that the job needs."""
        (stream_df,) = arrivals
        return stream_df

    @abstractmethod
    def absorb(self, batch_df: DataFrame, label: str) -> None:
        """Apply one micro-batch of the prepared stream to the job's tables."""

    def start(self, *arrivals: DataFrame, **trigger_options: Any) -> StreamingQuery:
        """Start the streaming query with the given trigger, e.g. ``processingTime="5 minutes"``."""
        return (
            self.prepare(*arrivals)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.path}/progress")
            .foreachBatch(
                lambda batch_df, batch_id: self.absorb(batch_df, f"batch-{batch_id}")
            )
            .trigger(**trigger_options)
            .start()
        )

    def catch_up(self, *arrivals: DataFrame, compact: bool = False) -> None:
        """Process all available input, then stop.

        If ``compact`` is set, compact the small files in the job's tables afterwards. This is only
        safe here, because replaying an interrupted micro-batch needs those files unchanged.
        """
        self.start(*arrivals, availableNow=True).awaitTermination()
        if compact:
            for table in self.tables:
                table.compact(table.split_periods(), FILE_BYTES, **table.commit.note)

    def read(self) -> DataFrame:
        """Read the result table as of the last committed micro-batch."""
        return self.result.read()
