"""Compact the small files that recurring loads write to the enriched table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.functions.numbers import sum_columns
from costlens.functions.times import utc_date
from costlens.loads.incremental import require_no_unfinished_load
from costlens.loads.store import CostStore
from costlens.sinks.batch_table import FILE_BYTES
from costlens.sources.schemas import ACCOUNT

END_DATE_KEY = [ACCOUNT, "end_date"]


def compact(
    store: CostStore,
    start: date = date.min,
    end: date = date.max,
    file_bytes: int = FILE_BYTES,
) -> list[str]:
    """Compact the end-date partitions in ``[start, end)`` without changing rows or watermarks.

    Replaced and partially written files are deleted only if this ``store`` instance wrote them.
    Unused directories owned by earlier jobs are left in place and returned.
    """
    require_no_unfinished_load(store)
    table = store.enriched
    # Drop the run metadata: it describes the latest batch, which will no longer be that load's.
    metadata = {key: value for key, value in table.commit.note.items() if key != "run"}
    table.compact(
        [day for day in table.periods() if start <= day < end], file_bytes, **metadata
    )
    table.remove_own_leftovers()
    return table.unused_folders()


def daily_totals(enriched: DataFrame) -> DataFrame:
    """Return the query count, latest end time and total credits per account and end date."""
    return enriched.groupBy(ACCOUNT, utc_date("end_time").alias("end_date")).agg(
        F.count("*").alias("queries"),
        F.max("end_time").alias("last_end"),
        *sum_columns("query_credits"),
    )


def count_files(store: CostStore, output_column: str) -> DataFrame:
    """Count the files holding rows for each account and end date, including stale files."""
    rows = store.enriched.all_stored_rows()
    return rows.groupBy(ACCOUNT, utc_date("end_time").alias("end_date")).agg(
        F.count_distinct("file_path").alias(output_column)
    )
