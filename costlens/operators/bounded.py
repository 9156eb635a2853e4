"""Transfer small control data, such as account names and dates, between Spark and Python."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from costlens.functions.times import EPOCH

MAX_CONTROL_ROWS = 100_000


def collect_bounded(df: DataFrame, max_rows: int = MAX_CONTROL_ROWS) -> list[Row]:
    """Collect all rows of ``df`` to the driver.

    Raises:
        ValueError: if the row count exceeds ``max_rows``. The result is never truncated.
    """
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows} rows of {', '.join(df.columns)}")
    return rows


def collect_distinct_dates(df: DataFrame, date_col: Column) -> set[date]:
    """Collect the distinct values of ``date_col`` in ``df``."""
    return {row[0] for row in collect_bounded(df.select(date_col).distinct())}


def collect_max_timestamps(
    df: DataFrame, key_col: str, timestamp_col: str
) -> dict[str, datetime]:
    """Collect the latest timestamp per key in UTC, skipping keys with only null timestamps."""
    latest = df.groupBy(key_col).agg(F.unix_micros(F.max(timestamp_col)))
    return {
        key: EPOCH + timedelta(microseconds=micros)
        for key, micros in collect_bounded(latest)
        if micros is not None
    }


def small_table(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Create a DataFrame from ``rows`` that is safe to broadcast and needs no Python worker.

    Raises:
        ValueError: if the row count exceeds ``MAX_CONTROL_ROWS``.
    """
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    if len(records) > MAX_CONTROL_ROWS:
        raise ValueError(
            f"expected at most {MAX_CONTROL_ROWS} rows of {', '.join(schema.names)}"
        )
    if not records:
        return spark.createDataFrame([], schema).limit(0)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
