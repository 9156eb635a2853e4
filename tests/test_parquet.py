"""Test Parquet table writes in a session with default Spark settings."""

from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from costlens.operators.bounded import small_table
from costlens.sinks.batch_table import BatchTable
from costlens.sinks.parquet import _override_write_settings, append_parquet
from costlens.sources.schemas import LONG, STRING, TIMESTAMP, build_schema

SCHEMA = build_schema(account_locator=STRING, end_time=TIMESTAMP, value=LONG)
NOON = datetime(2024, 1, 1, 12, tzinfo=UTC)
TIMESTAMP_TYPE_CONF = "spark.sql.parquet.outputTimestampType"


@pytest.fixture
def table(spark, tmp_path):
    return BatchTable(spark, str(tmp_path / "table"), SCHEMA, "end_time")


def test_timestamps_are_int64_and_only_strings_are_dictionary_encoded(
    spark, configure, table, tmp_path
):
    configure({TIMESTAMP_TYPE_CONF: "INT96"})
    table.append(
        small_table(spark, [("A", NOON, 7)] * 100, SCHEMA).coalesce(1), "one", False
    )
    (path,) = tmp_path.glob("table/data/*/*/*.parquet")
    account, end_time, value = map(pq.read_metadata(path).row_group(0).column, range(3))
    assert end_time.physical_type == "INT64"
    assert [column.has_dictionary_page for column in (account, end_time, value)] == [
        True,
        False,
        False,
    ]
    assert spark.conf.get(TIMESTAMP_TYPE_CONF) == "INT96"


def test_overlapping_writes_restore_session_config(spark, configure):
    configure({TIMESTAMP_TYPE_CONF: "INT96"})
    first, second = (
        _override_write_settings(spark, {TIMESTAMP_TYPE_CONF: "TIMESTAMP_MICROS"})
        for _ in range(2)
    )
    first.__enter__()
    with pytest.raises(OSError), second:
        first.__exit__(None, None, None)
        assert spark.conf.get(TIMESTAMP_TYPE_CONF) == "TIMESTAMP_MICROS"
        raise OSError
    assert spark.conf.get(TIMESTAMP_TYPE_CONF) == "INT96"


def test_large_source_is_split_across_sort_tasks(spark, configure, table, tmp_path):
    configure({"spark.sql.leafNodeDefaultParallelism": 1})
    count = 20_000
    source_path = str(tmp_path / "source.parquet")
    arrow_table = pa.table(
        [["A" * 1000] * count, [NOON] * count, list(range(count))], SCHEMA.names
    )
    pq.write_table(
        arrow_table,
        source_path,
        row_group_size=1000,
        compression="none",
        use_dictionary=False,
    )
    table.append(spark.read.parquet(source_path), "one", regroup=False)
    assert len(table.read().inputFiles()) == 2
    assert (
        table.read().select("value").distinct().count() == table.read().count() == count
    )


@pytest.mark.parametrize(("count", "digests"), [(300_000, 1), (10_000, 100)])
def test_single_task_output_is_split_across_sort_tasks(
    spark, table, tmp_path, count, digests
):
    source_path = str(tmp_path / "source")
    hashes_sql = (
        f"transform(sequence(1, {digests}), n -> sha2(concat(id, ':', n), 512))"
    )
    df = spark.range(count, numPartitions=1)
    df = df.select(F.array_join(F.expr(hashes_sql), ""), F.lit(NOON), "id")
    append_parquet(df.toDF(*SCHEMA.names), source_path)
    table.append(spark.read.parquet(source_path), "one", regroup=False)
    row_counts = [
        pq.read_metadata(path).num_rows
        for path in tmp_path.glob("table/data/*/*/*.parquet")
    ]
    assert sum(row_counts) == count
    assert max(row_counts) <= count * 2 / 3
