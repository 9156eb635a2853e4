"""Tests for per-file schema validation, including on storage that only Spark can read."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from costlens.sources.footers import find_files_missing_columns
from costlens.sources.schemas import HISTORY, SchemaError
from costlens.sources.tables import read_history
from tests.building import make_arrow_table, make_query
from tests.comparing import records


def test_mounted_table_read_fails_when_a_file_is_missing_a_column(
    spark, tmp_path, mounted
):
    table_dir = tmp_path / "query_history.parquet"
    table_dir.mkdir()
    arrow_table = make_arrow_table(
        HISTORY, [make_query("q", "01-02 10:00", "01-02 10:30")]
    )
    for name in ("a", "c"):
        pq.write_table(arrow_table, table_dir / f"{name}.parquet")
    assert read_history(spark, mounted).count() == 2

    pq.write_table(arrow_table.drop_columns("end_time"), table_dir / "b 1.parquet")
    with pytest.raises(SchemaError, match='"end_time" is missing in .*/b 1.parquet'):
        read_history(spark, mounted)


def test_distinguishes_missing_from_all_null_columns_for_each_type(spark, tmp_path):
    column_types = {
        "words": pa.string(),
        "large": pa.int64(),
        "small": pa.int32(),
        "exact": pa.decimal128(38, 0),
        "fraction": pa.float64(),
        "flag": pa.bool_(),
        "day": pa.date32(),
        "instant": pa.timestamp("us", "UTC"),
        "wall_clock": pa.timestamp("us"),
    }
    arrow_table = pa.table(
        {name: pa.nulls(2, data_type) for name, data_type in column_types.items()}
    )
    pq.write_table(arrow_table, tmp_path / "whole")
    for name in column_types:
        pq.write_table(arrow_table.drop_columns(name), tmp_path / name)
    schema = spark.read.parquet(str(tmp_path / "whole")).schema
    invalid_files_df = find_files_missing_columns(
        spark, [path.as_uri() for path in tmp_path.iterdir()], schema
    )
    assert sorted(
        row["file_path"].rpartition("/")[2] for row in records(invalid_files_df)
    ) == sorted(column_types)
