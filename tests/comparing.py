"""Helpers for comparing Spark results with each other and with the reference SQL."""

from __future__ import annotations

import io
import math
from contextlib import redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run ``statement`` in DuckDB over the Parquet files in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def physical_plan(result: DataFrame) -> str:
    """Return the formatted ``explain`` output for ``result``."""
    with redirect_stdout(io.StringIO()) as output:
        result.explain("formatted")
    return output.getvalue()


def _normalize_value(value):
    is_tz_aware = isinstance(value, datetime) and value.tzinfo
    return value.astimezone(UTC).replace(tzinfo=None) if is_tz_aware else value


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def records(result: DataFrame | pa.Table) -> list[dict]:
    """Return the rows as dictionaries, with timestamps normalized to naive UTC."""
    rows = _to_arrow(result).to_pylist()
    return [
        {name: _normalize_value(value) for name, value in row.items()} for row in rows
    ]


def to_sorted_tuples(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples, selecting only ``columns`` if given."""
    table = _to_arrow(result)
    table = table.select(columns) if columns else table
    return sorted((tuple(row.values()) for row in records(table)), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    non_float_key = [(v is None, 0 if isinstance(v, float) else v) for v in row]
    return non_float_key, [v for v in row if isinstance(v, float)]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows(
    result: DataFrame | pa.Table, expected: list[tuple], *columns: str
) -> None:
    """Assert that ``result`` contains exactly the ``expected`` rows, in any order."""
    actual_rows = to_sorted_tuples(result, *columns)
    expected_rows = sorted(expected, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, since floats may differ by rounding error."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])


def _to_comparable_values(column: pa.ChunkedArray) -> list:
    return (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
    ).to_pylist()


def assert_tables_equal(
    result: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal column names, types and rows."""
    actual_table = _sort_table(_to_arrow(result))
    expected_table = _sort_table(_to_arrow(expected))
    assert _get_column_types(actual_table) == _get_column_types(
        expected_table
    ), f"{_get_column_types(actual_table)} != {_get_column_types(expected_table)}"
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} rows, expected {expected_table.num_rows}"
    for name in actual_table.column_names:
        for row, matches in enumerate(
            map(
                _values_match,
                _to_comparable_values(actual_table[name]),
                _to_comparable_values(expected_table[name]),
            )
        ):
            assert (
                matches
            ), f"{name}: {records(actual_table.take([row]))} != {records(expected_table.take([row]))}"
