"""Files of one table that differ in their types. The bad values are made up for the test."""

import re
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from costlens import (
    BillingInputs,
    HistoryFolders,
    SchemaError,
    load_accounts,
    load_increment,
)
from costlens.loads import accounts
from costlens.loads.rejects import load_outcomes, rejects_table
from costlens.operators.bounded import small_table
from costlens.plans.costing import cost_per_query
from costlens.plans.enriched import COST_COLUMNS
from costlens.sources.schemas import ACCOUNT, HISTORY, METERING
from costlens.sources.screening import VALIDATION_ERRORS_COLUMN, SCREENED_HISTORY
from costlens.sources.tables import read_history, read_table
from tests import example
from tests.building import (
    make_arrow_table,
    to_instant,
    to_naive_utc,
    make_dataframe,
    make_query,
)
from tests.comparing import assert_rows, physical_plan, records


def write_drifted_file(path, table, rows, **overrides):
    """Write ``rows`` to Parquet in reverse column order, applying type or value ``overrides``."""
    arrow_table = make_arrow_table(table, rows)
    columns = {name: arrow_table[name] for name in reversed(arrow_table.column_names)}
    for name, override in overrides.items():
        is_type = isinstance(override, pa.DataType)
        columns[name] = columns[name].cast(override) if is_type else pa.array(override)
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


@pytest.mark.parametrize("storage", ["local", "mounted"])
def test_schema_drift_does_not_change_costs(spark, tmp_path, mounted, storage):
    data_dir = example.write_tables(tmp_path)
    decimal_type = pa.decimal128(38, 9)
    metering_dir, history_dir = (
        table.path_in(data_dir) for table in (METERING, HISTORY)
    )
    write_drifted_file(
        f"{metering_dir}/rows.parquet", METERING, example.METERING_ROWS[:2]
    )
    write_drifted_file(
        f"{metering_dir}/a.parquet",
        METERING,
        example.METERING_ROWS[2:4],
        credits_used_compute=decimal_type,
    )
    write_drifted_file(
        f"{metering_dir}/z.parquet",
        METERING,
        example.METERING_ROWS[4:],
        end_time=pa.timestamp("us"),
    )
    write_drifted_file(
        f"{history_dir}/again.parquet",
        HISTORY,
        example.QUERIES[:3],
        warehouse_id=pa.int16(),
    )
    costs_df = cost_per_query(
        spark, mounted if storage == "mounted" else data_dir, example.CONFIG
    )
    assert_rows(costs_df, example.EXPECTED_COSTS, "query_id", *COST_COLUMNS)


def test_casts_each_value_and_reports_validation_errors(spark, tmp_path):
    write_drifted_file(
        HISTORY.path_in(str(tmp_path)),
        HISTORY,
        example.QUERIES[:4],
        bytes_scanned=["12", "n/a", None, "9223372036854775808"],
        rows_produced=[3.0, 1.5, None, 7.0],
        end_time=["2024-01-01 10:30:00", "2024-01-01T12:30:00+01:00", None, "soon"],
        error_code=[1, 2, None, 4],
    )
    with pytest.raises(SchemaError, match='"bytes_scanned" is string'):
        read_history(spark, str(tmp_path))
    validated_df = read_table(spark, str(tmp_path), SCREENED_HISTORY)
    assert (
        validated_df.drop(VALIDATION_ERRORS_COLUMN).dtypes
        == make_dataframe(spark, HISTORY, []).dtypes
    )
    expected = [
        ("q1", 12, 3, to_naive_utc("01-01 10:30"), "1"),
        ("q2", None, None, to_naive_utc("01-01 11:30"), "2"),
        ("q3", None, None, None, None),
        ("q4", None, 7, None, "4"),
    ]
    assert_rows(
        validated_df,
        expected,
        "query_id",
        "bytes_scanned",
        "rows_produced",
        "end_time",
        "error_code",
    )
    errors_df = validated_df.selectExpr(
        "query_id", f"inline({VALIDATION_ERRORS_COLUMN})"
    )
    assert_rows(
        errors_df,
        [
            ("q2", "bytes_scanned", "n/a"),
            ("q2", "rows_produced", "1.5"),
            ("q4", "bytes_scanned", "9223372036854775808"),
            ("q4", "end_time", "soon"),
        ],
    )
    assert "query_text" not in physical_plan(errors_df)


def test_wait_time_reaching_year_10000_is_invalid(spark):
    remaining_ms = (
        253_402_300_800_000 - int(to_instant("01-01 10:00").timestamp()) * 1000
    )
    wait_times = {
        "fits": remaining_ms - 1,
        "over": remaining_ms,
        "largest": 2**63 - 1,
        "negative": -(2**63),
    }
    rows = [
        make_query(name, "01-01 10:00", None, queued_repair_time=ms)
        for name, ms in wait_times.items()
    ]
    validated_df = SCREENED_HISTORY.conform(make_dataframe(spark, HISTORY, rows))
    assert {
        row["query_id"]
        for row in records(validated_df)
        if row[VALIDATION_ERRORS_COLUMN]
    } == {"over", "largest"}


def test_invalid_value_rejects_query_without_failing_account(spark, store, tmp_path):
    data_dir = example.write_tables(tmp_path / "tables", "AB")
    root = tmp_path / "sources"
    for account in "AB":
        write_drifted_file(
            root / f"{ACCOUNT}={account}" / "sound", HISTORY, example.QUERIES
        )
    invalid_rows = [
        example.QUERIES[0] | {"compilation_time": 2**63 - 1}
    ] * 2 + example.QUERIES[7:]
    write_drifted_file(
        root / f"{ACCOUNT}=B" / "text",
        HISTORY,
        invalid_rows,
        bytes_scanned=["n/a", "n/a", "?"],
    )
    sources = HistoryFolders(spark, str(root), SCREENED_HISTORY)
    with patch.object(
        accounts, "_culprits", side_effect=AssertionError("no halving is needed")
    ):
        for _ in range(2):
            summary = load_accounts("ALL", sources, data_dir, store, example.CONFIG)
    assert_rows(summary, [("completed",)] * 2, "status")
    assert_rows(
        rejects_table(store).read().drop("rejected_on"),
        [
            ("B", "q1", "bytes_scanned", "n/a"),
            ("B", "q1", "compilation_time", str(2**63 - 1)),
            ("B", "q8", "bytes_scanned", "?"),
        ],
    )
    # With q1 rejected, all credits for its hour are allocated to q2.
    assert_rows(
        load_outcomes(store, "compute_credits").filter("query_id IN ('q1', 'q2')"),
        [
            ("A", "q1", "loaded", None, 3.0),
            ("A", "q2", "loaded", None, 3.0),
            ("B", "q1", "rejected", "bytes_scanned,compilation_time", None),
            ("B", "q2", "loaded", None, 6.0),
        ],
    )


def test_load_outcomes_does_not_shuffle_loaded_queries(
    spark, configure, store, tmp_path
):
    inputs = BillingInputs.read(spark, example.write_tables(tmp_path / "tables"))
    load_increment(inputs, store, example.CONFIG)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": "true",
        }
    )
    loaded_rows = [("A", costs[0], "loaded", None) for costs in example.EXPECTED_COSTS]
    assert_rows(load_outcomes(store), loaded_rows)

    # The first key is already loaded, simulating a rejected query that was later accepted.
    rejects = rejects_table(store)
    keys = [("A", "q1"), ("B", "q1"), ("A", None)]
    rejected_rows = [
        (*key, "bytes_scanned", "n/a", example.CONFIG.as_of) for key in keys
    ]
    rejects.append(small_table(spark, rejected_rows, rejects.schema), "one")
    outcomes_df = load_outcomes(store)
    scan_exchange_pattern = (
        r"Exchange \(\d+\)\n(.* (Project|Filter) .*\n)*.* Scan parquet"
    )
    assert not re.search(scan_exchange_pattern, physical_plan(outcomes_df))
    assert_rows(
        outcomes_df,
        [*loaded_rows, *((*key, "rejected", "bytes_scanned") for key in keys[1:])],
    )
