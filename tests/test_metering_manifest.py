"""Loads that choose their metering files. All damage to files is made up for the test."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from costlens import CostStore, load_increment
from costlens.loads.metering_manifest import ManifestedInputs, MeteringManifest
from costlens.sources.schemas import METERING, SchemaError
from tests import example
from tests.building import (
    make_arrow_table,
    to_instant,
    make_billing_inputs,
    day,
    make_flat_prices,
    make_metering_row,
    make_query,
    tear,
    write,
)
from tests.comparing import assert_rows, to_sorted_tuples


def names(files_df):
    return {uri.rpartition("/")[2] for (uri,) in to_sorted_tuples(files_df, "uri")}


def test_incremental_load_skips_old_files_unless_long_query_overlaps_them(
    spark, tmp_path
):
    root = tmp_path / "metering"
    history = [
        make_query("early", "01-01 10:00", "01-01 10:30"),
        make_query("marking", "01-05 10:00", "01-05 10:30"),
        make_query("long", "01-03 10:00", "01-08 10:30", warehouse_id=2),
        make_query("unpriced", "01-01 10:00", "01-01 10:30", account_locator="B"),
    ]
    base_inputs = make_billing_inputs(spark, history, [], make_flat_prices())

    def run_load(as_of):
        store = CostStore(spark, str(tmp_path / "costs"))
        manifest = MeteringManifest(store, str(root))
        inputs = ManifestedInputs.around(
            manifest, base_inputs.history, base_inputs.rate_sheet, base_inputs.balances
        )
        load_increment(inputs, store, example.CONFIG.on(day(as_of)))
        return store.read()

    def make_rows_for_both_accounts(hour, credits):
        return [
            make_metering_row(hour, credits, account_locator=account)
            for account in "AB"
        ]

    write(root / "first", METERING, make_rows_for_both_accounts("01-01 10:00", 1))
    write(
        root / "third",
        METERING,
        [make_metering_row("01-03 11:00", 2, warehouse_id=2)] * 2,
    )
    write(root / "fifth", METERING, make_rows_for_both_accounts("01-05 10:00", 8))
    run_load("01-06")

    original_stat = (root / "first").stat()
    (root / "first").write_bytes(bytes(original_stat.st_size))
    os.utime(root / "first", ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    write(
        root / "late", METERING, [make_metering_row("01-04 09:00", 16, warehouse_id=2)]
    )
    drifted_table = make_arrow_table(
        METERING, [make_metering_row("01-08 10:00", 32, warehouse_id=2)]
    )
    drifted_table = drifted_table.set_column(
        4, "credits_used_compute", pa.array([32], pa.decimal128(9, 2))
    )
    pq.write_table(drifted_table.drop_columns("available_at"), root / "eighth")
    expected = [("early", 1.0), ("marking", 8.0), ("long", 2 + 2 + 16 + 32.0)]
    assert_rows(run_load("01-09"), expected, "query_id", "compute_credits")


def test_finds_latest_metered_hour_per_account_and_as_of_time(spark, store, tmp_path):
    root = tmp_path / "metering"
    late_row = make_metering_row(
        "01-09 10:00", 1, available_at=to_instant("01-20 00:00")
    )
    rows_by_file = {
        "empty": [],
        "old": [make_metering_row("01-01 10:00", 1)],
        "stopped": [make_metering_row("01-01 10:00", 1, account_locator="B")],
        "undated": [make_metering_row("01-02 10:00", 1, available_at=None)],
        "partly": [make_metering_row("01-03 10:00", 1), late_row],
    }
    for file_name, rows in rows_by_file.items():
        write(root / file_name, METERING, rows)
    manifest = MeteringManifest(store, str(root))
    as_of = to_instant("01-10 00:00")
    assert names(manifest.files) == set(rows_by_file)
    assert names(manifest.needed([], None, None)) == {"partly", "stopped"}
    assert names(manifest.needed([], ["A"], as_of)) == {"partly", "undated"}
    assert names(manifest.needed([day("01-02")], ["B"], None)) == {"stopped", "undated"}

    base_inputs = make_billing_inputs(spark, [], [], [])
    inputs = ManifestedInputs.around(
        manifest, base_inputs.history, base_inputs.rate_sheet, base_inputs.balances
    )
    filtered_inputs = (
        inputs.visible_at(as_of)
        .only(["A"])
        .only(["A", "B"])
        .visible_at(to_instant("02-01 00:00"))
    )
    assert (
        filtered_inputs.metering.count(),
        filtered_inputs.metering_for().count(),
    ) == (3, 2)
    assert inputs.only([]).metering_for().isEmpty()


def test_manifest_is_queryable_by_table_name(spark, tmp_path):
    write(tmp_path / "metering" / "hours", METERING, example.METERING_ROWS)
    store = CostStore(spark, str(tmp_path / "costs"), name="manifested_costs")
    MeteringManifest(store, str(tmp_path / "metering"))
    manifest_df = spark.sql(
        "SELECT file_rows, sort_array(days) FROM manifested_costs_metering_manifest"
    )
    assert_rows(manifest_df, [(5, [day("01-01"), day("01-02")])])


def test_corrupt_new_file_raises_error_with_its_path_until_replaced(store, tmp_path):
    root = tmp_path / "metering"
    write(root / "sound", METERING, example.METERING_ROWS[:2])
    for corrupt_file in (tear, lambda path: path.write_bytes(b"not Parquet")):
        write(root / "other", METERING, example.METERING_ROWS[2:])
        corrupt_file(root / "other")
        with pytest.raises(SchemaError, match="/other$"):
            MeteringManifest(store, str(root))
    write(root / "other", METERING, example.METERING_ROWS[2:])
    write(root / "sound", METERING, example.METERING_ROWS[:1])
    manifest = MeteringManifest(store, str(root))
    assert_rows(manifest.files, [(1,), (3,)], "file_rows")
    assert manifest.rows(manifest.files).count() == 4
