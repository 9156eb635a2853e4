"""Rejected queries come back when they are mended. The bad values are made up for the test."""

import pytest

from costlens import SCREENED_HISTORY, BillingInputs, load_increment, readmit
from costlens.cli import main
from costlens.loads.incremental import read_watermarks
from costlens.loads.readmit import readmissions_table
from costlens.plans.enriched import COST_COLUMNS
from costlens.sources.schemas import HISTORY
from costlens.sources.tables import read_table
from tests import example
from tests.building import day, write
from tests.comparing import assert_rows
from tests.test_drift import write_drifted_file


def read_validated_inputs(spark, data_dir):
    return BillingInputs.read(
        spark, data_dir, read_table(spark, data_dir, SCREENED_HISTORY)
    )


def load_with_invalid_rows(spark, store, directory, *invalid_query_ids):
    data_dir = example.write_tables(directory)
    values = [
        "n/a" if row["query_id"] in invalid_query_ids else "1"
        for row in example.QUERIES
    ]
    path = f"{HISTORY.path_in(data_dir)}/rows.parquet"
    write_drifted_file(path, HISTORY, example.QUERIES, bytes_scanned=values)
    load_increment(read_validated_inputs(spark, data_dir), store, example.CONFIG)
    return data_dir


def test_readmitting_resent_query_reallocates_costs_including_next_day(
    spark, store, tmp_path
):
    data_dir = load_with_invalid_rows(spark, store, tmp_path / "tables", "q3", "q4")
    watermarks = read_watermarks(store)
    write(
        f"{HISTORY.path_in(data_dir)}/resent.parquet", HISTORY, example.QUERIES[3:4] * 2
    )
    inputs = read_validated_inputs(spark, data_dir)
    with pytest.raises(ValueError, match="had not ended"):
        readmit(inputs, store, example.CONFIG.on(day("01-02")))

    changes = readmit(inputs, store, example.CONFIG)
    assert_rows(changes, [(day("01-01"), 1, 0, 0), (day("01-02"), 0, 1, 0)])
    expected = [costs for costs in example.EXPECTED_COSTS if costs[0] != "q3"]
    assert_rows(store.read(), expected, "query_id", *COST_COLUMNS)
    assert read_watermarks(store) == watermarks

    commit_number = store.enriched.commit.number
    assert readmit(inputs, store, example.CONFIG).isEmpty()
    assert store.enriched.commit.number == commit_number
    assert_rows(readmissions_table(store).read(), [("A", "q4", example.CONFIG.as_of)])


def test_corrected_query_after_watermark_is_deferred_to_next_load(
    spark, store, tmp_path
):
    data_dir = load_with_invalid_rows(spark, store, tmp_path / "tables", "q1", "q6")
    example.write_tables(tmp_path / "tables")
    as_of = str(example.CONFIG.as_of)
    main(["--as-of", as_of, "readmit", "--data", data_dir, "--target", store.path])
    store.enriched.refresh()
    assert_rows(store.read(), [(f"q{number}",) for number in range(1, 6)], "query_id")
    assert_rows(readmissions_table(store).read(), [("q1",)], "query_id")
