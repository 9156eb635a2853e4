"""Streams behind an intake. The damaged files and bad values are made up for the test."""

from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest

from costlens.plans.metering import daily_credits
from costlens.sinks.batch_table import BatchTable
from costlens.sources.schemas import HISTORY, METERING
from costlens.sources.screening import SCREENED_HISTORY
from costlens.streaming import intake as intakes
from costlens.streaming.billing import BillableCloudServices
from costlens.streaming.intake import FileIngestor
from costlens.streaming.landing import HistoryLandingJob
from tests import example
from tests.building import make_dataframe, tear, write
from tests.comparing import assert_rows, assert_tables_equal, to_sorted_tuples
from tests.test_drift import write_drifted_file


def make_ingestor(spark, tmp_path, table=METERING):
    return FileIngestor(spark, str(tmp_path / "intake"), table, example.CONFIG)


def get_file_outcomes(ingestor):
    rows = to_sorted_tuples(
        ingestor.files(), "uri", "rows_passed", "rows_rejected", "problem"
    )
    return {Path(uri).stem: (*counts, bool(error)) for uri, *counts, error in rows}


def assert_billed_once(spark, tmp_path, ingestor):
    job = BillableCloudServices(spark, str(tmp_path / "job"), example.CONFIG)
    job.catch_up(ingestor.arrivals())
    expected = daily_credits(
        make_dataframe(spark, METERING, example.METERING_ROWS), example.CONFIG
    )
    assert_tables_equal(job.read(), expected.select(job.read().columns))


def test_invalid_files_are_skipped_and_ingested_once_fixed(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    rows = example.METERING_ROWS
    decimal_type = pa.decimal128(38, 9)
    write_drifted_file(
        input_dir / "exact.parquet",
        METERING,
        rows[:1],
        credits_used_compute=decimal_type,
    )
    write_drifted_file(
        input_dir / "zoneless.parquet", METERING, rows[1:2], end_time=pa.timestamp("us")
    )
    write_drifted_file(
        input_dir / "worded.parquet", METERING, rows[2:3], credits_used_compute=["many"]
    )
    write(input_dir / "torn.parquet", METERING, rows[3:])
    tear(input_dir / "torn.parquet")
    (input_dir / "junk.parquet").write_text("no table")
    ingestor = make_ingestor(spark, tmp_path)
    ingestor.take_in(str(input_dir))
    passed = (1, 0, False)
    rejected = dict.fromkeys(["worded", "torn", "junk"], (0, 0, True))
    assert get_file_outcomes(ingestor) == {
        "exact": passed,
        "zoneless": passed,
        **rejected,
    }

    write(input_dir / "worded.parquet", METERING, rows[2:3])
    write(input_dir / "torn.parquet", METERING, rows[3:])
    write(input_dir / "exact.parquet", METERING, rows[:1])
    ingestor = make_ingestor(spark, tmp_path)
    for _ in range(2):
        ingestor.take_in(str(input_dir))
    assert ingestor.log.read().count() == 7
    assert [
        Path(uri).stem for uri, _ in to_sorted_tuples(ingestor.refused(str(input_dir)))
    ] == ["junk"]
    assert_billed_once(spark, tmp_path, ingestor)


@pytest.mark.parametrize("step", [(BatchTable, "adopt"), (intakes, "publish_files")])
def test_rows_are_ingested_exactly_once_when_interrupted_before_or_after_commit(
    spark, tmp_path, step
):
    input_dir = tmp_path / "inbox"
    write(input_dir / "hours.parquet", METERING, example.METERING_ROWS)
    with patch.object(*step, side_effect=InterruptedError), pytest.raises(
        InterruptedError
    ):
        make_ingestor(spark, tmp_path).take_in(str(input_dir))
    assert not list(tmp_path.glob("intake/passed/*.parquet"))
    ingestor = make_ingestor(spark, tmp_path)
    ingestor.take_in(str(input_dir))
    assert_billed_once(spark, tmp_path, ingestor)


def test_invalid_row_is_quarantined_and_corrected_row_is_ingested(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    queries = example.QUERIES[:3]
    first_id, invalid_id, last_id = (row["query_id"] for row in queries)
    write_drifted_file(
        input_dir / "text.parquet", HISTORY, queries, bytes_scanned=["12", "n/a", None]
    )
    ingestor = make_ingestor(spark, tmp_path, SCREENED_HISTORY)
    landing = HistoryLandingJob(spark, str(tmp_path / "job"), example.CONFIG)
    ingestor.take_in(str(input_dir))
    landing.catch_up(ingestor.arrivals())
    assert_rows(
        landing.read(), [(first_id, 12), (last_id, None)], "query_id", "bytes_scanned"
    )

    write_drifted_file(
        input_dir / "resent.parquet", HISTORY, queries[1:2], bytes_scanned=[7]
    )
    ingestor.take_in(str(input_dir))
    landing.catch_up(ingestor.arrivals())
    assert_rows(
        landing.read(),
        [(first_id, 12), (invalid_id, 7), (last_id, None)],
        "query_id",
        "bytes_scanned",
    )
    assert get_file_outcomes(ingestor) == {
        "text": (2, 1, False),
        "resent": (1, 0, False),
    }
    rejected_df = ingestor.rejects.read()
    assert_rows(
        rejected_df,
        [(invalid_id, "bytes_scanned", "n/a")],
        "query_id",
        "column",
        "raw_value",
    )
