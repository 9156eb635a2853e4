"""Tests that streaming jobs match their batch SQL regardless of order, batching and restarts."""

import random
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from costlens import CostStore
from costlens.config import DEFAULT_CONFIG
from costlens.definitions import get_sql_definition
from costlens.sources.schemas import HISTORY, METERING
from costlens.streaming.billing import BillableCloudServices, CreditAlerts
from costlens.streaming.credits import ComputeCredits
from costlens.streaming.job import read_parquet_stream
from costlens.streaming.landing import HistoryLandingJob, ingest_and_load
from costlens.streaming.release import MeteredQueryJob
from costlens.streaming.usage import HourlyRuntime, UserActivity
from tests import example
from tests.building import (
    make_arrow_table,
    to_naive_utc,
    day,
    make_metering_row,
    make_query,
    write,
)
from tests.comparing import assert_rows, assert_tables_equal, run_sql


class LandingZone:
    """Streaming source directories, one per table, where tests write input files."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.files = 0

    def deliver(self, table, rows):
        """Write the rows, if any, to a new Parquet file and return the table's stream."""
        table_dir = self.folder / table.name
        table_dir.mkdir(parents=True, exist_ok=True)
        if rows:
            self.files += 1
            write(table_dir / f"{self.files}.parquet", table, rows)
        return read_parquet_stream(
            self.spark, str(table_dir), table, maxFilesPerTrigger=1
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return LandingZone(spark, tmp_path / "inbox")


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "job")


def split_into_random_thirds(table, data_dir):
    rows = pq.read_table(table.path_in(data_dir)).to_pylist()
    random.Random(5).shuffle(rows)
    return [rows[offset::3] for offset in range(3)]


@pytest.mark.parametrize(
    ("job_type", "tables", "definition"),
    [
        (HistoryLandingJob, [HISTORY], "landed_history"),
        (HourlyRuntime, [HISTORY], "hourly_runtime"),
        (UserActivity, [HISTORY], "user_bursts"),
        (BillableCloudServices, [METERING], "metered_days"),
        (CreditAlerts, [METERING], "credit_alerts"),
        (ComputeCredits, [HISTORY, METERING], "query_compute_credits"),
    ],
)
def test_matches_batch_sql_after_out_of_order_input_and_crash(
    spark, awkward_dir, inbox, path, job_type, tables, definition
):
    table_splits = [split_into_random_thirds(table, awkward_dir) for table in tables]

    def deliver_split(index):
        return [
            inbox.deliver(table, splits[index])
            for table, splits in zip(tables, table_splits)
        ]

    job = job_type(spark, path, DEFAULT_CONFIG)
    original_absorb = job.absorb

    def fail_after_second_batch(batch_df, label):
        original_absorb(batch_df, label)
        assert label == "batch-0"

    deliver_split(0)
    with patch.object(job, "absorb", fail_after_second_batch):
        with pytest.raises(StreamingQueryException, match="AssertionError"):
            job.catch_up(*deliver_split(1))

    job = job_type(spark, path, DEFAULT_CONFIG)
    job.catch_up(*deliver_split(2))
    expected = run_sql(get_sql_definition(definition), awkward_dir)
    assert_tables_equal(job.read().select(expected.column_names), expected)


def test_crash_between_table_writes_loses_no_queries(spark, inbox, path):
    history_stream = inbox.deliver(
        HISTORY, [make_query("q", "01-01 10:00", "01-01 10:01")] * 2
    )
    job = HourlyRuntime(spark, path, DEFAULT_CONFIG)
    with patch.object(job.result, "stage", side_effect=OSError("stopped")):
        with pytest.raises(StreamingQueryException, match="stopped"):
            job.catch_up(history_stream)
    job = HourlyRuntime(spark, path, DEFAULT_CONFIG)
    job.catch_up(history_stream)
    assert_rows(job.read(), [("A", 1, to_naive_utc("01-01 10:00"), 1, 60_000)])


def test_small_state_uses_fewer_shuffle_partitions_than_session(
    spark, inbox, path, configure
):
    configure({"spark.sql.shuffle.partitions": 500})
    metering_stream = inbox.deliver(METERING, example.METERING_ROWS)
    streaming_query = BillableCloudServices(spark, path, DEFAULT_CONFIG).start(
        metering_stream, availableNow=True
    )
    streaming_query.awaitTermination()
    assert streaming_query.lastProgress.stateOperators[0].numShufflePartitions == 4
    assert spark.conf.get("spark.sql.shuffle.partitions") == "500"


def test_late_query_merges_bursts_across_month_boundary(spark, inbox, path):
    def deliver_queries(*start_times):
        return inbox.deliver(
            HISTORY,
            [make_query(start, start, None, user_name="u") for start in start_times],
        )

    job = UserActivity(spark, path, DEFAULT_CONFIG)
    job.catch_up(deliver_queries("01-31 23:40", "02-01 00:40", "02-01 01:10:00.000001"))
    assert job.read().count() == 3
    job.catch_up(deliver_queries("02-01 00:10"))
    expected_bursts = [
        (to_naive_utc("01-31 23:40"), 3),
        (to_naive_utc("02-01 01:10:00.000001"), 1),
    ]
    assert_rows(job.read(), expected_bursts, "first_start", "queries")


def test_released_query_restates_only_affected_days(spark, inbox, path):
    def run_credits_job(as_of, queries, metering_rows):
        job = ComputeCredits(spark, path, DEFAULT_CONFIG.on(day(as_of)))
        job.catch_up(
            inbox.deliver(HISTORY, queries), inbox.deliver(METERING, metering_rows)
        )
        credits_by_query = {
            row.query_id: round(row.compute_credits, 9) for row in job.read().collect()
        }
        return credits_by_query, job.result.last_periods()

    queries = [
        make_query("old", "01-01 10:00", "01-01 10:30"),
        make_query("short", "01-05 10:00", "01-05 10:30"),
        make_query("long", "01-05 10:30", "01-08 09:00"),
        make_query("recent", "01-10 08:00", "01-10 09:00"),
    ]
    metering_rows = [
        make_metering_row("01-01 10:00", 1),
        make_metering_row("01-05 10:00", 4),
        make_metering_row("01-07 10:00", 3),
    ]
    assert run_credits_job("01-09", queries, metering_rows)[0] == {"old": 1, "short": 4}
    assert run_credits_job("01-09", [], [make_metering_row("01-10 08:00", 7)]) == (
        {"old": 1, "short": 2, "long": 5},
        [day("01-05"), day("01-08")],
    )
    assert run_credits_job("01-11", queries[:1], []) == (
        {"old": 1, "short": 2, "long": 5, "recent": 7},
        [day("01-10")],
    )


def test_pending_queries_load_when_only_metering_advances(spark, inbox, path, tmp_path):
    data_dir = example.write_tables(tmp_path / "tables")
    history_stream = inbox.deliver(HISTORY, example.QUERIES * 2)
    first_summary_df = ingest_and_load(
        history_stream, data_dir, CostStore(spark, path), example.CONFIG
    )
    assert_rows(first_summary_df, [(6,)], "rows_loaded")

    write(
        f"{METERING.path_in(data_dir)}/more.parquet",
        METERING,
        [make_metering_row("01-02 01:00", 5)],
    )
    store = CostStore(spark, path)
    ingest_and_load(history_stream, data_dir, store, example.CONFIG)
    assert_rows(
        store.enriched.last_batch(), [("q8", 5.0)], "query_id", "compute_credits"
    )
    assert store.read().count() == 7


@pytest.mark.parametrize("column", ["end_time", "warehouse_size"])
def test_file_with_missing_column_is_not_consumed_until_fixed(
    spark, inbox, path, column
):
    history_stream = inbox.deliver(HISTORY, example.QUERIES[:1])
    file_path = inbox.folder / HISTORY.name / "1.parquet"
    pq.write_table(
        make_arrow_table(HISTORY, example.QUERIES[:1]).drop_columns(column), file_path
    )
    job = HourlyRuntime(spark, path, example.CONFIG)
    with pytest.raises(StreamingQueryException, match=f'"{column}" is missing'):
        job.catch_up(history_stream)
    write(file_path, HISTORY, example.QUERIES[:1])
    job.catch_up(history_stream)
    assert_rows(job.read(), [(to_naive_utc("01-01 10:00"), 1)], "hour_start", "queries")


@pytest.mark.parametrize(
    ("job_type", "column", "expected"),
    [(HistoryLandingJob, "query_id", ["a", "b", "c"]), (HourlyRuntime, "queries", [3])],
)
def test_job_resumes_from_compacted_tables(
    spark, inbox, path, job_type, column, expected
):
    first, second, third = (
        make_query(query_id, "01-02 10:00", "01-02 10:30") for query_id in "abc"
    )
    inbox.deliver(HISTORY, [first])
    job = job_type(spark, path, DEFAULT_CONFIG)
    job.catch_up(inbox.deliver(HISTORY, [second]), compact=True)
    assert {len(table.read().inputFiles()) for table in job.tables} == {1}

    resumed_job = job_type(spark, path, DEFAULT_CONFIG)
    resumed_job.catch_up(inbox.deliver(HISTORY, [first, third]))
    assert_rows(resumed_job.read(), [(value,) for value in expected], column)


def test_query_is_buffered_in_state_until_metering_covers_it(spark, inbox, path):
    def deliver_and_run(history_rows, metering_rows, job=None):
        job = job or MeteredQueryJob(
            spark, path, DEFAULT_CONFIG, shards=2 + inbox.files
        )
        job.catch_up(
            inbox.deliver(HISTORY, history_rows), inbox.deliver(METERING, metering_rows)
        )
        return job

    early = make_query("early", "01-01 10:00", "01-01 10:30")
    on_boundary = make_query("edge", "01-01 10:00", "01-01 12:00")
    past_boundary = [
        make_query(f"c{n}", "01-01 10:00", "01-01 12:00:00.000001")
        for n in range(10_000)
    ]
    unmetered = make_query("never", "01-01 09:00", "01-01 09:01", account_locator="B")
    running = make_query("running", "01-01 10:00", None)
    job = deliver_and_run(
        [early, on_boundary, on_boundary, unmetered, running, *past_boundary],
        [make_metering_row("01-01 10:00", None)],
    )
    assert job.held().count() == 10_002

    # Fail this micro-batch after its rows are written but before its state is committed.
    failing_job = MeteredQueryJob(spark, path, DEFAULT_CONFIG)
    original_absorb = failing_job.absorb
    with patch.object(
        failing_job, "absorb", lambda *args: original_absorb(*args) or 1 / 0
    ):
        with pytest.raises(StreamingQueryException):
            deliver_and_run(
                [on_boundary],
                [make_metering_row("01-01 11:00", 1, warehouse_id=9)],
                failing_job,
            )
    assert deliver_and_run([], []).held().count() == 10_001

    assert (
        deliver_and_run([], [make_metering_row("01-01 12:00", 1)]).held().count() == 1
    )
    statuses_df = deliver_and_run(
        [early, make_query("late", "01-01 01:00", "01-01 01:01")], []
    ).statuses()
    assert_rows(
        statuses_df.selectExpr("rtrim('0123456789', query_id) name", "*")
        .groupBy("name", "status", "received_in", "released_in")
        .count(),
        [
            ("early", "released", 1, 1, 1),
            ("edge", "released", 1, 2, 1),
            ("c", "released", 1, 3, 10_000),
            ("late", "released", 4, 4, 1),
            ("never", "held", 1, None, 1),
        ],
    )


def test_metered_query_job_is_empty_before_first_run(spark, path):
    assert MeteredQueryJob(spark, path, DEFAULT_CONFIG).statuses().isEmpty()
