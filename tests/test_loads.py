"""Tests for incremental loads, crash recovery and restatements, using the example dataset."""

from datetime import datetime
from unittest.mock import patch
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from costlens import (
    BillingInputs,
    ChangeFeed,
    Costing,
    CostStore,
    HistoryFolders,
    backfill,
    compact,
    load_accounts,
    load_increment,
    upsert,
)
from costlens.loads.incremental import (
    finish_load,
    read_watermarks,
    start_load,
    get_unfinished_load,
)
from costlens.loads.ledger import close_months, open_ledger
from costlens.plans.enriched import COST_COLUMNS, ENRICHED_SCHEMA
from costlens.reports.chargeback import charge_users
from costlens.sources.schemas import ACCOUNT, HISTORY, METERING
from tests import example
from tests.building import (
    make_arrow_table,
    to_instant,
    make_billing_inputs,
    to_naive_utc,
    day,
    make_flat_prices,
    make_metering_row,
    make_query,
    tear,
    write,
)
from tests.comparing import assert_rows, records

FIRST_DAY_CONFIG = example.CONFIG.on(day("01-02"))
# With daily loads, q4 and q5 are each allocated the full credits of the hour they share.
EXPECTED_INCREMENTAL_CREDITS = [
    ("q1", 3.0),
    ("q2", 3.0),
    ("q3", 0.0),
    ("q4", 2.0),
    ("q5", 2.25),
    ("q6", 0.75),
]
CREDIT_COLUMNS = ("query_id", "compute_credits")


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


class FailingSources(HistoryFolders):
    """Sources where account B passes validation but fails during cost calculation."""

    def open(self, accounts, window):
        error_expr = F.when(
            F.col(ACCOUNT) == "B", F.raise_error("made up for the test")
        )
        scans, errors = super().open(accounts, window)
        return [
            df.withColumn("user_name", error_expr.otherwise("someone")) for df in scans
        ], errors


def get_local_time():
    return datetime.now(ZoneInfo(example.CONFIG.log_time_zone)).replace(tzinfo=None)


@pytest.fixture(scope="module")
def inputs(spark):
    return make_billing_inputs(spark, *example.TABLES)


@pytest.fixture(scope="module")
def costing(inputs):
    return Costing.of(inputs, example.CONFIG)


def test_loads_append_only_after_watermark_and_backfill_corrects_them(
    spark, inputs, store
):
    load_increment(inputs, store, FIRST_DAY_CONFIG)
    late_query = make_query("late", "01-01 12:00", "01-01 12:30")
    updated_inputs = make_billing_inputs(
        spark, [*example.QUERIES, late_query], *example.TABLES[1:]
    )
    summary = load_increment(updated_inputs, store, example.CONFIG)
    bounds = to_naive_utc("01-01 23:30"), to_naive_utc("01-03 00:00")
    assert_rows(summary, [(day("01-03"), "A", *bounds, 2, 3.3, "completed")])
    assert_rows(
        load_increment(updated_inputs, store, example.CONFIG), [(0,)], "rows_loaded"
    )
    assert store.read().columns == ENRICHED_SCHEMA.names
    assert_rows(store.read(), EXPECTED_INCREMENTAL_CREDITS, *CREDIT_COLUMNS)

    changes = backfill(
        Costing.of(updated_inputs, example.CONFIG), store, day("01-01"), day("01-02")
    )
    assert_rows(changes, [(day("01-01"), 1, 1, 0)])
    # q4 now shares its hour with q5, which ended outside the backfill range and is not updated.
    corrected_credits = dict(EXPECTED_INCREMENTAL_CREDITS) | {"late": 2.0, "q4": 1.0}
    assert_rows(store.read(), list(corrected_credits.items()), *CREDIT_COLUMNS)
    assert read_watermarks(store) == {"A": to_instant("01-02 01:00")}

    assert store.enriched.unused_folders() and compact(store) == []
    assert_rows(
        store.enriched.all_stored_rows(),
        list(corrected_credits.items()),
        *CREDIT_COLUMNS,
    )
    assert read_watermarks(store) == {"A": to_instant("01-02 01:00")}


def test_load_resumes_after_crash_during_or_after_write(spark, inputs, store):
    load_increment(inputs, store, FIRST_DAY_CONFIG)
    original_stage = store.enriched.stage

    def stage_last_row_then_crash(df, regroup):
        assert not regroup, "a daily load needs no second shuffle of its wide rows"
        original_stage(df.filter("query_id = 'q6'"))
        raise SimulatedCrash

    with patch.object(
        store.enriched, "stage", stage_last_row_then_crash
    ), pytest.raises(SimulatedCrash):
        load_increment(inputs, store, example.CONFIG, regroup=False)
    store = CostStore(spark, store.path)
    assert get_unfinished_load(store).marks == {"A": to_instant("01-01 23:30")}
    assert_rows(store.read(), EXPECTED_INCREMENTAL_CREDITS[:4], *CREDIT_COLUMNS)

    with patch.object(store.runs, "stage", side_effect=SimulatedCrash), pytest.raises(
        SimulatedCrash
    ):
        finish_load(inputs, store, FIRST_DAY_CONFIG)
    store = CostStore(spark, store.path)
    finish_load(inputs, store, FIRST_DAY_CONFIG)
    assert get_unfinished_load(store) is None
    assert_rows(store.read(), EXPECTED_INCREMENTAL_CREDITS, *CREDIT_COLUMNS)
    assert_rows(
        store.runs.read(),
        [(day("01-02"), 4), (day("01-03"), 2)],
        "as_of",
        "rows_loaded",
    )


def test_load_prunes_earlier_days_even_with_unmetered_account(spark, store, tmp_path):
    data_dir = example.write_tables(tmp_path / "tables", "AB")
    history_dir, metering_dir = (
        tmp_path / table.path_in("tables") for table in (HISTORY, METERING)
    )
    for file_name, date in (
        ("rows.parquet", "01-01"),
        ("second", "01-03"),
        ("third", "01-05"),
    ):
        write(
            history_dir / file_name,
            HISTORY,
            [make_query(date, f"{date} 10:00", f"{date} 10:30")],
        )
        write(
            metering_dir / file_name, METERING, [make_metering_row(f"{date} 10:00", 4)]
        )
    inputs = BillingInputs.read(spark, data_dir)
    load_increment(inputs, store, example.CONFIG.on(day("01-04")), "AB")
    # Simulate file corruption.
    for table_dir in (history_dir, metering_dir):
        tear(table_dir / "rows.parquet")
    load_increment(inputs, store, example.CONFIG.on(day("01-06")), "AB")
    assert_rows(store.enriched.last_batch(), [("01-05", 4.0)], *CREDIT_COLUMNS)


@pytest.mark.parametrize(
    "job",
    [
        lambda inputs, store: load_increment(inputs, store, FIRST_DAY_CONFIG),
        lambda inputs, store: upsert(Costing.of(inputs, FIRST_DAY_CONFIG), store),
        lambda inputs, store: ChangeFeed(store).advance(inputs, FIRST_DAY_CONFIG),
    ],
    ids=["load", "upsert", "feed"],
)
def test_query_is_billed_by_start_date_when_end_date_is_earlier(spark, store, job):
    overrides = {"warehouse_size": None, "credits_used_cloud_services": 1.0}
    history = [make_query("q", "01-02 00:05", "01-01 23:50", **overrides)]
    latest_hour = make_metering_row("01-05 00:00", 1)
    for metering_rows in (
        [latest_hour],
        [
            latest_hour,
            make_metering_row(
                "01-02 09:00", 10, 2, available_at=to_instant("01-06 00:00")
            ),
        ],
    ):
        job(
            make_billing_inputs(spark, history, metering_rows, make_flat_prices()),
            store,
        )
    assert_rows(store.read(), [("q", 0.5)], "query_id", "query_credits")


def test_unfinished_load_blocks_other_writes(costing, store):
    start_load(store, ["A"], day("01-02"))
    with pytest.raises(RuntimeError, match="unfinished load"):
        start_load(store, ["A"], day("01-03"))
    with pytest.raises(RuntimeError, match="unfinished load"):
        upsert(costing, store)


def test_upsert_inserts_updates_and_deletes(inputs, costing, store):
    upsert(Costing.of(inputs, FIRST_DAY_CONFIG), store)
    assert_rows(
        upsert(costing, store), [(day("01-01"), 0, 1, 0), (day("01-02"), 2, 0, 0)]
    )
    first_load_dates = [day("01-02")] * 4 + [day("01-03")] * 2
    expected = [
        (*costs, loaded_on)
        for costs, loaded_on in zip(example.EXPECTED_COSTS, first_load_dates)
    ]
    assert_rows(store.enriched.read(), expected, "query_id", *COST_COLUMNS, "loaded_on")
    assert_rows(charge_users(store.read()), [(6, 20.15)], "queries", "query_cost")

    previous_commit = store.enriched.commit
    assert upsert(costing, store).isEmpty()
    assert store.enriched.commit == previous_commit

    costing_without_q3 = costing.among(costing.history.query_id != "q3")
    assert_rows(upsert(costing_without_q3, store), [(day("01-01"), 0, 0, 1)])
    assert store.enriched.last_periods() == [day("01-01")]
    assert store.read().count() == 5


def test_upsert_of_selected_accounts_leaves_others_unchanged(spark, store, tmp_path):
    costing = Costing.read(
        spark, example.write_tables(tmp_path / "tables", "AB"), example.CONFIG
    )
    upsert(costing, store)
    costing_without_q3 = costing.among(F.col("query_id") != "q3")
    assert_rows(upsert(costing_without_q3, store, ["B"]), [(day("01-01"), 0, 0, 1)])
    assert_rows(store.read().groupBy(ACCOUNT).count(), [("A", 6), ("B", 5)])


def test_closed_month_is_adjusted_and_never_rewritten(spark, tmp_path):
    def run_month_close(as_of, history):
        metering_rows = [
            make_metering_row(start, 4) for start in ("01-05 10:00", "02-05 10:00")
        ]
        inputs = make_billing_inputs(spark, history, metering_rows, make_flat_prices())
        close_months(
            Costing.of(inputs, example.CONFIG.on(day(as_of))), open_ledger(spark, path)
        )

    path = str(tmp_path)
    overrides = {"query_tag": '{"team": "Ops"}'}
    history = [
        make_query(date, f"{date} 10:00", f"{date} 10:30", **overrides)
        for date in ("01-05", "02-05")
    ]
    run_month_close("02-15", history)
    for _ in range(2):
        run_month_close(
            "03-01", [*history, make_query("late", "01-05 10:00", "01-05 10:10")]
        )
    assert_rows(
        open_ledger(spark, path).read().drop(ACCOUNT, "currency"),
        [
            (day("02-15"), day("01-01"), "ops", "charge", 1, 4.0, 8.0),
            (day("03-01"), day("01-01"), "ops", "adjustment", 0, -1.0, -2.0),
            (day("03-01"), day("01-01"), None, "adjustment", 1, 1.0, 2.0),
            (day("03-01"), day("02-01"), "ops", "charge", 1, 4.0, 8.0),
        ],
    )


def test_backfill_rejects_empty_date_range(costing, store):
    with pytest.raises(ValueError, match="range"):
        backfill(costing, store, day("01-02"), day("01-02"))


def test_failed_accounts_are_logged_without_blocking_others(spark, store, tmp_path):
    data_dir = example.write_tables(tmp_path / "tables", "ABCDE")
    history = make_arrow_table(HISTORY, example.QUERIES).drop_columns(ACCOUNT)
    files = {
        account: tmp_path / "sources" / f"{ACCOUNT}={account}" / "rows.parquet"
        for account in "ABCEZ"
    }
    for account, path in files.items():
        path.parent.mkdir(parents=True)
        pq.write_table(
            history.drop_columns("end_time") if account == "B" else history, path
        )
    # Simulate corruption: the schema stays readable but the first rows are overwritten.
    files["C"].write_bytes(b"PAR1" + b"\xff" * 200 + files["C"].read_bytes()[204:])

    sources = HistoryFolders(spark, str(tmp_path / "sources"))
    started_at = get_local_time()
    summary = load_accounts("a,B,C,D,Z", sources, data_dir, store, example.CONFIG)
    statuses = [("A", 6, "completed"), *((account, 0, "failed") for account in "BCDZ")]
    assert_rows(summary, statuses, ACCOUNT, "rows_loaded", "status")
    assert_rows(store.read(), example.EXPECTED_COSTS, "query_id", *COST_COLUMNS)

    failures = records(store.failures.read())
    assert sorted(row[ACCOUNT] for row in failures) == list("BCDZ")
    for row in failures:
        prefix, _, cause = row["message"].partition(" - caused: ")
        assert prefix == f"Batch Load Failed for the {row[ACCOUNT]}" and cause
        assert started_at < row["logged_at"] < get_local_time()


def test_failure_is_logged_once_before_write_and_next_load_catches_up(
    spark, store, tmp_path
):
    data_dir = example.write_tables(tmp_path / "tables", "ABC")
    root = tmp_path / "sources"
    for account in "AB":
        write(root / f"{ACCOUNT}={account}" / "rows.parquet", HISTORY, example.QUERIES)
    failing_sources = FailingSources(spark, str(root))
    with patch.object(store.enriched, "stage", side_effect=SystemExit), pytest.raises(
        SystemExit
    ):
        load_accounts("ALL", failing_sources, data_dir, store, FIRST_DAY_CONFIG)
    store = CostStore(spark, store.path)
    assert_rows(store.failures.read(), [("C",)], ACCOUNT)

    load_accounts("", failing_sources, data_dir, store, FIRST_DAY_CONFIG)
    assert_rows(store.failures.read(), [("B",), ("C",)], ACCOUNT)
    assert_rows(store.read().groupBy(ACCOUNT).count(), [("A", 4)])

    load_accounts(
        "B", HistoryFolders(spark, str(root)), data_dir, store, example.CONFIG
    )
    assert_rows(
        store.read().filter(F.col(ACCOUNT) == "B"),
        example.EXPECTED_COSTS,
        "query_id",
        *COST_COLUMNS,
    )
