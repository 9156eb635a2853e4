"""Every job shuffles the wide rows that it stores once. Bad values are made up for the test."""

from dataclasses import replace
from unittest.mock import patch

import pytest

import costlens
from costlens import BillingInputs, Costing, CostStore
from costlens.loads import readmit as readmission
from costlens.loads.concurrent import Loader
from costlens.loads.incremental import finish_load, start_load
from costlens.loads.manifest import load_new_files
from costlens.loads.mart import appended_days
from costlens.plans.enriched import COST_COLUMNS
from costlens.sinks.batch_table import BatchTable
from costlens.sources.schemas import ACCOUNT, HISTORY
from costlens.streaming.landing import HistoryLandingJob
from tests import building, example
from tests.comparing import assert_rows, physical_plan
from tests.test_bucketed import count_query_text_exchanges
from tests.test_loads import FailingSources
from tests.test_readmit import load_with_invalid_rows

QUERY_COST_COLUMNS = ("query_id", *COST_COLUMNS)


@pytest.fixture
def data_dir(tmp_path):
    return example.write_tables(tmp_path / "tables")


@pytest.fixture
def inputs(spark, data_dir):
    return BillingInputs.read(spark, data_dir)


@pytest.fixture
def shuffles(configure, monkeypatch):
    """Record how many exchanges carry `query_text` in the plan of each wide batch written."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": "true",
        }
    )
    shuffle_counts = []
    original_write = BatchTable._write

    def count_shuffles_and_write(table, df):
        if "query_text" in df.columns:
            shuffle_counts.append(count_query_text_exchanges(df))
        return original_write(table, df)

    monkeypatch.setattr(BatchTable, "_write", count_shuffles_and_write)
    return shuffle_counts


def test_upsert_enriches_only_changed_hours(inputs, store, shuffles):
    costing = Costing.of(inputs, example.CONFIG)
    costlens.upsert(costing.among(inputs.history["query_id"] != "q4"), store)
    restate = costlens.loads.restate
    with patch.object(
        restate, "attach_costs", wraps=restate.attach_costs
    ) as attach_costs_spy:
        costlens.upsert(costing, store)
    assert shuffles == [1, 1]
    assert_rows(attach_costs_spy.call_args.args[0], [("q4",), ("q5",)], "query_id")
    assert_rows(store.read(), example.EXPECTED_COSTS, *QUERY_COST_COLUMNS)


def test_change_feed_writes_entries_without_extra_shuffle(inputs, store, shuffles):
    feed = costlens.ChangeFeed(store)
    with patch.object(feed.changes, "_write", wraps=feed.changes._write) as write_spy:
        changes_df = feed.advance(inputs, example.CONFIG)
    assert shuffles == [1]
    assert ") Exchange" not in physical_plan(write_spy.call_args.args[0])
    assert_rows(
        changes_df,
        [(row[0], "insert") for row in example.EXPECTED_COSTS],
        "query_id",
        "change",
    )


def test_history_landing_and_load_shuffle_once_per_batch(
    spark, inputs, store, shuffles, tmp_path
):
    landing_job = HistoryLandingJob(spark, str(tmp_path / "landed"), example.CONFIG)
    landing_job.absorb(inputs.history.filter("query_id < 'q4'"), "first")
    landing_job.absorb(inputs.history.union(inputs.history), "second")
    assert_rows(
        landing_job.read(), [(row["query_id"],) for row in example.QUERIES], "query_id"
    )
    costlens.load_increment(
        replace(inputs, history=landing_job.read()), store, example.CONFIG
    )
    assert shuffles == [1, 1, 1]
    assert_rows(store.read(), example.EXPECTED_COSTS, *QUERY_COST_COLUMNS)


def test_corrected_query_lookup_prunes_query_text(spark, inputs, store, tmp_path):
    load_with_invalid_rows(spark, store, tmp_path / "spoilt", "q4")
    with patch.object(readmission, "stored", wraps=readmission.stored) as stored_spy:
        costlens.readmit(inputs, store, example.CONFIG)
    assert "query_text" not in stored_spy.call_args.args[0].columns
    assert_rows(store.read(), example.EXPECTED_COSTS, *QUERY_COST_COLUMNS)


def test_manifest_load_and_report_avoid_extra_shuffles(
    data_dir, store, shuffles, tmp_path
):
    building.write(
        tmp_path / "sources" / f"{ACCOUNT}=A" / "rows", HISTORY, example.QUERIES * 2
    )
    report_df = load_new_files(
        str(tmp_path / "sources"), data_dir, store, example.CONFIG
    )
    assert shuffles == [1]
    partitioning_lines = [
        line
        for line in physical_plan(report_df).splitlines()
        if "hashpartitioning" in line
    ]
    assert sum("query_id" in line for line in partitioning_lines) == 2
    assert_rows(report_df, [(16, 6)], "file_rows", "rows_loaded")


def test_failing_account_is_isolated_without_enriching_others(spark, store, tmp_path):
    data_dir = example.write_tables(tmp_path / "tables", "AB")
    sources_dir = tmp_path / "sources"
    for account in "AB":
        building.write(
            sources_dir / f"{ACCOUNT}={account}" / "rows.parquet",
            HISTORY,
            example.QUERIES,
        )
    sources = FailingSources(spark, str(sources_dir))
    with patch.object(
        Costing, "enriched", autospec=True, side_effect=Costing.enriched
    ) as enriched_spy:
        with patch.object(
            store.enriched, "stage", wraps=store.enriched.stage
        ) as stage_spy:
            summary_df = costlens.load_accounts(
                "ALL", sources, data_dir, store, example.CONFIG
            )
    assert enriched_spy.call_count == stage_spy.call_count
    assert_rows(summary_df, [(6, "completed"), (0, "failed")], "rows_loaded", "status")


def test_load_into_catalog_table_shuffles_once(spark, inputs, shuffles, tmp_path):
    store = CostStore(spark, str(tmp_path / "costs"), "shuffled_once")
    costlens.load_increment(inputs, store, example.CONFIG)
    assert shuffles == [1]
    assert_rows(
        spark.table("shuffled_once"), example.EXPECTED_COSTS, *QUERY_COST_COLUMNS
    )


def test_backfill_shuffles_once(inputs, store, shuffles):
    date_range = building.day("01-02"), building.day("01-03")
    costlens.backfill(Costing.of(inputs, example.CONFIG), store, *date_range)
    assert shuffles == [1]
    assert_rows(store.read(), example.EXPECTED_COSTS[4:], *QUERY_COST_COLUMNS)


def test_compaction_is_noop_after_single_load(inputs, store, shuffles):
    costlens.load_increment(inputs, store, example.CONFIG)
    costlens.compact(store)
    assert shuffles == [1]
    assert len(store.read().inputFiles()) == len(store.enriched.periods()) == 2


def test_concurrent_loader_shuffles_once(inputs, store, shuffles):
    loader = Loader("one", store, ["A"], example.CONFIG)
    loader.commit(loader.write(inputs))
    assert shuffles == [1]
    assert_rows(store.read(), example.EXPECTED_COSTS, *QUERY_COST_COLUMNS)


def test_load_with_daily_costs_refresh_shuffles_once(spark, inputs, shuffles, tmp_path):
    store = CostStore(spark, str(tmp_path / "costs"), "followed")
    costlens.load_increment(inputs, store, example.CONFIG)
    costlens.DailyCosts(spark, str(tmp_path / "daily"), "followed").refresh(
        appended_days(store), 1
    )
    assert shuffles == [1]
    assert_rows(spark.table("followed_daily"), [(4,), (2,)], "queries")


def test_resumed_load_shuffles_once(spark, inputs, store, shuffles):
    start_load(store, ["A"], example.CONFIG.as_of)
    reopened_store = CostStore(spark, store.path)
    finish_load(inputs, reopened_store, example.CONFIG)
    assert shuffles == [1]
    assert_rows(reopened_store.read(), example.EXPECTED_COSTS, *QUERY_COST_COLUMNS)


def test_load_with_rejected_query_shuffles_once(spark, store, shuffles, tmp_path):
    load_with_invalid_rows(spark, store, tmp_path / "spoilt", "q3")
    assert shuffles == [1]
    assert_rows(
        store.read(),
        [row for row in example.EXPECTED_COSTS if row[0] != "q3"],
        *QUERY_COST_COLUMNS,
    )


def test_load_of_all_accounts_shuffles_once(spark, data_dir, store, shuffles, tmp_path):
    building.write(
        tmp_path / "sources" / f"{ACCOUNT}=A" / "rows", HISTORY, example.QUERIES
    )
    sources = costlens.HistoryFolders(spark, str(tmp_path / "sources"))
    costlens.load_accounts("ALL", sources, data_dir, store, example.CONFIG)
    assert shuffles == [1]
    assert_rows(store.read(), example.EXPECTED_COSTS, *QUERY_COST_COLUMNS)
