"""Following arrivals and publishing the changes. Damage to files is made up for the test."""

from dataclasses import replace
from unittest.mock import patch

import pytest

from costlens import BillingInputs, CostingConfig, CostStore
from costlens.loads.arrivals import LoadedKeyIndex
from costlens.loads.feed import ChangeFeed
from costlens.loads.incremental import read_watermarks
from costlens.loads.restate import Restatement
from costlens.operators.bloom import build_bloom_filters, with_membership
from costlens.sources.schemas import BALANCES, HISTORY, METERING, RATE_SHEET
from tests.building import (
    to_instant,
    make_billing_inputs,
    day,
    make_flat_prices,
    make_metering_row,
    make_price,
    make_query,
    tear,
    write,
)
from tests.comparing import assert_rows

CONFIG = CostingConfig(day("01-10"))
DAYS = ("01-02", "01-05", "01-08")
HISTORY_ROWS = [make_query(date, f"{date} 10:00", f"{date} 10:30") for date in DAYS]
METERING_ROWS = [make_metering_row(f"{date} 10:00", 4) for date in DAYS]
LATE_QUERY = make_query(
    "late", "01-05 10:00", "01-05 10:10", available_at=to_instant("01-09 00:00")
)
COMPARED_COLUMNS = ("query_id", "change", "is_late", "old_query_cost", "new_query_cost")


def test_late_row_is_loaded_once_without_scanning_other_days(spark, store, tmp_path):
    def advance_feed():
        inputs = BillingInputs.read(spark, str(tmp_path))
        return ChangeFeed(CostStore(spark, store.path)).advance(inputs, CONFIG)

    for table, rows in ((HISTORY, HISTORY_ROWS), (METERING, METERING_ROWS)):
        for date, row in zip(DAYS, rows):
            write(f"{table.path_in(tmp_path)}/{date}", table, [row])
    write(RATE_SHEET.path_in(tmp_path), RATE_SHEET, make_flat_prices())
    write(BALANCES.path_in(tmp_path), BALANCES, [])
    assert_rows(
        advance_feed(),
        [(date, "insert", False, None, 8.0) for date in DAYS],
        *COMPARED_COLUMNS,
    )

    unaffected_globs = (
        "*.parquet/01-02",
        "query*/01-08",
        "costs/enriched/data/*/*-0[28]/*.parquet",
    )
    paths_to_corrupt = [
        path for pattern in unaffected_globs for path in tmp_path.glob(pattern)
    ]
    assert len(paths_to_corrupt) == 5
    for path in paths_to_corrupt:
        tear(path)
    write(f"{HISTORY.path_in(tmp_path)}/late", HISTORY, [LATE_QUERY, LATE_QUERY])
    expected_changes = [
        ("late", "insert", True, None, 2.0),
        ("01-05", "update", False, 8.0, 6.0),
    ]
    assert_rows(advance_feed(), expected_changes, *COMPARED_COLUMNS)

    redelivered_query = LATE_QUERY | {"available_at": to_instant("01-09 12:00")}
    write(f"{HISTORY.path_in(tmp_path)}/again", HISTORY, [redelivered_query])
    with patch.object(Restatement, "of", wraps=Restatement.of) as restatement_spy:
        assert advance_feed().isEmpty()
    assert restatement_spy.call_args.args[2] == set()


def test_feed_reflects_price_lookback_and_config_changes(spark, store):
    inputs = make_billing_inputs(spark, HISTORY_ROWS, METERING_ROWS, make_flat_prices())
    feed = ChangeFeed(store)
    feed.advance(inputs, config := replace(CONFIG, lookback_days=9))
    prices = [*make_flat_prices(), make_price("01-07", "compute", 3)]
    repriced_inputs = make_billing_inputs(spark, HISTORY_ROWS, METERING_ROWS, prices)
    assert_rows(
        feed.advance(repriced_inputs, config.on(day("01-11"))),
        [("01-02", "delete", False, 8.0, None), ("01-08", "update", False, 8.0, 12.0)],
        *COMPARED_COLUMNS,
    )
    assert_rows(
        feed.advance(repriced_inputs, CONFIG.on(day("01-06"))),
        [("01-02", "insert", True, None, 8.0), ("01-08", "delete", False, 12.0, None)],
        *COMPARED_COLUMNS,
    )
    assert read_watermarks(store) == {"A": to_instant("01-05 10:30")}


def test_run_interrupted_between_commits_is_published_exactly_once(spark, store):
    inputs = make_billing_inputs(spark, HISTORY_ROWS, METERING_ROWS, make_flat_prices())
    feed = ChangeFeed(store)
    with patch.object(feed.changes, "adopt", side_effect=SystemExit), pytest.raises(
        SystemExit
    ):
        feed.advance(inputs, CONFIG)
    resumed_feed = ChangeFeed(CostStore(spark, store.path))
    assert resumed_feed.advance(inputs, CONFIG).isEmpty()
    assert_rows(
        resumed_feed.changes.read(),
        [(date, "insert") for date in DAYS],
        "query_id",
        "change",
    )


def test_bloom_filter_false_positive_is_still_detected_as_new(spark, store):
    queries_df = make_billing_inputs(spark, [LATE_QUERY], [], []).history.selectExpr(
        "account_locator", "query_id", "DATE '2024-01-05' AS end_date"
    )
    key_index = LoadedKeyIndex(store)
    saturated_filter_df = queries_df.selectExpr(
        "end_date", "1L AS words", "0L AS word", "-1L AS bits"
    )
    key_index.filters.append(saturated_filter_df, "lets everything through")
    assert_rows(key_index.unloaded(queries_df, [day("01-05")]), [("late",)], "query_id")


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(30_000).selectExpr("id", "id % 3 AS kind")
    filters_df = build_bloom_filters(
        keys_df.filter("id < 15000 AND kind < 2"), "kind", ["id"]
    )
    matched_df = with_membership(keys_df, filters_df, "kind", ["id"], "passes").filter(
        "passes"
    )
    counts_df = matched_df.selectExpr(
        "count_if(id < 15000)", "count_if(kind = 2)", "count(*) < 10100"
    )
    assert_rows(counts_df, [(10_000, 0, True)])
