"""Check per-query costs against hand-calculated values."""

import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from costlens import Costing, CostingConfig
from costlens.config import DEFAULT_CONFIG
from costlens.functions.times import EPOCH
from costlens.plans.enriched import COST_COLUMNS, ENRICHED_SCHEMA
from tests import example
from tests.building import (
    make_billing_inputs,
    to_naive_utc,
    day,
    make_flat_prices,
    make_metering_row,
    make_price,
    make_query,
)
from tests.comparing import assert_rows, assert_tables_equal, physical_plan, records

MINUTE_MS = 60_000


def make_isolated_query(account, start="01-05 10:10", end="01-05 10:20", **columns):
    """Build a query in its own account, reusing the same query and warehouse IDs for every case."""
    return make_query("q", start, end, account_locator=account, **columns)


# Each account has 6 credits in each of these hours, unless overridden below.
METERED_HOURS = ("01-02 23:00", "01-03 00:00", "01-05 10:00", "01-05 12:00")
EDGE_CONFIG = CostingConfig(as_of=day("01-07"), lookback_days=5)
EDGE_CASES = [
    (make_isolated_query("a lone short query pays the whole hour"), 6.0),
    (
        make_isolated_query(
            "hours before the lookback are free", "01-02 23:30", "01-03 00:30"
        ),
        6.0,
    ),
    (
        make_isolated_query("an unmetered hour in between is free", end="01-05 12:30"),
        12.0,
    ),
    (make_isolated_query("ends on the hour", end="01-05 12:00"), 6.0),
    (make_isolated_query("ends on the horizon", "01-05 12:30", "01-05 13:00"), 6.0),
    (make_isolated_query("zero length", end="01-05 10:10"), 0.0),
    (
        make_isolated_query(
            "runs backwards within its hour", compilation_time=20 * MINUTE_MS
        ),
        6.0,
    ),
    (
        make_isolated_query(
            "a lock is no wait", transaction_blocked_time=600 * MINUTE_MS
        ),
        6.0,
    ),
    (
        make_isolated_query(
            "null wait without a warehouse", compilation_time=None, warehouse_size=None
        ),
        0.0,
    ),
    (make_isolated_query("null credits"), None),
    (make_isolated_query("still running", end=None), "unfinished"),
    (make_isolated_query("ends at the epoch", end=EPOCH), "unfinished"),
    (make_isolated_query("ends at midnight of as_of", end="01-07 00:00"), "too_recent"),
    (make_isolated_query("never metered", warehouse_size=None), "no_metering"),
    (
        make_isolated_query("just past the horizon", end="01-05 13:00:00.000001"),
        "past_horizon",
    ),
    (make_isolated_query("null wait", queued_repair_time=None), "null_wait"),
    (
        make_isolated_query("zero length on the hour", "01-05 10:00", "01-05 10:00"),
        "no_slice",
    ),
    (
        make_isolated_query(
            "waits into the next hour", compilation_time=60 * MINUTE_MS
        ),
        "no_slice",
    ),
    (
        make_isolated_query("wholly before the lookback", "01-02 23:10", "01-03 00:00"),
        "no_slice",
    ),
    (
        make_isolated_query("unmetered hour", "01-05 11:10", "01-05 11:20"),
        "unmetered_hours",
    ),
    (make_isolated_query("unknown warehouse", warehouse_id=None), "unmetered_hours"),
    (make_isolated_query("cloud price only"), "no_compute_price"),
    (make_isolated_query("starts on an unmetered day", "01-04 23:00"), "unmetered_day"),
    (make_isolated_query("compute price only"), "no_cloud_price"),
]


@pytest.fixture(scope="module")
def worked(spark):
    return Costing.of(make_billing_inputs(spark, *example.TABLES), example.CONFIG)


@pytest.fixture(scope="module")
def edge_outcomes(spark):
    history = [row for row, _ in EDGE_CASES]
    accounts = [row["account_locator"] for row in history]
    metering = [
        make_metering_row(
            hour, None if account == "null credits" else 6, account_locator=account
        )
        for account in accounts
        for hour in METERED_HOURS
        if account != "never metered"
    ]
    missing_prices = {
        ("cloud price only", "compute"),
        ("compute price only", "cloud services"),
    }
    prices = [
        row
        for account in accounts
        for row in make_flat_prices(account)
        if (account, row["usage_type"]) not in missing_prices
    ]
    costing = Costing.of(
        make_billing_inputs(spark, history * 2, metering, prices), EDGE_CONFIG
    )
    return records(costing.assess())


@pytest.mark.parametrize(
    ("account", "outcome"),
    [(row["account_locator"], outcome) for row, outcome in EDGE_CASES],
)
def test_returns_compute_credits_or_uncosted_reason(edge_outcomes, account, outcome):
    (row,) = [row for row in edge_outcomes if row["account_locator"] == account]
    assert (row["uncosted_reason"] or row["compute_credits"]) == pytest.approx(outcome)


def test_example_dataset_matches_expected_costs(worked):
    assert_rows(worked.queries(), example.EXPECTED_COSTS, "query_id", *COST_COLUMNS)


def test_all_enriched_columns_can_be_selected(worked):
    selected_df = worked.queries(*ENRICHED_SCHEMA.names).select(*ENRICHED_SCHEMA.names)
    assert_tables_equal(selected_df, worked.enriched())


def test_enriched_table_has_expected_schema_and_column_order(worked):
    enriched_df = worked.enriched()
    assert enriched_df.schema.simpleString() == ENRICHED_SCHEMA.simpleString()
    expected_by_position = {
        1: "account_locator",
        9: "execution_start_time",
        10: "query_text",
        64: "query_acceleration_upper_limit_scale_factor",
        65: "total_elapsed_time_ms",
        73: "ran_on_warehouse",
        79: "total_elapsed_time_s",
        87: "currency",
    }
    assert len(enriched_df.columns) == 87
    assert {
        position: enriched_df.columns[position - 1] for position in expected_by_position
    } == expected_by_position
    assert_rows(
        enriched_df.filter("query_id = 'q2'"),
        [(to_naive_utc("01-01 10:50"), 60_000, 60.0, 6.4)],
        *(
            "execution_start_time",
            "compilation_time_ms",
            "compilation_time_s",
            "query_cost",
        ),
    )


def test_date_before_first_price_uses_latest_cloud_services_price(spark):
    row = make_query("q", "01-01 10:00", "01-01 10:01", credits_used_cloud_services=4.0)
    inputs = make_billing_inputs(
        spark,
        [row | {"warehouse_size": None}],
        [make_metering_row("01-01 10:00", 10, 2)],
        [
            make_price("01-02", "cloud services", 3),
            make_price("01-03", "cloud services", 5, currency="EUR"),
        ],
    )
    costs_df = Costing.of(inputs, example.CONFIG).queries()
    # The query reports twice the metered usage, so it is charged twice the one billable credit.
    assert_rows(
        costs_df, [(2.0, 10.0, "EUR")], "query_credits", "query_cost", "currency"
    )


def test_scans_history_once_with_column_pruning_and_predicate_pushdown(
    spark, sample_dir
):
    costing = Costing.read(spark, sample_dir, DEFAULT_CONFIG)
    plan = physical_plan(costing.queries("user_name").filter("user_name IS NOT NULL"))
    (scan,) = [node for node in plan.split("\n\n") if "query_history.parquet" in node]
    assert re.search(r"PushedFilters:.*LessThan\(end_time", scan)
    assert "query_text" not in scan


def test_skewed_warehouse_hour_is_split_across_tasks(spark, worked, configure):
    configure(
        {
            "spark.sql.adaptive.enabled": True,
            "spark.sql.shuffle.partitions": 8,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        }
    )
    query_count = 20_000
    query_ids = F.explode(
        F.sequence(F.lit(1), F.lit(query_count)).cast("array<string>")
    )
    skewed_df = worked.history.filter("query_id = 'q1'").withColumn(
        "query_id", query_ids
    )
    skewed_costing = replace(worked, history=skewed_df)
    costs = records(skewed_costing.queries().withColumn("task", F.spark_partition_id()))
    assert max(Counter(row["task"] for row in costs).values()) < query_count / 4
    assert sum(row["compute_credits"] for row in costs) == pytest.approx(4)
