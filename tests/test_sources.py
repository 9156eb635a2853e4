"""Tests for input validation, account selection and source reads."""

import re
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from costlens import CostingConfig, HistoryFolders, SchemaError, SomeAccounts
from costlens.audits.inputs import quarantine_history
from costlens.config import TODAY_ENV_VAR
from costlens.functions.times import ONE_DAY
from costlens.plans.costing import cost_per_query
from costlens.plans.prices import daily_rates
from costlens.sources.accounts import select_accounts
from costlens.sources.schemas import ACCOUNT, HISTORY, METERING, RATE_SHEET
from tests import example
from tests.building import (
    make_arrow_table,
    to_naive_utc,
    day,
    make_flat_prices,
    make_dataframe,
    make_metering_row,
    make_query,
    write,
)
from tests.comparing import assert_rows, physical_plan

LISTED = ["Ab1", "aB1", "C2", "É3"]


@pytest.mark.parametrize(
    ("selector", "accounts"),
    [
        (" all\n", ["Ab1", "C2", "aB1", "É3"]),
        ("c2, C2 ,,", ["C2"]),
        ("AB1", ["Ab1", "aB1"]),
        ("é3", ["é3"]),
        ("all,c2", ["C2", "all"]),
        ("C*,x,x", ["C*", "x"]),
        (" , ", []),
    ],
)
def test_select_accounts_resolves_selector(selector, accounts):
    assert select_accounts(selector, LISTED) == accounts


def test_conform_normalizes_compatible_schema_differences(spark):
    export_df = spark.sql("""
        SELECT
            'A' AS ACCOUNT_LOCATOR, 7 AS warehouse_id, 'extra' AS note,
            TIMESTAMP_NTZ '2024-01-01 10:00:00.000001' AS start_time,
            TIMESTAMP '2024-01-01 11:00:00Z' AS end_time,
            1.50 AS credits_used_compute, NULL AS credits_used_cloud_services
        """)
    conformed_df = METERING.conform(export_df)
    assert conformed_df.schema.simpleString() == METERING.schema.simpleString()
    timestamps = to_naive_utc("01-01 10:00:00.000001"), to_naive_utc("01-01 11:00")
    assert_rows(conformed_df, [("A", 7, *timestamps, 1.5, None, None)])


def test_schema_error_lists_all_missing_and_incompatible_columns(spark):
    export_df = (
        make_dataframe(spark, METERING, [])
        .drop("end_time")
        .withColumn("warehouse_id", F.lit(1.5))
    )
    with pytest.raises(
        SchemaError, match='"warehouse_id" is double.*"end_time" is missing'
    ):
        METERING.conform(export_df)


def test_rejects_table_missing_required_column(spark, tmp_path):
    incomplete_df = make_dataframe(spark, RATE_SHEET, make_flat_prices()).drop(
        "currency"
    )
    incomplete_df.write.parquet(RATE_SHEET.path_in(str(tmp_path)))
    with pytest.raises(SchemaError, match="rate_sheet.*currency"):
        daily_rates(spark, str(tmp_path))


@pytest.mark.parametrize("name", ["a [first].parquet", "z%41 last.parquet"])
def test_rejects_source_when_one_file_lacks_required_column(spark, tmp_path, name):
    data_dir = example.write_tables(tmp_path)
    incomplete_table = make_arrow_table(HISTORY, example.QUERIES).drop_columns(
        "end_time"
    )
    pq.write_table(incomplete_table, f"{HISTORY.path_in(data_dir)}/{name}")
    with pytest.raises(SchemaError, match='"end_time" is missing'):
        cost_per_query(spark, data_dir)

    for account in "AB":
        partition_dir = tmp_path / "sources" / f"{ACCOUNT}={account}"
        for file_name in ("m.parquet", "n.parquet"):
            write(partition_dir / file_name, HISTORY, example.QUERIES[:1])
    pq.write_table(incomplete_table, tmp_path / "sources" / f"{ACCOUNT}=B" / name)
    history_df, errors = HistoryFolders(spark, str(tmp_path / "sources")).read(
        ["A", "B"]
    )
    assert_rows(history_df, [("A",), ("A",)], ACCOUNT)
    assert '"end_time" is missing' in errors["B"]


def test_account_filter_is_pushed_down_to_scan(spark, tmp_path, configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    costs_df = cost_per_query(
        spark, SomeAccounts(example.write_tables(tmp_path, "ABC"), ("B",))
    )
    assert_rows(
        costs_df,
        [("B", row[-1]) for row in example.EXPECTED_COSTS],
        ACCOUNT,
        "query_credits",
    )
    pushed_filters = re.findall("PushedFilters:.*", physical_plan(costs_df))
    assert pushed_filters and all(
        f"EqualTo({ACCOUNT},B)" in filters for filters in pushed_filters
    )


def test_as_of_date_defaults_to_today(spark, tmp_path, monkeypatch):
    monkeypatch.delenv(TODAY_ENV_VAR)
    data_dir = example.write_tables(tmp_path)
    midnight = datetime.now(UTC).replace(hour=0, minute=0, second=0, microsecond=0)
    start_times = {"yesterday": midnight - ONE_DAY, "tomorrow": midnight + ONE_DAY}
    history_rows = [
        make_query(query_id, start, start.replace(minute=5))
        for query_id, start in start_times.items()
    ]
    metering_rows = [make_metering_row(start, 3) for start in start_times.values()]
    for table, rows in ((HISTORY, history_rows), (METERING, metering_rows)):
        write(f"{table.path_in(data_dir)}/rows.parquet", table, rows)
    costs_df = cost_per_query(spark, data_dir)
    assert_rows(costs_df, [("yesterday", 3.0)], "query_id", "compute_credits")


@pytest.mark.parametrize(
    "rule", [{"lookback_days": 0}, {"cloud_services_allowance": -0.1}]
)
def test_rejects_invalid_billing_rules(rule):
    with pytest.raises(ValueError, match=next(iter(rule))):
        CostingConfig(day("01-01"), **rule)


def test_reads_sources_by_literal_account_name_and_casts_types(spark, tmp_path):
    def append_partitioned(df):
        df.write.partitionBy(ACCOUNT).parquet(str(tmp_path), mode="append")

    def make_history(*accounts):
        rows = [
            make_query("q", "01-01 10:00", None, account_locator=account)
            for account in accounts
        ]
        return make_dataframe(spark, HISTORY, rows)

    append_partitioned(make_history("007", "a*", "ab", "x/%41 {y}"))
    append_partitioned(make_history("narrow").withColumn("warehouse_id", F.lit(2)))
    append_partitioned(make_history("broken").drop("end_time"))
    valid_accounts = ["007", "a*", "x/%41 {y}", "narrow"]
    history_df, errors = HistoryFolders(spark, str(tmp_path)).read(
        [*valid_accounts, "broken", "a?"]
    )
    expected = [
        (account, 2 if account == "narrow" else 1) for account in valid_accounts
    ]
    assert_rows(history_df, expected, ACCOUNT, "warehouse_id")
    assert errors.keys() == {"broken", "a?"}
    assert "end_time" in errors["broken"]


def test_quarantine_deduplicates_and_splits_valid_and_invalid_queries(spark, tmp_path):
    valid = make_query("good", "01-01 10:00", "01-01 10:00")
    invalid = make_query("bad", "01-01 10:00", "01-01 09:00", warehouse_id=None)
    excessive_wait = make_query(
        "absurd", "01-01 10:00", "01-01 11:00", compilation_time=2**62
    )
    clean_path = str(tmp_path / "clean")
    history_df = make_dataframe(
        spark, HISTORY, [valid, invalid, valid, invalid, invalid, excessive_wait]
    )
    quarantine_df = quarantine_history(
        history_df, clean_path, str(tmp_path / "quarantine")
    )
    violated_rules = ["ends_before_start", "waits_exceed_run", "no_warehouse_id"]
    expected = [("bad", violated_rules, 3), ("absurd", ["waits_exceed_run"], 1)]
    assert_rows(quarantine_df, expected, "query_id", "rules", "copies")
    clean_df = spark.read.parquet(clean_path)
    assert clean_df.columns == HISTORY.schema.names
    assert_rows(clean_df, [("good",)], "query_id")
