"""Tests for the catalog-backed daily cost mart, using the example dataset."""

from costlens import Costing, CostStore, DailyCosts, backfill, upsert
from costlens.loads.mart import appended_days
from costlens.sources.schemas import ACCOUNT
from tests import example
from tests.building import day
from tests.comparing import assert_rows


def test_refresh_reads_and_overwrites_only_requested_date_partitions(spark, tmp_path):
    costing = Costing.read(
        spark, example.write_tables(tmp_path / "tables", "AB"), example.CONFIG
    )
    store = CostStore(spark, str(tmp_path / "costs"), "summarised")
    mart = DailyCosts(spark.newSession(), str(tmp_path / "daily"), "summarised")
    upsert(costing, store)
    mart.refresh(appended_days(store), 1)

    # Simulate corruption in the partition that later refreshes should not read.
    for path in tmp_path.glob("costs/enriched/data/*/period=2024-01-01/*.parquet"):
        path.write_bytes(b"not Parquet")
    second_day_range = day("01-02"), day("01-03")
    backfill(costing.among(costing.history[ACCOUNT] == "A"), store, *second_day_range)
    mart.refresh_range(*second_day_range, 2)
    expected = [
        ("A", day("01-01"), 4, 1),
        ("B", day("01-01"), 4, 1),
        ("A", day("01-02"), 2, 2),
    ]
    totals_df = spark.table("summarised_daily")
    assert_rows(totals_df, expected, ACCOUNT, "end_date", "queries", "refreshed_in")
