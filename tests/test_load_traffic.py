"""Tests for the data that a load shuffles."""

import re

import pytest

from costlens import BillingInputs, Costing
from costlens.operators import shards as sharding
from costlens.plans.enriched import COST_COLUMNS
from costlens.sources.schemas import HISTORY
from tests import building, example
from tests.comparing import assert_rows, physical_plan


@pytest.fixture
def costing_with(spark, configure, tmp_path):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})

    def make_costing(duplicate_rows):
        data_dir = example.write_tables(tmp_path / "tables")
        building.write(
            f"{HISTORY.path_in(data_dir)}/copies.parquet", HISTORY, duplicate_rows
        )
        return Costing.of(BillingInputs.read(spark, data_dir), example.CONFIG)

    return make_costing


def get_shuffled_columns(df):
    """Return the input columns of each query-level shuffle in the physical plan of ``df``."""
    exchanges = re.findall(r"\(\d+\) Exchange\nInput.*", physical_plan(df))
    return [
        re.findall(r"(\w+)#", exchange)
        for exchange in exchanges
        if "query_id" in exchange
    ]


def test_narrow_and_wide_rows_are_shuffled_once_each(costing_with):
    shuffles = get_shuffled_columns(
        costing_with(example.QUERIES).enriched(by_end_date=True)
    )
    assert sorted("query_text" in columns for columns in shuffles) == [False, True]


@pytest.mark.parametrize(("copies", "adaptive"), [(1, "true"), (6, "false")])
def test_hourly_credits_are_allocated_across_shards(
    costing_with, configure, monkeypatch, copies, adaptive
):
    configure({"spark.sql.adaptive.enabled": adaptive})
    monkeypatch.setattr(sharding, "SHARD_ROWS", 2)
    enriched_df = costing_with(example.QUERIES[:1] * copies).enriched(by_end_date=True)
    assert_rows(enriched_df, example.EXPECTED_COSTS, "query_id", *COST_COLUMNS)


def test_wide_shuffle_orders_low_cardinality_columns_first_and_query_text_last(
    costing_with,
):
    shuffles = get_shuffled_columns(
        costing_with(example.QUERIES).enriched(by_end_date=True)
    )
    columns = [name for name in max(shuffles, key=len) if name in HISTORY.schema.names]
    assert sorted([*columns, "available_at"]) == sorted(HISTORY.schema.names)
    assert (
        columns.index("release_version")
        < columns.index("rows_unloaded")
        < columns.index("start_time")
    )
    assert columns[-2:] == ["query_id", "query_text"]
