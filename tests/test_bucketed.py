"""A history in buckets is costed and loaded without a shuffle of its wide rows."""

import re
import uuid
from dataclasses import replace
from unittest.mock import patch

import pytest

from costlens import BillingInputs, Costing
from costlens.config import DEFAULT_CONFIG
from costlens.definitions import get_sql_definition
from costlens.loads.accounts import load_sources
from costlens.sources.bucketed import BucketedHistory
from costlens.sources.schemas import HISTORY
from costlens.streaming.job import read_parquet_stream
from tests import example
from tests.building import day, make_query, write
from tests.comparing import assert_rows, assert_tables_equal, physical_plan, run_sql


@pytest.fixture(autouse=True)
def nothing_is_small(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})


@pytest.fixture
def open_history(spark, tmp_path):
    path = str(tmp_path / "it's bucketed")
    return lambda buckets: BucketedHistory(
        spark, path, f"history_{uuid.uuid4().hex}", buckets
    )


def count_query_text_exchanges(df):
    """Count the shuffle and broadcast exchanges that carry query text in the physical plan of ``df``."""
    exchange_inputs = re.findall(r"\(\d+\) \w*Exchange\nInput.*", physical_plan(df))
    assert exchange_inputs
    return sum(
        "query_text" in columns or "packed" in columns for columns in exchange_inputs
    )


@pytest.mark.parametrize(("buckets", "adaptive"), [(2, "true"), (5, "false")])
def test_wide_rows_are_not_shuffled_or_broadcast(
    spark, awkward_dir, open_history, configure, buckets, adaptive
):
    configure({"spark.sql.adaptive.enabled": adaptive})
    inputs = BillingInputs.read(spark, awkward_dir)
    history = open_history(buckets)
    history.append(inputs.history)
    history.append(inputs.history.filter("account_locator = '007'"))
    unbucketed = Costing.of(inputs, DEFAULT_CONFIG)
    enriched = replace(unbucketed, history=history.rows()).enriched()
    assert (
        count_query_text_exchanges(unbucketed.enriched()),
        count_query_text_exchanges(enriched),
    ) == (1, 0)
    assert_tables_equal(
        enriched, run_sql(get_sql_definition("query_history_enriched"), awkward_dir)
    )


def test_load_prunes_date_partitions_and_writes_without_shuffling_wide_rows(
    spark, store, open_history, tmp_path
):
    data_dir = example.write_tables(tmp_path / "tables")
    landing_dir = tmp_path / "inbox"
    future_query = make_query("ahead", "06-01 10:00", "06-01 11:00")
    write(
        landing_dir / "rows.parquet",
        HISTORY,
        [*example.QUERIES, *example.QUERIES, future_query],
    )
    open_history(2).catch_up(read_parquet_stream(spark, str(landing_dir), HISTORY))
    # Deliberately corrupt a partition outside the date range of every load.
    (future_file,) = tmp_path.glob("*/data/end_date=2024-06-01/*.parquet")
    future_file.write_bytes(b"not Parquet")

    reopened = open_history(7)
    assert reopened.buckets == 2
    with patch.object(
        store.enriched, "_write", wraps=store.enriched._write
    ) as write_spy:
        for as_of in ("01-02", "01-03"):
            load_sources(
                ["A"], reopened, data_dir, store, example.CONFIG.on(day(as_of))
            )
    assert [
        count_query_text_exchanges(call.args[0]) for call in write_spy.call_args_list
    ] == [0, 0]
    assert_rows(
        store.runs.read(), [(4, "completed"), (2, "completed")], "rows_loaded", "status"
    )
