"""Test the rollup of expired queries into monthly totals, using the example dataset."""

from unittest.mock import patch

import pytest

from costlens import Costing, CostStore, compact, load_increment, upsert
from costlens.loads.incremental import read_watermarks
from costlens.loads.retention import expire, monthly_totals
from costlens.sinks.batch_table import BatchTable
from tests import example
from tests.building import to_instant, make_billing_inputs, day
from tests.comparing import assert_rows

TOTAL_COLUMNS = ("is_expired", "queries", "query_cost")


@pytest.fixture
def inputs(spark, store):
    inputs = make_billing_inputs(spark, *example.TABLES)
    load_increment(inputs, store, example.CONFIG)
    return inputs


def test_expiry_preserves_watermark_and_prevents_reloading(inputs, store):
    assert expire(store, day("01-09"), 7) == []
    assert_rows(
        monthly_totals(store), [(True, 4, 14.8), (False, 2, 5.35)], *TOTAL_COLUMNS
    )
    assert store.enriched.all_stored_rows().count() == 2

    expire(store, day("01-09"), 0)
    compact(store)
    assert store.read().isEmpty() and read_watermarks(store) == {
        "A": to_instant("01-02 01:00")
    }
    load_increment(inputs, store, example.CONFIG)
    upsert(Costing.of(inputs, example.CONFIG), store)
    assert_rows(monthly_totals(store), [(True, 6, 20.15)], *TOTAL_COLUMNS)
    with pytest.raises(ValueError, match="keep_days"):
        expire(store, day("01-09"), -1)


@pytest.mark.usefixtures("inputs")
def test_interrupted_expiry_counts_each_query_exactly_once(spark, store):
    original_publish = BatchTable._publish
    expected_by_failing_table = {
        "enriched": [(False, 6, 20.15)],
        "expired": [(True, 4, 14.8), (False, 2, 5.35)],
    }
    for failing_table, expected in expected_by_failing_table.items():

        def publish_or_fail(table, commit, failing_table=failing_table):
            if table.path.endswith(failing_table):
                raise SystemExit
            original_publish(table, commit)

        with patch.object(BatchTable, "_publish", publish_or_fail), pytest.raises(
            SystemExit
        ):
            expire(CostStore(spark, store.path), day("01-09"), 7)
        assert_rows(
            monthly_totals(CostStore(spark, store.path)), expected, *TOTAL_COLUMNS
        )

    (stale_partition_dir,) = expire(CostStore(spark, store.path), day("01-09"), 7)
    assert stale_partition_dir.endswith("period=2024-01-01")
    assert_rows(
        monthly_totals(store), expected_by_failing_table["expired"], *TOTAL_COLUMNS
    )
