"""Tests for concurrent loaders writing the example dataset to a shared store."""

from concurrent.futures import ThreadPoolExecutor
from unittest.mock import patch

import pytest

from costlens import BillingInputs, CostStore
from costlens.loads.concurrent import Loader, loader_audit_table
from costlens.loads.incremental import start_load
from costlens.plans.enriched import COST_COLUMNS
from costlens.sources.schemas import ACCOUNT
from tests import example
from tests.comparing import assert_rows

ALL_COSTS = [(account, *costs) for account in "ABC" for costs in example.EXPECTED_COSTS]


@pytest.fixture
def inputs(spark, tmp_path):
    return BillingInputs.read(spark, example.write_tables(tmp_path / "tables", "ABC"))


@pytest.fixture
def loader(spark, store):
    def make_loader(accounts, view=None):
        return Loader(
            accounts, CostStore(spark, store.path, view), accounts, example.CONFIG
        )

    return make_loader


def test_loader_skips_superseded_account_on_commit_conflict(inputs, store, loader):
    slow_loader = loader("AB")
    fast_loader = loader("BC")
    pending_batches = [fast_loader.write(inputs)]
    original_adopt = slow_loader.store.enriched.adopt

    def adopt_after_competing_commit(*args, **kwargs):
        if pending_batches:
            fast_loader.commit(pending_batches.pop())
        original_adopt(*args, **kwargs)

    with patch.object(
        slow_loader.store.enriched, "adopt", adopt_after_competing_commit
    ):
        slow_loader.commit(slow_loader.write(inputs))
    expected = [("AB", "A", "completed", 6), ("AB", "B", "superseded", 0)]
    expected += [("BC", "B", "completed", 6), ("BC", "C", "completed", 6)]
    assert_rows(
        loader_audit_table(store).read(),
        expected,
        "loader",
        ACCOUNT,
        "status",
        "rows_loaded",
    )
    assert_rows(store.read(), ALL_COSTS, ACCOUNT, "query_id", *COST_COLUMNS)


def test_concurrent_loaders_load_each_account_exactly_once(
    spark, inputs, store, loader
):
    loaders = [loader(accounts, "raced_costs") for accounts in ("AB", "BC", "AC")]
    with ThreadPoolExecutor() as pool:
        batches = list(pool.map(lambda worker: worker.write(inputs), loaders))
        list(pool.map(Loader.commit, loaders, batches))
    assert_rows(
        spark.table("raced_costs"), ALL_COSTS, ACCOUNT, "query_id", *COST_COLUMNS
    )
    statuses = [
        (account, status) for account in "ABC" for status in ("completed", "superseded")
    ]
    assert_rows(spark.table("raced_costs_loaders"), statuses, ACCOUNT, "status")


def test_commit_fails_during_unfinished_incremental_load(store, loader):
    blocked_loader = loader("A")
    start_load(store, ["A"], example.CONFIG.as_of)
    with pytest.raises(RuntimeError, match="unfinished load"):
        blocked_loader.commit("never read")
