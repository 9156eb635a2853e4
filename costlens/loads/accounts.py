"""Load some or all accounts from their own history sources in a single plan.

An account that cannot be read or costed is logged immediately and skipped while the others load.
Its watermark does not advance, so the next load catches up. Corrupt files and invalid values are
detected before costing. Only unexpected errors require bisecting to find the failing accounts.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame

from costlens.config import DEFAULT_CONFIG, CostingConfig
from costlens.loads.incremental import (
    finish_load,
    load_window,
    build_incremental_costing,
    start_load,
    get_unfinished_load,
)
from costlens.loads.store import CostStore
from costlens.operators.bounded import collect_bounded
from costlens.plans.allocation import has_ended
from costlens.sources.accounts import HistorySources, listed_accounts, select_accounts
from costlens.sources.footers import get_error_message
from costlens.sources.schemas import ACCOUNT
from costlens.sources.tables import BillingInputs, DataLocation, read_catalog


def _culprits(
    accounts: Sequence[str], dry_run: Callable[[Sequence[str]], None]
) -> Iterator[tuple[str, str]]:
    """Bisect ``accounts`` and yield each one that fails in isolation, with its error message."""
    middle = len(accounts) // 2
    for half in filter(None, (accounts[:middle], accounts[middle:])):
        try:
            dry_run(half)
        except Exception as error:
            yield from (
                _culprits(half, dry_run)
                if len(half) > 1
                else [(half[0], get_error_message(error))]
            )


def _finish_load_for_healthy_accounts(
    sources: HistorySources,
    data_dir: DataLocation,
    store: CostStore,
    config: CostingConfig,
) -> DataFrame:
    run = get_unfinished_load(store)
    shared_inputs = sources.shared_inputs(data_dir)

    def get_healthy_accounts() -> list[str]:
        return sorted(set(run.accounts) - set(store.failed_in(run.run_id)))

    def read_inputs(accounts: Sequence[str]) -> BillingInputs:
        window = load_window(shared_inputs.only(accounts), run, config.time_zone)
        history, failures = sources.read(accounts, window)
        store.log_failures(run.run_id, failures, config)
        return replace(shared_inputs, history=history).only(accounts)

    def dry_run(accounts: Sequence[str]) -> None:
        # No data value can make the join of wide rows to costs fail, so reading them is enough.
        costing = build_incremental_costing(read_inputs(accounts), run, config)
        for df in (
            costing.history.filter(has_ended(costing.config)),
            costing.queries(),
        ):
            df.drop("available_at").write.format("noop").mode("append").save()

    def load_healthy_accounts() -> DataFrame:
        inputs = read_inputs(get_healthy_accounts())
        return finish_load(
            inputs, store, config, store.failed_in(run.run_id), sources.regroup
        )

    try:
        return load_healthy_accounts()
    except Exception:
        candidates = get_healthy_accounts()
        for account, cause in _culprits(candidates, dry_run):
            store.log_failures(run.run_id, {account: cause}, config)
        if get_healthy_accounts() == candidates:
            raise
    return load_healthy_accounts()


def load_sources(
    accounts: Collection[str],
    sources: HistorySources,
    data_dir: DataLocation,
    store: CostStore,
    config: CostingConfig = DEFAULT_CONFIG,
    seen_at: datetime | None = None,
) -> DataFrame:
    """Append new queries for ``accounts`` and return each account's bounds and status.

    Any interrupted load is completed first. An error not attributable to an account, such as a
    failed write, is raised and leaves the load for the next run to resume.
    """
    if get_unfinished_load(store):
        _finish_load_for_healthy_accounts(sources, data_dir, store, config)
    start_load(store, accounts, config.as_of, seen_at)
    return _finish_load_for_healthy_accounts(sources, data_dir, store, config)


def load_accounts(
    selector: str,
    sources: HistorySources,
    data_dir: DataLocation,
    store: CostStore,
    config: CostingConfig = DEFAULT_CONFIG,
    catalog: DataFrame | None = None,
) -> DataFrame:
    """Append new queries for the selected accounts and return each account's bounds and status.

    Args:
        selector: ``ALL`` for every account in the catalog, or comma-separated account names.
        sources: The query history sources. Only those of the selected accounts are read.
        data_dir: The directory containing the metering, price and balance tables.
        store: The destination for the rows, summary and failure log.
        config: The billing rules and the cutoff date for the load.
        catalog: The database listing. Defaults to the one in ``data_dir``.
    """
    if catalog is None:
        catalog = read_catalog(store.spark, data_dir)
    known_accounts = {
        row[ACCOUNT] for row in collect_bounded(listed_accounts(catalog, config))
    }
    accounts = select_accounts(selector, known_accounts)
    return load_sources(
        accounts, sources.limited_to(known_accounts), data_dir, store, config
    )
