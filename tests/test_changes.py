"""Input changes invalidate only the end dates they can affect."""

from dataclasses import replace

import pytest

from costlens import Costing, CostingConfig
from costlens.loads.changes import InputChecksums
from tests.building import (
    make_billing_inputs,
    day,
    make_flat_prices,
    make_metering_row,
    make_price,
    make_query,
)

CONFIG = CostingConfig(as_of=day("01-20"), lookback_days=20)
QUERIES = [
    make_query("first", "01-01 10:00", "01-01 10:30"),
    make_query("short", "01-05 10:00", "01-05 10:30"),
    make_query("long", "01-05 10:30", "01-07 09:00"),
    make_query("last", "01-10 10:00", "01-10 10:30"),
    make_query("held", "01-10 10:30", "01-12 10:30"),
]
METERING_ROWS = [
    make_metering_row(f"01-{day_of_month} 10:00", 4, None)
    for day_of_month in ("01", "05", "10")
]
BASELINE_INPUTS = {
    "history": QUERIES,
    "metering": METERING_ROWS,
    "prices": make_flat_prices(),
    "config": CONFIG,
}

# Each case holds the baseline overrides and the days in January whose costs must be recomputed.
CASES = {
    "nothing but the order of rows": (
        {"history": QUERIES[::-1], "metering": METERING_ROWS[::-1]},
        [],
    ),
    "a late query": (
        {"history": [*QUERIES, make_query("late", "01-01 10:00", "01-02 10:00")]},
        [1, 2],
    ),
    "a withdrawn query": ({"history": [*QUERIES[:2], *QUERIES[3:]]}, [5, 7]),
    "corrected metering": (
        {"metering": [*METERING_ROWS[::2], make_metering_row("01-05 10:00", None, 4)]},
        [5, 7],
    ),
    "a horizon that moves": (
        {"metering": [*METERING_ROWS, make_metering_row("01-15 10:00", 1)]},
        [10, 12],
    ),
    "a new price": (
        {"prices": [*make_flat_prices(), make_price("01-06", "compute", 3)]},
        [10],
    ),
    "a day that leaves the lookback": ({"config": CONFIG.on(day("01-21"))}, [1]),
    "another allowance": (
        {"config": replace(CONFIG, cloud_services_allowance=0.2)},
        [1, 5, 7, 10],
    ),
}


def compute_checksums(spark, config, **tables):
    return InputChecksums.of(Costing.of(make_billing_inputs(spark, **tables), config))


@pytest.fixture(scope="module")
def before(spark):
    return compute_checksums(spark, **BASELINE_INPUTS)


@pytest.mark.parametrize("case", CASES)
def test_detects_days_to_recompute(spark, before, case):
    overrides, expected_days = CASES[case]
    changed_days = compute_checksums(
        spark, **BASELINE_INPUTS | overrides
    ).days_changed_since(before)
    assert sorted(changed_days) == [
        day(f"01-{day_of_month:02}") for day_of_month in expected_days
    ]


def test_late_row_invalidates_only_its_own_account(spark):
    tables = {
        name: [
            row | {"account_locator": account}
            for account in "AB"
            for row in BASELINE_INPUTS[name]
        ]
        for name in ("history", "metering", "prices")
    }
    before = compute_checksums(spark, CONFIG, **tables)
    tables["history"].append(
        make_query("late", "01-01 10:00", "01-01 10:10", account_locator="B")
    )
    assert compute_checksums(spark, CONFIG, **tables).accounts_changed_since(
        before
    ) == {"B"}
