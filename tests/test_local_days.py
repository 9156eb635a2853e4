"""Tests for costing by local date, including daylight saving time (DST) transitions."""

from dataclasses import replace
from datetime import timedelta

import pytest

from costlens import BillingInputs, Costing, CostingConfig, load_increment, upsert
from costlens.config import DEFAULT_CONFIG
from costlens.definitions import get_sql_definition
from costlens.functions.times import local_midnight
from costlens.plans.local_days import costs_in_zone, credits_in_zone
from tests.building import (
    to_instant,
    make_billing_inputs,
    to_naive_utc,
    day,
    make_flat_prices,
    make_metering_row,
    make_price,
    make_query,
)
from tests.comparing import assert_rows, assert_tables_equal, run_sql

PACIFIC = "America/Los_Angeles"


def make_busy_hours(start_time, num_hours):
    """A query and a metered hour, with one credit and 0.3 of cloud services, for each hour."""
    starts = [
        to_instant(start_time) + timedelta(hours=hour) for hour in range(num_hours)
    ]
    overrides = {"credits_used_cloud_services": 0.3}
    history = [
        make_query(str(start), start, start + timedelta(minutes=30), **overrides)
        for start in starts
    ]
    return history, [make_metering_row(start, 1, 0.3) for start in starts]


@pytest.mark.parametrize(
    ("first_midnight", "hours"),
    [
        ("03-09 08:00", {"03-09": 24, "03-10": 23, "03-11": 24}),
        ("11-02 07:00", {"11-02": 24, "11-03": 25, "11-04": 24}),
    ],
)
def test_credit_totals_are_preserved_across_dst_transition(
    spark, first_midnight, hours
):
    rates = dict(zip(hours, (3, 5, 7)))
    prices = [
        *make_flat_prices(),
        *(make_price(date, "compute", rate) for date, rate in rates.items()),
    ]
    inputs = make_billing_inputs(
        spark, *make_busy_hours(first_midnight, sum(hours.values())), prices
    )
    config = CostingConfig(day("12-01"))
    daily_credits_df = credits_in_zone(inputs.metering, config, PACIFIC)
    expected = [
        (day(date), float(count), float(count), 0.2 * count)
        for date, count in hours.items()
    ]
    assert_rows(
        daily_credits_df,
        expected,
        "local_date",
        "day_hours",
        "compute_credits",
        "billable_credits",
    )

    costs_by_date = costs_in_zone(inputs, config, PACIFIC).groupBy("local_date")
    assert_rows(
        costs_by_date.sum("compute_credits", "cloud_services_credits", "compute_cost"),
        [
            (day(date), float(n), 0.2 * n, float(n * rates[date]))
            for date, n in hours.items()
        ],
    )


def test_utc_costs_match_reference_sql(spark, awkward_dir):
    inputs = BillingInputs.read(spark, awkward_dir)
    costs_df = costs_in_zone(inputs, DEFAULT_CONFIG, "Etc/UTC").drop(
        "zone", "local_date"
    )
    assert_tables_equal(
        costs_df,
        run_sql(get_sql_definition("cost_per_query"), awkward_dir).select(
            costs_df.columns
        ),
    )


def test_local_midnight_returns_start_of_day_when_dst_skips_midnight(spark):
    day_start_df = spark.range(1).select(
        local_midnight(day("09-08"), "America/Santiago")
    )
    assert_rows(day_start_df, [(to_naive_utc("09-08 04:00"),)])


def test_load_cutoff_and_lookback_use_local_midnight(spark, store):
    inputs = make_billing_inputs(
        spark, *make_busy_hours("01-04 00:00", 72), make_flat_prices()
    )
    config = CostingConfig(day("01-06"), lookback_days=2, time_zone="Asia/Kolkata")
    summary = load_increment(inputs, store, config)
    assert_rows(
        summary, [(to_naive_utc("01-05 18:30"), 23)], "upper_bound", "rows_loaded"
    )
    assert_rows(
        store.read().agg({"start_time": "min"}), [(to_naive_utc("01-04 19:00"),)]
    )


def test_upsert_includes_metering_from_both_utc_dates_of_local_day(spark, store):
    history, metering_rows = make_busy_hours("01-05 20:00", 1)
    metering_rows.append(make_metering_row("01-09 00:00", 0))
    config = replace(CostingConfig(day("01-10")), time_zone=PACIFIC)
    for metering in (
        metering_rows,
        [*metering_rows, make_metering_row("01-06 02:00", 1)],
    ):
        upsert(
            Costing.of(
                make_billing_inputs(spark, history, metering, make_flat_prices()),
                config,
            ),
            store,
        )
    assert_rows(store.read(), [(0.1,)], "cloud_services_credits")
