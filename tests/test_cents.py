"""Tests for billing in whole cents, checked against exact rational arithmetic."""

import math
import random
import re
from fractions import Fraction

import pytest

from costlens import Costing, CostingConfig
from costlens.operators.apportion import apportion
from costlens.operators.bounded import small_table
from costlens.plans.cents import (
    bill_cloud_services,
    bill_queries,
    cent_exact_query_totals,
)
from costlens.sources.schemas import LONG, STRING, build_schema
from tests import example
from tests.building import (
    make_billing_inputs,
    to_naive_utc,
    day,
    make_metering_row,
    make_price,
    make_query,
)
from tests.comparing import assert_rows, physical_plan

SHARES_SCHEMA = build_schema(name=STRING, amount=LONG, payer=STRING, weight=LONG)


def reference_largest_remainder(amount, weights):
    total_weight = sum(weights.values())
    quotas = {
        payer: Fraction(abs(amount) * weight, total_weight)
        for payer, weight in weights.items()
    }
    unallocated = abs(amount) - sum(map(math.floor, quotas.values()))
    rounded_up = set(
        sorted(quotas, key=lambda payer: (-(quotas[payer] % 1), payer))[:unallocated]
    )
    sign = -1 if amount < 0 else 1
    return {
        payer: sign * (math.floor(quota) + (payer in rounded_up))
        for payer, quota in quotas.items()
    }


@pytest.mark.parametrize("partitions", [1, 7])
def test_allocations_are_exact_regardless_of_row_order_and_partition_count(
    spark, configure, partitions
):
    configure({"spark.sql.shuffle.partitions": partitions})
    rng, expected = random.Random(6), []
    groups = {
        "hot": (1234, 3000),
        None: (-101, 9),
        "nothing": (0, 3),
        "vast": (2**63 - 1, 40),
    }
    for name, (amount, payer_count) in groups.items():
        weights = {f"q{n}é": rng.choice((1, 7, 3_600_000)) for n in range(payer_count)}
        allocations = reference_largest_remainder(amount, weights)
        assert sum(allocations.values()) == amount
        expected += [
            (name, amount, payer, weights[payer], allocation)
            for payer, allocation in allocations.items()
        ]
    rows = [
        row[:-1] for row in random.Random(partitions).sample(expected, len(expected))
    ]
    shares = small_table(spark, rows, SHARES_SCHEMA)
    assert_rows(
        apportion(shares, ["name"], "amount", "weight", "payer", "part"), expected
    )


def test_hourly_bill_is_rounded_once_and_idle_hours_stay_unattributed(spark):
    credits = {
        "10:00": [0.1] * 10 + [None],
        "11:00": [1.005],
        "12:00": [-0.0049999995],
        "13:00": [0.0049999994],
        "14:00": [1.0, math.nan],
        "15:00": [math.inf],
        "16:00": [None],
    }
    metering = [
        make_metering_row(f"01-01 {hour}", amount)
        for hour, amounts in credits.items()
        for amount in amounts
    ]
    history = [
        make_query(query_id, "01-01 10:00", "01-01 10:01") for query_id in "cabb"
    ]
    history.append(make_query("instant", "01-01 11:30", "01-01 11:30"))
    inputs = make_billing_inputs(
        spark, history, metering, [make_price("01-01", "compute", 1)]
    )
    assert_rows(
        bill_queries(inputs, CostingConfig(day("01-02"))),
        [
            (to_naive_utc("01-01 10:00"), "a", 100, 34),
            (to_naive_utc("01-01 10:00"), "b", 100, 33),
            (to_naive_utc("01-01 10:00"), "c", 100, 33),
            (to_naive_utc("01-01 11:00"), None, 101, 101),
            (to_naive_utc("01-01 12:00"), None, -1, -1),
            (to_naive_utc("01-01 13:00"), None, 0, 0),
        ],
        "hour_start",
        "query_id",
        "bill_cents",
        "cents",
    )


def make_cloud_services_query(query_id, timestamp, credits):
    return make_query(
        query_id, timestamp, timestamp, credits_used_cloud_services=credits
    )


def test_cloud_services_charges_are_capped_at_bill_and_unreported_usage_stays_unattributed(
    spark,
):
    daily_credits = {
        "01": (10, 2),
        "02": (0, 1),
        "03": (10, 0.5),
        "04": (0, 0),
        "05": (None, 1),
    }
    daily_credits |= {"06": (1, math.inf), "07": (0.3, 0.035)}
    metering = [
        make_metering_row(f"01-{day_of_month} 10:00", *credits)
        for day_of_month, credits in daily_credits.items()
    ]
    history = [
        make_cloud_services_query(query_id, "01-01 10:00", 0.5) for query_id in "aab"
    ]
    history += [
        make_cloud_services_query(query_id, "01-02 10:00", 5.0) for query_id in "edc"
    ]
    history += [
        make_cloud_services_query("f", "01-03 10:00", 0.5),
        make_cloud_services_query("unmetered", "01-07 12:00", 1.0),
    ]
    history += [
        make_cloud_services_query(str(edge_case), "01-01 10:00", edge_case)
        for edge_case in (0.0, -1.0, None, math.nan)
    ]
    inputs = make_billing_inputs(
        spark, history, metering, [make_price("01-01", "cloud services", 1)]
    )
    expected = [
        ("01", "a", 25),
        ("01", "b", 25),
        ("01", None, 50),
        ("03", "f", 0),
        ("04", None, 0),
    ]
    expected += [("02", "c", 34), ("02", "d", 33), ("02", "e", 33), ("07", None, 1)]
    assert_rows(
        bill_cloud_services(Costing.of(inputs, CostingConfig(day("01-09")))),
        [(day(f"01-{day_of_month}"), *rest) for day_of_month, *rest in expected],
        "date",
        "query_id",
        "cents",
    )


def test_cloud_services_bills_use_local_dates_across_dst_transition(spark):
    # In New York, 10 March runs from 05:00 UTC to 04:00 UTC the next day.
    timestamps = ["03-10 04:00", "03-10 05:00", "03-11 03:00", "03-11 04:00"]
    metering = [make_metering_row(ts, 0, 1) for ts in timestamps]
    history = [make_cloud_services_query(ts, ts, 1.0) for ts in timestamps]
    inputs = make_billing_inputs(
        spark, history, metering, [make_price("03-01", "cloud services", 1)]
    )
    config = CostingConfig(day("03-13"), time_zone="America/New_York")
    bills = [("03-09", 100), ("03-10", 200), ("03-10", 200), ("03-11", 100)]
    result = bill_cloud_services(Costing.of(inputs, config))
    assert_rows(
        result,
        [(day(date), bill, 100) for date, bill in bills],
        "date",
        "bill_cents",
        "cents",
    )


def test_ranking_window_stage_has_no_hash_aggregate(spark, tmp_path):
    totals = cent_exact_query_totals(
        spark, example.write_tables(tmp_path), example.CONFIG
    )
    operators = re.findall(r"(\w+) \(\d+\)", physical_plan(totals))
    assert (
        "HashAggregate"
        not in operators[operators.index("Exchange") : operators.index("Window")]
    )
    assert_rows(totals.filter("query_id = 'q2'"), [("A", "q2", "USD", 600, 40, 640)])
