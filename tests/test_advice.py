"""Tests for warehouse recommendations and cost spike explanations on scenarios with known results."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import combinations

import pytest

from costlens.definitions import inline_definitions
from costlens.operators.bounded import small_table
from costlens.reports.spikes import DIMENSIONS, cost_spike_causes, explain_spikes
from costlens.sources.schemas import (
    DOUBLE,
    HISTORY,
    LONG,
    METERING,
    STRING,
    TIMESTAMP,
    build_schema,
)
from costlens.warehouses.consolidation import (
    MergePolicy,
    propose_merges,
    warehouse_consolidation,
)
from costlens.warehouses.profile import build_hourly_profile
from costlens.warehouses.rightsizing import recommend_sizes, warehouse_rightsizing
from tests.building import (
    to_instant,
    day,
    make_dataframe,
    make_metering_row,
    make_query,
)
from tests.comparing import assert_rows, records, run_sql

SPEND_SCHEMA = build_schema(
    account_locator=STRING,
    currency=STRING,
    start_time=TIMESTAMP,
    warehouse_id=LONG,
    user_name=STRING,
    query_tag=STRING,
    query_text=STRING,
    query_cost=DOUBLE,
)


def runs(warehouse, minutes, count=1, start="01-02 10:00", **columns):
    end = to_instant(start) + timedelta(minutes=minutes)
    return [
        make_query(
            f"{warehouse} {start} {n}", start, end, warehouse_id=warehouse, **columns
        )
        for n in range(count)
    ]


def make_hourly_profile(spark, history, credits):
    metering = [
        make_metering_row("01-02 10:00", amount, warehouse_id=key)
        for key, amount in credits.items()
    ]
    return build_hourly_profile(
        make_dataframe(spark, HISTORY, history),
        make_dataframe(spark, METERING, metering),
    )


def test_identifies_injected_spike_causes(spark):
    def make_spend_row(day_of_month, warehouse, user, pattern, cost):
        return (
            "A",
            None,
            to_instant(f"01-{day_of_month:02} 10:00"),
            warehouse,
            user,
            None,
            pattern,
            cost,
        )

    segments = [
        (w, user, pattern)
        for w in (1, 2)
        for user in ("u", None)
        for pattern in ("p", "q")
    ]
    baseline = [
        make_spend_row(day_of_month, *segment, 10.0)
        for day_of_month in range(1, 12)
        for segment in segments
    ]
    user_spike = [
        make_spend_row(9, *segment, 50.0) for segment in segments if segment[1] is None
    ]
    query_spike = [
        make_spend_row(9, 2, "u", "new", 30.0),
        make_spend_row(9, 1, "u", "unpriced", None),
    ]
    causes = explain_spikes(
        small_table(spark, baseline + user_spike + query_spike, SPEND_SCHEMA)
    )
    spike = ("A", None, day("01-09"), 310.0, 80.0)
    assert_rows(
        causes.drop("share_of_jump"),
        [
            (
                *spike,
                1,
                "user_name, query_tag",
                None,
                None,
                None,
                None,
                240.0,
                40.0,
                200.0,
            ),
            (*spike, 2, ", ".join(DIMENSIONS), 2, "u", None, "new", 30.0, 0.0, 30.0),
        ],
    )


def test_spike_causes_reconcile_with_query_costs_without_overlap(spark, awkward_dir):
    costs_sql = "SELECT * FROM query_history_enriched NATURAL JOIN query_patterns"
    rows_by_day = defaultdict(list)
    for row in records(run_sql(inline_definitions(costs_sql), awkward_dir)):
        rows_by_day[
            row["account_locator"], row["currency"], row["start_time"].date()
        ].append(row)
    causes = records(cost_spike_causes(spark, awkward_dir))
    assert causes
    for cause in sorted(causes, key=lambda cause: cause["position"]):
        remaining = rows_by_day[
            cause["account_locator"], cause["currency"], cause["date"]
        ]
        dimensions = cause["dimensions"].split(", ")
        matched = [
            row
            for row in remaining
            if all(row[name] == cause[name] for name in dimensions)
        ]
        assert sum(row["query_cost"] or 0 for row in matched) == pytest.approx(
            cause["cost"]
        )
        assert cause["excess_cost"] > 0
        remaining[:] = [row for row in remaining if row not in matched]


def test_recommends_size_and_clusters_from_spill_queueing_and_idle_time(spark):
    history = [
        *runs(1, 6),
        *runs(2, 60, bytes_spilled_to_remote_storage=1),
        *runs(3, 60, bytes_spilled_to_local_storage=1),
        *runs(4, 60, queued_overload_time=30 * 60_000),
        *runs(5, 6, warehouse_size="X-Small", cluster_number=2),
        *runs(6, 6, warehouse_size="Unheard-of"),
        *runs(7, 6, bytes_spilled_to_remote_storage=1),
        *runs(8, 60, warehouse_size="X-Small"),
    ]
    recommendations = recommend_sizes(
        make_hourly_profile(spark, history * 2, dict.fromkeys(range(1, 8), 2))
    )
    assert_rows(
        recommendations,
        [
            (1, "X-Small", 1, 2 - (0.9 + 0.1 * 1.7)),
            (2, "Medium", 1, 2 - 4 / 3),
            (3, "Small", 1, 0.0),
            (4, "Small", 2, -1.0),
            (5, "X-Small", 1, 0.9),
            (6, None, 1, 0.0),
            (7, "Small", 1, 0.0),
            (8, "X-Small", 1, 0.0),
        ],
        *("warehouse_id", "recommended_size", "recommended_clusters", "saved_credits"),
    )


def test_normalizes_hours_to_current_size_and_ignores_outlier_query_sizes(spark):
    starts = [f"01-{day_of_month:02} 10:00" for day_of_month in range(1, 6)]
    history = [
        run
        for start in starts[1:]
        for key in (1, 2)
        for run in runs(key, 6, start=start)
    ]
    history += runs(1, 6, start=starts[0], warehouse_size="Medium")
    history += runs(2, 1, start="01-05 10:30", warehouse_size="3X-Large")
    history += runs(2, 1, start="01-06 10:00", warehouse_size="3X-Large")
    metering = [
        make_metering_row(start, 2, warehouse_id=key)
        for start in starts[1:]
        for key in (1, 2, 3)
    ]
    metering.append(make_metering_row(starts[0], 4))
    profile = build_hourly_profile(
        make_dataframe(spark, HISTORY, history),
        make_dataframe(spark, METERING, metering),
    )
    recommendations = recommend_sizes(profile).toArrow()
    assert_rows(
        recommendations,
        [
            (1, "Small", "X-Small", 5, 12.0),
            (2, "Small", "X-Small", 5, 8.0),
            (3, None, None, 4, 8.0),
        ],
        *(
            "warehouse_id",
            "current_size",
            "recommended_size",
            "hours",
            "compute_credits",
        ),
    )
    # Normalized to Small, the Medium hour uses 0.2 * 1.7 busy credits and 1.8 idle credits.
    idle_credits = 5 * 1.8
    busy_credits = 4 * 0.2 + 0.2 * 1.7
    saved_credits = {
        row["warehouse_id"]: row["saved_credits"] for row in records(recommendations)
    }
    assert saved_credits[1] == pytest.approx(
        idle_credits / 2 + busy_credits * (1 - 1.7 / 2)
    )


def test_rightsizing_reconciles_credits_and_only_added_clusters_increase_cost(
    spark, awkward_dir
):
    recommendations = records(warehouse_rightsizing(spark, awkward_dir))
    assert len(
        {(row["account_locator"], row["warehouse_id"]) for row in recommendations}
    ) == len(recommendations)
    total_sql = "SELECT sum(credits_used_compute) FROM warehouse_metering WHERE warehouse_id NOTNULL"
    metered_credits = run_sql(total_sql, awkward_dir)[0][0].as_py()
    assert sum(row["compute_credits"] for row in recommendations) == pytest.approx(
        metered_credits
    )
    assert any(row["saved_cost"] for row in recommendations)
    for row in recommendations:
        assert (
            row["saved_credits"] >= 0
            or row["recommended_clusters"] > row["current_clusters"]
        )
        assert row["reason"] or row["saved_credits"] == 0


def test_merges_underutilized_warehouses_unless_queries_would_queue(spark):
    history = [
        *runs(1, 6),
        *runs(2, 12, count=2),
        *runs(3, 6, count=8),
        *runs(4, 50),
        *runs(5, 6, warehouse_size="Large"),
        *runs(6, 6, account_locator="B"),
    ]
    proposals = propose_merges(
        make_hourly_profile(spark, history, dict.fromkeys(range(1, 6), 2))
    )
    # Merging 1 and 2 cuts idle credits from 1.8 + 1.6 to 1.8. Merging either with 3 would cause queueing.
    assert_rows(
        proposals,
        [
            (1, "merge", 2, 1.6 * 1.8 / 3.4),
            (2, "host", 2, 1.6 * 1.6 / 3.4),
            *((warehouse, "keep", None, 0.0) for warehouse in (3, 5, 6)),
        ],
        *("warehouse_id", "action", "merge_into", "saved_credits"),
    )


def test_pools_fit_capacity_and_cannot_be_merged_further(spark):
    rng = random.Random(1)
    starts = [f"01-02 {hour}:00" for hour in range(10, 14)]
    peaks = {
        ("A", 1): {starts[1]: 1},
        ("A", 2): {starts[0]: 2},
        ("A", 3): {starts[0]: 3},
    }
    peaks["A", 4] = {starts[0]: 7}
    for key in [
        (account, warehouse_id) for account in "BCDEFG" for warehouse_id in range(6)
    ]:
        peaks[key] = {start: rng.randint(1, 7) for start in rng.sample(starts, 2)}
    history, metering = [], []
    for (account, warehouse_id), hours in peaks.items():
        for start, peak in hours.items():
            history += runs(warehouse_id, 6, peak, start, account_locator=account)
            metering.append(
                make_metering_row(
                    start, 2, account_locator=account, warehouse_id=warehouse_id
                )
            )
    hours = build_hourly_profile(
        make_dataframe(spark, HISTORY, history),
        make_dataframe(spark, METERING, metering),
    )

    pools, saved_credits = defaultdict(list), 0
    for row in records(propose_merges(hours, MergePolicy(partners_per_round=3))):
        account, warehouse_id, host = (
            row["account_locator"],
            row["warehouse_id"],
            row["merge_into"],
        )
        pools[account, warehouse_id if host is None else host].append(
            peaks[account, warehouse_id]
        )
        saved_credits += row["saved_credits"]

    def fits_capacity(pool):
        return all(sum(hours.get(start, 0) for hours in pool) <= 8 for start in starts)

    def get_billed_hours(pool):
        return set().union(*pool)

    assert len(pools["A", 3]) == 2 and all(map(fits_capacity, pools.values()))
    assert saved_credits == pytest.approx(
        1.8 * (len(metering) - sum(len(get_billed_hours(p)) for p in pools.values()))
    )
    for (left_key, left), (right_key, right) in combinations(pools.items(), 2):
        assert not (
            left_key[0] == right_key[0]
            and get_billed_hours(left) & get_billed_hours(right)
            and fits_capacity(left + right)
        )


def test_proposed_pools_never_exceed_host_concurrency_slots(spark, large_sample_dir):
    proposals = records(warehouse_consolidation(spark, large_sample_dir))
    members = {(row["account_locator"], row["warehouse_id"]): row for row in proposals}
    pools = defaultdict(list)
    statement = inline_definitions(
        "SELECT account_locator, warehouse_id, start_ms, end_ms FROM runs"
    )
    for run in records(run_sql(statement, large_sample_dir)):
        member = members.get((run["account_locator"], run["warehouse_id"]), {})
        if member.get("merge_into"):
            pools[run["account_locator"], member["merge_into"]].append(run)
    assert pools
    for host, pool_runs in pools.items():
        for time_ms in {run["start_ms"] for run in pool_runs}:
            active = [
                run["warehouse_id"]
                for run in pool_runs
                if run["start_ms"] <= time_ms < run["end_ms"]
            ]
            assert len(set(active)) == 1 or len(active) <= members[host]["host_slots"]
