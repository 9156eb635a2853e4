"""Test reports against small hand-calculated examples, using cluster-like planner settings."""

import re

import pytest

from costlens.catalog import REPORTS
from costlens.functions.times import MINUTE_MS
from costlens.plans.costing import Costing
from costlens.sources.schemas import ACCOUNT, BALANCES, HISTORY, METERING, RATE_SHEET
from tests.building import (
    make_balance,
    to_naive_utc,
    day,
    make_flat_prices,
    make_metering_row,
    make_price,
    make_query,
    write,
)
from tests.comparing import assert_rows, physical_plan


@pytest.fixture
def report(spark, tmp_path, configure):
    """Run a report for account A, with a price of 2 per credit and metering into February."""
    configure(
        {"spark.sql.adaptive.enabled": "true", "spark.sql.codegen.wholeStage": "true"}
    )

    def run_report(name, history, metering=(), prices=()):
        tables = (
            (HISTORY, history * 2),
            (
                METERING,
                [*metering, make_metering_row("02-01 00:00", None, warehouse_id=None)],
            ),
            (RATE_SHEET, [*make_flat_prices(), *prices]),
            (BALANCES, [make_balance("01-01", 1)]),
        )
        for table, rows in tables:
            write(table.path_in(str(tmp_path)), table, rows)
        return REPORTS[name](spark, str(tmp_path)).drop(ACCOUNT)

    return run_report


def make_query_at_minutes(query_id, start_minute, end_minute, **columns):
    """Build a query row whose start and end are given in minutes after 10:00 on January 2."""
    return make_query(
        query_id, f"01-02 10:{start_minute:02}", f"01-02 10:{end_minute:02}", **columns
    )


def test_retry_must_directly_follow_failure_with_same_query_text(report):
    attempts = [
        ("x", "FAIL"),
        ("x", "INCIDENT"),
        ("x", "SUCCESS"),
        ("x", "FAIL"),
        ("y", "FAIL"),
        ("y", "FAIL"),
        (None, "FAIL"),
        (None, "FAIL"),
        ("z", "fail"),
        ("z", "SUCCESS"),
    ]
    history = [
        make_query_at_minutes(
            f"q{n}", n, n + 1, session_id=1, query_text=text, execution_status=status
        )
        for n, (text, status) in enumerate(attempts)
    ]
    result = report("retry_chain_cost", history, [make_metering_row("01-02 10:00", 10)])
    assert_rows(result, [("q0", 1, 3, "SUCCESS", 2.0), ("q4", 1, 2, "FAIL", 2.0)])


def test_repeated_query_must_start_within_one_day_after_identical_select_ends(report):
    def make_select(start, end, text="select 1"):
        return make_query(
            f"{start} {text}", start, end, query_type="SELECT", query_text=text
        )

    history = [
        make_select("01-02 10:00", "01-02 10:10"),
        make_select("01-02 10:10", "01-02 10:20"),
        make_select("01-03 10:20", "01-03 10:30"),
        make_select("01-03 10:40", "01-03 10:50", "SELECT 1"),
        make_select("01-04 10:31", "01-04 10:41"),
    ]
    metering = [
        make_metering_row(f"01-0{day_number} 10:00", 6) for day_number in (2, 3, 4)
    ]
    assert_rows(
        report("repeated_query_cost", history, metering),
        [
            (1, day("01-02"), 2, 0, 0.0),
            (1, day("01-03"), 2, 1, 3.0),
            (1, day("01-04"), 1, 0, 0.0),
        ],
    )


def test_queue_time_overlap_is_fully_attributed_to_each_running_query(report):
    history = [
        make_query_at_minutes(
            "waits", 10, 30, user_name="u", queued_overload_time=10 * MINUTE_MS
        ),
        make_query_at_minutes("covers", 0, 40, user_name="u"),
        make_query_at_minutes("covers too", 10, 20, user_name=None),
        make_query_at_minutes("overlaps", 17, 25, user_name=None),
        make_query_at_minutes("touches", 0, 10, user_name="v"),
    ]
    expected = [(1, "u", 1, 10 * MINUTE_MS), (1, None, 2, 13 * MINUTE_MS)]
    assert_rows(report("queue_blame", history), expected)


def test_metered_or_unused_hour_ends_metering_gap(report):
    history = [
        make_query("long", "01-02 09:30", "01-02 12:15"),
        make_query_at_minutes("short", 0, 5),
        make_query("later", "01-02 14:00", "01-02 14:01"),
    ]
    assert_rows(
        report("metering_gaps", history, [make_metering_row("01-02 11:00", None)]),
        [
            (
                1,
                to_naive_utc("01-02 09:00"),
                to_naive_utc("01-02 11:00"),
                2,
                2,
                95 * MINUTE_MS,
            ),
            (
                1,
                to_naive_utc("01-02 12:00"),
                to_naive_utc("01-02 13:00"),
                1,
                1,
                15 * MINUTE_MS,
            ),
            (
                1,
                to_naive_utc("01-02 14:00"),
                to_naive_utc("01-02 15:00"),
                1,
                1,
                MINUTE_MS,
            ),
        ],
    )


def test_hours_past_midnight_are_repriced_only_in_same_currency(report):
    day_ranges = {"dearer": (2, 3), "same": (4, 5), "other currency": (6, 7)}
    history = [
        make_query(query_id, f"01-0{a} 23:30", f"01-0{b} 00:30")
        for query_id, (a, b) in day_ranges.items()
    ]
    metering = [make_metering_row(f"01-0{a} 23:00", 1) for a, _ in day_ranges.values()]
    metering += [make_metering_row(f"01-0{b} 00:00", 4) for _, b in day_ranges.values()]
    prices = [
        make_price("01-03", "compute", 3),
        make_price("01-07", "compute", 9, currency="EUR"),
    ]
    assert_rows(
        report(
            "midnight_repricing",
            [*history, make_query_at_minutes("by day", 0, 5)],
            metering,
            prices,
        ),
        [
            ("dearer", 2, 5.0, 10.0, 14.0),
            ("same", 2, 5.0, 15.0, 15.0),
            ("other currency", 2, 5.0, 15.0, 15.0),
        ],
    )


def test_cost_percentiles_round_up_and_are_independent_of_tie_order(report):
    history = [
        make_query_at_minutes("dear", 0, 30),
        make_query_at_minutes("tie", 0, 10),
        make_query_at_minutes("same", 10, 20),
    ]
    assert_rows(
        report("cost_concentration", history, [make_metering_row("01-02 10:00", 5)]),
        [("USD", 34, 1, 6.0, 0.6), ("USD", 67, 1, 2.0, 0.8), ("USD", 100, 1, 2.0, 1.0)],
    )


def test_usage_and_price_effects_sum_to_weekly_change(report):
    credits = {"01-01 10:00": 4, "01-07 23:00": 6, "01-08 00:00": 15, "01-22 10:00": 1}
    metering = [make_metering_row(start, amount) for start, amount in credits.items()]
    result = report(
        "weekly_cost_drivers", [], metering, [make_price("01-08", "compute", 3)]
    )
    assert_rows(
        result, [(1, "USD", day("01-08"), 15.0, 20.0 + 10.0 + 15.0, 20.0, 10.0, 15.0)]
    )


def test_role_chargeback_allocates_all_daily_credits(report):
    history = [
        make_query_at_minutes("a", 0, 30, role_name="etl"),
        make_query_at_minutes("b", 0, 10),
        make_query("on an unmetered day", "01-04 10:00", "01-04 10:10"),
    ]
    metering = [
        make_metering_row("01-02 10:00", 2),
        make_metering_row("01-02 20:00", 6),
        make_metering_row("01-03 10:00", 5),
    ]
    assert_rows(
        report("idle_loaded_chargeback", history, metering),
        [
            (1, day("01-02"), "etl", False, 30 * MINUTE_MS, 6.0),
            (1, day("01-02"), None, False, 10 * MINUTE_MS, 2.0),
            (1, day("01-03"), None, True, 0, 5.0),
            (None, day("02-01"), None, True, 0, 0.0),
        ],
    )


def test_only_exclusive_warehouse_time_is_avoidable(report):
    history = [
        make_query_at_minutes("long", 0, 30, user_name="u"),
        make_query_at_minutes("inside it", 5, 15, user_name="u"),
        make_query_at_minutes("nameless", 20, 40),
        make_query("alone", "01-02 11:00", "01-02 11:01", user_name="v"),
    ]
    metering = [
        make_metering_row("01-02 10:00", 12),
        make_metering_row("01-02 11:00", 5),
    ]
    assert_rows(
        report("avoidable_compute_credits", history, metering).drop(
            "warehouse_id", "month"
        ),
        [
            ("u", 40 * MINUTE_MS, 20 * MINUTE_MS, 8.0, 6.0),
            (None, 20 * MINUTE_MS, 10 * MINUTE_MS, 4.0, 3.0),
            ("v", MINUTE_MS, MINUTE_MS, 5.0, 5.0),
        ],
    )


def test_build_credits_are_allocated_to_consumers_once_with_cyclic_lineage(report):
    def make_insert(target, source):
        text = f"insert into d.s.{target} select * from d.s.{source}"
        return make_query_at_minutes(text, 0, 10, query_type="INSERT", query_text=text)

    def make_select(role, source):
        text = f"select * from d.s.{source}"
        return make_query_at_minutes(
            text, 0, 10, query_type="SELECT", query_text=text, role_name=role
        )

    history = [
        make_insert("a", "b"),
        make_insert("a", "a"),
        make_insert("b", "a"),
        make_insert("unread", "a"),
    ]
    history += [
        make_select("sales", "a"),
        make_select(None, "b"),
        make_select("audit", "raw"),
    ]
    # Each query costs 3 credits. Table a propagates x = 6 + y / 2 and b propagates y = 3 + x / 2.
    assert_rows(
        report(
            "table_consumer_chargeback", history, [make_metering_row("01-02 10:00", 21)]
        ),
        [
            ("sales", False, 3.0, 5.0),
            (None, False, 3.0, 4.0),
            ("audit", False, 3.0, 0.0),
            (None, True, 0.0, 3.0),
        ],
    )


@pytest.mark.parametrize(
    "name",
    [
        "query_pattern_cost",
        "cost_spike_causes",
        "upstream_table_cost",
        "unread_table_cost",
    ],
)
def test_costing_does_not_shuffle_query_text(report, monkeypatch, name):
    original_assess = Costing.assess

    def raise_with_plan(*args, **kwargs):
        raise InterruptedError(physical_plan(original_assess(*args, **kwargs)))

    monkeypatch.setattr(Costing, "assess", raise_with_plan)
    with pytest.raises(InterruptedError) as exc_info:
        report(name, [make_query_at_minutes("q", 0, 1)])
    shuffle_inputs = re.findall(r"\) Exchange\s*Input.*", str(exc_info.value))
    assert any("query_id" in columns for columns in shuffle_inputs)
    assert not any("query_text" in columns for columns in shuffle_inputs)
