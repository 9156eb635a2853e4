"""Test full load schedules against a naive SQL reference implementation."""

import pytest

from costlens import CostStore
from costlens.audits.loading import (
    late_arrival_losses,
    load_cost_drift,
    split_hour_double_billing,
)
from costlens.loads.feed import enriched_change_feed
from costlens.loads.mart import daily_cost_mart
from costlens.loads.replay import (
    backfill_range,
    bucketed_load,
    default_backfill_window,
    incremental_upsert,
    load_summary,
    nightly_schedule,
)
from costlens.loads.retention import enriched_retention
from costlens.plans.enriched import BILLED_COLUMNS, COST_COLUMNS
from tests.comparing import assert_tables_equal
from tests.replaying import BILLED_COLUMNS_SQL, SCHEDULE, replay_in_sql

FINAL_LOAD_SUBQUERY = "(FROM afresh WHERE as_of = '2024-03-01')"


@pytest.fixture(scope="module")
def expect(awkward_dir):
    with replay_in_sql(awkward_dir) as database:

        def run_query(statement):
            result = database.sql(statement).to_arrow_table()
            assert result.num_rows > 0
            return result

        yield run_query


def test_append_load_summary_and_backfill_match_reference(
    spark, awkward_dir, expect, tmp_path
):
    target = str(tmp_path)
    summary_sql = """
        SELECT
            as_of, account_locator, mark AS lower_bound, as_of::TIMESTAMP AS upper_bound,
            count(query_id) AS rows_loaded, coalesce(sum(query_credits), 0) AS credits_loaded,
            'completed' AS status
        FROM marks LEFT JOIN appended USING (as_of, account_locator)
        GROUP BY ALL
    """
    assert_tables_equal(
        load_summary(spark, awkward_dir, target=target), expect(summary_sql)
    )
    stored_df = CostStore(spark, target).read().select(*BILLED_COLUMNS)
    assert_tables_equal(stored_df, expect(f"SELECT {BILLED_COLUMNS_SQL} FROM appended"))

    in_range = "(end_time >= '2024-01-25' AND end_time < '2024-02-05')"
    backfill_sql = f"""
        SELECT {BILLED_COLUMNS_SQL} FROM appended WHERE NOT {in_range}
        UNION ALL SELECT {BILLED_COLUMNS_SQL} FROM {FINAL_LOAD_SUBQUERY} WHERE {in_range}
    """
    days = default_backfill_window(SCHEDULE[0])
    result = backfill_range(spark, awkward_dir, schedule=[], target=target, days=days)
    assert_tables_equal(result, expect(backfill_sql))


def test_incremental_upserts_match_full_recompute(spark, awkward_dir, expect):
    expected_sql = f"""
        SELECT {BILLED_COLUMNS_SQL}, CASE
            WHEN DATE '2024-02-15' NOT IN present THEN DATE '2024-03-01' ELSE list_min(present)
        END AS loaded_on
        FROM {FINAL_LOAD_SUBQUERY}
        NATURAL JOIN (
            SELECT account_locator, query_id, list(as_of) AS present FROM afresh GROUP BY ALL
        )
    """
    assert_tables_equal(incremental_upsert(spark, awkward_dir), expect(expected_sql))


def test_detects_hours_double_billed_across_loads(spark, awkward_dir, expect):
    expected_sql = """
        SELECT
            account_locator, warehouse_id, hour_start,
            count(DISTINCT as_of) AS loads, count(*) AS queries,
            coalesce(sum(slice_credits), 0) AS allocated_credits, metered_credits
        FROM charged
        SEMI JOIN appended USING (as_of, account_locator, query_id)
        NATURAL JOIN (
            SELECT
                account_locator, warehouse_id, start_time::TIMESTAMP AS hour_start,
                coalesce(sum(credits_used_compute), 0) AS metered_credits
            FROM all_metering GROUP BY ALL
        )
        GROUP BY ALL
        HAVING loads > 1
    """
    assert_tables_equal(
        split_hour_double_billing(spark, awkward_dir), expect(expected_sql)
    )


def test_detects_late_arriving_queries_skipped_by_watermark(spark, awkward_dir, expect):
    expected_sql = f"""
        SELECT
            account_locator, query_id, end_time, available_at,
            epoch_us(available_at) // 1000 - epoch_us(end_time) // 1000 AS delay_ms,
            query_credits, query_cost, currency
        FROM {FINAL_LOAD_SUBQUERY}
        ANTI JOIN appended USING (account_locator, query_id)
        NATURAL JOIN (SELECT DISTINCT account_locator, query_id, available_at FROM all_history)
        NATURAL JOIN (SELECT account_locator, max(end_time) AS mark FROM appended GROUP BY ALL)
        WHERE end_time <= mark
    """
    assert_tables_equal(late_arrival_losses(spark, awkward_dir), expect(expected_sql))


def test_load_cost_drift_matches_reference(spark, awkward_dir, expect):
    expected_sql = f"""
        SELECT
            account_locator, currency, end_time::DATE AS end_date,
            count(*) FILTER (is_loaded) AS loaded_queries,
            count(*) FILTER (NOT is_loaded) AS fresh_queries,
            coalesce(sum(query_cost) FILTER (is_loaded), 0) AS loaded_cost,
            coalesce(sum(query_cost) FILTER (NOT is_loaded), 0) AS fresh_cost,
            loaded_cost - fresh_cost AS drift
        FROM (SELECT *, true AS is_loaded FROM appended UNION ALL SELECT *, false FROM {FINAL_LOAD_SUBQUERY})
        GROUP BY 1, 2, 3
    """
    assert_tables_equal(load_cost_drift(spark, awkward_dir), expect(expected_sql))


def test_bucketed_load_matches_reference(spark, awkward_dir, expect):
    assert_tables_equal(
        bucketed_load(spark, awkward_dir),
        expect(f"SELECT {BILLED_COLUMNS_SQL} FROM appended"),
    )


def test_daily_cost_mart_matches_full_aggregation(spark, awkward_dir, expect):
    in_range = "(end_time >= '2024-01-25' AND end_time < '2024-02-05')"
    expected_sql = f"""
        WITH staged AS (
            SELECT *, dense_rank() OVER (ORDER BY as_of) AS stage FROM appended WHERE NOT {in_range}
            UNION ALL SELECT *, 4 FROM {FINAL_LOAD_SUBQUERY} WHERE {in_range}
        )
        SELECT
            account_locator, end_time::DATE AS end_date, warehouse_id, currency,
            count(*) AS queries, count(DISTINCT user_name) AS users,
            coalesce(sum(query_credits), 0) AS query_credits,
            coalesce(sum(query_cost), 0) AS query_cost,
            (max(max(stage)) OVER (PARTITION BY account_locator, end_date))::INT AS refreshed_in
        FROM staged
        JOIN (SELECT DISTINCT account_locator, query_id, warehouse_id, user_name FROM all_history)
            USING (account_locator, query_id)
        GROUP BY 1, 2, 3, 4
    """
    assert_tables_equal(daily_cost_mart(spark, awkward_dir), expect(expected_sql))


def test_every_loaded_query_is_either_expired_or_retained(spark, awkward_dir, expect):
    expected_sql = """
        SELECT
            account_locator, date_trunc('month', start_time)::DATE AS month, warehouse_id, currency,
            end_time < '2024-02-23' AS is_expired, count(*) AS queries, max(end_time) AS last_end,
            coalesce(sum(query_credits), 0) AS query_credits,
            coalesce(sum(query_cost), 0) AS query_cost
        FROM appended
        NATURAL JOIN (SELECT DISTINCT account_locator, query_id, warehouse_id FROM all_history)
        GROUP BY ALL
    """
    assert_tables_equal(enriched_retention(spark, awkward_dir), expect(expected_sql))


@pytest.mark.parametrize("schedule", [nightly_schedule(SCHEDULE[-1].as_of), SCHEDULE])
def test_change_feed_matches_diffs_between_full_recomputes(
    spark, awkward_dir, store, schedule
):
    cost_changed = " OR ".join(
        f"coalesce(abs(n.{name} - o.{name}) > 0.000001, n.{name} IS DISTINCT FROM o.{name})"
        for name in COST_COLUMNS
    )
    dates = ["1970-01-01", *(run.as_of for run in schedule)]
    diff_queries = (f"""
        SELECT
            DATE '{as_of}' AS as_of, account_locator, query_id,
            CASE
                WHEN o.as_of IS NULL THEN 'insert' WHEN n.as_of IS NULL THEN 'delete'
                WHEN {cost_changed} OR n.currency IS DISTINCT FROM o.currency THEN 'update'
            END AS change,
            o.as_of IS NULL AND coalesce(
                n.end_time <= max(o.end_time) OVER (PARTITION BY account_locator), false
            ) AS is_late,
            o.query_credits AS old_query_credits, n.query_credits AS new_query_credits,
            o.query_cost AS old_query_cost, n.query_cost AS new_query_cost,
            o.currency AS old_currency, n.currency AS new_currency
        FROM (FROM afresh WHERE as_of = '{previous_as_of}') o
        FULL JOIN (FROM afresh WHERE as_of = '{as_of}') n USING (account_locator, query_id)
        QUALIFY change IS NOT NULL
        """ for previous_as_of, as_of in zip(dates, dates[1:]))
    with replay_in_sql(awkward_dir, schedule) as database:
        expected_feed = database.sql(" UNION ALL ".join(diff_queries)).to_arrow_table()
        expected_snapshot = database.sql(
            f"SELECT {BILLED_COLUMNS_SQL} FROM {FINAL_LOAD_SUBQUERY}"
        ).to_arrow_table()
    assert set(expected_feed["change"].to_pylist()) == {"insert", "update", "delete"}
    actual_feed = enriched_change_feed(
        spark, awkward_dir, schedule=schedule, target=store.path
    )
    assert_tables_equal(actual_feed, expected_feed)
    assert_tables_equal(
        CostStore(spark, store.path).read().select(*BILLED_COLUMNS), expected_snapshot
    )
