"""Check that sketches and samples stay within their error bounds of the exact results."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from costlens.definitions import get_sql_definition
from costlens.reports import estimates
from costlens.sources.schemas import HISTORY
from tests.building import day, make_dataframe, make_query
from tests.comparing import (
    assert_rows,
    assert_tables_equal,
    records,
    run_sql,
    to_sorted_tuples,
)

pytestmark = pytest.mark.usefixtures("reuse_prices")


@pytest.fixture(scope="module")
def exact_costs(sample_dir):
    return run_sql(get_sql_definition("query_history_enriched"), sample_dir)


def test_approx_percentiles_are_within_rank_error(spark, sample_dir, exact_costs):
    costs_by_group = defaultdict(list)
    columns = ("account_locator", "currency", "query_type", "query_cost")
    for *key, cost in to_sorted_tuples(exact_costs, *columns):
        if cost is not None:
            costs_by_group[tuple(key)].append(cost)
    actual = to_sorted_tuples(estimates.approx_cost_percentiles(spark, sample_dir))
    assert {row[:3]: row[3] for row in actual} == {
        key: len(costs) for key, costs in costs_by_group.items()
    }
    for row in actual:
        costs = costs_by_group[row[:3]]
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:]):
            assert sum(cost < estimate - 1e-9 for cost in costs) <= (
                quantile + 0.001
            ) * len(costs)
            assert sum(cost <= estimate + 1e-9 for cost in costs) >= (
                quantile - 0.001
            ) * len(costs)


def test_approx_active_users_are_within_tolerance(spark, sample_dir):
    exact_sql = """
        WITH dated AS (SELECT *, timezone('UTC', start_time)::DATE AS day FROM query_history)
        SELECT account_locator, date, count(DISTINCT user_name), count(DISTINCT session_id)
        FROM (SELECT DISTINCT account_locator, day AS date FROM dated) NATURAL JOIN dated
        WHERE day BETWEEN date - 6 AND date
        GROUP BY ALL
    """
    actual = to_sorted_tuples(estimates.approx_active_users(spark, sample_dir))
    for estimate, expected in zip(
        actual, to_sorted_tuples(run_sql(exact_sql, sample_dir)), strict=True
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.03)


def test_active_users_include_empty_names_and_exclude_nulls(spark):
    user_by_date = {"01-01": "", "01-07": None, "01-08": None}
    rows = [
        make_query(date, f"{date} 10:00", None, user_name=user)
        for date, user in user_by_date.items()
    ]
    assert_rows(
        estimates.weekly_active_users(make_dataframe(spark, HISTORY, rows * 2)),
        [
            ("A", day("01-01"), 1, 0),
            ("A", day("01-07"), 1, 0),
            ("A", day("01-08"), 0, 0),
        ],
    )


def test_frequent_statements_are_all_found_and_counted_exactly(spark, sample_dir):
    exact_sql = """
        SELECT query_text, count(DISTINCT (account_locator, query_id))
        FROM query_history WHERE query_text <> '' GROUP BY ALL
    """
    exact_counts = dict(to_sorted_tuples(run_sql(exact_sql, sample_dir)))
    total = sum(exact_counts.values())
    actual = dict(
        to_sorted_tuples(estimates.approx_heavy_statements(spark, sample_dir))
    )
    assert actual.items() <= exact_counts.items()
    assert actual.keys() >= {
        text for text, count in exact_counts.items() if count >= total / 1000
    }
    assert min(actual.values()) >= total / 2000


def test_duplicate_rows_do_not_inflate_statement_frequency(spark):
    texts = ["often", "often", "often", "Often", "", "", "", None, "copied"]
    rows = [
        make_query(str(n), "01-01 10:00", None, query_text=text)
        for n, text in enumerate(texts)
    ]
    history_df = make_dataframe(spark, HISTORY, rows + rows[-1:] * 50)
    assert_rows(estimates.frequent_statements(history_df, 0.5), [("often", 3)])


def test_weighted_sample_estimates_total_credits_and_ignores_row_order(
    spark, sample_dir, exact_costs
):
    population = exact_costs.select(["account_locator", "query_id", "query_credits"])
    credits = [
        row[2] for row in to_sorted_tuples(population) if row[2] and row[2] > 1e-6
    ]
    probabilities = [min(500 * amount / sum(credits), 1) for amount in credits]
    sample_df = estimates.cost_weighted_sample(spark, sample_dir)
    sampled_rows = records(sample_df)
    assert len(sampled_rows) == pytest.approx(sum(probabilities), abs=60)
    assert sum(row["probability"] == 1 for row in sampled_rows) == probabilities.count(
        1
    )
    estimate = sum(row["weight"] * row["query_credits"] for row in sampled_rows)
    assert estimate == pytest.approx(sum(credits), rel=0.15)

    reordered_df = spark.createDataFrame(population).orderBy(F.desc("query_credits"))
    assert_tables_equal(estimates.sample_by_credits(reordered_df, 500), sample_df)
    assert estimates.sample_by_credits(
        reordered_df.filter("query_credits <= 0"), 500
    ).isEmpty()
