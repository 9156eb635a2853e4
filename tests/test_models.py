"""Tests for model accuracy on held-out data and handling of edge-case input."""

import math
from datetime import timedelta

import numpy as np
import pytest

from costlens.definitions import inline_definitions
from costlens.models.forecast import credit_forecast, forecast_week
from costlens.models.runtime import predict_runtimes, runtime_model
from costlens.models.teams import predict_teams, untagged_team_prediction
from costlens.models.workloads import FEATURES, classify_workloads, workload_clusters
from costlens.sources.schemas import HISTORY, METERING, QUERY_KEY
from tests.building import (
    to_instant,
    day,
    make_dataframe,
    make_metering_row,
    make_query,
)
from tests.comparing import assert_rows, records, run_sql, to_sorted_tuples

SPLIT_DATE = day("02-15")


def sql_to_pandas(statement, data_dir):
    return run_sql(inline_definitions(statement), data_dir).to_pandas()


def make_submitted_query(query_id, on, **columns):
    return make_query(query_id, f"{on} 10:00", None, **columns)


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_workload_clusters_explain_most_of_the_variance(
    spark, sample_dir, configure, partitions
):
    configure({"spark.sql.shuffle.partitions": partitions})
    queries = sql_to_pandas(
        "SELECT * FROM distinct_history WHERE warehouse_size NOTNULL", sample_dir
    )
    clusters = workload_clusters(spark, sample_dir).toArrow().to_pandas()
    joined = queries.merge(clusters, on=list(QUERY_KEY), validate="1:1")
    assert len(joined) == len(queries) == len(clusters)
    assert set(joined.cluster) == set(range(6))

    log_features = np.log1p(joined[list(FEATURES)].fillna(0).clip(lower=0))
    scaled = (log_features - log_features.mean()) / log_features.std(ddof=0)
    squared_distances = (
        (scaled - scaled.groupby(joined.cluster).transform("mean")) ** 2
    ).sum(axis=1)
    assert squared_distances.sum() / scaled.size < 0.35
    assert np.abs(np.sqrt(squared_distances) - joined.distance).mean() < 0.05


@pytest.mark.parametrize(
    ("times", "expected"),
    [
        ([], []),
        ([None, -5, 0], [(0, 0.0)] * 3),
        ([3, 3, 900], [(0, 0.0), (0, 0.0), (1, 0.0)]),
    ],
)
def test_fewer_distinct_workloads_than_clusters(spark, times, expected):
    rows = [
        make_submitted_query(str(n), "01-01", execution_time=time)
        for n, time in enumerate(times)
    ]
    clusters_df = classify_workloads(make_dataframe(spark, HISTORY, rows * 2), 6)
    assert_rows(clusters_df, expected, "cluster", "distance")


def test_runtime_model_beats_median_baseline(spark, sample_dir):
    runtimes_sql = """
        SELECT execution_time, start_time < '2024-02-15' AS is_past FROM distinct_history
        WHERE execution_status = 'SUCCESS' AND warehouse_size NOTNULL AND execution_time >= 0
    """
    runtimes = sql_to_pandas(runtimes_sql, sample_dir)
    predictions = runtime_model(spark, sample_dir).toArrow().to_pandas()
    assert len(predictions) == (~runtimes.is_past).sum()
    log_actual = np.log1p(predictions.execution_time)
    baseline_mae = np.abs(
        log_actual - np.log1p(runtimes.execution_time[runtimes.is_past].median())
    ).mean()
    assert (
        np.abs(log_actual - np.log1p(predictions.expected_ms)).mean()
        < 0.4 * baseline_mae
    )


@pytest.mark.parametrize("examples", [0, 1, 12])
def test_runtime_prediction_handles_edge_cases_without_label_leakage(spark, examples):
    train_rows = [
        make_submitted_query(str(n), "01-01", bytes_scanned=4**n, execution_time=3**n)
        for n in range(examples)
    ]
    holdout_rows = [
        make_submitted_query("quick", "02-15", bytes_scanned=100, execution_time=0),
        make_submitted_query("slow", "02-15", bytes_scanned=100, execution_time=10**9),
        make_submitted_query("vast", "02-15", bytes_scanned=2**62, execution_time=1),
        make_submitted_query(
            "new", "02-15", query_type="NEW", warehouse_size="?", execution_time=1
        ),
    ]
    predictions_df = predict_runtimes(
        make_dataframe(spark, HISTORY, train_rows + holdout_rows), SPLIT_DATE
    )
    predicted_ms = dict(to_sorted_tuples(predictions_df, "query_id", "expected_ms"))
    assert len(predicted_ms) == 4 and all(
        0 <= value < math.inf for value in predicted_ms.values()
    )
    assert predicted_ms["quick"] == predicted_ms["slow"] < 1000


def test_forecast_beats_zero_and_previous_week_baselines(spark, large_sample_dir):
    daily_credits = run_sql(
        inline_definitions("FROM daily_warehouse_credits"), large_sample_dir
    )
    credits = {row[:3]: row[3] for row in to_sorted_tuples(daily_credits)}
    forecast_rows = to_sorted_tuples(credit_forecast(spark, large_sample_dir))
    known_warehouses = {
        key[:2] for key in credits if key[1] is not None and key[2] < day("02-23")
    }
    assert len(forecast_rows) == 7 * len(known_warehouses)
    actual, forecast = np.array([row[3:] for row in forecast_rows]).T
    assert actual == pytest.approx([credits.get(row[:3], 0) for row in forecast_rows])
    last_week = [
        credits.get((*row[:2], row[2] - timedelta(days=7)), 0) for row in forecast_rows
    ]
    error = np.linalg.norm(actual - forecast)
    assert error < np.linalg.norm(actual) and error < np.linalg.norm(actual - last_week)


def test_forecast_repeats_stable_weekly_pattern_and_ignores_future_data(spark):
    timestamps = [to_instant("01-01 10:00") + timedelta(days=n) for n in range(28)]
    train_rows = [
        make_metering_row(timestamp, 10)
        for timestamp in timestamps
        if timestamp.weekday() < 5
    ]
    edge_case_rows = [
        make_metering_row("01-30 10:00", 999),
        make_metering_row("01-30 10:00", 5, warehouse_id=2),
        make_metering_row("01-02 10:00", None, warehouse_id=3),
        make_metering_row("01-02 10:00", 5, warehouse_id=None),
    ]
    forecast_df = forecast_week(
        make_dataframe(spark, METERING, train_rows + edge_case_rows), day("01-29")
    )
    forecast_rows = to_sorted_tuples(
        forecast_df, "warehouse_id", "date", "forecast_credits"
    )
    assert [row[0] for row in forecast_rows] == [1] * 7 + [3] * 7
    assert [row[2] for row in forecast_rows] == pytest.approx([10] * 5 + [0] * 9)


def test_team_prediction_is_accurate_on_held_out_tagged_queries(spark, sample_dir):
    holdout_sql = """
        SELECT account_locator, query_id, team FROM distinct_history NATURAL JOIN query_teams
        WHERE team IS NULL OR start_time >= '2024-02-15'
    """
    predictions = untagged_team_prediction(spark, sample_dir).toArrow()
    expected = to_sorted_tuples(run_sql(inline_definitions(holdout_sql), sample_dir))
    assert_rows(predictions, expected, *QUERY_KEY, "tagged_team")
    rows = records(predictions)
    assert all(row["predicted_team"] for row in rows)
    is_correct = [
        row["predicted_team"] == row["tagged_team"]
        for row in rows
        if row["tagged_team"]
    ]
    assert np.mean(is_correct) > 0.8


def test_team_prediction_ignores_own_query_tag_and_requires_training_data(spark):
    def make_tagged_query(query_id, on, team, **columns):
        return make_submitted_query(
            query_id, on, query_tag=f'{{"team": "{team}"}}', **columns
        )

    teams = ["red", "red", "red", "blue", "blue"]
    train_rows = [
        make_tagged_query(str(n), "01-01", team, user_name=team)
        for n, team in enumerate(teams)
    ]
    holdout_rows = [
        make_tagged_query("later", "02-15", "green", user_name="blue"),
        make_submitted_query("stranger", "01-01", account_locator="B"),
    ]
    predictions_df = predict_teams(
        make_dataframe(spark, HISTORY, train_rows + holdout_rows + train_rows[-1:] * 9),
        SPLIT_DATE,
    )
    assert_rows(
        predictions_df,
        [("A", "later", "green", "blue"), ("B", "stranger", None, "red")],
    )
    untrained_predictions_df = predict_teams(
        make_dataframe(spark, HISTORY, holdout_rows), SPLIT_DATE
    )
    assert_rows(untrained_predictions_df, [(None,), (None,)], "predicted_team")
