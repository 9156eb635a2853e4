"""Query wait times per warehouse, and attribution of queue time to users."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.functions.history import QUEUE_COLUMNS, ran_on_known_warehouse
from costlens.functions.numbers import sum_or_zero, sum_columns
from costlens.functions.times import utc_date
from costlens.operators.intervals import (
    as_intervals,
    concurrency,
    split_by_hour,
    slice_edges,
)
from costlens.operators.joins import lookup, union_by_name
from costlens.operators.quantiles import percentile, ranked_values
from costlens.plans.allocation import WAREHOUSE_HOUR
from costlens.sources.schemas import WAREHOUSE_KEY
from costlens.sources.tables import DataLocation, deduplicate_queries, read_history
from costlens.warehouses.activity import get_distinct_runs

_PHASE_COLUMNS = {
    "compile_ms": "compilation_time",
    "listing_ms": "list_external_files_time",
    "blocked_ms": "transaction_blocked_time",
    "execution_ms": "execution_time",
}


def compute_daily_wait_times(history: DataFrame) -> DataFrame:
    """Sum the time in each query phase per warehouse and day, with exact queue time percentiles."""
    group_keys = (*WAREHOUSE_KEY, "date")
    queries = deduplicate_queries(
        history.filter(ran_on_known_warehouse()),
        "warehouse_id",
        date=utc_date("start_time"),
        queued=reduce(add, map(F.zeroifnull, QUEUE_COLUMNS)),
        **{name: F.col(column) for name, column in _PHASE_COLUMNS.items()},
    )
    queued_ms = F.col("queued")
    occurrences = F.col("occurrences")
    return (
        ranked_values(queries, group_keys, "queued", *sum_columns(*_PHASE_COLUMNS))
        .groupBy(*group_keys)
        .agg(
            F.sum(occurrences).alias("queries"),
            sum_or_zero(F.when(queued_ms > 0, occurrences)).alias("queued_queries"),
            F.sum(queued_ms * occurrences).alias("queue_ms"),
            *sum_columns(*_PHASE_COLUMNS),
            percentile("queued", 95).alias("queue_p95_ms"),
            percentile("queued", 99).alias("queue_p99_ms"),
        )
    )


def wait_time_breakdown(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Break each warehouse's daily query time into queueing, compiling, blocking and running."""
    return compute_daily_wait_times(read_history(spark, data_dir))


def attribute_queue_time_to_users(history: DataFrame) -> DataFrame:
    """Sum the overload queue time that overlaps each user's runs, per warehouse.

    To avoid a range join between runs and waits, a sweep-line pass computes cumulative queue time
    within each hour. A run is attributed the total at its end minus the total at its start. This
    excludes its own wait, which ends when the run starts.
    """
    queued_ms = F.col("queued_overload_time")
    queued_runs = get_distinct_runs(
        history.filter(queued_ms > 0), "queued_overload_time"
    )
    wait_slices = split_by_hour(
        as_intervals(queued_runs, F.col("start_ms") - queued_ms, F.col("start_ms"))
    )
    congested_hours = wait_slices.select(*WAREHOUSE_HOUR).distinct()
    run_slices = split_by_hour(get_distinct_runs(history, "user_name"))
    candidate_slices = lookup(run_slices, congested_hours, WAREHOUSE_HOUR, "left_semi")

    join_keys = [*WAREHOUSE_HOUR, "at_ms"]
    is_wait = queued_ms.isNotNull().cast("int")
    queue_depth = concurrency(
        union_by_name([wait_slices, candidate_slices]), WAREHOUSE_KEY, weight=is_wait
    )
    return (
        lookup(
            slice_edges(candidate_slices),
            queue_depth.select(*join_keys, "area"),
            join_keys,
        )
        .groupBy(*WAREHOUSE_KEY, "user_name", "query_id")
        .agg(F.sum(-F.col("edge") * F.col("area")).alias("blame_ms"))
        .filter(F.col("blame_ms") > 0)
        .groupBy(*WAREHOUSE_KEY, "user_name")
        .agg(F.count("*").alias("blocking_queries"), *sum_columns("blame_ms"))
    )


def queue_blame(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Report the users whose queries ran on a warehouse while other queries were queued."""
    return attribute_queue_time_to_users(read_history(spark, data_dir))
