"""Allocate each warehouse-hour's compute credits to its queries in proportion to run time.

Queries can be heavily skewed toward one warehouse-hour, so totals never use a window over queries.
They use a group-by, which partially aggregates before the shuffle, and are then joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costlens.config import DEFAULT_CONFIG, CostingConfig
from costlens.functions.history import execution_start, is_finished, ran_on_warehouse
from costlens.functions.numbers import divide_or_zero
from costlens.functions.times import (
    HOUR_MS,
    add_micros,
    hour_number,
    hour_start,
    local_midnight,
)
from costlens.operators.intervals import split_by_hour, overlap_ms
from costlens.operators.joins import lookup, with_reusable_shuffle, union_by_name
from costlens.operators.series import explode_range
from costlens.operators.shards import SHARD, ShardingScheme
from costlens.plans.metering import metered_hours, metering_horizons, shareable_credits
from costlens.sources.schemas import ACCOUNT, QUERY_KEY, WAREHOUSE_KEY
from costlens.sources.tables import (
    DataLocation,
    select_query_columns,
    read_history,
    read_metering,
)

WAREHOUSE_HOUR = (*WAREHOUSE_KEY, "hour")
# A span groups the queries on one warehouse that cover the same clock hours.
_SPAN_KEY = (ACCOUNT, "charged_warehouse", "first_hour", "last_hour")


def cutoff_timestamp(config: CostingConfig) -> Column:
    """Return local midnight at the start of ``as_of``. Queries that end before it are costed."""
    return local_midnight(config.as_of, config.time_zone)


def first_charged_hour(config: CostingConfig) -> Column:
    """Return the first clock hour that starts within the lookback window."""
    return (
        hour_number(
            add_micros(local_midnight(config.lookback_start, config.time_zone), -1)
        )
        + 1
    )


def has_ended(config: CostingConfig) -> Column:
    """Return whether a query ended before ``as_of``. Simple enough for predicate pushdown."""
    return is_finished() & (F.col("end_time") < cutoff_timestamp(config))


def timed_queries(
    history: DataFrame,
    *columns: str,
    shards: ShardingScheme | None = None,
    **derived: Column,
) -> DataFrame:
    """Return one row per query with its warehouse, timestamps, ``columns`` and ``derived`` columns.

    If ``shards`` is given, the deduplication shuffle also partitions the queries by shard.
    """
    queries = select_query_columns(
        history,
        "warehouse_id",
        "start_time",
        "end_time",
        *columns,
        execution_start_time=execution_start(),
        ran_on_warehouse=ran_on_warehouse(),
        **derived,
    )
    return (
        with_reusable_shuffle(shards.distinct(queries), SHARD)
        if shards
        else with_reusable_shuffle(queries.distinct())
    )


def with_hold_reason(
    queries: DataFrame, horizons: DataFrame, config: CostingConfig
) -> DataFrame:
    """Add ``hold_reason``, which says why a query cannot be costed yet and is null if it can."""
    end_time = F.col("end_time")
    reason = (
        F.when(~is_finished(), "unfinished")
        .when(end_time >= cutoff_timestamp(config), "too_recent")
        .when(F.col("horizon").isNull(), "no_metering")
        .when(end_time > F.col("horizon"), "past_horizon")
    )
    return (
        lookup(queries, horizons, [ACCOUNT])
        .withColumn("hold_reason", reason)
        .drop("horizon")
    )


def with_charged_hours(
    queries: DataFrame, horizons: DataFrame, config: CostingConfig
) -> DataFrame:
    """Add the range of charged clock hours to the result of :func:`timed_queries`.

    No rows are dropped. Where ``has_slices`` is true, the query is charged for ``first_hour``
    through ``last_hour``.
    """
    first_hour = F.greatest(
        hour_number("execution_start_time"), first_charged_hour(config)
    )
    has_slices = (
        F.col("hold_reason").isNull()
        & F.col("ran_on_warehouse")
        & F.col("execution_start_time").isNotNull()
        & (F.col("first_hour") <= F.col("last_hour"))
    )
    return (
        with_hold_reason(queries, horizons, config)
        .withColumns(
            {
                "start_ms": F.unix_millis("execution_start_time"),
                "end_ms": F.unix_millis("end_time"),
                "first_hour": first_hour,
                "last_hour": hour_number(add_micros("end_time", -1)),
            }
        )
        .withColumn("has_slices", has_slices)
    )


def _select_by_span_position(head: Column, inner: Column, tail: Column) -> Column:
    hour = F.col("hour")
    return (
        F.when(hour == F.col("first_hour"), head)
        .when(hour == F.col("last_hour"), tail)
        .otherwise(inner)
    )


def _span_rates(
    queries: DataFrame, metering: DataFrame, span_keys: tuple[str, ...]
) -> DataFrame:
    """Compute credits per millisecond for each span's first, inner (summed) and last hours."""
    # Treat each metering row as a one-hour span with no run time, so both tables share a shuffle.
    metering_spans = shareable_credits(metering).select(
        ACCOUNT,
        F.col("warehouse_id").alias("charged_warehouse"),
        F.col("hour").alias("first_hour"),
        F.col("hour").alias("last_hour"),
        "hour_credits",
        F.lit(True).alias("is_metered"),
    )
    query_spans = queries.filter(F.col("charged_warehouse").isNotNull()).select(
        *span_keys, "head_ms", "tail_ms"
    )
    span_hours = (
        union_by_name([query_spans, metering_spans])
        .groupBy(*span_keys)
        .agg(
            F.sum("head_ms").alias("head_ms"),
            (F.count("head_ms") * HOUR_MS).alias("inner_ms"),
            F.sum("tail_ms").alias("tail_ms"),
            F.sum("hour_credits").alias("hour_credits"),
            F.bool_or("is_metered").alias("is_metered"),
        )
        .withColumn("hour", explode_range(F.col("first_hour"), F.col("last_hour")))
    )

    # Each window partition has one row per span covering the hour, regardless of query count.
    hour_window = Window.partitionBy(ACCOUNT, "charged_warehouse", "hour")
    run_ms = _select_by_span_position(
        F.col("head_ms"), F.col("inner_ms"), F.col("tail_ms")
    )
    metered_span_hours = span_hours.select(
        *span_keys,
        _select_by_span_position(F.lit("head"), F.lit("inner"), F.lit("tail")).alias(
            "part"
        ),
        F.sum("hour_credits").over(hour_window).alias("hour_credits"),
        F.sum(run_ms).over(hour_window).alias("hour_total_ms"),
        F.bool_or("is_metered").over(hour_window).alias("is_metered"),
    ).filter("is_metered")

    # Multiplying by 0 or 1 makes all three rates null exactly when every hour's credits are null.
    rate = divide_or_zero(F.col("hour_credits"), F.col("hour_total_ms"))
    return metered_span_hours.groupBy(*span_keys).agg(
        F.count("*").alias("metered_hours"),
        *(
            F.sum(rate * (F.col("part") == part).cast("int")).alias(f"{part}_rate")
            for part in ("head", "inner", "tail")
        ),
    )


def with_compute_credits(
    queries: DataFrame, metering: DataFrame, shards: ShardingScheme | None = None
) -> DataFrame:
    """Add ``compute_credits`` and ``metered_hours`` to the result of :func:`with_charged_hours`.

    Both are null for a query with no metered hour. Queries in a span differ only in their run time
    in its first and last hour, so rates are computed per span. Queries need a single join and are
    never exploded or regrouped, so all other columns are preserved. If they are already partitioned
    by ``shards``, only the span rates are shuffled for that join.
    """
    query_spans = queries.withColumns(
        {
            "charged_warehouse": F.when(F.col("has_slices"), F.col("warehouse_id")),
            "head_ms": overlap_ms(F.col("first_hour")),
            "tail_ms": overlap_ms(F.col("last_hour")),
        }
    )
    credits = (
        F.col("head_ms") * F.col("head_rate")
        + HOUR_MS * F.col("inner_rate")
        + F.col("tail_ms") * F.col("tail_rate")
    )
    if shards:
        queries_with_rates = shards.lookup(
            query_spans,
            _span_rates(query_spans, metering, (*_SPAN_KEY, SHARD)),
            _SPAN_KEY,
        )
    else:
        queries_with_rates = lookup(
            query_spans, _span_rates(query_spans, metering, _SPAN_KEY), _SPAN_KEY
        )
    return queries_with_rates.withColumn("compute_credits", credits).drop(
        "charged_warehouse",
        "head_ms",
        "tail_ms",
        "head_rate",
        "inner_rate",
        "tail_rate",
    )


def query_slices(
    history: DataFrame, horizons: DataFrame, config: CostingConfig, *columns: str
) -> DataFrame:
    """Return one row per query and charged clock ``hour``, including unmetered hours."""
    queries = timed_queries(
        history.filter(has_ended(config) & ran_on_warehouse()), *columns
    )
    return split_by_hour(
        with_charged_hours(queries, horizons, config).filter("has_slices")
    )


def _hour_totals(slices: DataFrame) -> DataFrame:
    return slices.groupBy(*WAREHOUSE_HOUR).agg(F.sum("slice_ms").alias("hour_total_ms"))


def _slice_share() -> Column:
    return divide_or_zero(F.col("slice_ms"), F.col("hour_total_ms"))


def with_shares(slices: DataFrame) -> DataFrame:
    """Add ``hour_total_ms`` and each slice's ``share`` of it."""
    return lookup(slices, _hour_totals(slices), WAREHOUSE_HOUR).withColumn(
        "share", _slice_share()
    )


def metered_slices(slices: DataFrame, metering: DataFrame) -> DataFrame:
    """Return the slices in metered hours, with their allocated credits as ``slice_credits``."""
    hourly_totals = lookup(
        _hour_totals(slices), metered_hours(metering), WAREHOUSE_HOUR, "inner"
    )
    return lookup(slices, hourly_totals, WAREHOUSE_HOUR, "inner").withColumn(
        "slice_credits", F.col("hour_credits") * _slice_share()
    )


def query_hour_slices(
    spark: SparkSession, data_dir: DataLocation, config: CostingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Split each query's run time by clock hour and compute its share of each warehouse-hour."""
    horizons = metering_horizons(read_metering(spark, data_dir))
    slices = query_slices(read_history(spark, data_dir), horizons, config)
    return with_shares(slices).select(
        *QUERY_KEY,
        hour_start(F.col("hour")).alias("hour_start"),
        "warehouse_id",
        "slice_ms",
        "hour_total_ms",
        "share",
    )
