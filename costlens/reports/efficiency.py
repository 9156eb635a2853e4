"""Efficiency reports: spills, poor partition pruning, data transfers and release regressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costlens.config import DEFAULT_CONFIG, CostingConfig
from costlens.functions.history import has_succeeded, spill_kind
from costlens.functions.numbers import GIB, sum_or_zero, sum_columns
from costlens.functions.times import utc_month
from costlens.operators.joins import with_share
from costlens.operators.quantiles import median, ranked_values
from costlens.plans.costing import Costing
from costlens.sources.schemas import ACCOUNT, QUERY_KEY, STRING, WAREHOUSE_KEY
from costlens.sources.tables import DataLocation, deduplicate_queries, read_history


def spill_totals(queries: DataFrame) -> DataFrame:
    """Sum spill volume and compute credits by warehouse, size and each query's worst spill tier."""
    warehouse_cols = (*WAREHOUSE_KEY, "warehouse_size")
    return (
        queries.filter("ran_on_warehouse")
        .groupBy(*warehouse_cols, spill_kind().alias("spill"))
        .agg(
            F.count("*").alias("queries"),
            sum_or_zero(F.col("bytes_spilled_to_local_storage") / GIB).alias(
                "local_gb"
            ),
            sum_or_zero(F.col("bytes_spilled_to_remote_storage") / GIB).alias(
                "remote_gb"
            ),
            *sum_columns("compute_credits"),
        )
        .transform(with_share, "credit_share", "compute_credits", warehouse_cols)
    )


def spill_cost(
    spark: SparkSession, data_dir: DataLocation, config: CostingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Report the share of each warehouse's compute credits used by queries that spill."""
    queries = Costing.read(spark, data_dir, config).queries(
        "warehouse_id",
        "warehouse_size",
        "bytes_spilled_to_local_storage",
        "bytes_spilled_to_remote_storage",
    )
    return spill_totals(queries)


def scan_totals(queries: DataFrame) -> DataFrame:
    """Aggregate partition pruning, cache hit ratio and full-scan credits per schema."""
    scanned = F.col("partitions_scanned")
    total = F.col("partitions_total")
    is_full_scan = (total > 1) & (scanned >= total)
    scanned_gb = sum_or_zero("data_scanned_gb")
    return (
        queries.filter((total > 0) & scanned.isNotNull())
        .groupBy(ACCOUNT, "database_name", "schema_name")
        .agg(
            F.count("*").alias("queries"),
            scanned_gb.alias("scanned_gb"),
            F.try_divide(sum_or_zero("data_scanned_from_cache_gb"), scanned_gb).alias(
                "cache_ratio"
            ),
            (F.sum(scanned) / F.sum(total)).alias("partition_ratio"),
            F.count_if(is_full_scan).alias("full_scans"),
            sum_or_zero(F.when(is_full_scan, F.col("compute_credits"))).alias(
                "full_scan_credits"
            ),
        )
    )


def scan_efficiency_cost(
    spark: SparkSession, data_dir: DataLocation, config: CostingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find the schemas where poor pruning and cold caches cost the most compute."""
    queries = Costing.read(spark, data_dir, config).queries(
        "database_name",
        "schema_name",
        "partitions_scanned",
        "partitions_total",
        "data_scanned_gb",
        "data_scanned_from_cache_gb",
    )
    return scan_totals(queries)


def _transfer_struct(
    direction: str, bytes_col: str, col_prefix: str | None = None
) -> Column:
    location_cols = (
        (
            F.col(f"{col_prefix}_{field}") if col_prefix else F.lit(None).cast(STRING)
        ).alias(field)
        for field in ("cloud", "region")
    )
    return F.struct(
        F.lit(direction).alias("direction"),
        *location_cols,
        F.col(bytes_col).alias("bytes"),
    )


def transfer_totals(history: DataFrame) -> DataFrame:
    """Sum bytes transferred per account, month, direction, and remote cloud and region."""
    transfers = F.array(
        _transfer_struct(
            "outbound", "outbound_data_transfer_bytes", "outbound_data_transfer"
        ),
        _transfer_struct(
            "inbound", "inbound_data_transfer_bytes", "inbound_data_transfer"
        ),
        _transfer_struct("function_sent", "external_function_total_sent_bytes"),
        _transfer_struct("function_received", "external_function_total_received_bytes"),
    )
    # Few queries transfer data, so filter before deduplicating.
    return (
        history.select(
            *QUERY_KEY, utc_month("start_time").alias("month"), F.inline(transfers)
        )
        .filter(F.col("bytes") > 0)
        .distinct()
        .groupBy(ACCOUNT, "month", "direction", "cloud", "region")
        .agg(F.count("*").alias("queries"), F.sum("bytes").alias("bytes"))
        .withColumn("gb", F.col("bytes") / GIB)
    )


def data_transfer_totals(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Report total bytes transferred between clouds, regions and external functions."""
    return transfer_totals(read_history(spark, data_dir))


def compare_releases(history: DataFrame) -> DataFrame:
    """Calculate median execution time per GiB and ``slowdown`` for each query type and release.

    Version strings do not sort lexicographically, so releases are ordered by first-seen time.
    """
    release_key = (ACCOUNT, "query_type", "release_version")
    scans = history.dropna(subset=["query_type", "release_version"]).filter(
        has_succeeded() & (F.col("execution_time") > 0) & (F.col("bytes_scanned") > 0)
    )
    ms_per_gb = F.col("execution_time") / (F.col("bytes_scanned") / GIB)
    queries = deduplicate_queries(scans, *release_key, "start_time", pace=ms_per_gb)
    window = Window.partitionBy(ACCOUNT, "query_type").orderBy(
        "first_seen", "release_version"
    )
    return (
        ranked_values(
            queries, release_key, "pace", F.min("start_time").alias("first_seen")
        )
        .groupBy(*release_key)
        .agg(
            F.sum("occurrences").alias("queries"),
            F.min("first_seen").alias("first_seen"),
            median("pace").alias("median_ms_per_gb"),
        )
        .withColumns(
            {
                "previous_release": F.lag("release_version").over(window),
                "slowdown": F.col("median_ms_per_gb")
                / F.lag("median_ms_per_gb").over(window),
            }
        )
    )


def release_regressions(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Identify the service releases that made a query type slower per GiB scanned."""
    return compare_releases(read_history(spark, data_dir))
