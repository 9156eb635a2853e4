"""Schema and construction of the enriched table: query history with costs and unit conversions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from costlens.functions.numbers import GIB
from costlens.functions.times import utc_date
from costlens.operators.ranking import deduplicate_wide_rows
from costlens.operators.shards import SHARD, ShardingScheme
from costlens.sources.schemas import (
    BOOLEAN,
    DOUBLE,
    HISTORY,
    LONG,
    QUERY_KEY,
    STRING,
    TIMESTAMP,
    WORKLOAD_KEY,
    build_schema,
)

COST_COLUMNS = (
    "compute_cost",
    "compute_credits",
    "cloud_services_cost",
    "cloud_services_credits",
    "query_cost",
    "query_credits",
)
# Columns needed to reconcile an enriched row with a bill.
BILLED_COLUMNS = (*QUERY_KEY, "end_time", *COST_COLUMNS, "currency")

# History columns in milliseconds, in enriched schema order.
_DURATION_COLUMNS = (
    "total_elapsed_time",
    "compilation_time",
    "queued_provisioning_time",
    "queued_repair_time",
    "queued_overload_time",
    "transaction_blocked_time",
    "list_external_files_time",
    "execution_time",
)
_EXCLUDED_COLUMNS = {*QUERY_KEY, *_DURATION_COLUMNS[1:], "available_at"}

# Shuffle compression exploits byte sequences repeated across rows, so columns shared within a
# workload come first, then sparse columns, then per-query columns. The query text goes last,
# because its variable length shifts the offset of every string column after it.
_SHARED_COLUMNS = (
    "account_locator",
    "warehouse_id",
    "warehouse_name",
    "warehouse_type",
    "release_version",
    "user_name",
    "role_name",
    "database_id",
    "database_name",
    "schema_id",
    "schema_name",
    "warehouse_size",
    "execution_status",
    "query_type",
    "query_tag",
    "cluster_number",
)
_PER_QUERY_COLUMNS = (
    "session_id",
    "start_time",
    "end_time",
    "total_elapsed_time",
    "execution_time",
    "compilation_time",
    "credits_used_cloud_services",
    "bytes_scanned",
    "percentage_scanned_from_cache",
    "partitions_scanned",
    "partitions_total",
    "query_load_percent",
    "bytes_sent_over_the_network",
    "bytes_written_to_result",
    "rows_produced",
    "rows_inserted",
    "bytes_written",
    "query_id",
    "query_text",
)
_SPARSE_COLUMNS = [
    name
    for name in HISTORY.schema.names
    if name not in {*_SHARED_COLUMNS, *_PER_QUERY_COLUMNS, "available_at"}
]

# Volumes in GiB. The cache "percentage" is a fraction from 0 to 1.
_VOLUME_CONVERSIONS = {
    "data_scanned_gb": f"bytes_scanned / {GIB}",
    "data_scanned_from_cache_gb": f"bytes_scanned / {GIB} * percentage_scanned_from_cache",
    "data_spilled_to_local_storage_gb": f"bytes_spilled_to_local_storage / {GIB}",
    "data_spilled_to_remote_storage_gb": f"bytes_spilled_to_remote_storage / {GIB}",
    "data_sent_over_the_network_gb": f"bytes_sent_over_the_network / {GIB}",
}
_MILLISECOND_CONVERSIONS = {f"{name}_ms": name for name in _DURATION_COLUMNS}
_SECOND_CONVERSIONS = {f"{name}_s": f"{name} / 1000" for name in _DURATION_COLUMNS}

# SQL expressions for the enriched columns that are unit conversions of history columns.
CONVERSIONS = {**_MILLISECOND_CONVERSIONS, **_VOLUME_CONVERSIONS, **_SECOND_CONVERSIONS}

ENRICHED_SCHEMA = build_schema(
    **dict.fromkeys(QUERY_KEY, STRING),
    **dict.fromkeys(COST_COLUMNS, DOUBLE),
    execution_start_time=TIMESTAMP,
    **{
        field.name: field.dataType
        for field in HISTORY.schema
        if field.name not in _EXCLUDED_COLUMNS
    },
    **dict.fromkeys(_MILLISECOND_CONVERSIONS, LONG),
    ran_on_warehouse=BOOLEAN,
    **dict.fromkeys(_VOLUME_CONVERSIONS, DOUBLE),
    **dict.fromkeys(_SECOND_CONVERSIONS, DOUBLE),
    currency=STRING,
)


def end_date_shards(history: DataFrame) -> ShardingScheme:
    """Assign each end date to as few shards as possible. Eagerly counts ``history``."""
    return ShardingScheme.of(history, QUERY_KEY, utc_date("end_time"))


def attach_costs(
    history: DataFrame,
    costs: DataFrame,
    *extra_cols: str,
    shards: ShardingScheme | None = None,
) -> DataFrame:
    """Deduplicate ``history`` and inner join it to ``costs``, giving one enriched row per query.

    ``extra_cols`` are additional ``costs`` columns to append. If ``shards`` from
    :func:`end_date_shards` is given, the result is partitioned by shard, and ``costs`` may already
    be partitioned the same way.
    """
    history = history.drop("available_at")
    costing_cols = (
        *QUERY_KEY,
        *COST_COLUMNS,
        "execution_start_time",
        "ran_on_warehouse",
        "currency",
    )
    if shards:
        costs = costs.select(
            *costing_cols, *extra_cols, SHARD if SHARD in costs.columns else "end_time"
        )
        history = history.selectExpr(
            *_SHARED_COLUMNS, *_SPARSE_COLUMNS, *_PER_QUERY_COLUMNS
        )
        joined = shards.join_distinct(history, costs, alike=WORKLOAD_KEY)
    else:
        joined = deduplicate_wide_rows(history, QUERY_KEY).join(
            costs.select(*costing_cols, *extra_cols), list(QUERY_KEY)
        )
    return joined.selectExpr(
        *(f"{CONVERSIONS.get(name, name)} AS {name}" for name in ENRICHED_SCHEMA.names),
        *extra_cols,
    )
