"""Warehouse configuration history and shared-user groups, derived from query history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.functions.history import ran_on_known_warehouse
from costlens.functions.numbers import sum_columns
from costlens.operators.graphs import connected_components
from costlens.operators.joins import lookup
from costlens.operators.ordered import (
    chunked_lead,
    group_size,
    chunked_row_number,
    chunked_lag,
    with_ordered_columns,
)
from costlens.session import checkpoint
from costlens.sources.schemas import ACCOUNT, WAREHOUSE_KEY
from costlens.sources.tables import (
    DataLocation,
    deduplicate_queries,
    read_history,
    read_metering,
)


def get_configuration_periods(history: DataFrame) -> DataFrame:
    """Collapse consecutive queries with the same warehouse name and size into validity periods."""
    order_by = ("start_time", "query_id")
    config_columns = ("warehouse_name", "warehouse_size")
    queries = deduplicate_queries(
        history.filter(ran_on_known_warehouse()),
        "warehouse_id",
        "start_time",
        *config_columns,
    )
    changes = with_ordered_columns(
        queries,
        WAREHOUSE_KEY,
        order_by,
        before=chunked_lag(F.struct(*config_columns)),
        number=chunked_row_number(),
        last_number=group_size(),
    ).filter(~F.col("before").eqNullSafe(F.struct(*config_columns)))
    periods = with_ordered_columns(
        changes.drop("before"),
        WAREHOUSE_KEY,
        ["number"],
        period=chunked_row_number(),
        after=chunked_lead(F.struct("start_time", "number")),
    )
    return periods.select(
        *WAREHOUSE_KEY,
        "period",
        *config_columns,
        F.col("start_time").alias("valid_from"),
        F.col("after.start_time").alias("valid_to"),
        (F.coalesce("after.number", F.col("last_number") + 1) - F.col("number")).alias(
            "queries"
        ),
    )


def warehouse_size_periods(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Rebuild each warehouse's history of sizes and names from the queries that ran on it."""
    return get_configuration_periods(read_history(spark, data_dir))


def group_by_shared_users(history: DataFrame, metering: DataFrame) -> DataFrame:
    """Assign each used warehouse to a connected component of warehouses linked by shared users."""
    user_key = [ACCOUNT, "user_name"]
    warehouse_key = list(WAREHOUSE_KEY)
    warehouse_users = checkpoint(
        history.filter(ran_on_known_warehouse())
        .select(*warehouse_key, "user_name")
        .distinct()
    )
    # Linking a user's warehouses to one hub ("home") gives the same components as linking all pairs.
    user_hubs = (
        warehouse_users.dropna(subset="user_name")
        .groupBy(*user_key)
        .agg(F.min("warehouse_id").alias("home"))
    )
    edges = lookup(warehouse_users, user_hubs, user_key, "inner").select(
        ACCOUNT, F.col("warehouse_id").alias("source"), F.col("home").alias("target")
    )
    components = connected_components(edges, [ACCOUNT]).withColumnRenamed(
        "node", "warehouse_id"
    )
    user_counts = user_hubs.groupBy(ACCOUNT, F.col("home").alias("warehouse_id")).agg(
        F.count("*").alias("group_users")
    )
    credits = metering.groupBy(*warehouse_key).agg(
        F.sum("credits_used_compute").alias("group_credits")
    )
    members = (
        warehouse_users.select(*warehouse_key)
        .distinct()
        .join(components, warehouse_key, "left")
        .select(
            *warehouse_key, F.coalesce("component", "warehouse_id").alias("group_id")
        )
    )
    group_totals = (
        members.join(user_counts, warehouse_key, "left")
        .join(credits, warehouse_key, "left")
        .groupBy(ACCOUNT, "group_id")
        .agg(
            F.count("*").alias("group_warehouses"),
            *sum_columns("group_users", "group_credits"),
        )
    )
    return lookup(members, group_totals, [ACCOUNT, "group_id"])


def shared_warehouse_groups(spark: SparkSession, data_dir: DataLocation) -> DataFrame:
    """Group warehouses connected by shared users into pools that can be budgeted separately."""
    return group_by_shared_users(
        read_history(spark, data_dir), read_metering(spark, data_dir)
    )
