"""Chargeback reports that attribute costs to users and teams. Currencies are never mixed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.config import DEFAULT_CONFIG, CostingConfig
from costlens.functions.numbers import sum_columns
from costlens.functions.text import tagged_team
from costlens.functions.times import hour_date, utc_month
from costlens.operators.joins import with_share
from costlens.plans.allocation import query_slices
from costlens.plans.costing import Costing
from costlens.plans.metering import metering_horizons, warehouse_days
from costlens.sources.schemas import ACCOUNT, WAREHOUSE_KEY
from costlens.sources.tables import DataLocation, read_history, read_metering

# Rollup levels from coarsest to finest, each mapped to the grouping column it adds.
_LEVELS = {
    "organization": "currency",
    "account": ACCOUNT,
    "database": "database_name",
    "schema": "schema_name",
}


def charge_users(queries: DataFrame) -> DataFrame:
    """Aggregate monthly cost per user and role, with its share of the account's monthly total."""
    month = utc_month("start_time").alias("month")
    charges = queries.groupBy(ACCOUNT, month, "currency", "user_name", "role_name").agg(
        F.count("*").alias("queries"),
        F.count_if(F.isnull("query_cost")).alias("unpriced_queries"),
        *sum_columns("compute_cost", "cloud_services_cost", "query_cost"),
    )
    return with_share(
        charges, "cost_share", "query_cost", [ACCOUNT, "month", "currency"]
    )


def user_role_chargeback(
    spark: SparkSession, data_dir: DataLocation, config: CostingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Attribute monthly query cost to the users and roles that incurred it."""
    return charge_users(
        Costing.read(spark, data_dir, config).queries("user_name", "role_name")
    )


def charge_teams(queries: DataFrame) -> DataFrame:
    """Aggregate monthly cost per team in ``query_tag``; team is null if there is no valid tag."""
    month = utc_month("start_time").alias("month")
    # Tags are highly repetitive, so pre-aggregate by tag to avoid parsing every row.
    return (
        queries.groupBy(ACCOUNT, month, "currency", "query_tag")
        .agg(F.count("*").alias("queries"), *sum_columns("query_credits", "query_cost"))
        .groupBy(ACCOUNT, "month", "currency", tagged_team("query_tag").alias("team"))
        .agg(*sum_columns("queries", "query_credits", "query_cost"))
    )


def team_tag_chargeback(
    spark: SparkSession, data_dir: DataLocation, config: CostingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Attribute monthly query cost to the team named in the query tag."""
    return charge_teams(Costing.read(spark, data_dir, config).queries("query_tag"))


def roll_up_costs(queries: DataFrame) -> DataFrame:
    """Roll up cost and user counts at each ``level``: schema, database, account, organisation."""
    columns = list(_LEVELS.values())
    level = F.get(F.lit(list(reversed(_LEVELS))), F.bit_count(F.grouping_id()))
    user_key = F.when(F.col("user_name").isNotNull(), F.struct(ACCOUNT, "user_name"))
    # Grouping sets duplicate their input once per level, so pre-aggregate by user first.
    return (
        queries.groupBy(*columns, "user_name")
        .agg(F.count("*").alias("queries"), *sum_columns("query_credits", "query_cost"))
        .withColumn("account_user", user_key)
        .groupingSets([columns[: depth + 1] for depth in range(len(columns))], *columns)
        .agg(
            level.alias("level"),
            F.count_distinct("account_user").alias("users"),
            *sum_columns("queries", "query_credits", "query_cost"),
        )
        .select("level", *columns, "queries", "users", "query_credits", "query_cost")
    )


def cost_rollup(
    spark: SparkSession, data_dir: DataLocation, config: CostingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Aggregate query cost by schema, database, account and organisation in one report."""
    costing = Costing.read(spark, data_dir, config)
    return roll_up_costs(costing.queries("database_name", "schema_name", "user_name"))


def charge_roles_with_idle_time(slices: DataFrame, metering: DataFrame) -> DataFrame:
    """Allocate all compute credits of each warehouse-day to roles in proportion to run time.

    A day with no run time keeps its credits in a single row flagged ``is_unused``.
    """
    warehouse_day_key = [*WAREHOUSE_KEY, "date"]
    usage = (
        slices.filter(F.col("slice_ms") > 0)
        .groupBy(*WAREHOUSE_KEY, hour_date(F.col("hour")).alias("date"), "role_name")
        .agg(F.sum("slice_ms").alias("run_ms"))
        .transform(with_share, "share", "run_ms", warehouse_day_key)
    )
    return (
        warehouse_days(metering)
        .join(usage, warehouse_day_key, "left")
        .select(
            *warehouse_day_key,
            "role_name",
            F.isnull("run_ms").alias("is_unused"),
            F.zeroifnull("run_ms").alias("run_ms"),
            (F.col("compute_credits") * F.coalesce("share", F.lit(1.0))).alias(
                "compute_credits"
            ),
        )
    )


def idle_loaded_chargeback(
    spark: SparkSession, data_dir: DataLocation, config: CostingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Allocate all metered compute credits, including idle hours, to the roles active that day."""
    history = read_history(spark, data_dir)
    metering = read_metering(spark, data_dir)
    slices = query_slices(history, metering_horizons(metering), config, "role_name")
    return charge_roles_with_idle_time(slices, metering)
