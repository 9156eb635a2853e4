"""Table build costs and consumer chargeback based on table lineage.

Tables are identified by their unquoted three-part names in the query text. Tables referenced in
any other way, or through a view, are not detected. Names are extracted during the scan to avoid
shuffling query text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.config import DEFAULT_CONFIG, CostingConfig
from costlens.functions.history import has_succeeded
from costlens.functions.numbers import sum_or_zero, sum_columns
from costlens.functions.text import read_tables, statement_pattern, written_table
from costlens.operators.flows import compute_reachable_totals, propagate_flows
from costlens.operators.graphs import find_nodes_reaching
from costlens.operators.joins import lookup, union_by_name
from costlens.plans.costing import Costing
from costlens.session import stored
from costlens.sources.schemas import ACCOUNT
from costlens.sources.tables import DataLocation

BUILD_TYPES = ("INSERT", "MERGE", "CREATE_TABLE_AS_SELECT")
_TABLE_KEY = [ACCOUNT, "table_name"]


def tables_used() -> Column:
    """Return a struct of a query's target ``table_name`` and ``inputs``; null unless successful."""

    def extract_tables(pattern: Column) -> Column:
        target = F.when(F.col("query_type").isin(*BUILD_TYPES), written_table(pattern))
        return F.struct(
            target.alias("table_name"), read_tables(pattern).alias("inputs")
        )

    # Pass the pattern as a lambda argument so it is evaluated once for both fields.
    table_refs = F.transform(F.array(statement_pattern("query_text")), extract_tables)
    return F.when(has_succeeded(), table_refs[0])


def _aggregate_table_usage(queries: DataFrame, *extra_keys: Column) -> DataFrame:
    """Count successful queries and sum their credits by target table and input tables."""
    successful = queries.filter(F.col("tables").isNotNull())
    grouped = successful.groupBy(
        ACCOUNT, F.col("tables.table_name"), F.col("tables.inputs"), *extra_keys
    )
    return stored(
        grouped.agg(F.count("*").alias("queries"), *sum_columns("query_credits"))
    )


def _direct_build_credits(builds: DataFrame) -> DataFrame:
    return builds.groupBy(*_TABLE_KEY).agg(F.sum("query_credits").alias("own_credits"))


def table_build_costs(queries: DataFrame) -> DataFrame:
    """Return each written table's direct and total credits, counting each upstream table once.

    ``queries`` must have a ``tables`` column produced by :func:`tables_used`.
    """
    builds = _aggregate_table_usage(
        queries.filter(F.col("tables.table_name").isNotNull())
    )
    tables = _direct_build_credits(builds)
    edges = builds.select(*_TABLE_KEY, F.explode("inputs")).toDF(
        ACCOUNT, "source", "target"
    )
    totals = compute_reachable_totals(
        tables.toDF(ACCOUNT, "node", "weight"), edges, [ACCOUNT]
    )
    totals = totals.withColumnRenamed("node", "table_name")
    return tables.join(totals.hint("merge"), _TABLE_KEY).select(
        *tables.columns,
        (F.col("nodes") - 1).alias("upstream_tables"),
        F.col("weight").alias("total_credits"),
    )


def upstream_table_cost(
    spark: SparkSession, data_dir: DataLocation, config: CostingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Sum the credits spent building each table and all of its upstream tables."""
    costing = Costing.read(spark, data_dir, config)
    return table_build_costs(costing.queries(tables=tables_used()))


def charge_consumers(queries: DataFrame) -> DataFrame:
    """Return each role's read credits and its share of direct and upstream table build credits.

    A table's direct and inherited credits are split equally among the reads that reference it and
    the downstream builds that lead to a read. Tables with no direct or downstream reads are summed
    in a row flagged ``is_unconsumed``. ``queries`` must have ``tables``, ``query_type`` and
    ``role_name`` columns.
    """
    is_select = F.col("query_type") == "SELECT"
    table = F.col("table_name")
    consumer_role = F.when(is_select, F.col("role_name")).alias("outlet")
    usage = _aggregate_table_usage(queries, is_select.alias("is_read"), consumer_role)
    reads = usage.filter("is_read")
    builds = usage.filter(table.isNotNull())
    direct_credits = _direct_build_credits(builds).toDF(ACCOUNT, "target", "amount")
    edges = union_by_name([reads, builds]).select(
        ACCOUNT,
        F.explode("inputs").alias("source"),
        table.alias("target"),
        "outlet",
        F.col("queries").cast("double").alias("amount"),
    )
    is_read = F.isnull("target")
    join_keys = [ACCOUNT, "target"]
    read_nodes = edges.filter(is_read).withColumnRenamed("source", "node")
    consumed = find_nodes_reaching(read_nodes, edges.filter(~is_read), [ACCOUNT]).toDF(
        *join_keys
    )

    flows = union_by_name(
        [
            edges.filter(is_read),
            union_by_name([edges, direct_credits]).join(consumed, join_keys, "semi"),
        ]
    )
    unconsumed = direct_credits.join(consumed, join_keys, "anti").withColumn(
        "is_unconsumed", F.lit(True)
    )
    return (
        union_by_name([reads, propagate_flows(flows, [ACCOUNT]), unconsumed])
        .fillna({"is_unconsumed": False})
        .groupBy(ACCOUNT, F.col("outlet").alias("role_name"), "is_unconsumed")
        .agg(
            sum_or_zero("query_credits").alias("read_credits"),
            sum_or_zero("amount").alias("table_credits"),
        )
    )


def table_consumer_chargeback(
    spark: SparkSession, data_dir: DataLocation, config: CostingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Allocate table build credits through the lineage graph to the roles that read the tables."""
    costing = Costing.read(spark, data_dir, config)
    return charge_consumers(
        costing.queries("query_type", "role_name", tables=tables_used())
    )


def unread_builds(queries: DataFrame) -> DataFrame:
    """Aggregate each table's costed builds that no other statement has read since.

    ``queries`` must be assessed queries with a ``tables`` column, because uncosted reads count too.
    """
    columns = (
        ACCOUNT,
        "start_time",
        "end_time",
        "uncosted_reason",
        "query_credits",
        "tables.*",
    )
    usage = stored(queries.filter(F.col("tables").isNotNull()).select(*columns))
    last_reads = (
        usage.withColumn(
            "table_name", F.explode(F.array_except("inputs", F.array("table_name")))
        )
        .groupBy(ACCOUNT, "table_name")
        .agg(F.max("start_time").alias("last_read"))
    )
    builds = usage.filter(F.col("table_name").isNotNull() & F.isnull("uncosted_reason"))
    return (
        lookup(builds, last_reads, [ACCOUNT, "table_name"])
        .filter(F.isnull("last_read") | (F.col("end_time") > F.col("last_read")))
        .groupBy(ACCOUNT, "table_name", "last_read")
        .agg(
            F.max("end_time").alias("last_built"),
            F.count("*").alias("unread_builds"),
            sum_or_zero("query_credits").alias("unread_credits"),
        )
    )


def unread_table_cost(
    spark: SparkSession, data_dir: DataLocation, config: CostingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Report the credits spent refreshing each table since it was last read."""
    costing = Costing.read(spark, data_dir, config)
    return unread_builds(costing.assess(tables=tables_used()))
