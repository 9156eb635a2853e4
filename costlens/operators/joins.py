"""Skew-tolerant lookup joins."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from costlens.session import checkpoint

# About 60 MB for the narrow tables that are broadcast candidates.
MAX_BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Checkpoint a narrow ``df`` and add a broadcast hint if it has at most ``max_rows`` rows.

    The planner assumes an aggregate of a large table is also large, and would shuffle the other
    side of the join before seeing the actual size. Tables over the limit use a normal shuffle join.
    """
    observation = Observation()
    checkpointed = checkpoint(df.observe(observation, F.count("*").alias("rows")))
    return (
        F.broadcast(checkpointed)
        if observation.get["rows"] <= max_rows
        else checkpointed
    )


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    within: Sequence[str] = (),
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which has one row per key, using null-safe equality.

    Null-safe join keys also affect the plan. They never match the partitioning of the aggregate
    that produced ``lookup_df``, so both sides get a new shuffle, which adaptive query execution
    needs in order to split skewed partitions. If both sides are already partitioned by the
    ``within`` columns, they are joined on those too and are not reshuffled.
    """
    aliases = {key: f"_lookup_{key}" for key in (*keys, *within)}
    conditions = [F.col(key).eqNullSafe(F.col(aliases[key])) for key in keys]
    conditions += [F.col(name) == F.col(aliases[name]) for name in within]
    return rows.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def merge_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run :func:`lookup` as a sort-merge join, for loops over tables that grow with the data.

    Every broadcast passes through the driver, and even small ones add up over many iterations.
    """
    return lookup(rows, lookup_df.hint("merge"), keys, how)


def with_reusable_shuffle(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Block predicate pushdown so a plan that reads ``rows`` twice can reuse their shuffle.

    A typical case is joining rows to their own totals. Spark reuses an exchange only if both uses
    are identical, and a filter pushed into one of them forces a second scan and shuffle. Filters
    are not pushed through a generator. ``partition_cols`` bypass the generator so that Spark still
    recognises the existing partitioning.
    """
    other_cols = f"* EXCEPT ({', '.join(partition_cols)})" if partition_cols else "*"
    if partition_cols:
        # Spark tracks these by position, which shifts if an earlier column is constant-folded away.
        rows = rows.selectExpr(*partition_cols, other_cols)
    return rows.selectExpr(f"inline(array(struct({other_cols})))", *partition_cols)


def with_share(
    rows: DataFrame, name: str, amount: str, keys: Sequence[str]
) -> DataFrame:
    """Add ``name``: ``amount`` divided by the total for its ``keys``, or null if the total is 0."""
    rows = with_reusable_shuffle(rows)
    totals = rows.groupBy(*keys).agg(F.sum(amount).alias(name))
    return lookup(rows, totals, keys).withColumn(name, F.try_divide(amount, name))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
