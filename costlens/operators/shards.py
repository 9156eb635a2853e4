"""Deduplicate, join and partition wide rows for writing in a single shuffle.

Deduplication and joins need rows co-located by key, while a write needs each day in few tasks. Rows
with the same key share a day, so partitioning by day and splitting large days by key serves both.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.operators.bounded import collect_bounded, small_table
from costlens.operators.joins import lookup
from costlens.operators.ranking import deduplicate_wide_rows

# About 200 MB of enriched rows in a task's memory.
SHARD_ROWS = 200_000
_CELLS = 64
# The column that holds a row's assigned shard ID.
SHARD = "_shard"


def _similarity_sort_key(columns: Sequence[str]) -> Column:
    """Pack a hash of each column into one integer key, which sorts faster than the columns do."""
    bits_per_column = 60 // len(columns)
    hashes = (F.pmod(F.xxhash64(name), 1 << bits_per_column) for name in columns)
    return reduce(lambda acc, x: F.shiftleft(acc, bits_per_column) + x, hashes)


@dataclass(frozen=True)
class ShardingScheme:
    """A partitioning of rows into shards of bounded size that never splits a small group.

    Attributes:
        keys: The join and deduplication key columns.
        groups: Expressions to co-locate by, such as the day. Equal keys must have the same group.
        places: Lookup table of each group's first shard (``_first``) and shard count (``_width``).
        count: The number of shards.
        has_hot_key: Whether the duplicates of any key would exceed the shard size limit.
    """

    keys: Sequence[str]
    groups: Mapping[str, Column]
    places: DataFrame
    count: int
    has_hot_key: bool

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], *groups: Column) -> ShardingScheme:
        """Size the shards from the row counts of ``df``, reading only key and group columns."""
        spark = df.sparkSession
        group_cols = {f"_group_{index}": group for index, group in enumerate(groups)}
        bucket_counts = (
            df.withColumns(group_cols)
            .groupBy(*group_cols, F.pmod(F.xxhash64(*keys), _CELLS))
            .count()
        )
        # Distinct keys hash evenly across a group's buckets, so any skew comes from duplicates.
        excess = F.max("count") - F.sum("count") / _CELLS
        group_sizes = bucket_counts.groupBy(*group_cols).agg(
            F.sum("count").alias("size"), excess.alias("excess")
        )
        group_stats = sorted(collect_bounded(group_sizes.coalesce(1)), key=str)

        rows_per_core = (
            sum(row.size for row in group_stats) / spark.sparkContext.defaultParallelism
        )
        assignments = []
        num_shards = 0
        rows_in_shard = math.inf
        for *group, size, _ in group_stats:
            shards_needed = math.ceil(size / SHARD_ROWS)
            if rows_in_shard >= rows_per_core or rows_in_shard + size > SHARD_ROWS:
                num_shards = num_shards + shards_needed
                rows_in_shard = 0
            rows_in_shard += size
            assignments.append((*group, num_shards - shards_needed, shards_needed))

        schema = group_sizes.selectExpr(
            *group_cols, "size AS _first", "size AS _width"
        ).schema
        has_hot_key = any(row.excess > SHARD_ROWS for row in group_stats)
        # Use at least two shards, because Spark would reshuffle a single partition before a join.
        return cls(
            keys,
            group_cols,
            small_table(spark, assignments, schema),
            max(num_shards, 2),
            has_hot_key,
        )

    def distinct(self, df: DataFrame) -> DataFrame:
        """Deduplicate a narrow ``df`` and partition it by shard, adding the ``SHARD`` column."""
        return self._dealt(
            self._placed(df.distinct() if self.has_hot_key else df)
        ).distinct()

    def lookup(self, df: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Join a sharded ``df`` to ``table`` without reshuffling ``df``.

        ``table`` must have one row per key and ``SHARD``.
        """
        table = self._dealt(table.filter(F.isnotnull(SHARD)))
        return lookup(df, table.hint("merge"), keys, within=[SHARD])

    def join_distinct(
        self, df: DataFrame, other: DataFrame, alike: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Deduplicate ``df`` by key and join it to ``other``, with one partition per shard.

        Both sides need the group columns. Columns present on both sides are taken from ``df``.
        Its rows are sorted by the ``alike`` columns before the shuffle to improve compression.
        If ``other`` is already sharded, it is not reshuffled.
        """
        join_keys = [*self.keys, SHARD]
        if self.has_hot_key:
            df = deduplicate_wide_rows(df, self.keys)
        df = self._dealt(
            self._placed(df).sortWithinPartitions(_similarity_sort_key(alike))
        )
        non_key_cols = set(df.columns) - set(join_keys)
        if SHARD in other.columns:
            other = other.drop(*non_key_cols)
        else:
            other = self._dealt(self._placed(other).drop(*non_key_cols))
        return (
            deduplicate_wide_rows(df, join_keys)
            .join(other.hint("merge"), join_keys, how)
            .drop(SHARD)
        )

    def _dealt(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self.count, SHARD)

    def _placed(self, df: DataFrame) -> DataFrame:
        assigned = lookup(
            df.withColumns(self.groups), F.broadcast(self.places), list(self.groups)
        )
        shard_id = F.zeroifnull(
            F.col("_first") + F.pmod(F.xxhash64(*self.keys), "_width")
        )
        return assigned.withColumn(SHARD, shard_id.cast("int")).drop(
            *self.places.columns
        )
