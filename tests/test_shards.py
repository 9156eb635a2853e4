"""Test that sharded joins match shuffle joins, bound task sizes and never split small groups."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from costlens.operators import shards as sharding
from costlens.operators.bounded import small_table
from costlens.operators.shards import ShardingScheme
from costlens.sources.schemas import LONG, build_schema
from tests.comparing import assert_rows, to_sorted_tuples

SCHEMA = build_schema(key=LONG, day=LONG)
ROWS = [(key, 0 if key < 400 else key % 10 or None) for key in range(500)]


@pytest.fixture(autouse=True)
def small_shards(monkeypatch):
    monkeypatch.setattr(sharding, "SHARD_ROWS", 100)


@pytest.mark.parametrize(("copies", "adaptive"), [(2, "true"), (300, "false")])
def test_join_distinct_splits_large_groups_and_deduplicates(
    spark, configure, copies, adaptive
):
    configure({"spark.sql.adaptive.enabled": adaptive})
    left_df = small_table(spark, [*ROWS, *ROWS[:1] * copies, (None, 0)], SCHEMA)
    scheme = ShardingScheme.of(left_df, ["key"], F.col("day"))
    assert scheme.has_hot_key == (copies > 100)

    right_df = small_table(spark, [*ROWS[:-1], (None, 0)], SCHEMA)
    joined_rows = to_sorted_tuples(
        scheme.join_distinct(left_df, right_df, ["day"]).select(
            "*", F.spark_partition_id()
        )
    )
    assert [row[:2] for row in joined_rows] == ROWS[:-1]
    assert (
        max(Counter(partition_id for *_, partition_id in joined_rows).values()) <= 120
    )
    assert (
        len({(day, partition_id) for _, day, partition_id in joined_rows if day != 0})
        == 10
    )
    assert_rows(
        scheme.join_distinct(left_df, right_df, ["day"], "anti"), [ROWS[-1], (None, 0)]
    )


def test_rows_missing_from_sharding_statistics_are_still_joined(spark):
    df = small_table(spark, ROWS, SCHEMA)
    scheme = ShardingScheme.of(df.limit(0), ["key"], F.col("day"))
    assert_rows(scheme.join_distinct(df, df, ["day"]), ROWS)
