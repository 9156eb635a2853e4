"""Top-k search against scoring every pair. The vectors are made up for the test."""

import math
import random
import re
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from costlens.definitions import get_sql_definition
from costlens.llm import top_k
from costlens.llm.block_search import MAX_LONG, NO_ID, NO_SCORE, TopKHits
from costlens.llm.queries import nearest_vectors
from costlens.llm.top_k import BlockMaxIndex, open_shard, quantize_embeddings
from tests.comparing import assert_rows, assert_tables_equal, physical_plan, run_sql
from tests.llm.corpus import table

CONFLICTING_COLUMNS = [
    "shard",
    "batch",
    "score",
    "query_id",
    "position",
    "kth_id",
    "a.b",
]


def make_vectors(spark, rows):
    padded = [(*row, *CONFLICTING_COLUMNS) for row in rows]
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, "string")
    return table(
        spark, padded, vec_id="int64", weights=pa.list_(pa.int64()), **extra_columns
    )


def brute_force_top_k(rows, queries, k, skip_own=True):
    hits = []
    for query_id, query in queries:
        scores = [
            (
                -max(
                    -MAX_LONG, min(MAX_LONG, sum(a * b for a, b in zip(query, weights)))
                ),
                vec_id,
            )
            for vec_id, weights in rows
            if not (skip_own and vec_id == query_id)
        ]
        ranked = enumerate(sorted(scores)[:k], 1)
        hits += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in ranked]
    return hits


@pytest.mark.parametrize(("block_rows", "task_weights"), [(32, 1 << 21), (3, 120)])
def test_hits_match_brute_force_regardless_of_partitioning(
    spark, block_rows, task_weights
):
    rng = random.Random(1)
    repeated_vector = [3, -3, 3, -3, 3, 0]
    vectors = [
        [rng.randint(-3, 3) for _ in repeated_vector] if n % 3 else repeated_vector
        for n in range(600)
    ]
    rows = list(zip(rng.sample(range(-5000, 5000), len(vectors)), vectors))
    index = BlockMaxIndex.of(make_vectors(spark, rows), block_rows, task_weights)
    assert_rows(
        index.search(make_vectors(spark, rows[:30]), 5),
        brute_force_top_k(rows, rows[:30], 5),
    )


def test_saved_index_matches_brute_force_after_incremental_update(spark, tmp_path):
    rng = random.Random(4)
    rows = [(n, [rng.randint(-3, 3) for _ in range(3 + n // 100)]) for n in range(200)]
    BlockMaxIndex.of(make_vectors(spark, rows[:100]), 4, terms=5).save(str(tmp_path))
    index = BlockMaxIndex.open(spark, str(tmp_path))
    extended_index = index.extended(
        make_vectors(spark, [*rows[50:], (0, [9] * 9), (None, [9]), (300, None)])
    )
    assert_rows(
        extended_index.search(make_vectors(spark, rows[::9]), 5),
        brute_force_top_k(rows, rows[::9], 5),
    )
    with pytest.raises(ValueError, match="at most 5"):
        index.extended(make_vectors(spark, [(999, [1] * 6)]))


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, []),
        (3, [0, 0, 7]),
        (4, [2**30 + 1, -(2**30)]),
        (MAX_LONG, [-(2**62), 5]),
        (-MAX_LONG - 1, [2**62] * 3),
        (5, [1] * 3000),
    ]
    ignored_rows = [(None, [9, 9]), (6, None), (7, [9, None]), (1, [1, 2]), (1, [5, 5])]
    vectors_df = make_vectors(spark, valid_rows + ignored_rows)
    index = BlockMaxIndex.of(vectors_df)
    assert_rows(
        index.search(vectors_df, 10), brute_force_top_k(valid_rows, valid_rows, 10)
    )
    oversized_queries = [(1, [-1] * 4000)]
    result = index.search(make_vectors(spark, oversized_queries), 3, skip_own=False)
    assert_rows(
        result, brute_force_top_k(valid_rows, oversized_queries, 3, skip_own=False)
    )


def test_empty_index_or_queries_return_no_hits(spark):
    vectors_df = make_vectors(spark, [(1, [1]), (2, [2])])
    empty_df = make_vectors(spark, [])
    assert BlockMaxIndex.of(empty_df).search(vectors_df, 5).isEmpty()
    index = BlockMaxIndex.of(vectors_df)
    assert index.search(empty_df, 5).isEmpty()
    with pytest.raises(ValueError, match="at least 1"):
        index.search(vectors_df, 0)


def test_quantization_floors_components_and_drops_invalid_vectors(spark):
    invalid_vectors = [None, [0.5, None], [math.nan], [math.inf], [-math.inf]]
    rows = list(enumerate([[0.5, -0.001, 0.0039], [], *invalid_vectors]))
    embeddings_df = table(spark, rows, vec_id="int64", embedding=pa.list_(pa.float32()))
    assert_rows(quantize_embeddings(embeddings_df), [(0, [128, -1, 0]), (1, [])])


@pytest.mark.parametrize("noise", [0, 5])
def test_prunes_most_blocks_for_clustered_or_duplicate_vectors(spark, noise):
    rng = np.random.default_rng(2)
    centroids = rng.integers(-100, 100, (10, 16))
    weights = centroids.repeat(400, axis=0) + rng.integers(
        -noise, noise + 1, (4000, 16)
    )
    rows = list(enumerate(weights.tolist()))
    shard = open_shard(BlockMaxIndex.of(make_vectors(spark, rows), 8).blocks.toArrow())
    empty_hits = TopKHits(np.full((10, 1), NO_SCORE), np.full((10, 1), NO_ID))
    _, scores, ids = shard.search(centroids, None, empty_hits, 5)
    expected = brute_force_top_k(
        rows, list(enumerate(centroids.tolist())), 5, skip_own=False
    )
    assert list(zip(ids, scores)) == [hit[2:] for hit in expected]
    assert shard.blocks_scored < 0.2 * len(centroids) * len(shard.ids)


def test_duplicate_vectors_are_balanced_across_shards(spark):
    index = BlockMaxIndex.of(
        make_vectors(spark, [(n, [1, 1]) for n in range(2000)]), 10, 200
    )
    shard_sizes_df = index.blocks.groupBy("shard").agg(
        F.sum(F.size("vec_ids")).alias("rows")
    )
    assert shard_sizes_df.agg(F.sum("rows"), F.max("rows") < 150).first() == (
        2000,
        True,
    )


def test_each_side_is_shuffled_once_by_task_id(spark):
    vectors_df = make_vectors(spark, [(n, [n, 1]) for n in range(50)])
    index = BlockMaxIndex.of(vectors_df)
    with patch.object(top_k, "top_rows", wraps=top_k.top_rows) as spy:
        index.search(vectors_df, 1)
    shuffles = re.findall(
        r"Arguments: (\w+)\(.*task#", physical_plan(spy.call_args.args[0])
    )
    assert shuffles == ["shufflepartitionidpassthrough"] * 2


def test_sample_nearest_vectors_match_sql_definition(spark, sample_dir):
    expected = run_sql(get_sql_definition("nearest_vectors"), sample_dir)
    assert expected.num_rows > 0
    assert_tables_equal(nearest_vectors(spark, sample_dir), expected)
