"""Test LSH forest pairs and clusters against a brute-force pairwise comparison."""

import random
from itertools import combinations, product
from unittest.mock import patch

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from costlens.llm import forest as tries
from costlens.llm.forest import LSHForest
from costlens.llm.jaccard import JaccardJoin, drop_near_duplicates
from costlens.llm.queries import cluster_near_duplicates
from tests.comparing import assert_rows, to_sorted_tuples
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, make_documents, words


def brute_force_similar_pairs(rows, threshold=0.8):
    def get_shingles(text):
        tokens = text.lower().split()
        return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}

    shingle_sets = sorted((doc_id, get_shingles(text)) for doc_id, text in rows)
    for (left, a), (right, b) in combinations(shingle_sets, 2):
        if threshold <= len(a) / len(b) <= 1 / threshold and (overlap := len(a & b)):
            if (similarity := overlap / (len(a) + len(b) - overlap)) >= threshold:
                yield left, right, similarity


def group_duplicates(rows):
    clusters, degrees = {key: {key} for key, _ in rows}, dict.fromkeys(dict(rows), 0)
    for left, right, _ in brute_force_similar_pairs(rows):
        merged = clusters[left] | clusters[right]
        clusters |= dict.fromkeys(merged, merged)
        degrees[left] += 1
        degrees[right] += 1
    return [(key, min(clusters[key]), degrees[key]) for key in clusters]


def generate_near_duplicates(rng):
    """Generate groups of distinct texts, each a one-word edit of the previous or base text."""
    texts = set()
    for size in (2, 3, 5, 8, 40, 120):
        base = current = words(rng, rng.randint(60, 150))
        for _ in range(size):
            current = list(rng.choice([base, current, current]))
            current[rng.randrange(len(current))] = f"edit{rng.randrange(9)}"
            texts.add(" ".join(current))
    return list(enumerate(rng.sample(sorted(texts), len(texts))))


def test_finds_all_pairs_when_clusters_span_multiple_cells(spark):
    rows = generate_near_duplicates(random.Random(5))
    duplicates = [
        (1000 + n, rows[n % 3][1].upper().replace(" ", "\n ")) for n in range(90)
    ]
    join = JaccardJoin.of(make_documents(spark, rows + duplicates), cell_size=16)
    assert_rows(join.pairs(), list(brute_force_similar_pairs(rows)))
    assert_rows(join.classes(), group_duplicates(rows + duplicates))


def test_similarity_threshold_is_inclusive(spark):
    def make_text(letter, length):
        return " ".join(f"{letter}{i}" for i in range(length))

    rows = [
        (1, make_text("a", 104)),
        (2, make_text("a", 84)),
        (3, make_text("b", 104)),
        (4, make_text("b", 83)),
    ]
    assert_rows(JaccardJoin.of(make_documents(spark, rows)).pairs(), [(1, 2, 0.8)])


def test_dense_cluster_does_not_mask_pair_at_threshold():
    forest = LSHForest()
    rng = np.random.default_rng(0)
    candidates = rng.integers(2**64, size=(20_000, 5), dtype=np.uint64)
    # Pick a rare pair with similarity 0.8 that shares no leaf, so it only collides higher up.
    no_shared_leaf = (
        forest.labels(list(candidates)) != forest.labels(list(candidates[:, :4]))
    ).all(axis=1)
    rare_set = candidates[no_shared_leaf][0]
    base = rng.integers(2**64, size=500, dtype=np.uint64)
    sets = [rare_set, rare_set[:4], *(np.delete(base, n) for n in range(20))]
    left, right, _ = forest.links(sets, np.ones((len(sets), len(sets)), bool))
    assert sorted(zip(left, right)) == [(0, 1), *combinations(range(2, len(sets)), 2)]


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.9, 1])
def test_min_qualifying_similarity_per_size_pair_matches_brute_force(threshold):
    sizes = np.arange(1, 60)
    min_similarity = LSHForest(threshold).weakest_links(sizes)
    for a, b in product(sizes, sizes):
        similarities = (overlap / (a + b - overlap) for overlap in range(min(a, b) + 1))
        assert min_similarity[a - 1, b - 1] == min(
            (s for s in similarities if s >= threshold), default=0
        )


def test_bottom_up_search_terminates_early_per_set():
    def random_hashes(size):
        return rng.integers(2**64, size=size, dtype=np.uint64)

    def trace_active_sets(sets):
        with patch.object(
            tries, "_pairs_meeting_at", wraps=tries._pairs_meeting_at
        ) as spy:
            LSHForest().links(sets, np.ones((len(sets), len(sets)), bool))
        return [sorted(call.args[2][0]) for call in spy.call_args_list]

    rng = np.random.default_rng(1)
    base = random_hashes(500)
    similar = [base, base[1:], base[2:]]
    unrelated = [random_hashes(90), random_hashes(90)]
    oversized = random_hashes(5000)
    assert trace_active_sets([*similar, oversized]) == [[0, 1, 2]]
    assert trace_active_sets([*similar, *unrelated]) == [
        [0, 1, 2, 3, 4],
        [3, 4],
        [3, 4],
    ]
    # Two three-element sets match only if they are equal, in which case they share their leaves.
    assert trace_active_sets([random_hashes(3), random_hashes(3)]) == [[0, 1]]


def test_large_cluster_is_balanced_across_cells_and_tasks(spark):
    base = " ".join(words(random.Random(8), 200))
    join = JaccardJoin.of(
        make_documents(spark, [(n, f"{base} {n}") for n in range(200)]), cell_size=10
    )
    cell_sizes_df = join.attending.groupBy("cell").agg(
        F.count_distinct("doc_id").alias("texts")
    )
    assert_rows(cell_sizes_df, [(cell, 10) for cell in range(20)])
    task_sizes = [
        size for _, size in to_sorted_tuples(join.attending.groupBy("task").count())
    ]
    assert max(task_sizes) <= 100 and max(task_sizes) - min(task_sizes[:-1]) <= 40
    assert_rows(join.classes(), [(n, 0, 199) for n in range(200)])


def test_min_depth_depends_on_target_recall_and_threshold():
    assert (
        LSHForest(target_recall=0.99).min_depth
        > LSHForest().min_depth
        > LSHForest(0.5).min_depth
    )
    with pytest.raises(ValueError, match="too few"):
        LSHForest(trees=2)


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    long_text = " ".join(words(random.Random(6), 60_000))
    expected = [
        *dict.fromkeys(EDGE_CASE_ROWS),
        (1, long_text),
        (3, "short one"),
        (5, "short two"),
    ]
    rows = [*expected, EDGE_CASE_ROWS[4], (2, long_text + " more"), (4, "Short  one")]
    assert_rows(
        drop_near_duplicates(make_documents(spark, rows)),
        [(*row, *CONFLICTING_COLUMNS) for row in expected],
    )
    assert_rows(drop_near_duplicates(make_documents(spark, [])), [])


def test_sample_clusters_match_brute_force(spark, sample_dir):
    docs_table = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "text"]
    )
    rows = list(zip(*docs_table.to_pydict().values()))
    assert_rows(cluster_near_duplicates(spark, sample_dir), group_duplicates(rows))
