"""Test substring filtering and bit-parallel matching against dynamic-programming edit distance."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from costlens.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    normalise,
    substring_distance,
)
from costlens.llm.queries import flag_contaminated_documents
from tests.comparing import assert_rows, to_sorted_tuples
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents,
    generate_prose,
    table,
)


def reference_edit_distance(pattern, text):
    code_points = np.array([*map(ord, text)])
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for character in pattern:
        mismatches = code_points != ord(character)
        row = np.append(row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + mismatches))
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row.min())


def add_typos(rng, text, num_edits):
    """``text`` with random typing errors, made up for the test."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", "x" + text[pos]]) + text[pos + 1 :]
    return text


def make_benchmark(spark, items):
    return table(spark, items, item_id="int64", text="string")


@settings(deadline=None, derandomize=True)
@given(st.text("abc", min_size=1, max_size=90), st.text("abc", max_size=120))
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert substring_distance(pattern, text) == reference_edit_distance(pattern, text)


@pytest.mark.parametrize(
    ("error_rate", "block_chars"), [(0.1, 10**6), (0.02, 500), (0.3, 10**6)]
)
def test_matches_only_items_within_edit_distance_threshold(
    spark, error_rate, block_chars
):
    rng = random.Random(7)
    items = normalise(
        pa.array([generate_prose(rng, n % 4 + 2) for n in range(8)] + ["ha " * 12])
    )
    texts = []
    for item in items * 8:
        edited = add_typos(
            rng, item, rng.randint(0, int(1.6 * error_rate * len(item)) + 1)
        )
        texts.append(
            generate_prose(rng, rng.randint(0, 1))
            + edited
            + generate_prose(rng, rng.randint(0, 1))
        )
    expected = [
        (doc_id, item_id, distance)
        for doc_id, text in enumerate(normalise(pa.array(texts)))
        for item_id, item in enumerate(items)
        if (distance := reference_edit_distance(item, text))
        <= int(error_rate * len(item))
    ]
    assert 20 < len(expected) < len(texts)
    corpus_df = make_documents(spark, [*enumerate(texts)])
    benchmark_df = make_benchmark(spark, [*enumerate(items)])
    leaks_df = find_leaks(corpus_df, benchmark_df, error_rate, block_chars=block_chars)
    assert_rows(leaks_df, expected, "doc_id", "item_id", "distance")


def test_handles_edge_case_documents_and_benchmark_items(spark):
    item = "Which of these rivers is the longest?"
    long_text = (
        generate_prose(random.Random(1), 9000)
        + " WHICH of these\nrivers -- is the longest"
    )
    contaminated_rows = [(1, long_text), (None, item)]
    corpus_df = make_documents(
        spark, [*EDGE_CASE_ROWS, *contaminated_rows, (2, "Yes!")]
    )
    items = [
        (7, item),
        (7, item),
        (8, item),
        (9, None),
        (10, ""),
        (11, "yes"),
        (12, "?!" * 30),
    ]
    leaks_df = find_leaks(corpus_df, make_benchmark(spark, items))
    expected = [(doc_id, False, [], None) for doc_id, _ in EDGE_CASE_ROWS]
    expected += [(doc_id, True, [7, 8], 0) for doc_id, _ in contaminated_rows] + [
        (2, True, [11], 0)
    ]
    assert_rows(flag_contaminated(corpus_df, leaks_df), expected)
    assert_rows(
        drop_contaminated(corpus_df, leaks_df),
        [(*row, *CONFLICTING_COLUMNS) for row in EDGE_CASE_ROWS],
    )
    assert_rows(find_leaks(corpus_df, make_benchmark(spark, [])), [])
    assert_rows(find_leaks(make_documents(spark, []), make_benchmark(spark, items)), [])


def test_short_items_match_as_substrings_and_report_length(spark):
    corpus_df = make_documents(
        spark, [(1, "Quiz: who wrote Hamlet? Pick B."), (2, "So who wrote Hamlt")]
    )
    benchmark_df = make_benchmark(
        spark, [(1, "Who wrote Hamlet?"), (2, "b"), (3, "Macbeth")]
    )
    expected = [(1, 1, 0, 16), (1, 2, 0, 1), (2, 1, 1, 16)]
    assert_rows(find_leaks(corpus_df, benchmark_df).drop("text_hash"), expected)


def test_flags_all_verbatim_matches_in_sample(spark, sample_dir):
    items = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    verbatim_ids = {
        (row["doc_id"],) for row in rows if any(item in row["text"] for item in items)
    }
    flagged_ids = set(
        to_sorted_tuples(
            flag_contaminated_documents(spark, sample_dir).filter("contaminated"),
            "doc_id",
        )
    )
    assert verbatim_ids and verbatim_ids <= flagged_ids
    assert len(flagged_ids) < 2 * len(verbatim_ids)


def test_multiple_blocks_scan_corpus_once_without_collecting_benchmark(
    spark, monkeypatch
):
    rng = random.Random(3)
    items = [
        *enumerate(generate_prose(rng, 3) for _ in range(40)),
        (40, None),
        (41, ""),
    ]
    rows = [
        (n, f"{generate_prose(rng, 2)} {add_typos(rng, items[n][1], 2)}")
        for n in range(30)
    ]
    rows += [*EDGE_CASE_ROWS, *[(None, items[35][1])] * 20]
    corpus_df = make_documents(spark, rows).select("doc_id", "text")
    benchmark_df = make_benchmark(spark, items * 2)
    expected = to_sorted_tuples(find_leaks(corpus_df, benchmark_df))
    assert len(expected) == 50

    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    with monkeypatch.context() as patch:
        patch.setattr(
            type(benchmark_df),
            "toArrow",
            lambda _: pytest.fail("the items were collected"),
        )
        instrumented_df = corpus_df.mapInArrow(count_rows, corpus_df.schema)
        leaks_df = find_leaks(
            instrumented_df, benchmark_df, block_chars=600, shard_bytes=2000
        )
    assert_rows(leaks_df, expected)
    assert rows_read.value == len(rows)
    assert_rows(
        find_leaks(make_documents(spark, []), benchmark_df, block_chars=600), []
    )
