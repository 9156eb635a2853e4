"""Test column-wise BWT suffix sorting and substring deduplication against brute force."""

import hashlib
import os
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from costlens.llm.arrays import lengths_to_offsets
from costlens.llm.collection_bwt import round_files, sort_suffixes
from costlens.llm.queries import deduplicate_substrings
from costlens.llm.substrings import remove_repeated_substrings
from tests.comparing import assert_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, generate_prose


def brute_force_deduplicate_substrings(rows, min_bytes):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, text in sorted(texts, key=lambda row: (row[0] is None, row[0])):
        removed = np.zeros(len(text), bool)
        for offset in range(len(text) - min_bytes + 1 if doc_id is not None else 0):
            if (
                first_doc_ids.setdefault(text[offset : offset + min_bytes], doc_id)
                < doc_id
            ):
                removed[offset : offset + min_bytes] = True
        bounds = np.flatnonzero(np.diff(removed, prepend=False, append=False)).tolist()
        spans = [
            {"start": start, "end": end}
            for start, end in zip(bounds[::2], bounds[1::2])
        ]
        yield doc_id, len(text), spans, np.frombuffer(text, np.uint8)[
            ~removed
        ].tobytes()


@settings(deadline=None, max_examples=100, derandomize=True)
@given(
    st.lists(st.text("ab\x00é", max_size=12).map(str.encode), min_size=1, max_size=8)
)
def test_suffix_ranks_and_lcp_match_naive_sort(tmp_path_factory, strings):
    offsets = lengths_to_offsets([len(string) for string in strings])
    tmp_dir = tmp_path_factory.mktemp("rounds")
    with round_files(str(tmp_dir)) as files:
        ranks, lcp = sort_suffixes(
            np.frombuffer(b"".join(strings), np.uint8), offsets, files
        )
    suffixes = [
        (s[start:], i) for i, s in enumerate(strings) for start in range(len(s) + 1)
    ]
    sorted_suffixes = sorted(suffixes)
    assert ranks.tolist() == [
        sorted_suffixes.index(suffix) for suffix in suffixes if suffix[0]
    ]
    expected_lcp = [
        len(os.path.commonprefix([a[0], b[0]]))
        for a, b in zip(sorted_suffixes, sorted_suffixes[1:])
    ]
    assert lcp.tolist() == [0, *expected_lcp]
    assert not list(tmp_dir.iterdir())


@pytest.mark.parametrize(
    ("min_bytes", "hot_count"), [(50, 20_000), (50, 3), (9, 10), (200, 5)]
)
def test_matches_brute_force_on_duplicated_and_periodic_passages(
    spark, min_bytes, hot_count
):
    rng = random.Random(hot_count)
    source = generate_prose(rng, 30) + "ab" * 150 + "\x00" * 260

    def sample_passage():
        start = rng.randrange(len(source))
        length = rng.randint(min_bytes // 2, 2 * min_bytes)
        return source[start : start + length] + rng.choice("xyz")

    rows = [
        (n // 2, "".join(sample_passage() for _ in range(rng.randint(0, 4))))
        for n in range(120)
    ]
    rows += EDGE_CASE_ROWS + [(None, source)]
    result = remove_repeated_substrings(
        make_documents(spark, rows), min_bytes, 4000, hot_count
    )
    assert_rows(result, list(brute_force_deduplicate_substrings(rows, min_bytes)))


def test_match_requires_min_bytes_within_single_earlier_document(spark):
    text = "".join(map(chr, range(33, 123)))
    rows = [
        (1, text[:45]),
        (2, text[45:]),
        (3, text + text),
        (4, text[:49]),
        (5, f"é{text[:50]}é"),
    ]
    expected = [(key, text.encode()) for key, text in [*rows[:4], (5, "éé")]]
    assert_rows(
        remove_repeated_substrings(make_documents(spark, rows)),
        expected,
        "doc_id",
        "kept",
    )


def test_handles_long_texts_and_empty_input(spark):
    long_text = generate_prose(random.Random(3), 3000)
    rows = [
        (1, long_text),
        (2, long_text[:70_000] + "!" + long_text[70_000:]),
        (3, "a" * 200_000),
        (4, "a" * 50),
    ]
    assert_rows(
        remove_repeated_substrings(make_documents(spark, rows)),
        list(brute_force_deduplicate_substrings(rows, 50)),
    )
    assert_rows(remove_repeated_substrings(make_documents(spark, [])), [])


def test_report_matches_brute_force_on_smallest_sample(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    doc_columns = pq.read_table(
        f"{data_dir}/documents.parquet", columns=["doc_id", "text"]
    ).to_pydict()
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_deduplicate_substrings(
            zip(*doc_columns.values()), 50
        )
    ]
    assert_rows(deduplicate_substrings(spark, data_dir), expected)
