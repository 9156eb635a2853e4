"""Spelling variants against trying every edit. The words are made up for the test."""

import random
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from costlens.llm.letter_tree import LetterKDTree
from costlens.llm.spelling import (
    SpellingIndex,
    normalise_spelling,
    vocabulary,
    extract_words,
)
from tests.comparing import assert_rows, to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, table

CONFLICTING_COLUMNS = ["length", "cell", "other", "root", "form", "rank", "a.b"]


def make_word_counts(spark, rows):
    padded = [(*row, *CONFLICTING_COLUMNS) for row in rows]
    return table(
        spark,
        padded,
        word="string",
        n="int64",
        **dict.fromkeys(CONFLICTING_COLUMNS, "string"),
    )


def brute_force_variants(counts):
    """Compute the expected ``SpellingIndex.variants`` rows from all single-character edits."""
    alphabet = {"", *"".join(counts)}
    neighbours = {}
    corrections = {}
    for word in counts:
        splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        edits = {
            a + c + b[skip:] for a, b in splits for c in alphabet for skip in (0, 1)
        }
        neighbours[word] = (edits - {word}) & counts.keys()
        best = min(
            neighbours[word], key=lambda other: (-counts[other], other), default=None
        )
        corrections[word] = best if best and counts[best] >= 2 * counts[word] else None

    def find_root(word):
        return find_root(corrections[word]) if corrections[word] else word

    return [
        (
            word,
            corrections[word],
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(corrections[word]),
        )
        for word, n in counts.items()
    ]


@pytest.mark.parametrize("cell_letters", [1 << 18, 400])
def test_variants_match_brute_force_regardless_of_cell_size(spark, cell_letters):
    rng = random.Random(3)
    random_words = [
        "".join(rng.choices("abcé語🙂", k=rng.randint(1, 6))) for _ in range(2500)
    ]
    anagrams = ["".join(letters) for letters in permutations("abcé語z")]
    large_alphabet_words = [
        "".join(chr(0x400 + rng.randrange(90)) for _ in range(2)) for _ in range(300)
    ]
    counts = {
        word: rng.choice([1, 1, 2, 4, 9, 30])
        for word in random_words + anagrams + large_alphabet_words
    }
    index = SpellingIndex(make_word_counts(spark, list(counts.items())), cell_letters)
    assert_rows(index.variants(), brute_force_variants(counts))


def test_long_correction_chain_resolves_to_single_root(spark):
    counts = {"x" * length: 2**length for length in range(1, 20)}
    result = SpellingIndex(make_word_counts(spark, list(counts.items()))).variants()
    assert {root for (root,) in to_sorted_tuples(result, "root")} == {"x" * 19}


def test_handles_edge_case_words(spark):
    long_word = "ab" * 50_000
    invalid_rows = [(None, 5), ("", 5), ("tea", None), ("teb", 0)]
    rows = [
        ("tie", 1),
        ("tin", 2),
        ("tic", 1),
        ("tic", 1),
        ("tei", 9),
        (long_word, 1),
        (long_word + "c", 2),
    ]
    assert_rows(
        SpellingIndex(make_word_counts(spark, rows + invalid_rows)).variants(),
        [
            ("tie", "tic", "tic", 1, 2, 2),
            ("tin", None, "tin", 2, 2, None),
            ("tic", None, "tic", 2, 2, None),
            ("tei", None, "tei", 9, 0, None),
            (long_word, long_word + "c", long_word + "c", 1, 1, 2),
            (long_word + "c", None, long_word + "c", 2, 1, None),
        ],
    )


def test_empty_vocabulary_has_no_variants(spark):
    index = SpellingIndex(vocabulary(extract_words(make_documents(spark, []))))
    assert index.variants().isEmpty()
    with pytest.raises(ValueError, match="min_ratio"):
        index.variants(min_ratio=1)


def test_extracts_latin_words_and_lowercases_only_ascii(spark):
    rows = [*EDGE_CASE_ROWS, (1, "ÉCOLE École écOle3TWICE, a×b×c " + "Again " * 30_000)]
    result = vocabulary(extract_words(make_documents(spark, rows)), min_count=1)
    expected = {
        "École": 2,
        "école": 1,
        "twice": 3,
        "a×b×c": 1,
        "again": 30_000,
        "without": 1,
    }
    assert_rows(result, list(expected.items()))


def test_kd_tree_range_search_matches_brute_force():
    words = np.random.default_rng(4).integers(97, 105, (400, 6))
    tree = LetterKDTree.of(words)
    counts = list(map(Counter, words.tolist()))
    leaves = tree.leaves_of(words).tolist()
    expected = {
        (i, leaves[j])
        for i in range(len(words))
        for j in range(len(words))
        if (counts[i] - counts[j]).total() <= 1
    }
    assert set(zip(*tree.leaves_near(words, 1, 1))) == expected
    assert len(expected) < 0.1 * len(words) * len(set(leaves))


def test_normalise_spelling_replaces_whole_words_and_preserves_case(spark):
    canonical_text = "garden " * 30
    long_text = "gardn, " * 50_000
    rows = [
        (1, canonical_text),
        (2, "Gardn, GARDEEN and gardn2 gardnx"),
        (None, "gardeen"),
        (2, "gardn"),
    ]
    vocab_df = vocabulary(extract_words(make_documents(spark, rows)), min_count=2)
    variants_df = SpellingIndex(vocab_df).variants()
    docs_df = make_documents(spark, [*rows, rows[2], (3, long_text), *EDGE_CASE_ROWS])
    expected = [
        (1, canonical_text),
        (2, "Garden, GARDEN and garden2 gardnx"),
        (2, "garden"),
        *EDGE_CASE_ROWS,
    ]
    expected += [(None, "garden"), (None, "garden"), (3, "garden, " * 50_000)]
    result = normalise_spelling(docs_df, variants_df)
    assert result.columns == docs_df.columns
    assert_rows(result, expected, "doc_id", "text")
    assert normalise_spelling(make_documents(spark, []), variants_df).isEmpty()
