"""Test winnowing-based line deduplication against a brute-force comparison of all line runs."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from costlens.llm import lines as line_dedup
from costlens.llm.lines import (
    MIN_DOCUMENTS,
    MIN_WORDS,
    drop_repeated_lines,
    remove_repeated_lines,
)
from tests.comparing import assert_rows
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, make_documents, table

pytestmark = pytest.mark.usefixtures("without_python_workers")


def brute_force_deduplicate_lines(
    rows, min_lines, min_words=MIN_WORDS, min_documents=MIN_DOCUMENTS
):
    doc_freq = Counter(
        line for _, text in rows for line in set(map(str.strip, text.split("\n")))
    )
    seen = set()
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        non_blank = [i for i, line in enumerate(lines) if line.strip()]
        for start, end in combinations(range(len(non_blank) + 1), 2):
            indices = non_blank[start:end]
            run = tuple(lines[i].strip() for i in indices)
            is_long = len(run) >= min_lines or len(" ".join(run).split()) >= min_words
            is_common = len(run) == 1 and doc_freq[run[0]] >= min_documents
            if (is_long or is_common) and run in seen:
                removed.update(range(indices[0], indices[-1] + 1))
            seen.add(run)
        retained_lines = [line for i, line in enumerate(lines) if i not in removed]
        yield doc_id, "\n".join(retained_lines), len(removed)


# With only 80 documents, min_documents=81 is never reached, so those cases test runs alone.
@pytest.mark.parametrize(
    "min_lines, min_documents", [(1, 81), (3, 81), (5, 81), (3, 55)]
)
def test_matches_brute_force_with_few_distinct_lines(spark, min_lines, min_documents):
    rng = random.Random(min_lines)
    lines = ["", " a", "a\r", *"abcdefghijkl"[: 30 // min_lines - 3]]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randint(1, 25)))) for n in range(80)]
    thresholds = min_lines, MIN_WORDS, min_documents
    result = remove_repeated_lines(make_documents(spark, rows[::-1]), *thresholds)
    assert_rows(
        result,
        list(brute_force_deduplicate_lines(rows, *thresholds)),
        "doc_id",
        "text",
        "n_removed",
    )


@pytest.mark.parametrize("min_lines, min_documents", [(3, 81), (6, 81), (3, 30)])
def test_matches_brute_force_with_mixed_line_lengths(spark, min_lines, min_documents):
    rng = random.Random(min_lines)
    lines = [
        "",
        *("  ".join([f"w{n}"] * rng.choice([1, 1, 2, 3, 5, 7])) for n in range(25)),
    ]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randint(1, 25)))) for n in range(80)]
    thresholds = min_lines, 7, min_documents
    result = remove_repeated_lines(make_documents(spark, rows), *thresholds)
    assert_rows(
        result,
        list(brute_force_deduplicate_lines(rows, *thresholds)),
        "doc_id",
        "text",
        "n_removed",
    )


def test_keeps_common_footer_only_in_first_document(spark):
    # The footer is synthetic test data.
    rows = [(n, f"page {n}\nImprint") for n in range(MIN_DOCUMENTS)]
    expected = [rows[0], *((n, f"page {n}") for n, _ in rows[1:])]
    assert_rows(
        remove_repeated_lines(make_documents(spark, rows)), expected, "doc_id", "text"
    )


def test_removes_repeats_at_min_words_and_keeps_shorter_infrequent_ones(spark):
    infrequent_rows = [(n, f"Yes.\npage {n}\nYes.") for n in range(MIN_DOCUMENTS - 1)]
    unchanged_rows = [
        *infrequent_rows,
        infrequent_rows[0],
        (None, "Yes."),
        (100, "a b c d e\nx\nf g\nh i j\ny\nk l m n"),
    ]
    rows = [*unchanged_rows, (101, "f g\nh i j\nk l m n\na b c d e")]
    result = remove_repeated_lines(make_documents(spark, rows))
    assert_rows(result, [*unchanged_rows, (101, "k l m n")], "doc_id", "text")


def test_removes_repeated_long_line_with_adjacent_short_line(spark):
    long_line = " ".join(["word"] * MIN_WORDS)
    short_line = " ".join(["word"] * (MIN_WORDS - 1))
    rows = [
        (1, f"{short_line}\nx\n{long_line}\nby me"),
        (2, f"{long_line}\nby me\ny\n{short_line}"),
    ]
    result = remove_repeated_lines(make_documents(spark, rows))
    assert_rows(result, [rows[0], (2, f"y\n{short_line}")], "doc_id", "text")


def test_extends_runs_in_both_directions_and_keeps_short_runs(spark):
    rows = [(1, "a\nb\nc\nd\ne\nf"), (2, "x\nb\nc\n\nd\ne\ny\na\nb\nz\na\nb\nc")]
    runs = [{"start": 1, "end": 6}, {"start": 10, "end": 13}]
    expected = [(1, rows[0][1], []), (2, "x\ny\na\nb\nz", runs)]
    result = remove_repeated_lines(make_documents(spark, rows))
    assert_rows(result, expected, "doc_id", "text", "removed_runs")


def test_preserves_edge_case_rows_and_extra_columns(spark):
    long_text = "\n".join(map(str, range(100_000)))
    rows = [*EDGE_CASE_ROWS, (1, long_text), (1, long_text), (None, long_text)]
    result = remove_repeated_lines(
        make_documents(spark, [*rows, (2, f"{long_text}\nmore")])
    )
    expected = [(*row, *CONFLICTING_COLUMNS, 0) for row in rows] + [
        (2, "more", *CONFLICTING_COLUMNS, 100_000)
    ]
    assert_rows(result.drop("removed_runs"), expected)
    assert_rows(remove_repeated_lines(make_documents(spark, [])), [])


def test_drops_emptied_documents_and_updates_n_chars(spark):
    rows = [
        (1, "a\nb\nc", 5),
        (2, "a\nb\nc\n", 6),
        (3, "a\nb\nc\ndé", 8),
        (4, "", 0),
        (5, None, 7),
    ]
    result = drop_repeated_lines(
        table(spark, rows, doc_id="int64", text="string", n_chars="int64")
    )
    assert_rows(result, [rows[0], (3, "dé", 2), *rows[3:]])


def test_removes_nothing_when_winnowing_selects_no_fingerprints(spark, monkeypatch):
    original_winnow = line_dedup._winnow
    monkeypatch.setattr(
        line_dedup, "_winnow", lambda *args: F.slice(original_winnow(*args), 1, 0)
    )
    # The footer is synthetic test data.
    rows = [(n, "one two three four five\nImprint") for n in range(MIN_DOCUMENTS)]
    assert_rows(
        remove_repeated_lines(make_documents(spark, rows)), rows, "doc_id", "text"
    )
