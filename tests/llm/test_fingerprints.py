"""Test that fingerprint decoding (peeling) recovers the exact paragraph diff between two texts."""

import random

import pytest
import xxhash
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from costlens.llm import fingerprints
from costlens.llm.fingerprints import (
    NUM_CELLS,
    compare_versions,
    diff_serialized_fingerprints,
)
from tests.comparing import assert_rows, records
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, make_documents, table

pytestmark = pytest.mark.usefixtures("without_python_workers")


def compute_digests(text):
    paragraphs = filter(None, map(str.strip, (text or "").split("\n")))
    hashes = (
        xxhash.xxh64_digest(paragraph.encode(), seed=42) for paragraph in paragraphs
    )
    return {int.from_bytes(digest, signed=True) for digest in hashes}


def make_numbered_paragraphs(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def test_recovers_diffs_of_any_size(spark):
    rng = random.Random(2)
    sizes = [rng.choice([1, 3, 10, 30, 150]) for _ in range(150)]
    pairs = [
        tuple(
            make_numbered_paragraphs(rng.choices(range(size), k=size)) for _ in range(2)
        )
        for size in sizes
    ]
    pairs += [
        (None, ""),
        ("a", None),
        ("b\n\n a \na", "a\nb"),
        ("", make_numbered_paragraphs(range(3000))),
    ]
    pairs += [
        (
            make_numbered_paragraphs(range(20_000)),
            make_numbered_paragraphs(range(2, 20_003)),
        )
    ]
    actual_rows = records(
        compare_versions(table(spark, pairs, text="string", new="string"), "new")
    )

    assert len(actual_rows) == len(pairs)
    for row in actual_rows:
        old = compute_digests(row["text"])
        new = compute_digests(row["new"])
        changes = row["new_changes"]
        assert (changes["removed"], changes["added"]) == (
            sorted(old - new),
            sorted(new - old),
        )
        assert changes["likeness"] == (
            len(old & new) / len(old | new) if old | new else 1
        )
        assert (row["fingerprint"] == row["new_fingerprint"]) == (old == new)
    cell_counts = {
        (row["text"], row["new"]): row["new_changes"]["cells"] for row in actual_rows
    }
    assert cell_counts[pairs[-1]] == NUM_CELLS < 3000 < cell_counts[pairs[-2]]


def test_raises_when_decoding_retries_are_exhausted(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "_MAX_DOUBLINGS", 2)
    pairs_df = table(
        spark, [("", make_numbered_paragraphs(range(500)))], text="string", new="string"
    )
    with pytest.raises(SparkRuntimeException, match="no table was large enough"):
        compare_versions(pairs_df, "new").collect()


def test_diffs_serialized_fingerprints_without_source_text(spark):
    pairs = [
        (make_numbered_paragraphs(range(900)), make_numbered_paragraphs(range(n, 901)))
        for n in range(8)
    ]
    pairs += [
        (None, ""),
        ("a", None),
        (
            make_numbered_paragraphs(range(200)),
            make_numbered_paragraphs(range(200, 400)),
        ),
    ]
    fingerprint_table = compare_versions(
        table(spark, pairs, text="string", new="string"), "new"
    ).toArrow()
    old = F.col("fingerprint")
    new = F.col("new_fingerprint")
    columns = {"again": new, "unknown": F.lit(None).cast("string")}
    columns = {
        name: diff_serialized_fingerprints(old, other)
        for name, other in columns.items()
    }
    actual_rows = records(spark.createDataFrame(fingerprint_table).withColumns(columns))

    assert len(actual_rows) == len(pairs)
    for row in actual_rows:
        assert row["unknown"] is None
        if (row["text"], row["new"]) == pairs[-1]:
            assert row["again"]["likeness"] is None
        else:
            assert row["again"] == row["new_changes"]


def test_preserves_input_columns_for_edge_case_rows(spark):
    result = compare_versions(make_documents(spark, EDGE_CASE_ROWS)).toArrow()
    assert_rows(
        result.drop_columns("fingerprint"),
        [(*row, *CONFLICTING_COLUMNS) for row in EDGE_CASE_ROWS],
    )
    empty_doc_ids = {
        row["doc_id"]
        for row in records(result)
        if row["fingerprint"] == "," * (NUM_CELLS - 1)
    }
    assert empty_doc_ids == {901, 902, 903}
    assert_rows(compare_versions(make_documents(spark, [])), [])
