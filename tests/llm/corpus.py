"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ña ök".split()

# Nulls, empty and whitespace-only text, a duplicate row, and characters of every UTF-8 byte length.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \n\t\n"),
    (None, "a row without an id"),
    (904, "twice the same é 語 🙂"),
    (904, "twice the same é 語 🙂"),
    (-(2**63), "\x00"),
]

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row key version score block col shard removed text_hash a.b".split()
)


def words(rng: random.Random, count: int) -> list[str]:
    """Generate random words of one to three syllables."""
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def generate_prose(rng: random.Random, num_sentences: int) -> str:
    """Generate capitalized, period-terminated sentences with about 30% stop words."""
    stop_words = "the of and to in is".split()
    sentences = []
    for _ in range(num_sentences):
        random_words = words(rng, rng.randint(4, 12))
        sentence_words = [
            rng.choice(stop_words) if rng.random() < 0.3 else word
            for word in random_words
        ]
        sentences.append(" ".join(sentence_words).capitalize() + ".")
    return " ".join(sentences)


def table(spark: SparkSession, rows: list[tuple], **types: str) -> DataFrame:
    """Build a DataFrame from ``rows``, with ``types`` mapping column names to Arrow types."""
    schema = pa.schema(list(types.items()))
    records = [dict(zip(types, row)) for row in rows] or [dict.fromkeys(types)]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).filter(
        F.lit(bool(rows))
    )


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) rows, adding all ``CONFLICTING_COLUMNS``."""
    padded_rows = [(*row, *CONFLICTING_COLUMNS) for row in rows]
    return table(
        spark,
        padded_rows,
        doc_id="int64",
        text="string",
        **dict.fromkeys(CONFLICTING_COLUMNS, "string"),
    )
