"""Pipeline that converts raw documents into training tokens.

Each stage takes the session, the previous stage's output, and the input table directory. Its
output is materialized in the session's shared directory before the next stage reads it.
Every stage except the last preserves its input columns, regardless of their names. All stages
process texts of any length without truncation and return an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costlens.llm import bpe, decontamination, jaccard, lines
from costlens.llm.quality import QualityClassifier
from costlens.llm.queries import read_table, read_vocabulary
from costlens.session import stored


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank texts.

    Scores equal to the threshold pass. Duplicate rows and null ids get no special handling.
    """
    return QualityClassifier.fit(docs).drop_rejected(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen line sequences and drop documents that become empty as a result.

    Rows with a null id or null or empty text are unchanged. Duplicate rows get the same result.
    """
    return lines.drop_repeated_lines(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the document with the smallest id.

    Null and blank texts never match and are kept. Rows with a null id are deduplicated by text.
    """
    return jaccard.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match.

    Duplicate rows and null ids get no special handling.
    """
    leaks = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, leaks)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and the SHA-256 hash of the decoded text.

    Null and empty texts produce no tokens. Duplicate rows and null ids get no special handling.
    """
    encoded = bpe.encode(docs, read_vocabulary(), round_trip=True)
    return encoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("quality_classifier", drop_junk),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
