"""Helpers for reporting by statement pattern without shuffling query text.

A statement can be 100,000 characters long, so the costing plan keeps only a digest of its pattern.
Each digest in the final report is then resolved to its pattern text using one example query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.functions.text import statement_pattern, text_digest
from costlens.operators.joins import broadcast_if_small, lookup
from costlens.sources.schemas import QUERY_KEY


def _digest(pattern: Column) -> Column:
    return F.base64(text_digest(pattern))


def pattern_digest() -> Column:
    """Return the digest of a query history row's statement pattern."""
    return _digest(statement_pattern("query_text"))


def with_pattern(queries: DataFrame) -> DataFrame:
    """Add a ``pattern`` column from the query text, unless one (such as a digest) exists."""
    if "pattern" in queries.columns:
        return queries
    return queries.withColumn("pattern", statement_pattern("query_text"))


def example_query() -> Column:
    """Return an ``example`` aggregate that identifies one query per group by its key hash."""
    return F.min(F.xxhash64(*QUERY_KEY)).alias("example")


def with_pattern_texts(
    report: DataFrame, examples: DataFrame, history: DataFrame
) -> DataFrame:
    """Replace the digests in the ``pattern`` column with their pattern text.

    ``examples`` must have an :func:`example_query` per digest. Only those queries are normalised.
    """
    example_keys = broadcast_if_small(
        examples.groupBy("pattern").agg(F.min("example").alias("example"))
    )
    matched = history.join(
        example_keys, F.xxhash64(*QUERY_KEY) == F.col("example"), "semi"
    )
    texts = matched.select(statement_pattern("query_text").alias("text")).distinct()
    joined = lookup(
        report, texts.withColumn("pattern", _digest(F.col("text"))), ["pattern"]
    )
    return joined.withColumn("pattern", F.col("text")).select(*report.columns)
