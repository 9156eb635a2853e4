"""Utilities for transferring text from Spark to Python in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.llm.arrays import bounded_slices, lengths_to_offsets
from costlens.operators.joins import union_by_name
from costlens.session import stored

CHUNK_BYTES = 2 << 20


def sanitised_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 as U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and the sanitised ``text``, to avoid conflicts with other columns."""
    return documents.select(
        F.col("doc_id").cast("long"), sanitised_text().alias("text")
    )


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in UTF-8 bytes."""
    return pc.binary_length(texts).to_numpy().astype(np.int64)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of ``texts``, and their offsets in it."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield chunks with at most ``max_bytes`` of text. An oversized text gets its own chunk."""
    for batch in batches:
        for chunk in bounded_slices(byte_lengths(batch["text"]), max_bytes):
            yield batch[chunk]


def map_text(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply ``func`` to the sanitised text as an Arrow UDF, in chunks of bounded size."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        chunks = bounded_slices(byte_lengths(texts), CHUNK_BYTES)
        return pa.concat_arrays([func(texts[chunk]) for chunk in chunks])

    return F.arrow_udf(apply_in_chunks, return_type)(sanitised_text())


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts, tokenized on whitespace and dictionary-encoded.

    Attributes:
        vocabulary: The distinct words, so that each only needs to be processed once.
        codes: The words of all texts in order, as indices into the vocabulary.
        offsets: The start of each text in ``codes``, followed by the end of the last text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize ``texts``, which must not contain nulls."""
        tokens = pc.utf8_split_whitespace(texts)
        is_nonempty = byte_lengths(tokens.values) > 0
        encoded = tokens.values.filter(is_nonempty).dictionary_encode()
        offsets = lengths_to_offsets(is_nonempty)[tokens.offsets.to_numpy()]
        return cls(
            encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), offsets
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)


def sample_ids(df: DataFrame, max_rows: int) -> DataFrame:
    """Deterministically sample up to ``max_rows`` rows of a narrow ``df`` by hashing ``doc_id``."""
    return df.orderBy(F.xxhash64("doc_id"), *df.columns).limit(max_rows)


def collect_training_texts(
    documents: DataFrame, classes: Mapping[str, tuple[DataFrame, int]], mean_chars: int
) -> pa.Table:
    """Collect a sample of each class to the driver, with one full text per sampled row.

    ``classes`` maps each class name to a narrow DataFrame of its rows and a sample size. Each class
    has a budget of its sample size times ``mean_chars`` characters. Texts of any length are taken
    in sample order, skipping those that exceed the remaining budget.

    Raises:
        ValueError: if a class has documents but none of its sampled texts fits the budget.
    """
    sample_df = union_by_name(
        sample_ids(class_df, sample_size).withColumn("class", F.lit(name))
        for name, (class_df, sample_size) in classes.items()
    )
    joined_df = select_id_and_text(documents).join(F.broadcast(sample_df), "doc_id")
    deduped_df = joined_df.groupBy(*sample_df.columns).agg(F.min("text").alias("text"))
    examples_df = stored(
        deduped_df.withColumn("example", F.monotonically_increasing_id())
    )
    lengths_df = examples_df.select(
        F.xxhash64("doc_id"),
        *sample_df.columns,
        "example",
        F.length("text").alias("chars"),
    )
    sorted_rows = sorted(lengths_df.collect())
    excluded_ids = []
    for name, (_, sample_size) in classes.items():
        class_rows, budget = [
            row for row in sorted_rows if row["class"] == name
        ], sample_size * mean_chars
        if class_rows and all(row["chars"] > budget for row in class_rows):
            raise ValueError(
                f"no {name} text fits into a training sample of {budget} characters"
            )
        for row in class_rows:
            if row["chars"] <= budget:
                budget -= row["chars"]
            else:
                excluded_ids.append(row["example"])
    table = (
        examples_df.filter(~F.col("example").isin(excluded_ids))
        .drop("example")
        .toArrow()
    )
    return table.sort_by([(name, "ascending") for name in sample_df.columns])
