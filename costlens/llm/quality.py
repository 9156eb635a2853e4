"""A document quality classifier trained by weak supervision, without human labels.

Heuristic labeling functions vote on every document. A label model estimates their reliability from
the vote pattern counts, and its posteriors are the soft labels for a logistic regression over
hashed words and word shapes. That model scores all documents, including those on which every
labeling function abstains.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.llm.arrays import (
    bounded_slices,
    segment_ids,
    run_offsets,
    splitmix64,
    sigmoid,
    segment_sums,
)
from costlens.llm.texts import (
    CHUNK_BYTES,
    TokenizedTexts,
    byte_lengths,
    hash_strings,
    map_text,
    collect_training_texts,
)
from costlens.llm.weak_labels import (
    LABELING_FUNCTIONS,
    LabelingFunction,
    LabelModel,
    encode_votes,
    lag_within_text,
)
from costlens.session import stored

FEATURE_BITS = 18
# Short texts carry little evidence, so smooth scores with the class prior, weighted as this many words.
_PRIOR_WORDS = 8

# A word shape collapses each run of uppercase letters, other letters or digits to one character.
_SHAPE_RULES = ((r"[\p{Ll}\p{Lo}\p{Lm}\pM]+", "a"), (r"\p{Lu}+", "A"), (r"\pN+", "0"))


def _hash_features(words: TokenizedTexts) -> list[np.ndarray]:
    """Hash three features per word: the word, its shape, and the transition from the previous word."""
    shapes = words.vocabulary
    for pattern, symbol in _SHAPE_RULES:
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    shapes = shapes.dictionary_encode()
    shape_hashes = splitmix64(hash_strings(shapes.dictionary))[
        shapes.indices.to_numpy()
    ][words.codes]
    is_repeat = words.codes == lag_within_text(words.codes, words, -1)
    transition_hashes = splitmix64(
        lag_within_text(shape_hashes, words, 0) * 3 + shape_hashes + is_repeat
    )
    hashes = (
        hash_strings(words.vocabulary)[words.codes],
        shape_hashes,
        transition_hashes,
    )
    return [(values >> (64 - FEATURE_BITS)).view(np.int64) for values in hashes]


def _feature_frequencies(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's feature counts divided by its word count, as COO rows, columns and values."""
    entries = [(np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.float32))]
    for chunk in bounded_slices(byte_lengths(texts), CHUNK_BYTES // 4):
        words = TokenizedTexts.of(texts[chunk])
        keys = np.sort(
            segment_ids(words.counts) << 32 | np.array(_hash_features(words)), axis=None
        )
        offsets = run_offsets(keys)
        rows = (keys[offsets[:-1]] >> 32).astype(np.int32)
        columns = keys[offsets[:-1]].astype(np.int32)
        values = (np.diff(offsets) / words.counts[rows]).astype(np.float32)
        entries.append((rows + chunk.start, columns, values))
    return tuple(map(np.concatenate, zip(*entries)))


def _fit_weights(
    texts: pa.Array, targets: np.ndarray, ridge: float, steps: int
) -> np.ndarray:
    """Fit ridge logistic regression to soft ``targets`` using accelerated gradient descent."""
    rows, columns, values = _feature_frequencies(texts)
    weights = lookahead = np.zeros(1 << FEATURE_BITS)
    # The curvature of the loss is bounded by a quarter of the mean squared row norm.
    learning_rate = 1 / (values @ values / max(len(texts), 1) / 4 + ridge)
    for step in range(steps if len(rows) else 0):
        errors = (
            sigmoid(np.bincount(rows, lookahead.take(columns) * values, len(texts)))
            - targets
        )
        gradient = np.bincount(columns, errors.take(rows) * values, len(weights)) / len(
            texts
        )
        prev_weights = weights
        weights = lookahead - learning_rate * (gradient + ridge * lookahead)
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights.astype(np.float32)


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted ``label_model`` and the logistic regression ``weights`` trained on its soft labels."""

    label_model: LabelModel
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labeling_functions: Sequence[LabelingFunction] = LABELING_FUNCTIONS,
        max_examples: int = 1000,
        mean_example_chars: int = 20_000,
    ) -> QualityClassifier:
        """Fit the label model on all ``documents`` and the logistic regression on a sample.

        Each class contributes at most ``max_examples`` documents of any length, totalling at most
        ``max_examples * mean_example_chars`` characters. Apart from the sample, only one count per
        distinct vote pattern is collected to the driver.

        Raises:
            ValueError: if a class has documents but none of them fits into the sample.
        """
        vote_pattern = map_text(
            lambda texts: pa.array(encode_votes(texts, labeling_functions)), "long"
        ).alias("ballot")
        votes = stored(documents.select(F.col("doc_id").cast("long"), vote_pattern))
        patterns, counts = map(
            np.array, votes.groupBy("ballot").count().toArrow().sort_by("ballot")
        )
        label_model = LabelModel.fit(patterns, counts, len(labeling_functions))

        is_junk = F.col("ballot").isin(
            patterns[label_model.posterior(patterns) < 0.5].tolist()
        )
        class_filters = {"junk": is_junk, "good": ~is_junk}
        classes = {
            name: (votes.filter(condition), max_examples)
            for name, condition in class_filters.items()
        }
        examples = collect_training_texts(documents, classes, mean_example_chars)
        targets = label_model.posterior(examples["ballot"].to_numpy())
        texts = examples["text"].combine_chunks()
        return cls(label_model, _fit_weights(texts, targets, ridge=1e-4, steps=100))

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is high quality, or 0 if it has no words."""
        words = TokenizedTexts.of(texts)
        totals = segment_sums(
            sum(self.weights.take(column) for column in _hash_features(words)),
            words.offsets,
        )
        totals += _PRIOR_WORDS * self.label_model.prior_log_odds
        return pa.array(
            sigmoid(totals / (words.counts + _PRIOR_WORDS)) * (words.counts > 0)
        )

    def score(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return ``doc_id``, ``score`` and a ``keep`` flag for each row.

        Null or blank texts score 0, and ``threshold`` is inclusive. Rows are scored independently,
        regardless of id, and other columns are ignored. Texts are never truncated, and empty input
        returns no rows.
        """
        scored = documents.select(
            "doc_id", map_text(self.scores, "double").alias("score")
        )
        return scored.withColumn("keep", F.col("score") >= threshold)

    def drop_rejected(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to rows scoring at least ``threshold``, keeping all columns and avoiding a shuffle."""
        return documents.filter(map_text(self.scores, "double") >= threshold)
