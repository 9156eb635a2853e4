"""Heuristic labeling functions for text quality, and a label model that estimates their accuracy.

The model follows Dawid and Skene (1979): given a text's true class, labeling functions vote or
abstain independently. Expectation-maximisation fits it from their agreement, without ground truth.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from costlens.llm.arrays import (
    segment_ids,
    splitmix64,
    sigmoid,
    sorted_distinct,
    segment_sums,
)
from costlens.llm.texts import TokenizedTexts

ABSTAIN, JUNK, GOOD = range(3)

# The most common function words in English, French, German and Spanish.
FUNCTION_WORDS = (
    "a and are as at be by for from in is it of on that the this to was with "
    "au avec dans de des du en est et la le les par pas pour que qui sur un une "
    "als auf das dem den der die ein eine für im ist mit nicht sich und von zu "
    "al con del el es las lo los no para por se su una y"
).split()


@dataclass(frozen=True)
class LabelingFunction:
    """Emits ``vote`` for texts of at least ``min_words`` whose ``signal`` exceeds ``above``."""

    signal: str
    above: float
    vote: int
    min_words: int = 1


LABELING_FUNCTIONS = (
    LabelingFunction("symbols", 0.2, JUNK, 5),
    LabelingFunction("letterless", 0.3, JUNK, 15),
    LabelingFunction("punctuation_runs", 0.25, JUNK, 5),
    LabelingFunction("capitals", 0.4, JUNK, 5),
    LabelingFunction("stutter", 0.35, JUNK, 15),
    LabelingFunction("repeated_pairs", 0.6, JUNK, 15),
    LabelingFunction("irregular", 0.35, JUNK, 20),
    LabelingFunction("regular", 0.8, GOOD),
    LabelingFunction("function_words", 0.15, GOOD),
    LabelingFunction("sentence_breaks", 0.04, GOOD),
)


def lag_within_text(
    values: np.ndarray, words: TokenizedTexts, default: int
) -> np.ndarray:
    """Lag ``values`` by one word within each text, using ``default`` for the first word."""
    previous = np.roll(values, 1)
    previous[words.offsets[:-1][words.counts > 0]] = default
    return previous


def compute_signals(words: TokenizedTexts) -> dict[str, np.ndarray]:
    """Compute the fraction of each text's words that match each quality signal."""

    def matches(pattern: str) -> np.ndarray:
        return np.asarray(pc.match_substring_regex(words.vocabulary, pattern))[
            words.codes
        ]

    previous = lag_within_text(words.codes, words, -1)
    is_repeat = words.codes == previous
    is_word = (
        matches(r"^\pP?(\pL[\p{Ll}\pM'’-]*\pP?|\p{Lo}[\pL\pM\pN\pP]*)$") & ~is_repeat
    )
    is_function_word = np.asarray(pc.is_in(words.vocabulary, pa.array(FUNCTION_WORDS)))[
        words.codes
    ]
    masks = {
        "symbols": matches(r"[#$%&*|~^{}]"),
        "letterless": ~matches(r"\pL"),
        "punctuation_runs": matches(r"[!?#$%&*=~]{2}"),
        "capitals": matches(r"^\p{Lu}{2}\P{Ll}*$"),
        "stutter": is_repeat,
        "irregular": ~is_word,
        "regular": is_word,
        "function_words": is_function_word & ~is_repeat,
        "sentence_breaks": lag_within_text(matches(r"[\p{Ll}\p{Lo}][.?!。]$"), words, 0)
        & is_word,
    }
    counts = {name: segment_sums(mask, words.offsets) for name, mask in masks.items()}
    bigram_hashes = splitmix64((previous << 32 | words.codes).view(np.uint64)) >> 24
    text_ids = (
        sorted_distinct(segment_ids(words.counts) << 40 | bigram_hashes.view(np.int64))
        >> 40
    )
    counts["repeated_pairs"] = words.counts - np.bincount(
        text_ids, minlength=len(words.counts)
    )
    return {name: count / np.maximum(words.counts, 1) for name, count in counts.items()}


def encode_votes(texts: pa.Array, lfs: Sequence[LabelingFunction]) -> np.ndarray:
    """Encode each text's votes as one integer, with one base-3 digit per labeling function."""
    words = TokenizedTexts.of(texts)
    signals = compute_signals(words)
    has_voted = [
        (signals[lf.signal] > lf.above) & (words.counts >= lf.min_words) for lf in lfs
    ]
    return np.array([lf.vote * 3**i for i, lf in enumerate(lfs)]) @ np.array(has_voted)


def _decode_votes(vote_codes: np.ndarray, num_lfs: int) -> np.ndarray:
    """Decode votes into a one-hot array indexed by vote code, labeling function and vote."""
    return (vote_codes[:, None] // 3 ** np.arange(num_lfs) % 3)[
        :, :, None
    ] == np.arange(3)


@dataclass(frozen=True)
class LabelModel:
    """A model of each labeling function's vote probabilities on junk and on good text.

    A text with no junk votes is assumed to be good. Without this constraint, the model would split
    even a clean corpus into two classes and label one of them junk.

    Attributes:
        good_share: The prior probability that a text is good.
        on_junk: Per labeling function, the probabilities of ABSTAIN, JUNK and GOOD given junk text.
        on_good: The same probabilities given good text.
    """

    good_share: float
    on_junk: np.ndarray
    on_good: np.ndarray

    @classmethod
    def fit(
        cls, vote_codes: np.ndarray, counts: np.ndarray, num_lfs: int
    ) -> LabelModel:
        """Fit the model to the text count for each vote code, initialising by majority vote."""
        votes = _decode_votes(vote_codes, num_lfs)
        totals = votes.sum(axis=1)
        p_good = (np.sign(totals[:, GOOD] - totals[:, JUNK]) + 1) / 2

        def fit_probs(weights: np.ndarray) -> np.ndarray:
            return (np.tensordot(weights, votes, 1) + 1) / (weights.sum() + 3)

        for _ in range(500):
            prior = (counts @ p_good + 1) / (counts.sum() + 2)
            model = cls(
                prior, fit_probs(counts * (1 - p_good)), fit_probs(counts * p_good)
            )
            prev_p_good = p_good
            p_good = model.posterior(vote_codes)
            if np.allclose(prev_p_good, p_good, rtol=0, atol=1e-7):
                break
        return model

    @property
    def prior_log_odds(self) -> float:
        """The prior log-odds that a text is good."""
        return math.log(self.good_share / (1 - self.good_share))

    def posterior(self, vote_codes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a text is good for each vote code."""
        votes = _decode_votes(vote_codes, len(self.on_good))
        log_odds = (
            np.tensordot(votes, np.log(self.on_good / self.on_junk), 2)
            + self.prior_log_odds
        )
        return np.where(votes[:, :, JUNK].any(axis=1), sigmoid(log_odds), 1.0)

    def accuracies(self) -> np.ndarray:
        """Return each labeling function's estimated accuracy, excluding abstentions."""
        junk = (1 - self.good_share) * self.on_junk
        good = self.good_share * self.on_good
        return (junk[:, JUNK] + good[:, GOOD]) / (junk + good)[:, [JUNK, GOOD]].sum(
            axis=1
        )
