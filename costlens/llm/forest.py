"""Word shingling, MinHash labels and LSH Forest similarity search within a single task.

Based on Bawa, Condie and Ganesan (2005). Each set has one label per tree, a sequence of MinHash
symbols. Each prefix trie is stored as a sorted array of labels, where a node is a contiguous range.
The more similar two sets are, the longer the expected common prefix of their labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from costlens.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    splitmix64,
    sorted_distinct,
)
from costlens.llm.texts import TokenizedTexts, hash_strings

DEPTH = 7
SYMBOL_BITS = 9

_HASH_BATCH_SIZE = 256
# Prevents floating-point error from making ceil() round an integer up to the next one.
_EPSILON = 1e-6


@dataclass(frozen=True)
class LSHForest:
    """LSH Forest search with a configurable similarity threshold and recall target.

    Attributes:
        threshold: Minimum Jaccard similarity of two texts' shingle sets for the texts to match.
        shingle_words: Number of consecutive lowercased words per shingle.
        trees: Number of prefix tries.
        target_recall: Prefixes are shortened until each match is found with at least this probability.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    trees: int = 32
    target_recall: float = 0.99999

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "threshold must be above 0 and at most 1, and shingle_words positive"
            )
        if self.recall(self.threshold, 1) < self.target_recall:
            raise ValueError(
                "these trees are too few for this threshold and target_recall"
            )

    def recall(self, similarity: float | np.ndarray, depth: int) -> float | np.ndarray:
        """Return the probability that two sets of this ``similarity`` collide at ``depth`` in any tree."""
        return 1 - (1 - similarity**depth) ** self.trees

    @property
    def min_depth(self) -> int:
        """The longest prefix length that meets the target recall for pairs at the threshold."""
        meets_target = (
            self.recall(self.threshold, d) >= self.target_recall
            for d in range(1, DEPTH + 1)
        )
        return sum(meets_target)

    def shingles(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct 64-bit shingle hashes of each text.

        A text shorter than ``shingle_words`` produces one shingle, or none if it has no words.
        """
        words = TokenizedTexts.of(pc.utf8_lower(texts))
        width = self.shingle_words
        starts = lengths_to_offsets(words.counts + width)
        padded = np.zeros(starts[-1] + width, np.uint64)
        padded[concat_ranges(starts[:-1], words.counts)] = hash_strings(
            words.vocabulary
        )[words.codes]
        hashes = np.zeros(starts[-1], np.uint64)
        for shift in range(width):
            hashes *= np.uint64(0x9E3779B97F4A7C15)
            hashes += padded[shift : shift + len(hashes)]
        hashes = splitmix64(hashes)
        counts = np.maximum(words.counts - width + 1, words.counts > 0)
        return [
            sorted_distinct(hashes[start : start + count])
            for start, count in zip(starts, counts)
        ]

    def labels(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return labels indexed by (set, tree), packed as integers with the first symbol in the high bits."""
        seeds = splitmix64(np.arange(1, self.trees * DEPTH + 1, dtype=np.uint64))
        multipliers = seeds.astype(np.uint32) | 1
        signatures = np.full((len(shingle_sets), len(seeds)), 0xFFFFFFFF, np.uint32)
        for signature, hashes in zip(signatures, shingle_sets):
            hashes32 = hashes.astype(np.uint32)[:, None] | 1
            for start in range(0, len(hashes32), _HASH_BATCH_SIZE):
                permuted = hashes32[start : start + _HASH_BATCH_SIZE] * multipliers
                np.minimum(signature, permuted.min(axis=0), out=signature)
        symbols = (splitmix64(signatures + seeds) >> (64 - SYMBOL_BITS)).astype(
            np.int64
        )
        shifts = SYMBOL_BITS * np.arange(DEPTH)[::-1]
        return (symbols.reshape(-1, self.trees, DEPTH) << shifts).sum(axis=2)

    def weakest_links(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum similarity of a match for each pair of set ``sizes``, or 0 if infeasible.

        Intersection sizes are integers, so for small sets this can be well above the threshold.
        """
        size_sums = sizes[:, None] + sizes
        min_overlap = np.ceil(
            size_sums * self.threshold / (1 + self.threshold) - _EPSILON
        )
        min_overlap = np.maximum(min_overlap, 1)
        is_feasible = min_overlap <= np.minimum(sizes[:, None], sizes)
        return np.divide(
            min_overlap,
            size_sums - min_overlap,
            out=np.zeros(size_sums.shape),
            where=is_feasible,
        )

    def links(
        self, shingle_sets: list[np.ndarray], wanted: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the left index, right index and exact similarity of each match among ``wanted`` pairs.

        All tries are traversed bottom-up, one level at a time. A set is pruned once each of its
        candidate pairs has been verified, is ruled out by size, or has reached the target recall at
        its minimum matching similarity. Finding closer matches never ends the search early.
        """
        labels = self.labels(shingle_sets).T
        leaves = np.argsort(labels, axis=1)
        labels = np.take_along_axis(labels, leaves, axis=1)
        overlaps = _OverlapCounter(shingle_sets)
        matches = []
        sizes, size_indices = np.unique(overlaps.sizes, return_inverse=True)
        min_similarity = self.weakest_links(sizes)
        pair_indices = np.ix_(size_indices, size_indices)
        is_pending = np.triu(wanted, 1) & (min_similarity > 0)[pair_indices]
        for depth in range(DEPTH, self.min_depth - 1, -1):
            is_active = (is_pending.any(axis=0) | is_pending.any(axis=1))[leaves]
            labels, leaves = (
                rows[is_active].reshape(self.trees, -1) for rows in (labels, leaves)
            )
            collisions = np.zeros_like(is_pending)
            for left, right in _pairs_meeting_at(depth, labels, leaves):
                collisions[left, right] = True
            collisions |= collisions.T
            left, right = np.nonzero(collisions & is_pending)
            similarity = overlaps.jaccard(left, right)
            is_match = similarity >= self.threshold
            matches.append((left[is_match], right[is_match], similarity[is_match]))
            is_pending &= (
                ~collisions
                & (self.recall(min_similarity, depth) < self.target_recall)[
                    pair_indices
                ]
            )
            if not is_pending.any():
                break
        return tuple(map(np.concatenate, zip(*matches)))


def _pairs_meeting_at(
    depth: int, labels: np.ndarray, leaves: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per tree, the leaf pairs whose sorted labels share a prefix of exactly ``depth`` symbols."""

    def find_node_ends(tree: np.ndarray, level: int) -> np.ndarray:
        if level > DEPTH:
            return np.arange(1, len(tree) + 1)
        prefixes = tree >> SYMBOL_BITS * (DEPTH - level)
        return prefixes.searchsorted(prefixes, "right")

    for tree, set_indices in zip(labels, leaves):
        child_ends = find_node_ends(tree, depth + 1)
        counts = find_node_ends(tree, depth) - child_ends
        if counts.any():
            yield set_indices[segment_ids(counts)], set_indices[
                concat_ranges(child_ends, counts)
            ]


class _OverlapCounter:
    """Compute exact Jaccard similarities, comparing one set against many at a time."""

    def __init__(self, shingle_sets: list[np.ndarray]) -> None:
        self.sizes = np.array([len(hashes) for hashes in shingle_sets])
        encoded = pa.array(np.concatenate(shingle_sets)).dictionary_encode()
        self.members = pa.LargeListArray.from_arrays(
            lengths_to_offsets(self.sizes), encoded.indices
        )
        self.marked = np.zeros(len(encoded.dictionary), np.int32)

    def jaccard(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        overlaps = np.zeros(len(left), np.int64)
        offsets = run_offsets(left).tolist()
        for run in map(slice, offsets, offsets[1:]):
            left_set = self.members[left[run.start]].values.to_numpy()
            right_sets = self.members.take(right[run])
            self.marked[left_set] = 1
            hits = self.marked.take(right_sets.values.to_numpy())
            overlaps[run] = np.add.reduceat(
                hits, right_sets.offsets.to_numpy()[:-1], dtype=np.int32
            )
            self.marked[left_set] = 0
        return overlaps / (self.sizes[left] + self.sizes[right] - overlaps)
