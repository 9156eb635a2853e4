"""K-d trees over the letter counts of words, with vectorised batch search.

Each letter is an axis, and a split plane tests whether a word's count of one letter exceeds a
threshold. A tree has up to 64 planes, and encodes a count vector as a bit vector of the planes it
lies above. The corners of a bounding box are then the AND and the OR of its points, and the L1
distance to a box is a popcount. Counts that no plane separates are treated as equal, which can
cause false positives in a search but never false negatives.

Words of the same length are passed as a matrix of code points, one row per word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from costlens.llm.arrays import lengths_to_offsets, segment_ids

_MAX_PLANES = 64


def _planes_below(words: np.ndarray) -> np.ndarray:
    """Return the planes each word lies above, as packed (letter, occurrence index) values."""
    letters = np.sort(words, axis=1).astype(np.int64)
    positions = np.arange(words.shape[1])
    is_run_start = np.diff(letters, axis=1, prepend=-1) != 0
    return letters << 32 | (
        positions - np.maximum.accumulate(positions * is_run_start, axis=1)
    )


def _select_split_planes(words: np.ndarray) -> np.ndarray:
    """Return the planes that split ``words`` most evenly, in ascending order."""
    planes, num_above = np.unique(_planes_below(words), return_counts=True)
    return np.sort(
        planes[
            np.argsort(np.abs(2 * num_above - len(words)), kind="stable")[:_MAX_PLANES]
        ]
    )


def _to_bit_vectors(words: np.ndarray, planes: np.ndarray) -> np.ndarray:
    word_planes = _planes_below(words)
    bit_index = np.searchsorted(planes, word_planes)
    is_known = np.append(planes, -1)[bit_index] == word_planes
    return np.bitwise_or.reduce(
        is_known.astype(np.uint64) << bit_index.astype(np.uint64), axis=1
    )


def _interleave(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.column_stack([first, second]).ravel()


@dataclass(frozen=True)
class LetterKDTree:
    """A k-d tree whose nodes are numbered in level order, starting with the root at 0.

    Attributes:
        planes: The letter and count threshold of each split plane.
        lower: For each node, the lower corner of its bounding box.
        upper: For each node, the upper corner of its bounding box.
        first_child: For each node, the index of the first of its two children; -1 for a leaf.
    """

    planes: np.ndarray
    lower: np.ndarray
    upper: np.ndarray
    first_child: np.ndarray

    @classmethod
    def of(
        cls, words: np.ndarray, leaf_size: int = 1, tight: bool = True
    ) -> LetterKDTree:
        """Build a tree, splitting until leaves have at most ``leaf_size`` words or equal points.

        ``words`` must not be empty. With ``tight``, each node gets the minimal bounding box of its
        words, which prunes best. Otherwise boxes extend to their ancestors' split planes, so the
        leaves partition the whole space and any word falls in one of them.
        """
        planes = _select_split_planes(words)
        points = _to_bit_vectors(words, planes)
        sizes = np.array([len(words)])
        lower = np.zeros(1, np.uint64)
        upper, levels, num_nodes = ~lower, [], 0
        while len(sizes):
            starts = lengths_to_offsets(sizes)[:-1]
            node_ids = segment_ids(sizes)
            num_nodes = num_nodes + len(sizes)
            if tight:
                lower = np.bitwise_and.reduceat(points, starts)
                upper = np.bitwise_or.reduceat(points, starts)
            point_bytes = points.astype("<u8").view(np.uint8).reshape(-1, 8)
            point_bits = np.unpackbits(point_bytes, axis=1, bitorder="little")
            num_above = np.add.reduceat(point_bits, starts, dtype=np.int32)
            split_plane = np.abs(2 * num_above - sizes[:, None]).argmin(axis=1)
            num_above = num_above[np.arange(len(sizes)), split_plane]
            should_split = (sizes > leaf_size) & (num_above > 0) & (num_above < sizes)
            levels.append(
                (
                    lower,
                    upper,
                    np.where(
                        should_split,
                        num_nodes + 2 * lengths_to_offsets(should_split)[:-1],
                        -1,
                    ),
                )
            )

            split_bit = np.uint64(1) << split_plane.astype(np.uint64)
            child_ids = 2 * node_ids + (points & split_bit[node_ids] != 0)
            points = points[should_split[node_ids]][
                np.argsort(child_ids[should_split[node_ids]], kind="stable")
            ]
            sizes = _interleave(
                (sizes - num_above)[should_split], num_above[should_split]
            )
            lower = _interleave(lower[should_split], (lower | split_bit)[should_split])
            upper = _interleave((upper & ~split_bit)[should_split], upper[should_split])
        return cls(planes, *map(np.concatenate, zip(*levels)))

    def leaves_of(self, words: np.ndarray) -> np.ndarray:
        """Return the leaf whose box contains each word. Every word must lie in some leaf's box."""
        word_ids, leaf_ids = self.leaves_near(words, 0, 0)
        return leaf_ids[np.argsort(word_ids)]

    def leaves_near(
        self, words: np.ndarray, max_deletions: int, max_insertions: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (word row, leaf) pairs for every leaf whose box is within range of the word.

        A box is in range if the word can reach it by removing up to ``max_deletions`` letters and
        adding up to ``max_insertions``. An out-of-range node is pruned along with its subtree.
        """
        points = _to_bit_vectors(words, self.planes)
        matches = []
        word_ids = np.arange(len(words))
        node_ids = np.zeros(len(words), np.int64)
        while len(word_ids) or not matches:
            queries = points[word_ids]
            in_range = (
                np.bitwise_count(queries & ~self.upper[node_ids]) <= max_deletions
            )
            in_range &= (
                np.bitwise_count(self.lower[node_ids] & ~queries) <= max_insertions
            )
            child_ids = self.first_child[node_ids]
            leaf_hits = np.flatnonzero(in_range & (child_ids < 0))
            internal_hits = np.flatnonzero(in_range & (child_ids >= 0))
            matches.append((word_ids[leaf_hits], node_ids[leaf_hits]))
            word_ids = word_ids[internal_hits]
            child_ids = child_ids[internal_hits]
            word_ids = np.concatenate([word_ids, word_ids])
            node_ids = np.concatenate([child_ids, child_ids + 1])
        return tuple(map(np.concatenate, zip(*matches)))
