"""Batched top-k search over one shard of a block-max index, run within a single task."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from costlens.llm.arrays import run_offsets

MAX_LONG = 2**63 - 1
# Sentinel score and id that rank below every real hit.
NO_SCORE, NO_ID = -MAX_LONG - 1, MAX_LONG

_MAX_STEP_BLOCKS = 64


def partition_by_similarity(vectors: np.ndarray, block_size: int) -> list[np.ndarray]:
    """Partition row indices into blocks by repeatedly splitting on the highest-variance term.

    Grouping similar vectors tightens the block bounds. Only the last block may be partial.
    """
    blocks, stack = [], [np.arange(len(vectors))]
    while stack:
        rows = stack.pop()
        if len(rows) <= block_size:
            blocks.append(rows)
            continue
        split_term = vectors[rows].var(axis=0).argmax()
        rows = rows[np.argsort(vectors[rows, split_term], kind="stable")]
        split_idx = max(1, len(rows) // (2 * block_size)) * block_size
        stack += [rows[split_idx:], rows[:split_idx]]
    return blocks


def _ranks_above(
    scores: np.ndarray, ids: np.ndarray, other_scores: np.ndarray, other_ids: np.ndarray
) -> np.ndarray:
    return (scores > other_scores) | ((scores == other_scores) & (ids < other_ids))


def _max_abs(values: np.ndarray) -> int:
    return max(int(values.max(initial=1)), -int(values.min(initial=0)))


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    products = left @ right.astype(left.dtype).T
    if products.dtype == object:
        products = products.clip(-MAX_LONG, MAX_LONG)
    return products.astype(np.int64)


@dataclass(frozen=True)
class TopKHits:
    """Running top-k results, with one row of ``k`` hits per query, sorted best first."""

    scores: np.ndarray
    ids: np.ndarray

    def could_take(
        self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Check whether each candidate outranks the current k-th hit of its query."""
        return _ranks_above(
            scores, ids, self.scores[query_idx, -1], self.ids[query_idx, -1]
        )

    def take(self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge candidates into each query's top-k hits in place."""
        affected = np.unique(query_idx)
        k = self.scores.shape[1]
        query_idx = np.concatenate([query_idx, affected.repeat(k)])
        scores = np.concatenate([scores, self.scores[affected].ravel()])
        ids = np.concatenate([ids, self.ids[affected].ravel()])
        order = np.lexsort((ids, ~scores, query_idx))
        top_k = order[
            np.searchsorted(query_idx[order], affected)[:, None] + np.arange(k)
        ]
        self.scores[affected], self.ids[affected] = scores[top_k], ids[top_k]


@dataclass
class Shard:
    """An index shard of vector blocks, sorted by ascending minimum id.

    Attributes:
        ids: Vector ids per block, padded with ``NO_ID``.
        sizes: Number of vectors per block.
        forward: Forward index of term weights, by block and vector.
        highest: Maximum weight of each term per block.
        lowest: Minimum weight of each term per block.
        blocks_scored: Number of (query, block) pairs that could not be pruned.
    """

    ids: np.ndarray
    sizes: np.ndarray
    forward: np.ndarray
    highest: np.ndarray
    lowest: np.ndarray
    blocks_scored: int = 0

    def search(
        self,
        queries: np.ndarray,
        exclude_ids: np.ndarray | None,
        threshold: TopKHits,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, score and id of each query's top ``k`` hits above ``threshold``.

        ``threshold`` holds one hit per query. Each query visits blocks in descending order of score
        upper bound and stops at the first that cannot improve on its k-th hit. Queries advance
        together, in steps that grow as their k-th hits stabilise. A vector whose id matches the
        query's entry in ``exclude_ids`` is skipped as a self-match.
        """
        max_weight = max(_max_abs(self.highest), _max_abs(self.lowest))
        fits_float64 = queries.shape[1] * _max_abs(queries) * max_weight < 2**52
        queries = queries.astype(np.float64 if fits_float64 else object)
        # For a negative query weight, the upper bound comes from the block's minimum weight.
        signed_parts = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
        bounds = _inner_products(signed_parts, np.hstack([self.highest, self.lowest]))
        order = np.argsort(~bounds, axis=1, kind="stable")
        min_ids = self.ids.min(axis=1)

        hits = TopKHits(
            threshold.scores.repeat(k, axis=1), threshold.ids.repeat(k, axis=1)
        )
        active, visited = np.arange(len(queries)), 0
        while len(active) and visited < len(self.ids):
            step = min(visited + 1, _MAX_STEP_BLOCKS)
            block_idx = order[active, visited : visited + step]
            query_idx = np.broadcast_to(active[:, None], block_idx.shape)
            eligible = hits.could_take(
                query_idx, bounds[query_idx, block_idx], min_ids[block_idx]
            )
            self._score(
                queries, exclude_ids, query_idx[eligible], block_idx[eligible], hits
            )
            active = active[eligible[:, -1]]
            visited = visited + step

        is_new = _ranks_above(hits.scores, hits.ids, threshold.scores, threshold.ids)
        return is_new.nonzero()[0], hits.scores[is_new], hits.ids[is_new]

    def _score(
        self,
        queries: np.ndarray,
        exclude_ids: np.ndarray | None,
        query_idx: np.ndarray,
        block_idx: np.ndarray,
        hits: TopKHits,
    ) -> None:
        """Score (query, block) pairs with one matrix product per block, and update ``hits``."""
        block_order = np.argsort(block_idx)
        query_idx = query_idx[block_order]
        block_idx = block_idx[block_order]
        scores = np.empty((len(block_idx), self.ids.shape[1]), np.int64)
        for start, stop in pairwise(run_offsets(block_idx)):
            block_queries = queries[query_idx[start:stop]]
            scores[start:stop] = _inner_products(
                block_queries, self.forward[block_idx[start]]
            )
        self.blocks_scored += len(block_idx)

        pair_idx, row_idx = (scores >= hits.scores[query_idx, -1:]).nonzero()
        query_idx = query_idx[pair_idx]
        block_idx = block_idx[pair_idx]
        scores = scores[pair_idx, row_idx]
        ids = self.ids[block_idx, row_idx]
        is_valid = row_idx < self.sizes[block_idx]
        if exclude_ids is not None:
            is_valid &= ids != exclude_ids[query_idx]
        hits.take(query_idx[is_valid], scores[is_valid], ids[is_valid])
