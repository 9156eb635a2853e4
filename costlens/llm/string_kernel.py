"""The subsequence kernel of Lodhi et al. (2002) for short strings, and a Nystroem-approximated SVM."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from costlens.llm.arrays import run_offsets, splitmix64

FEATURE_BITS = 20

_STRING_BATCH_SIZE = 1024


@dataclass(frozen=True)
class SubsequenceKernel:
    """A kernel that measures string similarity by shared subsequences, including boundary padding.

    Attributes:
        order: The number of characters in a subsequence.
        decay: The factor applied to a subsequence's weight for each skipped character.
        max_skips: The maximum number of skipped characters per subsequence. Keeps the cost linear.
    """

    order: int = 3
    decay: float = 0.8
    max_skips: int = 3

    def _picks(self, length: int) -> np.ndarray:
        """Return one row of character positions per subsequence of a string of ``length``."""
        offsets = combinations(range(1, self.order + self.max_skips), self.order - 1)
        positions = (
            np.array([(0, *tail) for tail in offsets])
            + np.arange(length)[:, None, None]
        )
        return positions[positions[:, :, -1] < length]

    def features(self, strings: Sequence[str]) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield string indices, subsequence hashes and weights for batches of equal-length strings.

        Weights are normalised so that each string's feature vector has unit L2 norm.
        """
        lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        length_order = np.argsort(lengths, kind="stable")
        group_offsets = run_offsets(lengths[length_order])
        for group_idx in np.split(length_order, group_offsets[1:])[:-1]:
            width = max(lengths[group_idx[0]] + 2, self.order)
            positions = self._picks(width)
            skips = (positions[:, -1] - positions[:, 0] + 1 - self.order).astype(
                np.uint32
            )
            weights = self.decay ** np.arange(self.max_skips + 1, dtype=np.float32)
            for batch_idx in np.array_split(
                group_idx, len(group_idx) // _STRING_BATCH_SIZE + 1
            ):
                text = "".join(
                    f" {strings[i]}".ljust(width) for i in batch_idx.tolist()
                )
                code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").reshape(
                    -1, width
                )
                hashes = np.zeros((len(batch_idx), len(positions)), np.uint32)
                for subseq_pos, char_idx in enumerate(positions.T):
                    char_hashes = splitmix64(
                        code_points + np.uint64(subseq_pos << 32)
                    ).astype(np.uint32)
                    hashes ^= char_hashes.take(char_idx, axis=1)
                hashes >>= 32 - FEATURE_BITS
                yield batch_idx, hashes, weights[skips] / _vector_norms(
                    hashes, skips, weights
                )[:, None]

    def gram(self, strings: Sequence[str], landmarks: Sequence[str]) -> np.ndarray:
        """Compute the Gram matrix between ``strings`` and ``landmarks``, with values in [0, 1]."""
        landmark_features = list(self.features(landmarks))
        unique_hashes = np.unique(
            np.concatenate([hashes.ravel() for _, hashes, _ in landmark_features])
        )
        hash_to_row = np.zeros(1 << FEATURE_BITS, np.int32)
        hash_to_row[unique_hashes] = np.arange(1, len(unique_hashes) + 1)
        landmark_matrix = np.zeros((len(unique_hashes) + 1, len(landmarks)), np.float32)
        for batch_idx, hashes, weights in landmark_features:
            np.add.at(
                landmark_matrix, (hash_to_row[hashes], batch_idx[:, None]), weights
            )
        gram = np.zeros((len(strings), len(landmarks)), np.float32)
        for batch_idx, hashes, weights in self.features(strings):
            for i, rows, string_weights in zip(batch_idx, hash_to_row[hashes], weights):
                gram[i] = string_weights @ landmark_matrix[rows]
        return gram


def _vector_norms(
    hashes: np.ndarray, skips: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return each row's L2 norm after summing the weights of subsequences with the same hash."""
    entries = np.sort(hashes << 8 | skips, axis=1)
    is_run_start = np.ones(entries.shape, bool)
    is_run_start[:, 1:] = entries[:, 1:] >> 8 != entries[:, :-1] >> 8
    starts = np.flatnonzero(is_run_start)
    totals = np.add.reduceat(weights.take(entries.ravel() & 0xFF), starts)
    return np.sqrt(np.bincount(starts // entries.shape[1], totals**2)).astype(
        np.float32
    )


def _fit_linear_svm(
    inputs: np.ndarray, targets: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss using damped Newton steps.

    Each target gives the sign and minimum magnitude of the desired margin for its row of ``inputs``.
    Returns the weights, with the bias as the last element.
    """
    inputs = np.column_stack([inputs, np.ones(len(inputs))])

    def compute_slack(weights: np.ndarray) -> np.ndarray:
        return np.maximum(0, np.sign(targets) * (targets - inputs @ weights))

    def compute_loss(weights: np.ndarray) -> float:
        return weights @ weights + costs @ compute_slack(weights) ** 2

    weights = np.zeros(inputs.shape[1])
    for _ in range(50):
        is_support = compute_slack(weights) > 0
        weighted_inputs = inputs[is_support].T * costs[is_support]
        hessian = weighted_inputs @ inputs[is_support] + np.eye(len(weights))
        step = np.linalg.solve(hessian, weighted_inputs @ targets[is_support]) - weights
        next_weights = min(
            (weights + step / 2**n_halvings for n_halvings in range(6)),
            key=compute_loss,
        )
        if compute_loss(next_weights) > compute_loss(weights) * (1 - 1e-4):
            break
        weights = next_weights
    return weights


@dataclass(frozen=True)
class NystroemSVM:
    """A kernel SVM approximated in the span of a set of landmarks using the Nystroem method.

    The decision function is a weighted sum of kernel values against the landmarks. It is stored as
    one weight per subsequence, so scoring cost is independent of the number of landmarks.
    """

    kernel: SubsequenceKernel
    weights: np.ndarray
    bias: float

    @classmethod
    def constant(cls, kernel: SubsequenceKernel, margin: float) -> NystroemSVM:
        """Create a model that predicts the same ``margin`` for every string."""
        return cls(kernel, np.zeros(1 << FEATURE_BITS, np.float32), margin)

    @classmethod
    def fit(
        cls,
        kernel: SubsequenceKernel,
        strings: Sequence[str],
        targets: np.ndarray,
        costs: np.ndarray,
        landmarks: Sequence[str],
    ) -> NystroemSVM:
        """Fit on ``strings`` with signed target margins, weighting margin violations by ``costs``."""
        eigvals, eigvecs = np.linalg.eigh(
            kernel.gram(landmarks, landmarks).astype(np.float64)
        )
        whitening = eigvecs[:, eigvals > 1e-4] / np.sqrt(eigvals[eigvals > 1e-4])
        solution = _fit_linear_svm(
            kernel.gram(strings, landmarks) @ whitening, targets, costs
        )
        landmark_coefs = whitening @ solution[:-1]
        model = cls.constant(kernel, float(solution[-1]))
        for batch_idx, hashes, weights in kernel.features(landmarks):
            np.add.at(model.weights, hashes, weights * landmark_coefs[batch_idx, None])
        return model

    def margins(self, strings: Sequence[str]) -> np.ndarray:
        """Return the decision function value for each string."""
        margins = np.full(len(strings), self.bias)
        for batch_idx, hashes, weights in self.kernel.features(strings):
            margins[batch_idx] += np.einsum(
                "ij,ij->i", self.weights.take(hashes), weights
            )
        return margins
