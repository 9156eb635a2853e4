"""Split texts into short overlapping fragments so that identical windows can be grouped together.

Each fixed-length window has an anchor (minimizer): the minimum hash over its shorter, fixed-length
substrings. Identical windows therefore have the same anchor. A fragment is the text spanned by
consecutive windows that share an anchor.
"""

from __future__ import annotations

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from costlens.llm.arrays import concat_ranges, run_offsets, sorted_distinct

MAX_WINDOWS = 31
# This byte never occurs in valid UTF-8.
PADDING = 0xFF

_HASH_BATCH_SIZE = 1 << 15


def _anchor_hashes(data: np.ndarray, window_size: int) -> np.ndarray:
    words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)).copy()
    ngram_bytes = 8 * max(1, window_size // 16)
    hashes = np.zeros(len(data) - ngram_bytes + 1, np.uint64)
    for shift in range(0, ngram_bytes, 8):
        hashes ^= hashes >> 32
        hashes += words[shift : shift + len(hashes)]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    span = 1
    ngrams_per_window = window_size - ngram_bytes + 1
    while step := min(span, ngrams_per_window - span):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span += step
    return hashes


def find_fragments(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, window count and anchor of each fragment of the texts at ``offsets``.

    Every substring of ``window_size`` bytes within a text belongs to exactly one fragment.
    """
    run_starts = [np.zeros(1, np.int64)]
    anchors = [np.zeros(1, np.uint64)]
    for start in range(0, len(data) - window_size + 1, _HASH_BATCH_SIZE):
        batch_anchors = _anchor_hashes(
            data[start : start + _HASH_BATCH_SIZE + window_size - 1], window_size
        )
        batch_run_starts = run_offsets(batch_anchors)[:-1]
        run_starts.append(batch_run_starts + start)
        anchors.append(batch_anchors[batch_run_starts])
    run_starts = np.concatenate(run_starts)
    anchors = np.concatenate(anchors)

    boundaries = sorted_distinct(np.concatenate([run_starts, offsets]))
    fragment_counts = -(-np.diff(boundaries) // MAX_WINDOWS)
    starts = (
        np.repeat(boundaries[:-1], fragment_counts)
        + concat_ranges(0, fragment_counts) * MAX_WINDOWS
    )
    text_ends = offsets[np.searchsorted(offsets, starts, "right")]
    window_counts = np.minimum(
        np.diff(starts, append=boundaries[-1]), text_ends - starts - window_size + 1
    )
    starts = starts[window_counts > 0]
    window_counts = window_counts[window_counts > 0]
    return (
        starts,
        window_counts,
        anchors[np.searchsorted(run_starts, starts, "right") - 1],
    )


def row_width(window_size: int) -> int:
    """Return the maximum fragment length in bytes, rounded up to whole 64-bit words."""
    return math.ceil((window_size + MAX_WINDOWS - 1) / 8) * 8


def to_padded_rows(
    data: np.ndarray, starts: np.ndarray, window_counts: np.ndarray, window_size: int
) -> np.ndarray:
    """Return a byte matrix with one fragment per row, right-padded with ``PADDING``."""
    width = row_width(window_size)
    padding = np.triu(np.full((MAX_WINDOWS, width), PADDING, np.uint8), window_size)
    return (
        sliding_window_view(np.pad(data, (0, width)), width)[starts]
        | padding[window_counts - 1]
    )
