"""Column-wise suffix sorting for a collection of short strings.

Implements the algorithm of Bauer, Cox and Rosone (2013) with the longest common prefix (LCP)
extension of Cox, Garofalo, Rosone and Sciortino (2016). Round j inserts each string's suffix of
length j into the Burrows-Wheeler transform (BWT) of the shorter suffixes. Each round reads the BWT
and LCP array sequentially from one file and writes the next. Suffixes are never compared directly.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyarrow import fs

MAX_STRING_BYTES = 255

# A row's low byte holds the symbol preceding its suffix, or 0 if there is none. Its high byte
# holds the length of the LCP with the previous row.
_ROW_DTYPE = np.dtype("<u2")


@dataclass
class RoundSpillFiles:
    """Passes rows between rounds through spill files that are each written and read once."""

    files: fs.FileSystem
    folder: str
    written: int = 0

    def write(self, rows: np.ndarray) -> None:
        """Write a round's output to a new spill file."""
        self.written += 1
        with self.files.open_output_stream(self._path) as stream:
            stream.write(rows.data)

    def read(self) -> np.ndarray:
        """Read and delete the latest spill file."""
        with self.files.open_input_file(self._path) as stream:
            rows = np.frombuffer(stream.read_buffer(), _ROW_DTYPE)
        self.files.delete_file(self._path)
        return rows

    @property
    def _path(self) -> str:
        return f"{self.folder}/round-{self.written}"


@contextmanager
def round_files(parent: str) -> Iterator[RoundSpillFiles]:
    """Provide a temporary spill directory under the URI ``parent``, unique to one task attempt."""
    filesystem, path = fs.FileSystem.from_uri(parent.replace("s3a://", "s3://", 1))
    spill_dir = f"{path}/suffixes-{uuid.uuid4().hex}"
    filesystem.create_dir(spill_dir)
    try:
        yield RoundSpillFiles(filesystem, spill_dir)
    finally:
        filesystem.delete_dir(spill_dir)


def _common_prefixes(
    rows: np.ndarray, prev_idx: np.ndarray, curr_idx: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each suffix pair after prepending their BWT symbols."""
    # Reverse the ranges so that reduceat does not reduce over the gaps between them.
    bounds = np.stack([prev_idx[::-1], curr_idx[::-1]], axis=1).ravel() + 1
    range_min = np.minimum.reduceat(np.append(rows, rows[:1]), bounds)[-2::-2]
    return ((range_min >> 8) + 1) * ((rows[prev_idx] ^ rows[curr_idx]) & 0xFF == 0)


def _insert_column(
    rows: np.ndarray,
    active: np.ndarray,
    cursors: np.ndarray,
    text: np.ndarray,
    num_strings: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Extend the suffixes in rows ``active`` by the symbols at ``cursors`` and insert them."""
    symbols = rows.astype(np.uint8)
    # Extended suffixes sort by their new first symbol, with ties keeping their previous order.
    order = np.argsort(symbols, kind="stable")
    is_active = np.zeros(len(rows), bool)
    is_active[active] = True
    ranks = np.flatnonzero(is_active.take(order))
    cursors = cursors[np.argsort(symbols[active], kind="stable")] - 1
    num_finished = num_strings - len(active)
    insert_idx = ranks - num_finished + num_strings

    is_existing = np.ones(len(rows) + len(active), bool)
    is_existing[insert_idx] = False
    merged = np.empty(len(is_existing), _ROW_DTYPE)
    merged[is_existing] = rows
    merged[insert_idx] = text[cursors]
    for affected in (ranks[ranks > 0], ranks[ranks + 1 < len(rows)] + 1):
        if len(affected):
            lcp = _common_prefixes(rows, order[affected - 1], order[affected])
            row_idx = affected - num_finished + num_strings
            merged[row_idx] = merged[row_idx] & 0xFF | lcp << 8
    return merged, insert_idx, cursors


def _suffix_ranks(symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute suffix ranks by walking each string backwards through the final BWT's LF mapping."""
    lf_mapping = np.empty(len(symbols), np.int32)
    lf_mapping[np.argsort(symbols, kind="stable")] = np.arange(
        len(symbols), dtype=np.int32
    )
    ranks = np.empty(len(symbols) - len(ends), np.int32)
    row_idx, starts = np.arange(len(ends)), ends
    while len(row_idx):
        has_more = symbols[row_idx] != 0
        row_idx = lf_mapping[row_idx[has_more]]
        starts = starts[has_more] - 1
        ranks[starts] = row_idx
    return ranks


def sort_suffixes(
    data: np.ndarray, offsets: np.ndarray, spill_files: RoundSpillFiles
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of the strings delimited by ``offsets`` in the byte buffer ``data``.

    Strings must not exceed ``MAX_STRING_BYTES`` or contain byte 255, which never occurs in UTF-8.

    Returns:
        The inverse suffix array (the row of the suffix starting at each byte) and the LCP array
        (each row's common prefix length with the previous row). The first rows are the strings'
        empty suffixes.
    """
    num_strings = len(offsets) - 1
    text = np.insert(data + 1, offsets[:-1], 0)
    active = np.arange(num_strings)
    cursors = offsets[1:] + active
    spill_files.write(text[cursors].astype(_ROW_DTYPE))
    while (has_more := text[cursors] != 0).any():
        rows, active, cursors = _insert_column(
            spill_files.read(), active[has_more], cursors[has_more], text, num_strings
        )
        spill_files.write(rows)
    rows = spill_files.read()
    return _suffix_ranks(rows.astype(np.uint8), offsets[1:]), rows >> 8
