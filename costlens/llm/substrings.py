"""Exact substring deduplication across documents, using suffix sorting.

A single Burrows-Wheeler transform (BWT) of the corpus would run sequentially, so text fragments are
partitioned by anchor into collections that can be deduplicated independently. Texts are shuffled
once into blocks, which then query the buckets that own their anchors in two rounds:

1. Find the anchors that occur more than once. Fragments with unique anchors have no duplicates.
2. Find the windows of the remaining fragments that occur in an earlier document. Each bucket uses
   the BWT and longest common prefixes (LCP) of its distinct fragments.

Hashes are only used for partitioning; matches are determined by comparing bytes. Windows of hot
anchors are routed individually, and blocks deduplicate fragments before sending them, so neither
boilerplate nor duplicate texts skew the buckets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from costlens.llm.arrays import (
    bounded_slices,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    splitmix64,
)
from costlens.llm.collection_bwt import RoundSpillFiles, round_files, sort_suffixes
from costlens.llm.fragments import (
    MAX_WINDOWS,
    PADDING,
    to_padded_rows,
    find_fragments,
    row_width,
)
from costlens.llm.messages import pack_messages, get_payload, repeat_per_record, values
from costlens.llm.tasks import group_by_task
from costlens.llm.texts import binary_array, select_id_and_text, to_byte_buffer
from costlens.session import get_shared_dir

_FRAGMENT_BATCH_SIZE = 1 << 17
_STRINGS_PER_COLLECTION = 1 << 13

# A match covers consecutive windows of a block. If its source is _EXTERNAL_SOURCE, they occur in an
# earlier document. Otherwise they inherit the result of the identical windows at the source offset.
_EXTERNAL_SOURCE = -1
_MATCH_DTYPE = np.dtype([("start", "<i4"), ("windows", "u1"), ("source", "<i4")])

_COUNT_SCHEMA = "bucket long, block long, keys array<int>, counts array<int>"
_SHARED_ANCHOR_SCHEMA = "block long, anchors array<long>, hot array<boolean>"
_FRAGMENT_SCHEMA = (
    "bucket long, block long, strings binary, keys array<int>, doc_ids array<long>, "
    "starts array<int>, verdicts binary"
)
_MATCH_SCHEMA = "block long, verdicts binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def _distinct_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct byte row, and each row's dictionary code."""
    buffers = [None, pa.py_buffer(matrix.ravel())]
    rows = pa.Array.from_buffers(pa.binary(matrix.shape[1]), len(matrix), buffers)
    codes = rows.dictionary_encode().indices.to_numpy()
    return run_offsets(np.maximum.accumulate(codes))[:-1], codes


def _min_id_per_group(group_ids: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return the minimum document id of each group, indexed by group id."""
    min_ids = np.full(group_ids.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_ids, group_ids, doc_ids)
    return min_ids


def _pack_matches(
    starts: np.ndarray, n_windows: np.ndarray, sources: np.ndarray | int
) -> np.ndarray:
    matches = np.empty(len(starts), _MATCH_DTYPE)
    matches["start"], matches["windows"], matches["source"] = starts, n_windows, sources
    return matches.view(np.uint8).reshape(-1, _MATCH_DTYPE.itemsize)


def _is_in(anchors: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return np.asarray(pc.is_in(anchors, pa.array(value_set)))


class _Block:
    """The concatenated texts of a block, sorted so that offsets are the same on every read."""

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["block"][0].as_py()
        self.doc_ids = rows["doc_id"].combine_chunks()
        self.data, self.offsets = to_byte_buffer(rows["text"].combine_chunks())

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1


@dataclass(frozen=True)
class _DedupStages:
    """Per-block and per-bucket deduplication stages. Public methods are in execution order."""

    min_bytes: int
    buckets: int
    hot_count: int
    work_folder: str

    def _routed(self, hashes: np.ndarray) -> np.ndarray:
        """Encode each anchor hash as a bucket id in the high bits and a key in the low 32 bits."""
        return (splitmix64(hashes) % (self.buckets << 32)).astype(np.int64)

    def _fragments(self, block: _Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts, n_windows, anchors = find_fragments(
            block.data, block.offsets, self.min_bytes
        )
        has_id = np.asarray(block.doc_ids.is_valid())[block.rows_at(starts)]
        return starts[has_id], n_windows[has_id], self._routed(anchors[has_id])

    def count_anchors(self, rows: pa.Table) -> pa.Table:
        """Count a block's fragments per anchor and send the counts to the anchors' buckets."""
        block = _Block(rows)
        anchors = np.sort(self._fragments(block)[2])
        runs = run_offsets(anchors)
        anchors = anchors[runs[:-1]]
        counts = np.diff(runs).astype(np.int32)
        keys = anchors.astype(np.int32)
        return pack_messages(
            "bucket", anchors >> 32, block=block.number, keys=keys, counts=counts
        )

    def find_shared_anchors(self, messages: pa.Table) -> pa.Table:
        """Send a bucket's repeated anchors back to their blocks, flagging the hot ones."""
        keys = values(messages, "keys")
        codes = pa.array(keys).dictionary_encode().indices.to_numpy()
        totals = np.bincount(codes, values(messages, "counts"))[codes]
        is_shared = totals > 1
        anchors = (
            keys[is_shared].astype(np.int64) & 0xFFFFFFFF
            | messages["bucket"][0].as_py() << 32
        )
        is_hot = totals[is_shared] > self.hot_count
        block_ids = repeat_per_record(messages, "block", "keys")
        return pack_messages("block", block_ids[is_shared], anchors=anchors, hot=is_hot)

    def send_fragments(self, rows: pa.Table, anchor_messages: pa.Table) -> pa.Table:
        """Send a block's fragments with repeated anchors, splitting hot ones into windows."""
        block = _Block(rows)
        starts, n_windows, anchors = self._fragments(block)
        shared_anchors = values(anchor_messages, "anchors")
        is_hot = _is_in(anchors, shared_anchors[values(anchor_messages, "hot")])
        n_parts = np.where(is_hot, n_windows, _is_in(anchors, shared_anchors))
        parent_idx = segment_ids(n_parts)
        starts = concat_ranges(starts, n_parts)
        anchors = anchors[parent_idx]
        is_hot = is_hot[parent_idx]
        n_windows = np.where(is_hot, 1, n_windows[parent_idx])

        salts = splitmix64(np.arange(row_width(self.min_bytes) // 8, dtype=np.uint64))
        messages = []
        for batch in np.array_split(
            np.arange(len(starts)), len(starts) // _FRAGMENT_BATCH_SIZE + 1
        ):
            strings = to_padded_rows(
                block.data, starts[batch], n_windows[batch], self.min_bytes
            )
            window_hashes = splitmix64(strings[is_hot[batch]].view("<u8") ^ salts).sum(
                axis=1
            )
            anchors[batch[is_hot[batch]]] = self._routed(window_hashes)
            messages += self._send(
                block, strings, starts[batch], n_windows[batch], anchors[batch]
            )
        return pa.concat_tables(messages, promote_options="default")

    def _send(
        self,
        block: _Block,
        strings: np.ndarray,
        starts: np.ndarray,
        n_windows: np.ndarray,
        anchors: np.ndarray,
    ) -> Iterator[pa.Table]:
        """Send distinct fragments to their buckets, and matches for duplicates to the block."""
        doc_ids = block.doc_ids.fill_null(0).to_numpy()[block.rows_at(starts)]
        first_idx, codes = _distinct_rows(strings)
        messages = pack_messages(
            "bucket",
            anchors[first_idx] >> 32,
            block=block.number,
            strings=strings[first_idx],
            keys=anchors[first_idx].astype(np.int32),
            doc_ids=doc_ids[first_idx],
            starts=starts[first_idx].astype(np.int32),
        )
        # Compress with zstd because the shuffle codec gains little on short, unrelated strings.
        compressed = [
            pa.compress(part, "zstd", asbytes=True)
            for part in messages["strings"].to_pylist()
        ]
        yield messages.drop_columns("strings").append_column(
            "strings", pa.array(compressed, pa.binary())
        )
        sources = np.where(
            doc_ids > doc_ids[first_idx][codes],
            _EXTERNAL_SOURCE,
            starts[first_idx][codes],
        )
        matches = _pack_matches(starts, n_windows, sources)[sources != starts]
        relay_buckets = np.full(len(matches), block.number % self.buckets)
        yield pack_messages(
            "bucket", relay_buckets, block=block.number, verdicts=matches
        )

    def find_repeats(self, messages: pa.Table) -> pa.Table:
        """Emit matches for a bucket's duplicate windows and forward those found within blocks."""
        relayed = messages.select(["block", "verdicts"]).drop_null()
        fragments = messages.drop_columns("verdicts").drop_null()
        if not fragments.num_rows:
            return relayed
        keys = values(fragments, "keys")
        width = row_width(self.min_bytes)
        decompressed = pa.decompress(
            get_payload(fragments, "strings"), len(keys) * width, "zstd"
        )
        strings = np.frombuffer(decompressed, np.uint8).reshape(-1, width)
        is_duplicate = self._repeated_windows(
            strings, keys, values(fragments, "doc_ids")
        )
        fragment_idx, edges = np.nonzero(
            np.diff(is_duplicate, prepend=False, append=False)
        )
        fragment_idx = fragment_idx[::2]
        run_starts = edges[::2]
        run_ends = edges[1::2]
        starts = values(fragments, "starts")[fragment_idx] + run_starts
        matches = _pack_matches(starts, run_ends - run_starts, _EXTERNAL_SOURCE)
        block_ids = repeat_per_record(fragments, "block", "starts")[fragment_idx]
        return pa.concat_tables(
            [pack_messages("block", block_ids, verdicts=matches), relayed]
        )

    def _repeated_windows(
        self, strings: np.ndarray, keys: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return a mask, per fragment in a bucket, of the windows found in an earlier document."""
        first_idx, codes = _distinct_rows(strings)
        min_doc_ids = _min_id_per_group(codes, doc_ids)
        by_anchor = np.argsort(keys[first_idx], kind="stable")
        sizes = np.diff(run_offsets(keys[first_idx][by_anchor]))
        # Skip anchors with one distinct fragment, which cannot share a window with any other.
        by_anchor = by_anchor[np.repeat(sizes > 1, sizes)]
        sizes = sizes[sizes > 1]
        is_duplicate = np.zeros((len(first_idx), MAX_WINDOWS), bool)
        bounds = lengths_to_offsets(sizes)
        with round_files(self.work_folder) as spill_files:
            for batch in bounded_slices(sizes, _STRINGS_PER_COLLECTION):
                idx = by_anchor[bounds[batch.start] : bounds[batch.stop]]
                is_duplicate[idx] = self._search_collection(
                    strings[first_idx[idx]], min_doc_ids[idx], spill_files
                )
        is_window = strings[:, self.min_bytes - 1 :][:, :MAX_WINDOWS] != PADDING
        return is_duplicate[codes] | is_window & (doc_ids > min_doc_ids[codes])[:, None]

    def _search_collection(
        self, strings: np.ndarray, doc_ids: np.ndarray, spill_files: RoundSpillFiles
    ) -> np.ndarray:
        is_text = strings != PADDING
        offsets = lengths_to_offsets(is_text.sum(axis=1))
        ranks, lcp = sort_suffixes(strings[is_text], offsets, spill_files)

        n_windows = np.diff(offsets) - self.min_bytes + 1
        # Suffixes starting with the same window sort into one contiguous run with LCP >= min_bytes.
        run_ids = np.cumsum(lcp < self.min_bytes)[
            ranks[concat_ranges(offsets[:-1], n_windows)]
        ]
        window_doc_ids = np.repeat(doc_ids, n_windows)
        is_later = window_doc_ids > _min_id_per_group(run_ids, window_doc_ids)[run_ids]
        is_duplicate = np.zeros((len(strings), MAX_WINDOWS), bool)
        is_duplicate[segment_ids(n_windows), concat_ranges(0, n_windows)] = is_later
        return is_duplicate

    def cut(self, rows: pa.Table, messages: pa.Table) -> pa.Table:
        """Merge a block's duplicate windows into spans and remove them from its texts."""
        block = _Block(rows)
        matches = get_payload(messages, "verdicts").view(_MATCH_DTYPE)
        external, local = (
            matches[(matches["source"] == _EXTERNAL_SOURCE) == flag]
            for flag in (True, False)
        )
        is_duplicate = np.zeros(len(block.data), bool)
        is_duplicate[concat_ranges(external["start"], external["windows"])] = True
        source_positions = concat_ranges(local["source"], local["windows"])
        is_duplicate[concat_ranges(local["start"], local["windows"])] = is_duplicate[
            source_positions
        ]

        edges = np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
        starts = edges[::2]
        ends = edges[1::2] + self.min_bytes - 1
        row_idx = block.rows_at(starts)
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (row_idx[1:] != row_idx[:-1])
        starts = starts[is_boundary[:-1]]
        ends = ends[is_boundary[1:]]
        row_idx = row_idx[is_boundary[:-1]]

        span_offsets = np.searchsorted(row_idx, np.arange(len(block.offsets)))
        kept_offsets = block.offsets - lengths_to_offsets(ends - starts)[span_offsets]
        kept_bytes = binary_array(
            np.delete(block.data, concat_ranges(starts, ends - starts)), kept_offsets
        )
        doc_starts = block.offsets[row_idx]
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "n_bytes": np.diff(block.offsets),
                "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
                "kept": kept_bytes.cast(pa.binary()),
            }
        )


def remove_repeated_substrings(
    documents: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = 4 << 20,
    hot_count: int = 20_000,
    work_folder: str | None = None,
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` that also occur in a document with a smaller id.

    Texts are compared as UTF-8 bytes against the original input, and matches never cross documents.
    Each output row has its ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as end-exclusive
    byte offsets, and the ``kept`` bytes. A span boundary may split a multi-byte character.

    Null texts are treated as empty. Rows with the same id are not deduplicated against each other.
    Rows with a null id are left intact and do not affect other rows. Other columns are ignored.
    Texts may have any length, and an empty input returns no rows.

    Args:
        block_bytes: Target bytes of text held by a task at a time. Does not affect the result.
        hot_count: Anchors with more fragments than this are spread across buckets to avoid skew.
            Does not affect the result.
        work_folder: Location of temporary BWT spill files, as a URI that Arrow can open. Defaults
            to the session's shared directory.

    Raises:
        ValueError: if ``min_bytes`` is not between 8 and 200.
    """
    if not 8 <= min_bytes <= 200:
        raise ValueError("min_bytes must be between 8 and 200")
    spark = documents.sparkSession
    texts_df = select_id_and_text(documents)
    total_bytes = texts_df.agg(
        F.zeroifnull(F.sum(F.octet_length("text") + 16))
    ).first()[0]
    n_blocks = max(
        math.ceil(total_bytes / block_bytes), spark.sparkContext.defaultParallelism
    )
    stages = _DedupStages(
        min_bytes, n_blocks, hot_count, work_folder or get_shared_dir(spark)
    )

    def group_by(key: str, df: DataFrame) -> GroupedData:
        # Use one task per block so that the data per task does not grow with the corpus.
        return group_by_task(df, F.col(key), n_blocks)

    blocks = group_by(
        "block",
        texts_df.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), n_blocks)),
    )
    counts_df = blocks.applyInArrow(
        lambda block: stages.count_anchors(block), _COUNT_SCHEMA
    )
    anchors_df = group_by("bucket", counts_df).applyInArrow(
        lambda m: stages.find_shared_anchors(m), _SHARED_ANCHOR_SCHEMA
    )
    fragments_df = blocks.cogroup(group_by("block", anchors_df)).applyInArrow(
        lambda block, messages: stages.send_fragments(block, messages), _FRAGMENT_SCHEMA
    )
    matches_df = group_by("bucket", fragments_df).applyInArrow(
        lambda m: stages.find_repeats(m), _MATCH_SCHEMA
    )
    return blocks.cogroup(group_by("block", matches_df)).applyInArrow(
        lambda block, messages: stages.cut(block, messages), _RESULT_SCHEMA
    )
