"""Detect benchmark contamination in a corpus using approximate substring matching.

An item that allows k edits is split into k + 1 segments, so any match contains at least one segment
unchanged. An Aho-Corasick automaton finds exact hits for all segments in one scan. Most hits are
false positives, so a vectorised prefilter checks each against its neighbouring segments before it
is verified against the full item. By the same pigeonhole argument, some group of g segments has
fewer than g edits, so the prefilter has no false negatives. Both stages use the bit-parallel edit
distance algorithm of Myers (1999).

The corpus is read once, regardless of benchmark size. A benchmark that fits in one block is
broadcast to the scan tasks. A larger one is never collected: the corpus is partitioned into shards,
and each task holds one shard in memory while streaming through the benchmark blocks.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain, groupby, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.llm.arrays import (
    bounded_slices,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from costlens.llm.expressions import unpack_row
from costlens.llm.texts import select_id_and_text, iter_chunks, sanitised_text
from costlens.operators.joins import broadcast_if_small, lookup, union_by_name
from costlens.session import scratch_table, stored

_IRREGULAR_SEPARATOR = r"[^\pL\pN\pM]{2,}|[^\pL\pN\pM ]"
_SEGMENTS_PER_GROUP = 3
_LANE_BITS = 64
_HIT_BATCH_SIZE = 1 << 13
# The prefilter buckets characters into this many classes. Collisions can only lower a distance.
_NUM_CHAR_CLASSES = 64
_ROW_KEY = ["doc_id", "text_hash"]
_LEAK_COLUMNS = [*_ROW_KEY, "item_id", "distance", "item_chars"]
_LEAK_SCHEMA = ", ".join(f"{name} long" for name in _LEAK_COLUMNS)
# Sentinel block ID that sorts documents before benchmark items within a shard.
_DOCUMENT_BLOCK_ID = -1
# Approximate memory overhead per row in a task, excluding the text.
_ROW_BYTES = 80

Lanes = int | np.ndarray
# Row keys and normalised texts for a batch of documents.
TextBatch = tuple[pa.RecordBatch, list[str]]


def normalise(texts: pa.Array) -> list[str]:
    """Lowercase ``texts``, collapse runs of whitespace and punctuation to one space, and trim."""
    collapsed = pc.replace_substring_regex(
        pc.utf8_lower(texts), _IRREGULAR_SEPARATOR, " "
    )
    return pc.utf8_trim(collapsed, " ").to_pylist()


def _edit_distances(
    match_masks: Iterable[Lanes], length: Lanes, last_bit: Lanes
) -> Iterator[Lanes]:
    """Yield the pattern's minimum edit distance to a substring ending at each text position.

    ``match_masks`` has one bitmask of matching pattern positions per text character. Values are
    arbitrary-precision integers for a single pattern, or arrays with one lane per pattern.

    Variables follow the usual notation: ``vp``/``vn`` and ``hp``/``hn`` are the positive/negative
    vertical and horizontal deltas, and ``d0`` marks zero diagonal deltas.
    """
    vp = full_mask = last_bit | (last_bit - 1)
    vn, distance = full_mask ^ full_mask, length
    for eq in match_masks:
        d0 = (((eq & vp) + vp) ^ vp) | eq | vn
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance = distance + (hp & last_bit != 0) - (hn & last_bit != 0)
        hp = hp << 1
        vp = (hn << 1 | ~(d0 | hp)) & full_mask
        vn = hp & d0 & full_mask
        yield distance


def substring_distance(pattern: str, text: str) -> int:
    """Return the minimum Levenshtein distance between ``pattern`` and any substring of ``text``."""
    char_masks = defaultdict(int)
    for position, character in enumerate(pattern):
        char_masks[character] |= 1 << position
    distances = _edit_distances(
        map(char_masks.__getitem__, text), len(pattern), 1 << len(pattern) >> 1
    )
    return min(distances, default=len(pattern))


def _char_classes(text: str) -> np.ndarray:
    return (np.frombuffer(text.encode("utf-32-le"), "<u4") % _NUM_CHAR_CLASSES).astype(
        np.uint8
    )


class _Matcher:
    """Segment index over normalised benchmark items, with lookup tables for verifying hits."""

    def __init__(self, items: list[str], error_rate: float) -> None:
        self.items = items
        self.budgets = [int(len(item) * error_rate) for item in items]
        groups = []
        patterns = []
        postings = defaultdict(list)
        for item_idx, (item, max_edits) in enumerate(zip(items, self.budgets)):
            offsets = [
                len(item) * segment // (max_edits + 1)
                for segment in range(max_edits + 2)
            ]
            num_groups = max(1, (max_edits + 1) // _SEGMENTS_PER_GROUP)
            group_bounds = [
                (max_edits + 1) * group // num_groups for group in range(num_groups + 1)
            ]
            for first, last in pairwise(group_bounds):
                for start, end in pairwise(offsets[first : last + 1]):
                    postings[item[start:end]].append(
                        (len(groups), end - 1 - offsets[first])
                    )
                patterns.append(item[offsets[first] : offsets[last]][:_LANE_BITS])
                groups.append(
                    (item_idx, offsets[first], len(patterns[-1]), last - first - 1)
                )
        self.group_items, self.group_starts, self.lengths, self.slacks = np.array(
            groups
        ).T

        self.bits = np.zeros(len(groups) * _NUM_CHAR_CLASSES, np.uint64)
        mask_offsets = (
            np.repeat(np.arange(len(groups)), self.lengths) * _NUM_CHAR_CLASSES
        )
        positions = concat_ranges(0, self.lengths).astype(np.uint64)
        np.bitwise_or.at(
            self.bits, mask_offsets + _char_classes("".join(patterns)), 1 << positions
        )

        self.uses = np.array(list(chain.from_iterable(postings.values())))
        self.use_offsets = lengths_to_offsets(
            [len(entries) for entries in postings.values()]
        )
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for item_idx, segment in enumerate(postings):
            self.automaton.add_word(segment, item_idx)
        self.automaton.make_automaton()

    def _group_fits(
        self, classes: np.ndarray, groups: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        lengths = self.lengths[groups]
        max_edits = self.slacks[groups]
        mask_offsets = groups * _NUM_CHAR_CLASSES
        window_starts = starts - max_edits
        positions = range((lengths + 2 * max_edits).max())
        match_masks = (
            self.bits.take(mask_offsets + classes.take(window_starts + i, mode="clip"))
            for i in positions
        )
        distances = _edit_distances(
            match_masks, lengths.astype(np.int8), 1 << (lengths - 1).astype(np.uint64)
        )
        return reduce(np.minimum, distances) <= max_edits

    def _candidates(self, texts: list[str]) -> dict[tuple[int, int], set[int]]:
        """Map (text index, item index) to candidate start offsets, assuming no edits before a hit."""
        joined = "\n".join(texts)
        offsets = lengths_to_offsets([len(text) + 1 for text in texts])
        hits = np.fromiter(chain.from_iterable(self.automaton.iter(joined)), np.int32)
        ends, segment_ids = hits[::2], hits[1::2]
        classes = _char_classes(joined)
        counts = np.diff(self.use_offsets)[segment_ids]
        candidates = defaultdict(set)
        for batch in bounded_slices(counts, _HIT_BATCH_SIZE):
            groups, relative_ends = self.uses[
                concat_ranges(self.use_offsets[segment_ids[batch]], counts[batch])
            ].T
            hit_ends = np.repeat(ends[batch], counts[batch])
            passed = self._group_fits(classes, groups, hit_ends - relative_ends)
            groups = groups[passed]
            text_indices = np.searchsorted(offsets, hit_ends[passed], "right") - 1
            starts = (
                (hit_ends - relative_ends)[passed]
                - self.group_starts[groups]
                - offsets[text_indices]
            )
            for text_idx, item_idx, start in np.stack(
                [text_indices, self.group_items[groups], starts], 1
            ).tolist():
                candidates[text_idx, item_idx].add(start)
        return candidates

    def search(self, texts: list[str]) -> Iterator[tuple[int, str, int]]:
        """Yield (text index, item, edit distance) for each match within the item's edit limit."""
        for (text_idx, item_idx), starts in self._candidates(texts).items():
            item, max_edits, regions = self.items[item_idx], self.budgets[item_idx], []
            for start in sorted(starts):
                if not regions or regions[-1][1] < start - max_edits:
                    regions.append([max(start - max_edits, 0), None])
                regions[-1][1] = start + len(item) + max_edits
            distance = min(
                substring_distance(item, texts[text_idx][lo:hi]) for lo, hi in regions
            )
            if distance <= max_edits:
                yield text_idx, item, distance


def _normalise_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[TextBatch]:
    for batch in iter_chunks(batches):
        # take() copies the keys so they do not keep the whole batch in memory.
        yield batch.select(_ROW_KEY).take(np.arange(len(batch))), normalise(
            batch["text"]
        )


def _find_block_leaks(
    block: pa.Table, text_batches: Iterable[TextBatch], error_rate: float
) -> Iterator[pa.RecordBatch]:
    """Yield the matches in ``text_batches`` for one ``block`` of benchmark items."""
    ids_by_item = defaultdict(set)
    for item_id, item in zip(block["item_id"].to_pylist(), normalise(block["text"])):
        if item:
            ids_by_item[item].add(item_id)
    if not ids_by_item:
        return
    matcher = _Matcher(list(ids_by_item), error_rate)
    for keys, texts in text_batches:
        matches = [
            (text_idx, item_id, distance, len(item))
            for text_idx, item, distance in matcher.search(texts)
            for item_id in ids_by_item[item]
        ]
        if matches:
            text_indices, *values = (
                pa.array(column, pa.int64()) for column in zip(*matches)
            )
            yield pa.record_batch(
                [*keys.take(text_indices).columns, *values], _LEAK_COLUMNS
            )


def _search_broadcast(
    documents: DataFrame, block: pa.Table, error_rate: float
) -> DataFrame:
    """Match ``documents`` against a single block of items, broadcast in the task closure."""
    return documents.mapInArrow(
        lambda batches: _find_block_leaks(
            block, _normalise_batches(batches), error_rate
        ),
        _LEAK_SCHEMA,
    )


def _group_by_block(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    runs = (
        batch[start:stop]
        for batch in batches
        for start, stop in pairwise(run_offsets(batch["block"].to_numpy()))
    )
    return groupby(runs, lambda run: run["block"][0].as_py())


def _search_sharded(
    documents: DataFrame, items: DataFrame, error_rate: float, shard_bytes: int
) -> DataFrame:
    """Shard ``documents`` and match each shard against ``items``, one ``block`` at a time."""

    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_batches = []
        for block_id, block_batches in _group_by_block(batches):
            if block_id == _DOCUMENT_BLOCK_ID:
                text_batches = list(_normalise_batches(block_batches))
            elif text_batches:
                yield from _find_block_leaks(
                    pa.Table.from_batches(block_batches), text_batches, error_rate
                )

    # Materialised row IDs spread duplicate rows evenly and keep sharding stable across task retries.
    indexed = documents.withColumn("number", F.monotonically_increasing_id())
    indexed, metrics = scratch_table(
        indexed, size=F.sum(F.octet_length("text") + _ROW_BYTES)
    )
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    num_shards = max(parallelism, math.ceil((metrics["size"] or 0) / shard_bytes))
    shard_id = F.pmod(F.hash("number"), num_shards)
    all_shard_ids = F.sequence(F.lit(0), F.lit(num_shards - 1))
    inputs = (
        indexed.withColumns(
            {"shard": shard_id, "block": F.lit(_DOCUMENT_BLOCK_ID)}
        ).drop("number"),
        items.withColumn("shard", F.explode(all_shard_ids)),
    )
    partitioned = (
        union_by_name(inputs)
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions("block")
    )
    return partitioned.mapInArrow(search_shard, _LEAK_SCHEMA)


def _select_with_row_key(
    documents: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    text_hash = F.xxhash64(sanitised_text()).alias("text_hash")
    return documents.select(F.col("doc_id").cast("long"), text_hash, *extra_columns)


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.1,
    block_chars: int = 1_000_000,
    shard_bytes: int = 128 << 20,
) -> DataFrame:
    """Return one row for each pair of a ``documents`` row and a ``benchmark`` item found in it.

    Both texts go through ``normalise`` before comparison. The result has the document's ``doc_id``
    and ``text_hash``, the ``item_id``, the edit ``distance`` of the best match and ``item_chars``.
    There is no minimum item length; filter on ``item_chars`` to exclude coincidental matches of
    only a word or two.

    Texts may have any length. Nulls are treated as empty, and items that are empty after
    normalisation never match. Documents are processed independently, regardless of ID. Items are
    deduplicated, and other columns are ignored. If either input is empty, so is the result.

    Args:
        error_rate: Allowed edits per item character. Each item's total is rounded down.
        block_chars: Approximate number of item characters that a task indexes at a time.
        shard_bytes: Approximate corpus bytes per task when the items span multiple blocks. Each
            task receives all items. Neither size setting affects the result.

    Raises:
        ValueError: If ``error_rate`` is not in [0, 1).
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be from 0 to below 1")
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitised_text().alias("text")
    )
    total_chars = items.agg(F.zeroifnull(F.sum(F.length("text") + 1))).first()[0]
    num_blocks = max(1, math.ceil(total_chars / block_chars))
    keyed_documents = _select_with_row_key(select_id_and_text(documents), "text")
    if num_blocks == 1:
        return stored(
            _search_broadcast(keyed_documents, items.distinct().toArrow(), error_rate)
        )
    block_id = F.pmod(F.xxhash64("item_id", "text"), num_blocks)
    blocks = (
        items.distinct().withColumn("block", block_id).repartition(num_blocks, "block")
    )
    return stored(_search_sharded(keyed_documents, blocks, error_rate, shard_bytes))


def flag_contaminated(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, ``item_ids`` and ``min_distance``."""
    leak_summary = leaks.groupBy(*_ROW_KEY).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.min("distance").alias("min_distance"),
    )
    return lookup(_select_with_row_key(documents), leak_summary, _ROW_KEY).select(
        "doc_id",
        F.col("min_distance").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        "min_distance",
    )


def drop_contaminated(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the rows of ``documents`` with no match in ``leaks``, preserving all columns."""
    contaminated_keys = broadcast_if_small(leaks.select(*_ROW_KEY).distinct())
    return unpack_row(
        lookup(
            _select_with_row_key(documents, F.struct("*").alias("row")),
            contaminated_keys,
            _ROW_KEY,
            "anti",
        )
    )
