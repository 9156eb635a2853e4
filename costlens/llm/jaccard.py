"""Self-join a corpus on the Jaccard similarity of word shingles, using an LSH forest.

1. Compute the LSH labels of each text. Texts with identical shingle sets are exact duplicates, and
   the one with the smallest id is their representative.
2. Truncate the tries at the shortest prefix the search may need, and keep only the representatives
   that share such a subtree with another.
3. Sort these so that likely matches are adjacent, and split them into equal-sized cells. Two cells
   form a candidate pair if they share a subtree, and only the texts involved are compared.
4. Pack the cell pairs into evenly loaded tasks. Each task sorts its part of the tries, shortens the
   prefixes and verifies the candidates.

Each document pair is thus verified in exactly one task, and candidate document pairs are never
materialised as rows. A huge cluster of distinct but similar texts has quadratically many links and
still takes quadratic work, but that work is spread over many small tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.llm.arrays import run_offsets
from costlens.llm.expressions import unpack_row
from costlens.llm.forest import DEPTH, SYMBOL_BITS, LSHForest
from costlens.llm.tasks import group_by_task
from costlens.llm.texts import select_id_and_text, iter_chunks, sanitised_text
from costlens.operators.graphs import connected_components
from costlens.operators.joins import lookup
from costlens.operators.ordered import running_sum, with_ordered_columns
from costlens.session import scratch_table, stored

# A text takes one cell slot (the ``places`` column) per this many bytes, rounded up.
_SLOT_BYTES = 8192
# Approximate limit on the total slots of a task's cell pairs, as a multiple of the cell size.
_CELLS_PER_TASK = 8
_TASKS_PER_CORE = 4

_CELL_PAIR_KEY = ["low", "high"]


def _with_version(documents: DataFrame) -> DataFrame:
    valid_df = select_id_and_text(documents).filter(F.col("doc_id").isNotNull())
    return valid_df.withColumn("version", F.xxhash64("text"))


def _compute_signatures(documents: DataFrame, forest: LSHForest) -> DataFrame:
    """Materialise one row per id with its shingle ``digest`` (null if none) and LSH ``labels``."""

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches):
            shingles = forest.shingles(batch["text"])
            digests = [
                xxhash.xxh3_128_digest(hashes) if len(hashes) else None
                for hashes in shingles
            ]
            hashed = batch.drop_columns("text").append_column(
                "digest", pa.array(digests, "binary")
            )
            yield hashed.append_column(
                "labels", pa.array(list(forest.labels(shingles)))
            )

    sized_df = _with_version(documents).withColumn(
        "places", F.ceil(F.octet_length("text") / _SLOT_BYTES)
    )
    schema = "doc_id long, version long, places long, digest binary, labels array<long>"
    signature = F.min_by(
        F.struct("version", "places", "digest", "labels"), "version"
    ).alias("chosen")
    deduplicated_df = (
        sized_df.mapInArrow(hash_partition, schema).groupBy("doc_id").agg(signature)
    )
    return stored(deduplicated_df.select("doc_id", "chosen.*"))


def _select_representatives(signatures: DataFrame) -> DataFrame:
    first_doc = F.min_by(
        F.struct("doc_id", "version", "places", "labels"), "doc_id"
    ).alias("first")
    representatives = (
        signatures.dropna(subset="digest")
        .groupBy("digest")
        .agg(first_doc, F.count("*").alias("copies"))
    )
    return stored(representatives.select("digest", "copies", "first.*"))


def _shared_subtrees(representatives: DataFrame, forest: LSHForest) -> DataFrame:
    """Return the members of each multi-member ``subtree``, with its smallest id as ``leader``."""
    prefix = F.shiftright("col", SYMBOL_BITS * (DEPTH - forest.min_depth))
    leaves = representatives.select("doc_id", "places", F.posexplode("labels")).select(
        "doc_id", "places", F.xxhash64("pos", prefix).alias("subtree")
    )
    leader = F.when(F.count("*") > 1, F.min("doc_id")).alias("leader")
    leaders = leaves.groupBy("subtree").agg(leader).filter(F.col("leader").isNotNull())
    return stored(lookup(leaves, leaders, ["subtree"], "inner"))


def _assign_bins(
    df: DataFrame, order_by: list[str], capacity: int, bin_col: str
) -> DataFrame:
    """Pack rows sorted by ``order_by`` into bins of ``capacity`` slots, numbered in ``bin_col``.

    Only the last row of a bin can overflow its capacity.
    """
    cumulative_df = with_ordered_columns(
        df, [], order_by, filled=running_sum(F.col("places"))
    )
    return cumulative_df.withColumn(
        bin_col, F.expr(f"(filled - places) div {capacity}")
    ).drop("filled")


def _assign_cells(members: DataFrame, cell_size: int) -> DataFrame:
    """Assign each member a ``cell``, keeping each ``family`` (its leader's leader) contiguous."""
    leaders = stored(
        members.groupBy("doc_id", "places").agg(F.min("leader").alias("leader"))
    )
    leaders = lookup(
        leaders,
        leaders.select("doc_id", "leader").toDF("leader", "family"),
        ["leader"],
        "inner",
    )
    cells = _assign_bins(leaders, ["family", "doc_id"], cell_size, "cell")
    return cells.select("doc_id", "places", "cell")


def _candidate_cell_pairs(members: DataFrame, cell_size: int) -> DataFrame:
    """Return each ``doc_id`` with its ``cell`` and every ``other`` cell it shares a subtree with.

    A subtree's cells are shuffled as 64-bit bitmaps, and exploded only after merging all trees.
    """
    member_cells = stored(
        members.select("subtree", "doc_id").join(
            _assign_cells(members, cell_size), "doc_id"
        )
    )
    cell_bitmaps = member_cells.groupBy(
        "subtree", F.expr("cell - cell % 64").alias("first")
    ).agg(F.expr("bit_or(shiftleft(1L, int(cell % 64)))").alias("cells"))
    set_bits = F.filter(
        F.sequence(F.lit(0), F.lit(63)), lambda bit: F.getbit("cells", bit) == 1
    )
    return (
        lookup(member_cells, cell_bitmaps, ["subtree"], "inner")
        .groupBy("doc_id", "places", "cell", "first")
        .agg(F.bit_or("cells").alias("cells"))
        .withColumn("bit", F.explode(set_bits))
        .select(
            "doc_id", "places", "cell", (F.col("first") + F.col("bit")).alias("other")
        )
    )


def _assign_tasks(candidates: DataFrame, cell_size: int) -> tuple[DataFrame, int]:
    """Return ``candidates`` with the ``task`` of each cell pair, and the number of tasks."""
    pair_key = {"low": F.least("cell", "other"), "high": F.greatest("cell", "other")}
    candidates, metrics = scratch_table(
        candidates.withColumns(pair_key), places=F.sum("places")
    )
    total_slots = metrics["places"] or 1
    cores = candidates.sparkSession.sparkContext.defaultParallelism
    # The largest cell pair is two full cells, so a smaller capacity would skew the tasks.
    capacity = min(
        max(total_slots // (_TASKS_PER_CORE * cores), 2 * cell_size),
        _CELLS_PER_TASK * cell_size,
    )
    cell_pairs = candidates.groupBy(*_CELL_PAIR_KEY).agg(
        F.sum("places").alias("places")
    )
    cell_pairs = stored(
        _assign_bins(cell_pairs, _CELL_PAIR_KEY, capacity, "task").drop("places")
    )
    return candidates.join(cell_pairs, _CELL_PAIR_KEY).drop("places"), math.ceil(
        total_slots / capacity
    )


def _connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(num_nodes)
    while (roots[left] != roots[right]).any():
        low = np.minimum(roots[left], roots[right])
        high = np.maximum(roots[left], roots[right])
        np.minimum.at(roots, high, low)
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _to_pairs(
    met: pa.Table, left: np.ndarray, right: np.ndarray, jaccard: np.ndarray
) -> pa.Table:
    ids = met["doc_id"].to_numpy()
    return pa.table({"left_id": ids[left], "right_id": ids[right], "jaccard": jaccard})


def _to_star_edges(
    met: pa.Table, left: np.ndarray, right: np.ndarray, _: np.ndarray
) -> pa.Table:
    """Return one row per linked text with its component ``root`` and linked document count."""
    ids = met["doc_id"].to_numpy()
    copies = met["copies"].to_numpy()
    link_counts = np.zeros(len(ids), np.int64)
    np.add.at(link_counts, np.append(left, right), copies[np.append(right, left)])
    roots = ids[_connected_components(len(ids), left, right)]
    return pa.table({"doc_id": ids, "root": roots, "reached": link_counts}).filter(
        link_counts > 0
    )


@dataclass(frozen=True)
class JaccardJoin:
    """A similarity self-join of documents, exposed as ``pairs`` and ``copies``, or as ``classes``.

    Words are split on whitespace. A text with fewer words than a shingle forms a single shingle; a
    null or blank text has no shingles and no links. Rows with a null id are dropped. Rows that
    share an id count as one document, using the text with the smallest hash. Other columns are
    ignored. Texts may have any length, and an empty table has no links and no classes.
    """

    forest: LSHForest
    signed: DataFrame
    sets: DataFrame
    attending: DataFrame
    tasks: int

    @classmethod
    def of(
        cls, documents: DataFrame, forest: LSHForest = LSHForest(), cell_size: int = 256
    ) -> JaccardJoin:
        """Compute signatures and plan the comparison of cells of at most ``cell_size`` texts."""
        signatures = _compute_signatures(documents, forest)
        representatives = _select_representatives(signatures)
        candidates = _candidate_cell_pairs(
            _shared_subtrees(representatives, forest), cell_size
        )
        candidates, num_tasks = _assign_tasks(candidates, cell_size)
        versioned_candidates = candidates.join(
            representatives.select("doc_id", "version", "copies"), "doc_id"
        )
        candidate_texts = versioned_candidates.join(
            _with_version(documents), ["doc_id", "version"]
        )
        return cls(forest, signatures, representatives, candidate_texts, num_tasks)

    def _meet(self, format_links: Callable[..., pa.Table], schema: str) -> DataFrame:
        forest = self.forest

        def compare_cell_pair(met: pa.Table) -> pa.Table:
            met = met.take(np.unique(met["doc_id"], return_index=True)[1])
            pair_mask = met["other"].to_numpy()[:, None] == met["cell"].to_numpy()
            return format_links(
                met,
                *forest.links(forest.shingles(met["text"].combine_chunks()), pair_mask),
            )

        def process_task(task: pa.Table) -> pa.Table:
            task = task.sort_by([(name, "ascending") for name in _CELL_PAIR_KEY])
            offsets = np.union1d(
                *(run_offsets(task[name].to_numpy()) for name in _CELL_PAIR_KEY)
            )
            return pa.concat_tables(
                compare_cell_pair(task[start:stop]) for start, stop in pairwise(offsets)
            )

        tasks = group_by_task(self.attending, F.col("task"), self.tasks)
        return tasks.applyInArrow(process_task, schema)

    def pairs(self) -> DataFrame:
        """Return linked representatives as ``left_id``, a larger ``right_id``, and ``jaccard``."""
        return self._meet(_to_pairs, "left_id long, right_id long, jaccard double")

    def copies(self) -> DataFrame:
        """Return each ``doc_id``, its ``representative``, and its group's size as ``copies``."""
        representatives = self.sets.select(
            "digest", F.col("doc_id").alias("first"), "copies"
        )
        return lookup(
            self.signed.select("doc_id", "digest"), representatives, ["digest"]
        ).select(
            "doc_id",
            F.coalesce("first", "doc_id").alias("representative"),
            F.coalesce("copies", F.lit(1)).alias("copies"),
        )

    def classes(self) -> DataFrame:
        """Return each ``doc_id`` with its ``class_id`` and ``n_links``.

        A class is a connected component of linked documents, identified by its smallest id.
        ``n_links`` counts the other documents at or above the threshold, exact duplicates included.
        """
        star_edges = self._meet(_to_star_edges, "doc_id long, root long, reached long")
        star_edges = stored(star_edges.toDF("source", "target", "reached"))
        link_counts = star_edges.groupBy(F.col("source").alias("node")).agg(
            F.sum("reached").alias("reached")
        )
        components = link_counts.join(
            connected_components(star_edges, []), "node", "left"
        )
        components = components.withColumnRenamed("node", "representative")
        return lookup(self.copies(), components, ["representative"]).select(
            "doc_id",
            F.coalesce("component", "representative").alias("class_id"),
            (F.col("copies") - 1 + F.zeroifnull("reached")).alias("n_links"),
        )


def drop_near_duplicates(
    documents: DataFrame, forest: LSHForest = LSHForest()
) -> DataFrame:
    """Keep one row, with all its columns, for the smallest id in each ``JaccardJoin`` class.

    Rows with a null id cannot be linked, so they are deduplicated by text instead.
    """
    duplicates = (
        JaccardJoin.of(documents, forest)
        .classes()
        .filter(F.col("doc_id") != F.col("class_id"))
    )
    doc_id = F.col("doc_id").cast("long")
    join_keys = {
        "key": F.coalesce(doc_id, F.xxhash64(sanitised_text())),
        "named": doc_id.isNotNull(),
    }
    keyed_df = documents.select(
        F.struct("*").alias("row"), *(join_keys[name].alias(name) for name in join_keys)
    )
    duplicate_keys = duplicates.select(
        doc_id.alias("key"), join_keys["named"].alias("named")
    )
    return unpack_row(
        keyed_df.join(duplicate_keys, list(join_keys), "anti").dropDuplicates(
            list(join_keys)
        )
    )
