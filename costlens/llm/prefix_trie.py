"""A prefix trie over conversation turns, built from vertical bitmaps.

Conversations with a common prefix can share the computation for it, in training and in a cache.
The trie shows which prefixes are shared, and how much reusing them would save.

Turns are hashed to digests during the scan. Conversations are then range-partitioned by id into
small shards, so a hot prefix is spread over all of them. Each shard builds an inverted index from
(position, turn) to a bitset of conversations, and traverses its trie depth first: a child's members
are the parent's bitset ANDed with a posting. The shards' partial nodes are aggregated by path
digest. The number of shuffles does not depend on the depth.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from costlens.llm.expressions import unpack_row
from costlens.operators.joins import lookup, union_by_name
from costlens.session import scratch_table, stored

_DIGEST_BYTES = 16
_ROOT = bytes(_DIGEST_BYTES)
_TURNS_PER_TASK = 1 << 20
_BATCH_ROWS = 10_000

_PARTIAL_NODE_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "place": pa.int32(),
        "parent_place": pa.int32(),
        "node": pa.binary(),
        "depth": pa.int64(),
        "chars": pa.int64(),
        "first_id": pa.int64(),
        "members": pa.int64(),
        "ends": pa.list_(pa.int64()),
    }
)
_SUM_COLUMNS = ("n_children", "n_leaves", "saved_tokens")
_SUBTREE_SCHEMA = pa.schema(
    {"node": pa.binary()}
    | dict.fromkeys(
        ("conv_id", "depth", "parent_conv_id", "n_convs", *_SUM_COLUMNS), pa.int64()
    )
)
_END_DIGEST_SCHEMA = pa.schema({"node": pa.binary(), "ends_sha256": pa.string()})

# A conversation's id, and the digest and text length of each of its turns.
Conversation = tuple[int, list[tuple[bytes, int]]]


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        columns = (
            column.to_numpy(zero_copy_only=False).tolist() for column in batch.columns
        )
        yield from zip(*columns)


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _BATCH_ROWS)):
        yield pa.record_batch(list(map(list, zip(*chunk))), schema)


def _shards(turns: Iterable[tuple], shard_turns: int) -> Iterator[list[Conversation]]:
    """Group sorted ``turns`` into shards of whole conversations, flushing at ``shard_turns``."""
    shard, size = [], 0
    for conv_id, rows in groupby(turns, itemgetter(0)):
        conv_turns = [
            (digest, chars) for _, digest, chars in rows if digest is not None
        ]
        shard.append((conv_id, conv_turns))
        size += len(conv_turns) or 1
        if size >= shard_turns:
            yield shard
            shard, size = [], 0
    if shard:
        yield shard


def _lowest_bit(bitset: int) -> int:
    return (bitset & -bitset).bit_length() - 1


def _iter_set_bits(bitset: int) -> Iterator[int]:
    while bitset:
        yield _lowest_bit(bitset)
        bitset &= bitset - 1


def _traverse_shard(shard: list[Conversation]) -> Iterator[tuple]:
    """Yield a partial node for each trie node with members in the shard, in pre-order."""
    ids, turns = zip(*shard)
    postings = defaultdict(int)
    ending_at = defaultdict(int)
    for index, conv_turns in enumerate(turns):
        bit = 1 << index
        ending_at[len(conv_turns)] |= bit
        for position_and_turn in enumerate(conv_turns):
            postings[position_and_turn] |= bit

    stack = [(None, _ROOT, 0, 0, (1 << len(shard)) - 1)]
    node_index = 0
    while stack:
        parent, node, depth, chars, members = stack.pop()
        ending_members = members & ending_at[depth]
        first_id = ids[_lowest_bit(members)]
        ending_ids = [ids[index] for index in _iter_set_bits(ending_members)]
        yield ids[
            0
        ], node_index, parent, node, depth, chars, first_id, members.bit_count(), ending_ids

        # The next turn of any member not yet assigned to a child gives a non-empty intersection.
        unassigned = members ^ ending_members
        while unassigned:
            digest, chars = turn = turns[_lowest_bit(unassigned)][depth]
            child_members = members & postings[depth, turn]
            path_digest = hashlib.blake2b(
                node + digest, digest_size=_DIGEST_BYTES
            ).digest()
            stack.append((node_index, path_digest, depth + 1, chars, child_members))
            unassigned ^= child_members
        node_index += 1


def _sum_subtrees(shard: pa.Table) -> pa.Table:
    """Roll up the counts of the nodes owned by one shard into their ancestors."""
    shard = shard.sort_by("place")
    parents = shard["parent_place"].fill_null(0).to_numpy().tolist()
    is_owned = shard["is_owned"]
    leaf_counts, saved_tokens = (
        shard[name].to_numpy().tolist() for name in ("n_leaves", "saved_tokens")
    )
    child_counts = [0] * len(parents)
    is_owned = is_owned.to_numpy().tolist()
    for node_index in range(len(parents) - 1, 0, -1):
        parent = parents[node_index]
        child_counts[parent] += is_owned[node_index]
        leaf_counts[parent] += leaf_counts[node_index]
        saved_tokens[parent] += saved_tokens[node_index]
    parent_ids = shard["conv_id"].take(shard["parent_place"])
    key_columns = (
        shard["node"],
        shard["conv_id"],
        shard["depth"],
        parent_ids,
        shard["n_convs"],
    )
    return pa.table(
        [*key_columns, child_counts, leaf_counts, saved_tokens], schema=_SUBTREE_SCHEMA
    )


def _digest_ends(partial_nodes: Iterable[tuple]) -> Iterator[tuple]:
    for node, rows in groupby(partial_nodes, itemgetter(0)):
        digest, separator = hashlib.sha256(), ""
        for _, joined_ids in rows:
            digest.update(f"{separator}{joined_ids}".encode())
            separator = ","
        yield node, digest.hexdigest()


def _string_or_empty(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one node per distinct prefix of turns, rooted at the empty prefix.

    A node's members are the conversations that start with its prefix. It is identified by ``node``,
    a 128-bit digest of the prefix that is deterministic across runs.

    Attributes:
        parts: One row per shard and node, with the count of ``members`` in the shard, their
            smallest id (``first_id``), and the ascending ids of those ending there (``ends``).
    """

    parts: DataFrame

    @classmethod
    def of(
        cls,
        turns: DataFrame,
        conversations: DataFrame | None = None,
        shard_turns: int = 1 << 14,
    ) -> PrefixTrie:
        """Build the trie of ``turns``, which have a ``conv_id``, ``turn``, ``role`` and ``text``.

        Turns are equal if their role and text match, treating null as empty; texts may have any
        length. Turns are ordered by ``turn``, nulls first, with ties broken by digest. A duplicate
        row counts as another turn. Rows with a null ``conv_id`` and all other columns are ignored.
        If there are no conversations, the trie has no nodes.

        Args:
            conversations: The ``conv_id`` of conversations to include even if they have no turns.
            shard_turns: Target turns per shard. A shard ends with the conversation that reaches
                this count. It does not affect the results.
        """
        role = _string_or_empty("role")
        text = _string_or_empty("text")
        conv_id = F.col("conv_id").cast("long")
        encoded_turn = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
        digest = F.unhex(F.left(F.sha2(encoded_turn, 256), F.lit(2 * _DIGEST_BYTES)))
        hashed_df = turns.select(
            conv_id, "turn", digest.alias("digest"), F.length(text).alias("chars")
        )
        if conversations is not None:
            hashed_df = union_by_name(
                [hashed_df, conversations.select(conv_id, F.lit(0).alias("chars"))]
            )
        # Materialise so that sampling for range partitioning does not rescan the texts.
        hashed_df, metrics = scratch_table(
            hashed_df.dropna(subset="conv_id"), turns=F.count("*")
        )

        def traverse_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard in _shards(_iter_rows(batches), shard_turns):
                yield from _to_record_batches(
                    _traverse_shard(shard), _PARTIAL_NODE_SCHEMA
                )

        cores = turns.sparkSession.sparkContext.defaultParallelism
        partial_nodes = (
            hashed_df.repartitionByRange(
                max(cores, metrics["turns"] // _TURNS_PER_TASK), "conv_id"
            )
            .sortWithinPartitions("conv_id", "turn", "digest")
            .drop("turn")
            .mapInArrow(traverse_partition, from_arrow_schema(_PARTIAL_NODE_SCHEMA))
        )
        return cls(stored(partial_nodes))

    def nodes(self) -> DataFrame:
        """Return one row per ``node``. Subtree totals include the node itself.

        The columns are ``conv_id``, the smallest member id; ``depth``; ``parent_conv_id``, the
        parent's smallest member id, null for the root; ``n_convs``, the member count;
        ``n_children``; ``n_leaves``, the subtree's leaf count; and ``saved_tokens``, the code
        points saved in the subtree if all members of a node share one copy of its last text.
        """
        node_totals = self.parts.groupBy("node").agg(
            F.min("first_id").alias("conv_id"),
            F.sum("members").alias("n_convs"),
            F.sum(F.size("ends")).alias("n_ends"),
        )
        # A node is owned by the shard of its smallest member, which also has all its ancestors.
        is_owned = F.col("first_id") == F.col("conv_id")
        member_count = F.col("n_convs")
        contributions = lookup(
            self.parts.drop("ends", "members"), node_totals, ["node"], "inner"
        ).withColumns(
            {
                "is_owned": is_owned,
                "n_leaves": (is_owned & (F.col("n_ends") == member_count)).cast("long"),
                "saved_tokens": is_owned.cast("long")
                * (member_count - 1)
                * F.col("chars"),
            }
        )
        return (
            contributions.drop("chars", "first_id", "n_ends")
            .groupBy("shard")
            .applyInArrow(_sum_subtrees, from_arrow_schema(_SUBTREE_SCHEMA))
            .groupBy(
                *(name for name in _SUBTREE_SCHEMA.names if name not in _SUM_COLUMNS)
            )
            .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
        )

    def ends(self) -> DataFrame:
        """Return each ``conv_id`` with its terminal ``node``, which its exact duplicates share."""
        return self.parts.select(F.explode("ends").alias("conv_id"), "node")

    def leaves(self) -> DataFrame:
        """Return each leaf ``node`` with its smallest member, ``conv_id``, and its ``n_convs``."""
        node_totals = self.parts.groupBy("node").agg(
            F.min("first_id").alias("conv_id"),
            F.sum("members").alias("n_convs"),
            F.bool_and(F.size("ends") == F.col("members")).alias("is_leaf"),
        )
        return node_totals.where("is_leaf").drop("is_leaf")

    def end_digests(self) -> DataFrame:
        """Return each terminal ``node`` with ``ends_sha256``, the SHA-256 of the ids ending there.

        The ids are ascending and comma-separated. Shards are id ranges, so their lists are hashed
        incrementally, and the full list for a heavily duplicated conversation is never in memory.
        """

        def hash_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _to_record_batches(
                _digest_ends(_iter_rows(batches)), _END_DIGEST_SCHEMA
            )

        return (
            self.parts.where(F.size("ends") > 0)
            .repartition("node")
            .sortWithinPartitions("node", "shard")
            .select(
                "node",
                F.array_join(F.col("ends").cast("array<string>"), ",").alias("listed"),
            )
            .mapInArrow(hash_partition, from_arrow_schema(_END_DIGEST_SCHEMA))
        )


def drop_prefix_duplicates(turns: DataFrame) -> DataFrame:
    """Keep the ``turns``, with all their columns, of one conversation per trie leaf.

    A conversation is dropped if it is a strict prefix of another, or a duplicate of one with a
    smaller id. The remaining conversations produce the same trie nodes. Turns are compared as in
    :meth:`PrefixTrie.of`. Rows with a null ``conv_id`` are kept; an empty table returns no rows.
    """
    retained_ids = (
        PrefixTrie.of(turns).leaves().select("conv_id", F.lit(True).alias("is_kept"))
    )
    keyed_df = turns.select(F.col("conv_id").cast("long"), F.struct("*").alias("row"))
    return unpack_row(
        lookup(keyed_df, retained_ids, ["conv_id"]).where(
            F.col("is_kept") | F.isnull("conv_id")
        )
    )
