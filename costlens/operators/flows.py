"""Reachability totals and flow propagation over a graph, without enumerating paths.

Both operators contract the graph by repeatedly removing an independent set of nodes and rewiring
the edges around them. Chains, cycles, trees and stars shrink by a constant fraction per iteration.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.functions.numbers import sum_columns
from costlens.operators.graphs import propagate_bitmasks, prune_transitive_edges
from costlens.operators.joins import merge_lookup, union_by_name
from costlens.operators.ordered import chunked_row_number, with_ordered_columns
from costlens.session import scratch_table, stored

_SUM_COLUMNS = ("nodes", "weight")
_WORD_BITS = 64


def _join_node_attributes(
    df: DataFrame,
    nodes: DataFrame,
    keys: Sequence[str],
    end: str,
    name: str,
    *columns: str,
) -> DataFrame:
    """Add a struct column ``name`` holding the ``columns`` of the node referenced by ``end``."""
    attributes = nodes.select(
        *keys, F.col("node").alias(end), F.struct(*columns).alias(name)
    )
    return merge_lookup(df, attributes, [*keys, end])


def _summarise_nodes(
    nodes: DataFrame, edges: DataFrame, keys: Sequence[str], seed: int
) -> DataFrame:
    """Return each node's sums, neighbours and contraction flags.

    ``is_plain`` marks nodes with at most one predecessor and one successor. ``goes`` marks those
    selected for removal.
    """
    source, target = F.col("source"), F.col("target")
    endpoints = [edges.withColumnRenamed(end, "node") for end in ("source", "target")]
    is_contractible = F.min(source).eqNullSafe(F.max(source)) & F.min(
        target
    ).eqNullSafe(F.max(target))

    def outranks(neighbour: Column) -> Column:
        node_hash, neighbour_hash = (
            F.xxhash64(node, F.lit(seed)) for node in ("node", neighbour)
        )
        return neighbour.isNull() | (node_hash > neighbour_hash)

    return (
        union_by_name([nodes, *endpoints])
        .groupBy(*keys, "node")
        .agg(
            *sum_columns(*_SUM_COLUMNS),
            F.min(source).alias("source"),
            F.min(target).alias("target"),
            is_contractible.alias("is_plain"),
        )
        .withColumn("goes", F.col("is_plain") & outranks(source) & outranks(target))
    )


def _bypass_removed_nodes(
    edges: DataFrame, removed: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop the edges of ``removed`` nodes and connect their neighbours directly."""
    for end in ("source", "target"):
        removed_keys = removed.select(*keys, F.col("node").alias(end))
        edges = merge_lookup(edges, removed_keys, [*keys, end], "anti")
    return union_by_name(
        [edges, removed.select(*edges.columns).filter("source <> target")]
    )


def _hash_successor_sets(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each ``source`` with its ``kind``, a 128-bit hash of its successor set."""
    hashes = (
        F.xxhash64(F.lit(seed), "target").cast("decimal(19, 0)") for seed in range(2)
    )
    return edges.groupBy(*keys, "source").agg(
        F.concat_ws(" ", *map(F.sum, hashes)).alias("kind")
    )


def _core_totals(nodes: DataFrame, edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum over each node's reachable set, using bitmaps with one bit per node.

    Nodes with the same successor set (``kind``) reach the same nodes and share a bitmap, so any
    number of tables connected to the same hubs cost as much as one.
    """
    edges = edges.distinct()
    node_index = F.col("place")
    successor_hashes = _hash_successor_sets(edges, keys).withColumnRenamed(
        "source", "node"
    )
    nodes = merge_lookup(
        nodes.select(*keys, "node", *_SUM_COLUMNS), successor_hashes, [*keys, "node"]
    )
    nodes = with_ordered_columns(
        nodes, keys, ["kind", "node"], place=chunked_row_number()
    )
    word = F.floor(node_index / _WORD_BITS)
    bit = (node_index % _WORD_BITS).cast("int")
    nodes = stored(nodes.withColumns({"word": word, "bit": bit}))

    indexed_edges = _join_node_attributes(
        edges, nodes, keys, "source", "before", "kind"
    )
    indexed_edges = _join_node_attributes(
        indexed_edges, nodes, keys, "target", "after", "kind", "word", "bit"
    )
    indexed_edges = stored(
        indexed_edges.selectExpr(*keys, "before.kind AS node", "after.*").distinct()
    )
    successor_masks = indexed_edges.selectExpr(
        *keys, "node", "word", "shiftleft(1L, bit) AS bits"
    )
    kind_edges = indexed_edges.dropna(subset="kind").selectExpr(
        *keys, "node AS source", "kind AS target"
    )
    bitmaps = propagate_bitmasks(successor_masks, kind_edges, keys).withColumnRenamed(
        "node", "kind"
    )

    members = F.collect_list(F.struct("bit", *_SUM_COLUMNS)).alias("members")
    is_reachable = F.getbit("bits", "bit").eqNullSafe(1)
    totals_by_kind = (
        merge_lookup(
            bitmaps, nodes.groupBy(*keys, "word").agg(members), [*keys, "word"]
        )
        .select(*keys, "kind", "bits", F.inline("members"))
        .filter(is_reachable)
        .groupBy(*keys, "kind")
        .agg(*sum_columns(*_SUM_COLUMNS))
    )
    descendant_totals = nodes.select(*keys, "node", "kind").join(
        totals_by_kind.hint("merge"), [*keys, "kind"]
    )
    # A node on a cycle is already in its own reachable set, so avoid counting it twice.
    self_totals = merge_lookup(nodes, bitmaps, [*keys, "kind", "word"]).filter(
        ~is_reachable
    )
    return (
        union_by_name([self_totals, descendant_totals])
        .groupBy(*keys, "node")
        .agg(*sum_columns(*_SUM_COLUMNS))
    )


def _restore_removed_nodes(
    removed: DataFrame, totals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute totals for the ``removed`` nodes from their neighbours' known ``totals``."""
    for end, name in (("source", "before"), ("target", "after")):
        removed = _join_node_attributes(removed, totals, keys, end, name, *_SUM_COLUMNS)
    # The predecessor reaches every node the successor does, so equal counts imply a cycle.
    on_cycle = F.col("before.nodes") == F.col("after.nodes")
    downstream = {name: F.zeroifnull(F.col(f"after.{name}")) for name in _SUM_COLUMNS}
    sums = (
        F.when(on_cycle, downstream[n]).otherwise(downstream[n] + F.col(n)).alias(n)
        for n in _SUM_COLUMNS
    )
    return removed.select(*keys, "node", *sums)


def compute_reachable_totals(
    weights: DataFrame, edges: DataFrame, keys: Sequence[str], spare_nodes: int = 2048
) -> DataFrame:
    """For each ``node``, count the reachable ``nodes``, itself included, and sum their ``weight``.

    A node with at most one predecessor and one successor is removed and its weight is added to its
    predecessor, which leaves all other totals unchanged. When most nodes have a higher degree,
    transitive edges are also pruned, so a chain whose nodes all point to shared nodes can contract.
    The remaining core, where paths both branch and merge, is summed using bitmaps. The removed
    nodes are then restored in reverse order.

    Args:
        weights: The ``weight`` of each node. Missing nodes have weight 0.
        edges: Directed edges from ``source`` to ``target``.
        spare_nodes: Node count at or below which further iterations are not worthwhile and the
            nodes stay in the core. Does not affect the result.
    """
    edges = stored(
        edges.filter("source <> target").select(*keys, "source", "target").distinct()
    )
    endpoints = edges.select(
        *keys, F.explode(F.array("source", "target")).alias("node")
    )
    nodes = (
        union_by_name([weights, endpoints])
        .groupBy(*keys, "node")
        .agg(*sum_columns("weight"))
    )
    nodes = nodes.withColumn("nodes", F.lit(1))
    removed_batches = []
    num_pruned = math.inf
    count_exprs = {
        "plain": F.count_if("is_plain"),
        "forked": F.count_if(~F.col("is_plain")),
    }
    for seed in count():
        nodes, stats = scratch_table(
            _summarise_nodes(nodes, edges, keys, seed), **count_exprs
        )
        should_prune = stats["forked"] > max(stats["plain"], spare_nodes)
        if stats["plain"] + (num_pruned if should_prune else 0) <= spare_nodes:
            break
        removed_batches.append(removed := nodes.filter("goes"))
        edges = stored(_bypass_removed_nodes(edges, removed, keys))
        if should_prune:
            edges, num_pruned = prune_transitive_edges(edges, keys, seed)
        merged_node = F.when(F.col("goes"), F.col("source")).otherwise(F.col("node"))
        nodes = nodes.select(*keys, merged_node.alias("node"), *_SUM_COLUMNS).filter(
            F.col("node").isNotNull()
        )

    totals = stored(_core_totals(nodes, edges, keys))
    for removed in reversed(removed_batches):
        totals = union_by_name(
            [totals, stored(_restore_removed_nodes(removed, totals, keys))]
        )
    return totals


def _select_nodes_to_eliminate(
    flows: DataFrame, keys: Sequence[str], seed: int
) -> DataFrame:
    """Return nodes whose removal adds fewer edges than any neighbour's, with their ``outflow``."""
    endpoints = [
        flows.select(
            *keys, F.col("source").alias("node"), F.col("amount").alias("outflow")
        ),
        flows.select(
            *keys, F.col("target").alias("node"), F.col("amount").alias("inflow")
        ),
    ]
    rank = F.struct(
        F.count("inflow") * F.count("outflow"), F.xxhash64("node", F.lit(seed)), "node"
    )
    nodes = union_by_name(endpoints).dropna(subset="node").groupBy(*keys, "node")
    nodes = stored(nodes.agg(rank.alias("rank"), *sum_columns("outflow")))
    edges = flows.filter("source <> target")
    for end, name in (("source", "before"), ("target", "after")):
        edges = _join_node_attributes(edges, nodes, keys, end, name, "rank")
    costlier_node = F.when(F.col("before") > F.col("after"), F.col("source")).otherwise(
        F.col("target")
    )
    retained_nodes = edges.select(*keys, costlier_node.alias("node")).distinct()
    return nodes.join(retained_nodes.hint("merge"), [*keys, "node"], "anti")


def propagate_flows(flows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the ``amount`` reaching each ``outlet`` when every node forwards all its inflow.

    A row with a null ``source`` injects its ``amount`` into its ``target``. Each node splits its
    inflow across its outgoing edges in proportion to their amounts. A row with a null target leads
    to its ``outlet``, and every node must have a path to one. Cycles are resolved exactly.
    """
    source = F.col("source")
    target = F.col("target")
    amount = F.col("amount")
    is_pending = source.isNull() & target.isNotNull()
    for seed in count():
        # Flow returning to a node is split like any other inflow, so self-loops can be dropped.
        merged = flows.filter(~F.coalesce(source == target, F.lit(False)))
        merged = merged.groupBy(*keys, source, target, "outlet").agg(
            *sum_columns("amount")
        )
        flows, stats = scratch_table(merged, pending=F.count_if(is_pending))
        if not stats["pending"]:
            return flows.filter(source.isNull()).select(*keys, "outlet", amount)

        removed = _select_nodes_to_eliminate(flows, keys, seed)
        flagged = stored(
            _join_node_attributes(flows, removed, keys, "source", "gone", "outflow")
        )
        outgoing = flagged.filter(F.col("gone").isNotNull()).withColumnRenamed(
            "source", "node"
        )
        outgoing = outgoing.withColumn("share", amount / F.col("gone.outflow"))
        retained = flagged.filter(F.isnull("gone"))
        joined = _join_node_attributes(
            retained, outgoing, keys, "target", "next", "target", "outlet", "share"
        )
        hop = F.coalesce("next", F.struct(target, "outlet", F.lit(1.0).alias("share")))
        flows = joined.withColumns(
            {
                "target": hop["target"],
                "outlet": hop["outlet"],
                "amount": amount * hop["share"],
            }
        )
