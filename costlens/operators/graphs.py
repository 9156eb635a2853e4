"""Graph algorithms on edge lists with ``source`` and ``target`` columns, one graph per key.

Long paths are traversed in steps of doubling length. Each iteration is materialised, and none
enumerates all node pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.operators.joins import merge_lookup, union_by_name
from costlens.session import scratch_table, stored


def _with_smallest_neighbour(
    edges: DataFrame, keys: Sequence[str], end: str
) -> DataFrame:
    """Add ``smallest``, the minimum lower neighbour of each edge's ``end``, or null if none."""
    min_neighbours = edges.groupBy(*keys, F.col("high").alias(end)).agg(
        F.min("low").alias("smallest")
    )
    return merge_lookup(edges, min_neighbours, [*keys, end])


def _contract(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run one large-star and one small-star step, flagging new edges as ``moved``."""
    low, smallest = F.col("low"), F.col("smallest")
    large_star_edges = _with_smallest_neighbour(edges, keys, "low").select(
        *keys,
        "high",
        F.coalesce(smallest, low).alias("low"),
        smallest.isNotNull().alias("moved"),
    )
    return (
        _with_smallest_neighbour(large_star_edges, keys, "high")
        .select(
            *keys,
            F.when(low == smallest, F.col("high")).otherwise(low).alias("high"),
            smallest.alias("low"),
            (F.col("moved") | (low != smallest)).alias("moved"),
        )
        .groupBy(*keys, "high", "low")
        .agg(F.bool_or("moved").alias("moved"))
    )


def connected_components(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Label each ``node`` with its weakly connected ``component``, identified by its smallest node.

    The smallest node itself is omitted. This is the alternating star algorithm of Kiveris et
    al., "Connected Components in MapReduce and Beyond" (2014).
    """
    oriented = edges.filter(F.col("source") != F.col("target")).select(
        *keys,
        F.greatest("source", "target").alias("high"),
        F.least("source", "target").alias("low"),
    )
    stars, stats = scratch_table(oriented.distinct(), moved=F.count("*"))
    while stats["moved"]:
        stars, stats = scratch_table(_contract(stars, keys), moved=F.count_if("moved"))
    return stars.select(
        *keys, F.col("high").alias("node"), F.col("low").alias("component")
    )


def prune_transitive_edges(
    edges: DataFrame, keys: Sequence[str], seed: int
) -> tuple[DataFrame, int]:
    """Return the distinct ``edges``, minus some implied by two-hop paths, and the number pruned.

    Each node only checks paths through its successor with the highest out-degree, which avoids
    enumerating triangles. That successor must rank lower in a hash order determined by ``seed``.
    This stops edges on a cycle from justifying each other's removal, so reachability is preserved.
    """
    source, target = F.col("source"), F.col("target")
    edges = edges.filter(source != target).select(*keys, source, target).distinct()
    out_degrees = edges.groupBy(*keys, source.alias("target")).agg(
        F.count("*").alias("onward")
    )
    descending_edges = edges.filter(
        F.xxhash64(F.lit(seed), source) > F.xxhash64(F.lit(seed), target)
    )
    via_nodes = (
        merge_lookup(descending_edges, out_degrees, [*keys, "target"], "inner")
        .groupBy(*keys, source)
        .agg(F.max(F.struct("onward", target))["target"].alias("via"))
    )
    second_hops = edges.withColumnRenamed("source", "via").withColumn(
        "is_shortcut", F.lit(True)
    )
    candidates = merge_lookup(edges, via_nodes, [*keys, "source"])
    candidates = merge_lookup(candidates, second_hops, [*keys, "via", "target"])
    candidates, stats = scratch_table(candidates, shortcuts=F.count("is_shortcut"))
    return (
        candidates.filter(F.isnull("is_shortcut")).select(*edges.columns),
        stats["shortcuts"],
    )


def propagate_bitmasks(
    marks: DataFrame, edges: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """For each ``node`` and ``word``, OR together the ``bits`` of all reachable ``marks``.

    A node's own marks are included. In each iteration, a node merges the bitmasks of its successors
    and of its farthest known descendant. That jump doubles in length every iteration (pointer
    jumping), so long paths converge quickly while each node keeps only one row per word.
    """
    edges = stored(
        edges.select(*keys, "source", "target", F.lit(1.0).alias("hops")).distinct()
    )

    def merge_bitmasks(df: DataFrame) -> tuple[DataFrame, int]:
        merged = df.groupBy(*keys, "node", "word")
        merged = merged.agg(F.bit_or("bits").alias("bits"), F.max("jump").alias("jump"))
        merged, stats = scratch_table(merged, bits=F.sum(F.bit_count("bits")))
        return merged, stats["bits"] or 0

    # Each node's jump pointer is stored in a row with a null word.
    jumps = edges.selectExpr(*keys, "source AS node", "struct(hops, target) AS jump")
    (state, bit_count), prev_bit_count = (
        merge_bitmasks(union_by_name([marks, jumps])),
        0,
    )
    while bit_count > prev_bit_count:
        jumps = state.filter(F.col("jump.hops") > 1).selectExpr(
            *keys, "node AS source", "jump.*"
        )
        next_jump = F.col("jump").withField("hops", F.col("jump.hops") + F.col("hops"))
        updates = (
            union_by_name([edges, jumps])
            .join(
                state.withColumnRenamed("node", "target").hint("merge"),
                [*keys, "target"],
            )
            .select(
                *keys,
                F.col("source").alias("node"),
                "word",
                "bits",
                next_jump.alias("jump"),
            )
        )
        prev_bit_count, (state, bit_count) = bit_count, merge_bitmasks(
            union_by_name([state, updates])
        )
    return state.filter(F.col("word").isNotNull()).drop("jump")


def find_nodes_reaching(
    targets: DataFrame, edges: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each ``node`` that is in ``targets`` or has a path to one of them."""
    flags = targets.select(
        *keys, "node", F.lit(0).alias("word"), F.lit(1).alias("bits")
    )
    return propagate_bitmasks(flags, edges, keys).select(*keys, "node")
