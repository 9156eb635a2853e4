"""Test the generic operators against brute-force results on inputs with skewed keys."""

import math
import random
import statistics
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from costlens.functions.times import HOUR_MS, MINUTE_MS
from costlens.operators import flows, graphs, ordered
from costlens.operators.bounded import collect_bounded, small_table
from costlens.operators.graphs import (
    connected_components,
    propagate_bitmasks,
    prune_transitive_edges,
)
from costlens.operators.intervals import (
    as_intervals,
    concurrency,
    coverage,
    split_by_hour,
)
from costlens.operators.joins import broadcast_if_small, lookup
from costlens.operators.quantiles import median, percentile, ranked_values
from costlens.operators.ranking import top_rows
from costlens.operators.series import fill_gaps, fill_nulls
from costlens.sources.schemas import LONG, build_schema
from tests.comparing import assert_rows, assert_tables_equal, physical_plan, records


def make_long_df(spark, columns, rows):
    return small_table(
        spark, rows, build_schema(**dict.fromkeys(columns.split(), LONG))
    )


def compute_hop_distances(start, edges):
    hops, frontier = {start: 0}, [start]
    for node in frontier:
        for source, target in edges:
            if source == node and target not in hops:
                hops[target] = hops[node] + 1
                frontier.append(target)
    return hops


def test_chunked_windows_match_native_windows(spark, configure):
    configure({"spark.sql.shuffle.partitions": 9})
    rng = random.Random(1)
    keys = [*[1] * 12, None, None, 0, 2, 3]
    rows = [
        (rng.choice(keys), step, rng.choice([None, 1, 5, -2])) for step in range(300)
    ]
    df = make_long_df(spark, "key step value", rows)
    value = F.col("value")
    result = ordered.with_ordered_columns(
        df,
        ["key"],
        ["step"],
        position=ordered.chunked_row_number(),
        size=ordered.group_size(),
        so_far=ordered.running_sum(value),
        before=ordered.chunked_lag(value),
        after=ordered.chunked_lead(value),
    )
    group_window = Window.partitionBy("key")
    ordered_window = group_window.orderBy("step")
    expected = {
        "position": F.count("*").over(ordered_window),
        "size": F.count("*").over(group_window),
        "so_far": F.sum(value).over(ordered_window),
        "before": F.lag(value).over(ordered_window),
        "after": F.lead(value).over(ordered_window),
    }
    assert_tables_equal(result, df.withColumns(expected))


def test_quantiles_are_exact(spark):
    rng = random.Random(2)
    groups = {
        size: sorted(rng.choices(range(60), k=size)) for size in (1, 2, 20, 21, 400)
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    ranked = ranked_values(make_long_df(spark, "key value", rows), ["key"], "value")
    assert_rows(
        ranked.groupBy("key").agg(median("value"), percentile("value", 95)),
        [
            (
                size,
                float(statistics.median(values)),
                values[math.ceil(size * 95 / 100) - 1],
            )
            for size, values in groups.items()
        ],
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(70), 70)
    edges_by_key = {
        1: list(zip(chain, chain[1:])),
        2: [(50, node) for node in range(100)],
        3: [(rng.randrange(60), rng.randrange(60)) for _ in range(40)],
    }
    rows = [(key, *edge) for key, edges in edges_by_key.items() for edge in edges]
    expected = []
    for key, edges in edges_by_key.items():
        undirected = [*edges, *(edge[::-1] for edge in edges)]
        components = {
            node: min(compute_hop_distances(node, undirected)) for node, _ in undirected
        }
        expected += [
            (key, node, root) for node, root in components.items() if node != root
        ]
    assert_rows(
        connected_components(make_long_df(spark, "key source target", rows), ["key"]),
        expected,
    )


def test_bitmasks_propagate_through_chains_cycles_and_diamonds(spark):
    edges_by_key = {
        1: [(node, node + 1) for node in range(19)],
        2: [(0, 1), (1, 2), (2, 0), (2, 2), (2, 3)],
        3: [(0, 1), (0, 2), (1, 3), (2, 3), (0, 1)],
    }
    rows = [(key, *edge) for key, edges in edges_by_key.items() for edge in edges]
    nodes = {(key, node) for key, *edge in rows for node in edge}
    bitmasks = make_long_df(
        spark, "key node word bits", [(*node, 0, 2 ** node[1]) for node in nodes]
    )
    expected = [
        (
            key,
            n,
            0,
            sum(2**target for target in compute_hop_distances(n, edges_by_key[key])),
        )
        for key, n in nodes
    ]
    assert_rows(
        propagate_bitmasks(
            bitmasks, make_long_df(spark, "key source target", rows), ["key"]
        ),
        expected,
    )


def test_reachable_totals_count_each_node_once(spark):
    rng = random.Random(5)
    edges_by_key = {
        key: [rng.choices(range(12), k=2) for _ in range(6 + key)] for key in range(14)
    }
    edges_by_key |= {
        20: [(0, 1), (0, 2), (1, 3), (2, 3)],
        21: [(n, (n + 1) % 9) for n in range(12)],
    }
    edges = make_long_df(
        spark,
        "key source target",
        [(k, *e) for k in edges_by_key for e in edges_by_key[k]],
    )
    weights = make_long_df(
        spark,
        "key node weight",
        [(k, n, 2**n) for k in edges_by_key for n in range(12)],
    )
    reachable = {
        (key, n): compute_hop_distances(n, edges_by_key[key])
        for key in edges_by_key
        for n in range(12)
    }
    expected = [
        (*node, len(targets), sum(2**n for n in targets))
        for node, targets in reachable.items()
    ]
    assert_rows(
        flows.compute_reachable_totals(weights, edges, ["key"], spare_nodes=20),
        expected,
    )


def test_pruning_transitive_edges_preserves_reachability_with_cycles(spark):
    rng = random.Random(7)
    edges_by_key = {
        key: {tuple(rng.sample(range(8), 2)) for _ in range(8 + key)}
        for key in range(40)
    }
    edges = make_long_df(
        spark,
        "key source target",
        [(k, *e) for k in edges_by_key for e in edges_by_key[k]],
    )
    remaining_edges, removed_count = prune_transitive_edges(edges, ["key"], seed=0)
    remaining_edges = records(remaining_edges)
    assert (
        0 < removed_count == sum(map(len, edges_by_key.values())) - len(remaining_edges)
    )
    for key, before in edges_by_key.items():
        after = [
            (row["source"], row["target"])
            for row in remaining_edges
            if row["key"] == key
        ]
        assert all(
            compute_hop_distances(n, after).keys()
            == compute_hop_distances(n, before).keys()
            for n in range(8)
        )


@pytest.fixture
def core_edges(monkeypatch):
    """Record the edge count of each core graph passed to the bitmap-based aggregation."""
    counts, core_totals = [], flows._core_totals

    def core_totals_spy(nodes, edges, keys):
        counts.append(edges.count())
        return core_totals(nodes, edges, keys)

    monkeypatch.setattr(flows, "_core_totals", core_totals_spy)
    return counts


@pytest.fixture
def step_rows(monkeypatch):
    """Record the number of rows materialized by each propagation step."""
    counts, scratch_table = [], graphs.scratch_table

    def scratch_table_spy(df, **metrics):
        stored_df, observed_metrics = scratch_table(
            df, stored_rows=F.count("*"), **metrics
        )
        counts.append(observed_metrics["stored_rows"])
        return stored_df, observed_metrics

    monkeypatch.setattr(graphs, "scratch_table", scratch_table_spy)
    return counts


def test_reachable_totals_avoid_row_explosion_on_high_degree_hubs(spark, step_rows):
    size, hubs = 20_000, (-1, -2)
    edges = [
        (1, *edge)
        for n in range(size)
        for hub in hubs
        for edge in ((n, hub), (hub, size + n))
    ]
    weights = make_long_df(
        spark, "key node weight", [(1, size + n, n) for n in range(size)]
    )
    expected = [(1, n, size + 3, sum(range(size))) for n in (0, size - 1)]
    expected += [(1, -1, size + 1, sum(range(size))), (1, size + 7, 1, 7)]
    result = flows.compute_reachable_totals(
        weights, make_long_df(spark, "key source target", edges), ["key"]
    )
    assert_rows(
        result.filter(F.col("node").isin([row[1] for row in expected])), expected
    )
    assert sum(step_rows) < 2 * len(edges)


def test_reachability_on_ladder_graph_uses_bounded_steps_and_rows(spark, step_rows):
    size = 4000
    edges = [(1, n, n // 2 * 2 + step) for n in range(size) for step in (2, 3)] + [
        (1, 9, 0)
    ]
    targets = make_long_df(spark, "key node", [(1, size - 10)])
    result = graphs.find_nodes_reaching(
        targets, make_long_df(spark, "key source target", edges), ["key"]
    )
    assert_rows(result, [(1, n) for n in range(size - 9)])
    assert len(step_rows) < 16 and max(step_rows) <= 2 * size


def test_chain_with_shared_successors_is_contracted(spark, core_edges):
    size = 600
    edges = [(1, n, target) for n in range(size) for target in (n + 1, -1, -2)]
    weights = make_long_df(spark, "key node weight", [(1, -1, 7)])
    expected = [(1, n, size - n + 3, 7) for n in range(size)]
    expected += [(1, size, 1, 0), (1, -1, 1, 7), (1, -2, 1, 0)]
    edges_df = make_long_df(spark, "key source target", edges)
    assert_rows(
        flows.compute_reachable_totals(weights, edges_df, ["key"], spare_nodes=200),
        expected,
    )
    assert core_edges[0] < len(edges) / 2


def test_reachable_totals_avoid_transitive_closure_on_large_chain_cycle_and_hub(
    spark, core_edges
):
    size, hub = 20_000, 10_000
    edges = [(1, n, n + 1) for n in range(size - 1)] + [
        (2, n, (n + 1) % size) for n in range(size)
    ]
    edges += [(3, min(n, hub), max(n, hub)) for n in range(size)]
    weights = make_long_df(
        spark, "key node weight", [(key, size - 1, 7) for key in (1, 2, 3)]
    )
    expected = [(1, n, size - n, 7) for n in range(size)] + [
        (2, n, size, 7) for n in range(size)
    ]
    expected += [(3, n, size - hub + (n < hub), 7) for n in range(hub + 1)]
    expected += [(3, n, 1, 7 * (n == size - 1)) for n in range(hub + 1, size)]
    edges_df = make_long_df(spark, "key source target", edges)
    assert_rows(
        flows.compute_reachable_totals(weights, edges_df, ["key"], spare_nodes=256),
        expected,
    )
    assert core_edges[0] < 300


def test_propagated_flows_match_linear_system_solution(spark):
    rng, size = random.Random(6), 7
    rows, expected = [], []
    for key in range(5):
        shares = np.array([rng.choices([0, 0, 1, 3], k=size + 2) for _ in range(size)])
        shares[range(size), range(1, size + 1)] += 1
        for source, target in np.argwhere(shares).tolist():
            destination = (target, None) if target < size else (None, target)
            rows.append((key, source, *destination, int(shares[source, target])))
        rows += [(key, None, node, None, node + 1) for node in range(size)]
        shares = shares / shares.sum(axis=1, keepdims=True)
        solution = np.arange(1, size + 1) @ np.linalg.solve(
            np.eye(size) - shares[:, :size], shares
        )
        expected += [
            (key, outlet, float(solution[outlet]))
            for outlet in (size, size + 1)
            if solution[outlet]
        ]
    flows_df = make_long_df(spark, "key source target outlet amount", rows)
    assert_rows(flows.propagate_flows(flows_df, ["key"]), expected)


def test_graphs_without_edges(spark):
    edges = make_long_df(spark, "key source target", [])
    assert connected_components(edges, ["key"]).isEmpty()
    assert graphs.find_nodes_reaching(
        make_long_df(spark, "key node", []), edges, ["key"]
    ).isEmpty()


def test_concurrency_counts_and_integrates_active_intervals(spark):
    rng, step = random.Random(4), HOUR_MS // 6
    spans = [
        (rng.randint(-6, 12) * step, rng.randint(-6, 12) * step) for _ in range(40)
    ]
    intervals = as_intervals(
        make_long_df(spark, "since until", spans), F.col("since"), F.col("until")
    )
    slices = split_by_hour(intervals)
    valid_spans = [(start, end) for start, end in spans if start < end]
    assert sum(row["slice_ms"] for row in records(slices)) == sum(
        b - a for a, b in valid_spans
    )
    for row in records(concurrency(slices, [])):
        at_ms, hour_start = row["at_ms"], row["hour"] * HOUR_MS
        assert row["level"] == sum(
            a <= at_ms < min(b, hour_start + HOUR_MS) for a, b in valid_spans
        )
        assert row["area"] == sum(
            max(min(b, at_ms) - max(a, hour_start), 0) for a, b in valid_spans
        )


def test_coverage_matches_per_millisecond_counts(spark):
    rng, rows, expected = random.Random(8), [], []
    for key in range(12):
        active_counts = np.zeros((4, HOUR_MS), np.int8)
        for _ in range(1 + 5 * key):
            start = rng.randrange(1, 120) * MINUTE_MS + rng.choice(
                [-1, 0, 1, 20_000, 30_000]
            )
            duration = rng.choice(
                [1, 10_000, 25_000, MINUTE_MS, 150_000, HOUR_MS // (key + 1) * 2]
            )
            active_counts.ravel()[start : start + duration] += 1
            rows.append((key, start - HOUR_MS, start + duration - HOUR_MS))
        for hour, levels in enumerate(active_counts, -1):
            hour_start = hour * HOUR_MS
            if count := sum(
                k == key and a < hour_start + HOUR_MS and b > hour_start
                for k, a, b in rows
            ):
                expected.append(
                    (key, hour, count, levels.sum(), np.count_nonzero(levels))
                )
    df = make_long_df(spark, "key begins ends", rows)
    slices = split_by_hour(as_intervals(df, F.col("begins"), F.col("ends")))
    assert_rows(coverage(slices, ["key"]), expected)


def test_concurrency_spreads_skewed_hour_across_partitions(spark, configure):
    configure({"spark.sql.shuffle.partitions": 8})
    count, start = 30_000, F.col("id") * 100
    result = concurrency(
        split_by_hour(as_intervals(spark.range(count), start, start + 90_050)), []
    )
    rows = records(result.withColumn("task", F.spark_partition_id()))
    assert max(Counter(row["task"] for row in rows).values()) < len(rows) / 3
    assert max(row["level"] for row in rows) == 901
    assert sum(row["level"] * (row["lasts_ms"] or 0) for row in rows) == count * 90_050
    assert max(row["area"] for row in rows) == count * 90_050


def test_series_is_forward_filled_then_backward_filled(spark):
    series = make_long_df(
        spark, "key step value", [(1, 2, None), (1, 3, 7), (1, 5, 9), (2, 6, None)]
    )
    filled = fill_nulls(series, ["key"], "step", ["value"])
    assert_rows(
        fill_gaps(filled, ["key"], "step", F.lit(1), F.lit(6)),
        [(1, step, 7 if step < 5 else 9, step in (2, 3, 5)) for step in range(1, 7)]
        + [(2, step, None, step == 6) for step in range(1, 7)],
    )


def test_top_rows_are_limited_before_shuffle(spark):
    df = spark.range(100).withColumn("key", F.col("id") % 2)
    result = top_rows(df, ["key"], [F.desc("id")], 2)
    assert_rows(result, [(98, 1), (96, 2), (99, 1), (97, 2)], "id", "position")
    assert "Partial" in physical_plan(result)


def test_lookup_matches_null_keys(spark):
    df = make_long_df(spark, "key", [(1,), (2,), (None,)])
    lookup_df = make_long_df(spark, "key value", [(1, 10), (None, 30)])
    assert_rows(lookup(df, lookup_df, ["key"]), [(1, 10), (2, None), (None, 30)])


@pytest.mark.parametrize(("max_rows", "is_broadcast"), [(10, True), (9, False)])
def test_table_is_broadcast_only_within_row_limit(
    spark, configure, max_rows, is_broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    joined = spark.range(100).join(broadcast_if_small(spark.range(10), max_rows), "id")
    assert ("BroadcastHashJoin" in physical_plan(joined)) == is_broadcast
    assert joined.count() == 10


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), 5)) == 5
    with pytest.raises(ValueError, match="at most 4 rows"):
        collect_bounded(spark.range(5), 4)


def test_graph_iterations_do_not_broadcast_nodes_or_edges(spark, monkeypatch):
    writer_cls = type(spark.range(0).write)
    plans, write_parquet = [], writer_cls.parquet

    def parquet_spy(self, path):
        plans.append(physical_plan(self._df))
        write_parquet(self, path)

    monkeypatch.setattr(writer_cls, "parquet", parquet_spy)
    pairs = [(0, 1), (0, 2), (1, 3), (2, 3), (3, 4), (4, 5)]
    edges = make_long_df(spark, "key source target", [(0, *pair) for pair in pairs])
    weights = make_long_df(
        spark, "key node weight", [(0, node, 1) for node in range(6)]
    )
    totals = flows.compute_reachable_totals(weights, edges, ["key"], spare_nodes=3)
    assert_rows(totals, list(enumerate([6, 4, 4, 3, 2, 1])), "node", "nodes")
    # The only broadcast comes from node numbering and has at most two rows per task.
    assert sum(plan.count(") BroadcastExchange") for plan in plans) == 1
