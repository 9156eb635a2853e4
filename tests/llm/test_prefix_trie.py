"""The conversation trie against listing every prefix. All turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from costlens.llm.prefix_trie import PrefixTrie, drop_prefix_duplicates
from tests.comparing import assert_rows, to_sorted_tuples
from tests.llm.corpus import table

CONFLICTING_COLUMNS = ["node", "shard", "digest", "chars", "depth", "ends", "a.b"]


def make_turns_df(spark, rows):
    types = {"conv_id": "int64", "turn": "int64", "role": "string", "text": "string"}
    padded = [(*row, *CONFLICTING_COLUMNS) for row in rows]
    return table(spark, padded, **types, **dict.fromkeys(CONFLICTING_COLUMNS, "string"))


def flatten_conversations(conversations):
    return [
        (c, i, *turn)
        for c, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]


def brute_force_trie_nodes(conversations):
    """Return one row per trie node. The last field hashes the IDs of conversations ending there."""
    members = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])].update(turns[depth : depth + 1])
    rows = []
    for prefix, ids in members.items():
        subtree = [node for node in members if node[: len(prefix)] == prefix]
        n_leaves = sum(not children[node] for node in subtree)
        saved_chars = sum(
            (len(members[node]) - 1) * len(node[-1][1]) for node in subtree if node
        )
        terminal_ids = ",".join(
            str(c) for c in ids if len(conversations[c]) == len(prefix)
        )
        parent = members[prefix[:-1]][0] if prefix else None
        counts = len(ids), len(children[prefix]), n_leaves, saved_chars
        digest = hashlib.sha256(terminal_ids.encode()).hexdigest()
        rows.append((ids[0], len(prefix), parent, *counts, digest))
    return rows


def summarize_trie(trie):
    nodes_df = trie.nodes().join(trie.end_digests(), "node", "left").drop("node")
    return nodes_df.fillna({"ends_sha256": hashlib.sha256().hexdigest()})


@pytest.mark.parametrize("shard_turns", [1 << 14, 25])
def test_nodes_match_brute_force_regardless_of_shard_size(spark, shard_turns):
    rng = random.Random(5)
    turns = [(role, text) for role in ("user", "bot") for text in ("hi", "", "é語🙂")]
    conversations = {
        conv_id: rng.choices(turns, k=rng.randint(1, 5)) if conv_id % 3 else turns[:2]
        for conv_id in rng.sample(range(-2000, 2000), 400)
    }
    rows = flatten_conversations(conversations)
    trie = PrefixTrie.of(
        make_turns_df(spark, rng.sample(rows, len(rows))), shard_turns=shard_turns
    )
    assert_rows(summarize_trie(trie), brute_force_trie_nodes(conversations))
    assert trie.parts.agg(F.max("members")).first()[0] <= shard_turns

    end_nodes = dict(to_sorted_tuples(trie.ends()))
    assert end_nodes.keys() == conversations.keys()
    pairs = {
        (node, tuple(conversations[conv_id])) for conv_id, node in end_nodes.items()
    }
    assert (
        len(pairs)
        == len(set(end_nodes.values()))
        == len(set(map(tuple, conversations.values())))
    )


def test_handles_edge_case_turns(spark):
    long_text = "é" * 1_000_000
    rows = [
        (1, 5, "user", long_text),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 1, "user", long_text),
        (2, 1, "user", long_text),
        (3, 0, "ab", "c"),
        (4, 0, "a", "bc"),
        (None, 0, "user", "a turn without a conversation"),
    ]
    conv_ids_df = table(spark, [(0,), (0,), (1,), (None,)], conv_id="int64")
    conversations = {
        0: [],
        1: [("", ""), ("user", long_text)],
        2: [("", ""), ("user", long_text), ("user", long_text)],
        3: [("ab", "c")],
        4: [("a", "bc")],
    }
    trie = PrefixTrie.of(make_turns_df(spark, rows), conv_ids_df)
    assert_rows(summarize_trie(trie), brute_force_trie_nodes(conversations))


def test_tied_turns_are_ordered_deterministically_and_depth_is_unbounded(spark):
    texts = [f"turn {i}" for i in range(3000)]
    rows = [(1, 0, "user", text) for text in texts] + [
        (2, 7, "user", text) for text in texts[::-1]
    ]
    nodes = to_sorted_tuples(
        PrefixTrie.of(make_turns_df(spark, rows)).nodes().drop("node")
    )
    assert len(nodes) == 3001
    assert nodes[0] == (1, 0, None, 2, 1, 1, sum(map(len, texts)))


def test_empty_input_produces_no_nodes(spark):
    assert summarize_trie(PrefixTrie.of(make_turns_df(spark, []))).isEmpty()


def test_drops_exact_and_prefix_duplicate_conversations(spark):
    rng = random.Random(2)
    turns = [("user", "hi"), ("bot", "hi"), ("bot", "")]
    conversations = {n: rng.choices(turns, k=rng.randint(1, 5)) for n in range(150)}

    def is_prefix_duplicate(n, conv):
        matching_ids = (
            m for m, other in conversations.items() if other[: len(conv)] == conv
        )
        return any(m < n or len(conversations[m]) > len(conv) for m in matching_ids)

    deduplicated = {
        n: conv for n, conv in conversations.items() if not is_prefix_duplicate(n, conv)
    }
    null_id_rows = [(None, 0, None, None)] * 2
    result = drop_prefix_duplicates(
        make_turns_df(spark, flatten_conversations(conversations) + null_id_rows)
    )
    assert_rows(
        result,
        [
            (*row, *CONFLICTING_COLUMNS)
            for row in flatten_conversations(deduplicated) + null_id_rows
        ],
    )
    assert drop_prefix_duplicates(make_turns_df(spark, [])).isEmpty()
