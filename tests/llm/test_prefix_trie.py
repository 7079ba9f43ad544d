"""Tests for the conversation prefix trie. The conversations built here are synthetic."""

import hashlib
import random
from collections import defaultdict

import pandas as pd
import pytest

from exitcast.llm import joins, prefix_trie
from tests.llm.support import collect_sorted_rows, table, with_clashing_columns
from tests.test_lost_executors import simulate_executor_loss

TURNS_SCHEMA = "conv_id bigint, turn int, role string, text string"


def reference_trie(conversations: dict[int, list[tuple]]) -> list[tuple]:
    """Compute the expected trie nodes by enumerating every prefix of every conversation."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(list)
    subtree_stats = {}
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    nodes = []
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        conv_ids, saved_tokens = ids_by_prefix[prefix], sum(
            subtree_stats[child][1] for child in children[prefix]
        )
        if prefix:
            children[prefix[:-1]].append(prefix)
            saved_tokens += (len(conv_ids) - 1) * len(prefix[-1][1].encode())
        subtree_stats[prefix] = (
            sum(subtree_stats[child][0] for child in children[prefix]) or 1,
            saved_tokens,
        )
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(prefix)
        )
        position = (
            conv_ids[0],
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
        )
        nodes.append(
            (
                *position,
                len(conv_ids),
                len(children[prefix]),
                *subtree_stats[prefix],
                hashlib.sha256(terminal_ids.encode()).hexdigest(),
            )
        )
    return sorted(nodes, key=repr)


def make_turns_df(spark, conversations):
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    return table(spark, rows, TURNS_SCHEMA)


def reconstruct_conversations(trie: prefix_trie.Trie) -> dict[int, list[tuple]]:
    """Reconstruct each conversation by walking from its terminal node to the root."""
    nodes = {
        (node.conv_id, node.depth): node for node in trie.nodes_with_turns().collect()
    }
    conversations = {}
    for conv_id, node_conv_id, n_turns in trie.endings().collect():
        assert conv_id not in conversations
        conversations[conv_id] = []
        for depth in range(n_turns, 0, -1):
            node = nodes[node_conv_id, depth]
            conversations[conv_id].insert(0, (node.role, node.text))
            node_conv_id = node.parent_conv_id
    return conversations


@pytest.mark.parametrize(
    ("slab_bytes", "max_broadcast_rows"), [(3_000, -1), (1 << 20, 1_000)]
)
def test_batched_build_matches_reference_trie(
    spark, monkeypatch, slab_bytes, max_broadcast_rows
):
    monkeypatch.setattr(prefix_trie, "SLAB_BYTES", slab_bytes)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    rng = random.Random(0)
    turns = [("user", "ja"), ("user", "nö"), ("bot", "ja"), ("use", "rja")]
    long_sequence = rng.choices(turns, k=500)
    sequences = [
        *(rng.choices(turns, k=rng.randrange(7)) for _ in range(600)),
        *[turns[:2]] * 400,
    ]
    sequences += [
        long_sequence[: rng.randrange(500)] + rng.choices(turns, k=i % 3)
        for i in range(12)
    ]
    conversations = dict(
        zip(rng.sample(range(-2_000, 20_000), len(sequences)), sequences, strict=True)
    )

    trie = prefix_trie.build_trie(
        make_turns_df(spark, conversations),
        table(spark, zip(conversations), "conv_id int"),
    )
    result = trie.digested_nodes()
    simulate_executor_loss(spark)
    assert collect_sorted_rows(result) == reference_trie(conversations)
    assert reconstruct_conversations(trie) == conversations


def test_duplicate_conversations_are_spread_across_partitions(spark):
    paths = spark.range(8_000).selectExpr(
        "id AS conv_id", "unhex(repeat('07', 48)) AS path"
    )
    partial_aggregates = (
        prefix_trie._aggregate_ranges(paths, 4).where("kind = 'ends'").collect()
    )
    assert (
        len(partial_aggregates) == 4
        and max(len(row.ends) for row in partial_aggregates) < 8_000 / 3
    )


def test_handles_edge_case_rows(spark):
    long_text = "é" * 2_000_000
    rows = [
        (1, 5, "a", long_text),
        (1, None, None, None),
        (2, -1, "", ""),
        *[(2, 9, "a", long_text)] * 2,
        (None, 0, "a", "b"),
    ]
    rows += [(2**63 - 1, 0, "a", "b")]
    expected = {
        1: [("", ""), ("a", long_text)],
        2: [("", ""), ("a", long_text), ("a", long_text)],
        2**63 - 1: [("a", "b")],
    }
    turns = with_clashing_columns(table(spark, rows, TURNS_SCHEMA)).selectExpr(
        "*", "1 AS path", "2 AS depth"
    )
    trie = prefix_trie.build_trie(turns)
    empty_trie = prefix_trie.build_trie(table(spark, [], TURNS_SCHEMA))
    assert (
        collect_sorted_rows(trie.digested_nodes()) == reference_trie(expected)
        and reconstruct_conversations(trie) == expected
    )
    assert (
        empty_trie.digested_nodes().collect() == []
        and reconstruct_conversations(empty_trie) == {}
    )


def test_orders_tied_turns_deterministically_and_accepts_token_counts(spark):
    rows = [
        (1, 0, "u", "x", 7),
        (1, 0, "u", "y", None),
        (2, 3, "u", "y", None),
        (2, 3, "u", "x", 7),
    ]
    trie = prefix_trie.build_trie(
        table(spark, rows, f"{TURNS_SCHEMA}, n int"), n_tokens="n"
    )
    nodes = trie.nodes_with_turns().orderBy("depth").collect()
    assert nodes[2].saved_tokens == {"x": 7, "y": 0}[nodes[2].text]
    assert [node.n_convs for node in nodes] == [2, 2, 2] and nodes[0].saved_tokens == 7


def test_trie_matches_reference_on_sample_conversations(spark, data_dir):
    path = f"{data_dir}/conversations.parquet"
    turns_by_conv = pd.read_parquet(path).sort_values("turn").groupby("conv_id")
    conversations = {
        conv_id: list(zip(turns.role, turns.text, strict=True))
        for conv_id, turns in turns_by_conv
    }
    assert collect_sorted_rows(
        prefix_trie.build_trie(spark.read.parquet(path)).digested_nodes()
    ) == reference_trie(conversations)
