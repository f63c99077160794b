"""All conversations in these tests are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit

from dugout.llm import conversation_trie, queries
from dugout.llm.conversation_trie import build_trie, index_turns, with_end_digests
from tests.llm.corpora import LONG_TEXT, with_conflicting_columns
from tests.support import (
    assert_rows_equal,
    make_df,
    plan_of,
    sample_dir,
    sample_rows,
    session_settings,
    to_tuples,
)

COLUMNS = "conv_id depth parent_conv_id n_bytes n_convs n_children n_leaves saved_bytes ends_sha256".split()

EDGE_CASE_TURNS = [
    *[(conv_id, 0, "user", "hi") for conv_id in (-3, 9, 10, 70_000, 2**62)],
    (10, 5, "assistant", LONG_TEXT),
    (2**62, 1, "assistant", LONG_TEXT + "!"),
    (11, None, "user", "hi"),
    (11, -1, "assistant", LONG_TEXT),
    (11, 2, "user", "é😀"),
    (11, 2, "user", "é😀"),
    (12, 0, None, None),
    (13, 0, "", ""),
    (14, 0, "userh", "i"),
    (15, 1, "user", "z" * 40 + "b"),
    (15, 1, "user", "z" * 40 + "a"),
    (16, 3, "user", "z" * 40 + "a"),
    (None, 0, "user", "hi"),
]


def conversations(spark, rows):
    df = with_conflicting_columns(
        make_df(spark, "conv_id bigint, turn bigint, role string, text string", *rows)
    )
    return df.withColumns(
        dict.fromkeys(["position", "digest", "n_bytes", "part", "depth"], lit("other"))
    )


def random_turns(
    seed: int, n_conversations: int, max_segment_turns: int
) -> list[tuple]:
    """Generate turn rows for conversations that each extend a prefix of an earlier one."""
    rng, paths = random.Random(seed), [[]]
    for _ in range(n_conversations):
        prefix = rng.choice(paths)[: rng.randint(0, max_segment_turns)]
        paths.append(
            prefix
            + rng.choices(
                ["a", "bé", ""], k=rng.choice([0, 1, rng.randint(0, max_segment_turns)])
            )
        )
    paths_with_ids = zip(rng.sample(range(-50, 10**6), len(paths)), paths, strict=True)
    return [
        (conv_id, turn, "user", text)
        for conv_id, path in paths_with_ids
        for turn, text in enumerate(path)
    ]


def brute_force(rows, turnless=()) -> list[tuple]:
    turns_by_conv = defaultdict(list, {conv_id: [] for conv_id in turnless})
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns_by_conv[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    convs_by_node = defaultdict(list)
    for conv_id in sorted(turns_by_conv):
        path = tuple(turn[2:] for turn in sorted(turns_by_conv[conv_id]))
        for depth in range(len(path) + 1):
            convs_by_node[path[:depth]].append(conv_id)

    def count_bytes(node):
        return len(node[-1][1].encode()) if node else 0

    def get_children(node):
        return {
            sorted(turns_by_conv[member])[len(node)][2:]
            for member in convs_by_node[node]
            if len(turns_by_conv[member]) > len(node)
        }

    leaves = {node for node in convs_by_node if not get_children(node)}
    nodes = []
    for node, conv_ids in convs_by_node.items():
        subtree = [other for other in convs_by_node if other[: len(node)] == node]
        ending_ids = ",".join(
            str(member)
            for member in conv_ids
            if len(turns_by_conv[member]) == len(node)
        )
        node_fields = (
            conv_ids[0],
            len(node),
            convs_by_node[node[:-1]][0] if node else None,
            count_bytes(node),
        )
        counts = (
            len(conv_ids),
            len(get_children(node)),
            len(leaves.intersection(subtree)),
        )
        saved_bytes = sum(
            (len(convs_by_node[other]) - 1) * count_bytes(other) for other in subtree
        )
        nodes.append(
            (
                *node_fields,
                *counts,
                saved_bytes,
                sha256(ending_ids.encode()).hexdigest(),
            )
        )
    return nodes


def test_handles_edge_case_rows_and_empty_conversations(spark):
    conv_ids = make_df(spark, "conv_id bigint", (5,), (5,), (-8,), (10,), (None,))
    trie = build_trie(index_turns(conversations(spark, EDGE_CASE_TURNS)), conv_ids)
    assert_rows_equal(
        with_end_digests(trie).select(*COLUMNS),
        brute_force(EDGE_CASE_TURNS, turnless=[5, -8]),
    )


@pytest.mark.parametrize("block_turns", [1, 3])
def test_long_conversations_branch_at_any_depth_across_blocks_and_tasks(
    spark, monkeypatch, block_turns
):
    monkeypatch.setattr(conversation_trie, "_STRETCH_BLOCKS", 2)
    rows = random_turns(block_turns, 120, 14) + [
        (7, None, "user", f"{turn:03}") for turn in range(300)
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        trie = build_trie(
            index_turns(conversations(spark, rows[::-1])), block_turns=block_turns
        )
        assert_rows_equal(with_end_digests(trie).select(*COLUMNS), brute_force(rows))


def test_nodes_link_to_parents_and_conversations_to_terminal_nodes(spark):
    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (2, 0, "user", "hi")]
    trie = build_trie(index_turns(conversations(spark, rows)))
    root, first, second = trie.nodes.orderBy("depth").collect()
    assert [node.parent_id for node in (root, first, second)] == [
        None,
        root.node_id,
        first.node_id,
    ]
    assert dict(to_tuples(trie.ends)) == {1: second.node_id, 2: first.node_id}
    assert "Expand" in plan_of(trie.nodes) and "spark_grouping_id" in plan_of(
        trie.nodes
    )


def test_empty_input_produces_no_nodes(spark):
    assert with_end_digests(build_trie(index_turns(conversations(spark, [])))).isEmpty()


def test_query_matches_brute_force(spark):
    rows = [tuple(row.values()) for row in sample_rows("sf0.01", "conversations")]
    assert_rows_equal(
        queries.shared_prefixes(spark, sample_dir("sf0.01")).select(*COLUMNS),
        brute_force(rows),
    )
