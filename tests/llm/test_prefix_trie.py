"""Tests for the distributed prefix trie against an in-memory reference. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict
from dataclasses import dataclass, field

import pytest
from pyspark.sql.functions import size, split

from panelwright.llm.prefix_trie import build_trie
from panelwright.session import create_small_dataframe
from tests.llm.support import with_clashing_columns
from tests.support import assert_rows_equal

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


@dataclass
class TrieNode:
    members: list[int] = field(default_factory=list)
    ends: list[int] = field(default_factory=list)
    children: dict = field(default_factory=lambda: defaultdict(TrieNode))
    leaves: int = 0
    saved: int = 0


def reference_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    root = TrieNode(sorted(conversations))
    for conv_id in root.members:
        node = root
        for turn in conversations[conv_id]:
            node = node.children[turn]
            node.members.append(conv_id)
        node.ends.append(conv_id)
    bfs_order, rows = [(root, 0, None, "")], []
    for node, depth, _, _ in bfs_order:
        bfs_order += [
            (child, depth + 1, node.members[0], text)
            for (_, text), child in node.children.items()
        ]
    for node, depth, parent, text in reversed(bfs_order):
        children, conv_count = node.children.values(), len(node.members)
        node.leaves = sum(child.leaves for child in children) or 1
        node.saved = sum(child.saved for child in children) + (conv_count - 1) * len(
            text.encode()
        )
        end_digest = hashlib.sha256(",".join(map(str, node.ends)).encode()).hexdigest()
        rows.append(
            (
                node.members[0],
                depth,
                parent,
                conv_count,
                len(children),
                node.leaves,
                node.saved,
                end_digest,
            )
        )
    return rows


def make_turns_df(spark, conversations: dict[int, list[tuple[str, str]]]):
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    return with_clashing_columns(
        create_small_dataframe(spark, rows, TURNS_SCHEMA).repartition(3)
    )


def describe_trie(trie):
    return trie.with_end_digests().drop("node", "parent")


@pytest.mark.parametrize("subtree_rows", [12, 100, 10_000])
def test_highly_branched_trie_is_independent_of_partitioning(spark, subtree_rows):
    rng = random.Random(5)
    turns = [("user", "hé"), ("assistant", "hé"), ("user", "go on")]
    conversations = {
        conv_id: rng.choices(turns, [6, 2, 1], k=rng.randint(1, 9))
        for conv_id in range(-100, 500)
    }
    trie = build_trie(make_turns_df(spark, conversations), subtree_rows=subtree_rows)
    assert_rows_equal(describe_trie(trie), reference_trie(conversations))


def test_handles_duplicates_shared_prefixes_and_long_conversations(spark):
    long_conversation = [("user", str(i)) for i in range(20_000)]
    conversations = {
        i * 7919 % 100_003: [("user", "hello"), ("assistant", "hi")]
        for i in range(9000)
    }
    conversations |= {-i: [("user", "hello"), ("user", str(i))] for i in range(1, 2000)}
    conversations |= {
        10**18 + length: long_conversation[:length]
        for length in (*range(1, 50), 19_999, 20_000)
    }
    assert_rows_equal(
        describe_trie(build_trie(make_turns_df(spark, conversations))),
        reference_trie(conversations),
    )


def test_handles_edge_case_rows(spark):
    long_text = "long " * 400_000
    rows = [
        (1, 5, "user", long_text),
        (1, None, None, None),
        (2, -3, "", ""),
        (2, 0, "user", long_text),
        (None, 0, "user", "x"),
    ]
    rows += [(3, 0, "a", "bc"), (3, 0, "a", "bc"), (4, 0, "ab", "c")]
    conv_ids_df = create_small_dataframe(
        spark, [(4,), (9,), (9,), (None,)], "conv_id int"
    )
    trie = build_trie(
        with_clashing_columns(create_small_dataframe(spark, rows, TURNS_SCHEMA)),
        conv_ids_df,
    )
    shared_turns = [("", ""), ("user", long_text)]
    assert_rows_equal(
        describe_trie(trie),
        reference_trie(
            {
                1: shared_turns,
                2: shared_turns,
                3: [("a", "bc")] * 2,
                4: [("ab", "c")],
                9: [],
            }
        ),
    )
    end_depths_df = trie.ends.join(trie.nodes.select("node", "depth"), "node").drop(
        "node"
    )
    assert_rows_equal(end_depths_df, [(1, 2), (2, 2), (3, 2), (4, 1), (9, 0)])


def test_orders_tied_turns_deterministically_and_accepts_custom_token_counter(spark):
    rows = [
        (1, 0, "user", "a b"),
        (1, 0, "user", "c"),
        (2, 7, "user", "c"),
        (2, 7, "user", "a b"),
    ]
    trie = build_trie(
        create_small_dataframe(spark, rows, TURNS_SCHEMA),
        count_tokens=lambda text: size(split(text, " ")),
    )
    root, first, second = trie.nodes.orderBy("depth").collect()
    assert (root.parent, first.parent, second.parent) == (None, root.node, first.node)
    assert (root.saved_tokens, second.n_convs) == (3, 2)


def test_empty_input_produces_no_nodes(spark):
    assert not describe_trie(build_trie(make_turns_df(spark, {}))).collect()
