"""Test the prefix trie against brute-force enumeration of conversation prefixes. All chat turns here are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deedflow.llm.conversations import radix
from deedflow.llm.conversations.trie import (
    conversation_keys,
    build_prefix_trie,
    with_end_digests,
)
from deedflow.llm.corpus import read_table
from tests.support import assert_same_rows, get_final_plan, make_df, stored_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def reference_trie(turns):
    conversations = defaultdict(tuple)
    ids_by_prefix = defaultdict(list)
    sorted_turns = sorted(
        (conv_id, turn is not None, turn, role or "", text or "")
        for conv_id, turn, role, text in turns
    )
    for conv_id, _, _, *messages in sorted_turns:
        conversations[conv_id] += (tuple(messages),)
    for conv_id, messages in conversations.items():
        for depth in range(len(messages) + 1):
            ids_by_prefix[messages[:depth]].append(conv_id)

    child_counts, leaf_counts, saved_bytes = (defaultdict(int) for _ in range(3))
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        leaf_counts[prefix] = leaf_counts[prefix] or 1
        parent = None
        if prefix:
            parent = min(ids_by_prefix[prefix[:-1]])
            saved_bytes[prefix] += (len(ids_by_prefix[prefix]) - 1) * len(
                prefix[-1][1].encode()
            )
            for totals, increment in (
                (child_counts, 1),
                (leaf_counts, leaf_counts[prefix]),
                (saved_bytes, saved_bytes[prefix]),
            ):
                totals[prefix[:-1]] += increment
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in ids_by_prefix[prefix]
            if len(conversations[conv_id]) == len(prefix)
        )
        stats = (
            len(ids_by_prefix[prefix]),
            child_counts[prefix],
            leaf_counts[prefix],
            saved_bytes[prefix],
        )
        yield min(ids_by_prefix[prefix]), len(prefix), parent, *stats, sha256(
            terminal_ids.encode()
        ).hexdigest()


@pytest.mark.parametrize("turns_per_tree", [4, 10_000])
def test_nodes_match_reference_trie(spark, corpus_dir, turns_per_tree):
    turns = [
        (r["conv_id"], r["turn"], r["role"], r["text"])
        for r in stored_rows(corpus_dir, "conversations")
    ]
    trie = build_prefix_trie(
        conversation_keys(read_table(spark, corpus_dir, "conversations")),
        turns_per_tree,
    )
    assert_same_rows(with_end_digests(trie), reference_trie(turns))


@pytest.mark.parametrize("turns_per_tree", [1, 50, 10_000])
def test_skewed_prefixes_and_duplicate_conversations_span_partitions(
    spark, as_on_a_cluster, turns_per_tree
):
    rng, turns = random.Random(1), []
    for conv_id in rng.sample(range(-500, 5000), 1200):
        messages = [
            rng.choice(["", "yes", "no", "é" * rng.randint(1, 400)])
            for _ in range(rng.randint(1, 5))
        ]
        messages = [["Hi", "yes"], ["Hi", *messages], messages][conv_id % 3]
        turns += [(conv_id, turn, "user", text) for turn, text in enumerate(messages)]
    trie = build_prefix_trie(
        conversation_keys(make_df(spark, turns, TURNS_SCHEMA)), turns_per_tree
    )
    assert_same_rows(with_end_digests(trie), reference_trie(turns))
    assert trie.ends.selectExpr("max(size(conv_ids))").first()[0] <= min(
        turns_per_tree, 200
    )


def test_empty_conversations_end_at_root_and_null_conv_ids_are_dropped(spark):
    keys = conversation_keys(
        make_df(spark, [(None, 0, "user", "lost"), (7, 0, "user", "Hi")], TURNS_SCHEMA)
    )
    trie = build_prefix_trie(
        keys.union(make_df(spark, [(9, b""), (3, b"")], "conv_id long, key binary"))
    )
    assert_same_rows(trie.nodes, [(3, 0, None, 3, 1, 1, 0), (7, 1, 3, 1, 0, 1, 0)])
    assert_same_rows(
        trie.ends.selectExpr("depth", "explode(conv_ids)"), [(0, 3), (0, 9), (1, 7)]
    )


def test_texts_are_not_shuffled(spark, corpus_folders, as_on_a_cluster):
    plan = get_final_plan(
        conversation_keys(read_table(spark, corpus_folders["sample"], "conversations"))
    )
    assert plan.count("Exchange") == 1 and "partial_collect_list" in plan


@pytest.mark.parametrize(
    ("children", "layout"),
    [
        (4, "Node4"),
        (5, "Node16"),
        (16, "Node16"),
        (17, "Node48"),
        (48, "Node48"),
        (49, "Node256"),
        (256, "Node256"),
    ],
)
def test_node_uses_smallest_layout_that_fits_its_children(children, layout):
    keys = [
        b"shared" + bytes([byte, 0])
        for byte in random.Random(1).sample(range(256), children)
    ]
    (branch_node,) = radix.build_radix_tree(zip(keys * 2, range(1000))).children()
    assert (type(branch_node.layout).__name__, branch_node.depth) == (
        layout,
        len(b"shared"),
    )
    assert [child.key for child in branch_node.children()] == sorted(keys)


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.lists(st.sampled_from([0, 1, 255]), max_size=5).map(bytes), min_size=1)
)
def test_radix_tree_stores_sorted_keys_with_path_compression(keys):
    def collect_entries(node):
        assert node.depth == 0 or node.ends or len(node.children()) > 1
        entries = [(node.key[: node.depth], value) for value in node.ends]
        entries += [
            entry for child in node.children() for entry in collect_entries(child)
        ]
        assert node.least == min(value for _, value in entries)
        return entries

    input_entries = [(key, value) for value, key in enumerate(keys)]
    assert collect_entries(radix.build_radix_tree(input_entries)) == sorted(
        input_entries
    )
