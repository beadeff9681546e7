"""The trie of conversation beginnings against a plain count over all beginnings."""

import hashlib
import random
from collections import defaultdict

import pytest

from postlytics.llm import prefix_trie
from postlytics.llm.prefix_trie import conversation_trie
from postlytics.llm.radix_tree import Node, insert, leaves_first

TURNS = "conv_id long, turn long, role string, text string"


def expected(conversations):
    members, ends = defaultdict(set), defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        turns = tuple((role or "", text or "") for role, text in turns)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].add(conv_id)
        ends[turns].append(str(conv_id))
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    below = {}
    for node in sorted(members, key=len, reverse=True):
        leaves = sum(below[child][0] for child in children[node]) or 1
        saved = sum(below[child][1] for child in children[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        below[node] = leaves, saved
    return sorted((min(members[node]), len(node), min(members[node[:-1]]) if node else -1, len(members[node]), len(children[node]),
                   *below[node], hashlib.sha256(",".join(ends[node]).encode()).hexdigest()) for node in members)


def returned(frame):
    return sorted((row.conv_id, row.depth, -1 if row.parent_conv_id is None else row.parent_conv_id, row.n_convs, row.n_children,
                   row.n_leaves, row.saved_chars, row.ends_sha256) for row in frame.collect())


def as_rows(conversations):
    return [(conv_id, turn, *content) for conv_id, turns in conversations.items() for turn, content in enumerate(turns)]


@pytest.mark.parametrize("tree_bytes", [1, 200, 1 << 20])
def test_matches_plain_count(spark, monkeypatch, tree_bytes):
    """Made-up turns from few texts, so that beginnings are shared within trees, between trees and between partitions."""
    monkeypatch.setattr(prefix_trie, "TREE_BYTES", tree_bytes)
    chance = random.Random(tree_bytes)
    some = [("user", "a"), ("user", "bc"), ("assistant", "a"), (None, "a"), ("user", None), ("user", "😀é")]
    conversations = {number: [some[int(chance.random() ** 3 * 6)] for _ in range(chance.choice([0, 1, 2, 3, 7]))] for number in range(300)}
    conversations |= {number: [("user", "hot"), ("assistant", "copy")] for number in range(1000, 1200)}
    conversations[2000] = [("user", "hot"), ("assistant", "copy")] * 150
    rows = as_rows(conversations)
    chance.shuffle(rows)
    names = spark.createDataFrame([(number,) for number in conversations], "conv_id long")
    assert returned(conversation_trie(spark.createDataFrame(rows, TURNS), names)) == expected(conversations)


def test_odd_rows(spark):
    """Null turns come first, repeated turns count each, rows without conversation and other columns don't count."""
    rows = [(1, None, "user", "first", 0), (1, 0, "user", "second", 0), (2, 0, "user", "first", 1), (2, 0, "user", "first", 1),
            (None, 0, "user", "first", 2)]
    turns = spark.createDataFrame(rows, TURNS + ", node int")
    first, second = ("user", "first"), ("user", "second")
    assert returned(conversation_trie(turns)) == expected({1: [first, second], 2: [first, first]})


def test_no_conversations(spark):
    assert conversation_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_only_empty_conversations(spark):
    turns = spark.createDataFrame([], TURNS)
    assert returned(conversation_trie(turns, spark.createDataFrame([(3,), (2,), (2,)], "conv_id long"))) == expected({2: [], 3: []})


def test_radix_tree_keeps_keys_in_every_layout():
    chance = random.Random(5)
    keys = {bytes(chance.randrange(0, top) for _ in range(chance.randrange(6))) for top in (2, 10, 40, 256) for _ in range(2000)}
    root = Node(b"")
    for number, key in enumerate(chance.sample(sorted(keys), len(keys))):
        insert(root, key, number + 1)
    layouts = {type(node.below).__name__ for node, _ in leaves_first(root)}
    assert layouts == {"Listed", "Indexed", "Direct"}

    def stored(node, before=b""):
        if node.value is not None:
            yield before + node.path
        for child in node.below:
            yield from stored(child, before + node.path)

    assert list(stored(root)) == sorted(keys)
