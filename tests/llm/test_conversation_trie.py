"""The trie of conversations against one built from plain tuples."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from cartlytics.llm import conversation_trie, jobs


def plain_nodes(paths: dict[int, tuple]) -> set[tuple]:
    members = defaultdict(list)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].split()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
    found = set()
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(paths[c]) == len(node))
        found.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
                   leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return found


@pytest.mark.parametrize("shard_turns", [30, 200, 10_000])
def test_nodes_match_a_plain_trie(spark, shard_turns):
    jobs.use_checkpoints(spark)
    rng = np.random.default_rng(shard_turns)
    # Made-up turns: few distinct ones, so that conversations share beginnings, and one path that many have whole.
    choices = [("user", "hi there"), ("user", ""), ("", "hi there"), ("assistant", "what now é"), ("user", "tell me more of it")]
    paths = {i: tuple(choices[k] for k in rng.integers(0, 5, rng.integers(0, 6))) for i in range(150)}
    paths |= {i: (choices[0], choices[3], choices[4]) for i in range(150, 260)}
    paths[260] = tuple(choices[k] for k in rng.integers(0, 5, 300))
    rows = [(conv, None if i == 0 else i, role or None, text or None, 1) for conv, path in paths.items() for i, (role, text) in enumerate(path)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "left out", 1)], "conv_id long, turn int, role string, text string, depth int")
    ids = spark.createDataFrame([(i,) for i in paths], "conv_id long")
    found = conversation_trie.prefix_nodes(turns, ids, shard_turns).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == plain_nodes(paths)


def test_no_conversations(spark):
    jobs.use_checkpoints(spark)
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert conversation_trie.prefix_nodes(turns).count() == 0


def test_tree_stays_shallow():
    order = list(conversation_trie.middle_first(1023))
    assert sorted(order) == list(range(1023))
    tree = conversation_trie.SearchTree()
    for turn in order:
        tree.insert([turn])
    steps = {-1: 0, tree.first[0]: 1}
    for node in range(1, 1024):
        for link in (tree.lower[node], tree.higher[node]):
            steps.setdefault(link, steps[node] + 1)
    assert max(steps.values()) == 10
