"""Shared conversation openings against a plain dictionary of prefixes, on made-up turns."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from motorlens.llm.parentheses import Parentheses, range_least, range_sums
from motorlens.llm.tries import conversation_trie, with_ending_digests

SCHEMA = "conv_id long, turn int, role string, text string, depth string, path int"
FIGURES = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def plain_trie(conversations):
    members, children, ends = defaultdict(list), defaultdict(set), defaultdict(list)
    for i, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(i)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
        ends[turns].append(i)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        words = len(node[-1][1].split()) if node else 0
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * words
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return sorted((min(members[n]), len(n), min(members[n[:-1]]) if n else -1, len(members[n]), len(children[n]), leaves[n],
                   saved[n], digest(ends[n])) for n in members)


def result(frame):
    return sorted(tuple(-1 if v is None else v for v in r) for r in frame.select(*FIGURES).collect())


def made_up_conversations():
    """Invented turns: few different texts, so that most openings recur; a long conversation, many copies, and some without a turn."""
    rng, out = random.Random(5), {}
    for i in range(300):
        out[i] = tuple((rng.choice(["user", "assistant", ""]), rng.choice(["", "one", "two words", "é 🎉 x"])) for _ in range(rng.randint(0, 6)))
    out |= {i: (("user", "one"), ("assistant", "two words")) for i in range(9000, 9200)}
    out[-7] = (("user", "one"),) * 150
    return out


@pytest.mark.parametrize("shards", ["1", "7"])
def test_openings_equal_those_of_a_dictionary(spark, shards):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", shards)
    try:
        made = made_up_conversations()
        # A first turn may have no number; empty roles and texts may be NULL.
        rows = [(i, k or None, role or None, text or None, "x", k) for i, turns in made.items() for k, (role, text) in enumerate(turns)]
        random.Random(1).shuffle(rows)
        rows.append((None, 1, "user", "nobody's", "x", 1))
        turns = spark.createDataFrame(rows, SCHEMA)
        ids = spark.createDataFrame([(i,) for i in made], "conv_id long")
        assert result(with_ending_digests(conversation_trie(turns, ids))) == plain_trie(made)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_turns_of_equal_number_have_a_fixed_order(spark):
    rows = [(1, 0, "user", "a", None, 0), (1, 0, "user", "b", None, 0), (2, 0, "user", "b", None, 0), (2, 0, "user", "a", None, 0)]
    nodes = conversation_trie(spark.createDataFrame(rows, SCHEMA)).nodes
    assert sorted((r.depth, r.n_convs) for r in nodes.collect()) == [(0, 2), (1, 2), (2, 2)]


def test_no_conversation_has_no_node(spark):
    assert with_ending_digests(conversation_trie(spark.createDataFrame([], SCHEMA))).count() == 0


@pytest.mark.parametrize("n", [1, 2, 64, 65, 3000])
def test_parentheses_of_random_trees(n):
    rng = np.random.default_rng(n)
    depths = [0]
    while len(depths) < n:
        depths.append(int(rng.integers(1, depths[-1] + 2)) if rng.random() < 0.6 else depths[-1] + 1)
    opens = []
    for depth, after in zip(depths, depths[1:] + [0]):
        opens += [True] + [False] * (depth + 1 - after)
    tree = Parentheses(np.array(opens + [False] * (2 * n - len(opens))))
    ends = [next((k for k in range(v + 1, n) if depths[k] <= depths[v]), n) for v in range(n)]
    assert tree.ends().tolist() == ends
    assert tree.parents().tolist() == [max((k for k in range(v) if depths[k] == depths[v] - 1), default=-1) for v in range(n)]
    values = rng.integers(-50, 50, n)
    assert range_sums(values, tree.ends()).tolist() == [values[v:e].sum() for v, e in enumerate(ends)]
    assert range_least(values, tree.ends()).tolist() == [values[v:e].min() for v, e in enumerate(ends)]
