"""Conversation trie against a plain dictionary of all openings.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from rosterflow.llm.prefix_trie import DIGEST, NODE, build_skeleton, prefix_nodes, shared_turns


def plain_nodes(turns):
    """Every node by definition, from ``(conv_id, turn, role, text)`` without equal turn numbers."""
    own = defaultdict(list)
    for conv_id, turn, role, text in sorted(turns, key=lambda t: (t[0], t[1] is not None, t[1] or 0)):
        own[conv_id].append((role or "", text or ""))
    members = defaultdict(list)
    ends = defaultdict(list)
    for c in sorted(own):
        taken = zlib.crc32(str(c).encode()) % 6
        path = tuple(own.get(c - c % 100, [])[:taken] + own[c][taken:])
        ends[path].append(c)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(c)
    children = defaultdict(int)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), children[n], leaves[n], saved[n],
                   hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n, m in members.items())


def made_up_turns():
    draw = random.Random(11)
    turns = []
    for c in [*range(0, 130), *range(205, 260), *range(1000, 1150)]:
        words = draw.choice([["hi"], ["hi", "yes", "no"], ["hi", "ok", "é漢", None]])
        turns += [(c, t if t else None, draw.choice(["user", None]), draw.choice(words)) for t in range(draw.randint(1, 7))]
    for c in range(2000, 2400):  # one conversation makes up a third of all
        turns += [(c, 0, "user", "same"), (c, 1, "assistant", "answer"), (c, 2, "user", "thanks")]
    return turns


@pytest.mark.parametrize("shards", [None, 1, 7, 60])
def test_equals_a_dictionary_of_openings(spark, shards):
    turns = made_up_turns()
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(3)
    found = prefix_nodes(table, shards)
    assert found.columns == list(NODE)
    assert sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in found.collect()) == plain_nodes(turns)


def test_odd_and_empty_tables(spark):
    rows = [(0, 1, None, None, 5), (0, 1, None, None, 5), (None, 0, "user", "no conversation", 5), (205, 0, "user", "x" * 10**6, 5)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path int")
    found = {(r.conv_id, r.depth): r.n_convs for r in prefix_nodes(table).collect()}
    assert found[0, 0] == 2
    assert found[0, 2] == 1  # a repeated row is a turn of its own
    assert prefix_nodes(table.limit(0)).count() == 0


def test_skeleton_holds_every_prefix_once():
    a, b, c = (bytes([i]) * DIGEST for i in range(3))
    skeleton = build_skeleton([a + b, a + c, a])
    assert skeleton.number == {b"": 0, a: 1, a + b: 2, a + c: 3}
    assert skeleton.parent == [-1, 0, 1, 1]
    assert shared_turns(a + b + c, a + b) == 2
    assert shared_turns(a, b) == 0
