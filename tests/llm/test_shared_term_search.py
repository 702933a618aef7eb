"""Ranked search against a plain scoring of every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from rosterflow.llm.shared_term_search import Query, rank_documents, share_sums
from tests.llm.samples import ODD_TEXTS, no_documents, odd_documents, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def plain_ranking(texts, items, top):
    """``{item_id: [(doc_id, score), ...]}``, computed term by term."""
    bags = {i: terms(t) for i, t in texts}
    documents = sum(1 for b in bags.values() if b)
    everything = sum(b.total() for b in bags.values())
    holding = Counter(t for b in bags.values() for t in b)
    out = {}
    for item, text in items:
        scored = []
        for i, bag in bags.items():
            damping = 25 + 75 * bag.total() * documents // max(everything, 1)
            score = sum(times * math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1)))
                        * (10**9 * bag[t] // (1000 * bag[t] + 8 * damping)) for t, times in terms(text).items() if bag[t])
            if score > 0:
                scored.append((-score, i))
        out[item] = [(i, -score) for score, i in sorted(scored)[:top]]
    return out


def ranking(result):
    rows = sorted(map(tuple, result.collect()))
    found = {}
    for item, rank, doc, score in rows:
        found.setdefault(item, []).append((doc, score))
        assert rank == len(found[item])
    return found


def test_equals_scoring_each_document(spark):
    draw = random.Random(3)
    texts = list(enumerate([prose(draw, draw.randint(1, 300), 400) for _ in range(300)] + ["same text here w1"] * 40
                           + ["W1 w2_w3 Été"] + ODD_TEXTS))
    opening = "what is the W1 of w2 w3"
    items = [(i, f"{opening} {prose(draw, 8, 400)}") for i in range(30)]
    items += [(30, "same text w1 w1 w1"), (31, "unknown"), (32, None), (33, ""), (34, "été w3"), (35, prose(draw, 900, 400))]
    documents = spark.createDataFrame(texts, "doc_id long, text string").repartition(5)
    questions = spark.createDataFrame(items + items[:3], "item_id long, text string")
    expected = {k: v for k, v in plain_ranking(texts, items, 10).items() if v}
    assert ranking(rank_documents(documents, questions)) == expected
    assert ranking(rank_documents(documents, questions, block_terms=100)) == expected


def test_long_texts_are_read_in_pieces_without_losing_terms(spark):
    texts = [(0, "needle " + "hay " * 600_000 + "needle"), (1, "x" * 3_000_000 + " needle"), (2, "hay")]
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    items = [(0, "needle"), (1, "hay")]
    questions = spark.createDataFrame(items, "item_id long, text string")
    assert ranking(rank_documents(documents, questions)) == {k: v for k, v in plain_ranking(texts, items, 10).items() if v}


def test_odd_and_empty_tables(spark):
    odd = odd_documents(spark)
    items = odd.select("doc_id", "text", "score").withColumnRenamed("doc_id", "item_id")
    found = rank_documents(odd, items).collect()
    same = [r for r in found if r.item_id == 6]
    assert [(r.rank, r.doc_id) for r in same[:3]] == [(1, 6), (2, 6), (3, 7)]  # a repeated row counts twice
    assert any(r.item_id is None and r.doc_id is None for r in found)
    assert rank_documents(no_documents(spark), items).count() == 0
    assert rank_documents(odd, items.limit(0)).count() == 0


def test_shared_sums_add_up_and_save_work():
    draw = random.Random(5)
    common = [draw.randrange(10**9) for _ in range(20)]
    queries = []
    for number in range(50):
        keys = np.unique(np.array(draw.sample(common, 15) + [draw.randrange(10**9) for _ in range(10)], np.uint64))
        queries.append(Query(number, number, keys, np.ones(len(keys), np.int64), np.full(len(keys), 7)))
    plan = share_sums(queries)
    holds = [{int(t)} for t in plan.key[plan.term]]
    for left, right in plan.levels:
        for a, b in zip(left, right, strict=True):
            assert not holds[a] & holds[b]
            holds.append(holds[a] | holds[b])
    for query, part in zip(queries, plan.parts, strict=True):
        assert sorted(k for node in part for k in holds[node]) == query.key.tolist()
    additions = sum(len(left) for left, _ in plan.levels) + sum(len(part) for part in plan.parts)
    assert additions < 0.85 * sum(len(q.key) for q in queries)
