"""Matching of people without identifiers; all names and dates are made up for the tests."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from rosterflow.operators import linkage
from rosterflow.plans.live_extract import live_extract_from

NAMES = ("first", "last", "born", "sex")
TEST_BLOCKS = (("last", "born"), ("first", "born"), ("first", "last"))


def made_up_people(seed=3, people=120):
    """Two lists of the same people; the second has gaps, changed names and people of its own."""
    rng = random.Random(seed)
    left, right = [], []
    for n in range(people):
        facts = [f"f{rng.randrange(25)}", f"l{rng.randrange(40)}", f"b{rng.randrange(60)}", rng.choice("fm")]
        left.append((n, *facts))
        changed = [None if rng.random() < 0.05 else f"x{n}" if rng.random() < 0.05 else fact for fact in facts[:3]] + facts[3:]
        right.append((1000 + n, *(changed if n % 6 else [f"f{n}", f"l{n}", f"b{n}", "f"])))
    return left, right + [(2000, *left[7][1:])]


def test_blocks_lose_nothing_against_all_pairs(spark, monkeypatch):
    left, right = made_up_people()
    learnt = []
    learn = linkage.learn_weights
    monkeypatch.setattr(linkage, "learn_weights", lambda *args: learnt.append(learn(*args)) or learnt[-1])
    ddl = "person long, " + ", ".join(f"{n} string" for n in NAMES)
    got = {(r.left, r.right): r.probability for r in linkage.link_people(
        spark.createDataFrame(left, ddl), spark.createDataFrame(right, ddl), NAMES, TEST_BLOCKS, 0.9).collect()}
    weights = learnt[0]

    def odds(a, b):
        digits = [0 if x is None or y is None else 2 if x == y else 1 for x, y in zip(a[1:], b[1:])]
        return np.exp(weights[-1, 0] + sum(weights[n, d] for n, d in enumerate(digits)))

    table = {(a[0], b[0]): odds(a, b) for a, b in itertools.product(left, right)}
    by_left = {a[0]: sum(table[a[0], b[0]] for b in right) for a in left}
    by_right = {b[0]: sum(table[a[0], b[0]] for a in left) for b in right}
    sure = {pair: o / (1 + by_left[pair[0]] + by_right[pair[1]] - o) for pair, o in table.items()}
    # pairs outside all blocks weigh next to nothing, so only those at the very threshold may differ
    assert {p for p, s in sure.items() if s >= 0.92} <= set(got) <= {p for p, s in sure.items() if s >= 0.88}
    assert all(abs(got[p] - sure[p]) < 0.03 for p in got)
    assert sum(b == a + 1000 for a, b in got) >= 0.95 * len(got) > 60
    assert not any(a == 7 for a, _ in got)  # two people of the other list are this one


def test_chance_agreement_counts_all_pairs(spark):
    left, right = made_up_people(seed=5, people=30)
    ddl = "person long, " + ", ".join(f"{n} string" for n in NAMES)
    got = linkage.chance_agreement(spark.createDataFrame(left, ddl), spark.createDataFrame(right, ddl), NAMES)
    for n in range(len(NAMES)):
        pairs = [(a[n + 1], b[n + 1]) for a in left for b in right if a[n + 1] is not None and b[n + 1] is not None]
        assert got[n] == pytest.approx(sum(x == y for x, y in pairs) / len(pairs))


def test_contradicting_and_blank_facts_are_missing(spark):
    rows = spark.createDataFrame([(1, "Ann ", ""), (1, "ann", " "), (2, "Bo", "x"), (2, "Al", None)],
                                 "id long, first string, last string")
    people = linkage.one_row_per_person(rows, "id", ["first", "last"]).orderBy("person").collect()
    assert [tuple(p) for p in people] == [(1, "ann", None), (2, None, "x")]


def test_no_people_no_pairs(spark):
    ddl = "person long, " + ", ".join(f"{n} string" for n in NAMES)
    one, none = spark.createDataFrame([(1, "a", "b", "c", "f")], ddl), spark.createDataFrame([], ddl)
    assert linkage.link_people(one, none, NAMES, TEST_BLOCKS, 0.9).isEmpty()
    assert linkage.link_people(none, none, NAMES, TEST_BLOCKS, 0.9).isEmpty()
