"""Similarity join against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from rosterflow.llm.fragment_join import link_documents, most_different, segment_hashes, shingle_sets
from tests.llm.samples import ODD_TEXTS, no_documents, odd_documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def shingles(text):
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[i:i + 4]) for i in range(max(len(words) - 3, 1 if words else 0))}


def edited(draw, text, rate):
    return " ".join(f"new{draw.randrange(10**6)}" if draw.random() < rate else w for w in text.split())


def all_pairs(texts):
    sets = [shingles(t) for t in texts]
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if label[i] != label[j] and 100 * len(sets[i] & sets[j]) >= 85 * max(len(sets[i] | sets[j]), 1):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return [(i, len(s), label[i] if s else i) for i, s in enumerate(sets)]


def test_components_equal_those_of_all_pairs(spark):
    draw = random.Random(1)
    base, shared = prose(draw, 150), prose(draw, 60)
    texts = [prose(draw, draw.randint(1, 200)) for _ in range(60)]
    texts += [edited(draw, base, draw.random() * 0.07) for _ in range(150)]  # many lie near the threshold
    texts += [base.upper(), base, base] + [f"{shared} {prose(draw, 40)}" for _ in range(40)]
    texts += [" ".join(base.split()[:n]) for n in range(20, 150, 5)]
    texts += [" ".join(base.split()[:n]) for n in range(1, 20)] + ["la " * 300, "la " * 320, *ODD_TEXTS]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    assert sorted(map(tuple, link_documents(documents).collect())) == all_pairs(texts)


def test_odd_rows(spark):
    odd = odd_documents(spark)
    rows = link_documents(odd).collect()
    assert len(rows) == odd.count()
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in rows}
    assert [found[i] for i in range(4)] == [(0, 0), (0, 1), (0, 2), (1, 3)]
    assert found[6] == found[7] == (1, 6)
    assert found[None] == (1, None)
    assert link_documents(no_documents(spark)).count() == 0


@pytest.mark.parametrize("words", [6, 9, 14, 25, 60, 300, 1500])
def test_linked_sets_always_send_a_common_segment(words):
    draw = random.Random(words)
    tried = 0
    for _ in range(300):
        text = prose(draw, words, 10**6)
        other = " ".join(text.split()[draw.randint(0, words // 8):])
        other = edited(draw, other, draw.choice([0, 0.01, 0.03]))
        a, b = shingles(text), shingles(other)
        if a != b and 100 * len(a & b) >= 85 * len(a | b):
            tried += 1
            sets = next(shingle_sets(pa.array([text, other])))
            assert len(a ^ b) <= most_different(np.array([len(a)]), np.array([len(b)]), 85)[0]
            sender, content = segment_hashes(sets, 85)
            assert np.intersect1d(content[sender == 0], content[sender == 1]).size
    assert tried > 20 or words < 10
