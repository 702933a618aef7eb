"""Near-duplicate classes against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from rosterflow.llm import near_duplicates
from rosterflow.llm.bag_minhash import overlaps, shingle_bags, signatures
from rosterflow.llm.text_arrays import text_blocks
from tests.llm.samples import no_documents, odd_documents, prose

WORDS = re.compile("[0-9a-z_\u0080-\U0010ffff]+")


def shingles(text):
    words = WORDS.findall(text.lower())
    return Counter(tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1 if words else 0)))


def similarity(a, b):
    shared = sum((a & b).values())
    return shared / max(a.total() + b.total() - shared, 1)


def edited(draw, text, rate):
    return " ".join(f"new{draw.randrange(10**6)}" if draw.random() < rate else w for w in text.split())


def brute_force(texts):
    bags = [shingles(t) for t in texts]
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if bags[i] and bags[j] and label[i] != label[j] and similarity(bags[i], bags[j]) >= 0.8:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


def test_classes_equal_those_of_all_pairs(spark):
    draw = random.Random(1)
    texts = [prose(draw, draw.randint(3, 200)) for _ in range(40)]
    base, shared = prose(draw, 150), prose(draw, 60)
    texts += [edited(draw, base, draw.random() * 0.08) for _ in range(90)]
    texts += [base.upper() + "!", base, base] + [f"{shared} {prose(draw, 40)}" for _ in range(30)]
    texts += [" ".join(base.split()[:n]) for n in range(60, 150, 6)] + ["la " * 300, "la " * 320, "la " * 900]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = dict(map(tuple, near_duplicates.duplicate_classes(documents).collect()))
    assert [found[i] for i in range(len(texts))] == brute_force(texts)


def test_odd_rows_keep_their_own_class(spark):
    rows = near_duplicates.duplicate_classes(odd_documents(spark)).collect()
    assert len(rows) == odd_documents(spark).count()
    classes = {r.doc_id: r.class_id for r in rows}
    assert [classes[i] for i in range(4)] == [0, 1, 2, 3]  # without words there is nothing to resemble
    assert classes[6] == classes[7] == 6
    assert near_duplicates.duplicate_classes(no_documents(spark)).count() == 0


def test_one_row_of_each_class_stays(spark):
    kept = near_duplicates.keep_one_of_each(odd_documents(spark))
    assert kept.columns == odd_documents(spark).columns
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    assert sorted(i for i in ids if i is not None) == [0, 1, 2, 3, 4, 5, 6, 8, 9, 10]
    assert None in ids


@pytest.mark.parametrize("rate", [0.0, 0.01, 0.03, 0.1])
def test_signatures_estimate_weighted_similarity(rate):
    draw = random.Random(7)
    base = prose(draw, 300) + " and so on" * 40
    left, right = [base] * 20, [edited(draw, base, rate) for _ in range(20)]
    a, b = (shingle_bags(next(text_blocks(pa.array(x)))) for x in (left, right))
    exact = overlaps(a, b)
    assert exact == pytest.approx([similarity(shingles(x), shingles(y)) for x, y in zip(left, right, strict=True)])
    estimate = (signatures(a, 512) == signatures(b, 512)).mean(axis=1)
    assert abs(estimate.mean() - exact.mean()) < 0.03
