"""Small made-up corpora for the tests of the corpus operators."""

from __future__ import annotations

import random

#: Rows that every operator must take: null, empty, blank, textless, long, repeated and accented texts.
ODD_TEXTS = [None, "", " \t\n", "...", "a", "word " * 30_000, "Twice the same row.", "Twice the same row.",
             "İstanbul Ärger ñandú 漢字 \U0001F600", "x" * 50_000, "\x00\x01 control"]


def odd_documents(spark):
    """The odd texts, with repeated ids, a null id and columns named like the operators' own."""
    rows = [(i, text, "en", "s", 1.0, "b", 2) for i, text in enumerate(ODD_TEXTS)]
    rows += [rows[6], (None, "No id here.", None, None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score double, "
                                       "bucket string, label int")


def no_documents(spark):
    return odd_documents(spark).limit(0)


def prose(draw: random.Random, words: int, vocabulary: int = 3000) -> str:
    """Random made-up words, common ones more often."""
    return " ".join(f"w{int(vocabulary * draw.random() ** 3)}" for _ in range(words))
