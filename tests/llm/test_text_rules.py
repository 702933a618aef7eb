"""Quality rules, token counts, secrets and length buckets against plain Python."""

from __future__ import annotations

import base64
import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rosterflow.llm import length_buckets, ratio_rules, secret_scan, token_counts
from tests.llm.samples import ODD_TEXTS, no_documents, odd_documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def base_rules(text):
    text = text or ""
    words = WORD.findall(text)
    windows = list(zip(words, words[1:], words[2:], strict=False))
    counts, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered.update((i, i + 1, i + 2))
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)), len(covered))


def rule_texts():
    draw = random.Random(2)
    texts = [prose(draw, draw.randint(0, 300), 40) for _ in range(60)]
    return texts + ["a b c a b c a", "x\nx\n \n\nx\r\nx", "# | <b> & $5 %% é", "to be or not to be or not to be"] + ODD_TEXTS


def test_rule_statistics(spark):
    texts = rule_texts()
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = ratio_rules.apply_quality_rules(documents, [0] * ratio_rules.BUCKETS).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in rows} == {i: base_rules(t) for i, t in enumerate(texts)}
    for r in rows:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert r.kept == (not r.base_failed)


@pytest.mark.parametrize("place_bits", [3, 10, 60])
def test_repeated_words_stay_exact_when_short_hashes_collide(spark, place_bits):
    texts = rule_texts()
    rows = (spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
            .select("doc_id", ratio_rules.split_words(F.col("text")).alias("words"))
            .select("doc_id", ratio_rules.window_hashes(F.col("words")).alias("windows")))
    found = dict(map(tuple, ratio_rules.with_repeated_words(rows, place_bits).collect()))
    assert found == {i: base_rules(t)[4] for i, t in enumerate(texts)}


def test_ratio_tells_junk_from_trusted_text(spark):
    draw = random.Random(3)
    texts = [prose(draw, 120) for _ in range(300)]
    texts += [" | ".join(f"{w}###" for w in prose(draw, 120).split()) for _ in range(60)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    weights = ratio_rules.ratio_weights(documents, documents.where("doc_id < 100"))
    kept = {r.doc_id for r in ratio_rules.apply_quality_rules(documents, weights).where("kept").collect()}
    assert kept == set(range(300))
    assert not any(ratio_rules.ratio_weights(documents, documents.limit(0)))


def test_rules_take_odd_and_no_rows(spark):
    weights = ratio_rules.ratio_weights(odd_documents(spark), odd_documents(spark))
    assert ratio_rules.apply_quality_rules(odd_documents(spark), weights).count() == odd_documents(spark).count()
    empty = no_documents(spark)
    assert ratio_rules.apply_quality_rules(empty, ratio_rules.ratio_weights(empty, empty)).count() == 0


def test_token_counts_equal_the_tokenizer(spark, small_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY_FILE)
    library, vocabulary = Tokenizer.from_file(path), token_counts.ByteVocabulary(path)
    draw = random.Random(4)
    letters = "a b\n\t'S's'll é漢12²½٣́\U0001F600<|endoftext|>​﻿θ  "
    texts = [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("text").collect()]
    texts += ["".join(draw.choice(letters) for _ in range(40)) + "<|endoftext|>" for _ in range(300)] + ODD_TEXTS
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(documents, vocabulary).collect()}
    expected = library.encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert found == {i: (len((t or "").encode()), len(e.ids)) for i, (t, e) in enumerate(zip(texts, expected, strict=True))}
    assert token_counts.count_tokens(no_documents(spark), vocabulary).count() == 0


def test_new_pieces_of_all_texts_are_merged_at_once():
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY_FILE)
    library, counter = Tokenizer.from_file(path), token_counts.ByteVocabulary(path).counter
    draw = random.Random(9)
    texts = [" ".join("".join(draw.choices("aehinrstß.\n漢", k=draw.randint(1, 60))) for _ in range(40)) for _ in range(200)]
    texts += ["a  b", " ", "", "x\x1c y \x1cz", "<|endoftext|> a<|endoftext|>"]
    merged, work_out = [], counter.merger.lengths
    counter.merger.lengths = lambda pieces: merged.append(pieces) or work_out(pieces)
    expected = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    assert counter.count(texts) == counter.count(texts) == expected
    pieces = [piece for some in merged for piece in some]
    assert len(merged) <= 2 and len(pieces) == len(set(pieces))


def made_up_token(checksum_holds=True):
    """A credential of the checked form, invented for the test."""
    body, digits, value = "A1b2C3d4E5" * 3, "", zlib.crc32(b"A1b2C3d4E5" * 3) + (not checksum_holds)
    for _ in range(6):
        value, rest = divmod(value, 62)
        digits = secret_scan._DIGITS[rest] + digits
    return f"ghp_{body}{digits}"


def test_secrets_equal_unanchored_patterns(spark):
    # all credentials here are made up for the test
    draw = random.Random(5)
    parts = ["token", "TOKEN = ", "Secret:", '"api_key": "', "apikey=", "passwd", "password='", "12345678", "abcdefgh/+", " ",
             "=", "AKIA", "AKIAABCDEFGHIJKL", "0a1b2c3d" * 4, "f" * 31, "İ", "é", "\n", '"', "xAKIAZZZZZZZZZZZZZ", "tok"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 14))) for _ in range(800)] + ODD_TEXTS
    patterns = [(re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
                 lambda m: len(m[2]) >= 8),
                (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 16), (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 32)]
    for text in texts:
        expected = sorted((m.start(), kind, m.end()) for kind, (pattern, holds) in enumerate(patterns)
                          for m in pattern.finditer(text or "") if holds(m))
        assert [tuple(s) for s in secret_scan.find_secrets(text or "") if s.kind < 3] == expected
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert secret_scan.scan_secrets(documents).count() == len(texts)


def test_checked_credentials_and_redaction(spark):
    good, bad = made_up_token(), made_up_token(checksum_holds=False)
    assert [secret_scan.KINDS[s.kind] for s in secret_scan.find_secrets(f"see {good}, {bad}")] == ["checked"]
    documents = spark.createDataFrame([(1, f"see {good}!", 7), (2, None, 7), (3, "plain", 7)], "doc_id long, text string, kind int")
    assert sorted(map(tuple, secret_scan.redact_secrets(documents).collect())) == [
        (1, "see [SECRET]!", 7), (2, None, 7), (3, "plain", 7)]
    assert secret_scan.redact_secrets(no_documents(spark)).count() == 0


def test_private_keys_of_every_format():
    # all keys here are random bytes in the frame of the format, made up for the test
    draw = random.Random(8)
    field = lambda data: len(data).to_bytes(4, "big") + data
    openssh = (b"openssh-key-v1\0" + field(b"none") + field(b"none") + field(b"") + (1).to_bytes(4, "big")
               + field(draw.randbytes(51)) + field(draw.randbytes(136)))
    der = draw.randbytes(600)
    der = b"\x30\x82" + len(der).to_bytes(2, "big") + der
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00112233\n\n"

    def found(kind, content, head=""):
        lines = re.sub("(.{64})", r"\1\n", base64.b64encode(content).decode())
        text = f"key:\n-----BEGIN {kind}PRIVATE KEY-----\n{head}{lines}\n-----END {kind}PRIVATE KEY-----\n"
        return [(s.start, s.end) for s in secret_scan.find_secrets(text) if secret_scan.KINDS[s.kind] == "key_block"] == [
            (5, len(text) - 1)]

    assert found("OPENSSH ", openssh) and found("OPENSSH ", openssh + draw.randbytes(16))
    assert found("RSA ", der) and found("", der) and found("RSA ", draw.randbytes(608), headers)
    assert not found("OPENSSH ", openssh[:-1]) and not found("RSA ", der[:-1]) and not found("RSA ", draw.randbytes(607), headers)


def test_bucket_ends_waste_least(spark):
    draw = np.random.RandomState(6)
    for _ in range(40):
        ends = np.unique(draw.randint(1, 60, draw.randint(1, 9)))
        documents, buckets = draw.randint(1, 20, len(ends)), draw.randint(1, 5)

        def padded(chosen):
            return sum(n * min(c for c in chosen if c >= e) for e, n in zip(ends, documents, strict=True))

        best = min(padded((*some, ends[-1])) for k in range(buckets) for some in combinations(ends[:-1], k))
        found = length_buckets.bucket_ends(ends, documents, buckets)
        assert len(found) <= buckets and padded(found) == best


def test_batches_hold_every_row_within_the_budget(spark):
    draw = random.Random(8)
    rows = [(i, int(draw.paretovariate(1) * 20)) for i in range(3000)] + [(3000, 0), (3000, 0), (None, 5)]
    packed = length_buckets.packed_batches(spark.createDataFrame(rows, "doc_id long, length long"), F.col("length"),
                                           batch_tokens=2048).collect()
    assert sorted(r.length for r in packed) == sorted(n for _, n in rows)
    batches = Counter((r.bucket, r.padded_length, r.batch) for r in packed)
    assert all(r.length <= r.padded_length for r in packed)
    assert all(n * size <= 2048 or n == 1 for (_, size, _), n in batches.items())
    for bucket in {b for b, _, _ in batches}:
        counts = [n for (b, _, k), n in sorted(batches.items()) if b == bucket]
        assert len(set(counts[:-1])) <= 1 and counts[-1] <= counts[0]


def test_rows_are_padded_to_the_longest_of_their_bucket(spark):
    rows = [(i, 500 + 37 * i) for i in range(400)]
    packed = length_buckets.packed_batches(spark.createDataFrame(rows, "doc_id long, length long"), F.col("length")).collect()
    longest: dict[int, int] = {}
    for r in packed:
        longest[r.bucket] = max(longest.get(r.bucket, 0), r.length)
    assert len(packed) == 400 and all(r.padded_length == longest[r.bucket] for r in packed)


def test_batches_count_tokens_of_the_vocabulary(spark):
    vocabulary = token_counts.load_vocabulary()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY_FILE))
    texts = [f"antidisestablishmentarianism {i} " * (i % 50) for i in range(300)] + ["qzxv" * 500]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    packed = length_buckets.token_batches(documents, vocabulary, batch_tokens=1024).collect()
    lengths = {i: len(library.encode(t, add_special_tokens=False).ids) for i, t in enumerate(texts)}
    assert {r.doc_id: r.length for r in packed} == lengths
    batches: dict[tuple[int, int], list[int]] = {}
    for r in packed:
        batches.setdefault((r.bucket, r.batch), []).append(lengths[r.doc_id])
    assert all(sum(own) <= 1024 or len(own) == 1 for own in batches.values())
    assert length_buckets.token_batches(no_documents(spark), vocabulary).count() == 0
    assert length_buckets.token_batches(odd_documents(spark), vocabulary).count() == odd_documents(spark).count()
