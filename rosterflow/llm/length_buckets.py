"""Batches for training: length buckets with the least padding, filled to a token budget.

The histogram of all document lengths, each length by itself, decides where
buckets end.  Dynamic programming over it finds the boundaries for which padding
every document to its bucket's end adds the fewest tokens in total.  Each bucket
then holds a fixed number of documents per batch, so numbering the documents of a
bucket yields the batches.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.samples import read_table
from rosterflow.llm.token_counts import ByteVocabulary, count_tokens, load_vocabulary
from rosterflow.operators.sequence import dense_sequence
from rosterflow.session import shared_dir

BUCKETS = 16
BATCH_TOKENS = 65_536


def _cheapest_cuts(best: np.ndarray, before: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place but the first, the earliest best end of the bucket before, and the padded size up to it.

    ``best[i]`` is the padded size of all documents up to ``ends[i]``.  The best cut
    never moves back as the place moves on, so the cuts of places already solved
    bound the search between them, and all places cost about ``n log n`` steps.
    """
    n = len(ends)
    cut, size = np.zeros(n, np.int64), best.copy()
    step = 1 << n.bit_length()
    while step > 1:
        half = step // 2
        at = np.arange(half, n, step)
        step = half
        if not len(at):
            continue
        low = cut[at - half]
        high = np.minimum(at - 1, np.where(at + half < n, cut[np.minimum(at + half, n - 1)], n))
        many = high - low + 1
        first = np.cumsum(many) - many
        place = np.repeat(at, many)
        i = np.arange(many.sum()) - np.repeat(first - low, many)
        sizes = best[i] + (before[place + 1] - before[i + 1]) * ends[place]
        size[at] = np.minimum.reduceat(sizes, first)
        least = np.flatnonzero(sizes == np.repeat(size[at], many))
        cut[at] = i[least[np.searchsorted(least, first)]]
    return cut, size


def bucket_ends(ends: np.ndarray, documents: np.ndarray, buckets: int = BUCKETS) -> list[int]:
    """Choose up to ``buckets`` of the sorted ``ends`` so that padded tokens are fewest.

    ``documents`` counts those of each length.  Every document is padded to the
    next chosen end, and the largest is always chosen.  Among equal solutions the
    one with the fewest and earliest ends wins.
    """
    if not len(ends):
        return []
    before = np.concatenate([[0], np.cumsum(documents)])
    best, cuts = before[1:] * ends, []
    for _ in range(min(buckets, len(ends)) - 1):
        cut, size = _cheapest_cuts(best, before, ends)
        cuts.append(np.where(size < best, cut, -1))
        cuts[-1][0] = -1
        best = np.minimum(size, best)
    chosen, at = [len(ends) - 1], len(ends) - 1
    for cut in reversed(cuts):
        if cut[at] >= 0:
            at = int(cut[at])
            chosen.append(at)
    return [int(ends[i]) for i in reversed(chosen)]


def packed_batches(documents: DataFrame, length: Column, buckets: int = BUCKETS,
                   batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """``doc_id, length, bucket, padded_length, batch`` of every row of ``documents``.

    ``padded_length`` is the longest length in the row's bucket; a batch holds as many rows
    as fit into ``batch_tokens`` at that length, or a single one that is longer.
    Only the last batch of a bucket may hold fewer.  Rows of length 0 share the
    first bucket.  Rows of a bucket are batched in the order of a hash of their
    id, so copies and neighbours spread.  Nothing is cut or left out.  Lengths are
    worked out once and saved, as they are read several times.
    """
    shared_dir(documents.sparkSession)
    sized = (documents.select("doc_id", length.alias("length")).checkpoint()
             .select("doc_id", F.greatest("length", F.lit(1)).alias("size"), "length"))
    # different lengths are few: n of them take at least n * n / 2 tokens
    histogram = sized.groupBy(F.col("size").alias("end")).agg(F.count(F.lit(1)).alias("n")).orderBy("end").toPandas()
    ends = bucket_ends(histogram["end"].to_numpy(np.int64), histogram["n"].to_numpy(np.int64), buckets)
    of = F.lit(0)
    for end in ends[:-1]:
        of = of + (F.col("size") > end).cast("int")
    numbered = dense_sequence(sized.select("doc_id", "length", of.alias("bucket"))
                              .withColumn("order", F.xxhash64("doc_id")), ["bucket", "order", "doc_id"])
    firsts, past = [], 0
    sizes = histogram.groupby(np.searchsorted(ends, histogram["end"]))["n"].sum() if ends else {}
    for bucket, end in enumerate(ends):
        firsts.append((bucket, end, past, max(batch_tokens // end, 1)))
        past += int(sizes.get(bucket, 0))
    plan = documents.sparkSession.createDataFrame(firsts, "bucket int, padded_length long, past long, per_batch long")
    return numbered.join(F.broadcast(plan), "bucket").select(
        "doc_id", "length", "bucket", "padded_length",
        F.floor((F.col("seq") - 1 - F.col("past")) / F.col("per_batch")).alias("batch"))


def token_batches(documents: DataFrame, vocabulary: ByteVocabulary, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Bucket and batch of every row of ``documents``, by its length in tokens of the vocabulary."""
    return packed_batches(count_tokens(documents, vocabulary), F.col("n_tokens"), batch_tokens=batch_tokens)


def document_batches(spark: SparkSession, location: str, tokenizers: str | None = None) -> DataFrame:
    """Bucket and batch of every document, by its length in tokens.

    ``tokenizers`` is the folder of the vocabulary file, by default the one that
    the environment variable TOKENIZER_DIR names.
    """
    return token_batches(read_table(spark, location, "documents"), load_vocabulary(tokenizers))
