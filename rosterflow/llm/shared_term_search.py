"""Ranked lexical search for many queries at once, sharing the work they have in common.

Every query wants, for each document, a sum over its terms.  Queries repeat one
another: question openings, set phrases, common words.  So the terms of all
queries of a block are put into one order, common ones first, and pairs of
neighbours that several queries contain become a node of their own, again and
again, until no pair is shared.  The nodes form a graph without cycles: a node
is the sum of two earlier ones, a query the sum of a few nodes.  Each document's
nodes are added up once and serve all queries.

1. One pass over the documents counts, for the terms of the queries only, the
   documents that hold them.  A bitmap of fixed size tells which terms those are.
2. One pass for each block of queries scores all documents.  Every task keeps
   only its best documents of each query; these are ranked in the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.llm.samples import read_table
from rosterflow.llm.text_arrays import mix, word_keys
from rosterflow.llm.workers import map_batches
from rosterflow.session import shared_dir

TOP = 10
#: Terms of all queries in a block together; a single longer query makes a block of its own.
BLOCK_TERMS = 1 << 16
#: A power of two.
BITMAP = 1 << 20
#: Partial sums that a task holds at once.
CELLS = 1 << 22
NO_ID = np.iinfo(np.int64).min

_TERM_BYTES = np.zeros(256, dtype=bool)
_TERM_BYTES[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


class Collection(NamedTuple):
    """Documents with at least one term, and all their terms with repeats."""

    documents: int
    terms: int


class Query(NamedTuple):
    """Distinct terms of one query, how often each occurs in it, and their weights."""

    number: int
    item_id: object
    key: np.ndarray
    times: np.ndarray
    weight: np.ndarray


class SharedSums(NamedTuple):
    """What the queries of a block have in common.

    Node ``i`` of the first ones is ``factor[i]`` times the share of term
    ``term[i]``.  Each level adds nodes that are sums of two earlier ones.  Query
    ``q`` is the sum of the nodes ``parts[q]``.
    """

    key: np.ndarray
    term: np.ndarray
    factor: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]]
    parts: list[np.ndarray]

    @property
    def nodes(self) -> int:
        return len(self.term) + sum(len(left) for left, _ in self.levels)


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for found in word_keys(batch.column("text"), _TERM_BYTES):
            rows = np.repeat(np.arange(len(found.bounds) - 1), np.diff(found.bounds))
            yield pa.RecordBatch.from_arrays(
                [batch.column("number").take(pa.array(rows + found.first)), pa.array(found.key.view(np.int64))],
                ["number", "key"])


def _term_counts(wanted: np.ndarray) -> Callable:
    """Documents per term for terms of the bitmap; a row without term counts documents and terms in all."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            documents = terms = 0
            keys = [np.zeros(0, np.uint64)]
            for found in word_keys(batch.column("text"), _TERM_BYTES):
                sizes = np.diff(found.bounds)
                documents, terms = documents + int((sizes > 0).sum()), terms + len(found.key)
                at = np.flatnonzero(wanted[found.key & np.uint64(BITMAP - 1)])
                key, text = found.key[at], np.searchsorted(found.bounds, at, "right")
                order = np.lexsort((text, key))
                key, text = key[order], text[order]
                new = np.ones(len(key), bool)
                new[1:] = (key[1:] != key[:-1]) | (text[1:] != text[:-1])
                keys.append(key[new])
            key, holding = np.unique(np.concatenate(keys), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([None, *key.view(np.int64).tolist()], pa.int64()),
                 pa.array(np.append(documents, holding)), pa.array(np.append(terms, np.zeros(len(key), np.int64)))],
                ["key", "documents", "terms"])

    return count


def share_sums(queries: list[Query]) -> SharedSums:
    """Find the term sets that several queries share."""
    key = np.unique(np.concatenate([q.key for q in queries]))
    sizes = [len(q.key) for q in queries]
    owner = np.repeat(np.arange(len(queries)), sizes)
    weighted = np.stack([np.searchsorted(key, np.concatenate([q.key for q in queries])),
                         np.concatenate([q.times * q.weight for q in queries])], axis=1)
    leaves, node, holders = np.unique(weighted, axis=0, return_inverse=True, return_counts=True)
    node = node.reshape(-1)
    order = np.lexsort((node, -holders[node], owner))  # common terms first, alike in every query
    node, owner = node[order], owner[order]
    levels, known = [], len(leaves)
    while True:
        beside = np.flatnonzero(owner[:-1] == owner[1:])
        pairs, which, count = np.unique(node[beside] * known + node[beside + 1], return_inverse=True, return_counts=True)
        rank = np.empty(len(pairs), np.int64)
        rank[np.lexsort((mix(pairs), count))] = np.arange(len(pairs))
        here = np.full(len(node) + 1, -1)
        here[beside] = np.where(count[which] > 1, rank[which], -1)
        taken = (here[beside] >= 0) & (here[beside] > here[beside - 1]) & (here[beside] > here[beside + 1])
        shared = np.bincount(which[taken], minlength=len(pairs)) > 1
        if not shared.any():
            break
        taken &= shared[which]
        levels.append((pairs[shared] // known, pairs[shared] % known))
        node[beside[taken]] = known + (np.cumsum(shared) - 1)[which[taken]]
        left = np.ones(len(node), bool)
        left[beside[taken] + 1] = False
        node, owner, known = node[left], owner[left], known + int(shared.sum())
    parts = np.split(node, np.searchsorted(owner, np.arange(1, len(queries))))
    return SharedSums(key, leaves[:, 0], leaves[:, 1], levels, parts)


def _scores(plan: SharedSums, text: np.ndarray, term: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """Score of every query (rows) for every text (columns), given the places where its terms occur."""
    at, often = np.unique(term * len(damping) + text, return_counts=True)
    found = np.zeros(len(plan.key) * len(damping), np.int64)
    found[at] = 1_000_000_000 * often // (1000 * often + 8 * damping[at % len(damping)])
    sums = np.empty((plan.nodes, len(damping)), np.int64)
    done = len(plan.term)
    np.multiply(found.reshape(len(plan.key), -1)[plan.term], plan.factor[:, None], out=sums[:done])
    for left, right in plan.levels:
        np.add(sums[left], sums[right], out=sums[done:done + len(left)])
        done += len(left)
    return np.stack([sums[part].sum(axis=0) for part in plan.parts])


def _best(query: np.ndarray, score: np.ndarray, doc: np.ndarray, top: int) -> np.ndarray:
    """Positions of the ``top`` highest scores of each query, lower ids first among equals."""
    order = np.lexsort((doc, -score, query))
    query = query[order]
    return order[np.arange(len(query)) - np.searchsorted(query, query) < top]


def _search(plan: SharedSums, queries: list[Query], collection: Collection, top: int) -> Callable:
    numbers = np.array([q.number for q in queries])
    step = max(CELLS // plan.nodes, 1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((3, 0), np.int64)  # query, score, document
        enough = np.ones(len(queries), np.int64)
        for batch in batches:
            ids = pc.fill_null(batch.column("doc_id"), int(NO_ID)).to_numpy(zero_copy_only=False)
            for found in word_keys(batch.column("text"), _TERM_BYTES):
                place = np.minimum(np.searchsorted(plan.key, found.key), len(plan.key) - 1)
                at = np.flatnonzero(plan.key[place] == found.key)
                text, term = np.searchsorted(found.bounds, at, "right") - 1, place[at]
                damping = 25 + 75 * np.diff(found.bounds) * collection.documents // collection.terms
                for low in range(0, len(damping), step):
                    some = slice(*np.searchsorted(text, [low, low + step]))
                    scores = _scores(plan, text[some] - low, term[some], damping[low:low + step])
                    query, doc = np.nonzero(scores >= enough[:, None])
                    new = np.stack([query, scores[query, doc], ids[found.first + low + doc]])
                    best = np.concatenate([best, new], axis=1)
                    best = best[:, _best(*best, top)]
                    full = np.bincount(best[0], minlength=len(queries)) == top
                    last = np.searchsorted(best[0], np.flatnonzero(full), "right") - 1
                    enough[full] = best[1, last]
        doc = pa.array(best[2], mask=best[2] == NO_ID)
        yield pa.RecordBatch.from_arrays([pa.array(numbers[best[0]]), doc, pa.array(best[1])],
                                         ["number", "doc_id", "score"])

    return search


def _blocks(rows: Iterator, limit: int) -> Iterator[list[Query]]:
    block, size = [], 0
    for row in rows:
        query = Query(row["number"], row["item_id"], np.array([t["key"] for t in row["terms"]], np.int64).view(np.uint64),
                      np.array([t["times"] for t in row["terms"]], np.int64),
                      np.array([t["weight"] for t in row["terms"]], np.int64))
        if block and size + len(query.key) > limit:
            yield block
            block, size = [], 0
        block.append(query)
        size += len(query.key)
    if block:
        yield block


def rank_documents(documents: DataFrame, items: DataFrame, top: int = TOP, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``top`` best documents of every item, from rank 1.

    Terms are runs of ASCII letters and digits and non-ASCII characters, ASCII
    letters in lower case.  A term counts for more the fewer documents hold it,
    and for less in texts longer than the average.  All sums are whole numbers.

    Documents without any term of the item are left out, so an item may have
    fewer rows or none.  Equal scores follow the id; a null id comes first.
    Null and empty texts hold no term.  Each row of ``documents`` counts, also
    if it repeats another.  Repeated rows of ``items`` count once; texts that
    share an item id are ranked each for itself.  Other columns are ignored.
    """
    spark = documents.sparkSession
    shared_dir(spark)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    numbered = (items.select("item_id", "text").distinct()
                .withColumn("number", F.monotonically_increasing_id()).checkpoint())
    terms = map_batches(numbered.select("number", "text"), _query_terms, "number long, key long").groupBy(
        "number", "key").agg(F.count(F.lit(1)).alias("times")).checkpoint()

    places = terms.select(F.col("key").bitwiseAND(BITMAP - 1)).distinct()
    wanted = np.zeros(BITMAP, dtype=bool)
    wanted[[row[0] for row in places.toLocalIterator()]] = True
    counts = (map_batches(texts.select("text"), _term_counts(wanted), "key long, documents long, terms long")
              .groupBy("key").agg(F.sum("documents").alias("documents"), F.sum("terms").alias("terms")).checkpoint())
    total = counts.where("key IS NULL").first()
    collection = Collection(total["documents"] if total else 0, total["terms"] if total else 0)
    weight = F.floor(1000 * F.log((2.0 * collection.documents + 2) / (2.0 * F.col("documents") + 1)))
    queries = (terms.join(counts, "key").withColumn("weight", weight).where("weight > 0").groupBy("number")
               .agg(F.collect_list(F.struct("key", "times", "weight")).alias("terms"))
               .join(numbered.select("number", "item_id"), "number").orderBy("number"))

    found = spark.createDataFrame([], "number long, doc_id long, score long")
    for block in _blocks(queries.toLocalIterator(), block_terms):
        found = found.unionByName(map_batches(
            texts, _search(share_sums(block), block, collection, top), "number long, doc_id long, score long"))
    order = Window.partitionBy("number").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .join(numbered.select("number", "item_id"), "number").select("item_id", "rank", "doc_id", "score"))


def benchmark_matches(spark: SparkSession, location: str) -> DataFrame:
    """The ten documents closest to every benchmark item."""
    return rank_documents(read_table(spark, location, "documents"), read_table(spark, location, "benchmark"))
