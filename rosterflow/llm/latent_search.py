"""Benchmark passages inside documents: latent search, then word-order and answer checks.

Benchmark items become TF-IDF passages over their rarest words, with document
frequencies counted over the whole corpus.  A randomised singular value
decomposition of these passages gives a latent space in which every window of
every document is compared with every item by cosine.  The few pairs that come
close are verified on the words themselves: the longest common subsequence must
cover most of the item.  If the item has an answer, most of that must be there too,
unless the item is (nearly) complete.  Reworded passages keep both, chance
resemblance keeps neither.

Items are taken in blocks of ``BLOCK_ITEMS``, each compared with all documents,
so what is broadcast has a fixed size however long the benchmark is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.samples import read_table
from rosterflow.llm.text_arrays import Words, text_blocks, words
from rosterflow.llm.workers import map_batches

BLOCK_ITEMS = 512
RANK = 256
TELLING_WORDS = 12
LEAST_ITEM_WORDS = 5
SHORT_BLOCK_ITEMS = 50_000
STEP = 8
WINDOW_STEPS = 4
#: Wherever a passage begins, one window holds all of it.
PASSAGE_WORDS = (WINDOW_STEPS - 1) * STEP
COSINE = 0.4
COVERED = 0.35
ORDER_OVERLAP = 0.6
ANSWER_OVERLAP = 0.5
#: From this share on a passage is a copy, with or without the answer.
COPY_OVERLAP = 0.9


class Item(NamedTuple):
    """A benchmark item: word hashes of its text and of its answer, if it has one."""

    item_id: object
    words: np.ndarray
    answer: np.ndarray


class ItemIndex(NamedTuple):
    """Latent space of one block of items.

    Known words have a weight and a vector; passages have the item they are
    from, a unit vector and the length that it had before.
    """

    items: list[Item]
    known: np.ndarray
    weights: np.ndarray
    word_vectors: np.ndarray
    passage_items: np.ndarray
    passage_vectors: np.ndarray
    passage_sizes: np.ndarray


def _blocks(rows: Iterator, size: int) -> Iterator[list]:
    while block := list(islice(rows, size)):
        yield block


def _items(benchmark: DataFrame) -> Iterator[tuple[Item, str]]:
    """All items in order of their ids, each with its text in lower case."""
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    texts = benchmark.select("item_id", F.lower("text").alias("text"), F.lower(answer.cast("string")).alias("answer"))

    def hashed(text: str | None) -> np.ndarray:
        return words(next(text_blocks(pa.array([text], pa.string())))).key

    for row in texts.where("text IS NOT NULL").orderBy("item_id", "text").toLocalIterator():
        yield Item(row["item_id"], hashed(row["text"]), hashed(row["answer"])), row["text"].strip()


def _item_blocks(benchmark: DataFrame) -> Iterator[list[Item]]:
    """Items with enough words for the latent space, ``BLOCK_ITEMS`` at a time."""
    return _blocks((item for item, _ in _items(benchmark) if len(item.words) >= LEAST_ITEM_WORDS), BLOCK_ITEMS)


def _short_item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[object, str]]]:
    """Ids and texts of the other items, ``SHORT_BLOCK_ITEMS`` at a time."""
    return _blocks(((item.item_id, text) for item, text in _items(benchmark)
                    if len(item.words) < LEAST_ITEM_WORDS and text), SHORT_BLOCK_ITEMS)


def _short_matcher(items: list[tuple[object, str]]) -> ahocorasick.Automaton:
    """Finds all texts in one pass; each comes with the places of its items in the list."""
    automaton, places = ahocorasick.Automaton(), {}
    for i, (_, text) in enumerate(items):
        places.setdefault(text, []).append(i)
    for text, own in places.items():
        automaton.add_word(text, (len(text), own))
    automaton.make_automaton()
    return automaton


def _short_leaks(matcher: ahocorasick.Automaton, text: str) -> set[int]:
    """Items that a text in lower case holds as they are, not as parts of longer ASCII words."""
    def inside_word(at: int) -> bool:
        return 0 < at < len(text) and all(c.isascii() and c.isalnum() for c in text[at - 1:at + 1])

    return {i for last, (size, own) in matcher.iter(text)
            if not inside_word(last + 1) and not inside_word(last + 1 - size) for i in own}


def _positions(known: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys are in the sorted array ``known``, and where."""
    at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
    there = np.flatnonzero(known[at] == keys)
    return there, at[there]


def _document_frequencies(texts: DataFrame, known: np.ndarray) -> tuple[np.ndarray, int]:
    """In how many of all documents each known word occurs, and the number of documents."""
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        counts = np.zeros(len(known) + 1, np.int64)
        for batch in batches:
            counts[-1] += len(batch)
            for block in text_blocks(pc.utf8_lower(batch.column("text"))):
                found = words(block)
                there, at = _positions(known, found.key)
                text = np.searchsorted(found.bounds, there, "right") - 1
                counts[:-1] += np.bincount(np.unique(text * len(known) + at) % len(known), minlength=len(known))
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[at])], ["word", "n"])

    rows = map_batches(texts.select("text"), count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = np.zeros(len(known) + 1, np.int64)
    for row in rows.collect():  # a number per known word
        counts[row["word"]] = row["n"]
    return counts[:-1], int(counts[-1])


def randomised_svd(rows: DataFrame, width: int, rank: int, extra: int = 8, rounds: int = 2) -> np.ndarray:
    """Leading right singular vectors (``width`` x ``rank``) of a sparse matrix.

    ``rows`` has ``terms array<int>, weights array<double>``, one matrix row each.
    Each round multiplies a thin block of vectors by the matrix and its transpose:
    tasks add up the products of their rows, and only sums of ``width`` x
    ``rank`` numbers reach the driver.
    """
    context = rows.sparkSession.sparkContext

    def applied(basis: np.ndarray) -> np.ndarray:
        shared = context.broadcast(basis)

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(shared.value)
            for batch in batches:
                for terms, weights in zip(batch.column("terms"), batch.column("weights"), strict=True):
                    t, w = terms.values.to_numpy(), weights.values.to_numpy()
                    np.add.at(total, t, w[:, None] * (w @ shared.value[t]))
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

        parts = map_batches(rows, multiply, "total binary").toLocalIterator()
        return reduce(np.add, (np.frombuffer(p["total"]).reshape(basis.shape) for p in parts))

    columns = min(rank + extra, width)
    basis = np.random.RandomState(3).normal(size=(width, columns))
    for _ in range(rounds):
        basis = np.linalg.qr(applied(basis))[0]
    strength, turn = np.linalg.eigh(basis.T @ applied(basis))
    return basis @ turn[:, np.argsort(-strength)[:rank]]


def build_index(items: list[Item], texts: DataFrame) -> ItemIndex:
    """Latent space of a block of items, with word weights from all ``texts``.

    Items longer than ``PASSAGE_WORDS`` are several passages, any of which can
    bring the item up for verification.
    """
    vocabulary = np.unique(np.concatenate([item.words for item in items]))
    frequency, documents = _document_frequencies(texts, vocabulary)
    # squared, as rare words must decide which passages are near
    weight = np.log1p((documents + 1.0) / (frequency + 1.0)) ** 2
    passages, owners = [], []
    for i, item in enumerate(items):
        for part in np.array_split(item.words, -(-len(item.words) // PASSAGE_WORDS)):
            term, times = np.unique(np.searchsorted(vocabulary, part), return_counts=True)
            chosen = np.sort(np.argsort(-weight[term], kind="stable")[:TELLING_WORDS])
            passages.append((term[chosen], times[chosen] * weight[term[chosen]]))
            owners.append(i)
    used = np.unique(np.concatenate([t for t, _ in passages]))
    rows = texts.sparkSession.createDataFrame(
        [(np.searchsorted(used, t).tolist(), (w / np.linalg.norm(w)).tolist()) for t, w in passages],
        "terms array<int>, weights array<double>")
    space = randomised_svd(rows, len(used), min(RANK, len(passages), len(used)))
    vectors = np.stack([w @ space[np.searchsorted(used, t)] for t, w in passages])
    sizes = np.maximum(np.linalg.norm(vectors, axis=1), 1e-9)
    return ItemIndex(items, vocabulary[used], weight[used], (space * weight[used, None]).astype(np.float32),
                     np.array(owners), (vectors / sizes[:, None]).astype(np.float32), sizes.astype(np.float32))


def _near_windows(index: ItemIndex, found: Words) -> Iterator[tuple[int, int, int]]:
    """Text, first word and item of every window that comes close to a passage.

    Close means a high cosine, and a part of the passage's length that no few
    chance words reach.  Windows too light for that are never given a vector.
    """
    there, at = _positions(index.known, found.key)
    if not len(there):
        return
    # steps are numbered through the block, with a window of empty ones after each text
    steps = -(-np.diff(found.bounds) // STEP) + WINDOW_STEPS
    first = np.cumsum(steps) - steps
    text = np.searchsorted(found.bounds, there, "right") - 1
    step = first[text] + (there - found.bounds[text]) // STEP
    mass = np.concatenate([[0], np.cumsum(np.bincount(step, index.weights[at], steps.sum() + WINDOW_STEPS))])
    starts = np.flatnonzero(mass[WINDOW_STEPS:] - mass[:-WINDOW_STEPS] >= COVERED * index.passage_sizes.min())
    if not len(starts):
        return
    needed = np.unique(starts[:, None] + np.arange(WINDOW_STEPS))
    row_of = np.full(steps.sum() + WINDOW_STEPS, -1)
    row_of[needed] = np.arange(len(needed))
    row, at, place = (x[row_of[step] >= 0] for x in (row_of[step], at, (there - found.bounds[text]) % STEP))
    sums = np.zeros((len(needed), index.word_vectors.shape[1]), np.float32)
    for i in range(STEP):  # at most one word of a step stands at each place
        sums[row[place == i]] += index.word_vectors[at[place == i]]
    windows = sum(sums[row_of[starts + ahead]] for ahead in range(WINDOW_STEPS))
    least = np.maximum(COSINE * np.linalg.norm(windows, axis=1)[:, None], COVERED * index.passage_sizes)
    row, passage = np.nonzero(windows @ index.passage_vectors.T >= least)
    of = np.maximum(np.searchsorted(first, starts[row], "right") - 1, 0)
    word = found.bounds[of] + (starts[row] - first[of]) * STEP
    yield from zip(of.tolist(), word.tolist(), index.passage_items[passage].tolist(), strict=True)


def common_subsequence(item: np.ndarray, region: np.ndarray) -> int:
    """Length of the longest common subsequence, with the item's words as bits of one number."""
    places: dict[int, int] = {}
    for i, key in enumerate(item.tolist()):
        places[key] = places.get(key, 0) | 1 << i
    free = full = (1 << len(item)) - 1
    for key in region.tolist():
        if hit := free & places.get(key, 0):
            free = ((free + hit) | (free - hit)) & full
    return len(item) - free.bit_count()


def _leaks(index: ItemIndex, found: Words) -> dict[tuple[int, int], float]:
    """Share of the item found in order, for each verified pair of text and item."""
    best: dict[tuple[int, int], float] = {}
    for text, word, i in _near_windows(index, found):
        item = index.items[i].words
        low = max(word - len(item), found.bounds[text])
        region = found.key[low:min(word + WINDOW_STEPS * STEP + len(item), found.bounds[text + 1])]
        share = common_subsequence(item, region) / len(item)
        if share < ORDER_OVERLAP:
            continue
        answer = index.items[i].answer
        if share >= COPY_OVERLAP or not len(answer) or np.isin(answer, region).mean() >= ANSWER_OVERLAP:
            best[text, i] = max(share, best.get((text, i), 0.0))
    return best


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, overlap`` for every benchmark item that a document contains.

    ``benchmark`` has ``item_id, text`` and may have ``answer``.  Null and empty
    documents contain nothing, and empty items are contained in nothing.  Items of
    fewer than five words, or written without spaces, can't be told from their
    rewording by the order of words: they count where their exact text stands, in
    any case.  Other columns are ignored; repeated rows of ``documents`` are reported
    each.
    """
    id_type, item_type = (df.schema[c].dataType.simpleString() for df, c in
                          ((documents, "doc_id"), (benchmark, "item_id")))
    schema = f"doc_id {id_type}, item_id {item_type}, overlap double"
    texts = documents.select("doc_id", "text")
    found = [_search(texts, build_index(items, texts), schema) for items in _item_blocks(benchmark)]
    found += [_search_short(texts, items, schema) for items in _short_item_blocks(benchmark)]
    return reduce(DataFrame.unionByName, found) if found else documents.sparkSession.createDataFrame([], schema)


def _search(texts: DataFrame, index: ItemIndex, schema: str) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(index)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(pc.utf8_lower(batch.column("text"))):
                leaks = _leaks(shared.value, words(block))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array([block.first + text for text, _ in leaks], pa.int64())),
                     pa.array([shared.value.items[i].item_id for _, i in leaks]).cast(item_arrow),
                     pa.array(leaks.values(), pa.float64())], ["doc_id", "item_id", "overlap"])

    item_arrow = pa.array([item.item_id for item in index.items]).type
    return map_batches(texts, search, schema)


def _search_short(texts: DataFrame, items: list[tuple[object, str]], schema: str) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(items)
    item_arrow = pa.array([item for item, _ in items]).type

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _short_matcher(shared.value)
        for batch in batches:
            found = [(row, i) for row, text in enumerate(pc.utf8_lower(batch.column("text")))
                     if text.is_valid for i in sorted(_short_leaks(matcher, text.as_py()))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array([row for row, _ in found], pa.int64())),
                 pa.array([shared.value[i][0] for _, i in found], item_arrow), pa.array(np.ones(len(found)))],
                ["doc_id", "item_id", "overlap"])

    return map_batches(texts, search, schema)


def without_benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``documents``, with all their columns, that contain no benchmark item."""
    kept = documents
    for items in _item_blocks(benchmark):
        kept = _drop_leaks(kept, build_index(items, documents))
    for items in _short_item_blocks(benchmark):
        kept = _drop_short_leaks(kept, items)
    return kept


def _drop_short_leaks(documents: DataFrame, items: list[tuple[object, str]]) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(items)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = _short_matcher(shared.value)
        for batch in batches:
            yield batch.filter(pa.array([not (text.is_valid and _short_leaks(matcher, text.as_py()))
                                         for text in pc.utf8_lower(batch.column("text"))], pa.bool_()))

    return map_batches(documents, keep, documents.schema)


def _drop_leaks(documents: DataFrame, index: ItemIndex) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(index)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = np.ones(len(batch), dtype=bool)
            for block in text_blocks(pc.utf8_lower(batch.column("text"))):
                clean[[block.first + text for text, _ in _leaks(shared.value, words(block))]] = False
            yield batch.filter(pa.array(clean))

    return map_batches(documents, keep, documents.schema)


def contaminated_documents(spark: SparkSession, location: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    return find_benchmark_passages(read_table(spark, location, "documents"), read_table(spark, location, "benchmark"))
