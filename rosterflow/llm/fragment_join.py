"""Similarity join of word-shingle sets by vertical partitioning.

All shingles have one global order, that of their hashes.  The order is cut into
fragments, and with it every text's set into segments.

Candidates.  Two sets that are similar enough differ in few shingles, so in most
fragments their segments are equal.  A set therefore sends out the hashes of its
longest segments, just so many that a similar set must send one of them too.
Long equal segments are rare by chance: a passage that many texts share doesn't
bring them together.  The number of fragments depends on the size of the sets.
Sets of neighbouring size classes meet in the fragments of the larger class.

Overlaps.  For each candidate pair the common shingles are counted fragment by
fragment and summed up per pair.

Copies.  Equal sets are one set from here on.  Where many sets meet, each is
first compared with one hub only.  Then only sets that are still in different
classes are compared, unless their bit patterns already show too many
differences.  So a large group of near copies isn't compared all with all, yet
no link between two classes is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterflow.llm.samples import read_table
from rosterflow.llm.text_arrays import mix, word_keys
from rosterflow.llm.workers import map_batches
from rosterflow.operators.graph import connected_components
from rosterflow.session import run_dir

SHINGLE_WORDS = 4
#: Least similarity of linked sets, in hundredths.
SIMILARITY = 85
#: Pivots that cut the order for counting overlaps.
FRAGMENTS = 16
KEY_PLACES = 1 << 18
#: Words of 64 bits; every shingle flips one bit of a text's pattern.
PATTERN = tuple(f"p{i}" for i in range(16))

_WORD_BYTES = np.ones(256, dtype=bool)
_WORD_BYTES[[9, 10, 11, 12, 13, 32]] = False
_PLACES = np.array([3, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


class Sets(NamedTuple):
    """Distinct shingles of some texts, in the global order within each text, and each text's first one."""

    first: int
    text: np.ndarray
    key: np.ndarray
    bounds: np.ndarray


def shingle_sets(column: pa.Array) -> Iterator[Sets]:
    """Sets of the four-word shingles of each text; a shorter text with words is one shingle."""
    for found in word_keys(column, _WORD_BYTES):
        sizes = np.diff(found.bounds)
        text = np.repeat(np.arange(len(sizes)), sizes)
        left = np.repeat(found.bounds[1:], sizes) - np.arange(len(text))
        key = np.zeros(len(text), np.uint64)
        for ahead, factor in enumerate(_PLACES):
            key[:len(text) - ahead] += np.where(left[:len(text) - ahead] > ahead, found.key[ahead:] * factor, np.uint64(0))
        whole = (left >= SHINGLE_WORDS) | (left == np.repeat(sizes, sizes))
        text, key = text[whole], mix(key[whole])
        order = np.lexsort((key, text))
        text, key = text[order], key[order]
        new = np.ones(len(key), dtype=bool)
        new[1:] = (text[1:] != text[:-1]) | (key[1:] != key[:-1])
        text, key = text[new], key[new]
        yield Sets(found.first, text, key, np.searchsorted(text, np.arange(len(sizes) + 1)))


def most_different(left: np.ndarray, right: np.ndarray, threshold: int) -> np.ndarray:
    """Shingles that only one of two linked sets of these sizes can have, at most."""
    return (100 - threshold) * (left + right) // (100 + threshold)


def size_classes(largest: int, threshold: int) -> np.ndarray:
    """Upper ends of the size classes; a set's partners lie in its own or a neighbouring class."""
    ends = [1]
    while ends[-1] < largest:
        ends.append(-(-ends[-1] * 100 * 100 // threshold ** 2) + 1)
    return np.array(ends)


def _segments(keys: np.ndarray, text: np.ndarray, fragments: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text, fragment, length and hash of the segments of some sets that aren't empty."""
    fragment = ((keys >> np.uint64(32)) * fragments[text].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
    begin = np.ones(len(keys), dtype=bool)
    begin[1:] = (text[1:] != text[:-1]) | (fragment[1:] != fragment[:-1])
    at = np.flatnonzero(begin)
    return text[at], fragment[at], np.diff(at, append=len(keys)), np.add.reduceat(mix(keys + np.uint64(1)), at)


def segment_hashes(sets: Sets, threshold: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of the segments that texts send out, such that linked texts have one in common.

    Texts agree on all but ``most_different`` fragments.  If each sends all but as
    many as surely agree, in an order that only depends on the segments, one that
    agrees is among them.
    """
    sizes = np.diff(sets.bounds)
    ends = size_classes(int(sizes.max(initial=1)) * 2, threshold)
    own = np.searchsorted(ends, sizes)
    partner = sizes * 100 // threshold
    texts, hashes = [], []
    for level, limit in ((own, np.minimum(partner, ends[own])), (own + 1, partner)):
        level = np.minimum(level, len(ends) - 1)
        apart = most_different(sizes, limit, threshold)
        fragments = most_different(ends[level], ends[level], threshold) * 8 // 7 + 2
        # equal sets are one already, and a set whose partners are all in its own class stays there
        active = (apart > 0) & ((level == own) | (partner > ends[own]))
        some = active[sets.text]
        if not some.any():
            continue
        text, fragment, length, content = _segments(sets.key[some], sets.text[some], fragments)
        filled = np.bincount(text, minlength=len(sizes))
        for t in np.flatnonzero(active & (filled <= apart)):  # rare: empty segments have to serve, too
            empty = np.setdiff1d(np.arange(fragments[t]), fragment[text == t])
            text, fragment = np.append(text, np.full(len(empty), t)), np.append(fragment, empty)
            length = np.append(length, np.zeros(len(empty), np.int64))
            content = np.append(content, np.zeros(len(empty), np.uint64))
        content = mix(content + mix(fragment.astype(np.uint64) + (level[text].astype(np.uint64) << np.uint64(32))))
        order = np.lexsort((content, -length, text))
        text, content = text[order], content[order]
        sent = np.arange(len(text)) - np.searchsorted(text, text) <= apart[text]
        texts.append(text[sent])
        hashes.append(content[sent])
    return (np.concatenate(texts), np.concatenate(hashes)) if texts else (np.zeros(0, np.int64), np.zeros(0, np.uint64))


def _patterns(sets: Sets) -> np.ndarray:
    """Parity of the shingles that fall on each bit, for every text."""
    words = np.zeros((len(sets.bounds) - 1, len(PATTERN)), np.uint64)
    at = sets.text * len(PATTERN) + (sets.key & np.uint64(len(PATTERN) - 1)).astype(np.int64)
    np.bitwise_xor.at(words.reshape(-1), at, np.uint64(1) << (sets.key >> np.uint64(8) & np.uint64(63)))
    return words.view(np.int64)


def _digests(sets: Sets) -> np.ndarray:
    """Two 64-bit sums per text that are equal for equal sets."""
    digest = np.zeros((len(sets.bounds) - 1, 2), np.uint64)
    some = np.diff(sets.bounds) > 0
    if some.any():
        both = np.stack([mix(sets.key + np.uint64(2)), mix(sets.key + np.uint64(3))], axis=1)
        digest[some] = np.add.reduceat(both, sets.bounds[:-1][some], axis=0)
    return digest.view(np.int64)


def _describe(threshold: int):
    """Function that gives size, digest, bit pattern and outgoing segments of every text's set."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sets in shingle_sets(batch.column("text")):
                texts = len(sets.bounds) - 1
                text, content = segment_hashes(sets, threshold)
                order = np.argsort(text, kind="stable")
                bounds = np.searchsorted(text[order], np.arange(texts + 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[sets.first:sets.first + texts], pa.array(np.diff(sets.bounds)),
                     *(pa.array(part) for part in (*_digests(sets).T, *_patterns(sets).T)),
                     pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(content[order].view(np.int64)))],
                    ["doc_id", "n", "d0", "d1", *PATTERN, "sent"])

    return describe


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments of each text between the fixed pivots, if the text still has the set it is wanted for."""
    for batch in batches:
        wanted = np.stack([batch.column(c).to_numpy() for c in ("d0", "d1")], axis=1)
        for sets in shingle_sets(batch.column("text")):
            rows = slice(sets.first, sets.first + len(sets.bounds) - 1)
            same = (_digests(sets) == wanted[rows]).all(axis=1)
            text, fragment, length, _ = _segments(sets.key, sets.text, np.full(len(same), FRAGMENTS))
            begin = np.cumsum(length) - length
            for t in np.flatnonzero(same):  # one text at a time, so that a row's keys are copied once
                some = slice(*np.searchsorted(text, [t, t + 1]))
                bounds = np.append(begin[some], sets.bounds[t + 1]) - sets.bounds[t]
                keys = pa.array(sets.key[sets.bounds[t]:sets.bounds[t + 1]].view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(batch.column("number")[sets.first + t], len(bounds) - 1),
                     pa.array(fragment[some]), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), keys)],
                    ["number", "fragment", "keys"])


def _may_be_linked(left: str, right: str, threshold: int) -> Column:
    """Sizes and bit patterns of two sets allow a link; a lower bound, so no link is lost."""
    apart = reduce(Column.__add__, [F.bit_count(F.col(f"{left}.{p}").bitwiseXOR(F.col(f"{right}.{p}"))) for p in PATTERN])
    n, m = F.col(f"{left}.n"), F.col(f"{right}.n")
    return (100 * F.least(n, m) >= threshold * F.greatest(n, m)) & (apart * (100 + threshold) <= (100 - threshold) * (n + m))


def _likely(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """Rows whose ``key`` may be among those of ``wanted``, so that a join with it moves little else.

    Only places of key hashes are broadcast, and there are ``KEY_PLACES`` of them at most.
    """
    place = lambda column: F.pmod(F.xxhash64(column), F.lit(KEY_PLACES))
    places = wanted.select(place(F.col(key)).alias("place")).distinct()
    return rows.join(F.broadcast(places), place(rows[key]) == F.col("place"), "left_semi")


class _Join:
    """One run: texts, their described sets and a folder for what is saved in between."""

    def __init__(self, documents: DataFrame, threshold: int):
        self.spark, self.threshold = documents.sparkSession, threshold
        self.folder = run_dir(self.spark, "fragment-join")
        self.texts = documents.select("doc_id", "text")
        id_type = documents.schema["doc_id"].dataType.simpleString()
        self.sets = self.saved("sets", map_batches(
            self.texts, _describe(threshold), f"doc_id {id_type}, n long, d0 long, d1 long, "
            + ", ".join(f"{p} long" for p in PATTERN) + ", sent array<long>")
            .withColumn("number", F.monotonically_increasing_id()))

    def saved(self, name: str, rows: DataFrame) -> DataFrame:
        """Write rows to the shared folder; Spark then knows their size and broadcasts small ones only."""
        rows.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.schema(rows.schema).parquet(f"{self.folder}/{name}")

    def segments_of(self, numbers: DataFrame) -> DataFrame:
        """``number, fragment, keys``: the wanted sets, cut at the fixed pivots.  The texts are read once more."""
        wanted = self.saved("wanted", self.sets.select("doc_id", "number", "d0", "d1").join(numbers, "number", "left_semi"))
        texts = _likely(self.texts, "doc_id", wanted).alias("t").join(wanted.alias("w"), F.col("t.doc_id").eqNullSafe(F.col("w.doc_id")))
        return self.saved("segments", map_batches(
            texts.select("number", "d0", "d1", "text"), _cut, "number long, fragment long, keys array<long>"))

    def links(self, name: str, pairs: DataFrame, segments: DataFrame) -> DataFrame:
        """Those of the pairs ``a, b`` of set numbers that are similar enough, by counts per fragment."""
        pairs = self.saved(f"{name}-pairs", pairs)
        side = lambda end: _likely(segments.select(F.col("number").alias(end), "fragment", F.col("keys").alias(f"keys_{end}")),
                                   end, pairs)
        common = F.size(F.array_intersect("keys_a", "keys_b"))
        shared = (pairs.join(side("a"), "a").join(side("b"), ["b", "fragment"])
                  .groupBy("a", "b", "fragment").agg(F.max(common).alias("common"))  # repeated rows count once
                  .groupBy("a", "b").agg(F.sum("common").alias("common")))
        size = lambda end: self.sets.select(F.col("number").alias(end), F.col("n").alias(f"n_{end}"))
        both = F.col("n_a") + F.col("n_b") - F.col("common")
        return self.saved(f"{name}-links", shared.join(size("a"), "a").join(size("b"), "b")
                          .where(100 * F.col("common") >= self.threshold * both).select("a", "b"))


def _classes(links: DataFrame) -> DataFrame:
    """``number, class`` of all linked sets."""
    ends = links.select(F.explode(F.array("a", "b")).alias("node"), F.struct("a", "b").alias("key"))
    return connected_components(ends.select("node"), ends).select(
        F.col("node").alias("number"), F.col("component").alias("class"))


def link_documents(documents: DataFrame, threshold: int = SIMILARITY) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row: linked documents share the smallest id.

    Two documents are linked if at least ``threshold`` hundredths of their
    distinct four-word shingles are common to both.  Words are what white space
    separates, ASCII letters in lower case.  A text of one to three words is a
    single shingle.  Links are transitive and none is missed.

    Null texts and texts without words have no shingles, are linked with nothing
    and keep their own id.  Repeated rows are linked like other equal texts.  A
    null id never names a component, unless it holds no other.  Other columns are
    ignored.
    """
    run = _Join(documents, threshold)
    sets = run.sets
    distinct = run.saved("distinct", sets.where("n > 0").groupBy("d0", "d1").agg(F.min("number").alias("number")))
    sent = (sets.select("number", "sent").join(distinct.select("number"), "number", "left_semi")
            .select("number", F.explode("sent").alias("segment")))
    many = F.count(F.lit(1)).over(Window.partitionBy("segment"))
    met = run.saved("met", sent.withColumn("sets", many).where("sets > 1"))

    degree = met.groupBy("number").agg(F.sum("sets").alias("degree"))
    hubs = met.join(degree, "number").groupBy("segment").agg(F.max_by("number", F.struct("degree", "number")).alias("hub"))
    spokes = (met.join(hubs, "segment").where("number != hub")
              .select(F.least("number", "hub").alias("a"), F.greatest("number", "hub").alias("b")).distinct())
    traits = sets.select("number", "n", *PATTERN)
    near = (spokes.join(traits.alias("x"), F.col("a") == F.col("x.number"))
            .join(traits.alias("y"), F.col("b") == F.col("y.number"))
            .where(_may_be_linked("x", "y", threshold)).select("a", "b"))
    segments = run.segments_of(met.select("number"))
    links = run.links("hubs", near, segments)

    placed = met.join(_classes(links), "number", "left").withColumn("class", F.coalesce("class", "number"))
    main = (placed.groupBy("segment", "class").agg(F.count(F.lit(1)).alias("sets")).groupBy("segment")
            .agg(F.max_by("class", F.struct("sets", "class")).alias("main"), F.count(F.lit(1)).alias("classes"))
            .where("classes > 1").select("segment", "main"))
    mixed = run.saved("mixed", placed.select("segment", "number", "class").join(main, "segment").join(traits, "number"))
    x, y = mixed.where("class != main").alias("x"), mixed.alias("y")
    across = (x.join(y, (F.col("x.segment") == F.col("y.segment")) & (F.col("x.class") != F.col("y.class"))
                     & ((F.col("y.class") == F.col("y.main")) | (F.col("x.number") < F.col("y.number")))
                     & _may_be_linked("x", "y", threshold))
              .select(F.least("x.number", "y.number").alias("a"), F.greatest("x.number", "y.number").alias("b")).distinct())
    links = links.unionByName(run.links("across", across, segments))

    grouped = distinct.join(_classes(links), "number", "left").select("d0", "d1", F.coalesce("class", "number").alias("class"))
    members = sets.select("doc_id", "n", "d0", "d1").join(grouped, ["d0", "d1"], "left")
    least = members.where("n > 0").groupBy("class").agg(F.min("doc_id").alias("component_id"))
    return members.join(least, "class", "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def document_links(spark: SparkSession, location: str) -> DataFrame:
    """Component of similar documents for every document."""
    return link_documents(read_table(spark, location, "documents"))
