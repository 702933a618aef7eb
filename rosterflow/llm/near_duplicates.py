"""Near-duplicate classes of documents by weighted MinHash, banding and exact verification.

1. Texts with the same shingles are one text from here on.
2. Signatures are cut into bands; texts that agree on a band meet in its bucket.
3. In each bucket every text is compared with one hub only, so a group of copies
   costs as many comparisons as it has texts, not their square.
4. Linked texts form classes.  Texts that share a bucket with another class are
   then compared with all of it, in chunks, so that no link is lost.

A comparison starts with a few bits of both signatures, inside the join.  Pairs
that may reach the threshold are verified on the exact multiset overlap.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.bag_minhash import SLOTS, overlaps, shingle_bags, signatures
from rosterflow.llm.samples import read_table
from rosterflow.llm.text_arrays import Block, mix, text_blocks
from rosterflow.llm.workers import map_batches
from rosterflow.operators.graph import connected_components
from rosterflow.session import shared_dir

SIMILARITY = 0.8
BAND_SLOTS = 4
CHUNK = 64
SKETCH = ("s0", "s1", "s2", "s3")


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: digests of its shingles, their number, band keys and a four-word sketch."""
    salts = mix(np.arange(SLOTS, dtype=np.uint64))
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            bags = shingle_bags(block)
            points = mix(signatures(bags).view(np.uint64) + salts)
            bands = mix(points.reshape(len(points), -1, BAND_SLOTS).sum(axis=2, dtype=np.uint64)).view(np.int64)
            pairs = (points & np.uint64(3)).reshape(len(points), len(SKETCH), -1)
            shifts = np.arange(pairs.shape[2], dtype=np.uint64) * np.uint64(2)
            sketch = (pairs << shifts).sum(axis=2, dtype=np.uint64).view(np.int64)
            digest = bags.digest.view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id")[block.first:block.first + len(points)],
                 pa.array(digest[:, 0]), pa.array(digest[:, 1]), pa.array(bags.total),
                 *(pa.array(sketch[:, i]) for i in range(len(SKETCH))),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(bands) + 1) * bands.shape[1], pa.int32()),
                                          pa.array(bands.ravel()))],
                ["id", "d0", "d1", "n", *SKETCH, "bands"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        similarity = np.zeros(len(batch))
        right = list(text_blocks(batch.column("text_b"), 1 << 62))
        for left in text_blocks(batch.column("text_a")):
            rows = slice(left.first, left.first + len(left.offsets) - 1)
            offsets = right[0].offsets[rows.start:rows.stop + 1]
            other = Block(0, offsets - offsets[0], right[0].data[offsets[0]:offsets[-1]])
            similarity[rows] = overlaps(shingle_bags(left), shingle_bags(other))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(similarity)],
                                         ["a", "b", "similarity"])


def most_different(threshold: float, deviations: float = 4.2) -> int:
    """How many of the two-bit slots of a pair at the threshold may differ.

    One pair in some 50,000 that lie exactly at the threshold differs in more.
    """
    rate = 0.75 * (1 - threshold)
    return int(SLOTS * rate + deviations * (SLOTS * rate * (1 - rate)) ** 0.5)


def _may_be_similar(left: str, right: str, threshold: float) -> Column:
    """Size ratio and sketches of two sides allow the threshold."""
    odd_bits = F.lit(0x5555555555555555)
    differing = []
    for word in SKETCH:
        x = F.col(f"{left}.{word}").bitwiseXOR(F.col(f"{right}.{word}"))
        differing.append(F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(odd_bits)))
    smaller, larger = F.least(f"{left}.n", f"{right}.n"), F.greatest(f"{left}.n", f"{right}.n")
    return (reduce(Column.__add__, differing) <= most_different(threshold)) & (smaller >= larger * threshold)


def _verified(pairs: DataFrame, texts: DataFrame, id_type: str) -> DataFrame:
    """``a, b, similarity`` of distinct pairs, measured on their whole texts."""
    named = lambda side: texts.select(F.col("id").alias(side), F.col("text").alias(f"text_{side}"))
    rows = pairs.join(named("b"), "b").join(named("a"), "a").select("a", "b", "text_a", "text_b")
    return map_batches(rows, _compare, f"a {id_type}, b {id_type}, similarity double").checkpoint()


def _components(links: DataFrame) -> DataFrame:
    """``id, class`` of all linked texts, the class being its smallest id."""
    ends = links.select(F.explode(F.array("a", "b")).alias("node"), F.col("a").alias("key"))
    return connected_components(ends.select("node"), ends).select(
        F.col("node").alias("id"), F.col("component").alias("class"))


def _compare_chunks(threshold: float):
    """Function that compares two lists of texts, each with each, and yields the similar pairs."""
    def bags(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text and key of every shingle, repeats told apart by their number, and sizes of the texts."""
        block = next(text_blocks(texts, 1 << 62))
        found = shingle_bags(block)
        at = np.repeat(np.arange(len(found.key)), found.weight)
        nth = np.arange(len(at)) - np.repeat(np.cumsum(found.weight) - found.weight, found.weight)
        return found.text[at], mix(found.key[at] + nth.astype(np.uint64)), found.total

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ids_a, texts_a, ids_b, texts_b = (batch.column(c)[row].values for c in ("ids_a", "texts_a", "ids_b", "texts_b"))
                (text_a, key_a, size_a), (text_b, key_b, size_b) = bags(texts_a), bags(texts_b)
                common = np.intersect1d(key_a, key_b)
                sides = []
                for text, key, size in ((text_a, key_a, size_a), (text_b, key_b, size_b)):
                    at = np.minimum(np.searchsorted(common, key), max(len(common) - 1, 0))
                    there = common[at] == key if len(common) else np.zeros(len(key), bool)
                    side = np.zeros((len(size), len(common)), np.float32)
                    side[text[there], at[there]] = 1
                    sides.append(side)
                shared = sides[0] @ sides[1].T
                i, j = np.nonzero(shared >= threshold * (size_a[:, None] + size_b - shared) - 1e-3)
                yield pa.RecordBatch.from_arrays([ids_a.take(pa.array(i)), ids_b.take(pa.array(j))], ["a", "b"])

    return compare


def _links_across(met: DataFrame, classes: DataFrame, texts: DataFrame, id_type: str, threshold: float) -> DataFrame:
    """Links between texts that share a bucket but not yet a class.

    In each bucket the class with most texts is the main one; texts of other
    classes whose sketch comes near any text of another class are strays of it.
    All strays of a main class are compared with its texts and with one another.
    They travel in chunks of about ``CHUNK`` texts, so that neither a row nor a
    task holds a whole group, and only links leave the comparison.
    """
    placed = met.join(classes, "id", "left").withColumn("class", F.coalesce("class", "id"))
    main = (placed.groupBy("band", "class").agg(F.count(F.lit(1)).alias("texts"))
            .groupBy("band").agg(F.max_by("class", "texts").alias("main"), F.count(F.lit(1)).alias("classes"))
            .where("classes > 1").select("band", "main"))
    mixed = placed.drop("texts").join(main, "band").checkpoint()
    x, y = mixed.where("class != main").alias("x"), mixed.alias("y")
    strays = (x.join(y, (F.col("x.band") == F.col("y.band")) & (F.col("x.class") != F.col("y.class"))
                     & _may_be_similar("x", "y", threshold), "left_semi")
              .select("main", "id").distinct().withColumn("stray", F.lit(True)))
    own = mixed.where("class = main").select("main", "id").distinct().join(strays.select("main").distinct(), "main")
    placed = strays.unionByName(own.withColumn("stray", F.lit(False))).checkpoint()
    sizes = placed.groupBy("main", "stray").agg(F.ceil(F.count(F.lit(1)) / CHUNK).alias("chunks"))
    chunks = (placed.join(sizes, ["main", "stray"]).join(texts, "id")
              .groupBy("main", "stray", F.pmod(F.xxhash64("id"), F.col("chunks")).alias("chunk"))
              .agg(F.collect_list(F.struct("id", F.coalesce("text", F.lit("")).alias("text"))).alias("rows"))
              .select("main", "stray", "chunk", F.col("rows.id").alias("ids"), F.col("rows.text").alias("texts")))
    left = chunks.where("stray").select("main", "chunk", F.col("ids").alias("ids_a"), F.col("texts").alias("texts_a"))
    # every chunk goes to each chunk of strays, so the comparisons of one class spread over tasks
    right = (chunks.join(sizes.where("stray").select("main", "chunks"), "main")
             .select("main", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).alias("chunk"),
                     F.col("ids").alias("ids_b"), F.col("texts").alias("texts_b")))
    return map_batches(left.join(right, ["main", "chunk"]).drop("main", "chunk"), _compare_chunks(threshold),
                       f"a {id_type}, b {id_type}").where("a != b").distinct().checkpoint()


def duplicate_classes(documents: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """``doc_id, class_id`` of every row: documents linked by similarity share the smallest id.

    Similarity is the weighted Jaccard index of five-word shingles, words taken
    in lower case and without punctuation; links are transitive.  Null texts and
    texts without words resemble nothing and keep their own id.  Ids are expected
    to be unique; repeated rows fall into one class.  Other columns are ignored.
    """
    shared_dir(documents.sparkSession)
    id_type = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select(F.col("doc_id").alias("id"), F.lower("text").alias("text"))
    signed = map_batches(texts, _sign, f"id {id_type}, d0 long, d1 long, n long, "
                         + ", ".join(f"{s} long" for s in SKETCH) + ", bands array<long>").checkpoint()
    distinct = signed.where("n > 0").groupBy("d0", "d1").agg(F.min("id").alias("first")).checkpoint()
    firsts = signed.join(distinct.select(F.col("first").alias("id")), "id", "left_semi").dropDuplicates(["id"])

    banded = firsts.select("id", "n", *SKETCH, F.explode("bands").alias("band"))
    crowd = banded.groupBy("band").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    met = banded.join(crowd, "band").checkpoint()
    degree = met.groupBy("id").agg(F.sum("texts").alias("degree"))
    hubs = (met.select("id", "band").join(degree, "id").groupBy("band")
            .agg(F.max_by("id", "degree").alias("hub"), F.min("id").alias("least")))
    spokes = (met.select("id", "band").join(hubs, "band")
              .select("id", F.explode(F.array("hub", "least")).alias("other")).where("id != other")
              .select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct())
    sketches = firsts.select("id", "n", *SKETCH)
    near = (spokes.join(sketches.alias("x"), F.col("a") == F.col("x.id"))
            .join(sketches.alias("y"), F.col("b") == F.col("y.id"))
            .where(_may_be_similar("x", "y", threshold)).select("a", "b"))
    compared = _verified(near, texts, id_type)
    links = compared.where(F.col("similarity") >= threshold)

    links = links.select("a", "b").unionByName(_links_across(met, _components(links), texts, id_type, threshold))

    classes = (distinct.join(_components(links).withColumnRenamed("id", "first"), "first", "left")
               .select("d0", "d1", F.coalesce("class", "first").alias("class")))
    own = F.when(F.col("n") > 0, F.col("class")).otherwise(F.col("id"))
    return signed.select("id", "n", "d0", "d1").join(classes, ["d0", "d1"], "left").select(
        F.col("id").alias("doc_id"), own.alias("class_id"))


def keep_one_of_each(documents: DataFrame, threshold: float = SIMILARITY) -> DataFrame:
    """The rows of ``documents``, with all their columns, without near copies.

    Of each class the document with the smallest id stays; of rows that repeat
    both id and text, one.
    """
    copies = duplicate_classes(documents, threshold).where("doc_id != class_id").select("doc_id").distinct()
    return documents.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(documents.columns)


def document_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return duplicate_classes(read_table(spark, location, "documents"))
