"""Quality rules: plain text statistics and an n-gram log-likelihood ratio.

Words and word pairs are hashed into ``BUCKETS`` buckets.  Two multinomials are
counted over them, one from trusted documents and one from the whole corpus.
The mean log ratio of a document's n-grams says how much more it resembles the
trusted text than the corpus at large, and a fixed threshold decides.

Everything is built-in Spark functions.  The corpus is read twice, once to count
and once to score; only bucket counts are shuffled, never texts.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.samples import read_table

BUCKETS = 1 << 14
TRUSTED_DOCUMENTS = 20_000
PRIOR_NGRAMS = 200_000
THRESHOLD = -0.07
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
_SCALE = 1000
_SPACE = r"[\x20\x09-\x0D]"


def split_words(text: Column) -> Column:
    """Stretches between ASCII white space; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{_SPACE}+"), "")


def _following(array: Column, places: int) -> Column:
    """The array from ``places`` elements on."""
    return F.slice(array, places + 1, F.greatest(F.size(array), F.lit(1)))


def ngram_buckets(words: Column) -> Column:
    """Bucket of every word and every pair of neighbouring words."""
    pairs = F.slice(F.arrays_zip(words.alias("a"), _following(words, 1).alias("b")),
                    1, F.greatest(F.size(words) - 1, F.lit(0)))
    return F.concat(F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int")),
                    F.transform(pairs, lambda p: F.pmod(F.xxhash64(p), F.lit(BUCKETS)).cast("int")))


def ratio_weights(documents: DataFrame, trusted: DataFrame) -> list[int]:
    """Log ratio of each bucket in thousandths, trusted text against all ``documents``.

    ``trusted`` lists ids (``doc_id``) whose number the caller bounds.  Their
    text is topped up by ``PRIOR_NGRAMS`` drawn like the corpus, so that a small
    trusted text says little about what it lacks.  Without any, all weights are 0.
    """
    marked = documents.select("doc_id", "text").join(
        F.broadcast(trusted.select("doc_id").distinct().withColumn("trusted", F.lit(1))), "doc_id", "left")
    counts = (marked.select("trusted", split_words(F.col("text")).alias("words"))
              .select("trusted", F.explode(ngram_buckets(F.col("words"))).alias("bucket"))
              .groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.count("trusted").alias("t")).collect())
    everything, chosen = sum(r["n"] for r in counts), sum(r["t"] for r in counts)
    weights = [0] * BUCKETS
    for r in counts if chosen else ():
        share = (r["n"] + 1) / (everything + BUCKETS)
        weights[r["bucket"]] = round(_SCALE * log((r["t"] + PRIOR_NGRAMS * share) / (chosen + PRIOR_NGRAMS) / share))
    return weights


def window_hashes(words: Column) -> Column:
    """Hash of every three-word window."""
    keys = F.transform(words, lambda w: F.xxhash64(w))
    pairs = F.zip_with(keys, _following(words, 1), lambda key, word: F.xxhash64(key, word))
    triples = F.zip_with(pairs, _following(words, 2), lambda key, word: F.xxhash64(key, word))
    return F.slice(triples, 1, F.greatest(F.size(words) - 2, F.lit(0)))


def _words_covered(places: Column) -> Column:
    """Number of words in the windows that start at the given places, in any order and number."""
    places = F.sort_array(places)
    gaps = F.zip_with(places, _following(places, 1), lambda x, y: F.least(F.coalesce(y - x, F.lit(3)), F.lit(3)))
    return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, n: total + n)


def with_repeated_words(rows: DataFrame, place_bits: int = 24) -> DataFrame:
    """Replace ``windows``, an array of window hashes, by ``n_repeat_words``.

    That is the number of words in windows that occur more than once.  Equal
    windows become neighbours when hashes are sorted with their places.  The
    fast way sorts single numbers, a shortened hash followed by the place.  If
    two different hashes look equal that way, or the text has too many windows,
    the whole hashes are sorted as pairs instead; the result is always exact.
    """
    def twins(ordered: Column, same: Callable[[Column, Column], Column], place: Callable[[Column], Column]) -> Column:
        """Places of each sorted window that equals the next one, and of that next one."""
        pairs = F.zip_with(ordered, _following(ordered, 1),
                           lambda x, y: F.when(same(x, y), F.array(place(x), place(y))))
        return F.filter(pairs, lambda pair: pair.isNotNull())

    others = [c for c in rows.columns if c != "windows"]
    windows, limit = F.col("windows"), 1 << place_bits
    short = F.sort_array(F.transform(windows, lambda h, i: F.shiftleft(h, place_bits).bitwiseOR(i.cast("long"))))
    near = twins(F.col("short"), lambda x, y: F.shiftrightunsigned(x.bitwiseXOR(y), place_bits) == 0,
                 lambda x: x.bitwiseAND(limit - 1).cast("int"))
    full = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    exact = twins(full, lambda x, y: x["h"] == y["h"], lambda x: x["i"])
    told_apart = (F.size(windows) < limit) & F.forall("near", lambda pair: windows[pair[0]] == windows[pair[1]])
    return (rows.select(*others, "windows", short.alias("short"))
            .select(*others, "windows", near.alias("near"))
            .withColumn("n_repeat_words", F.when(told_apart, _words_covered(F.flatten("near")))
                        .otherwise(_words_covered(F.flatten(exact))))
            .drop("windows", "near"))


def apply_quality_rules(documents: DataFrame, weights: list[int], threshold: float = THRESHOLD) -> DataFrame:
    """Statistics, ratio and verdict of every row of ``documents``.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, ratio, kept``.  Null and empty texts have no
    words and fail.  Other columns are ignored; repeated rows are judged each.
    """
    text = F.coalesce("text", F.lit(""))
    table = F.split(F.lit(",".join(map(str, weights))), ",").cast("array<int>")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(rf"[^{_SPACE[1:-1]}]"))
    total = F.aggregate(ngram_buckets(F.col("words")), F.lit(0).cast("long"), lambda t, b: t + table[b])
    ngrams = F.greatest(2 * F.size("words") - 1, F.lit(1))
    failed = ((F.col("n_words") < LEAST_WORDS)
              | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
    counted = (documents.select("doc_id", "text", split_words(F.col("text")).alias("words"), lines.alias("lines"))
               .select("doc_id", F.size("words").cast("long").alias("n_words"),
                       F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                       F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
                       (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                       window_hashes(F.col("words")).alias("windows"),
                       (total / (_SCALE * ngrams)).alias("ratio")))
    return (with_repeated_words(counted)
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("ratio") >= threshold))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "ratio", "kept"))


def document_rules(spark: SparkSession, location: str) -> DataFrame:
    """Quality statistics and verdict of every document.

    The trusted text is up to ``TRUSTED_DOCUMENTS`` documents labelled as good.
    """
    documents = read_table(spark, location, "documents")
    trusted = (read_table(spark, location, "labels").where("quality = 1").select("doc_id").distinct()
               .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_DOCUMENTS))
    return apply_quality_rules(documents, ratio_weights(documents, trusted))
