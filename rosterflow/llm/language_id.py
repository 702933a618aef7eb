"""Language identification: multinomial naive Bayes over hashed character n-grams.

Every training text adds its n-gram counts to its language's row of a fixed-size
matrix.  Tasks add up their own texts first, so the shuffle carries counts, not
text.  The resulting log-probability matrix (languages x buckets) is broadcast,
and each batch of texts is scored by looking up the n-grams it contains.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.samples import id_remainder, read_table
from rosterflow.llm.text_arrays import SpanHasher, character_ngrams, character_starts, sums_by_text, text_blocks
from rosterflow.llm.workers import map_batches

UNDETERMINED = "und"
BUCKETS = 1 << 14
NGRAM_SIZES = (1, 3)
_MOST_LANGUAGES_HELD = 64


def _ngram_buckets(block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    hasher, starts = SpanHasher(block.data), character_starts(block)
    for n in NGRAM_SIZES:
        keys, bounds = character_ngrams(block, n, hasher, starts)
        yield (keys % np.uint64(BUCKETS)).astype(np.int32), bounds


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, np.ndarray] = {}

    def emptied() -> Iterator[pa.RecordBatch]:
        for lang, counts in held.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(at), pa.string()), pa.array(at.astype(np.int32)), pa.array(counts[at])],
                ["lang", "bucket", "n"])
        held.clear()

    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), dtype=object)
        for block in text_blocks(batch.column("text")):
            own = langs[block.first:block.first + len(block.offsets) - 1]
            names, which = np.unique(own.astype(str), return_inverse=True)
            for name in names:
                held.setdefault(name, np.zeros(BUCKETS + 1, np.int64))
            documents = np.bincount(which, minlength=len(names))
            for name, n in zip(names, documents, strict=True):
                held[name][BUCKETS] += n
            for buckets, bounds in _ngram_buckets(block):
                of = np.repeat(which, np.diff(bounds))
                counts = np.bincount(of * BUCKETS + buckets, minlength=len(names) * BUCKETS)
                for i, name in enumerate(names):
                    held[name][:BUCKETS] += counts[i * BUCKETS:(i + 1) * BUCKETS]
            if len(held) > _MOST_LANGUAGES_HELD:
                yield from emptied()
    yield from emptied()


class LanguageModel:
    """Language names, log-probabilities (buckets x languages) and log-priors."""

    def __init__(self, names: list[str], log_prob: np.ndarray, log_prior: np.ndarray):
        self.names, self.log_prob, self.log_prior = names, log_prob, log_prior


def train_language_model(examples: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Fit on all rows of ``text, lang``; rows without a language or text are left out.

    The model has one row of ``BUCKETS`` numbers per distinct language, whatever
    the size of the corpus.
    """
    rows = (examples.select("text", F.col("lang").cast("string").alias("lang"))
              .where(F.col("lang").isNotNull() & F.col("text").isNotNull()))
    counts = (map_batches(rows, _count_batches, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    names = sorted(set(counts.column("lang").to_pylist()))
    matrix = np.zeros((BUCKETS + 1, len(names)))
    if names:
        column = np.searchsorted(np.array(names), np.array(counts.column("lang").to_pylist()))
        matrix[counts.column("bucket").to_numpy(), column] = counts.column("n").to_numpy()
    grams = matrix[:BUCKETS] + smoothing
    log_prior = np.log(np.maximum(matrix[BUCKETS], 1) / max(matrix[BUCKETS].sum(), 1))
    return LanguageModel(names, np.log(grams / grams.sum(axis=0)).astype(np.float32), log_prior)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` of every row of ``documents``.

    ``score`` is the posterior probability of the predicted language.  Null texts
    and texts without any letter are ``und`` with score 0, as is every text when
    the model knows no language.  Ties go to the first language by name.  Other
    columns of ``documents`` are ignored; repeated rows are scored each.
    """
    id_type = documents.schema["doc_id"].dataType
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.names, UNDETERMINED], dtype=object)
        for batch in batches:
            best = np.full(len(batch), len(model.names))
            sure = np.zeros(len(batch))
            for block in text_blocks(batch.column("text")) if model.names else ():
                joint = np.tile(model.log_prior, (len(block.offsets) - 1, 1))
                for buckets, bounds in _ngram_buckets(block):
                    joint += sums_by_text(model.log_prob[buckets], bounds)
                rows = slice(block.first, block.first + len(joint))
                top = joint.argmax(axis=1)
                best[rows] = top
                sure[rows] = 1 / np.exp(joint - joint.max(axis=1, keepdims=True)).sum(axis=1)
            lettered = batch.column("lettered").to_numpy(zero_copy_only=False)
            best[~lettered], sure[~lettered] = len(model.names), 0
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(sure)],
                ["doc_id", "lang_pred", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    return map_batches(documents.select("doc_id", "text", lettered), score,
                       f"doc_id {id_type.simpleString()}, lang_pred string, score double")


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Predicted language of every document, learnt from four fifths of the documents.

    ``held_out`` marks the fifth that took no part in training.
    """
    documents = read_table(spark, location, "documents")
    model = train_language_model(documents.where(id_remainder("doc_id", 5) != 0))
    return identify_languages(documents, model).select(
        "doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")
