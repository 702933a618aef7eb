"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages and only the bag is labelled.  Every passage is
encoded (byte and hashed three-character counts through one tanh layer), a
gated attention layer weighs the passages of a document, and a logistic unit
scores their weighted sum.  Training learns encoder, attention and classifier
together from document labels alone.

Passages are encoded and scored inside Spark tasks.  The model is fitted on a
bounded sample of labelled documents, whose counted passages come to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.samples import id_remainder, labelled_sample, read_table
from rosterflow.llm.text_arrays import (
    Block, SpanHasher, character_ngrams, character_starts, sums_by_text, text_blocks)
from rosterflow.llm.workers import map_batches

PASSAGE_BYTES = 512
GRAM_BUCKETS = 256
FEATURES = 256 + GRAM_BUCKETS
TRAINING_DOCUMENTS = 4000
THRESHOLD = 0.3
LEAST_STEPS = 300


def passage_counts(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Byte and n-gram counts of each passage, and each text's first passage.

    Passages are consecutive stretches of ``PASSAGE_BYTES``; the last may be
    shorter, and an empty text has one empty passage.
    """
    sizes = np.diff(block.offsets)
    per_text = np.maximum(-(-sizes // PASSAGE_BYTES), 1)
    bounds = np.concatenate([[0], np.cumsum(per_text)])
    text_of = np.repeat(np.arange(len(sizes)), sizes)
    passage = bounds[text_of] + (np.arange(len(block.data)) - block.offsets[text_of]) // PASSAGE_BYTES
    hasher, starts = SpanHasher(block.data), character_starts(block)
    keys, first = character_ngrams(block, 3, hasher, starts)
    counts = np.bincount(passage * FEATURES + block.data, minlength=bounds[-1] * FEATURES)
    if len(keys):
        # the n-grams of a text begin at its characters, in order
        begin = np.searchsorted(starts, block.offsets[:-1])
        at = starts[np.repeat(begin - first[:-1], np.diff(first)) + np.arange(len(keys))]
        grams = 256 + (keys % np.uint64(GRAM_BUCKETS)).astype(np.int64)
        counts += np.bincount(passage[at] * FEATURES + grams, minlength=bounds[-1] * FEATURES)
    return counts.reshape(-1, FEATURES).astype(np.uint16), bounds


def _scaled(counts: np.ndarray) -> np.ndarray:
    """Log counts, scaled so that short passages count as much as long ones."""
    x = np.log1p(counts.astype(np.float32))
    return x * (8 / np.maximum(np.sqrt((counts.sum(axis=1, keepdims=True, dtype=np.float32))), 1))


class PassageModel:
    """Encoder, gated attention and classifier weights of the bag model."""

    def __init__(self, hidden: int = 32, gates: int = 16, seed: int = 5):
        draw = np.random.RandomState(seed)
        normal = lambda *shape: (draw.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        self.p = {"W": normal(FEATURES, hidden) * 0.3, "b": np.zeros(hidden, np.float32),
                  "V": normal(hidden, gates), "U": normal(hidden, gates), "w": normal(gates),
                  "c": normal(hidden), "d": np.zeros(1, np.float32)}

    def forward(self, x: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
        """Passage encodings, attention weights and document probabilities."""
        p, out = self.p, {}
        out["h"] = np.tanh(x @ p["W"] + p["b"])
        out["v"] = np.tanh(out["h"] @ p["V"])
        out["u"] = 1 / (1 + np.exp(-(out["h"] @ p["U"])))
        raw = np.exp(np.clip((out["v"] * out["u"]) @ p["w"], -20, 20))
        of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        out["a"] = raw / sums_by_text(raw, bounds)[of]
        out["z"] = sums_by_text(out["h"] * out["a"][:, None], bounds)
        out["y"] = 1 / (1 + np.exp(-np.clip(out["z"] @ p["c"] + p["d"], -30, 30)))
        out["of"] = of
        return out

    def gradients(self, x: np.ndarray, bounds: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Mean gradient of the log loss over the documents."""
        p, f = self.p, self.forward(x, bounds)
        by_doc = (f["y"] - label) / len(label)
        dz = by_doc[:, None] * p["c"]
        da = (f["h"] * dz[f["of"]]).sum(axis=1)
        ds = f["a"] * (da - sums_by_text(f["a"] * da, bounds)[f["of"]])
        gated = ds[:, None] * p["w"]
        dv = gated * f["u"] * (1 - f["v"] ** 2)
        du = gated * f["v"] * f["u"] * (1 - f["u"])
        dh = (f["a"][:, None] * dz[f["of"]] + dv @ p["V"].T + du @ p["U"].T) * (1 - f["h"] ** 2)
        return {"W": x.T @ dh.astype(np.float32), "b": dh.sum(axis=0), "V": f["h"].T @ dv, "U": f["h"].T @ du,
                "w": (f["v"] * f["u"]).T @ ds, "c": f["z"].T @ by_doc, "d": by_doc.sum(keepdims=True)}

    def fit(self, counts: np.ndarray, bounds: np.ndarray, label: np.ndarray, epochs: int = 12,
            batch: int = 64, rate: float = 0.004, decay: float = 1e-3, seed: int = 6) -> PassageModel:
        """Adam over batches of whole documents."""
        draw, step = np.random.RandomState(seed), 0
        first = {k: np.zeros_like(v) for k, v in self.p.items()}
        second = {k: np.zeros_like(v) for k, v in self.p.items()}
        parts = max(len(label) // batch, 1)
        for _ in range(max(epochs, LEAST_STEPS // parts)):
            for chosen in np.array_split(draw.permutation(len(label)), parts):
                rows = np.concatenate([np.arange(bounds[i], bounds[i + 1]) for i in chosen])
                own = np.concatenate([[0], np.cumsum(np.diff(bounds)[chosen])])
                step += 1
                for k, g in self.gradients(_scaled(counts[rows]), own, label[chosen]).items():
                    g = g + decay * self.p[k]
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.01 * (g * g - second[k])
                    mean, spread = first[k] / (1 - 0.9 ** step), second[k] / (1 - 0.99 ** step)
                    self.p[k] = (self.p[k] - rate * mean / (np.sqrt(spread) + 1e-7)).astype(np.float32)
        return self


def train_passage_model(sample: DataFrame) -> PassageModel:
    """Fit the model on ``text, label`` rows; the caller bounds their number.

    Without rows the model keeps its starting weights.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column("label")
            for block in text_blocks(batch.column("text")):
                counts, bounds = passage_counts(block)
                yield pa.RecordBatch.from_arrays(
                    [labels[block.first:block.first + len(bounds) - 1],
                     pa.array([counts[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)],
                              pa.binary())], ["label", "counts"])

    rows = (map_batches(sample.select("label", "text"), count, "label int, counts binary")
            .orderBy(F.xxhash64("counts"), "label").toArrow())
    if not rows.num_rows:
        return PassageModel()
    label = rows.column("label").to_numpy().astype(np.float32)
    column = rows.column("counts").combine_chunks()
    del rows  # the counts are the driver's largest array; from here on there is one copy
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, np.int32)[column.offset:column.offset + len(column) + 1]
    counts = np.frombuffer(data, np.uint16)[offsets[0] // 2:offsets[-1] // 2].reshape(-1, FEATURES)
    return PassageModel().fit(counts, (offsets - offsets[0]) // (2 * FEATURES), label)


def _scores(texts: pa.Array, model: PassageModel) -> np.ndarray:
    scores = np.zeros(len(texts))
    for block in text_blocks(texts):
        counts, bounds = passage_counts(block)
        scores[block.first:block.first + len(bounds) - 1] = model.forward(_scaled(counts), bounds)["y"]
    return scores


def score_passages(documents: DataFrame, model: PassageModel) -> DataFrame:
    """``doc_id, score`` of every row of ``documents``; null texts count as empty.

    ``score`` is the probability of label 1.  Whole texts are read, however long;
    other columns are ignored; repeated rows are scored each.
    """
    id_type = documents.schema["doc_id"].dataType
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(_scores(batch.column("text"), shared.value))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])

    return map_batches(documents.select("doc_id", "text"), score,
                       f"doc_id {id_type.simpleString()}, score double")


def train_on_labels(documents: DataFrame, labels: DataFrame,
                    training_documents: int = TRAINING_DOCUMENTS) -> PassageModel:
    """Model fitted on ``training_documents`` of the documents with a quality label.

    Documents whose id has crc32 remainder 0 modulo 5 take no part in training.
    """
    return train_passage_model(
        labelled_sample(documents, labels, "quality", id_remainder("doc_id", 5) != 0, training_documents))


def keep_good(documents: DataFrame, model: PassageModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``documents``, with all their columns, that score at least ``threshold``."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch.column("text"), shared.value) >= threshold))

    return map_batches(documents, keep, documents.schema)


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Quality score of every document; ``held_out`` marks those kept out of training."""
    documents = read_table(spark, location, "documents")
    scored = score_passages(documents, train_on_labels(documents, read_table(spark, location, "labels")))
    return scored.select("doc_id", (id_remainder("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
