"""Toxic spans and document toxicity from a linear-chain conditional random field.

Only documents carry labels, so training first labels tokens: words and word
stems that occur in toxic documents far beyond chance are offending there.  The field then learns
from word, prefix, suffix and neighbour features, which also recognise forms
that the labelled tokens lack.  Forward-backward gives every token its marginal
probability; a logistic unit over the strongest marginal and their sum gives the
document score, and tokens above one half are its offending spans.

A text is cut into stretches of ``CHAIN`` words, so that all stretches of a batch
advance together.  Each one's product of 2 x 2 matrices then carries the messages
across it, so the marginals are those of one chain over the whole text.  Only
training takes stretches as chains of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.samples import id_remainder, labelled_sample, read_table
from rosterflow.llm.text_arrays import Block, SpanHasher, Words, mix, sums_by_text, text_blocks, words
from rosterflow.llm.workers import map_batches

CHAIN = 64
BUCKETS = 1 << 20
STEMS = 5
FEATURES = 8
TRAINING_DOCUMENTS = 4000
MIN_ASSOCIATION = 20.0
MIN_RATIO = 20
LEAST_STEPS = 300
_NEIGHBOUR = {-1: np.uint64(0x51ED270B), 1: np.uint64(0x2545F491)}


def token_features(hasher: SpanHasher, found: Words) -> np.ndarray:
    """Feature buckets of every word: itself, its first 4 to 7 bytes, its last 4, both neighbours."""
    start, end, key = found.start, found.end, found.key
    columns = [key, *(hasher(start, np.minimum(start + n, end)) + np.uint64(n) for n in (4, 5, 6, 7)),
               hasher(np.maximum(end - 4, start), end) + np.uint64(1)]
    text = np.repeat(np.arange(len(found.bounds) - 1), np.diff(found.bounds))
    for step, salt in _NEIGHBOUR.items():
        near = np.roll(key, -step)
        outside = np.roll(text, -step) != text
        if len(text):
            outside[-1 if step == 1 else 0] = True
        columns.append(np.where(outside, np.uint64(0), near) ^ salt)
    return np.stack([(mix(c) % np.uint64(BUCKETS)).astype(np.int32) for c in columns], axis=1)


def chain_positions(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Chain and place in it of every word, and the number of chains."""
    sizes = np.diff(bounds)
    chains = -(-sizes // CHAIN)
    first = np.cumsum(chains) - chains
    within = np.arange(bounds[-1]) - np.repeat(bounds[:-1], sizes)
    return np.repeat(first, sizes) + within // CHAIN, within % CHAIN, int(chains.sum())


class TokenField:
    """Weights of a two-state chain: ``unary`` favours the toxic state, ``step[i, j]`` the move i to j."""

    def __init__(self):
        self.unary = np.zeros(BUCKETS, np.float32)
        self.bias = -4.0
        self.step = np.zeros((2, 2))
        self.document = np.array([0.0, 1.0, 0.0])

    def potentials(self, features: np.ndarray) -> np.ndarray:
        return self.unary[features].sum(axis=1) + self.bias

    def marginals(self, potential: np.ndarray, held: np.ndarray, moves: bool = False,
                  before: np.ndarray | float = 1.0, after: np.ndarray | float = 1.0
                  ) -> tuple[np.ndarray, np.ndarray | None]:
        """Toxic-state marginals of (chain, place); on request also expected moves, summed over all chains.

        ``held`` marks the places that have a word; each chain fills its first ones.
        ``before`` and ``after`` are the messages that reach each chain's first and last place from outside.
        """
        state, move = _states(potential), np.exp(self.step)
        ahead, back = np.empty_like(state), np.ones_like(state)
        back[:, -1] = after
        for t in range(potential.shape[1]):
            now = before * state[:, t] if t == 0 else (ahead[:, t - 1] @ move) * state[:, t]
            now = np.where(held[:, t, None], now, ahead[:, t - 1] if t else 1.0)
            ahead[:, t] = now / now.sum(axis=1, keepdims=True)
        for t in range(potential.shape[1] - 2, -1, -1):
            now = (state[:, t + 1] * back[:, t + 1]) @ move.T
            back[:, t] = np.where(held[:, t + 1, None], now / now.sum(axis=1, keepdims=True), 1.0)
        both = ahead * back
        toxic = both[..., 1] / both.sum(axis=2)
        if not moves:
            return toxic, None
        pair = ahead[:, :-1, :, None] * move * (state * back)[:, 1:, None, :]
        pair /= pair.sum(axis=(2, 3), keepdims=True)
        return toxic, (pair * held[:, 1:, None, None]).sum(axis=(0, 1))

    def messages(self, potential: np.ndarray, held: np.ndarray, chains: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What reaches each chain from those before and after it in its text; ``chains`` counts each text's."""
        state, move = _states(potential), np.exp(self.step)
        across = np.eye(2) * state[:, 0, None, :]
        for t in range(1, potential.shape[1]):
            now = (across @ move) * state[:, t, None, :]
            across = np.where(held[:, t, None, None], now / now.sum(axis=(1, 2), keepdims=True), across)
        before, after = np.ones((2, len(potential), 2))
        order = np.argsort(-chains, kind="stable")
        first, last = (np.cumsum(chains) - chains)[order], (np.cumsum(chains) - 1)[order]
        for k in range(1, int(chains.max(initial=0))):
            longer = np.searchsorted(-chains[order], -k)  # texts with more than k chains
            at = first[:longer] + k
            now = np.einsum("ni,nij->nj", before[at - 1], across[at - 1]) @ move
            before[at] = now / now.sum(axis=1, keepdims=True)
            at = last[:longer] - k
            now = np.einsum("nij,nj->ni", across[at + 1], after[at + 1]) @ move.T
            after[at] = now / now.sum(axis=1, keepdims=True)
        return before, after

    def token_marginals(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Marginal of every word of a block, each text being one chain."""
        chain, place, chains = chain_positions(bounds)
        if not chains:
            return np.zeros(0)
        potential = np.zeros((chains, CHAIN))
        held = np.zeros((chains, CHAIN), bool)
        potential[chain, place], held[chain, place] = self.potentials(features), True
        before, after = self.messages(potential, held, -(-np.diff(bounds) // CHAIN))
        return self.marginals(potential, held, before=before, after=after)[0][chain, place]

    def document_scores(self, marginal: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Probability of each text from its tokens' marginals; texts without words use the constant."""
        return _logistic(_evidence(marginal, bounds) @ self.document)


def _states(potential: np.ndarray) -> np.ndarray:
    """Weight of both states at every place."""
    return np.stack([np.ones_like(potential), np.exp(np.clip(potential, -30, 30))], axis=2)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _evidence(marginal: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Constant, strongest marginal and log of the sum of those above a hundredth, per text."""
    strongest = np.zeros(len(bounds) - 1)
    some = np.diff(bounds) > 0
    if some.any():
        strongest[some] = np.maximum.reduceat(marginal, bounds[:-1][some])
    total = sums_by_text(np.where(marginal > 0.01, marginal, 0.0), bounds)
    return np.stack([np.ones(len(strongest)), strongest, np.log1p(total)], axis=1)


def offending_tokens(features: np.ndarray, bounds: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Marks the words that, whole or by their first letters, are telling of toxic texts.

    The measure is the log-likelihood ratio of document frequencies, for words
    and for stems.  Texts that share rare word runs with an earlier one are left
    out, since copies of one text would make all its words look telling.
    """
    word = features[:, 0].astype(np.uint64)
    runs = mix(word[:-2] + (word[1:-1] << np.uint64(20)) + (word[2:] << np.uint64(40)))
    seen: set[int] = set()
    kept = []
    for i in range(len(label)):
        marks = np.sort(runs[bounds[i]:max(bounds[i + 1] - 2, bounds[i])])[:4].tolist()
        if seen.isdisjoint(marks):
            kept.append(i)
        seen.update(marks)
    toxic = sum(label[i] == 1 for i in kept)
    clean = len(kept) - toxic
    marked = np.zeros(len(features), dtype=bool)
    if not toxic or not clean:
        return marked
    for column in features[:, :STEMS].T:
        counts = np.zeros((2, BUCKETS))
        for i in kept:
            counts[int(label[i]), np.unique(column[bounds[i]:bounds[i + 1]])] += 1
        in_clean, in_toxic = counts
        expected = (in_clean + in_toxic) * toxic / (toxic + clean)
        with np.errstate(divide="ignore", invalid="ignore"):
            excess = (np.where(in_toxic > 0, in_toxic * np.log(in_toxic / expected), 0)
                      + np.where(in_clean > 0, in_clean * np.log(in_clean / (in_clean + in_toxic - expected)), 0))
        telling = (2 * excess >= MIN_ASSOCIATION) & (in_toxic * clean > MIN_RATIO * in_clean * toxic)
        marked |= telling[column]
    return marked


def train_token_field(sample: DataFrame, epochs: int = 6, batch: int = 256, rate: float = 0.05) -> TokenField:
    """Fit on ``text, label`` rows, whose number the caller bounds.

    Hashed word features come to the driver, never the texts.  Without both
    kinds of labels the field scores every text alike.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            labels = part.column("label")
            for block in text_blocks(part.column("text")):
                hasher = SpanHasher(block.data)
                found = words(block, hasher)
                features, b = token_features(hasher, found), found.bounds
                yield pa.RecordBatch.from_arrays(
                    [labels[block.first:block.first + len(b) - 1],
                     pa.array([features[x:y].tobytes() for x, y in zip(b[:-1], b[1:], strict=True)], pa.binary())],
                    ["label", "features"])

    rows = (map_batches(sample.select("label", "text"), encode, "label int, features binary")
            .orderBy(F.xxhash64("features"), "label").toArrow())
    field = TokenField()
    if not rows.num_rows:
        return field
    label, encoded = rows.column("label").to_numpy(), rows.column("features").to_pylist()
    del rows
    bounds = np.concatenate([[0], np.cumsum([len(x) // (4 * FEATURES) for x in encoded])])
    features = np.frombuffer(b"".join(encoded), np.int32).reshape(-1, FEATURES)
    del encoded
    target = offending_tokens(features, bounds, label) & np.repeat(label == 1, np.diff(bounds))
    _fit_chains(field, features, bounds, target, epochs, batch, rate)
    _fit_documents(field, _evidence(field.token_marginals(features, bounds), bounds), label)
    return field


def _fit_chains(field: TokenField, features: np.ndarray, bounds: np.ndarray, target: np.ndarray,
                epochs: int, batch: int, rate: float) -> None:
    """Adagrad on the log-likelihood of the labelled chains, and of one in eight others."""
    chain, place, chains = chain_positions(bounds)
    draw = np.random.RandomState(8)
    used = np.flatnonzero((np.bincount(chain, target, chains) > 0) | (draw.random_sample(chains) < 1 / 8))
    first = np.searchsorted(chain, np.arange(chains + 1))
    slow, slow_step, slow_bias = np.full(BUCKETS, 1e-2), np.full((2, 2), 1e-2), 1e-2
    parts = max(len(used) // batch, 1)
    for _ in range(max(epochs, LEAST_STEPS // parts) if len(used) else 0):
        for chosen in np.array_split(draw.permutation(used), parts):
            rows = np.concatenate([np.arange(first[i], first[i + 1]) for i in chosen])
            line, at = np.repeat(np.arange(len(chosen)), np.diff(first)[chosen]), place[rows]
            potential, gold = np.zeros((len(chosen), CHAIN)), np.zeros((len(chosen), CHAIN), int)
            held = np.zeros((len(chosen), CHAIN), bool)
            potential[line, at], gold[line, at], held[line, at] = field.potentials(features[rows]), target[rows], True
            toxic, moves = field.marginals(potential, held, moves=True)
            error = toxic[line, at] - target[rows]
            slope = np.bincount(features[rows].ravel(), np.repeat(error, features.shape[1]), BUCKETS) / len(chosen)
            slope += 1e-6 * field.unary
            slow += slope ** 2
            field.unary -= (rate * slope / np.sqrt(slow)).astype(np.float32)
            seen = np.zeros((2, 2))
            np.add.at(seen, (gold[:, :-1][held[:, 1:]], gold[:, 1:][held[:, 1:]]), 1)
            slope_step = (moves - seen) / len(chosen)
            slow_step += slope_step ** 2
            field.step -= rate * slope_step / np.sqrt(slow_step)
            slope_bias = error.sum() / len(chosen)
            slow_bias += slope_bias ** 2
            field.bias -= rate * slope_bias / np.sqrt(slow_bias)


def _fit_documents(field: TokenField, evidence: np.ndarray, label: np.ndarray) -> None:
    """Newton steps for the logistic unit over document evidence, lightly regularised."""
    weight = np.zeros(3)
    for _ in range(30):
        p = _logistic(evidence @ weight)
        curve = (evidence * (p * (1 - p))[:, None]).T @ evidence + 0.1 * np.eye(3)
        weight = weight - np.linalg.solve(curve, evidence.T @ (p - label) + 0.1 * weight)
    field.document = weight


def _character_spans(block: Block, found: Words, marked: np.ndarray) -> pa.Array:
    """List of ``start, end`` in characters of the marked words of each text."""
    characters = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
    at = np.flatnonzero(marked)
    text = np.searchsorted(found.bounds, at, "right") - 1
    base = characters[block.offsets[text]]
    spans = pa.StructArray.from_arrays([pa.array(characters[found.start[at]] - base),
                                        pa.array(characters[found.end[at]] - base)], ["start", "end"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(at, found.bounds), pa.int32()), spans)


def tag_toxic_spans(documents: DataFrame, field: TokenField) -> DataFrame:
    """``doc_id, score, spans`` of every row of ``documents``.

    ``spans`` holds the character offsets of each offending word.  Null and empty
    texts have no spans and the score of a text without evidence.  Other columns
    are ignored; repeated rows are scored each.
    """
    id_type = documents.schema["doc_id"].dataType
    shared = documents.sparkSession.sparkContext.broadcast(field)

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for block in text_blocks(batch.column("text")):
                hasher = SpanHasher(block.data)
                found = words(block, hasher)
                marginal = shared.value.token_marginals(token_features(hasher, found), found.bounds)
                scores = shared.value.document_scores(marginal, found.bounds)
                yield pa.RecordBatch.from_arrays(
                    [ids[block.first:block.first + len(scores)], pa.array(scores),
                     _character_spans(block, found, marginal >= 0.5)], ["doc_id", "score", "spans"])

    return map_batches(documents.select("doc_id", "text"), tag,
                       f"doc_id {id_type.simpleString()}, score double, spans array<struct<start:long,end:long>>")


def document_toxicity(spark: SparkSession, location: str) -> DataFrame:
    """Toxicity score and offending spans of every document.

    ``held_out`` marks the quarter of the documents that took no part in training.
    """
    documents, labels = read_table(spark, location, "documents"), read_table(spark, location, "labels")
    sample = labelled_sample(documents, labels, "toxic", id_remainder("doc_id", 4) != 2, TRAINING_DOCUMENTS)
    return tag_toxic_spans(documents, train_token_field(sample)).select(
        "doc_id", (id_remainder("doc_id", 4) == 2).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"), "spans")
