"""Token counts of texts under a byte-level BPE vocabulary, without making token ids.

A text is split as the vocabulary's pre-tokenizer splits it; each piece starts as
one symbol per byte, and the adjacent pair of lowest rank merges next.  The
symbols are a linked list.  In long pieces a heap yields that pair; short ones are
merged many at a time.  The count is the number of symbols minus the number of
merges.  Pieces repeat, so each worker keeps the counts of recent ones, and those
of whole stretches between spaces, which are cheaper to find.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.samples import read_table
from rosterflow.llm.workers import map_batches

VOCABULARY_FILE = "byte_bpe_50k.json"
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A space that does not begin a piece with what follows it.
LOOSE_SPACE = re.compile(r" (?!\S)")
#: Bytes of text whose new pieces are merged together.
GROUP_BYTES = 1 << 21
#: Characters of the pieces and stretches whose counts a worker remembers.
CHARACTERS_KEPT = 12_000_000
#: Up to this length pieces are merged in arrays, so many at once; longer ones take a heap each.
SHORT_PIECE = 40
PIECES_AT_ONCE = 4096
#: The symbol beside a piece; those before it are the 256 bytes.
BLANK = 256
NEVER = 2**31 - 1


def _byte_letters() -> dict[str, str]:
    """The letter that such vocabularies write for each byte, mapped back to that byte as Latin-1.

    Printable bytes stand for themselves; the others take the code points from 256 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): chr(b) for b in plain} | {chr(256 + i): chr(b) for i, b in enumerate(others)}


class ByteVocabulary:
    """Merge ranks and special strings of a ``tokenizers`` file with byte-level BPE."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        splitter = spec["pre_tokenizer"] or {}
        flags = ("single_word", "lstrip", "rstrip")
        if (spec["model"]["type"] != "BPE" or splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space")
                or spec["normalizer"] or any(t[f] for t in spec["added_tokens"] for f in flags)):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        letters = str.maketrans(_byte_letters())
        merges = (m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"])
        self.ranks = {(a.translate(letters), b.translate(letters)): rank for rank, (a, b) in enumerate(merges)}
        self.special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)

    @cached_property
    def counter(self) -> TokenCounter:
        """The counter of this process, whose remembered counts go when the vocabulary goes."""
        return TokenCounter(self)


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Number of symbols left when no adjacent pair has a rank; merges lowest rank first, then leftmost.

    The time hardly grows faster than the piece.
    """
    count = end = len(symbols)
    after, before = list(range(1, count + 1)), list(range(-1, count - 1))
    heap = [(rank, i) for i, pair in enumerate(zip(symbols, symbols[1:], strict=False))
            if (rank := ranks.get(pair)) is not None]
    heapify(heap)
    while heap:
        rank, i = heappop(heap)
        j = after[i]
        if j >= end or ranks.get((symbols[i], symbols[j])) != rank:
            continue  # one of the two has merged meanwhile
        symbols[i] += symbols[j]
        symbols[j] = ""
        count -= 1
        k = after[i] = after[j]
        if k < end:
            before[k] = i
            if (rank := ranks.get((symbols[i], symbols[k]))) is not None:
                heappush(heap, (rank, i))
        h = before[i]
        if h >= 0 and (rank := ranks.get((symbols[h], symbols[i]))) is not None:
            heappush(heap, (rank, h))
    return count


class PieceMerger:
    """The same for many short pieces at once, with numbered symbols in arrays.

    Every row holds the linked symbols of a piece between blanks, which merge with
    nothing.  Each round merges the next pair of all rows that still have one.
    """

    def __init__(self, ranks: dict[tuple[str, str], int]):
        self.ranks = ranks
        number = {chr(byte): byte for byte in range(BLANK)}
        for a, b in ranks:
            number.setdefault(a + b, len(number) + 1)
        pairs = sorted((number[a] << 32 | number[b], rank, number[a + b]) for (a, b), rank in ranks.items())
        self.pair, self.rank, made = np.array([*pairs, (NEVER << 32, NEVER, 0)], np.int64).T.copy()
        self.made = np.zeros(len(pairs) and self.rank[:-1].max() + 1, np.int64)
        self.made[self.rank[:-1]] = made[:-1]
        letters = np.arange(BLANK + 1)
        self.letter_ranks = self.pair_ranks(letters[:, None], letters)

    def pair_ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        pair = a << 32 | b
        at = np.searchsorted(self.pair, pair)
        return np.where(self.pair[at] == pair, self.rank[at], NEVER)

    def lengths(self, pieces: list[str]) -> list[int]:
        """Number of tokens of each piece."""
        letters = [piece.encode("utf-8", "replace") for piece in pieces]
        found = np.fromiter(map(len, letters), np.int64, len(letters))
        order = np.argsort(found, kind="stable")
        short = np.searchsorted(found, SHORT_PIECE, "right", order)
        for first in range(0, short, PIECES_AT_ONCE):
            rows = order[first:min(first + PIECES_AT_ONCE, short)]
            found[rows] = self._merged_lengths([letters[i] for i in rows], found[rows])
        for i in order[short:]:
            found[i] = merged_length(list(letters[i].decode("latin-1")), self.ranks)
        return found.tolist()

    def _merged_lengths(self, letters: list[bytes], lengths: np.ndarray) -> np.ndarray:
        width = int(lengths.max()) + 2
        places = np.arange(width)
        symbols = np.full((len(letters), width), BLANK)
        symbols[(places > 0) & (places <= lengths[:, None])] = np.frombuffer(b"".join(letters), np.uint8)
        ranks = np.full(symbols.shape, NEVER)
        ranks[:, :-1] = self.letter_ranks[symbols[:, :-1], symbols[:, 1:]]
        after, before = np.tile(places + 1, len(letters)), np.tile(places - 1, len(letters))
        symbol, rank = symbols.reshape(-1), ranks.reshape(-1)
        lengths, rows = lengths.copy(), np.arange(len(letters))
        while len(rows):
            begin = rows * width
            i = begin + ranks[rows].argmin(axis=1)
            merges = rank[i] < NEVER
            rows, begin, i = rows[merges], begin[merges], i[merges]
            lengths[rows] -= 1
            j, h = begin + after[i], begin + before[i]
            k = begin + after[j]
            symbol[i] = self.made[rank[i]]
            after[i], before[k] = k - begin, i - begin
            rank[j] = NEVER
            rank[i], rank[h] = self.pair_ranks(symbol[i], symbol[k]), self.pair_ranks(symbol[h], symbol[i])
        return lengths


class TokenCounter:
    """Counts the tokens of texts and remembers the counts of their parts."""

    def __init__(self, vocabulary: ByteVocabulary):
        self.special = regex.compile("|".join(map(regex.escape, vocabulary.special))) if vocabulary.special else None
        self.merger = PieceMerger(vocabulary.ranks)
        self.forget()

    def forget(self) -> None:
        self.pieces: dict[str, int] = {}
        #: Counts of a space and the stretch without spaces after it, by the stretch.
        self.stretches: dict[str, int] = {}
        self.characters = 0

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text; a special string inside it is one token."""
        if self.characters > CHARACTERS_KEPT:
            self.forget()
        pieces, stretches, specials, ends = [], [], 0, [(0, 0, 0)]
        for text in texts:
            parts = self.special.split(text) if self.special and self.special.search(text) else [text]
            specials += len(parts) - 1
            for part in parts:
                first, *others = [part] if LOOSE_SPACE.search(part) else part.split(" ")
                pieces += PIECES.findall(first)
                stretches += others
            ends.append((specials, len(pieces), len(stretches)))
        special, piece, stretch = np.array(ends).T
        so_far = (special + np.append(0, self._recall(self.pieces, pieces, self.merger.lengths).cumsum())[piece]
                  + np.append(0, self._recall(self.stretches, stretches, self._stretch_lengths).cumsum())[stretch])
        return np.diff(so_far).tolist()

    def _recall(self, known: dict[str, int], keys: list[str], lengths: Callable[[list[str]], list[int]]) -> np.ndarray:
        """The count of each key; those not known yet are worked out together."""
        counts = np.fromiter(map(known.get, keys, repeat(-1)), np.int64, len(keys))
        missing = np.flatnonzero(counts < 0)
        if len(missing):
            late = [keys[i] for i in missing]
            new = list(set(late))
            known.update(zip(new, lengths(new), strict=True))
            self.characters += sum(map(len, new))
            counts[missing] = list(map(known.__getitem__, late))
        return counts

    def _stretch_lengths(self, stretches: list[str]) -> list[int]:
        # only the first piece of each stretch has a space
        pieces = PIECES.findall("".join([f" {stretch}" for stretch in stretches]))
        begins = np.flatnonzero([piece[0] == " " for piece in pieces])
        return np.add.reduceat(self._recall(self.pieces, pieces, self.merger.lengths), begins).tolist()


def text_groups(column: pa.Array) -> Iterator[list[str]]:
    """The texts of a column, some millions of bytes at a time; null counts as empty."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(column):
        done = sizes[first - 1] if first else 0
        last = max(int(np.searchsorted(sizes, done + GROUP_BYTES, "right")), first + 1)
        yield [text or "" for text in column[first:last].to_pylist()]
        first = last


def count_tokens(documents: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every row of ``documents``; a null text has 0 of each.

    Whole texts count, however long.  Other columns are ignored; repeated rows are
    counted each.  The vocabulary, of fixed size, is broadcast.
    """
    id_type = documents.schema["doc_id"].dataType
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = shared.value.counter  # a worker runs many tasks of one broadcast
        for batch in batches:
            counts = [n for texts in text_groups(batch.column("text")) for n in counter.count(texts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"),
                                              pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return map_batches(documents.select("doc_id", size, "text"), count,
                       f"doc_id {id_type.simpleString()}, n_bytes long, n_tokens long")


def load_vocabulary(tokenizers: str | None = None) -> ByteVocabulary:
    """The vocabulary file in the folder ``tokenizers``, by default the one that TOKENIZER_DIR names."""
    return ByteVocabulary(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def document_token_counts(spark: SparkSession, location: str, tokenizers: str | None = None,
                          limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens.

    ``tokenizers`` is the folder of the vocabulary file, by default the one that
    the environment variable TOKENIZER_DIR names.
    """
    return (count_tokens(read_table(spark, location, "documents"), load_vocabulary(tokenizers))
            .withColumn("over_limit", F.col("n_tokens") > limit))
