"""Array views of text columns: words and character n-grams of a whole batch at once.

An Arrow text column is one buffer of UTF-8 bytes with an offset per row, so
numpy can find and hash every word or n-gram of thousands of texts in a few
calls.  ``text_blocks`` cuts a column into blocks of a quarter megabyte, which
bounds the working memory to a small multiple of the block or of the longest
text, whichever is larger.

Hashes are polynomials over the bytes, read off a running sum, so any substring
costs one subtraction and one product.  They are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)

_BYTE_VALUE = np.random.RandomState(20).randint(1, 2**63 - 1, 256, dtype=np.int64).astype(np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_WORD = np.zeros(256, dtype=bool)
_IS_WORD[[*range(48, 58), 95, *range(97, 123), *range(128, 256)]] = True

_powers: dict[int, np.ndarray] = {}


class Block(NamedTuple):
    """Texts ``first .. first + len(offsets) - 2`` of a column, as one byte array."""

    first: int
    offsets: np.ndarray
    data: np.ndarray


class Words(NamedTuple):
    """Words of a block: byte spans, hashes, and each text's first word (one more at the end)."""

    start: np.ndarray
    end: np.ndarray
    key: np.ndarray
    bounds: np.ndarray


def text_blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into blocks of whole texts; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, where, buffer = column.buffers()
    offsets = np.frombuffer(where, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(buffer, np.uint8) if buffer else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Block(first, offsets[first:last + 1] - offsets[first], data[offsets[first]:offsets[last]])
        first = last


def _power(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** n`` modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) <= n:
        steps = np.full(max(n, BLOCK_BYTES) + 1, base, dtype=np.uint64)
        steps[0] = 1
        known = np.cumprod(steps, dtype=np.uint64)
        if n <= 4 * BLOCK_BYTES:
            _powers[base] = known
    return known


def mix(key: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys (the splitmix64 finaliser)."""
    key = key.astype(np.uint64, copy=True)
    key ^= key >> np.uint64(30)
    key *= np.uint64(0xBF58476D1CE4E5B9)
    key ^= key >> np.uint64(27)
    key *= np.uint64(0x94D049BB133111EB)
    key ^= key >> np.uint64(31)
    return key


class SpanHasher:
    """Hashes of byte spans of one block, ASCII letters taken as lower case."""

    def __init__(self, data: np.ndarray):
        self.lower = _LOWER[data]
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUE[self.lower] * _power(_MULTIPLIER, len(data))[:len(data)], out=self._sums[1:])
        self._back = _power(_INVERSE, len(data))

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._back[start])


def words(block: Block, hasher: SpanHasher | None = None, word_bytes: np.ndarray = _IS_WORD) -> Words:
    """Words of a block: runs of ASCII letters, digits, ``_`` and non-ASCII characters.

    ``word_bytes`` tells for each of the 256 byte values (letters in lower case)
    whether it belongs to a word, for other notions of a word.
    """
    hasher = hasher or SpanHasher(block.data)
    inside = word_bytes[hasher.lower]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    filled = block.offsets[:-1][np.diff(block.offsets) > 0]
    begins[filled] = inside[filled]
    lasts = block.offsets[1:][np.diff(block.offsets) > 0] - 1
    stops[lasts] = inside[lasts]
    start, end = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(start, end, hasher(start, end), np.searchsorted(start, block.offsets))


class WordKeys(NamedTuple):
    """Word hashes of the texts from row ``first`` on, and each text's first word (one more at the end)."""

    first: int
    key: np.ndarray
    bounds: np.ndarray


def _pieces(data: np.ndarray, word_bytes: np.ndarray, max_bytes: int) -> Iterator[Block]:
    """Cut one long text between words into pieces of about ``max_bytes``."""
    begin = 0
    while begin < len(data):
        end = begin + max_bytes
        while end < len(data):
            outside = np.flatnonzero(~word_bytes[_LOWER[data[end:end + max_bytes]]])
            if len(outside):
                end += int(outside[0])
                break
            end += max_bytes
        end = min(end, len(data))
        yield Block(0, np.array([0, end - begin]), data[begin:end])
        begin = end


def word_keys(column: pa.Array, word_bytes: np.ndarray = _IS_WORD, max_bytes: int = BLOCK_BYTES) -> Iterator[WordKeys]:
    """Word hashes of a text column, some texts at a time; null counts as empty.

    A text far longer than ``max_bytes`` is hashed piece by piece, so it costs
    eight bytes a word and no multiple of its length.
    """
    for block in text_blocks(column, max_bytes):
        if len(block.data) <= 2 * max_bytes:
            found = words(block, None, word_bytes)
            yield WordKeys(block.first, found.key, found.bounds)
        else:
            key = np.concatenate([words(piece, None, word_bytes).key
                                  for piece in _pieces(block.data, word_bytes, max_bytes)])
            yield WordKeys(block.first, key, np.array([0, len(key)]))


def character_starts(block: Block) -> np.ndarray:
    """Byte position of every character of a block."""
    return np.flatnonzero((block.data & 0xC0) != 0x80)


def character_ngrams(block: Block, n: int, hasher: SpanHasher,
                     starts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``n``-character substrings inside each text, and each text's first one."""
    starts = character_starts(block) if starts is None else starts
    edges = np.append(starts, len(block.data))
    first = np.searchsorted(starts, block.offsets)
    kept = np.ones(max(len(starts) - n + 1, 0), dtype=bool)
    for back in range(1, n):  # those that run into the next text
        over = first[1:] - back
        kept[over[(over >= 0) & (over < len(kept))]] = False
    at = np.flatnonzero(kept)
    return hasher(edges[at], edges[at + n]), np.searchsorted(at, first)


def sums_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the rows ``bounds[i] .. bounds[i + 1] - 1`` of ``values`` for each ``i``; none give 0."""
    out = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype=np.float64)
    some = np.diff(bounds) > 0
    if some.any():
        out[some] = np.add.reduceat(values, bounds[:-1][some], axis=0)
    return out
