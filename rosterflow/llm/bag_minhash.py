"""Weighted MinHash signatures of word-shingle multisets (BagMinHash).

Each shingle's weight, the number of times it occurs, is cut into the intervals
[0,1), [1,2), [2,4), [4,8) and so on.  Every interval runs its own Poisson
process, seeded by the shingle and the interval alone, with a rate equal to its
length.  Each point carries a slot and a position in the interval, and counts if
the position lies below the weight.  A slot keeps its earliest point.  Two texts
share a slot's point with a probability equal to their weighted Jaccard
similarity, the overlap of the multisets over their union.

Points are drawn only up to the time by which all slots are probably filled, so
a text costs its shingles plus about ``slots * log(slots)`` points.  Texts with a
slot still open are drawn again for longer.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from rosterflow.llm.text_arrays import Block, mix, words

SHINGLE_WORDS = 5
SLOTS = 128
_PLACES = np.array([3, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)
_SLACK = 4.0
_GAPS_AT_ONCE = 16


class Bags(NamedTuple):
    """Distinct shingles of a block's texts with their weights, and each text's total weight."""

    text: np.ndarray
    key: np.ndarray
    weight: np.ndarray
    total: np.ndarray
    digest: np.ndarray


def shingle_bags(block: Block) -> Bags:
    """Multiset of the five-word shingles of each text; a shorter text is one shingle.

    ``digest`` has two 64-bit sums per text that are equal for equal multisets.
    """
    found = words(block)
    sizes = np.diff(found.bounds)
    text = np.repeat(np.arange(len(sizes)), sizes)
    left = np.repeat(found.bounds[1:], sizes) - np.arange(len(text))
    key = np.zeros(len(text), np.uint64)
    for ahead, factor in enumerate(_PLACES):
        key[:len(text) - ahead] += np.where(left[:len(text) - ahead] > ahead, found.key[ahead:] * factor, np.uint64(0))
    whole = (left >= SHINGLE_WORDS) | (left == np.repeat(sizes, sizes))
    text, key = text[whole], mix(key[whole])
    total = np.bincount(text, minlength=len(sizes))
    bounds = np.concatenate([[0], np.cumsum(total)])
    digest = np.zeros((len(sizes), 2), np.uint64)
    if len(key):
        some = total > 0
        pair = np.stack([key, mix(key + np.uint64(1))], axis=1)
        digest[some] = np.add.reduceat(pair, bounds[:-1][some], axis=0)
    _, at, weight = np.unique(key + mix(text.astype(np.uint64)), return_index=True, return_counts=True)
    return Bags(text[at], key[at], weight, total, digest)


def _uniform(key: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1] from hashes."""
    return ((key >> np.uint64(11)).astype(np.float64) + 1) * 2.0 ** -53


def signatures(bags: Bags, slots: int = SLOTS) -> np.ndarray:
    """Earliest point of each slot for each text; infinity throughout for texts without words."""
    earliest = np.full((len(bags.total), slots), np.inf)
    until = slots * (np.log(slots) + _SLACK) / np.maximum(bags.total, 1)
    text, key, weight = bags.text, bags.key, bags.weight
    while len(text):
        _draw(earliest, text, key, weight, until)
        is_open = np.isinf(earliest).any(axis=1)
        until = until * 3
        again = is_open[text]
        text, key, weight = text[again], key[again], weight[again]
    return earliest


def _draw(earliest: np.ndarray, text: np.ndarray, key: np.ndarray, weight: np.ndarray, until: np.ndarray) -> None:
    """Enter all points up to each text's time ``until``."""
    slots = earliest.shape[1]
    intervals = 1 + np.ceil(np.log2(weight)).astype(np.int64)
    source = np.repeat(np.arange(len(key)), intervals)
    level = np.arange(len(source)) - np.repeat(np.cumsum(intervals) - intervals, intervals)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    length = np.maximum(low, 1.0)
    stream = mix(key[source] + level.astype(np.uint64) * _PLACES[1])
    row, top, end = text[source], weight[source], until[text[source]]
    now, drawn = np.zeros(len(source)), 0
    flat = earliest.reshape(-1)
    while len(stream):
        many = 1 if drawn < 4 else _GAPS_AT_ONCE
        steps = np.arange(drawn, drawn + many, dtype=np.uint64) * _PLACES[2]
        bits = mix(stream[:, None] + steps)
        time = now[:, None] + np.cumsum(-np.log(_uniform(bits)) / length[:, None], axis=1)
        more = mix(bits)
        place = low[:, None] + np.floor((more >> np.uint64(32)).astype(np.float64) * 2.0 ** -32 * length[:, None])
        valid = (time <= end[:, None]) & (place < top[:, None])
        slot = row[:, None] * slots + (more & np.uint64(0xFFFFFFFF)).astype(np.int64) % slots
        np.minimum.at(flat, slot[valid], time[valid])
        now, drawn = time[:, -1], drawn + many
        on = now <= end
        stream, row, top, end, now, low, length = (x[on] for x in (stream, row, top, end, now, low, length))


def overlaps(left: Bags, right: Bags) -> np.ndarray:
    """Exact weighted Jaccard similarity of the texts at equal positions of two blocks."""
    salt = lambda bags: bags.key + mix(bags.text.astype(np.uint64))
    _, a, b = np.intersect1d(salt(left), salt(right), assume_unique=True, return_indices=True)
    shared = np.bincount(left.text[a], np.minimum(left.weight[a], right.weight[b]), len(left.total))
    return shared / np.maximum(left.total + right.total - shared, 1)
