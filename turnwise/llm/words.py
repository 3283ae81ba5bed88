"""Words and word shingles of Arrow text columns as 64-bit hashes.

A word is a run of characters other than space, tab, line feed, vertical tab, form
feed and carriage return; A-Z count as a-z. All rows of a batch are hashed at once:
a polynomial prefix sum over the UTF-8 bytes gives any word's hash as a difference.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64))
    values[65:91] = values[97:123]
    return values


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and offsets: row i has words[offsets[i]:offsets[i + 1]]."""
    (words,), offsets = word_start_hashes(texts, (None,))
    return words, offsets


def word_start_hashes(texts: pa.Array, lengths: tuple) -> tuple[list[np.ndarray], np.ndarray]:
    """As ``word_hashes``, of the first n characters of each word for every n in ``lengths``; None takes whole words.

    Characters of three or four UTF-8 bytes count twice; nearly all scripts written
    without spaces have such. If beginnings are asked for, a word also begins at and after
    each of them, so that texts in these scripts are read in full.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or ends[0] == ends[-1]:
        return [np.zeros(0, np.uint64) for _ in lengths], np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    size = len(data)
    inside = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    fresh = np.zeros(size + 1, dtype=bool)
    fresh[ends] = True
    before = np.concatenate(([False], inside[:-1]))
    begins = ~before | fresh[:-1]
    if lengths != (None,):
        places = np.flatnonzero((data & 0xC0) != 0x80)
        wide = data[places] >= 0xE0
        units = np.append(np.repeat(places, 1 + wide), size)
        begins[places[wide]] = True
        begins[places[1:][wide[:-1]]] = True
    starts = np.flatnonzero(inside & begins)
    after = np.concatenate((inside[1:], [False]))
    stops = np.flatnonzero(inside & (~after | fresh[1:])) + 1
    if lengths != (None,):
        stops = stops[np.searchsorted(stops, starts, "right")]
    capacity = 1 << max(16, int(size).bit_length())
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(_byte_values()[data] * _powers(_BASE, capacity)[:size], out=sums[1:])
    back = _powers(_BASE_INVERSE, capacity)[starts]
    hashes = []
    first = None if lengths == (None,) else np.searchsorted(units, starts)
    for length in lengths:
        cut = stops if length is None else np.minimum(stops, units[np.minimum(first + length, len(units) - 1)])
        hashes.append(mix((sums[cut] - sums[starts]) * back + (cut - starts).astype(np.uint64)))
    return hashes, np.searchsorted(starts, ends)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each row, sorted, and their offsets.

    A shingle is five words in a row; a row of one to four words has them all as its
    only shingle, a row without words none.
    """
    words, offsets = word_hashes(texts)
    factor = np.uint64(0xD6E8FEB86659FD93)
    count = max(0, len(words) - SHINGLE_WORDS + 1)
    rolled = np.zeros(count, dtype=np.uint64)
    for k in range(SHINGLE_WORDS):
        rolled = rolled * factor + words[k : k + count]
    rolled = mix(rolled)
    sets = []
    for start, end in zip(offsets[:-1], offsets[1:]):
        if end - start >= SHINGLE_WORDS:
            sets.append(np.unique(rolled[start : end - SHINGLE_WORDS + 1]))
        elif end > start:
            whole = np.full(1, end - start, dtype=np.uint64)
            for word in words[start:end]:
                whole = whole * factor + word
            sets.append(mix(whole))
        else:
            sets.append(rolled[:0])
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    return np.concatenate(sets) if sets else rolled[:0], np.concatenate(([0], np.cumsum(sizes)))
