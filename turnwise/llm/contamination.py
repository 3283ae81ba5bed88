"""Finding benchmark texts inside documents, also slightly altered ones.

If a part of a document lies within k edits of a benchmark text of m characters, the
two share at least m - q + 1 - k * q substrings of q characters (the q-gram lemma), on
diagonals at most k apart. Shared substrings are therefore counted in overlapping
bands of diagonals, and only bands that reach this bound are aligned, those side by side
at once. q is 16, or less for items so short that k edits could leave no 16 intact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from turnwise.llm.tables import keep, slices

LONGEST_GRAM = 16
EDIT_SHARE = 0.04
SLICE_BYTES = 1 << 20
# Shared substrings that are counted at a time.
HITS = 1 << 20
# Benchmark characters that one scan of the documents looks for.
INDEX_CHARS = 4_000_000
_FILTER_BITS = 20
MATCHES = "doc_id bigint, item_id bigint, match_start bigint, match_end bigint, edits bigint"


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Places where a document holds a benchmark text with at most 4 % of edits.

    Columns doc_id, item_id, match_start and match_end (characters, end exclusive) and
    edits, one row for each document and item, the closest and then first place.
    Upper and lower case count as the same, and any ASCII white space as a space. Items
    of fewer than 16 characters must stand as whole words, so that "art" isn't found in
    "start"; null, blank and empty texts match nothing.
    The items are sent to the workers in parts of bounded size, with one scan of the
    documents for each part.
    """
    spark = docs.sparkSession
    found, items, size = [], [], 0
    for row in benchmark.select("item_id", "text").dropna().toLocalIterator():
        items.append((row["item_id"], row["text"]))
        size += len(row["text"])
        if size >= INDEX_CHARS:
            found.append(_scan(docs, items))
            items, size = [], 0
    if items:
        found.append(_scan(docs, items))
    out = spark.createDataFrame([], MATCHES) if not found else found[0]
    for more in found[1:]:
        out = out.unionAll(more)
    return out


def without_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark text."""
    found = keep(benchmark_matches(docs, benchmark).select("doc_id").distinct(), "contaminated")
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def _scan(docs: DataFrame, items: list[tuple[int, str]]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes = gram_indexes(shared.value)
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                texts = [t or "" for t in part.column("text").to_pylist()]
                rows = sorted(row for index in indexes for row in index.search(texts))
                ids = part.column("doc_id").take(pa.array([r[0] for r in rows], pa.int64()))
                columns = [pa.array([r[k] for r in rows], pa.int64()) for k in range(1, 5)]
                yield pa.RecordBatch.from_arrays([ids, *columns], names=["doc_id", "item_id", "match_start", "match_end", "edits"])

    return docs.select("doc_id", "text").mapInArrow(run, MATCHES)


@lru_cache(maxsize=1)
def _plain_points() -> np.ndarray:
    """For each code point up to the last letter with case, the one that it counts as."""
    folded = [(c.casefold(), c.lower()) for c in map(chr, range(0x20000))]
    points = np.array([ord(fold if len(fold) == 1 else low[0]) for fold, low in folded], dtype=np.uint32)
    points[9:14] = 32
    return points


def characters(text: str) -> np.ndarray:
    """Code points, one for each character, in lower case and with all ASCII white space as spaces."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    plain = _plain_points()
    return np.where(points < len(plain), plain[np.minimum(points, len(plain) - 1)], points)


def gram_hashes(points: np.ndarray, gram: int) -> np.ndarray:
    """Hash of the ``gram`` characters (a power of two) from each position on, by doubling."""
    hashes, width = points.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), 1
    while width < gram:
        hashes = hashes[: max(0, len(hashes) - width)] * np.uint64(0xD6E8FEB86659FD93 + 2 * width) + hashes[width:]
        hashes ^= hashes >> np.uint64(29)
        width *= 2
    return hashes


def gram_indexes(items: list[tuple[int, str]]) -> list[GramIndex]:
    """The items by the longest substrings of which any allowed alteration leaves one intact."""
    by_gram: dict[int, list[tuple[int, np.ndarray]]] = {}
    for i, text in items:
        points = characters(text.strip())
        if len(points):
            intact = len(points) // (int(len(points) * EDIT_SHARE) + 1)
            by_gram.setdefault(min(LONGEST_GRAM, 1 << (intact.bit_length() - 1)), []).append((i, points))
    return [GramIndex(same, gram) for gram, same in by_gram.items()]


def _in_word(points: np.ndarray, at: int) -> bool:
    """Whether a word of an alphabet, which sets words apart, goes on across this position."""
    return 0 < at < len(points) and all(p < 0x2E80 and chr(p).isalnum() for p in points[at - 1 : at + 1].tolist())


class GramIndex:
    """Substrings of benchmark texts, and the search for those texts in documents."""

    def __init__(self, items: list[tuple[int, np.ndarray]], gram: int):
        self.items, self.gram = items, gram
        lengths = np.array([len(points) for _, points in self.items], dtype=np.int64)
        self.lengths = lengths
        self.budgets = np.floor(lengths * EDIT_SHARE).astype(np.int64)
        self.bounds = np.maximum(1, lengths - gram + 1 - self.budgets * gram)
        hashes = [gram_hashes(points, gram) for _, points in self.items]
        owner = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])
        place = np.concatenate([np.arange(len(h)) for h in hashes]) if hashes else np.zeros(0, np.int64)
        grams = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        order = np.argsort(grams, kind="stable")
        self.grams, self.owner, self.place = grams[order], owner[order], place[order]
        self.filter = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.filter[self._slot(self.grams)] = True

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)

    def search(self, texts: list[str]) -> list[tuple[int, int, int, int, int]]:
        """(text, item_id, start, end, edits) of the closest place for each text and item."""
        starts = np.concatenate(([0], np.cumsum([len(t) for t in texts]))).astype(np.int64)
        points = characters("".join(texts))
        hashes = gram_hashes(points, self.gram)
        at = np.flatnonzero(self.filter[self._slot(hashes)])
        low = np.searchsorted(self.grams, hashes[at], "left")
        count = np.searchsorted(self.grams, hashes[at], "right") - low
        at, low, count = at[count > 0], low[count > 0], count[count > 0]
        cuts = np.flatnonzero(np.diff(np.cumsum(count) // HITS, prepend=-1))
        least = 2 + int(self.lengths.max(initial=0))  # makes the numbers of all bands positive
        span = len(points) + least
        bands = [self._bands(starts, span, least, *part) for part in zip(*(np.split(column, cuts[1:]) for column in (at, low, count)))]
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for t, i, first, last in self._full(bands, span, least):
            budget = int(self.budgets[i])
            begin = max(int(starts[t]), first)
            end = min(int(starts[t + 1]), last + int(self.lengths[i]) + 3 * budget + 1)
            place = align(self.items[i][1], points[begin:end], budget, last - first + 2 * budget + 2)
            if place and self.lengths[i] < LONGEST_GRAM:
                whole = points[starts[t] : starts[t + 1]]
                if any(_in_word(whole, begin + edge - int(starts[t])) for edge in place[1:]):
                    continue
            if place:
                edits, a, b = place
                key, value = (t, i), (edits, begin + a - int(starts[t]), begin + b - int(starts[t]))
                best[key] = min(best.get(key, value), value)
        return [(t, self.items[i][0], a, b, edits) for (t, i), (edits, a, b) in sorted(best.items())]

    def _bands(self, starts: np.ndarray, span: int, least: int, at: np.ndarray, low: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Half bands that hold shared substrings, and how many.

        A half band is as wide as the edit budget, and is numbered by text, item and place.
        """
        entry = np.repeat(low - np.concatenate(([0], np.cumsum(count)[:-1])), count) + np.arange(count.sum())
        at = np.repeat(at, count)
        item, text = self.owner[entry], np.searchsorted(starts, at, "right") - 1
        inside = at + self.gram <= starts[text + 1]
        item, text, diagonal = item[inside], text[inside], (at - self.place[entry])[inside]
        band = np.floor_divide(diagonal, self.budgets[item] + 1)
        return np.unique((text * len(self.items) + item) * span + band + least, return_counts=True)

    def _full(self, bands: list[tuple[np.ndarray, np.ndarray]], span: int, least: int) -> list[tuple[int, int, int, int]]:
        """Bands with enough shared substrings: text, item, first diagonal, and that of the last band joined.

        Bands are twice the edit budget wide and start at each multiple of it, so the
        diagonals of any one place lie within a band. Those side by side are joined, but not
        those of items that are only looked for unaltered, as each may hold a place of its own.
        """
        if not bands:
            return []
        halves, counts = (np.concatenate(column) for column in zip(*bands))
        found, place = np.unique(np.concatenate((halves, halves - 1)), return_inverse=True)
        counts = np.bincount(place, np.tile(counts, 2), len(found))
        owner, band = np.divmod(found, span)
        text, item = np.divmod(owner, len(self.items))
        full = counts >= self.bounds[item]
        text, item, band = text[full], item[full], band[full] - least
        width = self.budgets[item] + 1
        beside = (text[1:] == text[:-1]) & (item[1:] == item[:-1]) & (band[1:] == band[:-1] + 1) & (width[1:] > 1)
        first = np.flatnonzero(np.append(True, ~beside)[: len(band)])
        last = np.append(first[1:], len(band))[: len(first)] - 1
        return list(zip(text[first].tolist(), item[first].tolist(), (band * width)[first].tolist(), (band * width)[last].tolist()))


def align(item: np.ndarray, part: np.ndarray, budget: int, starts: int) -> tuple[int, int, int] | None:
    """Fewest edits between ``item`` and a stretch of ``part``, with its start and end.

    Only stretches that start in the first ``starts`` characters are tried, by a
    table of just the diagonals that ``budget`` edits can reach.
    """
    starts = min(starts, max(0, len(part) - len(item) + budget + 1))
    for start in range(starts):
        if len(part) - start >= len(item) and np.array_equal(part[start : start + len(item)], item):
            return 0, start, start + len(item)
    if not budget or not starts:
        return None
    # cost[d]: edits for the item's first i characters against those of ``part`` up to
    # i + d - budget; origin[d]: where that stretch starts.
    width = starts + 2 * budget
    shift = np.arange(width)
    far = len(item) + len(part) + 1
    origin = np.clip(shift - budget, 0, starts)
    cost = np.where((shift >= budget) & (shift - budget <= starts), 0, far)
    for i, point in enumerate(item):
        column = i + shift - budget  # of the character that a diagonal step reads
        valid = (column >= 0) & (column < len(part))
        same = part[np.clip(column, 0, len(part) - 1)] == point
        step = np.where(valid, cost + ~same, far)
        drop = np.append(cost[1:] + 1, far)
        origin = np.where(drop < step, np.append(origin[1:], 0), origin)
        cost = np.minimum(step, drop)
        # Characters that only the document has: each costs one edit from the left.
        left = np.minimum.accumulate(cost - shift)
        source = np.maximum.accumulate(np.where(cost - shift == left, shift, 0))
        cost, origin = left + shift, origin[source]
    end = int(np.argmin(cost))
    if cost[end] > budget:
        return None
    return int(cost[end]), int(origin[end]), min(len(part), len(item) + end - budget)
