"""Ordinal regression on hashed words: one weight for each word, ordered thresholds."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SPARSITY, COMMON = 1e-3, 0.1


def tells_grades(seen, seen_top, count: int, count_top: int):
    """Whether a feature can get a weight, from how many of all texts and of the top grade's have it.

    Works on arrays and on Spark columns. A gradient is at most the share of texts with the
    feature, so below ``SPARSITY`` no weight ever leaves zero. Features of more than a share
    of ``COMMON`` both of all texts and of the top grade's are left out, like stop words;
    what is common only in poor texts marks them.
    """
    return ((seen <= COMMON * count) | (seen_top <= COMMON * count_top)) & (seen > SPARSITY * count)


def _share(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class OrdinalModel:
    """A text's position is the sum of its features' weights; thresholds cut the line into grades.

    ``features`` are sorted and unique; all others weigh nothing.
    """

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def positions(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Positions of texts given as runs of features; a repeated feature counts once."""
        count = len(offsets) - 1
        if not len(self.features):
            return np.zeros(count)
        at = np.minimum(np.searchsorted(self.features, features), len(self.features) - 1)
        hits = np.flatnonzero(self.features[at] == features)
        text = np.searchsorted(offsets, hits, side="right") - 1
        pairs = np.unique(text * len(self.features) + at[hits])
        return np.bincount(pairs // len(self.features), self.weights[pairs % len(self.features)], count)

    def tails(self, positions: np.ndarray) -> np.ndarray:
        """Column k holds the probability of a grade above k."""
        return 1 - _share(self.thresholds[None, :] - positions[:, None])


def _alike(owner: np.ndarray, features: np.ndarray, count: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Groups of features that the same texts have: one feature of each, each feature's group, and sizes.

    Such features always get the same weight, so one can stand for all of its group.
    """
    marks = np.random.default_rng(0).integers(0, 1 << 32, (2, count)).astype(np.float64)
    sums = np.stack([np.bincount(features, m[owner], size) for m in marks])
    _, one, group, copies = np.unique(sums, axis=1, return_index=True, return_inverse=True, return_counts=True)
    return one, group.ravel(), copies


def fit(features: np.ndarray, offsets: np.ndarray, grades: np.ndarray, steps: int = 600, rate: float = 0.5) -> OrdinalModel:
    """Fit the cumulative-link model to texts given as runs of distinct features.

    ``grades`` are 0, 1, ... Each step follows the gradient over all texts, with a step length
    for each weight, and then pulls weights towards zero, so words that say little
    about the grade get no weight and long texts gather no noise from them.
    """
    count, levels = len(grades), int(grades.max(initial=1)) + 1
    owner = np.repeat(np.arange(count), np.diff(offsets))
    used, features, seen = np.unique(features, return_inverse=True, return_counts=True)
    top = grades == levels - 1
    seen_top = np.bincount(features[top[owner]], minlength=len(used))
    useful = tells_grades(seen, seen_top, count, top.sum())
    used, owner, features = used[useful], owner[useful[features]], (np.cumsum(useful) - 1)[features[useful[features]]]
    one, group, copies = _alike(owner, features, count, len(used))
    stands = np.isin(np.arange(len(used)), one)[features]
    owner, features = owner[stands], group[features[stands]]
    below = np.array([(np.sum(grades <= k) + 0.5) / (count + 1) for k in range(levels - 1)])
    thresholds = np.log(below / (1 - below))
    weights, squares, threshold_squares = np.zeros(len(copies)), np.full(len(copies), 1e-8), np.full(levels - 1, 1e-8)
    for turn in range(steps if count else 0):
        # Between full turns, features that are at zero and not pulled away from it are skipped.
        full = turn % 20 == 0
        if full:
            some_owner, some = owner, features
        at = np.bincount(some_owner, (weights * copies)[some], count)
        cuts = np.concatenate(([-np.inf], thresholds, [np.inf]))
        high, low = _share(cuts[grades + 1] - at), _share(cuts[grades] - at)
        slope = (high + low - 1) / count
        gradient = np.bincount(some, slope[some_owner], len(copies))
        squares += gradient**2
        step = rate / np.sqrt(squares)
        weights += step * gradient
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * SPARSITY, 0)
        if full:
            moving = ((weights != 0) | (np.abs(gradient) > SPARSITY))[features]
            some_owner, some = owner[moving], features[moving]
        chance = np.maximum(high - low, 1e-9)
        moves = np.bincount(grades, high * (1 - high) / chance, levels)[:-1] - np.bincount(grades, low * (1 - low) / chance, levels)[1:]
        threshold_squares += (moves / count) ** 2
        thresholds = np.maximum.accumulate(thresholds + rate * moves / count / np.sqrt(threshold_squares))
    weights = weights[group]
    kept = weights != 0
    return OrdinalModel(used[kept], weights[kept], thresholds)
