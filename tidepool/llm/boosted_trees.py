"""Gradient-boosted trees for two classes, fitted on a bounded sample and applied to arrays of rows."""

from __future__ import annotations

import numpy as np

BINS = 64


class BoostedTrees:
    """Trees of equal depth as arrays, so that a batch of rows takes each step together."""

    def __init__(self, features: np.ndarray, borders: np.ndarray, values: np.ndarray, start: float, depth: int):
        self.features, self.borders, self.values, self.start, self.depth = features, borders, values, start, depth

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        """The log odds of class 1 for each row."""
        total, every = np.full(len(rows), self.start), np.arange(len(rows))
        for feature, border, value in zip(self.features, self.borders, self.values):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[every, feature[node]] > border[node])
            total += value[node - len(feature)]
        return total


def fit(rows: np.ndarray, classes: np.ndarray, trees: int = 40, depth: int = 4, rate: float = 0.3, ridge: float = 1.0) -> BoostedTrees:
    """Each tree follows the gradient of the logistic loss that the trees before it left."""
    count, width = rows.shape
    borders = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, BINS)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(b, rows[:, f], "left") for f, b in enumerate(borders)], axis=1)
    share = np.clip(classes.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    total, inner, made = np.full(count, start), 2**depth - 1, []
    for _ in range(trees):
        odds = 1 / (1 + np.exp(-total))
        slope, curve = classes - odds, odds * (1 - odds)
        feature, border, node = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(count, np.int64)
        for level in range(depth):
            first, nodes = 2**level - 1, 2**level
            best = np.full(nodes, 1e-6)
            cut = np.full(nodes, BINS)
            for f in range(width):
                place = (node - first) * BINS + binned[:, f]
                left = [np.cumsum(np.bincount(place, x, nodes * BINS).reshape(nodes, BINS), axis=1) for x in (slope, curve)]
                whole = [x[:, -1:] for x in left]
                gain = left[0] ** 2 / (left[1] + ridge) + (whole[0] - left[0]) ** 2 / (whole[1] - left[1] + ridge) - whole[0] ** 2 / (whole[1] + ridge)
                at = gain[:, : max(len(borders[f]), 1)].argmax(axis=1)
                better = (gain[np.arange(nodes), at] > best) & (len(borders[f]) > 0)
                best = np.where(better, gain[np.arange(nodes), at], best)
                cut = np.where(better, at, cut)
                for n in np.flatnonzero(better):
                    feature[first + n], border[first + n] = f, borders[f][at[n]]
            node = 2 * node + 1 + (binned[np.arange(count), feature[node]] > cut[node - first])
        leaf = node - inner
        value = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + ridge)
        total += value[leaf]
        made.append((feature, border, value))
    return BoostedTrees(*(np.stack(x) for x in zip(*made)), start, depth)
