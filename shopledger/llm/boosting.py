"""Small gradient-boosted trees for two classes, fitted on a bounded sample and applied to whole batches."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Complete trees of a fixed depth; ``log_odds`` gives the log odds of class 1 for rows of features."""

    def __init__(self, trees: int = 40, depth: int = 3, rate: float = 0.3, cuts: int = 16, penalty: float = 1.0):
        self.count, self.depth, self.rate, self.cuts, self.penalty = trees, depth, rate, cuts, penalty
        self.base, self.trees = 0.0, []

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        """Second-order boosting of the logistic loss; splits are searched at quantiles of each feature."""
        share = (y.sum() + 1) / (len(y) + 2)
        self.base, self.trees = float(np.log(share / (1 - share))), []
        if not len(y):
            return self
        edges = [np.unique(np.quantile(column, np.linspace(0, 1, self.cuts + 2)[1:-1])) for column in x.T]
        bins = np.column_stack([np.searchsorted(e, column, "left") for e, column in zip(edges, x.T)])
        total = np.full(len(y), self.base)
        for _ in range(self.count):
            p = 1 / (1 + np.exp(-total))
            tree, leaf = self._grow(bins, edges, y - p, p * (1 - p))
            self.trees.append(tree)
            total += tree[2][leaf]
        return self

    def _grow(self, bins, edges, slope, curve):
        """One tree as (feature and threshold of each inner node, value of each leaf), and every row's leaf."""
        features, limits = np.zeros(2**self.depth - 1, int), np.full(2**self.depth - 1, np.inf)
        place = np.zeros(len(bins), int)
        for level in range(self.depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-9)
            for f, cut in enumerate(edges):
                size = len(cut) + 1
                cell = place * size + bins[:, f]
                g = np.bincount(cell, slope, width * size).reshape(width, size).cumsum(1)
                h = np.bincount(cell, curve, width * size).reshape(width, size).cumsum(1)
                rest_g, rest_h = g[:, -1:] - g, h[:, -1:] - h
                gain = (g**2 / (h + self.penalty) + rest_g**2 / (rest_h + self.penalty)
                        - g[:, -1:]**2 / (h[:, -1:] + self.penalty))[:, :-1]
                for node in np.flatnonzero(gain.max(1, initial=0) > best):
                    at = gain[node].argmax()
                    best[node], features[first + node], limits[first + node] = gain[node, at], f, cut[at]
            cut_at = np.array([np.searchsorted(edges[f], v, "left") if v < np.inf else 10**6
                               for f, v in zip(features[first:first + width], limits[first:first + width])])
            place = place * 2 + (bins[np.arange(len(bins)), features[first + place]] > cut_at[place])
        leaves = 2**self.depth
        g, h = np.bincount(place, slope, leaves), np.bincount(place, curve, leaves)
        return (features, limits, self.rate * g / (h + self.penalty)), place

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for features, limits, values in self.trees:
            node = np.zeros(len(x), int)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, features[node]] > limits[node])
            total += values[node - len(features)]
        return total
