"""Gradient-boosted trees over binned features, kept as flat arrays.

Training works on a table that fits in memory; every tree is complete to a fixed
depth, so scoring walks all rows and trees at once with array look-ups.
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """Inner node ``i`` of a tree sends a row right, to ``2 * i + 2``, if its
    feature exceeds the threshold, else left, to ``2 * i + 1``."""

    features: np.ndarray  # (trees, inner nodes)
    thresholds: np.ndarray  # (trees, inner nodes)
    leaves: np.ndarray  # (trees, leaves), in log-odds
    base: float

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row."""
        total = np.full(len(rows), self.base)
        if len(self.leaves):
            trees, inner = self.features.shape
            tree, row = np.arange(trees), np.arange(len(rows))[:, None]
            node = np.zeros((len(rows), trees), dtype=np.int64)
            for _ in range((inner + 1).bit_length() - 1):
                right = rows[row, self.features[tree, node]] > self.thresholds[tree, node]
                node = 2 * node + 1 + right
            total += self.leaves[tree, node - inner].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def train(
    rows: np.ndarray,
    labels: np.ndarray,
    trees: int = 80,
    depth: int = 4,
    bins: int = 64,
    rate: float = 0.15,
    l2: float = 1.0,
    least_weight: float = 1.0,
) -> BoostedTrees:
    """Fit logistic loss. Without rows every score is 0.5; with one label only,
    every score is that label's smoothed share."""
    positive = float(labels.sum())
    base = float(np.log((positive + 0.5) / (len(labels) - positive + 0.5)))
    inner = 2**depth - 1
    if positive in (0, len(labels)):
        none = np.zeros((0, inner))
        return BoostedTrees(none.astype(int), none, np.zeros((0, inner + 1)), base)

    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, rows.T)], axis=1)
    width, n_features = bins, rows.shape[1]
    offsets = np.arange(n_features) * width
    score = np.full(len(rows), base)
    all_features, all_thresholds, all_leaves = [], [], []

    for _ in range(trees):
        chance = 1 / (1 + np.exp(-score))
        slope, weight = labels - chance, chance * (1 - chance)
        features = np.zeros(inner, dtype=np.int64)
        thresholds = np.full(inner, np.inf)
        node = np.zeros(len(rows), dtype=np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            cell = ((node - first)[:, None] * n_features * width + offsets + binned).ravel()
            shape, size = (count, n_features, width), count * n_features * width
            slopes = np.bincount(cell, np.repeat(slope, n_features), size).reshape(shape).cumsum(axis=2)
            weights = np.bincount(cell, np.repeat(weight, n_features), size).reshape(shape).cumsum(axis=2)
            total, heavy = slopes[:, :, -1:], weights[:, :, -1:]
            gain = (
                slopes**2 / (weights + l2)
                + (total - slopes) ** 2 / (heavy - weights + l2)
                - total**2 / (heavy + l2)
            )
            gain[(weights < least_weight) | (heavy - weights < least_weight)] = 0
            best = gain.reshape(count, -1).argmax(axis=1)
            for k in np.flatnonzero(gain.reshape(count, -1).max(axis=1) > 1e-9):
                feature, at = divmod(int(best[k]), width)
                if at < len(edges[feature]):
                    features[first + k], thresholds[first + k] = feature, edges[feature][at]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), features[node]] > thresholds[node])
        leaf = node - inner
        leaves = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, weight, inner + 1) + l2)
        score += leaves[leaf]
        all_features.append(features)
        all_thresholds.append(thresholds)
        all_leaves.append(leaves)
    return BoostedTrees(np.array(all_features), np.array(all_thresholds), np.array(all_leaves), base)
