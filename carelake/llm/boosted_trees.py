"""Small gradient-boosted trees for yes-or-no questions, on NumPy arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass
class BoostedTrees:
    """Complete trees: node ``i`` of a tree leads to ``2i + 1`` and ``2i + 2``."""

    base: float
    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        depth = int(np.log2(self.leaves.shape[1]))
        for features, cuts, leaves in zip(self.features, self.cuts, self.leaves):
            at = np.zeros(len(x), dtype=np.int64)
            for _ in range(depth):
                at = 2 * at + 1 + (x[rows, features[at]] > cuts[at])
            total += leaves[at - len(features)]
        return total


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.3, penalty: float = 1.0) -> BoostedTrees:
    """Fit by second-order boosting of the logistic loss, on binned features."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T)])
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    odds = np.full(len(x), base)
    inner, total = 2**depth - 1, x.shape[1]
    all_features, all_cuts, all_leaves = [], [], []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-odds))
        slope, curve = y - chance, chance * (1 - chance)
        features, cuts = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf)
        at = np.zeros(len(x), dtype=np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-6)
            for f in range(total):
                cell = (at - first) * BINS + binned[f]
                g = np.bincount(cell, weights=slope, minlength=width * BINS).reshape(width, BINS).cumsum(axis=1)
                h = np.bincount(cell, weights=curve, minlength=width * BINS).reshape(width, BINS).cumsum(axis=1)
                all_g, all_h = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + penalty) + (all_g - g) ** 2 / (all_h - h + penalty) - all_g**2 / (all_h + penalty)
                gain = gain[:, : len(edges[f])]
                if not gain.shape[1]:
                    continue
                cut = gain.argmax(axis=1)
                better = gain[np.arange(width), cut] > best
                best = np.where(better, gain[np.arange(width), cut], best)
                where = first + np.flatnonzero(better)
                features[where], cuts[where] = f, edges[f][cut[better]]
            at = 2 * at + 1 + (x[np.arange(len(x)), features[at]] > cuts[at])
        leaf = at - inner
        g = np.bincount(leaf, weights=slope, minlength=inner + 1)
        h = np.bincount(leaf, weights=curve, minlength=inner + 1)
        leaves = rate * g / (h + penalty)
        odds += leaves[leaf]
        all_features.append(features)
        all_cuts.append(cuts)
        all_leaves.append(leaves)
    return BoostedTrees(base, np.array(all_features), np.array(all_cuts), np.array(all_leaves))
