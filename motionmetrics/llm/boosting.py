"""Gradient-boosted trees for small tables of numeric features, with a calibrated decision threshold."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

BINS = 32


@dataclass
class BoostedTrees:
    """Binary classifier of complete trees of equal depth, fitted to the logistic loss."""

    trees: int = 40
    depth: int = 3
    rate: float = 0.3
    smoothing: float = 1.0
    base: float = 0.0
    # Per tree and inner node its feature and the highest value that goes left; per tree its leaves' scores.
    features: list[np.ndarray] = field(default_factory=list)
    cuts: list[np.ndarray] = field(default_factory=list)
    leaves: list[np.ndarray] = field(default_factory=list)

    def fit(self, x: np.ndarray, y: np.ndarray, times: np.ndarray | None = None) -> "BoostedTrees":
        """Learn from rows of features and their classes; ``times`` says how often each row occurs (once if not given)."""
        times = np.ones(len(y)) if times is None else times
        share = (times @ y + 0.5) / (times.sum() + 1)
        self.base = float(np.log(share / (1 - share)))
        edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS), method="nearest")) for column in x.T]
        binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, x.T)], axis=1)
        score = np.full(len(y), self.base)
        for _ in range(self.trees):
            p = 1 / (1 + np.exp(-score))
            slopes, curves = times * (p - y), times * p * (1 - p)
            feature, cut, node = self._grow(binned, edges, slopes, curves)
            slope, curve = (np.bincount(node, v, 1 << self.depth) for v in (slopes, curves))
            leaf = -self.rate * slope / (curve + self.smoothing)
            score += leaf[node]
            self.features.append(feature)
            self.cuts.append(cut)
            self.leaves.append(leaf)
        return self

    def _grow(self, binned: np.ndarray, edges: list[np.ndarray], slope: np.ndarray, curve: np.ndarray):
        inner = (1 << self.depth) - 1
        feature, cut, node = np.zeros(inner, int), np.full(inner, np.inf), np.zeros(len(binned), int)
        for level in range(self.depth):
            nodes, first = 1 << level, (1 << level) - 1
            best = np.full(nodes, 1e-9)
            limit = np.full(nodes, BINS + 1)
            for f, e in enumerate(edges):
                cell = node * (BINS + 1) + binned[:, f]
                g, h = (np.cumsum(np.bincount(cell, v, nodes * (BINS + 1)).reshape(nodes, -1), axis=1) for v in (slope, curve))
                gain = sum(a**2 / (b + self.smoothing) for a, b in ((g, h), (g[:, -1:] - g, h[:, -1:] - h))) \
                    - g[:, -1:] ** 2 / (h[:, -1:] + self.smoothing)
                at = gain[:, : len(e)].argmax(axis=1)
                better = gain[np.arange(nodes), at] > best
                best[better] = gain[np.arange(nodes), at][better]
                feature[first : first + nodes][better], limit[better] = f, at[better]
                cut[first : first + nodes][better] = e[at[better]]
            node = 2 * node + (binned[np.arange(len(binned)), feature[first + node]] > limit[node])
        return feature, cut, node

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of the positive class per row."""
        score, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, cut, leaf in zip(self.features, self.cuts, self.leaves):
            node = np.zeros(len(x), int)
            for level in range(self.depth):
                at = (1 << level) - 1 + node
                node = 2 * node + (x[rows, feature[at]] > cut[at])
            score += leaf[node]
        return 1 / (1 + np.exp(-score))


def precise_threshold(probability: np.ndarray, y: np.ndarray, precision: float, times: np.ndarray | None = None) -> float:
    """A probability from which on as many held-out rows as possible reach ``precision``; above 1 if none do.

    It lies halfway between the last row taken and the next, so that rows like those taken aren't missed by a hair.
    """
    times = np.ones(len(y)) if times is None else times
    order = np.argsort(-probability, kind="stable")
    p = probability[order]
    share = np.cumsum((times * y)[order]) / np.cumsum(times[order])
    last_of_value = np.append(p[1:] < p[:-1], True) if len(p) else np.zeros(0, bool)
    good = np.flatnonzero((share >= precision) & last_of_value)
    return float(p[good[-1] : good[-1] + 2].mean()) if len(good) else 2.0
