"""Histogram gradient-boosted trees for a yes-or-no label, held as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """Complete binary trees of one depth. Node i has the children 2i+1 and 2i+2; a node that was
    not split has an infinite threshold, so every row goes left."""

    start: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def margin(self, x: np.ndarray) -> np.ndarray:
        """The log-odds of label 1 for each row of a feature matrix."""
        total = np.full(len(x), self.start)
        rows = np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:  # all rows are on one level
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return total


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -40, 40)))


def fit_trees(x: np.ndarray, y: np.ndarray, n_trees: int = 60, depth: int = 4, rate: float = 0.15,
              bins: int = 64, least_weight: float = 2.0, ridge: float = 1.0) -> Trees:
    """Fit trees to the logistic loss. Split points are quantiles of each feature.

    With one label only, or without rows, the result is a constant near that label (0.5 without rows).
    """
    n, width = len(x), x.shape[1]
    inner = 2**depth - 1
    start = float(np.log((y.sum() + 0.5) / (n - y.sum() + 0.5)))
    feature = np.zeros((n_trees, inner), np.int64)
    threshold = np.full((n_trees, inner), np.inf)
    leaf = np.zeros((n_trees, inner + 1))
    if n == 0 or y.min() == y.max():
        return Trees(start, feature[:0], threshold[:0], leaf[:0])
    cuts = [np.unique(np.quantile(x[:, f], np.arange(1, bins) / bins, method="lower")) for f in range(width)]
    binned = np.stack([np.searchsorted(c, x[:, f], "left") for f, c in enumerate(cuts)], 1)
    cell = binned + np.arange(width) * bins
    margin = np.full(n, start)
    for t in range(n_trees):
        p = sigmoid(margin)
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            at = ((node - first)[:, None] * (width * bins) + cell).ravel()
            g, h = (np.bincount(at, np.repeat(v, width), count * width * bins)
                    .reshape(count, width, bins).cumsum(2) for v in (slope, curve))
            g_all, h_all = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + ridge) + (g_all - g) ** 2 / (h_all - h + ridge) - g_all**2 / (h_all + ridge)
            gain[(h < least_weight) | (h_all - h < least_weight)] = 0
            best = gain.reshape(count, -1).argmax(1)
            for k in np.flatnonzero(gain.reshape(count, -1).max(1) > 1e-9):
                f, b = divmod(int(best[k]), bins)
                feature[t, first + k], threshold[t, first + k] = f, cuts[f][b]
            node = 2 * node + 1 + (x[np.arange(n), feature[t][node]] > threshold[t][node])
        g, h = (np.bincount(node - inner, v, inner + 1) for v in (slope, curve))
        leaf[t] = rate * g / (h + ridge)
        margin += leaf[t][node - inner]
    return Trees(start, feature, threshold, leaf)


@dataclass(frozen=True)
class Calibration:
    """A rising piecewise-linear map from log-odds to probability."""

    margin: np.ndarray
    probability: np.ndarray

    def __call__(self, margin: np.ndarray) -> np.ndarray:
        """Calibrated probability. A hundredth of the uncalibrated one keeps order within flat pieces."""
        return 0.99 * np.interp(margin, self.margin, self.probability) + 0.01 * sigmoid(margin)


def fit_isotonic(margin: np.ndarray, y: np.ndarray) -> Calibration:
    """Isotonic regression of labels on margins by pooling neighbours that violate the order."""
    if not len(y):
        edge = np.linspace(-10, 10, 41)
        return Calibration(edge, sigmoid(edge))
    order = np.argsort(margin, kind="stable")
    pools: list[list[float]] = []  # sum of labels, rows, sum of margins
    for m, label in zip(margin[order].tolist(), y[order].tolist(), strict=True):
        pools.append([label, 1.0, m])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    total, rows, margins = np.array(pools).T
    return Calibration(margins / rows, total / rows)
