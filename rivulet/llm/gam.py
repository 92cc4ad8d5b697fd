"""Generalised additive model with pairwise interactions for two classes.

Features are cut into bins. Boosting goes round the features in turn and fits a
shallow tree to each one's bins, so every feature ends up with a table of
log-odds by bin. Then the same is done for the pairs of features that explain
most of what is left. A score is the sum of table entries.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np

BINS = 32
PAIR_BINS = 8
ROUNDS = 120
PAIR_ROUNDS = 40
PAIRS = 6
RATE = 0.2
SHRINK = 5.0  # pseudo-observations in every leaf


@dataclass
class AdditiveModel:
    """Bin edges and log-odds tables; call ``score`` on rows of features."""

    edges: list[np.ndarray] = field(default_factory=list)
    base: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, k], side="right") for k, e in enumerate(self.edges)], axis=1)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        bins = self.bins(x)
        total = np.full(len(x), self.base)
        for k, table in enumerate(self.tables):
            total += table[bins[:, k]]
        coarse = bins * PAIR_BINS // BINS
        for (a, b), table in self.pairs.items():
            total += table[coarse[:, a], coarse[:, b]]
        return 1 / (1 + np.exp(-total))


def split(gradient: np.ndarray, weight: np.ndarray) -> tuple[int, float]:
    """The cut of a row of bins with the largest gain, and that gain."""
    g, h = np.cumsum(gradient), np.cumsum(weight)
    left, right = g[:-1] ** 2 / (h[:-1] + SHRINK), (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + SHRINK)
    gain = left + right - g[-1] ** 2 / (h[-1] + SHRINK)
    return (int(gain.argmax()) + 1, float(gain.max())) if len(gain) else (0, 0.0)


def tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Leaf values by bin of a tree over one feature."""
    cut, gain = split(gradient, weight) if depth else (0, 0.0)
    if gain <= 1e-9:
        return np.full(len(gradient), gradient.sum() / (weight.sum() + SHRINK))
    return np.concatenate([tree(gradient[:cut], weight[:cut], depth - 1), tree(gradient[cut:], weight[cut:], depth - 1)])


def pair_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Leaf values over two features (one cut of the first, then one of the second on each side) and the gain."""
    cut, gain = split(gradient.sum(1), weight.sum(1))
    values = np.empty_like(gradient)
    for part in (slice(0, cut), slice(cut, None)):
        g, h = gradient[part].sum(0), weight[part].sum(0)
        gain += split(g, h)[1]
        values[part] = tree(g, h, 1)
    return values, gain


def fit(x: np.ndarray, y: np.ndarray) -> AdditiveModel:
    """Fit to rows of features and classes 0 or 1. Without any rows every score is near 1."""
    model = AdditiveModel()
    quantiles = np.linspace(0, 1, BINS + 1)[1:-1]
    model.edges = [np.unique(np.quantile(column, quantiles)) if len(x) else np.empty(0) for column in x.T]
    model.base = float(np.log((y.sum() + 1) / (len(y) - y.sum() + (1 if len(y) else 1e-3))))
    model.tables = [np.zeros(BINS) for _ in model.edges]
    if not len(x):
        return model
    bins = model.bins(x)
    total = np.full(len(x), model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return y - p, p * (1 - p)

    for _ in range(ROUNDS):
        for k, table in enumerate(model.tables):
            g, h = slopes()
            step = RATE * tree(np.bincount(bins[:, k], g, BINS), np.bincount(bins[:, k], h, BINS))
            table += step
            total += step[bins[:, k]]

    coarse = bins * PAIR_BINS // BINS

    def pair_sums(a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
        cell = coarse[:, a] * PAIR_BINS + coarse[:, b]
        return tuple(np.bincount(cell, v, PAIR_BINS ** 2).reshape(PAIR_BINS, PAIR_BINS) for v in slopes())

    gains = {pair: pair_tree(*pair_sums(*pair))[1] for pair in combinations(range(x.shape[1]), 2)}
    model.pairs = {pair: np.zeros((PAIR_BINS, PAIR_BINS)) for pair in sorted(gains, key=gains.get, reverse=True)[:PAIRS]}
    for _ in range(PAIR_ROUNDS):
        for (a, b), table in model.pairs.items():
            step = RATE * pair_tree(*pair_sums(a, b))[0]
            table += step
            total += step[coarse[:, a], coarse[:, b]]
    return model
