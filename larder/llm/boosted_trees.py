"""Small gradient-boosted trees for 0/1 labels, stored as flat numpy node arrays.

All trees of a model share six arrays, so scoring moves a whole batch of rows
down every tree at once.  A feature may be constrained: its score then never rises (-1)
or never falls (+1) as the feature grows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class BoostedTrees:
    """Node arrays of all trees; a leaf points at itself."""
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    base: float
    depth: int

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row; a missing value (NaN) goes right."""
        at = np.broadcast_to(self.roots, (len(rows), len(self.roots)))
        for _ in range(self.depth):
            below = np.take_along_axis(rows, self.feature[at], axis=1) <= self.threshold[at]
            at = np.where(below, self.left[at], self.right[at])
        return 1 / (1 + np.exp(-(self.base + self.value[at].sum(axis=1))))


class _Grower:
    """Grows one model's trees into shared node lists."""

    def __init__(self, bins: np.ndarray, edges: list[np.ndarray], signs: np.ndarray, depth: int,
                 learning_rate: float, smoothing: float):
        self.bins, self.edges, self.signs = bins, edges, signs
        self.depth, self.learning_rate, self.smoothing = depth, learning_rate, smoothing
        self.nodes: list[list[float]] = []  # feature, threshold, left, right, value

    def grow(self, rows, gradient, hessian, low, high, depth) -> int:
        """Add the subtree for ``rows`` with its values inside [low, high]; returns its first node."""
        me = len(self.nodes)
        value = self._value(gradient[rows].sum(), hessian[rows].sum(), low, high)
        self.nodes.append([0, np.inf, me, me, self.learning_rate * value])
        split = self._best_split(rows, gradient, hessian, low, high) if depth else None
        if split is None:
            return me
        feature, edge, value_left, value_right = split
        goes_left = self.bins[rows, feature] <= edge
        middle, sign = (value_left + value_right) / 2, self.signs[feature]
        left_range = (low, middle) if sign > 0 else (middle, high) if sign < 0 else (low, high)
        right_range = (middle, high) if sign > 0 else (low, middle) if sign < 0 else (low, high)
        left = self.grow(rows[goes_left], gradient, hessian, *left_range, depth - 1)
        right = self.grow(rows[~goes_left], gradient, hessian, *right_range, depth - 1)
        self.nodes[me] = [feature, self.edges[feature][edge], left, right, 0.0]
        return me

    def _value(self, gradient, hessian, low, high):
        return np.clip(-gradient / (hessian + self.smoothing), low, high)

    def _best_split(self, rows, gradient, hessian, low, high):
        best, found = 1e-6, None
        total_g, total_h = gradient[rows].sum(), hessian[rows].sum()
        stay = self._value(total_g, total_h, low, high)
        gain_of = lambda v, g, h: -(g * v + (h + self.smoothing) * v * v / 2)
        for feature, edges in enumerate(self.edges):
            if not len(edges):
                continue
            bins = self.bins[rows, feature]
            g = np.bincount(bins, gradient[rows], len(edges) + 1).cumsum()[:-1]
            h = np.bincount(bins, hessian[rows], len(edges) + 1).cumsum()[:-1]
            left, right = self._value(g, h, low, high), self._value(total_g - g, total_h - h, low, high)
            gain = gain_of(left, g, h) + gain_of(right, total_g - g, total_h - h) - gain_of(stay, total_g, total_h)
            gain[((right - left) * self.signs[feature] < 0) | (h < 1) | (total_h - h < 1)] = 0
            edge = int(gain.argmax())
            if gain[edge] > best:
                best, found = gain[edge], (feature, edge, left[edge], right[edge])
        return found


def fit_boosted_trees(rows: np.ndarray, labels: np.ndarray, signs: list[int], trees: int = 60, depth: int = 3,
                      learning_rate: float = 0.2, smoothing: float = 1.0, max_bins: int = 64) -> BoostedTrees:
    """Fit logistic-loss trees; ``signs`` holds -1, 0 or +1 for each feature."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, max_bins + 1)[1:-1])) for column in rows.T]
    bins = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, rows.T)], axis=1)
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    score, roots = np.full(len(rows), base), []
    grower = _Grower(bins, edges, np.array(signs), depth, learning_rate, smoothing)

    def model() -> BoostedTrees:
        feature, threshold, left, right, value = np.array(grower.nodes).reshape(-1, 5).T
        return BoostedTrees(np.array(roots, np.int64), feature.astype(np.int64), threshold, left.astype(np.int64),
                            right.astype(np.int64), value, base, depth)

    for _ in range(trees):
        chance = 1 / (1 + np.exp(-score))
        roots.append(grower.grow(np.arange(len(rows)), chance - labels, chance * (1 - chance), -np.inf, np.inf, depth))
        newest = model()
        newest.roots, newest.base = newest.roots[-1:], 0.0
        chance = np.clip(newest.probability(rows), 1e-12, 1 - 1e-12)
        score += np.log(chance / (1 - chance))
    return model()
