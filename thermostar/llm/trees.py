"""Gradient-boosted trees in flat numpy arrays, with monotonic constraints."""
from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Forest:
    """Complete binary trees of one depth; node i has children 2i+1 and 2i+2.

    A row goes right where its feature exceeds the threshold.  Nodes that
    do not split have an infinite threshold, and their value is repeated in
    the leaf below, so every row takes the same number of steps.
    """

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    @property
    def depth(self) -> int:
        return (self.feature.shape[1] + 1).bit_length() - 1

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of each row, all rows moving down one tree together."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return total

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margin(x)))


def fit_forest(x: np.ndarray, y: np.ndarray, signs: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2,
               bins: int = 48, l2: float = 2.0, least: float = 4.0) -> Forest:
    """Boost ``trees`` trees on logistic loss.

    ``signs`` has +1 where the prediction may only rise with a feature, -1
    where it may only fall, 0 where it is free.  A split that breaks the
    order is not taken, and both sides are held to their side of the split's
    midpoint further down.  ``least`` is the least curvature in a node, about
    four times which many rows.
    """
    share = np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) if len(c) else np.zeros(1) for c in x.T]
    binned = np.stack([np.searchsorted(c, v, side="left") for c, v in zip(cuts, x.T, strict=True)])
    inner, margin = 2**depth - 1, np.full(len(y), base)
    features, thresholds, leaves = [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-margin))
        gradient, curvature = y - p, p * (1 - p)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        node = np.zeros(len(y), np.int64)
        for i in range(inner):
            rows = np.flatnonzero(node == i)
            low[[2 * i + 1, 2 * i + 2]], high[[2 * i + 1, 2 * i + 2]] = low[i], high[i]
            best = _best_split(binned[:, rows], gradient[rows], curvature[rows], signs, low[i], high[i], bins, l2, least)
            if best:
                f, cut, left, right = best
                feature[i], threshold[i] = f, cuts[f][cut]
                middle = (left + right) / 2
                if signs[f] > 0:
                    high[2 * i + 1], low[2 * i + 2] = middle, middle
                elif signs[f] < 0:
                    low[2 * i + 1], high[2 * i + 2] = middle, middle
            node[rows] = 2 * i + 1 + (x[rows, feature[i]] > threshold[i])
        slots = node - inner
        value = np.bincount(slots, gradient, inner + 1) / (np.bincount(slots, curvature, inner + 1) + l2)
        value = rate * np.clip(value, low[inner:], high[inner:])
        margin += value[slots]
        features.append(feature)
        thresholds.append(threshold)
        leaves.append(value)
    return Forest(np.array(features), np.array(thresholds), np.array(leaves), base)


def _best_split(binned, gradient, curvature, signs, low, high, bins, l2, least):
    """(feature, cut, left value, right value) of the largest gain, or None."""
    if len(gradient) < 2:
        return None
    best, top = None, 1e-6
    g_all, h_all = gradient.sum(), curvature.sum()
    for f, column in enumerate(binned):
        g = np.cumsum(np.bincount(column, gradient, bins + 1))[:-1]
        h = np.cumsum(np.bincount(column, curvature, bins + 1))[:-1]
        left = np.clip(g / (h + l2), low, high)
        right = np.clip((g_all - g) / (h_all - h + l2), low, high)
        whole = np.clip(g_all / (h_all + l2), low, high)
        gain = (_drop(g, h, left, l2) + _drop(g_all - g, h_all - h, right, l2) - _drop(g_all, h_all, whole, l2))
        gain[(h < least) | (h_all - h < least) | (signs[f] * (right - left) < 0)] = 0
        cut = int(np.argmax(gain))
        if gain[cut] > top:
            best, top = (f, cut, left[cut], right[cut]), gain[cut]
    return best


def _drop(g, h, value, l2):
    """Fall of the second-order loss when a node takes ``value``."""
    return g * value - (h + l2) * value**2 / 2
