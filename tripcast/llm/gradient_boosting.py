"""Gradient-boosted trees in numpy, with monotonic constraints.

Features are cut into quantile bins, trees are grown level by level from
histograms of gradients, and a fitted forest is a handful of flat node arrays
that score all rows of a batch at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Forest:
    """Trees as flat arrays: the children of node ``n`` are ``2n + 1`` and ``2n + 2``."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float
    depth: int

    def probability(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.base)
        every = np.arange(len(rows))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += value[node]
        return 1 / (1 + np.exp(-total))


def fit(rows: np.ndarray, labels: np.ndarray, monotone: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2, bins: int = 64, ridge: float = 1.0, least: int = 10) -> Forest:
    """Fit the log odds of ``labels`` (0 or 1, both present).

    ``monotone`` has 1 or -1 for a feature with which the score may only rise
    or fall, and 0 for a free one. Each split keeps to it, and the middle of
    its two values bounds everything below, so whole trees keep to it.
    """
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, rows.T, strict=True)], axis=1)
    inner, leaves = 2**depth - 1, 2 ** (depth + 1) - 1
    base = float(np.log(labels.mean() / (1 - labels.mean())))
    total = np.full(len(rows), base)
    forest = Forest(np.zeros((trees, leaves), np.int64), np.full((trees, leaves), np.inf), np.zeros((trees, leaves)), base, depth)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        low, high = np.full(leaves, -np.inf), np.full(leaves, np.inf)
        value = forest.value[tree]
        value[0] = 0.0
        for n in range(inner):
            held = np.flatnonzero(node == n)
            left, right = 2 * n + 1, 2 * n + 2
            low[[left, right]], high[[left, right]] = low[n], high[n]
            value[[left, right]] = value[n]
            best = (1e-6, 0, 0, 0.0, 0.0)
            for f, cut in enumerate(cuts):
                if len(held) < 2 * least or not len(cut):
                    continue
                sums = [np.cumsum(np.bincount(binned[held, f], w, len(cut) + 1)) for w in (slope[held], curve[held], None)]
                g, h, n_left = (s[:-1] for s in sums)
                all_g, all_h = sums[0][-1], sums[1][-1]
                a = np.clip(g / (h + ridge), low[n], high[n])
                b = np.clip((all_g - g) / (all_h - h + ridge), low[n], high[n])
                gain = a * g - a * a * (h + ridge) / 2 + b * (all_g - g) - b * b * (all_h - h + ridge) / 2
                gain -= all_g * all_g / (all_h + ridge) / 2
                allowed = (n_left >= least) & (len(held) - n_left >= least) & (monotone[f] * (b - a) >= 0)
                gain = np.where(allowed, gain, -np.inf)
                at = int(np.argmax(gain))
                if gain[at] > best[0]:
                    best = (float(gain[at]), f, at, float(a[at]), float(b[at]))
            gain, f, at, a, b = best
            if a == b == 0.0 or gain <= 1e-6:
                node[held] = left
                continue
            forest.feature[tree, n], forest.threshold[tree, n] = f, cuts[f][at]
            value[left], value[right] = a, b
            if monotone[f]:
                below, above = (left, right) if monotone[f] > 0 else (right, left)
                high[below] = low[above] = (a + b) / 2
            node[held] = np.where(binned[held, f] <= at, left, right)
        value *= rate
        total += value[node]
    return forest
