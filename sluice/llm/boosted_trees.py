"""Histogram gradient-boosted trees in numpy: fitting on a bounded sample, scoring in vector steps."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """Complete binary trees flattened into arrays: node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    base: float
    feature: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray  # (trees, inner nodes)
    leaf: np.ndarray  # (trees, leaves)

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row; all rows walk down a tree together."""
        total = np.full(len(features), self.base)
        rows = np.arange(len(features))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(features), np.int64)
            while inner and node[:1].size and node[0] < inner:
                node = 2 * node + 1 + (features[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def fit(features: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
        bins: int = 64, smoothing: float = 5.0) -> Forest:
    """Boost ``trees`` trees on the log loss, splitting on quantile histograms.

    Labels of one class only (or no rows) give a constant score near that class's share.
    """
    width, inner = features.shape[1], 2**depth - 1
    share = (labels.sum() + 1) / (len(labels) + 2)
    base = float(np.log(share / (1 - share)))
    if not len(labels) or labels.min() == labels.max():
        return Forest(base, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    edges = np.quantile(features, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(edges[f], features[:, f]) for f in range(width)], axis=1)
    slots = binned + np.arange(width) * bins
    total = np.full(len(labels), base)
    forest: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, hessian = labels - p, p * (1 - p)
        node = np.zeros(len(labels), np.int64)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            cell = ((node - first)[:, None] * (width * bins) + slots).ravel()
            shape = (count, width, bins)
            g = np.bincount(cell, np.repeat(gradient, width), count * width * bins).reshape(shape).cumsum(2)
            h = np.bincount(cell, np.repeat(hessian, width), count * width * bins).reshape(shape).cumsum(2)
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = (g**2 / (h + smoothing) + (all_g - g)**2 / (all_h - h + smoothing)
                    - all_g**2 / (all_h + smoothing))[:, :, :-1].reshape(count, -1)
            best = gain.argmax(1)
            chosen, cut = np.divmod(best, bins - 1)
            useful = gain[np.arange(count), best] > 1e-9
            feature[first:first + count] = chosen
            threshold[first:first + count] = np.where(useful, edges[chosen, cut], np.inf)
            here = node - first
            node = 2 * node + 1 + (features[np.arange(len(node)), chosen[here]] > threshold[node])
        leaf_of = node - inner
        leaf = rate * (np.bincount(leaf_of, gradient, inner + 1)
                       / (np.bincount(leaf_of, hessian, inner + 1) + smoothing))
        total += leaf[leaf_of]
        forest.append((feature, threshold, leaf))
    return Forest(base, *map(np.stack, zip(*forest)))
