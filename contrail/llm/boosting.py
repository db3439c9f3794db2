"""Gradient-boosted trees for a yes-or-no label, small enough to fit on one sample in memory."""

from __future__ import annotations

import numpy as np

BINS = 32


class BoostedTrees:
    """Complete trees of one depth over binned features, summed to log odds."""

    def __init__(self, edges: np.ndarray, start: float, trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> None:
        self.edges, self.start, self.trees = edges, start, trees

    @staticmethod
    def _binned(x: np.ndarray, edges: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, c, side="right") for e, c in zip(edges, x.T)], 1)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        binned = self._binned(x, self.edges)
        out = np.full(len(x), self.start)
        for feature, cut, value in self.trees:
            node = np.zeros(len(x), np.int64)
            while node.size and node[0] < len(feature):
                node = 2 * node + 1 + (binned[np.arange(len(x)), feature[node]] > cut[node])
            out += value[node - len(feature)]
        return out

    @classmethod
    def fit(cls, x: np.ndarray, labels: np.ndarray, trees: int = 40, depth: int = 3,
            rate: float = 0.3, ridge: float = 5.0) -> BoostedTrees:
        """Newton steps on the log loss; each tree sees a random half of the features."""
        draw = np.random.default_rng(0)
        edges = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
        binned = cls._binned(x, edges)
        share = np.clip(labels.mean(), 0.01, 0.99)
        model = cls(edges, float(np.log(share / (1 - share))), [])
        odds = np.full(len(x), model.start)
        inner = 2 ** depth - 1
        for _ in range(trees):
            p = 1 / (1 + np.exp(-odds))
            slope, bend = labels - p, p * (1 - p)
            used = draw.permutation(x.shape[1])[:-(-x.shape[1] // 2)]
            feature, cut, node = np.zeros(inner, np.int64), np.full(inner, BINS), np.zeros(len(x), np.int64)
            for level in range(depth):
                first, width = 2 ** level - 1, 2 ** level
                best = np.zeros(width)
                for f in used:
                    at = (node - first) * BINS + binned[:, f]
                    g, h = (np.bincount(at, w, width * BINS).reshape(width, BINS).cumsum(1) for w in (slope, bend))
                    right_g, right_h = g[:, -1:] - g, h[:, -1:] - h
                    gain = g ** 2 / (h + ridge) + right_g ** 2 / (right_h + ridge) - g[:, -1:] ** 2 / (h[:, -1:] + ridge)
                    top = gain.argmax(1)
                    better = gain[np.arange(width), top] > best + 1e-9
                    best[better] = gain[np.arange(width), top][better]
                    feature[first:first + width][better] = f
                    cut[first:first + width][better] = top[better]
                node = 2 * node + 1 + (binned[np.arange(len(x)), feature[node]] > cut[node])
            leaf = node - inner
            value = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, bend, inner + 1) + ridge)
            odds += value[leaf]
            model.trees.append((feature, cut, value))
        return model
