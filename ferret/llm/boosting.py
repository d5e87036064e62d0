"""Gradient-boosted regression trees for a yes-or-no label, in numpy."""

from __future__ import annotations

import numpy as np

BINS = 32


def best_split(codes: np.ndarray, slope: np.ndarray, curve: np.ndarray, ridge: float) -> tuple[float, int, int]:
    """(gain, feature, bin) of the split that lowers the loss most."""
    total_s, total_c = slope.sum(), curve.sum()
    best = (1e-6, -1, 0)
    for feature in range(codes.shape[1]):
        left_s = np.bincount(codes[:, feature], slope, BINS).cumsum()[:-1]
        left_c = np.bincount(codes[:, feature], curve, BINS).cumsum()[:-1]
        gain = left_s**2 / (left_c + ridge) + (total_s - left_s) ** 2 / (total_c - left_c + ridge) - total_s**2 / (total_c + ridge)
        place = int(gain.argmax())
        best = max(best, (float(gain[place]), feature, place))
    return best


class BoostedTrees:
    """Trees of fixed depth; inner node i has children 2i + 1 and 2i + 2."""

    def __init__(self, depth: int = 4, trees: int = 40, rate: float = 0.3, ridge: float = 1.0):
        self.depth, self.count, self.rate, self.ridge = depth, trees, rate, ridge
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        self.edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
        codes = np.stack([np.searchsorted(e, column, "left") for e, column in zip(self.edges, x.T, strict=True)], 1)
        score, inner = np.zeros(len(x)), 2**self.depth - 1
        for _ in range(self.count):
            chance = 1 / (1 + np.exp(-score))
            slope, curve = y - chance, chance * (1 - chance)
            feature, limit, value = np.full(inner, -1), np.full(inner, np.inf), np.zeros(2 * inner + 1)
            node = np.zeros(len(x), int)
            for place in range(2 * inner + 1):
                rows = np.flatnonzero(node == place)
                if len(rows) == 0:
                    continue
                value[place] = self.rate * slope[rows].sum() / (curve[rows].sum() + self.ridge)
                if place < inner:
                    _, feature[place], cut = best_split(codes[rows], slope[rows], curve[rows], self.ridge)
                    if feature[place] >= 0 and cut < len(self.edges[feature[place]]):
                        limit[place] = self.edges[feature[place]][cut]
                        node[rows] = 2 * place + 1 + (x[rows, feature[place]] > limit[place])
                    else:
                        feature[place] = -1
            score += value[node]
            self.trees.append((feature, limit, value))
        return self

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log-odds per row."""
        total = np.zeros(len(x))
        for feature, limit, value in self.trees:
            node = np.zeros(len(x), int)
            for _ in range(self.depth):
                open_rows = np.flatnonzero(node < len(feature))
                open_rows = open_rows[feature[node[open_rows]] >= 0]
                at = node[open_rows]
                node[open_rows] = 2 * at + 1 + (x[open_rows, feature[at]] > limit[at])
            total += value[node]
        return total
