"""A generalised additive model with pairwise interactions, for two classes.

Features are cut into bins at quantiles. The model is an intercept, one lookup
table per feature and one per chosen pair of features; a score is the sum of the
entries that a row's bins select. Shallow trees learn the tables in turn: each
round visits every table and adds one small step to it, so no table can take
what another explains better.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32
PAIR_BINS = 8
PAIRS = 10
ROUNDS = 300
PAIR_ROUNDS = 120
STEP = 0.12
SHRINK = 5.0  # added to each leaf's weight, so small leaves say little


@dataclass
class AdditiveModel:
    """Bin edges and tables; `pairs` holds (feature, feature, table) with coarse bins."""

    intercept: float
    edges: list[np.ndarray]
    tables: np.ndarray
    coarse: np.ndarray
    pairs: list[tuple[int, int, np.ndarray]]

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, f, side="right") for e, f in zip(self.edges, features.T)], axis=1)

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        bins = self.bins(features)
        total = np.full(len(bins), self.intercept)
        for f in range(bins.shape[1]):
            total += self.tables[f][bins[:, f]]
        for a, b, table in self.pairs:
            total += table[self.coarse[a][bins[:, a]], self.coarse[b][bins[:, b]]]
        return 1 / (1 + np.exp(-total))


def _best_cut(slope: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """The gain and place of the best two-way cut of ordered bins."""
    g, h = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
    gain = g**2 / (h + SHRINK) + (slope.sum() - g) ** 2 / (weight.sum() - h + SHRINK)
    at = int(gain.argmax())
    return float(gain[at]), at + 1


def _leaf(slope: np.ndarray, weight: np.ndarray) -> float:
    return STEP * slope.sum() / (weight.sum() + SHRINK)


def _tree(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A step for one table: a tree with two cuts below each other."""
    out = np.zeros(len(slope))
    _, cut = _best_cut(slope, weight)
    for side in (slice(0, cut), slice(cut, len(slope))):
        parts = [side]
        if side.stop - side.start > 1:
            _, inner = _best_cut(slope[side], weight[side])
            parts = [slice(side.start, side.start + inner), slice(side.start + inner, side.stop)]
        for part in parts:
            out[part] = _leaf(slope[part], weight[part])
    return out


def _pair_tree(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """A step for a pair's table: one cut on the first feature, then one on the
    second on each side; and the gain of those cuts."""
    best, out = -1.0, np.zeros(slope.shape)
    for cut in range(1, slope.shape[0]):
        gain, step = 0.0, np.zeros(slope.shape)
        for side in (slice(0, cut), slice(cut, slope.shape[0])):
            g, h = slope[side].sum(axis=0), weight[side].sum(axis=0)
            more, inner = _best_cut(g, h)
            gain += more
            step[side, :inner], step[side, inner:] = _leaf(g[:inner], h[:inner]), _leaf(g[inner:], h[inner:])
        if gain > best:
            best, out = gain, step
    return best, out


def fit(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Learn from rows of features and labels of 0 and 1. Rows of one class, or
    none, give a model that always answers with the share of class 1."""
    count = features.shape[1]
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    edges = [np.unique(np.quantile(f, np.linspace(0, 1, BINS + 1)[1:-1])) if len(labels) else np.empty(0) for f in features.T]
    coarse = np.arange(BINS)[None, :] * PAIR_BINS // np.array([[len(e) + 1] for e in edges])
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, np.zeros((count, BINS)), np.minimum(coarse, PAIR_BINS - 1), [])
    if not 0 < labels.sum() < len(labels):
        return model
    bins = model.bins(features)
    total = np.full(len(labels), model.intercept)

    def slopes():
        chance = 1 / (1 + np.exp(-total))
        return labels - chance, np.maximum(chance * (1 - chance), 1e-6)

    for _ in range(ROUNDS):
        for f in range(count):
            if not len(edges[f]):
                continue
            slope, weight = slopes()
            step = np.zeros(BINS)
            used = len(edges[f]) + 1
            step[:used] = _tree(np.bincount(bins[:, f], slope, used), np.bincount(bins[:, f], weight, used))
            model.tables[f] += step
            total += step[bins[:, f]]
    cells = {(a, b): model.coarse[a][bins[:, a]] * PAIR_BINS + model.coarse[b][bins[:, b]]
             for a in range(count) for b in range(a + 1, count)}
    grid = lambda cell, values: np.bincount(cell, values, PAIR_BINS**2).reshape(PAIR_BINS, PAIR_BINS)
    slope, weight = slopes()
    gains = {pair: _pair_tree(grid(cell, slope), grid(cell, weight))[0] for pair, cell in cells.items()}
    model.pairs = [(*pair, np.zeros((PAIR_BINS, PAIR_BINS))) for pair in sorted(gains, key=gains.get)[::-1][:PAIRS]]
    for _ in range(PAIR_ROUNDS):
        for a, b, table in model.pairs:
            slope, weight = slopes()
            cell = cells[a, b]
            _, step = _pair_tree(grid(cell, slope), grid(cell, weight))
            table += step
            total += step.ravel()[cell]
    return model
