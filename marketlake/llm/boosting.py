"""Gradient-boosted trees for a yes-or-no label, kept as flat NumPy arrays, and isotonic calibration."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Trees:
    """An ensemble as parallel node arrays.  A leaf points to itself, so rows can walk a fixed number of steps."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def margin(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of label 1 for every row of ``x``."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for root in self.roots:
            node = np.full(len(x), root)
            for _ in range(self.depth):
                low = x[rows, self.feature[node]] <= self.threshold[node]
                node = np.where(low, self.left[node], self.right[node])
            total += self.value[node]
        return total

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1.0 / (1.0 + np.exp(-self.margin(x)))


def fit_trees(
    x: np.ndarray,
    y: np.ndarray,
    monotone: Sequence[int] = (),
    rounds: int = 80,
    depth: int = 3,
    rate: float = 0.15,
    bins: int = 32,
    least_rows: int = 10,
    smoothing: float = 1.0,
) -> Trees:
    """Boost trees on the logistic loss.

    ``monotone`` has one entry per feature: 1 if the score may only rise with it, -1 if only fall, 0 if
    free.  Without rows the score is 0.5 everywhere; with one label only, it is near that label's rate.
    """
    signs = np.asarray(list(monotone) or [0] * x.shape[1])
    mean = (y.sum() + 0.5) / (len(y) + 1.0)
    base = float(np.log(mean / (1 - mean)))
    cuts = [np.unique(np.quantile(col, np.linspace(0, 1, bins + 1)[1:-1])) if len(x) else np.empty(0) for col in x.T]
    binned = np.stack([np.searchsorted(c, col) for c, col in zip(cuts, x.T)], axis=1) if len(x) else x.astype(int)
    nodes: list[list[float]] = []
    roots: list[int] = []
    margin = np.full(len(y), base)

    def leaf_value(g: np.ndarray, h: np.ndarray, low: float, high: float) -> np.ndarray:
        return np.clip(-g / (h + smoothing), low, high)

    def gain(g: np.ndarray, h: np.ndarray, w: np.ndarray) -> np.ndarray:
        return -(g * w + 0.5 * (h + smoothing) * w * w)

    def grow(rows: np.ndarray, g: np.ndarray, h: np.ndarray, level: int, low: float, high: float) -> int:
        at, g_all, h_all = len(nodes), g[rows].sum(), h[rows].sum()
        own = leaf_value(g_all, h_all, low, high)
        nodes.append([0, np.inf, at, at, rate * own])
        best, choice = gain(g_all, h_all, own) + 1e-6, None
        for f in range(x.shape[1]) if level < depth and len(rows) >= 2 * least_rows else ():
            if not len(cuts[f]):
                continue
            b, n = binned[rows, f], len(cuts[f]) + 1
            gl, hl, nl = (np.cumsum(np.bincount(b, w, n))[:-1] for w in (g[rows], h[rows], None))
            wl, wr = leaf_value(gl, hl, low, high), leaf_value(g_all - gl, h_all - hl, low, high)
            both = gain(gl, hl, wl) + gain(g_all - gl, h_all - hl, wr)
            fits = (nl >= least_rows) & (len(rows) - nl >= least_rows) & (signs[f] * (wr - wl) >= 0)
            k = int(np.argmax(np.where(fits, both, -np.inf)))
            if fits[k] and both[k] > best:
                best, choice = both[k], (f, k, (wl[k] + wr[k]) / 2)
        if choice:
            f, k, middle = choice
            # Below a constrained split no leaf may cross the middle, or the order could turn round.
            under, over = ((low, high), (low, high)) if not signs[f] else ((low, middle), (middle, high))[:: signs[f]]
            left = binned[rows, f] <= k
            nodes[at][0:2] = [f, cuts[f][k]]
            nodes[at][2] = grow(rows[left], g, h, level + 1, *under)
            nodes[at][3] = grow(rows[~left], g, h, level + 1, *over)
        else:
            margin[rows] += nodes[at][4]
        return at

    for _ in range(rounds if len(y) else 0):
        p = 1.0 / (1.0 + np.exp(-margin))
        roots.append(grow(np.arange(len(y)), p - y, p * (1 - p), 0, -np.inf, np.inf))
    flat = np.array(nodes, dtype=float).reshape(-1, 5)
    return Trees(
        flat[:, 0].astype(np.int32), flat[:, 1], flat[:, 2].astype(np.int32), flat[:, 3].astype(np.int32), flat[:, 4],
        np.array(roots, dtype=np.int32), depth, base,
    )


@dataclass(frozen=True)
class Isotonic:
    """A non-decreasing, piecewise linear map from margins to probabilities."""

    at: np.ndarray
    value: np.ndarray

    def __call__(self, margin: np.ndarray) -> np.ndarray:
        return np.interp(margin, self.at, self.value) if len(self.at) else np.full(len(margin), 0.5)


def fit_isotonic(margin: np.ndarray, y: np.ndarray) -> Isotonic:
    """Pool adjacent violators: the non-decreasing means nearest to the labels in squared error.

    Rows of one margin count as one level, whatever their order.
    """
    levels, level, rows = np.unique(margin, return_inverse=True, return_counts=True)
    blocks: list[list[float]] = []  # sum of labels, rows, sum of margins
    for m, n, labels in zip(levels, rows, np.bincount(level, y, len(levels))):
        blocks.append([labels, float(n), n * m])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    total = np.array(blocks, dtype=float).reshape(-1, 3)
    return Isotonic(total[:, 2] / total[:, 1], total[:, 0] / total[:, 1])
