"""Small boosted trees over counted feature rows, scored as a plain column expression."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def _split(x: np.ndarray, gradient: np.ndarray, curvature: np.ndarray, depth: int, rate: float):
    """A tree: a leaf value or (feature, limit, below, above)."""
    g, h = gradient.sum(), curvature.sum()
    best, at = g ** 2 / (h + 1) + 1e-6, None
    for i in range(x.shape[1] if depth else 0):
        below_g = np.cumsum(np.bincount(x[:, i], gradient))[:-1]
        below_h = np.cumsum(np.bincount(x[:, i], curvature))[:-1]
        gain = below_g ** 2 / (below_h + 1) + (g - below_g) ** 2 / (h - below_h + 1)
        if len(gain) and gain.max() > best:
            best, at = gain.max(), (i, int(gain.argmax()) + 1)
    if at is None:
        return float(rate * g / (h + 1))
    i, limit = at
    low = x[:, i] < limit
    return (i, limit, *(_split(x[part], gradient[part], curvature[part], depth - 1, rate) for part in (low, ~low)))


def _leaves(tree, x: np.ndarray) -> np.ndarray:
    if not isinstance(tree, tuple):
        return np.full(len(x), tree)
    i, limit, below, above = tree
    return np.where(x[:, i] < limit, _leaves(below, x), _leaves(above, x))


def margin(trees: list, x: np.ndarray) -> np.ndarray:
    return sum(_leaves(t, x) for t in trees)


def boost(x: np.ndarray, yes: np.ndarray, no: np.ndarray, trees: int = 12, depth: int = 3, rate: float = 0.5) -> list:
    """Trees whose summed leaves are the log-odds of a positive.

    Each row of ``x`` (small integers from 0) stands for ``yes`` positives and ``no`` negatives.
    """
    out: list = [float(np.log((yes.sum() + 1) / (no.sum() + 1)))]
    for _ in range(trees if yes.sum() and no.sum() else 0):
        p = 1 / (1 + np.exp(-margin(out, x)))
        out.append(_split(x, yes - (yes + no) * p, (yes + no) * p * (1 - p), depth, rate))
    return out


def threshold(trees: list, x: np.ndarray, yes: np.ndarray, no: np.ndarray, precision: float) -> float:
    """Lowest margin at and above which the rows are positive with the wanted precision."""
    if not len(x):
        return float("inf")
    scores, group = np.unique(np.round(margin(trees, x), 6), return_inverse=True)
    above = lambda count: np.cumsum(np.bincount(group, count)[::-1])[::-1]
    good = (above(yes) > 0) & (above(yes) >= precision * above(yes + no))
    return float(scores[good].min()) if good.any() else float("inf")


def expression(trees: list, features: list[Column]) -> Column:
    """The margin as nested conditions."""
    def column(tree) -> Column:
        if not isinstance(tree, tuple):
            return F.lit(float(tree))
        i, limit, below, above = tree
        return F.when(features[i] < limit, column(below)).otherwise(column(above))

    total = column(trees[0])
    for tree in trees[1:]:
        total = total + column(tree)
    return total
