"""Hard negatives: rows of another label that score just below an anchor's positives.

Scores are inner products of integer vectors. One more component gives all vectors
the same norm, so the largest product belongs to the nearest vector, and a cover
tree can search for it: each node covers its rows within a radius, its children
within half of that. The radius bounds the products of all rows below a node. A
search takes the node with the highest bound first and skips nodes whose bounds lie
outside of what is asked for; the products of the rows it reaches are exact.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.llm.common import durable
from touchcredit.llm.vector_blocks import in_blocks, matrix, usable


@dataclass
class Node:
    """The rows that a node's children are centred on, with each child's radius and own node, if any."""

    centres: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray
    fresh: np.ndarray  # all but the node's own centre, whose product is known already
    below: list[Node | None]


class CoverTree:
    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        norms = (vectors ** 2).sum(axis=1)
        self.top = norms.max()
        rest = np.sqrt(self.top - norms)
        self._apart = np.sqrt(np.maximum(2 * (self.top - vectors @ vectors.T - np.outer(rest, rest)), 0))
        rows = np.arange(len(vectors))
        self.root = Node(rows[:1], vectors[:1], self._apart[:1].max(axis=1), np.ones(1, bool), [self._node(0, rows)])
        del self._apart

    def _node(self, centre: int, rows: np.ndarray) -> Node | None:
        """Cover the rows around a centre by children with half its radius."""
        radius = self._apart[centre, rows].max()
        if len(rows) == 1:
            return None
        centres, members = [], []
        next_centre = centre
        while len(rows):
            near = self._apart[next_centre, rows] <= radius / 2
            near |= rows == next_centre
            if radius == 0:  # copies: each row is a child
                near = rows == next_centre
            centres.append(next_centre)
            members.append(rows[near])
            rows = rows[~near]
            next_centre = rows[0] if len(rows) else -1
        centres = np.array(centres)
        return Node(centres, self.vectors[centres], np.array([self._apart[c, m].max() for c, m in zip(centres, members)]),
                    centres != centre, [self._node(c, m) for c, m in zip(centres, members)])

    def search(self, query: np.ndarray, wanted) -> None:
        """Best first. ``wanted`` has ``take(rows, scores)`` and ``open(low, high)``, which says
        whether a row with a score between the two could still count."""
        size = query @ query
        slack = 1e-9 * (size + self.top) + 1e-6
        heap, number = [(-np.inf, 0, np.inf, self.root)], 0
        while heap:
            high, _, low, node = heapq.heappop(heap)
            if node is not self.root and not wanted.open(low, -high):
                continue
            scores = node.vectors @ query
            wanted.take(node.centres[node.fresh], scores[node.fresh])
            inner = [i for i, child in enumerate(node.below) if child]
            if inner:
                distance = np.sqrt(np.maximum(size + self.top - 2 * scores[inner], 0))
                radius = node.radii[inner]
                highs = (size + self.top - np.maximum(distance - radius, 0) ** 2) / 2 + slack
                lows = (size + self.top - (distance + radius) ** 2) / 2 - slack
                for i, low, high in zip(inner, lows, highs):
                    number += 1
                    heapq.heappush(heap, (-high, number, low, node.below[i]))


class Best:
    """The ``k`` best allowed rows with scores from ``least`` to ``most``."""

    def __init__(self, ids: np.ndarray, allowed: np.ndarray, k: int, least: float = -np.inf, most: float = np.inf):
        self.ids, self.allowed, self.k, self.least, self.most = ids, allowed, k, least, most
        self.rows, self.scores = np.empty(0, np.int64), np.empty(0)

    def open(self, low: float, high: float) -> bool:
        floor = self.scores[-1] if len(self.scores) == self.k else self.least
        return high >= max(floor, self.least) and low <= self.most

    def take(self, rows: np.ndarray, scores: np.ndarray) -> None:
        floor = self.scores[-1] if len(self.scores) == self.k else self.least
        fits = (scores >= max(floor, self.least)) & (scores <= self.most) & self.allowed[rows]
        if fits.any():
            rows, scores = np.append(self.rows, rows[fits]), np.append(self.scores, scores[fits])
            order = np.lexsort((self.ids[rows], -scores))[:self.k]
            self.rows, self.scores = rows[order], scores[order]


class Several:
    """Several wishes served by one descent."""

    def __init__(self, wishes: list[Best]):
        self.wishes = wishes

    def open(self, low: float, high: float) -> bool:
        return any(w.open(low, high) for w in self.wishes)

    def take(self, rows: np.ndarray, scores: np.ndarray) -> None:
        for w in self.wishes:
            w.take(rows, scores)


def whole_numbers(table: pa.Table, scale: int) -> np.ndarray:
    """Vectors scaled and rounded down; their products must be exact in a double."""
    vectors = np.floor(scale * matrix(table))
    if len(vectors) and (vectors ** 2).sum(axis=1).max() >= 2.0 ** 53:
        raise OverflowError("scaled vectors are too long for exact products")
    return vectors


def _positives(scale: int, k: int):
    """The best rows of each anchor's own label in a block."""

    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        if len(anchors) and len(rows):
            ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            tree = CoverTree(whole_numbers(rows, scale))
            for anchor, label, vector in zip(anchors["vec_id"].to_numpy(), anchors["label"].to_numpy(),
                                             whole_numbers(anchors, scale)):
                best = Best(ids, (labels == label) & (ids != anchor), k)
                tree.search(vector, best)
                out += [(anchor, ids[r], s) for r, s in zip(best.rows, best.scores)]
        return pa.table({c: pa.array([int(r[i]) for r in out], pa.int64())
                         for i, c in enumerate(("anchor_id", "positive_id", "positive_score"))})

    return search


def _negatives(scale: int, k: int, least: int, most: int):
    """Per anchor and positive, the best rows of other labels with scores in its window, in a block."""

    def search(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        if len(anchors) and len(rows):
            ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            tree = CoverTree(whole_numbers(rows, scale))
            for anchor, label, positives, vector in zip(
                    anchors["vec_id"].to_pylist(), anchors["label"].to_numpy(), anchors["positives"].to_pylist(),
                    whole_numbers(anchors, scale)):
                # Scores are whole, so the window's ends are rounded inwards.
                wishes = [Best(ids, labels != label, k, -(-least * p["positive_score"] // 100), most * p["positive_score"] // 100)
                          for p in positives]
                tree.search(vector, Several(wishes))
                out += [(anchor, p["positive_id"], ids[r], p["positive_score"], s)
                        for p, w in zip(positives, wishes) for r, s in zip(w.rows, w.scores)]
        return pa.table({c: pa.array([int(r[i]) for r in out], pa.int64()) for i, c in enumerate(
            ("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"))})

    return search


def _first(rows: DataFrame, group: list[str], score: str, key: str, k: int) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc(score), key)
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
                   least: int = 50, most: int = 95, scale: int = 256) -> DataFrame:
    """The best rows of other labels that score ``least`` to ``most`` per cent of a positive's score.

    ``vectors`` has ``vec_id, label, embedding``; ``anchors`` names ids among them
    (``vec_id``). Components count as whole numbers, ``scale`` times their value
    rounded down. An anchor's positives are the best other rows of its label. Returns
    ``anchor_id, positive_id, rank`` (from 1)``, negative_id, positive_score,
    negative_score``; ties go to the smaller id. Rows with a NULL label or vector, an
    empty vector, another length than most, or a NULL or non-finite component take no
    part; repeated ids count once; an empty table gives no rows. Vectors whose
    products a double can't hold exactly raise an OverflowError.
    """
    rows = usable(vectors, "label")
    asking = durable(rows.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi"))
    near = durable(_first(in_blocks(asking, rows, _positives(scale, positives),
                                    "anchor_id long, positive_id long, positive_score long"),
                          ["anchor_id"], "positive_score", "positive_id", positives))
    windows = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = in_blocks(durable(asking.join(windows, "vec_id")), rows, _negatives(scale, negatives, least, most),
                      "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
