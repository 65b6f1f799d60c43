"""Document quality by a factorisation machine.

Features are hashed words and statistics of the text's form. Besides a
weight, each has a short vector, and every pair of features interacts by the
product of theirs. The sum over all pairs is half the square of the sum less the
sum of squares, so a score costs time linear in the document's distinct words.
"""

from __future__ import annotations

from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

WORDS = 1 << 15
FACTORS = 8
# Byte ranges whose shares describe the form of a text.
SHARES = {"capitals": (65, 91), "digits": (48, 58), "lines": (10, 11), "symbols": (33, 48), "beyond ASCII": (128, 256),
          "brackets and bars": (91, 97), "spaces": (32, 33), "braces": (123, 127)}
SIZE = WORDS + len(SHARES) + 5


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of a text; a constant one is always there."""
    raw = (text or "").encode()
    words = raw.lower().split()
    lines = [x for x in raw.split(b"\n") if x.strip()]
    counts = Counter(words)
    ids = np.fromiter((crc32(w) % WORDS for w in counts), np.int32, len(counts))
    weights = np.log1p(np.fromiter(counts.values(), np.float32, len(counts)))
    weights /= np.sqrt((weights ** 2).sum()) or 1
    seen = np.concatenate([[0], np.cumsum(np.bincount(np.frombuffer(raw, np.uint8), minlength=256))]) / (len(raw) or 1)
    form = [seen[b] - seen[a] for a, b in SHARES.values()] + [
        1.0, np.log1p(len(words)) / 10, len(raw) / (len(words) or 1) / 20, len(counts) / (len(words) or 1),
        1 - len(set(lines)) / (len(lines) or 1)]
    return (np.concatenate([ids, np.arange(WORDS, SIZE, dtype=np.int32)]),
            np.concatenate([weights, np.array(form, np.float32)]))


class Machine:
    """Weights and factor vectors, learned by Adam on log loss."""

    def __init__(self, seed: int = 7):
        self.table = np.random.default_rng(seed).normal(0, 0.05, (SIZE, 1 + FACTORS)).astype(np.float32)
        self.table[:, 0] = 0

    def _parts(self, ids, values, starts):
        rows = self.table[ids] * values[:, None]
        sums = np.add.reduceat(rows, starts)
        squares = np.add.reduceat(rows[:, 1:] ** 2, starts).sum(axis=1)
        return sums, sums[:, 0] + ((sums[:, 1:] ** 2).sum(axis=1) - squares) / 2

    def score(self, docs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Probability of good quality."""
        if not docs:
            return np.empty(0)
        starts = np.cumsum([0, *(len(i) for i, _ in docs[:-1])])
        margin = self._parts(np.concatenate([i for i, _ in docs]), np.concatenate([v for _, v in docs]), starts)[1]
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))

    def fit(self, docs, labels: np.ndarray, epochs: int = 12, steps: int = 1000, batch: int = 256,
            rate: float = 0.01) -> Machine:
        """At least so many passes over the documents and so many steps."""
        epochs = max(epochs, steps * batch // len(docs))
        random, step = np.random.default_rng(11), 0
        mean, spread = np.zeros_like(self.table), np.zeros_like(self.table)
        for _ in range(epochs):
            order = random.permutation(len(docs))
            for part in (order[i:i + batch] for i in range(0, len(order), batch)):
                lengths = np.array([len(docs[i][0]) for i in part])
                ids, values = (np.concatenate([docs[i][k] for i in part]) for k in (0, 1))
                sums, margin = self._parts(ids, values, np.cumsum([0, *lengths[:-1]]))
                error = np.repeat(1 / (1 + np.exp(-margin)) - labels[part], lengths) * values / len(part)
                slope = np.repeat(sums, lengths, axis=0) - self.table[ids] * values[:, None]
                slope[:, 0] = 1
                grad = np.stack([np.bincount(ids, error * slope[:, k], SIZE) for k in range(1 + FACTORS)], axis=1)
                grad += 1e-5 * self.table
                step += 1
                mean += 0.1 * (grad - mean)
                spread += 0.01 * (grad ** 2 - spread)
                self.table -= (rate * (mean / (1 - 0.9 ** step))
                               / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
        return self


def _features(text: Column) -> Column:
    kind = pa.struct([("ids", pa.list_(pa.int32())), ("values", pa.list_(pa.float32()))])

    @arrow_udf("ids array<int>, values array<float>")
    def make(texts: pa.Array) -> pa.Array:
        return pa.array([dict(zip(("ids", "values"), features(t.as_py()))) for t in texts], kind)

    return make(text)


def train(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> Machine:
    """Fit on labelled documents: all of them, or about ``most`` drawn by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; NULL is left out). Without any
    labelled document the machine scores every text alike.
    """
    known = labels.filter("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "quality")
    parts = 1 + known.count() // most
    drawn = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) == 0)
    rows = (docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
            .select("doc_id", "quality", _features(F.col("text")).alias("f")).toArrow().sort_by("doc_id"))
    table = rows.column("f").combine_chunks()
    pairs = [(np.array(r["ids"], np.int32), np.array(r["values"], np.float32)) for r in table.to_pylist()]
    return Machine().fit(pairs, np.array(rows.column("quality"), np.float32)) if pairs else Machine()


def quality(text: Column, machine: Machine) -> Column:
    """Probability that a text is of good quality; NULL and empty texts are scored too."""
    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        rows = [features(t.as_py()) for t in texts]
        parts = [machine.score(rows[i:i + 500]) for i in range(0, len(rows), 500)]
        return pa.array(np.concatenate(parts or [np.empty(0)]), pa.float64())

    return score(text)
