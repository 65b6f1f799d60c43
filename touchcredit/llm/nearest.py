"""Approximate nearest neighbours by multi-index hashing.

A learned rotation turns each vector into a binary code with a bit per direction.
The code is cut into substrings of 8 bits, and each substring has an index. Two
codes that differ in at most r bits must agree up to r / m bits in one of their m
substrings, so probing the indexes within that distance finds every code within r.
Those are ranked by their exact cosine.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.llm.common import durable
from touchcredit.llm.vector_blocks import in_blocks, matrix, usable

BITS = 128  # longest code
BYTES = np.arange(256, dtype=np.uint8)
APART = np.bitwise_count(BYTES[:, None] ^ BYTES)  # bits in which two substrings differ
FOUND = "query_id long, vec_id long, score double"


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b).sum(axis=-1, dtype=np.int64)


@dataclass
class Codes:
    """Directions whose signs are the bits, and the radius within which neighbours are looked for."""

    directions: np.ndarray
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        return np.packbits(vectors @ self.directions > 0, axis=1)

    def probe(self, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Which rows each query finds in the substring indexes: all within the radius, and others."""
        found = np.zeros((len(queries), len(rows)), bool)
        near, rest = divmod(self.radius, rows.shape[1])
        for part in range(rows.shape[1]):
            most = near if part <= rest else near - 1
            order = np.argsort(rows[:, part], kind="stable")
            starts = np.searchsorted(rows[order, part], np.arange(257))
            for value in np.flatnonzero(np.diff(starts)):
                asking = np.flatnonzero(APART[value, queries[:, part]] <= most)
                found[np.ix_(asking, order[starts[value]:starts[value + 1]])] = True
        return found


def learn(sample: np.ndarray, k: int, share: float = 0.99, rounds: int = 50) -> Codes:
    """Rotate the main directions of unit vectors towards the corners of a cube, by turns.

    The radius holds ``share`` of the ``k`` nearest neighbours of up to 256 sample
    vectors among the sample. Among more vectors, neighbours are nearer.
    """
    bits = min(sample.shape[1], BITS)
    main = np.linalg.eigh(sample.T @ sample)[1][:, ::-1][:, :bits]
    flat = sample @ main
    turn = np.linalg.qr(np.random.default_rng(5).normal(size=(bits, bits)))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(flat @ turn > 0, 1.0, -1.0).T @ flat)
        turn = (left @ right).T
    codes = Codes(main @ turn, 0)
    asked = np.arange(min(len(sample), 256))
    close = sample[asked] @ sample.T
    close[asked, asked] = -np.inf
    best = np.argsort(-close, axis=1)[:, :min(k, len(sample) - 1)]
    packed = codes.encode(sample)
    distances = apart(packed[asked][:, None], packed[best])
    codes.radius = int(np.quantile(distances, share, method="higher")) if distances.size else bits
    return codes


def train(rows: DataFrame, k: int = 5, most: int = 20_000) -> Codes | None:
    """Learn codes from about ``most`` rows at most, drawn by a hash of their id; None without rows."""
    parts = -(-rows.count() // most) or 1
    drawn = rows.filter(F.pmod(F.xxhash64("vec_id", F.lit("sample")), F.lit(parts)) == 0).select("embedding").toArrow()
    return learn(unit(matrix(drawn)), k) if len(drawn) else None


def _search(codes: Codes, k: int):
    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        if len(queries) and len(rows):
            asking, asked = queries["vec_id"].to_numpy(), rows["vec_id"].to_numpy()
            a, b = matrix(queries), matrix(rows)
            size_a, size_b = (np.sqrt((x * x).sum(axis=1)) for x in (a, b))
            flat = b / size_b[:, None]
            code_a, code_b = codes.encode(a), codes.encode(b)
            for i, found in enumerate(codes.probe(code_a, code_b)):
                near = np.flatnonzero(found)
                near = near[(apart(code_b[near], code_a[i]) <= codes.radius) & (asked[near] != asking[i])]
                if len(near) > k:  # a quick look leaves out what can't be among the k nearest
                    close = flat[near] @ (a[i] / size_a[i])
                    near = near[close >= np.partition(close, -k)[-k] - 1e-9]
                score = (b[near] * a[i]).sum(axis=1) / (size_b[near] * size_a[i])
                best = np.lexsort((asked[near], -score))[:k]
                out.append((np.full(len(best), asking[i]), asked[near][best], score[best]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.empty(0, t) for t in ("i8", "i8", "f8")]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    return search


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, codes: Codes | None = None) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest cosine found for each of ``queries``.

    Both have ``vec_id`` and ``embedding``; a query's own id is left out. Returns
    ``query_id, rank`` (from 1)``, vec_id, score``; ties go to the smaller id.
    A query that finds fewer than ``k`` rows asks again within twice the radius,
    until that holds every code. Vectors that are NULL, empty, zero or of another
    length than most, or that hold a NULL or non-finite component, take no part;
    repeated ids count once; an empty table gives no rows.
    """
    any_value = F.exists("embedding", lambda x: x != 0)
    rows, left = usable(vectors.filter(any_value)), usable(queries.filter(any_value))
    codes = codes or train(rows, k)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    if codes is None:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    found = []
    while True:
        hits = durable(in_blocks(left, rows, _search(codes, k), FOUND)
                       .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k))
        whole = hits.filter(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
        last = codes.radius >= codes.directions.shape[1]
        found.append(hits if last else hits.join(whole.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi"))
        left = left.join(whole, "vec_id", "left_anti")
        if last or left.isEmpty():
            break
        codes = Codes(codes.directions, 2 * max(codes.radius, 1))
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out.select("query_id", "rank", "vec_id", "score")
