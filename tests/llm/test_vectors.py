"""Nearest neighbours and hard negatives against brute force, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from touchcredit.llm import hard_negatives, nearest

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, score string"


def grouped_vectors(seed: int = 3) -> list[tuple]:
    """Groups of close vectors, copies under other ids, repeated rows, and rows that can't be compared."""
    random = np.random.default_rng(seed)
    centres = random.normal(size=(12, 16))
    values = [(centres[i % 12] + random.normal(size=16) * (0.05 if i % 3 else 1)).astype(np.float32) for i in range(600)]
    rows = [(i, v.tolist(), i % 4, "x", None) for i, v in enumerate(values)]
    rows += [(1000 + i, rows[0][1], i % 2, None, None) for i in range(9)]
    odd = [None, [], [0.0] * 16, [1.0] * 5, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [1.0] * 15]
    return rows + rows[5:8] + [(2000 + 50 * i, v, 1, None, None) for i, v in enumerate(odd)] + [(None, values[1].tolist(), 1, None, None)]


def comparable(rows: list[tuple], zero: bool) -> dict[int, tuple[np.ndarray, int]]:
    out = {}
    for key, vector, label, *_ in rows:
        if key is not None and vector and len(vector) == 16 and None not in vector and np.isfinite(vector).all() and (
                zero or any(vector)):
            out[key] = (np.array(vector, np.float32).astype(float), label)
    return out


def test_nearest_rows_are_found_and_ranked_exactly(spark):
    rows = grouped_vectors()
    table = spark.createDataFrame(rows, SCHEMA)
    found = {}
    for r in nearest.nearest(table, table.filter("vec_id % 50 = 0")).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    known = comparable(rows, zero=False)
    assert set(found) == {k for k in known if k % 50 == 0}
    right = 0
    for key, hits in found.items():
        q = known[key][0]
        cosine = {k: (v @ q) / np.sqrt((v @ v) * (q @ q)) for k, (v, _) in known.items() if k != key}
        hits.sort()
        assert [h[0] for h in hits] == [1, 2, 3, 4, 5]
        assert hits == sorted(hits, key=lambda h: (-h[2], h[1]))
        assert all(abs(s - cosine[k]) < 1e-12 for _, k, s in hits)
        right += len({h[1] for h in hits} & set(sorted(cosine, key=lambda k: (-round(cosine[k], 12), k))[:5]))
    assert right >= 0.95 * 5 * len(found)


def test_probing_finds_every_code_within_the_radius():
    codes = np.random.default_rng(1).integers(0, 256, (400, 4), dtype=np.uint8)
    for radius in (0, 3, 7, 9, 32):
        found = nearest.Codes(np.eye(32), radius).probe(codes[:20], codes)
        assert found[nearest.apart(codes[:20, None], codes) <= radius].all()


def test_few_rows_give_all_there_are(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0], 0, None, None), (1, [-1.0, 0.0], 0, None, None),
                                   (2, [0.0, 1.0], 0, None, None)], SCHEMA)
    assert [tuple(r) for r in nearest.nearest(table, table.filter("vec_id = 0")).orderBy("rank").collect()] == [
        (0, 1, 2, 0.0), (0, 2, 1, -1.0)]
    assert nearest.nearest(table.limit(0), table).collect() == []
    assert hard_negatives.hard_negatives(table.limit(0), table).collect() == []


def test_hard_negatives_match_brute_force(spark):
    rows = grouped_vectors(4) + [(3000, [1.0] * 16, None, None, None)]
    table = spark.createDataFrame(rows, SCHEMA)
    found = {tuple(r) for r in hard_negatives.hard_negatives(table, table.filter("vec_id % 50 = 0")).collect()}
    known = {k: (np.floor(256 * v), label) for k, (v, label) in comparable(rows, zero=True).items() if label is not None}
    expected = set()
    for anchor in (k for k in known if k % 50 == 0):
        vector, label = known[anchor]
        order = sorted(((-int(v @ vector), k) for k, (v, _) in known.items() if k != anchor))
        for p, positive in [x for x in order if known[x[1]][1] == label][:5]:
            fits = [(n, k) for n, k in order if known[k][1] != label and 50 * -p <= 100 * -n <= 95 * -p]
            expected |= {(anchor, positive, i + 1, k, -p, -n) for i, (n, k) in enumerate(fits[:3])}
    assert found == expected and expected


def test_products_that_are_not_exact_are_refused():
    import pyarrow as pa

    with pytest.raises(OverflowError):
        hard_negatives.whole_numbers(pa.table({"embedding": [[1e9, 1.0]]}), 256)
