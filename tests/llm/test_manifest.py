"""The manifest and its proofs against a plain Merkle tree, on rows made up for the tests."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from touchcredit.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, digest string, rank int"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row) -> str:
    values = [None if v is None else str(v) for v in (row[0], row[1], row[2], row[3], row[4])]
    return sha(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def plain_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top of a tree and each leaf's siblings from below."""
    paths, nodes, places = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(nodes) > 1:
        for i, place in enumerate(places):
            run = nodes[place // 16 * 16:place // 16 * 16 + 16]
            paths[i].append(("".join(run[:place % 16]), "".join(run[place % 16 + 1:])))
        nodes = [sha(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
        places = [p // 16 for p in places]
    return nodes[0], paths


def check(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    by_source = defaultdict(list)
    for r in rows:
        by_source[r[1]].append((r[0] is not None, r[0] or 0, plain_leaf(r), r[0]))
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([x[2] for x in sorted(by_source[s], key=lambda x: x[:3])]) for s in names}
    root, upper = plain_tree([trees[s][0] for s in names])
    expected = sorted((str(x[3]), x[2], trees[s][0], root, trees[s][1][i] + upper[k])
                      for k, s in enumerate(names) for i, x in enumerate(sorted(by_source[s], key=lambda x: x[:3])))
    found = manifest.proofs(docs).withColumn("folded", manifest.fold(F.col("received"), F.col("path"))).withColumn(
        "siblings", manifest.path_digest(F.col("path"))).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, [tuple(x) for x in r.path]) for r in found) == expected
    assert all(r.folded == root for r in found)
    assert {r.siblings for r in found} == {sha(*(a + b for a, b in x[4])) for x in expected}


def test_proofs_match_a_plain_tree(spark):
    sizes = {None: 1, "": 17, "a": 16, "b": 300, "é": 2, "z" * 40: 1} | {f"s{i}": 1 for i in range(20)}
    texts = [None, "", "Some Text", "𝒳 é\n", "x" * 30_000]
    rows = [(i * 7 % 5000, s, None if i % 3 else "en", i if i % 4 else None, texts[i % 5], "clash", 0)
            for s, n in sizes.items() for i in range(n)]
    rows += [(None, "b", None, None, "without id", None, None), rows[30], rows[30]]
    check(spark, rows)


def test_one_source_one_document_and_none(spark):
    check(spark, [(i, "only", None, None, str(i), None, None) for i in range(16)])
    check(spark, [(5, None, None, None, None, None, None)])
    assert manifest.proofs(spark.createDataFrame([], SCHEMA)).collect() == []


def test_a_changed_document_does_not_fold_to_the_root(spark):
    docs = spark.createDataFrame([(i, "s", "en", 1, f"Text {i}", None, None) for i in range(40)], SCHEMA)
    received = manifest.leaf("doc_id", "source", "lang", "n_chars", F.when(F.col("doc_id") == 7, "text 7").otherwise(F.col("text")))
    proven = manifest.proofs(docs, received).withColumn("ok", manifest.fold(F.col("received"), F.col("path")) == F.col("root"))
    assert [r.doc_id for r in proven.filter("NOT ok").collect()] == [7]


def test_paths_never_pass_through_the_driver(spark):
    docs = spark.createDataFrame([(i, "s", "en", 1, f"Text {i}", None, None) for i in range(300)], SCHEMA)
    assert "Broadcast" not in manifest.proofs(docs)._jdf.queryExecution().executedPlan().toString()
