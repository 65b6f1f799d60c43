"""All stages of the corpus pipeline over rows made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

DRAW = random.Random(3)


def _text(n: int) -> str:
    return " ".join("".join(DRAW.choices("abcdefghij", k=6)) for _ in range(n))


def _run(spark, folder, rows, items):
    spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, str(folder)).collect()


def test_clean_documents_end_as_training_sequences(spark, tmp_path):
    item = _text(40)
    texts = [_text(120) for _ in range(12)]
    texts += [texts[0], texts[1] + " more", _text(60) + " " + item + " " + _text(60), None, "", "too short"]
    rows = [(i, None if i % 5 else "web", "en", len(t or ""), t) for i, t in enumerate(texts)]
    found = _run(spark, tmp_path, [*rows, rows[2]], [(1, item), (2, None)])
    kept = [d for row in found for d in row.doc_ids]
    assert set(range(2, 12)) <= set(kept) and len(set(kept)) == 12
    assert not {14, 15, 16, 17} & set(kept)
    assert all(len(row.ids) <= 2048 and row.ids[-1] == 0 for row in found[-1:])


def test_no_documents_give_no_sequences(spark, tmp_path):
    assert _run(spark, tmp_path, [], []) == []
