"""Near duplicates, test items, packing, page texts and the two models on small rows made up for the tests."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import WordLevel

from touchcredit.llm import decontamination, main_text, near_duplicates, packing, quality_model
from touchcredit.llm.components import components

DRAW = random.Random(5)
VOCABULARY = [f"w{i}" for i in range(400)]


def _text(n: int) -> str:
    return " ".join(DRAW.choices(VOCABULARY, k=n))


def _edited(text: str, edits: int) -> str:
    words = text.split()
    for i in DRAW.sample(range(len(words)), edits):
        words[i] = "edited"
    return " ".join(words)


def _docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def _brute_groups(texts, size, percent):
    sets = [{tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if (w := (t or "").lower().split()) else set()
            for t in texts]
    root = list(range(len(texts)))
    find = lambda x: x if root[x] == x else find(root[x])
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: find(i) for i in range(len(texts))}


def test_large_groups_of_near_copies_need_few_comparisons(spark, monkeypatch):
    draw, texts = random.Random(5), []
    for copy in range(600):  # made up: copies of one text with 1 to 7 words changed
        words = [f"w{i}" for i in range(300)]
        for place in draw.sample(range(300), 1 + copy % 7):
            words[place] = f"x{copy}-{place}"
        texts.append(" ".join(words))
    compared, links = [], near_duplicates._links
    monkeypatch.setattr(near_duplicates, "_links", lambda pairs, sets, percent: (
        compared.append(pairs.distinct().count()), links(pairs, sets, percent))[1])
    rows = near_duplicates.near_duplicates(_docs(spark, texts), 3, 85).collect()
    assert {r.component_id for r in rows} == {0}
    assert sum(compared) < 4 * len(texts)


@pytest.mark.parametrize("size,percent", [(3, 85), (5, 80)])
def test_near_duplicate_groups_match_all_pairs(spark, size, percent):
    base = _text(150)
    texts = [base, *(_edited(base, k % 9) for k in range(25)), *(_text(80) for _ in range(10)),
             None, "", " ", "one", "ONE", "two words", base]
    texts += [" ".join(DRAW.choices("xyX", k=n)) for n in range(1, 8) for _ in range(9)] + ["x x x", "x x x x x x"]
    rows = near_duplicates.near_duplicates(_docs(spark, texts), size, percent).collect()
    assert {r.doc_id: r.component_id for r in rows} == _brute_groups(texts, size, percent)


def test_one_of_each_group_stays(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", 1), (1, "a b c d e f", 1), (2, "A b c d e f", 2), (None, "x", 3),
                                  (3, None, 4)], "doc_id long, text string, n long")
    assert sorted(near_duplicates.keep_one(docs).collect(), key=lambda r: r.n) == [
        (1, "a b c d e f", 1), (None, "x", 3), (3, None, 4)]
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0
    clashing = docs.withColumnsRenamed({"n": "count"}).withColumn("_id", F.lit(7))
    kept = near_duplicates.keep_one(clashing)
    assert kept.columns == clashing.columns and kept.count() == 3


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {(r.id, r.component) for r in components(links).collect()} == {(i, 1) for i in range(1, 61)}


def _distance(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(text, 1):
            last, row[j] = row[j], min(last + (a != b), row[j] + 1, row[j - 1] + 1)
    return min(row)


def test_edited_items_are_found_exactly_within_the_budget(spark):
    items = [_text(n) for n in (4, 12, 33, 70)]
    texts = [_text(30) + " " + _edited(item, min(k, len(item.split()))) + ", " + _text(20)
             for item in items for k in range(0, 16, 2)] + [None, "", _text(200)]
    table = spark.createDataFrame([*enumerate(items), (9, None), (8, "...")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in decontamination.contaminated(_docs(spark, texts), table).collect()}
    expected = {(d, i): edits for d, t in enumerate(texts) for i, item in enumerate(items)
                if (edits := _distance(item.split(), (t or "").replace(",", "").split())) <= len(item.split()) // 5}
    assert found == expected
    clean = decontamination.keep_clean(_docs(spark, texts), table)
    assert {r.doc_id for r in clean.collect()} == set(range(len(texts))) - {d for d, _ in expected}
    assert decontamination.keep_clean(_docs(spark, texts), table.limit(0)).count() == len(texts)


def test_packing_is_gapless_and_near_the_bound(spark):
    rows = packing.pack(_docs(spark, [None, "", *(_text(DRAW.randint(1, 300)) for _ in range(300))]), size=256).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= 1.02 * sum(r.length for r in rows) / 256 + 1


def _tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def _ids(text):
    return [*_tokenizer().encode(text or "", add_special_tokens=False).ids, 0]


def test_ids_equal_those_of_the_tokenizer():
    texts = ["Don't I'LL", "Ends, with. Signs,. É, à. x", "", " \n", "𝒳 ß\tz", None, "\u0301b a \u0301 İx ﬁ  q", "A, " * 3000]
    control = ["x<|endoftext|>y  e\u0301\u0301 ΑΣ Σ.\x1c a\x85b", "<|ENDOFTEXT|> One, two."]
    encode = packing.Encoder(_tokenizer().to_str(), most=5)
    for group in (texts, control, texts[::-1], []):
        assert [list(ids) for ids in encode(pa.array(group, pa.string()))] == [_ids(t) for t in group]


def test_a_tokenizer_that_joins_words_is_refused():
    joining = Tokenizer(WordLevel({"?": 0, "a": 1}, unk_token="?"))
    with pytest.raises(ValueError):
        packing.Encoder(joining.to_str())


def test_the_linear_program_places_most_pieces_and_needs_no_more_sequences_than_best_fit():
    counts = Counter(min(2048, int(DRAW.lognormvariate(5.5, 1)) + 1) for _ in range(3000))
    short = {k: v for k, v in counts.items() if k < 2048}
    solved, left = packing.rounded(short, 2048)
    assert sum(left.values()) < 0.5 * sum(short.values())
    assert all(sum(k * n for k, n in config.items()) == 2048 for config, _ in solved)
    plan = packing.plan_sequences(counts, 2048)
    assert sum(t for _, t in solved) > 0.8 * sum(t for _, t in plan)
    placed = Counter()
    for config, times in plan:
        placed.update({k: n * times for k, n in config.items()})
    assert placed == counts
    assert sum(t for _, t in plan) <= counts[2048] + sum(t for _, t in packing._fill(short, 2048))


def test_sequences_hold_the_tokens_of_every_document(spark):
    texts = [None, "", "One, two.", _text(900), *(_text(DRAW.randint(1, 90)) for _ in range(40)), "One, two."]
    docs = _docs(spark, texts).withColumn("ids", F.lit("clashing"))
    found = {}
    for row in packing.sequences(docs, size=128).collect():
        assert len(row.ids) <= 128 and row.offsets[0] == 0
        for doc, start, i, j in zip(row.doc_ids, row.starts, row.offsets, [*row.offsets[1:], len(row.ids)]):
            found.setdefault(doc, []).append((start, row.ids[i:j]))
    assert {d: [x for _, ids in sorted(parts) for x in ids] for d, parts in found.items()} == dict(enumerate(map(_ids, texts)))
    assert packing.sequences(docs.limit(0)).count() == 0


def test_main_text_drops_page_furniture():
    # A made-up page with an unclosed tag, references and furniture inside and around the article.
    page = ("<html><head><title>T</title></head><body><div class='cookie notice'>We use</div><nav><a>Menu</a></nav>"
            "<div id=page><article><h1>Head &amp; tail</h1><p>One, <b>two</b>\n three<br>four<p>five &lt;b&gt;"
            "<aside>side</aside><script>var x='</p>'</script></article><section class=comments><p>Great, so good</p>"
            "</section></div><footer>&copy;</footer></body></html>")
    assert main_text.main_text(page) == "Head & tail One, two three four five <b>"
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<nav>x</nav>") == ""


def test_marks_remove_no_article():
    # Made-up pages: an article in marked containers, and marked elements without their end tags.
    page = ("<body><div class='elementor-widget-container'><p>One, two</p></div><div class='elementor-widget-container'>"
            "<p>three, four</p></div><div class='comments'><p>Nice</p></div></body>")
    assert main_text.main_text(page) == "One, two three, four"
    assert main_text.main_text("<article><p>One<p class=ad>Buy<p>two, three</article>") == "One two, three"
    comments = "<div class=comments>" + "<p>Great, so good, thanks</p>" * 9 + "</div>"
    assert main_text.main_text(f"<body><div><h1>Post</h1><p>One, two</p></div>{comments}</body>") == "Post One, two"
    assert main_text.main_text("<article><p>One, two<ul><li class=share>Post<li>three</ul>four</article>") == (
        "One, two three four")


def test_scores_choose_the_container_and_keep_what_belongs_to_it():
    # Made-up pages; the second article's parts lie in containers of their own.
    words = "<p>One, two, three, four</p>" * 4
    page = f"<body><main><div>{words}</div><div><a href=x>All, the, links</a></div></main></body>"
    assert main_text.main_text(page) == " ".join(["One, two, three, four"] * 4)
    page = ("<article><header><h1>Head</h1></header><section><div>" + words + "</div></section><section><div>"
            "<p>Five, six, seven</p><p>Eight, nine</p></div></section></article>")
    assert main_text.main_text(page) == " ".join(["Head", *["One, two, three, four"] * 4, "Five, six, seven", "Eight, nine"])


def test_quality_model_learns_and_its_identity_holds(spark):
    texts = [("good " if i % 2 else "bad ") + _text(20) for i in range(300)] + [None]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(300, None)], "doc_id long, quality int")
    machine = quality_model.train(_docs(spark, texts), labels)
    scores = {r.doc_id: r.s for r in _docs(spark, texts).select(
        "doc_id", quality_model.quality(F.col("text"), machine).alias("s")).collect()}
    assert sum((scores[i] > 0.5) == bool(i % 2) for i in range(200, 300)) >= 90 and 0 <= scores[300] <= 1
    ids, values = quality_model.features(texts[0])
    rows = machine.table[ids].astype(float) * values[:, None]
    pairs = sum(rows[i, 1:] @ rows[j, 1:] for i in range(len(ids)) for j in range(i))
    assert math.isclose(1 / (1 + math.exp(-rows[:, 0].sum() - pairs)), scores[0], rel_tol=1e-3)
