"""Rules, chat examples, shards and personal data against plain Python on rows made up for the tests."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from touchcredit.llm import chat, personal_data, quality_rules, sharding
from touchcredit.llm.numbering import number_within

GOOD = " ".join(f"word{i}" for i in range(60))
# Made-up texts: odd white space, repeats, symbols, astral characters.
TEXTS = [None, "", " \n\t ", GOOD, GOOD, GOOD + "\n" + GOOD, "a b c a b c a b", "### $$$ x\nx\nx", "𝒳 é\x0bß 𝒳",
         " " * 3, "x" * 5000]
SCHEMA = "doc_id long, text string, failures string, n_words string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "kept", None) for i, t in enumerate(TEXTS)], SCHEMA)


def test_ledger_measures_match_a_plain_count(docs):
    for row in quality_rules.ledger(docs).collect():
        text = row.document.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))


def test_policy_keeps_good_rows_with_their_own_columns(docs, spark):
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4]
    assert quality_rules.keep_good(spark.createDataFrame([], SCHEMA)).count() == 0


def test_ablations_count_what_one_rule_rejects(docs):
    book = quality_rules.ledger(docs)
    found = {(r.policy, r.rule): (r.failed, r.rejected_by_it_alone) for r in quality_rules.ablations(book).collect()}
    bits = [r.failures for r in book.collect()]
    for policy, rules in quality_rules.POLICIES.items():
        mask = quality_rules.mask(rules)
        for rule in rules:
            bit = quality_rules.mask([rule])
            assert found[policy, rule] == (sum(b & bit > 0 for b in bits), sum(b & mask == bit for b in bits))


def test_shards_are_even_gapless_and_keep_copies_together(docs, spark):
    many = docs.select("doc_id", "text").union(spark.range(100, 900).select("id", F.repeat(F.lit("ab "), F.col("id").cast("int"))))
    rows = sharding.shard_documents(many, 4).collect()
    assert len(rows) == many.count()
    load = Counter()
    for r in rows:
        load[r.shard] += r["size"]
    assert max(load.values()) - min(load.values()) < 0.01 * sum(load.values())
    for shard in load:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    place = {r.doc_id: r.shard for r in rows}
    assert place[3] == place[4] and place[0] == place[1]
    assert sharding.shard_documents(docs.limit(0)).count() == 0


def test_shards_hold_every_row_once(spark, tmp_path):
    rows = [(None, "a", 1), (1, "b", 2), (1, "b", 2), (1, "c", 3), (2, None, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, size long")
    sharding.write_shards(docs, str(tmp_path / "shards"), 3)
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert Counter(map(tuple, written.select(docs.columns).collect())) == Counter(rows)
    assert set(written.columns) == {*docs.columns, "slot", "shard"}


def test_numbers_are_gapless_in_a_group_of_many_cells(spark):
    rows = number_within(spark.range(5000).withColumn("g", F.col("id") % 7 == 0), "g", ["id"], "n", 100).collect()
    for group in (True, False):
        assert sorted(r.n for r in rows if r.g == group) == list(range(sum(r.g == group for r in rows)))


def test_chat_round_trip_with_control_strings(spark):
    # Made-up turns that contain marks and escapes of this and other templates.
    said = [("user", "<|end|>␛m"), ("assistant", "␛<|turn|>x"), ("system", None), (None, "a\n<|text|>"),
            ("assistant", "ok</s>[/INST]<"), ("user", "")]
    rows = [(1, i, *t) for i, t in enumerate(said)] + [(2, None, "user", "alone")]
    talks = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    examples = chat.reply_examples(talks)
    found = {(r.conv_id, r.reply): r for r in examples.select("*", chat.trainable().alias("loss")).collect()}
    assert {k: v.loss for k, v in found.items()} == {(1, 1): said[1][1], (1, 4): said[4][1], (1, None): "", (2, None): ""}
    whole = examples.filter("last AND conv_id = 1").select(chat.read_turns(F.col("formatted")).alias("t")).first().t
    assert [(t.role, t.text) for t in whole] == [(r or "", x or "") for r, x in said]
    assert {r.conv_id: r.n_turns for r in chat.round_trip(examples).collect()} == {1: 6, 2: 1}


def test_strict_spans_and_redaction(spark):
    # Made-up addresses and numbers; the card number is the usual test number.
    texts = ["𝒳 mail a.b@c.de_x@c.de", "1.2.3.4 999.1.1.1", "4111 1111 1111 1111 or 4111111111111112",
             "call +49 (151) 1234567!", None, "", "plain"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, number int")
    nothing = personal_data.Detector({k: [-1.0] for k in personal_data.LOOSE}, {k: 0.0 for k in personal_data.LOOSE})
    found = {r.doc_id: r.s for r in personal_data.find(docs, nothing).select(
        "document.doc_id", personal_data.listed(list(personal_data.STRICT)).alias("s")).collect()}
    assert found == {0: "email:7:15,email:15:22", 1: "ip:0:7", 2: "card:0:19", 3: "phone:5:22", 4: "", 5: "", 6: ""}
    clean = {r.doc_id: r.text for r in personal_data.redact(docs, nothing).collect()}
    assert clean[0] == "𝒳 mail [email][email]" and clean[1] == "[ip] 999.1.1.1" and clean[3] == "call [phone]!"
    assert clean[4] is None and clean[5] == "" and clean[6] == "plain"
    assert personal_data.train(docs.limit(0)).limits == {k: float("inf") for k in personal_data.LOOSE}


def test_rare_named_secrets_are_found_at_any_size(spark):
    # Made-up keys; none lies in the third of the ids that the first condition leaves without any.
    key = F.concat(F.lit('token = "'), F.sha1(F.col("id").cast("string").cast("binary")), F.lit('"'))
    docs = spark.range(50_000).select(F.col("id").alias("doc_id"), F.when(
        (F.pmod(F.xxhash64("id"), F.lit(3)) == 0) | (F.col("id") % 500 > 0), "plain").otherwise(key).alias("text"))
    assert personal_data.train(docs).limits["secret"] < float("inf")
    few = spark.createDataFrame([(1, "password=b7db7aa4a5fcc78305"), (2, "plain")], "doc_id long, text string")
    clean = personal_data.redact(few, personal_data.train(few.filter("doc_id = 2")))
    assert {r.text for r in clean.collect()} == {"password=[secret]", "plain"}


def test_a_card_inside_a_key_hides_no_part_of_the_key(spark):
    # Made-up keys around the usual test number.
    docs = spark.createDataFrame([(1, 'token = "a4111111111111111bcdef0123"'), (2, "token=4111111111111111bcdef0123.")],
                                 "doc_id long, text string")
    clean = personal_data.redact(docs, personal_data.train(docs.limit(0)))
    assert {r.doc_id: r.text for r in clean.collect()} == {1: 'token = "[secret]"', 2: "token=[card]."}


def test_keys_without_a_name_and_phones_without_a_plus_are_found(spark):
    # Made-up keys and numbers: some proved by a keyword or a plus, some bare, and some that are neither.
    key = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    texts = ([f'token = "{key(i)}"' for i in range(60)] + [f"and {key(i)} too" for i in range(60, 160)]
             + [f"call +49 151 {2345678 + i} now" for i in range(60)] + [f"call 0151 234 {5678 + i} now" for i in range(60)]
             + [f"on 2024-01-15 {10 + i % 9}:00 a state-of-the-art-{2000 + i} item" for i in range(60)])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = [r.text for r in personal_data.redact(docs, personal_data.train(docs)).orderBy("doc_id").collect()]
    assert set(clean[:160]) == {'token = "[secret]"', "and [secret] too"}
    assert set(clean[160:280]) == {"call [phone] now", "call [number] now"}
    assert clean[280:] == texts[280:]
