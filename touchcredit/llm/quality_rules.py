"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document. Its outcome is one bit of
``failures``, beside the measurements it was taken from. A policy is a named set
of rules, so applying another policy, or asking what a rule costs, only reads
the ledger and never the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchcredit.llm.common import WHITE, words

MEASURES = ["n_words", "word_chars", "n_symbols", "n_upper", "n_lines", "n_dup_lines",
            "n_repeat_words"]

# Rule name -> condition under which a document fails. The position is the bit.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_passages": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 25 * word_chars",
    "capitals": "100 * n_upper > 60 * word_chars",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "very_long_words": "word_chars > 50 * n_words",
}

POLICIES = {
    "base": ["too_few_words", "repeated_passages"],
    "2024": ["too_few_words", "repeated_passages", "repeated_lines"],
    "2025": list(RULES),
}
CURRENT = "2025"


def mask(rules: list[str]) -> int:
    """The bits of the given rules."""
    return sum(1 << list(RULES).index(r) for r in rules)


def _repeat_words(word: Column, n: Column) -> list[tuple[str, Column]]:
    """Steps counting the words that lie in a 3-word window found twice or more.

    Windows are sorted by hash, so repeated ones are neighbours; what their
    start positions cover is then a running difference. Linear but for the sort.
    """
    window = F.transform(F.sequence(F.lit(0), n - 3), lambda i: F.struct(
        F.xxhash64(F.get(word, i), F.get(word, i + 1), F.get(word, i + 2)).alias("hash"),
        i.alias("start")))
    none = F.array().cast("array<struct<hash:bigint,start:int>>")
    by_hash, starts = F.col("_windows"), F.col("_starts")
    same = lambda x, i: F.coalesce(x["hash"] == F.get(by_hash, i)["hash"], F.lit(False))
    return [
        ("_windows", F.sort_array(F.when(n >= 3, window).otherwise(none))),
        ("_starts", F.sort_array(F.transform(
            F.filter(by_hash, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["start"]))),
        ("n_repeat_words", F.aggregate(
            F.transform(starts, lambda s, i: F.least(
                F.lit(3), s - F.coalesce(F.get(starts, i - 1), F.lit(-3)))),
            F.lit(0).cast("bigint"), lambda total, x: total + x)),
    ]


def ledger(docs: DataFrame) -> DataFrame:
    """The measurements and failure bits of every document, one row per row of ``docs``.

    Columns: ``document`` (the input row, so no column name can clash), the
    columns of ``MEASURES`` (long) and ``failures`` (long, one bit per rule). A
    NULL, empty or white text has no words and fails ``too_few_words``; equal
    rows are judged alike and all stay; an empty table gives an empty ledger.
    """
    text = F.coalesce(F.col("document.text"), F.lit(""))
    n = F.size("_words")
    line = F.col("_lines")
    out = (docs.select(F.struct("*").alias("document"))
           .withColumn("_words", words(text))
           .withColumn("_lines", F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))))
    for name, value in _repeat_words(F.col("_words"), n):
        out = out.withColumn(name, value)
    out = out.select(
        "document",
        n.cast("bigint").alias("n_words"),
        F.length(F.regexp_replace(text, WHITE, "")).cast("bigint").alias("word_chars"),
        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
        F.length(F.regexp_replace(text, r"\P{Lu}+", "")).cast("bigint").alias("n_upper"),
        F.size(line).cast("bigint").alias("n_lines"),
        (F.size(line) - F.size(F.array_distinct(line))).cast("bigint").alias("n_dup_lines"),
        "n_repeat_words")
    bits = F.lit(0).cast("bigint")
    for i, condition in enumerate(RULES.values()):
        bits = bits.bitwiseOR(F.when(F.expr(condition), F.lit(1 << i)).otherwise(0).cast("bigint"))
    return out.withColumn("failures", bits)


def passes(policy: str = CURRENT) -> Column:
    """Whether a row of the ledger fails no rule of the policy."""
    return F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablations(book: DataFrame) -> DataFrame:
    """Per policy and rule: documents that fail it, and those that only this rule rejects.

    One aggregation by failure bits (at most 2^rules rows) answers all of them.
    """
    counts = book.groupBy("failures").count()
    cases = [F.struct(F.lit(p).alias("policy"), F.lit(r).alias("rule"),
                      F.lit(mask([r])).cast("bigint").alias("bit"),
                      F.lit(mask(rules)).cast("bigint").alias("mask"))
             for p, rules in POLICIES.items() for r in rules]
    hit = F.col("failures").bitwiseAND(F.col("c.mask"))
    total = lambda when: F.coalesce(F.sum(F.when(when, F.col("count"))), F.lit(0))
    return (counts.select("failures", "count", F.explode(F.array(*cases)).alias("c"))
            .groupBy("c.policy", "c.rule")
            .agg(total(hit.bitwiseAND(F.col("c.bit")) != 0).alias("failed"),
                 total(hit == F.col("c.bit")).alias("rejected_by_it_alone")))


def keep_good(docs: DataFrame, policy: str = CURRENT) -> DataFrame:
    """The rows of ``docs`` that pass the policy, with their own columns.

    A filter would be pushed below the measurements and repeat them for each
    rule; exploding an array of one row or none keeps them computed once.
    """
    kept = F.when(passes(policy), F.array("document"))
    return ledger(docs).select(F.explode(kept).alias("document")).select("document.*")
