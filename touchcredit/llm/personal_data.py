"""Personal data in texts: strict formats, and candidates selected by boosted trees.

Strict rules find e-mail and IP addresses, payment cards and international phone
numbers. Looser generators propose more spans: any long group of digits, and any
long token that looks like a key. Positives come from the strict rules (a digit
group that is part of a valid card or phone number; a token given as the value
of a secret or in the format of a known issuer). The trees don't see what made a
positive, and candidates that look alike without that proof are no negatives. So
the trees find phone numbers without a plus and keys without a name. A threshold
calibrated on held-out documents decides; keys known by rule are always selected.
All of it is column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchcredit.llm.boosting import boost, expression, threshold

# Possessive repeats and the look-behinds keep each pattern linear on long runs.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = {
    "number": r"[0-9](?:[\x20().-]{0,2}+[0-9]){6,}+",
    "secret": r"(?<![A-Za-z0-9_/+-])(?=A[KS]IA|[A-Za-z_/+-]*+[0-9])[A-Za-z0-9_/+-]{16,}+={0,2}+",
}
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
NAMED_SECRET = r"(?i)(?:token|secret|password|passwd|api[_ -]?key)[\"']?\s*[:=]\s*[\"']?$"
ISSUED_SECRET = r"^(?:A[KS]IA[A-Z0-9]{16}$|gh[pousr]_[A-Za-z0-9]{30}|xox[abprs]-[0-9]|AIza[A-Za-z0-9_-]{35}$)"
PHONE_LOOK = r"^[0-9]{1,5}(?:[\x20().-]{1,2}[0-9]{2,9}){1,5}$"
DATE = r"^(?:(?:19|20)[0-9]{2}[.-][0-9]{2}[.-][0-9]{2}|[0-9]{1,2}[.-][0-9]{1,2}[.-](?:19|20)[0-9]{2})(?![0-9])"
CALLED = r"(?i)(?:phone|tel|fax|call|mobile|card|visa|account|iban)"
SPAN = "array<struct<start:int,end:int,value:string,before:string,after:string>>"
FEATURES = ["digits", "length", "groups", "brackets", "mixed", "before", "after", "called"]


def _spans(text: Column, hits: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches with positions in code points and the text around them."""
    gaps = F.split(text, pattern, -1)
    parts = F.transform(hits, lambda hit, i: F.struct(hit.alias("hit"), i.alias("i")))
    zipped = F.zip_with(F.zip_with(parts, F.slice(gaps, F.lit(1), F.size(hits)), lambda p, gap: F.struct(
        p["hit"].alias("hit"), gap.alias("gap"))), F.slice(gaps, F.lit(2), F.size(hits)), lambda p, nxt: F.struct(
            p["hit"].alias("hit"), p["gap"].alias("gap"), F.substring(nxt, 1, 1).alias("after")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("out"))

    def add(state: Column, m: Column) -> Column:
        begin = state["at"] + F.length(m["gap"])
        end = begin + F.length(m["hit"])
        return F.struct(end.alias("at"), F.array_append(state["out"], F.struct(
            begin.alias("start"), end.alias("end"), m["hit"].alias("value"),
            F.substring(m["gap"], -24, 24).alias("before"), m["after"].alias("after"))).alias("out"))

    found = F.aggregate(zipped, start, add, lambda state: state["out"])
    return F.when(F.size(hits) > 0, found).otherwise(F.array().cast(SPAN))


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _mixed(value: Column) -> Column:
    """How often a letter and a digit stand side by side: often in keys, rarely in names with a number."""
    return F.size(F.split(value, "(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])", -1)) - 1


def _features(kind: str, c: Column) -> list[Column]:
    """Small integers for the look of a candidate, in the order of ``FEATURES``.

    A number also has its context, without the plus that makes it a phone number by
    rule. The context of a key would repeat the rule that knows it.
    """
    value, size = c["value"], lambda x: F.length(x)
    side = lambda x: F.when(x == "", 0).when(x.rlike(r"\s"), 1).when(x.rlike("[A-Za-z0-9]"), 2).when(
        x.rlike("[\"'(]"), 3).otherwise(4)
    before = F.regexp_replace(c["before"], r"\+$", "")
    context = [side(F.substring(before, -1, 1)), side(c["after"]), before.rlike(CALLED).cast("int")]
    return [F.least(size(F.regexp_replace(value, "[^0-9]", "")), F.lit(24)), F.least(size(value), F.lit(64)),
            F.least(size(F.regexp_replace(value, "[0-9A-Za-z]+", "")), F.lit(6)),
            F.instr(value, "(").cast("boolean").cast("int"),
            F.least(F.floor(_mixed(value) / 3), F.lit(4)).cast("int") if kind == "secret" else F.lit(0),
            *(context if kind == "number" else [F.lit(0)] * 3)]


def _candidates(docs: DataFrame) -> DataFrame:
    """``document`` with an array of spans per strict and loose kind."""
    text = F.coalesce(F.col("document.text"), F.lit(""))
    some = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))}
    digits = text.rlike("[0-9]")
    hits = docs.select(F.struct("*").alias("document")).select("document", *(
        F.when(some.get(k, digits if k != "secret" else F.lit(True)), F.regexp_extract_all(text, F.lit(p), F.lit(0)))
        .otherwise(F.array().cast("array<string>")).alias(f"hits_{k}") for k, p in (STRICT | LOOSE).items()))
    spans = hits.select("document", *(_spans(text, F.col(f"hits_{k}"), p).alias(f"all_{k}")
                                      for k, p in (STRICT | LOOSE).items()))
    strict = lambda k: F.filter(f"all_{k}", lambda c: _valid(k, c["value"]))
    return spans.select("document", *(strict(k).alias(k) for k in STRICT),
                        *(F.col(f"all_{k}").alias(k) for k in LOOSE))


def _inside(c: Column, kinds: list[str]) -> Column:
    """Whether a candidate overlaps a strict span of one of the kinds."""
    hit = F.lit(False)
    for k in kinds:
        hit = hit | F.exists(k, lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"]))
    return hit


def _known_key(c: Column) -> Column:
    """Whether the text gives a token as the value of a secret, or its format names the issuer."""
    return c["before"].rlike(NAMED_SECRET) & c["value"].rlike("[0-9]") | c["value"].rlike(ISSUED_SECRET)


def _label(kind: str, c: Column) -> Column:
    """True by rule, false where the look rules it out, NULL where only the proof is missing."""
    if kind == "secret":
        return F.when(_known_key(c), True).when(_mixed(c["value"]) < 3, False)
    digits = F.length(F.regexp_replace(c["value"], "[^0-9]", ""))
    phone = (digits.between(9, 15) & (c["value"].rlike(PHONE_LOOK) | c["before"].rlike(CALLED))
             & ~c["value"].rlike(DATE) & ~_inside(c, ["ip"]))
    return F.when(_inside(c, ["card", "phone"]), True).when(~phone, False)


def _covered(c: Column) -> Column:
    """Whether one strict span holds the whole candidate."""
    hit = F.lit(False)
    for k in STRICT:
        hit = hit | F.exists(k, lambda s: (s["start"] <= c["start"]) & (c["end"] <= s["end"]))
    return hit


@dataclass(frozen=True)
class Detector:
    """Boosted trees and threshold of each loose kind."""

    trees: dict[str, list]
    limits: dict[str, float]


def train(docs: DataFrame, precision: float = 0.95) -> Detector:
    """Learn from the candidates of all documents.

    They are counted by features and label in Spark, so the driver gets a short
    table at any size. Half the documents grow the trees and half calibrate. Where
    no threshold reaches ``precision`` the trees of a kind select nothing.
    """
    made = lambda k: F.transform(k, lambda c: F.struct(F.lit(k).alias("kind"), F.array(*_features(k, c)).alias("x"),
                                                       _label(k, c).alias("y")))
    rows = (_candidates(docs.select("doc_id", "text"))
            .select(F.pmod(F.xxhash64("document.doc_id", F.lit("fold")), F.lit(2)).alias("fold"),
                    F.explode(F.concat(*map(made, LOOSE))).alias("c"))
            .filter("c.y IS NOT NULL").groupBy("c.kind", "fold", "c.x").agg(F.count_if("c.y").alias("yes"),
                                                                             F.count_if(~F.col("c.y")).alias("no"))
            .collect())
    trees, limits = {}, {}
    for kind in LOOSE:
        table = np.array([[*r.x, r.yes, r.no, r.fold] for r in sorted(rows, key=lambda r: (r.x, r.fold))
                          if r.kind == kind], np.int64).reshape(-1, len(FEATURES) + 3)
        half = lambda fold: [*np.split(table[table[:, -1] == fold][:, :-1], [len(FEATURES), len(FEATURES) + 1], 1)]
        x, yes, no = half(0)
        trees[kind] = boost(x, yes[:, 0], no[:, 0])
        x, yes, no = half(1)
        limits[kind] = threshold(trees[kind], x, yes[:, 0], no[:, 0], precision)
    return Detector(trees, limits)


def find(docs: DataFrame, detector: Detector) -> DataFrame:
    """``document`` (the input row) and per kind an array of spans (start, end, value, ...).

    Positions count code points from 0, the end is exclusive. Strict spans always
    stay; a selected candidate inside one is left out as known, while one that reaches beyond it
    stays. A NULL or empty text has no spans; repeated rows are each searched; an empty table gives no rows.
    """
    found = _candidates(docs)
    described = lambda k: F.transform(F.filter(k, lambda c: ~_covered(c)), lambda c: F.struct(
        c["start"].alias("start"), c["end"].alias("end"), (_known_key(c) if k == "secret" else F.lit(False)).alias("sure"),
        F.array(*_features(k, c)).alias("x")))
    margin = lambda k, x: expression(detector.trees[k], [F.get(x, F.lit(i)) for i in range(len(FEATURES))])
    selected = lambda k: F.filter(described(k), lambda c: c["sure"] | (
        margin(k, c["x"]) >= detector.limits[k] - 1e-6))
    return found.select("document", *STRICT, *(selected(k).alias(k) for k in LOOSE))


def listed(kinds: list[str]) -> Column:
    """Spans as ``kind:start:end``, by kind and start, joined by commas."""
    one = lambda k: F.transform(k, lambda s: F.concat_ws(":", F.lit(k), s["start"], s["end"]))
    return F.array_join(F.concat(*(one(k) for k in kinds)), ",")


def redact(docs: DataFrame, detector: Detector) -> DataFrame:
    """The documents with every span replaced by its kind in brackets; ``n_chars`` follows the text.

    Overlapping spans are replaced as one, named after the first.
    """
    kinds = list(STRICT | LOOSE)
    named = lambda k: F.transform(k, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                        F.lit(f"[{k}]").alias("name")))
    none = F.array().cast("array<struct<start:int,end:int,name:string>>")

    def merge(done: Column, s: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], s["end"]).alias("end"),
                          last["name"].alias("name"))
        return F.when(F.coalesce(s["start"] < last["end"], F.lit(False)),
                      F.array_append(F.slice(done, F.lit(1), F.size(done) - 1), joined)).otherwise(
                          F.array_append(done, s))

    spans = find(docs, detector).select("document", F.array_sort(F.concat(*(named(k) for k in kinds))).alias("all"))
    merged = spans.select("document", F.aggregate("all", none, merge).alias("spans"))
    text, at = F.col("document.text"), F.col("spans")
    end = lambda i: F.coalesce(F.get(at, i)["end"], F.lit(0))
    parts = F.transform(at, lambda s, i: F.concat(
        F.substring(text, end(i - 1) + 1, s["start"] - end(i - 1)), s["name"]))
    clean = F.when(F.size(at) > 0, F.concat(
        F.array_join(parts, ""), F.substring(text, end(F.size(at) - 1) + 1, F.length(text)))).otherwise(text)
    new = {"text": clean} | ({"n_chars": F.length(clean).cast(docs.schema["n_chars"].dataType)}
                             if "n_chars" in docs.columns else {})
    return merged.select(*(new.get(c, F.col("document")[c]).alias(c) for c in docs.columns))
