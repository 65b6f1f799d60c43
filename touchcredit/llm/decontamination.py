"""Finding test items inside documents despite small edits.

Texts are compared as words (letters and digits, lower case). An item of n words
may differ by a fifth of them. Cut into one piece more than that, at least one
piece must occur unchanged, so exact piece hits find every candidate; Myers'
bit-parallel distance then settles it.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from functools import lru_cache
from itertools import accumulate

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

WORD = re.compile(r"[^\W_]+")
FOUND = "array<struct<item_id:bigint,edits:int,item_words:int,first_word:int,last_word:int>>"


def budget(n: int) -> int:
    """Word edits allowed in an item of n words."""
    return n // 5


def pieces(words: list[str]) -> list[tuple[int, str]]:
    """The item in budget + 1 pieces of nearly equal length, each with its first position."""
    k, n = budget(len(words)) + 1, len(words)
    cuts = [i * n // k for i in range(k + 1)]
    return [(a, " " + " ".join(words[a:b]) + " ") for a, b in zip(cuts, cuts[1:])]


def best_end(item: list[str], text: list[str]) -> tuple[int, int]:
    """Fewest edits between the item and any stretch of the text, and where that stretch ends."""
    n = len(item)
    where: dict[str, int] = {}
    for i, word in enumerate(item):
        where[word] = where.get(word, 0) | 1 << i
    full, top = (1 << n) - 1, 1 << (n - 1)
    more, less, edits = full, 0, n
    best = (n, 0)
    for end, word in enumerate(text, 1):
        match = where.get(word, 0)
        diagonal = (((match & more) + more) ^ more) | match | less
        up, down = less | (~(diagonal | more) & full), more & diagonal
        edits += bool(up & top) - bool(down & top)
        up, down = (up << 1) & full, (down << 1) & full
        more, less = down | (~(diagonal | up) & full), up & diagonal
        best = min(best, (edits, end))
    return best


@lru_cache(2)
def _automaton(items: tuple[tuple[int, tuple[str, ...]], ...]) -> ahocorasick.Automaton:
    found: dict[str, list[tuple[int, int]]] = {}
    for number, (_, words) in enumerate(items):
        for start, piece in pieces(list(words)):
            found.setdefault(piece, []).append((number, start))
    out = ahocorasick.Automaton()
    for piece, places in found.items():
        out.add_word(piece, (len(piece), places))
    out.make_automaton()
    return out


def search(text: str | None, items: tuple[tuple[int, tuple[str, ...]], ...]) -> list[dict]:
    """The items found in one text, each at its best place."""
    words = WORD.findall((text or "").lower())
    joined, starts, best = " " + " ".join(words) + " ", [], {}
    for end, (length, places) in _automaton(items).iter(joined):
        starts = starts or [0, *accumulate(len(w) + 1 for w in words)]
        hit = bisect_right(starts, end - length + 1) - 1
        for number, offset in places:
            item = list(items[number][1])
            spare = budget(len(item))
            low = max(0, hit - offset - spare)
            if number in best and best[number][0] == 0:
                continue
            edits, stop = best_end(item, words[low:hit - offset + len(item) + spare])
            if edits <= spare and (number not in best or edits < best[number][0]):
                back = best_end(item[::-1], words[low:low + stop][::-1][:len(item) + spare])[1]
                best[number] = (edits, low + stop - back, low + stop - 1)
    return [{"item_id": items[i][0], "edits": e, "item_words": len(items[i][1]),
             "first_word": a, "last_word": b} for i, (e, a, b) in sorted(best.items())]


def item_blocks(items: DataFrame, words_per_block: int = 500_000) -> list[tuple]:
    """The items as word tuples, in blocks small enough to send to every task.

    Items without words are left out; items with equal words keep their ids apart.
    """
    rows = items.filter("text IS NOT NULL").select("item_id", "text")
    size = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // (5 * words_per_block)
    out = []
    for i in range(blocks):
        part = rows.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i).collect()
        block = tuple((r.item_id, w) for r in sorted(part, key=lambda r: (r.item_id is None, r.item_id or 0, r.text))
                      if (w := tuple(WORD.findall(r.text.lower()))))
        out += [block] if block else []
    return out


def passages(text: Column, items: DataFrame) -> Column:
    """Array of the test items found in a text, with edits and word positions.

    NULL and empty texts, and an empty item table, find nothing.
    """
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32()), ("item_words", pa.int32()),
                               ("first_word", pa.int32()), ("last_word", pa.int32())]))
    spark = items.sparkSession

    def finder(block):
        sent = spark.sparkContext.broadcast(block)

        @arrow_udf(FOUND)
        def find(texts: pa.Array) -> pa.Array:
            return pa.array([search(t.as_py(), sent.value) for t in texts], kind)

        return find(text)

    found = [finder(block) for block in item_blocks(items)]
    return F.concat(*found) if found else F.array().cast(FOUND)


def contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document and test item found in it; repeated rows are each reported."""
    return (docs.select("doc_id", passages(F.col("text"), items).alias("found"))
            .select("doc_id", F.explode("found").alias("f")).select("doc_id", "f.*"))


def keep_clean(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents without any test item, with their own columns."""
    rows = docs.select(F.struct("*").alias("document"))
    return (rows.withColumn("found", passages(F.col("document.text"), items))
            .filter(F.size("found") == 0).select("document.*"))
