"""Packing tokenized documents into training sequences with little padding.

Only the histogram of piece lengths matters for the plan, and it has at most as
many entries as a sequence has tokens. A linear program over configurations
(which lengths share a sequence) is solved by multiplicative weights: lengths
that are covered badly gain weight, and a knapsack dynamic program finds for each
length the configuration of most weight around it. The solution is rounded, the
program is solved again for the pieces that rounding leaves, and best fit places the
last of them.
"""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from touchcredit.llm.common import durable
from touchcredit.llm.numbering import number_within

PIECES = "array<struct<piece:int,start:bigint,length:int,ids_crc32:bigint,ids:array<int>>>"


class Encoder:
    """Token ids of many texts at once; each distinct word is encoded once and remembered.

    It needs a vocabulary that drops white space and never joins words across it. Where
    the vocabulary is lower case and parts letters from signs, words share their entry
    with their capitalised form and with the one before a comma or full stop.
    """

    def __init__(self, vocabulary: str, most: int = 1 << 19):
        tokenizer = Tokenizer.from_str(vocabulary)
        self.encode = lambda text: tokenizer.encode(text, add_special_tokens=False)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}  # the words known before the last ``most``
        self.most = most
        sample = ["One", "two,", "(3)", "it's", "four."]
        whole = self.encode(" \n".join(sample)).ids
        if whole != [i for w in sample for i in self.encode(w).ids]:
            raise ValueError("the tokenizer must drop white space and keep words apart")
        self.plain = whole == self.encode("one two , (3) it's four .").ids

    def _learn(self, words: list[str]) -> None:
        """Encode new words in one call; a token belongs to the word that its first character lies in."""
        if len(self.known) > self.most:
            self.known, self.older = {}, self.known
        new = []
        for word in words:
            if word not in self.known:
                if word in self.older:
                    self.known[word] = self.older[word]
                else:
                    new.append(word)
        found = self.encode(" ".join(new))
        starts = np.cumsum([0, *(len(w) + 1 for w in new)])
        begins = np.array([o[0] for o in found.offsets], np.int64)
        cuts = np.searchsorted(begins, starts).tolist()
        ids = np.array(found.ids, np.uint32)
        self.known.update((w, ids[i:j].tobytes()) for w, i, j in zip(new, cuts, cuts[1:]))

    def __call__(self, texts: pa.Array, end: int = 0) -> list[np.ndarray]:
        """The ids of each text, then ``end``; NULL counts as empty."""
        texts = pc.replace_substring(pc.fill_null(texts, ""), "\n", " ")
        # A control token is written in one case only.
        if self.plain and not pc.any(pc.match_substring(texts, "<|")).as_py():
            texts = pc.replace_substring_regex(pc.ascii_lower(texts), r"(\pL)([.,]) ", r"\1 \2 ")
        lists = pc.split_pattern(texts, " ")
        coded = lists.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        self._learn(words)
        parts = [self.known[w] for w in words]
        table = np.frombuffer(b"".join(parts), np.uint32)
        sizes = np.array([len(p) // 4 for p in parts], np.int64)
        codes = coded.indices.to_numpy()
        ends = np.cumsum(sizes[codes])
        shift = (np.cumsum(sizes) - sizes)[codes] - ends + sizes[codes]
        ids = table[np.repeat(shift, sizes[codes]) + np.arange(ends[-1] if len(ends) else 0)]
        cuts = np.concatenate([[0], ends])[lists.offsets.to_numpy()]
        return [np.append(ids[i:j], np.uint32(end)) for i, j in zip(cuts, cuts[1:])]


@lru_cache(1)
def encoder(vocabulary: str) -> Encoder:
    """The encoder of a Python worker, kept between its tasks."""
    return Encoder(vocabulary)


def token_pieces(text: Column, vocabulary, size: int, with_ids: bool = False, at_once: int = 500) -> Column:
    """A text's tokens cut into pieces of at most ``size``: place, length and checksum of each.

    ``ids`` is NULL unless asked for. ``at_once`` texts are encoded together.
    """
    kind = pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int32()),
                               ("ids_crc32", pa.int64()), ("ids", pa.list_(pa.int32()))]))

    @arrow_udf(PIECES)
    def cut(texts: pa.Array) -> pa.Array:
        done = []
        for first in range(0, len(texts), at_once):
            rows = []
            for ids in encoder(vocabulary.value)(texts.slice(first, at_once)):
                parts = [ids[i:i + size] for i in range(0, len(ids), size)]
                rows.append([{"piece": i, "start": i * size, "length": len(p), "ids_crc32": crc32(p.tobytes()),
                              "ids": p.astype(np.int32) if with_ids else None} for i, p in enumerate(parts)])
            done.append(pa.array(rows, kind))
        return pa.concat_arrays(done) if done else pa.array([], kind)

    return cut(text)


def best_fillings(values: np.ndarray, lengths: np.ndarray, size: int) -> list[int]:
    """For every room up to ``size``, the length (its place in ``lengths``) to put there next, or -1 to leave one free.

    Followed down to no room, it gives the multiset of most total value (unbounded knapsack).
    """
    best, choice = np.zeros(size + 1), np.full(size + 1, -1)
    upto = np.searchsorted(lengths, np.arange(size + 1), "right")
    for room in range(1, size + 1):
        best[room] = best[room - 1]
        if upto[room]:
            gain = best[room - lengths[:upto[room]]] + values[:upto[room]]
            i = int(gain.argmax())
            if gain[i] > best[room]:
                best[room], choice[room] = gain[i], i
    return choice.tolist()


def fractional(counts: dict[int, int], size: int, steps: int, favour: float) -> dict[tuple, float]:
    """Configurations (pairs of length and number) and how often to use each, covering lengths as they occur.

    A piece is worth its length to the power ``favour``: above 1, short pieces stay for the gaps of the remainder.
    """
    lengths = np.array(sorted(counts))
    need = [counts[x] for x in lengths.tolist()]
    covered, used = [0.0] * len(need), defaultdict(float)
    for _ in range(steps):
        filling = best_fillings(np.exp(-np.array(covered) / need) * lengths ** favour, lengths, size)
        for i in reversed(range(len(need))):
            if covered[i] >= need[i]:
                continue
            config, room = Counter([i]), size - int(lengths[i])
            while room > 0:
                if filling[room] < 0:
                    room -= 1
                else:
                    config[filling[room]] += 1
                    room -= int(lengths[filling[room]])
            times = min((need[i] - covered[i]) / config[i], min(need[k] / n for k, n in config.items()) / 4)
            for k, n in config.items():
                covered[k] += times * n
            used[tuple(sorted((int(lengths[k]), n) for k, n in config.items()))] += times
    return used


def _fill(counts: dict[int, int], size: int) -> list[tuple[dict[int, int], int]]:
    """Best fit, longest first, on counts: equal sequences stay one entry."""
    open_: dict[int, list] = defaultdict(list)  # room left -> [(contents, number of sequences)]
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = min((r for r in open_ if r >= length and open_[r]), default=None)
            if room is None:
                each = min(left, size // length)
                open_[size - each * length].append(({length: each}, left // each))
                left %= each
                continue
            contents, number = open_[room].pop()
            each = min(left, room // length)
            take = min(number, left // each)
            if take < number:
                open_[room].append((contents, number - take))
            open_[room - each * length].append((contents | {length: each}, take))
            left -= take * each
    return [x for group in open_.values() for x in group]


def rounded(counts: dict[int, int], size: int, steps: int = 4, favour: float = 1.1) -> tuple[list, dict[int, int]]:
    """Full sequences by the linear program, solved again for what rounding leaves, and the pieces left at the end."""
    left, out, gained = dict(counts), [], True
    while left and gained:
        before = sum(left.values())
        for config, times in sorted(fractional(left, size, steps, favour).items(), key=lambda x: (-x[1], x[0])):
            whole = min(math.ceil(times), *(left[k] // n for k, n in config))
            if whole and sum(k * n for k, n in config) == size:
                out.append((dict(config), whole))
                for k, n in config:
                    left[k] -= whole * n
        left = {k: v for k, v in left.items() if v}
        gained = sum(left.values()) < 0.995 * before
    return out, left


def plan_sequences(counts: dict[int, int], size: int) -> list[tuple[dict[int, int], int]]:
    """Contents of the sequences (length -> how many) and how many sequences have them."""
    full = [({size: 1}, counts[size])] if counts.get(size) else []
    solved, left = rounded({k: v for k, v in counts.items() if v and k < size}, size)
    return full + solved + _fill(left, size)


def _places(plan: list[tuple[dict[int, int], int]], counts: dict[int, int]) -> dict[str, np.ndarray]:
    """For runs of pieces of one length: first piece, first sequence, pieces in each, offset."""
    first = dict(zip(sorted(counts), np.cumsum([0, *(counts[k] for k in sorted(counts))])))
    used, runs, sequence = dict(first), [], 0
    for config, times in plan:
        offset = 0
        for length, each in sorted(config.items(), reverse=True):
            runs.append((used[length], sequence, each, offset, length))
            used[length] += each * times
            offset += each * length
        sequence += times
    table = np.array(sorted(runs), np.int64)
    return {"first": first, "runs": table}


def pack(docs: DataFrame, tokenizer: str | None = None, size: int = 2048, with_ids: bool = False) -> DataFrame:
    """The sequence and offset of every piece of every document.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``, and ``ids`` if asked for. A NULL
    or empty text is the end token alone; repeated rows are packed each; an empty
    table gives no rows; other columns are ignored. ``tokenizer`` is a tokenizer file (by default
    ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``), read on the driver.
    """
    spark = docs.sparkSession
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as file:
        vocabulary = spark.sparkContext.broadcast(file.read())
    cut = durable(docs.select("doc_id", F.explode(token_pieces(F.col("text"), vocabulary, size, with_ids)).alias("p"))
                  .select("doc_id", "p.piece", "p.start", "p.length", "p.ids_crc32", *["p.ids"] * with_ids))
    counts = {r[0]: r[1] for r in cut.groupBy("length").count().collect()}
    places = _places(plan_sequences(counts, size), counts) if counts else {"first": {}, "runs": None}

    @arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        lengths, first, runs = length.to_numpy(zero_copy_only=False), places["first"], places["runs"]
        at = rank.to_numpy(zero_copy_only=False) + np.array([first[x] for x in lengths], np.int64)
        run = runs[np.searchsorted(runs[:, 0], at, "right") - 1]
        inside = at - run[:, 0]
        return pa.StructArray.from_arrays(
            [pa.array(run[:, 1] + inside // run[:, 2]), pa.array(run[:, 3] + inside % run[:, 2] * run[:, 4])],
            ["sequence_id", "offset"])

    ranked = number_within(cut, "length", ["doc_id", "piece", "ids_crc32"], "rank")
    return (ranked.withColumn("at", place("length", "rank"))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset", *["ids"] * with_ids))


def sequences(docs: DataFrame, tokenizer: str | None = None, size: int = 2048) -> DataFrame:
    """The training sequences themselves: one row each with all its token ids.

    Returns ``sequence_id``, ``ids``, and for its pieces in order ``doc_ids``, ``starts``
    (in their documents) and ``offsets`` (in the sequence). Odd rows count as in :func:`pack`.
    """
    piece = F.struct("offset", "doc_id", "start", "ids")
    joined = pack(docs, tokenizer, size, with_ids=True).groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(piece)).alias("pieces"))
    return joined.select("sequence_id", F.flatten("pieces.ids").alias("ids"), F.col("pieces.doc_id").alias("doc_ids"),
                         F.col("pieces.start").alias("starts"), F.col("pieces.offset").alias("offsets"))
