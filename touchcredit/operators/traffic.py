"""Sending less between tasks: shorter identifiers, and only rows that can find a partner."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys are marked in so many words of 64 bits: 12 MB as a table, whatever the input's size.
WORDS = 1 << 19


def packed(rows: DataFrame, *names: str) -> DataFrame:
    """Text columns as bytes: two lower-case hex digits in one byte, any other text as it is.

    A last byte tells which, so different texts stay different.
    """
    def pack(name: str) -> Column:
        raw = F.unhex(name)
        return F.when(F.lower(F.hex(raw)) == F.col(name), F.concat(raw, F.lit(b"\x01"))).otherwise(
            F.concat(F.col(name).cast("binary"), F.lit(b"\x00")))

    return rows.withColumns({n: pack(n) for n in names})


def unpacked(rows: DataFrame, *names: str) -> DataFrame:
    """The texts that :func:`packed` was given."""
    def unpack(name: str) -> Column:
        c = F.col(name)
        body = c.substr(F.lit(1), F.octet_length(c) - 1)
        return F.when(c.substr(-1, 1) == F.lit(b"\x01"), F.lower(F.hex(body))).otherwise(body.cast("string"))

    return rows.withColumns({n: unpack(n) for n in names})


def with_partner(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``others``; none that is there is lost.

    Hashes of the keys of ``others`` are marked in a bitmap of fixed size that every task
    gets, so the rows left out are never shuffled. A join still has to settle the rest.
    """
    return _by_marks(rows, others, key, "left_semi")


def without(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """``rows`` whose ``key`` is not in ``others``. Only the few that the bitmap can't settle are shuffled."""
    unsettled = with_partner(rows, others, key).join(others.select(key), key, "left_anti")
    return _by_marks(rows, others, key, "left_anti").unionByName(unsettled)


def _by_marks(rows: DataFrame, others: DataFrame, key: str, how: str) -> DataFrame:
    word = lambda: F.pmod(F.xxhash64(key), F.lit(WORDS)).cast("int")
    bit = lambda: F.pmod(F.shiftright(F.xxhash64(key), 32), F.lit(64)).cast("int")
    marks = others.where(F.col(key).isNotNull()).select(word().alias("_marked"), bit().alias("_bit")).groupBy("_marked").agg(
        F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_marks"))
    found = F.expr("_word = _marked AND getbit(_marks, _bit) = 1")
    return rows.withColumns({"_word": word(), "_bit": bit()}).join(F.broadcast(marks), found, how).select(*rows.columns)


def repeated_keys(rows: DataFrame, key: str) -> DataFrame:
    """Each ``key`` that more than one row has. Only hashes of all keys are shuffled, and keys whose hash repeats."""
    hashed = rows.select(key, F.xxhash64(key).alias("_hash"))
    several = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    return with_partner(hashed, several, "_hash").groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where(
        "_rows > 1").select(key)
