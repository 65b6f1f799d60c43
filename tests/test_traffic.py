"""Shorter identifiers and rows without a partner: what is sent between tasks, and that no row is lost."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from touchcredit.jobs.inputs import Inputs
from touchcredit.operators import cleaning, journeys
from touchcredit.operators.traffic import packed, repeated_keys, unpacked, with_partner, without


def test_packed_texts_are_shorter_and_come_back(spark):
    # Made up for the test: hex of even and odd length, upper case, spaces, accents, nothing.
    texts = ["0f" * 32, "0F" * 32, "abc", "ab", "", " ab ", "é\x01", "\x00", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    short = packed(rows, "t")
    assert [r.t for r in unpacked(short, "t").orderBy("i").collect()] == texts
    assert short.select("t").distinct().count() == len(texts)
    assert short.where("i = 0").select(F.octet_length("t")).first()[0] == 33


def test_rows_with_a_partner_stay_and_most_others_go(spark):
    rows = spark.range(20_000).select(F.col("id").cast("string").alias("k"), "id")
    others = spark.range(0, 20_000, 20).select(F.col("id").cast("string").alias("k"))
    left = with_partner(rows, others, "k")
    assert left.join(others, "k", "left_semi").count() == 1_000
    assert left.count() < 1_100


def test_rows_without_a_partner_are_all_found_and_hardly_any_is_shuffled(spark):
    keys = F.when(F.col("id") > 0, F.col("id").cast("string")).alias("k")
    rows, others = spark.range(20_000).select("id", keys), spark.range(0, 20_000, 20).select(keys)
    left = without(rows, others, "k")
    assert left.columns == rows.columns
    assert {r.id for r in left.collect()} == {0, *(i for i in range(20_000) if i % 20)}
    assert without(rows, others.limit(0), "k").count() == 20_000
    settled = left._jdf.queryExecution().optimizedPlan().toString().split("Union")[1]
    assert "LeftAnti" in settled and "getbit" in settled


def test_repeated_keys(spark):
    rows = spark.createDataFrame([("a",), ("b",), ("a",), ("c",), ("a",), ("c",)], "k string")
    assert sorted(r.k for r in repeated_keys(rows, "k").collect()) == ["a", "c"]


@pytest.mark.parametrize("build", [journeys.customer_journeys, journeys.customer_journeys_as_coded])
def test_sessions_of_visitors_without_orders_are_not_shuffled(spark, build):
    i = Inputs(spark, data_dir("sf0.001"))
    plan = build(i.sessions, i.conversions)._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"bit_get|getbit", plan)


def test_cleaning_sends_identifiers_as_bytes(spark):
    raw = Inputs(spark, data_dir("sf0.001")).raw.session_sources
    for clean in (cleaning.clean_sessions(raw), cleaning.check_sessions(raw)):
        assert "unhex(session_id" in clean._jdf.queryExecution().optimizedPlan().toString()
        assert dict(clean.dtypes)["session_id"] == "string"
