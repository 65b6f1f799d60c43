"""Inputs that could lose rows without an error: tables of part files, long fractions, line breaks."""

from __future__ import annotations

from pyspark.sql import functions as F
from touchcredit.functions import timestamps


def test_marks_keep_microseconds_and_times_end_where_they_end(spark):
    row = spark.range(1).select(
        timestamps.mark_ts(F.lit("2023-09-30 12:00:00.123456789")).cast("string").alias("mark"),
        timestamps.event_ts(F.lit("2023-09-30"), F.lit("08:00:00\n")).alias("broken")).first()
    assert row.mark == "2023-09-30 12:00:00.123456" and row.broken is None
