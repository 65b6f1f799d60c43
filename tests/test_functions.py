"""Column functions: the timestamp rule, checkpoint text, literals, CPO and ROAS."""

from __future__ import annotations

import datetime as dt

import pytest
from touchcredit.functions.timestamps import event_ts, mark_ts, ntz, ts_text


@pytest.mark.parametrize("date,time,expected", [
    ("2023-09-01", "08:00:00", "2023-09-01 08:00:00"),
    ("2023-09-01", "08:00:00.123456", "2023-09-01 08:00:00"),
    ("2023-09-01", "23:59:59.9", "2023-09-01 23:59:59"),
    ("2023-09-01", "24:00:00", None),
    ("2023-09-01", "9:5:7", None),
    ("2023-09-01", "", None),
    ("2023-09-01", "null", None),
    ("2023-09-01", "7:45", None),
    ("2023/10/28", "08:00:00", None),
    ("2023-02-30", "08:00:00", None),
    ("2023-09-01", None, None),
    (None, "08:00:00", None),
])
def test_event_timestamp_rule(spark, date, time, expected):
    df = spark.createDataFrame([(date, time)], "d string, t string")
    got = df.select(ts_text(event_ts("d", "t"))).first()[0]
    assert got == expected


def test_checkpoint_text_keeps_microseconds(spark):
    df = spark.createDataFrame([("2023-09-30 12:00:00.000000",), ("2023-09-30 00:00:00",),
                                ("2023-09-30 12:00:00.25",), ("garbage",)], "c string")
    got = [r[0] for r in df.select(mark_ts("c")).collect()]
    assert got == [dt.datetime(2023, 9, 30, 12), dt.datetime(2023, 9, 30),
                   dt.datetime(2023, 9, 30, 12, 0, 0, 250000), None]


def test_ntz_literal_is_exact(spark):
    value = dt.datetime(2023, 10, 1, 6, 0, 0, 208333)
    assert spark.range(1).select(ntz(value)).first()[0] == value
    assert spark.range(1).select(ntz("2023-10-01 06:00:00")).first()[0] == dt.datetime(2023, 10, 1, 6)
