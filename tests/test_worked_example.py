"""A hand-checked example: seven sessions, five conversions, six cost rows.

s4 and s5 tie on time, s6 shares its conversion's second, u4 never converts,
u1 converts twice, c3 comes a day after its sessions and u5 has no sessions.
"""

from __future__ import annotations

import pytest

from touchcredit import schemas
from touchcredit.operators import cleaning, journeys, reporting, scoring
from touchcredit.plans import chunks

SESSIONS = [
    ("s1", "u1", "2023-09-01", "08:00:00", "Paid Search Brand", 0, 0, 0),
    ("s2", "u1", "2023-09-01", "10:00:00", "Newsletter & Email", 1, 0, 0),
    ("s3", "u1", "2023-09-01", "14:00:00", "Paid Search Brand", 1, 1, 0),
    ("s4", "u2", "2023-09-01", "09:00:00", "TikTok Ads", 0, 0, 1),
    ("s5", "u2", "2023-09-01", "09:00:00", "Direct Traffic", 0, 0, 0),
    ("s6", "u3", "2023-09-02", "12:00:00", "Referral", 0, 0, 0),
    ("s7", "u4", "2023-09-02", "20:00:00", "TikTok Ads", 0, 0, 1),
]
CONVERSIONS = [
    ("c1", "u1", "2023-09-01", "11:00:00", 120.0),
    ("c2", "u1", "2023-09-01", "15:00:00", 60.0),
    ("c3", "u2", "2023-09-02", "09:00:00", 90.0),
    ("c4", "u3", "2023-09-02", "12:00:00", 30.0),
    ("c5", "u5", "2023-09-02", "13:00:00", 10.0),
]
COSTS = [("s1", 2.0), ("s2", None), ("s3", 4.0), ("s4", 0.0), ("s6", None), ("s7", 3.0)]


@pytest.fixture(scope="module")
def example(spark):
    s = cleaning.clean_sessions(spark.createDataFrame(SESSIONS, schemas.SESSION_SOURCES))
    c = cleaning.clean_conversions(spark.createDataFrame(CONVERSIONS, schemas.CONVERSIONS))
    k = cleaning.clean_costs(spark.createDataFrame(COSTS, schemas.SESSION_COSTS))
    return s, c, k


def _journeys(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.conversion_id, []).append(r.session_id + ("*" if r.conversion else ""))
    return {k: sorted(v) for k, v in out.items()}


def test_documented_journeys(example):
    s, c, _ = example
    assert _journeys(journeys.customer_journeys(s, c)) == {
        "c1": ["s1", "s2*"], "c2": ["s1", "s2", "s3*"], "c3": ["s4", "s5*"]}


def test_as_coded_journeys_all_time(example):
    s, c, _ = example
    assert _journeys(journeys.customer_journeys_as_coded(s, c)) == {
        "c1": ["s1", "s2*", "s3"], "c2": ["s1", "s2", "s3*"], "c3": ["s4", "s5*"], "c4": ["s6*"]}


def test_as_coded_journeys_in_a_closed_range(example):
    s, c, _ = example
    got = journeys.customer_journeys_as_coded(s, c, "2023-09-01 09:00:00", "2023-09-01 10:00:00")
    assert _journeys(got) == {"c1": ["s2*"], "c2": ["s2*"], "c3": ["s4", "s5*"]}


def test_native_scores(example):
    s, c, _ = example
    scored = scoring.native_scores(scoring.score(journeys.journey_detail(s, c)))
    got = {(r.conversion_id, r.session_id): (r.initializer, r.holder, r.closer, round(r.ihc, 6))
           for r in scored.collect()}
    assert got == {
        ("c1", "s1"): (1, 0, 0, 0.333333),
        ("c1", "s2"): (0, 1, 1, 0.666667),
        ("c2", "s1"): (1, 0, 0, 0.333333),
        ("c2", "s2"): (0, 0.5, 0, 0.166667),
        ("c2", "s3"): (0, 0.5, 1, 0.5),
        ("c3", "s4"): (1, 0.5, 0, 0.5),
        ("c3", "s5"): (0, 0.5, 1, 0.5),
    }


def _report(df):
    return {(r.channel_name, r.date): tuple(None if v is None else round(v, 6)
                                            for v in (r.cost, r.ihc, r.ihc_revenue, r.CPO, r.ROAS))
            for r in df.collect()}


def test_first_write_wins(example, spark):
    s, c, k = example
    credit = scoring.native_attribution(scoring.score(journeys.journey_detail(s, c)))
    computed = reporting.channel_report_as_coded(reporting.attribution_with_costs(credit, c, s, k))
    stored = spark.createDataFrame([("Paid Search Brand", "2023-09-01", 1.0, 1.0, 1.0)],
                                   schemas.CHANNEL_REPORTING)
    added = reporting.insert_new_channel_days(computed, stored)
    assert sorted(r.channel_name for r in added.collect()) == ["Newsletter & Email", "TikTok Ads"]


@pytest.mark.parametrize("hours,as_coded,documented", [
    (12, 3, 3), (10, 3, 3), (24, 1, 1), (48, 0, 1),
])
def test_time_chunks(spark, hours, as_coded, documented):
    span = chunks.span(spark, "2023-09-01 08:00:00", "2023-09-02 20:00:00")
    coded = chunks.time_chunks_as_coded(span, hours).collect()
    doc = chunks.time_chunks(span, hours).orderBy("chunk_id").collect()
    assert len(coded) == as_coded and len(doc) == documented
    assert doc[0].start_ts.isoformat() == "2023-09-01T08:00:00"
    assert doc[-1].end_ts.isoformat() == "2023-09-02T20:00:00"
    assert [r.closed_end for r in doc] == [False] * (documented - 1) + [True]


def test_unattributed_conversions(example):
    s, c, _ = example
    got = {r.conv_id: r.reason for r in journeys.unattributed_conversions(s, c).collect()}
    assert got == {"c4": "no_earlier_session", "c5": "no_sessions"}
