"""Laws that must hold on any input, checked on generated tables with a hot user and dirty rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from touchcredit import schemas
from touchcredit.operators import cleaning, journeys, reporting, scoring, skew

CHANNELS = ["Direct", "Email", " Email", "Search Ads", "Social"]


def _generate(seed: int = 7):
    """Made-up sessions, conversions and costs for the tests (not real traffic)."""
    rnd = random.Random(seed)
    users = [f"u{i}" for i in range(12)]
    sessions = []
    for i in range(400):
        user = "hot" if i % 3 == 0 else rnd.choice(users)
        day = 1 + rnd.randrange(10)
        t = f"{rnd.randrange(24):02d}:{rnd.randrange(60):02d}:{rnd.choice([0, 0, 30]):02d}"
        sessions.append((f"s{i:04d}", user, f"2023-09-{day:02d}", t, rnd.choice(CHANNELS),
                         rnd.choice([0, 1]), rnd.choice([0, 0, 1]), rnd.choice([0, 1])))
    sessions += sessions[:15]  # exact repeats
    sessions.append(("s0001", "u1", "2023-09-03", "10:00:00", "Direct", 0, 0, 0))  # conflict
    sessions.append(("s9998", "u2", "2023-09-03", "24:00:00", "Direct", 0, 0, 0))  # bad time
    sessions.append(("s9999", "u2", "2023-09-03", "10:00:00", "Direct", 2, 0, 0))  # bad flag
    sessions.append(("s9997", "u3", "2023/09/03", "10:00:00", "Direct", 0, 0, 0))  # bad date
    conversions = []
    for i in range(80):
        user = "hot" if i % 8 == 0 else rnd.choice(users + ["nobody"])
        day = 1 + rnd.randrange(11)
        t = f"{rnd.randrange(24):02d}:{rnd.randrange(60):02d}:00"
        conversions.append((f"c{i:03d}", user, f"2023-09-{day:02d}", t,
                            round(rnd.uniform(-5, 200), 2)))
    conversions += conversions[:4]
    conversions.append(("c000", "u5", "2023-09-05", "10:00:00", 1.0))  # conflict
    costs = [(s[0], rnd.choice([None, 0.0, 1.25, 2.5])) for s in sessions[:380:2]]
    costs += costs[:3] + [("unknown", 1.0), (None, 2.0)]
    return sessions, conversions, costs


@pytest.fixture(scope="module")
def data(spark):
    s_raw, c_raw, k_raw = _generate()
    s = spark.createDataFrame(s_raw, schemas.SESSION_SOURCES)
    c = spark.createDataFrame(c_raw, schemas.CONVERSIONS)
    k = spark.createDataFrame(k_raw, schemas.SESSION_COSTS)
    clean = (cleaning.clean_sessions(s).cache(), cleaning.clean_conversions(c).cache(),
             cleaning.clean_costs(k).cache())
    return (s, c, k), clean


def test_clean_and_quarantined_rows_account_for_all_input(data):
    (s, c, k), _ = data
    for raw, checked in ((s, cleaning.check_sessions(s)), (c, cleaning.check_conversions(c)),
                         (k, cleaning.check_costs(k))):
        assert checked.agg(F.sum("n_copies")).first()[0] == raw.count()
    reasons = {r.reason for r in cleaning.session_quarantine(s).collect()}
    assert reasons == {"conflicting_duplicate", "bad_timestamp", "bad_flag"}


def test_credit_sums_to_one_and_one_converting_session(data):
    _, (s, c, _) = data
    scored = scoring.score(journeys.journey_detail(s, c, split_rows=20))
    per = scored.groupBy("conv_id").agg(F.sum("ihc").alias("t"), F.sum("conversion").alias("k"),
                                        F.sum("initializer").alias("i"))
    for r in per.collect():
        assert abs(r.t - 1) < 1e-9 and r.k == 1 and r.i == 1


def test_splitting_hot_users_changes_nothing(data):
    _, (s, c, _) = data
    hot = {r.user_id: r.n_split for r in skew.hot_keys(s, "user_id", 20).collect()}
    assert hot["hot"] > 3
    for split in (3, 20):
        a = scoring.native_scores(scoring.score(journeys.journey_detail(s, c, split_rows=split)))
        b = scoring.native_scores(scoring.score(journeys.journey_detail(s, c, split_rows=10**9)))
        assert sorted(a.collect()) == sorted(b.collect())
        a = journeys.customer_journeys_as_coded(s, c, split_rows=split)
        b = journeys.customer_journeys_as_coded(s, c, split_rows=10**9)
        assert sorted(a.collect()) == sorted(b.collect())


def test_ranking_by_parts_equals_window_row_number(data):
    _, (s, c, _) = data
    order = [F.col("during_session_can").desc(), F.col("session_ts").desc(),
             F.col("session_id").desc()]
    plain = journeys.pre_conversion_flag(s, c).withColumn("rn", F.row_number().over(
        Window.partitionBy("conv_id").orderBy(*order))).select("conv_id", "session_id", "rn")
    ours = journeys.converting_session_flag(s, c).select("conv_id", "session_id", "rn")
    assert sorted(ours.collect()) == sorted(plain.collect())


def test_report_totals(data):
    _, (s, c, k) = data
    scored = scoring.score(journeys.journey_detail(s, c))
    report = reporting.channel_report(scored, s, k)
    totals = report.agg(F.sum("cost"), F.sum("ihc"), F.sum("ihc_revenue")).first()
    spend = s.join(k, "session_id", "left").agg(F.sum(F.coalesce("cost", F.lit(0.0)))).first()[0]
    credited = scored.select("conv_id", "revenue").distinct()
    n, revenue = credited.agg(F.count("*"), F.sum("revenue")).first()
    assert totals[0] == pytest.approx(spend)
    assert totals[1] == pytest.approx(n)
    assert totals[2] == pytest.approx(revenue)
    assert report.where(F.col("ihc").isNull() | F.col("cost").isNull()).count() == 0


def test_touch_models_and_shares_add_up(data):
    _, (s, c, k) = data
    scored = scoring.score(journeys.journey_detail(s, c))
    n = scored.select("conv_id").distinct().count()
    totals = reporting.touch_model_comparison(scored).agg(
        F.sum("first_touch_orders"), F.sum("last_touch_orders"), F.sum("ihc_orders")).first()
    assert all(t == pytest.approx(n) for t in totals)
    shares = reporting.channel_revenue_share(reporting.channel_report(scored, s, k)).agg(
        F.sum("spend_share"), F.sum("revenue_share")).first()
    assert shares[0] == pytest.approx(1.0) and shares[1] == pytest.approx(1.0)
