"""Running figures over visitors' timelines: the same rows as pairing every session with every order."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, rows_of
from touchcredit.jobs.inputs import Inputs
from touchcredit.operators import journeys, markov, reporting, scoring, timeline

SESSION = ("session_id string, user_id string, event_date string, channel_name string, holder_engagement int, "
           "closer_engagement int, impression_interaction int, ts timestamp_ntz")
CONVERSION = "conv_id string, user_id string, conv_date string, revenue double, ts timestamp_ntz"


@pytest.fixture(scope="module")
def clean(spark):
    """Made-up visitors with repeats, equal seconds, several orders, and some that never buy."""
    draw = random.Random(8)
    at = lambda: dt.datetime(2023, 9, 1) + dt.timedelta(minutes=20 * draw.randrange(200))
    sessions, orders = [], []
    for u in range(30):
        for k in range(draw.randrange(12)):
            ts = at()
            sessions.append((f"s{u}-{k}", f"u{u}", str(ts.date()), draw.choice(["Direct", "SEO", "seo ", "Email|x"]),
                             draw.randrange(2), draw.randrange(4) // 3, 0, ts))
        for k in range(draw.randrange(4) if u % 3 else 0):
            ts = draw.choice(sessions)[-1] if k == 1 and sessions else at()
            orders.append((f"c{u}-{k}", f"u{u}", str(ts.date()), 10.0 * k + 5, ts))
    return spark.createDataFrame(sessions, SESSION), spark.createDataFrame(orders, CONVERSION)


def plain_journeys(sessions, orders) -> dict[str, list]:
    rows = sorted(sessions.collect(), key=lambda s: (s.ts, s.session_id))
    return {o.conv_id: [s for s in rows if s.user_id == o.user_id and s.ts < o.ts] for o in orders.collect()}


@pytest.mark.parametrize("split_rows", [4, 250_000])
def test_facts_of_each_order_match_its_journey(clean, split_rows):
    expected = {c: (len(j), sum(s.holder_engagement for s in j), sum(s.closer_engagement for s in j),
                    j[0].session_id, j[-1].session_id) for c, j in plain_journeys(*clean).items() if j}
    facts = timeline.journey_facts(*clean, split_rows).rows.filter("order IS NOT NULL AND n > 0").collect()
    assert {r.order.conv_id: (r.n, r.n_holder, r.n_closer, r.first.session_id, r.previous.session_id)
            for r in facts} == expected


@pytest.mark.parametrize("split_rows", [4, 250_000])
@pytest.mark.parametrize("weights", [(1, 1, 1), (3, 0.5, 1)])
def test_running_credit_equals_the_sum_over_journey_rows(clean, split_rows, weights):
    rows = scoring.score(journeys.journey_detail(*clean), weights)
    paired = reporting.credit_by_channel_day(rows).filter("ihc > 0")
    assert_same_rows(rows_of(timeline.native_credit(*clean, weights, split_rows).filter("ihc > 0")), rows_of(paired))


def test_sessions_meet_orders_once_in_the_plan(spark):
    i = Inputs(spark, data_dir("sf0.001"), keep_lineage=True)
    meets = lambda df: len(re.findall(r"Join.*\(ts#\d+ < conv_ts#\d+\)", df._jdf.queryExecution().optimizedPlan().toString()))
    assert meets(journeys.customer_journeys(i.sessions, i.conversions)) == 1
    report = timeline.native_credit(i.sessions, i.conversions)
    assert meets(report) == 0
    # The only join leaves out visitors who never buy; it pairs nothing.
    kinds = re.findall(r"Join (\w+)", report._jdf.queryExecution().optimizedPlan().toString())
    assert set(kinds) <= {"LeftSemi"}


def simulated_effects(paths: list[tuple[list[str], bool]]) -> dict[str, float]:
    """Removal effects by following the chain step by step until next to nothing is on its way."""
    out = defaultdict(Counter)
    for path, bought in paths:
        for a, b in zip(["start", *path], [*path, "buy" if bought else "leave"]):
            out[a][b] += 1

    def chance(without=None):
        at, bought = {"start": 1.0}, 0.0
        while sum(at.values()) > 1e-13:
            then = defaultdict(float)
            for a, p in at.items():
                for b, n in out[a].items():
                    share = p * n / sum(out[a].values())
                    if b == "buy":
                        bought += share
                    elif b not in ("leave", without):
                        then[b] += share
            at = then
        return bought

    return {c: 1 - chance(c) / chance() for c in out if c != "start"}


@pytest.mark.parametrize("split_rows", [4, 250_000])
def test_removal_effects_match_a_simulation(clean, split_rows):
    sessions, orders = clean
    found = {r.channel: r for r in markov.markov_attribution(*clean, split_rows).collect()}
    name = lambda s: s.channel_name.split("|")[0].strip().lower()
    of_orders = {c: j for c, j in plain_journeys(*clean).items() if j}
    buyers = {o.user_id for o in orders.collect()}
    others = defaultdict(list)
    for s in sorted(sessions.collect(), key=lambda s: (s.ts, s.session_id)):
        if s.user_id not in buyers:
            others[s.user_id].append(name(s))
    effects = simulated_effects([([name(s) for s in j], True) for j in of_orders.values()]
                                + [(p, False) for p in others.values()])
    assert {c.lower() for c in found} == set(effects)
    revenue = sum(o.revenue for o in orders.collect() if o.conv_id in of_orders)
    for c, r in found.items():
        share = effects[c.lower()] / sum(effects.values())
        assert np.allclose([r.removal_effect, r.orders, r.revenue],
                           [effects[c.lower()], len(of_orders) * share, revenue * share], atol=1e-9)


def test_no_orders_and_no_sessions(clean):
    sessions, orders = clean
    assert markov.markov_attribution(sessions, orders.limit(0)).collect() == []
    assert markov.markov_attribution(sessions.limit(0), orders).collect() == []
    assert timeline.native_credit(sessions, orders.limit(0)).filter(F.col("ihc") != 0).collect() == []
