"""Credit by removal: how many purchases would be lost without a channel.

Paths of channels, those of orders and those of visitors who never bought, are a
Markov chain with the states start, each channel, purchase and no purchase. Spark
counts the moves between channels over all paths without building any path: a move
between two sessions of a visitor is on the path of every later order. What is left
is a table of channels by channels, small enough for a linear system on the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchcredit.operators.channels import channel_spellings, core
from touchcredit.operators.skew import DEFAULT_SPLIT_ROWS
from touchcredit.operators.timeline import timeline, with_facts

RESULT = "channel string, removal_effect double, orders double, revenue double"


def moves(sessions: DataFrame, conversions: DataFrame, split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """``source, target, bought, times, revenue``: how often paths lead from one channel to the next.

    Channels are lower-case cores of their names. A NULL source is the start, a NULL
    target the end, with a purchase where ``bought``; only these moves carry revenue.
    """
    is_order = (1 - F.col("is_session"))
    facts = with_facts(timeline(sessions, conversions, split_rows)).running(orders=("sum", is_order)).running(
        later=True, later_orders=("sum", is_order), later_sessions=("sum", "is_session"))
    never_buys = (F.col("orders") + F.col("later_orders")) == 0
    name = lambda session: F.lower(core(f"{session}.channel_name"))

    def move(source: Column, target: Column, bought: bool, times: Column, revenue: Column) -> Column:
        return F.struct(source.alias("source"), target.alias("target"), F.lit(bought).alias("bought"),
                        times.cast("long").alias("times"), revenue.cast("double").alias("revenue"))

    nowhere, nothing = F.lit(None).cast("string"), F.lit(0.0)
    arrive = move(name("previous"), name("session"), False, F.when(never_buys, 1).otherwise(F.col("later_orders")), nothing)
    leave = move(name("session"), nowhere, False, (never_buys & (F.col("later_sessions") == 0)).cast("int"), nothing)
    buy = move(name("previous"), nowhere, True, (F.col("n") > 0).cast("int"), F.col("order.revenue"))
    steps = F.when(F.col("is_session") == 1, F.array(arrive, leave)).otherwise(F.array(buy))
    return facts.rows.select(F.inline(steps)).filter("times > 0").groupBy("source", "target", "bought").agg(
        F.sum("times").alias("times"), F.sum("revenue").alias("revenue"))


def removal_effects(counts: dict[tuple[str | None, str | None, bool], int]) -> dict[str, float]:
    """Per channel, the share of purchases lost when every arrival there ends without one."""
    channels = sorted({c for source, target, _ in counts for c in (source, target) if c is not None})
    place = {c: i for i, c in enumerate(channels)} | {None: len(channels)}
    between = np.zeros((len(place), len(channels)))
    bought = np.zeros(len(place))
    out = np.zeros(len(place))
    for (source, target, purchase), times in counts.items():
        out[place[source]] += times
        if target is not None:
            between[place[source], place[target]] += times
        elif purchase:
            bought[place[source]] += times
    between, bought = between / np.maximum(out, 1)[:, None], bought / np.maximum(out, 1)

    def chance(without: int | None = None) -> float:
        step = between.copy()
        if without is not None:
            step[:, without] = 0
        reached = np.linalg.solve(np.eye(len(channels)) - step[:-1], bought[:-1])
        return float(step[-1] @ reached)

    whole = chance()
    return {c: 1 - chance(i) / whole for i, c in enumerate(channels)}


def markov_attribution(sessions: DataFrame, conversions: DataFrame,
                       split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """``channel, removal_effect, orders, revenue`` of every channel on any path; nothing without a journey."""
    spark = sessions.sparkSession
    found = moves(sessions, conversions, split_rows).collect()  # at most a row for each two channels
    orders = sum(r.times for r in found if r.bought)
    if not orders:
        return spark.createDataFrame([], RESULT)
    revenue = sum(r.revenue for r in found if r.bought)
    effects = removal_effects({(r.source, r.target, r.bought): r.times for r in found})
    whole = sum(effects.values())
    names = {r.channel: r.name for r in channel_spellings(sessions).groupBy(F.lower("canonical_name").alias("channel")).agg(
        F.first("canonical_name").alias("name")).collect()}
    return spark.createDataFrame([(names[c], e, orders * e / whole, revenue * e / whole) for c, e in effects.items()], RESULT)
