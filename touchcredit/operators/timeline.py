"""Running figures over each visitor's sessions and orders in time order.

Many questions about journeys need no pairing of sessions with orders: how long a
journey is, which sessions open and close it, or how much credit a session earns
from all later orders are sums over the rows before or after one. They take one
shuffle on the visitor and a sort.

Visitors with very many rows are cut into hours. Each hour is summed by itself, and
the totals of the hours before (or after) it are added, so no task has to hold all
rows of one visitor.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.operators.skew import DEFAULT_SPLIT_ROWS, hot_keys
from touchcredit.operators.traffic import with_partner

# Only so many visitors are cut into hours: any other has a smaller share of all rows than this list is long.
MOST_CUT = 100_000

# In one second, an order comes first: a session at the same second is not before it.
ORDER = ("ts", "is_session", "session_id")

# How the values of several hours combine.
KINDS = {
    "sum": (F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))),
    "xor": (F.bit_xor, lambda a, b: F.coalesce(a, F.lit(0)).bitwiseXOR(F.coalesce(b, F.lit(0)))),
    "min": (F.min, F.least),
    "max": (F.max, F.greatest),
}


@dataclass
class Timeline:
    """Rows of sessions (``session``, ``holder``, ``closer``) and orders (``order``); ``keys`` name a row's visitor or hour."""

    rows: DataFrame
    keys: list[str]

    def running(self, later: bool = False, **values: tuple[str, str | Column]) -> Timeline:
        """Add each value, a kind of :data:`KINDS` with a column, over the rows before (``later``: after) each row."""
        turn = F.desc if later else F.asc
        before = lambda keys, order: Window.partitionBy(*keys).orderBy(*map(turn, order)).rowsBetween(
            Window.unboundedPreceding, -1)
        own = before(self.keys, ORDER)
        agg = lambda name: KINDS[values[name][0]][0](values[name][1])
        both = lambda name, a, b: KINDS[values[name][0]][1](a, b).alias(name)
        kept = self.rows.columns
        if len(self.keys) == 1:
            nothing = F.lit(None)
            found = self.rows.select("*", *(agg(n).over(own).alias(f"_{n}") for n in values))
            return Timeline(found.select(*kept, *(both(n, F.col(f"_{n}"), nothing) if values[n][0] in ("sum", "xor")
                                                  else F.col(f"_{n}").alias(n) for n in values)), self.keys)
        hours = self.rows.filter("hour IS NOT NULL").groupBy(*self.keys).agg(*(agg(n).alias(f"_{n}") for n in values))
        others = before(["user_id"], ["hour"])
        rest = hours.select(*self.keys, *(KINDS[values[n][0]][0](f"_{n}").over(others).alias(f"_other_{n}") for n in values))
        found = self.rows.select("*", *(agg(n).over(own).alias(f"_{n}") for n in values)).join(rest, self.keys, "left")
        return Timeline(found.select(*kept, *(both(n, F.col(f"_{n}"), F.col(f"_other_{n}")) for n in values)), self.keys)


def timeline(sessions: DataFrame, conversions: DataFrame, split_rows: int = DEFAULT_SPLIT_ROWS) -> Timeline:
    """Clean sessions and conversions as one table. Counts its rows, and those of each visitor if they are many."""
    session = F.struct("ts", "session_id", "channel_name", "event_date")
    flag = lambda name: (F.col(f"{name}_engagement") == 1).cast("int").alias(name)
    rows = sessions.select("user_id", "ts", F.lit(1).alias("is_session"), "session_id", session.alias("session"),
                           flag("holder"), flag("closer")).unionByName(
        conversions.select("user_id", "ts", F.lit(0).alias("is_session"),
                           F.struct("conv_id", "conv_date", "revenue").alias("order")), allowMissingColumns=True)
    users = sessions.select("user_id").unionByName(conversions.select("user_id"))
    if users.count() <= split_rows:
        return Timeline(rows, ["user_id"])
    cut = hot_keys(users, "user_id", split_rows).orderBy(F.desc("n_split")).limit(MOST_CUT).select("user_id").collect()
    if not cut:
        return Timeline(rows, ["user_id"])
    large = F.broadcast(rows.sparkSession.createDataFrame(cut, "user_id string").withColumn("_large", F.lit(True)))
    hour = F.when(F.col("_large"), F.date_format("ts", "yyyy-MM-dd HH"))
    return Timeline(rows.join(large, "user_id", "left").withColumn("hour", hour).drop("_large"), ["user_id", "hour"])


def journey_facts(sessions: DataFrame, conversions: DataFrame, split_rows: int = DEFAULT_SPLIT_ROWS) -> Timeline:
    """The buyers' timeline with each row's number of earlier sessions, its first and last, and how many had engagement.

    Most visitors never buy: nearly all of their sessions are left out before anything is shuffled.
    """
    return with_facts(timeline(with_partner(sessions, conversions, "user_id"), conversions, split_rows))


def with_facts(rows: Timeline) -> Timeline:
    return rows.running(
        n=("sum", "is_session"), n_holder=("sum", "holder"), n_closer=("sum", "closer"),
        first=("min", "session"), previous=("max", "session"))


def native_credit(sessions: DataFrame, conversions: DataFrame, weights=(1.0, 1.0, 1.0),
                  split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """Credit and credited revenue of the built-in model per channel and session date.

    The same totals as scoring every journey row: an order gives its opening and
    closing credit to one session each, and a session collects the equal splits of
    all later orders of its visitor.
    """
    wi, wh, wc = (w / sum(weights) for w in map(float, weights))
    facts = journey_facts(sessions, conversions, split_rows)
    has_journey = F.col("order").isNotNull() & (F.col("n") > 0)
    splits = {"holders": F.when(has_journey & (F.col("n_holder") > 0), 1 / F.col("n_holder")),
              "everyone": F.when(has_journey & (F.col("n_holder") == 0), 1 / F.col("n")),
              "closers": F.when(has_journey & (F.col("n_closer") > 0), 1 / F.col("n_closer"))}
    sums = {n: ("sum", c) for n, c in splits.items()} | {
        f"{n}_revenue": ("sum", c * F.col("order.revenue")) for n, c in splits.items()}
    rows = facts.running(later=True, **sums).rows

    def collected(kind: str) -> Column:
        return (wh * (F.col("holder") * F.col(f"holders{kind}") + F.col(f"everyone{kind}"))
                + wc * F.col("closer") * F.col(f"closers{kind}"))

    def share(session: str, ihc: Column, revenue: Column) -> Column:
        return F.struct(F.col(f"{session}.channel_name"), F.col(f"{session}.event_date"), ihc.alias("ihc"),
                        revenue.alias("ihc_revenue"))

    closing = F.when(F.col("n_closer") == 0, F.lit(wc)).otherwise(F.lit(0.0))
    of_order = F.array(share("first", F.lit(wi), wi * F.col("order.revenue")),
                       share("previous", closing, closing * F.col("order.revenue")))
    of_session = F.array(share("session", collected(""), collected("_revenue")))
    shares = F.when(F.col("is_session") == 1, of_session).when(has_journey, of_order)
    return rows.select(F.inline(shares)).groupBy("channel_name", "event_date").agg(
        F.sum("ihc").alias("ihc"), F.sum("ihc_revenue").alias("ihc_revenue"))
