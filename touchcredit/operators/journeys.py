"""Customer journeys: each conversion with the sessions of its buyer.

Two readings exist:

* **documented** (:func:`customer_journeys`): a conversion's journey is every
  clean session of the same ``user_id`` strictly before the conversion, from
  all time; a time range selects conversions. The last session by
  ``(ts, session_id)`` is the converting one.
* **as coded** (:func:`customer_journeys_as_coded`): a closed range selects
  *sessions*, each is paired with every conversion of its user whatever its
  time, and the converting session is the first by (strictly earlier first,
  latest first, greatest session_id first).

Both start with the equi-join on ``user_id``. Hot users are salted (see
:mod:`touchcredit.operators.skew`) so that the join and everything after it runs
in bounded tasks. Per-conversion facts of documented journeys (length, engagement
counts, first and last session) are running figures over the visitor's timeline
(:mod:`touchcredit.operators.timeline`), known before the join, so the pairs are
formed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.functions.timestamps import ntz, ts_text
from touchcredit.operators import skew
from touchcredit.operators.timeline import journey_facts
from touchcredit.operators.traffic import with_partner

SESSION_FIELDS = (
    "session_id",
    "user_id",
    "ts",
    "event_date",
    "channel_name",
    "holder_engagement",
    "closer_engagement",
    "impression_interaction",
)

JOURNEY_COLUMNS = (
    "conversion_id",
    "session_id",
    "timestamp",
    "channel_label",
    "holder_engagement",
    "closer_engagement",
    "conversion",
    "impression_interaction",
)


def in_range(ts_col: str, start=None, end=None, closed_end: bool = False) -> F.Column:
    """``start <= ts < end`` (or ``<= end`` when ``closed_end``); open bounds are None."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(ts_col) >= ntz(start))
    if end is not None:
        bound = ntz(end)
        cond = cond & ((F.col(ts_col) <= bound) if closed_end else (F.col(ts_col) < bound))
    return cond


FACTS = ("n", "n_holder", "n_closer", "first_id", "last_id")


def _conversion_side(conversions: DataFrame) -> DataFrame:
    return conversions.select(
        "conv_id", "user_id", F.col("ts").alias("conv_ts"), "conv_date", "revenue",
        *(c for c in FACTS if c in conversions.columns)
    )


def pairs(sessions: DataFrame, conversions: DataFrame, strictly_before: bool = False,
          split_rows: int = skew.DEFAULT_SPLIT_ROWS) -> DataFrame:
    """Sessions joined to every conversion of the same ``user_id`` (salted on hot users).

    With ``strictly_before`` only sessions with ``ts < conv_ts`` are kept, inside the
    join. Rows carry ``salt`` and ``n_split`` for the per-conversion join-back, and
    the journey facts that ``conversions`` may have.
    """
    s = sessions.select(*SESSION_FIELDS)
    c = _conversion_side(conversions)
    s_salted, c_copies = skew.split_hot_keys(s, c, "user_id", "session_id", split_rows)
    joined = s_salted.join(c_copies.drop("n_split"), ["user_id", "salt"])
    if strictly_before:
        joined = joined.where(F.col("ts") < F.col("conv_ts"))
    return joined.select(*SESSION_FIELDS, "conv_id", "conv_ts", "conv_date", "revenue", "salt", "n_split",
                         *(f for f in FACTS if f in c.columns))


def with_conversion_facts(rows: DataFrame, facts: list[F.Column]) -> DataFrame:
    """Aggregate ``facts`` per conversion and attach them to every row of it."""
    per_conv = rows.groupBy("conv_id", "n_split").agg(*facts)
    copies = skew.replicate_by_split(per_conv).drop("n_split")
    return rows.join(copies, ["conv_id", "salt"], "inner")


def orders_with_journey(sessions: DataFrame, conversions: DataFrame, start=None, end=None,
                        split_rows: int = skew.DEFAULT_SPLIT_ROWS) -> DataFrame:
    """Conversions that have a documented journey, one row each with the facts of that journey."""
    conv = conversions.where(in_range("ts", start, end))
    return journey_facts(sessions, conv, split_rows).rows.where("order IS NOT NULL AND n > 0").select(
        "user_id", "ts", "order.*", "n", "n_holder", "n_closer", F.col("first.session_id").alias("first_id"),
        F.col("previous.session_id").alias("last_id"))


def journey_detail(sessions: DataFrame, conversions: DataFrame, start=None, end=None,
                   split_rows: int = skew.DEFAULT_SPLIT_ROWS) -> DataFrame:
    """Documented journey rows with everything later steps need.

    Conversions are selected by ``start <= conv ts < end``. Adds, per row,
    ``n`` (journey length), ``n_holder``, ``n_closer``, ``is_first`` and
    ``conversion`` (1 for the last session by ``(ts, session_id)``).
    """
    of_buyers = with_partner(sessions, conversions.where(in_range("ts", start, end)), "user_id")
    return detail_of_orders(of_buyers, orders_with_journey(sessions, conversions, start, end, split_rows), split_rows)


def detail_of_orders(sessions: DataFrame, orders: DataFrame, split_rows: int = skew.DEFAULT_SPLIT_ROWS) -> DataFrame:
    """As :func:`journey_detail`, from the result of :func:`orders_with_journey`."""
    rows = pairs(sessions, orders, strictly_before=True, split_rows=split_rows)
    return rows.withColumn("is_first", (F.col("first_id") == F.col("session_id")).cast("int")).withColumn(
        "conversion", (F.col("last_id") == F.col("session_id")).cast("int")).drop("first_id", "last_id")


def journey_rows(detail: DataFrame, with_impression: bool = True) -> DataFrame:
    """The journey record fields as the scorer receives them."""
    cols = [
        F.col("conv_id").alias("conversion_id"),
        "session_id",
        ts_text("ts").alias("timestamp"),
        F.col("channel_name").alias("channel_label"),
        "holder_engagement",
        "closer_engagement",
        "conversion",
    ]
    if with_impression:
        cols.append("impression_interaction")
    return detail.select(*cols)


def customer_journeys(sessions: DataFrame, conversions: DataFrame, start=None, end=None,
                      split_rows: int = skew.DEFAULT_SPLIT_ROWS) -> DataFrame:
    """Documented journey rows (the eight scorer fields)."""
    return journey_rows(journey_detail(sessions, conversions, start, end, split_rows))


def sessions_in_range(sessions: DataFrame, start=None, end=None) -> DataFrame:
    """Clean sessions with ``start <= ts <= end`` (both ends included).

    The matching ``event_date`` range is added as well: it is implied by the
    timestamp range, but unlike the derived timestamp it reaches the Parquet scan
    and prunes date partitions.
    """
    cond = in_range("ts", start, end, closed_end=True)
    if start is not None:
        cond = cond & (F.col("event_date") >= F.date_format(ntz(start), "yyyy-MM-dd"))
    if end is not None:
        cond = cond & (F.col("event_date") <= F.date_format(ntz(end), "yyyy-MM-dd"))
    return sessions.where(cond)


def as_coded_detail(sessions: DataFrame, conversions: DataFrame, start=None, end=None,
                    split_rows: int = skew.DEFAULT_SPLIT_ROWS) -> DataFrame:
    """All (session in closed range, conversion of its user) rows with the as-coded flag."""
    of_buyers = with_partner(sessions_in_range(sessions, start, end), conversions, "user_id")
    rows = pairs(of_buyers, conversions, split_rows=split_rows)
    rows = rows.withColumn("during_session_can", (F.col("ts") < F.col("conv_ts")).cast("int"))
    detail = with_conversion_facts(
        rows, [F.max(F.struct("during_session_can", "ts", "session_id")).alias("_top")]
    )
    return detail.withColumn(
        "conversion", (F.col("_top.session_id") == F.col("session_id")).cast("int")
    ).drop("_top")


def customer_journeys_as_coded(sessions: DataFrame, conversions: DataFrame, start=None,
                               end=None, split_rows: int = skew.DEFAULT_SPLIT_ROWS) -> DataFrame:
    """Journey rows in the legacy reading (no ``impression_interaction``)."""
    return journey_rows(as_coded_detail(sessions, conversions, start, end, split_rows),
                        with_impression=False)


def session_conversion_pairs(sessions: DataFrame, conversions: DataFrame,
                             split_rows: int = skew.DEFAULT_SPLIT_ROWS) -> DataFrame:
    return pairs(sessions, conversions, split_rows=split_rows).select(
        "conv_id", "session_id", "user_id"
    )


def pre_conversion_flag(sessions: DataFrame, conversions: DataFrame,
                        split_rows: int = skew.DEFAULT_SPLIT_ROWS) -> DataFrame:
    """Every pair with ``during_session_can`` = 1 when the session is strictly earlier."""
    return pairs(sessions, conversions, split_rows=split_rows).select(
        "conv_id",
        "session_id",
        F.col("ts").alias("session_ts"),
        "conv_ts",
        (F.col("ts") < F.col("conv_ts")).cast("int").alias("during_session_can"),
    )


def converting_session_flag(sessions: DataFrame, conversions: DataFrame,
                            split_rows: int = skew.DEFAULT_SPLIT_ROWS) -> DataFrame:
    """Full as-coded ranking of each conversion's sessions, rank 1 flagged as converting."""
    flagged = pre_conversion_flag(sessions, conversions, split_rows).withColumn(
        "day", F.to_date("session_ts"))
    ranked = skew.rank_by_parts(
        flagged, "conv_id", ["during_session_can", "day"], ["session_ts", "session_id"])
    return ranked.select(
        "conv_id",
        "session_id",
        "during_session_can",
        "rn",
        (F.col("rn") == 1).cast("int").alias("conversion"),
    )


def unattributed_conversions(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Clean conversions without a documented journey, with the reason.

    Only two numbers per user are needed (whether any session exists and the
    earliest session time), so this is an aggregation plus a join on one row per
    user, never a pairing of sessions with conversions.
    """
    first_seen = sessions.groupBy("user_id").agg(F.min("ts").alias("first_ts"))
    joined = conversions.join(first_seen, "user_id", "left")
    return joined.where(
        F.col("first_ts").isNull() | (F.col("first_ts") >= F.col("ts"))
    ).select(
        "conv_id",
        "user_id",
        "ts",
        "revenue",
        F.when(F.col("first_ts").isNull(), F.lit("no_sessions"))
        .otherwise(F.lit("no_earlier_session"))
        .alias("reason"),
    )


def affected_report_dates(detail: DataFrame) -> DataFrame:
    """Session dates touched by the journeys in ``detail``, with counts."""
    return detail.groupBy(F.col("event_date").alias("date")).agg(
        F.count_distinct("conv_id").alias("n_conversions"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def journey_lengths(detail: DataFrame) -> DataFrame:
    """One row per conversion with a documented journey: its length and date."""
    return detail.groupBy("conv_id", "conv_date").agg(F.count(F.lit(1)).alias("n_sessions"))


def documented_lengths(sessions: DataFrame, conversions: DataFrame,
                       split_rows: int = skew.DEFAULT_SPLIT_ROWS) -> DataFrame:
    """As :func:`journey_lengths`, counted without building the journeys."""
    return journey_facts(sessions, conversions, split_rows).rows.where("order IS NOT NULL AND n > 0").select(
        "order.conv_id", "order.conv_date", F.col("n").alias("n_sessions"))


def lengths_of_orders(orders: DataFrame) -> DataFrame:
    """As :func:`journey_lengths`, from the result of :func:`orders_with_journey`."""
    return orders.select("conv_id", "conv_date", F.col("n").alias("n_sessions"))


def journey_length_profile(lengths: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per conversion date: exact count and maximum, approximate p50/p90/p99 lengths."""
    q = F.percentile_approx("n_sessions", [0.5, 0.9, 0.99], accuracy)
    return (
        lengths.groupBy("conv_date")
        .agg(
            F.count(F.lit(1)).alias("n_journeys"),
            F.max("n_sessions").alias("max_len"),
            q.alias("_q"),
        )
        .select(
            "conv_date",
            "n_journeys",
            F.col("max_len").cast("bigint").alias("max_len"),
            F.col("_q")[0].cast("bigint").alias("p50"),
            F.col("_q")[1].cast("bigint").alias("p90"),
            F.col("_q")[2].cast("bigint").alias("p99"),
        )
    )


def journey_json(detail: DataFrame) -> DataFrame:
    """Each documented journey row serialised as the scorer's JSON record."""
    rows = journey_rows(detail)
    record = F.to_json(
        F.struct(*[F.col(c) for c in JOURNEY_COLUMNS]), {"ignoreNullFields": "false"}
    )
    return rows.select("conversion_id", "session_id", record.alias("record"))
