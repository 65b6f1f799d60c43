"""Channel-day reporting from attribution credit.

The report grain is (channel_name, session date). Two definitions exist:

* :func:`channel_report` (documented): ``cost`` is the spend of every clean
  session of the channel-day counted once (NULL or missing cost is 0), ``ihc``
  the sum of credit landing on those sessions and ``ihc_revenue`` the sum of
  credit times the conversion's revenue.
* :func:`channel_report_as_coded`: the legacy report query over the credit
  rows that have a cost row: ``sum(cost)`` with NULL as 1, ``avg(ihc)`` and
  ``sum(cost * ihc)`` with NULL cost as 0, a session counting once per
  conversion.

Both aggregate with map-side combine down to a handful of rows per day, so the
only large shuffles are the key joins that attach sessions, conversions and
costs to credit rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.operators.traffic import with_partner

REPORT_COLUMNS = ("channel_name", "date", "cost", "ihc", "ihc_revenue")


def attribution_with_conversions(attribution: DataFrame, conversions: DataFrame) -> DataFrame:
    """Stored credit joined to its clean conversion (rows of unknown conversions drop)."""
    conv = conversions.select("conv_id", "user_id", "revenue", "conv_date")
    return attribution.select("conv_id", "session_id", "ihc").join(conv, "conv_id", "inner")


def attribution_with_sessions(attribution: DataFrame, conversions: DataFrame,
                              sessions: DataFrame) -> DataFrame:
    """Credit on a clean session of the converting user, with channel and session date."""
    s = with_partner(sessions.select("session_id", "user_id", "channel_name", "event_date"), attribution, "session_id")
    return attribution_with_conversions(attribution, conversions).join(
        s, ["session_id", "user_id"], "inner"
    ).select("conv_id", "session_id", "ihc", "user_id", "revenue", "conv_date",
             "channel_name", "event_date")


def attribution_with_costs(attribution: DataFrame, conversions: DataFrame,
                           sessions: DataFrame, costs: DataFrame) -> DataFrame:
    """Credit rows whose session has a clean cost row (the cost may be NULL)."""
    return attribution_with_sessions(attribution, conversions, sessions).join(
        costs.select("session_id", "cost"), "session_id", "inner"
    ).select("conv_id", "session_id", "ihc", "user_id", "revenue", "conv_date",
             "channel_name", "event_date", "cost")


def dropped_credit(attribution: DataFrame, conversions: DataFrame,
                   sessions: DataFrame) -> DataFrame:
    """Stored credit rows the report cannot use, with the first reason."""
    conv = conversions.select("conv_id", F.col("user_id").alias("conv_user"))
    sess = sessions.select("session_id", F.col("user_id").alias("session_user"))
    joined = (
        attribution.select("conv_id", "session_id", "ihc")
        .join(conv, "conv_id", "left")
        .join(sess, "session_id", "left")
    )
    reason = (
        F.when(F.col("conv_user").isNull(), F.lit("unknown_conversion"))
        .when(F.col("session_user").isNull(), F.lit("unknown_session"))
        .when(F.col("session_user") != F.col("conv_user"), F.lit("other_users_session"))
    )
    return joined.select("conv_id", "session_id", "ihc", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def session_spend(sessions: DataFrame, costs: DataFrame) -> DataFrame:
    """Per channel and session date: spend of all clean sessions, each once."""
    return (
        sessions.select("session_id", "channel_name", "event_date")
        .join(costs.select("session_id", "cost"), "session_id", "left")
        .groupBy("channel_name", "event_date")
        .agg(F.sum(F.coalesce(F.col("cost"), F.lit(0.0))).alias("cost"))
    )


def credit_by_channel_day(credit: DataFrame) -> DataFrame:
    """Per channel and session date: sum of credit and of credit times revenue.

    ``credit`` rows need ``channel_name``, ``event_date``, ``ihc`` and ``revenue``.
    """
    return credit.groupBy("channel_name", "event_date").agg(
        F.sum("ihc").alias("ihc"),
        F.sum(F.col("ihc") * F.col("revenue")).alias("ihc_revenue"),
    )


def channel_report(credit: DataFrame, sessions: DataFrame, costs: DataFrame) -> DataFrame:
    """Documented report: one row per channel-day with a clean session, no NULLs."""
    return report_of_totals(credit_by_channel_day(credit), sessions, costs)


def report_of_totals(attributed: DataFrame, sessions: DataFrame, costs: DataFrame) -> DataFrame:
    """The report from credit that is already summed per channel and session date."""
    spend = session_spend(sessions, costs)
    return spend.join(attributed, ["channel_name", "event_date"], "left").select(
        "channel_name",
        F.col("event_date").alias("date"),
        "cost",
        F.coalesce(F.col("ihc"), F.lit(0.0)).alias("ihc"),
        F.coalesce(F.col("ihc_revenue"), F.lit(0.0)).alias("ihc_revenue"),
    )


def channel_report_as_coded(with_costs: DataFrame) -> DataFrame:
    """The legacy report figures over credit rows with a cost row."""
    return with_costs.groupBy("channel_name", F.col("event_date").alias("date")).agg(
        F.sum(F.coalesce(F.col("cost"), F.lit(1.0))).alias("cost"),
        F.avg("ihc").alias("ihc"),
        F.sum(F.coalesce(F.col("cost"), F.lit(0.0)) * F.col("ihc")).alias("ihc_revenue"),
    )


def unreported_channel_days(with_costs: DataFrame, stored_report: DataFrame) -> DataFrame:
    """Channel-days of credit rows with no stored report row (text compared exactly)."""
    days = with_costs.select("channel_name", F.col("event_date").alias("date")).distinct()
    return days.join(stored_report.select("channel_name", "date"), ["channel_name", "date"],
                     "left_anti")


def report_reconciliation(scored: DataFrame, conversions: DataFrame, sessions: DataFrame,
                          costs: DataFrame, report: DataFrame) -> DataFrame:
    """Per day: spend in the inputs against reported cost, revenue against attributed revenue.

    ``scored`` holds native credit rows (``conv_id``, ``ihc``, ``revenue``);
    ``report`` is the native channel-day report.
    """
    spend = (
        sessions.select("session_id", "event_date")
        .join(costs.select("session_id", "cost"), "session_id", "left")
        .groupBy(F.col("event_date").alias("date"))
        .agg(F.sum(F.coalesce(F.col("cost"), F.lit(0.0))).alias("spend"))
    )
    reported = report.groupBy("date").agg(F.sum("cost").alias("reported_cost"))
    per_conv = scored.groupBy("conv_id").agg(
        F.sum(F.col("ihc") * F.col("revenue")).alias("attributed")
    )
    conv = conversions.select("conv_id", F.col("conv_date").alias("date"), "revenue").join(
        per_conv, "conv_id", "left"
    )
    has_journey = F.col("attributed").isNotNull()
    revenue = conv.groupBy("date").agg(
        F.sum(F.when(has_journey, F.col("revenue")).otherwise(0.0)).alias("revenue"),
        F.sum(F.coalesce(F.col("attributed"), F.lit(0.0))).alias("attributed_revenue"),
        F.sum(F.when(~has_journey, F.col("revenue")).otherwise(0.0)).alias("unattributed_revenue"),
    )
    out = spend.join(reported, "date", "full").join(revenue, "date", "full")
    zero = F.lit(0.0)
    return out.select(
        "date",
        F.coalesce("spend", zero).alias("spend"),
        F.coalesce("reported_cost", zero).alias("reported_cost"),
        F.coalesce("revenue", zero).alias("revenue"),
        F.coalesce("attributed_revenue", zero).alias("attributed_revenue"),
        F.coalesce("unattributed_revenue", zero).alias("unattributed_revenue"),
    )


def insert_new_channel_days(new_rows: DataFrame, stored_report: DataFrame) -> DataFrame:
    """Rows of ``new_rows`` whose (channel_name, date) is not stored yet: first write wins."""
    return new_rows.join(stored_report.select("channel_name", "date"),
                         ["channel_name", "date"], "left_anti").select(*REPORT_COLUMNS)


def touch_model_comparison(scored: DataFrame) -> DataFrame:
    """Per channel: orders and revenue credited by first touch, last touch and the native model.

    ``scored`` holds native journey rows (``initializer``, ``conversion``, ``ihc``,
    ``revenue``). Comparing single-touch baselines with the multi-touch credit
    shows which channels open journeys and which close them.
    """
    first = F.col("initializer")
    last = F.col("conversion").cast("double")
    return scored.groupBy("channel_name").agg(
        F.count_distinct("conv_id").alias("journeys"),
        F.sum(first).alias("first_touch_orders"),
        F.sum(last).alias("last_touch_orders"),
        F.sum("ihc").alias("ihc_orders"),
        F.sum(first * F.col("revenue")).alias("first_touch_revenue"),
        F.sum(last * F.col("revenue")).alias("last_touch_revenue"),
        F.sum(F.col("ihc") * F.col("revenue")).alias("ihc_revenue"),
    )


def channel_revenue_share(report: DataFrame) -> DataFrame:
    """Per channel over all report dates: totals, CPO, ROAS and shares of spend and revenue.

    ``report`` holds channel-day rows. The grand totals are one-row scalar
    subqueries, so the shares need no window over the whole table.
    """
    per_channel = report.groupBy("channel_name").agg(
        F.sum("cost").alias("cost"), F.sum("ihc").alias("ihc"),
        F.sum("ihc_revenue").alias("ihc_revenue"))
    total_cost = report.select(F.sum("cost")).scalar()
    total_revenue = report.select(F.sum("ihc_revenue")).scalar()

    def share(part, whole):
        return F.when(whole != 0, part / whole)

    return per_channel.select(
        "channel_name", "cost", "ihc", "ihc_revenue",
        F.when(F.col("ihc") != 0, F.col("cost") / F.col("ihc")).alias("CPO"),
        F.when(F.col("cost") != 0, F.col("ihc_revenue") / F.col("cost")).alias("ROAS"),
        share(F.col("cost"), total_cost).alias("spend_share"),
        share(F.col("ihc_revenue"), total_revenue).alias("revenue_share"),
    )

