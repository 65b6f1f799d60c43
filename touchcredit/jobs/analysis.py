"""Read-only jobs: each takes a session and the folder of raw tables and returns a DataFrame.

These are the building blocks of the daily run exposed one by one, so that a
team can inspect journeys, credit and report figures without writing anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchcredit.functions import kpis
from touchcredit.jobs.inputs import Inputs
from touchcredit.operators import (batching, channels, cleaning, journeys, quality, reporting,
                                  markov, planning, responses, scoring, timeline, traffic)
from touchcredit.plans import chunks
from touchcredit.sources import tables


# ---------------------------------------------------------------- sources


def source_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sessions exactly as stored, read with the declared schema."""
    sessions, _, _ = tables.source_scan(Inputs.of(spark, folder).raw)
    return sessions


def event_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    raw = Inputs.of(spark, folder).raw
    return cleaning.event_timestamps(raw.session_sources, raw.conversions)


def session_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.session_quarantine(Inputs.of(spark, folder).raw.session_sources)


def conversion_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.conversion_quarantine(Inputs.of(spark, folder).raw.conversions)


def cost_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.cost_quarantine(Inputs.of(spark, folder).raw.session_costs)


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    raw = Inputs.of(spark, folder).raw
    stored_report = tables.read_table(spark, folder, "channel_reporting")
    return quality.constraint_violations(
        {
            "session_sources": raw.session_sources,
            "conversions": raw.conversions,
            "session_costs": raw.session_costs,
            "attribution_customer_journey": raw.attribution,
            "channel_reporting": stored_report,
        }
    )


# ---------------------------------------------------------------- journeys


def session_conversion_pairs(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs.of(spark, folder)
    return journeys.session_conversion_pairs(i.sessions, i.conversions)


def pre_conversion_flag(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs.of(spark, folder)
    return journeys.pre_conversion_flag(i.sessions, i.conversions)


def converting_session_flag(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs.of(spark, folder)
    return journeys.converting_session_flag(i.sessions, i.conversions)


def sessions_in_range(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    i = Inputs.of(spark, folder)
    return journeys.sessions_in_range(i.sessions, start, end).select(
        "session_id", "user_id", "ts", "channel_name", "event_date"
    )


def customer_journeys(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    i = Inputs.of(spark, folder)
    return journeys.customer_journeys(i.sessions, i.conversions, start, end)


def customer_journeys_as_coded(spark: SparkSession, folder: str, start=None,
                               end=None) -> DataFrame:
    i = Inputs.of(spark, folder)
    return journeys.customer_journeys_as_coded(i.sessions, i.conversions, start, end)


def journey_rows(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs.of(spark, folder)
    return journeys.journey_json(journeys.journey_detail(i.sessions, i.conversions))


def channel_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored channel spelling with its canonical name."""
    return channels.channel_spellings(Inputs.of(spark, folder).sessions)


def conversion_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Which channel sequences lead to orders, with revenue and days from first contact."""
    i = Inputs.of(spark, folder)
    return channels.conversion_paths(i.sessions, i.conversions)


def unattributed_conversions(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs.of(spark, folder)
    return journeys.unattributed_conversions(i.sessions, i.conversions)


def affected_report_dates(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    i = Inputs.of(spark, folder)
    return journeys.affected_report_dates(
        journeys.journey_detail(i.sessions, i.conversions, start, end)
    )


def journey_length_profile(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs.of(spark, folder)
    return journeys.journey_length_profile(journeys.documented_lengths(i.sessions, i.conversions))


# ---------------------------------------------------------------- native credit


def _scored(i: Inputs, start=None, end=None, weights=scoring.DEFAULT_WEIGHTS) -> DataFrame:
    return scoring.score(journeys.journey_detail(i.sessions, i.conversions, start, end), weights)


def native_scores(spark: SparkSession, folder: str,
                  weights=scoring.DEFAULT_WEIGHTS) -> DataFrame:
    return scoring.native_scores(_scored(Inputs.of(spark, folder), weights=weights))


def native_attribution(spark: SparkSession, folder: str, start=None, end=None,
                       weights=scoring.DEFAULT_WEIGHTS) -> DataFrame:
    return scoring.native_attribution(_scored(Inputs.of(spark, folder), start, end, weights))


def report_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship report: spend, native credit, CPO and ROAS per channel and day."""
    i = Inputs.of(spark, folder)
    return report_kpis_from(i)


def report_kpis_from(i: Inputs, weights=scoring.DEFAULT_WEIGHTS) -> DataFrame:
    return kpis.with_kpis(_native_report(i, weights))


def _native_report(i: Inputs, weights=scoring.DEFAULT_WEIGHTS) -> DataFrame:
    """Native credit per channel and day, from running sums instead of journey rows."""
    return reporting.report_of_totals(timeline.native_credit(i.sessions, i.conversions, weights), i.sessions, i.costs)


def report_kpis_of(sessions_raw: DataFrame, conversions_raw: DataFrame, costs_raw: DataFrame,
                   weights=scoring.DEFAULT_WEIGHTS) -> DataFrame:
    """The flagship report over raw input DataFrames from any source (cleaned first)."""
    sessions = cleaning.clean_sessions(sessions_raw)
    conversions = cleaning.clean_conversions(conversions_raw)
    costs = cleaning.clean_costs(costs_raw)
    return kpis.with_kpis(reporting.report_of_totals(
        timeline.native_credit(sessions, conversions, weights), sessions, costs))


def channel_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel over the whole period: native-credit totals and shares of spend and revenue."""
    return reporting.channel_revenue_share(_native_report(Inputs.of(spark, folder)))


def markov_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue credited to channels by what would be lost without each."""
    i = Inputs.of(spark, folder)
    return markov.markov_attribution(i.sessions, i.conversions)


def touch_model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel: first-touch, last-touch and native credit over documented journeys."""
    return reporting.touch_model_comparison(_scored(Inputs.of(spark, folder)))


def redistributed_report(spark: SparkSession, folder: str, givers: list[str] | None = None) -> DataFrame:
    """The native report with the credit of channels nobody can buy moved to the rest of each journey."""
    i = Inputs.of(spark, folder)
    named = channels.with_canonical_names(i.sessions)
    scored = scoring.score(journeys.journey_detail(named, i.conversions))
    moved = planning.redistribute(scored, ["Direct"] if givers is None else givers)
    return kpis.with_kpis(reporting.channel_report(moved, named, i.costs))


def cohort_payback(spark: SparkSession, folder: str) -> DataFrame:
    """What the visitors first brought by each channel and week have cost and earned so far."""
    i = Inputs.of(spark, folder)
    return planning.cohort_payback(channels.with_canonical_names(i.sessions), i.conversions, i.costs)


def projected_report(spark: SparkSession, folder: str) -> DataFrame:
    """The native report with orders and revenue that recent sessions will still earn."""
    i = Inputs.of(spark, folder)
    return planning.projected_report(_native_report(i), _scored(i), i.conversions)


def fit_scorer_weights(spark: SparkSession, folder: str) -> DataFrame:
    """The weights with which native credit comes closest to stored credit."""
    i = Inputs.of(spark, folder)
    return planning.fit_scorer_weights(scoring.native_scores(_scored(i)), i.raw.attribution)


def report_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs.of(spark, folder)
    return reporting.report_reconciliation(_scored(i), i.conversions, i.sessions, i.costs, _native_report(i))


# ---------------------------------------------------------------- stored credit


def attribution_with_conversions(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs.of(spark, folder)
    return reporting.attribution_with_conversions(i.raw.attribution, i.conversions)


def attribution_with_sessions(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs.of(spark, folder)
    return reporting.attribution_with_sessions(i.raw.attribution, i.conversions, i.sessions)


def attribution_with_costs(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs.of(spark, folder)
    return reporting.attribution_with_costs(i.raw.attribution, i.conversions, i.sessions,
                                            i.costs)


def dropped_credit(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs.of(spark, folder)
    return reporting.dropped_credit(i.raw.attribution, i.conversions, i.sessions)


def channel_report(spark: SparkSession, folder: str) -> DataFrame:
    """Documented report from the stored attribution table."""
    i = Inputs.of(spark, folder)
    credit = reporting.attribution_with_sessions(i.raw.attribution, i.conversions, i.sessions)
    return reporting.channel_report(credit, i.sessions, i.costs)


def channel_report_as_coded(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs.of(spark, folder)
    return reporting.channel_report_as_coded(
        reporting.attribution_with_costs(i.raw.attribution, i.conversions, i.sessions, i.costs)
    )


def report_kpis_as_coded(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.with_kpis(channel_report_as_coded(spark, folder))


def unreported_channel_days(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs.of(spark, folder)
    with_costs = reporting.attribution_with_costs(i.raw.attribution, i.conversions, i.sessions,
                                                  i.costs)
    return reporting.unreported_channel_days(with_costs, i.raw.channel_reporting)


def attribution_sum_check(spark: SparkSession, folder: str) -> DataFrame:
    return quality.attribution_sum_check(Inputs.of(spark, folder).raw.attribution)


def cost_per_order(spark: SparkSession, folder: str) -> DataFrame:
    report = Inputs.of(spark, folder).raw.channel_reporting
    return report.select("channel_name", "date", kpis.cost_per_order().alias("CPO"))


def return_on_ad_spend(spark: SparkSession, folder: str) -> DataFrame:
    report = Inputs.of(spark, folder).raw.channel_reporting
    return report.select("channel_name", "date", kpis.return_on_ad_spend().alias("ROAS"))


def adhoc_sql(spark: SparkSession, folder: str, query: str | None = None,
              args: dict | None = None) -> DataFrame:
    """A caller's SQL over the five tables; by default, stored credit per channel and day."""
    query = query or STORED_CREDIT_BY_CHANNEL_DAY
    return tables.adhoc_sql(spark, Inputs.of(spark, folder).raw, query, args)


# Stored credit per channel and session date, with the number of credited sessions.
STORED_CREDIT_BY_CHANNEL_DAY = """
SELECT s.channel_name, s.event_date AS date,
       count(*) AS credited_rows, sum(a.ihc) AS ihc
FROM attribution_customer_journey a
JOIN session_sources s ON s.session_id = a.session_id
GROUP BY s.channel_name, s.event_date
"""


# ---------------------------------------------------------------- scorer replies


def score_rows(spark: SparkSession, folder: str) -> DataFrame:
    parsed = responses.parse_replies(Inputs.of(spark, folder).raw.scoring_responses)
    return responses.score_rows(parsed).drop("sent_at")


def scoring_status(spark: SparkSession, folder: str) -> DataFrame:
    parsed = responses.parse_replies(Inputs.of(spark, folder).raw.scoring_responses)
    return responses.scoring_status(parsed)


def scoring_errors(spark: SparkSession, folder: str) -> DataFrame:
    parsed = responses.parse_replies(Inputs.of(spark, folder).raw.scoring_responses)
    return responses.scoring_errors(parsed)


# ---------------------------------------------------------------- time and batches


def session_time_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return chunks.session_time_bounds(Inputs.of(spark, folder).sessions)


def time_chunks(spark: SparkSession, folder: str, hours: int = 12, start=None, end=None) -> DataFrame:
    bounds = chunks.session_time_bounds(Inputs.of(spark, folder).sessions)
    return chunks.time_chunks(chunks.bounds_within(bounds, start, end), hours)


def time_chunks_as_coded(spark: SparkSession, folder: str, hours: int = 12, start=None,
                         end=None) -> DataFrame:
    bounds = chunks.session_time_bounds(Inputs.of(spark, folder).sessions)
    return chunks.time_chunks_as_coded(chunks.bounds_within(bounds, start, end), hours)


def checkpoint_state(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs.of(spark, folder)
    return chunks.checkpoint_state(i.raw.run_checkpoints, i.sessions, i.conversions)


def journey_batches(spark: SparkSession, folder: str,
                    max_journeys: int = batching.DEFAULT_MAX_JOURNEYS,
                    max_sessions: int = batching.DEFAULT_MAX_SESSIONS) -> DataFrame:
    i = Inputs.of(spark, folder)
    return batching.pack_journeys(journeys.lengths_of_orders(i.orders), max_journeys, max_sessions)


def scoring_payloads(spark: SparkSession, folder: str,
                     max_journeys: int = batching.DEFAULT_MAX_JOURNEYS,
                     max_sessions: int = batching.DEFAULT_MAX_SESSIONS,
                     conv_type_id: str = batching.DEFAULT_CONV_TYPE,
                     redistribution_parameter: dict | None = None) -> DataFrame:
    i = Inputs.of(spark, folder)
    detail = journeys.detail_of_orders(traffic.with_partner(i.sessions, i.orders, "user_id"), i.orders)
    batches = batching.pack_journeys(journeys.lengths_of_orders(i.orders), max_journeys, max_sessions)
    return batching.scoring_payloads(detail, batches, conv_type_id, redistribution_parameter)

