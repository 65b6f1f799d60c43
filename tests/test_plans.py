"""Physical plans: the native path stays in the JVM, filters reach the scan, hot users are split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conftest import data_dir
from touchcredit.jobs import analysis
from touchcredit.jobs.inputs import Inputs, materialize
from touchcredit.operators import journeys, reporting, scoring
from touchcredit.plans import runs
from touchcredit.plans.intake import CleanTables
from touchcredit.session import run_folder


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_native_report_runs_without_python(spark):
    i = Inputs(spark, data_dir("sf0.001"), keep_lineage=True)
    report = analysis.report_kpis_from(i)
    plan = _plan(report)
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_hot_user_list_is_broadcast_and_journeys_join_on_the_salt(spark):
    i = Inputs(spark, data_dir("sf0.001"), keep_lineage=True)
    plan = _plan(journeys.customer_journeys(i.sessions, i.conversions))
    assert "BroadcastExchange" in plan
    assert "salt" in plan


def test_date_filter_reaches_the_partitioned_scan(spark):
    i = Inputs(spark, data_dir("sf0.001"), keep_lineage=True)
    folder = run_folder(spark, "plan-check")
    clean = materialize(i.sessions, f"{folder}/clean_sessions", ("event_date",))
    picked = journeys.sessions_in_range(clean, "2023-09-05 00:00:00", "2023-09-06 12:00:00")
    plan = _plan(picked)
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert picked.count() == i.sessions.where(
        "ts between '2023-09-05 00:00:00' and '2023-09-06 12:00:00'").count()


def test_report_scans_only_needed_columns(spark):
    i = Inputs(spark, data_dir("sf0.001"))
    credit = reporting.attribution_with_sessions(i.raw.attribution, i.conversions, i.sessions)
    report = reporting.channel_report(credit, i.sessions, i.costs)
    plan = _plan(report)
    assert "ReadSchema: struct<session_id:string,user_id:string,event_date:string,channel_name:string>" in plan
    assert scoring.DEFAULT_WEIGHTS == (1.0, 1.0, 1.0)


def test_requests_are_packed_without_reading_the_timeline_again(spark):
    for job in (analysis.journey_batches, analysis.scoring_payloads):
        plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
        windows = [line for line in plan.splitlines() if "Window [" in line]
        assert windows and not any("user_id" in line for line in windows)


def _one_order(spark) -> tuple[CleanTables, DataFrame]:
    """Clean tables made up for the test, with two sessions on two days and one order, and its credit."""
    folder = run_folder(spark, "one-order")
    stored = lambda name, query: materialize(spark.sql(query), f"{folder}/{name}")
    sessions = stored("sessions", """
        SELECT session_id, 'u' user_id, event_date, '10:00:00' event_time, 'Ads' channel_name, 0 holder_engagement,
               0 closer_engagement, 0 impression_interaction, to_timestamp_ntz(event_date || ' 10:00:00') ts
        FROM VALUES ('s1', '2023-09-01'), ('s2', '2023-09-02') AS t(session_id, event_date)""")
    conversions = stored("conversions", """
        SELECT 'c' conv_id, 'u' user_id, '2023-09-03' conv_date, '10:00:00' conv_time, 8.0D revenue,
               TIMESTAMP_NTZ'2023-09-03 10:00:00' ts""")
    costs = stored("costs", "SELECT * FROM VALUES ('s1', 2.0D), ('s2', 3.0D) AS t(session_id, cost)")
    return CleanTables(sessions, conversions, costs), stored("credit", "SELECT 'c' conv_id, 's1' session_id, 1.0D ihc")


def test_sessions_of_the_days_to_report_are_chosen_without_a_shuffle(spark):
    clean, credit = _one_order(spark)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if every table were large
    try:
        days = clean.sessions.where("session_id = 's1'").select(F.col("event_date").alias("date"))
        report = runs._report_for_dates(credit, clean, days)
        plan = _plan(report)
        rows = report.collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin [event_date" not in plan and "unhex(session_id" in plan
    assert rows == [("Ads", "2023-09-01", 2.0, 1.0, 8.0)]


def test_costs_of_a_backlog_are_joined_on_short_identifiers(spark):
    clean, credit = _one_order(spark)
    scored = scoring.score(journeys.journey_detail(clean.sessions, clean.conversions)).withColumn("chunk_id", F.lit(0))
    targets = scored.select("chunk_id", "event_date").distinct()
    report = runs._reports_after_chunks(clean, credit.limit(0), scored, targets)
    assert "unhex(session_id" in _plan(report)
    assert sorted((r.date, r.cost) for r in report.collect()) == [("2023-09-01", 2.0), ("2023-09-02", 3.0)]
