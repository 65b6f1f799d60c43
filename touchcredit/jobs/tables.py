"""Jobs that write tables: ingestion, store steps, exports and whole runs.

Each job works on a fresh table store below the cluster's shared folder
(``spark.checkpoint.dir``), starting from the current tables of the input
folder, so a job never writes into the folder it reads. It returns the table
it changed, read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.jobs.inputs import Inputs
from touchcredit.operators import batching, journeys, remote, reporting, scoring, traffic
from touchcredit.plans import runs
from touchcredit.session import run_folder
from touchcredit.sinks import steps
from touchcredit.sinks.store import (ATTRIBUTION, REPORT, RUNS, TableStore, attribution_rows,
                                     report_rows, seed_attribution)


def open_store(spark: SparkSession, name: str, i: Inputs, tables=(ATTRIBUTION, REPORT, RUNS)
               ) -> TableStore:
    """A new store holding copies of the input folder's attribution, report and run tables."""
    store = TableStore(spark, run_folder(spark, name))
    if ATTRIBUTION in tables:
        seed_attribution(store, i.raw.attribution, i.conversions)
    if REPORT in tables:
        store.overwrite(REPORT, i.raw.channel_reporting)
    if RUNS in tables:
        store.overwrite(RUNS, i.raw.run_checkpoints)
    return store


# ---------------------------------------------------------------- ingestion


def ingest_session_sources(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs.of(spark, folder)
    return runs.ingest_table(i.raw.session_sources, "sessions", run_folder(spark, "ingest"))


def ingest_conversions(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs.of(spark, folder)
    return runs.ingest_table(i.raw.conversions, "conversions", run_folder(spark, "ingest"))


def ingest_session_costs(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs.of(spark, folder)
    return runs.ingest_table(i.raw.session_costs, "costs", run_folder(spark, "ingest"))


# ---------------------------------------------------------------- output tables


def create_output_tables(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs.of(spark, folder)
    store = open_store(spark, "tables", i, (ATTRIBUTION, REPORT))
    return steps.create_output_tables(spark, store)


def attribution_append(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs.of(spark, folder)
    store = open_store(spark, "append", i, (ATTRIBUTION,))
    steps.append_reply_scores(store, i.raw.scoring_responses, i.conversions)
    return attribution_rows(store)


def attribution_replace(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs.of(spark, folder)
    store = open_store(spark, "replace", i, (ATTRIBUTION,))
    try:
        steps.replace_with_latest_reply(store, i.raw.scoring_responses, i.conversions)
    except steps.NoUsableReply:
        pass
    return attribution_rows(store)


def load_scoring_responses(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs.of(spark, folder)
    store = open_store(spark, "load", i, (ATTRIBUTION,))
    steps.load_reply_scores(store, i.raw.scoring_responses, i.conversions)
    return attribution_rows(store)


def upsert_dates(store: TableStore, i: Inputs, start_date: str | None = None,
                 end_date: str | None = None, weights=scoring.DEFAULT_WEIGHTS) -> None:
    """Credit clean conversions dated ``start_date..end_date`` natively, replacing whole dates."""
    cond = F.lit(True)
    if start_date is not None:
        cond = cond & (F.col("conv_date") >= start_date)
    if end_date is not None:
        cond = cond & (F.col("conv_date") <= end_date)
    dated = i.conversions.where(cond)
    detail = journeys.journey_detail(i.sessions, dated)
    credit = store.staged(scoring.native_attribution(scoring.score(detail, weights)), "credit")
    replaced = [r.conv_date for r in dated.select("conv_date").distinct().collect()]
    steps.upsert_native_credit(store, credit, i.conversions, replaced)


def attribution_upsert(spark: SparkSession, folder: str, start_date: str | None = None,
                       end_date: str | None = None,
                       weights=scoring.DEFAULT_WEIGHTS) -> DataFrame:
    """Natively credit the conversions of a date range, replacing those whole dates."""
    i = Inputs.of(spark, folder)
    store = open_store(spark, "upsert", i, (ATTRIBUTION,))
    upsert_dates(store, i, start_date, end_date, weights)
    return attribution_rows(store)


# ---------------------------------------------------------------- report


def report_insert(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs.of(spark, folder)
    store = open_store(spark, "insert", i, (REPORT,))
    computed = reporting.channel_report_as_coded(
        reporting.attribution_with_costs(i.raw.attribution, i.conversions, i.sessions, i.costs))
    steps.insert_report_rows(store, computed)
    return report_rows(store)


def report_refresh(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs.of(spark, folder)
    store = open_store(spark, "refresh", i, (REPORT,))
    credit = reporting.attribution_with_sessions(i.raw.attribution, i.conversions, i.sessions)
    steps.refresh_report_dates(store, reporting.channel_report(credit, i.sessions, i.costs))
    return report_rows(store)


def report_csv(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs.of(spark, folder)
    path = f"{run_folder(spark, 'export')}/channel_reporting.csv"
    steps.export_csv(i.raw.channel_reporting, path)
    return steps.read_export(spark, path)


def report_snapshot(spark: SparkSession, folder: str, prefix: str | None = None,
                    stamp: dt.datetime | None = None) -> DataFrame:
    i = Inputs.of(spark, folder)
    prefix = prefix or run_folder(spark, "snapshots")
    stamp = stamp or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    path = steps.publish_snapshot(i.raw.channel_reporting, prefix, stamp)
    return steps.read_export(spark, path)


# ---------------------------------------------------------------- runs


def attribution_run(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Whole documented run from empty output tables; returns the exported report."""
    i = Inputs.of(spark, folder)
    root = run_folder(spark, "run")
    store = TableStore(spark, f"{root}/tables")
    return runs.attribution_run(i.raw, store, start, end,
                                snapshot_prefix=f"{root}/snapshots")


def incremental_run(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs.of(spark, folder)
    store = open_store(spark, "increment", i)
    return runs.incremental_run(i.raw, store)


def backlog_catch_up(spark: SparkSession, folder: str, max_chunks: int | None = None
                     ) -> DataFrame:
    i = Inputs.of(spark, folder)
    store = open_store(spark, "backlog", i)
    return runs.backlog_catch_up(i.raw, store, max_chunks=max_chunks)


def next_chunk_journeys(spark: SparkSession, folder: str) -> DataFrame:
    i = Inputs.of(spark, folder)
    return runs.next_chunk_journeys(i.raw.run_checkpoints, i.sessions, i.conversions)


def late_session_recredit(spark: SparkSession, folder: str) -> DataFrame:
    """Stored credit, mended where late or corrected sessions changed a journey."""
    i = Inputs.of(spark, folder)
    return runs.late_session_recredit(i.raw, open_store(spark, "recredit", i))


# ---------------------------------------------------------------- external scoring


def remote_scores(spark: SparkSession, folder: str, service=None, concurrency: int = 8) -> DataFrame:
    """The scorer's raw reply to each documented journey, with the tries it took.

    Without a ``service``, the folder's recorded replies answer.
    """
    i = Inputs.of(spark, folder)
    store = TableStore(spark, run_folder(spark, "remote-scores"))
    detail = journeys.detail_of_orders(traffic.with_partner(i.sessions, i.orders, "user_id"), i.orders)
    batches = batching.pack_journeys(journeys.lengths_of_orders(i.orders), max_journeys=1)
    payloads = batching.scoring_payloads(detail, batches)
    return runs.ask_scorer(store, payloads, service or remote.Recordings(i.raw.scorer_recordings), concurrency)


def remote_scoring_run(spark: SparkSession, folder: str) -> DataFrame:
    """Stored credit after scoring all documented journeys by recorded replies."""
    i = Inputs.of(spark, folder)
    store = open_store(spark, "remote", i, (ATTRIBUTION,))
    return runs.remote_scoring_run(i.raw, store, remote.Recordings(i.raw.scorer_recordings), max_journeys=1)


def daily_run_as_coded(spark: SparkSession, folder: str) -> DataFrame:
    """The legacy daily job over recorded replies; returns the exported report."""
    i = Inputs.of(spark, folder)
    store = open_store(spark, "daily", i)
    return runs.daily_run_as_coded(i.raw, store, remote.Recordings(i.raw.scorer_recordings), max_journeys=1,
                                   snapshot_prefix=f"{store.root}/snapshots")
