"""Whole runs of the attribution job: one range, the next increment, or a backlog.

A run cleans its inputs, writes the clean tables once and reads them back (so
the later steps neither recompute the cleaning nor depend on the raw files'
lineage), builds documented journeys, credits them natively, stores the credit,
refreshes the report dates the credit touches, records its checkpoint and exports
the report. Credit, report and checkpoint are published together: a run that stops
at any point leaves all tables as they were and is simply run again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchcredit import schemas
from touchcredit.functions.timestamps import ntz
from touchcredit.operators import batching, cleaning, journeys, remote, reporting, responses, scoring
from touchcredit.operators.timeline import timeline
from touchcredit.operators.traffic import packed, with_partner
from touchcredit.plans import chunks as chunking
from touchcredit.plans.intake import CleanTables, take_in
from touchcredit.sinks import steps
from touchcredit.sinks.store import (ATTRIBUTION, REPLIES, REPORT, RUNS, UNSCORED, TableStore, attribution_rows,
                                     by_partition, report_rows)
from touchcredit.sources.tables import RawTables

CLEAN_LAYOUT = {
    "clean_sessions": ("event_date",),
    "clean_conversions": ("conv_date",),
    "clean_costs": (),
}


CHECKS = {
    "sessions": (cleaning.check_sessions, cleaning.SESSION_COLUMNS, True),
    "conversions": (cleaning.check_conversions, cleaning.CONVERSION_COLUMNS, True),
    "costs": (cleaning.check_costs, cleaning.COST_COLUMNS, False),
}


def ingest_table(raw_df: DataFrame, kind: str, root: str) -> DataFrame:
    """Validate one raw table, write its clean and quarantined rows below ``root``.

    The checked rows are written once and both outputs are cut from that copy,
    so the validation shuffle runs a single time. The clean table is
    partitioned by its date column, so later date filters prune files. Returns
    the clean table read back.
    """
    spark = raw_df.sparkSession
    check, columns, has_ts = CHECKS[kind]
    folder = f"{root}/checked_{kind}"
    check(raw_df).write.mode("overwrite").option("compression", "zstd").parquet(folder)
    back = spark.read.parquet(folder)
    back.where(F.col("reason").isNotNull()).select(*columns, "reason", "n_copies") \
        .write.mode("overwrite").parquet(f"{root}/quarantine_{kind}")
    keep = [*columns, "ts"] if has_ts else list(columns)
    clean_name = f"clean_{kind}"
    clean = back.where(F.col("reason").isNull()).select(*keep)
    parts = CLEAN_LAYOUT[clean_name]
    w = (by_partition(clean, *parts) if parts else clean).write.mode("overwrite").option("compression", "zstd")
    (w.partitionBy(*parts) if parts else w).parquet(f"{root}/{clean_name}")
    # The schema is given on read so date partition values stay text.
    return spark.read.schema(clean.schema).parquet(f"{root}/{clean_name}").select(*keep)


def ingest(raw: RawTables, root: str) -> CleanTables:
    """Validate all three raw inputs (see :func:`ingest_table`)."""
    return CleanTables(
        ingest_table(raw.session_sources, "sessions", root),
        ingest_table(raw.conversions, "conversions", root),
        ingest_table(raw.session_costs, "costs", root),
    )


def _scored(clean: CleanTables, conversions: DataFrame, weights) -> DataFrame:
    return scoring.score(journeys.journey_detail(clean.sessions, conversions), weights)


def _report_for_dates(stored: DataFrame, clean: CleanTables, dates: DataFrame | None) -> DataFrame:
    """Documented report rows over the credit ``stored``, for ``dates`` (all when None)."""
    sessions = clean.sessions
    if dates is not None:
        # There are only so many days, but Spark can't know that and would shuffle all sessions by their day.
        days = F.broadcast(dates.select(F.col("date").alias("event_date")).distinct())
        sessions = sessions.join(days, "event_date", "left_semi")
    credit = reporting.attribution_with_sessions(stored, clean.conversions, sessions)
    return reporting.channel_report(credit, *_short_ids(sessions, clean.costs))


def _short_ids(sessions: DataFrame, costs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both tables with ``session_id`` as bytes: their join shuffles every row of them."""
    return packed(sessions, "session_id"), packed(costs, "session_id")


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def attribution_run(raw: RawTables, store: TableStore, start=None, end=None,
                    weights=scoring.DEFAULT_WEIGHTS, export_path: str | None = None,
                    snapshot_prefix: str | None = None, stamp: dt.datetime | None = None
                    ) -> DataFrame:
    """Credit the conversions of ``[start, end)`` and rebuild, export and publish the report.

    Returns the exported report read back (with CPO and ROAS).
    """
    for name in (ATTRIBUTION, REPORT):
        store.create(name)
    clean = ingest(raw, f"{store.root}/clean")
    in_range = clean.conversions.where(journeys.in_range("ts", start, end))
    credit = scoring.native_attribution(_scored(clean, in_range, weights))
    staged_credit = store.staged(credit, "credit")
    with store.together():
        steps.add_credit(store, staged_credit, clean.conversions, in_range.select("conv_id"))
        steps.refresh_report_dates(store, _report_for_dates(attribution_rows(store), clean, None))
    report = report_rows(store)
    export_path = export_path or f"{store.root}/export/channel_reporting.csv"
    steps.export_csv(report, export_path)
    if snapshot_prefix:
        steps.publish_snapshot(report, snapshot_prefix, stamp or _now())
    return steps.read_export(raw.spark, export_path)


def _next_run_id(store: TableStore) -> int:
    return int(store.read(RUNS).agg(F.coalesce(F.max("run_id"), F.lit(0)) + 1).first()[0])


def _record_run(store: TableStore, mark: dt.datetime, scheduled_for: dt.datetime | None = None,
                run_id: int | None = None) -> None:
    """Append a successful run with its checkpoint (six fractional digits)."""
    spark = store.spark
    run_id = run_id if run_id is not None else _next_run_id(store)
    now = _now()
    row = [(run_id, scheduled_for or now, now, "success", mark.strftime("%Y-%m-%d %H:%M:%S.%f"))]
    store.append(RUNS, spark.createDataFrame(row, schemas.RUN_CHECKPOINTS))


def _mark(store: TableStore, clean: CleanTables) -> dt.datetime | None:
    return chunking.resume_mark(store.read(RUNS), clean.sessions, clean.conversions).first()[0]


def _credit_window(store: TableStore, clean: CleanTables, scored: DataFrame,
                   credited: DataFrame, new_session_dates: DataFrame | None) -> None:
    """Store the credit of ``credited`` conversions and refresh the report dates it touches, both or neither."""
    dates = scored.select(F.col("event_date").alias("date"))
    if new_session_dates is not None:
        dates = dates.unionByName(new_session_dates)
    with store.together():
        steps.add_credit(store, scoring.native_attribution(scored), clean.conversions, credited)
        steps.refresh_report_dates(store, _report_for_dates(attribution_rows(store), clean, dates.distinct()))


def incremental_run(raw: RawTables, store: TableStore, weights=scoring.DEFAULT_WEIGHTS
                    ) -> DataFrame:
    """Credit every clean conversion at or after the last mark; returns the rows it stores.

    Only raw files that the store has not taken in before are read and cleaned.
    Journeys keep their full history (they are not cut at the mark). Report
    dates touched by those journeys, and dates of sessions after the mark, are
    recomputed. The new mark is the latest clean activity, but never before the old
    mark. Clean rows, credit, report and mark are published together.
    """
    with store.together():
        for name in (ATTRIBUTION, REPORT, RUNS):
            store.create(name)
        clean = take_in(raw, store)
        mark = _mark(store, clean)
        bounds = chunking.activity_bounds(clean.sessions, clean.conversions).first()
        if mark is None or bounds.end_ts is None:
            return store.spark.createDataFrame([], schemas.ATTRIBUTION)
        pending = clean.conversions.where(F.col("ts") >= ntz(mark))
        scored = store.staged(_scored(clean, pending, weights), "scored")
        new_dates = clean.sessions.where(F.col("ts") >= ntz(mark)).select(
            F.col("event_date").alias("date"))
        _credit_window(store, clean, scored, pending.select("conv_id"), new_dates)
        _record_run(store, max(mark, bounds.end_ts))
    return scoring.native_attribution(scored)


def stale_conversions(sessions: DataFrame, conversions: DataFrame, attribution: DataFrame) -> DataFrame:
    """``conv_id`` of conversions whose stored sessions are not exactly those of their journey.

    Both sets are compared by their size and two digests that don't depend on the
    order, so neither is built.
    """
    digests = {"a": F.xxhash64("session_id"), "b": F.xxhash64("session_id", F.lit("b"))}
    of_session = lambda d: F.when(F.col("is_session") == 1, d)
    rows = timeline(with_partner(sessions, conversions, "user_id"), conversions).running(
        n=("sum", "is_session"), **{k: ("xor", of_session(d)) for k, d in digests.items()}).rows
    true = rows.where("order IS NOT NULL").select("order.conv_id", "n", *digests)
    stored = attribution.groupBy("conv_id").agg(
        F.count(F.lit(1)).alias("_n"), *(F.bit_xor(d).alias(f"_{k}") for k, d in digests.items()))
    same = [F.col(c) == F.coalesce(f"_{c}", F.lit(0)) for c in ("n", *digests)]
    return true.join(stored, "conv_id", "left").where(~(same[0] & same[1] & same[2])).select("conv_id")


def late_session_recredit(raw: RawTables, store: TableStore, weights=scoring.DEFAULT_WEIGHTS) -> DataFrame:
    """Credit conversions before the mark afresh where late or corrected sessions changed their journey.

    Report dates on which credit changed are recomputed; the mark stays. Returns the
    attribution table afterwards. A second run finds nothing to do.
    """
    with store.together():
        for name in (ATTRIBUTION, REPORT, RUNS):
            store.create(name)
        clean = take_in(raw, store)
        mark = _mark(store, clean)
        if mark is None:
            return attribution_rows(store)
        done = clean.conversions.where(F.col("ts") < ntz(mark))
        stale = store.staged(stale_conversions(clean.sessions, done, attribution_rows(store)), "stale")
        if not stale.isEmpty():
            of_stale = clean.conversions.join(stale, "conv_id", "left_semi")
            credit = store.staged(scoring.native_attribution(_scored(clean, of_stale, weights)), "credit")
            before = attribution_rows(store).join(stale, "conv_id", "left_semi")
            changed = before.exceptAll(credit).unionByName(credit.exceptAll(before)).select("session_id").distinct()
            dates = with_partner(clean.sessions, changed, "session_id").join(changed, "session_id", "left_semi").select(F.col("event_date").alias("date"))
            steps.add_credit(store, credit, clean.conversions, stale)
            steps.refresh_report_dates(store, _report_for_dates(attribution_rows(store), clean, dates))
    return attribution_rows(store)


def _reports_after_chunks(clean: CleanTables, base: DataFrame, scored: DataFrame,
                          targets: DataFrame) -> DataFrame:
    """Report rows of every (chunk, date) a chunk refreshes, as they are after that chunk.

    After chunk ``k`` a date's credit is the credit kept from before the backlog
    plus that of chunks ``0..k``. Credit is first summed per (chunk, channel,
    date), a table of channel-days times chunks, so the per-target sums over
    earlier chunks run on small inputs. A chunk's credit only lands on dates that it
    refreshes. Returns report rows with ``chunk_id``.
    """
    base_credit = reporting.credit_by_channel_day(
        reporting.attribution_with_sessions(base, clean.conversions, clean.sessions))
    per_chunk = scored.groupBy("chunk_id", "channel_name", "event_date").agg(
        F.sum("ihc").alias("c_ihc"), F.sum(F.col("ihc") * F.col("revenue")).alias("c_rev"))
    spend = reporting.session_spend(*_short_ids(clean.sessions, clean.costs))
    key = ["channel_name", "event_date"]
    rows = targets.join(spend, "event_date").join(base_credit, key, "left").join(per_chunk, ["chunk_id", *key], "left")
    so_far = Window.partitionBy(*key).orderBy("chunk_id").rowsBetween(Window.unboundedPreceding, 0)
    total = lambda base, new: (F.coalesce(base, F.lit(0.0)) + F.coalesce(F.sum(new).over(so_far), F.lit(0.0))).alias(base)
    return rows.select("chunk_id", "channel_name", F.col("event_date").alias("date"), "cost",
                       total("ihc", "c_ihc"), total("ihc_revenue", "c_rev"))


def backlog_catch_up(raw: RawTables, store: TableStore, hours: int = 12,
                     max_chunks: int | None = None, weights=scoring.DEFAULT_WEIGHTS
                     ) -> DataFrame:
    """Work through the pending chunks after the mark in time order, one chunk at a time.

    The chunk grid is fixed when the run starts (``time_chunks`` from the mark to
    the latest clean activity). All distributed work is done up front in a few
    jobs: journeys of every pending conversion are built, scored, checked and
    staged with their chunk, and the report dates each chunk touches are
    listed, and the rows of all chunks are written. Stored credit of the pending
    conversions is then removed, and each chunk in order publishes its credit, its
    report dates and its end as the new mark, all together. After a stop, a rerun
    starts from the last published mark. Returns one row per processed chunk.
    """
    for name in (ATTRIBUTION, REPORT, RUNS):
        store.create(name)
    spark = raw.spark
    clean = ingest(raw, f"{store.root}/clean")
    mark = _mark(store, clean)
    bounds = chunking.activity_bounds(clean.sessions, clean.conversions).first()
    schema = ("chunk_id int, start_ts timestamp_ntz, end_ts timestamp_ntz, conversions bigint, "
              "rows bigint")
    if mark is None or bounds.end_ts is None or bounds.end_ts < mark:
        return spark.createDataFrame([], schema)
    grid_rows = chunking.time_chunks(chunking.span(spark, mark, bounds.end_ts), hours).collect()
    if max_chunks is not None:
        grid_rows = grid_rows[:max_chunks]
    if not grid_rows:
        return spark.createDataFrame([], schema)
    chunks = chunking.time_chunks(chunking.span(spark, mark, bounds.end_ts), hours).count()
    last = grid_rows[-1].chunk_id

    def in_chunks(df: DataFrame) -> DataFrame:
        numbered = df.where(F.col("ts") >= ntz(mark)).withColumn(
            "chunk_id", chunking.chunk_number(mark, bounds.end_ts, chunks))
        return numbered.where(F.col("chunk_id") <= last)

    pending = in_chunks(clean.conversions)
    credited_ids = pending.select("conv_id", "chunk_id")
    scored = store.staged(
        _scored(clean, pending, weights).join(credited_ids, "conv_id"), "scored")
    credit = scored.select("conv_id", "session_id", "ihc", "conv_date", "chunk_id")
    quality_check = scoring.native_attribution(scored)
    steps.quality.assert_credit_sums(quality_check)

    old = attribution_rows(store).join(credited_ids, "conv_id")
    sessions = with_partner(clean.sessions.select("session_id", "event_date"), old, "session_id")
    old_days = old.join(sessions, "session_id")
    new_days = in_chunks(clean.sessions)
    targets = (scored.select("chunk_id", "event_date")
               .unionByName(old_days.select("chunk_id", "event_date"))
               .unionByName(new_days.select("chunk_id", "event_date"))
               .distinct())
    base = attribution_rows(store).join(credited_ids, "conv_id", "left_anti")
    reports = store.write_pieces(REPORT, _reports_after_chunks(clean, base, scored, targets), "chunk_id")
    credits = store.write_pieces(ATTRIBUTION, credit, "chunk_id")
    store.check(ATTRIBUTION, [f for folders in credits.values() for f in folders])
    counts = {r.chunk_id: (r.n_conv, r.n_rows) for r in credit.groupBy("chunk_id").agg(
        F.count_distinct("conv_id").alias("n_conv"), F.count(F.lit(1)).alias("n_rows")).collect()}

    no_rows = credit.where(F.lit(False)).select("conv_id", "session_id", "ihc")
    steps.add_credit(store, no_rows, clean.conversions, credited_ids.select("conv_id"))
    run_id = _next_run_id(store)
    done = []
    for c in grid_rows:
        with store.together():
            store.add_folders(ATTRIBUTION, credits.get(str(c.chunk_id), []))
            store.put_folders(REPORT, reports.get(str(c.chunk_id), []))
            _record_run(store, c.end_ts, run_id=run_id)
        run_id += 1
        n_conv, n_rows = counts.get(c.chunk_id, (0, 0))
        done.append((c.chunk_id, c.start_ts, c.end_ts, n_conv, n_rows))
    return spark.createDataFrame(done, schema)


def next_chunk_journeys(runs: DataFrame, clean_sessions: DataFrame, clean_conversions: DataFrame,
                        hours: int = 12) -> DataFrame:
    """As coded: journeys of the earliest closed chunk after the mark (empty when none)."""
    mark = chunking.resume_mark(runs, clean_sessions, clean_conversions).first()[0]
    end = chunking.session_time_bounds(clean_sessions).first().end_ts
    grid = [] if mark is None or end is None else \
        chunking.time_chunks_as_coded(chunking.span(clean_sessions.sparkSession, mark, end),
                                      hours).where("chunk_id = 0").collect()
    if not grid:
        return journeys.customer_journeys_as_coded(clean_sessions, clean_conversions).where(
            F.lit(False))
    return journeys.customer_journeys_as_coded(clean_sessions, clean_conversions,
                                               grid[0].start_ts, grid[0].end_ts)


def scoring_ledger(store: TableStore) -> remote.Ledger:
    return remote.Ledger(store.spark, f"{store.root}/scoring_ledger")


def ask_scorer(store: TableStore, payloads: DataFrame, service, concurrency: int) -> DataFrame:
    """The last raw reply to each request body, with ``attempts`` and ``answered``.

    The bodies are staged first, so a retried task sends exactly the body that
    was built; what the store's ledger has an answer for is not sent again.
    """
    return store.staged(scoring_ledger(store).ask(store.staged(payloads, "payloads"), service, concurrency), "replies")


def _keep_replies(store: TableStore, replies: DataFrame) -> DataFrame:
    """Store every reply, and list the requests that no usable reply came for."""
    got = replies.where("attempts IS NOT NULL").select(*store.schema(REPLIES).fieldNames())
    store.create(REPLIES)
    store.append(REPLIES, got.join(store.read(REPLIES).select("batch_id", "sent_at"), ["batch_id", "sent_at"], "left_anti"))
    status = responses.scoring_status(responses.parse_replies(got))
    unusable = replies.join(status, "batch_id", "left").where("outcome = 'failed' OR outcome IS NULL")
    store.overwrite(UNSCORED, unusable.select(*store.schema(UNSCORED).fieldNames()))
    return got


def remote_scoring_run(raw: RawTables, store: TableStore, service,
                       max_journeys: int = batching.DEFAULT_MAX_JOURNEYS,
                       max_sessions: int = batching.DEFAULT_MAX_SESSIONS,
                       conv_type_id: str = batching.DEFAULT_CONV_TYPE,
                       concurrency: int = 8, start=None, end=None) -> DataFrame:
    """Score documented journeys with the external service and store its usable credit.

    Journeys are packed into requests under the service limits, every raw reply
    is kept, and usable scores replace the stored credit of their conversions.
    Requests without a usable reply are listed in ``unscored_requests``; a later
    run sends those again that were never answered, and no others.
    Returns the attribution table afterwards.
    """
    store.create(ATTRIBUTION)
    clean = ingest(raw, f"{store.root}/clean")
    conv = clean.conversions.where(journeys.in_range("ts", start, end))
    detail = store.staged(journeys.journey_detail(clean.sessions, conv), "journeys")
    batches = batching.journey_batches(detail, max_journeys, max_sessions)
    payloads = batching.scoring_payloads(detail, batches, conv_type_id)
    replies = ask_scorer(store, payloads, service, concurrency)
    with store.together():
        got = _keep_replies(store, replies)
        steps.load_reply_scores(store, got, clean.conversions, detail.select("conv_id", "session_id"))
    return attribution_rows(store)


def daily_run_as_coded(raw: RawTables, store: TableStore, service,
                       hours: int = 12, concurrency: int = 8,
                       max_journeys: int = batching.DEFAULT_MAX_JOURNEYS,
                       max_sessions: int = batching.DEFAULT_MAX_SESSIONS,
                       most_unscored: float = 0.2,
                       export_path: str | None = None, snapshot_prefix: str | None = None,
                       stamp: dt.datetime | None = None) -> DataFrame:
    """The legacy daily job: next session-time chunk, remote scores, replace, insert, export.

    Journeys of the first as-coded chunk after the mark are posted (packed per
    conversion under the service limits rather than as one unbounded request).
    This run's usable scores take the place of the attribution table, report rows
    are added for channel-days not reported yet, and the chunk's end becomes the new
    mark, all at once; then the report is exported and published. If more than
    ``most_unscored`` of the requests have no usable reply, the run fails before that
    and changes nothing; the next one sends only what was never answered. Below that share,
    they are listed in ``unscored_requests``. With no chunk pending, nothing changes.
    Returns the exported report.
    """
    for name in (ATTRIBUTION, REPORT, RUNS):
        store.create(name)
    spark = raw.spark
    clean = ingest(raw, f"{store.root}/clean")
    mark = _mark(store, clean)
    end = chunking.session_time_bounds(clean.sessions).first().end_ts
    grid = [] if mark is None or end is None else chunking.time_chunks_as_coded(
        chunking.span(spark, mark, end), hours).where("chunk_id = 0").collect()
    if grid:
        a, b = grid[0].start_ts, grid[0].end_ts
        detail = store.staged(journeys.as_coded_detail(clean.sessions, clean.conversions, a, b), "journeys")
        batches = batching.journey_batches(detail, max_journeys, max_sessions)
        replies = ask_scorer(store, batching.scoring_payloads(detail, batches, with_impression=False), service, concurrency)
        with store.together():
            parsed = responses.parse_replies(_keep_replies(store, replies))
            asked, unscored = replies.count(), store.read(UNSCORED).count()
            if unscored > most_unscored * asked:
                raise steps.NoUsableReply(f"{unscored} of {asked} requests have no usable reply; the mark stays")
            rows = responses.score_rows(parsed).select(F.col("conversion_id").alias("conv_id"), "session_id", "ihc")
            store.overwrite(ATTRIBUTION, steps.dated(rows, clean.conversions))
            steps.insert_report_rows(store, reporting.channel_report_as_coded(reporting.attribution_with_costs(
                attribution_rows(store), clean.conversions, clean.sessions, clean.costs)))
            _record_run(store, b)
    report = report_rows(store)
    export_path = export_path or f"{store.root}/export/channel_reporting.csv"
    steps.export_csv(report, export_path)
    if snapshot_prefix and grid:
        steps.publish_snapshot(report, snapshot_prefix, stamp or _now())
    return steps.read_export(spark, export_path)
