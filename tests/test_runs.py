"""Store steps and whole runs: reruns change nothing, pieces add up to the whole."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from touchcredit import schemas
from touchcredit.jobs import analysis, tables
from touchcredit.operators import responses
from touchcredit.plans import runs
from touchcredit.session import run_folder
from touchcredit.sinks import steps
from touchcredit.sinks.store import TableStore, attribution_rows, report_rows
from touchcredit.sources.tables import RawTables


def _rows(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def raw(spark):
    return RawTables(spark, data_dir("sf0.001"))


def test_rerun_and_pieces_give_the_same_report(spark, raw):
    whole = TableStore(spark, run_folder(spark, "whole"))
    once = _rows(runs.attribution_run(raw, whole))
    again = _rows(runs.attribution_run(raw, whole))
    assert once == again
    pieces = TableStore(spark, run_folder(spark, "pieces"))
    runs.attribution_run(raw, pieces, end="2023-10-01 06:00:00")
    final = _rows(runs.attribution_run(raw, pieces, start="2023-10-01 06:00:00"))
    assert final == once
    assert _rows(attribution_rows(pieces)) == _rows(attribution_rows(whole))
    assert final == _rows(analysis.report_kpis(spark, data_dir("sf0.001")))


def test_export_is_one_sorted_file_and_snapshot_refuses_to_overwrite(spark, raw, tmp_path):
    report = raw.channel_reporting
    path = str(tmp_path / "export" / "channel_reporting.csv")
    steps.export_csv(report, path)
    steps.export_csv(report, path)
    assert [p.name for p in (tmp_path / "export").glob("[!.]*")] == ["channel_reporting.csv"]
    lines = (tmp_path / "export" / "channel_reporting.csv").read_text().splitlines()
    assert lines[0] == "channel_name,date,cost,ihc,ihc_revenue,CPO,ROAS"
    back = steps.read_export(spark, path).collect()
    assert [(r.date, r.channel_name) for r in back] == sorted((r.date, r.channel_name) for r in back)
    stamp = dt.datetime(2023, 11, 7, 6, 30, 5)
    target = steps.publish_snapshot(report, str(tmp_path / "snap"), stamp)
    assert target.endswith("channel_reporting_20231107_063005.csv")
    with pytest.raises(FileExistsError):
        steps.publish_snapshot(report, str(tmp_path / "snap"), stamp)


def test_upsert_of_adjacent_dates_equals_their_union(spark):
    i = tables.Inputs.of(spark, data_dir("sf0.001"))
    union = tables.open_store(spark, "union", i, ("attribution_customer_journey",))
    tables.upsert_dates(union, i, "2023-09-10", "2023-09-20")
    split = tables.open_store(spark, "split", i, ("attribution_customer_journey",))
    tables.upsert_dates(split, i, "2023-09-10", "2023-09-14")
    tables.upsert_dates(split, i, "2023-09-15", "2023-09-20")
    assert _rows(attribution_rows(split)) == _rows(attribution_rows(union))
    tables.upsert_dates(split, i, "2023-09-15", "2023-09-20")
    assert _rows(attribution_rows(split)) == _rows(attribution_rows(union))


def _sequential_append(stored, batches):
    """Brute force: apply batches one by one in batch order."""
    keys = {(c, s) for c, s, _ in stored}
    out = list(stored)
    rejected = []
    for batch_id in sorted(batches):
        pairs = [(c, s) for c, s, _ in batches[batch_id]]
        if len(set(pairs)) < len(pairs) or any(p in keys for p in pairs):
            rejected.append(batch_id)
            continue
        keys.update(pairs)
        out += batches[batch_id]
    return sorted(out), rejected


def test_append_matches_one_by_one_processing(spark):
    stored = [("c1", "s1", 1.0)]
    # Made-up reply batches with clashes inside a batch, with stored rows and between batches.
    batches = {
        1: [("c2", "s2", 0.5), ("c2", "s3", 0.5)],
        2: [("c1", "s1", 1.0)],
        3: [("c2", "s2", 1.0)],
        4: [("c4", "s4", 0.5), ("c4", "s4", 0.5)],
        5: [("c5", "s5", 1.0)],
        6: [("c5", "s5", 1.0), ("c6", "s6", 1.0)],
        7: [("c6", "s6", 1.0)],
    }
    rows = []
    for b, entries in batches.items():
        body = {"statusCode": 200, "value": [
            {"conversion_id": c, "session_id": s, "initializer": 0, "holder": 0, "closer": 0,
             "ihc": v} for c, s, v in entries]}
        rows.append((b, dt.datetime(2023, 10, 1, 0, 0, b), 200, json.dumps(body)))
    replies = spark.createDataFrame(rows, schemas.SCORING_RESPONSES)
    store = TableStore(spark, run_folder(spark, "append"))
    store.create("attribution_customer_journey")
    store.append("attribution_customer_journey", spark.createDataFrame(
        [(*r, None) for r in stored], store.schema("attribution_customer_journey")))
    conversions = spark.createDataFrame([], "conv_id string, conv_date string")
    verdicts = steps.append_reply_scores(store, replies, conversions)
    expected, rejected = _sequential_append(stored, batches)
    assert sorted(r.batch_id for r in verdicts.where("not accepted").collect()) == rejected
    assert _rows(attribution_rows(store)) == expected


def test_replace_validates_before_emptying(spark):
    store = TableStore(spark, run_folder(spark, "replace"))
    store.create("attribution_customer_journey")
    store.append("attribution_customer_journey", spark.createDataFrame(
        [("c1", "s1", 1.0, None)], store.schema("attribution_customer_journey")))
    bad = spark.createDataFrame([(1, dt.datetime(2023, 10, 1), 502, "<html>gateway</html>")],
                                schemas.SCORING_RESPONSES)
    conversions = spark.createDataFrame([], "conv_id string, conv_date string")
    with pytest.raises(steps.NoUsableReply):
        steps.replace_with_latest_reply(store, bad, conversions)
    assert _rows(attribution_rows(store)) == [("c1", "s1", 1.0)]


def test_incremental_run_is_restart_safe_and_backlog_adds_the_same_rows(spark):
    folder = data_dir("sf0.001")
    raw = RawTables(spark, folder)
    i = tables.Inputs.of(spark, folder)
    clean_store = tables.open_store(spark, "clean-run", i)
    added = _rows(runs.incremental_run(raw, clean_store))
    # A run stopped after its credit and report writes, before it recorded its mark.
    stopped = tables.open_store(spark, "stopped-run", i)
    clean = runs.ingest(raw, f"{stopped.root}/clean")
    mark = runs._mark(stopped, clean)
    pending = clean.conversions.where(F.col("ts") >= F.lit(mark))
    runs._credit_window(stopped, clean, runs._scored(clean, pending, (1, 1, 1)),
                        pending.select("conv_id"), None)
    assert _rows(runs.incremental_run(raw, stopped)) == added
    assert _rows(attribution_rows(stopped)) == _rows(attribution_rows(clean_store))
    assert _rows(report_rows(stopped)) == _rows(report_rows(clean_store))
    chunks = tables.backlog_catch_up(spark, folder)
    assert chunks.agg(F.sum("rows")).first()[0] == len(added)


def test_scoring_replies_load_twice_changes_nothing(spark):
    folder = data_dir("sf0.001")
    i = tables.Inputs.of(spark, folder)
    store = tables.open_store(spark, "load", i, ("attribution_customer_journey",))
    steps.load_reply_scores(store, i.raw.scoring_responses, i.conversions)
    once = _rows(attribution_rows(store))
    steps.load_reply_scores(store, i.raw.scoring_responses, i.conversions)
    assert _rows(attribution_rows(store)) == once
    parsed = responses.parse_replies(i.raw.scoring_responses)
    assert responses.scoring_status(parsed).count() == parsed.count()
