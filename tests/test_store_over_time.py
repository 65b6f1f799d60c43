"""A store that lives on: late conversions, failed steps, odd replies and stored types."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import data_dir
from touchcredit import schemas
from touchcredit.operators import remote, responses
from touchcredit.plans import chunks, runs
from touchcredit.session import run_folder
from touchcredit.sinks import steps
from touchcredit.sinks.store import ATTRIBUTION, REPORT, RUNS, TableStore, attribution_rows
from touchcredit.sources import tables


def test_credit_stored_before_its_conversion_is_replaced(spark):
    store = TableStore(spark, run_folder(spark, "late-conversion"))
    store.create(ATTRIBUTION)
    store.append(ATTRIBUTION, spark.createDataFrame(
        [("c1", "s1", 1.0, None), ("c2", "s2", 1.0, None), ("c3", "s3", 1.0, "2023-09-02")],
        store.schema(ATTRIBUTION)))
    conversions = spark.createDataFrame([("c1", "2023-09-01")], "conv_id string, conv_date string")
    credit = spark.createDataFrame([("c1", "s1", 1.0)], schemas.ATTRIBUTION)
    expected = [("c1", "s1", 1.0), ("c2", "s2", 1.0), ("c3", "s3", 1.0)]
    steps.add_credit(store, credit, conversions)
    assert sorted(map(tuple, attribution_rows(store).collect())) == expected
    steps.upsert_native_credit(store, credit, conversions, ["2023-09-01"])
    assert sorted(map(tuple, attribution_rows(store).collect())) == expected


def test_failed_report_changes_nothing_and_the_mark_never_moves_back(spark, monkeypatch):
    raw = tables.RawTables(spark, data_dir("sf0.001"))
    store = TableStore(spark, run_folder(spark, "failed-step"))
    for name in (ATTRIBUTION, REPORT, RUNS):
        store.create(name)

    def fail(*args):
        raise RuntimeError("made-up failure")

    with monkeypatch.context() as m:
        m.setattr(runs.reporting, "channel_report", fail)
        with pytest.raises(RuntimeError):
            runs.incremental_run(raw, store)
    assert all(store.read(name).isEmpty() for name in (ATTRIBUTION, REPORT, RUNS))
    late = dt.datetime(2030, 1, 1)
    runs._record_run(store, late)
    assert runs.incremental_run(raw, store).isEmpty()
    assert {r.checkpoint for r in store.read(RUNS).collect()} == {"2030-01-01 00:00:00.000000"}


def test_a_body_counts_only_if_all_of_it_is_json(spark):
    # Made-up reply bodies; only the first two are JSON as a whole.
    bodies = ['{"statusCode": 200}', ' {"statusCode": 200}\n', '{"statusCode": 200} <html>',
              '{"statusCode": 200}, {"statusCode": 200}', '', None]
    raw = spark.createDataFrame([(i, None, 200, b) for i, b in enumerate(bodies)], schemas.SCORING_RESPONSES)
    status = responses.scoring_status(responses.parse_replies(raw)).collect()
    assert sorted(r.batch_id for r in status if r.outcome == "success") == [0, 1]
    assert len(status) == len(bodies)


def test_throttled_requests_are_sent_again():
    replies = [(429, "slow down"), (200, "{}")]
    client = remote.ScorerClient("http://scorer.invalid/ihc", "test-key", lambda *a: replies.pop(0), backoff=0.0)
    assert client.post("all", "{}") == (200, "{}")


def test_stored_types_must_be_the_declared_ones(spark, tmp_path):
    for name in ("session_sources", "conversions"):
        spark.createDataFrame([], schemas.RAW_TABLES[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    spark.createDataFrame([("s", 1)], "session_id string, cost int").write.parquet(
        str(tmp_path / "session_costs.parquet"))
    with pytest.raises(TypeError, match="cost: int"):
        tables.source_scan(tables.RawTables(spark, str(tmp_path)))


def test_chunks_of_a_given_span(spark):
    bounds = chunks.span(spark, "2023-09-01 00:00:00", "2023-09-03 00:00:00")
    cut = chunks.time_chunks(chunks.bounds_within(bounds, end="2023-09-02 00:00:00"), 12).collect()
    assert [r.end_ts for r in cut] == [dt.datetime(2023, 9, 1, 12), dt.datetime(2023, 9, 2)]
