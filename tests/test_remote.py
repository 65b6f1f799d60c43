"""The external-scorer path with an in-process fake service: no server, no network."""

from __future__ import annotations

import json
import time

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from touchcredit import schemas
from touchcredit.jobs import analysis, tables
from touchcredit.operators import remote, responses
from touchcredit.plans import runs
from touchcredit.session import run_folder
from touchcredit.sinks import steps
from touchcredit.sinks.store import TableStore
from touchcredit.sources.tables import RawTables


def equal_split_service(status: int = 200):
    """A made-up scorer for tests: splits each journey's credit equally over its sessions."""

    def transport(url, body, headers, timeout):
        assert headers["x-api-key"] == "test-key" and "conv_type_id=" in url
        rows = json.loads(body)["customer_journeys"]
        by_conv = {}
        for r in rows:
            by_conv.setdefault(r["conversion_id"], []).append(r["session_id"])
        value = [{"conversion_id": c, "session_id": s, "initializer": 0.0, "holder": 0.0,
                  "closer": 0.0, "ihc": 1.0 / len(ss)} for c, ss in by_conv.items() for s in ss]
        return 200, json.dumps({"statusCode": status, "value": value, "partialFailureErrors": []})

    return transport


def test_every_status_is_classified(spark):
    # Made-up reply bodies covering every status the service can give.
    entry = {"conversion_id": "c3", "session_id": "s4", "initializer": 1, "holder": 0.5,
             "closer": 0, "ihc": 0.5}
    bodies = [
        (1, json.dumps({"statusCode": 200, "value": [entry]})),
        (2, json.dumps({"statusCode": 206, "value": [entry], "partialFailureErrors": ["bad j"]})),
        (3, json.dumps({"statusCode": 400, "message": "invalid input"})),
        (4, json.dumps({"statusCode": 406, "partialFailureErrors": ["error in parsing"]})),
        (5, json.dumps({"statusCode": 500})),
        (6, json.dumps({"value": [entry]})),
        (7, "<html>502 Bad Gateway</html>"),
        (7, "<html>502 Bad Gateway</html>"),
    ]
    raw = spark.createDataFrame(
        [(b, None, 200, body) for b, body in bodies], schemas.SCORING_RESPONSES)
    parsed = responses.parse_replies(raw)
    status = {r.batch_id: (r.status_code, r.outcome, r.n_scores, r.n_errors)
              for r in responses.scoring_status(parsed).collect()}
    assert status == {
        1: (200, "success", 1, 0), 2: (206, "partial", 1, 1), 3: (400, "failed", 0, 0),
        4: (406, "failed", 0, 1), 5: (500, "failed", 0, 0), 6: (None, "failed", 0, 0),
        7: (None, "failed", 0, 0),
    }
    assert sorted(r.batch_id for r in responses.score_rows(parsed).collect()) == [1, 2]
    errors = {(r.batch_id, r.position, r.message) for r in responses.scoring_errors(parsed).collect()}
    assert errors == {(2, 0, "bad j"), (4, 0, "error in parsing")}


def test_client_retries_server_errors():
    calls = []

    def flaky(url, body, headers, timeout):
        calls.append(1)
        return (500, "busy") if len(calls) < 3 else (200, '{"statusCode": 200, "value": []}')

    client = remote.ScorerClient("http://scorer.invalid/ihc", "test-key", flaky, retries=3,
                                 backoff=0.0)
    assert client.post("all_eu_markets", "{}") == (200, '{"statusCode": 200, "value": []}')
    assert len(calls) == 3


def test_remote_scoring_run_stores_every_reply_and_usable_credit(spark):
    raw = RawTables(spark, data_dir("sf0.001"))
    store = TableStore(spark, run_folder(spark, "remote-test"))
    client = remote.ScorerClient("http://scorer.invalid/ihc", "test-key", equal_split_service())
    table = runs.remote_scoring_run(raw, store, client, max_journeys=20, concurrency=2)
    sums = table.groupBy("conv_id").agg(F.sum("ihc").alias("t")).collect()
    assert sums and all(abs(r.t - 1) < 1e-9 for r in sums)
    replies = store.read("scoring_responses")
    assert replies.count() == replies.select("batch_id").distinct().count() > 1


def test_failed_replies_leave_the_table_unchanged(spark):
    raw = RawTables(spark, data_dir("sf0.001"))
    store = TableStore(spark, run_folder(spark, "daily-test"))
    store.create("attribution_customer_journey")
    store.append("attribution_customer_journey", spark.createDataFrame(
        [("c", "s", 1.0, "2023-09-01")], "conv_id string, session_id string, ihc double, "
                                          "conv_date string"))
    store.create("run_checkpoints")
    store.append("run_checkpoints", raw.run_checkpoints)
    client = remote.ScorerClient("http://scorer.invalid/ihc", "test-key", equal_split_service(400))
    with pytest.raises(steps.NoUsableReply):
        runs.daily_run_as_coded(raw, store, client, concurrency=2)
    assert [tuple(r) for r in store.read("attribution_customer_journey").select(
        "conv_id", "session_id", "ihc").collect()] == [("c", "s", 1.0)]


def test_daily_run_as_coded_replaces_credit_and_advances_the_mark(spark):
    raw = RawTables(spark, data_dir("sf0.001"))
    store = TableStore(spark, run_folder(spark, "daily-test"))
    store.create("run_checkpoints")
    store.append("run_checkpoints", raw.run_checkpoints)
    before = store.read("run_checkpoints").count()
    client = remote.ScorerClient("http://scorer.invalid/ihc", "test-key", equal_split_service())
    report = runs.daily_run_as_coded(raw, store, client, concurrency=2,
                                     snapshot_prefix=f"{store.root}/snapshots")
    assert report.count() > 0
    assert store.read("run_checkpoints").count() == before + 1
    sums = store.read("attribution_customer_journey").groupBy("conv_id").agg(F.sum("ihc").alias("t"))
    assert all(abs(r.t - 1) < 1e-9 for r in sums.collect())


def counting_service(folder, stop_at: str | None = None):
    """A made-up scorer that notes each body it is sent, and may stop the run at one of them."""

    def transport(url, body, headers, timeout):
        if stop_at and stop_at in body:
            time.sleep(4)  # the other tasks end first
            raise ValueError("made-up failure")
        with open(f"{folder}/sent", "a") as sent:
            sent.write(body + "\n")
        return (503, "busy") if "never" in body and stop_at else (200, "{}")

    return remote.ScorerClient("http://scorer.invalid/ihc", "test-key", transport, retries=0)


def test_a_restart_sends_no_answered_request_again(spark, tmp_path):
    bodies = [f"body {i}" for i in range(40)] + ["never 1"]
    payloads = spark.createDataFrame([(i, "all", b) for i, b in enumerate(bodies)], "batch_id long, conv_type_id string, body string")
    ledger = remote.Ledger(spark, run_folder(spark, "ledger"))
    with pytest.raises(Exception, match="made-up failure"):
        ledger.ask(payloads, counting_service(tmp_path, "body 17"), concurrency=4)
    kept = {r.batch_id for r in ledger.tries().filter("http_status = 200").collect()}
    assert len(kept) > 10
    (tmp_path / "sent").unlink()
    replies = ledger.ask(payloads, counting_service(tmp_path), concurrency=4).collect()
    assert all(r.answered for r in replies) and len(replies) == len(bodies)
    assert sorted((tmp_path / "sent").read_text().splitlines()) == sorted(b for i, b in enumerate(bodies) if i not in kept)
    (tmp_path / "sent").unlink()
    ledger.ask(payloads, counting_service(tmp_path)).collect()
    assert not (tmp_path / "sent").exists()


def test_nested_parameters_reach_the_body_unchanged(spark):
    parameter = {"direct": {"share": 0.5, "to": ["SEO", None]}, "é": True}
    body = json.loads(analysis.scoring_payloads(spark, data_dir("sf0.001"), redistribution_parameter=parameter).first().body)
    assert body["redistribution_parameter"] == parameter and body["customer_journeys"][0]["session_id"]


def test_jobs_over_recorded_replies(spark):
    credit = tables.remote_scoring_run(spark, data_dir("sf0.001"))
    assert credit.groupBy("conv_id", "session_id").count().filter("count > 1").isEmpty() and credit.count() > 10
    assert tables.daily_run_as_coded(spark, data_dir("sf0.01")).count() > 500


def test_only_waiting_requests_are_looked_up_after_the_first_round(spark):
    ledger = remote.Ledger(spark, run_folder(spark, "ledger"))
    # Made up for the test: request "a" was refused twice and then answered, "b" only refused.
    rows = [("a", 1, 1, 503, "busy"), ("a", 2, 1, 429, "busy"), ("a", 3, 1, 200, "{}"), ("b", 1, 2, 503, "busy")]
    spark.createDataFrame(rows, "request string, attempt int, batch_id bigint, http_status int, body string").withColumn(
        "sent_at", F.lit("2023-10-01").cast("timestamp_ntz")).write.parquet(ledger.folder)
    assert [r.request for r in ledger.unanswered().collect()] == ["b"]
