"""Asking an external scoring service from the executors, and never the same question twice.

Every try of a request is a row of a ledger: the digest of what was sent, the number
of the try and the raw reply. A task's replies are stored as soon as the task ends,
so a run that stops and starts again sends only requests without a final answer.
Network errors, throttling (429) and server errors (5xx) are no final answers; such
requests are sent again, in rounds.

A service is anything with ``answers(requests, concurrency)``: :class:`ScorerClient`
posts the bodies over HTTP with an injected ``transport``; :class:`Recordings`
answers from a table of recorded replies.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.operators.traffic import with_partner

REPLY_SCHEMA = "batch_id bigint, sent_at timestamp_ntz, http_status int, body string"
LEDGER_SCHEMA = f"request string, attempt int, {REPLY_SCHEMA}"
LEDGER_COLUMNS = ("request", "attempt", "batch_id", "sent_at", "http_status", "body")

# transport(url, body, headers, timeout) -> (http_status, reply_text)
Transport = Callable[[str, str, dict, float], tuple[int, str]]


def http_transport(url: str, body: str, headers: dict, timeout: float) -> tuple[int, str]:
    """POST ``body`` as JSON with the standard library; HTTP errors are returned, not raised."""
    req = urllib.request.Request(url, data=body.encode("utf-8"), method="POST",
                                 headers={"Content-Type": "application/json", **headers})
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", "replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", "replace")


class ScorerClient:
    """Posts request bodies with an API key, a timeout and bounded retries.

    Network errors, throttled requests (429) and 5xx statuses are retried ``retries`` times with a
    doubling pause; the last reply (or error text) is returned as it is.
    """

    def __init__(self, endpoint: str, api_key: str, transport: Transport = http_transport,
                 timeout: float = 60.0, retries: int = 3, backoff: float = 1.0):
        self.endpoint = endpoint
        self.api_key = api_key
        self.transport = transport
        self.timeout = timeout
        self.retries = retries
        self.backoff = backoff

    def post(self, conv_type_id: str, body: str) -> tuple[int, str]:
        url = f"{self.endpoint}?{urllib.parse.urlencode({'conv_type_id': conv_type_id})}"
        headers = {"x-api-key": self.api_key}
        pause = self.backoff
        status, text = 0, ""
        for attempt in range(self.retries + 1):
            try:
                status, text = self.transport(url, body, headers, self.timeout)
            except (OSError, TimeoutError) as err:
                status, text = 0, json.dumps({"transportError": str(err)})
            if status and status < 500 and status != 429:
                break
            if attempt < self.retries:
                time.sleep(pause)
                pause *= 2
        return status, text

    def __call__(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for batch_id, conv_type_id, body in zip(pdf["batch_id"], pdf["conv_type_id"],
                                                    pdf["body"]):
                sent_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                status, text = self.post(conv_type_id, body)
                out.append((int(batch_id), sent_at, int(status), text))
            yield pd.DataFrame(out, columns=["batch_id", "sent_at", "http_status", "body"])


    def answers(self, requests: DataFrame, concurrency: int) -> DataFrame:
        """One reply per request, posted from at most ``concurrency`` tasks."""
        def post_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for sent in batches:
                (got,) = self(iter([sent]))
                yield got.assign(request=sent["request"].values, attempt=sent["attempt"].values)

        return requests.repartition(concurrency).mapInPandas(post_all, f"{REPLY_SCHEMA}, request string, attempt int")


class Recordings:
    """Answers requests of one journey each from replies recorded per conversion and try.

    ``recordings`` has ``conversion_id, attempt, http_status, body``. A try without a
    recording gets no answer (status 0).
    """

    def __init__(self, recordings: DataFrame):
        self.recordings = recordings

    def answers(self, requests: DataFrame, concurrency: int) -> DataFrame:
        of_journey = F.get_json_object("body", "$.customer_journeys[0].conversion_id")
        known = self.recordings.select("conversion_id", "attempt", "http_status", F.col("body").alias("reply"))
        return requests.withColumn("conversion_id", of_journey).join(known, ["conversion_id", "attempt"], "left").select(
            "batch_id", F.convert_timezone(None, F.lit("UTC"), F.current_timestamp().cast("timestamp_ntz")).alias("sent_at"),
            F.coalesce("http_status", F.lit(0)).alias("http_status"), F.coalesce("reply", F.lit("")).alias("body"),
            "request", "attempt")


def _is_final(status: Column) -> Column:
    return (status > 0) & (status < 500) & (status != 429)


class Ledger:
    """All tries of all requests ever sent, in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def tries(self) -> DataFrame:
        try:
            return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.folder)
        except AnalysisException:  # nothing was sent yet
            return self.spark.createDataFrame([], LEDGER_SCHEMA)

    def last_tries(self, requests: DataFrame, *reply: str) -> DataFrame:
        """The requests with their last try, if any, and whether that is a final answer; ``reply`` names more columns of it."""
        last = self.tries().groupBy("request").agg(F.max(F.struct("attempt", "sent_at", "http_status", *reply)).alias("last"))
        return requests.join(last, "request", "left").withColumn(
            "answered", F.coalesce(_is_final(F.col("last.http_status")), F.lit(False)))

    def unanswered(self) -> DataFrame:
        """Requests that were sent and have no final answer yet."""
        last = self.tries().groupBy("request").agg(F.max(F.struct("attempt", "sent_at", "http_status")).alias("last"))
        return last.where(~_is_final(F.col("last.http_status"))).select("request")

    def ask(self, payloads: DataFrame, service, concurrency: int = 8, rounds: int = 6) -> DataFrame:
        """One row per request body with its last raw reply.

        ``payloads`` must be stored rows, so that each round sees the same bodies. Returns
        ``batch_id, sent_at, http_status, body, attempts, answered``. A request that had
        no final answer after ``rounds`` more tries has ``answered`` false; the next run asks again.
        """
        requests = payloads.select("batch_id", "conv_type_id", "body",
                                   F.sha2(F.concat_ws("\n", "conv_type_id", "body"), 256).alias("request"))
        for tried in range(rounds):
            # After the first round all were sent, and few still wait.
            asked = with_partner(requests, self.unanswered(), "request") if tried else requests
            waiting = self.last_tries(asked).filter("NOT answered").select(
                *requests.columns, (F.coalesce("last.attempt", F.lit(0)) + 1).alias("attempt"))
            if waiting.isEmpty():
                break
            # This way of committing keeps the files of tasks that ended, also when the job fails later.
            (service.answers(waiting, concurrency).select(*LEDGER_COLUMNS).write.mode("append")
             .option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(self.folder))
        return self.last_tries(requests, "body").select(
            "batch_id", "last.sent_at", "last.http_status", "last.body", F.col("last.attempt").alias("attempts"), "answered")
