"""Parsing and sorting of raw scorer replies.

A reply body is JSON: ``statusCode``, ``value`` (one entry per scored session)
and ``partialFailureErrors`` (messages about journeys that could not be scored).
The outcome comes from the body's ``statusCode``: 200 is a success, 206 a
partial success whose scores are usable, anything else (400, 406, 500, another
code, no code, or a body that is not JSON) a failure. Rows sharing a
``batch_id`` are resends of one reply and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchcredit import schemas

USABLE_CODES = (200, 206)


def parse_replies(raw: DataFrame) -> DataFrame:
    """One row per batch_id: ``batch_id, sent_at, http_status, reply`` (parsed body).

    A parser stops after the first JSON value. As the only item of a list, a body
    counts only if all of it is JSON.
    """
    once = raw.dropDuplicates(["batch_id"])
    return once.select(
        "batch_id",
        "sent_at",
        "http_status",
        F.from_json(F.concat(F.lit("["), "body", F.lit("]")), T.ArrayType(schemas.SCORER_REPLY),
                    {"mode": "PERMISSIVE"}).alias("replies"),
    ).select("batch_id", "sent_at", "http_status",
             F.when(F.size("replies") == 1, F.get("replies", F.lit(0))).alias("reply"))


def _is_usable() -> F.Column:
    return F.coalesce(F.col("reply.statusCode").isin(*USABLE_CODES), F.lit(False))


def scoring_status(parsed: DataFrame) -> DataFrame:
    code = F.col("reply.statusCode")
    outcome = F.when(code == 200, "success").when(code == 206, "partial").otherwise("failed")
    n_scores = F.when(_is_usable(), F.coalesce(F.size("reply.value"), F.lit(0))).otherwise(0)
    n_scores = F.greatest(n_scores, F.lit(0))
    n_errors = F.greatest(F.coalesce(F.size("reply.partialFailureErrors"), F.lit(0)), F.lit(0))
    return parsed.select(
        "batch_id",
        code.alias("status_code"),
        outcome.alias("outcome"),
        n_scores.cast("int").alias("n_scores"),
        n_errors.cast("int").alias("n_errors"),
    )


def scoring_errors(parsed: DataFrame) -> DataFrame:
    return parsed.select(
        "batch_id",
        F.col("reply.statusCode").alias("status_code"),
        F.posexplode("reply.partialFailureErrors").alias("position", "message"),
    ).select("batch_id", "status_code", F.col("position").cast("int"), "message")


def score_rows(parsed: DataFrame) -> DataFrame:
    """One row per value entry of a usable reply, with its batch and send time."""
    usable = parsed.where(_is_usable())
    return usable.select(
        "batch_id", "sent_at", F.explode("reply.value").alias("e")
    ).select(
        "batch_id",
        "sent_at",
        "e.conversion_id",
        "e.session_id",
        "e.initializer",
        "e.holder",
        "e.closer",
        "e.ihc",
    )


def latest_usable_reply(parsed: DataFrame) -> DataFrame:
    """The usable reply with the greatest ``(sent_at, batch_id)`` (at most one row)."""
    usable = parsed.where(_is_usable())
    top = usable.agg(F.max(F.struct("sent_at", "batch_id")).alias("top"))
    return usable.join(top, (F.col("sent_at") == F.col("top.sent_at"))
                       & (F.col("batch_id") == F.col("top.batch_id")), "left_semi")


def latest_scores_per_conversion(scores: DataFrame) -> DataFrame:
    """Entries of the latest usable reply of each conversion, as attribution rows.

    The latest reply per conversion is an aggregation over one row per
    (conversion, reply), so a conversion scored in many replies costs nothing
    extra; the entries of that reply are then kept with a join on the pair.
    """
    per_reply = scores.groupBy("conversion_id", "sent_at", "batch_id").agg(F.count(F.lit(1)))
    latest = per_reply.groupBy("conversion_id").agg(
        F.max(F.struct("sent_at", "batch_id")).alias("top")
    ).select("conversion_id", F.col("top.sent_at").alias("sent_at"),
             F.col("top.batch_id").alias("batch_id"))
    kept = scores.join(latest, ["conversion_id", "sent_at", "batch_id"], "left_semi")
    return kept.select(F.col("conversion_id").alias("conv_id"), "session_id", "ihc")


def within_batch_repeats(scores: DataFrame) -> DataFrame:
    """Batches where some (conversion, session) pair occurs more than once."""
    return (
        scores.groupBy("batch_id", "conversion_id", "session_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("batch_id")
        .distinct()
    )
