"""Time spans, time chunks and the run checkpoint.

A span ``[start, end]`` of length ``T`` is cut into ``n`` chunks of equal width
``T / n`` with ``n = floor(T / hours)``: widths lie between ``hours`` and just
under ``2 * hours``, so these are not fixed-width windows. Bounds are computed
in whole microseconds with integer arithmetic (rounded to the nearest
microsecond), in UTC.

* :func:`time_chunks` keeps at least one chunk; each chunk excludes its end
  except the last one, so every instant of the span is in exactly one chunk.
* :func:`time_chunks_as_coded` has no minimum (a short span has no chunk) and
  closes both ends, so a boundary instant belongs to two chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.functions.timestamps import mark_ts, ntz

MICROS_PER_HOUR = 3_600_000_000


def session_time_bounds(sessions: DataFrame) -> DataFrame:
    """One row: least and greatest clean session timestamp (NULLs when there is none)."""
    return sessions.agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"))


def activity_bounds(sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """One row: least and greatest timestamp over clean sessions and conversions."""
    both = sessions.select("ts").unionByName(conversions.select("ts"))
    return both.agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"))


def _bound(i: F.Column, t: F.Column, n: F.Column | int) -> F.Column:
    """round(i * t / n) in integers; quotient and remainder of t / n keep the products small."""
    n = F.lit(n).cast("bigint") if isinstance(n, int) else n
    div = lambda a, b: F.call_function("div", a, b)
    return i * div(t, n) + div(2 * i * (t % n) + n, 2 * n)


def chunk_number(start, end, chunks: int) -> F.Column:
    """The half-open chunk (the last one closed) of a span that holds ``ts``, a time inside the span."""
    t = F.timestamp_diff("MICROSECOND", ntz(start), ntz(end)).cast("bigint")
    passed = F.timestamp_diff("MICROSECOND", ntz(start), F.col("ts")).cast("bigint")
    # The bounds are rounded, so the quotient can be off by one.
    near = F.struct(t.alias("t"), passed.alias("at"), F.floor(passed.cast("double") * chunks / F.greatest(t, F.lit(1))).cast("bigint").alias("i"))
    exact = lambda s: s["i"] + F.when(_bound(s["i"] + 1, s["t"], chunks) <= s["at"], 1).when(
        _bound(s["i"], s["t"], chunks) > s["at"], -1).otherwise(0)
    number = F.get(F.transform(F.array(near), exact), F.lit(0))
    return F.least(F.greatest(number, F.lit(0)), F.lit(chunks - 1)).cast("int")


def _chunks(bounds: DataFrame, hours: int, at_least_one: bool) -> DataFrame:
    if hours <= 0:
        raise ValueError("hours must be positive")
    span = F.timestamp_diff("MICROSECOND", F.col("start_ts"), F.col("end_ts")).cast("bigint")
    n = F.floor(span / F.lit(hours * MICROS_PER_HOUR)).cast("bigint")
    if at_least_one:
        n = F.greatest(n, F.lit(1).cast("bigint"))
    spans = bounds.where(F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull()).select(
        "start_ts", span.alias("_t"), n.alias("_n")
    ).where(F.col("_n") > 0)
    per = spans.select("start_ts", "_t", "_n",
                       F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_n") - 1)).alias("_i"))

    # A span without chunks may be evaluated before it is filtered out, so n counts as 1 there.
    n = F.greatest("_n", F.lit(1))
    return per.select(
        F.col("_i").cast("int").alias("chunk_id"),
        F.timestamp_add("MICROSECOND", _bound(F.col("_i"), F.col("_t"), n), F.col("start_ts")).alias("start_ts"),
        F.timestamp_add("MICROSECOND", _bound(F.col("_i") + 1, F.col("_t"), n), F.col("start_ts")).alias("end_ts"),
        (F.col("_i") == F.col("_n") - 1).alias("closed_end"),
    )


def time_chunks(bounds: DataFrame, hours: int = 12) -> DataFrame:
    """Half-open equal chunks (the last one closed), at least one per non-empty span."""
    return _chunks(bounds, hours, at_least_one=True)


def time_chunks_as_coded(bounds: DataFrame, hours: int = 12) -> DataFrame:
    """Equal chunks closed at both ends; none when the span is shorter than ``hours``."""
    return _chunks(bounds, hours, at_least_one=False).drop("closed_end")


def span(spark: SparkSession, start, end) -> DataFrame:
    """A bounds row from two caller timestamps."""
    return spark.range(1).select(
        ntz(start).alias("start_ts"),
        ntz(end).alias("end_ts"),
    )


def bounds_within(bounds: DataFrame, start=None, end=None) -> DataFrame:
    """``bounds`` with either end replaced by a caller's timestamp, where one is given."""
    return bounds.select((ntz(start) if start is not None else F.col("start_ts")).alias("start_ts"),
                         (ntz(end) if end is not None else F.col("end_ts")).alias("end_ts"))


def _last_success(runs: DataFrame) -> DataFrame:
    """One row: greatest successful run_id and its checkpoint as a timestamp (NULLs if none)."""
    good = runs.where(F.col("status") == "success")
    top = good.agg(F.max_by(F.struct("run_id", "checkpoint"), "run_id").alias("top"))
    return top.select(F.col("top.run_id").alias("last_run_id"),
                      mark_ts(F.col("top.checkpoint")).alias("mark"))


def checkpoint_state(runs: DataFrame, sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """The run log read back: last good mark, failures since and pending data after it.

    The mark and the other run-log figures are scalar subqueries, evaluated once
    and compared with every row, so the pending counts are one aggregation.
    """
    last = _last_success(runs)
    last_id = last.select("last_run_id").scalar()
    mark = last.select("mark").scalar()
    failed = runs.where(
        (F.col("status") == "failed") & (last_id.isNull() | (F.col("run_id") > last_id))
    ).select(F.count(F.lit(1))).scalar()
    running = runs.select(F.coalesce(F.bool_or(F.col("status") == "running"), F.lit(False))).scalar()
    both = sessions.select("ts", F.lit(1).alias("_s")).unionByName(
        conversions.select("ts", F.lit(0).alias("_s")))
    after = mark.isNull() | (F.col("ts") >= mark)
    return both.agg(
        F.max("ts").alias("pending_to"),
        F.count(F.when(after & (F.col("_s") == 1), 1)).alias("pending_sessions"),
        F.count(F.when(after & (F.col("_s") == 0), 1)).alias("pending_conversions"),
    ).select(
        last_id.alias("last_run_id"),
        mark.alias("mark"),
        failed.alias("failed_after"),
        running.alias("running"),
        "pending_to",
        "pending_sessions",
        "pending_conversions",
    )


def resume_mark(runs: DataFrame, sessions: DataFrame, conversions: DataFrame) -> DataFrame:
    """One row ``mark``: the last successful checkpoint, else the earliest activity."""
    stored = _last_success(runs).select("mark").scalar()
    return activity_bounds(sessions, conversions).select(
        F.coalesce(stored, F.col("start_ts")).alias("mark"))
