"""Channel names: one canonical name for all spellings, and the channel paths to orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.operators import journeys, skew

WHITE_SPACE = "[ \\t\\r\\n\\u00A0]+"


def core(name: str) -> F.Column:
    """The text before the first ``|``, trimmed, with each run of white space made one space."""
    return F.btrim(F.regexp_replace(F.substring_index(name, "|", 1), WHITE_SPACE, " "))


def channel_spellings(sessions: DataFrame) -> DataFrame:
    """Every stored spelling with its canonical name and its number of clean sessions.

    Spellings whose cores agree in lower case are one channel, named by the core
    that most of its sessions have. Sessions are counted per spelling first, so
    later steps see one row per spelling.
    """
    spellings = sessions.groupBy("channel_name").agg(F.count(F.lit(1)).alias("sessions")).select(
        "channel_name", "sessions", core("channel_name").alias("core"))
    cores = spellings.groupBy("core").agg(F.sum("sessions").alias("n"))
    names = cores.groupBy(F.lower("core").alias("channel")).agg(
        F.min(F.struct((-F.col("n")).alias("order"), "core")).alias("top"))
    return spellings.join(names, F.lower("core") == F.col("channel")).select(
        "channel_name", F.col("top.core").alias("canonical_name"), "sessions")


def with_canonical_names(sessions: DataFrame, most_sent: int = 100_000) -> DataFrame:
    """Sessions with the canonical name in place of each spelling.

    A few channels have most sessions, so the spellings are sent to all tasks; only a
    list of more than ``most_sent`` is joined by a shuffle.
    """
    names = channel_spellings(sessions).drop("sessions")
    few = names.count() <= most_sent
    return sessions.join(F.broadcast(names) if few else names, "channel_name").withColumn(
        "channel_name", F.col("canonical_name")).drop("canonical_name")


def conversion_paths(sessions: DataFrame, conversions: DataFrame,
                     split_rows: int = skew.DEFAULT_SPLIT_ROWS) -> DataFrame:
    """Orders, revenue and mean days from first contact per sequence of channels.

    A journey is first reduced to the earliest session of each channel, with
    map-side combine, so the sorted list per conversion is as short as the number
    of its channels.
    """
    rows = journeys.pairs(with_canonical_names(sessions), conversions, strictly_before=True, split_rows=split_rows)
    firsts = rows.groupBy("conv_id", "conv_ts", "revenue", "channel_name").agg(
        F.min(F.struct("ts", "session_id")).alias("first"))
    paths = firsts.groupBy("conv_id", "conv_ts", "revenue").agg(
        F.array_sort(F.collect_list(F.struct("first", "channel_name"))).alias("steps"))
    seconds = F.timestamp_diff("SECOND", F.col("steps")[0]["first"]["ts"], F.col("conv_ts"))
    return paths.groupBy(F.array_join("steps.channel_name", " > ").alias("path")).agg(
        F.count(F.lit(1)).alias("conversions"), F.sum("revenue").alias("revenue"),
        F.avg(seconds / 86400).alias("avg_days"))
