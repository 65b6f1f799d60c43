"""Store steps of the attribution job: creating, appending, replacing and exporting tables.

Every step validates its input before it changes a table, publishes its changes
at once, and can be rerun: a second run with the same input leaves the tables as
the first one did.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit import schemas
from touchcredit.functions import kpis
from touchcredit.operators import quality, reporting, responses
from touchcredit.sinks.store import ATTRIBUTION, REPORT, TableStore, attribution_rows

EXPORT_SCHEMA = (
    "channel_name string, date string, cost double, ihc double, ihc_revenue double, "
    "CPO double, ROAS double"
)


class NoUsableReply(RuntimeError):
    """No stored scorer reply has a success or partial-success status."""


# ---------------------------------------------------------------- tables


def create_output_tables(spark: SparkSession, store: TableStore) -> DataFrame:
    """Create both output tables unless they exist; list the columns the stored tables declare."""
    rows = []
    with store.together():
        for name in (ATTRIBUTION, REPORT):
            store.create(name)
            columns, key = store.declared(name)
            for f in columns.fields:
                pos = key.index(f.name) + 1 if f.name in key else None
                rows.append((name, f.name, f.dataType.simpleString(), f.nullable, pos))
    return spark.createDataFrame(
        rows,
        "table_name string, column_name string, data_type string, nullable boolean, "
        "key_position int",
    )


# ---------------------------------------------------------------- attribution


def dated(rows: DataFrame, conversions: DataFrame) -> DataFrame:
    """Attribution rows with the partition column: the date of their clean conversion."""
    return rows.join(conversions.select("conv_id", "conv_date"), "conv_id", "left")


def accept_batches(scores: DataFrame, stored: DataFrame) -> DataFrame:
    """Decide which reply batches may be appended, as if processed one by one in batch order.

    A batch is rejected when one of its (conversion, session) pairs repeats inside
    it, is already stored, or belongs to an earlier accepted batch. The
    sequential rule is evaluated in rounds on the cluster: in each round every
    undecided batch that is the earliest undecided holder of all its pairs is
    accepted, and every batch sharing a pair with an accepted batch is rejected.
    Each round settles at least the earliest undecided batch, and in practice a
    round settles almost all of them. Returns ``batch_id, accepted``.
    """
    pairs = scores.select("batch_id", "conversion_id", "session_id")
    batches = pairs.select("batch_id").distinct()
    bad_inside = responses.within_batch_repeats(scores)
    clash = pairs.join(
        stored.select(F.col("conv_id").alias("conversion_id"), "session_id"),
        ["conversion_id", "session_id"], "left_semi",
    ).select("batch_id").distinct()
    rejected = bad_inside.unionByName(clash).distinct().withColumn("accepted", F.lit(False))
    decided = rejected.checkpoint()
    members = pairs.distinct().join(decided, "batch_id", "left_anti").checkpoint()
    while not members.isEmpty():
        first = members.groupBy("conversion_id", "session_id").agg(F.min("batch_id").alias("first"))
        held = members.join(first, ["conversion_id", "session_id"])
        winners = held.groupBy("batch_id").agg(
            F.bool_and(F.col("batch_id") == F.col("first")).alias("all_first")
        ).where("all_first").select("batch_id")
        taken = members.join(winners, "batch_id", "left_semi").select("conversion_id", "session_id")
        losers = members.join(winners, "batch_id", "left_anti").join(
            taken, ["conversion_id", "session_id"], "left_semi").select("batch_id").distinct()
        now = winners.withColumn("accepted", F.lit(True)).unionByName(
            losers.withColumn("accepted", F.lit(False))).checkpoint()
        if now.isEmpty():  # only batches without a whole key are left
            break
        decided = decided.unionByName(now).checkpoint()
        members = members.join(now, "batch_id", "left_anti").checkpoint()
    return batches.join(decided, "batch_id", "left").select(
        "batch_id", F.coalesce("accepted", F.lit(False)).alias("accepted")
    )


def append_reply_scores(store: TableStore, replies: DataFrame, conversions: DataFrame) -> DataFrame:
    """Append the scores of stored replies batch by batch; returns ``batch_id, accepted``.

    Only usable replies count. Stored rows are never rewritten: accepted rows
    are appended in one job, and the rejected batch ids are recorded in the
    store's ``rejected_batches`` folder.
    """
    scores = responses.score_rows(responses.parse_replies(replies))
    verdicts = accept_batches(scores, attribution_rows(store)).checkpoint()
    accepted = scores.join(verdicts.where("accepted"), "batch_id", "left_semi")
    new_rows = accepted.select(F.col("conversion_id").alias("conv_id"), "session_id", "ihc")
    store.append(ATTRIBUTION, dated(new_rows, conversions))
    verdicts.where(~F.col("accepted")).select("batch_id").write.mode("append").parquet(
        f"{store.root}/rejected_batches")
    return verdicts


def record_reply_outcomes(store: TableStore, parsed: DataFrame) -> None:
    """Write one status row per reply batch and one row per partial-failure message."""
    responses.scoring_status(parsed).write.mode("overwrite").parquet(f"{store.root}/scoring_status")
    responses.scoring_errors(parsed).write.mode("overwrite").parquet(f"{store.root}/scoring_errors")


def replace_with_latest_reply(store: TableStore, replies: DataFrame,
                              conversions: DataFrame) -> None:
    """Empty the attribution table and insert the latest usable reply's scores.

    The new rows are written and checked before they take the place of the old.
    With no usable reply, or one that breaks a constraint, the table is left as it
    was and an error is raised.
    """
    parsed = responses.parse_replies(replies)
    latest = responses.latest_usable_reply(parsed).checkpoint()
    if latest.isEmpty():
        raise NoUsableReply("no stored reply has status 200 or 206")
    rows = responses.score_rows(latest).select(
        F.col("conversion_id").alias("conv_id"), "session_id", "ihc")
    store.overwrite(ATTRIBUTION, dated(rows, conversions))


def load_reply_scores(store: TableStore, replies: DataFrame, conversions: DataFrame,
                      sent: DataFrame | None = None) -> None:
    """Merge usable reply scores per conversion: the latest reply's rows replace stored ones.

    With ``sent`` (``conv_id, session_id``), only scores of those journey rows count:
    a scorer may name other sessions of the buyer, too.

    All replies are parsed and classified first (status and error rows are
    recorded); the attribution table changes only after that.
    """
    parsed = store.staged(responses.parse_replies(replies), "parsed_replies")
    record_reply_outcomes(store, parsed)
    scores = responses.score_rows(parsed)
    candidates = responses.latest_scores_per_conversion(scores)
    if sent is not None:
        candidates = candidates.join(sent, ["conv_id", "session_id"], "left_semi")
    _replace_conversions(store, candidates, conversions)


def _replace_conversions(store: TableStore, new_rows: DataFrame, conversions: DataFrame,
                         replaced: DataFrame | None = None, whole_dates: list[str] = ()) -> None:
    """Give every conversion in ``replaced`` (default: those in ``new_rows``) exactly ``new_rows``.

    ``replaced`` lists ``conv_id`` of conversions whose stored rows go, wherever
    they are stored: credit that came before its conversion has no date. All rows
    of ``whole_dates`` go as well. Only the partitions concerned are written anew.
    """
    replaced = (replaced if replaced is not None else new_rows).select("conv_id").distinct()
    new_dated = dated(new_rows, conversions)
    table = store.read(ATTRIBUTION)
    in_dates = F.coalesce(F.col("conv_date").isin(list(whole_dates)), F.lit(False))
    old = table.join(replaced, "conv_id", "left_semi").select("conv_date").unionByName(
        table.where(in_dates).select("conv_date"))
    dates = [r.conv_date for r in old.unionByName(new_dated.select("conv_date")).distinct().collect()]
    touched = F.col("conv_date").isin([d for d in dates if d is not None])
    if None in dates:
        touched = touched | F.col("conv_date").isNull()
    keep = table.where(touched & ~in_dates).join(replaced, "conv_id", "left_anti")
    store.replace_partitions(ATTRIBUTION, keep.unionByName(new_dated.select(*keep.columns)), dates)


def upsert_native_credit(store: TableStore, credit: DataFrame, conversions: DataFrame,
                         replaced_dates: list[str]) -> None:
    """Replace whole conversion dates with native credit.

    ``credit`` holds the new rows of every clean conversion dated in
    ``replaced_dates``; their sums are checked before anything is written. A
    replaced date without any new row is left empty.
    """
    quality.assert_credit_sums(credit)
    of_dates = conversions.where(F.col("conv_date").isin(replaced_dates))
    _replace_conversions(store, credit, conversions, of_dates, replaced_dates)


def add_credit(store: TableStore, credit: DataFrame, conversions: DataFrame,
               credited: DataFrame | None = None) -> None:
    """Give each conversion in ``credited`` exactly its rows of ``credit`` (idempotent).

    A conversion listed in ``credited`` without rows in ``credit`` loses its
    stored rows. The credit sums are checked before anything is written.
    """
    quality.assert_credit_sums(credit)
    _replace_conversions(store, credit, conversions, credited)


# ---------------------------------------------------------------- report


def insert_report_rows(store: TableStore, computed: DataFrame) -> None:
    """Add computed rows only for channel-days not stored yet (first write wins)."""
    store.append(REPORT, reporting.insert_new_channel_days(computed, store.read(REPORT)))


def refresh_report_dates(store: TableStore, computed: DataFrame) -> None:
    """Replace every date present in ``computed`` with its rows; other dates stay."""
    store.replace_partitions(REPORT, computed)


def _write_csv(report: DataFrame, path: str, replace: bool) -> None:
    """The report plus CPO and ROAS as one CSV file with a header, sorted by date and channel.

    The report has one row per channel and day, so one task writes it, beside its
    place. The finished file is then moved there. Text is written exactly, spaces included.
    """
    spark = report.sparkSession
    fs = spark._jvm.org.apache.hadoop.fs
    target = fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(target) and not replace:
        raise FileExistsError(f"{path} exists already")
    beside = f"{path}-{uuid.uuid4().hex}"
    (kpis.with_kpis(report).orderBy("date", "channel_name").coalesce(1).write
     .option("header", True)
     .option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(beside))
    written = next(s.getPath() for s in files.listStatus(fs.Path(beside)) if s.getPath().getName().startswith("part-"))
    rename = spark._jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, int(replace))
    if replace:
        options[0] = rename.OVERWRITE
    spark._jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        files.getUri(), spark._jsc.hadoopConfiguration()).rename(written, files.makeQualified(target), options)
    files.delete(fs.Path(beside), True)


def export_csv(report: DataFrame, path: str) -> None:
    """Write the report to the CSV file ``path``, in place of a former one."""
    _write_csv(report, path, replace=True)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(EXPORT_SCHEMA).option("header", True).option(
        "escape", '"').option("multiLine", True).option("mode", "FAILFAST").csv(path)


def snapshot_path(prefix: str, stamp) -> str:
    """``prefix/channel_reporting_yyyyMMdd_HHmmss.csv`` for a caller-given timestamp."""
    return f"{prefix.rstrip('/')}/channel_reporting_{stamp.strftime('%Y%m%d_%H%M%S')}.csv"


def publish_snapshot(report: DataFrame, prefix: str, stamp) -> str:
    """Write a dated copy of the export; fails, changing nothing, when it already exists."""
    path = snapshot_path(prefix, stamp)
    _write_csv(report, path, replace=False)
    return path
