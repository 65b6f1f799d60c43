"""Validation, de-duplication and quarantine of the raw inputs.

Each raw table is first collapsed to its distinct rows with a copy count
(``groupBy`` on every column, so partial aggregation removes repeats on the map
side even when one row is stored millions of times). Every distinct row then
gets the first reason it fails, if any. A key with two or more different valid
rows is a conflict, and all of its versions are quarantined.

Clean rows and quarantined rows together account for every stored row:
``stored rows = sum(n_copies of quarantined rows) + copies behind clean rows``.

The clean tables alone do not need copy counts, so :func:`clean_sessions` and
its siblings take a shorter path with one shuffle (see :func:`_single_version`);
:func:`check_sessions` and its siblings give both outputs from one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchcredit import schemas
from touchcredit.functions.timestamps import event_ts
from touchcredit.operators.traffic import packed, unpacked

SESSION_COLUMNS = schemas.SESSION_SOURCES.fieldNames()
CONVERSION_COLUMNS = schemas.CONVERSIONS.fieldNames()
COST_COLUMNS = schemas.SESSION_COSTS.fieldNames()

SESSION_REQUIRED = ("session_id", "user_id", "event_date", "event_time", "channel_name")
CONVERSION_REQUIRED = ("conv_id", "user_id", "conv_date", "conv_time", "revenue")


def _any_null(cols) -> F.Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def _bad_flags() -> F.Column:
    cond = F.lit(False)
    for c in schemas.FLAG_COLUMNS:
        cond = cond | F.col(c).isNull() | ~F.col(c).isin(0, 1)
    return cond


def _resolve(distinct_rows: DataFrame, key: str, invalid_reason: F.Column) -> DataFrame:
    """Add ``reason`` to distinct rows: the first invalid reason, else a conflict mark.

    ``n_valid_versions`` counts the distinct valid rows sharing the key; only the
    distinct rows move through this shuffle, never the stored copies.
    """
    checked = distinct_rows.withColumn("reason", invalid_reason)
    versions = F.sum(F.when(F.col("reason").isNull(), 1).otherwise(0)).over(
        Window.partitionBy(key)
    )
    return checked.withColumn(
        "reason",
        F.when(
            F.col("reason").isNull() & (versions > 1), F.lit("conflicting_duplicate")
        ).otherwise(F.col("reason")),
    )


def session_row_reason() -> F.Column:
    """First failing row-level check of a session row with ``ts``; NULL when valid."""
    return (
        F.when(_any_null(SESSION_REQUIRED), F.lit("null_required"))
        .when(F.col("ts").isNull(), F.lit("bad_timestamp"))
        .when(_bad_flags(), F.lit("bad_flag"))
    )


def conversion_row_reason() -> F.Column:
    """First failing row-level check of a conversion row with ``ts``; NULL when valid."""
    return F.when(_any_null(CONVERSION_REQUIRED), F.lit("null_required")).when(
        F.col("ts").isNull(), F.lit("bad_timestamp")
    )


def cost_row_reason() -> F.Column:
    return F.when(F.col("session_id").isNull(), F.lit("null_required"))


def with_session_ts(df: DataFrame) -> DataFrame:
    return df.withColumn("ts", event_ts("event_date", "event_time"))


def with_conversion_ts(df: DataFrame) -> DataFrame:
    return df.withColumn("ts", event_ts("conv_date", "conv_time"))


def check_sessions(raw: DataFrame) -> DataFrame:
    """Distinct raw session rows with ``n_copies``, ``ts`` and ``reason`` (NULL when clean)."""
    ids = ("session_id", "user_id")
    distinct_rows = packed(raw, *ids).groupBy(*SESSION_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))
    return unpacked(_resolve(with_session_ts(distinct_rows), "session_id", session_row_reason()), *ids)


def check_conversions(raw: DataFrame) -> DataFrame:
    """Distinct raw conversion rows with ``n_copies``, ``ts`` and ``reason``."""
    distinct_rows = raw.groupBy(*CONVERSION_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))
    return _resolve(with_conversion_ts(distinct_rows), "conv_id", conversion_row_reason())


def check_costs(raw: DataFrame) -> DataFrame:
    """Distinct raw cost rows with ``n_copies`` and ``reason``.

    Grouping treats two NULL costs as equal and a NULL cost as different from
    every number, which is exactly the conflict rule.
    """
    distinct_rows = packed(raw, "session_id").groupBy(*COST_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))
    return unpacked(_resolve(distinct_rows, "session_id", cost_row_reason()), "session_id")


def _normalized(col: str, dtype: str) -> F.Column:
    """Doubles with -0.0 written as 0.0, as grouping compares them."""
    c = F.col(col)
    return F.when(c == 0, F.lit(0.0)).otherwise(c).alias(col) if dtype == "double" else c


def _single_version(valid: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Keys whose valid rows are all one version, with that version's columns.

    One aggregation keyed by ``key`` keeps the set of distinct versions
    (``collect_set`` combines on the map side, so stored copies never cross the
    shuffle and a key's set holds only its distinct versions). This needs a
    single shuffle of the rows, where counting copies for the quarantine needs two.
    """
    types = dict(valid.dtypes)
    rest = [c for c in columns if c != key]
    versions = valid.groupBy(key).agg(
        F.collect_set(F.struct(*[_normalized(c, types[c]) for c in rest])).alias("_v"))
    return versions.where(F.size("_v") == 1).select(key, F.col("_v")[0].alias("_r")).select(
        key, *[F.col(f"_r.{c}").alias(c) for c in rest]).select(*columns)


def clean_sessions(raw: DataFrame) -> DataFrame:
    """One row per session_id with a single valid version: raw columns plus ``ts``."""
    ids = ("session_id", "user_id")
    rows = with_session_ts(raw)
    valid = packed(rows.where(session_row_reason().isNull()), *ids)
    return unpacked(_single_version(valid, "session_id", [*SESSION_COLUMNS, "ts"]), *ids)


def clean_conversions(raw: DataFrame) -> DataFrame:
    """One row per conv_id with a single valid version: raw columns plus ``ts``."""
    rows = with_conversion_ts(raw)
    valid = rows.where(conversion_row_reason().isNull())
    return _single_version(valid, "conv_id", [*CONVERSION_COLUMNS, "ts"])


def clean_costs(raw: DataFrame) -> DataFrame:
    """One row per session_id with a single stored version of its cost."""
    valid = raw.where(cost_row_reason().isNull())
    return _single_version(valid, "session_id", list(COST_COLUMNS))


def session_quarantine(raw: DataFrame) -> DataFrame:
    return (
        check_sessions(raw)
        .where(F.col("reason").isNotNull())
        .select(*SESSION_COLUMNS, "reason", "n_copies")
    )


def conversion_quarantine(raw: DataFrame) -> DataFrame:
    return (
        check_conversions(raw)
        .where(F.col("reason").isNotNull())
        .select(*CONVERSION_COLUMNS, "reason", "n_copies")
    )


def cost_quarantine(raw: DataFrame) -> DataFrame:
    return (
        check_costs(raw)
        .where(F.col("reason").isNotNull())
        .select(*COST_COLUMNS, "reason", "n_copies")
    )


def event_timestamps(sessions_raw: DataFrame, conversions_raw: DataFrame) -> DataFrame:
    """Every stored session and conversion row with its derived timestamp."""
    s = sessions_raw.select(
        F.lit("session").alias("kind"),
        F.col("session_id").alias("id"),
        event_ts("event_date", "event_time").alias("ts"),
    )
    c = conversions_raw.select(
        F.lit("conversion").alias("kind"),
        F.col("conv_id").alias("id"),
        event_ts("conv_date", "conv_time").alias("ts"),
    )
    return s.unionByName(c)
