"""Data-quality checks on the attribution tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit import schemas
from touchcredit.functions.timestamps import event_ts

# Credit from a scorer has four decimals, so a sum may miss 1 by half a unit per row.
SUM_TOLERANCE_PER_ROW = 0.00005


def attribution_sum_check(attribution: DataFrame,
                          tolerance_per_row: float = SUM_TOLERANCE_PER_ROW) -> DataFrame:
    """Per conversion: row count, sum, min and max of credit and whether they are sound."""
    agg = attribution.groupBy("conv_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("ihc").alias("ihc_sum"),
        F.min("ihc").alias("ihc_min"),
        F.max("ihc").alias("ihc_max"),
    )
    ok = (
        (F.abs(F.col("ihc_sum") - 1.0) <= F.lit(tolerance_per_row) * F.col("n_rows"))
        & (F.col("ihc_min") >= 0.0)
        & (F.col("ihc_max") <= 1.0)
    )
    return agg.withColumn("ok", F.coalesce(ok, F.lit(False)))


def assert_credit_sums(attribution: DataFrame,
                       tolerance_per_row: float = SUM_TOLERANCE_PER_ROW) -> None:
    """Raise when any conversion's credit fails :func:`attribution_sum_check`."""
    bad = attribution_sum_check(attribution, tolerance_per_row).where(~F.col("ok"))
    sample = bad.select("conv_id", "ihc_sum").limit(5).collect()
    if sample:
        raise ValueError(f"credit does not sum to 1 for conversions such as {sample}")


# Columns whose timestamp is checked, per table.
TIMESTAMP_PARTS = {
    "session_sources": ("event_date", "event_time"),
    "conversions": ("conv_date", "conv_time"),
}


def _table_checks(name: str, df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Violation counts of one table as (table_name, check_name, violations) rows."""
    counts = []
    for c in df.columns:
        if name == "session_costs" and c == "cost":
            continue
        counts.append((f"null_{c}", F.count_if(F.col(c).isNull())))
    if name == "session_sources":
        for c in schemas.FLAG_COLUMNS:
            counts.append((f"flag_{c}", F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(0, 1))))
    if name in TIMESTAMP_PARTS:
        d, t = TIMESTAMP_PARTS[name]
        counts.append(
            ("bad_timestamp",
             F.count_if(F.col(d).isNotNull() & F.col(t).isNotNull() & event_ts(d, t).isNull()))
        )
    single = df.agg(*[expr.alias(check) for check, expr in counts])
    stacked = single.select(
        F.explode(
            F.array(*[F.struct(F.lit(check).alias("check_name"),
                               F.col(check).cast("bigint").alias("violations"))
                      for check, _ in counts])
        ).alias("v")
    ).select("v.*")
    dup = (
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint")
             .alias("violations"))
        .select(F.lit("duplicate_key").alias("check_name"), "violations")
    )
    return stacked.unionByName(dup).select(F.lit(name).alias("table_name"), "check_name",
                                           "violations")


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows breaking keys, required columns, flag ranges and timestamp formats.

    ``tables`` maps the five table names to their stored DataFrames; the report
    table is checked with the key (channel_name, report_date) as stored.
    """
    keys = dict(schemas.TABLE_KEYS)
    keys["channel_reporting"] = ("channel_name", "report_date")
    parts = [_table_checks(name, df, keys[name]) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)
