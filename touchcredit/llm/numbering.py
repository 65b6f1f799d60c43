"""Gapless numbers inside groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.llm.common import durable


def number_within(df: DataFrame, group: str, key: list[str], name: str,
                  rows_per_cell: int = 100_000) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... without gaps inside each value of ``group``.

    A group is dealt by a hash of ``key`` into cells of about ``rows_per_cell``
    rows, each cell is numbered by itself, and the cells before it add their
    counts. So no task ever holds a whole group, however large. The number of
    groups must be small (shards, lengths), since a row for each is broadcast; ``key`` should tell rows apart, and
    rows equal in it get different numbers in any order.
    """
    rows = F.xxhash64(*key)
    cells = (df.groupBy(group).count()
             .select(group, F.ceil(F.col("count") / rows_per_cell).alias("_cells")))
    dealt = df.join(F.broadcast(cells), group).withColumn("_cell", F.pmod(rows, F.col("_cells"))).drop("_cells")
    before = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(group, "_cell").count()
              .select(group, "_cell",
                      F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    inside = Window.partitionBy(group, "_cell").orderBy(*key)
    return (dealt.withColumn("_row", F.row_number().over(inside))
            .join(starts, [group, "_cell"])
            .withColumn(name, F.col("_start") + F.col("_row") - 1)
            .drop("_cell", "_row", "_start"))


def number_in_order(df: DataFrame, group: list[str], order: list[str], name: str, count: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... by ``order`` inside each value of ``group``, and ``count``, the rows of the group.

    NULL comes first, also as a group of its own. Rows are sorted over all tasks,
    so a large group is numbered by many of them: each task knows how many rows
    of the group the tasks before it hold.
    """
    keys = [F.col(c).asc_nulls_first() for c in [*group, *order]]
    rows = durable(df.repartitionByRange(*keys).sortWithinPartitions(*keys)
                   .withColumn("_at", F.monotonically_increasing_id())).withColumn("_task", F.shiftright("_at", 33))
    runs = rows.groupBy(*group, "_task").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    whole = Window.partitionBy(*group)
    before = whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select(
        F.col("_task").alias("_run"), *(F.col(c).alias(f"_of_{c}") for c in group), F.sum("_rows").over(whole).alias(count),
        (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    same = F.col("_task") == F.col("_run")
    for c in group:
        same = same & F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    return rows.join(starts, same).select(*df.columns, (F.col("_at") + F.col("_shift")).alias(name), count)
