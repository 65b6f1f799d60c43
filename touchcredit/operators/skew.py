"""Skew handling: splitting hot join keys and ranking inside very large groups.

One visitor id (an unresolved or bot visitor) can own a large share of all
sessions. A plain equi-join or window on ``user_id`` would send that whole share
to a single task. Two tools keep every task bounded:

* :func:`split_hot_keys` finds keys with many rows (by counts per hash bucket, so
  this costs one small shuffle), and spreads each key with more than ``split_rows``
  rows over ``ceil(rows / split_rows)`` salt buckets. The other side of the join
  is replicated once per bucket for those keys only. The hot-key table holds at
  most ``rows / split_rows`` entries, which bounds what is broadcast.
* :func:`rank_by_parts` ranks the rows of a large group part by part (such as
  day by day) and adds the sizes of the parts ranked before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows per salt bucket: a key with more rows than this is split.
DEFAULT_SPLIT_ROWS = 250_000

# So few that each task sends a short list of counts, so many that few ordinary keys share one with a hot key.
HASH_BUCKETS = 1 << 16


def hot_keys(df: DataFrame, key: str, split_rows: int = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """Keys of ``df`` with more than ``split_rows`` rows and their bucket count ``n_split``.

    At most ``count(df) / split_rows`` rows, so it is safe to broadcast. Rows are first
    counted per hash bucket, since most keys have few rows and need no count of their own.
    """
    rows = df.select(key, F.pmod(F.xxhash64(key), F.lit(HASH_BUCKETS)).cast("int").alias("_bucket"))
    large = rows.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > split_rows)
    counts = rows.join(F.broadcast(large.select("_bucket")), "_bucket", "left_semi").groupBy(key).agg(
        F.count(F.lit(1)).alias("_rows"))
    return counts.where(F.col("_rows") > split_rows).select(
        key, F.ceil(F.col("_rows") / F.lit(split_rows)).cast("int").alias("n_split")
    )


def salt_rows(df: DataFrame, hot: DataFrame, key: str, spread_by: str) -> DataFrame:
    """Add ``salt`` (0 for ordinary keys, a hash bucket for hot ones) and ``n_split``."""
    joined = df.join(F.broadcast(hot), key, "left")
    n_split = F.coalesce(F.col("n_split"), F.lit(1))
    return joined.withColumn("n_split", n_split).withColumn(
        "salt", F.pmod(F.xxhash64(F.col(spread_by)), F.col("n_split")).cast("int")
    )


def replicate_rows(df: DataFrame, hot: DataFrame, key: str) -> DataFrame:
    """One copy of each row per salt bucket of its key (a single copy for ordinary keys)."""
    joined = df.join(F.broadcast(hot), key, "left")
    n_split = F.coalesce(F.col("n_split"), F.lit(1))
    return joined.withColumn("n_split", n_split).withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.col("n_split") - 1))
    )


def replicate_by_split(df: DataFrame) -> DataFrame:
    """Replicate rows that already carry ``n_split`` once per bucket, as ``salt``."""
    return df.withColumn("salt", F.explode(F.sequence(F.lit(0), F.col("n_split") - 1)))


def split_hot_keys(big: DataFrame, small: DataFrame, key: str, spread_by: str,
                   split_rows: int = DEFAULT_SPLIT_ROWS) -> tuple[DataFrame, DataFrame]:
    """Salt ``big`` and replicate ``small`` so that a join on (key, salt) has no hot task."""
    hot = hot_keys(big, key, split_rows)
    return salt_rows(big, hot, key, spread_by), replicate_rows(small, hot, key)


def rank_by_parts(df: DataFrame, group: str, parts: list[str], order: list[str],
                  name: str = "rn") -> DataFrame:
    """``row_number()`` over ``group`` by ``parts`` then ``order``, all descending.

    Each part of a group is ranked by itself, so a task holds one part at most.
    ``order`` must end with a column that is unique inside a group.
    """
    down = lambda names: [F.col(c).desc() for c in names]
    inside = df.withColumn("_inside", F.row_number().over(Window.partitionBy(group, *parts).orderBy(*down(order))))
    before = Window.partitionBy(group).orderBy(*down(parts)).rowsBetween(Window.unboundedPreceding, -1)
    offsets = df.groupBy(group, *parts).agg(F.count(F.lit(1)).alias("_size")).select(
        group, *parts, F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    return inside.join(offsets, [group, *parts]).withColumn(
        name, (F.col("_inside") + F.col("_before")).cast("int")).drop("_inside", "_before")
