"""Vectors of one length, and queries met with all rows in blocks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.llm.common import durable

ROWS = 2048  # about so many rows and queries meet in one task, which bounds its memory
QUERIES = 4096


def usable(rows: DataFrame, *columns: str) -> DataFrame:
    """``vec_id``, ``embedding`` and ``columns`` of the rows that can be compared, written once.

    Left out are rows with a NULL id, vector or column, an empty vector, a component
    that is NULL or not finite, or another length than most vectors have. A vec_id
    that repeats counts once, with the least of its values.
    """
    finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))  # NaN counts as larger
    whole = rows.filter(finite & (F.size("embedding") > 0)).dropna(subset=["vec_id", *columns])
    lengths = whole.groupBy(F.size("embedding").alias("length")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    values = F.min(F.struct(*columns, "embedding")).alias("values")
    return durable(whole.filter(F.size("embedding") == (most.length if most else 0))
                   .groupBy("vec_id").agg(values).select("vec_id", "values.*"))


def matrix(table: pa.Table) -> np.ndarray:
    """The embeddings of a table as rows of doubles."""
    values = table["embedding"].combine_chunks().flatten()
    return values.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(table), -1)


def in_blocks(queries: DataFrame, rows: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table],
              schema: str) -> DataFrame:
    """What ``search(queries, rows)`` returns for every block of queries and every block of rows.

    Both are dealt to blocks by a hash of ``vec_id``, so no task holds more than two blocks.
    """
    across, down = -(-queries.count() // QUERIES) or 1, -(-rows.count() // ROWS) or 1
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    copies = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    asking = queries.select("*", block(across).alias("_across"), copies(down).alias("_down"))
    asked = rows.select("*", block(down).alias("_down"), copies(across).alias("_across"))
    return (asking.groupBy("_across", "_down").cogroup(asked.groupBy("_across", "_down"))
            .applyInArrow(search, schema))
