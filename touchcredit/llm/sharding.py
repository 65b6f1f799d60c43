"""Dealing documents to shards of equal bytes by longest processing time first.

Documents with the same text must stay together. Large groups of copies are
placed one by one; all others are first put into bundles by size class and text
hash. Both lists are bounded whatever the input, so the driver can sort them by
size and hand each to the least-loaded shard from a heap.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.llm.common import durable
from touchcredit.llm.numbering import number_within


def assign_shards(sizes: list[tuple[str, int]], shards: int) -> dict[str, int]:
    """Largest first, each item to the shard with the fewest bytes so far."""
    heap = [(0, s) for s in range(shards)]
    out = {}
    for item, size in sorted(sizes, key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(heap)
        out[item] = shard
        heapq.heappush(heap, (load + size, shard))
    return out


def shard_documents(docs: DataFrame, shards: int = 8, bundles: int = 256,
                    parts: int = 1000, keep: tuple[str, ...] = ()) -> DataFrame:
    """The shard and slot of every document.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).
    A NULL text counts as empty; rows with equal texts share a shard; repeated
    rows get slots of their own; an empty table gives no rows. ``bundles`` is the number of
    bundles per power of two of the size; a group of copies larger than a
    ``parts``-th of a shard is placed by itself (at most ``shards * parts``). Columns
    named in ``keep`` are returned too.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("copies"), *keep)
    rows = durable(rows)
    total = rows.agg(F.sum("size")).first()[0]
    if total is None:
        return rows.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"),
                           F.lit(0).cast("bigint").alias("slot"), *keep)
    large = (rows.groupBy("copies").agg(F.sum("size").alias("bytes"))
             .filter(F.col("bytes") * shards * parts > total)
             .select("copies", F.concat(F.lit("copies "), "copies").alias("own")))
    bundle = F.concat_ws(" ", F.floor(F.log2("size")), F.pmod("copies", F.lit(bundles)))
    items = (rows.join(F.broadcast(large), "copies", "left")
             .withColumn("item", F.coalesce("own", bundle)).drop("own", "copies"))
    sizes = [tuple(r) for r in items.groupBy("item").agg(F.sum("size")).collect()]
    plan = spark.createDataFrame(list(assign_shards(sizes, shards).items()), "item string, shard int")
    placed = items.join(F.broadcast(plan), "item").drop("item")
    return number_within(placed, "shard", ["doc_id", "text_crc32"], "slot")


def write_shards(docs: DataFrame, path: str, shards: int = 8) -> None:
    """Write every document once, in one folder per shard, ordered by slot inside each file.

    Files have the columns of ``docs`` and ``slot``; the shard is in the folder's name.
    They replace columns of these names.
    """
    placed = shard_documents(docs.select("doc_id", "text", F.struct("*").alias("document")), shards, keep=("document",))
    (placed.select(*(F.col("document")[c].alias(c) for c in docs.columns if c not in ("shard", "slot")), "shard", "slot")
     .repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
