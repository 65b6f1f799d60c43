"""A Merkle manifest of a dataset: one digest for all documents, and a proof for each.

The leaves of a source, in the order of their ids, are hashed in runs of 16, the
digests again in runs of 16, and so on to one digest per source; the sources are
hashed likewise to one root. What is stored are records from a digest to the
digests it was made of. Proofs are read from them downwards: requests start at
the root, follow the digits of their rank in base 16 and collect the children not
chosen. Requests go together as long as their digits agree, so all levels above
the leaves cost a fifteenth of the leaves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchcredit.llm.common import durable
from touchcredit.llm.numbering import number_in_order

RUN = 16
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf(*values: Column | str) -> Column:
    """Digest of values in order, each with its length in bytes; NULL differs from any text."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def joined(digests: Column) -> Column:
    return F.array_join(digests, "")


def fold(digest: Column, path: Column) -> Column:
    """The root that follows from a leaf and its siblings."""
    return F.aggregate(path, digest, lambda below, run: F.sha2(F.concat(run["left"], below, run["right"]), 256))


def path_digest(path: Column) -> Column:
    """Digest of all siblings from the leaf upwards, left to right."""
    return F.sha2(joined(F.transform(path, lambda run: F.concat(run["left"], run["right"]))), 256)


def _grow(nodes: DataFrame, group: list[str]) -> tuple[list[DataFrame], DataFrame]:
    """The records of each level above ``nodes`` (rank, n, digest), and each group's top with its height."""
    most = nodes.agg(F.max("n")).first()[0] or 1
    levels, tops = [], []
    while True:
        tops.append(nodes.filter("n = 1").select(*group, "digest", F.lit(len(levels)).alias("height")))
        if most == 1:
            return levels, reduce(DataFrame.union, tops)
        runs = (nodes.filter("n > 1").groupBy(*group, F.expr(f"rank div {RUN}").alias("run"))
                .agg(F.max("n").alias("below"), F.array_sort(F.collect_list(F.struct("rank", "digest"))).alias("nodes")))
        nodes = durable(runs.select(*group, F.col("run").alias("rank"), F.expr(f"(below + {RUN - 1}) div {RUN}").alias("n"),
                                    F.col("nodes.digest").alias("children"))
                        .withColumn("digest", F.sha2(joined(F.col("children")), 256)))
        levels.append(nodes)
        most = -(-most // RUN)


def _records(level: DataFrame) -> DataFrame:
    """The children of each digest, to be joined to nodes with paths.

    Both sides are shuffled: a path takes kilobytes, far more than Spark reckons for
    it, so a join left to itself would send all of them through the driver.
    """
    return level.select("digest", "children").dropDuplicates(["digest"]).hint("merge")


def _siblings(children: str, digit: str) -> Column:
    """The children before and after the chosen one."""
    chosen = F.col(digit)
    return F.struct(joined(F.slice(children, 1, chosen)).alias("left"),
                    joined(F.slice(children, chosen + 2, F.lit(RUN))).alias("right"))


def _descend(nodes: DataFrame, level: DataFrame) -> DataFrame:
    """From nodes (digest, rank, path) to their children, each with its siblings added to the path."""
    kept = [c for c in nodes.columns if c not in ("digest", "rank", "path")]
    return (nodes.join(_records(level), "digest")
            .select(*kept, "rank", "path", "children", F.posexplode("children").alias("digit", "digest"))
            .select(*kept, "digest", (F.col("rank") * RUN + F.col("digit")).alias("rank"),
                    F.array_append("path", _siblings("children", "digit")).alias("path")))


def proofs(docs: DataFrame, received: Column | None = None) -> DataFrame:
    """The manifest of ``docs`` and the proof of every document.

    Returns ``doc_id``, ``leaf``, ``received``, ``subroot`` (of its source),
    ``root`` and ``path``: the siblings (``left``, ``right``) from the leaf up to the
    root. ``received`` is the digest of the document as it is to be verified, by
    default its leaf; :func:`fold` takes it to the root it would give. A NULL
    source is a source of its own and comes first, like a NULL id. Repeated rows
    are leaves of their own; an empty table gives no rows; other columns are ignored.
    """
    own = leaf(*COLUMNS)
    leaves = durable(docs.select("source", "doc_id", own.alias("digest"), (own if received is None else received).alias("received")))
    leaves = durable(number_in_order(leaves, ["source"], ["doc_id", "digest"], "rank", "n"))
    levels, tops = _grow(leaves.select("source", "rank", "n", "digest"), ["source"])
    sources = durable(number_in_order(tops, [], ["source"], "rank", "n"))
    upper, top = _grow(sources, [])

    empty = F.array().cast("array<struct<left:string,right:string>>")
    at = top.select("digest", F.col("digest").alias("root"), F.lit(0).cast("long").alias("rank"), empty.alias("path"))
    for level in reversed(upper):
        at = _descend(at, level)
    at = durable(at.join(sources.select("rank", "source", "height"), "rank").select(
        "source", "height", F.col("digest").alias("subroot"), "digest", "root", F.lit(0).cast("long").alias("rank"), "path"))
    nodes = at.filter(F.col("height") == len(levels))
    for k in range(len(levels) - 1, 0, -1):
        nodes = _descend(nodes, levels[k]).unionByName(at.filter(F.col("height") == k))
    if levels:  # a source of one document has no run
        nodes = nodes.join(_records(levels[0]), "digest").unionByName(
            at.filter("height = 0").withColumn("children", F.lit(None).cast("array<string>")))
    else:
        nodes = nodes.withColumn("children", F.lit(None).cast("array<string>"))

    asked = leaves.groupBy(F.col("source").alias("of"), F.expr(f"rank div {RUN}").alias("run")).agg(F.collect_list(
        F.struct((F.col("rank") % RUN).cast("int").alias("digit"), "doc_id", F.col("digest").alias("leaf"), "received")).alias("asked"))
    found = nodes.join(asked.hint("merge"), (F.col("rank") == F.col("run")) & F.col("source").eqNullSafe(F.col("of")))
    path = F.when(F.col("children").isNull(), F.col("path")).otherwise(
        F.array_append("path", _siblings("children", "digit")))
    return (found.select("subroot", "root", "path", "children", F.inline("asked"))
            .select("doc_id", "leaf", "received", "subroot", "root", F.reverse(path).alias("path")))
