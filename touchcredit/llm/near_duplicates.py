"""Near-duplicate documents by min-max hashing, confirmed on the full shingle sets.

Each permutation gives two signature values, its smallest and its largest hash,
so half the hash evaluations fill the bands. Documents that share a band are
candidates. Within a bucket no pairs are formed at first: every document is compared
with one hub, then with the hubs of its other buckets that are still in another
component, then with the likeliest of a few members of each bucket's largest
component. Members that end up in one component need no further comparison, and
only what is still apart is compared in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from touchcredit.llm.common import durable
from touchcredit.llm.components import components

PERMUTATIONS = 48
BAND = 4  # 24 bands of 4: a pair at similarity 0.8 is missed about 3 times in a million
_random = np.random.default_rng(20240229)
MASKS = _random.integers(0, 2**64, PERMUTATIONS, dtype=np.uint64)
FACTORS = _random.integers(0, 2**64, PERMUTATIONS, dtype=np.uint64) | np.uint64(1)
PLACES = _random.integers(0, 2**64, 64, dtype=np.uint64) | np.uint64(1)
DRAWS = 8  # members of a bucket's largest component among which a document outside it looks for the likeliest
SPLIT_ROWS = 500  # a bucket with more rows is compared in several tasks
BROADCAST_SHINGLES = 4_000_000  # up to 32 MB of sets are sent to all executors, more are joined by a shuffle


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles, A-Z lower-cased.

    A text of fewer words than ``size`` is one shingle; one without words has none.
    """
    words = (text or "").encode().lower().split()
    if len(words) < size:
        return np.array([xxh3_64_intdigest(b" ".join(words))] if words else [], np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - size + 1
    mixed = sum(hashes[i:i + n] * PLACES[i] for i in range(size))
    return np.unique((mixed ^ (mixed >> np.uint64(31))) * PLACES[-1])


def signature(hashes: np.ndarray) -> np.ndarray:
    """Smallest and largest hash of a shingle set under each permutation."""
    out = np.empty(2 * PERMUTATIONS, np.uint64)
    for i in range(PERMUTATIONS):
        permuted = (hashes ^ MASKS[i]) * FACTORS[i]
        out[2 * i], out[2 * i + 1] = permuted.min(), permuted.max()
    return out


def bands(values: np.ndarray) -> np.ndarray:
    """Hashes of the signature in runs of ``BAND`` values."""
    rows = values.reshape(-1, BAND)
    return ((rows * PLACES[:BAND]).sum(axis=1, dtype=np.uint64) ^ np.arange(len(rows), dtype=np.uint64)) * PLACES[-1]


def parities(hashes: np.ndarray) -> np.ndarray:
    """Whether each of 512 cells holds an odd number of the set's hashes, one bit a cell.

    Cells that differ between two sets each hold a shingle that only one of them has.
    """
    cells = np.bincount((hashes >> np.uint64(55)).astype(np.int64), minlength=512)
    return np.packbits(cells & 1 == 1).view(np.int64)


def signatures(text: Column, size: int) -> Column:
    """Set size, a digest of the set, the band hashes and the parities of each text."""
    kind = pa.struct([("n", pa.int64()), ("digest", pa.binary()), ("bands", pa.list_(pa.int64())),
                      ("odd", pa.list_(pa.int64()))])

    @arrow_udf("n long, digest binary, bands array<long>, odd array<long>")
    def sign(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            s = shingles(text.as_py(), size)
            values = signature(s) if len(s) else np.empty(0, np.uint64)
            out.append({"n": len(s), "digest": xxh3_128_digest(s.tobytes()),
                        "bands": bands(values).view(np.int64), "odd": parities(s)})
        return pa.array(out, kind)

    return sign(text)


def _unequal() -> Column:
    """Cells in which the parities of the profiles ``x`` and ``y`` differ."""
    return sum(F.bit_count(F.get("x.odd", F.lit(i)).bitwiseXOR(F.get("y.odd", F.lit(i)))) for i in range(8))


def possible(percent: int) -> Column:
    """Whether the profiles ``x`` and ``y`` leave a link possible.

    The overlap of two sets can't exceed the shingles that either shares with any
    text at all, and two sets differ in at least as many shingles as their parities
    differ in cells; both bounds are exact.
    """
    both = F.col("x.n") + F.col("y.n")
    return (((100 + percent) * F.least("x.shared", "y.shared") >= percent * both)
            & ((100 + percent) * _unequal() <= (100 - percent) * both))


def shingle_sets(text: Column, size: int) -> Column:
    @arrow_udf("array<long>")
    def sets(texts: pa.Array) -> pa.Array:
        return pa.array([shingles(t.as_py(), size).view(np.int64) for t in texts], pa.list_(pa.int64()))

    return sets(text)


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets overlap by at least ``percent`` of their union."""
    pairs = durable(pairs.distinct())
    ids = durable(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    used = sets.join(ids, "id", "left_semi")
    size = used.agg(F.sum("n")).first()[0] or 0
    sent = F.broadcast if size <= BROADCAST_SHINGLES else lambda rows: rows
    side = lambda end: sent(used.select(F.col("id").alias(end), F.col("set").alias(f"set_{end}")))
    both = F.size(F.array_intersect("set_a", "set_b"))
    return durable(pairs.join(side("a"), "a").join(side("b"), "b")
                   .filter((100 + percent) * both >= percent * (F.size("set_a") + F.size("set_b")))
                   .select("a", "b"))


def _profiles(classes: DataFrame, sets: DataFrame) -> DataFrame:
    """Per class: set size, how many of its shingles any other class has, and parities."""
    private = (sets.select("id", F.explode("set").alias("shingle")).groupBy("shingle")
               .agg(F.min("id").alias("id"), F.count("*").alias("m")).filter("m = 1")
               .groupBy("id").agg(F.count("*").alias("private")))
    return durable(classes.join(sets.select("id").distinct(), "id", "left_semi").join(private, "id", "left")
                   .select("id", "bands", F.struct("n", (F.col("n") - F.coalesce("private", F.lit(0))).alias("shared"),
                                          "odd").alias("x")))


def _likeliest_in_main(buckets: DataFrame, profiles: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Each class outside the largest component of a bucket with the likeliest of some of its members.

    A group of near copies leaves some behind that are too far from its hubs but close to
    other members. Every bucket offers ``DRAWS`` members at most, so the work grows with
    the number of classes, not with their pairs.
    """
    rows = durable(buckets.select("bucket", "id").join(labels, "id", "left").select(
        "bucket", "id", F.coalesce("component", "id").alias("label")))
    draws = F.array(*(F.min(F.struct(F.xxhash64("id", F.lit(i)).alias("draw"), "id")) for i in range(DRAWS)))
    main = (rows.groupBy("bucket", "label").agg(F.count("*").alias("m"), draws.alias("drawn")).groupBy("bucket")
            .agg(F.max(F.struct("m", "label", "drawn")).alias("top"), F.count("*").alias("labels"))
            .filter("labels > 1").select("bucket", F.col("top.label").alias("main"), F.col("top.drawn.id").alias("drawn")))
    offers = rows.join(main, "bucket").filter("label != main").select(
        "id", F.explode(F.array_distinct("drawn")).alias("other")).distinct()
    profile = profiles.select("id", "x")
    return (offers.join(profile, "id").join(profile.select(F.col("id").alias("other"), F.col("x").alias("y")), "other")
            .filter(possible(percent)).groupBy("id")
            .agg(F.min(F.struct((_unequal() / (F.col("x.n") + F.col("y.n"))).alias("far"), "other")).alias("best"))
            .select(F.least("id", "best.other").alias("a"), F.greatest("id", "best.other").alias("b")))


def _pairs_apart(buckets: DataFrame, profiles: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Possible pairs of classes that share a bucket but not yet a component.

    The largest component of a bucket is compared with the others, never with
    itself. The rows of a large bucket are dealt to several tasks. A pair comes
    from the least of the buckets that it shares, and so only once.
    """
    rows = durable(buckets.join(labels, "id", "left").join(profiles, "id").select(
        "bucket", "id", F.coalesce("component", "id").alias("label"), "x", "bands"))
    several = (rows.groupBy("bucket", "label").count().groupBy("bucket")
               .agg(F.max(F.struct("count", "label")).alias("top"), F.sum("count").alias("m"),
                    F.count("*").alias("labels")).filter("labels > 1")
               .select("bucket", F.col("top.label").alias("main"), F.ceil(F.col("m") / SPLIT_ROWS).alias("parts")))
    rows = rows.join(several, "bucket")
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    one = rows.filter("label != main").select("bucket", part.alias("part"), "id", "label", "x", "bands")
    other = rows.select("bucket", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                        F.col("id").alias("id2"), F.col("label").alias("label2"), F.col("x").alias("y"),
                        F.col("bands").alias("bands2"), (F.col("label") == F.col("main")).alias("in_main"))
    met = ((one.bucket == other.bucket) & (one.part == other.part) & (F.col("label") != F.col("label2"))
           & (F.col("in_main") | (F.col("id") < F.col("id2"))) & possible(percent)
           & (one.bucket == F.array_min(F.array_intersect("bands", "bands2"))))
    return one.join(other, met).select(F.least("id", "id2").alias("a"), F.greatest("id", "id2").alias("b"))


def similar_components(classes: DataFrame, buckets: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Components of classes whose shingle sets overlap by at least ``percent`` of their union.

    First every class is compared with one hub, the one that most of its group
    agree on, which joins most of each group without forming its pairs. Then come the hubs
    of its other buckets, the likeliest member of a larger group, and then all pairs that share a bucket, each time only
    where both are still apart, unless a bound rules a pair out.
    """
    profiles = _profiles(classes, sets)
    hubs = durable(buckets.filter("id != hub").select("id", "hub").distinct())
    first = hubs.groupBy("id").agg(F.min(F.struct(F.xxhash64("hub").alias("draw"), "hub")).alias("first")).select(
        "id", "first.hub")
    links = _links(_possible_pairs(first, profiles, percent), sets, percent)
    labels = durable(components(links))
    for rest in (lambda: _possible_pairs(_apart(hubs.join(first, ["id", "hub"], "left_anti"), labels), profiles, percent),
                 lambda: _likeliest_in_main(buckets, profiles, labels, percent),
                 lambda: _pairs_apart(buckets, profiles, labels, percent)):
        more = _links(rest(), sets, percent)
        if not more.isEmpty():
            links = links.union(more)
            labels = durable(components(links))
    return labels


def _possible_pairs(pairs: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """The pairs (id, hub) that no bound rules out, as (a, b)."""
    return (pairs.join(profiles, "id").join(profiles.select(F.col("id").alias("hub"), F.col("x").alias("y")), "hub")
            .filter(possible(percent)).select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")))


def _apart(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """The pairs (id, hub) in different components."""
    of_hub = labels.select(F.col("id").alias("hub"), F.col("component").alias("other"))
    return pairs.join(labels, "id", "left").join(of_hub, "hub", "left").filter(
        F.coalesce("component", "id") != F.coalesce("other", "hub")).select("id", "hub")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The near-duplicate group of every document.

    Documents are linked where their sets of ``size``-word shingles share at
    least ``percent`` per cent of their union. Returns ``doc_id``, ``n_shingles``,
    ``component_id`` (smallest doc_id reachable over links) and ``kept`` (that
    document itself). Texts without words are linked with nothing; a row without
    doc_id has no component and is kept; repeated rows stay repeated; an empty
    table gives no rows; other columns are ignored.
    """
    signed = durable(docs.select("doc_id", signatures(F.col("text"), size).alias("s"))
                     .select("doc_id", "s.*"))
    known = signed.filter("n > 0 AND doc_id IS NOT NULL")
    classes = durable(known.groupBy("digest").agg(
        F.min("doc_id").alias("id"), F.first("n").alias("n"), F.first("bands").alias("bands"),
        F.first("odd").alias("odd")))
    buckets = _buckets(classes)
    rivals = buckets.select("id").distinct()
    sets = durable(docs.select(F.col("doc_id").alias("id"), "text").join(rivals, "id", "left_semi")
                   .select("id", shingle_sets(F.col("text"), size).alias("set"))
                   .select("id", F.size("set").cast("long").alias("n"), "set").filter("n > 0"))
    labels = similar_components(classes, buckets, sets, percent)
    groups = (classes.select("digest", "id").join(labels, "id", "left")
              .withColumn("id", F.coalesce("component", "id")))
    component = F.when(F.col("n") > 0, F.col("id")).otherwise(F.col("doc_id"))
    return (signed.select("doc_id", "n", "digest").join(groups.select("digest", "id"), "digest", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("doc_id").isNotNull(), component).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def _buckets(classes: DataFrame) -> DataFrame:
    """``bucket, id, hub`` of every band that several classes share.

    The draw of the hub doesn't depend on the bucket, so the buckets of one group agree on few hubs.
    """
    rows = classes.select("id", F.explode("bands").alias("bucket"))
    several = (rows.groupBy("bucket").agg(F.count("*").alias("m"), F.min(F.struct(
        F.xxhash64("id").alias("draw"), "id")).alias("hub")).filter("m > 1"))
    return durable(rows.join(several, "bucket").select("bucket", "id", F.col("hub.id").alias("hub")))


def keep_one(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, with its own columns.

    Rows that repeat a doc_id are one document, of which one row stays.
    """
    groups = near_duplicates(docs, size, percent)
    once = groups.filter("kept AND doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("_kept")).agg(F.count("*").alias("_rows"))
    rows = docs.select(F.col("doc_id").alias("_doc"), F.struct(*docs.columns).alias("_row"))
    kept = rows.join(once, F.col("_doc") == F.col("_kept"), "left").filter("_doc IS NULL OR _kept IS NOT NULL")
    single = kept.filter("_doc IS NULL OR _rows = 1").select("_row.*")
    return single.union(kept.filter("_rows > 1").dropDuplicates(["_doc"]).select("_row.*"))
