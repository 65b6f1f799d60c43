"""The job's own tables: Parquet folders below one root on any Hadoop-compatible storage.

* ``attribution_customer_journey`` is partitioned by ``conv_date``, the date of
  the credited conversion (NULL for credit whose conversion is unknown), so a
  run can replace whole conversion dates.
* ``channel_reporting`` is partitioned by ``date``.
* ``run_checkpoints`` is a log of runs, ``scoring_responses`` keeps every reply.

Files are never changed. A write adds folders of a new version beside the old
ones, and a small numbered file below ``published`` then lists the folders that
make up each table. What is written inside :meth:`TableStore.together` is published
by one such file, so readers see all of it or nothing, and a run that stops on the
way leaves every table as it was. Two runs can't publish the same number: the
later one fails.
"""

from __future__ import annotations

import copy
import json
import uuid
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchcredit import schemas
from touchcredit.operators.traffic import packed, unpacked

ATTRIBUTION = "attribution_customer_journey"
REPORT = "channel_reporting"
RUNS = "run_checkpoints"
REPLIES = "scoring_responses"
UNSCORED = "unscored_requests"

# Valid raw rows seen so far, the keys among them with several versions, and the files they came from.
VERSIONS = {"sessions": "session_versions", "conversions": "conversion_versions", "costs": "cost_versions"}
CONFLICTS = {"sessions": "conflicting_sessions", "conversions": "conflicting_conversions", "costs": "conflicting_costs"}
FILES = "files_read"

_TS = T.StructField("ts", schemas.TS)

LAYOUT = {
    ATTRIBUTION: (
        T.StructType([*schemas.ATTRIBUTION.fields, T.StructField("conv_date", T.StringType())]),
        ("conv_date",),
    ),
    REPORT: (schemas.CHANNEL_REPORTING, ("date",)),
    RUNS: (schemas.RUN_CHECKPOINTS, ()),
    REPLIES: (schemas.SCORING_RESPONSES, ()),
    UNSCORED: (schemas.UNSCORED_REQUESTS, ()),
    VERSIONS["sessions"]: (T.StructType([*schemas.SESSION_SOURCES.fields, _TS]), ()),
    VERSIONS["conversions"]: (T.StructType([*schemas.CONVERSIONS.fields, _TS]), ()),
    VERSIONS["costs"]: (schemas.SESSION_COSTS, ()),
    CONFLICTS["sessions"]: (T.StructType([T.StructField("session_id", schemas.S)]), ()),
    CONFLICTS["conversions"]: (T.StructType([T.StructField("conv_id", schemas.S)]), ()),
    CONFLICTS["costs"]: (T.StructType([T.StructField("session_id", schemas.S)]), ()),
    FILES: (schemas.FILES_READ, ()),
}

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class ConstraintViolation(ValueError):
    """Rows to be stored have a NULL in a required column or a key that is stored twice."""


class ConcurrentRun(RuntimeError):
    """Another run has published tables since this one read them."""


def partition_value(folder: str) -> str | None:
    """The value of the partition column that a folder stands for."""
    value = unquote(folder.rsplit("/", 1)[-1].split("=", 1)[1])
    return None if value == NULL_PARTITION else value


def by_partition(df: DataFrame, *columns: str) -> DataFrame:
    """Rows of one partition in few tasks, so that few files are written; Spark splits large partitions."""
    ids = [c for c in ("session_id", "user_id", "conv_id") if c in df.columns]
    return unpacked(packed(df, *ids).hint("rebalance", *columns), *ids)


class TableStore:
    """Named Parquet tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._pending: dict | None = None

    # ------------------------------------------------------------ what is published

    def _hadoop(self):
        fs = self.spark._jvm.org.apache.hadoop.fs
        path = fs.Path(f"{self.root}/published")
        return fs, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _folders_in(self, path: str) -> list[str]:
        fs, files = self._hadoop()
        where = fs.Path(path)
        return sorted(s.getPath().getName() for s in files.listStatus(where)) if files.exists(where) else []

    def _state(self) -> dict:
        """Number of the last publication, and per table its declared columns, key and folders."""
        if self._pending is not None:
            return self._pending
        names = [n for n in self._folders_in(f"{self.root}/published") if n.endswith(".json")]
        if not names:
            return {"number": 0, "tables": {}}
        fs, files = self._hadoop()
        stream = files.open(fs.Path(f"{self.root}/published/{names[-1]}"))
        try:
            return json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _publish(self, state: dict) -> None:
        """Write the next numbered file under another name first, so that no reader sees a part of it."""
        fs, files = self._hadoop()
        number = state["number"] + 1
        new = fs.Path(f"{self.root}/published/_{uuid.uuid4().hex}")
        stream = files.create(new, False)
        stream.write(bytearray(json.dumps(state | {"number": number}).encode()))
        stream.close()
        jvm = self.spark._jvm
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            files.getUri(), self.spark._jsc.hadoopConfiguration())
        options = self.spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
        target = fs.Path(f"{self.root}/published/{number:012d}.json")
        if files.exists(target):
            raise ConcurrentRun(f"{target} exists already")
        context.rename(new, target, options)

    @contextmanager
    def together(self):
        """Publish everything written inside the block at its end, or nothing if it fails."""
        if self._pending is not None:
            yield
            return
        self._pending = copy.deepcopy(self._state())
        before = copy.deepcopy(self._pending)
        try:
            yield
            if self._pending != before:
                self._publish(self._pending)
        finally:
            self._pending = None

    # ------------------------------------------------------------ reading

    def schema(self, name: str) -> T.StructType:
        return LAYOUT[name][0]

    def partitioning(self, name: str) -> tuple[str, ...]:
        return LAYOUT[name][1]

    def exists(self, name: str) -> bool:
        return name in self._state()["tables"]

    def declared(self, name: str) -> tuple[T.StructType, list[str]]:
        """Columns and key with which a stored table was created."""
        table = self._state()["tables"][name]
        return T.StructType.fromJson(table["columns"]), table["key"]

    def _read(self, name: str, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema(name))
        base = f"{self.root}/{name}"
        return (self.spark.read.schema(self.schema(name)).option("basePath", base)
                .parquet(*(f"{base}/{f}" for f in folders)).select(*self.schema(name).fieldNames()))

    def read(self, name: str) -> DataFrame:
        """The table as it is published now; later writes don't change what this reads."""
        return self._read(name, self._state()["tables"][name]["folders"])

    # ------------------------------------------------------------ writing

    def create(self, name: str) -> bool:
        """Create the table empty unless it exists; True when it was created."""
        if self.exists(name):
            return False
        declared = schemas.OUTPUT_TABLES.get(name)
        columns = schemas.required(declared) if declared else self.schema(name)
        with self.together():
            self._state()["tables"][name] = {"columns": columns.jsonValue(), "folders": [],
                                             "key": list(schemas.TABLE_KEYS.get(name, ()))}
        return True

    def write(self, name: str, df: DataFrame) -> list[str]:
        """Write rows as folders of a new version, which no reader sees yet."""
        version, parts = f"version=r{uuid.uuid4().hex[:12]}", self.partitioning(name)
        rows = df.select(*self.schema(name).fieldNames())
        out = (by_partition(rows, *parts) if parts else rows).write.option("compression", "zstd")
        (out.partitionBy(*parts) if parts else out).parquet(f"{self.root}/{name}/{version}")
        return self._written(name, version)

    def _written(self, name: str, version: str) -> list[str]:
        if not self.partitioning(name):
            return [version]
        return [f"{version}/{f}" for f in self._folders_in(f"{self.root}/{name}/{version}") if "=" in f]

    def write_pieces(self, name: str, df: DataFrame, piece: str) -> dict[str, list[str]]:
        """Write rows in one job, with a version of its own for each value of the column ``piece``."""
        start, base = f"r{uuid.uuid4().hex[:12]}-", f"{self.root}/{name}"
        named = df.select(*self.schema(name).fieldNames(), F.concat(F.lit(start), F.col(piece).cast("string")).alias("version"))
        by_partition(named, "version", *self.partitioning(name)).write.mode("append").option("compression", "zstd").partitionBy("version", *self.partitioning(name)).parquet(base)
        return {v.removeprefix(f"version={start}"): self._written(name, v) for v in self._folders_in(base)
                if v.startswith(f"version={start}")}

    def check(self, name: str, new: list[str], kept: list[str] = ()) -> None:
        """Raise :class:`ConstraintViolation` unless ``new`` folders fit the table's constraints.

        Stored rows can only share a key with new ones in the same partition, or
        where one of the two is in the partition of NULL.
        """
        if name not in schemas.OUTPUT_TABLES or not new:
            return
        values = {partition_value(f) for f in new}
        beside = [f for f in kept if None in values or partition_value(f) in (*values, None)]
        columns, key = schemas.OUTPUT_TABLES[name].fieldNames(), schemas.TABLE_KEYS[name]
        missing = F.count_if(F.expr(" OR ".join(f"{c} IS NULL" for c in columns)))
        found = self._read(name, [*new, *beside]).groupBy(*key).agg(
            F.count(F.lit(1)).alias("stored"), missing.alias("missing")).filter("stored > 1 OR missing > 0").first()
        if found:
            what = "a required column is NULL" if found.missing else "a key is stored twice"
            raise ConstraintViolation(f"{name}: {what}, as in {tuple(found[:len(key)])}")

    def _put(self, name: str, kept: list[str], new: list[str], checked: bool = False) -> None:
        if not checked:
            self.check(name, new, kept)
        self.create(name)
        with self.together():
            self._state()["tables"][name]["folders"] = [*kept, *new]

    def holds_rows(self, name: str) -> bool:
        """Whether anything was ever written to the table as it is now."""
        return bool(self._folders(name))

    def _folders(self, name: str) -> list[str]:
        return self._state()["tables"].get(name, {"folders": []})["folders"]

    def add_folders(self, name: str, new: list[str]) -> None:
        """Make written and checked folders part of the table."""
        self._put(name, self._folders(name), new, checked=True)

    def put_folders(self, name: str, new: list[str]) -> None:
        """Let written and checked folders take the place of their partitions."""
        values = {partition_value(f) for f in new}
        self._put(name, [f for f in self._folders(name) if partition_value(f) not in values], new, checked=True)

    def append(self, name: str, df: DataFrame) -> None:
        self._put(name, self._folders(name), self.write(name, df))

    def overwrite(self, name: str, df: DataFrame) -> None:
        """Replace the whole table; the new content may be computed from the old."""
        self._put(name, [], self.write(name, df))

    def replace_partitions(self, name: str, df: DataFrame, also: list = ()) -> None:
        """Replace the partitions present in ``df`` and those with a value in ``also``."""
        new = self.write(name, df)
        values = {partition_value(f) for f in new} | set(also)
        self._put(name, [f for f in self._folders(name) if partition_value(f) not in values], new)

    def staged(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` to a fresh folder beside the tables and read it back, to compute it once."""
        folder = f"{self.root}/_staging/{name}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").option("compression", "zstd").parquet(folder)
        return self.spark.read.schema(df.schema).parquet(folder)


def seed_attribution(store: TableStore, stored: DataFrame, clean_conversions: DataFrame) -> None:
    """Load stored credit rows into the store, dated by their clean conversion."""
    dated = stored.select("conv_id", "session_id", "ihc").join(
        clean_conversions.select("conv_id", "conv_date"), "conv_id", "left"
    )
    store.overwrite(ATTRIBUTION, dated)


def attribution_rows(store: TableStore) -> DataFrame:
    return store.read(ATTRIBUTION).select("conv_id", "session_id", "ihc")


def report_rows(store: TableStore) -> DataFrame:
    return store.read(REPORT).select("channel_name", "date", "cost", "ihc", "ihc_revenue")
