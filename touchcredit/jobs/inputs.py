"""Clean inputs of a job, derived from the raw tables of one folder.

Cleaning needs every stored row of a table (a conflict between two versions of
one key can span any dates), so it cannot be pushed below a date filter. A job
that uses a clean table several times would otherwise repeat that scan and its
two shuffles for every use. The clean tables are therefore written once per
job, partitioned by date, to a fresh folder below the cluster's shared folder
(``spark.checkpoint.dir``) and read back with their schema: the lineage is cut
and column pruning applies again.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.operators import cleaning, journeys
from touchcredit.session import run_folder
from touchcredit.sources.tables import RawTables


def materialize(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as Parquet and read it back with the same schema.

    With ``partition_by``, rows are first range-partitioned on the partition
    columns, so each task writes few folders and a large date is still split
    over several tasks.
    """
    if partition_by:
        df = df.repartitionByRange(*partition_by, F.xxhash64(*df.columns))
    w = df.write.mode("errorifexists").option("compression", "zstd")
    (w.partitionBy(*partition_by) if partition_by else w).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


@dataclass
class Inputs:
    """Raw tables of ``folder`` and their clean versions (written once, on first use).

    ``keep_lineage`` skips the written copy (for small inputs and plan checks).
    """

    spark: SparkSession
    folder: str
    fmt: str = "parquet"
    keep_lineage: bool = False
    _root: list = field(default_factory=list, repr=False)

    @cached_property
    def raw(self) -> RawTables:
        return RawTables(self.spark, self.folder, self.fmt)

    def _path(self, name: str) -> str:
        if not self._root:
            self._root.append(run_folder(self.spark, "inputs"))
        return f"{self._root[0]}/{name}"

    def _clean(self, df: DataFrame, name: str, partition_by: tuple[str, ...]) -> DataFrame:
        if self.keep_lineage:
            return df
        return materialize(df, self._path(name), partition_by)

    @cached_property
    def sessions(self) -> DataFrame:
        return self._clean(cleaning.clean_sessions(self.raw.session_sources), "clean_sessions", ())

    @cached_property
    def conversions(self) -> DataFrame:
        return self._clean(cleaning.clean_conversions(self.raw.conversions), "clean_conversions",
                           ())

    @cached_property
    def orders(self) -> DataFrame:
        """Clean conversions that have a journey, with its facts: packing requests reads them several times."""
        return self._clean(journeys.orders_with_journey(self.sessions, self.conversions), "orders", ())

    @cached_property
    def costs(self) -> DataFrame:
        """Not written: a job needs both columns once, or Spark reuses the shuffle of the first use."""
        return cleaning.clean_costs(self.raw.session_costs)

    @classmethod
    def of(cls, spark: SparkSession, folder: str) -> "Inputs":
        return cls(spark, folder)
