"""Reading the attribution tables with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from touchcredit import schemas


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet",
               schema=None) -> DataFrame:
    """Read one table of ``folder`` with its declared schema.

    Parquet, ORC, JSON and CSV (with a header) go through the same reader; the
    schema is always given, so a stored column of another type fails the read.
    """
    schema = schema or schemas.RAW_TABLES[name]
    reader = spark.read.schema(schema)
    path = table_path(folder, name, fmt)
    if fmt == "csv":
        return reader.option("header", True).option("mode", "FAILFAST").csv(path)
    if fmt == "json":
        return reader.option("mode", "FAILFAST").json(path)
    return reader.format(fmt).load(path)


def read_files(spark: SparkSession, paths: list[str], name: str, fmt: str = "parquet") -> DataFrame:
    """Some files of a raw table, with its declared schema."""
    reader = spark.read.schema(schemas.RAW_TABLES[name]).option("mode", "FAILFAST")
    return (reader.option("header", True) if fmt == "csv" else reader).format(fmt).load(paths)


@dataclass(frozen=True)
class RawTables:
    """The raw inputs of a run, read lazily from one folder."""

    spark: SparkSession
    folder: str
    fmt: str = "parquet"

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name, self.fmt)

    @property
    def session_sources(self) -> DataFrame:
        return self._read("session_sources")

    @property
    def conversions(self) -> DataFrame:
        return self._read("conversions")

    @property
    def session_costs(self) -> DataFrame:
        return self._read("session_costs")

    @property
    def attribution(self) -> DataFrame:
        return self._read("attribution_customer_journey")

    @property
    def channel_reporting(self) -> DataFrame:
        """Stored report rows, with the session date renamed to ``date``."""
        return stored_report(self._read("channel_reporting"))

    @property
    def scoring_responses(self) -> DataFrame:
        return self._read("scoring_responses")

    @property
    def scorer_recordings(self) -> DataFrame:
        return self._read("scorer_recordings")

    @property
    def run_checkpoints(self) -> DataFrame:
        return self._read("run_checkpoints")


def stored_report(df: DataFrame) -> DataFrame:
    """Report rows in the written layout (``date`` instead of ``report_date``)."""
    if "report_date" in df.columns:
        df = df.withColumnRenamed("report_date", "date")
    return df.select("channel_name", "date", "cost", "ihc", "ihc_revenue")


def check_stored_schema(raw: RawTables, name: str) -> None:
    """Raise ``TypeError`` where a stored column is missing or has another type than declared.

    A reader given a schema widens some types and fills missing columns with NULL
    without a word. Text formats store no types and are not checked.
    """
    if raw.fmt in ("csv", "json"):
        return
    stored = dict(raw.spark.read.format(raw.fmt).load(table_path(raw.folder, name, raw.fmt)).dtypes)
    wrong = [f"{f.name}: {stored.get(f.name, 'missing')}, not {f.dataType.simpleString()}"
             for f in schemas.RAW_TABLES[name].fields if stored.get(f.name) != f.dataType.simpleString()]
    if wrong:
        raise TypeError(f"{name} is not stored as declared ({'; '.join(wrong)})")


def source_scan(raw: RawTables) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Sessions, conversions and costs exactly as stored, with declared types."""
    for name in ("session_sources", "conversions", "session_costs"):
        check_stored_schema(raw, name)
    return raw.session_sources, raw.conversions, raw.session_costs


def register_views(tables: dict[str, DataFrame]) -> None:
    """Expose DataFrames to SQL under the given names (session-scoped views)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def adhoc_sql(spark: SparkSession, raw: RawTables, query: str,
              args: dict | None = None) -> DataFrame:
    """Run a caller's SQL over the five attribution tables.

    The tables are registered as views named after themselves. Bound
    parameters (``:name``) come from ``args``; nothing is pasted into the text.
    An invalid query raises at once, because the plan is analysed eagerly.
    """
    register_views(
        {
            "session_sources": raw.session_sources,
            "conversions": raw.conversions,
            "session_costs": raw.session_costs,
            "attribution_customer_journey": raw.attribution,
            "channel_reporting": raw.channel_reporting,
        }
    )
    return spark.sql(query, args=args or None)
