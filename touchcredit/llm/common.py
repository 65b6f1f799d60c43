"""What the corpus operators share: words, tables and durable intermediate results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.session import run_folder

# A word is a run of anything but these six ASCII white-space characters.
WHITE_CHARS = " \t\n\x0b\x0c\r"
WHITE = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for NULL, empty or white text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(WHITE_CHARS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WHITE))


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def durable(df: DataFrame) -> DataFrame:
    """The rows written once as a table in the shared folder, so that a lost executor costs a reread."""
    path = run_folder(df.sparkSession, "corpus-step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
