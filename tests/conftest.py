"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import math
import os
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession


def data_dir(name: str) -> str:
    """A folder of raw tables below ``$TEST_DATA_DIR`` (sf0.001, sf0.01, sf0.1 or odd)."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("touchcredit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "4g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="touchcredit-test-"))
    yield session
    session.stop()


def _sort_key(row) -> str:
    """Order rows by their values, floats rounded so that last-digit noise cannot reorder them."""
    return repr(tuple(round(v, 3) if isinstance(v, float) and not math.isnan(v) else v
                      for v in row))


def rows_of(df) -> list[tuple]:
    """Rows of a Spark DataFrame as sorted tuples."""
    return sorted((tuple(r) for r in df.collect()), key=_sort_key)


def duck_rows(sql: str, folder: str) -> list[tuple]:
    """Rows of a DuckDB query over the Parquet tables of ``folder``, sorted like :func:`rows_of`."""
    import duckdb

    con = duckdb.connect()
    for p in Path(folder).glob("*.parquet"):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    out = con.execute(sql).fetchall()
    return sorted((tuple(r) for r in out), key=_sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9) -> None:
    assert len(actual) == len(expected), (len(actual), len(expected))
    for a, e in zip(actual, expected):
        assert len(a) == len(e)
        for x, y in zip(a, e):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), (a, e)
            else:
                assert x == y, (a, e)
