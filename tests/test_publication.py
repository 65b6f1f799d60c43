"""Tables change together or not at all, keep their constraints, and take in only new files."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from touchcredit import schemas
from touchcredit.jobs import tables
from touchcredit.jobs.inputs import Inputs
from touchcredit.operators import cleaning, journeys, scoring
from touchcredit.plans import runs
from touchcredit.plans.intake import take_in
from touchcredit.session import run_folder
from touchcredit.sinks import steps
from touchcredit.sinks.store import (ATTRIBUTION, REPORT, RUNS, ConcurrentRun, ConstraintViolation, TableStore,
                                     attribution_rows, report_rows)
from touchcredit.sources.tables import RawTables


def rows(df) -> list[tuple]:
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


def contents(store: TableStore) -> list:
    return [rows(store.read(name)) for name in (ATTRIBUTION, REPORT, RUNS)]


@pytest.mark.parametrize("step", ["add_credit", "refresh_report_dates", "_record_run"])
def test_a_run_that_stops_after_any_write_changes_nothing(spark, monkeypatch, step):
    i = Inputs.of(spark, data_dir("sf0.001"))
    store = tables.open_store(spark, "stopped", i)
    before = contents(store)
    module = runs if step == "_record_run" else steps
    write = getattr(module, step)

    def write_and_stop(*args, **kwargs):
        write(*args, **kwargs)
        raise KeyboardInterrupt

    monkeypatch.setattr(module, step, write_and_stop)
    with pytest.raises(KeyboardInterrupt):
        runs.incremental_run(i.raw, store)
    assert contents(TableStore(spark, store.root)) == before


def test_null_and_repeated_keys_are_refused(spark):
    store = TableStore(spark, run_folder(spark, "constraints"))
    credit = lambda *r: spark.createDataFrame(list(r), store.schema(ATTRIBUTION))
    store.append(ATTRIBUTION, credit(("c", "s", 1.0, "2023-09-01")))
    for bad in (("c", "s", 0.5, "2023-09-01"), ("c", "s", 0.5, None), ("d", None, 1.0, None), ("d", "s", None, "2023-09-01")):
        with pytest.raises(ConstraintViolation):
            store.append(ATTRIBUTION, credit(("e", "s", 1.0, "2023-09-02"), bad))
    with pytest.raises(ConstraintViolation):
        store.overwrite(ATTRIBUTION, credit(("e", "s", 1.0, None), ("e", "s", 1.0, None)))
    assert rows(attribution_rows(store)) == [("c", "s", 1.0)]


def test_created_tables_are_described_as_stored(spark):
    store = TableStore(spark, run_folder(spark, "describe"))
    told = steps.create_output_tables(spark, store).collect()
    assert [(r.column_name, r.key_position) for r in told if r.table_name == REPORT] == [
        ("channel_name", 1), ("date", 2), ("cost", None), ("ihc", None), ("ihc_revenue", None)]
    assert not any(r.nullable for r in told) and len(told) == 8


def test_two_runs_cannot_publish_over_each_other(spark):
    one = TableStore(spark, run_folder(spark, "two-runs"))
    other = TableStore(spark, one.root)
    with pytest.raises(ConcurrentRun):
        with one.together():
            one.create(RUNS)
            other.create(REPORT)
    assert other.exists(REPORT) and not other.exists(RUNS)


@pytest.fixture(scope="module")
def parts(spark, tmp_path_factory):
    """The smallest tables with the later half of each input held back in a second file."""
    raw, folder = RawTables(spark, data_dir("sf0.001")), tmp_path_factory.mktemp("raw")
    late = {}
    for name, date in (("session_sources", "event_date"), ("conversions", "conv_date"), ("session_costs", None)):
        df = getattr(raw, name)
        first = F.col(date) < "2023-10-10" if date else F.pmod(F.xxhash64("session_id"), F.lit(2)) == 0
        # One stored row comes again, and one key comes with another value.
        again = df.filter(first).limit(1)
        changed = {"session_sources": ("channel_name", F.lit("Other")), "conversions": ("revenue", F.lit(1.5)),
                   "session_costs": ("cost", F.lit(987.0))}[name]
        clash = df.filter(first).orderBy(F.desc(df.columns[0])).limit(1).withColumn(*changed)
        (folder / f"{name}.parquet").mkdir()
        pq.write_table(df.filter(first).toArrow(), folder / f"{name}.parquet" / "1.parquet")
        late[name] = df.filter(F.coalesce(~first, F.lit(True))).unionByName(again).unionByName(clash).toArrow()
    return folder, late


def test_a_second_run_reads_only_new_files_and_agrees_with_a_full_one(spark, parts):
    folder, late = parts
    raw, store = RawTables(spark, str(folder)), TableStore(spark, run_folder(spark, "kept"))
    runs.incremental_run(raw, store)
    mark = runs._mark(store, take_in(raw, store))
    for name, df in late.items():
        pq.write_table(df, folder / f"{name}.parquet" / "2.parquet")
    whole = TableStore(spark, run_folder(spark, "whole"))
    expected = take_in(raw, whole)
    for kind, clean, source in (("sessions", cleaning.clean_sessions, raw.session_sources),
                                ("conversions", cleaning.clean_conversions, raw.conversions),
                                ("costs", cleaning.clean_costs, raw.session_costs)):
        columns = clean(source).columns
        assert rows(getattr(expected, kind).select(*columns)) == rows(clean(source))
    whole.overwrite(RUNS, store.read(RUNS))
    for name in late:  # made unreadable, with the same size and time
        first = folder / f"{name}.parquet" / "1.parquet"
        times = first.stat()
        first.write_bytes(b"?" * times.st_size)
        os.utime(first, ns=(times.st_atime_ns, times.st_mtime_ns))
    added = rows(runs.incremental_run(raw, store))
    assert added == rows(runs.incremental_run(raw, whole)) and added
    clean = take_in(raw, store)
    assert rows(clean.sessions) == rows(expected.sessions) and rows(clean.costs) == rows(expected.costs)
    assert runs._mark(store, clean) > mark


def test_late_sessions_are_credited_once(spark):
    i = Inputs.of(spark, data_dir("sf0.01"))
    store = tables.open_store(spark, "late", i)
    stored, log, report = rows(attribution_rows(store)), rows(store.read(RUNS)), rows(report_rows(store))
    mark = runs._mark(store, runs.CleanTables(i.sessions, i.conversions, i.costs))
    after = rows(runs.late_session_recredit(i.raw, store))
    native = {}
    for r in scoring.native_attribution(scoring.score(journeys.journey_detail(i.sessions, i.conversions))).collect():
        native.setdefault(r.conv_id, []).append((r.conv_id, r.session_id, round(r.ihc, 9)))
    done = {r.conv_id for r in i.conversions.collect() if r.ts < mark}
    by_conversion = {}
    for r in stored:
        by_conversion.setdefault(r[0], []).append(r)
    expected = [r for c, own in by_conversion.items() if c not in done for r in own]
    for c in done:
        own, true = by_conversion.get(c, []), native.get(c, [])
        expected += own if {r[1] for r in own} == {r[1] for r in true} else true
    assert after == sorted(expected, key=repr) and after != stored
    assert rows(store.read(RUNS)) == log and rows(report_rows(store)) != report
    number = store._state()["number"]
    assert rows(runs.late_session_recredit(i.raw, store)) == after and store._state()["number"] == number


def test_length_profile_and_caller_queries(spark):
    from touchcredit.jobs import analysis

    i = Inputs.of(spark, data_dir("sf0.001"))
    lengths = {}
    for r in journeys.journey_lengths(journeys.journey_detail(i.sessions, i.conversions)).collect():
        lengths.setdefault(r.conv_date, []).append(r.n_sessions)
    assert {r.conv_date: (r.n_journeys, r.max_len) for r in analysis.journey_length_profile(spark, i.folder).collect()} == {
        d: (len(n), max(n)) for d, n in lengths.items()}
    found = analysis.adhoc_sql(spark, i.folder, "SELECT count(*) AS n FROM conversions WHERE revenue > :least", {"least": 10})
    assert found.first().n == i.raw.conversions.filter("revenue > 10").count()
    with pytest.raises(Exception, match="no_such_table"):
        analysis.adhoc_sql(spark, i.folder, "SELECT * FROM no_such_table")
