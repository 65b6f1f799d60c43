"""Chunks of very long spans, and channel names with signs that CSV treats specially."""

import datetime as dt

from touchcredit.plans import chunks
from touchcredit.sinks import steps


def test_a_span_of_decades_is_cut_without_gaps(spark):
    start, end = dt.datetime(1970, 1, 1), dt.datetime(2023, 1, 1, 5)
    rows = chunks.time_chunks(chunks.span(spark, start, end)).orderBy("chunk_id").collect()
    assert len(rows) == (end - start) // dt.timedelta(hours=12)
    assert (rows[0].start_ts, rows[-1].end_ts) == (start, end)
    assert all(a.end_ts == b.start_ts for a, b in zip(rows, rows[1:]))


def test_exported_names_read_back_exactly(spark, tmp_path):
    names = ['say "hi"', "a, b", "two\nlines", ' "x",\n']
    report = spark.createDataFrame([(n, "2023-09-01", 1.0, 2.0, 3.0) for n in names],
                                   "channel_name string, date string, cost double, ihc double, ihc_revenue double")
    steps.export_csv(report, str(tmp_path / "report"))
    assert sorted(r.channel_name for r in steps.read_export(spark, str(tmp_path / "report")).collect()) == sorted(names)
