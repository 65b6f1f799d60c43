"""Command line: ``python -m touchcredit <command> --input FOLDER --store ROOT ...``.

Commands:

* ``run``: the documented run for a conversion range (clean, credit, store,
  report, export and, with ``--snapshots``, a dated snapshot);
* ``incremental``: credit everything after the last recorded mark;
* ``backlog``: work through pending 12-hour chunks one at a time;
* ``recredit``: mend stored credit after late or corrected sessions;
* ``daily``: the legacy daily job with an external scorer, posted to
  ``--endpoint`` with the key in the environment variable ``SCORER_API_KEY``, or,
  with ``--recorded``, answered from the input folder's recorded replies;
* ``report``: write the native channel-day report with CPO and ROAS as CSV.

The Spark master and resources come from ``spark-submit`` or the environment.
"""

from __future__ import annotations

import argparse
import os

from touchcredit.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="touchcredit")
    parser.add_argument("command", choices=["run", "incremental", "backlog", "recredit", "daily", "report"])
    parser.add_argument("--input", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--store", help="root of the job's own tables (run, incremental, backlog)")
    parser.add_argument("--output", help="CSV folder for the report command")
    parser.add_argument("--start", help="first conversion time, yyyy-MM-dd HH:mm:ss")
    parser.add_argument("--end", help="conversion time bound (excluded)")
    parser.add_argument("--snapshots", help="prefix for dated report snapshots")
    parser.add_argument("--hours", type=int, default=12, help="chunk width of the backlog")
    parser.add_argument("--max-chunks", type=int, help="stop the backlog after this many")
    parser.add_argument("--endpoint", help="address of the external scorer (daily)")
    parser.add_argument("--recorded", action="store_true", help="answer from recorded replies (daily)")
    parser.add_argument("--master", help="Spark master, when not given by spark-submit")
    args = parser.parse_args(argv)

    spark = build_session("touchcredit", args.master)
    from touchcredit.jobs import analysis
    from touchcredit.operators import remote
    from touchcredit.plans import runs
    from touchcredit.sinks.store import TableStore
    from touchcredit.sources.tables import RawTables

    if args.command == "report":
        if not args.output:
            parser.error("report needs --output")
        report = analysis.report_kpis(spark, args.input)
        report.orderBy("date", "channel_name").coalesce(1).write.mode("overwrite").option(
            "header", True).option("ignoreLeadingWhiteSpace", False).option(
            "ignoreTrailingWhiteSpace", False).csv(args.output)
        return
    if not args.store:
        parser.error(f"{args.command} needs --store")
    raw = RawTables(spark, args.input)
    store = TableStore(spark, args.store)
    if args.command == "run":
        out = runs.attribution_run(raw, store, args.start, args.end,
                                   snapshot_prefix=args.snapshots)
    elif args.command == "incremental":
        out = runs.incremental_run(raw, store)
    elif args.command == "recredit":
        out = runs.late_session_recredit(raw, store)
    elif args.command == "daily":
        if not args.recorded and not args.endpoint:
            parser.error("daily needs --endpoint or --recorded")
        scorer = remote.Recordings(raw.scorer_recordings) if args.recorded else remote.ScorerClient(
            args.endpoint, os.environ["SCORER_API_KEY"])
        out = runs.daily_run_as_coded(raw, store, scorer, args.hours, snapshot_prefix=args.snapshots,
                                      **({"max_journeys": 1} if args.recorded else {}))
    else:
        out = runs.backlog_catch_up(raw, store, args.hours, args.max_chunks)
    print(f"{args.command}: {out.count()} rows")


if __name__ == "__main__":
    main()
