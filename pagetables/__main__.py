"""Run the listing workflow from the command line.

    python -m pagetables all --tables /data/jobs --out /data/jobs-out
    python -m pagetables list --tables /data/jobs --out /data/jobs-out

``--tables`` holds the input tables as ``{name}.parquet``; ``--out`` is the
output root (runs, history versions, raw store, parsed tables, rejects).  With
``all`` the stages run in order and a restart with the same ``--run-id``
resumes after the last finished stage.  After a finished run the next one
picks up everything new.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from pagetables.plans import stages


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pagetables")
    parser.add_argument("stage", choices=["list", "collect", "parse", "all"])
    parser.add_argument("--tables", required=True, help="folder of the input tables")
    parser.add_argument("--out", required=True, help="output root")
    parser.add_argument("--run-id", default="run", help="name of an unfinished run to resume")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"pagetables-{args.stage}").getOrCreate()
    layout = stages.Layout(args.out)
    if args.stage == "list":
        result = stages.run_list_stage(spark, args.tables, layout)
    elif args.stage == "collect":
        history = stages.snapshots.read_latest(spark, layout.history, stages.LISTING)
        result = stages.run_collect_stage(spark, args.tables, layout, listings=history)
    elif args.stage == "parse":
        result = stages.run_parse_stage(spark, args.tables, layout)
    else:
        result = stages.run_end_to_end(spark, args.tables, args.out, run_id=args.run_id)
    print(f"{args.stage}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
