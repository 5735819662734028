"""Run one job from the command line.

    python -m feedsync list
    spark-submit --py-files feedsync.zip feedsync/__main__.py run <job> <tables> --out <path>
    python -m feedsync run incremental_load /data/feeds --out /data/results/load_counts
    python -m feedsync run daily_message_counts /data/feeds --show 20
    python -m feedsync run incremental_load /data/feeds --store /data/store

The Spark session comes from the environment (spark-submit or a local default); set
``spark.checkpoint.dir`` to a folder every executor can reach for jobs that write.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from feedsync.jobs import all_jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="feedsync", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job over a folder of input tables")
    run.add_argument("job")
    run.add_argument("tables", help="folder holding <table>.parquet inputs")
    run.add_argument("--out", help="write the result here as Parquet (must not exist)")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--store", help="lasting store to load into, created if there is none")
    run.add_argument("--work", help="lasting folder for a stream's result and progress")
    run.add_argument("--database", help="JDBC URL of the database to load into")
    args = parser.parse_args(argv)

    jobs = all_jobs()
    if args.command == "list":
        print("\n".join(jobs))
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    places = {name: getattr(args, name) for name in ("store", "work", "database") if getattr(args, name)}
    for name in places.keys() - inspect.signature(jobs[args.job]).parameters.keys():
        parser.error(f"{args.job} takes no --{name}")
    spark = SparkSession.builder.appName(f"feedsync-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables, **places)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
