"""Command line: run one job over a tables folder and show or save its result.

    spark-submit --py-files pulsekit.zip pulsekit/cli.py funnel_by_group /data/tables --output /data/reports/funnel
    python -m pulsekit --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from pulsekit.plans import jobs
from pulsekit.sources.storage import WORK_DIR


def available_jobs() -> dict:
    """Job name -> function of (spark, tables_dir), as defined in ``pulsekit.plans.jobs``."""
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pulsekit", description="Run a pulsekit job over a tables folder.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables_dir", nargs="?", help="folder holding app_users, app_events and payments")
    parser.add_argument("--output", help="write the result as Parquet to this folder, replacing it")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--work-dir", help="shared folder where merges and streams keep their progress, so the next run goes on from there")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    catalog = available_jobs()
    if args.list:
        for name in sorted(catalog):
            print(name)
        return 0
    if args.job not in catalog or not args.tables_dir:
        parser.error("give a job name from --list and a tables folder")

    spark = SparkSession.builder.appName(f"pulsekit-{args.job}").getOrCreate()
    if args.work_dir:
        spark.conf.set(WORK_DIR, args.work_dir)
    result = catalog[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
