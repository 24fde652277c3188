"""Run one job from the command line.

    python -m carelake JOB ROOT [--show N] [--output PATH]

ROOT is the folder of feed tables (``<name>.parquet``).  The job's result is
shown, or written as Parquet to PATH.  ``python -m carelake --list`` names the jobs.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from carelake.plans import jobs as batch_jobs
from carelake.streaming import jobs as stream_jobs

HELPERS = {"clean", "merged", "view", "scored", "messages", "compact_encounters", "ingest_landing", "ingest_with_quarantine"}


def available() -> dict:
    found = {}
    for module in (batch_jobs, stream_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and name not in HELPERS and params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="carelake", description="Run a carelake job over a folder of feed tables.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--output", help="write the result as Parquet here instead of printing it")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args()
    registry = available()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return
    if args.job not in registry or not args.root:
        parser.error(f"unknown job or missing ROOT; jobs: {', '.join(sorted(registry))}")
    spark = SparkSession.builder.appName(f"carelake-{args.job}").config("spark.ui.enabled", "false").getOrCreate()
    result = registry[args.job](spark, args.root)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
