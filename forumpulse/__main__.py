"""Run one batch job over a folder of forum tables and write its result as Parquet.

Usage::

    python -m forumpulse JOB DATA_FOLDER OUTPUT [--length "1 hour"]

JOB is a job of :mod:`forumpulse.runs` without its ``_job`` suffix, for example
``daily_forum_reports`` or ``hot_articles``; ``--list`` prints them. The output
folder must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from forumpulse import runs

SUFFIX = "_job"


def available_jobs() -> dict[str, object]:
    return {
        name[: -len(SUFFIX)]: fn
        for name, fn in vars(runs).items()
        if name.endswith(SUFFIX) and callable(fn) and not name.startswith("_")
    }


def main(argv: list[str] | None = None, spark=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m forumpulse", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_folder", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--length", help="window length, e.g. '10 seconds' or '1 day'")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list:
        for name in sorted(jobs):
            print(name)
        return 0
    if not (args.job and args.data_folder and args.output) or args.job not in jobs:
        parser.print_usage(sys.stderr)
        return 2
    if spark is None:
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.appName(f"forumpulse-{args.job}").getOrCreate()
    job = jobs[args.job]
    kwargs = {}
    if args.length:
        if "length" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} takes no window length")
        kwargs["length"] = args.length
    job(spark, args.data_folder, **kwargs).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
