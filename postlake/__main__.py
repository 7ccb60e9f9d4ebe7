"""Run one job from the command line.

    python -m postlake list
    python -m postlake daily_tweet_summary /data/lake --show 20
    python -m postlake quality_report /data/lake --out /data/reports/quality --format parquet
"""

from __future__ import annotations

import argparse
import inspect
import sys

from postlake import jobs
from postlake.session import build_session


def job_names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
                  if not n.startswith("_") and f.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="postlake", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables_dir", nargs="?", help="folder with one <table>.parquet per table")
    parser.add_argument("--master", default=None, help="Spark master (default: from the environment)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--out", default=None, help="write the result to this new folder instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    args = parser.parse_args(argv)
    if args.job == "list":
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0
    if args.job not in job_names() or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; try 'list'")
    spark = build_session(args.master, app_name=f"postlake-{args.job}")
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.out:
        writer = result.write
        if args.format == "csv":
            writer = writer.option("header", "true")
        getattr(writer, args.format)(args.out)
    else:
        result.show(args.show, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
