"""Run one job from the command line.

    python -m isobar <job> <source_dir> [--out PATH] [--master URL] [--show N]

``source_dir`` holds the feed tables (daily_forecasts, hourly_forecasts,
three_hourly_forecasts as Parquet). The job's result is written to ``--out``
as Parquet when given (the path must not exist yet), otherwise its first
rows are printed. ``python -m
isobar --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from isobar import jobs
from isobar.session import build_session

_HELPERS = {"daily", "hourly", "three_hourly", "star_store", "refresh_star", "current_star"}


def job_names() -> list[str]:
    """Names of the ``(spark, source_dir)`` job functions."""
    names = []
    for name, fn in inspect.getmembers(jobs, callable):
        if name.startswith("_") or name in _HELPERS or getattr(fn, "__module__", "") != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "source_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m isobar", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("source_dir", nargs="?", help="folder holding the feed tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return 0
    if not args.job or not args.source_dir or args.job not in job_names():
        parser.error("give a job name from --list and a source folder")
    spark = build_session(app_name=f"isobar-{args.job}", master=args.master)
    result = getattr(jobs, args.job)(spark, args.source_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
