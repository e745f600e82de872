"""Run one deskpulse job over a folder of tables and write its result as Parquet.

    python -m deskpulse <job> <tables_dir> <output_dir> [--master local[8]]
        [--start 2021-01-01 --end 2021-06-01 --groups "GROUP A,GROUP B" --grain week]
    python -m deskpulse --list

Jobs are the functions of ``deskpulse.plans`` taking ``(spark, tables_dir)``;
dashboard jobs also take the request options (default: the standard request).
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from deskpulse.config import STANDARD_REQUEST, DashboardRequest

from deskpulse.plans import dashboard, files, history, reports, requests, uploads
from deskpulse.session import build_session

JOB_MODULES = (reports, dashboard, history, requests, files, uploads)


def jobs() -> dict:
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            signature = inspect.signature(fn)
            if list(signature.parameters)[:2] == ["spark", "tables_dir"] and signature.return_annotation == "DataFrame":
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="deskpulse", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--start", type=dt.date.fromisoformat, default=STANDARD_REQUEST.start)
    parser.add_argument("--end", type=dt.date.fromisoformat, default=STANDARD_REQUEST.end)
    parser.add_argument("--groups", default=None,
                        help="comma-separated customer groups (default: every group)")
    parser.add_argument("--grain", default=STANDARD_REQUEST.grain)
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.tables_dir or not args.output_dir:
        parser.error("give a known job, a tables folder and a new output folder")
    spark = build_session(args.master)
    job = registry[args.job]
    kwargs = {}
    if "request" in inspect.signature(job).parameters:
        groups = None if args.groups is None else tuple(g for g in args.groups.split(",") if g)
        kwargs["request"] = DashboardRequest(args.start, args.end, groups, args.grain)
    job(spark, args.tables_dir, **kwargs).write.mode("errorifexists").parquet(args.output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
