"""Run one runscope job from the command line.

    python -m runscope JOB BASE_DIR [--out PATH] [--show N] [--as-of TIME] [--master URL]

The job's result is written as Parquet to PATH when given, otherwise its first N rows are
shown. ``python -m runscope --list`` prints the available jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from runscope import jobs


def available() -> dict:
    return {name: fn for name, fn in vars(jobs).items()
            if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")}


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="runscope", description="Run a runscope job over exported tables.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("base_dir", nargs="?", help="folder holding <table>.parquet exports")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--as-of", help="UTC time that the report is for, e.g. '2026-05-01 00:00:00'")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; omit under spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    table = available()
    if args.list or not args.job:
        for name in sorted(table):
            doc = (inspect.getdoc(table[name]) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in table or not args.base_dir:
        parser.error("give a job name from --list and the folder of exported tables")
    from runscope.session import build_session
    spark = build_session(args.master)
    options = {}
    if args.as_of:
        if "as_of" not in inspect.signature(table[args.job]).parameters:
            parser.error(f"{args.job} has no --as-of")
        options["as_of"] = args.as_of
    result = table[args.job](spark, args.base_dir, **options)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
