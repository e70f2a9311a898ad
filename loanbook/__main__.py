"""Command-line runner: ``python -m loanbook JOB PATH [--out FOLDER] [--show N]``.

Runs one job over the extracts under ``PATH`` and either writes its result as
Parquet to ``--out`` or prints the first rows. ``python -m loanbook --list``
lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from loanbook.plans import (checks, layouts, loading, lookups, profiles, refresh, reports, servicing, tables,
                            timelines)
from loanbook.session import build_session

MODULES = (reports, profiles, checks, timelines, lookups, servicing, tables, layouts, loading, refresh)


def jobs() -> dict:
    """Job name -> ``(spark, path)`` function, from the ``loanbook.plans`` modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params == ["spark", "path"]:
                found[name[:-4] if name.endswith("_job") else name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m loanbook", description=__doc__)
    parser.add_argument("job", nargs="?")
    parser.add_argument("path", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", default=None,
                        help="Spark master (default: from spark-submit or local)")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.path:
        parser.error(f"unknown job {args.job!r} or missing PATH; see --list")
    spark = build_session(args.master)
    result = available[args.job](spark, args.path)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
