"""Run one job from the command line.

    spark-submit --py-files logtally.zip logtally/cli.py hot_terms /data/tables --out /reports/hot_terms
    python -m logtally.cli --list

Jobs are the ``run_*`` functions of ``logtally.plans``; each reads the Parquet
tables of a folder. With ``--out`` the result is written as Parquet to a new
folder; otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

import logtally.plans


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job by name: the ``run_*`` functions of the plan modules."""
    found = {}
    for info in pkgutil.iter_modules(logtally.plans.__path__):
        module = importlib.import_module(f"logtally.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("run_") and fn.__module__ == module.__name__:
                found[name[len("run_"):]] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="logtally", description="Run a logtally job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables", nargs="?", help="folder holding the input Parquet tables")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    available = jobs()
    if args.list or not args.job:
        for name, fn in available.items():
            summary = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:32s} {summary[0] if summary else ''}")
        return 0
    if args.job not in available or not args.tables:
        parser.error("give a known job name and a table folder")
    spark = SparkSession.builder.appName(f"logtally-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables)
    if args.out:
        result.write.mode("error").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
