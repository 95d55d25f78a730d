"""Command line: run one job on a folder of tables and print or store its result.

    python -m scorelens list
    python -m scorelens run model_leaderboard /data/eval [--out /data/reports/leaderboard] [--show 20]
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from scorelens.plans import clean, dashboard, decisions, distributions, end_to_end, generate, ingest, load, raters, rating_rounds, refresh, reports, tables, trust, validate
from scorelens.session import build_session
from scorelens.streaming import jobs as streaming
from scorelens.streaming import reviews, shifts

MODULES = (reports, tables, trust, dashboard, clean, validate, load, end_to_end, ingest, refresh, raters, rating_rounds, distributions, decisions, generate, streaming, reviews, shifts)


def jobs() -> dict:
    """Every public ``(spark, folder)`` job defined in the job modules."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            rest_defaulted = all(p.default is not inspect.Parameter.empty for p in params[2:])
            returns_frame = inspect.signature(fn).return_annotation in ("DataFrame", DataFrame)
            if [p.name for p in params[:2]] == ["spark", "folder"] and rest_defaulted and returns_frame:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="scorelens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job")
    run.add_argument("job")
    run.add_argument("folder", help="folder holding <table>.parquet for each table")
    run.add_argument("--out", help="write the result as Parquet here")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.command == "list":
        for name, fn in sorted(registry.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    spark = build_session()
    result = registry[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
