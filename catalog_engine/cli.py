"""Command line: run any catalog job over a folder of stored tables.

    python -m catalog_engine list
    python -m catalog_engine run title_counts --tables /data/catalog --out /data/reports/title_counts
    python -m catalog_engine refresh --tables /data/catalog --out /data/runs/2024-09-01

``run`` writes the job's result as Parquet to ``--out`` (which must not
exist yet); ``refresh`` runs the whole batch (department and course ingest,
working copy, cleaning, reviews, prerequisite parsing) and writes every
table under ``--out``. Without ``--master`` the session takes its master
from ``spark-submit``.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from catalog_engine.operators import (
    clean,
    curriculum,
    extract,
    graph,
    load,
    merge,
    reports,
    requirements,
    reviews,
    students,
)
from catalog_engine.plans import bootstrap, cleaning, ingest, refresh
from catalog_engine.session import build_session
from catalog_engine.sources import conform, jdbc, pages
from catalog_engine.streaming import course_stream, late_records

MODULES = [
    clean, cleaning, reports, pages, extract, load, ingest, conform, jdbc, requirements,
    graph, reviews, merge, students, curriculum, late_records, course_stream, bootstrap, refresh,
]


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job that runs over a table folder, by name: the module
    functions named ``run_<name>``."""
    found = {}
    for module in MODULES:
        for attr in dir(module):
            fn = getattr(module, attr)
            if attr.startswith("run_") and callable(fn) and getattr(fn, "__module__", "") == module.__name__:
                found[attr[len("run_"):]] = fn
    return dict(sorted(found.items()))


def _session(master: str | None) -> SparkSession:
    if master:
        return build_session(master=master, app_name="catalog-engine")
    return SparkSession.builder.appName("catalog-engine").getOrCreate()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="catalog_engine", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    whole = sub.add_parser("refresh", help="run the whole batch")
    for p in (run, whole):
        p.add_argument("--tables", required=True, help="folder holding <table>.parquet")
        p.add_argument("--out", required=True, help="output folder (must not exist)")
        p.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in jobs().items():
            summary = " ".join(line.strip() for line in (fn.__doc__ or "").strip().split("\n\n")[0].splitlines())
            print(f"{name:28s} {summary}")
        return 0
    spark = _session(args.master)
    if args.command == "refresh":
        refresh.catalog_refresh(spark, args.tables, args.out).show(truncate=False)
        return 0
    table = jobs()
    if args.job not in table:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    table[args.job](spark, args.tables).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
