"""Run one job from the command line and write its result.

    python -m tradeflow JOB TABLES_DIR OUTPUT [--format parquet] [--master local[8]]
    python -m tradeflow --list

``TABLES_DIR`` holds the stored tables (``<table>.parquet``); the result is
written to ``OUTPUT`` (overwritten).  Streaming jobs keep their checkpoints
below ``spark.checkpoint.dir``, which the session must name.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tradeflow.plans import book, clearing, messages, settlement, streams, tables, text

PLAN_MODULES = (book, clearing, messages, settlement, tables, text, streams)
HELPERS = {"trades", "unit_map", "enriched", "positions", "loads", "lines", "topic",
           "paced_schedule", "as_of_units"}


def jobs() -> dict:
    """Public job functions of the plan modules, by name."""
    found = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_") or name in HELPERS:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job and write its result."""
    parser = argparse.ArgumentParser(prog="python -m tradeflow", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if not (args.job and args.tables_dir and args.output):
        parser.error("give JOB, TABLES_DIR and OUTPUT, or --list")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see --list")
    from tradeflow.session import build_session
    spark = build_session(args.master)
    available[args.job](spark, args.tables_dir).write.mode("overwrite") \
        .format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
