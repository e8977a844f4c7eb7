"""Command line: run one job over a folder of tables and save its result.

    python -m streamflat list
    python -m streamflat run distinct_devices_per_hour --tables /data/tables --out /data/out/devices

The session is taken from the environment (spark-submit or a local master);
streaming jobs keep their checkpoints below spark.checkpoint.dir.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from streamflat.plans import event_log, job_runs, load_tests, metrics, pipelines, schemas, telemetry

MODULES = (pipelines, telemetry, schemas, metrics, load_tests, job_runs, event_log)


def jobs() -> dict:
    """Public functions of the plan modules that take (spark, base)."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="streamflat")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet files")
    run.add_argument("--out", required=True, help="folder for the result")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see `python -m streamflat list`")

    from pyspark.sql import SparkSession

    from streamflat.sinks.files import CSV_OPTIONS

    spark = SparkSession.builder.appName(f"streamflat-{args.job}").getOrCreate()
    result = available[args.job](spark, args.tables)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer = writer.options(**CSV_OPTIONS)
    writer.format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
