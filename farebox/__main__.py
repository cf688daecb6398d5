"""Run one job from the command line.

    python -m farebox plans.rides.zone_popularity /data/tables --show 20
    spark-submit farebox/__main__.py plans.fleet.monthly_trip_trend /data/tables --out /data/reports/trend

The job is named by its module path below ``farebox`` and must take
``(spark, folder)``. Its result is shown, or written as Parquet with
``--out`` (replacing what is there).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def resolve(job: str):
    """The job function for ``<module path>.<function>`` below ``farebox``."""
    module, _, name = job.rpartition(".")
    if not module:
        raise SystemExit(f"name a job as <module>.<function>, e.g. plans.rides.zone_popularity, not {job!r}")
    fn = getattr(importlib.import_module(f"farebox.{module}"), name, None)
    if fn is None or not callable(fn):
        raise SystemExit(f"no job {name!r} in farebox.{module}")
    return fn


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="farebox", description="Run one farebox job.")
    parser.add_argument("job", help="module path and function below farebox, e.g. plans.rides.zone_popularity")
    parser.add_argument("folder", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--show", type=int, default=20, help="rows to show (default 20)")
    args = parser.parse_args(argv)
    fn = resolve(args.job)
    spark = SparkSession.builder.appName(f"farebox {args.job}").getOrCreate()
    result = fn(spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
