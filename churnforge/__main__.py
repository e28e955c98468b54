"""Run one job from the command line.

    python -m churnforge customer_features /data/raw --as-of 2026-01-01 --output /data/out/features
    python -m churnforge daily_feature_refresh /data/raw --store /shared/feature_store
    python -m churnforge --list

Without ``--output`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from churnforge.plans import (
    feature_jobs,
    generation_jobs,
    model_jobs,
    monitoring_jobs,
    report_jobs,
    store_jobs,
    stream_jobs,
)

MODULES = [feature_jobs, report_jobs, monitoring_jobs, store_jobs, model_jobs, stream_jobs, generation_jobs]


def available_jobs() -> dict[str, object]:
    jobs = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_"):
                if list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]:
                    jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="churnforge", description="Run one churnforge job over a folder of raw tables.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("base_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--as-of", dest="as_of", help="reference date, YYYY-MM-DD")
    parser.add_argument("--store", dest="store_root", help="folder of a lasting feature store, for jobs that keep tables")
    parser.add_argument("--output", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            print(f"{name:32s} {(jobs[name].__doc__ or '').strip().splitlines()[0] if jobs[name].__doc__ else ''}")
        return
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"churnforge-{args.job}").config("spark.ui.enabled", "false").getOrCreate()
    fn = jobs[args.job]
    known = inspect.signature(fn).parameters
    kwargs = {k: getattr(args, k) for k in ("as_of", "store_root") if getattr(args, k) and k in known}
    if args.store_root and "store_root" not in known:
        parser.error(f"{args.job} keeps no tables")
    result = fn(spark, args.base_dir, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
