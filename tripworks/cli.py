"""Run a named job from the command line.

    python -m tripworks <job> <source_dir> [--output PATH] [--show N]
    python -m tripworks conform <raw trips> --centroids FILE --output PATH
    python -m tripworks clean <bronze layer> --output PATH
    python -m tripworks enrich <silver layer> --boxes FILE --output PATH
    spark-submit tripworks/cli.py <job> <source_dir> ...

``conform``, ``clean`` and ``enrich`` run one stage on a table that exists.
With ``--output`` the job's result is written there as Parquet (replacing
it); otherwise ``--show`` rows are printed.  ``--list`` prints the jobs.
The session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings (master, ``spark.checkpoint.dir``) come from spark-submit.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tripworks.plans import jobs, stages
from tripworks.session import ensure_utc


def job_names() -> list[str]:
    return sorted(
        n for n, f in inspect.getmembers(jobs, inspect.isfunction)
        if f.__module__ == jobs.__name__ and not n.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tripworks", description="Run a tripworks job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("source_dir", nargs="?", help="folder holding the source tables")
    parser.add_argument("--boxes", help="zone boxes for enrich, as Parquet or CSV")
    parser.add_argument("--centroids", help="location centroids for conform, as Parquet or CSV")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job == "enrich" and not args.boxes:
        parser.error("enrich needs --boxes")
    if args.job not in (*stages.STAGES, *job_names()) or not args.source_dir:
        parser.error(f"unknown job or missing source folder: {args.job}")
    spark = SparkSession.builder.appName(f"tripworks-{args.job}").getOrCreate()
    if args.job in stages.STAGES:
        ensure_utc(spark)
        result = stages.STAGES[args.job](spark, args.source_dir, args.boxes or args.centroids)
    else:
        result = getattr(jobs, args.job)(spark, args.source_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
