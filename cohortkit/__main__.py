"""Run one job from the command line.

    python -m cohortkit --list
    python -m cohortkit covid_stats /data/cases
    python -m cohortkit report_tables /data/cases --checkpoint-dir hdfs:///shared/ckpt --out /data/out/report

A job is any function of ``(spark, data_dir)`` in the job modules of
``cohortkit.plans``.  Its result is shown, or written as Parquet with ``--out``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cohortkit.plans import datasets, jobs, pipelines, sharing, studies, tablejobs


def job_catalogue() -> dict:
    found = {}
    for module in (jobs, tablejobs, pipelines, datasets, studies, sharing):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"] and all(
                p.default is not inspect.Parameter.empty for p in list(inspect.signature(fn).parameters.values())[2:]
            ):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m cohortkit", description="Run a cohortkit job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the stored tables")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--checkpoint-dir", help="shared folder for run outputs and checkpoints")
    args = parser.parse_args(argv)
    catalogue = job_catalogue()
    if args.list:
        for name in sorted(catalogue):
            doc = (inspect.getdoc(catalogue[name]) or "").split("\n")[0]
            print(f"{name:40s} {doc}")
        return 0
    if args.job not in catalogue or not args.data_dir:
        parser.error("give a job name from --list and a data folder")

    from pyspark.sql import SparkSession

    builder = (
        SparkSession.builder.appName(f"cohortkit {args.job}")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if args.master:
        builder = builder.master(args.master)
    if args.checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", args.checkpoint_dir)
    spark = builder.getOrCreate()
    result = catalogue[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
