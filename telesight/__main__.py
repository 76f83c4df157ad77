"""Run one named job over a folder of stored tables, or publish from raw daily files.

    python -m telesight viewing_profile /data/tables --start 20220401 --end 20220415
    python -m telesight interest_shift /data/tables --periods 202206 202207 --output /out/shift
    python -m telesight publish_viewing_profile /logs/content --output /out/profile
    python -m telesight --list

Publishing jobs read a folder of raw files and write CSV in their own layout.  For the others, without ``--output`` the job's row count and first rows are printed; with it the
result is written as Parquet (``--format csv`` for CSV with a header).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from telesight.plans import pipelines, queries
from telesight.sources import sinks


#: Jobs that write several tables to an output folder, from raw daily files or from stored tables.
PUBLISHING = {
    "publish_viewing_profile": pipelines.publish_viewing_profile,
    "publish_monthly_top_keyword": pipelines.publish_monthly_top_keyword,
    "publish_month": pipelines.publish_month,
}


def jobs() -> dict:
    """The jobs over stored tables, by name."""
    return {
        name: fn
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if fn.__module__ == queries.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m telesight", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet, or the raw files to publish")
    parser.add_argument("--output", help="where to write the result")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--start", help="first day, yyyyMMdd")
    parser.add_argument("--end", help="last day, yyyyMMdd")
    parser.add_argument("--periods", nargs=2, metavar="yyyyMM", help="the two months to compare")
    parser.add_argument("--k", type=int, help="length of a top list")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs() | PUBLISHING
    if args.list or not args.job:
        for name, fn in sorted(available.items()):
            print(f"{name:40s} {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return
    if args.job not in available or not args.root:
        parser.error("give a job name from --list and a data folder")
    job = available[args.job]
    takes = inspect.signature(job).parameters
    options = {name: getattr(args, name) for name in ("start", "end", "periods", "k") if getattr(args, name) is not None}
    if unknown := [name for name in options if name not in takes]:
        parser.error(f"{args.job} takes no --{unknown[0]}")
    publishes = args.job in PUBLISHING
    if publishes and not args.output:
        parser.error(f"{args.job} needs --output")
    spark = SparkSession.builder.appName(f"telesight-{args.job}").getOrCreate()
    if publishes:
        result = job(spark, args.root, args.output, **options)
        if args.job == "publish_month":
            result.show(truncate=False)
        return
    result = job(spark, args.root, **options)
    if args.output:
        if args.format == "csv":
            sinks.write_csv(result, args.output)
        else:
            result.write.mode("overwrite").parquet(args.output)
    else:
        print(f"{result.count()} rows")
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
