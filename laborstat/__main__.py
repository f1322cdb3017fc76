"""Command line: run one report over a folder of survey tables.

    spark-submit --py-files laborstat.zip laborstat/__main__.py mean_income_matrix_trimmed /data/survey --out /data/m
    python -m laborstat --list

Without --out the first rows are printed; with --out the whole result is
written as Parquet (or CSV with --format csv) by the executors.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from laborstat import queries


def jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(queries, inspect.isfunction)
        if fn.__module__ == queries.__name__ and name not in ("raw_responses", "decoded_responses")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="laborstat", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="report to run")
    parser.add_argument("data_dir", nargs="?", help="folder holding the survey Parquet tables")
    parser.add_argument("--out", help="write the whole result here instead of printing rows")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--list", action="store_true", help="list the reports")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown report {args.job!r} or missing data folder; see --list")
    spark = (
        SparkSession.builder.appName(f"laborstat {args.job}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    result = available[args.job](spark, args.data_dir)
    if args.out:
        writer = result.write.mode("error")
        if args.format == "csv":
            writer.option("header", True).csv(args.out)
        else:
            writer.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
