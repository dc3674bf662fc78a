"""Command line: run the reporting jobs for one run date.

    spark-submit tidemark/__main__.py daily --tables /data/extracts --out /shared/reports [--as-of 2024-06-28]
    python -m tidemark query active_bonds --tables /data/extracts --show 20

On a cluster the session's ``spark.checkpoint.dir`` must name a shared folder.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tidemark.config import as_date, cluster_settings


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tidemark")
    sub = parser.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily", help="run the three reporting jobs for one run date")
    daily.add_argument("--tables", required=True, help="folder with one Parquet extract per table")
    daily.add_argument("--out", required=True, help="root folder of the dated reports")
    daily.add_argument("--as-of", default=None, help="run date YYYY-MM-DD (default today)")
    query = sub.add_parser("query", help="run one query and print or save its rows")
    query.add_argument("name")
    query.add_argument("--tables", required=True)
    query.add_argument("--show", type=int, default=20)
    query.add_argument("--save", default=None, help="write the result as Parquet here instead")
    for p in (daily, query):
        p.add_argument("--input-bytes", type=int, default=None, help="size of the inputs, to size shuffles")
        p.add_argument("--cores", type=int, default=None, help="total executor cores")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName("tidemark")
    if args.input_bytes:
        cores = int(args.cores or 1)
        for k, v in cluster_settings(args.input_bytes, cores).items():
            builder = builder.config(k, v)
    spark = builder.getOrCreate()
    if args.command == "daily":
        from tidemark.plans.jobs import daily_reports

        daily_reports(spark, args.tables, as_date(args.as_of), args.out).show(truncate=False)
    else:
        from tidemark.plans.catalog import find

        df = find(args.name)(spark, args.tables)
        if args.save:
            df.write.mode("overwrite").parquet(args.save)
        else:
            df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
