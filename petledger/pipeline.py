"""Command-line run of the whole load: export files or a landed feed in, star and reports out.

    spark-submit --py-files petledger.zip petledger/pipeline.py --input hdfs:///landing/exports --format csv

The session's ``spark.checkpoint.dir`` must name a folder every executor can
reach; tables go to ``petledger.warehouse.dir`` and served reports to
``petledger.serving.dir`` (both default to folders under it). The run prints
one line per written table with its row count.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from petledger.plans.jobs import ETL_TABLES, run_etl
from petledger.sources.raw import raw_lines, read_export_csv, read_feed, scan_width
from petledger.sources.warehouse import JdbcOptions, read_jdbc


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Load sales export lines into the star and serve the reports.")
    parser.add_argument("--input", required=True, help="folder or glob of export CSV files, a parquet feed, or a database table")
    parser.add_argument("--format", choices=["csv", "parquet", "jdbc"], default="csv")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("petledger-load").getOrCreate()
    if args.format == "csv":
        raw = read_export_csv(spark, args.input)
    elif args.format == "jdbc":
        raw = raw_lines(read_jdbc(spark, args.input, JdbcOptions.from_session(spark)))
    else:
        raw = read_feed(spark, args.input, spread_small=False)
    written = run_etl(spark, raw, scan_width(raw))
    for name in ETL_TABLES:
        print(f"{name}\t{written[name].count()}")


if __name__ == "__main__":
    main()
