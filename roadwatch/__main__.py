"""Run a named query: ``python -m roadwatch QUERY TABLES_DIR [--out PATH] [--format F]``.

Without ``--out`` the first rows are printed; with it the result is written
(Parquet by default). Under ``spark-submit`` the cluster's session settings
apply.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from roadwatch.catalog import batch_queries


def main(argv: list[str] | None = None) -> int:
    queries = batch_queries()
    parser = argparse.ArgumentParser(prog="roadwatch", description="Run a roadwatch query.")
    parser.add_argument("query", choices=sorted(queries))
    parser.add_argument("tables_dir", help="folder with position_reports, report_lines and text_lines Parquet files")
    parser.add_argument("--out", help="output folder; print rows when absent")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"roadwatch-{args.query}").getOrCreate()
    df = queries[args.query](spark, args.tables_dir)
    if args.out:
        df.write.mode("errorifexists").format(args.format).save(args.out)
    else:
        df.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
