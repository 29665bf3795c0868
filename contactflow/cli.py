"""Command line: run the full refresh over delivered CSV files.

    spark-submit -m contactflow.cli --input /landing/contacts --output /warehouse/contacts

writes quarantine, staging, contact, address and phone tables and both
report folders below ``--output``, replacing what a previous run left.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from contactflow.plans.refresh import refresh_from_records, run_refresh
from contactflow.sources.csv_files import read_delivered_files, read_file_records
from contactflow.sources.tables import read_table


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--input", required=True, help="folder of delivered CSV files, or of landing_files.parquet with --landing-table")
    parser.add_argument("--output", required=True, help="folder for tables and reports")
    parser.add_argument("--landing-table", action="store_true", help="read <input>/landing_files.parquet instead of CSV files")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, default=None, help="date birth years are judged against (default today)")
    parser.add_argument("--escape", default=None, help="character that escapes others in the files, if they use one")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("contactflow-refresh").getOrCreate()
    if args.landing_table or args.escape:
        landing = read_table(spark, args.input, "landing_files") if args.landing_table else read_delivered_files(spark, args.input)
        out = run_refresh(landing, args.output, args.as_of, args.escape)
    else:
        out = refresh_from_records(read_file_records(spark, args.input), args.output, args.as_of)
    counts = {name: getattr(out, name).count() for name in ("staging", "contact", "address", "phone", "quarantine")}
    print(counts)


if __name__ == "__main__":
    main()
