"""Giving senders their delivered files back cleaned."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactflow.operators.staging import RULES, clean_contacts, cut_to_staging_widths
from contactflow.schemas import EXPORT_HEADER, RAW_COLUMNS
from contactflow.sources.csv_files import read_file_records, write_csv_files
from contactflow.sources.landing import latest_deliveries, parse_fields, quarantined_records, split_records
from contactflow.sources.tables import replace_table
from contactflow.sources.versions import new_version, publish


def _returned_value(raw_column: str) -> Column:
    """The cleaned value that goes where ``raw_column`` stood, as text that can be loaded again."""
    staged = next(name for name, (source, _) in RULES.items() if source == raw_column)
    if staged != "date_of_birth":
        return F.col(staged)
    text, slash = F.col(staged).cast("string"), F.lit("/")
    return F.concat(F.substring(text, 6, 2), slash, F.substring(text, 9, 2), slash, F.substring(text, 1, 4))


def return_cleaned_files(landing: DataFrame, out_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Write the latest delivery of every file back cleaned and return its records as read back.

    Files keep their name and the order of their records; none is merged or left out but
    those without 16 fields, which go to quarantine.  The new files form one version below
    ``returned`` that replaces the earlier one.  Returns ``file_name``, ``line_no`` in the new
    file and the 16 raw columns.
    """
    spark = landing.sparkSession
    latest = latest_deliveries(landing)
    records = replace_table(split_records(latest), f"{out_dir}/records")
    replace_table(quarantined_records(records), f"{out_dir}/quarantine", ["file_name", "line_no"])
    cleaned = cut_to_staging_widths(clean_contacts(parse_fields(records), as_of, keep=["file_name", "line_no"]))
    rows = cleaned.select("file_name", "line_no", F.array(*map(_returned_value, RAW_COLUMNS)).alias("fields"))
    # Files without a record are returned, too.
    rows = rows.unionByName(latest.select("file_name"), allowMissingColumns=True)

    version = new_version(f"{out_dir}/returned")
    write_csv_files(rows, EXPORT_HEADER, version)
    publish(spark, version)
    return parse_fields(read_file_records(spark, version, named_folders=True)).select("file_name", "line_no", *RAW_COLUMNS)
