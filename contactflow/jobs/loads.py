"""Loading delivered files and raw tables: parsing, quarantine, audits, dedupe."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.jobs.common import REPORT_DATE, raw_contacts
from contactflow.operators.dedupe import exact_copies, latest_loads, record_versions
from contactflow.operators.quality import issue_history
from contactflow.plans.refresh import run_refresh
from contactflow.plans.returns import return_cleaned_files
from contactflow.plans.trace import trace_records
from contactflow.schemas import RAW_COLUMNS
from contactflow.session import job_dir
from contactflow.sources import landing as landing_src
from contactflow.sources.tables import read_table, replace_table


def csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw 16-field records of the latest delivery of every file.

    Records with another field count are stored as quarantine, with their
    file name and record number.
    """
    out = job_dir(spark, "csv_ingest")
    latest = landing_src.latest_deliveries(read_table(spark, tables_dir, "landing_files"))
    records = replace_table(landing_src.split_records(latest), f"{out}/records")
    replace_table(landing_src.quarantined_records(records), f"{out}/quarantine", ["file_name", "line_no"])
    return landing_src.parse_fields(records)


def malformed_record_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered records without exactly 16 fields, stored where operators can read them."""
    _, bad = landing_src.ingest_landing(read_table(spark, tables_dir, "landing_files"))
    return replace_table(bad, f"{job_dir(spark, 'malformed_record_quarantine')}/quarantine", ["file_name", "line_no"])


def load_audit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery: records read, accepted, quarantined, and whether it was replaced."""
    landing = read_table(spark, tables_dir, "landing_files")
    records = F.filter(
        F.regexp_extract_all(F.col("content"), F.lit(landing_src.RECORD_PATTERN), 1), lambda r, i: i > 0
    )
    counts = landing.select(
        "file_name",
        "received_at",
        F.size(records).cast("long").alias("records"),
        F.size(F.filter(records, lambda r: landing_src.field_count(r) == landing_src.FIELD_COUNT))
        .cast("long")
        .alias("accepted"),
    )
    latest = landing.groupBy("file_name").agg(F.max("received_at").alias("_latest"))
    return counts.join(latest, "file_name").select(
        "file_name",
        "received_at",
        "records",
        "accepted",
        (F.col("records") - F.col("accepted")).alias("quarantined"),
        (F.col("_latest") > F.col("received_at")).alias("superseded"),
    )


def unfinished_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries with text after their last complete record, such as cut-off uploads.

    An unclosed quote hides the rest of its file; ``open_quote`` tells those apart.
    """
    return landing_src.unread_text(read_table(spark, tables_dir, "landing_files"))


def contact_refresh_run(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Delivered files to tables and both reports, replacing earlier output."""
    out = run_refresh(read_table(spark, tables_dir, "landing_files"), job_dir(spark, "contact_refresh_run"), as_of)
    return out.report_lines


def file_reload_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest load of each raw record, stored as the deduplicated raw table."""
    latest = latest_loads(raw_contacts(spark, tables_dir))
    return replace_table(latest, f"{job_dir(spark, 'file_reload_dedupe')}/contact_list", ["file_name", "line_no"])


def contact_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every raw record and when it was valid, stored as the history table."""
    versions = record_versions(raw_contacts(spark, tables_dir))
    return replace_table(versions, f"{job_dir(spark, 'contact_history')}/history", ["file_name", "line_no", "valid_from"])


def integrity_issue_history(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """When each data-quality issue of a record appeared and which reload resolved it."""
    return issue_history(raw_contacts(spark, tables_dir), as_of)


def cleaned_file_returns(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Every delivered file written back cleaned, as its records read from the new file."""
    landing = read_table(spark, tables_dir, "landing_files")
    return return_cleaned_files(landing, job_dir(spark, "cleaned_file_returns"), as_of)


def delivered_record_trace(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """What became of every delivered record: superseded, malformed, rejected or exported.

    Exported records come with their line of the contact export and the number of
    records that share it.
    """
    return trace_records(read_table(spark, tables_dir, "landing_files"), as_of)


def exact_duplicate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records loaded more than once byte for byte."""
    return exact_copies(raw_contacts(spark, tables_dir))


# Reference SQL (DuckDB) for the jobs above, over landing_files and contact_list.
UNFINISHED_DELIVERIES_SQL = r"""
WITH split AS (
  SELECT file_name, received_at, content, string_split(content, chr(13) || chr(10)) AS parts FROM landing_files
), ends AS (
  SELECT *, list_filter(range(1, len(parts)), lambda i: (
    len(array_to_string(parts[1:i], '')) - len(replace(array_to_string(parts[1:i], ''), '"', ''))) % 2 = 0) AS closing
  FROM split
)
SELECT file_name, received_at, len(closing) AS complete_records,
  length(array_to_string(parts[coalesce(closing[-1], 0) + 1:], chr(13) || chr(10))) AS unread_chars,
  (length(content) - length(replace(content, '"', ''))) % 2 = 1 AS open_quote
FROM ends WHERE unread_chars > 0"""
FILE_RELOAD_DEDUPE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY file_name, line_no ORDER BY loaded_at DESC) AS rn FROM contact_list
) WHERE rn = 1"""
CONTACT_HISTORY_SQL = f"""
WITH loads AS (SELECT DISTINCT * FROM contact_list), marked AS (
  SELECT *, row_number() OVER w = 1
    OR {" OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in RAW_COLUMNS)} AS starts
  FROM loads WINDOW w AS (PARTITION BY file_name, line_no ORDER BY loaded_at)
)
SELECT {", ".join(RAW_COLUMNS)}, file_name, line_no, loaded_at AS valid_from,
  lead(loaded_at) OVER (PARTITION BY file_name, line_no ORDER BY loaded_at) AS valid_to
FROM marked WHERE starts"""
EXACT_DUPLICATE_RECORDS_SQL = f"""
SELECT file_name, line_no, loaded_at, count(*) AS copies FROM contact_list
GROUP BY {", ".join(RAW_COLUMNS + ["file_name", "line_no", "loaded_at"])} HAVING count(*) > 1"""
