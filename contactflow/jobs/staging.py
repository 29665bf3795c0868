"""Staging, the three tables, the quality checks and the cleaned export."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.jobs import reference_sql as ref
from contactflow.jobs.common import REPORT_DATE, cleaned, raw_contacts, staged
from contactflow.operators import quality, reports, tables
from contactflow.operators.keys import assign_dense_ids
from contactflow.operators.staging import LOAD_ORDER, clean_contacts, too_wide_or_unreadable
from contactflow.operators.staging import stage_contacts as stage_rules
from contactflow.schemas import EXPORT_HEADER, INTEGRITY_HEADER, STAGING_WIDTHS
from contactflow.session import job_dir
from contactflow.sources.report_files import write_report
from contactflow.sources.tables import replace_table, replace_tables

logger = logging.getLogger(__name__)

NAMES = ["first_name", "last_name", "company_name"]
PHONES = ["home_number", "fax_number", "work_number", "mobile_number", "other_number"]


def surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records numbered 1..N in load order (file name, record number, load time)."""
    raw = raw_contacts(spark, tables_dir).select("file_name", "line_no", "loaded_at")
    return assign_dense_ids(raw, ["file_name", "line_no", "loaded_at"], "row_id").select(
        "row_id", "file_name", "line_no", "loaded_at"
    )


def write_staging(spark: SparkSession, tables_dir: str, out_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Stage the whole raw table once, store it and return the stored rows."""
    stg = stage_rules(raw_contacts(spark, tables_dir), as_of, stage_path=f"{out_dir}/_ordered")
    # Rows already come in id order within each stored file of ordered rows,
    # so no further sort is needed before writing.
    return replace_table(stg, f"{out_dir}/staging")


def stage_contacts(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Clean every raw record into the 17-column staging table with dense ids."""
    return write_staging(spark, tables_dir, job_dir(spark, "stage_contacts"), as_of)


def strict_stage_load(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Stage the raw table only if no value would be cut and every birth date can be read.

    Returns what has to be corrected, one row per record and column.  If there is anything,
    the earlier staging table stays current and the load is logged as failed; the list is
    stored next to it.
    """
    out = job_dir(spark, "strict_stage_load")
    # One character more than fits shows that notes are too long; the rest need not move.
    raw = raw_contacts(spark, tables_dir).withColumn("notes", F.substring("notes", 1, STAGING_WIDTHS["notes"] + 1))
    numbered = assign_dense_ids(raw, LOAD_ORDER, "contact_id")
    faults = too_wide_or_unreadable(numbered, as_of, keep=["contact_id", "file_name", "line_no"], allow_cut=())
    refused = replace_table(faults.drop("value"), f"{out}/refused").select(
        "contact_id", "file_name", "line_no", "column_name", "rule"
    )
    if refused.isEmpty():
        replace_table(clean_contacts(numbered, as_of, keep=["contact_id"]), f"{out}/staging")
    else:
        logger.error("Load failed: %d values are too wide or unreadable, see %s/refused", refused.count(), out)
    return refused


def build_tables(stg: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Replace the contact, address and phone tables built from stored staging, all at once."""
    built = {
        "contact": tables.contact_table(stg).sortWithinPartitions("id"),
        "address": tables.address_table(stg).sortWithinPartitions("id"),
        "phone": tables.phone_table(stg, stored=True),
    }
    return replace_tables(built, f"{out_dir}/tables")


def contact_table(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Staged records with an accepted title, stored as the contact table."""
    out = job_dir(spark, "contact_table")
    stg = write_staging(spark, tables_dir, out, as_of)
    return replace_table(tables.contact_table(stg), f"{out}/contact", ["id"])


def address_table(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """One address per staged record, stored as the address table."""
    out = job_dir(spark, "address_table")
    stg = write_staging(spark, tables_dir, out, as_of)
    return replace_table(tables.address_table(stg), f"{out}/address", ["id"])


def phone_table(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Typed phone rows with owner names, stored as the phone table."""
    out = job_dir(spark, "phone_table")
    stg = write_staging(spark, tables_dir, out, as_of)
    return replace_table(tables.phone_table(stg), f"{out}/phone", ["id"])


def phone_unpivot(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Staged phone columns as typed rows, NULL and empty numbers skipped."""
    return tables.phone_unpivot(staged(spark, tables_dir, as_of, columns=[*PHONES, *NAMES])).select("contact_id", "type", "content")


def check_special_chars(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Staged records whose notes hold characters outside printable ASCII."""
    return quality.special_char_issues(staged(spark, tables_dir, as_of, columns=[*NAMES, "notes"]))


def check_duplicate_phones(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Staged records whose mobile equals their home or work number."""
    return quality.duplicate_phone_issues(staged(spark, tables_dir, as_of, columns=[*NAMES, *PHONES]))


def check_home_work_phones(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Staged records whose home number equals their work number."""
    return quality.home_work_issues(staged(spark, tables_dir, as_of, columns=[*NAMES, *PHONES]))


def issues_union(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Both checks over one staging, a record once under each issue it has."""
    return quality.all_issues(staged(spark, tables_dir, as_of, columns=[*NAMES, *PHONES, "notes"]))


def integrity_report(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Quality issues of all staged records as quoted lines, with header.

    The lines carry no record id, so records are cleaned without numbering.
    """
    return reports.integrity_report(cleaned(spark, tables_dir, as_of))


def contact_list_export(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Stage the raw table, split it into the three tables and export them.

    Staging and the tables are stored first; the export is written as a
    report file (replacing the previous one) and its lines are returned.
    """
    out = job_dir(spark, "contact_list_export")
    stg = write_staging(spark, tables_dir, out, as_of)
    built = build_tables(stg, out)
    lines = reports.contact_export_lines(built["contact"], built["address"], built["phone"])
    lines = replace_table(lines.distinct(), f"{out}/export_lines")
    write_report(lines, EXPORT_HEADER, f"{out}/Updated_Contact_List")
    return reports.with_header(lines, EXPORT_HEADER, unique=True)


def table_full_refresh(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Load the three tables twice over the same input and compare the runs.

    Each load replaces the tables (never appends), so the second run must
    hold the same rows, ids included, as the first.  Replaced tables stay readable as
    earlier versions, so the first run's need no copy.
    """
    out = job_dir(spark, "table_full_refresh")
    first = build_tables(write_staging(spark, tables_dir, out, as_of), out)
    second = build_tables(write_staging(spark, tables_dir, out, as_of), out)
    rows = []
    for name in ("contact", "address", "phone"):
        a, b = first[name], second[name]
        of_first, of_second = tables.contents_digest(a), tables.contents_digest(b)
        rows.append((name, of_first[0], of_second[0], of_first == of_second))
    return spark.createDataFrame(rows, "table_name string, rows_first bigint, rows_second bigint, same boolean")


# Reference SQL (DuckDB) for the jobs above, over the raw table contact_list.
_STG = f"WITH stg AS ({ref.staging()})"
SURROGATE_KEYS_SQL = (
    "SELECT row_number() OVER (ORDER BY file_name, line_no, loaded_at) AS row_id, file_name, line_no, loaded_at "
    "FROM contact_list"
)
STAGE_CONTACTS_SQL = ref.staging()
STRICT_STAGE_LOAD_SQL = f"""
WITH raw AS (SELECT row_number() OVER (ORDER BY file_name, line_no, loaded_at) AS contact_id, * FROM contact_list)
SELECT contact_id, file_name, line_no, 'date_of_birth' AS column_name, 'date' AS rule FROM raw
WHERE trim(date_of_birth, ' ') <> '' AND {ref.parse('date_of_birth')} IS NULL
UNION ALL """ + " UNION ALL ".join(
    f"SELECT contact_id, file_name, line_no, '{c}', 'width' FROM raw WHERE length({value}) > {STAGING_WIDTHS[c]}"
    for c, value in ref.CLEANED_TEXT.items()
)
CONTACT_TABLE_SQL = f"""{_STG}
SELECT contact_id AS id, title, first_name, last_name, company_name, date_of_birth, substring(notes, 1, 255) AS notes
FROM stg WHERE {ref.accepted('title')}"""
ADDRESS_TABLE_SQL = f"{_STG} SELECT contact_id AS id, contact_id, street1, street2, suburb, city, post_code FROM stg"
PHONE_TABLE_SQL = f"""{_STG}
SELECT row_number() OVER (ORDER BY contact_id, type_rank) AS id, contact_id, name, content, type
FROM ({ref.phone_rows()})"""
PHONE_UNPIVOT_SQL = f"{_STG} SELECT contact_id, type, content FROM ({ref.phone_rows()})"
ISSUES_UNION_SQL = f"{_STG} {ref.issues()}"
CHECK_SPECIAL_CHARS_SQL = f"{_STG} SELECT * FROM ({ref.issues()}) WHERE issue = 'Special char in Notes'"
CHECK_DUPLICATE_PHONES_SQL = f"{_STG} SELECT * FROM ({ref.issues()}) WHERE issue = 'Duplicate Phone numbers'"
CHECK_HOME_WORK_PHONES_SQL = f"""{_STG}
SELECT contact_id, company_name AS business, first_name, 'Duplicate Phone numbers' AS issue, home_number AS issue_data
FROM stg WHERE home_number = work_number"""
INTEGRITY_REPORT_SQL = f"""{_STG}
SELECT '{INTEGRITY_HEADER}' AS rpt_fld
UNION
SELECT {ref.quoted(['business', 'first_name', 'issue', 'issue_data'])} FROM ({ref.issues()})"""
CONTACT_LIST_EXPORT_SQL = f"""{_STG},
contact AS (SELECT contact_id AS id, * FROM stg WHERE {ref.accepted('title')}),
address AS (SELECT contact_id, street1, street2, suburb, city, post_code FROM stg),
phone AS ({ref.phone_rows()})
SELECT '{EXPORT_HEADER}' AS rpt_fld
UNION
{ref.export_lines('contact', 'address', 'phone')}"""
TABLE_FULL_REFRESH_SQL = f"""{_STG}
SELECT 'contact' AS table_name, count(*) AS rows_first, count(*) AS rows_second, true AS same FROM stg WHERE {ref.accepted('title')}
UNION ALL SELECT 'address', count(*), count(*), true FROM stg
UNION ALL SELECT 'phone', count(*), count(*), true FROM ({ref.phone_rows()})"""
