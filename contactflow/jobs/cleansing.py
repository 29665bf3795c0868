"""Column cleansers applied to every distinct raw value they would see."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from contactflow.functions import (
    blank_to_null,
    company_normalize,
    dob_century_fix,
    dob_parse,
    dob_strip_time,
    is_accepted_title,
    notes_truncate,
    phone_normalize,
    phone_strip,
    proper_case,
    title_normalize,
)
from contactflow.functions.render import business_name, personal_name
from contactflow.jobs import reference_sql as ref
from contactflow.jobs.common import REPORT_DATE, cleaned, distinct_values, raw_contacts
from contactflow.schemas import RAW_COLUMNS, RAW_PHONE_COLUMNS

CASED_COLUMNS = ["first_name", "last_name", "address_line1", "address_line2", "suburb", "city"]


def blank_to_null_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw text value and its blank-to-NULL result."""
    values = distinct_values(raw_contacts(spark, tables_dir), RAW_COLUMNS)
    return values.select("value", blank_to_null("value").alias("result"))


def proper_case_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct name or address value and its proper-cased form."""
    values = distinct_values(raw_contacts(spark, tables_dir), CASED_COLUMNS)
    return values.select("value", proper_case("value").alias("cased"))


def title_normalize_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw title, its normalised form and whether it is accepted."""
    titles = raw_contacts(spark, tables_dir).select("title").distinct()
    normalized = title_normalize("title")
    return titles.select("title", normalized.alias("normalized"), is_accepted_title(normalized).alias("accepted"))


def company_normalize_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw business value and its normalised company name."""
    values = raw_contacts(spark, tables_dir).select("business").distinct()
    return values.select("business", company_normalize("business").alias("company"))


def phone_strip_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw phone value with its punctuation removed."""
    values = distinct_values(raw_contacts(spark, tables_dir), RAW_PHONE_COLUMNS)
    return values.select("value", phone_strip("value").alias("stripped"))


def phone_normalize_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw phone value and its normalised number."""
    values = distinct_values(raw_contacts(spark, tables_dir), RAW_PHONE_COLUMNS)
    return values.select("value", phone_normalize("value").alias("normalized"))


def dob_strip_time_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw birth-date text and its date part."""
    values = raw_contacts(spark, tables_dir).select("date_of_birth").distinct()
    return values.select("date_of_birth", dob_strip_time("date_of_birth").alias("date_text"))


def dob_parse_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw birth-date text and the date read from it."""
    values = raw_contacts(spark, tables_dir).select("date_of_birth").distinct()
    return values.select("date_of_birth", dob_parse("date_of_birth").alias("parsed"))


def dob_century_fix_values(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Every distinct raw birth-date text, the date read and the century-corrected date."""
    values = raw_contacts(spark, tables_dir).select("date_of_birth").distinct()
    parsed = values.select("date_of_birth", dob_parse("date_of_birth").alias("parsed"))
    return parsed.select("date_of_birth", "parsed", dob_century_fix("parsed", as_of).alias("fixed"))


def notes_truncate_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct raw notes value and its first 255 characters."""
    values = raw_contacts(spark, tables_dir).select("notes").distinct()
    return values.select("notes", notes_truncate("notes").alias("truncated"))


def phone_owner_names(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Names a phone would be stored under, per distinct staged name combination."""
    combos = cleaned(spark, tables_dir, as_of).select("first_name", "last_name", "company_name").distinct()
    return combos.select(
        "first_name",
        "last_name",
        "company_name",
        personal_name("first_name", "last_name", "company_name").alias("personal_name"),
        business_name("first_name", "last_name", "company_name").alias("business_name"),
    )


# Reference SQL (DuckDB) for each job above, over the raw table contact_list.
def _values(columns: list[str]) -> str:
    return " UNION ".join(f"SELECT {c} AS value FROM contact_list" for c in columns)


BLANK_TO_NULL_VALUES_SQL = f"SELECT value, {ref.blank('value')} AS result FROM ({_values(RAW_COLUMNS)})"
PROPER_CASE_VALUES_SQL = f"SELECT value, {ref.proper('value')} AS cased FROM ({_values(CASED_COLUMNS)})"
TITLE_NORMALIZE_VALUES_SQL = (
    f"SELECT title, {ref.title('title')} AS normalized, {ref.accepted(ref.title('title'))} AS accepted "
    "FROM (SELECT DISTINCT title FROM contact_list)"
)
COMPANY_NORMALIZE_VALUES_SQL = f"SELECT business, {ref.company('business')} AS company FROM (SELECT DISTINCT business FROM contact_list)"
PHONE_STRIP_VALUES_SQL = f"SELECT value, {ref.strip('value')} AS stripped FROM ({_values(RAW_PHONE_COLUMNS)})"
PHONE_NORMALIZE_VALUES_SQL = f"SELECT value, {ref.phone('value')} AS normalized FROM ({_values(RAW_PHONE_COLUMNS)})"
DOB_STRIP_TIME_VALUES_SQL = (
    f"SELECT date_of_birth, {ref.strip_time('date_of_birth')} AS date_text FROM (SELECT DISTINCT date_of_birth FROM contact_list)"
)
DOB_PARSE_VALUES_SQL = (
    f"SELECT date_of_birth, {ref.parse('date_of_birth')} AS parsed FROM (SELECT DISTINCT date_of_birth FROM contact_list)"
)
DOB_CENTURY_FIX_VALUES_SQL = (
    f"SELECT date_of_birth, parsed, {ref.fix('parsed')} AS fixed FROM "
    f"(SELECT date_of_birth, {ref.parse('date_of_birth')} AS parsed FROM (SELECT DISTINCT date_of_birth FROM contact_list))"
)
NOTES_TRUNCATE_VALUES_SQL = "SELECT notes, substring(notes, 1, 255) AS truncated FROM (SELECT DISTINCT notes FROM contact_list)"
PHONE_OWNER_NAMES_SQL = f"""
SELECT first_name, last_name, company_name,
  coalesce(first_name, last_name, company_name) AS personal_name,
  coalesce(company_name, first_name, last_name) AS business_name
FROM (SELECT DISTINCT first_name, last_name, company_name FROM ({ref.staging()}))"""
