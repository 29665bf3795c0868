"""Data-quality checks over staging; each returns one row per flagged record."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contactflow.operators.staging import clean_contacts, cut_to_staging_widths
from contactflow.schemas import ISSUE_DUPLICATE_PHONES, ISSUE_SPECIAL_CHARS

# Any character outside printable ASCII (U+0020 to U+007E).
NON_PRINTABLE_ASCII = "[^ -~]"

ISSUE_COLUMNS = ["contact_id", "business", "first_name", "issue", "issue_data"]


def has_special_chars(notes) -> "F.Column":
    return F.coalesce(F.col(notes).rlike(NON_PRINTABLE_ASCII), F.lit(False))


def has_duplicate_phone():
    home, work, mobile = F.col("home_number"), F.col("work_number"), F.col("mobile_number")
    return F.coalesce(home == mobile, F.lit(False)) | F.coalesce(work == mobile, F.lit(False))


def _issues(stg: DataFrame, condition, issue: str, data, extra: list[str]) -> DataFrame:
    ids = ["contact_id"] if "contact_id" in stg.columns else []
    return stg.where(condition).select(
        *ids,
        F.col("company_name").alias("business"),
        "first_name",
        F.lit(issue).alias("issue"),
        data.alias("issue_data"),
        *extra,
    )


def special_char_issues(stg: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Notes holding tabs, line breaks, accents or anything else outside printable ASCII."""
    return _issues(stg, has_special_chars("notes"), ISSUE_SPECIAL_CHARS, F.col("notes"), extra or [])


def duplicate_phone_issues(stg: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Mobile number equal to the home or work number (home = work alone is not flagged)."""
    data = F.when(F.col("home_number") == F.col("mobile_number"), F.col("home_number")).otherwise(
        F.col("work_number")
    )
    return _issues(stg, has_duplicate_phone(), ISSUE_DUPLICATE_PHONES, data, extra or [])


def home_work_issues(stg: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Home number equal to the work number."""
    same = F.coalesce(F.col("home_number") == F.col("work_number"), F.lit(False))
    return _issues(stg, same, ISSUE_DUPLICATE_PHONES, F.col("home_number"), extra or [])


def all_issues(stg: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Both checks, one row per record and issue it has."""
    return special_char_issues(stg, extra).unionByName(duplicate_phone_issues(stg, extra))


def issue_history(raw: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """When each issue of a record was raised and which reload resolved it.

    One row per (``file_name``, ``line_no``), ``issue`` and unbroken run of loads that have
    it: ``raised_at`` is the run's first load, ``resolved_at`` the load after its last, NULL
    if the issue is still there.
    """
    checked = ["notes", "home_number", "work_number", "mobile_number"]
    loads = cut_to_staging_widths(clean_contacts(raw, as_of, keep=["file_name", "line_no", "loaded_at"], columns=checked))
    states = F.array(
        F.struct(F.lit(ISSUE_SPECIAL_CHARS).alias("issue"), has_special_chars("notes").alias("present")),
        F.struct(F.lit(ISSUE_DUPLICATE_PHONES).alias("issue"), has_duplicate_phone().alias("present")),
    )
    states = loads.select("file_name", "line_no", "loaded_at", F.inline(states))
    in_order = Window.partitionBy("file_name", "line_no", "issue").orderBy("loaded_at")
    changes = states.withColumn("before", F.lag("present", 1, False).over(in_order)).where("present <> before")
    runs = changes.withColumn("resolved_at", F.lead("loaded_at").over(in_order)).where("present")
    return runs.select("file_name", "line_no", "issue", F.col("loaded_at").alias("raised_at"), "resolved_at")
