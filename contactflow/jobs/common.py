"""Shared pieces of the jobs: input tables, staging and the report date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.operators.staging import clean_contacts, cut_to_staging_widths, stage_contacts
from contactflow.sources.tables import read_table

# Date the delivered contact files are cleaned against.  Birth years on or
# after this date's year are read as a century earlier; pass another date
# (for example ``date.today()``) for a live run.
REPORT_DATE = dt.date(2020, 6, 1)


def raw_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "contact_list")


def staged(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = REPORT_DATE,
    keep: list[str] | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """Staging with dense contact ids over the whole raw contact table, or some ``columns`` of it."""
    return stage_contacts(raw_contacts(spark, tables_dir), as_of, keep=keep, columns=columns)


def cleaned(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = REPORT_DATE,
    keep: list[str] | None = None,
    cut: bool = True,
) -> DataFrame:
    """Staging values without ids, for jobs that only aggregate them (no id shuffle)."""
    df = clean_contacts(raw_contacts(spark, tables_dir), as_of, keep=keep)
    return cut_to_staging_widths(df) if cut else df


def distinct_values(df: DataFrame, columns: list[str], name: str = "value") -> DataFrame:
    """Distinct values found in any of ``columns`` (NULL counts as one value).

    One ``Expand`` over a single scan, then a partially aggregated distinct.
    """
    stacked = df.select(F.explode(F.array(*[F.col(c) for c in columns])).alias(name))
    return stacked.distinct()
