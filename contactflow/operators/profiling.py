"""Profiles and counts over raw and staged contacts, each one aggregation pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactflow.functions import dob_parse, is_accepted_title, phone_rule
from contactflow.operators.quality import has_duplicate_phone, has_special_chars
from contactflow.schemas import RAW_COLUMNS, RAW_PHONE_COLUMNS, RAW_WIDTHS, STAGING_WIDTHS


def _stack(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column_name, value)`` rows, one per input row and column, from one scan."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
    return df.select(F.inline(pairs))


def column_profile(raw: DataFrame) -> DataFrame:
    """Nulls, blanks, distinct values, longest value and over-wide values per raw column."""
    widths = F.create_map(*[x for c in RAW_COLUMNS for x in (F.lit(c), F.lit(RAW_WIDTHS[c]))])
    stacked = _stack(raw, RAW_COLUMNS).withColumn("width", F.element_at(widths, F.col("column_name")))
    return stacked.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.count_if(F.trim("value") == F.lit("")).alias("blanks"),
        F.count_distinct("value").alias("distinct_values"),
        F.coalesce(F.max(F.length("value")), F.lit(0)).cast("long").alias("max_chars"),
        F.first("width").cast("int").alias("width"),
        F.count_if(F.length("value") > F.col("width")).alias("over_width"),
    )


def width_violations(cleaned_uncut: DataFrame) -> DataFrame:
    """Per staging text column, how many cleaned values exceed its width."""
    columns = list(STAGING_WIDTHS)
    counts = cleaned_uncut.agg(
        *[F.count_if(F.length(c) > STAGING_WIDTHS[c]).alias(c) for c in columns]
    )
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(STAGING_WIDTHS[c]).alias("width"), F.col(c).alias("cut")) for c in columns])
    return counts.select(F.inline(rows))


def phone_rule_profile(raw: DataFrame) -> DataFrame:
    """How raw phone values fall through the normalisation rules, per column."""
    stacked = _stack(raw, RAW_PHONE_COLUMNS)
    return stacked.groupBy("column_name", phone_rule("value").alias("rule")).agg(
        F.count(F.lit(1)).alias("records")
    )


def company_counts(stg: DataFrame) -> DataFrame:
    """Staged records and distinct source files per non-NULL company name."""
    return (
        stg.where(F.col("company_name").isNotNull())
        .groupBy("company_name")
        .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("file_name").alias("files"))
    )


def city_counts(stg: DataFrame) -> DataFrame:
    """Staged records and accepted contacts per city (NULL one group)."""
    return stg.groupBy("city").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(is_accepted_title("title")).alias("contacts"),
    )


def rejected_titles(stg: DataFrame) -> DataFrame:
    """Staged titles that keep records out of the contact table, with counts."""
    return stg.where(~is_accepted_title("title")).groupBy("title").agg(F.count(F.lit(1)).alias("records"))


def dob_failures(raw: DataFrame) -> DataFrame:
    """Non-blank raw birth dates that cannot be read, with record counts."""
    return (
        raw.where((F.trim("date_of_birth") != F.lit("")) & dob_parse("date_of_birth").isNull())
        .groupBy("date_of_birth")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def cross_file_repeats(stg: DataFrame) -> DataFrame:
    """People (name and birth date) appearing in two or more files."""
    return (
        stg.where(F.col("first_name").isNotNull() & F.col("last_name").isNotNull() & F.col("date_of_birth").isNotNull())
        .groupBy("first_name", "last_name", "date_of_birth")
        .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("file_name").alias("files"))
        .where(F.col("files") >= 2)
    )


def file_scorecard(stg: DataFrame) -> DataFrame:
    """Per source file: records, rejected titles, missing dates, flagged notes,
    duplicate phones and records without any phone."""
    no_phone = F.lit(True)
    for c in RAW_PHONE_COLUMNS:
        no_phone = no_phone & (F.col(c).isNull() | (F.col(c) == F.lit("")))
    return stg.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(~is_accepted_title("title")).alias("title_rejected"),
        F.count_if(F.col("date_of_birth").isNull()).alias("dob_missing"),
        F.count_if(has_special_chars("notes")).alias("special_notes"),
        F.count_if(has_duplicate_phone()).alias("duplicate_phone"),
        F.count_if(no_phone).alias("no_phone"),
    )
