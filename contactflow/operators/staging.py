"""Staging: every raw record cleaned into 17 columns, none dropped."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactflow.functions import (
    company_normalize,
    cut_to_width,
    dob_century_fix,
    dob_parse,
    phone_normalize,
    proper_case,
    title_normalize,
)
from contactflow.operators.keys import assign_dense_ids
from contactflow.schemas import RAW_COLUMNS, STAGING_COLUMNS, STAGING_WIDTHS

LOAD_ORDER = ["file_name", "line_no", "loaded_at"]


# Staged column: the raw column it comes from and the rule that cleans it.
RULES = {
    "title": ("title", title_normalize),
    "first_name": ("first_name", proper_case),
    "last_name": ("last_name", proper_case),
    "company_name": ("business", company_normalize),
    "date_of_birth": ("date_of_birth", dob_parse),
    "notes": ("notes", F.col),
    "street1": ("address_line1", proper_case),
    "street2": ("address_line2", proper_case),
    "suburb": ("suburb", proper_case),
    "city": ("city", proper_case),
    "post_code": ("post_code", F.col),
    "home_number": ("home_number", phone_normalize),
    "fax_number": ("fax_number", phone_normalize),
    "work_number": ("work_number", phone_normalize),
    "mobile_number": ("mobile_number", phone_normalize),
    "other_number": ("other_number", phone_normalize),
}


def clean_contacts(
    raw: DataFrame,
    as_of: dt.date | None = None,
    keep: list[str] | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """Apply the column rules to raw records, before cutting to widths.

    Returns the 16 staging value columns (no id), or only ``columns`` of them, after
    the ``keep`` columns.
    """
    cleaned = {name: rule(source) for name, (source, rule) in RULES.items() if columns is None or name in columns}
    if "date_of_birth" in cleaned:
        cleaned["date_of_birth"] = dob_century_fix(cleaned["date_of_birth"], as_of)
    keep = [c for c in (keep or []) if c in raw.columns]
    return raw.select(*keep, *[value.alias(name) for name, value in cleaned.items()])


def cut_to_staging_widths(cleaned: DataFrame) -> DataFrame:
    """Cut every staging text column to its declared width."""
    return cleaned.select(
        *[
            cut_to_width(c, STAGING_WIDTHS[c]).alias(c) if c in STAGING_WIDTHS else F.col(c)
            for c in cleaned.columns
        ]
    )


def too_wide_or_unreadable(
    raw: DataFrame, as_of: dt.date | None = None, keep: list[str] | None = None, allow_cut: tuple[str, ...] = ("notes",)
) -> DataFrame:
    """Values staging would change silently: cut to a width, or lost as an unreadable date.

    One row per record and field: the ``keep`` columns of ``raw`` (by default where it was
    loaded from), ``column_name``, ``rule`` (``width`` or ``date``) and ``value``.  Columns
    in ``allow_cut`` may be cut; by default notes are, as they are shortened by design.
    """
    keep = keep or [c for c in LOAD_ORDER if c in raw.columns]
    cleaned = clean_contacts(raw.withColumn("_birth_text", F.col("date_of_birth")), as_of, keep=[*keep, "_birth_text"])

    def fault(name: str, rule: str, value: str) -> Column:
        return F.struct(F.lit(name).alias("column_name"), F.lit(rule).alias("rule"), F.col(value).alias("value"))

    unreadable = F.col("date_of_birth").isNull() & (F.trim("_birth_text") != "")
    faults = [F.when(unreadable, fault("date_of_birth", "date", "_birth_text"))]
    for name, width in STAGING_WIDTHS.items():
        if name not in allow_cut:
            faults.append(F.when(F.length(name) > width, fault(name, "width", name)))
    return cleaned.select(*keep, F.inline(F.array_compact(F.array(*faults))))


def stage_contacts(
    raw: DataFrame,
    as_of: dt.date | None = None,
    order_by: list[str] | None = None,
    keep: list[str] | None = None,
    num_partitions: int | None = None,
    stage_path: str | None = None,
    columns: list[str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Clean raw records into staging with dense ``contact_id`` 1..N.

    Ids follow ``order_by`` (by default file name, record number, load time)
    and do not depend on partitioning.  ``keep`` carries lineage columns such
    as ``file_name`` next to the 17 staging columns; ``columns`` names the value
    columns to stage if not all are needed, and only what they are made of is read.
    Notes are cut before the numbering shuffle; other values are cleaned after it,
    as cleaning costs more than moving them.  ``stage_path`` names a
    folder for the ordered rows (see :func:`assign_dense_ids`).  With ``strict``, a value
    wider than its column or an unreadable birth date raises ``ValueError``.
    """
    order_by = order_by or LOAD_ORDER
    missing = [c for c in RAW_COLUMNS if c not in raw.columns]
    if missing:
        raise ValueError(f"raw records lack columns {missing}")
    if strict:
        fault = too_wide_or_unreadable(raw, as_of).first()
        if fault is not None:
            raise ValueError(f"Staging would change {fault.asDict()}")
    keep = list(dict.fromkeys([c for c in (keep or []) if c in raw.columns]))
    wanted = [c for c in STAGING_COLUMNS if c == "contact_id" or columns is None or c in columns]
    sources = [RULES[c][0] for c in wanted if c != "contact_id"]
    needed = raw.select(*dict.fromkeys([*sources, *order_by, *keep]))
    if "notes" in sources:
        needed = needed.withColumn("notes", cut_to_width("notes", STAGING_WIDTHS["notes"]))
    numbered = assign_dense_ids(needed, order_by, "contact_id", num_partitions, stage_path)
    staged = cut_to_staging_widths(clean_contacts(numbered, as_of, keep=["contact_id", *keep], columns=wanted))
    return staged.select(*wanted, *keep)
