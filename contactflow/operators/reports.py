"""Report building blocks: phone pivot, the two left joins and line rendering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactflow.functions.render import datetime_text, quoted_line
from contactflow.operators.quality import all_issues
from contactflow.schemas import (
    CONTACT_LINE_HEADER,
    EXPORT_HEADER,
    INTEGRITY_HEADER,
    PHONE_TYPES,
)

# Pivoted phone columns, in export order, with the phone type each holds.
PIVOT_COLUMNS = [("home", "Home"), ("fax", "Fax"), ("work", "Work"), ("mobile", "Mobile"), ("other", "Other")]

# Columns of the joined contact, address and phone rows, in export order.
EXPORT_COLUMNS = [
    "company_name",
    "title",
    "first_name",
    "last_name",
    "date_of_birth",
    "street1",
    "street2",
    "suburb",
    "city",
    "post_code",
    "home",
    "fax",
    "work",
    "mobile",
    "other",
    "notes",
]


def phone_pivot(phone: DataFrame) -> DataFrame:
    """One row per contact id with the greatest number of each phone type.

    Written as conditional ``max`` aggregates: a partial aggregate before the
    shuffle and a final one after it, one exchange in all.  Rows of unknown
    type still give their contact id a row.
    """
    return phone.groupBy("contact_id").agg(
        *[F.max(F.when(F.col("type") == t, F.col("content"))).alias(name) for name, t in PIVOT_COLUMNS]
    )


def join_contact_phones(contact: DataFrame, phone: DataFrame) -> DataFrame:
    """Each contact with its pivoted phones; contacts without phones keep NULLs."""
    wide = phone_pivot(phone)
    return contact.join(wide, contact["id"] == wide["contact_id"], "left").drop(wide["contact_id"])


def join_contact_address(contact: DataFrame, address: DataFrame) -> DataFrame:
    """Each contact once per address (``address_id``), or once with NULLs if it has none."""
    addr = address.select(
        F.col("id").alias("address_id"),
        F.col("contact_id").alias("_address_contact_id"),
        "street1",
        "street2",
        "suburb",
        "city",
        "post_code",
    )
    return contact.join(addr, contact["id"] == addr["_address_contact_id"], "left").drop(
        "_address_contact_id"
    )


def with_header(lines: DataFrame, header: str, column: str = "rpt_fld", unique: bool = False) -> DataFrame:
    """The literal header once, then each distinct line once.

    ``unique`` says that no line comes twice, so they need not be compared again.
    """
    spark = lines.sparkSession
    head = spark.range(1).select(F.lit(header).alias(column))
    lines = lines.select(column)
    return head.unionByName(lines if unique else lines.distinct())


def export_rows(contact: DataFrame, address: DataFrame, phone: DataFrame) -> DataFrame:
    """Contacts joined to their pivoted phones and addresses (16 export fields)."""
    joined = join_contact_address(join_contact_phones(contact, phone), address)
    return joined


def export_fields() -> list[Column]:
    """The 16 exported values of :func:`export_rows`, in file order."""
    return [datetime_text(c) if c == "date_of_birth" else F.col(c) for c in EXPORT_COLUMNS]


def export_line_column() -> Column:
    return quoted_line(export_fields(), last_unguarded=True)


def staged_export_line() -> Column:
    """The export line of a staged record, without going through the tables it is split into.

    A blank phone number gets no phone row, so it reads as missing.
    """
    staged = {name: F.col(column) for (name, kind) in PIVOT_COLUMNS for t, column in PHONE_TYPES if t == kind}
    staged["date_of_birth"] = datetime_text("date_of_birth")
    return quoted_line([staged.get(c, F.col(c)) for c in EXPORT_COLUMNS], last_unguarded=True)


def contact_export_lines(contact: DataFrame, address: DataFrame, phone: DataFrame) -> DataFrame:
    """The cleaned contact list as quoted lines (no header, duplicates kept)."""
    return export_rows(contact, address, phone).select(export_line_column().alias("rpt_fld"))


def contact_export_report(contact: DataFrame, address: DataFrame, phone: DataFrame) -> DataFrame:
    """Header plus distinct export lines.  Orphan addresses and phones never show."""
    return with_header(contact_export_lines(contact, address, phone), EXPORT_HEADER)


def integrity_lines(stg: DataFrame) -> DataFrame:
    """Issue rows rendered as quoted lines (no header, duplicates kept).

    Lines carry no id, so cleaned records without ids will do.
    """
    issues = all_issues(stg)
    return issues.select(quoted_line(["business", "first_name", "issue", "issue_data"]).alias("rpt_fld"))


def integrity_report(stg: DataFrame) -> DataFrame:
    """Header plus distinct issue lines, titles rejected or not."""
    return with_header(integrity_lines(stg), INTEGRITY_HEADER)


def contact_lines(contact: DataFrame) -> DataFrame:
    """``id`` and the quoted line of a contact's six person fields (NULL notes left out)."""
    return contact.select(
        "id",
        quoted_line(
            ["company_name", "title", "first_name", "last_name", datetime_text("date_of_birth"), "notes"],
            last_unguarded=True,
        ).alias("line"),
    )


def contact_lines_report(contact: DataFrame) -> DataFrame:
    """Header plus distinct contact lines."""
    return with_header(contact_lines(contact).select(F.col("line").alias("rpt_fld")), CONTACT_LINE_HEADER)
