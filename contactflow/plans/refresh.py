"""Full refresh: delivered CSV files to staging, three tables and two report files."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactflow.operators import reports, tables
from contactflow.operators.staging import stage_contacts
from contactflow.schemas import EXPORT_HEADER, INTEGRITY_HEADER
from contactflow.sources.landing import latest_deliveries, parse_fields, quarantined_records, split_records
from contactflow.sources.report_files import write_report
from contactflow.sources.tables import replace_table, replace_tables

# Records are numbered in delivery order, then by file and record number.
DELIVERY_ORDER = ["received_at", "file_name", "line_no"]


@dataclass
class RefreshOutput:
    staging: DataFrame
    contact: DataFrame
    address: DataFrame
    phone: DataFrame
    quarantine: DataFrame
    report_lines: DataFrame


def run_refresh(
    landing: DataFrame, out_dir: str, as_of: dt.date | None = None, escape: str | None = None
) -> RefreshOutput:
    """Load delivered files and replace every output below ``out_dir``.

    ``escape`` is the character that escapes others in the files, if they use one.
    """
    return refresh_from_records(split_records(latest_deliveries(landing), escape), out_dir, as_of, escape)


def refresh_from_records(
    records: DataFrame, out_dir: str, as_of: dt.date | None = None, escape: str | None = None
) -> RefreshOutput:
    """Load the split records of delivered files and replace every output below ``out_dir``.

    Steps, each stored before the next reads it: split and quarantined records,
    staging (written once; all three tables share its ids), the contact,
    address and phone tables, then the export and integrity report files.
    Any failure raises; nothing reports success after an error.
    """
    records = replace_table(records, f"{out_dir}/records")
    raw, bad = parse_fields(records, escape), quarantined_records(records)
    quarantine = replace_table(bad, f"{out_dir}/quarantine", ["file_name", "line_no"])
    staging = replace_table(
        stage_contacts(
            raw,
            as_of,
            order_by=DELIVERY_ORDER,
            keep=["file_name", "line_no", "received_at"],
            stage_path=f"{out_dir}/_ordered",
        ),
        f"{out_dir}/staging",
        ["contact_id"],
    )
    built = {
        "contact": tables.contact_table(staging).sortWithinPartitions("id"),
        "address": tables.address_table(staging).sortWithinPartitions("id"),
        "phone": tables.phone_table(staging).sortWithinPartitions("id"),
    }
    contact, address, phone = replace_tables(built, f"{out_dir}/tables").values()

    export = replace_table(reports.contact_export_lines(contact, address, phone).distinct(), f"{out_dir}/export_lines")
    integrity = replace_table(reports.integrity_lines(staging).distinct(), f"{out_dir}/integrity_lines")
    write_report(export, EXPORT_HEADER, f"{out_dir}/Updated_Contact_List")
    write_report(integrity, INTEGRITY_HEADER, f"{out_dir}/Data_Integrity")

    lines = (
        reports.with_header(export, EXPORT_HEADER).select(F.lit("contacts").alias("report"), "rpt_fld")
        .unionByName(reports.with_header(integrity, INTEGRITY_HEADER).select(F.lit("integrity").alias("report"), "rpt_fld"))
    )
    return RefreshOutput(staging, contact, address, phone, quarantine, lines)
