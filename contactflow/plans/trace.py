"""Following delivered records to their place in the export, or to why they have none."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactflow.functions import is_accepted_title
from contactflow.operators.reports import staged_export_line
from contactflow.operators.staging import stage_contacts
from contactflow.plans.refresh import DELIVERY_ORDER
from contactflow.sources.landing import FIELD_COUNT, parse_fields, split_records
from contactflow.sources.scratch import Scratch

RECORD = ["file_name", "received_at", "line_no"]


def trace_records(landing: DataFrame, as_of: dt.date | None = None, escape: str | None = None) -> DataFrame:
    """One row per record of every delivery, with the first ``outcome`` that applies.

    ``superseded``: a later delivery replaced the file; ``malformed``: not 16 fields;
    ``title_rejected``: no accepted salutation; ``exported``.  ``contact_id`` is the
    record's number in a full refresh of the same files, ``rpt_fld`` its export line and
    ``sharing`` the number of records with that line.
    """
    scratch = Scratch(landing.sparkSession, "trace")
    latest = landing.groupBy("file_name").agg(F.max("received_at").alias("_latest"))
    records = scratch.store(split_records(landing, escape).join(latest, "file_name"))
    superseded = F.col("_latest") > F.col("received_at")
    current = records.where(~superseded).drop("_latest")

    numbered = stage_contacts(parse_fields(current, escape), as_of, order_by=DELIVERY_ORDER, keep=RECORD)
    accepted = is_accepted_title("title")
    staged = scratch.store(
        numbered.select(
            *RECORD,
            F.when(accepted, "exported").otherwise("title_rejected").alias("outcome"),
            "contact_id",
            F.when(accepted, staged_export_line()).alias("rpt_fld"),
        )
    )
    # Stored before it is joined back, so a line shared by very many records can be split.
    sharing = scratch.store(staged.where("rpt_fld IS NOT NULL").groupBy("rpt_fld").agg(F.count(F.lit(1)).alias("sharing")))
    kept = staged.join(sharing, "rpt_fld", "left").select(*RECORD, "outcome", "contact_id", "rpt_fld", "sharing")

    left_out = records.where(superseded | (F.col("field_count") != FIELD_COUNT)).select(
        *RECORD,
        F.when(superseded, "superseded").otherwise("malformed").alias("outcome"),
        F.lit(None).cast("long").alias("contact_id"),
        F.lit(None).cast("string").alias("rpt_fld"),
        F.lit(None).cast("long").alias("sharing"),
    )
    return kept.unionByName(left_out)
