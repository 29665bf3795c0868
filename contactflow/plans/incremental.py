"""Incremental loads: newly delivered files merged into staging batch by batch.

A delivery whose file name was loaded before replaces every staged record
of the earlier delivery: batches are stored side by side, and readers take
each file from its latest delivery.  A progress log records each delivery
once it has been merged, so a rerun (or a restart after a failure) merges only
what is new, and merging the same delivery twice changes nothing.  Whatever the
batching, the final staging equals a full load of the latest deliveries.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.operators.keys import assign_dense_ids
from contactflow.operators.quality import all_issues
from contactflow.schemas import RAW_COLUMNS
from contactflow.session import ensure_checkpoint_dir
from contactflow.operators.staging import clean_contacts, cut_to_staging_widths
from contactflow.sources.batch_tables import BATCH, read_batches, write_batch
from contactflow.sources.landing import latest_deliveries, parse_fields, quarantined_records, split_records

STAGED_COLUMNS = [
    "file_name",
    "line_no",
    "received_at",
    "contact_id",
    "title",
    "first_name",
    "last_name",
    "company_name",
    "date_of_birth",
    "notes",
    "street1",
    "street2",
    "suburb",
    "city",
    "post_code",
    "home_number",
    "fax_number",
    "work_number",
    "mobile_number",
    "other_number",
]
RAW_STATE_COLUMNS = RAW_COLUMNS + ["file_name", "received_at", "line_no"]
ISSUE_COLUMNS = ["file_name", "line_no", "business", "first_name", "issue", "issue_data"]
# Ids are file number * 2^32 + record number, so they stay distinct and a
# re-sent file keeps the ids of its lines.
LINE_BITS = 32


def _file_numbers(names: DataFrame, log: DataFrame | None) -> DataFrame:
    """A stable number per file name: kept from the log, or handed out in name order."""
    names = names.select("file_name").distinct()
    if log is None:
        return assign_dense_ids(names, ["file_name"], "file_no")
    known = log.select("file_name", "file_no").distinct()
    last = log.agg(F.coalesce(F.max("file_no"), F.lit(0))).first()[0]
    fresh = assign_dense_ids(names.join(known, "file_name", "left_anti"), ["file_name"], "file_no")
    return names.join(known, "file_name").unionByName(fresh.withColumn("file_no", F.col("file_no") + last))


def stage_deliveries(
    deliveries: DataFrame, file_numbers: DataFrame, as_of: dt.date | None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Raw records, staged records and quarantined records of the given deliveries.

    The split records are checkpointed once, so the four tables written from
    them do not each parse the delivered files again.
    """
    ensure_checkpoint_dir(deliveries.sparkSession)
    records = split_records(deliveries).checkpoint(eager=True)
    raw = parse_fields(records)
    cleaned = cut_to_staging_widths(clean_contacts(raw, as_of, keep=["file_name", "line_no", "received_at"]))
    staged = cleaned.join(file_numbers, "file_name").withColumn(
        "contact_id", F.shiftleft(F.col("file_no"), LINE_BITS) + F.col("line_no")
    )
    return raw, staged.select(*STAGED_COLUMNS), quarantined_records(records)


def merge_deliveries(
    deliveries: DataFrame, state_dir: str, as_of: dt.date | None = None, batch: int | None = None
) -> int:
    """Merge deliveries not merged before into the staging below ``state_dir``.

    Returns the number of deliveries newly recorded.  Stores the parsed ``raw`` records,
    ``staging``, ``quarantine`` and ``issues`` of the batch, and last its ``deliveries``,
    which makes it count; a batch that failed before is written anew under its number.
    A stream passes its own ``batch`` number, so a replayed micro-batch replaces itself.
    """
    spark = deliveries.sparkSession
    log = read_batches(spark, f"{state_dir}/deliveries")
    if batch is None:
        last = None if log is None else log.agg(F.max(BATCH)).first()[0]
        batch = 0 if last is None else last + 1
    elif log is not None:
        log = log.where(F.col(BATCH) != batch)
    keys = ["file_name", "received_at"]
    new = deliveries if log is None else deliveries.join(log.select(*keys), keys, "left_anti")
    if new.select(*keys).isEmpty():
        return 0
    numbers = _file_numbers(new, log)
    raw, staged, quarantine = stage_deliveries(latest_deliveries(new), numbers, as_of)
    write_batch(raw, f"{state_dir}/raw", batch)
    write_batch(staged, f"{state_dir}/staging", batch)
    write_batch(quarantine, f"{state_dir}/quarantine", batch)
    issues = all_issues(staged, extra=["file_name", "line_no", "received_at"])
    write_batch(issues.select(*ISSUE_COLUMNS, "received_at"), f"{state_dir}/issues", batch)
    write_batch(new.select(*keys).join(numbers, "file_name"), f"{state_dir}/deliveries", batch)
    return read_batches(spark, f"{state_dir}/deliveries").where(F.col(BATCH) == batch).count()


def _current_rows(spark: SparkSession, state_dir: str, table: str) -> DataFrame | None:
    """Rows of the latest delivery of each file, from the one batch that merged it."""
    log = read_batches(spark, f"{state_dir}/deliveries")
    if log is None:
        return None
    latest = log.groupBy("file_name").agg(F.max(F.struct("received_at", (-F.col(BATCH)).alias("before"))).alias("last"))
    latest = latest.select("file_name", "last.received_at", (-F.col("last.before")).alias(BATCH))
    rows = read_batches(spark, f"{state_dir}/{table}")
    return rows.join(latest, ["file_name", "received_at", BATCH], "left_semi")


def read_staging(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """The merged staging: one row per line of the latest delivery of each file."""
    rows = _current_rows(spark, state_dir, "staging")
    return None if rows is None else rows.select(*STAGED_COLUMNS)


def read_raw(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """The merged raw records, as parsed from the latest delivery of each file."""
    rows = _current_rows(spark, state_dir, "raw")
    return None if rows is None else rows.select(*RAW_STATE_COLUMNS)


def read_issues(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """Quality issues of the latest delivery of each file."""
    rows = _current_rows(spark, state_dir, "issues")
    return None if rows is None else rows.select(*ISSUE_COLUMNS)
