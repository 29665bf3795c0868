"""Batch-by-batch loading of delivered files into staging."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.jobs.common import REPORT_DATE
from contactflow.plans.incremental import merge_deliveries, read_staging
from contactflow.session import job_dir
from contactflow.sources.tables import read_table


def source_state_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    """State folder of a stateful job, one per input folder so sources never mix."""
    key = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{job_dir(spark, job)}/{key}"


def delivery_cutoffs(landing: DataFrame, batches: int) -> list:
    """``batches`` delivery times splitting the deliveries into batches of similar size."""
    seconds = landing.select(F.unix_micros(F.col("received_at").cast("timestamp")).cast("double").alias("t"))
    probs = [i / batches for i in range(1, batches)]
    cuts = seconds.approxQuantile("t", probs, 0.001) if probs else []
    return [int(c) for c in cuts] + [None]


def incremental_contact_load(
    spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE, batches: int = 4
) -> DataFrame:
    """Merge deliveries into staging in ``batches`` delivery-time batches.

    Each batch merges the deliveries received up to its cut-off that were
    not merged before; the result is the merged staging.
    """
    landing = read_table(spark, tables_dir, "landing_files")
    state = source_state_dir(spark, "incremental_contact_load", tables_dir)
    for cut in delivery_cutoffs(landing, batches):
        visible = landing if cut is None else landing.where(
            F.unix_micros(F.col("received_at").cast("timestamp")) <= F.lit(cut)
        )
        merge_deliveries(visible, state, as_of)
    return read_staging(spark, state)
