"""Streaming jobs run to completion over what has been delivered so far."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from contactflow.jobs.common import REPORT_DATE
from contactflow.jobs.incremental import source_state_dir
from contactflow.plans.incremental import read_issues, read_raw
from contactflow.streaming import jobs as streams


def _table(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def streaming_contact_ingest(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Raw records of the latest delivery of every file, ingested as a stream."""
    state = source_state_dir(spark, "streaming_contact_ingest", tables_dir)
    streams.ingest_deliveries(spark, _table(tables_dir, "landing_files"), state, as_of)
    return read_raw(spark, f"{state}/tables")


def streaming_integrity_issues(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Quality issues of the latest delivery of every file, kept current as files stream in."""
    state = source_state_dir(spark, "streaming_integrity_issues", tables_dir)
    streams.ingest_deliveries(spark, _table(tables_dir, "landing_files"), state, as_of)
    return read_issues(spark, f"{state}/tables")


def streaming_reload_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw table with only the latest load of each file line, kept by a stream."""
    state = source_state_dir(spark, "streaming_reload_dedupe", tables_dir)
    streams.dedupe_stream(spark, _table(tables_dir, "contact_list"), state)
    return streams.read_deduped(spark, state)


def streaming_file_load_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file load times, rows and late rows, kept by a stream."""
    state = source_state_dir(spark, "streaming_file_load_monitor", tables_dir)
    streams.monitor_stream(spark, _table(tables_dir, "contact_list"), state)
    return streams.read_file_loads(spark, state)


def overtaken_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stewards' verdicts on records that a later load changed, kept by two streams."""
    state = source_state_dir(spark, "overtaken_decisions", tables_dir)
    streams.watch_decisions(spark, _table(tables_dir, "review_decisions"), _table(tables_dir, "contact_list"), state)
    return streams.read_overtaken(spark, state)
