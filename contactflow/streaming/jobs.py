"""Continuous versions of the loads, built on Structured Streaming.

Each stream reads its table as a file source, keeps its progress in a
checkpoint below the shared folder and stores what every micro-batch adds in a
folder of its own.  A micro-batch that is replayed after a restart therefore
replaces itself, and nothing is applied twice.  ``availableNow`` processes
what has arrived and stops; the same query runs continuously with a
processing-time trigger.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.operators.dedupe import latest_loads
from contactflow.operators.reviews import judged_records, overtaken_decisions, text_digest
from contactflow.plans.incremental import merge_deliveries
from contactflow.schemas import LANDING_SCHEMA, LOADED_RAW_SCHEMA, REVIEW_SCHEMA
from contactflow.sources.batch_tables import BATCH, has_several_batches, read_batches, write_batch

LATE_AFTER = dt.timedelta(hours=24)

# Files taken into one micro-batch at most, so a backlog is worked off in few of them.
MAX_FILES = 1000


def _run(stream: DataFrame, checkpoint: str, apply) -> None:
    query = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def table_stream(spark: SparkSession, path: str, schema, max_files: int = MAX_FILES) -> DataFrame:
    """A Parquet table as a stream of its files.

    ``path`` is a folder, whose new files are picked up as they appear, or one file.
    """
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(location).isFile():
        reader, path = reader.option("pathGlobFilter", location.getName()), str(location.getParent())
    return reader.parquet(path)


def ingest_deliveries(
    spark: SparkSession, landing: str, state_dir: str, as_of: dt.date | None = None, max_files: int = MAX_FILES
) -> None:
    """Merge every delivered file into the staging at ``state_dir/tables`` as it arrives.

    Re-sent files replace earlier ones.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_deliveries(batch, f"{state_dir}/tables", as_of, batch_id)

    _run(table_stream(spark, landing, LANDING_SCHEMA, max_files), f"{state_dir}/checkpoint", apply)


def dedupe_stream(spark: SparkSession, raw: str, state_dir: str, max_files: int = MAX_FILES) -> None:
    """Collect the latest load of each (file, line) of every micro-batch, continuously."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        write_batch(latest_loads(batch), f"{state_dir}/contact_list", batch_id)

    _run(table_stream(spark, raw, LOADED_RAW_SCHEMA, max_files), f"{state_dir}/checkpoint", apply)


def read_deduped(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """The latest load of each (file, line) streamed so far, however late it came.

    A micro-batch holds each record once, so only several of them have to be compared.
    """
    stored = f"{state_dir}/contact_list"
    rows = read_batches(spark, stored)
    if rows is None:
        return None
    # Looked up after the rows, so a batch that arrives in between cannot be missed.
    rows, several = rows.drop(BATCH), has_several_batches(spark, stored)
    return latest_loads(rows) if several else rows


def monitor_stream(spark: SparkSession, raw: str, state_dir: str, max_files: int = MAX_FILES) -> None:
    """Count the rows of each file by load time, per micro-batch."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("file_name", "loaded_at").agg(F.count(F.lit(1)).alias("rows"))
        write_batch(counts, f"{state_dir}/file_loads", batch_id)

    _run(table_stream(spark, raw, LOADED_RAW_SCHEMA, max_files), f"{state_dir}/checkpoint", apply)


def read_file_loads(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """Per file: first and last load time, rows, and rows loaded over 24 hours after the first.

    Rows are judged against the earliest load known when reading, so it does not matter
    in which order they were streamed.
    """
    counts = read_batches(spark, f"{state_dir}/file_loads")
    if counts is None:
        return None
    first = counts.groupBy("file_name").agg(F.min("loaded_at").alias("first_loaded_at"))
    late = F.col("loaded_at") > F.col("first_loaded_at") + F.lit(LATE_AFTER)
    return (
        counts.join(first, "file_name")
        .groupBy("file_name", "first_loaded_at")
        .agg(
            F.max("loaded_at").alias("last_loaded_at"),
            F.sum("rows").alias("rows"),
            F.sum(F.when(late, F.col("rows")).otherwise(0)).alias("late_rows"),
        )
    )


def watch_decisions(spark: SparkSession, decisions: str, raw: str, state_dir: str, max_files: int = MAX_FILES) -> None:
    """Collect judged records and the digest of every load, each from its own stream.

    A verdict can be overtaken however much later, and its record may be loaded only after
    it, so nothing is ever dropped as too late; a load is kept as a digest of its text.
    """

    def keep_judged(batch: DataFrame, batch_id: int) -> None:
        write_batch(judged_records(batch), f"{state_dir}/judged", batch_id)

    def keep_loads(batch: DataFrame, batch_id: int) -> None:
        loads = batch.select("file_name", "line_no", "loaded_at", text_digest().alias("digest"))
        write_batch(loads.distinct(), f"{state_dir}/loads", batch_id)

    _run(table_stream(spark, decisions, REVIEW_SCHEMA, max_files), f"{state_dir}/checkpoint-judged", keep_judged)
    _run(table_stream(spark, raw, LOADED_RAW_SCHEMA, max_files), f"{state_dir}/checkpoint-loads", keep_loads)


def read_overtaken(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """Verdicts overtaken by any load streamed so far, in whatever order both came."""
    judged, loads = read_batches(spark, f"{state_dir}/judged"), read_batches(spark, f"{state_dir}/loads")
    return None if judged is None or loads is None else overtaken_decisions(judged.drop(BATCH), loads.drop(BATCH))
