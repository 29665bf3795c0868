"""Repeated loads of raw records: latest load per record, byte-for-byte copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contactflow.schemas import RAW_COLUMNS

RECORD_KEY = ["file_name", "line_no"]


def latest_loads(raw: DataFrame) -> DataFrame:
    """One row per (file_name, line_no): the one with the greatest ``loaded_at``.

    ``max_by`` is a partial aggregate, so a record loaded many times is
    reduced on each executor before the shuffle instead of being gathered
    into one task as a window would.
    """
    others = [c for c in raw.columns if c not in RECORD_KEY]
    latest = raw.groupBy(*RECORD_KEY).agg(F.max_by(F.struct(*others), F.col("loaded_at")).alias("_row"))
    return latest.select(*[F.col(f"_row.{c}").alias(c) if c in others else F.col(c) for c in raw.columns])


def exact_copies(raw: DataFrame) -> DataFrame:
    """Groups of raw rows equal in every column (NULL matching NULL), with their size."""
    return (
        raw.groupBy(*raw.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("file_name", "line_no", "loaded_at", "copies")
    )



def record_versions(raw: DataFrame) -> DataFrame:
    """The versions each (file_name, line_no) went through, with the time each was valid.

    A load that changes any of the 16 fields, compared exactly, starts a version at its
    ``loaded_at``; one that repeats them continues it, so copies of a load need no removal.
    ``valid_to`` is when the next version starts, NULL for the current one.
    """
    loads = Window.partitionBy(*RECORD_KEY).orderBy("loaded_at")
    fields = F.struct(*RAW_COLUMNS)
    starts = raw.withColumn("_before", F.lag(fields).over(loads)).where(~fields.eqNullSafe(F.col("_before")))
    return starts.select(
        *RAW_COLUMNS,
        *RECORD_KEY,
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(loads).alias("valid_to"),
    )
