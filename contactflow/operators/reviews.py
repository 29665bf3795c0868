"""Stewards' verdicts next to the records they judged, as these were at the time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contactflow.operators.asof import latest_before
from contactflow.operators.dedupe import RECORD_KEY
from contactflow.schemas import RAW_COLUMNS


def judged_records(decisions: DataFrame) -> DataFrame:
    """Two rows per decision, ``side`` left and right, with the record each names."""
    sides = [
        F.struct(F.lit(s).alias("side"), F.col(f"{s}_file").alias("file_name"), F.col(f"{s}_line").alias("line_no"))
        for s in ("left", "right")
    ]
    return decisions.select("decision_id", "decided_at", F.inline(F.array(*sides)))


def records_at_decision(decisions: DataFrame, raw: DataFrame) -> DataFrame:
    """Each judged record with its 16 fields as last loaded when it was judged.

    They and ``loaded_at`` are NULL if the record had not been loaded by then.
    """
    judged = judged_records(decisions)
    loads = raw.join(judged.select(*RECORD_KEY).distinct(), RECORD_KEY, "left_semi")
    seen = latest_before(judged, loads, RECORD_KEY, "decided_at", "loaded_at")
    loads = loads.dropDuplicates([*RECORD_KEY, "loaded_at"])
    return seen.join(loads, [*RECORD_KEY, "loaded_at"], "left").select(
        "decision_id", "side", *RECORD_KEY, "loaded_at", *RAW_COLUMNS
    )


def text_digest() -> Column:
    """Digest of a raw record's 16 fields; it differs if any of them does."""
    return F.sha2(F.to_json(F.struct(*RAW_COLUMNS)), 256)


def overtaken_decisions(judged: DataFrame, loads: DataFrame) -> DataFrame:
    """Judged records that a later load changed, with ``changed_at``, the first such load.

    ``judged`` comes from :func:`judged_records`; ``loads`` has the record, ``loaded_at``
    and ``digest``, its :func:`text_digest`.  For a record that had not been loaded when it
    was judged, any later load is a change.
    """
    loads = loads.join(judged.select(*RECORD_KEY).distinct(), RECORD_KEY, "left_semi")
    in_order = Window.partitionBy(*RECORD_KEY).orderBy("loaded_at")
    starts = loads.withColumn("before", F.lag("digest").over(in_order)).where("NOT digest <=> before")
    starts = starts.select(*RECORD_KEY, F.col("loaded_at").alias("valid_from"))
    # The time before the first load counts as a version without a start.
    unborn = starts.groupBy(*RECORD_KEY).agg(F.min("valid_from").alias("changed_at"))
    versions = starts.withColumn("changed_at", F.lead("valid_from").over(Window.partitionBy(*RECORD_KEY).orderBy("valid_from")))
    versions = versions.unionByName(unborn, allowMissingColumns=True).where("changed_at IS NOT NULL")
    versions = versions.toDF("file", "line", "from", "changed_at")

    seen = latest_before(judged, starts, RECORD_KEY, "decided_at", "valid_from")
    same = (F.col("file_name") == F.col("file")) & (F.col("line_no") == F.col("line")) & F.col("valid_from").eqNullSafe(F.col("from"))
    return seen.join(versions, same).select("decision_id", "side", *RECORD_KEY, "changed_at")
