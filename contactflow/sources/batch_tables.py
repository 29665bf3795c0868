"""Tables that grow batch by batch.

Every batch writes a folder of its own and replaces it when it is replayed, so no stored
row is ever rewritten by a later batch and a crash can damage at most the batch that was
being written.  Which of several versions of a record counts is decided when reading.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch"


def write_batch(rows: DataFrame, path: str, batch: int) -> None:
    """Store the rows of one batch, in place of an earlier attempt at it."""
    rows.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch}")


def read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """Rows of all batches with their ``batch`` number, or None before the first."""
    try:
        rows = spark.read.parquet(path)
    except AnalysisException as error:
        # Any other failure must not pass for an empty table, or batch 0 would be written anew.
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
    return rows.withColumn(BATCH, F.col(BATCH).cast("long"))


def has_several_batches(spark: SparkSession, path: str) -> bool:
    """Whether more than one batch has been stored; only folder names are looked at."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sum(status.getPath().getName().startswith(f"{BATCH}=") for status in files.listStatus(folder)) > 1
