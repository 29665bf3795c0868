"""Where jobs keep their output, and session settings jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "contactflow.output.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs write their tables and checkpoints below it, so every executor can
    read them back.  ``contactflow.output.dir`` takes precedence when set.
    """
    for key in (OUTPUT_DIR_CONF, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    value = spark.sparkContext.getCheckpointDir()
    if value:
        return value.rstrip("/")
    raise RuntimeError(
        "No shared folder configured: set spark.checkpoint.dir (or contactflow.output.dir)"
    )


def job_dir(spark: SparkSession, job: str) -> str:
    """Folder for one job's tables and reports below the shared folder."""
    return f"{shared_dir(spark)}/contactflow/{job}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder if it has no folder yet."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_dir(spark)}/contactflow/_checkpoints")


def default_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
