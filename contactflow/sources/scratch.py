"""Intermediate tables of one job run, kept in the shared folder."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from contactflow.session import shared_dir


class Scratch:
    """A new folder for one run's intermediate tables.

    Storing a step cuts its lineage: a lost executor repeats one step instead of
    all, and adaptive execution sees the real size of what it joins.  Tables that
    later steps no longer read can be dropped; only tables stored through the same
    object are ever removed.
    """

    def __init__(self, spark: SparkSession, job: str):
        self._spark = spark
        self._root = f"{shared_dir(spark)}/contactflow/scratch/{job}-{uuid4().hex}"
        self._paths: dict[int, tuple[DataFrame, str]] = {}

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return the stored rows."""
        path = f"{self._root}/{len(self._paths):04d}-{uuid4().hex[:8]}"
        df.write.parquet(path)
        stored = self._spark.read.schema(df.schema).parquet(path)
        self._paths[id(stored)] = (stored, path)
        return stored

    def drop(self, *tables: DataFrame) -> None:
        """Remove tables returned by ``store`` that nothing will read again."""
        hadoop = self._spark.sparkContext._jsc.hadoopConfiguration()
        for table in tables:
            _, path = self._paths[id(table)]
            folder = self._spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(hadoop).delete(folder, True)
            self._paths[id(table)] = (table, path)
