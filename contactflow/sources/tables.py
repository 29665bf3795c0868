"""Parquet tables: reading inputs and replacing outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contactflow.sources.versions import current_version, new_version, publish


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def replace_table(df: DataFrame, path: str, sort_within: list[str] | None = None) -> DataFrame:
    """Make ``df`` the current version of the table at ``path`` and return the stored rows.

    Each version is written to a new folder and counts once it is complete (see
    :mod:`contactflow.sources.versions`).  Rows are sorted within each file when
    ``sort_within`` is given, which keeps min/max statistics tight for later key lookups.
    """
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    version = new_version(path)
    df.write.parquet(version)
    publish(df.sparkSession, version)
    return df.sparkSession.read.parquet(version)


def replace_tables(tables: dict[str, DataFrame], path: str) -> dict[str, DataFrame]:
    """Replace several tables at once and return the stored rows of each.

    They form one version that counts only when all of them are written, so readers never
    see one table's new rows next to another's old ones.
    """
    version = new_version(path)
    for name, df in tables.items():
        df.write.parquet(f"{version}/{name}")
    spark = next(iter(tables.values())).sparkSession
    publish(spark, version)
    return {name: spark.read.parquet(f"{version}/{name}") for name in tables}


def current_table(spark: SparkSession, path: str, name: str | None = None) -> DataFrame:
    """The current version of a table written by ``replace_table``.

    With ``name``, that one of the tables written together by ``replace_tables``.
    """
    version = current_version(spark, path)
    return spark.read.parquet(version if name is None else f"{version}/{name}")
