"""Versions of tables and reports, and the manifest that names the current one.

Every version is written to a folder of its own and published once it is complete, by a
small numbered file in ``_manifest`` that names it.  The file with the highest number
counts.  A failed write publishes nothing, so the earlier version stays current, and rows
read from an earlier version stay readable.
"""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession

MANIFEST = "_manifest"


@dataclass(frozen=True)
class Version:
    """A published version: its number, its folder and when it was published."""

    number: int
    path: str
    published_at: dt.datetime


def new_version(path: str) -> str:
    """A new folder below ``path`` for the next version's files."""
    return f"{path}/{time.time_ns():020d}-{uuid4().hex[:8]}"


def _manifest(spark: SparkSession, path: str):
    """The file system, the manifest folder and its files by number, the last one last."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path, MANIFEST)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = list(files.listStatus(folder)) if files.exists(folder) else []
    return files, folder, sorted(found, key=lambda status: status.getPath().getName())


def _read(spark: SparkSession, path: str, files, status) -> Version:
    stream = files.open(status.getPath())
    try:
        name = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    when = dt.datetime.fromtimestamp(status.getModificationTime() / 1000, dt.timezone.utc)
    return Version(int(status.getPath().getName()), f"{path}/{name}", when)


def publish(spark: SparkSession, version: str) -> None:
    """Make a completely written ``version`` folder the current one.

    Raises if another writer takes the same number at the same time.
    """
    path, name = version.rsplit("/", 1)
    files, folder, found = _manifest(spark, path)
    number = int(found[-1].getPath().getName()) + 1 if found else 1
    stream = files.create(spark._jvm.org.apache.hadoop.fs.Path(folder, f"{number:012d}"), False)
    try:
        stream.write(name.encode())
    finally:
        stream.close()


def current_version(spark: SparkSession, path: str) -> str:
    """Folder of the current version; raises ``FileNotFoundError`` before the first."""
    files, _, found = _manifest(spark, path)
    if not found:
        raise FileNotFoundError(f"Nothing has been published at {path}")
    return _read(spark, path, files, found[-1]).path


def published_versions(spark: SparkSession, path: str) -> list[Version]:
    """All published versions of what is stored at ``path``, the current one last."""
    files, _, found = _manifest(spark, path)
    return [_read(spark, path, files, status) for status in found]


def expired_versions(spark: SparkSession, path: str, keep_for: dt.timedelta) -> list[str]:
    """Folders of versions that were replaced longer than ``keep_for`` ago.

    They can be removed without touching the current version or readers that started
    since; removing them is left to whoever runs the storage.
    """
    versions = published_versions(spark, path)
    limit = dt.datetime.now(dt.timezone.utc) - keep_for
    return [old.path for old, new in zip(versions, versions[1:]) if new.published_at < limit]
