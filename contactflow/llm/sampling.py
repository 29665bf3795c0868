"""Labelled rows to learn from: which may be used, and a sample of bounded size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HELD_OUT_REMAINDER = 2


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept for measuring accuracy and never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == HELD_OUT_REMAINDER, F.lit(False))


def bounded_sample(rows: DataFrame, key: str, max_rows: int) -> DataFrame:
    """All of ``rows``, or a repeatable sample of about ``max_rows`` chosen by a hash of ``key``."""
    total = rows.count()
    if total <= max_rows:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) < int(max_rows / total * (1 << 30)))
