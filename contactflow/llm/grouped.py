"""Groups of rows inside tasks, read from a stream of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def runs_of_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rows of each ``key`` (a long without nulls), from batches sorted by it."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy(zero_copy_only=False)
        if kept and kept[-1][key][0].as_py() != keys[0]:
            yield pa.Table.from_batches(kept)
            kept = []
        edges = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        begin = 0
        for end in edges.tolist():
            yield pa.Table.from_batches([*kept, batch.slice(begin, end - begin)])
            kept, begin = [], end
        kept.append(batch.slice(begin))
    if kept:
        yield pa.Table.from_batches(kept)


def bounded_groups(rows: DataFrame, group: str, blocks: Column, member: str) -> DataFrame:
    """Add ``task_key`` so that every two members of a group meet under one key.

    A group that needs several ``blocks`` is cut into that many by a hash of
    ``member``, and its rows are repeated for each pair of blocks, so no key ever
    holds more than two blocks.  Rows come back dealt out and sorted by the key.
    """
    rows = rows.withColumn("_blocks", blocks.cast("int")).withColumn(
        "_own", F.pmod(F.xxhash64(member), F.col("_blocks")).cast("int")
    )
    rows = rows.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    # With several blocks, a block alone is already part of each of its pairs.
    rows = rows.where((F.col("_blocks") == 1) | (F.col("_own") != F.col("_other")))
    key = F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other"))
    rows = rows.withColumn("task_key", key).drop("_blocks", "_own", "_other")
    return rows.repartition("task_key").sortWithinPartitions("task_key")
