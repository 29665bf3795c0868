"""Dense, repeatable surrogate keys without a single-task window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contactflow.sources.scratch import Scratch

_TIE = "_cf_tie"
_PART = "_cf_part"
_POS = "_cf_pos"
_COUNT = "_cf_count"
_OFFSET = "_cf_offset"


def _ordered_positions(df: DataFrame, order: list[Column], n: int, stage_path: str | None) -> DataFrame:
    """Rows range-partitioned and sorted on ``order`` + tie, with partition and
    position, stored once as parquet (at ``stage_path`` or in the shared folder)."""
    spark = df.sparkSession
    ordered = (
        df.repartitionByRange(n, *order, F.col(_TIE))
        .sortWithinPartitions(*order, F.col(_TIE))
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("long"), 33))
    )
    if stage_path:
        ordered.write.mode("overwrite").parquet(stage_path)
        return spark.read.parquet(stage_path)
    return Scratch(spark, "numbered").store(ordered)


def _offsets(counts: DataFrame) -> DataFrame:
    """Rows before each part, from the number of rows in each."""
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(_PART, F.coalesce(F.sum(_COUNT).over(before), F.lit(0)).alias(_OFFSET))


def _add_offsets(placed: DataFrame, offsets: DataFrame, id_col: str) -> DataFrame:
    """Add ``id_col`` to rows that know their part and their position in it."""
    return (
        placed.join(offsets, _PART)
        .withColumn(id_col, (F.col(_OFFSET) + F.col(_POS) + 1).cast("long"))
        .drop(_PART, _POS, _OFFSET)
    )


def _with_ids(ordered: DataFrame, id_col: str) -> DataFrame:
    """Add ``id_col`` from per-partition offsets (one row per partition, broadcast)."""
    counts = ordered.groupBy(_PART).agg((F.max(_POS) + 1).alias(_COUNT))
    return _add_offsets(ordered, F.broadcast(_offsets(counts)), id_col)


def _with_ids_by_block(df: DataFrame, order: list[Column], block: Column, id_col: str) -> DataFrame:
    """Add ``id_col`` from each row's place in its block and the rows in earlier blocks.

    Rows are already dealt out and sorted by block for their places, so the join with the
    offsets moves none of them again.
    """
    # NULLs sort first, so their block does too.
    keyed = df.withColumn(_PART, F.coalesce(block.cast("long"), F.lit(-(1 << 63))))
    counts = keyed.groupBy(_PART).agg(F.count(F.lit(1)).alias(_COUNT))
    place = F.row_number().over(Window.partitionBy(_PART).orderBy(*order))
    return _add_offsets(keyed.withColumn(_POS, place - 1), _offsets(counts), id_col)


def assign_dense_ids(
    df: DataFrame,
    order_by: list[str | Column],
    id_col: str = "row_id",
    num_partitions: int | None = None,
    stage_path: str | None = None,
    block: Column | None = None,
) -> DataFrame:
    """Number rows 1..N without gaps in ascending ``order_by`` order.

    Rows are range-partitioned on the ordering plus a scan-order tie breaker
    (``monotonically_increasing_id``), so even a key held by a third of all
    rows is spread over many tasks, and sorted within each partition.  Each
    row's position comes from its partition's record counter; per-partition
    counts - one row per partition, a size bounded by the partition count -
    are summed into offsets and broadcast.  Rows equal in ``order_by`` may
    swap ids with each other; the numbering does not depend on how the
    input was partitioned.

    The ordered rows are stored once before they are counted (sampled range
    bounds only repeat for an identical plan), as parquet at ``stage_path``
    or in a new folder below the shared one; either way the lineage is cut.

    If the order is known to fall into blocks of limited size, ``block`` gives each row's: a
    whole number that never falls as ``order_by`` rises.  Rows are then numbered within their
    blocks, with no need to sample the order or to store the rows.  ``df`` is read twice, so
    it must give the same rows each time, as a stored table does; ``num_partitions`` and
    ``stage_path`` have no use then.
    """
    if block is not None:
        return _with_ids_by_block(df, [F.col(c) if isinstance(c, str) else c for c in order_by], block, id_col)
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    keyed = df.withColumn(_TIE, F.monotonically_increasing_id())
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    return _with_ids(_ordered_positions(keyed, order, n, stage_path), id_col).drop(_TIE)
