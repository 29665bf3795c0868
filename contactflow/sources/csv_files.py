"""Contact CSV files on disk (or any Hadoop file system) as deliveries.

Files follow the rules of delivered files held in a table
(:mod:`contactflow.sources.landing`): CRLF record ends outside quotes, ``""`` escapes,
unquoted ``\\N`` as NULL, empty fields as ``''`` and record numbers counted from the header.
Spark's CSV reader cannot tell a quoted ``"\\N"`` from an unquoted one, nor give record
numbers, which is why the files are not read with ``spark.read.csv``.

:func:`read_file_records` lets many tasks parse one large file; :func:`read_delivered_files`
reads each file whole, for files that use an escape character.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contactflow.sources.landing import field_count

#: A byte-order mark, which Spark removes from the text it reads.
BOM_BYTES = 3


def read_delivered_files(spark: SparkSession, path: str, pattern: str = "*.csv") -> DataFrame:
    """One row per file under ``path``: ``file_name`` (base name), ``received_at``
    (the file's modification time) and ``content`` (its whole UTF-8 text)."""
    files = (
        spark.read.option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", True)
        .text(path, wholetext=True)
    )
    return files.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
        F.col("value").alias("content"),
    )


def _count_along(lines: DataFrame) -> DataFrame:
    """Add what is known of each line from the lines before it in its split.

    ``opens`` tells whether an odd number of quotes precedes the end of the line, counted
    from the start of the split; ``even_before`` and ``odd_before`` count earlier lines by
    that.  Tasks read their splits in order, so no row has to move for this.
    """

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, quotes, even, odd = None, 0, 0, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch["split"].to_numpy(zero_copy_only=False)
            counts = batch["quotes"].to_numpy(zero_copy_only=False)
            out = np.zeros((3, len(keys)), np.int64)
            edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            for start, end in zip(edges, edges[1:]):
                if keys[start] != split:
                    split, quotes, even, odd = keys[start], 0, 0, 0
                opens = (quotes + np.cumsum(counts[start:end])) % 2
                odds = odd + np.cumsum(opens)
                evens = even + np.cumsum(1 - opens)
                out[:, start:end] = opens, evens - (1 - opens), odds - opens
                quotes, even, odd = int(opens[-1]), int(evens[-1]), int(odds[-1])
            new = dict(zip(["opens", "even_before", "odd_before"], map(pa.array, out)))
            yield pa.record_batch(dict(zip(batch.schema.names, batch.columns)) | new)

    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in lines.schema)
    return lines.mapInArrow(scan, f"{names}, opens long, even_before long, odd_before long")


def write_csv_files(records: DataFrame, header: str, path: str) -> None:
    """Write one CSV file per ``file_name``, each in a folder ``file_name=<name>`` below ``path``.

    ``records`` has ``file_name``, ``line_no``, by which a file's records are ordered, and an
    array ``fields``; a name whose ``fields`` are NULL gets a file with the header alone.
    Values are enclosed in quotes, so any text survives; NULL is an empty field.
    """
    quote, doubled = F.lit('"'), F.lit('""')
    fields = F.transform("fields", lambda f: F.coalesce(F.concat(quote, F.replace(f, quote, doubled), quote), F.lit("")))
    lines = records.where("fields IS NOT NULL").select("file_name", "line_no", F.array_join(fields, ",").alias("value"))
    heads = records.select("file_name").distinct().select("file_name", F.lit(None).cast("long"), F.lit(header))
    (
        lines.union(heads)
        .repartition("file_name")
        .sortWithinPartitions("file_name", F.asc_nulls_first("line_no"))
        .drop("line_no")
        .write.partitionBy("file_name")
        .option("lineSep", "\r\n")
        .text(path)
    )


def read_file_records(
    spark: SparkSession, path: str, pattern: str = "*.csv", named_folders: bool = False
) -> DataFrame:
    """Records of the latest file of each name under ``path``, as ``split_records`` gives them.

    With ``named_folders``, files are named by their folder, as :func:`write_csv_files` does.

    Files are read in splits, each cut at every CRLF.  Whether a split starts inside quotes,
    and how many records end before it, follows from the quotes in the splits before: one
    small row each.  Only records with a quoted line break are put together from several
    lines.  Text after the last complete record belongs to none.  Files must not be
    compressed.
    """
    reader = spark.read.option("lineSep", "\r\n")
    if named_folders:
        read = reader.schema("value string, file_name string").text(path)
    else:
        read = reader.option("pathGlobFilter", pattern).option("recursiveFileLookup", True).text(path)
        read = read.withColumn("file_name", F.col("_metadata.file_name"))
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = read.select(
        "file_name",
        F.col("_metadata.file_path").alias("path"),
        F.xxhash64("_metadata.file_path", "_metadata.file_block_start").alias("split"),
        quotes.alias("quotes"),
        F.col("value").alias("text"),
        F.col("_metadata.file_block_start").alias("place"),
        F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
    )

    # One row per split of a file, then per file.
    measured = lines.withColumn("bytes", F.octet_length("text") + 2).drop("text")
    splits = _count_along(measured).groupBy("file_name", "path", "split", "place", "size", "received_at").agg(
        (F.sum("quotes") % 2).alias("quotes"),
        F.count_if(F.col("opens") == 0).alias("even"),
        F.count_if(F.col("opens") == 1).alias("odd"),
        F.sum("bytes").alias("bytes"),
    )
    in_file = Window.partitionBy("path").orderBy("place")
    before = in_file.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("path")
    splits = splits.withColumn("inside", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2)
    splits = splits.withColumn("ends", F.when(F.col("inside") == 0, F.col("even")).otherwise(F.col("odd")))
    excess = F.sum("bytes").over(whole) - F.col("size")  # a last line without CRLF counted two bytes too many
    cut_off = excess.isin(2, 2 - BOM_BYTES) & (F.sum("quotes").over(whole) % 2 == 0)
    splits = splits.select(
        "path",
        "split",
        "place",
        "inside",
        F.coalesce(F.sum("ends").over(before), F.lit(0)).alias("records_before"),
        (F.sum("ends").over(whole) - cut_off.cast("int")).alias("complete"),
        "file_name",
        "received_at",
    )
    newest = splits.groupBy("file_name").agg(F.max(F.struct("received_at", "path")).alias("newest"))
    splits = splits.join(newest, "file_name").where(F.col("path") == F.col("newest.path"))

    numbered = _count_along(lines.select("split", "quotes", "text")).withColumn("at", F.monotonically_increasing_id())
    lines = numbered.join(splits.drop("path"), "split").select(
        "file_name",
        "received_at",
        (F.col("records_before") + F.when(F.col("inside") == 0, F.col("even_before")).otherwise(F.col("odd_before")) + 1).alias("line_no"),
        "complete",
        ((F.col("opens") + F.col("inside")) % 2 == 1).alias("goes_on"),
        # Whether the line starts inside quotes: its own quotes undo what holds at its end.
        ((F.col("opens") + F.col("inside") + F.col("quotes")) % 2 == 1).alias("continues"),
        F.struct("place", "at").alias("order"),
        "text",
    ).where("line_no > 1 AND line_no <= complete")
    alone = lines.where("NOT goes_on AND NOT continues").select("file_name", "received_at", "line_no", F.col("text").alias("record"))
    parts = lines.where("goes_on OR continues").groupBy("file_name", "received_at", "line_no").agg(
        F.sort_array(F.collect_list(F.struct("order", "text"))).alias("parts")
    )
    joined = parts.select("file_name", "received_at", "line_no", F.array_join("parts.text", "\r\n").alias("record"))
    return alone.union(joined).withColumn("field_count", field_count(F.col("record")))
