"""Report text files: header first in every file, special characters escaped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.sources.versions import current_version, new_version, publish

BUCKET = "bucket"


def escape_line(c: Column) -> Column:
    """Backslash, tab, line feed and NUL written as ``\\\\``, ``\\t``, ``\\n`` and ``\\0``."""
    out = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    out = F.replace(out, F.lit("\t"), F.lit("\\t"))
    out = F.replace(out, F.lit("\n"), F.lit("\\n"))
    return F.replace(out, F.lit("\u0000"), F.lit("\\0"))


def unescape_line(c: Column) -> Column:
    """The text that :func:`escape_line` wrote."""

    def restore(part: Column) -> Column:
        out = F.replace(part, F.lit("\\t"), F.lit("\t"))
        out = F.replace(out, F.lit("\\n"), F.lit("\n"))
        return F.replace(out, F.lit("\\0"), F.lit("\u0000"))

    # Doubled backslashes first: what stands between them holds only single ones.
    return F.array_join(F.transform(F.split(c, r"\\\\"), restore), "\\")


# The inside of an enclosed field: a doubled quote is one quote, and a quote that neither
# a comma nor the end of the line follows is text.
_ENCLOSED = r'"(?:[^"]++|""|"(?!,|\z))*+'
_FIELD = rf',({_ENCLOSED}"|{_ENCLOSED}\z|[^,]*+)'


def line_fields(line: Column) -> tuple[Column, Column]:
    """Field values of a report line, escapes undone, and whether it leaves a field open."""
    found = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)
    closed = rf'\A{_ENCLOSED}"\z'

    def value(field: Column) -> Column:
        inner = F.when(field.rlike(closed), F.substring(field, F.lit(2), F.length(field) - 2)).otherwise(
            F.substring(field, F.lit(2), F.length(field))
        )
        return F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)

    last = F.element_at(found, -1)
    return F.transform(found, value), last.startswith('"') & ~last.rlike(closed)


def write_report(
    lines: DataFrame,
    header: str,
    path: str,
    column: str = "rpt_fld",
    files: int | None = None,
) -> None:
    """Replace the report at ``path`` with ``lines`` (header excluded), one line each.

    The new files count once all are written; until then, and if writing fails, the
    earlier report stays readable (see :mod:`contactflow.sources.versions`).
    Lines are spread over ``files`` buckets by a hash of their text.  Each
    bucket is written by one task into its own folder, and the header row of
    each bucket sorts first, so every file starts with the header.
    """
    spark = lines.sparkSession
    n = files or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    data = lines.select(
        F.lit(1).alias("_order"),
        escape_line(F.col(column)).alias("value"),
    ).withColumn(BUCKET, F.pmod(F.xxhash64("value"), F.lit(n)).cast("int"))
    heads = spark.range(n).select(
        F.lit(0).alias("_order"),
        escape_line(F.lit(header)).alias("value"),
        F.col("id").cast("int").alias(BUCKET),
    )
    version = new_version(path)
    (
        data.unionByName(heads)
        .repartition(n, BUCKET)
        .sortWithinPartitions(BUCKET, "_order")
        .drop("_order")
        .write.partitionBy(BUCKET)
        .option("lineSep", "\n")
        .text(version)
    )
    publish(spark, version)


def read_report(spark: SparkSession, path: str, header: str) -> DataFrame:
    """Data lines read back from a written report (headers left out), still escaped."""
    text = spark.read.option("lineSep", "\n").text(current_version(spark, path))
    head = escape_line(F.lit(header))
    return text.where(F.col("value") != head).select(F.col("value").alias("line"))


def report_headers_first(spark: SparkSession, path: str, header: str) -> DataFrame:
    """Per written file, whether its first line is the header (for checking a report)."""
    text = spark.read.option("lineSep", "\n").text(current_version(spark, path)).select(
        F.input_file_name().alias("file"), "value", F.monotonically_increasing_id().alias("pos")
    )
    first = text.groupBy("file").agg(F.min_by("value", "pos").alias("first_line"))
    return first.select("file", (F.col("first_line") == escape_line(F.lit(header))).alias("header_first"))
