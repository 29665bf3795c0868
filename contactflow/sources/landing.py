"""Delivered contact CSV files, held one file per row as text.

A file is one header record followed by records of 16 comma-separated
fields.  Records end at CRLF outside double quotes; fields split at commas
outside double quotes; a field enclosed in quotes loses them and has doubled
quotes turned into one; an unquoted ``\\N`` is NULL and an empty field is
``''``.  Parsing is done with regular expressions inside the JVM, one file
row at a time, so files of any number spread over all executors.

Files written with an escape character, usually a backslash, are read by passing it as
``escape``: it then takes the special meaning from the character after it, and
``\\n``, ``\\r``, ``\\t``, ``\\b``, ``\\0`` and ``\\Z`` stand for control characters.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactflow.schemas import RAW_COLUMNS

# One record: unquoted text without CR, quoted sections (which may hold
# commas, CR and LF), or a CR that does not start CRLF; then the CRLF that
# ends it.  \G chains the matches, so a record that cannot be closed stops
# the split instead of being resynchronised somewhere inside a quoted field.
RECORD_PATTERN = r'\G((?:[^"\r]++|"[^"]*+"|\r(?!\n))*+)\r\n'
# One field, preceded by its comma (a comma is put before the first one).
FIELD_PATTERN = r',((?:[^,"]++|"[^"]*+")*+)'
# A quoted section; removing them leaves only the commas that split fields.
QUOTED_SECTION = r'"[^"]*+"'

FIELD_COUNT = len(RAW_COLUMNS)


def _patterns(escape: str | None) -> tuple[str, str, str]:
    """Patterns of a record, of a field, and of text whose commas split nothing."""
    if escape is None:
        return RECORD_PATTERN, FIELD_PATTERN, QUOTED_SECTION
    mark = re.escape(escape)
    escaped = rf"{mark}[\s\S]"
    quoted = rf'"(?:[^"{mark}]++|{escaped})*+"'
    record = rf'\G((?:[^"\r{mark}]++|{quoted}|{escaped}|\r(?!\n))*+)\r\n'
    return record, rf',((?:[^,"{mark}]++|{quoted}|{escaped})*+)', rf"{quoted}|{escaped}"


def latest_deliveries(landing: DataFrame) -> DataFrame:
    """Keep, per file name, only the delivery with the greatest ``received_at``.

    The key table holds one small row per file name; the semi join lets
    adaptive execution broadcast it when it is small and shuffle otherwise.
    """
    latest = landing.groupBy("file_name").agg(F.max("received_at").alias("received_at"))
    return landing.join(latest, ["file_name", "received_at"], "left_semi")


def field_count(record: Column, escape: str | None = None) -> Column:
    """Number of fields in a record: commas outside quotes, plus one."""
    outside = F.regexp_replace(record, F.lit(_patterns(escape)[2]), F.lit(""))
    return (F.length(outside) - F.length(F.replace(outside, F.lit(","), F.lit("")))).cast("int") + 1


def split_records(files: DataFrame, escape: str | None = None) -> DataFrame:
    """One row per record after the header.

    Returns ``file_name, received_at, line_no, record, field_count`` where
    ``line_no`` counts records from 1 (the header) and ``record`` is the
    record's text without its CRLF.  A file without CRLF yields nothing.
    """
    records = F.regexp_extract_all(F.col("content"), F.lit(_patterns(escape)[0]), 1)
    return (
        files.select("file_name", "received_at", F.posexplode(records).alias("pos", "record"))
        .where(F.col("pos") > 0)
        .select(
            "file_name",
            "received_at",
            (F.col("pos") + 1).cast("long").alias("line_no"),
            "record",
            field_count(F.col("record"), escape).alias("field_count"),
        )
    )


def _decode_field(f: Column) -> Column:
    enclosed = (F.length(f) >= 2) & f.startswith('"') & f.endswith('"')
    inner = F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    return F.when(enclosed, inner).when(f == F.lit("\\N"), F.lit(None)).otherwise(f)


def _decode_escaped_field(f: Column, escape: str) -> Column:
    mark = re.escape(escape)
    enclosed = f.rlike(rf'\A"(?:[^"{mark}]++|""|{mark}[\s\S])*+"\z')
    inner = F.when(enclosed, f.substr(F.lit(2), F.length(f) - 2)).otherwise(f)
    parts = F.regexp_extract_all(inner, F.lit(rf'(""|{mark}[\s\S]|[^"{mark}]++|[\s\S])'), 1)

    def decode(part: Column) -> Column:
        return (
            F.when((part == '""') & enclosed, F.lit('"'))
            .when(part == f"{escape}0", F.lit("\0"))
            .when(part.startswith(escape) & (F.length(part) == 2), F.translate(part.substr(2, 1), "bnrtZ", "\b\n\r\t\x1a"))
            .otherwise(part)
        )

    return F.when(f != f"{escape}N", F.array_join(F.transform(parts, decode), ""))


def parse_fields(records: DataFrame, escape: str | None = None) -> DataFrame:
    """Turn records with exactly 16 fields into the 16 raw text columns.

    Keeps ``file_name, received_at, line_no``; records with any other field
    count are left to :func:`quarantined_records`.
    """
    tokens = F.regexp_extract_all(F.concat(F.lit(","), F.col("record")), F.lit(_patterns(escape)[1]), 1)
    decoded = F.transform(tokens, lambda f: _decode_escaped_field(f, escape) if escape else _decode_field(f))
    good = records.where(F.col("field_count") == FIELD_COUNT).select(
        "file_name", "received_at", "line_no", decoded.alias("_fields")
    )
    return good.select(
        *[F.get(F.col("_fields"), i).alias(name) for i, name in enumerate(RAW_COLUMNS)],
        "file_name",
        "received_at",
        "line_no",
    )


def quarantined_records(records: DataFrame) -> DataFrame:
    """Records that do not have exactly 16 fields, with where they came from."""
    return records.where(F.col("field_count") != FIELD_COUNT).select(
        "file_name", "received_at", "line_no", "field_count", "record"
    )


def unread_text(landing: DataFrame) -> DataFrame:
    """Deliveries with text left after the last record that a CRLF ends.

    Returns ``file_name``, ``received_at``, ``complete_records`` (the header included),
    ``unread_chars`` and ``open_quote``, whether the file has an odd number of quotes.
    """
    content = F.col("content")
    records = F.regexp_extract_all(content, F.lit(RECORD_PATTERN), 1)
    read = F.aggregate(records, F.lit(0), lambda total, record: total + F.length(record) + 2)
    quotes = F.length(content) - F.length(F.replace(content, F.lit('"'), F.lit("")))
    return landing.select(
        "file_name",
        "received_at",
        F.size(records).cast("long").alias("complete_records"),
        (F.length(content) - read).cast("long").alias("unread_chars"),
        (quotes % 2 == 1).alias("open_quote"),
    ).where("unread_chars > 0")


def ingest_landing(landing: DataFrame, escape: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse the latest delivery of every file: (raw records, quarantined records)."""
    records = split_records(latest_deliveries(landing), escape)
    return parse_fields(records, escape), quarantined_records(records)
