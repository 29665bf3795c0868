"""Content-addressed archive of web records.

An archive is two Parquet tables.  ``payloads`` holds the bytes of every distinct
payload once, under their SHA-256 digest; ``records`` holds the exact WARC/1.1 header
block of each record with the digest of its payload.  Joining both gives the original
records back, byte for byte, and every payload read is checked against its digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.sources.scratch import Scratch

#: Payloads shorter than this are always stored as full responses; a revisit record
#: would not be smaller.
MIN_REVISIT_BYTES = 100

RECORD_DATE = "2024-01-01T00:00:00Z"


def _record_uri(page_id: Column) -> Column:
    """A stable UUID for a page's record; without an id, its address and payload give one."""
    name = F.coalesce(page_id.cast("string"), F.concat_ws(" ", "payload_digest", "url"))
    digest = F.md5(F.concat(F.lit("page "), name))
    parts = [F.substring(digest, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _header_block(date: str) -> Column:
    """Header lines of a record, up to and including the empty line before its content."""
    revisit = F.col("refers_to").isNotNull()
    url = F.regexp_replace("url", r"[\x00-\x20\x7F]", "")
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("payload_bytes").cast("string"),
        F.lit("\r\n\r\n"),
    )
    length = F.length(http) + F.when(revisit, F.lit(0)).otherwise(F.col("payload_bytes"))
    lines = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.when(revisit, F.lit("WARC-Type: revisit")).otherwise(F.lit("WARC-Type: response")),
        F.concat(F.lit("WARC-Record-ID: "), _record_uri(F.col("page_id"))),
        F.lit(f"WARC-Date: {date}"),
        F.when(url != "", F.concat(F.lit("WARC-Target-URI: "), url)),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("payload_digest")),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), _record_uri(F.col("refers_to")))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), length.cast("string")),
    )
    return F.concat(lines, F.lit("\r\n\r\n"), http)


def write_archive(pages: DataFrame, path: str, date: str = RECORD_DATE) -> None:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) in a new folder ``path``.

    The payload is the html in UTF-8; null counts as empty.  Of pages with equal
    payloads of at least 100 bytes, the one with the smallest ``page_id`` is a response
    and the others are revisits of it.  Only ids and digests cross the network to find
    equal payloads, however many pages share one; each distinct payload moves once.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("payload"))
    digests = pages.select(
        "page_id", "url", F.sha2("payload", 256).alias("payload_digest"), F.octet_length("payload").cast("long").alias("payload_bytes")
    )
    scratch = Scratch(pages.sparkSession, "warc")
    firsts = scratch.store(digests.groupBy("payload_digest").agg(F.min("page_id").alias("first_id")))

    # The page that stores a payload may be repeated, or have no id.
    row = ["payload_digest", "id_hash"]
    known = firsts.select("payload_digest", F.xxhash64("first_id").alias("id_hash"))
    candidates = pages.select(F.sha2("payload", 256).alias("payload_digest"), F.xxhash64("page_id").alias("id_hash"), "payload")
    stored = candidates.join(known, row).dropDuplicates(row)
    stored.select("payload_digest", "payload").write.parquet(f"{path}/payloads")

    revisit = (F.col("payload_bytes") >= MIN_REVISIT_BYTES) & (F.col("page_id") != F.col("first_id"))
    records = digests.join(firsts, "payload_digest").withColumn("refers_to", F.when(revisit, F.col("first_id")))
    records.select("page_id", "payload_digest", "refers_to", _header_block(date).alias("header")).write.parquet(
        f"{path}/records"
    )
    scratch.drop(firsts)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Records of an archive joined with their payloads.

    Returns ``page_id``, ``record_type``, ``refers_to``, ``header``, ``payload``,
    ``payload_bytes`` and ``payload_digest``; a revisit has the payload it refers to.
    Size and digest are taken from the stored bytes.  Reading fails if bytes do not
    match the digest they are stored under.  Unless ``payload`` is selected, payloads
    are digested where they are read and do not cross the network.
    """
    stored = spark.read.parquet(f"{path}/payloads")
    actual = F.sha2("payload", 256)
    payloads = stored.select(
        F.col("payload_digest").alias("stored_under"),
        "payload",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(actual == F.col("payload_digest"), actual)
        .otherwise(F.raise_error(F.concat(F.lit("Damaged payload "), F.col("payload_digest"))).cast("string"))
        .alias("payload_digest"),
    )
    records = spark.read.parquet(f"{path}/records").withColumnRenamed("payload_digest", "stored_under")
    return records.join(payloads, "stored_under").select(
        "page_id",
        F.regexp_extract("header", r"\r\nWARC-Type: (\w+)", 1).alias("record_type"),
        "refers_to",
        "header",
        "payload",
        "payload_bytes",
        "payload_digest",
    )


def original_records(spark: SparkSession, path: str) -> DataFrame:
    """``page_id`` and the full bytes of each WARC ``record``, ready to be written to a file."""
    content = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    record = F.concat(F.encode("header", "UTF-8"), content, F.lit(b"\r\n\r\n"))
    return read_archive(spark, path).select("page_id", record.alias("record"))
