"""Parsing delivered CSV text: quoting, record ends, field counts, deliveries.

The file contents are made up for the test.
"""

import datetime as dt
import os
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from contactflow.jobs.loads import load_audit_counts
from contactflow.operators.staging import stage_contacts
from contactflow.schemas import RAW_COLUMNS
from contactflow.sources.landing import ingest_landing, latest_deliveries, split_records

HEADER = "business,title,first_name,last_name,date_of_birth,address_line1,address_line2,suburb,city,post_code,home_number,fax_number,work_number,mobile_number,other_number,notes"
T0 = dt.datetime(2020, 1, 1)
T1 = dt.datetime(2020, 2, 1)


def fields(*values):
    return ",".join(values)


def landing(spark, rows):
    return spark.createDataFrame(rows, "file_name string, received_at timestamp_ntz, content string")


def test_quotes_commas_and_line_breaks(spark):
    rec = fields('"a ""big"" co"', "Mr", " x ", "", "\\N", '"\\N"', "NULL", *[""] * 8, '"line1\r\nline2, more"')
    df = landing(spark, [("f.csv", T0, HEADER + "\r\n" + rec + "\r\n")])
    raw, bad = ingest_landing(df)
    rows = raw.collect()
    assert bad.count() == 0 and len(rows) == 1
    r = rows[0]
    assert r.business == 'a "big" co'
    assert r.first_name == " x "
    assert r.last_name == ""
    assert r.date_of_birth is None
    assert r.address_line1 == "\\N"
    assert r.address_line2 == "NULL"
    assert r.notes == "line1\r\nline2, more"
    assert r.line_no == 2


def test_escape_character(spark):
    cases = {
        r'"say \"hi\", twice"': 'say "hi", twice',
        r'"both "" and \""': 'both " and "',
        r"one\, two": "one, two",
        r'"C:\\temp\new"': "C:\\temp\new",
        r"tab\tend\q\0": "tab\tendq\0",
        r"\N": None,
        r'"\N"': "N",
        r"\"open": '"open',
        'a""b': 'a""b',
        "": "",
        '""': "",
        '"ends\\\\"': "ends\\",
        'split\\\r\nhere': "split\r\nhere",
        "ß😀\\😀": "ß😀😀",
        "NULL": "NULL",
        '"x\r\ny"': "x\r\ny",
    }
    df = landing(spark, [("f.csv", T0, f"{HEADER}\r\n{fields(*cases)}\r\n{fields(*['z'] * 15)}\r\n")])
    raw, bad = ingest_landing(df, escape="\\")
    assert list(raw.first()[: len(cases)]) == list(cases.values())
    assert [(r.line_no, r.field_count) for r in bad.collect()] == [(3, 15)]


def test_field_counts_and_quarantine(spark):
    good = fields(*["x"] * 16)
    short = fields(*["x"] * 15)
    long = fields(*["x"] * 17)
    content = "﻿" + HEADER + "\r\n" + good + "\r\n" + short + "\r\n" + long + "\r\n\r\n"
    raw, bad = ingest_landing(landing(spark, [("f.csv", T0, content)]))
    assert [r.line_no for r in raw.collect()] == [2]
    assert sorted((r.line_no, r.field_count) for r in bad.collect()) == [(3, 15), (4, 17), (5, 1)]
    assert bad.where(F.col("line_no") == 3).first().record == short


def test_files_without_crlf_yield_nothing(spark):
    lf_only = HEADER + "\n" + fields(*["x"] * 16) + "\n"
    header_only = HEADER + "\r\n"
    recs = split_records(landing(spark, [("lf.csv", T0, lf_only), ("h.csv", T0, header_only)]))
    assert recs.count() == 0


def test_unterminated_last_record_is_not_read(spark):
    content = HEADER + "\r\n" + fields(*["x"] * 16) + "\r\n" + fields(*["y"] * 16)
    raw, _ = ingest_landing(landing(spark, [("f.csv", T0, content)]))
    assert [r.business for r in raw.collect()] == ["x"]


def test_latest_delivery_replaces_earlier(spark):
    old = HEADER + "\r\n" + fields(*["old"] * 16) + "\r\n" + fields(*["old2"] * 16) + "\r\n"
    new = HEADER + "\r\n" + fields(*["new"] * 16) + "\r\n"
    df = landing(spark, [("f.csv", T0, old), ("f.csv", T1, new), ("g.csv", T0, old)])
    assert latest_deliveries(df).count() == 2
    raw, _ = ingest_landing(df)
    got = sorted((r.file_name, r.line_no, r.business, r.received_at) for r in raw.collect())
    assert got == [("f.csv", 2, "new", T1), ("g.csv", 2, "old", T0), ("g.csv", 3, "old2", T0)]


def test_csv_files_on_disk_parse_like_delivered_files(spark, scratch_dir):
    from contactflow.sources.csv_files import read_delivered_files

    content = HEADER + "\r\n" + fields('"q ""x"""', *["y"] * 14, '"a\r\nb"') + "\r\n" + fields(*["z"] * 15) + "\r\n"
    with open(f"{scratch_dir}/one.csv", "w", encoding="utf-8", newline="") as fh:
        fh.write(content)
    with open(f"{scratch_dir}/skip.txt", "w", encoding="utf-8") as fh:
        fh.write("not a delivery")
    files = read_delivered_files(spark, scratch_dir)
    assert [r.file_name for r in files.collect()] == ["one.csv"]
    raw, bad = ingest_landing(files)
    rows = raw.collect()
    assert [(r.business, r.notes, r.line_no) for r in rows] == [('q "x"', "a\r\nb", 2)]
    assert [(r.line_no, r.field_count) for r in bad.collect()] == [(3, 15)]


def test_audit_counts_of_each_delivery(spark, scratch_dir):
    t = dt.datetime(2020, 1, 1)
    good, short = ",".join("x" * 16), "only,three,fields"
    files = [("a.csv", t, [good, short, good]), ("a.csv", t + dt.timedelta(days=1), [good]), ("b.csv", t, [])]
    rows = [(name, at, "\r\n".join([",".join(RAW_COLUMNS), *records]) + "\r\n") for name, at, records in files]
    landing = spark.createDataFrame(rows, "file_name string, received_at timestamp_ntz, content string")
    landing.write.parquet(f"{scratch_dir}/landing_files.parquet")
    got = {(r[0], r[1].day): tuple(r[2:]) for r in load_audit_counts(spark, scratch_dir).collect()}
    assert got == {("a.csv", 1): (3, 2, 1, True), ("a.csv", 2): (1, 1, 0, False), ("b.csv", 1): (0, 0, 0, False)}


def test_strict_staging_refuses_what_it_would_change(spark):
    t = dt.datetime(2020, 1, 1)
    names = [*RAW_COLUMNS, "file_name", "line_no", "loaded_at"]
    schema = ", ".join(f"{c} string" for c in RAW_COLUMNS) + ", file_name string, line_no bigint, loaded_at timestamp_ntz"
    fine = {**dict.fromkeys(RAW_COLUMNS), "notes": "n" * 400, "date_of_birth": "3/7/1985", "file_name": "a.csv", "line_no": 2, "loaded_at": t}

    def staged(**change):
        row = {**fine, **change}
        return stage_contacts(spark.createDataFrame([tuple(row[n] for n in names)], schema), dt.date(2020, 6, 1), strict=True)

    assert staged().count() == 1
    for change in ({"date_of_birth": "2/30/1985"}, {"first_name": "x" * 500}):
        with pytest.raises(ValueError, match=next(iter(change))):
            staged(**change)


def test_one_large_file_is_parsed_in_splits(spark, scratch_dir):
    """Small splits cut through quoted fields, and records stay as a whole read gives them."""
    from contactflow.sources.csv_files import read_delivered_files, read_file_records

    rng = random.Random(8)
    pieces = ["a", ",", '"x, y"', '"line\r\nbreak ""q"""', "\r", "\n", "é", "\\N", '"' + "long \r\n" * 40 + '"', "\r\n", "\r\n"]
    endings = ["\r\n", "", "cut off", '"never closed\r\n' + "b\r\n" * 200, 'x"\r\n"']
    for number, ending in enumerate(endings):
        body = "".join(rng.choices(pieces, k=600)) + ending
        start = "\ufeffhead\r\n" if number % 2 else "head\r\n"
        Path(scratch_dir, f"made_up_{number}.csv").write_bytes((start + body).encode())
    Path(scratch_dir, "empty.csv").write_bytes(b"")
    Path(scratch_dir, "header_only.csv").write_bytes(b"head")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    try:
        got = read_file_records(spark, scratch_dir).select("file_name", "line_no", "record", "field_count")
        got = sorted(map(tuple, got.collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    whole = split_records(read_delivered_files(spark, scratch_dir))
    assert got == sorted(map(tuple, whole.select("file_name", "line_no", "record", "field_count").collect()))
    assert len(got) > 500 and any("\r\n" in record for _, _, record, _ in got)


def test_the_newest_of_files_with_one_name_counts(spark, scratch_dir):
    from contactflow.sources.csv_files import read_file_records

    for folder, when in (("a", 2000), ("b", 3000)):
        path = Path(scratch_dir, folder, "list.csv")
        path.parent.mkdir()
        path.write_bytes(f"head\r\nfrom {folder}\r\n".encode())
        os.utime(path, (when, when))
    assert [r.record for r in read_file_records(spark, scratch_dir).collect()] == ["from b"]
