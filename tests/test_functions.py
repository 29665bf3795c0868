"""Rule cases for every column cleanser, including the awkward ones.

Names, numbers and dates are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contactflow.functions import (
    blank_to_null,
    company_normalize,
    dob_century_fix,
    dob_parse,
    dob_strip_time,
    is_accepted_title,
    notes_truncate,
    phone_normalize,
    phone_rule,
    phone_strip,
    proper_case,
    title_normalize,
)
from contactflow.operators.quality import has_special_chars

AS_OF = dt.date(2020, 6, 1)


def apply(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select("i", fn(F.col("v")).alias("r")).orderBy("i").collect()
    return [r.r for r in rows]


NAME_CASES = [
    ("john", "John"),
    ("MARY ANN", "Mary Ann"),
    ("o'neil-SMITH", "O'Neil-Smith"),
    ("john's", "John'S"),
    ("McDONALD", "Mcdonald"),
    ("p.o. box", "P.o. Box"),
    (" two  gaps ", " Two  Gaps "),
    ("12A high st", "12a High St"),
    ("élodie", "Élodie"),
    ("a--b-", "A--B-"),
    ("a\tb", "A\tb"),
    ("", None),
    ("   ", None),
    (None, None),
]


def test_proper_case(spark):
    assert apply(spark, proper_case, [i for i, _ in NAME_CASES]) == [o for _, o in NAME_CASES]


def test_proper_case_idempotent_on_ascii(spark):
    values = ["o'neil-SMITH", "12A high st", " two  gaps ", "x-y'z w"]
    once = apply(spark, proper_case, values)
    assert apply(spark, proper_case, once) == once


TITLE_CASES = [
    ("MR.", "Mr", True),
    ("mrs", "Mrs", True),
    ("Miss", "Miss", True),
    ("m.s.", "Ms", True),
    ("dr.", "Dr", True),
    ("Prof", "Prof", False),
    (" mr", " Mr", False),
    (".", None, False),
    ("", None, False),
    (None, None, False),
]


def test_title_normalize(spark):
    assert apply(spark, title_normalize, [i for i, _, _ in TITLE_CASES]) == [o for _, o, _ in TITLE_CASES]
    accepted = apply(spark, lambda c: is_accepted_title(title_normalize(c)), [i for i, _, _ in TITLE_CASES])
    assert accepted == [a for _, _, a in TITLE_CASES]


COMPANY_CASES = [
    ("kiwi TOOLS", "Kiwi Tools"),
    ("smith, jones & co", "Smith, Jones & Co"),
    ("a.b.c limited", "A.B.C Limited"),
    ("j.k o'hara", "J.K O'Hara"),
    ("a.b.c. limited", "A.B.C.  Limited"),
    ("acme ltd.", "ACM E Ltd."),
    ("example.com", "EXA Mple.com"),
    ("i.b.m", None),
    ("", None),
    ("  ", None),
    (None, None),
]


def test_company_normalize(spark):
    assert apply(spark, company_normalize, [i for i, _ in COMPANY_CASES]) == [o for _, o in COMPANY_CASES]


PHONE_CASES = [
    ("(09) 555-0100", "095550100"),
    ("555 0100", "095550100"),
    ("555-0101", "095550101"),
    ("55501012", "6455501012"),
    ("6412345", "096412345"),
    ("64 21 555 0102", "64215550102"),
    ("21 555 0102", "64215550102"),
    ("021 555 0102", "640215550102"),
    ("+64 21 555 0102", "64+64215550102"),
    ("555.0100", "64555.0100"),
    ("123", "09123"),
    ("n/a", "09n/a"),
    ("()", "09"),
    ("555–010", "64555–010"),
    ("", None),
    ("  ", None),
    (None, None),
]


def test_phone_normalize(spark):
    assert apply(spark, phone_normalize, [i for i, _ in PHONE_CASES]) == [o for _, o in PHONE_CASES]


def test_phone_normalize_idempotent(spark):
    once = apply(spark, phone_normalize, [i for i, _ in PHONE_CASES])
    assert apply(spark, phone_normalize, once) == once


def test_phone_strip(spark):
    values = ["(09) 555-0100", "+64 21", "a\tb - c", "", "   ", None]
    assert apply(spark, phone_strip, values) == ["095550100", "+64 21", "a\tbc", "", "", None]


def test_phone_rule(spark):
    values = [None, "  ", "(09) 555", "555 0100", "64 21 555 0102", "21 555 0102"]
    assert apply(spark, phone_rule, values) == ["null", "null", "kept_09", "added_09", "kept_64", "added_64"]


DOB_CASES = [
    ("3/7/1985", "1985-03-07"),
    ("03/07/1985 14:30", "1985-03-07"),
    ("1/2/70", "1970-01-02"),
    ("12/31/69", "1969-12-31"),
    ("5/6/05", "2005-05-06"),
    ("12/31/2019", "2019-12-31"),
    ("1/1/2020", "1920-01-01"),
    ("2/29/2024", "1924-02-29"),
    ("1/1/2150", "2050-01-01"),
    (" 3/7/1985", "1985-03-07"),
    ("2/30/1985", None),
    ("31/12/1985", None),
    ("1985-03-07", None),
    ("3/7/1985\t", None),
    ("", None),
    ("  ", None),
    (None, None),
]


def test_dob_parse_and_fix(spark):
    got = apply(spark, lambda c: dob_century_fix(dob_parse(c), AS_OF), [i for i, _ in DOB_CASES])
    expected = [dt.datetime.fromisoformat(o) if o else None for _, o in DOB_CASES]
    assert got == expected


def test_dob_parse_keeps_century(spark):
    assert apply(spark, dob_parse, ["12/31/69", "1/1/2150"]) == [
        dt.datetime(2069, 12, 31),
        dt.datetime(2150, 1, 1),
    ]


def test_leap_day_moved_to_common_year(spark):
    assert apply(spark, lambda c: dob_century_fix(dob_parse(c), AS_OF), ["2/29/2096"]) == [dt.datetime(1996, 2, 29)]
    assert apply(spark, lambda c: dob_century_fix(dob_parse(c), AS_OF), ["2/29/2000"]) == [dt.datetime(2000, 2, 29)]
    assert apply(spark, lambda c: dob_century_fix(dob_parse(c), dt.date(2000, 1, 1)), ["2/29/2000"]) == [
        dt.datetime(1900, 2, 28)
    ]


def test_dob_strip_time(spark):
    values = ["03/07/1985 14:30", " 3/7/1985", "", "   ", None, "a\tb c"]
    assert apply(spark, dob_strip_time, values) == ["03/07/1985", "3/7/1985", "", "", None, "a\tb"]


def test_blank_to_null(spark):
    values = ["", "  ", "\t", " \t ", " x ", None, " "]
    assert apply(spark, blank_to_null, values) == [None, None, "\t", " \t ", " x ", None, " "]


def test_notes_truncate(spark):
    emoji = "\U0001F600" * 300
    got = apply(spark, notes_truncate, [emoji, "short", "", None])
    assert got == [emoji[:255], "short", "", None]


NOTE_CASES = [
    ("VIP, #1 ~ok", False),
    ('said "hi"', False),
    ("café", True),
    ("a\tb", True),
    ("a\nb", True),
    ("", False),
    (None, False),
]


def test_special_chars(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(NOTE_CASES)], "i int, notes string")
    got = [r.f for r in df.select("i", has_special_chars("notes").alias("f")).orderBy("i").collect()]
    assert got == [f for _, f in NOTE_CASES]
