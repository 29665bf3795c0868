"""The whole refresh on a six-record file, followed to every table and report.

All records are made up for the test.
"""

import datetime as dt

import pytest

from contactflow.plans.refresh import run_refresh
from contactflow.schemas import EXPORT_HEADER, INTEGRITY_HEADER
from contactflow.sources.report_files import read_report, report_headers_first

AS_OF = dt.date(2020, 6, 1)

HEADER = (
    "business,title,first_name,last_name,date_of_birth,address_line1,address_line2,suburb,city,"
    "post_code,home_number,fax_number,work_number,mobile_number,other_number,notes"
)
RECORDS = [
    'a.b.c limited,MR.,john,o\'neil-SMITH,3/7/1985 0:00,12a queen st,,mt eden,AUCKLAND,0624,555-0100,(09) 555 0101,,021 555 0102,,"VIP, call first"',
    ",ms,ana,lee,12/31/68,,,,,,021 555 0103,,,021-555-0103,,café",
    "kiwi tools,Prof,sam,tui,,1 high st,,,nelson,7010,,,5550104,09 555 0104,,",
    "i.b.m,dr,,ng,1/2/70,,,,,,,,,,,\\N",
    ",MS.,ANA,LEE,12/31/1968,,,,,,0215550103,,,0215550103,,café",
    ",Mrs,,wu,,,,,,,5550105,,555 0105,,64 21 555 0106,",
]
GOLDEN_FILE = "\r\n".join([HEADER] + RECORDS) + "\r\n"

EXPECTED_PHONES = [
    (1, 1, "John", "640215550102", "Mobile"),
    (2, 1, "John", "095550100", "Home"),
    (3, 1, "A.B.C Limited", "095550101", "Fax"),
    (4, 2, "Ana", "640215550103", "Mobile"),
    (5, 2, "Ana", "640215550103", "Home"),
    (6, 3, "Sam", "095550104", "Mobile"),
    (7, 3, "Kiwi Tools", "095550104", "Work"),
    (8, 5, "Ana", "640215550103", "Mobile"),
    (9, 5, "Ana", "640215550103", "Home"),
    (10, 6, "Wu", "095550105", "Home"),
    (11, 6, "Wu", "095550105", "Work"),
    (12, 6, "Wu", "64215550106", "Other"),
]

EXPECTED_EXPORT = {
    EXPORT_HEADER,
    '"A.B.C Limited","Mr","John","O\'Neil-Smith","1985-03-07 00:00:00","12a Queen St","","Mt Eden","Auckland","0624","095550100","095550101","","640215550102","","VIP, call first"',
    '"","Ms","Ana","Lee","1968-12-31 00:00:00","","","","","","640215550103","","","640215550103","","café"',
    '"","Dr","","Ng","1970-01-02 00:00:00","","","","","","","","","",""',
    '"","Mrs","","Wu","","","","","","","095550105","","095550105","","64215550106",""',
}

EXPECTED_INTEGRITY = {
    INTEGRITY_HEADER,
    '"","Ana","Special char in Notes","café"',
    '"","Ana","Duplicate Phone numbers","640215550103"',
    '"Kiwi Tools","Sam","Duplicate Phone numbers","095550104"',
}


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    landing = spark.createDataFrame(
        [("golden.csv", dt.datetime(2020, 5, 1), GOLDEN_FILE)],
        "file_name string, received_at timestamp_ntz, content string",
    )
    out_dir = str(tmp_path_factory.mktemp("refresh"))
    return run_refresh(landing, out_dir, AS_OF), out_dir


def test_staging_and_tables(golden):
    out, _ = golden
    assert out.staging.count() == 6
    assert sorted(r.id for r in out.contact.collect()) == [1, 2, 4, 5, 6]
    assert sorted(r.id for r in out.address.collect()) == [1, 2, 3, 4, 5, 6]
    phones = sorted(tuple(r) for r in out.phone.select("id", "contact_id", "name", "content", "type").collect())
    assert phones == EXPECTED_PHONES


def test_reports(golden):
    out, _ = golden
    lines = {(r.report, r.rpt_fld) for r in out.report_lines.collect()}
    assert {l for rep, l in lines if rep == "contacts"} == EXPECTED_EXPORT
    assert {l for rep, l in lines if rep == "integrity"} == EXPECTED_INTEGRITY
    assert out.report_lines.count() == len(EXPECTED_EXPORT) + len(EXPECTED_INTEGRITY)


def test_report_files_start_with_header(golden, spark):
    _, out_dir = golden
    path = f"{out_dir}/Updated_Contact_List"
    assert all(r.header_first for r in report_headers_first(spark, path, EXPORT_HEADER).collect())
    assert {r.line for r in read_report(spark, path, EXPORT_HEADER).collect()} == EXPECTED_EXPORT - {EXPORT_HEADER}


def test_rerun_gives_same_tables(spark, golden, tmp_path_factory):
    out, out_dir = golden
    before = sorted(tuple(r) for r in out.phone.collect())
    landing = spark.createDataFrame(
        [("golden.csv", dt.datetime(2020, 5, 1), GOLDEN_FILE)],
        "file_name string, received_at timestamp_ntz, content string",
    )
    again = run_refresh(landing, out_dir, AS_OF)
    assert sorted(tuple(r) for r in again.phone.collect()) == before
    assert again.contact.count() == 5
