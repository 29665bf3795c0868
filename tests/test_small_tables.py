"""Jobs over a handful of made-up rows, with every expected value worked out by hand."""

import datetime as dt

import pytest

from contactflow.jobs import staging, stored
from contactflow.operators.tables import contents_digest
from contactflow.schemas import EXPORT_HEADER, LANDING_SCHEMA, LOADED_RAW_SCHEMA

DAY1, DAY2, BORN = dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 2), dt.datetime(1985, 3, 7)
LONG = "x" * 70


def raw(business, title, first, last, born, street, suburb, city, post, home, work, mobile, notes, file, line, when):
    return (business, title, first, last, born, street, "", suburb, city, post, home, "", work, mobile, "", notes, file, line, when)


BO = raw("", "Prof", "bo", "ray", "30/2/1985", "", "", "", "", "", "", "", None, "b.csv", 3, DAY1)
CONTACT_LIST = [
    raw("acme ltd", "Mr.", "ann", "lee", "3/7/1985", "1 a st", "", "perth", "6000", "555 0100", "5550100", "021 555", "ok", "a.csv", 2, DAY1),
    raw("ACME LTD", "mr", "ANN", "LEE", "03/07/85 10:00", "", LONG, "PERTH", "", "", "", "", "é", "b.csv", 2, DAY1),
    BO,
    BO,
    (BO[0], "Dr", *BO[2:-1], DAY2),
]
LANDING = [("a.csv", DAY1, "h\r\nx"), ("b.csv", DAY1, 'h\r\n"x\r\n'), ("c.csv", DAY1, "h\r\nx\r\n")]
CONTACTS = [(1, "Mr", "Ann", "Lee", "Acme Ltd", BORN, "ok"), (2, None, "Cy", "Poe", None, None, None)]
ADDRESSES = [(1, 1, "1 A St", None, None, "Perth", "6000")]
PHONES = [(1, 1, "Ann", "095550100", "Home"), (2, 1, "ann lee", "021 555", "Mobile"), (3, 1, "Acme Ltd", "095550100", "Work"), (4, 2, "Cy", None, "Fax")]

STORED_ANN = '"Acme Ltd","Mr","Ann","Lee","1985-03-07 00:00:00","1 A St","","","Perth","6000","095550100","","095550100","021 555","","ok"'
STORED_CY = '"","","Cy","Poe","","","","","","","","","","",""'
NEW_ANN = STORED_ANN.replace("021 555", "09021555")
OTHER_ANN = f'"Acme Ltd","Mr","Ann","Lee","1985-03-07 00:00:00","","","X{LONG[:63]}","Perth","","","","","","","é"'
NEW_BO = '"","Dr","Bo","Ray","","","","","","","","","","",""'


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("small"))
    people = "id long, title string, first_name string, last_name string, company_name string, date_of_birth timestamp_ntz, notes string"
    places = "id long, contact_id long, street1 string, street2 string, suburb string, city string, post_code string"
    tables = {
        "contact_list": (CONTACT_LIST, LOADED_RAW_SCHEMA),
        "landing_files": (LANDING, LANDING_SCHEMA),
        "db_contact": (CONTACTS, people),
        "db_address": (ADDRESSES, places),
        "db_phone": (PHONES, "id long, contact_id long, name string, content string, type string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def test_contents_digest_tells_changed_tables_from_reordered_ones(spark):
    def digest(*rows):
        return contents_digest(spark.createDataFrame(rows, "id long, name string, suburb string").repartition(3))

    rows = [(1, "Ann", None), (2, "Bo", "Elzo"), (2, "Bo", "Elzo")]
    assert digest(*rows) == digest(*reversed(rows))
    for other in ([(1, None, "Ann"), *rows[1:]], [(1, "Ann", ""), *rows[1:]], [rows[0], *rows[:2]], rows[:2], []):
        assert digest(*rows) != digest(*other)


def test_contact_export_returns_each_line_once_without_comparing_stored_lines_again(spark, scratch_dir):
    again = (*CONTACT_LIST[0][:-3], "c.csv", 9, DAY2)
    rows = spark.createDataFrame([*CONTACT_LIST, again], LOADED_RAW_SCHEMA)
    rows.write.parquet(f"{scratch_dir}/contact_list.parquet")
    export = staging.contact_list_export(spark, scratch_dir)
    assert sorted(r.rpt_fld for r in export.collect()) == sorted([EXPORT_HEADER, NEW_ANN, OTHER_ANN, NEW_BO])
    assert "Exchange" not in export._jdf.queryExecution().executedPlan().toString()
