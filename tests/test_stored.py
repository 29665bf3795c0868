"""Stored-table audits, schema conformance, report files and the upsert.

All rows are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from contactflow.operators import reports, stored
from contactflow.plans.upsert import upsert_contacts
from contactflow.functions.render import datetime_text
from contactflow.sources.report_files import read_report, report_headers_first, write_report
from contactflow.sources.tables import current_table, replace_table, replace_tables
from contactflow.sources.versions import current_version, expired_versions, published_versions

D = dt.datetime(1980, 5, 1)
CONTACT = "id bigint, title string, first_name string, last_name string, company_name string, date_of_birth timestamp_ntz, notes string"
ADDRESS = "id bigint, contact_id bigint, street1 string, street2 string, suburb string, city string, post_code string"
PHONE = "id bigint, contact_id bigint, name string, content string, type string"


@pytest.fixture()
def db(spark):
    contact = spark.createDataFrame(
        [
            (1, "Mr", "Ann", "Lee", None, D, "vip"),
            (2, "Mr", "Ann", "Lee", None, D, "vip"),
            (3, "", "Bo", "Wu", "X" * 70, None, None),
            (3, "Prof", "Cy", "Ng", None, None, "n"),
            (None, "Dr", "Di", "Ko", None, None, None),
        ],
        CONTACT,
    )
    address = spark.createDataFrame(
        [(10, 1, "1 A St", None, None, None, "0624"), (11, 1, None, None, None, None, None), (12, 99, "x", None, None, None, None)],
        ADDRESS,
    )
    phone = spark.createDataFrame(
        [
            (20, 1, "Ann", "095550100", "Home"),
            (21, 1, "Ann", "095550199", "Home"),
            (22, 1, "Ann", "095550199", "Home"),
            (23, 2, "Ann", "093774400", "Work"),
            (24, 3, "Bo", "093774400", "Work"),
            (25, 98, "Zed", "09 377 4400", ""),
            (26, 3, "Bo", None, "Mobile"),
        ],
        PHONE,
    )
    return contact, address, phone


def test_audits(db):
    contact, address, phone = db
    assert {tuple(r) for r in stored.duplicate_contacts(contact).collect()} == {(1, 2)}
    assert {tuple(r) for r in stored.phone_type_conflicts(phone).collect()} == {(1, "Home", 2, "095550199")}
    assert {tuple(r) for r in stored.orphan_rows(contact, address, phone).collect()} == {("address", 12, 99), ("phone", 25, 98)}
    assert {r.id for r in stored.contacts_without_phone(contact, phone).collect()} == {None}
    assert {tuple(r) for r in stored.shared_numbers(phone).collect()} == {("093774400", 2, 2)}


def test_export_lines_one_per_address(db):
    contact, address, phone = db
    lines = {r.rpt_fld for r in reports.contact_export_lines(contact, address, phone).collect()}
    assert '"","Mr","Ann","Lee","1980-05-01 00:00:00","1 A St","","","","0624","095550199","","","","","vip"' in lines
    assert '"","Mr","Ann","Lee","1980-05-01 00:00:00","","","","","","095550199","","","","","vip"' in lines
    # NULL notes leave the last field out.
    assert '"' + '","'.join(["X" * 70, "", "Bo", "Wu", "", "", "", "", "", "", "", "", "093774400", "", ""]) + '"' in lines


def test_report_file_escapes_and_headers(spark, scratch_dir):
    lines = spark.createDataFrame([('"a\tb"',), ('"c\nd\\e"',), ('"nul\u0000x"',)], "rpt_fld string")
    path = f"{scratch_dir}/report"
    write_report(lines, "H1,H2", path, files=3)
    assert all(r.header_first for r in report_headers_first(spark, path, "H1,H2").collect())
    got = {r.line for r in read_report(spark, path, "H1,H2").collect()}
    assert got == {'"a\\tb"', '"c\\nd\\\\e"', '"nul\\0x"'}
    write_report(lines.limit(1), "H1,H2", path, files=2)
    assert read_report(spark, path, "H1,H2").count() == 1


def test_upsert_updates_and_inserts(spark, db):
    contact, address, phone = db
    stg = spark.createDataFrame(
        [
            (100, "Mr", "ANN", "lee", None, D, None, "2 B St", None, None, None, None, None, None, None, "0211111111", None, D),
            (101, "Dr", "New", "Person", "Co", D, "hi", None, None, None, None, None, "095550100", None, None, None, None, D),
            (102, "Prof", "Rejected", "Title", None, D, None, None, None, None, None, None, None, None, None, None, None, D),
        ],
        "contact_id bigint, title string, first_name string, last_name string, company_name string, date_of_birth timestamp_ntz, "
        "notes string, street1 string, street2 string, suburb string, city string, post_code string, home_number string, "
        "fax_number string, work_number string, mobile_number string, other_number string, loaded_at timestamp_ntz",
    )
    out = upsert_contacts(stg, contact, address, phone)
    rows = {r.id: r for r in out.contact.collect() if r.id is not None}
    assert rows[1].action == "updated" and rows[1].first_name == "ANN" and rows[1].notes == "vip"
    assert rows[2].action == "unchanged"
    inserted = [r for r in out.contact.collect() if r.action == "inserted"]
    assert [(r.id, r.first_name) for r in inserted] == [(4, "New")]
    assert out.address.where((F.col("contact_id") == 1) & (F.col("street1") == "2 B St")).count() == 1
    assert out.phone.where((F.col("contact_id") == 1) & (F.col("content") == "0211111111")).count() == 1
    assert out.phone.where(F.col("contact_id") == 4).count() == 1


def test_upsert_keeps_every_phone_and_can_be_repeated(spark, db):
    contact, address, phone = (table.where("id is not null") for table in db)
    early, late = dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 2)
    stg = spark.createDataFrame(
        [
            (7, "Mr", "Eve", "Fox", "Old Co", D, "1 A St", "021", early),
            (5, "Mr", "Eve", "Fox", "New Co", D, "2 B St", "022", late),
            (8, "Ms", "Nodate", None, None, None, None, "023", early),
        ],
        "contact_id bigint, title string, first_name string, last_name string, company_name string, "
        "date_of_birth timestamp_ntz, street1 string, mobile_number string, loaded_at timestamp_ntz",
    )
    for name in ("notes", "street2", "suburb", "city", "post_code", "home_number", "fax_number", "work_number", "other_number"):
        stg = stg.withColumn(name, F.lit(None).cast("string"))
    first = upsert_contacts(stg, contact, address, phone)
    eve = first.contact.where("first_name = 'Eve'").collect()
    assert [(r.company_name, r.action) for r in eve] == [("New Co", "inserted")]
    assert {r.content for r in first.phone.where(F.col("contact_id") == eve[0].id).collect()} == {"021", "022"}
    assert {r.street1 for r in first.address.where(F.col("contact_id") == eve[0].id).collect()} == {"1 A St", "2 B St"}
    again = upsert_contacts(stg, first.contact.drop("action"), first.address, first.phone)
    assert again.contact.where("action != 'unchanged'").count() == 0
    assert (again.address.count(), again.phone.count()) == (first.address.count(), first.phone.count())


def test_failed_replacement_keeps_the_table(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    first = replace_table(spark.range(10), path)
    with pytest.raises(Exception):
        replace_table(spark.range(5).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id")), path)
    assert current_table(spark, path).count() == 10
    replace_table(spark.range(3), path)
    assert current_table(spark, path).count() == 3 and first.count() == 10


def test_failed_report_keeps_the_earlier_one(spark, scratch_dir):
    path, failing = f"{scratch_dir}/report", F.raise_error(F.lit("made to fail")).cast("string").alias("rpt_fld")
    write_report(spark.createDataFrame([("old",)], "rpt_fld string"), "H", path, files=2)
    with pytest.raises(Exception):
        write_report(spark.range(5).select(failing), "H", path, files=2)
    assert [r.line for r in read_report(spark, path, "H").collect()] == ["old"]


def test_expired_versions_leave_out_the_current_one(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    with pytest.raises(FileNotFoundError):
        current_table(spark, path)
    for rows in (1, 2, 3):
        replace_tables({"a": spark.range(rows), "b": spark.range(2 * rows)}, path)
    first, second, last = published_versions(spark, path)
    assert expired_versions(spark, path, dt.timedelta(days=1)) == []
    assert expired_versions(spark, path, dt.timedelta(seconds=-60)) == [first.path, second.path]
    assert (last.path, last.number) == (current_version(spark, path), 3)
    assert (current_table(spark, path, "a").count(), current_table(spark, path, "b").count()) == (3, 6)


def test_dates_do_not_depend_on_the_time_zone(spark):
    # Midnight did not exist on this day in this zone.
    day = spark.sql("select timestamp_ntz'2018-11-04 00:00:00' as d")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        assert day.select(datetime_text("d")).first()[0] == "2018-11-04 00:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
