"""Jobs over an existing contact database: db_contact, db_address, db_phone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactflow.functions.sql import register_sql_functions
from contactflow.jobs import reference_sql as ref
from contactflow.jobs.common import REPORT_DATE, cleaned, staged
from contactflow.operators import conform as conform_ops
from contactflow.operators import reports, stored, tables
from contactflow.plans.upsert import upsert_contacts
from contactflow.schemas import CONTACT_LINE_HEADER, EXPORT_HEADER, INTEGRITY_HEADER
from contactflow.session import job_dir
from contactflow.sources.report_files import line_fields, read_report, unescape_line, write_report
from contactflow.sources.tables import read_table, replace_table, replace_tables


def _db(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, tables_dir, "db_contact"),
        read_table(spark, tables_dir, "db_address"),
        read_table(spark, tables_dir, "db_phone"),
    )


def contact_export_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored contacts as quoted export lines, with header."""
    contact, address, phone = _db(spark, tables_dir)
    return reports.contact_export_report(contact, address, phone)


def quoted_line_render(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored contact as one quoted line of its six person fields."""
    return reports.contact_lines(read_table(spark, tables_dir, "db_contact"))


def header_union_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header plus the distinct quoted lines of the stored contacts."""
    return reports.contact_lines_report(read_table(spark, tables_dir, "db_contact"))


def phone_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored phones as one row per contact id with a column per type."""
    return reports.phone_pivot(read_table(spark, tables_dir, "db_phone"))


def join_contact_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored contact with its pivoted phone numbers."""
    contact, _, phone = _db(spark, tables_dir)
    joined = reports.join_contact_phones(contact, phone)
    return joined.select("id", "first_name", "last_name", "company_name", "home", "fax", "work", "mobile", "other")


def join_contact_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored contact once per address, or once with NULLs."""
    contact, address, _ = _db(spark, tables_dir)
    joined = reports.join_contact_address(contact, address)
    return joined.select(
        "id", "address_id", "first_name", "last_name", "street1", "street2", "suburb", "city", "post_code"
    )


def db_duplicate_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts stored more than once under different ids with equal values."""
    return stored.duplicate_contacts(read_table(spark, tables_dir, "db_contact"))


def phone_type_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts with several different numbers under one phone type."""
    return stored.phone_type_conflicts(read_table(spark, tables_dir, "db_phone"))


def db_orphan_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address and phone rows pointing at no stored contact."""
    return stored.orphan_rows(*_db(spark, tables_dir))


def contacts_without_phone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored contacts with no usable phone number."""
    contact, _, phone = _db(spark, tables_dir)
    return stored.contacts_without_phone(contact, phone)


def shared_phone_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers stored for more than one contact."""
    return stored.shared_numbers(read_table(spark, tables_dir, "db_phone"))


def stored_phone_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many stored numbers per phone type a renormalisation would rewrite."""
    return stored.phone_formats(read_table(spark, tables_dir, "db_phone"))


def phone_table_renormalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalise stored phone numbers again and replace the phone table with the result."""
    phones = stored.renormalize_phones(read_table(spark, tables_dir, "db_phone"))
    out = job_dir(spark, "phone_table_renormalize")
    replace_table(phones.drop("changed"), f"{out}/phone", ["id"])
    return phones


def schema_conform(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Every width, value-set, NOT NULL and key violation in the stored tables.

    The conformed tables (over-wide values cut) are stored next to the list.
    """
    contact, address, phone = _db(spark, tables_dir)
    fixed, found = conform_ops.conform({"contact": contact, "address": address, "phone": phone}, strict)
    out = job_dir(spark, "schema_conform")
    for name, df in fixed.items():
        replace_table(df, f"{out}/{name}", ["id"])
    return replace_table(found, f"{out}/violations")


def sql_cleansing_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored phones with names proper-cased and numbers normalised by the SQL functions."""
    register_sql_functions(spark)
    read_table(spark, tables_dir, "db_phone").createOrReplaceTempView("db_phone")
    return spark.sql(
        "SELECT id, proper_case(name) AS name_cased, phone_normalize(content) AS content_normalized FROM db_phone"
    )


def register_report_views(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> None:
    """Register ``contact_list_updated`` and ``data_integrity`` as temporary views."""
    contact, address, phone = _db(spark, tables_dir)
    reports.contact_export_report(contact, address, phone).createOrReplaceTempView("contact_list_updated")
    reports.integrity_report(cleaned(spark, tables_dir, as_of)).createOrReplaceTempView("data_integrity")


def report_views(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Both reports as SQL views, selected by name."""
    register_report_views(spark, tables_dir, as_of)
    return spark.sql(
        "SELECT 'contact_list_updated' AS view_name, rpt_fld FROM contact_list_updated "
        "UNION ALL SELECT 'data_integrity' AS view_name, rpt_fld FROM data_integrity"
    )


def report_file_export(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Write both reports as escaped text files, header first, and read them back."""
    contact, address, phone = _db(spark, tables_dir)
    out = job_dir(spark, "report_file_export")
    contacts_path, integrity_path = f"{out}/Updated_Contact_List", f"{out}/Data_Integrity"
    write_report(reports.contact_export_lines(contact, address, phone).distinct(), EXPORT_HEADER, contacts_path)
    write_report(reports.integrity_lines(cleaned(spark, tables_dir, as_of)).distinct(), INTEGRITY_HEADER, integrity_path)
    return read_report(spark, contacts_path, EXPORT_HEADER).select(F.lit("contacts").alias("report"), "line").unionByName(
        read_report(spark, integrity_path, INTEGRITY_HEADER).select(F.lit("integrity").alias("report"), "line")
    )


def export_readback_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored contacts whose line in the written export does not read back as their 16 values.

    One row per contact and address, with the number of fields read from its line.  The
    export writes quotes inside values as they are and leaves missing notes out, so such
    lines can come back with other values or another number of fields.
    """
    out = job_dir(spark, "export_readback_check")
    values = F.array(*[F.coalesce(c, F.lit("")) for c in reports.export_fields()])
    rows = reports.export_rows(*_db(spark, tables_dir)).select(
        F.col("id").alias("contact_id"), "address_id", values.alias("exported"), reports.export_line_column().alias("rpt_fld")
    )
    rows = replace_table(rows, f"{out}/exported")
    path = f"{out}/Updated_Contact_List"
    write_report(rows.select("rpt_fld").distinct(), EXPORT_HEADER, path)

    line = read_report(spark, path, EXPORT_HEADER).select(unescape_line(F.col("line")).alias("rpt_fld"))
    fields, left_open = line_fields(F.col("rpt_fld"))
    read = line.select("rpt_fld", fields.alias("fields"), left_open.alias("left_open"))
    differs = F.col("left_open") | ~F.col("fields").eqNullSafe(F.col("exported"))
    return (
        rows.join(read, "rpt_fld", "left")
        .where(F.coalesce(differs, F.lit(True)))
        .select("contact_id", "address_id", F.coalesce(F.size("fields"), F.lit(0)).alias("fields_read"))
    )


def stored_contact_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge contacts stored several times and rewrite the three tables; returns what changed.

    The merged tables replace the earlier ones together, or not at all if the run fails.
    """
    merged, changes = stored.merge_repeated_contacts(*_db(spark, tables_dir))
    replace_tables(merged, f"{job_dir(spark, 'stored_contact_merge')}/tables")
    return changes


def version_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value a clean-up of the stored contact database would change.

    The clean-up normalises phone numbers again, then merges repeated contacts.  Its tables
    are stored as a new version; the old ones stay as they are.
    """
    contact, address, phone = _db(spark, tables_dir)
    merged, _ = stored.merge_repeated_contacts(contact, address, stored.renormalize_phones(phone).drop("changed"))
    new = replace_tables(merged, f"{job_dir(spark, 'version_diff')}/tables")
    old = {"contact": contact, "address": address, "phone": phone}
    changes = [stored.table_changes(old[name], new[name]).select(F.lit(name).alias("table_name"), "*") for name in old]
    return changes[0].unionByName(changes[1]).unionByName(changes[2])


def export_changes(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Lines a refresh from the raw contact table would add to or remove from
    the export of the stored database.

    ``change`` is ``added`` for a line only the new export has and
    ``removed`` for one only the stored export has; headers are left out.
    """
    contact, address, phone = _db(spark, tables_dir)
    old = reports.contact_export_lines(contact, address, phone).distinct()
    stg = staged(spark, tables_dir, as_of)
    new = reports.contact_export_lines(
        tables.contact_table(stg), tables.address_table(stg), tables.phone_table(stg)
    ).distinct()
    added = new.join(old, "rpt_fld", "left_anti").select(F.lit("added").alias("change"), "rpt_fld")
    removed = old.join(new, "rpt_fld", "left_anti").select(F.lit("removed").alias("change"), "rpt_fld")
    return added.unionByName(removed)


def db_contact_upsert(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    """Merge the staged raw contacts into the stored tables; returns the merged contacts.

    ``action`` tells whether each contact was inserted, updated or left
    unchanged.  The merged contact, address and phone tables are stored.
    """
    contact, address, phone = _db(spark, tables_dir)
    out = job_dir(spark, "db_contact_upsert")
    stg = replace_table(staged(spark, tables_dir, as_of, keep=["loaded_at"]), f"{out}/staging", ["contact_id"])
    merged = upsert_contacts(stg, contact, address, phone)
    replace_table(merged.address, f"{out}/address", ["id"])
    replace_table(merged.phone, f"{out}/phone", ["id"])
    return replace_table(merged.contact, f"{out}/contact", ["id"])


# Reference SQL (DuckDB) for the jobs above, over db_contact, db_address,
# db_phone and contact_list.
_PHONE_TYPES = "('Home', 'Work', 'Mobile', 'Fax', 'Other')"
_CONTACT_LINE = ref.quoted(
    ["company_name", "title", "first_name", "last_name", ref.ts_text("date_of_birth"), "notes"], last_unguarded=True
)
_PIVOT = """SELECT contact_id,
    max(CASE WHEN type = 'Home' THEN content END) AS home,
    max(CASE WHEN type = 'Fax' THEN content END) AS fax,
    max(CASE WHEN type = 'Work' THEN content END) AS work,
    max(CASE WHEN type = 'Mobile' THEN content END) AS mobile,
    max(CASE WHEN type = 'Other' THEN content END) AS other
  FROM db_phone GROUP BY contact_id"""
CONTACT_EXPORT_REPORT_SQL = f"""
SELECT '{EXPORT_HEADER}' AS rpt_fld
UNION
{ref.export_lines('db_contact', 'db_address', 'db_phone')}"""
QUOTED_LINE_RENDER_SQL = f"SELECT id, {_CONTACT_LINE} AS line FROM db_contact"
HEADER_UNION_DISTINCT_SQL = f"SELECT '{CONTACT_LINE_HEADER}' AS rpt_fld UNION SELECT {_CONTACT_LINE} FROM db_contact"
PHONE_PIVOT_SQL = _PIVOT
JOIN_CONTACT_PHONES_SQL = f"""
SELECT c.id, c.first_name, c.last_name, c.company_name, p.home, p.fax, p.work, p.mobile, p.other
FROM db_contact c LEFT JOIN ({_PIVOT}) p ON p.contact_id = c.id"""
JOIN_CONTACT_ADDRESS_SQL = """
SELECT c.id, a.id AS address_id, c.first_name, c.last_name, a.street1, a.street2, a.suburb, a.city, a.post_code
FROM db_contact c LEFT JOIN db_address a ON a.contact_id = c.id"""
DB_DUPLICATE_CONTACTS_SQL = """
SELECT min(id) AS keep_id, count(*) AS copies FROM db_contact
GROUP BY title, first_name, last_name, company_name, date_of_birth, notes HAVING count(*) >= 2"""
PHONE_TYPE_CONFLICTS_SQL = f"""
SELECT contact_id, type, count(DISTINCT content) AS numbers, max(content) AS kept FROM db_phone
WHERE type IN {_PHONE_TYPES} AND content IS NOT NULL GROUP BY contact_id, type HAVING count(DISTINCT content) >= 2"""
DB_ORPHAN_ROWS_SQL = """
SELECT 'address' AS table_name, id, contact_id FROM db_address WHERE contact_id NOT IN (SELECT id FROM db_contact WHERE id IS NOT NULL)
UNION ALL
SELECT 'phone', id, contact_id FROM db_phone WHERE contact_id NOT IN (SELECT id FROM db_contact WHERE id IS NOT NULL)"""
CONTACTS_WITHOUT_PHONE_SQL = f"""
SELECT id, first_name, last_name, company_name FROM db_contact c
WHERE NOT EXISTS (SELECT 1 FROM db_phone p WHERE p.contact_id = c.id AND p.type IN {_PHONE_TYPES} AND p.content IS NOT NULL)"""
SHARED_PHONE_NUMBERS_SQL = """
SELECT content, count(DISTINCT contact_id) AS contacts, count(*) AS phone_rows FROM db_phone
WHERE content IS NOT NULL GROUP BY content HAVING count(DISTINCT contact_id) >= 2"""
PHONE_TABLE_RENORMALIZE_SQL = f"""
SELECT id, contact_id, name, {ref.phone('content')} AS content, type,
  {ref.phone('content')} IS DISTINCT FROM content AS changed
FROM db_phone"""
EXPORT_CHANGES_SQL = f"""
WITH stg AS ({ref.staging()}),
contact AS (SELECT contact_id AS id, * FROM stg WHERE {ref.accepted('title')}),
address AS (SELECT contact_id, street1, street2, suburb, city, post_code FROM stg),
phone AS ({ref.phone_rows()}),
new AS ({ref.export_lines('contact', 'address', 'phone')}),
old AS ({ref.export_lines('db_contact', 'db_address', 'db_phone')})
SELECT 'added' AS change, rpt_fld FROM (SELECT rpt_fld FROM new EXCEPT SELECT rpt_fld FROM old)
UNION ALL
SELECT 'removed', rpt_fld FROM (SELECT rpt_fld FROM old EXCEPT SELECT rpt_fld FROM new)"""
STORED_PHONE_FORMATS_SQL = f"""
SELECT type, count(*) AS rows,
  count_if(content IS NOT NULL AND {ref.phone('content')} IS NOT DISTINCT FROM content) AS normalized,
  count_if(content IS NOT NULL AND {ref.phone('content')} IS DISTINCT FROM content) AS not_normalized,
  count_if(content IS NULL) AS null_content
FROM db_phone GROUP BY type"""
STORED_CONTACT_MERGE_SQL = """
WITH known AS (
  SELECT id, min(id) OVER (PARTITION BY title, first_name, last_name, company_name, date_of_birth, notes) AS first_id
  FROM db_contact WHERE trim(first_name, ' ') <> '' AND trim(last_name, ' ') <> '' AND date_of_birth IS NOT NULL
), moves AS (SELECT id AS old, min(first_id) AS new FROM known WHERE id > first_id GROUP BY id),
address AS (
  SELECT a.* REPLACE (coalesce(new, contact_id) AS contact_id), new IS NOT NULL AS moved
  FROM db_address a LEFT JOIN moves ON contact_id = old
), phone AS (
  SELECT p.* REPLACE (coalesce(new, contact_id) AS contact_id), new IS NOT NULL AS moved
  FROM db_phone p LEFT JOIN moves ON contact_id = old
), marked AS (
  SELECT 'address' AS table_name, id, contact_id, moved,
    id > min(id) OVER (PARTITION BY contact_id, street1, street2, suburb, city, post_code) AS removed FROM address
  UNION ALL
  SELECT 'phone', id, contact_id, moved, id > min(id) OVER (PARTITION BY contact_id, name, content, type) FROM phone
)
SELECT 'contact' AS table_name, id, 'removed' AS action, first_id AS contact_id FROM known WHERE id > first_id
UNION ALL
SELECT table_name, id, CASE WHEN removed THEN 'removed' ELSE 'moved' END, contact_id FROM marked WHERE removed OR moved"""
SQL_CLEANSING_FUNCTIONS_SQL = f"SELECT id, {ref.proper('name')} AS name_cased, {ref.phone('content')} AS content_normalized FROM db_phone"
REPORT_VIEWS_SQL = f"""
WITH stg AS ({ref.staging()})
SELECT 'contact_list_updated' AS view_name, rpt_fld FROM ({CONTACT_EXPORT_REPORT_SQL})
UNION ALL
SELECT 'data_integrity', rpt_fld FROM (
  SELECT '{INTEGRITY_HEADER}' AS rpt_fld
  UNION SELECT {ref.quoted(['business', 'first_name', 'issue', 'issue_data'])} FROM ({ref.issues()}))"""
