"""Merging newly staged contacts into existing contact, address and phone tables.

A staged record matches a stored contact when both have the same first
name, last name and birth date (case and spacing ignored).  Matched
contacts are updated - a staged value replaces the stored one, a NULL keeps
it - and new people are inserted under fresh ids.  Their addresses and
phones are added unless the contact already holds the same ones, so merging
the same records again changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactflow.operators import tables
from contactflow.operators.keys import assign_dense_ids
from contactflow.sources.scratch import Scratch
from contactflow.schemas import ADDRESS_COLUMNS, CONTACT_COLUMNS, PHONE_COLUMNS

VALUE_COLUMNS = ["title", "first_name", "last_name", "company_name", "date_of_birth", "notes"]
ADDRESS_FIELDS = ["street1", "street2", "suburb", "city", "post_code"]


@dataclass
class UpsertResult:
    contact: DataFrame
    address: DataFrame
    phone: DataFrame


def person_key(first: Column, last: Column, dob: Column) -> Column:
    def norm(c: Column) -> Column:
        return F.trim(F.regexp_replace(F.lower(c), r"\s+", " "))

    ok = first.isNotNull() & last.isNotNull() & dob.isNotNull()
    return F.when(ok, F.concat_ws("\u0001", norm(first), norm(last), dob.cast("string")))


def _max_id(df: DataFrame) -> int:
    return df.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]


def _same_values(columns: list[str]) -> Column:
    """Text that is equal exactly if all ``columns`` are, null counting as a value."""
    return F.to_json(F.struct(*columns))


def _record_key() -> Column:
    """The person a contact is; without full name and birth date, only equal contacts match."""
    person = person_key(F.col("first_name"), F.col("last_name"), F.col("date_of_birth"))
    return F.coalesce(person, F.concat(F.lit("=\u0001"), _same_values(VALUE_COLUMNS)))


def _new_rows(rows: DataFrame, stored: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct ``rows`` that ``stored`` has no equal of, with ids after its greatest."""
    equal = _same_values(columns)
    fresh = rows.withColumn("_equal", equal).dropDuplicates(["_equal"])
    fresh = fresh.join(stored.select(equal.alias("_equal")), "_equal", "left_anti")
    return assign_dense_ids(fresh, ["_equal"], "_n").withColumn("id", F.col("_n") + F.lit(_max_id(stored)))


def upsert_contacts(stg: DataFrame, contact: DataFrame, address: DataFrame, phone: DataFrame) -> UpsertResult:
    """Merged contact (with an ``action`` column), address and phone tables.

    ``stg`` is staging with ``loaded_at``.  Of several staged records of one person, the
    latest loaded gives the contact's values; addresses and phones of all are added.
    """
    scratch = Scratch(stg.sparkSession, "contact-upsert")
    loads = stg.select(F.col("contact_id").alias("id"), "loaded_at")
    incoming = scratch.store(tables.contact_table(stg).join(loads, "id").withColumn("_key", _record_key()))
    latest = incoming.groupBy("_key").agg(
        F.max_by(F.struct(*VALUE_COLUMNS), F.struct("loaded_at", "id")).alias("_new")
    )
    stored = contact.groupBy(_record_key().alias("_key")).agg(F.min("id").alias("id"))
    people = scratch.store(latest.join(stored, "_key", "left"))
    inserted = assign_dense_ids(people.where("id is null").drop("id"), ["_key"], "_n")
    inserted = scratch.store(inserted.withColumn("id", F.col("_n") + F.lit(_max_id(contact))).drop("_n"))

    merged = contact.join(people.where("id is not null").select("id", "_new"), "id", "left")
    values = {c: F.coalesce(F.col(f"_new.{c}"), F.col(c)) for c in VALUE_COLUMNS}
    changed = reduce(or_, [~value.eqNullSafe(F.col(c)) for c, value in values.items()])
    kept = merged.select(
        "id",
        *[value.alias(c) for c, value in values.items()],
        F.when(changed, F.lit("updated")).otherwise(F.lit("unchanged")).alias("action"),
    )
    added = inserted.select("id", *[F.col(f"_new.{c}").alias(c) for c in VALUE_COLUMNS], F.lit("inserted").alias("action"))

    # Where each staged record's addresses and phones belong.
    targets = people.where("id is not null").select("_key", "id").unionByName(inserted.select("_key", "id"))
    targets = scratch.store(targets.withColumnRenamed("id", "_target"))
    owners = scratch.store(incoming.join(targets, "_key").select(F.col("id").alias("contact_id"), "_target"))

    def of_stored(rows: DataFrame) -> DataFrame:
        return rows.drop("id").join(owners, "contact_id").drop("contact_id").withColumnRenamed("_target", "contact_id")

    filled = F.coalesce(*ADDRESS_FIELDS).isNotNull()
    addresses = _new_rows(of_stored(tables.address_table(stg)).where(filled), address, ["contact_id", *ADDRESS_FIELDS])
    phones = _new_rows(of_stored(tables.phone_table(stg)), phone, ["contact_id", "type", "content"])
    return UpsertResult(
        kept.unionByName(added).select(*CONTACT_COLUMNS, "action"),
        address.select(*ADDRESS_COLUMNS).unionByName(addresses.select(*ADDRESS_COLUMNS)),
        phone.select(*PHONE_COLUMNS).unionByName(phones.select(*PHONE_COLUMNS)),
    )
