"""Audits of an existing contact database (contact, address and phone tables)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactflow.functions import phone_normalize
from contactflow.schemas import PHONE_TYPE_NAMES
from contactflow.sources.scratch import Scratch

CONTACT_VALUE_COLUMNS = ["title", "first_name", "last_name", "company_name", "date_of_birth", "notes"]


def usable_phones(phone: DataFrame) -> DataFrame:
    """Phone rows of a known type with a number."""
    return phone.where(F.col("type").isin(PHONE_TYPE_NAMES) & F.col("content").isNotNull())


def duplicate_contacts(contact: DataFrame) -> DataFrame:
    """Groups of contacts with identical values (NULL matching NULL): smallest id and size."""
    return (
        contact.groupBy(*CONTACT_VALUE_COLUMNS)
        .agg(F.min("id").alias("keep_id"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("keep_id", "copies")
    )


def _mark_repeats(rows: DataFrame, scratch: Scratch, comparable: Column | None = None) -> DataFrame:
    """``rows`` with ``first_id``, the smallest id among those equal in every other column.

    Rows that are not ``comparable`` are equal to none.  NULL equals NULL.
    """
    values = [c for c in rows.columns if c not in ("id", "moved")]
    chosen = rows if comparable is None else rows.where(comparable)
    groups = chosen.groupBy(*[F.col(c).alias(f"_{c}") for c in values]).agg(
        F.min("id").alias("first_id"), F.count(F.lit(1)).alias("_copies")
    )
    # Stored before it is joined back, so a group with very many copies can be split.
    repeated = scratch.store(groups.where("_copies > 1").drop("_copies"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in values]
    return rows.join(repeated, same, "left").select(*rows.columns, F.coalesce("first_id", "id").alias("first_id"))


def merge_repeated_contacts(
    contact: DataFrame, address: DataFrame, phone: DataFrame
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Merge contacts stored several times: (the three merged tables, what changed).

    Contacts are one if they are equal in every column but the id and have a first name,
    a last name and a birth date; the smallest id stays.  Addresses and phones move to it,
    and of those then equal in all but their id the smallest id stays.  Changes are
    ``table_name``, ``id``, ``action`` (``removed`` or ``moved``) and ``contact_id``, the
    contact that stays or that the row now points at.
    """
    scratch = Scratch(contact.sparkSession, "merge")
    known = (F.trim("first_name") != "") & (F.trim("last_name") != "") & F.col("date_of_birth").isNotNull()
    contacts = scratch.store(_mark_repeats(contact, scratch, known))
    repeats = contacts.where("id > first_id")
    moves = scratch.store(repeats.groupBy(F.col("id").alias("_old")).agg(F.min("first_id").alias("_new")))
    merged = {"contact": contacts.where("id IS NULL OR id = first_id").drop("first_id")}
    changes = repeats.select(
        F.lit("contact").alias("table_name"), "id", F.lit("removed").alias("action"), F.col("first_id").alias("contact_id")
    )
    for name, rows in (("address", address), ("phone", phone)):
        moved = rows.join(moves, F.col("contact_id") == F.col("_old"), "left").select(
            *[F.coalesce("_new", "contact_id").alias(c) if c == "contact_id" else F.col(c) for c in rows.columns],
            F.col("_new").isNotNull().alias("moved"),
        )
        marked = scratch.store(_mark_repeats(scratch.store(moved), scratch))
        removed = F.col("id") > F.col("first_id")
        merged[name] = marked.where("id IS NULL OR id = first_id").select(*rows.columns)
        changes = changes.unionByName(
            marked.where(removed | F.col("moved")).select(
                F.lit(name).alias("table_name"), "id", F.when(removed, "removed").otherwise("moved").alias("action"), "contact_id"
            )
        )
    return merged, changes


def phone_type_conflicts(phone: DataFrame) -> DataFrame:
    """Contact and type pairs holding several different numbers; ``kept`` is the one exported."""
    return (
        usable_phones(phone)
        .groupBy("contact_id", "type")
        .agg(F.count_distinct("content").alias("numbers"), F.max("content").alias("kept"))
        .where(F.col("numbers") >= 2)
    )


def orphan_rows(contact: DataFrame, address: DataFrame, phone: DataFrame) -> DataFrame:
    """Address and phone rows whose contact id matches no contact."""
    ids = contact.select(F.col("id").alias("_contact"))
    def orphans(df: DataFrame, name: str) -> DataFrame:
        return df.join(ids, df["contact_id"] == ids["_contact"], "left_anti").select(
            F.lit(name).alias("table_name"), "id", "contact_id"
        )
    return orphans(address, "address").unionByName(orphans(phone, "phone"))


def contacts_without_phone(contact: DataFrame, phone: DataFrame) -> DataFrame:
    """Contacts with no phone row of a known type holding a number."""
    owners = usable_phones(phone).select(F.col("contact_id").alias("_owner"))
    return contact.join(owners, contact["id"] == owners["_owner"], "left_anti").select(
        "id", "first_name", "last_name", "company_name"
    )


def shared_numbers(phone: DataFrame) -> DataFrame:
    """Numbers stored for two or more contacts (switchboards, typing slips)."""
    return (
        phone.where(F.col("content").isNotNull())
        .groupBy("content")
        .agg(F.count_distinct("contact_id").alias("contacts"), F.count(F.lit(1)).alias("phone_rows"))
        .where(F.col("contacts") >= 2)
    )


def renormalize_phones(phone: DataFrame) -> DataFrame:
    """Phone rows with their number normalised again; ``changed`` marks rewritten rows."""
    new = phone_normalize("content")
    return phone.select(
        "id",
        "contact_id",
        "name",
        new.alias("content"),
        "type",
        (~new.eqNullSafe(F.col("content"))).alias("changed"),
    )


def phone_formats(phone: DataFrame) -> DataFrame:
    """Per stored phone type: rows, numbers already in normalised form, numbers that
    normalisation would rewrite, and rows without a number."""
    content = F.col("content")
    normalized = phone_normalize(content)
    return phone.groupBy("type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(content.isNotNull() & normalized.eqNullSafe(content)).alias("normalized"),
        F.count_if(content.isNotNull() & ~normalized.eqNullSafe(content)).alias("not_normalized"),
        F.count_if(content.isNull()).alias("null_content"),
    )


def table_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Every value that differs between two versions of a table, rows matched by ``id``.

    Returns ``id``, ``column_name``, ``old_value`` and ``new_value`` as text.  A row that
    only one version has is listed once, under ``id``.  NULL equals NULL.
    """
    values = [c for c in old.columns if c != "id"]
    before = old.select(F.col("id").alias("_old_id"), F.struct(*values).alias("_old"))
    after = new.select(F.col("id").alias("_new_id"), F.struct(*values).alias("_new"))
    both = before.join(after, F.col("_old_id") == F.col("_new_id"), "full")
    both = both.where("_old_id IS NULL OR _new_id IS NULL OR NOT _old <=> _new")

    def change(name: str, was: str, now: str) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"), F.col(was).cast("string").alias("old_value"), F.col(now).cast("string").alias("new_value")
        )

    whole = F.array(change("id", "_old_id", "_new_id"))
    differing = [F.when(~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}")), change(c, f"_old.{c}", f"_new.{c}")) for c in values]
    one_sided = F.col("_old_id").isNull() | F.col("_new_id").isNull()
    changes = F.when(one_sided, whole).otherwise(F.array_compact(F.array(*differing)))
    return both.select(F.coalesce("_old_id", "_new_id").alias("id"), F.inline(changes))
