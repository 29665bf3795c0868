"""Splitting staging into the contact, address and phone tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactflow.functions import is_accepted_title, notes_truncate
from contactflow.functions.render import owner_name
from contactflow.operators.keys import assign_dense_ids
from contactflow.schemas import ADDRESS_COLUMNS, CONTACT_COLUMNS, PHONE_COLUMNS, PHONE_TYPES

# Contacts whose phone rows are numbered together: few enough to sort in one task.
CONTACTS_PER_BLOCK = 10_000


def contents_digest(table: DataFrame) -> tuple:
    """The number of rows and four sums that tell whether two tables hold the same rows.

    The sums add up 64-bit hashes of the rows, each with a seed of its own, so order and files
    do not matter, while a changed, missing or repeated row shows.  A hash passes over NULLs,
    so it also covers which columns are NULL.  Tasks add up what they read: no row has to
    move, as it would to compare the tables row by row.
    """
    columns = [F.col(c) for c in table.columns]
    hashes = [F.xxhash64(F.lit(seed), *columns, *[c.isNull() for c in columns]) for seed in range(4)]
    return tuple(table.agg(F.count(F.lit(1)), *[F.sum(h.cast("decimal(20,0)")) for h in hashes]).first())


def contact_table(stg: DataFrame, accepted: list[str] | None = None) -> DataFrame:
    """Records whose title is an accepted salutation; ``id`` is the staging id."""
    return stg.where(is_accepted_title("title", accepted)).select(
        F.col("contact_id").alias("id"),
        "title",
        "first_name",
        "last_name",
        "company_name",
        "date_of_birth",
        notes_truncate("notes").alias("notes"),
    ).select(*CONTACT_COLUMNS)


def address_table(stg: DataFrame) -> DataFrame:
    """One address per staged record, even an empty one or a rejected record's."""
    return stg.select(
        F.col("contact_id").alias("id"),
        "contact_id",
        "street1",
        "street2",
        "suburb",
        "city",
        "post_code",
    ).select(*ADDRESS_COLUMNS)


def phone_unpivot(stg: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Five phone columns into ``contact_id, type, content`` rows.

    One ``Expand`` over a single scan; NULL and empty numbers are skipped.
    A ``type_rank`` column (0 for Mobile ... 4 for Other) comes along.
    """
    extra = extra or []
    renamed = stg.select(
        "contact_id",
        *extra,
        *[F.col(column).alias(type_name) for type_name, column in PHONE_TYPES],
    )
    long = renamed.unpivot(
        ["contact_id", *extra], [t for t, _ in PHONE_TYPES], "type", "content"
    ).where(F.col("content").isNotNull() & (F.col("content") != F.lit("")))
    rank = F.array_position(F.array(*[F.lit(t) for t, _ in PHONE_TYPES]), F.col("type")) - 1
    return long.withColumn("type_rank", rank.cast("int"))


def phone_table(stg: DataFrame, num_partitions: int | None = None, stored: bool = False) -> DataFrame:
    """Typed phone rows with an owner name and ids 1..M rising with contact id.

    Within one contact the ids follow Mobile, Home, Work, Fax, Other.  ``stored`` says that
    ``stg`` is a stored table with an id of its own for each record: phone rows are then
    numbered by blocks of contact ids and come in id order, without being stored in between.
    """
    rows = phone_unpivot(stg, extra=["first_name", "last_name", "company_name"]).withColumn(
        "name", owner_name("type", "first_name", "last_name", "company_name")
    )
    numbered = assign_dense_ids(
        rows.select("contact_id", "type_rank", "name", "content", "type"),
        ["contact_id", "type_rank"],
        "id",
        num_partitions,
        block=F.floor(F.col("contact_id") / CONTACTS_PER_BLOCK) if stored else None,
    )
    return numbered.select(*PHONE_COLUMNS)
