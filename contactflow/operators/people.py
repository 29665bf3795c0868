"""Telling people apart within groups of linked records.

A shared phone number chains colleagues and relatives into one duplicate group.  Two
records can be one person only if their first name, last name and birth date differ in at
most one of the three, as after a typing slip or a change of name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactflow.operators.matching import PERSON_FIELDS
from contactflow.sources.scratch import Scratch


def _shared_values(identities: DataFrame) -> DataFrame:
    """A row per identity and pair of its person fields that another of its group has too.

    The pair is text in ``key``.  Pairs that one identity has alone can gather nobody, and
    they are most.
    """
    pairs = [(a, b) for i, a in enumerate(PERSON_FIELDS) for b in PERSON_FIELDS[i + 1 :]]
    keys = [
        F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), F.to_json(F.struct(F.col(a).alias(a), F.col(b).alias(b))))
        for a, b in pairs
    ]
    known = identities.select("group_id", "identity", "records", F.explode(F.array_compact(F.array(*keys))).alias("key"))
    shared = known.groupBy("group_id", "key").count().where("count > 1").drop("count")
    return known.join(shared, ["group_id", "key"], "left_semi").select("group_id", "identity", "records", "key")


def split_people(stg: DataFrame, groups: DataFrame) -> DataFrame:
    """``contact_id``, ``group_id`` and ``person_id``, the smallest id of the same person.

    Records of a group with equal person fields are one identity.  Identities are gathered
    into people who all share the same two fields, so that no two of a person differ in
    more than the third.  In parallel rounds, every identity not yet gathered chooses the
    two fields that it shares with the most records; those chosen by several, or by
    people gathered earlier, are settled.  Rounds end when one settles nothing; what is
    left are people of one identity.  Counts are partial aggregates, and no pairs are
    formed, so a group may hold a large part of all records.
    """
    scratch = Scratch(stg.sparkSession, "people")
    rows = scratch.store(stg.select("contact_id", *PERSON_FIELDS).join(groups, "contact_id"))
    identity = ["group_id", *PERSON_FIELDS]
    identities = scratch.store(
        rows.groupBy(*identity).agg(F.min("contact_id").alias("identity"), F.count(F.lit(1)).alias("records"))
    )
    waiting = scratch.store(_shared_values(identities))
    settled = None
    while True:
        support = waiting.select("group_id", "key", "records")
        if settled is not None:
            # Joining people who are known already comes before forming new ones.
            support = support.unionByName(settled.select("group_id", "key", (F.col("records") * 2).alias("records")))
        support = scratch.store(support.groupBy("group_id", "key").agg(F.sum("records").alias("support")))
        chosen = scratch.store(
            waiting.join(support, ["group_id", "key"])
            .groupBy("group_id", "identity", "records")
            .agg(F.max(F.struct("support", "key")).alias("best"))
            .select("group_id", "identity", "records", "best.key")
        )
        known = chosen.select("group_id", "key")
        if settled is not None:
            known = known.union(settled.select("group_id", "key"))
        people = scratch.store(known.groupBy("group_id", "key").count().where("count > 1").drop("count"))
        joined = chosen.join(people, ["group_id", "key"], "left_semi")
        joined = scratch.store(joined.select("group_id", "identity", "records", "key"))
        if joined.isEmpty():
            break
        settled = joined if settled is None else scratch.store(settled.unionByName(joined))
        waiting = scratch.store(waiting.join(joined.select("identity"), "identity", "left_anti"))
    members = identities.withColumn("key", F.lit(None).cast("string"))
    if settled is not None:
        members = identities.join(settled.select("identity", "key"), "identity", "left")
    members = members.withColumn("key", F.coalesce("key", F.col("identity").cast("string")))
    first = scratch.store(members.groupBy("group_id", "key").agg(F.min("identity").alias("person_id")))
    people = scratch.store(members.join(first, ["group_id", "key"]).select(*[F.col(c).alias(f"_{c}") for c in identity], "person_id"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in identity]
    return rows.join(people, same).select("contact_id", "group_id", "person_id")
