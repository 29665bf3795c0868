"""Finding records that describe the same person, and near-identical names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactflow.operators.components import connected_components
from contactflow.session import default_partitions
from contactflow.sources.scratch import Scratch


def link_keys(stg: DataFrame) -> DataFrame:
    """``(contact_id, key)`` rows: a record's mobile number and its name-and-birth-date.

    Records sharing a key are linked.  Keys are tagged so a mobile number can
    never equal a name key.
    """
    mobile = F.when(F.col("mobile_number").isNotNull(), F.concat(F.lit("m\u0001"), F.col("mobile_number")))
    person_ok = F.col("first_name").isNotNull() & F.col("last_name").isNotNull() & F.col("date_of_birth").isNotNull()
    person = F.when(
        person_ok,
        F.concat_ws("\u0001", F.lit("p"), F.col("first_name"), F.col("last_name"), F.col("date_of_birth").cast("string")),
    )
    keys = stg.select("contact_id", F.explode(F.array(mobile, person)).alias("key"))
    return keys.where(F.col("key").isNotNull())


def connected_groups(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Connected components of records linked through shared keys.

    ``nodes`` has ``contact_id``; ``edges`` has ``(contact_id, key)``.  A key stands for its
    smallest record, a partial aggregate that is stored before it is joined back, so
    adaptive execution can split a key that a third of all records share.  Only keys that
    meet in a record are left to connect: however many records repeat the same keys, they
    are one link.  The result's ``group_id`` is the smallest ``contact_id`` in each group;
    a record with no link is its own group.
    """
    scratch = Scratch(nodes.sparkSession, "matching")
    edges = scratch.store(edges.select("contact_id", "key"))
    smallest = edges.groupBy("key").agg(F.min("contact_id").alias("first_id"), F.count(F.lit(1)).alias("records"))
    smallest = scratch.store(smallest.where("records > 1").select("key", "first_id"))
    firsts = edges.join(smallest, "key").select("contact_id", "first_id")
    # Moved before they are gathered: a number is smaller than a set that holds it.
    linked = scratch.store(
        firsts.repartition("contact_id").groupBy("contact_id").agg(F.array_sort(F.collect_set("first_id")).alias("firsts"))
    )
    links = linked.where(F.size("firsts") > 1).select(F.col("firsts")[0].alias("a"), F.explode("firsts").alias("b"))
    components = scratch.store(connected_components(links).toDF("first_id", "component"))
    groups = linked.select("contact_id", F.col("firsts")[0].alias("first_id")).join(components, "first_id", "left")
    groups = groups.select("contact_id", F.coalesce("component", "first_id").alias("component"))
    return nodes.select("contact_id").join(groups, "contact_id", "left").select(
        "contact_id", F.coalesce("component", "contact_id").alias("group_id")
    )


def duplicate_groups(stg: DataFrame) -> DataFrame:
    """Group id (smallest member id) for every staged record."""
    return connected_groups(stg.select("contact_id"), link_keys(stg))


def one_edit_pairs(names: DataFrame, column: str = "name") -> DataFrame:
    """Unordered pairs of distinct names at edit distance 1 (code points).

    A substitution at position ``i`` leaves both names equal once their
    ``i``-th character is deleted; an insertion makes the shorter name equal
    to the longer one minus one character.  Joining on those deletion keys
    yields exactly the answer pairs - each join group holds only names that
    differ in one position - so no group is ever expanded into pairs that
    are then thrown away.
    """
    base = names.select(F.col(column).alias("name")).where(F.col("name").isNotNull()).distinct()
    deletions = base.select(
        "name",
        F.explode(F.sequence(F.lit(0), F.length("name") - 1)).alias("pos"),
    ).select(
        "name",
        "pos",
        F.concat(F.substring("name", 1, F.col("pos")), F.expr("substring(name, pos + 2)")).alias("deleted"),
    )
    left = deletions.select(F.col("name").alias("a"), F.col("deleted"), F.col("pos"))
    right = deletions.select(F.col("name").alias("b"), F.col("deleted"), F.col("pos"))
    substituted = left.join(right, ["deleted", "pos"]).where(F.col("a") < F.col("b")).select("a", "b")
    shorter = base.select(F.col("name").alias("short"))
    inserted = deletions.join(shorter, deletions["deleted"] == shorter["short"]).select(
        F.least("short", "name").alias("a"), F.greatest("short", "name").alias("b")
    )
    return (
        substituted.unionByName(inserted)
        .distinct()
        .select(F.col("a").alias("name_a"), F.col("b").alias("name_b"), F.lit(1).alias("distance"))
    )


GOLDEN_FIELDS = [
    "title",
    "first_name",
    "last_name",
    "company_name",
    "date_of_birth",
    "notes",
    "street1",
    "street2",
    "suburb",
    "city",
    "post_code",
    "home_number",
    "fax_number",
    "work_number",
    "mobile_number",
    "other_number",
]


# These come from one record, so that no person is invented.
PERSON_FIELDS = ["first_name", "last_name", "date_of_birth"]
SINGLE_FIELDS = [c for c in GOLDEN_FIELDS if c not in PERSON_FIELDS]

# A group of more records than this is counted by several tasks.
LARGE_GROUP = 10_000
# Records whose values one task can sort in memory.
RECORDS_PER_TASK = 50_000


def _is_blank(column: Column) -> Column:
    return F.coalesce(F.trim(column) == "", F.lit(True))


def _best_values(members: DataFrame) -> DataFrame:
    """One row per group: its size, its last load and the best value of each option.

    ``members`` is staging with ``group_id``.  The value that most file lines of the group
    hold wins; ties go to the one loaded last, then to the greater.  A line loaded several
    times counts once.  The option ``person`` holds names and birth date together, from a
    record with a name if there is one.
    """
    text = {c: F.col(c).cast("string") for c in GOLDEN_FIELDS}
    named = (~_is_blank(text["first_name"])).cast("int") + (~_is_blank(text["last_name"])).cast("int")

    def option(field: str, values: list[Column], rank: Column) -> Column:
        return F.struct(F.lit(field).alias("field"), F.array(*values).alias("values"), rank.alias("rank"))

    options = [option("person", [text[c] for c in PERSON_FIELDS], named)]
    for c in SINGLE_FIELDS:
        value = F.when(~_is_blank(text[c]), text[c])
        options.append(option(c, [value], value.isNotNull().cast("int")))
    stacked = members.select("group_id", "contact_id", "file_name", "line_no", "loaded_at", F.inline(F.array(*options)))
    choice = ["group_id", "field", "rank", "values"]
    votes = (
        stacked.groupBy(*choice, "file_name", "line_no")
        .agg(F.max(F.struct("loaded_at", "contact_id")).alias("latest"), F.count(F.lit(1)).alias("loads"))
        .groupBy(*choice)
        .agg(F.count(F.lit(1)).alias("votes"), F.max("latest").alias("latest"), F.sum("loads").alias("loads"))
    )
    best = F.struct("rank", "votes", F.col("latest.loaded_at").alias("loaded_at"), "values", F.col("latest.contact_id").alias("contact_id"))
    return votes.groupBy("group_id").agg(
        F.sum(F.when(F.col("field") == "person", F.col("loads"))).alias("records"),
        F.max("latest.loaded_at").alias("last_loaded_at"),
        *[F.max(F.when(F.col("field") == c, best)).alias(c) for c in ["person", *SINGLE_FIELDS]],
    )


def _best_of_groups(stg: DataFrame, groups: DataFrame) -> DataFrame:
    """:func:`_best_values` of all groups of staged records.

    Records move to their group once, whole, and are counted there.  Only groups too large
    for that are counted in partial aggregates, which move a row per record and field.
    """
    spark = stg.sparkSession
    scratch = Scratch(spark, "golden")
    groups = scratch.store(groups.select("contact_id", "group_id"))
    large = scratch.store(groups.groupBy("group_id").count().where(F.col("count") > LARGE_GROUP).select("group_id"))
    members = stg.join(groups, "contact_id")
    tasks = max(default_partitions(spark), groups.count() // RECORDS_PER_TASK)
    if large.isEmpty():
        return _best_values(members.repartition(tasks, "group_id"))
    others = members.join(F.broadcast(large), "group_id", "left_anti").repartition(tasks, "group_id")
    return _best_values(others).unionByName(_best_values(members.join(F.broadcast(large), "group_id", "left_semi")))


def golden_sources(stg: DataFrame, groups: DataFrame) -> DataFrame:
    """The staged record that supplies each field of each group's golden record.

    Returns ``group_id``, ``field``, ``contact_id`` and ``value`` as text, chosen as in
    :func:`_best_values`.  Names and birth date come from one record.  Other fields are NULL
    only if blank in every record.  ``stg`` is staging with ``file_name``, ``line_no`` and
    ``loaded_at``.
    """
    def source(field: str, supplier: Column, value: Column) -> Column:
        return F.struct(F.lit(field).alias("field"), supplier.alias("contact_id"), value.alias("value"))

    sources = [source(c, F.col("person.contact_id"), F.col("person.values")[i]) for i, c in enumerate(PERSON_FIELDS)]
    for c in SINGLE_FIELDS:
        supplier = F.when(F.col(f"{c}.rank") > 0, F.col(f"{c}.contact_id"))
        sources.append(source(c, supplier, F.col(f"{c}.values")[0]))
    return _best_of_groups(stg, groups).select("group_id", F.inline(F.array(*sources)))


def golden_records(stg: DataFrame, groups: DataFrame) -> DataFrame:
    """One surviving record per duplicate group, of the values in :func:`golden_sources`."""
    values = {c: F.col("person.values")[i] for i, c in enumerate(PERSON_FIELDS)}
    values |= {c: F.col(f"{c}.values")[0] for c in SINGLE_FIELDS}
    values["date_of_birth"] = values["date_of_birth"].cast("timestamp_ntz")
    return _best_of_groups(stg, groups).select(
        "group_id", "records", "last_loaded_at", *[values[c].alias(c) for c in GOLDEN_FIELDS]
    )
