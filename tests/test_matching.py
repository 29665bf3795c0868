"""Duplicate groups, golden records and one-edit name pairs on small inputs.

Names and numbers are made up for the test.
"""

import datetime as dt
import os

from pyspark.sql import functions as F

from contactflow.jobs.matching import duplicate_candidate_search
from contactflow.operators.components import connected_components
from contactflow.operators.matching import duplicate_groups, one_edit_pairs
from contactflow.operators.pairs import CANDIDATE_KEYS, candidate_pairs, latest_keys
from contactflow.schemas import RAW_COLUMNS
from contactflow.sources.tables import read_table


def _brute_groups(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first = {}
    for cid, mobile, fn, ln, dob in rows:
        find(cid)
        keys = []
        if mobile is not None:
            keys.append(("m", mobile))
        if fn is not None and ln is not None and dob is not None:
            keys.append(("p", fn, ln, dob))
        for k in keys:
            if k in first:
                a, b = find(first[k]), find(cid)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                first[k] = cid
    return {cid: find(cid) for cid, *_ in rows}


def test_groups_chain_transitively(spark):
    d = dt.datetime(1980, 1, 1)
    rows = [
        (1, "021", "Ann", "Lee", d),
        (2, "021", None, None, None),  # shares a mobile with 1
        (3, "022", "Ann", "Lee", d),  # shares name and date with 1
        (4, "022", "Bo", "Wu", None),  # shares a mobile with 3: chain 1-3-4
        (5, None, "Bo", "Wu", None),  # no date: no name link
        (6, "099", None, None, None),
        (7, "099", None, None, None),
        (8, None, None, None, None),
    ] + [(100 + i, "hot", None, None, None) for i in range(40)]  # one shared number
    df = spark.createDataFrame(rows, "contact_id bigint, mobile_number string, first_name string, last_name string, date_of_birth timestamp_ntz")
    got = {r.contact_id: r.group_id for r in duplicate_groups(df).collect()}
    assert got == _brute_groups(rows)
    assert got[4] == 1 and got[5] == 5 and got[7] == 6 and got[139] == 100


def test_records_that_repeat_keys_are_one_link(spark, monkeypatch):
    from contactflow.operators import matching

    found = []

    def counted(links):
        found.append(links.toDF("a", "b").where("a <> b").distinct().count())
        return connected_components(links)

    monkeypatch.setattr(matching, "connected_components", counted)
    # One person with two numbers, 30 records each, and another with 30 records.
    stg = spark.range(1, 91).selectExpr(
        "id AS contact_id",
        "concat('02', id % 3) AS mobile_number",
        "if(id % 3 = 2, 'Bo', 'Ann') AS first_name",
        "'Lee' AS last_name",
        "timestamp_ntz'1980-01-01' AS date_of_birth",
    )
    got = {r.contact_id: r.group_id for r in duplicate_groups(stg).collect()}
    assert got == {i: 2 if i % 3 == 2 else 1 for i in range(1, 91)}
    assert found == [1]


def _lev1(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_one_edit_pairs_match_brute_force(spark):
    names = ["Lee", "Le", "Lea", "Leee", "Lie", "Eel", "Smith", "Smyth", "Smith-Jones", "A", "B", "Ab", "Ba", "é", "é", "Léa", "Lea"]
    df = spark.createDataFrame([(n,) for n in names] + [(None,)], "name string")
    got = {(r.name_a, r.name_b) for r in one_edit_pairs(df).collect()}
    uniq = sorted(set(names))
    expected = {(a, b) for i, a in enumerate(uniq) for b in uniq[i + 1:] if _lev1(a, b)}
    assert got == expected


def test_golden_record_takes_majority_then_latest(spark):
    from contactflow.operators.matching import GOLDEN_FIELDS, golden_records, golden_sources

    t1, t2, t3 = (dt.datetime(2020, 1, d) for d in (1, 2, 3))
    base = {c: None for c in GOLDEN_FIELDS}

    def rec(cid, loaded, **values):
        row = dict(base, contact_id=cid, file_name="a.csv", line_no=cid, loaded_at=loaded)
        row.update(values)
        return row

    rows = [
        rec(1, t1, first_name="Ann", city="Nelson", mobile_number="021"),
        rec(2, t2, first_name="Ann", city="Auckland", mobile_number="021"),
        rec(3, t3, first_name="Anne", city=None, mobile_number="021"),
        rec(4, t1, first_name="Bo"),
        # A switchboard number shared by two people, one of them loaded three times.
        rec(5, t1, first_name="Cy", last_name="Ng", city=" "),
        rec(6, t1, first_name="Di", last_name="Ko", notes="kept"),
        rec(7, t1, first_name="Di", last_name="Ko"),
        *[dict(rec(8 + i, t2, first_name="Cy", last_name="Ng"), line_no=5) for i in range(3)],
    ]
    fields = ", ".join(f"{c} {'timestamp_ntz' if c == 'date_of_birth' else 'string'}" for c in GOLDEN_FIELDS)
    stg = spark.createDataFrame(rows, f"contact_id bigint, file_name string, line_no bigint, loaded_at timestamp_ntz, {fields}")
    groups = spark.createDataFrame([(1, 1), (2, 1), (3, 1), (4, 4), *[(i, 5) for i in range(5, 11)]], "contact_id bigint, group_id bigint")
    got = {r.group_id: r for r in golden_records(stg, groups).collect()}
    assert set(got) == {1, 4, 5}
    assert got[1].records == 3 and got[1].first_name == "Ann"
    assert got[1].city == "Auckland"  # one vote each: the latest load wins
    assert got[1].last_name is None and got[4].first_name == "Bo"
    # Lines count, not loads: two lines of Di beat one of Cy, and no name is mixed.
    assert (got[5].first_name, got[5].last_name, got[5].notes, got[5].city) == ("Di", "Ko", "kept", None)
    sources = {(r.group_id, r.field): (r.contact_id, r.value) for r in golden_sources(stg, groups).collect()}
    assert len(sources) == 3 * len(GOLDEN_FIELDS)
    assert sources[5, "first_name"] == (7, "Di") and sources[5, "date_of_birth"] == (7, None)
    assert sources[5, "notes"] == (6, "kept") and sources[5, "city"] == (None, None)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 300)] + [(1000, 1000 + i) for i in range(1, 200)] + [(5000, 5000), (None, 7)]
    got = dict(connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert got == {i: 1 for i in range(1, 301)} | {1000 + i: 1000 for i in range(200)}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_candidate_pairs_match_brute_force(spark):
    names = ["file_name", "line_no", "first", "last", "dob", "city", "mobile"]
    rows = [
        ("a.csv", 2, "ann", "lee", "1980", "elzo", "021"),
        ("a.csv", 10, "ann", "lee", "1980", "elzo", "021"),  # agrees on every key
        ("b.csv", 2, "ann", "lee", None, "elzo", None),
        ("b.csv", 3, "ann", "wu", None, None, "021"),
        ("b.csv", 4, None, None, None, "elzo", "021"),
        ("c.csv", 2, "bo", "lee", "1980", "elzo", "021"),
        ("c.csv", 3, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, first string, last string, dob string, city string, mobile string")
    records = [dict(zip(names, r)) for r in rows]
    expected = sorted(
        (a["file_name"], a["line_no"], b["file_name"], b["line_no"])
        for a in records
        for b in records
        if (a["file_name"], a["line_no"]) < (b["file_name"], b["line_no"])
        and any(all(a[c] is not None and a[c] == b[c] for c in key) for key in CANDIDATE_KEYS)
    )
    assert sorted(tuple(r) for r in candidate_pairs(df).collect()) == expected


def test_candidate_search_finds_reviewed_duplicates(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    found = duplicate_candidate_search(spark, folder).collect()
    pairs = {frozenset([(r.left_file, r.left_line), (r.right_file, r.right_line)]) for r in found}
    assert len(pairs) == len(found) and all(0.5 < r.p_same <= 1 for r in found)
    seen = {True: [], False: []}
    for d in read_table(spark, folder, "review_decisions").where("decision_id % 5 = 0").collect():
        pair = frozenset([(d.left_file, d.left_line), (d.right_file, d.right_line)])
        seen[d.same_contact].append(pair in pairs)
    assert sum(seen[True]) >= 0.75 * len(seen[True])
    assert sum(seen[False]) <= 0.15 * len(seen[False])


def _staged_people(spark):
    from contactflow.operators.matching import GOLDEN_FIELDS

    fields = [f"cast(NULL AS {'timestamp_ntz' if c == 'date_of_birth' else 'string'}) AS {c}" for c in GOLDEN_FIELDS]
    stg = spark.range(60).selectExpr(
        "id AS contact_id", "'a.csv' AS file_name", "id div 2 AS line_no", "timestamp_ntz'2020-01-01' AS loaded_at", *fields
    )
    stg = stg.withColumns({"first_name": F.expr("concat('Ann', contact_id % 3)"), "city": F.expr("concat('Elzo', contact_id % 7)")})
    return stg, stg.selectExpr("contact_id", "if(contact_id < 40, 0, contact_id - contact_id % 4) AS group_id")


def test_records_move_to_their_group_whole(spark):
    from contactflow.operators.matching import golden_records, golden_sources

    for chosen in (golden_records, golden_sources):
        plan = chosen(*_staged_people(spark))._jdf.queryExecution().executedPlan().toString()
        after_stacking = plan.split("Generate inline(array(struct(field, person")[0]
        assert after_stacking != plan and "Exchange" not in after_stacking


def test_large_groups_get_the_same_golden_records(spark, monkeypatch):
    from contactflow.operators import matching

    def found():
        return sorted(matching.golden_sources(*_staged_people(spark)).collect(), key=str)

    expected = found()
    monkeypatch.setattr(matching, "LARGE_GROUP", 10)
    assert found() == expected and len(expected) == 6 * len(matching.GOLDEN_FIELDS)


def test_only_compared_fields_of_judged_records_move(spark):
    raw = spark.createDataFrame([], ", ".join(f"{c} string" for c in RAW_COLUMNS) + ", file_name string, line_no long, loaded_at timestamp")
    named = spark.createDataFrame([("a.csv", 2)], "file_name string, line_no long")
    plan = latest_keys(raw, dt.date(2020, 6, 1), named)._jdf.queryExecution().optimizedPlan().toString()
    moved = plan.split("Aggregate")[1].split("LogicalRDD")[0]
    assert "mobile_number" in moved and "notes" not in moved


def test_a_key_carries_only_the_keys_before_it(spark):
    names = ["first", "last", "dob", "city", "mobile"]
    df = spark.createDataFrame([("a.csv", i, *names) for i in range(3)], "file_name string, line_no long, " + ", ".join(f"{c} string" for c in names))
    plan = candidate_pairs(df)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("slice(all") == 2
    assert candidate_pairs(df).count() == 3
