"""Splitting chained groups, and estimating stewards' error rates."""

import itertools
import random
from collections import defaultdict

from pyspark.sql import functions as F

from contactflow.operators.matching import duplicate_groups
from contactflow.operators.pairs import FEATURES
from contactflow.operators.people import _shared_values, split_people
from contactflow.operators.reliability import steward_error_rates

STAGED = "contact_id long, first_name string, last_name string, date_of_birth timestamp_ntz, mobile_number string"


def staged(spark, rows):
    """``(first name, last name, birth year, mobile)`` rows, made up for the test, as staging."""
    numbered = [(i + 1, a, b, None if year is None else f"{year}-01-01", m) for i, (a, b, year, m) in enumerate(rows)]
    df = spark.createDataFrame(numbered, STAGED.replace("timestamp_ntz", "string"))
    return df.withColumn("date_of_birth", F.col("date_of_birth").cast("timestamp_ntz"))


def test_people_who_share_a_switchboard_are_told_apart(spark):
    rows = [("Ann", "Lee", 1980, "09"), ("Ann", "Lee", 1981, "09"), ("Ann", "Lea", 1980, "09"), ("Ann", "Lee", 1980, None),
            ("Bo", "Lee", 1990, "09"), ("Bo", "Lee", None, "09"), ("Cy", "Ray", 1970, "09"), (None, None, None, "09"), ("Ann", "Lee", 1999, "08")]
    stg = staged(spark, rows)
    got = {r.contact_id: (r.group_id, r.person_id) for r in split_people(stg, duplicate_groups(stg)).collect()}
    assert {i: g for i, (g, _) in got.items()} == dict.fromkeys(range(1, 9), 1) | {9: 9}
    people = {i: p for i, (_, p) in got.items()}
    assert people[1] == people[2] == people[4] == 1 and people[5] == people[6] == 5
    assert len({people[i] for i in (1, 5, 7, 8, 9)}) == 5


def test_nobody_differs_in_two_fields_from_themselves(spark):
    rng = random.Random(6)
    rows = [(rng.choice("ABCDE "), rng.choice("FGHIJ "), rng.choice([None, *range(1980, 1985)]), rng.choice("12")) for _ in range(400)]
    rows = [tuple(None if value == " " else value for value in row) for row in rows]
    stg = staged(spark, rows)
    people, groups, known = defaultdict(list), defaultdict(set), defaultdict(set)
    for r in split_people(stg, duplicate_groups(stg)).collect():
        people[r.person_id].append(rows[r.contact_id - 1][:3])
        groups[r.person_id].add(r.group_id)
        if None not in rows[r.contact_id - 1][:3]:
            known[rows[r.contact_id - 1][:3]].add(r.person_id)
    assert sum(map(len, people.values())) == len(rows) and all(len(g) == 1 for g in groups.values())
    assert all(len(p) == 1 for p in known.values())
    for members in people.values():
        for a, b in itertools.combinations(set(members), 2):
            assert sum(x != y for x, y in zip(a, b) if x is not None and y is not None) < 2
    empty = stg.where("false")
    assert split_people(empty, empty.selectExpr("contact_id", "contact_id AS group_id")).isEmpty()


def test_error_rates_planted_in_verdicts_are_recovered(spark):
    rng = random.Random(3)
    rates = {"careful": (0.0, 0.0), "joins": (0.3, 0.02), "separates": (0.02, 0.35), "both": (0.25, 0.25)}
    rows = []
    for i in range(4000):
        steward, same = rng.choice(list(rates)), rng.random() < 0.4
        wrong = rng.random() < rates[steward][1 if same else 0]
        values = [min(1.0, max(0.0, rng.gauss(0.8 if same else 0.3, 0.15))) for _ in FEATURES]
        rows.append((steward, "f", i, "g", i, same != wrong, *values))
    schema = "reviewer string, left_file string, left_line long, right_file string, right_line long, same_contact boolean, "
    features = spark.createDataFrame(rows, schema + ", ".join(f"{f} double" for f in FEATURES))
    got = {r.reviewer: r for r in steward_error_rates(features).collect()}
    assert sum(r.decisions for r in got.values()) == len(rows)
    for steward, (joins, separates) in rates.items():
        assert abs(got[steward].wrongly_same - joins) < 0.06 and abs(got[steward].wrongly_different - separates) < 0.06
    assert steward_error_rates(features.where("false")).isEmpty()


def test_fields_that_one_identity_has_alone_wait_for_nobody(spark):
    rows = [(1, 1, 1, "Ann", "Lee", "1980"), (1, 2, 5, "Ann", "Lee", "1981"), (1, 3, 1, "Bo", "Lee", "1990"), (4, 4, 1, "Ann", "Lee", "1980")]
    identities = spark.createDataFrame(rows, "group_id long, identity long, records long, first_name string, last_name string, date_of_birth string")
    got = {(r.identity, r.key) for r in _shared_values(identities).collect()}
    assert got == {(i, '{"first_name":"Ann","last_name":"Lee"}') for i in (1, 2)}
