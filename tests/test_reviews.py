"""Verdicts, issue histories, version differences and returned files against plain Python."""

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from contactflow.jobs import loads, reviews, stored, streams
from contactflow.operators.asof import latest_before
from contactflow.operators.quality import issue_history
from contactflow.schemas import LOADED_RAW_SCHEMA, RAW_COLUMNS, REVIEW_SCHEMA
from contactflow.streaming import jobs as streaming

T0 = dt.datetime(2020, 1, 1)


def day(n, hour=0):
    return T0 + dt.timedelta(days=n, hours=hour)


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def loads_of(spark, folder):
    """Distinct loads per record, in order of time."""
    by_record = defaultdict(dict)
    for row in spark.read.parquet(f"{folder}/contact_list.parquet").collect():
        by_record[row.file_name, row.line_no][row.loaded_at] = row
    return {record: [rows[t] for t in sorted(rows)] for record, rows in by_record.items()}


def sides(decision):
    return [("left", decision.left_file, decision.left_line), ("right", decision.right_file, decision.right_line)]


def test_records_as_they_were_when_judged(spark, folder):
    known = loads_of(spark, folder)
    expected = []
    for decision in spark.read.parquet(f"{folder}/review_decisions.parquet").collect():
        for side, file, line in sides(decision):
            seen = [r for r in known.get((file, line), []) if r.loaded_at <= decision.decided_at]
            values = [seen[-1].loaded_at, *[seen[-1][c] for c in RAW_COLUMNS]] if seen else [None] * 17
            expected.append((decision.decision_id, side, file, line, *values))
    got = [tuple(row) for row in reviews.record_at_decision(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str) and got


def test_overtaken_decisions_equal_looking_through_all_loads(spark, folder):
    known = loads_of(spark, folder)
    expected = set()
    for decision in spark.read.parquet(f"{folder}/review_decisions.parquet").collect():
        for side, file, line in sides(decision):
            text = None
            for row in known.get((file, line), []):
                own = [row[c] for c in RAW_COLUMNS]
                if row.loaded_at <= decision.decided_at:
                    text = own
                elif own != text:
                    expected.add((decision.decision_id, side, file, line, row.loaded_at))
                    break
    got = [tuple(row) for row in streams.overtaken_decisions(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_streamed_verdicts_survive_restarts_and_late_loads(spark, scratch_dir):
    def load(text, when, line=1):
        return (*[text] * 15, None if text == "none" else text, "f.csv", line, when)

    def decision(number, when, left=1, right=2):
        return (number, "f.csv", left, "f.csv", right, True, "made up", when)

    def arrive(table, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/{table}")

    def watch():
        streaming.watch_decisions(spark, f"{scratch_dir}/decisions", f"{scratch_dir}/raw", f"{scratch_dir}/state", 1)
        rows = streaming.read_overtaken(spark, f"{scratch_dir}/state").collect()
        return sorted((r.decision_id, r.side, r.changed_at) for r in rows)

    arrive("raw", [load("a", day(1)), load("a", day(5))], LOADED_RAW_SCHEMA)
    arrive("decisions", [decision(1, day(2)), decision(2, day(1))], REVIEW_SCHEMA)
    assert watch() == watch() == []
    arrive("raw", [load("b", day(9)), load("b", day(9)), load("a", day(10)), load("x", day(400), 2)], LOADED_RAW_SCHEMA)
    arrive("decisions", [decision(3, day(9)), decision(4, day(0))], REVIEW_SCHEMA)
    late = [(n, "right", day(400)) for n in (1, 2, 3, 4)]
    assert watch() == sorted([(1, "left", day(9)), (2, "left", day(9)), (3, "left", day(10)), (4, "left", day(1)), *late])
    arrive("raw", [load("c", day(3))], LOADED_RAW_SCHEMA)  # an earlier load that arrives last
    assert watch()[0] == (1, "left", day(3))


def test_latest_before_looks_back_over_days(spark):
    events = [("a", day(n, hour)) for n in range(6) for hour in (0, 5, 23)] * 2 + [("b", day(0)), (None, day(1)), ("a", None)]
    facts = [("a", day(1, 5)), ("a", day(1, 6)), ("a", day(4, 5)), ("a", day(4, 5)), ("b", day(3)), ("a", None)]
    got = latest_before(
        spark.createDataFrame(events, "k string, at timestamp_ntz"), spark.createDataFrame(facts, "k string, t timestamp_ntz"), ["k"], "at", "t"
    ).collect()
    expected = [(k, at, max((t for key, t in facts if key == k and t and at and t <= at), default=None)) for k, at in events]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_issues_are_raised_resolved_and_raised_again(spark):
    def load(notes, mobile, when, home="021"):
        values = dict.fromkeys(RAW_COLUMNS, "x") | {"notes": notes, "mobile_number": mobile, "home_number": home, "work_number": None}
        return (*[values[c] for c in RAW_COLUMNS], "made_up.csv", 2, when)

    rows = [load("é", "021", day(1)), load("ü", "021", day(2)), load("ü", "021", day(2)), load("plain", "021", day(3)), load("tab\t", "022", day(4))]
    got = issue_history(spark.createDataFrame(rows, LOADED_RAW_SCHEMA).repartition(3)).collect()
    notes, phones = "Special char in Notes", "Duplicate Phone numbers"
    assert sorted([(r.issue, r.raised_at, r.resolved_at) for r in got], key=str) == sorted(
        [(notes, day(1), day(3)), (notes, day(4), None), (phones, day(1), day(4))], key=str
    )


def test_open_issues_are_those_of_the_latest_loads(spark, folder):
    history = loads.integrity_issue_history(spark, folder)
    latest = loads.file_reload_dedupe(spark, folder)
    still = {(r.file_name, r.line_no, r.issue) for r in history.where("resolved_at IS NULL").collect()}
    now = issue_history(latest).collect()
    assert still == {(r.file_name, r.line_no, r.issue) for r in now} and all(r.resolved_at is None for r in now)


def test_listed_changes_turn_the_old_version_into_the_new(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    changes = defaultdict(dict)
    for row in stored.version_diff(spark, folder).collect():
        assert row.old_value != row.new_value and row.column_name not in changes[row.table_name, row.id]
        changes[row.table_name, row.id][row.column_name] = (row.old_value, row.new_value)
    phones = stored.stored.renormalize_phones(spark.read.parquet(f"{folder}/db_phone.parquet")).drop("changed")
    contact, address = (spark.read.parquet(f"{folder}/db_{t}.parquet") for t in ("contact", "address"))
    merged, _ = stored.stored.merge_repeated_contacts(contact, address, phones)
    for name in ("contact", "address", "phone"):
        def text(df):
            return [r.asDict() for r in df.select(*[F.col(c).cast("string") for c in df.columns]).collect()]

        new = {r["id"]: r for r in text(merged[name])}
        for row in text(spark.read.parquet(f"{folder}/db_{name}.parquet")):
            for column, (was, now) in changes.pop((name, int(row["id"])), {}).items():
                assert row[column] == was
                row[column] = now
            assert (row == new.pop(row["id"])) if row["id"] else True
        assert not new
    assert not changes


def test_returned_files_read_back_as_cleaned(spark, scratch_dir):
    header = ",".join(RAW_COLUMNS)
    odd = '"Comma, ""quote""\r\nand break"'
    record = ["acme ltd", "MR.", " ann  lee ", odd, "3/7/85", "1 a st", "", "\\N", '"\\N"', " 12 ", "021 555", "", "", "", "", odd]
    files = {
        "b c%+é.csv": "\r\n".join([header, ",".join(record), "too,short", ",".join(["x"] * 16)]) + "\r\n",
        "empty.csv": header + "\r\n",
        "20200101": "\r\n".join([header, ",".join(["7"] * 16)]) + "\r\n",
    }
    rows = [(name, T0, content) for name, content in files.items()]  # made-up deliveries
    landing = spark.createDataFrame(rows, "file_name string, received_at timestamp_ntz, content string")
    got = {(r.file_name, r.line_no): r for r in loads.return_cleaned_files(landing, scratch_dir, dt.date(2020, 6, 1)).collect()}
    assert set(got) == {("b c%+é.csv", 2), ("b c%+é.csv", 3), ("20200101", 2)}
    first = got["b c%+é.csv", 2]
    assert (first.business, first.title, first.first_name, first.date_of_birth) == ("Acme Ltd", "Mr", " Ann  Lee ", "03/07/1985")
    assert (first.last_name, first.notes) == ('Comma, "quote"\r\nand Break', 'Comma, "quote"\r\nand break')
    assert (first.address_line2, first.suburb, first.city, first.post_code, first.home_number) == ("", "", "\\n", " 12 ", "09021555")
    folders = os.listdir(next(e.path for e in os.scandir(f"{scratch_dir}/returned") if e.name != "_manifest"))
    assert len([f for f in folders if f.startswith("file_name=")]) == 3


def test_every_delivered_record_is_returned(spark, folder):
    returned = loads.cleaned_file_returns(spark, folder).groupBy("file_name").count().collect()
    delivered = loads.csv_ingest(spark, folder).groupBy("file_name").count().collect()
    assert sorted(map(tuple, returned)) == sorted(map(tuple, delivered))
