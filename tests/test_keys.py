"""Dense ids: 1..N, no gaps, in key order, whatever the input partitioning."""

import datetime as dt

from pyspark.sql import functions as F

from contactflow.operators import tables
from contactflow.operators.keys import assign_dense_ids
from contactflow.operators.staging import stage_contacts
from contactflow.schemas import RAW_COLUMNS


def _rows(n):
    t = dt.datetime(2020, 1, 1)
    rows = []
    for i in range(n):
        rows.append((f"f{i % 7}.csv", i // 7, t + dt.timedelta(seconds=i % 3)))
    rows += [("f1.csv", 3, t)] * 25  # one record loaded many times
    return rows


def test_ids_dense_and_ordered(spark):
    df = spark.createDataFrame(_rows(500), "file_name string, line_no bigint, loaded_at timestamp_ntz")
    got = assign_dense_ids(df, ["file_name", "line_no", "loaded_at"], "row_id", num_partitions=6).collect()
    ids = sorted(r.row_id for r in got)
    assert ids == list(range(1, len(got) + 1))
    in_id_order = [(r.file_name, r.line_no, r.loaded_at) for r in sorted(got, key=lambda r: r.row_id)]
    assert in_id_order == sorted(in_id_order)


def test_ids_do_not_depend_on_partitioning(spark):
    df = spark.createDataFrame(_rows(300), "file_name string, line_no bigint, loaded_at timestamp_ntz")
    keys = ["file_name", "line_no", "loaded_at"]
    a = {(r.row_id, r.file_name, r.line_no, r.loaded_at) for r in assign_dense_ids(df, keys, "row_id", 4).collect()}
    shuffled = df.repartition(5, F.rand(7))
    b = {(r.row_id, r.file_name, r.line_no, r.loaded_at) for r in assign_dense_ids(shuffled, keys, "row_id", 9).collect()}
    assert a == b


def test_staging_ids_unique_after_write(spark, scratch_dir):
    t = dt.datetime(2020, 1, 1)
    rows = [tuple([f"v{i}"] * 16) + (f"f{i % 3}.csv", i, t) for i in range(200)]
    schema = ", ".join(f"{c} string" for c in RAW_COLUMNS) + ", file_name string, line_no bigint, loaded_at timestamp_ntz"
    raw = spark.createDataFrame(rows, schema)
    stage_contacts(raw, dt.date(2020, 6, 1), num_partitions=5).write.parquet(f"{scratch_dir}/stg")
    back = spark.read.parquet(f"{scratch_dir}/stg")
    r = back.agg(F.count("*").alias("n"), F.count_distinct("contact_id").alias("d"), F.max("contact_id").alias("m")).first()
    assert r.n == r.d == r.m == 200


def test_ids_by_block_equal_ids_by_range(spark):
    # NULL, negative and repeated keys, and blocks without rows.
    keys = [None, -70, -1, 0, 3, 3, 9, 10, 11, 95, 300]
    df = spark.createDataFrame([(k, f"{i:02d}") for i, k in enumerate(keys)], "k long, name string").repartition(4)
    got = assign_dense_ids(df, ["k", "name"], "id", block=F.floor(F.col("k") / 10))
    assert set(map(tuple, got.collect())) == set(map(tuple, assign_dense_ids(df, ["k", "name"], "id").collect()))
    assert [r.id for r in got.orderBy("name").collect()] == list(range(1, len(keys) + 1))


def test_phones_of_stored_staging_get_the_same_ids_without_sampling(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(tables, "CONTACTS_PER_BLOCK", 7)
    t = dt.datetime(2020, 1, 1)
    # Made-up numbers; every third record has no mobile, every tenth none at all.
    rows = []
    for i in range(60):
        row = dict.fromkeys(RAW_COLUMNS, "x") | dict.fromkeys((c for c in RAW_COLUMNS if c.endswith("_number")), None)
        if i % 10:
            row |= {"home_number": f"09 {i}", "mobile_number": f"021 {i}" if i % 3 else " "}
        rows.append((*[row[c] for c in RAW_COLUMNS], "a.csv", i, t))
    schema = ", ".join(f"{c} string" for c in RAW_COLUMNS) + ", file_name string, line_no bigint, loaded_at timestamp_ntz"
    stage_contacts(spark.createDataFrame(rows, schema), dt.date(2020, 6, 1)).write.parquet(f"{scratch_dir}/stg")
    stg = spark.read.parquet(f"{scratch_dir}/stg")
    got = tables.phone_table(stg, stored=True)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, tables.phone_table(stg).collect()))
    assert "rangepartitioning" not in got._jdf.queryExecution().toString()
