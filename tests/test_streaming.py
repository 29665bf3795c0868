"""Streams and incremental loads end equal to the batch jobs they continue."""

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from contactflow.operators.dedupe import latest_loads
from contactflow.operators.quality import all_issues
from contactflow.plans.incremental import merge_deliveries, read_issues, read_raw, read_staging
from contactflow.schemas import RAW_COLUMNS
from contactflow.sources.batch_tables import write_batch
from contactflow.sources.landing import ingest_landing
from contactflow.streaming import jobs as streams

AS_OF = dt.date(2020, 6, 1)
HEADER = ",".join(RAW_COLUMNS)


def _same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def _file(*records):
    return "\r\n".join([HEADER, *records]) + "\r\n"


def _rec(tag, mobile="", home=""):
    values = [tag] * 16
    values[10], values[13] = home, mobile
    return ",".join(values)


def test_incremental_equals_full_load_with_resent_files(spark, scratch_dir):
    t = dt.datetime(2020, 1, 1)
    # Made-up deliveries: b.csv is re-sent with one record fewer; a late copy
    # of an older a.csv delivery arrives after the newer one.
    rows = [
        ("a.csv", t, _file(_rec("a1"), _rec("a2", "021", "021"))),
        ("b.csv", t + dt.timedelta(days=1), _file(_rec("b1"), _rec("b2"), "short,row")),
        ("a.csv", t + dt.timedelta(days=2), _file(_rec("a1x"))),
        ("b.csv", t + dt.timedelta(days=3), _file(_rec("b1y"))),
        ("c.csv", t + dt.timedelta(days=4), HEADER + "\n" + _rec("lf") + "\n"),
    ]
    landing = spark.createDataFrame(rows, "file_name string, received_at timestamp_ntz, content string")
    state = f"{scratch_dir}/state"
    for cutoff in [1, 3, 3, 5]:
        merge_deliveries(landing.where(F.col("received_at") < F.lit(t + dt.timedelta(days=cutoff))), state, AS_OF)
    # The older a.csv delivery shows up again afterwards and must not win.
    merge_deliveries(landing, state, AS_OF)
    full_raw, _ = ingest_landing(landing)
    assert _same(read_raw(spark, state).select(*full_raw.columns), full_raw)
    staged = read_staging(spark, state)
    assert sorted((r.file_name, r.line_no, r.title) for r in staged.collect()) == [("a.csv", 2, "A1x"), ("b.csv", 2, "B1y")]
    assert staged.select("contact_id").distinct().count() == staged.count()


@pytest.fixture(scope="module")
def sf_small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_stream_ingest_equals_batch(spark, sf_small, scratch_dir):
    state = f"{scratch_dir}/ingest"
    streams.ingest_deliveries(spark, f"{sf_small}/landing_files.parquet", state, AS_OF)
    landing = spark.read.parquet(f"{sf_small}/landing_files.parquet")
    batch_raw, _ = ingest_landing(landing)
    got = read_raw(spark, f"{state}/tables").select(*batch_raw.columns)
    assert _same(got, batch_raw)
    # A restart finds nothing new and changes nothing.
    streams.ingest_deliveries(spark, f"{sf_small}/landing_files.parquet", state, AS_OF)
    assert _same(read_raw(spark, f"{state}/tables").select(*batch_raw.columns), batch_raw)


def test_stream_dedupe_and_monitor_equal_batch(spark, sf_small, scratch_dir):
    raw = spark.read.parquet(f"{sf_small}/contact_list.parquet")
    streams.dedupe_stream(spark, f"{sf_small}/contact_list.parquet", f"{scratch_dir}/dedupe")
    got = streams.read_deduped(spark, f"{scratch_dir}/dedupe")
    assert _same(got.select(*raw.columns), latest_loads(raw))

    streams.monitor_stream(spark, f"{sf_small}/contact_list.parquet", f"{scratch_dir}/monitor")
    got = streams.read_file_loads(spark, f"{scratch_dir}/monitor")
    first = raw.groupBy("file_name").agg(F.min("loaded_at").alias("f"))
    expected = raw.join(first, "file_name").groupBy("file_name").agg(
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("loaded_at") > F.col("f") + F.expr("INTERVAL 24 HOURS")).alias("late_rows"),
    )
    assert _same(got.select(*expected.columns), expected)


def test_stream_dedupe_moves_rows_again_only_to_compare_batches(spark, scratch_dir):
    day = [dt.datetime(2020, 1, d) for d in range(1, 5)]
    schema = ", ".join(f"{c} string" for c in RAW_COLUMNS) + ", file_name string, line_no bigint, loaded_at timestamp_ntz"

    def deliver(*loads):
        rows = [(*[text] * 15, None, name, line, when) for text, name, line, when in loads]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/raw")
        streams.dedupe_stream(spark, f"{scratch_dir}/raw", f"{scratch_dir}/state")
        return streams.read_deduped(spark, f"{scratch_dir}/state")

    def texts(rows):
        return sorted((r.file_name or "", r.line_no, r.title) for r in rows.collect())

    # Made-up loads: copies, a reload, a missing text and a missing file name.
    first = deliver(
        ("old", "a.csv", 2, day[0]), ("new", "a.csv", 2, day[2]), ("new", "a.csv", 2, day[2]), (None, "b.csv", 2, day[1]), ("x", None, 1, day[0])
    )
    assert texts(first) == [("", 1, "x"), ("a.csv", 2, "new"), ("b.csv", 2, None)]
    assert "Exchange" not in first._jdf.queryExecution().executedPlan().toString()
    # A late load that is older than the stored one, and one that overtakes it.
    second = deliver(("late", "a.csv", 2, day[1]), ("newest", "b.csv", 2, day[3]), ("y", None, 1, day[3]))
    assert texts(second) == [("", 1, "y"), ("a.csv", 2, "new"), ("b.csv", 2, "newest")]
    assert second.columns == first.columns


def test_stream_issues_equal_batch_checks(spark, sf_small, scratch_dir):
    from contactflow.operators.staging import clean_contacts, cut_to_staging_widths

    state = f"{scratch_dir}/issues"
    streams.ingest_deliveries(spark, f"{sf_small}/landing_files.parquet", state, AS_OF)
    got = read_issues(spark, f"{state}/tables")
    raw, _ = ingest_landing(spark.read.parquet(f"{sf_small}/landing_files.parquet"))
    stg = cut_to_staging_widths(clean_contacts(raw, AS_OF, keep=["file_name", "line_no"])).withColumn("contact_id", F.lit(0))
    expected = all_issues(stg, extra=["file_name", "line_no"]).select(*got.columns)
    assert _same(got, expected)


def test_stream_ingest_over_many_batches_and_a_restart(spark, sf_small, scratch_dir):
    landing = spark.read.parquet(f"{sf_small}/landing_files.parquet")
    t = dt.datetime(2020, 1, 1)
    # Made-up extra deliveries: a re-send of an existing file with one record
    # only, and a new file; both arrive after a restart.
    first_name = landing.orderBy("received_at").first().file_name
    extra = spark.createDataFrame(
        [
            (first_name, t.replace(year=2031), _file(_rec("resent"))),
            ("new.csv", t.replace(year=2031), _file(_rec("n1"), _rec("n2", "021", "021"))),
        ],
        "file_name string, received_at timestamp_ntz, content string",
    )
    folder = f"{scratch_dir}/landing"
    os.makedirs(folder)

    def deliver(rows, name):
        frame = pd.DataFrame([r.asDict() for r in rows])
        frame["received_at"] = frame["received_at"].astype("datetime64[us]")
        frame.to_parquet(f"{folder}/{name}.parquet", index=False)

    for i, row in enumerate(landing.collect()):
        deliver([row], f"part{i}")
    state = f"{scratch_dir}/state"
    streams.ingest_deliveries(spark, folder, state, AS_OF, max_files=7)
    deliver(extra.collect(), "late")
    streams.ingest_deliveries(spark, folder, state, AS_OF, max_files=7)

    expected, _ = ingest_landing(landing.unionByName(extra))
    got = read_raw(spark, f"{state}/tables").select(*expected.columns)
    assert _same(got, expected)
    assert got.where(F.col("file_name") == first_name).count() == 1


def test_monitor_counts_late_rows_first_and_replays_once(spark, scratch_dir):
    t = dt.datetime(2020, 1, 1)
    state = f"{scratch_dir}/monitor"
    late = spark.createDataFrame([("a.csv", t + dt.timedelta(days=3), 2)], "file_name string, loaded_at timestamp_ntz, rows bigint")
    first = spark.createDataFrame([("a.csv", t, 5)], late.schema)
    for batch, rows in [(0, late), (1, first), (1, first)]:  # the last one is replayed
        write_batch(rows, f"{state}/file_loads", batch)
    assert [tuple(r) for r in streams.read_file_loads(spark, state).collect()] == [("a.csv", t, t + dt.timedelta(days=3), 7, 2)]


def test_a_load_stopped_halfway_is_made_good(spark, scratch_dir, monkeypatch):
    t = dt.datetime(2020, 1, 1)
    rows = [("a.csv", t, _file(_rec("a1"), _rec("a2"))), ("b.csv", t, _file(_rec("b1")))]
    landing = spark.createDataFrame(rows, "file_name string, received_at timestamp_ntz, content string")
    for stop_at in range(5):
        state, writes = f"{scratch_dir}/stop{stop_at}", []

        def stopping(df, path, batch):
            if len(writes) == stop_at:
                raise RuntimeError("made to stop")
            writes.append(path)
            write_batch(df, path, batch)

        merge_deliveries(landing.where("file_name = 'b.csv'"), state, AS_OF)
        with monkeypatch.context() as patch, pytest.raises(RuntimeError):
            patch.setattr("contactflow.plans.incremental.write_batch", stopping)
            merge_deliveries(landing, state, AS_OF)
        assert read_staging(spark, state).count() == 1
        merge_deliveries(landing, state, AS_OF)
        assert _same(read_raw(spark, state), ingest_landing(landing)[0].select(*read_raw(spark, state).columns))


def test_streams_read_tables_of_several_part_files(spark, sf_small, scratch_dir):
    from contactflow.jobs import streams as jobs

    for name in ("landing_files", "contact_list"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    for job in (jobs.streaming_contact_ingest, jobs.streaming_integrity_issues, jobs.streaming_reload_dedupe, jobs.streaming_file_load_monitor):
        assert _same(job(spark, scratch_dir), job(spark, sf_small))
