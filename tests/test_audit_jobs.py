"""Record traces, export read-back, merged contacts and strict loads on stored tables."""

import os

import pytest
from pyspark.sql import functions as F

from contactflow.jobs import loads, staging, stored
from contactflow.operators.stored import merge_repeated_contacts
from contactflow.session import job_dir
from contactflow.sources.report_files import escape_line, line_fields, unescape_line
from contactflow.sources.tables import current_table, read_table, replace_tables


def _read_fields(line):
    """Fields of a line read character by character, and whether the last stays open."""
    fields, i = [], 0
    while True:
        text, closed = "", True
        if line[i : i + 1] == '"':
            i, closed = i + 1, False
            while i < len(line) and not closed:
                if line[i : i + 2] == '""':
                    text, i = text + '"', i + 2
                elif line[i] == '"' and line[i + 1 : i + 2] in ("", ","):
                    i, closed = i + 1, True
                else:
                    text, i = text + line[i], i + 1
        else:
            end = line.find(",", i)
            end = len(line) if end < 0 else end
            text, i = line[i:end], end
        fields.append(text)
        if i >= len(line):
            return fields, not closed
        i += 1


def test_lines_read_back_as_a_character_reader_does(spark):
    # Lines made up for the test, most of them malformed.
    lines = ['"a","b"', '""', '"",""', "", ",", 'a"b,c', '"a"b","c', '"a""","b"', '"say "hi""', '"a","', '"a,b\\t\n\t\\\\n","\0"', '"""', '"x"",y"', '"a"",","b"']
    df = spark.createDataFrame([(t,) for t in lines], "line string")
    fields, left_open = line_fields(F.col("line"))
    back = unescape_line(escape_line(F.col("line")))
    for row in df.select("line", fields.alias("fields"), left_open.alias("open"), back.alias("back")).collect():
        assert (row.fields, row.open) == _read_fields(row.line), row.line
        assert row.back == row.line


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_export_readback_lists_lines_that_changed(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    tables = [read_table(spark, folder, t) for t in ("db_contact", "db_address", "db_phone")]
    values = F.array(*[F.coalesce(c, F.lit("")) for c in stored.reports.export_fields()])
    rows = stored.reports.export_rows(*tables).select("id", "address_id", values, stored.reports.export_line_column())
    expected = []
    for contact, address, exported, line in rows.collect():
        fields, left_open = _read_fields(line)
        if left_open or fields != exported:
            expected.append((contact, address, len(fields)))
    got = [tuple(r) for r in stored.export_readback_check(spark, folder).collect()]
    order = lambda r: tuple((v is None, v or 0) for v in r)
    assert expected and sorted(got, key=order) == sorted(expected, key=order)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_trace_agrees_with_audit_and_refresh(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    trace = loads.delivered_record_trace(spark, folder).collect()
    counts = {}
    for r in trace:
        counts[r.file_name, r.received_at] = counts.get((r.file_name, r.received_at), 0) + 1
    audit = {(r.file_name, r.received_at): r.records for r in loads.load_audit_counts(spark, folder).collect() if r.records}
    assert counts == audit
    report = loads.contact_refresh_run(spark, folder).where("report = 'contacts'").collect()
    exported = [r for r in trace if r.outcome == "exported"]
    assert {r.rpt_fld for r in exported} == {r.rpt_fld for r in report if r.rpt_fld.startswith('"')}
    assert all((r.rpt_fld is None) == (r.outcome != "exported") for r in trace)
    ids = sorted(r.contact_id for r in trace if r.contact_id is not None)
    assert ids == list(range(1, len(ids) + 1))


def test_merging_again_changes_nothing(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    merged, changes = merge_repeated_contacts(*[read_table(spark, folder, t) for t in ("db_contact", "db_address", "db_phone")])
    assert not changes.isEmpty()
    _, again = merge_repeated_contacts(merged["contact"], merged["address"], merged["phone"])
    assert again.isEmpty()


def test_tables_are_replaced_together_or_not_at_all(spark, scratch_dir):
    one = spark.range(1)
    replace_tables({"a": one, "b": one}, scratch_dir)
    with pytest.raises(Exception, match="broken"):
        replace_tables({"a": spark.range(5), "b": one.select(F.raise_error(F.lit("broken")).cast("long").alias("id"))}, scratch_dir)
    assert current_table(spark, scratch_dir, "a").count() == 1


def test_refused_load_keeps_the_earlier_staging(spark, data_dir, scratch_dir):
    raw = read_table(spark, os.path.join(data_dir, "sf0.001"), "contact_list")
    refused = staging.strict_stage_load(spark, os.path.join(data_dir, "sf0.001"))
    wrong = refused.select("file_name", "line_no").distinct()
    raw.join(wrong, ["file_name", "line_no"], "left_anti").write.parquet(f"{scratch_dir}/contact_list.parquet")
    assert staging.strict_stage_load(spark, scratch_dir).isEmpty()
    path = f"{job_dir(spark, 'strict_stage_load')}/staging"
    loaded = current_table(spark, path).count()
    assert loaded == read_table(spark, scratch_dir, "contact_list").count()
    assert not staging.strict_stage_load(spark, os.path.join(data_dir, "sf0.001")).isEmpty()
    assert current_table(spark, path).count() == loaded
