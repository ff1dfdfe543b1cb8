"""Streams resume from saved progress without losing or repeating output, and readers
stay pinned to a published month during a load."""

import os
import tempfile
from regspan.operators.snapshots import build_snapshots, build_sorted_snapshots
from regspan.plans import jobs
from regspan.sources.catalog import Calendar
from synthetic import HISTORY, tables


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_streams_read_tables_of_one_or_many_files(spark):
    records, files = tables(spark, HISTORY)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files.write.parquet(f"{folder}/shard_files.parquet")
    records.repartition(3).write.parquet(f"{folder}/registry_rows.parquet")
    expect = rows(build_snapshots(records, Calendar.from_files(files)))
    assert rows(jobs.stream_snapshot_ingest(spark, folder)) == expect
    single = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files.write.parquet(f"{single}/shard_files.parquet")
    records.toPandas().to_parquet(f"{single}/registry_rows.parquet")
    assert rows(jobs.stream_snapshot_ingest(spark, single)) == expect


def test_reader_pinning(spark, data_dir):
    out = {r["phase"]: r for r in jobs.reader_month_pinning(spark, os.path.join(data_dir, "sf0.001")).collect()}
    cal = jobs.workspace(spark, os.path.join(data_dir, "sf0.001")).calendar
    assert out["before"]["reader_month"] == cal.prev(cal.last)
    assert out["during"]["reader_month"] == cal.prev(cal.last)
    assert out["during"]["keys_with_codes"] == out["before"]["keys_with_codes"]
    assert out["after"]["reader_month"] == cal.last


def test_sorted_snapshots_shuffle_records_before_codes_are_split(spark):
    records, files = tables(spark, HISTORY)
    cal = Calendar.from_files(files)
    got = build_sorted_snapshots(records.unionByName(records), cal)
    plan = got._jdf.queryExecution().executedPlan().toString()  # the root comes first, the scan last
    assert plan.count("Exchange") == 1
    assert plan.index("Generate") < plan.index("Exchange rangepartitioning")
    assert rows(got) == rows(build_snapshots(records, cal))
