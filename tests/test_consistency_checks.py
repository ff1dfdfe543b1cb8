"""The consistency checks find the faults that they are for."""

import os

from compare import diff
from regspan.operators.intervals import backfill, interval_integrity_check
from regspan.operators.quality import as_of_equals_snapshot_check, compare_intervals
from regspan.operators.snapshots import build_snapshots
from regspan.plans import jobs
from regspan.plans.jobs_sql import JOB_SQL
from regspan.sources.catalog import Calendar
from synthetic import HISTORY, tables

MONTHS = Calendar(("2020-01", "2020-02", "2020-03", "2020-05"))


def history(spark, rows):
    return spark.createDataFrame(rows, "cnpj string, cnae string, valid_from_month string, valid_to_month string")


def test_integrity_check_names_each_fault(spark):
    broken = history(spark, [
        ("good", "1", "2020-01", "2020-01"), ("good", "1", "2020-03", None),
        ("overlap", "1", "2020-01", "2020-03"), ("overlap", "1", "2020-03", None),
        ("inverted", "1", "2020-03", "2020-01"),
        ("two_open", "1", "2020-01", None), ("two_open", "1", "2020-05", None),
        ("bad_month", "1", "2020-01", "2020-04"),
    ])
    found = {(r["cnpj"], r["kind"]) for r in interval_integrity_check(spark, broken, MONTHS).collect()}
    assert found == {("overlap", "overlap"), ("inverted", "inverted"), ("two_open", "two_open"),
                     ("two_open", "overlap"), ("bad_month", "bad_month")}


def test_wrong_history_is_found(spark):
    records, files = tables(spark, HISTORY)
    cal = Calendar.from_files(files)
    snapshots = build_snapshots(records, cal)
    right = backfill(spark, snapshots, cal)
    wrong = right.where("cnae <> '3333333'").unionByName(history(spark, [("x", "1", "2020-02", "2020-02")]))
    months = {r["month"]: r for r in as_of_equals_snapshot_check(spark, wrong, snapshots, cal).collect()}
    assert not months["2020-02"]["ok"] and not months["2020-04"]["ok"] and months["2020-06"]["ok"]
    assert all(r["ok"] for r in as_of_equals_snapshot_check(spark, right, snapshots, cal).collect())


def test_interval_sets_are_compared_with_their_repeats(spark):
    a = [("a", "1", "2020-01", None), ("b", "1", "2020-01", "2020-02")]
    assert tuple(compare_intervals(history(spark, a), history(spark, a)).first()) == (2, 2, 0, 0, True)
    assert tuple(compare_intervals(history(spark, [*a, a[0]]), history(spark, a[:1])).first()) == (3, 1, 2, 0, False)


def test_late_rebuild_equals_the_whole_history(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    assert diff(jobs.late_month_rebuild(spark, folder), folder, JOB_SQL["late_month_rebuild"]) is None
