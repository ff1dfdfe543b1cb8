"""File lookups agree with the plain lookups over the same keys."""

import os

from pyspark.sql import functions as F

from regspan.functions.columns import month_class
from regspan.operators import lookup as lk
from regspan.plans import jobs
from regspan.sources import keyfiles, tables


def test_key_file_lookup_matches_plain_lookups(spark, data_dir):
    path = os.path.join(data_dir, "sf0.01")
    ws = jobs.workspace(spark, path)
    files = tables.key_files(spark, path)
    got = jobs.key_file_lookup(spark, path).collect()
    detected = {r["file_id"]: r["status"] for r in keyfiles.detect_key_column(files).collect()}
    status, month = month_class("as_of")
    klass = {r["file_id"]: (r["s"], r["m"]) for r in files.select("file_id", status.alias("s"),
                                                                  month.alias("m")).collect()}
    keys = keyfiles.key_csv_scan(files)
    for fid, (s, m) in klass.items():
        rows = [r for r in got if r["file_id"] == fid]
        if s == "invalid":
            assert [(r["cnpj"], r["status"]) for r in rows] == [(None, "bad_as_of")]
            continue
        if detected[fid] == "bad_column":
            assert [(r["cnpj"], r["status"]) for r in rows] == [(None, "bad_column")]
            continue
        k = keys.where(F.col("file_id") == fid).select("cnpj")
        want = (lk.lookup_current(k, ws.store.read_open()) if s == "current"
                else lk.lookup_as_of(k, ws.intervals, m))
        assert sorted((r["cnpj"], tuple(r["cnaes"])) for r in rows) == sorted(
            (r["cnpj"], tuple(r["cnaes"])) for r in want.collect())
        assert all(r["status"] == "ok" and r["as_of"] == m for r in rows)


def test_codes_as_of_each_rows_own_month(spark):
    intervals = spark.createDataFrame(
        [("A", "2", "2023-01", "2023-03"), ("A", "1", "2023-02", None), ("A", "2", "2023-05", None), ("B", "9", "2023-01", "2023-01")],
        "cnpj string, cnae string, valid_from_month string, valid_to_month string")
    asked = [("A", "2022-12", []), ("A", "2023-01", ["2"]), ("A", "2023-02", ["1", "2"]), ("A", "2023-02", ["1", "2"]),
             ("A", "2023-04", ["1"]), ("A", "2030-01", ["1", "2"]), ("B", "2023-02", []), ("C", "2023-02", []),
             (None, "2023-02", []), ("A", None, [])]
    rows = spark.createDataFrame([(i, c, m) for i, (c, m, _) in enumerate(asked)], "n long, cnpj string, month string")
    got = {r["n"]: r["cnaes"] for r in lk.join_codes_as_of(rows, intervals).collect()}
    assert got == {i: codes for i, (_, _, codes) in enumerate(asked)}
