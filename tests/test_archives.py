"""Snapshots built from landed archives equal those built from the same records."""

import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from regspan.operators.intervals import backfill
from regspan.operators.snapshots import build_snapshots
from regspan.plans.history import load_archives
from regspan.plans.store import ReaderPointer
from regspan.sources.catalog import Calendar
from regspan.sources.registry import archive_records
from regspan.sources.tables import REGISTRY_COLUMNS
from synthetic import HISTORY, tables


def land(records) -> str:
    """A new folder with one archive per shard."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for shard, rows in records.toPandas().groupby("shard"):
        os.makedirs(os.path.dirname(f"{root}/{shard}"), exist_ok=True)
        with zipfile.ZipFile(f"{root}/{shard}", "w") as z:
            z.writestr("DATA.ESTABELE", rows[list(REGISTRY_COLUMNS)].to_csv(sep=";", header=False, index=False))
    return root


def test_archives_to_snapshots(spark):
    records, files = tables(spark, HISTORY)
    # A made-up trade name that is longer than Python's usual limit for a field.
    records = records.withColumn("nome_fantasia", F.repeat(F.lit("x"), 140_000))
    cal = Calendar.from_files(files)
    landed = archive_records(spark, land(records), files, list(cal.months))
    assert landed.select(F.max(F.length("nome_fantasia"))).first()[0] == 140_000
    assert sorted(build_snapshots(landed, cal).collect()) == sorted(build_snapshots(records, cal).collect())


def test_load_moves_readers_only_when_complete(spark):
    records, files = tables(spark, HISTORY)
    cal = Calendar.from_files(files)
    landing, base = land(records), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    want = {tuple(r) for r in backfill(spark, build_snapshots(records, cal), cal).collect()}
    assert {tuple(r) for r in load_archives(spark, base, landing, files).collect()} == want
    seen = ReaderPointer(spark, base).current()
    lost = files.first()["path"]
    with pytest.raises(Exception, match=lost):
        load_archives(spark, base, land(records.where(F.col("shard") != lost)), files)
    assert ReaderPointer(spark, base).current() == seen
    assert {tuple(r) for r in load_archives(spark, base, landing, files).collect()} == want
