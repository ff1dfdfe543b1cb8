"""Listing a landing folder, and loading from it again and again while it fills."""

import datetime
import os
import tempfile
import zipfile

from pyspark.sql import functions as F

from regspan.operators.intervals import backfill
from regspan.operators.snapshots import build_snapshots
from regspan.plans.history import load_archives
from regspan.plans.landing import sync_landing_folder
from regspan.plans.store import ReaderPointer, Store
from regspan.sources.catalog import Calendar
from synthetic import HISTORY, A, B, C, tables
from test_archives import land

DAY = datetime.datetime(2020, 1, 1, tzinfo=datetime.timezone.utc)


def touch(path, day):
    os.utime(path, (DAY.timestamp() + 86_400 * day,) * 2)


def history(spark, records):
    cal = Calendar(tuple(sorted(r[0] for r in records.select("month").distinct().collect())))
    return sorted((tuple(r) for r in backfill(spark, build_snapshots(records, cal), cal).collect()), key=str)


def test_sync_follows_a_folder_that_fills(spark):
    records, _ = tables(spark, HISTORY)
    late, _ = tables(spark, {"2020-02": [(C, "5555555", None), (A, "1111111", None)], "2020-03": [(A, "1111111", None)]})
    late = late.withColumn("shard", F.replace("shard", F.lit("tos0"), F.lit("tos7")))
    landing, base = land(records.unionByName(late)), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lands = {"2020-01/Estabelecimentos0.zip": 9, "2020-02/Estabelecimentos0.zip": 19, "2020-03/Estabelecimentos0.zip": 29,
             "2020-02/Estabelecimentos7.zip": 39, "2020-05/Estabelecimentos0.zip": 39, "2020-06/Estabelecimentos0.zip": 49,
             "2020-03/Estabelecimentos7.zip": 49}
    for name, day in lands.items():
        touch(f"{landing}/{name}", day)
    with open(f"{landing}/2020-01/Estabelecimentos5.zip", "wb") as f:
        f.write(b"still arriving")
    everything = records.unionByName(late)
    seen, actions = set(), {}
    for day in (5, 20, 30, 40, 45, 50):
        told = sync_landing_folder(spark, base, landing, DAY + datetime.timedelta(days=day)).collect()
        now = {name for name, d in lands.items() if d <= day}
        assert {r["month"]: r["new_archives"] for r in told} == {
            m: sum(n.startswith(m) for n in now - seen) for m in {n[:7] for n in now - seen}}
        if now:
            expected = history(spark, everything.where(F.col("shard").isin(list(now))))
            store = Store(spark, ReaderPointer(spark, base).current())
            assert sorted((tuple(r) for r in store.read_intervals().collect()), key=str) == expected
            assert {r["intervals"] for r in told} <= {len(expected)}
        actions |= {(day, r["month"]): (r["action"], r["pairs"]) for r in told}
        seen = now
    assert actions[40, "2020-02"] == ("revised", 5) and actions[40, "2020-05"] == ("new", 4)
    assert not [k for k in actions if k[0] in (5, 45)]

    # An archive that is replaced takes back what it said before.
    changed, _ = tables(spark, {"2020-06": [(B, "3333333", None)]})
    with open(f"{land(changed)}/2020-06/Estabelecimentos0.zip", "rb") as new, open(f"{landing}/2020-06/Estabelecimentos0.zip", "wb") as old:
        old.write(new.read())
    touch(f"{landing}/2020-06/Estabelecimentos0.zip", 55)
    assert [tuple(r)[:4] for r in sync_landing_folder(spark, base, landing, DAY + datetime.timedelta(days=60)).collect()] == [("2020-06", "revised", 1, 1)]
    expected = history(spark, everything.where("month <> '2020-06'").unionByName(changed))
    store = Store(spark, ReaderPointer(spark, base).current())
    assert sorted((tuple(r) for r in store.read_intervals().collect()), key=str) == expected


def test_load_from_a_folder_alone(spark):
    records, _ = tables(spark, HISTORY)
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert sorted((tuple(r) for r in load_archives(spark, base, land(records)).collect()), key=str) == history(spark, records)
