"""The report of stored builds against what readers and recovery use."""

import collections

from regspan.plans import history as hx
from regspan.plans.builds import build_report, unpublished_files
from regspan.plans.store import Store, new_store_root
from regspan.sources.catalog import Calendar
from synthetic import HISTORY, tables


def test_report_of_builds(spark):
    records, files = tables(spark, HISTORY)
    cal = Calendar.from_files(files)
    store = Store(spark, new_store_root(spark, "t-builds"))
    for month in cal.months[:3]:
        hx.monthly_load(store, records, files, cal, month)
    assert unpublished_files(store).count() == 0

    def stop():
        raise InterruptedError

    try:
        hx.build_snapshot(store, records, files, cal, cal.months[3])
        hx.scd_update(store, records, files, cal, cal.months[3], cal.months[2], before_publish=stop)
    except InterruptedError:
        pass
    left = {r["path"].split(store.root.split(":")[-1])[1].split("/")[1] for r in unpublished_files(store).collect()}
    assert left == {"open"}  # no pair ends in that month
    hx.scd_update(store, records, files, cal, cal.months[3], cal.months[2])
    sizes = {m: store.read_snapshot(m).count() for m in cal.months[:4]}
    ended = collections.Counter(r["valid_to_month"] for r in store.read_history().collect())
    rows = build_report(store).collect()
    assert all(r["bytes"] > 0 for r in rows)
    assert sorted((r["kind"], r["month"], r["rows"], r["needed_by"]) for r in rows) == sorted(
        [("snapshot", m, n, "recovery") for m, n in sizes.items()]
        + [("open", m, n, "readers" if m == cal.months[3] else "none") for m, n in sizes.items()]
        + [("closed", m, n, "readers") for m, n in ended.items()])
