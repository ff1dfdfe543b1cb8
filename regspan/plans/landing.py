"""The unattended load: keep the history in step with a folder of dumps that fills over time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regspan.functions.columns import is_valid_month
from regspan.operators.snapshots import build_snapshots
from regspan.plans import history as hx
from regspan.plans.replay import rebuild_from
from regspan.plans.store import SNAPSHOT_SCHEMA, ReaderPointer, Store, new_build_id
from regspan.sources.catalog import DATA_MEMBER_PATTERN, Calendar, shard_listing
from regspan.sources.landing import landed_files, with_members
from regspan.sources.registry import archive_records

FILE = ["path", "size_bytes", "landed_at"]
SYNC_SCHEMA = "month string, action string, new_archives long, pairs long, intervals long"


def loaded_archives(store: Store | None) -> DataFrame | None:
    """The archives behind a store's snapshots; None if it has none."""
    paths = [r["path"] for r in store.log_rows() if r["kind"] == "archives"] if store else []
    return store.spark.read.parquet(*paths).select(*FILE) if paths else None


def sync_landing_folder(spark: SparkSession, base: str, landing: str, until: datetime | None = None) -> DataFrame:
    """Load what has landed in ``landing`` since the last run, and move readers to the result.

    One row per month that gained archives: month, action (``new`` or ``revised``), new_archives, pairs in its snapshot, and
    intervals in the whole history. Nothing new gives no rows and changes nothing.

    Only new archives are read; their pairs join those of the month's stored snapshot. New months are added to the
    history, and pairs that late archives add to earlier months are spliced into it. If an archive was replaced, its
    month is read again from all of its archives; then, or if a whole month arrives late, the history is built anew
    from the first changed month on. Each run fills a new store under ``base`` that shares what stays the same, and
    readers follow the pointer there once all is written. Files that landed after ``until`` and archives that can't
    be read (they may still be arriving) are left for a later run.
    """
    pointer = ReaderPointer(spark, base)
    root = pointer.current()
    old = Store(spark, root) if root else None
    known = loaded_archives(old)
    files = shard_listing(landed_files(spark, landing)).where(is_valid_month("month_dir"))
    if until is not None:
        files = files.where(F.col("landed_at") <= F.lit(until).cast("timestamp"))
    fresh = files if known is None else files.join(known, FILE, "left_anti")
    new = Store(spark, f"{base.rstrip('/')}/sync-{new_build_id()}")
    listing = new.path("archives", "new")
    readable = with_members(fresh, landing)
    readable.where(F.exists("members", lambda m: m.rlike(DATA_MEMBER_PATTERN))).write.parquet(listing)  # each archive is opened once
    arrived = spark.read.schema(readable.schema).parquet(listing)
    gained = {r["month_dir"]: r["count"] for r in arrived.groupBy("month_dir").count().collect()}  # one row a month
    if not gained:
        return spark.createDataFrame([], SYNC_SCHEMA)
    changed = sorted(gained)
    stored = old.snapshot_entries() if old else {}
    replaced = set() if known is None else {
        r["month_dir"] for r in arrived.join(known.select("path"), "path", "left_semi").select("month_dir").distinct().collect()}
    if replaced:
        rest = files.where(F.col("month_dir").isin(sorted(replaced))).join(arrived.select("path"), "path", "left_anti")
        arrived = arrived.unionByName(with_members(rest, landing))

    calendar = Calendar(tuple(sorted({*stored, *changed})))
    pairs_path = new.path("archives", "pairs")
    build_snapshots(archive_records(spark, landing, arrived, changed), Calendar(tuple(changed))).write.parquet(pairs_path)
    pairs = spark.read.schema(SNAPSHOT_SCHEMA).parquet(pairs_path)

    def of(months: list[str]) -> DataFrame:
        return pairs.where(F.col("month").isin(months))

    state = old.state() if old else None
    late = [m for m in changed if state and m <= state.month]
    later = [m for m in changed if m not in late]
    if state and not replaced and all(m in stored for m in late):
        new.continue_from(old, stored)
        new.publish(state.month, state.open_path, list(state.history), state.note)
        if late:
            hx.scd_splice(new, calendar, of(late))
        if later:
            new.write_snapshots(of(later), later)
            hx.scd_advance(new, calendar, later)
    else:
        if grown := [m for m in changed if m in stored and m not in replaced]:
            pairs = pairs.unionByName(old.read_snapshots(grown)).distinct()
        if old:
            new.continue_from(old, [m for m in stored if m not in gained])
        new.write_snapshots(pairs, changed)
        if late:
            rebuild_from(new, old, calendar, changed[0])
        else:
            hx.scd_backfill(new, new.read_snapshots(list(calendar.months)), calendar)
    new.append_log("archives", None, listing)
    pointer.switch(new.root)
    sizes, intervals = new.snapshot_sizes(), new.read_intervals().count()
    return spark.createDataFrame([(m, "revised" if m in stored else "new", gained[m], sizes[m], intervals) for m in changed], SYNC_SCHEMA)
