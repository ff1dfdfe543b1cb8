"""Jobs that build and maintain the validity history in a store.

Each job checks its preconditions first, writes new build directories, reconciles the
result and only then appends the commit that publishes it, so a failed or stopped job
leaves readers on the previous state and can simply be run again.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from regspan.functions.columns import check_month
from regspan.operators.intervals import INTERVAL_SCHEMA, PAIR, backfill
from regspan.operators.presence import combine, interval_bits, months_held, runs_of_months
from regspan.operators.snapshots import build_snapshots, build_sorted_snapshots
from regspan.plans.store import REPORT_SCHEMA, ReaderPointer, State, Store, StoreError, new_build_id
from regspan.sources.catalog import Calendar, zip_member_select
from regspan.sources.landing import list_landing_folder
from regspan.sources.registry import archive_records


# -- snapshots -------------------------------------------------------------------------

def unreadable_shards(files: DataFrame, months: list[str]) -> list[Row]:
    """The shards of ``months`` that cannot be read (unreadable archive, no data member), and why."""
    return (
        zip_member_select(files)
        .where(F.col("month_dir").isin(months) & (F.col("status") != "ok"))
        .select("month_dir", "path", "status")
        .orderBy("path")
        .collect()
    )


def check_loadable(files: DataFrame, calendar: Calendar, month: str) -> None:
    """Fail naming ``month`` if it is not a loaded month, or naming a shard that cannot be read."""
    if month not in calendar.months:
        raise StoreError(f"month {month} is not a loaded month")
    if bad := unreadable_shards(files, [month]):
        raise StoreError(f"month {month} has unreadable shards: " +
                         ", ".join(f"{r['path']} ({r['status']})" for r in bad))


def build_snapshot(store: Store, records: DataFrame, files: DataFrame, calendar: Calendar,
                   month: str) -> DataFrame:
    """Build month ``month``'s snapshot from all its shards and store it as a new build."""
    check_loadable(files, calendar, month)
    pairs = build_snapshots(records.where(F.col("month") == month), Calendar((month,)))
    store.write_snapshot(month, pairs)
    return store.read_snapshot(month)


def build_all_snapshots(store: Store, records: DataFrame, calendar: Calendar, read_once: bool = False) -> DataFrame:
    """Build every loaded month's snapshot in one job, one partition per month.

    ``read_once`` is for records that are slow to read; it shuffles more.
    """
    build = build_snapshots if read_once else build_sorted_snapshots
    store.write_snapshots(build(records, calendar), list(calendar.months), in_order=not read_once)
    return store.read_snapshots(list(calendar.months))


def ensure_snapshot(store: Store, records: DataFrame, files: DataFrame, calendar: Calendar,
                    month: str) -> DataFrame:
    if store.snapshot_path(month) is None:
        return build_snapshot(store, records, files, calendar, month)
    return store.read_snapshot(month)


# -- reconciliation --------------------------------------------------------------------

def reconcile(open_table: DataFrame, snapshot: DataFrame, month: str) -> DataFrame:
    """One report row comparing open pairs with a snapshot: counts and key sets."""
    o = open_table.groupBy(*PAIR).agg(F.count(F.lit(1)).alias("n_open"))
    s = snapshot.select(*PAIR).distinct().withColumn("in_snap", F.lit(1))
    j = o.join(s, PAIR, "full_outer")
    r = j.agg(
        F.coalesce(F.sum("n_open"), F.lit(0)).cast("bigint").alias("open_rows"),
        F.count("in_snap").cast("bigint").alias("snapshot_rows"),
        F.count_if(F.col("in_snap").isNull()).cast("bigint").alias("only_open"),
        F.count_if(F.col("n_open").isNull()).cast("bigint").alias("only_snapshot"),
        F.count_if(F.col("n_open") > 1).cast("bigint").alias("duplicate_open"),
    )
    ok = (
        (F.col("only_open") == 0) & (F.col("only_snapshot") == 0)
        & (F.col("duplicate_open") == 0) & (F.col("open_rows") == F.col("snapshot_rows"))
    )
    return r.select(F.lit(month).alias("month"), "*").withColumn("ok", ok)


def same_pairs(open_table: DataFrame, snapshot: DataFrame) -> int | None:
    """The number of pairs if both tables hold the same ones equally often, else None.

    Compares counts and two sums of 64-bit hashes, so both tables are only scanned: no pair is shuffled.
    """
    sides = open_table.select(F.lit(0).alias("side"), *PAIR).unionByName(snapshot.select(F.lit(1).alias("side"), *PAIR))
    sums = [F.sum(F.xxhash64(*columns).cast("decimal(38,0)")) for columns in (PAIR, PAIR[::-1])]
    found = {side: rest for side, *rest in sides.groupBy("side").agg(F.count("*"), *sums).collect()}
    return found.get(0, [0])[0] if found.get(0) == found.get(1) else None


def reconcile_or_fail(store: Store, open_table: DataFrame, snapshot: DataFrame, month: str) -> DataFrame:
    """Write the report; raise before anything is published when it is not ok.

    ``snapshot`` holds each pair once. Only tables that differ are joined, to count how.
    """
    same = same_pairs(open_table, snapshot)
    row = (reconcile(open_table, snapshot, month).collect()[0] if same is None
           else Row(month=month, open_rows=same, snapshot_rows=same, only_open=0, only_snapshot=0, duplicate_open=0, ok=True))
    result = store.spark.createDataFrame([tuple(row)], REPORT_SCHEMA)
    store.write_report(result)
    if not row["ok"]:
        raise StoreError(f"reconciliation of {month} failed: {row.asDict()}")
    return result


def scd_reconcile(store: Store, state: State | None = None) -> DataFrame:
    """Check the published open table against the snapshot of its month."""
    st = state or store.state()
    if st is None:
        raise StoreError("store is empty")
    return reconcile_or_fail(store, store.read_open(st), store.read_snapshot(st.month), st.month)


# -- bootstrap, update, backfill ---------------------------------------------------------

def scd_bootstrap(store: Store, records: DataFrame, files: DataFrame, calendar: Calendar,
                  month: str) -> DataFrame:
    """Open every pair of ``month``'s snapshot and start an empty closed history."""
    month = check_month(month)
    if store.state() is not None:
        raise StoreError(f"store {store.root} is not empty; refusing to bootstrap")
    snap = ensure_snapshot(store, records, files, calendar, month)
    rows = snap.select(*PAIR, F.lit(month).alias("valid_from_month"),
                       F.lit(None).cast("string").alias("valid_to_month"))
    open_path = store.write_open(month, rows)
    hist_path = store.write_history(store.spark.createDataFrame([], INTERVAL_SCHEMA))
    written = store.read_open(State(0, month, open_path, (), None))
    reconcile_or_fail(store, written, snap, month)
    store.publish(month, open_path, [hist_path], "bootstrap")
    return store.read_intervals()


BUILT_FROM = "backfill from "


def previous_applied(store: Store, calendar: Calendar) -> str | None:
    """The loaded month before the published one; None if the store's history starts with it."""
    states = store.states()
    if not states:
        return None
    begun = states[0].note or ""
    first = begun.removeprefix(BUILT_FROM).split(",")[0] if begun.startswith(BUILT_FROM) else states[0].month
    return calendar.prev(states[-1].month) if states[-1].month > first else None


def scd_update(store: Store, records: DataFrame, files: DataFrame, calendar: Calendar,
               month: str, prev_month: str | None, before_publish=None) -> str:
    """Apply month ``month`` after ``prev_month``; returns applied or noop, else raises.

    Open pairs that the new snapshot lacks are closed; all pairs of the snapshot are open, those carried over with their start.
    Each of both joins goes straight to its table. Keeping one join for both took longer, as a kept table has many small parts.
    """
    month = check_month(month)
    st = store.state()
    if st is None:
        raise StoreError("store is empty; bootstrap first")
    if month == st.month:
        if prev_month == previous_applied(store, calendar):
            return "noop"
        raise StoreError(f"{month} is already applied, but prev_month {prev_month!r} is wrong")
    if prev_month != st.month:
        raise StoreError(f"prev_month {prev_month!r} is not the last applied month {st.month}")
    expected = calendar.next_after(st.month)
    if month != expected:
        raise StoreError(f"{month} is not the next loaded month after {st.month} ({expected})")
    snap = ensure_snapshot(store, records, files, calendar, month)
    held, now = store.read_open(st).select(*PAIR, "valid_from_month"), snap.select(*PAIR)
    hist_path = store.write_history(held.join(now.hint("merge"), PAIR, "left_anti").withColumn("valid_to_month", F.lit(st.month)))
    open_path = store.write_open(month, now.join(held.hint("merge"), PAIR, "left").select(
        *PAIR, F.coalesce("valid_from_month", F.lit(month)).alias("valid_from_month"), F.lit(None).cast("string").alias("valid_to_month")))
    written = store.read_open(State(0, month, open_path, (), None))
    reconcile_or_fail(store, written, snap, month)
    if before_publish is not None:
        before_publish()
    store.publish(month, open_path, store.compact_history([*st.history, hist_path]), "update")
    return "applied"


def scd_advance(store: Store, calendar: Calendar, months: list[str]) -> None:
    """Apply several consecutive loaded months at once, with snapshots already stored.

    The open table counts as the last applied month of a one-pass backfill over it and the new
    months; runs starting at that month take their start from the open table. One history build and
    one open table are written, reconciled against the last new month, and published
    in one commit, so readers move from the old month straight to the new one. A single month is a plain update.
    """
    st = store.state()
    if st is None:
        raise StoreError("store is empty; bootstrap first")
    expected, m = [], st.month
    for _ in months:
        m = calendar.next_after(m)
        expected.append(m)
    if list(months) != expected:
        raise StoreError(f"{months} are not the loaded months after {st.month}")
    if len(months) == 1:
        scd_update(store, None, None, calendar, months[0], st.month)
        return
    tail = Calendar((st.month, *months))
    held = store.read_open(st).select(F.lit(st.month).alias("month"), *PAIR, F.col("valid_from_month").alias("begun"))
    snaps = held.unionByName(store.read_snapshots(list(months)), allowMissingColumns=True)
    redone = runs_of_months(combine(months_held(store.spark, snaps, tail, "begun"), tail, "begun"), tail, "begun").select(
        *PAIR,
        F.when(F.col("valid_from_month") == F.lit(st.month), F.col("begun"))
        .otherwise(F.col("valid_from_month")).alias("valid_from_month"),
        "valid_to_month",
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        hist_path = store.write_history(redone.where(F.col("valid_to_month").isNotNull()))
        open_path = store.write_open(months[-1], redone.where(F.col("valid_to_month").isNull()))
    finally:
        redone.unpersist()
    written = store.read_open(State(0, months[-1], open_path, (), None))
    reconcile_or_fail(store, written, store.read_snapshot(months[-1]), months[-1])
    store.publish(months[-1], open_path, store.compact_history([*st.history, hist_path]), f"advance {len(months)}")


def scd_splice(store: Store, calendar: Calendar, late: DataFrame) -> None:
    """Work pairs that late shards add to applied months into the history.

    ``late`` has month, cnpj and cnae. Only pairs that a month's snapshot lacked are touched: their months are put together from
    their present intervals and the added months, and they get new intervals. Closed intervals of all other pairs stay where
    they are; of the open table, the other rows are copied. The snapshots and the history change in one commit.
    """
    st = store.state()
    if st is None:
        raise StoreError("store is empty; bootstrap first")
    calendar = calendar.upto(st.month)
    path = store.path("late", f"build={new_build_id()}")
    months = [r["month"] for r in late.select("month").distinct().collect() if r["month"] in calendar.months]
    known = store.read_snapshots(months)
    late.where(F.col("month").isin(months)).select("month", *PAIR).distinct().join(known, ["month", *PAIR], "left_anti").write.parquet(path)
    added = store.spark.read.schema(known.schema).parquet(path)
    changed = sorted(r["month"] for r in added.select("month").distinct().collect())
    if not changed:
        store.publish(st.month, st.open_path, list(st.history), "splice of nothing new")
        return
    touched = added.select(*PAIR).distinct()
    bits = interval_bits(store.spark, store.read_intervals(st).join(touched, PAIR, "left_semi"), calendar)
    redone = runs_of_months(combine(bits.unionByName(months_held(store.spark, added, calendar)), calendar), calendar)
    hist_path = store.write_history(redone.where(F.col("valid_to_month").isNotNull()), replaces=touched)
    open_path = store.write_open(st.month, store.read_open(st).join(touched, PAIR, "left_anti").unionByName(
        redone.where(F.col("valid_to_month").isNull())))
    store.write_snapshots(store.read_snapshots(changed).unionByName(added), changed)
    written = store.read_open(State(0, st.month, open_path, (), None))
    reconcile_or_fail(store, written, store.read_snapshot(st.month), st.month)
    store.publish(st.month, open_path, store.compact_history([*st.history, hist_path]), f"splice into {changed[0]} and later")


def scd_backfill(store: Store, snapshots: DataFrame, calendar: Calendar) -> DataFrame:
    """Write the whole history in one pass: open intervals, and closed ones partitioned
    by valid_to_month; reconcile against the last snapshot; publish."""
    if not calendar.months:
        raise StoreError("empty month range")
    if store.state() is not None:
        raise StoreError(f"store {store.root} is not empty")
    intervals = backfill(store.spark, snapshots, calendar).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        hist_path = store.write_history(intervals.where(F.col("valid_to_month").isNotNull()))
        open_path = store.write_open(calendar.last, intervals.where(F.col("valid_to_month").isNull()))
    finally:
        intervals.unpersist()
    last = snapshots.where(F.col("month") == calendar.last)
    written = store.read_open(State(0, calendar.last, open_path, (), None))
    reconcile_or_fail(store, written, last, calendar.last)
    store.publish(calendar.last, open_path, [hist_path], f"{BUILT_FROM}{calendar.first}")
    return store.read_intervals()


def backfill_range(store: Store, snapshots_store: Store, calendar: Calendar, start: str,
                   end: str | None = None) -> DataFrame:
    """The history over loaded months from ``start`` to ``end``, in its own store."""
    start = check_month(start)
    end = check_month(end) if end else None
    cut = calendar.cut(start, end)
    if not cut.months:
        raise StoreError(f"no loaded month between {start} and {end}")
    return scd_backfill(store, snapshots_store.read_snapshots(list(cut.months)), cut)


def load_archives(spark: SparkSession, base: str, landing: str, files: DataFrame | None = None) -> DataFrame:
    """Load all landed archives: one snapshot per loaded month, then the history over them.

    ``files`` lists the archives that must be there; without it, the folder itself is listed.
    Each load fills a new store under ``base``. Readers follow the pointer there, which moves only when the
    load is complete; so a missing or unreadable archive, named in the error, leaves them what they had.
    """
    if files is None:
        files = list_landing_folder(spark, landing).persist(StorageLevel.DISK_ONLY)
    calendar = Calendar.from_files(files)
    store = Store(spark, f"{base.rstrip('/')}/load-{new_build_id()}")
    records = archive_records(spark, landing, files, list(calendar.months))
    intervals = scd_backfill(store, build_all_snapshots(store, records, calendar, read_once=True), calendar)
    ReaderPointer(spark, base).switch(store.root)
    return intervals


# -- recovery ----------------------------------------------------------------------------

def open_table_is_good(store: Store, state: State) -> bool:
    """Read the whole open table; it must hold just the pairs of its month's snapshot."""
    snapshot = store.read_snapshot(state.month)
    try:
        rows = store.read_open(state)
        rows.agg(F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).collect()  # every column is readable
        return reconcile(rows, snapshot, state.month).collect()[0]["ok"]
    except Exception:
        return False


def retained_months(store: Store, upto: str) -> Calendar:
    """The months up to ``upto`` whose snapshots can still be read; lost ones are left out."""
    months = []
    for m in sorted(m for m in store.snapshot_entries() if m <= upto):
        try:
            store.read_snapshot(m)
        except StoreError:
            continue
        months.append(m)
    return Calendar(tuple(months))


def scd_recover(store: Store) -> DataFrame:
    """Rebuild a missing, empty or unreadable open table from retained snapshots.

    The open rows are those of a backfill over the retained snapshots up to the
    applied month, so pairs keep their true start months; with only that month's
    snapshot retained every pair opens at it. A good open table is left unchanged.
    """
    st = store.state()
    if st is None:
        raise StoreError("store is empty")
    retained = retained_months(store, st.month)
    if st.month not in retained.months:
        raise StoreError(f"snapshot of {st.month} is not retained; cannot recover")
    if open_table_is_good(store, st):
        return store.read_open(st)
    snaps = store.read_snapshots(list(retained.months))
    rows = backfill(store.spark, snaps, retained).where(F.col("valid_to_month").isNull())
    open_path = store.write_open(st.month, rows)
    written = store.read_open(State(0, st.month, open_path, (), None))
    reconcile_or_fail(store, written, store.read_snapshot(st.month), st.month)
    store.publish(st.month, open_path, list(st.history), "recover")
    return store.read_open()


# -- the scheduled load ------------------------------------------------------------------

def monthly_load(store: Store, records: DataFrame, files: DataFrame, calendar: Calendar,
                 month: str) -> str:
    """Build ``month``'s snapshot, then bootstrap or update, reconcile and publish.

    Returns ``applied`` or ``noop`` (the month is already the last applied one).
    """
    month = check_month(month)
    st = store.state()
    if st is None:
        if month != calendar.first:
            raise StoreError(f"an empty store starts at {calendar.first}, not {month}")
        build_snapshot(store, records, files, calendar, month)
        scd_bootstrap(store, records, files, calendar, month)
        return "applied"
    if month == st.month:
        return "noop"
    if month != calendar.next_after(st.month):
        raise StoreError(f"{month} is not the next loaded month after {st.month}")
    build_snapshot(store, records, files, calendar, month)
    return scd_update(store, records, files, calendar, month, st.month)


def resume_load(store: Store, records: DataFrame, files: DataFrame, calendar: Calendar,
                end: str | None = None) -> DataFrame:
    """Load every loaded month (up to ``end``) not yet completed, in order.

    The last completed month is the store's published month; later months are loaded
    from their start, earlier ones are skipped. The records are read once for the snapshots of all months to load, up to one
    with an unreadable shard; then each month is merged, reconciled and published by itself.
    """
    st = store.state()
    months = [m for m in calendar.months if (end is None or m <= end) and (st is None or m > st.month)]
    bad = min((r["month_dir"] for r in unreadable_shards(files, months)), default=None)
    if ready := [m for m in months if bad is None or m < bad]:
        build_all_snapshots(store, records, Calendar(tuple(ready)))
    for m in ready:
        if store.state() is None:
            scd_bootstrap(store, records, files, calendar, m)
        else:
            scd_update(store, records, files, calendar, m, store.state().month)
    if bad is not None:
        check_loadable(files, calendar, bad)
    return store.read_intervals()


def updates_from_snapshots(store: Store, calendar: Calendar, snapshots_store: Store) -> None:
    """Bootstrap then update month by month, taking snapshots from another store."""
    store.share_snapshots(snapshots_store, calendar.months)
    first = True
    for m in calendar.months:
        if first:
            scd_bootstrap(store, None, None, calendar, m)
            first = False
        else:
            scd_update(store, None, None, calendar, m, calendar.prev(m))
