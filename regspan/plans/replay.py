"""Load control: replaying load requests, rebuilding after late shards, reader pinning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from regspan.functions.columns import check_month, is_valid_month
from regspan.operators import intervals as iv
from regspan.operators import lookup as lk
from regspan.operators import snapshots as sn
from regspan.plans import history as hx
from regspan.plans.store import ReaderPointer, State, Store, new_store_root
from regspan.sources.catalog import Calendar, shard_listing

REPLAY_SCHEMA = StructType(
    [
        StructField("request_seq", LongType(), False),
        StructField("action", StringType(), True),
        StructField("month", StringType(), True),
        StructField("status", StringType(), False),
        StructField("last_applied", StringType(), True),
    ]
)


def _valid(month: str | None) -> str | None:
    try:
        return check_month(month)
    except ValueError:
        return None


def replay_requests(ws, requests: DataFrame) -> DataFrame:
    """Apply load requests in request_seq order against one main store.

    The request table is a small control log (one row per operator request), so it is
    read on the driver and applied one request at a time; every applied request runs
    as Spark jobs. A refused request leaves the store unchanged.
    """
    cal: Calendar = ws.calendar
    main = Store(ws.spark, new_store_root(ws.spark, "replay-main"))
    main.share_snapshots(ws.store, cal.months)
    out = []
    for r in requests.orderBy("request_seq").collect():
        action, month = r["action"], _valid(r["month"])
        st = main.state()
        status = "refused"
        if action == "bootstrap":
            if st is None and month in cal.months:
                hx.scd_bootstrap(main, None, None, cal, month)
                status = "applied"
        elif action == "update":
            prev = _valid(r["prev_month"]) if r["prev_month"] is not None else None
            malformed = r["prev_month"] is not None and prev is None
            if st is not None and month is not None and not malformed:
                if month == cal.next_after(st.month) and prev == st.month:
                    status = hx.scd_update(main, None, None, cal, month, prev)
                elif month == st.month and prev == hx.previous_applied(main, cal):
                    status = "noop"
        elif action == "backfill":
            end_raw = r["end_month"]
            end = _valid(end_raw) if end_raw not in (None, "") else None
            bad_end = end_raw not in (None, "") and end is None
            if month is not None and not bad_end and cal.cut(month, end).months:
                side = Store(ws.spark, new_store_root(ws.spark, "replay-backfill"))
                hx.backfill_range(side, ws.store, cal, month, end)
                status = "built"
        st = main.state()
        out.append((r["request_seq"], action, r["month"], status, st.month if st else None))
    return ws.spark.createDataFrame(out, REPLAY_SCHEMA)


def known_calendar(files: DataFrame, cutoff) -> Calendar:
    """Loaded months as known at ``cutoff``: valid folders with a shard landed by then."""
    rows = (
        shard_listing(files)
        .where(is_valid_month("month_dir") & (F.col("landed_at") <= F.lit(cutoff).cast("timestamp")))
        .select("month_dir").distinct().collect()
    )
    return Calendar(tuple(sorted(r["month_dir"] for r in rows)))


def store_as_known_at(ws, cutoff) -> Store:
    """A store built in one pass from the snapshots as they were known at ``cutoff``."""
    cal = known_calendar(ws.files, cutoff)
    store = Store(ws.spark, new_store_root(ws.spark, "known-at"))
    snaps = sn.snapshot_as_known_at(ws.records, ws.files, cal, cutoff)
    store.write_snapshots(snaps, list(cal.months))
    hx.scd_backfill(store, store.read_snapshots(list(cal.months)), cal)
    return store


def changed_months(old: Store, new: Store, months: list[str]) -> list[str]:
    """Those of ``months`` whose snapshots differ between two stores, or that the old one lacks."""
    known = [m for m in months if old.snapshot_path(m)]
    diff = (
        old.read_snapshots(known).withColumn("o", F.lit(1))
        .join(new.read_snapshots(known).withColumn("n", F.lit(1)), ["month", "cnpj", "cnae"], "full_outer")
        .where(F.col("o").isNull() | F.col("n").isNull())
        .select("month").distinct().collect()
    )
    return sorted({r["month"] for r in diff} | (set(months) - set(known)))


def late_month_rebuild(ws, cutoff) -> DataFrame:
    """Rebuild history after late shards changed applied months, then switch readers.

    Readers follow a pointer to a store root. The job builds the store as known at
    ``cutoff`` and points readers at it. Only months that got a shard since then are
    extracted again; the new store shares the other snapshots. The history is rebuilt
    from the first month that changed, and only then does the pointer move. Until the
    switch readers keep reading the old store unchanged.
    """
    pointer = ReaderPointer(ws.spark, new_store_root(ws.spark, "readers"))
    old = store_as_known_at(ws, cutoff)
    pointer.switch(old.root)
    landed = shard_listing(ws.files).where(F.col("landed_at") > F.lit(cutoff).cast("timestamp"))
    touched = {r["month_dir"] for r in landed.select("month_dir").distinct().collect()}
    months = [m for m in ws.calendar.months if m in touched or not old.snapshot_path(m)]
    new = Store(ws.spark, new_store_root(ws.spark, "rebuilt"))
    if untouched := [m for m in ws.calendar.months if m not in months]:
        new.share_snapshots(old, untouched)
    if months:
        new.write_snapshots(sn.build_sorted_snapshots(ws.records, Calendar(tuple(months))), months, in_order=True)
    changed = changed_months(old, new, months)
    if not changed:
        return old.read_intervals()
    rebuild_from(new, old, ws.calendar, changed[0])
    pointer.switch(new.root)
    return Store(ws.spark, pointer.current()).read_intervals()


def rebuild_from(new: Store, old: Store, calendar: Calendar, earliest: str) -> None:
    """Rebuild the history in ``new`` from month ``earliest`` on, reusing ``old``.

    With P the loaded month before ``earliest`` (unchanged, like every month before
    it): intervals of ``old`` that closed before P stay as they are; the pairs held in
    P, with their true start months, seed a one-pass backfill over P and every later
    month, whose runs starting at P take the seeded start.
    """
    spark = new.spark
    prev = calendar.prev(earliest)
    if prev is None:
        hx.scd_backfill(new, new.read_snapshots(list(calendar.months)), calendar)
        return
    kept = old.read_history().where(F.col("valid_to_month") < F.lit(prev))
    seed = iv.valid_at(old.read_intervals(), prev).select(
        "cnpj", "cnae", F.col("valid_from_month").alias("seed_from")
    )
    tail = Calendar((prev,) + tuple(m for m in calendar.months if m > prev))
    later = new.read_snapshots([m for m in tail.months if m != prev])
    snaps = seed.select(F.lit(prev).alias("month"), "cnpj", "cnae").unionByName(later)
    redone = iv.backfill(spark, snaps, tail).join(seed, ["cnpj", "cnae"], "left").select(
        "cnpj",
        "cnae",
        F.when(F.col("valid_from_month") == F.lit(prev), F.col("seed_from"))
        .otherwise(F.col("valid_from_month")).alias("valid_from_month"),
        "valid_to_month",
    )
    hist_path = new.write_history(
        kept.unionByName(redone.where(F.col("valid_to_month").isNotNull()))
    )
    open_path = new.write_open(calendar.last, redone.where(F.col("valid_to_month").isNull()))
    written = new.read_open(State(0, calendar.last, open_path, (), None))
    hx.reconcile_or_fail(new, written, new.read_snapshot(calendar.last), calendar.last)
    new.publish(calendar.last, open_path, [hist_path], f"{hx.BUILT_FROM}{calendar.first}, again from {earliest}")


PINNING_SCHEMA = StructType(
    [
        StructField("phase", StringType(), False),
        StructField("reader_month", StringType(), True),
        StructField("keys", LongType(), False),
        StructField("keys_with_codes", LongType(), False),
    ]
)


def reader_month_pinning(ws) -> DataFrame:
    """Show what a reader sees before, during and after publishing the last month.

    The store holds every month but the last; the last month is then applied. A reader
    that runs the current lookup of all requested keys at each phase pins the published
    state: during the load (new builds written, commit not yet appended) it still sees
    the previous month, and after the commit it sees the new one.
    """
    cal = ws.calendar
    last, prev = cal.last, cal.prev(cal.last)
    store = Store(ws.spark, new_store_root(ws.spark, "pinning"))
    store.share_snapshots(ws.store, cal.months)
    upto = cal.upto(prev)
    hx.scd_backfill(store, store.read_snapshots(list(upto.months)), upto)
    keys = lk.requested_keys(ws.key_texts)
    seen = []

    def observe(phase: str) -> None:
        st = store.state()
        answers = lk.lookup_current(keys, store.read_open(st))
        row = answers.agg(
            F.count(F.lit(1)).alias("keys"), F.count_if(F.size("cnaes") > 0).alias("with")
        ).collect()[0]
        seen.append((phase, st.month, row["keys"], row["with"]))

    observe("before")
    hx.scd_update(store, None, None, cal, last, prev, before_publish=lambda: observe("during"))
    observe("after")
    return ws.spark.createDataFrame(seen, PINNING_SCHEMA)
