"""History rules and store behaviour on small made-up tables."""

import pytest
from pyspark.sql import functions as F

from regspan.operators import intervals as iv
from regspan.operators import lookup as lk
from regspan.operators.snapshots import build_snapshots
from regspan.plans import history as hx
from regspan.plans import jobs
from regspan.plans.store import State, Store, StoreError, new_store_root
from regspan.sources.catalog import Calendar
from synthetic import HISTORY, A, B, C, tables


@pytest.fixture(scope="module")
def setup(spark):
    records, files = tables(spark, HISTORY, skip_folder="2020-04")
    cal = Calendar.from_files(files)
    return records, files, cal


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_backfill_intervals(spark, setup):
    records, files, cal = setup
    assert cal.months == ("2020-01", "2020-02", "2020-03", "2020-05", "2020-06")
    got = rows(iv.backfill(spark, build_snapshots(records, cal), cal))
    assert got == sorted([
        (A, "1111111", "2020-01", "2020-02"),
        (A, "1111111", "2020-05", None),
        (A, "2222222", "2020-01", "2020-05"),   # the gap month 2020-04 does not break the run
        (B, "3333333", "2020-01", "2020-05"),
        (B, "4444444", "2020-02", "2020-02"),   # seen once: from = to
        (C, "5555555", "2020-05", None),
    ])


def test_as_of_rules(spark, setup):
    records, files, cal = setup
    ivs = iv.backfill(spark, build_snapshots(records, cal), cal)
    keys = spark.createDataFrame([(A,), (B,), ("00000000000000",)], "cnpj string")
    gap = {r["cnpj"]: r["cnaes"] for r in lk.lookup_as_of(keys, ivs, "2020-04").collect()}
    # As of the skipped month: only pairs held on both sides of the gap.
    assert gap == {A: ["2222222"], B: ["3333333"], "00000000000000": []}
    before = lk.lookup_as_of(keys, ivs, "2019-12").collect()
    assert all(r["cnaes"] == [] for r in before)
    after = {r["cnpj"]: r["cnaes"] for r in lk.lookup_as_of(keys, ivs, "2030-01").collect()}
    assert after[A] == ["1111111"] and after[B] == []


def test_updates_equal_backfill_and_replay(spark, setup):
    records, files, cal = setup
    one = Store(spark, new_store_root(spark, "t-backfill"))
    hx.scd_backfill(one, build_snapshots(records, cal), cal)
    st = Store(spark, new_store_root(spark, "t-updates"))
    for m in cal.months:
        assert hx.monthly_load(st, records, files, cal, m) == "applied"
    assert rows(st.read_intervals()) == rows(one.read_intervals())
    # Replaying the last month changes nothing; out of order or a second bootstrap fails.
    assert hx.monthly_load(st, records, files, cal, cal.last) == "noop"
    assert hx.scd_update(st, records, files, cal, cal.last, cal.prev(cal.last)) == "noop"
    with pytest.raises(StoreError):
        hx.scd_update(st, records, files, cal, "2020-02", "2020-01")
    with pytest.raises(StoreError):
        hx.scd_bootstrap(st, records, files, cal, "2020-01")
    assert rows(st.read_intervals()) == rows(one.read_intervals())


def test_reconcile_catches_equal_counts_with_other_keys(spark, setup):
    records, files, cal = setup
    snap = spark.createDataFrame([(A, "1111111"), (B, "3333333")], "cnpj string, cnae string")
    opened = spark.createDataFrame([(A, "1111111", "2020-01", None), (C, "5555555", "2020-01", None)],
                                   iv.INTERVAL_SCHEMA)
    r = hx.reconcile(opened, snap, "2020-01").collect()[0]
    assert (r["open_rows"], r["snapshot_rows"], r["only_open"], r["only_snapshot"], r["ok"]) == (
        2, 2, 1, 1, False)


def test_stopped_update_is_invisible_and_resumes(spark, setup):
    records, files, cal = setup
    st = Store(spark, new_store_root(spark, "t-stop"))
    hx.resume_load(st, records, files, cal, end="2020-03")

    class Stop(Exception):
        pass

    def stop():
        raise Stop()

    with pytest.raises(Stop):
        hx.scd_update(st, records, files, cal, "2020-05", "2020-03", before_publish=stop)
    assert Store(spark, st.root).state().month == "2020-03"
    fresh = Store(spark, st.root)
    out = hx.resume_load(fresh, records, files, cal)
    expect = iv.backfill(spark, build_snapshots(records, cal), cal)
    assert rows(out) == rows(expect)


def test_resume_builds_all_missing_snapshots_in_one_job(spark, setup):
    records, files, cal = setup
    st = Store(spark, new_store_root(spark, "t-resume"))
    hx.resume_load(st, records, files, cal, end="2020-02")
    hx.resume_load(st, records, files, cal)
    builds = [path.rsplit("/month=", 1)[0] for path in st.snapshot_entries().values()]
    assert len(set(builds[:2])) == 1 and len(set(builds[2:])) == 1 and len(set(builds)) == 2
    assert st.applied_months() == list(cal.months)


def test_resume_loads_the_months_before_an_unreadable_shard(spark, setup):
    records, files, cal = setup
    bad = files.withColumn("members", F.when(F.col("month_dir") != "2020-05", F.col("members")))
    st = Store(spark, new_store_root(spark, "t-bad"))
    with pytest.raises(StoreError, match="2020-05"):
        hx.resume_load(st, records, bad, cal)
    assert st.applied_months() == [m for m in cal.months if m < "2020-05"]


def test_recover_keeps_true_start_months(spark, setup):
    records, files, cal = setup
    st = Store(spark, new_store_root(spark, "t-recover"))
    hx.resume_load(st, records, files, cal)
    s = st.state()
    st.publish(s.month, st.path("open", "missing"), list(s.history), "lost")
    got = rows(hx.scd_recover(st))
    expect = rows(iv.backfill(spark, build_snapshots(records, cal), cal).where(
        F.col("valid_to_month").isNull()))
    assert got == expect


def test_rebuild_from_changed_month(spark, setup):
    from regspan.plans.replay import rebuild_from

    records, files, cal = setup
    snaps = build_snapshots(records, cal)
    # The old store knew 2020-02 without B's second code and nothing after 2020-03.
    old_cal = cal.upto("2020-03")
    old_snaps = snaps.where(F.col("month").isin(list(old_cal.months))).where(
        ~((F.col("month") == "2020-02") & (F.col("cnae") == "4444444"))
    )
    old = Store(spark, new_store_root(spark, "t-old"))
    old.write_snapshots(old_snaps, list(old_cal.months))
    hx.scd_backfill(old, old.read_snapshots(list(old_cal.months)), old_cal)
    new = Store(spark, new_store_root(spark, "t-new"))
    new.write_snapshots(snaps, list(cal.months))
    rebuild_from(new, old, cal, "2020-02")
    assert rows(new.read_intervals()) == rows(iv.backfill(spark, snaps, cal))


def test_advance_several_months_equals_backfill(spark, setup):
    records, files, cal = setup
    st = Store(spark, new_store_root(spark, "t-advance"))
    st.write_snapshots(build_snapshots(records, cal), list(cal.months))
    hx.scd_bootstrap(st, None, None, cal, cal.first)
    hx.scd_advance(st, cal, list(cal.months[1:3]))
    hx.scd_advance(st, cal, list(cal.months[3:]))
    with pytest.raises(StoreError):
        hx.scd_advance(st, cal, ["2020-02"])
    assert rows(st.read_intervals()) == rows(iv.backfill(spark, build_snapshots(records, cal), cal))


def damaged_store(spark, setup, label):
    """A store with a complete history over one build of snapshots."""
    records, _, cal = setup
    st = Store(spark, new_store_root(spark, label))
    for m in cal.months:
        st.write_snapshot(m, build_snapshots(records, cal).where(F.col("month") == m))
    hx.scd_backfill(st, st.read_snapshots(list(cal.months)), cal)
    return st, cal, rows(st.read_open())


def lose_snapshot(store, month):
    store.append_log("snapshot", month, store.path("snapshots", "gone"), note="rows=4")


def test_recover_needs_the_last_snapshot(spark, setup):
    st, cal, _ = damaged_store(spark, setup, "t-lost-last")
    lose_snapshot(st, cal.last)
    with pytest.raises(StoreError, match="lost"):
        st.read_snapshot(cal.last)
    with pytest.raises(StoreError):
        hx.scd_recover(st)


def test_recover_leaves_out_a_lost_middle_snapshot(spark, setup):
    st, cal, expect = damaged_store(spark, setup, "t-lost-middle")
    lose_snapshot(st, cal.months[1])
    s = st.state()
    st.publish(s.month, st.path("open", "missing"), list(s.history), "lost")
    assert rows(hx.scd_recover(st)) == expect


@pytest.mark.parametrize("keep", [0, 1])
def test_recover_finds_empty_and_partial_open_tables(spark, setup, keep):
    st, cal, expect = damaged_store(spark, setup, f"t-partial-{keep}")
    s = st.state()
    path = st.write_open(s.month, st.read_open().limit(keep))
    st.publish(s.month, path, list(s.history), "damaged for the test")
    assert rows(hx.scd_recover(st)) == expect


def test_replay_after_backfill_is_a_noop(spark, setup):
    st, cal, _ = damaged_store(spark, setup, "t-replay")
    assert hx.scd_update(st, None, None, cal, cal.last, cal.prev(cal.last)) == "noop"
    with pytest.raises(StoreError):
        hx.scd_update(st, None, None, cal, cal.last, None)


def test_one_closing_month_is_written_by_many_tasks(spark):
    st = Store(spark, new_store_root(spark, "t-parallel"))
    many = spark.range(200_000).select(
        F.lpad(F.col("id").cast("string"), 14, "0").alias("cnpj"), F.lit("1111111").alias("cnae"),
        F.lit("2020-01").alias("valid_from_month"), F.lit("2020-02").alias("valid_to_month"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        path = st.write_history(many)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(spark.read.parquet(path).inputFiles()) > 1


def test_a_loaded_month_may_have_no_pairs(spark, tmp_path):
    """The middle month holds only a record without codes; so does the one before the last."""
    months = {"2020-01": [(A, "1111111", None)], "2020-02": [(A, "0000000", None)], "2020-03": [(A, "1111111", None)],
              "2020-05": [(A, "", None)], "2020-06": [(A, "1111111", None), (B, "2222222", None)]}
    for table, name in zip(tables(spark, months), ("registry_rows", "shard_files"), strict=True):
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    expected = [(A, "1111111", "2020-01", "2020-01"), (A, "1111111", "2020-03", "2020-03"),
                (A, "1111111", "2020-06", None), (B, "2222222", "2020-06", None)]
    assert rows(jobs.scd_update(spark, str(tmp_path))) == expected
    ws = jobs.workspace(spark, str(tmp_path))
    store = jobs._store_up_to(ws, "2020-06", "no-pairs")
    st = store.state()
    store.publish(st.month, store.path("open", "lost"), list(st.history), "lost")
    assert rows(hx.scd_recover(store)) == expected[2:]


def test_late_pairs_are_spliced_into_the_history(spark, setup):
    """Late pairs join two intervals, lengthen one, start one in between, and one repeats what is known."""
    records, files, cal = setup
    store = Store(spark, new_store_root(spark, "t-splice"))
    store.write_snapshots(build_snapshots(records, cal), list(cal.months))
    hx.scd_backfill(store, store.read_snapshots(list(cal.months)), cal)
    now = build_snapshots(records, cal)
    for late in ([("2020-03", A, "1111111"), ("2020-01", B, "4444444"), ("2020-02", C, "9999999"), ("2020-01", B, "3333333")],
                 [("2020-06", B, "3333333"), ("2020-03", C, "9999999")], [("2020-06", B, "3333333")]):
        before = store.state()
        late = spark.createDataFrame(late, "month string, cnpj string, cnae string")
        old = rows(store.read_intervals())
        hx.scd_splice(store, cal, late)
        assert rows(store.read_intervals(before)) == old  # readers that began earlier
        now = now.unionByName(late).distinct()
        assert rows(Store(spark, store.root).read_intervals()) == rows(iv.backfill(spark, now, cal))
        assert rows(store.read_snapshots(list(cal.months))) == rows(now)


def test_equal_tables_are_told_apart_without_a_join(spark):
    def table(*pairs):
        return spark.createDataFrame(list(pairs), "cnpj string, cnae string")

    one, two, three = (A, "1111111"), (B, "3333333"), (C, "5555555")
    assert hx.same_pairs(table(one, two), table(two, one)) == 2
    assert hx.same_pairs(table(), table()) == 0
    for other in (table(one), table(one, three), table(one, one), table(one, two, two), table()):
        assert hx.same_pairs(other, table(one, two)) is None


def test_many_history_builds_become_few(spark):
    """Builds of unlike sizes, two of them replacing pairs of earlier ones, read the same after each merge."""
    st = Store(spark, new_store_root(spark, "t-compact"))
    ids = [f"{i:014d}" for i in range(40)]

    def build(some, month, replaces=None):
        made = [(i, "1111111", "2020-01", month) for i in some]
        pairs = spark.createDataFrame([(i, "1111111") for i in replaces], "cnpj string, cnae string") if replaces else None
        return st.write_history(spark.createDataFrame(made, iv.INTERVAL_SCHEMA), pairs)

    builds = [build(ids, "2020-01"), build(ids[:9], "2020-02"), build(ids[5:8], "2020-03", ids[5:12]), build(ids[:1], "2020-05"),
              build([], "2020-05"), build(ids[:2], "2020-06", ids[:3])]
    for n in range(3, len(builds) + 1):
        before = rows(st.read_history(State(0, "2020-06", "", tuple(builds[:n]), None)))
        fewer = st.compact_history(builds[:n], limit=1)
        assert len(fewer) < n and fewer[0] == builds[0]  # the large build stays as it is
        assert rows(st.read_history(State(0, "2020-06", "", tuple(fewer), None))) == before
    assert st.compact_history(builds) == builds
    small = builds[3:]
    assert len(st.compact_history(small, limit=2)) == 1
