"""Ready-to-run jobs over a folder of input tables, each taking (spark, folder).

A ``Workspace`` per folder loads the tables, the month calendar and a shared history
store. The store holds every month's snapshot and the one-pass history, built once
and then read by the reporting and lookup jobs, the same way a production deployment
reads its stored tables instead of recomputing them. Jobs that change a store build
their own store under the session's checkpoint folder.
"""

from __future__ import annotations

import datetime
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regspan.functions.columns import check_month, join_codes, split_codes
from regspan.operators import bitemporal as bt
from regspan.operators import dimension as dm
from regspan.operators import gaps as gp
from regspan.operators import intervals as iv
from regspan.operators import lookup as lk
from regspan.operators import pairs as pr
from regspan.operators import quality as qa
from regspan.operators import sketches as sk
from regspan.operators import slips as sl
from regspan.operators import snapshots as sn
from regspan.plans import history as hx
from regspan.plans.store import Store, new_store_root
from regspan.sources import catalog as ct
from regspan.sources import keyfiles as kf
from regspan.sources import tables as tb
from regspan.sources.export import export_results_csv as write_results_csv


SORTED_ROWS = 1_000_000  # that one task sorts; Spark's own choice goes by compressed bytes, which hold many more rows


class Workspace:
    """Tables, calendar and shared store of one input folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._lock = threading.Lock()
        self._calendar = None
        self._store = None

    # tables
    @property
    def records(self) -> DataFrame:
        return tb.registry_rows(self.spark, self.folder)

    @property
    def files(self) -> DataFrame:
        return tb.shard_files(self.spark, self.folder)

    @property
    def key_texts(self) -> DataFrame:
        return tb.key_texts(self.spark, self.folder)

    @property
    def key_files(self) -> DataFrame:
        return tb.key_files(self.spark, self.folder)

    @property
    def load_requests(self) -> DataFrame:
        return tb.load_requests(self.spark, self.folder)

    @property
    def calendar(self) -> ct.Calendar:
        if self._calendar is None:
            self._calendar = ct.Calendar.from_files(self.files)
        return self._calendar

    def new_store(self, label: str) -> Store:
        return Store(self.spark, new_store_root(self.spark, label))

    @property
    def store(self) -> Store:
        """The shared store: all snapshots plus the one-pass history, built once."""
        with self._lock:
            if self._store is None:
                store = self.new_store("shared")
                snaps = hx.build_all_snapshots(store, self.records, self.calendar)
                hx.scd_backfill(store, snaps, self.calendar)
                self._store = store
            return self._store

    @property
    def snapshots(self) -> DataFrame:
        return self.store.read_snapshots(list(self.calendar.months))

    @property
    def intervals(self) -> DataFrame:
        return self.store.read_intervals()


_WORKSPACES: dict[tuple[str, str], tuple[tuple, Workspace]] = {}
_WS_LOCK = threading.Lock()


def workspace(spark: SparkSession, folder: str) -> Workspace:
    """The shared state of a folder, built anew when its listing of landed files changes."""
    key = (spark.sparkContext.applicationId, folder)
    files = tb.shard_files(spark, folder)
    state = tuple(files.agg(F.count("*"), F.sum(F.xxhash64("path", "size_bytes", "landed_at").cast("decimal(38,0)"))).first())
    with _WS_LOCK:
        if key not in _WORKSPACES or _WORKSPACES[key][0] != state:
            _WORKSPACES[key] = (state, Workspace(spark, folder))
        return _WORKSPACES[key][1]


# -- catalog and raw records -----------------------------------------------------------

def snapshot_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return ct.snapshot_catalog(workspace(spark, folder).files)


def consecutive_months(spark: SparkSession, folder: str) -> DataFrame:
    return ct.consecutive_months(spark, workspace(spark, folder).files)


def zip_member_select(spark: SparkSession, folder: str) -> DataFrame:
    return ct.zip_member_select(workspace(spark, folder).files)


def compose_registry_id(spark: SparkSession, folder: str) -> DataFrame:
    return pr.compose_registry_id(workspace(spark, folder).records)


def registry_code_lists(spark: SparkSession, folder: str) -> DataFrame:
    return pr.registry_code_lists(workspace(spark, folder).records)


def extract_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return pr.extract_pairs(workspace(spark, folder).records)


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quarantine table of rejected records and return it."""
    ws = workspace(spark, folder)
    path = new_store_root(spark, "quarantine")
    pr.rejected_rows(ws.records).write.partitionBy("reason").parquet(path, compression="zstd")
    return spark.read.parquet(path).select("month", "shard", "line_no", "reason")


def duplicate_records_report(spark: SparkSession, folder: str) -> DataFrame:
    ws = workspace(spark, folder)
    return qa.duplicate_records_report(ws.records, ws.calendar)


def ids_without_codes(spark: SparkSession, folder: str) -> DataFrame:
    ws = workspace(spark, folder)
    return qa.ids_without_codes(ws.records, ws.calendar)


def shard_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    ws = workspace(spark, folder)
    return qa.shard_quality_report(ws.records, ws.files)


# -- snapshots -------------------------------------------------------------------------

def build_snapshot(spark: SparkSession, folder: str, month: str | None = None) -> DataFrame:
    """Build one month's snapshot (the latest loaded month unless given) into a new store."""
    ws = workspace(spark, folder)
    month = check_month(month) if month else ws.calendar.last
    store = ws.new_store("snapshot")
    return hx.build_snapshot(store, ws.records, ws.files, ws.calendar, month).orderBy("cnpj", "cnae")


def build_all_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    ws = workspace(spark, folder)
    return hx.build_all_snapshots(ws.new_store("snapshots"), ws.records, ws.calendar)


def snapshot_counts(spark: SparkSession, folder: str) -> DataFrame:
    ws = workspace(spark, folder)
    return sn.snapshot_counts(spark, ws.records, ws.snapshots, ct.snapshot_catalog(ws.files),
                              ws.calendar)


def snapshot_added(spark: SparkSession, folder: str) -> DataFrame:
    ws = workspace(spark, folder)
    return sn.snapshot_added(spark, ws.snapshots, ws.calendar)


def snapshot_removed(spark: SparkSession, folder: str) -> DataFrame:
    ws = workspace(spark, folder)
    return sn.snapshot_removed(spark, ws.snapshots, ws.calendar)


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    ws = workspace(spark, folder)
    return sn.snapshot_diff(spark, ws.snapshots, ws.calendar)


def pair_churn_by_month(spark: SparkSession, folder: str) -> DataFrame:
    ws = workspace(spark, folder)
    return sn.pair_churn_by_month(spark, ws.snapshots, ws.calendar)


def code_gains_losses_by_month(spark: SparkSession, folder: str) -> DataFrame:
    ws = workspace(spark, folder)
    return sn.code_gains_losses_by_month(spark, ws.snapshots, ws.calendar)


def code_prevalence_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return sn.code_prevalence_by_month(workspace(spark, folder).snapshots)


def top_codes_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return sn.top_codes_by_month(code_prevalence_by_month(spark, folder))


def codes_per_id_month(spark: SparkSession, folder: str) -> DataFrame:
    return sn.codes_per_id_month(workspace(spark, folder).snapshots)


def late_cutoff(spark: SparkSession, folder: str):
    """A cutoff just before the last late shard landed, so that shard is not yet known."""
    ws = workspace(spark, folder)
    row = (
        sn.shard_lateness(ws.files).where(F.col("late"))
        .agg(F.max("landed_at").alias("t")).collect()[0]
    )
    if row["t"] is None:
        row = ws.files.agg(F.max("landed_at").alias("t")).collect()[0]
    return row["t"] - datetime.timedelta(seconds=1)


def snapshot_late_revisions(spark: SparkSession, folder: str) -> DataFrame:
    ws = workspace(spark, folder)
    return sn.snapshot_late_revisions(ws.records, ws.files, ws.calendar)


def snapshot_as_known_at(spark: SparkSession, folder: str, cutoff=None) -> DataFrame:
    ws = workspace(spark, folder)
    cutoff = cutoff if cutoff is not None else late_cutoff(spark, folder)
    return sn.snapshot_as_known_at(ws.records, ws.files, ws.calendar, cutoff)


# -- history ---------------------------------------------------------------------------

def scd_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Build the whole history in one pass into a new store."""
    ws = workspace(spark, folder)
    store = ws.new_store("backfill")
    return hx.scd_backfill(store, ws.snapshots, ws.calendar)


def scd_backfill_range(spark: SparkSession, folder: str, start: str = "2023-03",
                       end: str | None = "2023-12") -> DataFrame:
    ws = workspace(spark, folder)
    return hx.backfill_range(ws.new_store("range"), ws.store, ws.calendar, start, end)


def scd_bootstrap(spark: SparkSession, folder: str, month: str | None = None) -> DataFrame:
    """Start a new store at the first loaded month (or ``month``); returns its open table."""
    ws = workspace(spark, folder)
    store = ws.new_store("bootstrap")
    hx.scd_bootstrap(store, ws.records, ws.files, ws.calendar, month or ws.calendar.first)
    return store.read_open()


def _store_up_to(ws: Workspace, month: str, label: str) -> Store:
    """A new store holding the one-pass history up to ``month``, sharing snapshots."""
    store = ws.new_store(label)
    store.share_snapshots(ws.store, ws.calendar.months)
    cut = ws.calendar.upto(month)
    hx.scd_backfill(store, ws.store.read_snapshots(list(cut.months)), cut)
    return store


def scd_update(spark: SparkSession, folder: str, month: str | None = None,
               prev_month: str | None = None) -> DataFrame:
    """Apply ``month`` (default the last loaded month) to a store holding months before it."""
    ws = workspace(spark, folder)
    month = month or ws.calendar.last
    prev_month = prev_month or ws.calendar.prev(month)
    store = _store_up_to(ws, prev_month, "update")
    hx.scd_update(store, ws.records, ws.files, ws.calendar, month, prev_month)
    return store.read_intervals()


def scd_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    ws = workspace(spark, folder)
    return hx.scd_reconcile(ws.store)


def monthly_load(spark: SparkSession, folder: str, month: str | None = None) -> DataFrame:
    """Load ``month`` (default the last loaded month) into a store holding months before it."""
    ws = workspace(spark, folder)
    month = month or ws.calendar.last
    prev = ws.calendar.prev(month)
    store = _store_up_to(ws, prev, "monthly") if prev else ws.new_store("monthly")
    hx.monthly_load(store, ws.records, ws.files, ws.calendar, month)
    return store.read_intervals()


def close_intervals(spark: SparkSession, folder: str) -> DataFrame:
    ws = workspace(spark, folder)
    return iv.close_intervals(spark, ws.intervals, ws.calendar)


def open_table_after_each_month(spark: SparkSession, folder: str) -> DataFrame:
    """Write one open-table directory per applied month and return them all.

    Each snapshot row gives one row here, so the sizes of the snapshots tell how many tasks keep each one's sort small.
    """
    ws = workspace(spark, folder)
    path = new_store_root(spark, "open-by-month")
    tasks = -(-sum(ws.store.snapshot_sizes().values()) // SORTED_ROWS) or 1
    (
        iv.open_after_each_month(spark, ws.snapshots, ws.calendar)
        .repartitionByRange(tasks, "month", "cnpj")
        .sortWithinPartitions("month", "cnpj", "cnae")
        .write.partitionBy("month")
        .parquet(path, compression="zstd")
    )
    return spark.read.parquet(path).select("month", "cnpj", "cnae", "valid_from_month")


def returning_pairs(spark: SparkSession, folder: str) -> DataFrame:
    ws = workspace(spark, folder)
    return iv.returning_pairs(spark, ws.intervals, ws.calendar)


def pair_presence_summary(spark: SparkSession, folder: str) -> DataFrame:
    ws = workspace(spark, folder)
    return iv.pair_presence_summary(spark, ws.intervals, ws.calendar)


def id_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    ws = workspace(spark, folder)
    return iv.id_lifecycle(ws.snapshots, ws.calendar)


def interval_length_distribution(spark: SparkSession, folder: str) -> DataFrame:
    ws = workspace(spark, folder)
    return iv.interval_length_distribution(spark, ws.intervals, ws.calendar)


def interval_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    ws = workspace(spark, folder)
    return iv.interval_integrity_check(spark, ws.intervals, ws.calendar)


def as_of_equals_snapshot_check(spark: SparkSession, folder: str) -> DataFrame:
    ws = workspace(spark, folder)
    return qa.as_of_equals_snapshot_check(spark, ws.intervals, ws.snapshots, ws.calendar)


def updates_equal_backfill_check(spark: SparkSession, folder: str) -> DataFrame:
    """Bootstrap plus one update per month, compared with the one-pass history."""
    ws = workspace(spark, folder)
    store = ws.new_store("updates")
    hx.updates_from_snapshots(store, ws.calendar, ws.store)
    return qa.compare_intervals(store.read_intervals(), ws.intervals)


def bitemporal_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every interval that readers were ever shown, with the times from and until which they were."""
    ws = workspace(spark, folder)
    return bt.bitemporal_history(spark, ws.records, ws.files, ws.calendar)


def establishment_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Versions of every establishment's codes, status and place."""
    ws = workspace(spark, folder)
    return dm.establishment_dimension(spark, ws.records, ws.files, ws.snapshots, ws.calendar)


def activity_by_place(spark: SparkSession, folder: str) -> DataFrame:
    """How many establishments work in each branch of activity, by city, by state and in the country, in each month."""
    ws = workspace(spark, folder)
    return dm.activity_by_place(dm.monthly_values(ws.records, ws.files, ws.snapshots, ws.calendar))


def bridge_missing_records(spark: SparkSession, folder: str) -> DataFrame:
    """The history without endings that arise only because an establishment is missing from some dumps."""
    ws = workspace(spark, folder)
    ids = pr.with_id_and_codes(sn.loaded_records(ws.records, ws.calendar)).select("month", "cnpj").where("cnpj is not null")
    return gp.bridge_missing_records(ws.intervals, gp.missing_records(spark, ids, ws.calendar))


# -- estimates -------------------------------------------------------------------------

def approx_ids_per_code_month(spark: SparkSession, folder: str) -> DataFrame:
    ws = workspace(spark, folder)
    return sk.approx_ids_per_code_month(ws.records, ws.calendar)


def approx_pair_counts_by_month(spark: SparkSession, folder: str) -> DataFrame:
    ws = workspace(spark, folder)
    return sk.approx_pair_counts_by_month(spark, ws.records, ws.calendar)


def approx_codes_per_id_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    ws = workspace(spark, folder)
    return sk.approx_codes_per_id_quantiles(ws.snapshots)


# -- keys and lookups ------------------------------------------------------------------

def tokenize_keys(spark: SparkSession, folder: str) -> DataFrame:
    return lk.tokenize_keys(workspace(spark, folder).key_texts)


def normalize_key(spark: SparkSession, folder: str) -> DataFrame:
    return lk.normalized_tokens(workspace(spark, folder).key_texts)


def unique_keys_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    return lk.unique_keys_first_seen(workspace(spark, folder).key_texts)


def sniff_delimiter(spark: SparkSession, folder: str) -> DataFrame:
    return kf.sniff_delimiter(workspace(spark, folder).key_files)


def detect_key_column(spark: SparkSession, folder: str) -> DataFrame:
    return kf.detect_key_column(workspace(spark, folder).key_files).select(
        "file_id", "chosen", "hits", "status"
    )


def key_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    return kf.key_csv_scan(workspace(spark, folder).key_files)


def validate_as_of(spark: SparkSession, folder: str) -> DataFrame:
    ws = workspace(spark, folder)
    return lk.validate_as_of(ws.key_texts, ws.key_files)


def lookup_current(spark: SparkSession, folder: str) -> DataFrame:
    """Current codes of every key requested in any pasted text, from the open table."""
    ws = workspace(spark, folder)
    return lk.lookup_current(lk.requested_keys(ws.key_texts), ws.store.read_open())


def explain_empty_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Why requested keys have no current codes."""
    ws = workspace(spark, folder)
    ids = pr.with_id_and_codes(sn.loaded_records(ws.records, ws.calendar)).select("month", "cnpj")
    return lk.explain_empty_lookups(lk.requested_keys(ws.key_texts), ws.intervals, ids)


def suggest_ids_for_unknown_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Known ids that one typing slip turns into an unknown key that was asked for."""
    ws = workspace(spark, folder)
    return sl.suggest_ids(ws.key_texts, ws.intervals)


def outdated_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Past answers that new months or late corrections have changed since."""
    ws = workspace(spark, folder)
    return lk.outdated_answers(ws.key_texts, ws.intervals, bt.bitemporal_history(spark, ws.records, ws.files, ws.calendar))


def lookup_as_of(spark: SparkSession, folder: str, month: str = "2023-11") -> DataFrame:
    ws = workspace(spark, folder)
    month = check_month(month)
    return lk.lookup_as_of(lk.requested_keys(ws.key_texts), ws.intervals, month)


def lookup_history(spark: SparkSession, folder: str) -> DataFrame:
    ws = workspace(spark, folder)
    return lk.lookup_history(lk.requested_keys(ws.key_texts), ws.intervals)


def lookup_panel(spark: SparkSession, folder: str) -> DataFrame:
    ws = workspace(spark, folder)
    return lk.lookup_panel(lk.requested_keys(ws.key_texts), ws.intervals, ws.calendar.span())


def as_of_full_state(spark: SparkSession, folder: str, month: str = "2023-11") -> DataFrame:
    ws = workspace(spark, folder)
    return iv.valid_at(ws.intervals, check_month(month)).select("cnpj", "cnae")


def current_state_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write every id's current codes sorted by id, and return the written table."""
    ws = workspace(spark, folder)
    out = (
        ws.store.read_open()
        .groupBy("cnpj")
        .agg(F.array_sort(F.collect_list("cnae")).alias("cnaes"))
        .withColumn("n_codes", F.size("cnaes").cast("bigint"))
    )
    path = new_store_root(spark, "current-export")
    out.orderBy("cnpj").write.parquet(path, compression="zstd")
    return spark.read.parquet(path)


def bulk_lookup_texts(spark: SparkSession, folder: str) -> DataFrame:
    ws = workspace(spark, folder)
    return lk.bulk_lookup_texts(ws.key_texts, ws.intervals)


def key_file_lookup(spark: SparkSession, folder: str) -> DataFrame:
    ws = workspace(spark, folder)
    return lk.key_file_lookup(ws.key_files, ws.intervals)


def export_results_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the current lookup answers as one CSV file and return its lines."""
    path = new_store_root(spark, "results-csv")
    return write_results_csv(lookup_current(spark, folder), path)


def format_codes(df: DataFrame) -> DataFrame:
    """Code lists to comma-joined text and back."""
    return df.select("cnpj", join_codes("cnaes").alias("text")).withColumn(
        "back", split_codes("text")
    )


# -- load control ----------------------------------------------------------------------

def load_request_replay(spark: SparkSession, folder: str) -> DataFrame:
    from regspan.plans.replay import replay_requests

    ws = workspace(spark, folder)
    return replay_requests(ws, ws.load_requests)


def late_month_rebuild(spark: SparkSession, folder: str, cutoff=None) -> DataFrame:
    from regspan.plans.replay import late_month_rebuild as rebuild

    ws = workspace(spark, folder)
    cutoff = cutoff if cutoff is not None else late_cutoff(spark, folder)
    return rebuild(ws, cutoff)


def reader_month_pinning(spark: SparkSession, folder: str) -> DataFrame:
    from regspan.plans.replay import reader_month_pinning as pinning

    return pinning(workspace(spark, folder))


# -- streams ---------------------------------------------------------------------------

def stream_snapshot_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest registry records as a stream into per-month pair snapshots."""
    from regspan.streaming.streams import run_snapshot_ingest

    ws = workspace(spark, folder)
    root = new_store_root(spark, "ingest")
    run_snapshot_ingest(spark, f"{folder}/registry_rows.parque[t]", f"{root}/pairs", f"{root}/checkpoint")
    return (spark.read.parquet(f"{root}/pairs").select("month", "cnpj", "cnae")
            .where(F.col("month").isin(list(ws.calendar.months))))


def stream_request_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Answer pasted key lists as a stream against the stored history."""
    from regspan.streaming.streams import run_request_lookup

    ws = workspace(spark, folder)
    root = new_store_root(spark, "requests")
    sink = run_request_lookup(spark, f"{folder}/key_texts.parque[t]", ws.intervals, f"{root}/answers",
                              f"{root}/checkpoint")
    return sink.read()


# -- further reports -------------------------------------------------------------------

def current_codes_since(spark: SparkSession, folder: str) -> DataFrame:
    """For every requested key, each current code with the month it has held since."""
    ws = workspace(spark, folder)
    keys = lk.requested_keys(ws.key_texts)
    return (
        ws.store.read_open()
        .join(keys, "cnpj", "left_semi")
        .select("cnpj", "cnae", F.col("valid_from_month").alias("since"))
    )


def open_intervals_by_start_month(spark: SparkSession, folder: str) -> DataFrame:
    """How long current codes have been held: open intervals counted by start month,
    with the ids they cover."""
    ws = workspace(spark, folder)
    return ws.store.read_open().groupBy(F.col("valid_from_month").alias("since")).agg(
        F.count(F.lit(1)).alias("pairs"), F.count_distinct("cnpj").alias("ids")
    )
