"""The history store: Parquet directories that are written once, and a commit log.

Layout under a store root::

    snapshots/month=M/build=B/          one build of month M's pair snapshot
    open/month=M/build=B/               an open table after applying month M
    history/build=B/valid_to_month=P/   intervals closed by one write
    history/patch=B/valid_to_month=P/   all closed intervals of some pairs, in place of those in earlier builds
    history/patch=B-pairs/              these pairs
    reports/                            reconciliation reports (append only)
    log/                                commit log (append only, one file per commit)

Nothing is overwritten or deleted. A write goes to a fresh build directory and becomes
visible only when a row naming it is appended to the log. The newest ``state`` row is
the published state: the last applied month, its open table, and the exact list of
history builds that belong to it. Readers pin that row, so a load that stops halfway
leaves readers on the previous month, and rerunning it simply writes new builds. The
log is tiny (one row per commit) and is the only thing read on the driver. When a state would name many history
builds, the newest ones are first written again as one.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from regspan.operators.intervals import INTERVAL_SCHEMA

LOG_SCHEMA = StructType(
    [
        StructField("seq", LongType(), False),
        StructField("kind", StringType(), False),
        StructField("month", StringType(), True),
        StructField("path", StringType(), True),
        StructField("history", ArrayType(StringType()), True),
        StructField("note", StringType(), True),
        StructField("written_at", TimestampType(), False),
    ]
)

PAIR_SCHEMA = StructType(
    [StructField("cnpj", StringType(), True), StructField("cnae", StringType(), True)]
)

SNAPSHOT_SCHEMA = StructType(
    [
        StructField("cnpj", StringType(), True),
        StructField("cnae", StringType(), True),
        StructField("month", StringType(), True),
    ]
)

REPORT_SCHEMA = StructType(
    [
        StructField("month", StringType(), True),
        StructField("open_rows", LongType(), True),
        StructField("snapshot_rows", LongType(), True),
        StructField("only_open", LongType(), True),
        StructField("only_snapshot", LongType(), True),
        StructField("duplicate_open", LongType(), True),
        StructField("ok", BooleanType(), True),
    ]
)


def new_build_id() -> str:
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:10]


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Without one, stores go to a work folder under the session's warehouse directory,
    which is where the cluster keeps its shared tables.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/regspan-work"
    return base.rstrip("/")


def new_store_root(spark: SparkSession, label: str = "store") -> str:
    """A fresh store root under the session's checkpoint folder."""
    return f"{checkpoint_base(spark)}/regspan/{label}-{new_build_id()}"


def _rows_note(rows: int | str) -> str:
    return f"rows={rows}"


def read_or_none(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame | None:
    """Read Parquet with a fixed schema; None when a path does not exist."""
    try:
        return spark.read.schema(schema).parquet(*paths)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return None
        raise


def append_rows(spark: SparkSession, rows: list[tuple], schema: StructType, path: str) -> None:
    """Append a few rows as one file. They reach the JVM as an Arrow table, without a Python task."""
    columns = to_arrow_schema(schema)
    table = pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), columns, strict=True)], columns)
    spark.createDataFrame(table, schema).coalesce(1).write.mode("append").parquet(path)


@dataclass(frozen=True)
class State:
    """One published state of the store."""

    seq: int
    month: str
    open_path: str
    history: tuple[str, ...]
    note: str | None


class StoreError(RuntimeError):
    pass


class Store:
    """A history store rooted at ``root``; a single writer is assumed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log_cache: list | None = None

    # -- paths ---------------------------------------------------------------------
    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    # -- commit log ------------------------------------------------------------------
    def log_rows(self) -> list:
        """The commit log in order. The single writer keeps its own copy after reading
        once; a new Store object on the same root always reads the log afresh."""
        if self._log_cache is None:
            df = read_or_none(self.spark, LOG_SCHEMA, self.path("log"))
            self._log_cache = [] if df is None else sorted(df.collect(), key=lambda r: r["seq"])
        return list(self._log_cache)

    def append_log(self, kind: str, month: str | None, path: str | None,
                   history: list[str] | None = None, note: str | None = None) -> int:
        return self.append_log_rows([(kind, month, path, history, note)])

    def append_log_rows(self, entries: list[tuple]) -> int:
        """Append (kind, month, path, history, note) entries as one commit (one file)."""
        rows = self.log_rows()
        seq = (rows[-1]["seq"] + 1) if rows else 1
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        out = [(seq + i, *e, now) for i, e in enumerate(entries)]
        append_rows(self.spark, out, LOG_SCHEMA, self.path("log"))
        self._log_cache = rows + [Row(**dict(zip(LOG_SCHEMA.fieldNames(), r, strict=True))) for r in out]
        return out[-1][0]

    # -- published state ---------------------------------------------------------------
    def states(self) -> list[State]:
        return [
            State(r["seq"], r["month"], r["path"], tuple(r["history"] or ()), r["note"])
            for r in self.log_rows()
            if r["kind"] == "state"
        ]

    def state(self) -> State | None:
        s = self.states()
        return s[-1] if s else None

    def is_empty(self) -> bool:
        return not self.log_rows()

    def applied_months(self) -> list[str]:
        """Months in the order they were published (a replayed month appears once)."""
        out: list[str] = []
        for s in self.states():
            if not out or out[-1] != s.month:
                out.append(s.month)
        return out

    def publish(self, month: str, open_path: str, history: list[str], note: str) -> int:
        return self.append_log("state", month, open_path, history, note)

    # -- snapshots -------------------------------------------------------------------
    def snapshot_entries(self) -> dict[str, str]:
        """Latest snapshot build per month."""
        out: dict[str, str] = {}
        for r in self.log_rows():
            if r["kind"] == "snapshot":
                out[r["month"]] = r["path"]
        return out

    def snapshot_notes(self) -> dict[str, str | None]:
        """What the log says about each month's latest snapshot: its number of rows."""
        return {r["month"]: r["note"] for r in self.log_rows() if r["kind"] == "snapshot"}

    def share_snapshots(self, source: "Store", months) -> None:
        """Use another store's snapshots of these months, where it has them."""
        if shared := self._shared(source, months):
            self.append_log_rows(shared)

    @staticmethod
    def _shared(source: "Store", months) -> list[tuple]:
        entries, notes = source.snapshot_entries(), source.snapshot_notes()
        return [("snapshot", m, entries[m], None, notes[m]) for m in months if m in entries]

    def snapshot_sizes(self) -> dict[str, int]:
        """Rows in each month's latest snapshot, as logged when it was written."""
        return {m: int(note.removeprefix(_rows_note(""))) for m, note in self.snapshot_notes().items()}

    def continue_from(self, source: "Store", months) -> None:
        """Use another store's snapshots of these months and its list of loaded archives."""
        archives = [("archives", None, r["path"], None, None) for r in source.log_rows() if r["kind"] == "archives"]
        if shared := self._shared(source, months) + archives:
            self.append_log_rows(shared)

    def snapshot_path(self, month: str) -> str | None:
        return self.snapshot_entries().get(month)

    def write_snapshot(self, month: str, pairs: DataFrame) -> str:
        """Store one month's snapshot, sorted by id and code, and log it."""
        path = self.path("snapshots", f"month={month}", f"build={new_build_id()}")
        sorted_pairs(pairs.select("cnpj", "cnae")).write.parquet(path, compression="zstd")
        written = read_or_none(self.spark, PAIR_SCHEMA, path)
        self.append_log("snapshot", month, path, note=_rows_note(written.count() if written is not None else 0))
        return path

    def write_snapshots(self, snapshots: DataFrame, months: list[str], in_order: bool = False) -> str:
        """Store many months' snapshots in one job, partitioned by month, and log each.

        With ``in_order``, the rows are already in ranges of month and id and sorted within them.
        """
        path = self.path("snapshots", f"all-{new_build_id()}")
        rows = snapshots.select("month", "cnpj", "cnae")
        if not in_order:
            rows = rows.repartitionByRange("month", "cnpj").sortWithinPartitions("month", "cnpj", "cnae")
        rows.write.partitionBy("month").parquet(path, compression="zstd")
        written = read_or_none(self.spark, SNAPSHOT_SCHEMA, path)
        counts = {} if written is None else {r["month"]: r["count"] for r in written.groupBy("month").count().collect()}
        self.append_log_rows([
            ("snapshot", m, f"{path}/month={m}", None, _rows_note(counts.get(m, 0))) for m in months
        ])
        return path

    def read_snapshot(self, month: str) -> DataFrame:
        """A stored snapshot with its month; one whose files are lost is an error."""
        p = self.snapshot_path(month)
        if p is None:
            raise StoreError(f"no snapshot of {month} in store {self.root}")
        df = read_or_none(self.spark, PAIR_SCHEMA, p)
        if df is None:
            if self.snapshot_notes()[month] != _rows_note(0):
                raise StoreError(f"the snapshot of {month} is lost: nothing at {p}")
            df = self.spark.createDataFrame([], PAIR_SCHEMA)
        return df.select(F.lit(month).alias("month"), "cnpj", "cnae")

    def read_snapshots(self, months: list[str]) -> DataFrame:
        """Snapshots of many months. Months stored together by one build are read with a
        single scan of that build, pruned to the wanted month partitions."""
        entries = self.snapshot_entries()
        groups: dict[str, list[str]] = {}
        singles: list[str] = []
        for m in months:
            if m not in entries:
                raise StoreError(f"no snapshot of {m} in store {self.root}")
            p = entries[m]
            if p.endswith(f"/month={m}"):
                groups.setdefault(p[: -len(f"/month={m}")], []).append(m)
            else:
                singles.append(m)
        frames = []
        notes = self.snapshot_notes()
        for parent, ms in groups.items():
            held = [m for m in ms if notes[m] != _rows_note(0)]
            if held:
                reader = self.spark.read.schema(SNAPSHOT_SCHEMA).option("basePath", parent)
                try:
                    df = reader.parquet(*(f"{parent}/month={m}" for m in held))
                except AnalysisException as e:
                    raise StoreError(f"a snapshot of {held} is lost: {e}") from e
                frames.append(df.select("month", "cnpj", "cnae"))
        frames += [self.read_snapshot(m) for m in singles]
        if not frames:
            return self.spark.createDataFrame([], "month string, cnpj string, cnae string")
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    # -- open table and history ------------------------------------------------------
    def write_open(self, month: str, rows: DataFrame) -> str:
        path = self.path("open", f"month={month}", f"build={new_build_id()}")
        sorted_pairs(rows.select(*INTERVAL_SCHEMA.fieldNames())).write.parquet(
            path, compression="zstd"
        )
        return path

    def write_history(self, rows: DataFrame, replaces: DataFrame | None = None) -> str:
        """Write closed intervals as a new build partitioned by valid_to_month.

        With ``replaces``, readers take no interval of these pairs from earlier builds.
        """
        path = self.path("history", f"{'build' if replaces is None else 'patch'}={new_build_id()}")
        if replaces is not None:
            replaces.select("cnpj", "cnae").write.parquet(f"{path}-pairs", compression="zstd")
        (
            rows.select(*INTERVAL_SCHEMA.fieldNames())
            .repartitionByRange("valid_to_month", "cnpj")  # one closing month can hold all rows
            .sortWithinPartitions("valid_to_month", "cnpj", "cnae")
            .write.partitionBy("valid_to_month")
            .parquet(path, compression="zstd")
        )
        return path

    def compact_history(self, paths: list[str], limit: int = 8) -> list[str]:
        """The same closed intervals in fewer builds, once there are more than ``limit``.

        The two newest builds become one, and so does each older one that holds no more rows than all newer ones together. A
        large old build is thus seldom written again. States that name the old builds still read them.
        """
        if len(paths) <= limit:
            return paths
        build = F.regexp_extract("_metadata.file_path", r"/history/((?:build|patch)=[^/]*)/", 1)
        held = self.spark.read.schema(PAIR_SCHEMA).option("recursiveFileLookup", "true").parquet(*paths)
        sizes = {r["build"]: r["count"] for r in held.groupBy(build.alias("build")).count().collect()}
        sizes = [sizes.get(p.rsplit("/", 1)[1], 0) for p in paths]
        first = len(paths) - 2
        while first and sizes[first - 1] <= sum(sizes[first:]):
            first -= 1
        merged = paths[first:]
        patches = [f"{p}-pairs" for p in merged if "/patch=" in p]
        replaces = self.spark.read.schema(PAIR_SCHEMA).parquet(*patches).distinct() if first and patches else None
        rows = self.read_history(State(0, "", "", tuple(merged), None))
        return [*paths[:first], self.write_history(rows, replaces)]

    def read_open(self, state: State | None = None) -> DataFrame:
        st = state or self.state()
        if st is None:
            return self.spark.createDataFrame([], INTERVAL_SCHEMA)
        df = read_or_none(self.spark, INTERVAL_SCHEMA, st.open_path)
        if df is None:
            raise StoreError(f"open table missing at {st.open_path}")
        return df

    def read_history(self, state: State | None = None) -> DataFrame:
        """Closed intervals of a state; missing or empty history reads as an empty table."""
        st = state or self.state()
        frames: list[DataFrame] = []
        for p in (st.history if st else ()):
            if "/patch=" in p and frames:
                replaced = self.spark.read.schema(PAIR_SCHEMA).parquet(f"{p}-pairs")
                frames = [reduce(DataFrame.unionByName, frames).join(replaced, ["cnpj", "cnae"], "left_anti")]
            df = read_or_none(self.spark, INTERVAL_SCHEMA, p)
            if df is not None:
                frames.append(df.select(*INTERVAL_SCHEMA.fieldNames()))
        if not frames:
            return self.spark.createDataFrame([], INTERVAL_SCHEMA)
        return reduce(DataFrame.unionByName, frames)

    def read_intervals(self, state: State | None = None) -> DataFrame:
        st = state or self.state()
        return self.read_open(st).unionByName(self.read_history(st))

    def write_report(self, report: DataFrame) -> None:
        report.coalesce(1).write.mode("append").parquet(self.path("reports"))


def sorted_pairs(df: DataFrame) -> DataFrame:
    """Range-partition by id and sort within partitions, so files hold key ranges and
    Parquet min/max statistics let lookups skip row groups."""
    return df.repartitionByRange("cnpj").sortWithinPartitions("cnpj", "cnae")


class ReaderPointer:
    """Which store root readers use; switching appends one row, so it is atomic."""

    SCHEMA = StructType(
        [
            StructField("seq", LongType(), False),
            StructField("root", StringType(), False),
            StructField("written_at", TimestampType(), False),
        ]
    )

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def _rows(self) -> list:
        df = read_or_none(self.spark, self.SCHEMA, f"{self.base}/pointer")
        return sorted(df.collect(), key=lambda r: r["seq"]) if df is not None else []

    def current(self) -> str | None:
        rows = self._rows()
        return rows[-1]["root"] if rows else None

    def switch(self, root: str) -> None:
        rows = self._rows()
        seq = rows[-1]["seq"] + 1 if rows else 1
        row = (seq, root, datetime.now(timezone.utc).replace(tzinfo=None))
        append_rows(self.spark, [row], self.SCHEMA, f"{self.base}/pointer")
