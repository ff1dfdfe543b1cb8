"""Which stored builds readers or recovery still need, and which only take up space. Nothing is changed or removed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regspan.operators.intervals import INTERVAL_SCHEMA
from regspan.plans.store import Store, StoreError


def _without_scheme(path: str | Column) -> Column:
    return F.regexp_replace(path, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")


def _files(store: Store, paths: list[str]) -> DataFrame:
    """Every file under the paths, with the build that it belongs to and the closing month of its folder; none is opened."""
    files = store.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    folder = F.regexp_replace(_without_scheme("path"), r"/[^/]*$", "")
    return files.select("path", "length", folder.alias("folder")).select(
        "path", "length", F.regexp_replace("folder", r"/valid_to_month=[^/]*$", "").alias("place"),
        F.regexp_extract("folder", r"/valid_to_month=([^/]*)$", 1).alias("closing_month"))


def _builds(store: Store) -> tuple[DataFrame, list[str]]:
    """(kind, month, place, needed_by) of the published builds, a few for each month, and their paths."""
    state = store.state()
    if state is None:
        raise StoreError("store is empty")
    opened = {s.month: s.open_path for s in store.states()}  # the last one of each month
    rows = [("snapshot", m, p, "recovery") for m, p in store.snapshot_entries().items()]
    rows += [("open", m, p, "readers" if p == state.open_path else "none") for m, p in opened.items()]
    rows += [("closed", None, p, "readers") for p in state.history]
    rows += [("closed", None, f"{p}-pairs", "readers") for p in state.history if "/patch=" in p]
    table = store.spark.createDataFrame(rows, "kind string, month string, place string, needed_by string")
    return table.withColumn("place", _without_scheme("place")), [r[2] for r in rows]


def build_report(store: Store) -> DataFrame:
    """One row per published build: kind, month, rows, bytes and needed_by.

    ``snapshot`` is a month's pair snapshot, from which ``recovery`` takes start months; ``open`` the open table after a month, of which
    ``readers`` need the last one and ``none`` the others; ``closed`` the intervals that end in a month. An older build of the same
    kind and month is no longer published: see ``unpublished_files``.
    """
    builds, paths = _builds(store)
    month = F.coalesce("month", F.nullif("closing_month", F.lit("")))
    sizes = (_files(store, paths).join(F.broadcast(builds), "place").select("kind", month.alias("month"), "length", "needed_by")
             .where(F.col("month").isNotNull()).groupBy("kind", "month", "needed_by").agg(F.sum("length").alias("bytes")))
    tables = store.spark.read.schema(INTERVAL_SCHEMA).parquet(*{s.month: s.open_path for s in store.states()}.values())
    held = tables.groupBy(F.regexp_extract("_metadata.file_path", r"/month=([^/]*)/build=[^/]*/[^/]*$", 1).alias("month")).count()
    snapshots = store.spark.createDataFrame(list(store.snapshot_sizes().items()), "month string, count long")
    counts = (held.select(F.lit("open").alias("kind"), "month", "count")
              .unionByName(snapshots.select(F.lit("snapshot").alias("kind"), "month", "count"))
              .unionByName(store.read_history().groupBy(F.col("valid_to_month").alias("month")).count()
                           .select(F.lit("closed").alias("kind"), "month", "count")))
    return sizes.join(counts, ["kind", "month"], "left").select(
        "kind", "month", F.coalesce("count", F.lit(0)).cast("long").alias("rows"), "bytes", "needed_by")


def unpublished_files(store: Store) -> DataFrame:
    """(path, bytes) of data under the store's root that belongs to no published build: what stopped loads left, and replaced builds."""
    builds, _ = _builds(store)
    parts = F.regexp_extract("place", r"/(snapshots|open|history)/", 1)
    return (_files(store, [store.root]).where((parts != "") & F.col("path").endswith(".parquet"))
            .join(F.broadcast(builds.select("place")), "place", "left_anti").select("path", F.col("length").alias("bytes")))
