"""Exact deduplication against immutable snapshots that binary fuse filters screen.

A snapshot is a table with one row for each distinct text seen so far, and a filter for each range of
its digests. An incoming batch first groups its own copies. Its distinct digests then meet the filters;
only those that pass are joined with the snapshot's rows, where all bytes of the SHA-256 and the length
decide. The filters are never gathered in one place: each range is built and asked in a task of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regspan.llm import fuse_filter
from regspan.llm.batches import sorted_groups, stored, text_function

#: Distinct digests in the range of one filter, about.
RANGE = 1_000_000


def _digest(text: str | None) -> tuple[bytes, int]:
    data = (text or "").encode("utf-8", "surrogatepass").lower()  # bytes: A-Z only
    return hashlib.sha256(data).digest(), len(data)


def digests(docs: DataFrame) -> DataFrame:
    """doc_id, SHA-256 and byte length of each text with A-Z lower-cased; null counts as empty."""
    digest = text_function("sha binary, n_bytes long", lambda: lambda texts: [*zip(*map(_digest, texts), strict=True)])
    return docs.select("doc_id", digest("text").alias("d")).select("doc_id", "d.*")


def group_copies(rows: DataFrame) -> DataFrame:
    """One row for each distinct text of a batch: its largest doc_id and its number of documents."""
    return rows.groupBy("sha", "n_bytes").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))


@dataclass(frozen=True)
class Snapshot:
    """Distinct texts (sha, n_bytes, keep_id, group_size) and the filters (range, seed, segment, prints)."""

    groups: DataFrame
    filters: DataFrame
    ranges: int


def _range(ranges: int):
    return F.pmod(F.conv(F.hex(F.substring("sha", 9, 4)), 16, 10).cast("long"), F.lit(ranges))


def _keys(sha: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(s[:8] for s in sha.to_pylist()), "<u8")


def take_snapshot(groups: DataFrame) -> Snapshot:
    """Freeze distinct texts as an immutable snapshot with its filters."""
    groups = stored(groups, "snapshot")
    ranges = groups.count() // RANGE + 1

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in sorted_groups(batches, "range"):
            made = fuse_filter.build(np.unique(_keys(part["sha"])))
            yield pa.RecordBatch.from_pydict({"range": part["range"][:1].combine_chunks(), "seed": [made.seed],
                                              "segment": [made.segment], "prints": [made.prints.tobytes()]})

    by_range = groups.select(_range(ranges).alias("range"), "sha").repartition(ranges, "range").sortWithinPartitions("range")
    filters = by_range.mapInArrow(build, "range long, seed long, segment long, prints binary")
    return Snapshot(groups, stored(filters, "filters"), ranges)


def screen(groups: DataFrame, snapshot: Snapshot) -> DataFrame:
    """The rows of an incoming batch's distinct texts that may be in the snapshot."""
    names = groups.columns

    def ask(incoming: pa.Table, filters: pa.Table) -> pa.Table:
        if not filters.num_rows:
            return incoming.select(names).slice(0, 0)
        f = filters.to_pylist()[0]
        known = fuse_filter.FuseFilter(f["seed"], f["segment"], np.frombuffer(f["prints"], np.uint8))
        return incoming.select(names).filter(pa.array(known.may_hold(_keys(incoming["sha"]))))

    return (groups.withColumn("range", _range(snapshot.ranges)).groupBy("range")
            .cogroup(snapshot.filters.groupBy("range")).applyInArrow(ask, groups.schema))


def add_batch(snapshot: Snapshot, batch: DataFrame) -> DataFrame:
    """The distinct texts of a snapshot and a batch of digests together, each with its largest doc_id."""
    incoming = stored(group_copies(batch), "incoming")
    old = snapshot.groups.select("sha", "n_bytes", F.col("keep_id").alias("old_id"), F.col("group_size").alias("old_size"))
    found = stored(screen(incoming, snapshot).join(old, ["sha", "n_bytes"]).select(
        "sha", "n_bytes", F.greatest("keep_id", "old_id").alias("keep_id"),
        (F.col("group_size") + F.col("old_size")).alias("group_size")), "found")
    rest = snapshot.groups.unionByName(incoming).join(found, ["sha", "n_bytes"], "left_anti")
    return rest.unionByName(found)


def find_copies(docs: DataFrame) -> DataFrame:
    """Group equal texts (A-Z lower-cased) and keep the largest doc_id of each group.

    Returns doc_id, keep_id, group_size, kept and text_sha256 for each row. Null and empty texts are
    equal. Half of the documents, by a hash of their id, form the snapshot that the others meet. Rows that
    repeat the kept doc_id are all kept.
    """
    rows = stored(digests(docs), "digests")
    first = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    groups = add_batch(take_snapshot(group_copies(rows.where(first))), rows.where(~first))
    copies = stored(groups.where("group_size > 1"), "copies")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return rows.join(copies.hint("merge"), ["sha", "n_bytes"], "left").select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        keep.eqNullSafe(F.col("doc_id")).alias("kept"), F.lower(F.hex("sha")).alias("text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; rows without an id always stay."""
    dropped = find_copies(docs).where("not kept").select(F.col("doc_id").alias("id")).distinct()
    return docs.join(dropped.hint("merge"), docs.doc_id == dropped.id, "left_anti")
