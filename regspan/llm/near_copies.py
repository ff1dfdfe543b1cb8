"""Join documents whose word shingles are similar, by MinHash and exact verification.

Documents have 16 MinHash signatures. Those that share the start of one are candidates; the start is as long as
it can be for a pair at the threshold to be found with the target probability. Candidates that hang together are
then compared exactly, all pairs in blocks of bounded size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regspan.llm.batches import sorted_groups, stored, text_function
from regspan.llm.components import connect
from regspan.llm.words import mix, shingles

TREES, DEPTH = 16, 8
#: Documents, and shingles, of a block that is compared with another one in one task.
BLOCK, BLOCK_SHINGLES = 512, 2_000_000

_RANDOM = np.random.Generator(np.random.PCG64(7))
_TIMES = _RANDOM.integers(0, 2**64, TREES * DEPTH, dtype=np.uint64) | np.uint64(1)
_PLUS = _RANDOM.integers(0, 2**64, TREES * DEPTH, dtype=np.uint64)


def matched_depth(threshold: float, recall: float) -> int:
    """The longest prefix by which the forest finds a pair at the threshold with probability ``recall``."""
    depth = DEPTH
    while depth > 1 and 1 - (1 - threshold**depth) ** TREES < recall:
        depth -= 1
    return depth


def signature(values: np.ndarray) -> np.ndarray:
    """MinHash signature of a set of shingle hashes, one row for each tree."""
    least = np.full(TREES * DEPTH, 2**64 - 1, np.uint64)
    for at in range(0, len(values), 512):
        np.minimum(least, (values[at:at + 512, None] * _TIMES + _PLUS).min(0), out=least)
    return least.reshape(TREES, DEPTH)


def trie_nodes(values: np.ndarray, depth: int) -> np.ndarray:
    """For each tree, a hash of the node that a signature reaches at ``depth``."""
    node = np.arange(1, TREES + 1, dtype=np.uint64)
    for column in signature(values).T[:depth]:
        node = mix(node * np.uint64(0x9E3779B97F4A7C15) + column)
    return node.view(np.int64)


def compare_block(ids: np.ndarray, weight: np.ndarray, side: np.ndarray | None, sets: list[np.ndarray],
                  threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Exact similarities of all pairs in a block, or between two blocks if ``side`` tells them apart.

    Returns the weight of each document's links, and the smallest id it is linked to by any path.
    """
    n, length = len(ids), np.array([len(s) for s in sets])
    values, column, users = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, shared = np.repeat(np.arange(n), length), users[column] > 1
    row, column = row[shared], (np.cumsum(users > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((n, n), np.float32)
    step = 8192
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, step):
        a, b = np.searchsorted(column, (at, at + step))
        held = np.zeros((n, min(step, int(column[-1]) + 1 - at)), np.float32)
        held[row[a:b], column[a:b] - at] = 1
        common += held @ held.T
    linked = common >= threshold * (length[:, None] + length - common) - 1e-6
    np.fill_diagonal(linked, False)
    if side is not None:
        linked &= side[:, None] != side
    links, root = linked @ weight, ids.copy()
    while True:
        least = np.minimum(root, np.where(linked, root, np.iinfo(np.int64).max).min(1))
        if (least == root).all():
            return links, root
        root = least


def _verify(members: DataFrame, docs: DataFrame, threshold: float, size: int) -> DataFrame:
    """Links of the members (rep, root, group_size, n_shingles) inside their candidate components:
    (rep, links, least), a row for each block pair that a document takes part in."""
    totals = members.groupBy("root").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("total"))
    blocks = F.greatest(F.ceil(F.col("n") / BLOCK), F.ceil(F.col("total") / BLOCK_SHINGLES)).cast("int")
    placed = members.join(stored(totals.where("n > 1").select("root", blocks.alias("blocks")), "blocks"), "root")
    own = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    docs = docs.select("doc_id", "text")
    placed = stored(placed.select("root", "rep", "group_size", "blocks", own.alias("own")), "members")
    texts = docs.join(placed.hint("merge"), docs.doc_id == placed.rep)  # candidates grow with the corpus: no broadcast
    sets = text_function("shingles array<long>", lambda: lambda texts_: [[shingles(t, size).view(np.int64) for t in texts_]])
    units = (texts.select("root", "rep", "group_size", "own", "blocks", sets("text").shingles.alias("shingles"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(F.xxhash64("root", F.least("own", "other"), F.greatest("own", "other")).alias("unit"),
                     "rep", "group_size", (F.col("own") > F.col("other")).cast("int").alias("side"),
                     (F.col("own") != F.col("other")).alias("cross"), "shingles"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in sorted_groups(batches, "unit"):
            ids, first = np.unique(unit["rep"].to_numpy(), return_index=True)  # a repeated row counts once
            if len(ids) < 2:
                continue
            unit = unit.take(first)
            side = unit["side"].to_numpy() if unit["cross"][0].as_py() else None
            if side is not None and side.min() == side.max():  # the other block is empty
                continue
            lists = unit["shingles"].combine_chunks()
            cut = lists.offsets.to_numpy()
            values = lists.values.to_numpy()
            links, least = compare_block(ids, unit["group_size"].to_numpy(), side,
                                         [values[a:b] for a, b in zip(cut, cut[1:], strict=False)], threshold)
            yield pa.RecordBatch.from_pydict({"rep": ids, "links": links.astype(np.int64), "least": least})

    return (units.repartition("unit").sortWithinPartitions("unit")
            .mapInArrow(verify, "rep long, links long, least long"))


def join_near_copies(docs: DataFrame, threshold: float = 0.8, size: int = 5, recall: float = 0.995) -> DataFrame:
    """Find all documents whose sets of ``size``-word shingles have a Jaccard similarity of at least ``threshold``.

    Returns doc_id, class_id (the smallest doc_id reached by links), n_links (other documents at the
    threshold, equal ones included) and copy_id (the smallest doc_id with the same shingles) for each row.
    Words are compared with A-Z lower-cased. Documents with equal shingles are compared once, so copies never
    form pairs. Texts without words, and rows without an id, have no links. The ids must be integers.
    """
    depth = matched_depth(threshold, recall)

    def sketch(text: str | None) -> tuple[bytes | None, int, np.ndarray | None]:
        values = shingles(text, size)
        if not len(values):
            return None, 0, None
        return hashlib.blake2b(values.tobytes(), digest_size=16).digest(), len(values), trie_nodes(values, depth)

    measure = text_function("digest binary, n_shingles long, nodes array<long>",
                            lambda: lambda texts: [*zip(*map(sketch, texts), strict=True)])
    rows = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), measure("text").alias("s")).select("doc_id", "s.*"), "sketches")
    classes = stored(rows.where("digest is not null and doc_id is not null").groupBy("digest").agg(
        F.min("doc_id").alias("rep"), F.count("*").alias("group_size"),
        F.max("n_shingles").alias("n_shingles"), F.first("nodes").alias("nodes")), "classes")
    nodes = classes.select("rep", F.explode("nodes").alias("node"))
    met = stored(nodes.groupBy("node").agg(F.min("rep").alias("first"), F.count("*").alias("n")).where("n > 1"), "met")
    candidates = connect(nodes.join(met, "node").select(F.col("rep").alias("a"), F.col("first").alias("b")))
    members = stored(candidates.join(classes.drop("nodes", "digest"), F.col("node") == F.col("rep")).drop("node"), "candidates")
    found = stored(_verify(members, docs, threshold, size).where("links > 0"), "links")
    groups = connect(found.select(F.col("rep").alias("a"), F.col("least").alias("b")))
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    told = stored(classes.join(links, "rep", "left").join(groups.withColumnRenamed("node", "rep"), "rep", "left").select(
        "digest", "rep", F.coalesce("root", "rep").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("group_size") - 1).alias("n"))
        .where("n > 0"), "told")
    return rows.join(told, "digest", "left").select(
        "doc_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id")).alias("class_id"),
        F.when(F.col("doc_id").isNull(), 0).otherwise(F.coalesce("n", F.lit(0))).cast("long").alias("n_links"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("rep", "doc_id")).alias("copy_id"))


def keep_one_of_each(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The rows of ``docs`` without near copies: of each class, the document with the smallest id stays."""
    dropped = join_near_copies(docs, threshold).where("class_id <> doc_id").select(F.col("doc_id").alias("id")).distinct()
    return docs.join(dropped.hint("merge"), docs.doc_id == dropped.id, "left_anti")
