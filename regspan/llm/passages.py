"""Find passages that repeat across documents, also with small changes, by collinear chaining.

Seeds are k-mers of words that winnowing picks from every text, so any run of 16 equal words shares one.
Each seed is matched with its first occurrence in the corpus, and with the first ones that follow or precede
the same seed as it does. So a passage whose seeds all occur in earlier, unrelated documents still leads to one
that shares it, and a passage in a million documents gives at most three million matches and no pairs. Matches of two documents are chained in order with a cost for gaps.
The words around its seeds travel with each match; they align the stretches between seeds and find the ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regspan.llm.batches import TEXTS, sorted_groups, stored
from regspan.llm.words import lower_ascii, mix, span_hashes, spans, text_bytes, windows

#: Words of a seed; seeds of which one is picked; words kept on each side of a seed.
SEED, WINDOW, SIDE = 5, 12, 8
#: Chain score lost for each word between two seeds.
GAP = 0.25


def seeds(text: str | None) -> tuple[np.ndarray, ...]:
    """Positions and hashes of the picked seeds, hashes of each with the seed before it and with the one after
    it, and one byte of hash for each of the words around them."""
    data = lower_ascii(text_bytes(text))
    words = span_hashes(data, *spans(data))
    found = windows(words, SEED)
    if not len(found):
        return (np.zeros(0, np.int64),) * 6
    view = np.lib.stride_tricks.sliding_window_view(found, min(WINDOW, len(found)))
    at = np.unique(view.argmin(1) + np.arange(len(view)))
    at = at[np.concatenate([[True], found[at[1:]] != found[at[:-1]]])]  # a word said over and over has one seed
    marks = np.concatenate([np.zeros(SIDE, np.uint8), words.astype(np.uint8) | 1, np.zeros(SIDE, np.uint8)])
    around = np.lib.stride_tricks.sliding_window_view(marks, SIDE)
    before, after = (np.ascontiguousarray(around[i]).view(np.int64)[:, 0] for i in (at, at + SIDE + SEED))
    picked = np.concatenate([[np.uint64(0)], found[at], [np.uint64(0)]])
    pairs = mix(mix(picked[:-1]) + picked[1:])  # inverted for the first seed of a pair, as its place is another
    return at, found[at].view(np.int64), pairs[:-1].view(np.int64), (~pairs[1:]).view(np.int64), before, after


def _seed_rows(docs: DataFrame) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS):
                part = batch.slice(start, TEXTS)
                found = [seeds(t) for t in part.column(1).to_pylist()]
                ids = np.repeat(part.column(0).to_numpy(), [len(f[0]) for f in found])
                at, *hashes = (np.concatenate(c) for c in zip(*found, strict=True))
                names = ("seed", "follows", "precedes", "before", "after")
                yield pa.RecordBatch.from_pydict({"doc_id": ids, "at": at.astype(np.int32), **dict(zip(names, hashes, strict=True))})

    return (docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(rows, "doc_id long, at int, seed long, follows long, precedes long, before long, after long"))


def _meet(rows: DataFrame) -> DataFrame:
    """The rows whose ``seed`` several documents hold, with the first document and place that hold it."""
    place = (F.col("doc_id").cast("decimal(38,0)") * F.lit(2**31).cast("decimal(12,0)") + F.col("at")).cast("decimal(38,0)")
    shared = stored(rows.groupBy("seed").agg(F.min("doc_id").alias("other"), F.max("doc_id").alias("last"), F.min(place).alias("place"))
                    .where("other < last").select("seed", "other", "place"), "shared_seeds")
    return stored(rows.join(shared.hint("merge"), "seed").withColumn("first", place == F.col("place")), "matches")


def _matches(met: DataFrame) -> DataFrame:
    """Each row of later documents with the position and the words around its seed in the first document."""
    first = met.where("first").select("seed", F.col("at").alias("other_at"), F.col("before").alias("other_before"),
                                      F.col("after").alias("other_after")).dropDuplicates(["seed"])
    return (met.where("doc_id <> other").select("seed", "doc_id", "at", "before", "after", "other")
            .join(stored(first, "first_seeds"), "seed").drop("seed"))


class _Fenwick:
    """Largest value, and who holds it, among the first places of an array."""

    def __init__(self, size: int) -> None:
        self.best = [(-1e18, -1)] * (size + 1)

    def put(self, place: int, value: tuple[float, int]) -> None:
        while place < len(self.best):
            if value > self.best[place]:
                self.best[place] = value
            place += place & -place

    def top(self, place: int) -> tuple[float, int]:
        found = (-1e18, -1)
        while place:
            found = max(found, self.best[place])
            place &= place - 1
        return found


def chain(here: list[int], there: list[int]) -> list[list[int]]:
    """Part matches, sorted by ``here``, into chains that rise in both texts, best first.

    A match adds SEED to its chain's score; each word of distance costs GAP in either text. A match starts
    anew where going on would cost more than the chain is worth.
    """
    rank = {p: i + 1 for i, p in enumerate(sorted(set(there)))}
    tree = _Fenwick(len(rank))
    score, back = [0.0] * len(here), [-1] * len(here)
    for _, same in groupby(range(len(here)), here.__getitem__):
        same = list(same)  # matches at one position can't follow each other
        for i in same:
            value, j = tree.top(rank[there[i]] - 1)
            value -= GAP * (here[i] + there[i])
            score[i], back[i] = (SEED + value, j) if value > 0 else (SEED, -1)
        for i in same:
            tree.put(rank[there[i]], (score[i] + GAP * (here[i] + there[i]), i))
    chains, used = [], set()
    for i in sorted(range(len(here)), key=lambda i: -score[i]):
        found = []
        while i >= 0 and i not in used:
            used.add(i)
            found.append(i)
            i = back[i]
        if found:
            chains.append(found[::-1])
    return chains


def common_words(a: bytes, b: bytes) -> int:
    """Words that an alignment of two short stretches matches (longest common subsequence)."""
    if a == b:
        return len(a)
    row = [0] * (len(b) + 1)
    for x in a:
        last = 0
        for k, y in enumerate(b):
            last, row[k + 1] = row[k + 1], last + 1 if x == y else max(row[k + 1], row[k])
    return row[-1]


def _run(a: bytes, b: bytes) -> int:
    """Words up to the end of an alignment that allows one changed word before two equal ones."""
    end = k = 0
    while k < len(a) and a[k] and b[k]:
        if a[k] == b[k]:
            end = k + 1
        elif a[k + 1:k + 3] != b[k + 1:k + 3] or len(a) < k + 3:
            break
        k += 1
    return end


def align(found: list[int], here: list[int], there: list[int], sides: list[list[bytes]]) -> tuple[int, int, int]:
    """First word, end and number of matched words of a chain in the document itself."""
    before, after, other_before, other_after = sides
    first, last = found[0], found[-1]
    lead, tail = _run(before[first][::-1], other_before[first][::-1]), _run(after[last], other_after[last])
    matched = SEED + lead + tail
    for i, j in zip(found, found[1:], strict=False):
        gap, other_gap = here[j] - here[i] - SEED, there[j] - there[i] - SEED
        matched += SEED + min(gap, 0)
        if gap > 0 and other_gap > 0:
            matched += common_words(after[i][:gap], other_after[i][:other_gap])
    return here[first] - lead, here[last] + SEED + tail, matched


def find_passages(docs: DataFrame, least_words: int = 40, least_identity: float = 0.7) -> DataFrame:
    """Find passages of at least ``least_words`` words that an earlier document (by doc_id) holds too.

    Returns a row for each passage: doc_id, first_word (from 0), n_words, identity (share of its words that
    the alignment matches) and other_ids, the documents it was matched with: of those that hold each part of
    it, the one with the smallest id. Words are compared with A-Z lower-cased. Texts that are null or under
    five words, and rows without an id, have none. The ids must be integers.
    """
    met = _meet(_seed_rows(docs))
    # Two seeds stand side by side in several documents only if each of them does.
    beside = _meet(met.select("doc_id", "at", F.explode(F.array("follows", "precedes")).alias("seed"), "before", "after"))
    matches = _matches(met).unionByName(_matches(beside))

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc in sorted_groups(batches, "doc_id"):
            at, other, other_at = (doc[c].to_numpy() for c in ("at", "other", "other_at"))
            if at[-1] - at[0] + SEED + 2 * SIDE < least_words:
                continue
            order = np.lexsort((other_at, at, other))
            order = order[np.append(True, np.any([np.diff(c[order]) != 0 for c in (at, other, other_at)], 0))]
            cuts = [0, *(np.flatnonzero(np.diff(other[order])) + 1).tolist(), len(order)]
            here, there = (doc[c].to_numpy()[order].tolist() for c in ("at", "other_at"))
            raw = [np.ascontiguousarray(doc[c].to_numpy()[order]).tobytes() for c in ("before", "after", "other_before", "other_after")]
            sides = [[b[i:i + SIDE] for i in range(0, len(b), SIDE)] for b in raw]
            parts = []
            for a, b in zip(cuts, cuts[1:], strict=False):
                for found in chain(here[a:b], there[a:b]):
                    parts.append((*align([a + i for i in found], here, there, sides), int(other[order[a]])))
            yield from _join(doc["doc_id"][0].as_py(), sorted(parts), least_words, least_identity)

    return (matches.repartition("doc_id").sortWithinPartitions("doc_id", "at")
            .mapInArrow(passages, "doc_id long, first_word int, n_words int, identity double, other_ids array<long>"))


def _join(doc_id: int, parts: list[tuple[int, int, int, int]], least_words: int, least_identity: float) -> Iterator[pa.RecordBatch]:
    """Join a document's aligned chains that touch, whatever documents they lead to, into its passages.

    Where chains overlap, the one with the larger share of matched words counts.
    """
    base = min(p[0] for p in parts)
    share = np.zeros(max(p[1] for p in parts) - base)
    for start, end, matched, _ in parts:
        own = share[start - base:end - base]
        np.maximum(own, min(1.0, matched / (end - start)), out=own)
    found: list[list] = []
    for start, end, _, other in parts:
        if found and start <= found[-1][1] + 2:
            found[-1][1] = max(found[-1][1], end)
            found[-1][2].add(other)
        else:
            found.append([start, end, {other}])
    kept = [(doc_id, a, b - a, identity, sorted(o)) for a, b, o in found
            if b - a >= least_words and (identity := float(share[a - base:b - base].mean())) >= least_identity]
    if kept:
        names = ("doc_id", "first_word", "n_words", "identity", "other_ids")
        types = (pa.int64(), pa.int32(), pa.int32(), pa.float64(), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*kept, strict=True), types, strict=True)], names)
