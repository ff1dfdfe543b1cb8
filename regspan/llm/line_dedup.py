"""Deduplicate lines across documents with levelled sorted runs of line hashes.

Each batch's lines are anti-joined with the runs; its new lines become a run of their own, so every line
hash lies in one run only. Lines met again go to a small table of repeats. Runs of a level are merged into
one of the next level when there are enough of them.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regspan.llm.batches import stored, text_function

SPACE = b" \t\n\v\f\r"
#: Runs of one level that are merged into the next.
FAN_OUT = 3


def _key(line: bytes) -> bytes:
    return line.strip(SPACE).lower()  # bytes: A-Z only


def _hash(key: bytes) -> bytes:
    return hashlib.blake2b(key, digest_size=16).digest()


def _points(key: bytes) -> int:
    return len(key) - sum(128 <= b < 192 for b in key) if not key.isascii() else len(key)


def _lines(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split(b"\n")


class LineRuns:
    """The runs by level, each with one row for a line hash: key, n_docs and last_id."""

    def __init__(self) -> None:
        self.levels: list[list[DataFrame]] = []
        self.repeats: list[DataFrame] = []

    def add(self, lines: DataFrame) -> None:
        """Add a batch of (doc_id, key). A document's lines must all come in one batch."""
        own = stored(lines.distinct().groupBy("key").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_id")), "lines")
        new = own
        for run in (r for level in self.levels for r in level):
            new = new.join(run.select("key"), "key", "left_anti")
        new = self._run(new)
        if self.levels:
            self.repeats.append(own.join(new.select("key"), "key", "left_anti"))
        self._place(new, 0)

    def _run(self, rows: DataFrame) -> DataFrame:
        return stored(rows.repartitionByRange("key").sortWithinPartitions("key"), "run")

    def _place(self, run: DataFrame, level: int) -> None:
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) >= FAN_OUT:
            merged = self._run(reduce(DataFrame.unionByName, self.levels[level]))
            self.levels[level] = []
            self._place(merged, level + 1)

    def frequent(self, least: int) -> DataFrame:
        """Lines of at least ``least`` documents, as key and the largest doc_id that holds them."""
        runs = reduce(DataFrame.unionByName, [r for level in self.levels for r in level])
        often = runs.where(F.col("n_docs") >= least)
        if self.repeats:
            again = stored(reduce(DataFrame.unionByName, self.repeats), "repeats")
            first = runs.join(again.select("key").distinct(), "key", "left_semi")
            often = often.unionByName(first).unionByName(again).distinct()
        return (often.groupBy("key").agg(F.sum("n_docs").alias("n_docs"), F.max("last_id").alias("last_id"))
                .where(F.col("n_docs") >= least).select("key", "last_id"))


def drop_repeated_lines(docs: DataFrame, least_docs: int = 3, least_length: int = 20, batches: int = 4) -> DataFrame:
    """Drop lines that many documents share from all but the one with the largest doc_id.

    Lines are compared without white space at their ends and with A-Z lower-cased; those under
    ``least_length`` code points stay. Returns doc_id, n_lines (before), n_dropped and text for each row.
    Null and empty texts are one empty line. Rows that share an id count as one document.
    """
    def keys(text: str | None) -> list[bytes]:
        return [_hash(k) for k in {*map(_key, _lines(text))} if _points(k) >= least_length]

    split = text_function("keys array<binary>", lambda: lambda texts: [[keys(t) for t in texts]])
    lines = stored(docs.select("doc_id", F.explode(split("text")["keys"]).alias("key"))
                   .withColumn("batch", F.pmod(F.xxhash64("doc_id"), F.lit(batches))), "line_keys")
    runs = LineRuns()
    for batch in range(batches):
        runs.add(lines.where(F.col("batch") == batch).select("doc_id", "key"))
    frequent = stored(runs.frequent(least_docs), "frequent")
    drops = (lines.join(frequent.hint("merge"), "key").where(~F.col("doc_id").eqNullSafe(F.col("last_id")))
             .groupBy(F.col("doc_id").alias("id")).agg(F.collect_set("key").alias("drop")))

    def without(text: str | None, drop: list[bytes] | None) -> tuple[int, int, str]:
        lines_, gone = _lines(text), {*(drop or ())}
        left = [x for x in lines_ if _hash(_key(x)) not in gone] if gone else lines_
        return len(lines_), len(lines_) - len(left), b"\n".join(left).decode("utf-8", "surrogatepass")

    edit = text_function("n_lines long, n_dropped long, text string",
                         lambda: lambda texts, drops: [*zip(*map(without, texts, drops), strict=True)])
    docs = docs.select("doc_id", "text")
    return (docs.join(drops.hint("merge"), docs.doc_id.eqNullSafe(drops.id), "left")
            .select("doc_id", edit("text", "drop").alias("e")).select("doc_id", "e.*"))
