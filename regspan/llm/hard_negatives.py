"""Mine hard negatives: rows of another label that score nearly as high for an anchor as its positives.

Scores are inner products over all rows. A block of rows is kept as one array for each dimension. Each anchor reads the
dimensions in descending order of its own magnitude. After some dimensions, the least and greatest values of the
remaining ones bound every row's score, and rows that can't be among the results any more leave the bitmap of candidates.
Rows that stay to the end have exact scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from regspan.llm.batches import stored
from regspan.llm.vectors import SIZE, whole_vectors

#: Dimensions after which candidates are looked through.
STOPS = [0, 8, 16, 32, SIZE]
#: Anchors that meet the rows together; a task holds them in memory while rows stream by.
GROUP = 1 << 13
#: Rows whose dimensions are read together.
BLOCK = 1 << 13


class Block:
    """Some rows, dimension by dimension."""

    def __init__(self, batch: pa.RecordBatch) -> None:
        self.ids = batch.column("vec_id").to_numpy()
        self.labels = batch.column("label").to_numpy()
        # Products and sums of these whole numbers stay under 53 bits, so floats add them exactly.
        self.columns = np.ascontiguousarray(_vectors(batch).T)
        self.ends = self.columns.min(1), self.columns.max(1)

    def scan(self, anchor: np.ndarray, bitmap: np.ndarray,
             may_stay: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the rows in ``bitmap`` that ``may_stay(least, greatest possible scores)`` never rules out."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = anchor * self.ends[0], anchor * self.ends[1]
        least, greatest = np.minimum(*ends)[order], np.maximum(*ends)[order]
        rows = np.flatnonzero(bitmap)
        score = np.zeros(len(rows))
        for start, end in zip(STOPS, STOPS[1:], strict=False):
            read = order[start:end]
            if 2 * len(rows) > len(self.ids):
                score += (anchor[read] @ self.columns[read])[rows]
            else:
                score += anchor[read] @ self.columns[np.ix_(read, rows)]
            stay = may_stay(score + least[end:].sum(), score + greatest[end:].sum())
            rows, score = rows[stay], score[stay]
        return self.ids[rows], score


class Best:
    """The first ``most`` rows by descending score, of equal scores by id."""

    def __init__(self, most: int) -> None:
        self.most, self.ids, self.scores = most, np.zeros(0, np.int64), np.zeros(0)

    @property
    def least(self) -> float:
        """The score that a further row needs."""
        return self.scores[-1] if len(self.scores) == self.most else -np.inf

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        if len(ids):
            ids, scores = np.concatenate([self.ids, ids]), np.concatenate([self.scores, scores])
            order = np.lexsort((ids, -scores))[:self.most]
            self.ids, self.scores = ids[order], scores[order]


def _vectors(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("v").flatten().to_numpy().reshape(-1, SIZE).astype(np.float64)


def _positives(block: Block, anchor: dict, found: list[Best]) -> None:
    """Add to the best rows of the anchor's label."""
    best, = found

    def may_stay(least: np.ndarray, greatest: np.ndarray) -> np.ndarray:
        sure = np.partition(least, -best.most)[-best.most] if len(least) > best.most else -np.inf
        return greatest >= max(sure, best.least)

    best.add(*block.scan(anchor["v"], (block.labels == anchor["label"]) & (block.ids != anchor["vec_id"]), may_stay))


def _negatives(lowest: int) -> Callable[[Block, dict, list[Best]], None]:
    """Add to the best rows of other labels within ``lowest`` to 100 hundredths of each positive's score."""
    def add(block: Block, anchor: dict, found: list[Best]) -> None:
        scores = np.array(anchor["scores"], np.float64)
        low, high = lowest * scores, 100 * scores
        floor = np.maximum(low, [100 * best.least for best in found])[:, None]
        ids, score = block.scan(anchor["v"], block.labels != anchor["label"], lambda least, greatest: (
            (100 * greatest >= floor) & (100 * least <= high[:, None])).any(0))
        for k, best in enumerate(found):
            inside = (100 * score >= low[k]) & (100 * score <= high[k])
            best.add(ids[inside], score[inside])
    return add


def _search(anchors: DataFrame, rows: DataFrame, add: Callable[[Block, dict, list[Best]], None], most: int) -> DataFrame:
    """The best rows for each of an anchor's ``scores``: (anchor_id, k, vec_id, score), k being the place in ``scores``.

    Anchors are dealt into groups and rows into parts. Each partition gets one group and one part, anchors first,
    and keeps only its best rows.
    """
    groups = -(-anchors.count() // GROUP) or 1
    parts = -(-int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) // groups)

    def share(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    dealt = (anchors.select("*", share(groups).alias("g"), every(parts).alias("p"))
             .unionByName(rows.select("*", F.lit(None).cast("array<long>").alias("scores"), share(parts).alias("p"), every(groups).alias("g")))
             .repartitionById(groups * parts, (F.col("g") * parts + F.col("p")).cast("int"))
             .sortWithinPartitions(F.col("scores").isNull()))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[dict, list[Best]]] = []
        for batch in batches:
            n = batch.num_rows - batch.column("scores").null_count
            asked = batch.slice(0, n)
            for row, v in zip(asked.select(["vec_id", "label", "scores"]).to_pylist(), _vectors(asked), strict=True):
                held.append((row | {"v": v}, [Best(most) for _ in row["scores"]]))
            for at in range(n, batch.num_rows, BLOCK):
                block = Block(batch.slice(at, BLOCK))
                for anchor, found in held:
                    add(block, anchor, found)
        for at in range(0, len(held), 1024):
            out = [(anchor["vec_id"], k, i, int(s)) for anchor, found in held[at:at + 1024]
                   for k, best in enumerate(found) for i, s in zip(best.ids.tolist(), best.scores.tolist(), strict=True)]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)],
                                                 ["anchor_id", "k", "vec_id", "score"])

    best = W.partitionBy("anchor_id", "k").orderBy(F.desc("score"), "vec_id")
    return (dealt.select("vec_id", "label", "v", "scores").mapInArrow(search, "anchor_id long, k long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                        lowest: int = 80) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` that are nearly as good.

    ``vectors`` has vec_id, label and embedding; ``is_anchor`` is a condition on them. A score is the inner product with
    the anchor, in steps of 1/256 of each component. Positives are other rows of the anchor's label; negatives are rows of
    another label with ``lowest`` to 100 hundredths of the positive's score. Higher scores come first, of equal ones the
    lower id. Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Rows without an id or label and those that ``whole_vectors`` leaves out take no part. Of rows with the same id, the one
    with the lowest label and vector counts. An empty table gives no rows, as do anchors without positives.
    """
    known = F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    rows = stored(
        whole_vectors(vectors.where(known), F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("int").alias("label"),
                      F.coalesce(is_anchor, F.lit(False)).alias("asks"))
        .groupBy("vec_id").agg(F.min(F.struct("label", "v", "asks")).alias("row")).select("vec_id", "row.*"), "vectors")
    anchors = rows.where("asks").drop("asks")
    rows = rows.drop("asks")
    found = stored(_search(anchors.withColumn("scores", F.array(F.lit(0).cast("long"))), rows, _positives, positives), "positives")
    told = found.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("of"))  # few each
    asked = anchors.join(told.withColumnRenamed("anchor_id", "vec_id"), "vec_id").select(
        "vec_id", "label", "v", F.col("of.score").alias("scores"))
    near = _search(asked, rows, _negatives(lowest), negatives)
    return near.withColumn("k", F.col("k") + 1).alias("n").join(
        found.alias("p"), (F.col("n.anchor_id") == F.col("p.anchor_id")) & (F.col("n.k") == F.col("p.rank"))).select(
        "n.anchor_id", F.col("p.vec_id").alias("positive_id"), "n.rank", F.col("n.vec_id").alias("negative_id"),
        F.col("p.score").alias("positive_score"), F.col("n.score").alias("negative_score"))
