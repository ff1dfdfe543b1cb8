"""Cluster vectors around centroids, found by a progressive search over Walsh-Hadamard coefficients.

The transform keeps distances (times 64) and gathers what varies slowly over a vector in its first coefficients.
Squared differences are added up from coarse coefficients to fine ones. A sum over some coefficients is never more
than the whole distance, so a centroid whose sum already exceeds the distance to another one is out. All
numbers are whole, hence clusters are the same on every run and every cluster of machines.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regspan.llm.batches import stored
from regspan.llm.vectors import SIZE, whole_vectors

#: Coefficients that are added in each step of the search.
STEPS = [(0, 4), (4, 16), (16, 32), (32, SIZE)]
#: Vectors that numpy compares at a time.
PART = 2048


def _butterflies(values: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row, in its natural order."""
    width = 1
    while width < SIZE:
        pairs = values.reshape(len(values), SIZE // (2 * width), 2, width)
        values = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2)
        width *= 2
    return values.reshape(-1, SIZE)


#: Coefficients from coarse to fine: by how often the pattern that each one measures changes its sign.
_COARSE_FIRST = np.argsort((np.diff(_butterflies(np.eye(SIZE, dtype=np.int64)), axis=0) != 0).sum(0))


def transform(vectors: np.ndarray) -> np.ndarray:
    """Coefficients of each row, coarse ones first."""
    return _butterflies(vectors.astype(np.int64))[:, _COARSE_FIRST]


def restore(coefficients: np.ndarray) -> np.ndarray:
    """The rows whose coefficients these are."""
    natural = np.empty_like(coefficients)
    natural[:, _COARSE_FIRST] = coefficients
    return _butterflies(natural) // SIZE


def nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centre of each point, of equally near ones the first, and the squared distance; both in coefficients."""
    total = np.zeros((len(points), len(centres)), np.int64)
    point, centre = (x.ravel() for x in np.indices(total.shape))
    for start, end in STEPS:
        total[point, centre] += ((points[point, start:end] - centres[centre, start:end]) ** 2).sum(1)
        if start == 0:  # how near the centre is that looks nearest so far
            bound = ((points - centres[total.argmin(1)]) ** 2).sum(1)
        out = total[point, centre] > bound[point]
        total[point[out], centre[out]] = np.iinfo(np.int64).max
        point, centre = point[~out], centre[~out]
    best = total.argmin(1)
    return best, total[np.arange(len(points)), best] // SIZE


def _parts(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for at in range(0, batch.num_rows, PART):
        part = batch.slice(at, PART)
        yield part, part.column("v").flatten().to_numpy().reshape(-1, SIZE).astype(np.int64)


def _sums(points: DataFrame, centres: np.ndarray) -> dict[int, tuple[int, np.ndarray]]:
    """Number and sum of the points nearest to each centre: one row for each centre reaches the driver."""
    names = [f"c{k}" for k in range(SIZE)]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(len(centres), np.int64), np.zeros((len(centres), SIZE), np.int64)
        for batch in batches:
            for _, values in _parts(batch):
                best = nearest(values, centres)[0]
                count += np.bincount(best, minlength=len(centres))
                np.add.at(total, best, values)
        yield pa.RecordBatch.from_arrays([np.arange(len(centres)), count, *total.T.copy()], ["cluster", "n", *names])

    schema = "cluster long, n long, " + ", ".join(f"{c} long" for c in names)
    rows = points.select("v").mapInArrow(add_up, schema).groupBy("cluster").agg(
        F.sum("n").alias("n"), *(F.sum(c).alias(c) for c in names)).where("n > 0").collect()
    return {r["cluster"]: (r["n"], np.array([r[c] for c in names])) for r in rows}


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, seed: int = 2) -> DataFrame:
    """Cluster the vectors ``embedding`` of (vec_id, embedding), in steps of 1/256.

    Centroids start as the ``clusters`` vectors with the lowest SHA-256 of ``<seed>:<vec_id>``. Each round moves
    every centroid to the mean of its vectors, rounded down; one without vectors stays. Returns vec_id, cluster,
    distance (squared), cluster_inertia, inertia and centroid_sha256 for every row that ``whole_vectors`` keeps.
    Of equally near centroids the lower number wins. Repeated rows each count. With fewer vectors
    than clusters, each vector starts one; an empty table gives no rows.
    """
    def coefficients(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, values in _parts(batch):
                flat = pa.array(transform(values).ravel(), pa.int32())
                lists = pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, SIZE, dtype=np.int32), flat)
                yield pa.RecordBatch.from_arrays([part.column("vec_id"), lists], ["vec_id", "v"])

    points = stored(whole_vectors(vectors, F.col("vec_id").cast("long").alias("vec_id"))
                    .mapInArrow(coefficients, "vec_id long, v array<int>"), "coefficients")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(draw.asc_nulls_last(), "v").limit(clusters).select("v").collect()
    centres = np.array([r["v"] for r in first], np.int64).reshape(-1, SIZE)
    for _ in range(rounds if first else 0):
        for k, (n, total) in _sums(points, centres).items():
            centres[k] = transform(restore(total[None]) // n)[0]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, values in _parts(batch):
                best, distance = nearest(values, centres)
                yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(best, pa.int32()), pa.array(distance)],
                                                 ["vec_id", "cluster", "distance"])

    rows = stored(points.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters")
    inertia = dict(rows.groupBy("cluster").agg(F.sum("distance")).collect())  # one row a cluster
    about = [(k, inertia.get(k), sum(inertia.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
             for k, c in enumerate(restore(centres).tolist())]
    about = vectors.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return rows.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
