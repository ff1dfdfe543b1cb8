"""Vector search and clustering against plain whole-number arithmetic, and fingerprints by their own rules."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from regspan.llm import clusters, fingerprints, hard_negatives
from texts import ODD, corpus

ODD_VECTORS = [None, [], [0.5] * 63, [0.5] * 63 + [None], [0.5] * 63 + [float("nan")], [0.5] * 63 + [float("inf")]]


def table(spark, vectors, labels=None):
    """Vectors with ids from 0, columns with names that could clash with inner ones, and odd rows at the end."""
    n = len(vectors)
    rows = [(i, v, int(labels[i]) if labels is not None else 1, "v", 0, "g") for i, v in enumerate([*vectors, *ODD_VECTORS][:n])]
    rows += [(n + i, v, 1, "v", 0, "g") for i, v in enumerate(ODD_VECTORS)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, v string, cluster int, g string")


def made_up(seed, n, spread=0.3):
    """Vectors around seven points, each ninth one equal to the one before."""
    draw = np.random.default_rng(seed)
    rows = draw.normal(0, 0.2, (7, 64))[draw.integers(0, 7, n)] + draw.normal(0, spread, (n, 64))
    rows[8::9] = rows[7:-1:9][:len(rows[8::9])]
    return rows


def steps(vectors):
    return [[math.floor(x * 256) for x in v] for v in vectors]


def test_transform_keeps_distances_and_can_be_undone():
    rows = np.random.default_rng(1).integers(-2**23, 2**23, (50, 64))
    told = clusters.transform(rows)
    assert (clusters.restore(told) == rows).all()
    assert (told[:, 0] == rows.sum(1)).all()  # the coarsest pattern never changes its sign
    assert int(((told[0] - told[1]).astype(object) ** 2).sum()) == 64 * int(((rows[0] - rows[1]).astype(object) ** 2).sum())


def test_nearest_centre_is_the_first_of_equally_near_ones():
    draw = np.random.default_rng(2)
    points, centres = draw.integers(-2, 3, (500, 64)), draw.integers(-2, 3, (30, 64))
    centres[20:] = centres[:10]
    best, distance = clusters.nearest(clusters.transform(points), clusters.transform(centres))
    plain = ((points[:, None] - centres[None]) ** 2).sum(2)
    assert (best == plain.argmin(1)).all() and (distance == plain.min(1)).all()


@pytest.mark.parametrize("n", [700, 3, 0])
def test_clusters(spark, n):
    vectors = made_up(3, n)
    rows = steps(vectors)
    order = sorted(range(n), key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:12]
    centres = [rows[i] for i in order]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(r, c)), k) for k, c in enumerate(centres)) for r in rows]

    for _ in range(3):
        told = assign()
        for k in range(len(centres)):
            members = [r for r, (_, at) in zip(rows, told) if at == k]
            if members:
                centres[k] = [sum(x) // len(members) for x in zip(*members)]
    told = assign()
    expected = [(i, k, d, sum(e for e, at in told if at == k), sum(e for e, _ in told),
                 hashlib.sha256(",".join(map(str, centres[k])).encode()).hexdigest()) for i, (d, k) in enumerate(told)]
    got = clusters.cluster_vectors(table(spark, vectors.tolist()), clusters=12, rounds=3)
    assert sorted(map(tuple, got.collect())) == expected


@pytest.mark.parametrize("n", [900, 5, 0])
def test_hard_negatives(spark, n, monkeypatch):
    monkeypatch.setattr(hard_negatives, "GROUP", 7)
    vectors = made_up(4, n)
    labels = np.random.default_rng(5).integers(0, 4, n)
    labels[labels == 3] = 0  # a hot label
    rows = np.array(steps(vectors), np.int64).reshape(n, 64)
    expected = []
    for a in range(0, n, 40):
        scores = (rows @ rows[a]).tolist()
        order = sorted(range(n), key=lambda i: (-scores[i], i))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            near = [i for i in order if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]][:5]
            expected += [(a, p, k, i, scores[p], scores[i]) for k, i in enumerate(near, 1)]
    given = table(spark, vectors.tolist(), labels)
    if n:
        given = given.unionByName(given.where("vec_id < 50")).unionByName(given.limit(3).withColumn("label", F.lit(None).cast("int")))
        assert len(expected) > 5 or n < 10
    got = hard_negatives.mine_hard_negatives(given, F.col("vec_id") % 40 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_fingerprints_follow_paragraphs(spark):
    long = "\n".join(f"paragraph {i} of a very long text" for i in range(30_000))
    texts = [*ODD, "a b\nc d\n", "\nc d\na b", "a b\nc d", "", "x\ny", long, long + "\nand one more", long.replace("very", "rather")]
    at = len(ODD)
    docs = corpus(spark, texts).withColumn("p", fingerprints.fingerprint("text"))
    prints = [r["p"] for r in docs.orderBy("doc_id").collect()]
    both = docs.select(fingerprints.compare_texts("text", F.reverse("text"), "text").alias("c"), "p", fingerprints.fingerprint(F.reverse("text")).alias("q"))
    for r in both.select("*", fingerprints.likeness("p", "q").alias("near")).collect():
        assert r["c"]["fingerprints"] == [r["p"], r["q"], r["p"]] and r["c"]["near"] == [1, r["near"], 1]
    assert prints[at] == prints[at + 1] != prints[at + 2]
    assert prints[0] == prints[1] == prints[at + 3]
    assert len(set(prints)) == len(texts) - 3
    pairs = [(prints[at], prints[at + 2]), (prints[at + 2], prints[1]), (prints[-3], prints[-2]), (prints[-3], prints[-1]), (prints[at], prints[-1]), (None, prints[0])]
    got = spark.createDataFrame(pairs, "a string, b string").select(
        fingerprints.likeness("a", "b").alias("near"), fingerprints.with_paragraphs("a", "b").alias("more"),
        fingerprints.without_paragraphs("a", "b").alias("less")).collect()
    assert got[0]["less"] == prints[1]  # one empty paragraph is left
    assert got[1]["more"] == prints[at]
    assert got[2]["near"] > 0.99 and 0.3 < got[3]["near"] < 0.9 and got[4]["near"] < 0.1
    assert got[5]["near"] is None
