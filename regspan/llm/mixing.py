"""Mix sources to target weights by min-cost flow, repeating documents where a source is short.

Documents are added up by the set of sources they belong to. A flow routes the words of these sets to
source quotas; the second and third use of the same words cost more, so repetition is spread evenly. Each
set's share is then taken as whole documents in a seeded order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from regspan.llm.batches import stored
from regspan.llm.words import WORD

#: Uses of a document at most.
MOST = 3
_BUCKETS = 4096


def word_count(text: str) -> Column:
    """Number of words in a text column; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: Sequence[int], weights: Sequence[float] = (5, 2, 1), most: int = MOST) -> list[float]:
    """Share all words among sources by repeating weights; none gets over ``most`` times its size.

    What is above a source's limit is shared again among the rest, until none is above.
    """
    weight = [w for w, _ in zip(cycle(weights), sizes, strict=False)]
    out, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        unit = left / sum(weight[i] for i in open_)
        full = {i for i in open_ if weight[i] * unit > most * sizes[i]}
        for i in full or open_:
            out[i] = float(most * sizes[i]) if full else weight[i] * unit
        if not full:
            break
        left -= sum(out[i] for i in full)
        open_ -= full
    return out


def route(supply: Sequence[int], member: Sequence[Sequence[int]], quota: Sequence[int], most: int = MOST) -> list[int]:
    """Words that each set of documents gives, at the least cost of repetition.

    ``supply`` is the size of each set, ``member`` the sources it belongs to, ``quota`` the words each
    source wants. Using a set's words for the k-th time costs k-1 a word. Successive shortest paths fill
    as much of the quotas as the sets can give.
    """
    n, m = len(supply), len(quota)
    end = n + m + 1
    head: list[int] = []
    room: list[int] = []
    cost: list[int] = []
    arcs: list[list[int]] = [[] for _ in range(end + 1)]

    def arc(a: int, b: int, words: int, price: int) -> None:
        for start, to, r, c in ((a, b, words, price), (b, a, 0, -price)):
            arcs[start].append(len(head))
            head.append(to)
            room.append(r)
            cost.append(c)

    for i, size in enumerate(supply):
        for use in range(most):
            arc(0, 1 + i, size, use)
        for s in member[i]:
            arc(1 + i, 1 + n + s, most * size, 0)
    for s, words in enumerate(quota):
        arc(1 + n + s, end, words, 0)
    while True:
        price: list[float] = [math.inf] * (end + 1)
        price[0], by, waiting = 0, [-1] * (end + 1), [0]
        while waiting:
            later = []
            for a in waiting:
                for e in arcs[a]:
                    if room[e] and price[a] + cost[e] < price[head[e]]:
                        price[head[e]], by[head[e]] = price[a] + cost[e], e
                        later.append(head[e])
            waiting = list(dict.fromkeys(later))
        if by[end] < 0:
            break
        path, at = [], end
        while at:
            path.append(by[at])
            at = head[by[at] ^ 1]
        words = min(room[e] for e in path)
        for e in path:
            room[e] -= words
            room[e ^ 1] += words
    return [sum(room[e] for e in arcs[1 + i] if head[e] == 0) for i in range(n)]  # reversed arcs hold the flow


def plan_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), seed: int = 0) -> DataFrame:
    """How much to take of each set of sources: one row per distinct value of ``sources``.

    ``docs`` has doc_id, size and ``sources`` (array of names, null allowed as a name). Sources are
    weighted in code-point order, null last. The plan holds the set's source sizes and targets, the uses
    of every document (``whole``), and the large documents and the last small one in seeded order used once more. Only
    totals reach the driver: one row for each set of sources.
    """
    rows = stored(docs.select("doc_id", "size", "sources"), "mix")
    sets = [(tuple(r.sources), r.total or 0) for r in
            rows.groupBy("sources").agg(F.sum("size").alias("total")).collect()]
    names = sorted({s for members, _ in sets for s in members}, key=lambda s: (s is None, s or ""))
    place = {s: i for i, s in enumerate(names)}
    size = [sum(total for members, total in sets if s in members) for s in names]
    want = targets(size, weights)
    parts = route([total for _, total in sets], [sorted({place[s] for s in members}) for members, _ in sets],
                  [round(w) for w in want])
    plan = docs.sparkSession.createDataFrame(
        [(list(members), total, [size[place[s]] for s in members], [want[place[s]] for s in members],
          *(divmod(words, total) if total else (0, 0))) for (members, total), words in zip(sets, parts, strict=True)],
        "sources array<string>, total long, source_sizes array<long>, targets array<double>, whole long, rest long")
    keyed = (rows.join(F.broadcast(plan), "sources")
             .select("sources", "rest", "size", _order("size", "total", seed).alias("o")))
    running = F.sum("size").over(W.partitionBy("sources").orderBy("o", "size").rowsBetween(W.unboundedPreceding, 0))
    listed = (keyed.where("o.bucket = 0").groupBy("sources", "rest", "o").agg(F.sum("size").alias("size"))  # at most 100 rows a set
              .groupBy("sources", "rest").agg(F.sort_array(F.collect_list(F.struct("o", "size"))).alias("listed")))
    none = F.filter(F.transform("listed", lambda d: d["o"]), lambda _: F.lit(False))
    fitting = F.aggregate("listed", F.struct(F.lit(0).cast("long").alias("given"), none.alias("large")), lambda used, d: F.when(
        used["given"] + d["size"] <= F.col("rest"),
        F.struct((used["given"] + d["size"]).alias("given"), F.concat(used["large"], F.array(d["o"])).alias("large"))).otherwise(used))
    large = listed.select("sources", fitting.alias("used")).select("sources", "used.*")
    small = (keyed.where("o.bucket > 0").join(F.broadcast(large.select("sources", "given")), "sources", "left")
             .withColumn("rest", F.col("rest") - F.coalesce("given", F.lit(0))))
    before = F.sum("words").over(W.partitionBy("sources").orderBy("bucket")) - F.col("words")
    edge = (small.groupBy("sources", "rest", F.col("o.bucket").alias("bucket")).agg(F.sum("size").alias("words"))
            .withColumn("left", F.col("rest") - before).where("left > 0"))
    edge = edge.groupBy("sources").agg(F.max("bucket").alias("bucket"), F.min_by("left", -F.col("bucket")).alias("left"))
    near = small.join(F.broadcast(edge), "sources")
    within = near.where("o.bucket = bucket").withColumn("middle", running - F.col("size") / 2).where("middle <= left")
    last_small = (near.where("o.bucket < bucket").select("sources", "o").unionByName(within.select("sources", "o"))
                  .groupBy("sources").agg(F.max("o").alias("last_small")))
    return plan.join(large.drop("given"), "sources", "left").join(last_small, "sources", "left").drop("rest")


def _order(size: str, total: str, seed: int) -> Column:
    """A document's place in the seeded order of its set. Those over a hundredth of the set come first, so
    that small ones settle the remainder: a large one that doesn't fit is passed over."""
    place = F.xxhash64(F.lit(seed), F.col("doc_id"))
    bucket = F.when(F.col(size) * 100 > F.col(total), 0).otherwise(1 + F.pmod(place, F.lit(_BUCKETS)))
    return F.struct(bucket.cast("int").alias("bucket"), place.alias("place"), F.col("doc_id").alias("doc_id"))


def _mixed(docs: DataFrame, weights: Sequence[float], seed: int) -> DataFrame:
    """Each row of ``docs`` as a struct, with its size, its sources' sizes and targets, and its uses."""
    sources = F.col("sources") if "sources" in docs.columns else F.array("source")
    sized = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", word_count("text").alias("size"), sources.alias("sources"))
    plan = stored(plan_mix(sized, weights, seed), "mix_plan")
    order = _order("size", "total", seed)
    chosen = F.when(order.bucket == 0, F.array_contains("large", order)).otherwise(order <= F.col("last_small"))
    more = F.coalesce(chosen, F.lit(False)).cast("long")
    copies = F.when(F.col("size") > 0, F.col("whole") + more).otherwise(0).cast("long")
    return sized.join(F.broadcast(plan), "sources").withColumn("copies", copies)


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), seed: int = 0) -> DataFrame:
    """How often the mix uses each document.

    ``docs`` has doc_id, text and source or, where documents belong to several, an array ``sources``.
    Returns doc_id, size, source_sizes and targets (one for each source of the row, in words) and copies
    for each row. Null texts have size 0 and are never used. Rows that share an id stand or fall together.
    Reruns agree.
    """
    return _mixed(docs, weights, seed).select("doc_id", "size", "source_sizes", "targets", "copies")


def repeat_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), seed: int = 0) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix uses it, with its own columns."""
    used = _mixed(docs, weights, seed).where("copies > 0")
    return used.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
