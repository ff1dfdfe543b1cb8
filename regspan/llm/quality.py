"""Quality scores: histogram gradient-boosted trees over statistics of the whole text."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regspan.llm.batches import text_function
from regspan.llm.boosting import Trees, fit_trees, sigmoid
from regspan.llm.training import in_fold, labelled_sample
from regspan.llm.words import span_hashes, spans, text_bytes, windows


def statistics(text: str | None) -> list[float]:
    """Statistics of one whole text: sizes, character classes, repetition, and line and word shapes."""
    data = text_bytes(text)
    start, end = spans(data)
    length = end - start
    n, size = max(1, len(start)), max(1, len(data))
    hashes = span_hashes(data, start, end)
    distinct, counts = np.unique(hashes, return_counts=True)
    pairs, triples = windows(hashes, 2), windows(hashes, 3)
    char = np.bincount(data, minlength=256)
    upper, lower, wide = int(char[65:91].sum()), int(char[97:123].sum()), int(char[192:].sum())
    breaks = np.flatnonzero(data == 10)
    lines = np.diff(np.concatenate([[-1], breaks, [len(data)]])) - 1
    last = data[end - 1] if len(end) else data[:0]
    first = data[start] if len(start) else data[:0]
    return [
        np.log1p(len(start)), length.mean() if len(start) else 0.0, length.std() if len(start) else 0.0,
        len(distinct) / n, counts.max(initial=0) / n,
        len(np.unique(pairs)) / max(1, len(pairs)), len(np.unique(triples)) / max(1, len(triples)),
        (hashes[1:] == hashes[:-1]).mean() if len(hashes) > 1 else 0.0,
        upper / max(1, upper + lower + wide), char[48:58].sum() / size, char[[44, 46]].sum() / n,
        char[[33, 63]].sum() / n, char[[35, 36, 37, 38, 42]].sum() / n, char[124] / n,
        char[[60, 62, 91, 92, 93, 95, 123, 125]].sum() / size, char[64] / n, char[58] / n,
        np.isin(last, (33, 44, 46, 58, 59, 63)).mean() if len(last) else 0.0,
        ((first >= 65) & (first <= 90)).mean() if len(first) else 0.0,
        np.log1p(len(lines)), np.log1p(lines.mean()), (lines == 0).mean(),
        len(np.unique(span_hashes(data, np.concatenate([[0], breaks + 1]), np.append(breaks, len(data))))) / len(lines),
    ]


WIDTH = len(statistics(None))


def fit(sample: DataFrame) -> Trees:
    """Fit trees on a bounded sample of (doc_id, text, label)."""
    measure = text_function("x array<double>", lambda: lambda texts: [[statistics(t) for t in texts]])
    rows = sample.select("doc_id", "label", measure("text").x.alias("x")).orderBy("doc_id").collect()
    return fit_trees(np.array([r.x for r in rows], float).reshape(-1, WIDTH), np.array([r.label for r in rows], float))


def score_quality(docs: DataFrame, labels: DataFrame, training_rows: int = 20_000) -> DataFrame:
    """Score every document; learn from labels outside the held-out quarter.

    Returns every row of ``docs`` as doc_id, held_out, score (higher: likelier good) and predicted
    (1 from a score of 0.7). Null and empty texts are scored as texts without words. At most
    ``training_rows`` labelled documents are used to fit; without any, every score is 0.5.
    """
    held_out = in_fold("doc_id", 4, 2)
    trees = fit(labelled_sample(docs, labels, "quality", held_out, training_rows))
    score = text_function("score double", lambda: lambda texts: [sigmoid(trees.margin(
        np.array([statistics(t) for t in texts], float).reshape(-1, WIDTH)))])
    return (docs.select("doc_id", held_out.alias("held_out"), score("text").score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))
