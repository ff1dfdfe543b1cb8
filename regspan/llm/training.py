"""Bounded, repeatable samples of labelled documents, and fixed held-out folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """Whether a document belongs to a fold by the CRC-32 of its id as text; false for a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, held_out: Column, rows: int) -> DataFrame:
    """Up to ``rows`` labelled documents outside the held-out fold, as (doc_id, text, label).

    The lowest hashes of doc_id are taken, so reruns agree. Of a repeated id, the highest label counts.
    At most ``rows`` ids are broadcast, so no text is shuffled.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out)
        .groupBy("doc_id").agg(F.max(label).cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
