"""Ready-to-run corpus jobs over a folder of Parquet tables: ``documents`` and, for classifiers, ``labels``.

Each takes (spark, folder) and returns a DataFrame over all documents of the folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regspan.llm import (
    bpe, clusters, exact_dedup, language, line_dedup, mixing, near_copies, passages, perplexity, quality, toxicity,
)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def embeddings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/embeddings.parquet")


def tokenizer_path() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document."""
    return toxicity.score_toxicity(documents(spark, folder), labels(spark, folder))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition rules and perplexity band of every document."""
    return perplexity.apply_quality_rules(documents(spark, folder))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document, and which one stays."""
    return exact_dedup.find_copies(documents(spark, folder))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document."""
    return quality.score_quality(documents(spark, folder), labels(spark, folder))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document after lines that others share are dropped, as counts and a digest of its text."""
    return line_dedup.drop_repeated_lines(documents(spark, folder)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    return language.identify_language(documents(spark, folder))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies of every document, and its number of links."""
    return near_copies.join_near_copies(documents(spark, folder))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's tokens, and digest of their decoded text."""
    return bpe.token_digests(documents(spark, folder), tokenizer_path())


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources by the weights 5, 2, 1 takes of every document."""
    return mixing.mix_sources(documents(spark, folder)).select(
        "doc_id", "size", F.col("source_sizes")[0].alias("source_size"), F.col("targets")[0].alias("target"),
        (F.col("size") * F.col("copies")).alias("taken"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of every document that an earlier one holds too."""
    return passages.find_passages(documents(spark, folder))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector after five rounds around 40 centroids."""
    return clusters.cluster_vectors(embeddings(spark, folder))
