"""Fast estimates for dashboards: mergeable sketches instead of exact distincts.

HyperLogLog++ (``approx_count_distinct``) keeps a fixed-size register array per group;
partial sketches are built map-side and only sketches cross the shuffle, so the cost
does not grow with the rows of a hot group. Register merges are order-independent, so
the estimate does not depend on how rows are split into partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regspan.operators.pairs import record_pairs
from regspan.operators.snapshots import loaded_records
from regspan.sources.catalog import Calendar

# Ids per code: a sketch of 2**14 registers is exact for small groups and has a relative
# standard error of 0.8% beyond (5% bound). Monthly pair and id counts: 0.5% (3% bound).
SKETCH_BITS = 14
MONTH_COUNT_RSD = 0.005


def approx_ids_per_code_month(records: DataFrame, calendar: Calendar) -> DataFrame:
    p = record_pairs(loaded_records(records, calendar))
    return p.groupBy("month", "cnae").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("cnpj", SKETCH_BITS)).cast("double").alias("ids_est")
    )


def approx_pair_counts_by_month(spark: SparkSession, records: DataFrame, calendar: Calendar) -> DataFrame:
    p = record_pairs(loaded_records(records, calendar))
    est = p.groupBy("month").agg(
        F.approx_count_distinct(F.concat("cnpj", "cnae"), MONTH_COUNT_RSD).alias("pairs_est"),
        F.approx_count_distinct("cnpj", MONTH_COUNT_RSD).alias("ids_est"),
    )
    cal = F.broadcast(calendar.to_df(spark).select("month"))
    return cal.join(est, "month", "left").select(
        "month",
        F.coalesce("pairs_est", F.lit(0)).cast("double").alias("pairs_est"),
        F.coalesce("ids_est", F.lit(0)).cast("double").alias("ids_est"),
    )


def approx_codes_per_id_quantiles(snapshots: DataFrame, accuracy: int = 10000) -> DataFrame:
    """p50, p90 and p99 of codes per id per month; rank error at most N / accuracy."""
    n = snapshots.groupBy("month", "cnpj").agg(F.count(F.lit(1)).alias("n"))
    q = n.groupBy("month").agg(
        F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy).alias("q")
    )
    return q.select(
        "month",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )
