"""Validity intervals without the endings that only a missing record causes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regspan.operators.intervals import PAIR, with_ordinal
from regspan.sources.catalog import Calendar


def missing_records(spark: SparkSession, ids: DataFrame, calendar: Calendar) -> DataFrame:
    """The spans of loaded months in which an id has no record, between two months in which it has one.

    ``ids`` has month and cnpj. Returns cnpj, last_seen, seen_again and missed, the number of months between.
    """
    w = Window.partitionBy("cnpj").orderBy("ordinal")
    return (with_ordinal(spark, ids.select("month", "cnpj").distinct(), calendar)
            .select("cnpj", F.lag("month").over(w).alias("last_seen"), F.col("month").alias("seen_again"),
                    (F.col("ordinal") - F.lag("ordinal").over(w) - 1).cast("long").alias("missed"))
            .where("missed > 0"))


def bridge_missing_records(intervals: DataFrame, missing: DataFrame) -> DataFrame:
    """Join two intervals of a pair into one where the id had no record at all between them.

    ``bridged`` counts the months without a record in an interval. A code that was dropped while the id had a
    record still ends. Only the ends of intervals are compared, so nothing is spelled out by month.
    """
    w = Window.partitionBy(*PAIR).orderBy("valid_from_month")
    ends = intervals.withColumn("last_seen", F.lag("valid_to_month").over(w))
    spans = ends.join(missing.withColumnRenamed("seen_again", "valid_from_month"), ["cnpj", "last_seen", "valid_from_month"], "left")
    runs = spans.withColumn("run", F.count_if(F.col("missed").isNull()).over(w))
    return runs.groupBy(*PAIR, "run").agg(
        F.min("valid_from_month").alias("valid_from_month"), F.max_by("valid_to_month", "valid_from_month").alias("valid_to_month"),
        F.coalesce(F.sum("missed"), F.lit(0)).alias("bridged")).drop("run")
