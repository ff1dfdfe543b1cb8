"""Data-quality reports over raw records and consistency checks over stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from regspan.operators.pairs import RECORD_KEY, rejected_rows, with_id_and_codes
from regspan.operators.snapshots import loaded_records
from regspan.sources.catalog import Calendar


def _records_with_ids(records: DataFrame, calendar: Calendar) -> DataFrame:
    """One row per record of a loaded month with a valid id: month, shard, cnpj, codes."""
    return (
        with_id_and_codes(loaded_records(records, calendar))
        .where(F.col("cnpj").isNotNull())
        .dropDuplicates(RECORD_KEY)
    )


def duplicate_records_report(records: DataFrame, calendar: Calendar) -> DataFrame:
    """Ids listed more than once in one month's dump, and whether the copies disagree."""
    r = _records_with_ids(records, calendar)
    g = r.groupBy("month", "cnpj").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("shard").alias("shards"),
        (F.count_distinct(F.array_join("codes", ",")) > 1).alias("differing"),
    )
    return g.where(F.col("records") >= 2)


def ids_without_codes(records: DataFrame, calendar: Calendar) -> DataFrame:
    """Ids present in a month's dump none of whose records there yields a code."""
    r = _records_with_ids(records, calendar)
    g = r.groupBy("month", "cnpj").agg(
        F.count(F.lit(1)).alias("records"), F.max(F.size("codes")).alias("most")
    )
    return g.where(F.col("most") == 0).select("month", "cnpj", "records")


def shard_quality_report(records: DataFrame, files: DataFrame) -> DataFrame:
    """Per shard: records, rejected records, pairs and ids produced, and landing time."""
    per = with_id_and_codes(records).dropDuplicates(RECORD_KEY)
    rej = rejected_rows(records).groupBy("shard").agg(F.count(F.lit(1)).alias("rejected"))
    base = per.groupBy("shard").agg(
        F.min("month").alias("month"), F.count(F.lit(1)).alias("records")
    )
    pairs = (
        per.where(F.col("cnpj").isNotNull())
        .select("shard", "cnpj", F.explode("codes").alias("cnae"))
        .groupBy("shard")
        .agg(
            F.count_distinct("cnpj", "cnae").alias("pairs"),
            F.count_distinct("cnpj").alias("ids"),
        )
    )
    landed = files.select(F.col("path").alias("shard"), "landed_at")
    out = base.join(rej, "shard", "left").join(pairs, "shard", "left").join(landed, "shard", "left")
    return out.select(
        "shard",
        "month",
        "records",
        F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
        F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"),
        F.coalesce("ids", F.lit(0)).cast("bigint").alias("ids"),
        "landed_at",
    )


def as_of_equals_snapshot_check(
    spark: SparkSession, intervals: DataFrame, snapshots: DataFrame, calendar: Calendar
) -> DataFrame:
    """Per calendar month of the span: pairs valid in the history but not expected, and
    the reverse. Expected is the month's snapshot, or for a month without a dump the
    pairs held by both neighbouring loaded months."""
    span = calendar.span()
    months = F.array(*[F.lit(m) for m in span])
    valid = intervals.select(
        "cnpj",
        "cnae",
        F.explode(
            F.filter(
                months,
                lambda m: (F.col("valid_from_month") <= m)
                & (F.col("valid_to_month").isNull() | (F.col("valid_to_month") >= m)),
            )
        ).alias("month"),
    ).withColumn("in_hist", F.lit(1))
    expected = snapshots.select("month", "cnpj", "cnae")
    loaded = set(calendar.months)
    for gap in (m for m in span if m not in loaded):
        before = max(m for m in calendar.months if m < gap)
        after = min(m for m in calendar.months if m > gap)
        both = (
            snapshots.where(F.col("month").isin(before, after))
            .groupBy("cnpj", "cnae")
            .agg(F.count_distinct("month").alias("n"))
            .where(F.col("n") == 2)
            .select(F.lit(gap).alias("month"), "cnpj", "cnae")
        )
        expected = expected.unionByName(both)
    expected = expected.withColumn("in_exp", F.lit(1))
    j = valid.join(expected, ["month", "cnpj", "cnae"], "full_outer")
    per = j.groupBy("month").agg(
        F.count_if(F.col("in_exp").isNull()).alias("only_history"),
        F.count_if(F.col("in_hist").isNull()).alias("only_expected"),
    )
    grid = spark.createDataFrame([(m,) for m in span], StructType([StructField("month", StringType())]))
    out = grid.join(per, "month", "left").select(
        "month",
        F.coalesce("only_history", F.lit(0)).cast("bigint").alias("only_history"),
        F.coalesce("only_expected", F.lit(0)).cast("bigint").alias("only_expected"),
    )
    return out.withColumn("ok", (F.col("only_history") == 0) & (F.col("only_expected") == 0))


def compare_intervals(updates: DataFrame, backfilled: DataFrame) -> DataFrame:
    """Multiset comparison of two interval sets, NULL equal to NULL, in one shuffle."""
    cols = ["cnpj", "cnae", "valid_from_month", "valid_to_month"]
    a = updates.select(*cols, F.lit(1).alias("a"), F.lit(0).alias("b"))
    b = backfilled.select(*cols, F.lit(0).alias("a"), F.lit(1).alias("b"))
    g = a.unionByName(b).groupBy(*cols).agg(F.sum("a").alias("na"), F.sum("b").alias("nb"))
    r = g.agg(
        F.coalesce(F.sum("na"), F.lit(0)).cast("bigint").alias("intervals_updates"),
        F.coalesce(F.sum("nb"), F.lit(0)).cast("bigint").alias("intervals_backfill"),
        F.coalesce(F.sum(F.greatest(F.col("na") - F.col("nb"), F.lit(0))), F.lit(0))
        .cast("bigint").alias("only_updates"),
        F.coalesce(F.sum(F.greatest(F.col("nb") - F.col("na"), F.lit(0))), F.lit(0))
        .cast("bigint").alias("only_backfill"),
    )
    return r.withColumn("ok", (F.col("only_updates") == 0) & (F.col("only_backfill") == 0))
