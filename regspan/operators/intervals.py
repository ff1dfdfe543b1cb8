"""Type-2 validity intervals of (id, code) pairs over the sequence of loaded months.

Both interval ends are inclusive and count *loaded* months: a month without any dump
(a gap in the calendar) never breaks a run, a loaded month without the pair does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from regspan.operators.presence import combine, months_held, runs_of_months
from regspan.sources.catalog import Calendar

PAIR = ["cnpj", "cnae"]

INTERVAL_SCHEMA = StructType(
    [
        StructField("cnpj", StringType(), True),
        StructField("cnae", StringType(), True),
        StructField("valid_from_month", StringType(), True),
        StructField("valid_to_month", StringType(), True),
    ]
)


def with_ordinal(spark: SparkSession, df: DataFrame, calendar: Calendar, col: str = "month",
                 out: str = "ordinal") -> DataFrame:
    """Attach the 1-based loaded-month position of ``col``; the calendar is broadcast."""
    cal = F.broadcast(
        calendar.to_df(spark).select(F.col("month").alias("_m"), F.col("ordinal").alias(out))
    )
    return df.join(cal, df[col] == cal["_m"], "inner").drop("_m")


def backfill(spark: SparkSession, snapshots: DataFrame, calendar: Calendar) -> DataFrame:
    """All validity intervals in one pass; runs reaching the last month stay open."""
    if not calendar.months:
        return spark.createDataFrame([], INTERVAL_SCHEMA)
    return runs_of_months(combine(months_held(spark, snapshots, calendar), calendar), calendar)


def open_after_each_month(spark: SparkSession, snapshots: DataFrame, calendar: Calendar) -> DataFrame:
    """The open table after each loaded month: every snapshot row with its run's start.

    Each interval is unfolded into its loaded months, so only one bitmap a pair is grouped and no month is sorted.
    """
    if not calendar.months:
        return spark.createDataFrame([], "month string, cnpj string, cnae string, valid_from_month string")
    months, first, last = F.array(*(F.lit(m) for m in calendar.months)), F.col("valid_from_month"), F.col("valid_to_month")
    held = F.filter(months, lambda m: (m >= first) & (last.isNull() | (m <= last)))
    return backfill(spark, snapshots, calendar).select(F.explode(held).alias("month"), *PAIR, "valid_from_month")


def close_intervals(spark: SparkSession, intervals: DataFrame, calendar: Calendar) -> DataFrame:
    """Closed intervals with the month whose update closes them (the next loaded month)."""
    cal = F.broadcast(
        calendar.to_df(spark).select(
            F.col("month").alias("closing_month"), F.col("prev_month").alias("_p")
        )
    )
    closed = intervals.where(F.col("valid_to_month").isNotNull())
    return closed.join(cal, closed["valid_to_month"] == cal["_p"], "inner").select(
        F.col("closing_month").alias("month"), *PAIR, "valid_from_month", "valid_to_month"
    )


def valid_at(intervals: DataFrame, month: str) -> DataFrame:
    """Pairs valid at ``month``: from <= month and (open or to >= month), as text."""
    m = F.lit(month)
    return intervals.where(
        (F.col("valid_from_month") <= m)
        & (F.col("valid_to_month").isNull() | (F.col("valid_to_month") >= m))
    )


def interval_lengths(spark: SparkSession, intervals: DataFrame, calendar: Calendar) -> DataFrame:
    """Intervals with their start and end ordinals (end = last month when open)."""
    i = intervals.withColumn("_end", F.coalesce("valid_to_month", F.lit(calendar.last)))
    i = with_ordinal(spark, i, calendar, "valid_from_month", "from_ord")
    i = with_ordinal(spark, i, calendar, "_end", "to_ord")
    return i.withColumn("length", F.col("to_ord") - F.col("from_ord") + 1)


def interval_length_distribution(
    spark: SparkSession, intervals: DataFrame, calendar: Calendar
) -> DataFrame:
    i = interval_lengths(spark, intervals, calendar)
    return i.groupBy("length").agg(
        F.count_if(F.col("valid_to_month").isNotNull()).alias("closed"),
        F.count_if(F.col("valid_to_month").isNull()).alias("open"),
    )


def pair_stats(spark: SparkSession, intervals: DataFrame, calendar: Calendar) -> DataFrame:
    """Per pair: interval count, first start, last end, months present and absent."""
    i = interval_lengths(spark, intervals, calendar)
    g = i.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("intervals"),
        F.min("valid_from_month").alias("first_from"),
        F.min("from_ord").alias("first_ord"),
        F.max("to_ord").alias("last_ord"),
        F.max("_end").alias("last_month"),
        F.max_by("valid_to_month", "valid_from_month").alias("last_to"),
        F.sum("length").alias("months_present"),
        F.max(F.col("valid_to_month").isNull()).alias("is_open"),
    )
    return g.withColumn(
        "months_absent", F.col("last_ord") - F.col("first_ord") + 1 - F.col("months_present")
    )


def returning_pairs(spark: SparkSession, intervals: DataFrame, calendar: Calendar) -> DataFrame:
    return (
        pair_stats(spark, intervals, calendar)
        .where(F.col("intervals") >= 2)
        .select(*PAIR, "intervals", "first_from", "last_to",
                F.col("months_absent").cast("bigint").alias("months_absent"))
    )


def pair_presence_summary(spark: SparkSession, intervals: DataFrame, calendar: Calendar) -> DataFrame:
    return pair_stats(spark, intervals, calendar).select(
        *PAIR,
        F.col("first_from").alias("first_month"),
        "last_month",
        F.col("months_present").cast("bigint").alias("months_present"),
        "intervals",
        "is_open",
    )


def id_lifecycle(snapshots: DataFrame, calendar: Calendar) -> DataFrame:
    per_month = snapshots.groupBy("cnpj", "month").agg(F.count(F.lit(1)).alias("n"))
    return per_month.groupBy("cnpj").agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count(F.lit(1)).alias("months_present"),
        F.max("n").alias("max_codes"),
        (F.max("month") == F.lit(calendar.last)).alias("is_current"),
    )


def interval_integrity_check(
    spark: SparkSession, intervals: DataFrame, calendar: Calendar
) -> DataFrame:
    """Every broken interval: overlaps, inverted ends, extra open rows, unloaded ends."""
    months = list(calendar.months)
    last = calendar.last
    end = F.coalesce("valid_to_month", F.lit(last))
    i = intervals.withColumn("_end", end)
    w = Window.partitionBy(*PAIR).orderBy("valid_from_month", "_end")
    prev_end = F.max("_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    w_open = Window.partitionBy(*PAIR).orderBy("valid_from_month")
    open_rank = F.sum(F.col("valid_to_month").isNull().cast("int")).over(
        w_open.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    tagged = i.select(
        *PAIR,
        "valid_from_month",
        "valid_to_month",
        (prev_end >= F.col("valid_from_month")).alias("overlap"),
        (F.col("valid_from_month") > F.col("valid_to_month")).alias("inverted"),
        (F.col("valid_to_month").isNull() & (open_rank > 1)).alias("two_open"),
        (
            ~F.col("valid_from_month").isin(months)
            | (F.col("valid_to_month").isNotNull() & ~F.col("valid_to_month").isin(months))
        ).alias("bad_month"),
    )
    kinds = F.filter(
        F.array(
            *[F.when(F.coalesce(F.col(k), F.lit(False)), F.lit(k)) for k in
              ("overlap", "inverted", "two_open", "bad_month")]
        ),
        lambda x: x.isNotNull(),
    )
    return tagged.select(F.explode(kinds).alias("kind"), *PAIR, "valid_from_month").distinct()
