"""What the history showed at any time: validity intervals with the time span in which readers saw them.

A loaded month is applied when all its regular shards and those of earlier months have landed. A pair is known
to hold in a month from then on, or from the landing of the late shard that first brings it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regspan.operators.intervals import PAIR
from regspan.operators.pairs import record_pairs
from regspan.operators.snapshots import loaded_records, shard_lateness
from regspan.sources.catalog import Calendar


def applied_times(files: DataFrame, calendar: Calendar) -> DataFrame:
    """Each loaded month with its position, when it was applied, and when the next one was."""
    regular = shard_lateness(files).where(~F.col("late") & F.col("month").isin(list(calendar.months)))
    w = Window.orderBy("month")  # one row a month
    return (
        regular.groupBy("month").agg(F.max("landed_at").alias("landed"))
        .select("month", F.row_number().over(w).alias("ordinal"), F.max("landed").over(w).alias("applied"))
        .withColumn("next_applied", F.lead("applied").over(w))
    )


def known_pairs(records: DataFrame, files: DataFrame, calendar: Calendar) -> DataFrame:
    """Each pair and loaded month that it ever held in, with the time from which that is known."""
    landed = shard_lateness(files).select("shard", "landed_at")
    first = (record_pairs(loaded_records(records, calendar)).select("month", "shard", *PAIR)
             .join(landed, "shard").groupBy("month", *PAIR).agg(F.min("landed_at").alias("landed")))
    return (first.join(F.broadcast(applied_times(files, calendar)), "month")
            .withColumn("known", F.greatest("landed", "applied")).drop("landed", "applied"))


def bitemporal_history(spark: SparkSession, records: DataFrame, files: DataFrame, calendar: Calendar) -> DataFrame:
    """One row per interval and unbroken span of time in which the history holds exactly that interval.

    An interval can start only where the month before was absent while its first month was known. There are
    few such starts, so each is joined with the later months of its run. A pair has at most one row a month.
    """
    if not calendar.months:
        return spark.createDataFrame([], "cnpj string, cnae string, valid_from_month string, valid_to_month string, "
                                         "known_from timestamp, known_to timestamp")
    pair = Window.partitionBy(*PAIR).orderBy("ordinal")

    def beside(step, by: int):
        return F.when(step("ordinal").over(pair) == F.col("ordinal") + by, step("known").over(pair))

    months = known_pairs(records, files, calendar).select(
        "*", (F.col("ordinal") - F.row_number().over(pair)).alias("run"),
        beside(F.lag, -1).alias("before"), beside(F.lead, 1).alias("after"))
    starts = months.where(F.col("before").isNull() | (F.col("before") > F.col("known"))).select(
        *PAIR, "run", F.col("month").alias("valid_from_month"), F.col("ordinal").alias("start"), F.col("before").alias("until"))
    since_start = Window.partitionBy(*PAIR, "start").orderBy("ordinal")
    spans = (starts.join(months.drop("before"), [*PAIR, "run"]).where(F.col("ordinal") >= F.col("start"))
             .withColumn("whole", F.max("known").over(since_start)))
    closed = spans.where(F.col("next_applied").isNotNull()).select(
        *PAIR, "valid_from_month", F.col("month").alias("valid_to_month"),
        F.greatest("whole", "next_applied").alias("known_from"), F.least("until", "after").alias("known_to"))
    # An open interval ends in the last month applied; it goes on when the next month holds the pair too.
    some_time = F.col("known_to").isNull() | (F.col("known_from") < F.col("known_to"))
    pieces = spans.select(*PAIR, "valid_from_month", F.col("whole").alias("known_from"),
                          F.least("until", "next_applied").alias("known_to")).where(some_time)
    by_time = Window.partitionBy(*PAIR, "valid_from_month").orderBy("known_from")
    begins = F.when(F.lag("known_to").over(by_time) == F.col("known_from"), 0).otherwise(1)
    still = F.max(F.col("known_to").isNull())
    opened = (pieces.withColumn("begins", begins).withColumn("span", F.sum("begins").over(by_time))
              .groupBy(*PAIR, "valid_from_month", "span")
              .agg(F.min("known_from").alias("known_from"), F.when(~still, F.max("known_to")).alias("known_to"))
              .select(*PAIR, "valid_from_month", F.lit(None).cast("string").alias("valid_to_month"), "known_from", "known_to"))
    return closed.where(some_time).unionByName(opened)
