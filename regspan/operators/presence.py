"""In which loaded months each pair was held, as one bit a month.

A row of a bitmap table is a pair with one or more words of 62 bits. Bitmaps combine before they are shuffled, and intervals
are read off their runs of bits, without sorting or comparing months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regspan.sources.catalog import Calendar

PAIR = ["cnpj", "cnae"]
BITS = 62


def _words(calendar: Calendar) -> list[str]:
    return [f"word{k}" for k in range(-(-len(calendar.months) // BITS) or 1)]


def _masks(spark: SparkSession, calendar: Calendar, bits_of) -> DataFrame:
    """One row a loaded month (mask_month and words), with the bits that ``bits_of`` gives for its place."""
    words = _words(calendar)
    rows = [(m, *((bits_of(i) >> BITS * k) & ((1 << BITS) - 1) for k in range(len(words)))) for i, m in enumerate(calendar.months)]
    return F.broadcast(spark.createDataFrame(rows, "mask_month string, " + ", ".join(f"{w} long" for w in words)))


def combine(bitmaps: DataFrame, calendar: Calendar, *also: str) -> DataFrame:
    """One bitmap a pair: all months of its rows. Of the columns ``also``, each pair keeps its least value."""
    return bitmaps.groupBy(*PAIR).agg(*(F.bit_or(w).alias(w) for w in _words(calendar)), *(F.min(c).alias(c) for c in also))


def months_held(spark: SparkSession, snapshots: DataFrame, calendar: Calendar, *also: str) -> DataFrame:
    """A bitmap for each row of (month, cnpj, cnae), with its columns ``also``; rows of other months are left out."""
    masks = _masks(spark, calendar, lambda i: 1 << i)
    return snapshots.join(masks, F.col("month") == F.col("mask_month")).select(*PAIR, *_words(calendar), *also)


def interval_bits(spark: SparkSession, intervals: DataFrame, calendar: Calendar) -> DataFrame:
    """A bitmap for each validity interval; an open one lasts to the last month of the calendar."""
    words = _words(calendar)
    up_to = _masks(spark, calendar, lambda i: (2 << i) - 1)
    before = _masks(spark, calendar, lambda i: (1 << i) - 1).select(F.col("mask_month").alias("first"), *(F.col(w).alias(f"{w}_out") for w in words))
    return (intervals.join(up_to, F.coalesce("valid_to_month", F.lit(calendar.last)) == F.col("mask_month"))
            .join(before, F.col("valid_from_month") == F.col("first"))
            .select(*PAIR, *(F.col(w).bitwiseXOR(F.col(f"{w}_out")).alias(w) for w in words)))


def runs_of_months(bitmaps: DataFrame, calendar: Calendar, *also: str) -> DataFrame:
    """The validity intervals of each pair's bitmap, with its columns ``also``; a run that reaches the last month stays open."""
    n = len(calendar.months)
    months = F.array(*(F.lit(m) for m in calendar.months))
    words = _words(calendar)

    def places(neighbours: list[str]) -> Column:
        """The months held without the neighbouring one, in order."""
        found = []
        for k, (word, near) in enumerate(zip(words, neighbours, strict=True)):
            last = min(BITS, n - BITS * k) - 1
            bits = f"filter(sequence(0, {last}), i -> (shiftright({word} & ~({near}), i) & 1) = 1)"
            found.append(F.expr(f"transform({bits}, i -> i + {BITS * k})" if k else bits))
        return F.concat(*found)

    before = [f"shiftleft({w}, 1)" + (f" | shiftright({words[k - 1]}, {BITS - 1})" if k else "") for k, w in enumerate(words)]
    after = [f"shiftright({w}, 1)" + (f" | shiftleft({words[k + 1]} & 1, {BITS - 1})" if k + 1 < len(words) else "") for k, w in enumerate(words)]
    at = bitmaps.select(*PAIR, *also, F.explode(F.arrays_zip(places(before).alias("first"), places(after).alias("last"))).alias("run"))
    first, last = F.col("run")["first"], F.col("run")["last"]
    return at.select(*PAIR, F.get(months, first).alias("valid_from_month"), F.when(last < n - 1, F.get(months, last)).alias("valid_to_month"), *also)
