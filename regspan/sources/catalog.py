"""The catalog of landed dump files: loadable months, their shards, and member choice."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from regspan.functions.columns import is_valid_month

# A dump shard archive: `Estabelecimentos<digits>.zip`, letters in any case.
SHARD_NAME_PATTERN = r"(?i)\AEstabelecimentos[0-9]+\.zip\z"
# Archive members that hold records end in one of these, compared without case.
DATA_MEMBER_PATTERN = r"(?i)\.(csv|txt|estabele)\z"


def shard_listing(files: DataFrame) -> DataFrame:
    """Shard archives in any folder, valid month or not."""
    return files.where(F.col("file_name").rlike(SHARD_NAME_PATTERN))


def snapshot_catalog(files: DataFrame) -> DataFrame:
    """One row per loadable month: its sorted distinct shard paths and landing span."""
    shards = shard_listing(files).where(is_valid_month("month_dir"))
    return (
        shards.groupBy(F.col("month_dir").alias("month"))
        .agg(
            F.array_sort(F.collect_set("path")).alias("shards"),
            F.countDistinct("path").alias("n_shards"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        )
        .orderBy("month")
    )


def zip_member_select(files: DataFrame) -> DataFrame:
    """For every shard archive, the first data member in archive order, or why none."""
    first = F.filter("members", lambda m: m.rlike(DATA_MEMBER_PATTERN))
    member = F.element_at(first, 1)
    status = (
        F.when(F.col("members").isNull(), F.lit("unreadable"))
        .when(F.size(first) == 0, F.lit("no_data_member"))
        .otherwise(F.lit("ok"))
    )
    return shard_listing(files).select(
        "path",
        "month_dir",
        F.when(status == "ok", member).otherwise(F.lit(None).cast("string")).alias("member"),
        status.alias("status"),
    )


CALENDAR_SCHEMA = StructType(
    [
        StructField("month", StringType(), False),
        StructField("prev_month", StringType(), True),
        StructField("ordinal", LongType(), False),
    ]
)


@dataclass(frozen=True)
class Calendar:
    """The loaded months in ascending order.

    The list is small by construction (one entry per month folder holding a shard), so
    it is held on the driver and handed to executors as literals or a broadcast table.
    """

    months: tuple[str, ...]

    @classmethod
    def from_files(cls, files: DataFrame) -> "Calendar":
        rows = snapshot_catalog(files).select("month").collect()
        return cls(tuple(r["month"] for r in rows))

    @property
    def first(self) -> str | None:
        return self.months[0] if self.months else None

    @property
    def last(self) -> str | None:
        return self.months[-1] if self.months else None

    def ordinal(self, month: str) -> int:
        return self.months.index(month) + 1

    def prev(self, month: str) -> str | None:
        i = self.months.index(month)
        return self.months[i - 1] if i > 0 else None

    def next_after(self, month: str | None) -> str | None:
        if month is None:
            return self.first
        later = [m for m in self.months if m > month]
        return later[0] if later else None

    def cut(self, start: str, end: str | None = None) -> "Calendar":
        return Calendar(tuple(m for m in self.months if m >= start and (end is None or m <= end)))

    def upto(self, month: str) -> "Calendar":
        return Calendar(tuple(m for m in self.months if m <= month))

    def span(self) -> list[str]:
        """Every calendar month from the first to the last loaded month."""
        if not self.months:
            return []
        y, m = map(int, self.first.split("-"))
        out = []
        while True:
            cur = f"{y:04d}-{m:02d}"
            out.append(cur)
            if cur >= self.last:
                return out
            m += 1
            if m > 12:
                y, m = y + 1, 1

    def to_df(self, spark: SparkSession) -> DataFrame:
        rows = [
            (m, self.months[i - 1] if i else None, i + 1) for i, m in enumerate(self.months)
        ]
        return spark.createDataFrame(rows, CALENDAR_SCHEMA)


def consecutive_months(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Each loaded month with the loaded month before it and its 1-based position."""
    w = Window.orderBy("month")
    months = snapshot_catalog(files).select("month")
    return months.select(
        "month",
        F.lag("month").over(w).alias("prev_month"),
        F.row_number().over(w).cast("bigint").alias("ordinal"),
    )
