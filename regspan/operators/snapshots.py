"""Monthly pair snapshots and the differences between consecutive loaded months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regspan.functions.columns import code_array, compose_key
from regspan.operators.pairs import record_pairs, with_id_and_codes
from regspan.sources.catalog import Calendar, shard_listing

PAIR = ["cnpj", "cnae"]


def loaded_records(records: DataFrame, calendar: Calendar) -> DataFrame:
    """Records of loaded months only; the month list is a literal, so it prunes the scan."""
    return records.where(F.col("month").isin(list(calendar.months)))


def build_snapshots(records: DataFrame, calendar: Calendar) -> DataFrame:
    """Distinct (month, cnpj, cnae) of every loaded month; copies and repeats count once.

    Copied records need no removal of their own: their pairs are equal.
    """
    return record_pairs(loaded_records(records, calendar)).select("month", "cnpj", "cnae").distinct()


def build_sorted_snapshots(records: DataFrame, calendar: Calendar) -> DataFrame:
    """The rows of ``build_snapshots``, in ranges of month and id and sorted within them, ready to be stored.

    Records are shuffled once, before their codes are split; equal pairs then lie in the same range. To find the ranges, Spark
    reads the records twice, so this is for stored tables, not for archives that are slow to unpack.
    """
    codes = ["cnae_fiscal_principal", "cnae_fiscal_secundaria"]
    ids = loaded_records(records, calendar).select("month", compose_key("cnpj_basico", "cnpj_ordem", "cnpj_dv").alias("cnpj"), *codes)
    ranges = ids.where(F.col("cnpj").isNotNull()).repartitionByRange("month", "cnpj")
    return ranges.select("month", "cnpj", F.explode(code_array(*codes)).alias("cnae")).distinct().sortWithinPartitions("month", "cnpj", "cnae")


def month_diff(spark: SparkSession, snapshots: DataFrame, calendar: Calendar) -> DataFrame:
    """Classify every pair of consecutive loaded months as added, removed or carried.

    Each snapshot row gets its loaded-month ordinal (broadcast calendar); a window over
    the pair, ordered by ordinal, shows whether the pair was held the loaded month
    before (carried, else added) and the loaded month after (else removed there). One
    shuffle on (cnpj, cnae) yields all three classes. Rows: month (the later month),
    prev_month, cnpj, cnae, change in {added, removed, carried}; the first loaded month
    has no rows.
    """
    from pyspark.sql import Window

    from regspan.operators.intervals import with_ordinal

    n = len(calendar.months)
    months = F.array(*[F.lit(m) for m in calendar.months])
    s = with_ordinal(spark, snapshots.select("month", *PAIR), calendar)
    w = Window.partitionBy(*PAIR).orderBy("ordinal")
    o = F.col("ordinal")
    prev_ord, next_ord = F.lag("ordinal").over(w), F.lead("ordinal").over(w)
    tagged = s.select(*PAIR, "month", "ordinal", prev_ord.alias("p"), next_ord.alias("q"))

    def at(k):
        return F.element_at(months, k.cast("int"))

    here = F.when(
        o > 1,
        F.struct(
            F.col("month").alias("month"),
            at(o - 1).alias("prev_month"),
            F.when(F.col("p") == o - 1, F.lit("carried")).otherwise(F.lit("added")).alias("change"),
        ),
    )
    gone = F.when(
        (o < n) & (F.col("q").isNull() | (F.col("q") != o + 1)),
        F.struct(at(o + 1).alias("month"), F.col("month").alias("prev_month"),
                 F.lit("removed").alias("change")),
    )
    events = F.filter(F.array(here, gone), lambda e: e.isNotNull())
    return tagged.select(*PAIR, F.explode(events).alias("e")).select(
        "e.month", "e.prev_month", *PAIR, "e.change"
    )


def snapshot_added(spark: SparkSession, snapshots: DataFrame, calendar: Calendar) -> DataFrame:
    return (
        month_diff(spark, snapshots, calendar)
        .where(F.col("change") == "added")
        .select("month", "prev_month", "cnpj", "cnae")
    )


def snapshot_removed(spark: SparkSession, snapshots: DataFrame, calendar: Calendar) -> DataFrame:
    return (
        month_diff(spark, snapshots, calendar)
        .where(F.col("change") == "removed")
        .select("month", "prev_month", "cnpj", "cnae")
    )


def snapshot_diff(spark: SparkSession, snapshots: DataFrame, calendar: Calendar) -> DataFrame:
    """Per (month, cnpj) that changed: the sorted codes gained and lost."""
    d = month_diff(spark, snapshots, calendar).where(F.col("change") != "carried")
    return d.groupBy("month", "prev_month", "cnpj").agg(
        F.array_sort(
            F.collect_list(F.when(F.col("change") == "added", F.col("cnae")))
        ).alias("added"),
        F.array_sort(
            F.collect_list(F.when(F.col("change") == "removed", F.col("cnae")))
        ).alias("removed"),
    )


def pair_churn_by_month(spark: SparkSession, snapshots: DataFrame, calendar: Calendar) -> DataFrame:
    """Added, removed and carried pair counts and changed ids per month."""
    d = month_diff(spark, snapshots, calendar)
    changed = F.col("change") != "carried"
    return (
        d.groupBy("month", "prev_month")
        .agg(
            F.count_if(F.col("change") == "added").alias("added"),
            F.count_if(F.col("change") == "removed").alias("removed"),
            F.count_if(F.col("change") == "carried").alias("carried"),
            F.count_distinct(F.when(changed, F.col("cnpj"))).alias("ids_changed"),
        )
        .join(
            F.broadcast(calendar.to_df(spark)).where(F.col("prev_month").isNotNull()),
            ["month", "prev_month"],
            "right",
        )
        .select(
            "month",
            "prev_month",
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in
              ("added", "removed", "carried", "ids_changed")],
        )
    )


def code_gains_losses_by_month(
    spark: SparkSession, snapshots: DataFrame, calendar: Calendar
) -> DataFrame:
    d = month_diff(spark, snapshots, calendar).where(F.col("change") != "carried")
    out = d.groupBy("month", "cnae").agg(
        F.count_if(F.col("change") == "added").alias("gained"),
        F.count_if(F.col("change") == "removed").alias("lost"),
    )
    return out.withColumn("net", F.col("gained") - F.col("lost"))


def code_prevalence_by_month(snapshots: DataFrame) -> DataFrame:
    """Ids holding each code per month and their share of the month's ids.

    Snapshot rows are distinct pairs, so ids per code is a plain count that combines
    map-side; the skewed code costs no more than any other.
    """
    per_code = snapshots.groupBy("month", "cnae").agg(F.count(F.lit(1)).alias("ids"))
    per_month = snapshots.groupBy("month").agg(F.count_distinct("cnpj").alias("month_ids"))
    return per_code.join(per_month, "month").select(
        "month", "cnae", "ids", (F.col("ids") / F.col("month_ids")).alias("share")
    )


def top_codes_by_month(prevalence: DataFrame, k: int = 10) -> DataFrame:
    """The k most held codes of each month, ranked by ids desc then code asc."""
    from pyspark.sql import Window

    w = Window.partitionBy("month").orderBy(F.col("ids").desc(), F.col("cnae").asc())
    return (
        prevalence.withColumn("rank", F.row_number().over(w).cast("bigint"))
        .where(F.col("rank") <= k)
        .select("month", "rank", "cnae", "ids")
    )


def codes_per_id_month(snapshots: DataFrame) -> DataFrame:
    return snapshots.groupBy("month", "cnpj").agg(
        F.array_sort(F.collect_list("cnae")).alias("cnaes"),
        F.count(F.lit(1)).alias("n_codes"),
    )


def snapshot_counts(
    spark: SparkSession, records: DataFrame, snapshots: DataFrame, catalog: DataFrame,
    calendar: Calendar,
) -> DataFrame:
    """Records, records with pairs, pairs, ids, codes and shards of each loaded month."""
    rec = (
        with_id_and_codes(loaded_records(records, calendar))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("cnpj").isNotNull() & (F.size("codes") > 0)).alias(
                "records_with_pairs"
            ),
        )
    )
    snap = snapshots.groupBy("month").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_distinct("cnpj").alias("ids"),
        F.count_distinct("cnae").alias("codes"),
    )
    cat = catalog.select("month", F.col("n_shards").alias("shards"))
    out = cat.join(rec, "month", "left").join(snap, "month", "left")
    return out.select(
        "month",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in
          ("records", "records_with_pairs", "pairs", "ids", "codes", "shards")],
    )


def shard_lateness(files: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Shards of valid months with a flag: landed more than N days after the month's first."""
    from regspan.functions.columns import is_valid_month
    from pyspark.sql import Window

    s = shard_listing(files).where(is_valid_month("month_dir"))
    first = F.min("landed_at").over(Window.partitionBy("month_dir"))
    return s.select(
        F.col("path").alias("shard"),
        F.col("month_dir").alias("month"),
        "landed_at",
        (F.col("landed_at") > first + F.expr(f"INTERVAL {late_after_days} DAYS")).alias("late"),
    )


def snapshot_late_revisions(records: DataFrame, files: DataFrame, calendar: Calendar) -> DataFrame:
    """Pairs of a month that only late-landing shards supply, with the first such shard."""
    pairs = record_pairs(loaded_records(records, calendar)).select("month", "shard", "cnpj", "cnae")
    lat = shard_lateness(files)
    tagged = pairs.join(lat.select("shard", "late", "landed_at"), "shard", "inner")
    g = tagged.groupBy("month", "cnpj", "cnae").agg(
        F.max(~F.col("late")).alias("has_regular"),
        F.min(F.when(F.col("late"), F.struct("shard", "landed_at"))).alias("first_late"),
    )
    return g.where(~F.col("has_regular")).select(
        "month",
        "cnpj",
        "cnae",
        F.col("first_late.shard").alias("late_shard"),
        F.col("first_late.landed_at").alias("landed_at"),
    )


def snapshot_as_known_at(
    records: DataFrame, files: DataFrame, calendar: Calendar, cutoff
) -> DataFrame:
    """Every loaded month's snapshot counting only shards landed at or before ``cutoff``."""
    landed = shard_listing(files).where(F.col("landed_at") <= F.lit(cutoff).cast("timestamp"))
    recs = loaded_records(records, calendar).join(
        landed.select(F.col("path").alias("shard")), "shard", "left_semi"
    )
    return record_pairs(recs).select("month", "cnpj", "cnae").distinct()
