"""Versioned establishment records: codes, status and place, with the months in which all stayed the same."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regspan.functions.columns import compose_key, empty_codes
from regspan.operators.intervals import with_ordinal
from regspan.operators.snapshots import codes_per_id_month, loaded_records
from regspan.sources.catalog import Calendar

PLACE = ["situacao_cadastral", "uf", "municipio"]


def monthly_values(records: DataFrame, files: DataFrame, snapshots: DataFrame, calendar: Calendar) -> DataFrame:
    """One row per id and loaded month with a record: cnaes, status and place.

    Status and place come from the record that landed last; an empty text counts as NULL.
    """
    landed = files.groupBy(F.col("path").alias("shard")).agg(F.max("landed_at").alias("landed_at"))
    rows = loaded_records(records, calendar).select(
        "month", "shard", "line_no", compose_key("cnpj_basico", "cnpj_ordem", "cnpj_dv").alias("cnpj"),
        *(F.nullif(F.col(c), F.lit("")).alias(c) for c in PLACE),
    ).where(F.col("cnpj").isNotNull())
    newest = rows.join(landed, "shard", "left").groupBy("cnpj", "month").agg(
        F.max(F.struct("landed_at", "shard", "line_no", *PLACE)).alias("newest"))
    codes = codes_per_id_month(snapshots).select("cnpj", "month", "cnaes")
    return newest.join(codes, ["cnpj", "month"], "left").select(
        "cnpj", "month", F.coalesce("cnaes", empty_codes()).alias("cnaes"), *(f"newest.{c}" for c in PLACE))


def establishment_dimension(spark: SparkSession, records: DataFrame, files: DataFrame, snapshots: DataFrame,
                            calendar: Calendar) -> DataFrame:
    """One row per id and longest run of loaded months with the same values; the last run stays open.

    All windows and groups are keyed by the id, after its records were reduced to one row a month.
    """
    values = ["cnaes", *PLACE]
    rows = with_ordinal(spark, monthly_values(records, files, snapshots, calendar), calendar)
    rows = rows.withColumn("values", F.struct(*values))
    w = Window.partitionBy("cnpj").orderBy("ordinal")
    follows = (F.lag("ordinal").over(w) == F.col("ordinal") - 1) & F.lag("values").over(w).eqNullSafe(F.col("values"))
    runs = (rows.withColumn("starts", F.when(follows, 0).otherwise(1))
            .withColumn("run", F.sum("starts").over(w))
            .groupBy("cnpj", "run").agg(
                F.first("values").alias("values"), F.min("month").alias("valid_from_month"), F.max("month").alias("last")))
    return runs.select(
        "cnpj", *(f"values.{c}" for c in values), "valid_from_month",
        F.when(F.col("last") != F.lit(calendar.last), F.col("last")).alias("valid_to_month"))


def activity_by_place(values: DataFrame) -> DataFrame:
    """Establishments by month, place and division of activity (the first two digits of a code).

    ``values`` are monthly values. Returns month, level (city, state or country), uf, municipio, division, ids and active (those with
    status 02). An establishment has one place a month, so states and the country are sums of cities. A missing uf or municipio
    is a place like any other.
    """
    divisions = F.array_distinct(F.transform("cnaes", lambda code: F.substring(code, 1, 2)))
    cities = (values.select("month", "uf", "municipio", "situacao_cadastral", F.explode(divisions).alias("division"))
              .groupBy("month", "uf", "municipio", "division")
              .agg(F.count("*").alias("ids"), F.count_if(F.col("situacao_cadastral") == "02").alias("active")))
    nowhere = F.lit(None).cast("string")
    levels = F.array(*(F.struct(F.lit(level).alias("level"), uf.alias("uf"), city.alias("municipio")) for level, uf, city in (
        ("city", F.col("uf"), F.col("municipio")), ("state", F.col("uf"), nowhere), ("country", nowhere, nowhere))))
    places = cities.select("month", F.explode(levels).alias("place"), "division", "ids", "active")
    return places.select("month", "place.*", "division", "ids", "active").groupBy("month", "level", "uf", "municipio", "division").agg(
        F.sum("ids").alias("ids"), F.sum("active").alias("active"))
