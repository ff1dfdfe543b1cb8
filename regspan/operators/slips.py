"""Registered ids that one typing slip turns into what a user typed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regspan.functions.columns import digits_only, empty_codes, key_tokens, normalize_key
from regspan.operators.lookup import group_codes

ID_DIGITS = 14


def without_zeros(digits: Column) -> Column:
    return F.ltrim(digits, F.lit("0"))


def one_slip_away(typed: str) -> Column:
    """Every text from which one slip leads to ``typed``, as an array of (slip, key).

    added: the user typed one digit too many; missing: one too few; changed: a wrong one; swapped: two neighbours in wrong order.
    """
    text, size = F.col(typed), F.length(typed)
    places, digits = F.sequence(F.lit(1), size + 1), F.array(*(F.lit(str(d)) for d in range(10)))

    def before(i: Column) -> Column:
        return F.substring(text, F.lit(1), i - 1)

    def rest(i: Column) -> Column:
        return F.substring(text, i, F.greatest(size - i + 1, F.lit(0)))

    def any_digit(skipped: int) -> Column:
        return F.flatten(F.transform(places, lambda i: F.transform(digits, lambda d: F.concat(before(i), d, rest(i + skipped)))))

    swapped = F.transform(places, lambda i: F.concat(before(i), F.substring(text, i + 1, F.lit(1)), F.substring(text, i, F.lit(1)), rest(i + 2)))

    def fitting(slip: str, keys: Column, longer: int) -> Column:
        keys = F.array_distinct(F.filter(keys, lambda k: (F.length(k) == size + longer) & (k != text)))
        return F.transform(keys, lambda k: F.struct(F.lit(slip).alias("slip"), k.alias("key")))

    shorter = F.transform(places, lambda i: F.concat(before(i), rest(i + 1)))
    return F.concat(fitting("added", shorter, -1), fitting("missing", any_digit(0), 1), fitting("changed", any_digit(1), 0),
                    fitting("swapped", swapped, 0))


def suggest_ids(texts: DataFrame, intervals: DataFrame) -> DataFrame:
    """For the unknown keys of pasted key lists, all known ids that differ from what was typed by one slip.

    Returns typed (digits without leading zeros), cnpj, slip, and cnaes, the id's current codes. The few hundred texts around each
    unknown key are joined with the ids; the registry itself is neither multiplied nor compared pair by pair.

    The joins name their method: Spark judges both sides by the size of their files, and would send the texts around all keys, which
    are hundreds of times more, to every task by way of the driver.
    """
    known = intervals.select("cnpj").distinct().hint("shuffle_hash")
    tokens = texts.select(F.explode(key_tokens("body")).alias("token")).select(
        without_zeros(digits_only("token")).alias("typed"), normalize_key("token").alias("cnpj")).where("typed <> ''").distinct()
    unknown = tokens.join(known, "cnpj", "left_anti").where(F.length("typed") <= ID_DIGITS + 1).select("typed").distinct()
    # Few keys make many texts, so the keys are dealt to all tasks first.
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    near = unknown.repartition(tasks).select("typed", F.explode(one_slip_away("typed")).alias("near")).select("typed", "near.*")
    found = near.join(known.select("cnpj", without_zeros(F.col("cnpj")).alias("key")).hint("shuffle_hash"), "key")
    current = group_codes(intervals.where(F.col("valid_to_month").isNull())).hint("shuffle_hash")
    return found.join(current, "cnpj", "left").select("typed", "cnpj", "slip", F.coalesce("cnaes", empty_codes()).alias("cnaes"))
