"""Bulk lookups of activity codes for requested establishment ids, now or as of a month.

Requested keys are DataFrames of any size and never pass through the driver. The
history is reduced to the requested ids with a semi join before anything is grouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regspan.functions.columns import empty_codes, key_tokens, month_class, normalize_key

PAIR = ["cnpj", "cnae"]


def tokenize_keys(texts: DataFrame, id_col: str = "text_id", body_col: str = "body") -> DataFrame:
    """One row per token of each text, numbered from 1 in order."""
    return texts.select(
        id_col, F.posexplode(key_tokens(body_col)).alias("position", "token")
    ).withColumn("position", (F.col("position") + 1).cast("bigint"))


def normalized_tokens(texts: DataFrame, id_col: str = "text_id", body_col: str = "body") -> DataFrame:
    return tokenize_keys(texts, id_col, body_col).withColumn("cnpj", normalize_key("token"))


def unique_keys_first_seen(texts: DataFrame, id_col: str = "text_id") -> DataFrame:
    """Distinct keys of each text with the position where each first appears, and its rank."""
    first = normalized_tokens(texts, id_col).groupBy(id_col, "cnpj").agg(
        F.min("position").alias("first_position")
    )
    w = Window.partitionBy(id_col).orderBy("first_position")
    return first.withColumn("rank", F.row_number().over(w).cast("bigint"))


def requested_keys(texts: DataFrame, body_col: str = "body") -> DataFrame:
    """All distinct normalised keys over every text."""
    return (
        texts.select(F.explode(key_tokens(body_col)).alias("token"))
        .select(normalize_key("token").alias("cnpj"))
        .distinct()
    )


def group_codes(pairs: DataFrame) -> DataFrame:
    """Per id: its distinct codes sorted ascending."""
    return pairs.groupBy("cnpj").agg(F.array_sort(F.collect_set("cnae")).alias("cnaes"))


def complete_requests(keys: DataFrame, found: DataFrame) -> DataFrame:
    """Every requested key gets a row; keys without codes get an empty array."""
    return (
        keys.select("cnpj")
        .distinct()
        .join(found, "cnpj", "left")
        .select("cnpj", F.coalesce("cnaes", empty_codes()).alias("cnaes"))
        .orderBy("cnpj")
    )


def lookup_current(keys: DataFrame, open_table: DataFrame) -> DataFrame:
    """Current codes of each requested key, from the open table only."""
    k = keys.select("cnpj").distinct()
    found = group_codes(open_table.select(*PAIR).join(k, "cnpj", "left_semi"))
    return complete_requests(k, found)


def explain_empty_lookups(keys: DataFrame, intervals: DataFrame, ids: DataFrame) -> DataFrame:
    """Why requested keys have no current codes; keys that have some give no row.

    ``ids`` has month and cnpj of the records of loaded months. The reason is the first that applies:
    blank (all zeros), ended (with the last codes held), no_code (with the last month seen) or unknown.
    """
    current = intervals.where(F.col("valid_to_month").isNull()).select("cnpj")
    empty = keys.select("cnpj").distinct().join(current, "cnpj", "left_anti")
    ended = (
        intervals.where(F.col("valid_to_month").isNotNull()).join(empty, "cnpj", "left_semi")
        .groupBy("cnpj", "valid_to_month").agg(F.array_sort(F.collect_set("cnae")).alias("cnaes"))
        .groupBy("cnpj").agg(F.max(F.struct("valid_to_month", "cnaes")).alias("ended"))
    )
    seen = ids.join(empty, "cnpj", "left_semi").groupBy("cnpj").agg(F.max("month").alias("seen"))
    blank = F.col("cnpj") == "0" * 14
    reason = (
        F.when(blank, "blank").when(F.col("ended").isNotNull(), "ended")
        .when(F.col("seen").isNotNull(), "no_code").otherwise("unknown")
    )
    return empty.join(ended, "cnpj", "left").join(seen, "cnpj", "left").select(
        "cnpj", reason.alias("reason"),
        F.when(~blank, F.coalesce("ended.valid_to_month", "seen")).alias("last_month"),
        F.when(~blank & F.col("ended").isNotNull(), F.col("ended.cnaes")).otherwise(empty_codes()).alias("last_cnaes"),
    )


def valid_at_filter(month: str) -> Column:
    m = F.lit(month)
    return (F.col("valid_from_month") <= m) & (
        F.col("valid_to_month").isNull() | (F.col("valid_to_month") >= m)
    )


def lookup_as_of(keys: DataFrame, intervals: DataFrame, month: str) -> DataFrame:
    """Codes of each requested key valid at ``month`` (both ends inclusive)."""
    k = keys.select("cnpj").distinct()
    valid = intervals.where(valid_at_filter(month)).select(*PAIR).join(k, "cnpj", "left_semi")
    return complete_requests(k, group_codes(valid))


def join_codes_as_of(rows: DataFrame, intervals: DataFrame) -> DataFrame:
    """Add to each row the codes that its ``cnpj`` held in its own ``month``: cnaes, sorted, never NULL.

    Codes are found once for each distinct id and month. So an id's many rows don't multiply with its
    intervals, and none are lost or doubled. Rows without an id or month get no codes.
    """
    asked = rows.select("cnpj", "month").distinct()
    held = asked.join(intervals, "cnpj").where(
        (F.col("valid_from_month") <= F.col("month"))
        & (F.col("valid_to_month").isNull() | (F.col("valid_to_month") >= F.col("month"))))
    codes = held.groupBy("cnpj", "month").agg(F.array_sort(F.collect_set("cnae")).alias("cnaes"))
    return rows.join(codes, ["cnpj", "month"], "left").select(*rows.columns, F.coalesce("cnaes", empty_codes()).alias("cnaes"))


def lookup_history(keys: DataFrame, intervals: DataFrame) -> DataFrame:
    """Every interval of every requested id."""
    k = keys.select("cnpj").distinct()
    return intervals.join(k, "cnpj", "left_semi").select(
        "cnpj", "cnae", "valid_from_month", "valid_to_month"
    )


def lookup_panel(keys: DataFrame, intervals: DataFrame, span: list[str]) -> DataFrame:
    """Per requested key and every month of ``span``: its codes valid in that month.

    Each interval is expanded to the months of the span it covers (a generator over a
    bounded list, not a join), and keys are expanded to the span the same way, so the
    final step is an equi-join on (cnpj, month).
    """
    k = keys.select("cnpj").distinct()
    months = F.array(*[F.lit(m) for m in span])
    iv = intervals.join(k, "cnpj", "left_semi")
    covered = iv.select(
        "cnpj",
        "cnae",
        F.explode(
            F.filter(
                months,
                lambda m: (F.col("valid_from_month") <= m)
                & (F.col("valid_to_month").isNull() | (F.col("valid_to_month") >= m)),
            )
        ).alias("month"),
    )
    found = covered.groupBy("cnpj", "month").agg(F.array_sort(F.collect_set("cnae")).alias("cnaes"))
    grid = k.select("cnpj", F.explode(months).alias("month"))
    return grid.join(found, ["cnpj", "month"], "left").select(
        "cnpj", "month", F.coalesce("cnaes", empty_codes()).alias("cnaes")
    )


def valid_for_request(as_of: Column) -> Column:
    """An interval row is valid for a request: open when current, else it covers as_of."""
    return F.when(as_of.isNull(), F.col("valid_to_month").isNull()).otherwise(
        (F.col("valid_from_month") <= as_of)
        & (F.col("valid_to_month").isNull() | (F.col("valid_to_month") >= as_of))
    )


def answer_keys(wanted: DataFrame, intervals: DataFrame, id_col: str) -> DataFrame:
    """Codes per (request, key): ``wanted`` has id_col, as_of (NULL is current) and cnpj.

    The history is first reduced to the wanted ids (semi join), then joined on the id
    with the month test applied per row; codes are grouped per (request, key) with a
    set aggregate that de-duplicates map-side, so no id's history is gathered whole.
    """
    ids = wanted.select("cnpj").distinct()
    iv = intervals.join(ids, "cnpj", "left_semi")
    matched = (
        wanted.join(iv, "cnpj", "inner")
        .where(valid_for_request(F.col("as_of")))
        .groupBy(id_col, "cnpj")
        .agg(F.array_sort(F.collect_set("cnae")).alias("cnaes"))
    )
    return wanted.join(matched, [id_col, "cnpj"], "left").select(
        id_col, "as_of", "cnpj", F.coalesce("cnaes", empty_codes()).alias("cnaes"),
        F.lit("ok").alias("status"),
    )


def request_keys_in_row(texts: DataFrame, id_col: str = "text_id") -> DataFrame:
    """Per request: its month class, cleaned month, and its distinct keys as an array."""
    status, month = month_class("as_of")
    keys = F.array_distinct(F.transform(key_tokens("body"), lambda t: normalize_key(t)))
    return texts.select(id_col, status.alias("klass"), month.alias("as_of"), keys.alias("keys"))


def answer_requests(requests: DataFrame, intervals: DataFrame, id_col: str,
                    bad_status: str = "rejected", empty_status: str = "no_keys") -> DataFrame:
    """Answer per-request key arrays.

    ``requests`` has id_col, klass (current, month or invalid), as_of and keys. An
    invalid month gives one ``bad_status`` row; no keys gives one ``empty_status`` row;
    otherwise one ``ok`` row per key.
    """
    null_s = F.lit(None).cast("string")
    bad = requests.where(F.col("klass") == "invalid").select(
        id_col, F.col("as_of"), null_s.alias("cnpj"), empty_codes().alias("cnaes"),
        F.lit(bad_status).alias("status"),
    )
    empty = requests.where((F.col("klass") != "invalid") & (F.size("keys") == 0)).select(
        id_col, F.col("as_of"), null_s.alias("cnpj"), empty_codes().alias("cnaes"),
        F.lit(empty_status).alias("status"),
    )
    wanted = requests.where(F.col("klass") != "invalid").select(
        id_col, "as_of", F.explode("keys").alias("cnpj")
    )
    return answer_keys(wanted, intervals, id_col).unionByName(bad).unionByName(empty)


def bulk_lookup_texts(texts: DataFrame, intervals: DataFrame) -> DataFrame:
    """Answer every pasted key list, current or as of its own month."""
    return answer_requests(request_keys_in_row(texts), intervals, "text_id")


def outdated_answers(texts: DataFrame, intervals: DataFrame, shown: DataFrame) -> DataFrame:
    """Answers to pasted key lists that no longer hold: what was told at the time of the request, and what holds now.

    ``shown`` is the bitemporal history. Returns text_id, cnpj, as_of, told and cnaes for each key whose codes differ.
    """
    asked = bulk_lookup_texts(texts, intervals).where(F.col("status") == "ok").join(texts.select("text_id", "submitted_at"), "text_id")
    at_the_time = (F.col("known_from") <= F.col("submitted_at")) & (F.col("known_to").isNull() | (F.col("known_to") > F.col("submitted_at")))
    is_open = F.col("valid_to_month").isNull()
    wanted = F.when(F.col("as_of").isNull(), is_open).otherwise(
        (F.col("valid_from_month") <= F.col("as_of")) & (is_open | (F.col("valid_to_month") >= F.col("as_of"))))
    told = (asked.select("text_id", "cnpj", "as_of", "submitted_at").join(shown, "cnpj").where(at_the_time & wanted)
            .groupBy("text_id", "cnpj").agg(F.array_sort(F.collect_set("cnae")).alias("told")))
    return asked.join(told, ["text_id", "cnpj"], "left").select(
        "text_id", "cnpj", "as_of", F.coalesce("told", empty_codes()).alias("told"), "cnaes").where("told <> cnaes")


def key_file_lookup(files: DataFrame, intervals: DataFrame) -> DataFrame:
    """Answer uploaded key files: chosen column's keys, current or as of the file's month."""
    from regspan.plans.store import new_store_root
    from regspan.sources.keyfiles import CELL_SCHEMA, detect_key_column, key_csv_scan, parse_cells

    # Written, so that the Python parse runs once: the cells feed both column detection and key reading.
    path = new_store_root(files.sparkSession, "key-file-cells")
    parse_cells(files).write.parquet(path)
    cells = files.sparkSession.read.schema(CELL_SCHEMA).parquet(path)
    detected = detect_key_column(files, cells)
    keys = key_csv_scan(files, cells, detected)
    status, month = month_class("as_of")
    req = files.select("file_id", status.alias("klass"), month.alias("as_of")).join(
        detected.select("file_id", "status"), "file_id", "left"
    )
    null_s = F.lit(None).cast("string")
    bad_month = req.where(F.col("klass") == "invalid").select(
        "file_id", "as_of", null_s.alias("cnpj"), empty_codes().alias("cnaes"),
        F.lit("bad_as_of").alias("status"),
    )
    bad_col = req.where((F.col("klass") != "invalid") & (F.col("status") == "bad_column")).select(
        "file_id", "as_of", null_s.alias("cnpj"), empty_codes().alias("cnaes"),
        F.lit("bad_column").alias("status"),
    )
    wanted = req.where((F.col("klass") != "invalid") & (F.col("status") != "bad_column")).select(
        "file_id", "as_of"
    ).join(keys.select("file_id", "cnpj"), "file_id")
    return answer_keys(wanted, intervals, "file_id").unionByName(bad_month).unionByName(bad_col)


def validate_as_of(texts: DataFrame, files: DataFrame) -> DataFrame:
    def classed(df: DataFrame, source: str, id_col: str) -> DataFrame:
        status, month = month_class("as_of")
        return df.select(
            F.lit(source).alias("source"), F.col(id_col).alias("request_id"),
            F.col("as_of").alias("as_of_raw"), month.alias("as_of"), status.alias("status"),
        )

    return classed(texts, "text", "text_id").unionByName(classed(files, "file", "file_id"))
