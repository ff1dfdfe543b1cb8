"""From raw registry records to clean (establishment id, activity code) pairs.

All steps are narrow column expressions over the scan; the only shuffles are the
de-duplications that a query explicitly asks for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regspan.functions.columns import (
    code_array,
    compose_key,
    id_part_missing,
    is_valid_month,
    pad_digits,
)

RECORD_KEY = ["shard", "line_no"]


RAW_USED = ["month", "shard", "line_no", "cnpj_basico", "cnpj_ordem", "cnpj_dv",
            "cnae_fiscal_principal", "cnae_fiscal_secundaria"]


def distinct_records(records: DataFrame) -> DataFrame:
    """The used columns of every record once.

    Copies of a record share shard and line_no. They go before ids and codes are cleaned, so that this costly step is not
    repeated and follows an exchange, which spreads the records of files that only one task can read.
    """
    return records.select(*RAW_USED).distinct()


def with_id_and_codes(records: DataFrame) -> DataFrame:
    """Project a record to month, shard, line_no, its id (or NULL) and its code list."""
    return records.select(*RAW_USED).select(
        "month",
        "shard",
        "line_no",
        compose_key("cnpj_basico", "cnpj_ordem", "cnpj_dv").alias("cnpj"),
        code_array("cnae_fiscal_principal", "cnae_fiscal_secundaria").alias("codes"),
    )


def record_pairs(records: DataFrame) -> DataFrame:
    """One row per (record, code) of every record with a valid id; copies not removed.

    The codes are exploded where they are computed. As a column of their own, Spark would also compute them to filter out empty lists.
    """
    return records.select(
        "month", "shard", "line_no",
        compose_key("cnpj_basico", "cnpj_ordem", "cnpj_dv").alias("cnpj"),
        F.explode(code_array("cnae_fiscal_principal", "cnae_fiscal_secundaria")).alias("cnae"),
    ).where(F.col("cnpj").isNotNull())


def extract_pairs(records: DataFrame) -> DataFrame:
    """The pairs of every record, with month, shard and line_no; copies of a record count once."""
    return record_pairs(distinct_records(records))


def compose_registry_id(records: DataFrame) -> DataFrame:
    """The composed id of every record (one row per shard, line_no), NULL if it has none."""
    return (
        records.select(
            "shard", "line_no", compose_key("cnpj_basico", "cnpj_ordem", "cnpj_dv").alias("cnpj")
        )
        .dropDuplicates(RECORD_KEY)
    )


def registry_code_lists(records: DataFrame) -> DataFrame:
    """The sorted distinct valid codes of every record, whatever its id."""
    return records.select(
        "shard",
        "line_no",
        code_array("cnae_fiscal_principal", "cnae_fiscal_secundaria").alias("codes"),
    ).dropDuplicates(RECORD_KEY)


def rejected_rows(records: DataFrame) -> DataFrame:
    """Records that lie in an invalid month folder or yield no pair, with the first reason."""
    basico, ordem, dv = "cnpj_basico", "cnpj_ordem", "cnpj_dv"
    raw_len = F.length(
        F.concat(pad_digits(basico, 8), pad_digits(ordem, 4), pad_digits(dv, 2))
    )
    codes = code_array("cnae_fiscal_principal", "cnae_fiscal_secundaria")
    reason = (
        F.when(~is_valid_month("month"), F.lit("invalid_month"))
        .when(id_part_missing(basico, ordem, dv), F.lit("id_part_missing"))
        .when(raw_len != 14, F.lit("id_length"))
        .when(F.size(codes) == 0, F.lit("no_valid_code"))
    )
    return (
        records.select("month", "shard", "line_no", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .dropDuplicates(RECORD_KEY)
    )
