"""Schemas of the input tables and readers that load them by name from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The 30 positional columns of a registry dump record, in file order.
REGISTRY_COLUMNS = [
    "cnpj_basico",
    "cnpj_ordem",
    "cnpj_dv",
    "identificador_matriz_filial",
    "nome_fantasia",
    "situacao_cadastral",
    "data_situacao_cadastral",
    "motivo_situacao_cadastral",
    "nome_cidade",
    "pais",
    "data_ini_atividade",
    "cnae_fiscal_principal",
    "cnae_fiscal_secundaria",
    "tipo_logradouro",
    "logradouro",
    "numero",
    "complemento",
    "bairro",
    "cep",
    "uf",
    "municipio",
    "ddd_1",
    "telefone_1",
    "ddd_2",
    "telefone_2",
    "ddd_fax",
    "fax",
    "correio_eletronico",
    "situacao_especial",
    "data_situacao_especial",
]

RAW_RECORD_SCHEMA = StructType([StructField(c, StringType(), True) for c in REGISTRY_COLUMNS])

REGISTRY_ROWS_SCHEMA = StructType(
    [
        StructField("month", StringType(), True),
        StructField("shard", StringType(), True),
        StructField("line_no", LongType(), True),
    ]
    + list(RAW_RECORD_SCHEMA.fields)
)

SHARD_FILES_SCHEMA = StructType(
    [
        StructField("path", StringType(), True),
        StructField("month_dir", StringType(), True),
        StructField("file_name", StringType(), True),
        StructField("size_bytes", LongType(), True),
        StructField("landed_at", TimestampType(), True),
        StructField("members", ArrayType(StringType()), True),
    ]
)

KEY_FILES_SCHEMA = StructType(
    [
        StructField("file_id", LongType(), True),
        StructField("file_name", StringType(), True),
        StructField("uploaded_at", TimestampType(), True),
        StructField("sep", StringType(), True),
        StructField("key_column", StringType(), True),
        StructField("as_of", StringType(), True),
        StructField("content", StringType(), True),
    ]
)

KEY_TEXTS_SCHEMA = StructType(
    [
        StructField("text_id", LongType(), True),
        StructField("submitted_at", TimestampType(), True),
        StructField("as_of", StringType(), True),
        StructField("body", StringType(), True),
    ]
)

LOAD_REQUESTS_SCHEMA = StructType(
    [
        StructField("request_seq", LongType(), True),
        StructField("requested_at", TimestampType(), True),
        StructField("action", StringType(), True),
        StructField("month", StringType(), True),
        StructField("prev_month", StringType(), True),
        StructField("end_month", StringType(), True),
    ]
)

SCHEMAS = {
    "registry_rows": REGISTRY_ROWS_SCHEMA,
    "shard_files": SHARD_FILES_SCHEMA,
    "key_files": KEY_FILES_SCHEMA,
    "key_texts": KEY_TEXTS_SCHEMA,
    "load_requests": LOAD_REQUESTS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table from ``folder``; columns are selected in schema order."""
    df = spark.read.parquet(table_path(folder, name))
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def registry_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "registry_rows")


def shard_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shard_files")


def key_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "key_files")


def key_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "key_texts")


def load_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "load_requests")
