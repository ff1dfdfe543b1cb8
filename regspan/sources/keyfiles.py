"""Uploaded key files: delimiter sniffing, CSV parsing, key column choice and key reading.

Each file's text sits in one row. Parsing a quoted CSV text into cells is the one step
done in Python (``mapInPandas``, Arrow batches, one file at a time); counting hits,
choosing columns and normalising keys are Spark expressions over the long cell table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from regspan.functions.columns import digits_only, normalize_key

SNIFF_CHARS = 4096

CELL_SCHEMA = StructType(
    [
        StructField("file_id", LongType(), False),
        StructField("row_no", LongType(), False),
        StructField("col_no", LongType(), False),
        StructField("value", StringType(), True),
    ]
)


def sniff_delimiter(files: DataFrame) -> DataFrame:
    """`;` when the first 4,096 characters hold strictly more `;` than `,`, else `,`."""
    head = F.substring("content", 1, SNIFF_CHARS)
    semis = F.length(head) - F.length(F.replace(head, F.lit(";"), F.lit("")))
    commas = F.length(head) - F.length(F.replace(head, F.lit(","), F.lit("")))
    sniffed = F.when(semis > commas, F.lit(";")).otherwise(F.lit(","))
    return files.select(
        "file_id", sniffed.alias("sniffed"), F.coalesce("sep", sniffed).alias("used_sep")
    )


def parse_cells(files: DataFrame) -> DataFrame:
    """Long table of every cell: file_id, row_no (0 is the header), col_no, value.

    Rows shorter than the header are padded with empty fields; fields past the header
    width have no column name and are left out. Cells leave Python in pieces of bounded size, however
    many or long the files are.
    """
    seps = sniff_delimiter(files).select("file_id", "used_sep")
    src = files.select("file_id", "content").join(seps, "file_id")

    # Defined here so it ships to Python workers by value, with no package import there.
    def cells(batches):
        import csv
        import io
        import itertools

        import pandas as pd

        csv.field_size_limit(2**31 - 1)

        def of_file(fid, text, sep):
            records = csv.reader(io.StringIO((text or "").removeprefix("\ufeff"), newline=""), delimiter=sep or ",")
            header = next(records, [])
            for row_no, record in enumerate(itertools.chain([header], records)):
                for col_no in range(len(header)):
                    yield fid, row_no, col_no, record[col_no] if col_no < len(record) else ""

        files_ = (file for pdf in batches for file in zip(pdf["file_id"], pdf["content"], pdf["used_sep"]))
        found = itertools.chain.from_iterable(itertools.starmap(of_file, files_))
        while piece := list(itertools.islice(found, 50_000)):
            yield pd.DataFrame(piece, columns=["file_id", "row_no", "col_no", "value"])

    return src.mapInPandas(cells, CELL_SCHEMA)


def detect_key_column(files: DataFrame, cells: DataFrame | None = None) -> DataFrame:
    """The column holding the ids of each file, with its hit count and how it was chosen."""
    cells = parse_cells(files) if cells is None else cells
    header = cells.where(F.col("row_no") == 0).select(
        "file_id", "col_no", F.col("value").alias("name")
    )
    hits = (
        cells.where(F.col("row_no") > 0)
        .groupBy("file_id", "col_no")
        .agg(F.count_if(F.length(digits_only("value")) == 14).alias("hits"))
    )
    cols = header.join(hits, ["file_id", "col_no"], "left").withColumn(
        "hits", F.coalesce("hits", F.lit(0)).cast("bigint")
    )
    req = files.select("file_id", "key_column")
    cols = cols.join(req, "file_id")
    # Named: the leftmost exact header match. Detected: most hits, leftmost on ties.
    w = Window.partitionBy("file_id").orderBy(
        F.when(F.col("key_column").isNotNull(),
               F.when(F.col("name") == F.col("key_column"), 0).otherwise(1))
        .otherwise(0),
        F.when(F.col("key_column").isNull(), -F.col("hits")).otherwise(0),
        "col_no",
    )
    best = cols.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    named = F.col("key_column").isNotNull()
    matched = F.col("name") == F.col("key_column")
    status = F.when(~named, F.lit("detected")).when(matched, F.lit("named")).otherwise(
        F.lit("bad_column")
    )
    picked = best.select(
        "file_id",
        F.when(status != "bad_column", F.col("name")).alias("chosen"),
        F.when(status != "bad_column", F.col("col_no")).alias("chosen_col"),
        F.when(status != "bad_column", F.col("hits")).alias("hits"),
        status.alias("status"),
    )
    # A file with no header at all still gets a row.
    missing = req.join(picked, "file_id", "left_anti").select(
        "file_id",
        F.lit(None).cast("string").alias("chosen"),
        F.lit(None).cast("bigint").alias("chosen_col"),
        F.lit(None).cast("bigint").alias("hits"),
        F.when(F.col("key_column").isNull(), F.lit("detected"))
        .otherwise(F.lit("bad_column")).alias("status"),
    )
    return picked.unionByName(missing)


def key_csv_scan(files: DataFrame, cells: DataFrame | None = None,
                 detected: DataFrame | None = None) -> DataFrame:
    """Distinct normalised keys of each file's chosen column, with their first data row."""
    cells = parse_cells(files) if cells is None else cells
    detected = detect_key_column(files, cells) if detected is None else detected
    chosen = detected.where(
        (F.col("status") != "bad_column") & F.col("chosen_col").isNotNull()
    )
    vals = cells.where(F.col("row_no") > 0).join(
        chosen.select("file_id", F.col("chosen_col").alias("col_no")), ["file_id", "col_no"]
    )
    return vals.groupBy("file_id", normalize_key("value").alias("cnpj")).agg(
        F.min("row_no").alias("first_row")
    )
