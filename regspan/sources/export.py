"""Export lookup answers as one CSV file with header ``cnpj,cnaes`` and CR LF line ends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regspan.functions.columns import join_codes


def csv_field(text):
    """Quote a field that holds a comma, a quote or a line break; double inner quotes."""
    needs = text.rlike('[,"\r\n]')
    return F.when(needs, F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(text)


def result_lines(answers: DataFrame) -> DataFrame:
    """Header and data lines with a sort key; the header sorts first."""
    data = answers.select(
        F.lit(1).alias("_part"),
        F.col("cnpj").alias("_key"),
        F.concat(csv_field(F.col("cnpj")), F.lit(","), csv_field(join_codes("cnaes"))).alias("value"),
    )
    header = answers.sparkSession.createDataFrame([(0, "", "cnpj,cnaes")], "_part int, _key string, value string")
    return header.unionByName(data)


def export_results_csv(answers: DataFrame, out_dir: str) -> DataFrame:
    """Write one UTF-8 CSV file into ``out_dir`` and return its lines with numbers.

    One task sorts and writes, spilling to disk as needed, because the format asks for one file in id order.
    """
    (
        result_lines(answers)
        .repartition(1)
        .sortWithinPartitions("_part", "_key")
        .select("value")
        .write.option("lineSep", "\r\n")
        .text(out_dir)
    )
    return numbered_lines(answers.sparkSession.read.option("lineSep", "\r\n").text(out_dir))


def numbered_lines(text: DataFrame) -> DataFrame:
    """(line_no, line) of the one text file that ``text`` reads, by any number of tasks.

    A line's number is its place in its block of the file, plus the lines of all blocks before.
    """
    lines = text.select("value", F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("id"))
    blocks = lines.groupBy("block").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = blocks.select("block", (before - F.col("first") + 1).alias("shift"))  # one row for each block of the file
    return lines.join(F.broadcast(starts), "block").select((F.col("id") + F.col("shift")).alias("line_no"), F.col("value").alias("line"))
