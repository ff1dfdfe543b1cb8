"""The CSV export against plain Python, read back by many tasks."""

import glob

from pyspark.sql import functions as F

from regspan.sources.export import export_results_csv


def test_lines_are_in_id_order_and_numbered(spark, tmp_path):
    answers = spark.range(5000).repartition(7).select(
        F.lpad((F.col("id") * 7919 % 100_003).cast("string"), 14, "0").alias("cnpj"),
        F.when(F.col("id") % 3 == 0, F.array()).otherwise(F.array(F.lit("1111111"), F.lit("2222222"))).cast("array<string>").alias("cnaes"))
    expected = ["cnpj,cnaes"] + [
        f'{r["cnpj"]},"{",".join(r["cnaes"])}"' if r["cnaes"] else f'{r["cnpj"]},'
        for r in sorted(answers.collect(), key=lambda r: r["cnpj"])]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        lines = export_results_csv(answers, f"{tmp_path}/out")
        assert lines.rdd.getNumPartitions() > 5
        got = sorted(tuple(r) for r in lines.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == list(enumerate(expected, start=1))
    (file,) = glob.glob(f"{tmp_path}/out/*.txt")
    with open(file, encoding="utf-8", newline="") as f:
        assert f.read() == "".join(line + "\r\n" for line in expected)
