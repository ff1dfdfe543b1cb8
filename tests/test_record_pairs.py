"""The pairs of a record are computed once."""

from regspan.operators.pairs import record_pairs
from regspan.sources.tables import REGISTRY_ROWS_SCHEMA


def test_codes_of_a_record_are_computed_once(spark, tmp_path):
    spark.createDataFrame([], REGISTRY_ROWS_SCHEMA).write.parquet(f"{tmp_path}/rows")
    plan = record_pairs(spark.read.parquet(f"{tmp_path}/rows"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("array_distinct(") == 1
