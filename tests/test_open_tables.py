"""Open tables come from one bitmap a pair."""

from regspan.operators.intervals import open_after_each_month
from regspan.sources.catalog import Calendar


def test_open_tables_group_each_pair_once(spark):
    rows = [("2020-01", "a", "x"), ("2020-02", "a", "x"), ("2020-04", "a", "x"), ("2020-02", "b", "y")]
    got = open_after_each_month(spark, spark.createDataFrame(rows, "month string, cnpj string, cnae string"), Calendar(("2020-01", "2020-02", "2020-03", "2020-04")))
    assert sorted(map(tuple, got.select("month", "cnpj", "cnae", "valid_from_month").collect())) == [
        ("2020-01", "a", "x", "2020-01"), ("2020-02", "a", "x", "2020-01"), ("2020-02", "b", "y", "2020-02"), ("2020-04", "a", "x", "2020-04")]
    assert "Window" not in got._jdf.queryExecution().optimizedPlan().toString()  # a window would sort every month of every pair
