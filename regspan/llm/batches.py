"""Run numpy code over text columns and over sorted groups of rows, in bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from regspan.plans.store import new_store_root

#: Texts that become Python strings at a time.
TEXTS = 256


def text_function(schema: str, prepare: Callable[[], Callable[..., list]]):
    """A function from one or more columns to a struct of ``schema``.

    ``prepare`` runs once in each task and returns a function that takes one list per column (null:
    None), of up to TEXTS rows, and gives one array or list per field. The rows' other columns stay in
    the JVM.
    """
    fields = list(to_arrow_schema(StructType.fromDDL(schema)))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        apply = prepare()
        for batch in batches:
            columns = [batch.field(i) for i in range(batch.type.num_fields)]
            parts = [pa.StructArray.from_arrays([pa.array([], f.type) for f in fields], fields=fields)]
            for at in range(0, len(batch), TEXTS):
                values = apply(*(c.slice(at, TEXTS).to_pylist() for c in columns))
                parts.append(pa.StructArray.from_arrays(
                    [pa.array(v, f.type) for v, f in zip(values, fields, strict=True)], fields=fields))
            yield pa.concat_arrays(parts)

    function = F.arrow_udf(run, StructType.fromDDL(schema)).asNondeterministic()  # so no filter evaluates it twice
    return lambda *columns: function(F.struct(*columns))


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The runs of equal ``key`` in batches that are sorted by it, one table at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *((ends[1:] != ends[:-1]).nonzero()[0] + 1).tolist(), len(ends)]
        if held and held[-1].column(key)[-1].as_py() != ends[0]:
            yield pa.Table.from_batches(held)
            held = []
        for a, b in zip(cuts, cuts[1:], strict=False):
            if a:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new Parquet table in the session's shared folder and read it back.

    This cuts the lineage: later stages read files that every executor sees.
    """
    spark: SparkSession = df.sparkSession
    path = f"{new_store_root(spark, name)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
