"""Vectors of whole numbers, so that scores and distances are exact and reruns agree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIZE = 64
#: Steps that a component of 1 has.
SCALE = 256
#: Components are smaller than this many steps; then all sums over a vector's squares fit 53 bits.
LIMIT = 1 << 23


def whole_vectors(vectors: DataFrame, *columns: str | Column) -> DataFrame:
    """The given columns and ``v``, the vector ``embedding`` in steps of 1/256, rounded down.

    Rows without a vector, with another number of components than 64, or with a component that is null, not
    finite, or 32,768 or more in size are left out.
    """
    steps = F.transform("embedding", lambda x: x.cast("double") * SCALE)
    usable = F.forall(steps, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < LIMIT), F.lit(False)))
    return (vectors.where((F.size("embedding") == SIZE) & usable)
            .select(*columns, F.transform(steps, lambda x: F.floor(x).cast("int")).alias("v")))
