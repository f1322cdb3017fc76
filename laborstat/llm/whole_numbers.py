"""Vectors of whole numbers, whose sums and products are exact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_numbers(
    vectors: DataFrame, scale: int, offset: int = 0, ident: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """id and vector: every component x, as a double, becomes floor(scale * x) + offset.

    Vectors that are null, empty or hold null or non-finite components are left out,
    and so are vectors so long that an inner product could exceed 64 bits.
    """
    value = F.transform(F.col(vector), lambda x: x.cast("double"))
    usable = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(vector) > 0)
    squares = F.aggregate(value, F.lit(0.0), lambda total, x: total + (x * scale) * (x * scale))
    whole = F.transform(value, lambda x: F.floor(x * scale) + F.lit(offset).cast("long"))
    return vectors.where(usable & (squares < 2.0**61)).select(F.col(ident).cast("long").alias("id"), whole.alias("vector"))
