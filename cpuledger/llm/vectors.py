"""Embedding vectors in fixed point, in which sums and inner products are exact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fixed_point(rows: DataFrame, vector_col: str, scale: int) -> DataFrame:
    """``rows`` with ``vector_col`` as whole numbers, ``floor(scale * entry)``.

    Rows whose vector is null or has a null or non-finite entry are left out.
    Vectors shorter than the longest are filled up with zeros.
    """
    vector, infinite = F.col(vector_col), F.lit(float("inf"))
    whole = rows.where(F.forall(vector, lambda x: F.abs(x.cast("double")) < infinite))
    length = whole.agg(F.max(F.size(vector))).first()[0] or 0
    filled = F.concat(vector, F.array_repeat(F.lit(0).cast(rows.schema[vector_col].dataType.elementType), F.lit(length) - F.size(vector)))
    return whole.withColumn(vector_col, F.transform(filled, lambda x: F.floor(x.cast("double") * scale)))
