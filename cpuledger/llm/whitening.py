"""Whitening of embeddings: principal components with unit variance and no correlation.

Raw embeddings share a few strong directions, so that inner products measure
those rather than meaning. Rows are centred, projected on the directions of
largest variance and scaled to variance one in each.

The covariance is that of the distinct vectors: a text copied a thousand times
doesn't pull the directions towards itself. Its matrix and the projection are
products of distributed block matrices; only the covariance, as wide as a
vector, comes to the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cpuledger.operators.ordering import with_positions

#: Rows in a block of a matrix.
BLOCK_ROWS = 4_096


def _blocks(rows: DataFrame, vector: Column, width: int) -> BlockMatrix:
    """``vector`` of the rows, in the order of their ``_row`` from 1."""
    placed = rows.select((F.col("_row") - 1).alias("index"), array_to_vector(vector).alias("vector"))
    return IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(placed, "vector")).toBlockMatrix(BLOCK_ROWS, width)


def _squared(matrix: BlockMatrix) -> np.ndarray:
    """The transposed matrix times the matrix.

    The product is a single block; without cuts along the rows one task would
    get all of them.
    """
    pieces = max(1, matrix.numRows() // BLOCK_ROWS)
    own = matrix._java_matrix_wrapper._java_model
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", own, pieces)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def _times(matrix: BlockMatrix, right: np.ndarray) -> BlockMatrix:
    context = matrix.blocks.context
    block = context.parallelize([((0, 0), Matrices.dense(*right.shape, right.ravel(order="F").tolist()))], 1)
    return matrix.multiply(BlockMatrix(block, *right.shape))


def whiten(rows: DataFrame, vector_col: str = "vector", components: int = 16) -> DataFrame:
    """``rows`` with ``whitened``, the coordinates on at most ``components`` principal components.

    ``vector_col`` holds whole numbers, equally many in each row (see
    :func:`cpuledger.llm.vectors.fixed_point`), none null. Further columns:
    ``deviation``, the exact sum of squares of ``n * vector - sums``, where ``n``
    is the number of distinct vectors and ``sums`` their sum; and, the same in
    every row, ``n``, ``explained`` (share of the variance that each component
    holds) and ``identity_error`` (how far the covariance of the whitened
    distinct vectors is from the identity). Directions without variance are left
    out: equal vectors have no component. Repeated rows stay. Columns of the names
    added are replaced.
    """
    vector = F.col(vector_col)
    kept = with_positions(rows.drop("whitened", "deviation", "n", "explained", "identity_error"), None, "_row")
    distinct = with_positions(kept.select(vector).distinct(), None, "_row")
    entries = distinct.select(F.posexplode(vector).alias("at", "x"))
    found = entries.groupBy("at").agg(F.sum(F.col("x").cast("decimal(20,0)")).alias("sum"), F.count("x").alias("n")).orderBy("at").collect()
    sums, n, width = [r["sum"] for r in found], found[0]["n"] if found else 0, len(found)
    empty = F.array().cast("array<double>")
    if not width:
        return kept.drop("_row").select(
            "*", empty.alias("whitened"), F.lit(0).cast("decimal(38,0)").alias("deviation"),
            F.lit(distinct.count()).cast("bigint").alias("n"), empty.alias("explained"), F.lit(0.0).alias("identity_error"),
        )

    total = F.array(*[F.lit(s).cast("decimal(38,0)") for s in sums])
    from_mean = F.zip_with(vector, total, lambda x, s: (x.cast("decimal(19,0)") * F.lit(n).cast("decimal(19,0)") - s).cast("decimal(38,0)"))
    centred = F.transform(from_mean, lambda y: y.cast("double") / n)
    matrix = _blocks(distinct, centred, width)
    values, vectors = np.linalg.eigh(_squared(matrix) / n)
    order = np.argsort(-values)[:components]
    order = order[values[order] > max(values.max(), 0) * width * np.finfo(float).eps]
    shares = F.array(*map(F.lit, (values[order] / max(values.sum(), 1e-300)).tolist())).cast("array<double>")
    scaled = vectors[:, order] / np.sqrt(values[order])
    error = np.abs(_squared(_times(matrix, scaled)) / n - np.eye(len(order))).max() if len(order) else 0.0

    deviation = F.aggregate(from_mean, F.lit(0).cast("decimal(38,0)"), lambda total, y: (total + y * y).cast("decimal(38,0)"))
    result = kept.withColumn("deviation", deviation)
    if len(order):
        projected = _times(_blocks(kept, centred, width), scaled).toIndexedRowMatrix()
        coordinates = callMLlibFunc("getIndexedRows", projected._java_matrix_wrapper._java_model)
        coordinates = MLUtils.convertVectorColumnsToML(coordinates, "vector")
        whitened = coordinates.select((F.col("index") + 1).alias("_row"), vector_to_array("vector").alias("whitened"))
        result = result.join(whitened, "_row")
    else:
        result = result.withColumn("whitened", empty)
    return result.drop("_row").withColumns(
        {"n": F.lit(n).cast("bigint"), "explained": shares, "identity_error": F.lit(float(error))}
    )
