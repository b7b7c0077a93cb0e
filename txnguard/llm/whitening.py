"""Whitening embeddings with distributed block matrices.

Centred vectors are indexed into the blocks of a matrix. Its transpose times itself gives the
scatter, whose eigenvectors are found on one machine, since it has one row per dimension. The
matrix times the whitening matrix then projects all rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, Window, functions as F

from txnguard.llm.workspace import Workspace

BLOCK_ROWS = 4096
BLOCK_COLUMNS = 1024
_LARGEST = float(1 << 40)  # of an entry; sums of squares of larger ones leave the range of whole numbers
_RESULT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")


def whiten(vectors: DataFrame, components: int = 16, scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """Every usable vector projected on the strongest principal components, each with variance 1.

    ``vectors`` has ``vec_id`` and ``embedding`` (array of numbers); further columns are ignored.
    Left out are null vectors, those with null or non-finite entries or entries of 2^40 and
    more, and those of another length than the most frequent one. An entry c is rounded to
    x = floor(scale * c) + offset. Means and covariances are those of the distinct rounded
    vectors, ``n`` in number, so copies do not weigh more; repeated rows are projected each.

    ``whitened`` is the value on component 1, 2, ... by falling variance; ``explained`` is that
    component's share of the variance. ``deviation`` is the sum of (n * x - sum of x)^2 over the
    dimensions, null beyond the range of whole numbers. ``identity_error`` is the largest entry
    by which the covariance of the whitened vectors misses the identity. Components without
    variance are left out, so equal vectors alone, like an empty table, give no rows.
    """
    spark = vectors.sparkSession
    work = Workspace(spark, "whitening")
    value = F.transform("embedding", lambda c: c.cast("double"))
    sound = F.forall("c", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < _LARGEST))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), value.alias("c")).where(F.col("c").isNotNull()).where(sound)
    most = rows.groupBy(F.size("c").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if most is None or most["width"] == 0:
        return spark.createDataFrame([], _RESULT)
    width = most["width"]
    rounded = F.transform("c", lambda c: F.floor(c * scale) + offset)
    rows = _indexed(work, rows.where(F.size("c") == width).select("vec_id", rounded.alias("x")), "rows")
    fitted = _indexed(work, rows.select("x").distinct(), "distinct")

    sums = fitted.agg(F.count("*").alias("n"), *(F.sum(F.col("x")[k]).alias(f"s{k}") for k in range(width))).first()
    n, total = sums["n"], F.array(*(F.lit(sums[f"s{k}"]).cast("long") for k in range(width)))
    moved = F.zip_with("x", total, lambda x, s: x * n - s)  # whole numbers, so centring loses nothing
    centred = F.transform(moved, lambda d: d.cast("double") / n)
    matrix = _blocks(fitted, centred, n, width)
    scatter = _product(matrix.transpose(), matrix) / n
    variance, directions = np.linalg.eigh(scatter)
    kept = [k for k in np.argsort(-variance)[:components] if variance[k] > variance.max() * width * 1e-15]
    if not kept:
        return spark.createDataFrame([], _RESULT)
    whitening = _local(spark, directions[:, kept] / np.sqrt(variance[kept]))
    projected = matrix.multiply(whitening)
    error = float(np.abs(_product(projected.transpose(), projected) / n - np.eye(len(kept))).max())

    squares = F.aggregate(moved, F.lit(0).cast("long"), lambda total, d: F.call_function("try_add", total, F.call_function("try_multiply", d, d)))
    white = callMLlibFunc("getIndexedRows", _blocks(rows, centred, rows.count(), width).multiply(whitening)
                          .toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    explained = F.array(*(F.lit(float(variance[k] / np.trace(scatter))) for k in kept))
    return (rows.select("index", "vec_id", squares.alias("deviation"))
            .join(white.select("index", vector_to_array("vector").alias("white")), "index")
            .select("vec_id", "deviation", F.posexplode("white").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    explained[F.col("at")].alias("explained"), F.lit(error).alias("identity_error")))


def _indexed(work: Workspace, rows: DataFrame, name: str) -> DataFrame:
    """The rows, stored, with ``index`` from 0 without gaps."""
    stored = work.store(rows.withColumn("id", F.monotonically_increasing_id()), name)
    part, place = F.shiftright("id", 33), F.col("id").bitwiseAND((1 << 33) - 1)
    counts = stored.groupBy(part.alias("part")).count()
    before = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    # One row per partition that wrote: small enough to send to every task at any number of vectors.
    first = F.broadcast(counts.select("part", before.alias("first")))
    return stored.withColumn("part", part).join(first, "part").withColumn("index", F.col("first") + place).drop("id", "part", "first")


def _blocks(rows: DataFrame, vector: Column, height: int, width: int) -> BlockMatrix:
    """A block matrix of ``vector`` at each row's ``index``."""
    pairs = MLUtils.convertVectorColumnsFromML(rows.select("index", array_to_vector(vector).alias("vector")), "vector")
    return IndexedRowMatrix(pairs, height, width).toBlockMatrix(BLOCK_ROWS, min(width, BLOCK_COLUMNS))


def _product(left: BlockMatrix, right: BlockMatrix) -> np.ndarray:
    """A small product of a wide and a tall matrix.

    The tall side is split into groups of blocks, which are multiplied apart and added up, so
    that no task gets all blocks of it.
    """
    splits = max(1, right.numRows() // (8 * right.rowsPerBlock))
    product = left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, left.rowsPerBlock, right.colsPerBlock).toLocalMatrix().toArray()


def _local(spark, matrix: np.ndarray) -> BlockMatrix:
    """A small matrix in blocks that fit the columns of :func:`_blocks`."""
    height = min(len(matrix), BLOCK_COLUMNS)
    blocks = [((at // height, 0), Matrices.dense(len(part), part.shape[1], part.T.ravel().tolist()))
              for at in range(0, len(matrix), height) for part in [matrix[at:at + height]]]
    return BlockMatrix(spark.sparkContext.parallelize(blocks, 1), height, matrix.shape[1], *matrix.shape)
