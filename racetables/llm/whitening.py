"""Whitening of vectors with distributed block matrices.

Vectors are centred and dealt into the blocks of a ``BlockMatrix``; its transpose times itself is
the scatter matrix, which is as wide as one vector and is decomposed on the driver.  A second
multiplication, by the whitening matrix, projects all rows.  Equal vectors count once in the fit:
only the first of them enters the scatter matrix, the others are zero rows there.

Results in special cases: vectors that are null, or hold null or non-finite entries, take no part,
nor do vectors of another length than most have (of the longest such length, if several are as
common); rows that repeat an id are whitened each for itself; directions without any variance give
no component, so a table with fewer than two different vectors gives no rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from racetables.llm.common import stored, work_dir

BLOCK_ROWS = 4096
COMPONENTS = 16
_ROW_BITS = 33  # monotonically_increasing_id counts a partition's rows in so many bits
_NOISE = 1e-12  # eigenvalues below this share of the largest are rounding


def fixed_point(vector: Column, scale: int, offset: int) -> Column:
    """floor(scale * c) + offset for each entry c; null if one isn't a finite number."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("long") + offset))


def _numbered(rows: DataFrame, folder: str) -> DataFrame:
    """``rows``, stored, with the column row that counts them from 0."""
    marked = stored(rows.withColumn("_at", F.monotonically_increasing_id()), folder)
    part = F.shiftright("_at", _ROW_BITS)
    sizes = sorted(marked.groupBy(part.alias("part")).count().collect())  # one row for each file
    before = np.cumsum([0] + [r["count"] for r in sizes]).tolist()
    starts = marked.sparkSession.createDataFrame([(r["part"], b) for r, b in zip(sizes, before)], "part long, before long")
    in_part = F.col("_at").bitwiseAND(2**_ROW_BITS - 1)
    return marked.withColumn("part", part).join(F.broadcast(starts), "part").withColumn("row", F.col("before") + in_part).drop("part", "before", "_at")


def _blocks(rows: DataFrame, mean: list[float], n_rows: int) -> BlockMatrix:
    """Centred vectors as a matrix; rows that are missing are zero."""
    centred = F.zip_with("x", F.lit(mean), lambda x, m: x.cast("double") - m)
    table = MLUtils.convertVectorColumnsFromML(rows.select("row", array_to_vector(centred).alias("vector")), "vector")
    return IndexedRowMatrix(table, n_rows, len(mean)).toBlockMatrix(BLOCK_ROWS, len(mean))


def _squared(matrix: BlockMatrix, splits: int) -> np.ndarray:
    """The transpose of ``matrix`` times itself.  The product is one small block, so the rows to be
    summed are split over tasks; Python's ``multiply`` has no argument for that."""
    turned = matrix.transpose()._java_matrix_wrapper._java_model
    product = turned.multiply(matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "vector", components: int = COMPONENTS) -> DataFrame:
    """(``id_col``, component, n, deviation, whitened, explained, identity_error) for each row of
    ``vectors``, whose entries are integers, and each component, the one with most variance first.

    With n different vectors x of sum S, ``deviation`` is the exact sum of (n * x - S)^2 over the
    entries; ``whitened`` is the centred vector along the component in standard deviations;
    ``explained`` is the component's share of all variance; ``identity_error`` tells how far the
    covariance of the whitened vectors is from the identity."""
    spark = vectors.sparkSession
    folder = work_dir(spark, "whitening")
    whole = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<long>").alias("x")).where(
        F.col("x").isNotNull() & ~F.exists("x", lambda c: c.isNull()) & (F.size("x") > 0))
    rows = _numbered(whole, f"{folder}/rows")
    schema = f"{id_col} {vectors.schema[id_col].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    lengths = rows.groupBy(F.size("x").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
    if lengths is None:
        return spark.createDataFrame([], schema)
    rows = rows.where(F.size("x") == lengths["size"])
    firsts = stored(rows.groupBy("x").agg(F.min("row").alias("row")), f"{folder}/different")
    n, n_rows = firsts.count(), rows.agg(F.max("row")).first()[0] + 1
    sums = [r["s"] for r in firsts.select(F.posexplode("x").alias("place", "c")).groupBy("place").agg(F.sum("c").alias("s")).orderBy("place").collect()]
    mean = [s / n for s in sums]
    splits = max(1, -(-n_rows // (16 * BLOCK_ROWS)))

    fit = _blocks(firsts, mean, n_rows)
    values, axes = np.linalg.eigh(_squared(fit, splits) / n)
    kept = [i for i in np.argsort(-values, kind="stable")[:components] if values[i] > max(values.max() * _NOISE, 0)]
    if not kept:
        return spark.createDataFrame([], schema)
    matrix = axes[:, kept] / np.sqrt(values[kept])
    block = DenseMatrix(*matrix.shape, matrix.ravel(order="F"))
    turn = BlockMatrix(spark.sparkContext.parallelize([((0, 0), block)], 1), len(mean), len(kept))
    error = float(np.abs(_squared(fit.multiply(turn), splits) / n - np.eye(len(kept))).max())

    projected = _blocks(rows, mean, n_rows).multiply(turn).toIndexedRowMatrix()
    table = callMLlibFunc("getIndexedRows", projected._java_matrix_wrapper._java_model).toDF("row", "z")
    deviation = F.aggregate(F.zip_with("x", F.lit(sums), lambda x, s: (x * n - s) * (x * n - s)), F.lit(0).cast("long"), lambda a, b: a + b)
    explained = F.lit([float(values[i] / values.sum()) for i in kept])
    out = rows.select("id", "row", deviation.alias("deviation")).join(table.select("row", vector_to_array("z").alias("z")), "row")
    return out.select("id", "deviation", F.posexplode("z").alias("at", "whitened")).select(
        F.col("id").alias(id_col), (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"))
