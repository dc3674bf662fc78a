"""Whitening of embeddings: uncorrelated components of variance 1, strongest first.

The centred rows become a distributed block matrix. Its transpose times itself is the scatter
matrix, which is as wide as a vector and is decomposed locally; the block matrix times the
whitening matrix projects all rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import stored
from tidemark.llm.vectors import usable

BLOCK = 1024
#: Blocks whose products are added up in one task before they meet those of other tasks.
BLOCKS_PER_SUM = 32


def column_sums(vectors: DataFrame, length: int) -> tuple[int, np.ndarray]:
    """Number of rows and the sum of each component of ``embedding``."""
    row = vectors.agg(F.count(F.lit(1)), *[F.sum(F.col("embedding")[i].cast("double")) for i in range(length)]).first()
    return row[0], np.array(row[1:], dtype=float)


def _numbered(rows: DataFrame) -> DataFrame:
    """Number the rows 0, 1, 2... in ``at``; the counts per partition are all that is gathered."""
    marked = stored(rows.withColumn("_mark", F.monotonically_increasing_id()), "vectors")
    part = F.shiftright("_mark", 33)
    sizes = marked.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    place = F.col("_start") + F.col("_mark").bitwiseAND((1 << 33) - 1)
    return marked.withColumn("_part", part).join(F.broadcast(starts), "_part").withColumn("at", place).drop("_part", "_mark", "_start")


def _scatter(rows: BlockMatrix) -> np.ndarray:
    """The matrix's transpose times itself."""
    turned = rows.transpose()
    splits = max(1, -(-rows.numRowBlocks // BLOCKS_PER_SUM))
    # Only the JVM side of ``multiply`` can split the long dimension; without, one task would get all rows.
    product = turned._java_matrix_wrapper.call("multiply", rows._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, BLOCK, BLOCK).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """``id, component, n, whitened, explained, identity_error`` per row and component.

    ``vectors`` has ``id`` and ``embedding``. Rows whose vector is null, or has null or
    non-finite components, are left out, as are vectors of an unusual length; repeated rows
    count as often as they occur. ``n`` is the number of rows that remain. ``explained`` is the
    component's share of the total variance; ``identity_error`` the largest difference between
    the covariance of the whitened components and the identity matrix. Components without
    variance are not returned, so equal vectors, or a single one, give no rows.
    """
    names = "id {}, component int, n long, whitened double, explained double, identity_error double"
    nothing = vectors.sparkSession.createDataFrame([], names.format(vectors.schema["id"].dataType.simpleString()))
    rows, length = usable(vectors.select("id", F.col("embedding").cast("array<double>").alias("embedding")))
    if not length:
        return nothing
    n, sums = column_sums(rows, length)
    numbered = _numbered(rows)
    mean = F.array(*[F.lit(float(m)) for m in sums / n])
    centred = numbered.select(F.col("at").alias("index"), array_to_vector(F.zip_with("embedding", mean, lambda x, m: x - m)).alias("vector"))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector"), n, length).toBlockMatrix(BLOCK, BLOCK)

    covariance = _scatter(matrix) / n
    values, directions = np.linalg.eigh((covariance + covariance.T) / 2)
    order = np.argsort(-values)[:components]
    order = order[values[order] > 1e-12 * max(values.max(), 0)]
    if not len(order) or values.max() <= 0:
        return nothing
    weights = directions[:, order] / np.sqrt(values[order])
    blocks = [((i // BLOCK, 0), Matrices.dense(*weights[i : i + BLOCK].shape, weights[i : i + BLOCK].ravel("F"))) for i in range(0, length, BLOCK)]
    whitening = BlockMatrix(vectors.sparkSession.sparkContext.parallelize(blocks, 1), BLOCK, BLOCK, length, len(order))
    projected = matrix.multiply(whitening).toIndexedRowMatrix().rows.map(lambda r: (r.index, r.vector.toArray().tolist()))
    scores = stored(projected.toDF("at long, scores array<double>").join(numbered.select("at", "id"), "at").select("id", "scores"), "whitened")

    pairs = [(i, j) for i in range(len(order)) for j in range(i + 1)]
    found = scores.agg(*[F.covar_pop(F.col("scores")[i], F.col("scores")[j]) for i, j in pairs]).first()
    error = max(abs(c - (i == j)) for c, (i, j) in zip(found, pairs))
    explained = F.array(*[F.lit(float(v)) for v in values[order] / np.trace(covariance)])
    return scores.select("id", F.posexplode("scores").alias("_place", "whitened")).select(
        "id", (F.col("_place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "whitened",
        explained[F.col("_place")].alias("explained"), F.lit(float(error)).alias("identity_error"),
    )
