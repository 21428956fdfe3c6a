"""Whitening of embeddings: principal components scaled to unit variance, on distributed block matrices.

Vectors are put on an integer grid, so that copies and sums are exact. Each distinct vector counts
once in the fit. Its centred rows form a block matrix, whose transpose times itself is the scatter.
Only that square matrix, as wide as the vectors, comes to the driver, for its eigenvectors. All rows
are then projected by a second block multiplication.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.llm.storage import written

#: Grid points per unit, and the value that zero becomes.
GRID, ZERO = 64, 1_000_000
#: Rows and columns of a block; 8 MB of doubles.
SIDE = 1024
#: Components whose variance is a smaller share of the largest one's are rounding errors.
LEAST_SHARE = 1e-11

SCHEMA = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
_EXACT = "decimal(38,0)"


def _on_grid(vector: Column) -> Column:
    scaled = F.transform(vector, lambda c: F.floor(c.cast("double") * GRID))
    return F.transform(scaled, lambda c: c + ZERO)


def _usable(vector: Column) -> Column:
    """No entry is null, infinite, not a number or too large for exact integers."""
    return F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < (1 << 53) / GRID, F.lit(False)) & ~F.isnan(c.cast("double")))


def _numbered(rows: DataFrame) -> DataFrame:
    """`rows`, written, with numbers from 0 without gaps in `row`, counted per partition rather than in one task."""
    stored = written(rows.withColumn("place", F.monotonically_increasing_id()), "vectors")
    partition = F.shiftright("place", 33)
    sizes = sorted(map(tuple, stored.groupBy(partition.alias("part")).count().collect()))  # one row per partition
    starts = np.cumsum([0, *(size for _, size in sizes)]).tolist()
    first = [(part, start) for (part, _), start in zip(sizes, starts[:-1], strict=True)]
    offsets = F.broadcast(rows.sparkSession.createDataFrame(first, "part long, start long"))
    within = F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    return stored.join(offsets, partition == F.col("part")).withColumn("row", F.col("start") + within).drop("place", "part", "start")


def _matrix(rows: DataFrame, vector: Column, height: int, width: int) -> BlockMatrix:
    indexed = rows.select(F.col("row").alias("index"), array_to_vector(vector).alias("vector"))
    return IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(indexed, "vector"), height, width).toBlockMatrix(SIDE, SIDE)


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transpose of `matrix` times itself, its many rows summed in as many parts as needed.

    PySpark's own `multiply` has no argument for the number of parts, so all rows would meet in one task.
    """
    parts = math.ceil(matrix.numRows() / (16 * SIDE))
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, parts)
    return BlockMatrix(product, SIDE, SIDE).toLocalMatrix().toArray()


def _blocks(matrix: np.ndarray, like: BlockMatrix) -> BlockMatrix:
    """A small matrix, cut into blocks of rows."""
    cut = [matrix[i : i + SIDE] for i in range(0, len(matrix), SIDE)]
    blocks = [((i, 0), DenseMatrix(*part.shape, part.ravel("F"))) for i, part in enumerate(cut)]
    return BlockMatrix(like.blocks.context.parallelize(blocks, 1), SIDE, SIDE, *matrix.shape)


def _rows(matrix: BlockMatrix) -> DataFrame:
    """The rows of a matrix that is one block wide."""
    height = matrix.rowsPerBlock

    def of(block: tuple) -> Iterator[tuple[int, list[float]]]:
        (at, _), values = block
        yield from ((at * height + i, row) for i, row in enumerate(values.toArray().tolist()))

    return matrix.blocks.flatMap(of).toDF("row long, whitened array<double>")


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """One row per usable vector and component, the component with the largest variance first.

    `vectors` has vec_id and embedding. `whitened` is the centred vector's coordinate, scaled to unit
    variance over the fit. `n` is the number of distinct vectors, `deviation` the sum over dimensions
    of (n * x - sum of x) squared, `explained` the component's share of all variance, and
    `identity_error` the largest distance of the whitened vectors' covariance from the identity.

    Vectors are left out if they are null or empty, hold entries that are null, not finite or beyond
    2^53 / 64, or do not have the most common length (of several, the longest). Components without variance are left
    out, so equal vectors, a single one and an empty table give no rows. Repeated rows appear as
    often as they occur; other columns are ignored. `deviation` is null where 38 digits do not hold it.
    """
    spark = vectors.sparkSession
    usable = vectors.where("embedding is not null").where(_usable(F.col("embedding"))).where(F.size("embedding") > 0)
    lengths = usable.groupBy(F.size("embedding").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    if not lengths:
        return spark.createDataFrame([], SCHEMA)
    width, height = lengths
    kept = usable.where(F.size("embedding") == width)
    rows = _numbered(kept.select(F.col("vec_id").cast("long"), _on_grid(F.col("embedding")).alias("x")))
    fit = written(rows.groupBy("x").agg(F.min("row").alias("row")), "distinct-vectors")
    n, *sums = fit.agg(F.count("*"), *[F.sum(F.col("x")[i].cast(_EXACT)) for i in range(width)]).first()

    means = F.array(*[F.lit(int(s) / n) for s in sums])
    centred = F.zip_with("x", means, lambda x, mean: x.cast("double") - mean)
    fitted = _matrix(fit, centred, height, width)
    covariance = _scatter(fitted) / n
    variance, axes = (found[..., ::-1] for found in np.linalg.eigh(covariance))
    many = int((variance[:components] > max(variance[0], 0) * LEAST_SHARE).sum())
    if not many:
        return spark.createDataFrame([], SCHEMA)
    whitening = _blocks(axes[:, :many] / np.sqrt(variance[:many]), fitted)
    error = float(np.abs(_scatter(fitted.multiply(whitening)) / n - np.eye(many)).max())

    coordinates = _rows(_matrix(rows, centred, height, width).multiply(whitening))
    shares = F.array(*[F.lit(float(share)) for share in variance[:many] / np.trace(covariance)])
    apart = F.zip_with("x", F.array(*[F.lit(s).cast(_EXACT) for s in sums]), lambda x, s: F.try_subtract(F.try_multiply(x.cast(_EXACT), F.lit(n).cast(_EXACT)), s))
    deviation = F.aggregate(apart, F.lit(0).cast(_EXACT), lambda sum_, x: F.try_add(sum_, F.try_multiply(x, x)).cast(_EXACT))
    return (
        rows.select("row", "vec_id", deviation.alias("deviation"))
        .join(coordinates, "row")
        .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
        .select(
            "vec_id",
            (F.col("at") + 1).alias("component"),
            F.lit(n).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(shares, "at").alias("explained"),
            F.lit(error).alias("identity_error"),
        )
    )
