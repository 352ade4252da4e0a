"""Whitening embeddings: uncorrelated components of unit variance, by distributed block matrices.

The centred rows become a matrix of blocks.  Its transpose times itself gives the
scatter of the dimensions, whose eigenvectors are found locally; a second
multiplication projects all rows on them.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.llm.storage import save
from centroidal.sources.tables import read_table

#: Eigenvalues below this part of their sum are rounding noise; their components cannot be scaled.
LEAST_PART = 1e-12


def numbered(rows: DataFrame) -> DataFrame:
    """Write ``rows`` with a column ``row`` that counts from 0 without gaps."""
    rows = save(rows.withColumn("own", F.monotonically_increasing_id()), "vectors")
    part = F.shiftright("own", 33)
    # One entry per written partition.
    counts = rows.groupBy(part.alias("part")).agg(F.count("*").alias("n")).orderBy("part").collect()
    before = np.cumsum([0] + [r["n"] for r in counts]).tolist()
    offsets = rows.sparkSession.createDataFrame(
        [(r["part"], b) for r, b in zip(counts, before[:-1], strict=True)], "part long, before long"
    )
    local = F.col("own") - F.shiftleft(part, 33)
    return rows.join(F.broadcast(offsets), part == F.col("part")).withColumn("row", F.col("before") + local).drop("own", "part", "before")


def block_matrix(rows: DataFrame, values: Column, count: int, width: int, rows_per_block: int) -> BlockMatrix:
    """The arrays ``values`` of numbered rows as a matrix of blocks that are as wide as the arrays."""
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("row", array_to_vector(values).alias("vector")), "vector")
    return IndexedRowMatrix(vectors, count, width).toBlockMatrix(rows_per_block, width)


def inner_product(matrix: BlockMatrix) -> np.ndarray:
    """The transpose of a tall matrix times itself; products are added up in tasks of few blocks each."""
    blocks = -(-matrix.numRows() // matrix.rowsPerBlock)
    flipped = matrix.transpose()
    # The third argument, by which the long side is split over tasks, is missing in the Python method.
    product = flipped._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, blocks)
    return BlockMatrix(product, matrix.numCols(), matrix.numCols()).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, components: int = 8, rows_per_block: int = 1024) -> DataFrame:
    """Project whole-number vectors on their ``components`` strongest principal components, scaled to variance 1.

    ``vectors`` has ``vec_id`` and ``x``, an array of longs; other columns are not
    read.  Returns one row per vector: ``vec_id``; ``n``, the number of vectors;
    ``deviation``, the sum of ``(n * x - sum of x) ** 2`` over the dimensions, exact
    as a decimal; ``whitened``, an array; and the same for all rows, ``explained``,
    the share of each component in the whole variance, and ``identity_error``, the
    largest absolute entry of the covariance of ``whitened`` minus the identity.

    Rows with a null ``x`` or null entries are left out, and so are those of
    another length than most have (the smaller length, if several are as common).
    Components without variance are left out, so ``whitened`` can be shorter than
    ``components``, and is empty if all vectors are equal.  Repeated ids and equal
    vectors all count.  The number of dimensions bounds what the driver holds.
    """
    spark = vectors.sparkSession
    result = (
        "vec_id long, n long, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double"
    )
    usable = vectors.select(F.col("vec_id").cast("long"), "x").filter("x IS NOT NULL AND size(x) > 0 AND NOT exists(x, v -> v IS NULL)")
    sizes = usable.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if sizes is None:
        return spark.createDataFrame([], result)
    width, n = sizes["width"], sizes["count"]
    rows = numbered(usable.filter(F.size("x") == width))
    totals = rows.select(F.posexplode("x").alias("at", "v")).groupBy("at").agg(F.sum("v").alias("s")).orderBy("at").collect()
    sums = F.array(*(F.lit(r["s"]) for r in totals))
    apart = F.zip_with("x", sums, lambda v, s: v * n - s)  # n times the centred row, exact
    squares = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda t, v: (t + v.cast("decimal(19,0)") * v.cast("decimal(18,0)")).cast("decimal(38,0)"))
    centred = block_matrix(rows, F.transform(apart, lambda v: v / n), n, width, rows_per_block)

    values, directions = np.linalg.eigh(inner_product(centred) / n)
    values, directions = values[::-1], directions[:, ::-1]
    used = int((values[:components] > LEAST_PART * values.sum()).sum()) if values.sum() > 0 else 0
    measured = rows.select("row", "vec_id", F.lit(n).cast("long").alias("n"), squares.alias("deviation"))
    if not used:
        none = F.array().cast("array<double>")
        return measured.select("vec_id", "n", "deviation", none.alias("whitened"), none.alias("explained"), F.lit(0.0).alias("identity_error"))

    scaled = directions[:, :used] / np.sqrt(values[:used])
    whitening = BlockMatrix(
        spark.sparkContext.parallelize([((0, 0), Matrices.dense(width, used, scaled.ravel(order="F")))], 1), width, used
    )
    projected = centred.multiply(whitening).toIndexedRowMatrix()
    found = callMLlibFunc("getIndexedRows", projected._java_matrix_wrapper._java_model)
    found = save(found.select(F.col("index").alias("row"), vector_to_array("vector").alias("whitened")), "whitened")

    pairs = [(a, b) for a in range(used) for b in range(a, used)]
    spread = found.agg(*(F.covar_pop(F.col("whitened")[a], F.col("whitened")[b]).alias(f"{a}_{b}") for a, b in pairs)).first()
    error = max(abs(spread[f"{a}_{b}"] - (a == b)) for a, b in pairs)
    return measured.join(found, "row").select(
        "vec_id", "n", "deviation", "whitened",
        F.array(*(F.lit(float(v)) for v in values[:used] / values.sum())).alias("explained"), F.lit(float(error)).alias("identity_error"),
    )


def whitened_embeddings_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whiten all embeddings, rounded down to steps of 1/1024: a row for each vector and component."""
    finite = "embedding IS NOT NULL AND NOT exists(embedding, c -> c IS NULL OR isnan(c) OR abs(c) = double('Infinity'))"
    steps = F.transform("embedding", lambda c: F.floor(1024 * c.cast("double")) + 100_000)
    found = whiten(read_table(spark, sf_dir, "embeddings").filter(finite).select("vec_id", steps.alias("x")))
    return found.select(
        "vec_id", "n", F.expr("try_cast(deviation AS long)").alias("deviation"), "identity_error",
        F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "c"),
    ).select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "c.whitened", "c.explained", "identity_error")
