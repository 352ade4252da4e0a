"""Row-wise vector arithmetic over a table of operand pairs ``(pair_id, a, b, s)``.

Each report is a single projection (or filter) of native column expressions:
no shuffle, no Python, one pass over the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from centroidal.functions import vectors as V
from centroidal.functions.formatting import vec_to_csv, vec_to_debug
from centroidal.sources.tables import read_table


def _pairs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "vector_pairs")


def _result(spark, root, expr) -> DataFrame:
    return _pairs(spark, root).select("pair_id", expr.alias("result"))


def vec_add_scalar(spark: SparkSession, root: str) -> DataFrame:
    """``a[i] + s`` for every pair."""
    return _result(spark, root, V.vec_add_scalar("a", "s"))


def vec_sub_scalar(spark: SparkSession, root: str) -> DataFrame:
    """``a[i] - s`` for every pair."""
    return _result(spark, root, V.vec_sub_scalar("a", "s"))


def vec_mul_scalar(spark: SparkSession, root: str) -> DataFrame:
    """``a[i] * s`` for every pair."""
    return _result(spark, root, V.vec_mul_scalar("a", "s"))


def vec_div_scalar(spark: SparkSession, root: str) -> DataFrame:
    """``a[i] / s`` for every pair, IEEE division."""
    return _result(spark, root, V.vec_div_scalar("a", "s"))


def vec_pow(spark: SparkSession, root: str) -> DataFrame:
    """``a[i] ^ s`` for every pair."""
    return _result(spark, root, V.vec_pow("a", "s"))


def vec_add(spark: SparkSession, root: str) -> DataFrame:
    """``a[i] + b[i]`` for every pair."""
    return _result(spark, root, V.vec_add("a", "b"))


def vec_sub(spark: SparkSession, root: str) -> DataFrame:
    """``a[i] - b[i]`` for every pair."""
    return _result(spark, root, V.vec_sub("a", "b"))


def vec_mul(spark: SparkSession, root: str) -> DataFrame:
    """``a[i] * b[i]`` for every pair (element-wise, not a dot product)."""
    return _result(spark, root, V.vec_mul("a", "b"))


def vec_div(spark: SparkSession, root: str) -> DataFrame:
    """``a[i] / b[i]`` for every pair, IEEE division."""
    return _result(spark, root, V.vec_div("a", "b"))


def vec_scalar_left(spark: SparkSession, root: str) -> DataFrame:
    """The four scalar-first forms; subtraction and division keep the swapped operand order."""
    return _pairs(spark, root).select(
        "pair_id",
        V.scalar_plus_vec("s", "a").alias("s_plus_a"),
        V.scalar_times_vec("s", "a").alias("s_times_a"),
        V.scalar_minus_vec("s", "a").alias("s_minus_a"),
        V.scalar_div_vec("s", "a").alias("s_div_a"),
    )


def vec_squared_distance(spark: SparkSession, root: str) -> DataFrame:
    """Squared Euclidean distance between ``a`` and ``b``."""
    return _pairs(spark, root).select("pair_id", V.vec_squared_distance("a", "b").alias("squared_distance"))


def vec_distance(spark: SparkSession, root: str) -> DataFrame:
    """Euclidean distance between ``a`` and ``b``."""
    return _pairs(spark, root).select("pair_id", V.vec_distance("a", "b").alias("distance"))


def vec_approx_equal(spark: SparkSession, root: str) -> DataFrame:
    """Pairs equal to within 1e-14 in every coordinate of ``a``."""
    return _pairs(spark, root).filter(V.vec_approx_equal("a", "b")).select("pair_id")


def vec_not_equal(spark: SparkSession, root: str) -> DataFrame:
    """Pairs that differ by at least 1e-14 somewhere, with their distance."""
    return (
        _pairs(spark, root)
        .filter(V.vec_not_equal("a", "b"))
        .select("pair_id", V.vec_distance("a", "b").alias("distance"))
    )


def vec_dim(spark: SparkSession, root: str) -> DataFrame:
    """Lengths of ``a`` and ``b`` and whether they agree."""
    return _pairs(spark, root).select(
        "pair_id",
        V.vec_dim("a").alias("dim_a"),
        V.vec_dim("b").alias("dim_b"),
        (V.vec_dim("a") == V.vec_dim("b")).alias("same_dim"),
    )


def vec_format(spark: SparkSession, root: str) -> DataFrame:
    """``a`` rendered as a comma-separated line and as ``Point(...)``."""
    return _pairs(spark, root).select("pair_id", vec_to_csv("a").alias("csv"), vec_to_debug("a").alias("debug"))


def vec_assemble(spark: SparkSession, root: str) -> DataFrame:
    """The four measures of every order line packed into a 4-dimensional point."""
    li = read_table(spark, root, "lineitem")
    return li.select(
        "l_orderkey",
        "l_linenumber",
        V.vec_assemble("l_quantity", "l_extendedprice", "l_discount", "l_tax").alias("point"),
    )


# DuckDB SQL stating the result of the pair reports, over the table ``vector_pairs``.
# Lists are 1-based; ``range(n)`` gives 0..n-1.
VEC_SQUARED_DISTANCE_SQL = """
SELECT pair_id,
       CASE WHEN a IS NULL OR b IS NULL OR len(b) < len(a) THEN NULL
            WHEN len(a) = 0 THEN 0.0
            ELSE list_reduce(
                   list_transform(range(len(a)), lambda i: (a[i + 1] - b[i + 1]) * (a[i + 1] - b[i + 1])),
                   lambda x, y: x + y)
       END AS squared_distance
FROM vector_pairs
"""

VEC_DIM_SQL = """
SELECT pair_id, len(a)::INTEGER AS dim_a, len(b)::INTEGER AS dim_b, (len(a) = len(b)) AS same_dim
FROM vector_pairs
"""

VEC_ADD_SQL = """
SELECT pair_id,
       CASE WHEN a IS NULL OR b IS NULL OR len(b) < len(a) THEN NULL
            ELSE list_transform(range(len(a)), lambda i: a[i + 1] + b[i + 1]) END AS result
FROM vector_pairs
"""

VEC_MUL_SCALAR_SQL = """
SELECT pair_id, CASE WHEN a IS NULL OR s IS NULL THEN NULL ELSE list_transform(a, lambda x: x * s) END AS result
FROM vector_pairs
"""

VEC_SUB_SQL = """
SELECT pair_id,
       CASE WHEN a IS NULL OR b IS NULL OR len(b) < len(a) THEN NULL
            ELSE list_transform(range(len(a)), lambda i: a[i + 1] - b[i + 1]) END AS result
FROM vector_pairs
"""

VEC_MUL_SQL = """
SELECT pair_id,
       CASE WHEN a IS NULL OR b IS NULL OR len(b) < len(a) THEN NULL
            ELSE list_transform(range(len(a)), lambda i: a[i + 1] * b[i + 1]) END AS result
FROM vector_pairs
"""

VEC_ADD_SCALAR_SQL = """
SELECT pair_id, CASE WHEN a IS NULL OR s IS NULL THEN NULL ELSE list_transform(a, lambda x: x + s) END AS result
FROM vector_pairs
"""

VEC_SUB_SCALAR_SQL = """
SELECT pair_id, CASE WHEN a IS NULL OR s IS NULL THEN NULL ELSE list_transform(a, lambda x: x - s) END AS result
FROM vector_pairs
"""

VEC_DISTANCE_SQL = f"""
SELECT pair_id, sqrt(squared_distance) AS distance FROM ({VEC_SQUARED_DISTANCE_SQL})
"""

_PAIR_EQUALITY_SQL = """
WITH comparable AS (
    SELECT pair_id, a, b FROM vector_pairs
    WHERE a IS NOT NULL AND b IS NOT NULL AND len(b) >= len(a)
      AND len(list_filter(a, lambda x: x IS NULL)) = 0
      AND len(list_filter(b[1:len(a)], lambda x: x IS NULL)) = 0
), judged AS (
    SELECT pair_id, a, b,
           len(list_filter(range(1, len(a) + 1),
               lambda i: NOT isnan(abs(a[i] - b[i])) AND abs(a[i] - b[i]) >= 1e-14)) > 0 AS differs
    FROM comparable
)
"""

VEC_APPROX_EQUAL_SQL = _PAIR_EQUALITY_SQL + "SELECT pair_id FROM judged WHERE NOT differs"

VEC_NOT_EQUAL_SQL = _PAIR_EQUALITY_SQL + """
SELECT pair_id,
       sqrt(CASE WHEN len(a) = 0 THEN 0.0 ELSE list_reduce(list_transform(range(1, len(a) + 1),
            lambda i: (a[i] - b[i]) * (a[i] - b[i])), lambda x, y: x + y) END) AS distance
FROM judged WHERE differs
"""

VEC_ASSEMBLE_SQL = """
SELECT l_orderkey, l_linenumber,
       [l_quantity::DOUBLE, l_extendedprice::DOUBLE, l_discount::DOUBLE, l_tax::DOUBLE] AS point
FROM lineitem
"""
