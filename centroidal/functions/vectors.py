"""Vector arithmetic as Spark column expressions.

A vector is an ``ARRAY<DOUBLE>`` column.  Every element-wise builder returns a native
column expression (higher-order array functions), so the work stays in the
JVM and composes with ``select``/``filter``/``agg`` like any other column.

Shared rules for element-wise operators on two vectors ``a`` and ``b``:

* the result has the length of ``a``; extra elements of a longer ``b`` are
  ignored and a shorter ``b`` gives a null result;
* a null array gives null, a null element gives a null element;
* double arithmetic throughout: NaN and infinities propagate, and division by
  zero gives a signed infinity or NaN rather than an error or null (Spark's
  ``/`` returns null or raises on a zero divisor, so it is guarded).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Two coordinates are equal when they differ by strictly less than this.
EQUALITY_EPSILON = 1e-14


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _scalar(s: Column | str | float | int) -> Column:
    if isinstance(s, Column):
        return s.cast("double")
    if isinstance(s, str):
        return F.col(s).cast("double")
    return F.lit(float(s))


def ieee_divide(x: Column, y: Column) -> Column:
    """``x / y`` with IEEE semantics: ``1/0`` is Infinity, ``1/-0.0`` is -Infinity, ``0/0`` NaN."""
    return F.when(y == 0.0, x * F.pow(y, F.lit(-1.0))).otherwise(x / y)


def _elementwise(a: Column | str, b: Column | str, op) -> Column:
    a, b = _col(a), _col(b)
    body = F.transform(a, lambda x, i: op(x, F.try_element_at(b, i + F.lit(1))))
    return F.when(F.size(b) >= F.size(a), body)


def _with_scalar(a: Column | str, s, op) -> Column:
    a, s = _col(a), _scalar(s)
    return F.when(s.isNotNull(), F.transform(a, lambda x: op(x, s)))


# -- construction and shape -------------------------------------------------

def vec_assemble(*cols: Column | str) -> Column:
    """Pack numeric columns into one vector, in the given order."""
    return F.array(*[_col(c).cast("double") for c in cols])


def vec_dim(a: Column | str) -> Column:
    """Number of elements, null elements included; null for a null array."""
    a = _col(a)
    return F.when(a.isNotNull(), F.size(a))


# -- scalar forms -----------------------------------------------------------

def vec_add_scalar(a, s) -> Column:
    return _with_scalar(a, s, lambda x, y: x + y)


def vec_sub_scalar(a, s) -> Column:
    return _with_scalar(a, s, lambda x, y: x - y)


def vec_mul_scalar(a, s) -> Column:
    return _with_scalar(a, s, lambda x, y: x * y)


def vec_div_scalar(a, s) -> Column:
    return _with_scalar(a, s, ieee_divide)


def vec_pow(a, s) -> Column:
    """Every coordinate raised to the power ``s`` (Java ``Math.pow`` semantics)."""
    return _with_scalar(a, s, lambda x, y: F.pow(x, y))


def scalar_plus_vec(s, a) -> Column:
    return vec_add_scalar(a, s)


def scalar_times_vec(s, a) -> Column:
    return vec_mul_scalar(a, s)


def scalar_minus_vec(s, a) -> Column:
    """Scalar-first subtraction with the operands swapped: each element is ``a[i] - s``.

    This keeps the historical behaviour of the scalar-first operator, which
    computes the vector-first form.
    """
    return vec_sub_scalar(a, s)


def scalar_div_vec(s, a) -> Column:
    """Scalar-first division with the operands swapped: each element is ``a[i] / s``."""
    return vec_div_scalar(a, s)


# -- element-wise forms -----------------------------------------------------

def vec_add(a, b) -> Column:
    return _elementwise(a, b, lambda x, y: x + y)


def vec_sub(a, b) -> Column:
    return _elementwise(a, b, lambda x, y: x - y)


def vec_mul(a, b) -> Column:
    return _elementwise(a, b, lambda x, y: x * y)


def vec_div(a, b) -> Column:
    return _elementwise(a, b, ieee_divide)


# -- distances and equality -------------------------------------------------

def vec_squared_distance(a, b) -> Column:
    """Sum over the indices of ``a`` of ``(a[i] - b[i])^2``, added left to right.

    Null when either side is null, ``b`` is shorter, or an element is null;
    0.0 for an empty ``a``.
    """
    a, b = _col(a), _col(b)
    diffs = F.transform(a, lambda x, i: x - F.try_element_at(b, i + 1))
    total = F.aggregate(diffs, F.lit(0.0), lambda acc, d: acc + d * d)
    return F.when(F.size(b) >= F.size(a), total)


def vec_distance(a, b) -> Column:
    """Euclidean distance, the square root of :func:`vec_squared_distance`."""
    return F.sqrt(vec_squared_distance(a, b))


def _comparable(a: Column, b: Column) -> Column:
    """Both arrays present, ``b`` at least as long, no null among the compared elements."""
    return (
        a.isNotNull()
        & b.isNotNull()
        & (F.size(b) >= F.size(a))
        & ~F.exists(a, lambda x: x.isNull())
        & ~F.exists(F.slice(b, 1, F.size(a)), lambda x: x.isNull())
    )


def _differs(a: Column, b: Column) -> Column:
    # Spark orders NaN above every number, so a NaN difference is excluded
    # explicitly: it never counts as a difference.
    def far(x, i):
        d = F.abs(x - F.try_element_at(b, i + 1))
        return ~F.isnan(d) & (d >= EQUALITY_EPSILON)

    return F.exists(F.transform(a, far), lambda t: t)


def vec_approx_equal(a, b) -> Column:
    """True when no coordinate of ``a`` differs from ``b`` by 1e-14 or more.

    NaN differences never count as a difference.  Null when the pair cannot
    be compared (a null array, a null element or a shorter ``b``).
    """
    a, b = _col(a), _col(b)
    return F.when(_comparable(a, b), ~_differs(a, b))


def vec_not_equal(a, b) -> Column:
    """Negation of :func:`vec_approx_equal`, null for the same incomparable pairs."""
    a, b = _col(a), _col(b)
    return F.when(_comparable(a, b), _differs(a, b))


# -- validity ---------------------------------------------------------------

def all_finite(a) -> Column:
    """True when every element is non-null and finite (no NaN or infinity)."""
    a = _col(a)
    return F.forall(a, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))


def nearest_centroid(point, centroids, with_centroid: bool = False) -> Column:
    """Nearest entry of ``centroids`` (``ARRAY<STRUCT<cluster INT, centroid ARRAY<DOUBLE>>>``).

    Returns ``STRUCT<d2 DOUBLE, cluster INT>`` (plus ``centroid`` when asked):
    the smallest squared distance and its cluster.  Struct ordering compares
    ``d2`` first and then the cluster id, so ties go to the lowest id.  Null
    for an empty list.  Runs per row inside the scan: no shuffle.
    """
    point, centroids = _col(point), _col(centroids)

    def entry(c):
        fields = [vec_squared_distance(point, c["centroid"]).alias("d2"), c["cluster"].alias("cluster")]
        if with_centroid:
            fields.append(c["centroid"].alias("centroid"))
        return F.struct(*fields)

    return F.array_min(F.transform(centroids, entry))


def vector_sum_by(df: DataFrame, keys: list[str], vector_col: str, count_col: str | None = None) -> DataFrame:
    """Element-wise vector sum and number of points per key: ``(*keys, point_sum, num_points)``.

    A row counts as one point, or as ``count_col`` points if it is a sum itself.
    Tasks add up the vectors of each Arrow batch, so only a sum per key and batch
    is split by position, combined and shuffled; no group is ever collected.
    Null elements add nothing, null and empty vectors are left out, and all
    vectors of one key must have the same length.
    """
    count = F.col(count_col).cast("long") if count_col else F.lit(1).cast("long")
    rows = df.filter(F.size(vector_col) > 0).select(*keys, F.col(vector_col).cast("array<double>").alias("_sum"), count.alias("_n"))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            group = np.zeros(len(batch), dtype=np.int64)
            for column in batch.columns[:-2]:
                codes = column.dictionary_encode(null_encoding="encode")
                group = np.unique(group * len(codes.dictionary) + codes.indices.to_numpy(), return_inverse=True)[1]
            _, first = np.unique(group, return_index=True)
            vectors = batch.column("_sum")
            sizes = vectors.value_lengths().to_numpy()
            if (sizes != sizes[first][group]).any():
                raise ValueError("vectors of one key differ in length")
            starts = np.concatenate(([0], np.cumsum(sizes[first])))
            ends = np.cumsum(sizes)
            place = np.arange(ends[-1]) + np.repeat(starts[group] - ends + sizes, sizes)
            values = vectors.flatten().fill_null(0.0).to_numpy()
            sums = pa.array(np.bincount(place, weights=values, minlength=starts[-1]))
            points = np.zeros(len(first), dtype=np.int64)
            np.add.at(points, group, batch.column("_n").to_numpy())
            own = [column.take(pa.array(first)) for column in batch.columns[:-2]]
            sums = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), sums)
            yield pa.RecordBatch.from_arrays([*own, sums, pa.array(points)], names=batch.schema.names)

    partial = rows.mapInArrow(add, rows.schema).select(*keys, "_n", F.posexplode("_sum").alias("_pos", "_x"))
    by_position = partial.groupBy(*keys, "_pos").agg(F.sum("_x").alias("_s"), F.sum("_n").alias("_n"))
    return by_position.groupBy(*keys).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_pos", "_s"))), lambda e: e["_s"]).alias("point_sum"),
        F.max("_n").alias("num_points"),
    )
