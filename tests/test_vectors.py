import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from centroidal.functions import vectors as V
from centroidal.plans import vector_ops

PAIRS = "a ARRAY<DOUBLE>, b ARRAY<DOUBLE>, s DOUBLE"


def one(spark, a, b=None, s=None):
    return spark.createDataFrame([(a, b, s)], PAIRS)


def value(df, expr):
    return df.select(expr.alias("v")).first()["v"]


def test_reference_assertions(spark):
    df = one(spark, [1.0, 2.0, 3.0], [4.0, 5.0, 6.0], 3.0)
    assert value(df, V.vec_dim("a")) == 3
    assert value(df, V.vec_mul_scalar("a", "s")) == [3.0, 6.0, 9.0]
    assert value(one(spark, [4.0, 5.0, 6.0], [4.0, 5.0, 6.0]), V.vec_approx_equal("a", "b")) is True
    assert value(df, V.vec_pow("a", "s")) == [1.0, 8.0, 27.0]
    assert abs(value(df, V.vec_distance("a", "b")) - 5.19615242270663) < 1e-14
    assert value(one(spark, [1.0, 3.0], [4.0, 7.0]), V.vec_distance("a", "b")) == 5.0


def test_lengths_nulls_and_division(spark):
    assert value(one(spark, [1.0, 2.0], [1.0]), V.vec_add("a", "b")) is None
    assert value(one(spark, [1.0], [1.0, 2.0]), V.vec_add("a", "b")) == [2.0]
    assert value(one(spark, [1.0, None], [1.0, 2.0]), V.vec_add("a", "b")) == [2.0, None]
    assert value(one(spark, None, [1.0]), V.vec_add("a", "b")) is None
    assert value(one(spark, [], [1.0]), V.vec_add("a", "b")) == []
    got = value(one(spark, [1.0, -1.0, 0.0], None, 0.0), V.vec_div_scalar("a", "s"))
    assert got[0] == math.inf and got[1] == -math.inf and math.isnan(got[2])
    got = value(one(spark, [1.0], None, -0.0), V.vec_div_scalar("a", "s"))
    assert got == [-math.inf]
    got = value(one(spark, [1.0, 0.0], [-0.0, 0.0]), V.vec_div("a", "b"))
    assert got[0] == -math.inf and math.isnan(got[1])


def test_scalar_first_forms_keep_swapped_operands(spark):
    df = one(spark, [1.0, 2.0], None, 10.0)
    assert value(df, V.scalar_minus_vec("s", "a")) == [-9.0, -8.0]
    assert value(df, V.scalar_div_vec("s", "a")) == [0.1, 0.2]
    assert value(df, V.scalar_plus_vec("s", "a")) == [11.0, 12.0]


def test_equality_threshold_and_nan(spark):
    assert value(one(spark, [0.0], [5e-15]), V.vec_approx_equal("a", "b")) is True
    assert value(one(spark, [0.0], [1e-14]), V.vec_approx_equal("a", "b")) is False
    assert value(one(spark, [float("nan")], [1.0]), V.vec_approx_equal("a", "b")) is True
    assert value(one(spark, [], [1.0]), V.vec_approx_equal("a", "b")) is True
    assert value(one(spark, [1.0, 2.0], [1.0]), V.vec_approx_equal("a", "b")) is None
    assert value(one(spark, [None], [1.0]), V.vec_not_equal("a", "b")) is None


def test_nearest_centroid_breaks_ties_by_lowest_id(spark):
    df = spark.createDataFrame(
        [([1.0],)], "p ARRAY<DOUBLE>"
    ).withColumn(
        "cs",
        F.array(
            F.struct(F.lit(3).alias("cluster"), F.array(F.lit(2.0)).alias("centroid")),
            F.struct(F.lit(1).alias("cluster"), F.array(F.lit(0.0)).alias("centroid")),
        ),
    )
    got = df.select(V.nearest_centroid("p", "cs").alias("n")).first()["n"]
    assert got["cluster"] == 1 and got["d2"] == 1.0


# -- brute force over the pair tables ------------------------------------------

def _ok(x):
    return x is not None


def brute_elementwise(a, b, op):
    if a is None or b is None or len(b) < len(a):
        return None
    out = []
    for x, y in zip(a, b[: len(a)]):
        out.append(None if x is None or y is None else op(x, y))
    return out


def brute_sqdist(a, b):
    if a is None or b is None or len(b) < len(a):
        return None
    total = 0.0
    for x, y in zip(a, b):
        if x is None or y is None:
            return None
        d = x - y
        total += d * d
    return total


def ieee_div(x, y):
    with np.errstate(all="ignore"):
        return float(np.float64(x) / np.float64(y))


def same(x, y):
    if x is None or y is None:
        return x is None and y is None
    if isinstance(x, list):
        return isinstance(y, list) and len(x) == len(y) and all(same(p, q) for p, q in zip(x, y))
    if math.isnan(x) or math.isnan(y):
        return math.isnan(x) and math.isnan(y)
    if x == 0.0 and y == 0.0:
        return math.copysign(1, x) == math.copysign(1, y)
    return x == y


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_pair_reports_match_brute_force(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    rows = {r["pair_id"]: r for r in spark.read.parquet(f"{root}/vector_pairs.parquet").collect()}
    cases = {
        "vec_add": (vector_ops.vec_add, lambda r: brute_elementwise(r["a"], r["b"], lambda x, y: x + y)),
        "vec_sub": (vector_ops.vec_sub, lambda r: brute_elementwise(r["a"], r["b"], lambda x, y: x - y)),
        "vec_mul": (vector_ops.vec_mul, lambda r: brute_elementwise(r["a"], r["b"], lambda x, y: x * y)),
        "vec_div": (vector_ops.vec_div, lambda r: brute_elementwise(r["a"], r["b"], ieee_div)),
        "vec_add_scalar": (
            vector_ops.vec_add_scalar,
            lambda r: None if r["a"] is None or r["s"] is None else [None if x is None else x + r["s"] for x in r["a"]],
        ),
        "vec_div_scalar": (
            vector_ops.vec_div_scalar,
            lambda r: None if r["a"] is None or r["s"] is None else [None if x is None else ieee_div(x, r["s"]) for x in r["a"]],
        ),
    }
    for name, (query, brute) in cases.items():
        got = {r["pair_id"]: r["result"] for r in query(spark, root).collect()}
        assert got.keys() == rows.keys(), name
        bad = [pid for pid, r in rows.items() if not same(got[pid], brute(r))]
        assert not bad, (name, bad[:5])
    got = {r["pair_id"]: r["squared_distance"] for r in vector_ops.vec_squared_distance(spark, root).collect()}
    bad = [pid for pid, r in rows.items() if not same(got[pid], brute_sqdist(r["a"], r["b"]))]
    assert not bad


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_equal_and_not_equal_partition_the_comparable_pairs(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    rows = spark.read.parquet(f"{root}/vector_pairs.parquet").collect()
    equal = {r["pair_id"] for r in vector_ops.vec_approx_equal(spark, root).collect()}
    unequal = {r["pair_id"] for r in vector_ops.vec_not_equal(spark, root).collect()}
    assert not equal & unequal
    for r in rows:
        a, b = r["a"], r["b"]
        comparable = a is not None and b is not None and len(b) >= len(a)
        comparable = comparable and all(_ok(x) for x in a) and all(_ok(y) for y in b[: len(a)])
        if not comparable:
            assert r["pair_id"] not in equal | unequal
            continue
        differs = any(abs(x - y) >= 1e-14 for x, y in zip(a, b))
        assert (r["pair_id"] in unequal) == differs
        assert (r["pair_id"] in equal) == (not differs)


def test_pow_matches_numpy_within_an_ulp(spark, odd):
    rows = {r["pair_id"]: r for r in spark.read.parquet(f"{odd}/vector_pairs.parquet").collect()}
    got = {r["pair_id"]: r["result"] for r in vector_ops.vec_pow(spark, odd).collect()}
    for pid, r in rows.items():
        if r["a"] is None or r["s"] is None:
            assert got[pid] is None
            continue
        for x, y in zip(r["a"], got[pid]):
            if x is None:
                assert y is None
                continue
            with np.errstate(all="ignore"):
                want = float(np.power(np.float64(x), np.float64(r["s"])))
            if math.isnan(want) or math.isinf(want):
                assert same(y, want)
            else:
                assert y == pytest.approx(want, rel=4e-16, abs=0.0) or y == want
