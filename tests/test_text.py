import math
import os
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from centroidal.functions.formatting import format_doubles, vec_to_csv, vec_to_debug
from centroidal.plans import lines as line_reports
from centroidal.sources import text

NUMERAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def py_fields(value):
    trimmed = value.rstrip(",")
    return [] if trimmed == "" else trimmed.split(",")


def py_strip(s):
    start, end = 0, len(s)
    while start < end and ord(s[start]) <= 0x20:
        start += 1
    while end > start and ord(s[end - 1]) <= 0x20:
        end -= 1
    return s[start:end]


def py_numeral(field):
    f = py_strip(field)
    return NUMERAL.fullmatch(f) is not None and math.isfinite(float(f))


def py_check(value, dim):
    fields = py_fields(value)
    if dim is None:
        return len(fields), "unknown_dataset"
    if py_strip(value) == "":
        return len(fields), "blank"
    if any(not py_numeral(f) for f in fields):
        return len(fields), "not_a_number"
    if len(fields) != dim:
        return len(fields), "wrong_dim"
    return len(fields), None


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_line_validation_matches_python_rule(spark, data_root, folder, scratch):
    root = os.path.join(data_root, folder)
    dims = {r["dataset"]: r["dim"] for r in spark.read.parquet(f"{root}/point_datasets.parquet").collect()}
    raw = spark.read.parquet(f"{root}/point_lines.parquet").collect()
    positions = {}
    for r in raw:
        positions.setdefault((r["file_path"], r["line_no"]), r)
    got = {
        (r["file_path"], r["line_no"]): r
        for r in line_reports.point_line_validation(spark, root, quarantine_path=f"{scratch}/q").collect()
    }
    assert got.keys() == positions.keys()
    for key, r in positions.items():
        fields, reason = py_check(r["value"], dims.get(r["dataset"]))
        assert got[key]["reason"] == reason, (r["value"], got[key]["reason"], reason)
        assert got[key]["fields"] == fields
        assert got[key]["valid"] == (reason is None)
    quarantined = spark.read.parquet(f"{scratch}/q").count()
    assert quarantined == sum(1 for r in got.values() if not r["valid"])


def test_parse_examples(spark):
    # Lines made up for the test, including deliberately malformed ones.
    df = spark.createDataFrame(
        [("1, 2.5 ,1e3",), ("1,2,",), ("-0.000,\t7\r",), ("x,y",), ("1,,2",), ("",), ("NaN,1",), ("\ufeff1,2",)],
        "value STRING",
    )
    checked = df.select(
        "value",
        text.line_check(F.col("value"), F.lit(None).cast("int"), F.lit(True))["reason"].alias("reason"),
        text.parse_fields(text.split_fields(F.col("value"))).alias("p"),
    ).collect()
    by = {r["value"]: r for r in checked}
    assert by["1, 2.5 ,1e3"]["p"] == [1.0, 2.5, 1000.0]
    assert by["1,2,"]["p"] == [1.0, 2.0]
    p = by["-0.000,\t7\r"]["p"]
    assert p == [0.0, 7.0] and math.copysign(1, p[0]) < 0
    assert by["x,y"]["reason"] == "not_a_number"
    assert by["1,,2"]["reason"] == "not_a_number"
    assert by[""]["reason"] == "blank"
    assert by["NaN,1"]["reason"] == "not_a_number"
    assert by["\ufeff1,2"]["reason"] == "not_a_number"


def rendered(*numbers):
    return format_doubles(pa.array(numbers, pa.float64())).to_pylist()


def test_format_examples():
    cases = [
        (1.0, "1.0"), (1e7, "1.0E7"), (1e-4, "1.0E-4"), (123.456, "123.456"), (0.001, "0.001"),
        (-0.0, "-0.0"), (0.0, "0.0"), (1e308, "1.0E308"), (2.82879384806159e17, "2.82879384806159E17"),
        (1e23, "1.0E23"), (9999999.999999998, "9999999.999999998"), (float("nan"), "NaN"),
        (float("inf"), "Infinity"), (-float("inf"), "-Infinity"), (100.0, "100.0"), (1.5e-5, "1.5E-5"),
        (-2.5, "-2.5"), (12345678.9, "1.23456789E7"), (5e-324, "4.9E-324"),
    ]
    assert rendered(*[x for x, _ in cases]) == [want for _, want in cases]
    assert rendered(1e-322, 1.04e-322, 2**-1074 * 3) == ["9.9E-323", "1.04E-322", "1.5E-323"]


@settings(max_examples=500, deadline=None)
@given(st.floats(allow_nan=False, allow_infinity=False))
def test_format_round_trips(x):
    s = rendered(x)[0]
    assert float(s) == x
    assert re.fullmatch(r"-?[0-9]+\.[0-9]+(E-?[0-9]+)?", s)
    if s.find("E") >= 0:
        assert abs(x) >= 1e7 or abs(x) < 1e-3
    else:
        assert x == 0 or 1e-3 <= abs(x) < 1e7


def test_vector_rendering_and_nulls(spark):
    df = spark.createDataFrame([(1, [1.0, 1e7, 1e-4]), (2, []), (3, None), (4, [1.0, None])], "id INT, a ARRAY<DOUBLE>")
    got = {r["id"]: (r["c"], r["d"]) for r in df.select("id", vec_to_csv("a").alias("c"), vec_to_debug("a").alias("d")).collect()}
    assert got[1] == ("1.0,1.0E7,1.0E-4", "Point(1.0, 1.0E7, 1.0E-4)")
    assert got[2] == ("", "Point()")
    assert got[3] == (None, None) and got[4] == (None, None)


def test_clustered_line_and_label_parsing(spark):
    df = spark.createDataFrame([([1.0, 1e7, 1e-4], 2)], "point ARRAY<DOUBLE>, cluster INT")
    assert text.clustered_text(df).first()["value"] == "1.0,1.0E7,1.0E-4,2"
    lines = spark.createDataFrame(
        [("1.0,2.0,2.0",), ("1.0,2.0,-1",), ("1.0,2.0",), ("x1,x2,cluster",), ("1,2,2.5",), ("1.0,2.0,3 ",)],
        "value STRING",
    )
    parsed = text.parse_labelled(F.col("value"), F.lit(2))
    got = {r["value"]: (r["ok"], r["cluster"]) for r in lines.select("value", parsed["ok"].alias("ok"), parsed["cluster"].alias("cluster")).collect()}
    assert got["1.0,2.0,2.0"] == (True, 2)
    assert got["1.0,2.0,-1"] == (True, -1)
    assert got["1.0,2.0"][0] is False
    assert got["x1,x2,cluster"][0] is False
    assert got["1,2,2.5"][0] is False
    assert got["1.0,2.0,3 "] == (True, 3)


def test_text_write_then_read_round_trip(spark, scratch):
    points = text.random_points(spark, 300, 3, seed=7, partitions=3)
    rendered = text.point_text(points)
    text.write_text(rendered, f"{scratch}/pts")
    back = text.read_text_lines(spark, f"{scratch}/pts")
    parsed = back.select(text.parse_fields(text.split_fields(F.col("value"))).alias("point")).collect()
    assert sorted(tuple(r["point"]) for r in parsed) == sorted(tuple(r["point"]) for r in points.collect())
    numbered = back.groupBy("file_path").agg(F.min("line_no").alias("lo"), F.max("line_no").alias("hi"), F.count("*").alias("n")).collect()
    assert all(r["lo"] == 1 and r["hi"] == r["n"] for r in numbered)


def test_random_points_do_not_depend_on_partitioning(spark):
    a = {r["id"]: r["point"] for r in text.random_points(spark, 50, 2, seed=42, partitions=1).collect()}
    b = {r["id"]: r["point"] for r in text.random_points(spark, 50, 2, seed=42, partitions=7).collect()}
    assert a == b
    assert all(0.0 <= x < 10.0 for p in a.values() for x in p)


def test_line_numbers_survive_file_splits(spark, scratch):
    lines = spark.range(0, 5000).coalesce(1).select(F.format_string("%d,%d.5", "id", "id").alias("value"))
    lines.write.text(f"{scratch}/one")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        back = text.read_text_lines(spark, f"{scratch}/one")
        assert back.rdd.getNumPartitions() > 5
        rows = back.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 5000
    assert all(int(r["value"].split(",")[0]) == r["line_no"] - 1 for r in rows)


@pytest.mark.parametrize("end", ["\r", "\u0085", "\u2028", "\u2029"])
def test_a_line_end_inside_a_line_is_no_part_of_a_number(spark, end):
    rows = spark.createDataFrame([(f"1,2{end}",), (f"1,2,{end}",)], "value string")
    fields = text.split_fields(F.col("value"))
    found = rows.select(F.size(fields).alias("n"), text.has_bad_field(fields).alias("bad")).collect()
    assert [tuple(r) for r in found] == [(2, end != "\r"), (3, True)]


@pytest.mark.parametrize("write", [line_reports.write_points, line_reports.write_clustered])
def test_exports_replace_what_the_target_holds(spark, sf0001, scratch, write):
    target = f"{scratch}/out"
    spark.createDataFrame([("earlier line",)], "value STRING").write.text(target)
    for _ in range(2):
        rows = write(spark, sf0001, target)
        assert sorted(r["value"] for r in spark.read.text(target).collect()) == sorted(r["value"] for r in rows.collect())
    assert rows.select("vector_id").distinct().count() == rows.count() > 0


def test_a_failed_write_leaves_the_target_as_it_was(spark, scratch):
    spark.createDataFrame([("earlier line",)], "value STRING").write.text(f"{scratch}/out")
    broken = spark.range(3).select(F.raise_error(F.lit("made to fail")).cast("string").alias("value"))
    with pytest.raises(Exception, match="made to fail"):
        text.replace_folder(spark, f"{scratch}/out", lambda folder: text.write_text(broken, folder))
    assert [r["value"] for r in spark.read.text(f"{scratch}/out").collect()] == ["earlier line"]
