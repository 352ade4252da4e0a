import numpy as np
import pytest

from centroidal.plans.model import fit
from centroidal.plans.pipeline import InvalidInput, kmeans_pipeline
from centroidal.sources import text


def brute_fixed(x, seeds, steps):
    ids = np.arange(len(seeds))
    cents = np.array(seeds, dtype=float)
    for _ in range(steps):
        a = ((x[:, None, :] - cents[None]) ** 2).sum(-1).argmin(1)
        keep = sorted(set(a))
        cents = np.array([x[a == j].mean(0) for j in keep])
        ids = ids[keep]
    return dict(zip(ids.tolist(), cents))


def test_file_to_file_pipeline(spark, scratch):
    points = text.random_points(spark, 400, 3, seed=11, partitions=4)
    text.write_text(text.point_text(points), f"{scratch}/in")
    model = kmeans_pipeline(spark, f"{scratch}/in", f"{scratch}/out", 5, max_iterations=7)
    lines = text.read_text_lines(spark, f"{scratch}/in").orderBy("file_path", "line_no").collect()
    x = np.array([[float(v) for v in r["value"].split(",")] for r in lines])
    want = brute_fixed(x, x[:5], 7)
    assert sorted(model.result.centroids) == sorted(want)
    for c in want:
        assert np.allclose(model.result.centroids[c], want[c], rtol=1e-9)
    out = spark.read.text(f"{scratch}/out").collect()
    assert len(out) == 400
    kmeans_pipeline(spark, f"{scratch}/in", f"{scratch}/out", 2, max_iterations=1)
    again = spark.read.text(f"{scratch}/out").collect()
    assert len(again) == 400 and {r["value"].rsplit(",", 1)[1] for r in again} == {"0", "1"}
    for r in out[:50]:
        values = [float(v) for v in r["value"].split(",")]
        p, label = np.array(values[:-1]), int(values[-1])
        d = {c: ((p - v) ** 2).sum() for c, v in model.result.centroids.items()}
        assert label == min(d, key=lambda c: (d[c], c))


def test_pipeline_rejects_bad_lines(spark, scratch):
    # Lines made up for the test; the second one is deliberately malformed.
    spark.createDataFrame([("1,2",), ("1,x",), ("3,4",)], "value STRING").coalesce(1).write.text(f"{scratch}/bad")
    with pytest.raises(InvalidInput):
        kmeans_pipeline(spark, f"{scratch}/bad", f"{scratch}/out", 2)


def test_fit_and_transform(spark):
    df = spark.createDataFrame([(i, [float(v)]) for i, v in enumerate([0, 2, 4, 12])], "id INT, point ARRAY<DOUBLE>")
    model = fit(df, 2, order_by=["id"], variant="converge")
    assert model.iterations == 4
    assert [round(r["loss"], 9) for r in model.history(spark).collect()] == [56, 34, 8, 8]
    labels = {r["id"]: r["cluster"] for r in model.transform(df).collect()}
    assert labels == {0: 0, 1: 0, 2: 0, 3: 1}
    assert {r["cluster"]: r["centroid"] for r in model.centroids(spark).collect()} == {0: [2.0], 1: [12.0]}
    with pytest.raises(ValueError):
        fit(df, 0)
