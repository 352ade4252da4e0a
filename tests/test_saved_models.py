"""Reports over saved models and customer segments against plain Python versions."""

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from centroidal.operators.validation import usable_centroids, valid_vectors
from centroidal.plans import saved_models
from centroidal.plans.segments import customer_segments

DAY = datetime.datetime(2026, 5, 1)


def at(days):
    return DAY + datetime.timedelta(days=days)


@pytest.fixture(scope="module")
def saved(spark, odd):
    tables = {n: spark.read.parquet(f"{odd}/{n}.parquet") for n in ("feature_vectors", "point_datasets", "centroid_sets")}
    models = {}
    for r in usable_centroids(tables["centroid_sets"], tables["point_datasets"]).collect():
        models.setdefault((r["dataset"], r["created_at"], r["model_id"]), []).append((r["cluster"], r["centroid"]))
    vectors = valid_vectors(tables["feature_vectors"], tables["point_datasets"]).join(
        tables["feature_vectors"].select("vector_id", "observed_at"), "vector_id"
    ).collect()
    return tables, {k: sorted(v) for k, v in sorted(models.items())}, vectors


def distances(point, centroids):
    return np.sqrt(((np.array(point) - np.array([c for _, c in centroids])) ** 2).sum(axis=1))


def test_labels_are_those_of_the_model_in_force(saved):
    tables, models, vectors = saved
    found = {r["vector_id"]: r for r in saved_models.label_as_of(*(tables[n] for n in ("feature_vectors", "point_datasets", "centroid_sets"))).collect()}
    assert len(found) == len(vectors)
    labelled = 0
    for v in vectors:
        own = [m for m in models if m[0] == v["dataset"] and v["observed_at"] is not None and m[1] <= v["observed_at"]]
        got = found[v["vector_id"]]
        if not own:
            assert (got["model_id"], got["cluster"], got["distance"]) == (None, None, None)
            continue
        apart = distances(v["point"], models[own[-1]])
        assert got["model_id"] == own[-1][2] and got["distance"] == pytest.approx(apart.min(), rel=1e-9)
        assert got["cluster"] == models[own[-1]][int(apart.argmin())][0]
        labelled += 1
    assert 0 < labelled < len(vectors)


def test_scores_of_all_saved_models(saved):
    tables, models, vectors = saved
    found = {r["model_id"]: r for r in saved_models.model_scorecard(*(tables[n] for n in ("centroid_sets", "point_datasets", "feature_vectors"))).collect()}
    best = {}
    for (dataset, created, model_id), centroids in models.items():
        own = [v["point"] for v in vectors if v["dataset"] == dataset]
        if not own:
            assert model_id not in found
            continue
        apart = np.sort(np.array([distances(p, centroids) for p in own]), axis=1)
        got = found[model_id]
        assert (got["clusters"], got["num_points"]) == (len(centroids), len(own))
        assert got["loss"] == pytest.approx((apart[:, 0] ** 2).sum(), rel=1e-9)
        score = None
        if len(centroids) > 1:
            score = float(np.mean([0 if b == 0 else (b - a) / b for a, b in apart[:, :2]]))
            assert got["silhouette"] == pytest.approx(score, rel=1e-9)
        best.setdefault(dataset, []).append((-1 if score is None else score, created, model_id))
    assert {r["model_id"] for r in found.values() if r["best"]} == {max(own)[2] for own in best.values()}


def test_a_single_centroid_has_no_silhouette(spark):
    sets = spark.createDataFrame([(1, None, "d", 0, [0.0], at(0)), (2, None, "d", 0, [0.0], at(1)), (2, None, "d", 1, [0.0], at(1))],
                                 "model_id long, run_id long, dataset string, cluster int, centroid array<double>, created_at timestamp")
    registry = spark.createDataFrame([("d", 1)], "dataset string, dim int")
    vectors = spark.createDataFrame([(1, "d", [3.0]), (2, "d", [0.0])], "vector_id long, dataset string, features array<double>")
    rows = {r["model_id"]: r for r in saved_models.model_scorecard(sets, registry, vectors).collect()}
    assert (rows[1]["silhouette"], rows[1]["best"], rows[1]["loss"]) == (None, False, 9.0)
    assert (rows[2]["silhouette"], rows[2]["best"]) == (0.0, True)


def test_clusters_keep_their_ids_over_refits(spark):
    def rows(model, day, **clusters):
        return [(model, None, "d", int(c[1:]), [float(x)], at(day)) for c, x in clusters.items()]

    sets = (
        rows(7, 0, c0=0, c4=10)  # the first model's ids have a gap
        + rows(5, 1, c0=11, c1=-1, c2=50)  # renumbered, one more cluster
        + rows(6, 2, c0=5)  # as far from -1 as from 11: the lower stable id is taken
        + rows(9, 3, c0=5, c1=5, c2=0)  # two equal centroids: the lower new cluster is matched
    )
    frame = spark.createDataFrame(sets + sets[:1], "model_id long, run_id long, dataset string, cluster int, centroid array<double>, created_at timestamp")
    found = saved_models.cluster_lineage(frame, spark.createDataFrame([("d", 1)], "dataset string, dim int")).collect()
    assert {(r["model_id"], r["cluster"]): (r["stable_id"], r["distance"]) for r in found} == {
        (7, 0): (0, None), (7, 4): (4, None), (5, 0): (4, 1.0), (5, 1): (0, 1.0), (5, 2): (5, None),
        (6, 0): (0, 6.0), (9, 0): (0, 0.0), (9, 1): (6, None), (9, 2): (7, None),
    }


def test_segments_do_not_depend_on_the_unit_of_prices(spark, sf0001):
    orders = spark.read.parquet(f"{sf0001}/orders.parquet")
    found = {r["o_custkey"]: r for r in customer_segments(orders).collect()}
    dearer = customer_segments(orders.withColumn("o_totalprice", F.col("o_totalprice") * 1000)).collect()
    assert {r["o_custkey"]: r["segment"] for r in dearer} == {c: r["segment"] for c, r in found.items()}
    table = orders.groupBy("o_custkey").agg(F.max("o_orderdate").alias("last"), F.count("*").alias("n"), F.sum("o_totalprice").alias("s")).collect()
    latest = max(r["last"] for r in table)
    assert {r["o_custkey"]: (round(r["recency_days"], 6), r["num_orders"]) for r in found.values()} == {
        r["o_custkey"]: (round((latest - r["last"]) / datetime.timedelta(days=1), 6), r["n"]) for r in table
    }
    assert {r["segment"] for r in found.values()} <= set(range(5))
    assert customer_segments(orders.limit(0)).count() == 0
    one = customer_segments(orders.limit(1)).collect()
    assert [(r["recency_days"], r["num_orders"], r["segment"]) for r in one] == [(0.0, 1, 0)]
