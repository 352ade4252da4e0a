import math

import numpy as np
import pytest

from centroidal.plans import fits, reports


def load(spark, root, name):
    return spark.read.parquet(f"{root}/{name}.parquet").collect()


def valid_vectors(spark, root):
    dims = {r["dataset"]: r["dim"] for r in load(spark, root, "point_datasets")}
    out = []
    for r in load(spark, root, "feature_vectors"):
        f, dim = r["features"], dims.get(r["dataset"])
        if dim is None or f is None or len(f) != dim or any(v is None or not math.isfinite(v) for v in f):
            continue
        out.append((r["vector_id"], r["dataset"], np.array(f, dtype=float)))
    return out


def saved_models(spark, root):
    """Usable centroids per model and the models of each dataset, newest first."""
    dims = {r["dataset"]: r["dim"] for r in load(spark, root, "point_datasets")}
    usable, created = {}, {}
    for r in load(spark, root, "centroid_sets"):
        created[r["model_id"]] = (r["dataset"], r["created_at"])
        c, dim = r["centroid"], dims.get(r["dataset"])
        if c is None or dim is None or len(c) != dim or any(v is None or not math.isfinite(v) for v in c):
            continue
        usable.setdefault(r["model_id"], {})[r["cluster"]] = np.array(c, dtype=float)
    order = {}
    for m, (ds, at) in created.items():
        order.setdefault(ds, []).append((at, m))
    return usable, {ds: [m for _, m in sorted(v, reverse=True)] for ds, v in order.items()}


def nearest(x, cents):
    best = min(cents, key=lambda c: (float(((x - cents[c]) ** 2).sum()), c))
    return best, float(((x - cents[best]) ** 2).sum())


def lloyd(x, seeds, cap=100, tol=0.01):
    cents = {c: v.copy() for c, v in seeds.items()}
    prev, steps, last_counts = 0.0, 0, {}
    for t in range(1, cap + 1):
        labels = [nearest(p, cents)[0] for p in x]
        new = {c: np.mean([p for p, l in zip(x, labels) if l == c], axis=0) for c in sorted(set(labels))}
        loss = sum(float(((p - new[l]) ** 2).sum()) for p, l in zip(x, labels))
        last_counts = {c: labels.count(c) for c in new}
        cents, steps = new, t
        if abs(prev - loss) <= tol:
            break
        prev = loss
    return cents, steps, last_counts


def test_duplicate_vectors(spark, odd):
    groups = {}
    for vid, ds, x in valid_vectors(spark, odd):
        groups.setdefault((ds, tuple(float(v) + 0.0 for v in x)), []).append(vid)
    want = {min(ids): (ds, len(ids), sorted(ids)) for (ds, _), ids in groups.items() if len(ids) > 1}
    got = {r["vector_id"]: (r["dataset"], r["copies"], list(r["ids"])) for r in reports.duplicate_vectors(spark, odd).collect()}
    assert got == want and got


def test_residuals(spark, sf001):
    usable, order = saved_models(spark, sf001)
    got = {r["vector_id"]: r for r in reports.residuals(spark, sf001).collect()}
    expected = 0
    for vid, ds, x in valid_vectors(spark, sf001):
        model = order.get(ds, [None])[0]
        if model not in usable:
            assert vid not in got
            continue
        expected += 1
        c, _ = nearest(x, usable[model])
        assert got[vid]["model_id"] == model and got[vid]["cluster"] == c
        assert np.array_equal(np.array(got[vid]["residual"]), x - usable[model][c])
    assert len(got) == expected


def test_warm_start(spark, sf001):
    usable, order = saved_models(spark, sf001)
    by_ds = {}
    for _, ds, x in sorted(valid_vectors(spark, sf001), key=lambda t: t[0]):
        by_ds.setdefault(ds, []).append(x)
    got = {}
    for r in fits.kmeans_warm_start(spark, sf001).collect():
        got.setdefault(r["dataset"], {})[r["cluster"]] = r
    for ds, xs in by_ds.items():
        model = order.get(ds, [None])[0]
        if model not in usable:
            assert ds not in got
            continue
        cents, steps, counts = lloyd(np.array(xs), usable[model])
        assert sorted(got[ds]) == sorted(cents), ds
        for c, v in cents.items():
            row = got[ds][c]
            assert np.allclose(row["centroid"], v, rtol=1e-9, atol=1e-9)
            assert row["iterations"] == steps and row["num_points"] == counts[c] and row["model_id"] == model


@pytest.mark.parametrize("query", ["loss_by_k", "variant_comparison"])
def test_multi_model_fits(spark, odd, query):
    by_ds = {}
    for _, ds, x in sorted(valid_vectors(spark, odd), key=lambda t: t[0]):
        by_ds.setdefault(ds, []).append(x)
    if query == "loss_by_k":
        got = {(r["dataset"], r["k"]): r for r in fits.loss_by_k(spark, odd).collect()}
        assert set(got) == {(ds, k) for ds in by_ds for k in range(2, 9)}
        for (ds, k), row in got.items():
            xs = np.array(by_ds[ds])
            cents, steps, _ = lloyd(xs, {i: xs[i] for i in range(min(k, len(xs)))})
            loss = sum(nearest(p, cents)[1] for p in xs)
            assert row["clusters"] == len(cents) and row["iterations"] == steps
            assert math.isclose(row["loss"], loss, rel_tol=1e-9, abs_tol=1e-9)
    else:
        rows = fits.variant_comparison(spark, odd).collect()
        for r in rows:
            if r["fixed_centroid"] is None or r["converge_centroid"] is None:
                assert r["distance"] is None
            else:
                d = float(np.sqrt(((np.array(r["fixed_centroid"]) - np.array(r["converge_centroid"])) ** 2).sum()))
                assert math.isclose(r["distance"], d, rel_tol=1e-12, abs_tol=1e-12)
        assert {r["dataset"] for r in rows} == set(by_ds)


def test_model_switch_flows_cover_every_vector(spark, sf001):
    usable, order = saved_models(spark, sf001)
    want = {}
    for _, ds, x in valid_vectors(spark, sf001):
        models = order.get(ds, [])
        if len(models) < 2 or models[0] not in usable or models[1] not in usable:
            continue
        key = (ds, nearest(x, usable[models[1]])[0], nearest(x, usable[models[0]])[0])
        want[key] = want.get(key, 0) + 1
    got = {(r["dataset"], r["old_cluster"], r["new_cluster"]): r["vectors"] for r in reports.model_switch_flows(spark, sf001).collect()}
    assert got == want and got
