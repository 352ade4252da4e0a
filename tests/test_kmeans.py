import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from centroidal.functions.vectors import vector_sum_by
from centroidal.operators.assign import assign_by_partition
from centroidal.plans import fits, reports
from centroidal.plans.kmeans import ModelSpec, fit_models

# Small exact cases: points in id order, the first k are the seeds.
CASES = [
    # name, points, k, variant, cap, tolerance, centroids, losses, labels
    ("two groups", [(0, 0), (2, 0), (1, 3), (10, 10), (12, 10), (11, 13)], 2, "converge", 100, 0.01,
     {0: (1, 1), 1: (11, 11)}, [164.5, 16, 16], [0, 0, 0, 1, 1, 1]),
    ("three dimensions", [(0, 0, 0), (10, 0, 0), (0, 0, 10), (0, 2, 0), (10, 2, 0), (0, 2, 10)], 3, "converge",
     100, 0.01, {0: (0, 1, 0), 1: (10, 1, 0), 2: (0, 1, 10)}, [6, 6], [0, 1, 2, 0, 1, 2]),
    ("poor seeds stay poor", [(0, 0), (0, 2), (10, 0), (10, 2)], 2, "converge", 100, 0.01,
     {0: (5, 0), 1: (5, 2)}, [100, 100], [0, 1, 0, 1]),
    ("tie", [(0,), (2,), (1,)], 2, "converge", 100, 0.01, {0: (0.5,), 1: (2,)}, [0.5, 0.5], [0, 1, 0]),
    ("equal seeds leave a gap", [(1,), (1,), (5,), (7,)], 3, "converge", 100, 0.01,
     {0: (1,), 2: (6,)}, [2, 2], [0, 0, 2, 2]),
    ("slow drift", [(0,), (2,), (4,), (12,)], 2, "converge", 100, 0.01, {0: (2,), 1: (12,)}, [56, 34, 8, 8],
     [0, 0, 0, 1]),
    ("change equals the tolerance", [(0,), (2,), (4,), (12,)], 2, "converge", 100, 22.0, {0: (1,), 1: (8,)},
     [56, 34], [0, 0, 0, 1]),
    ("first loss within tolerance", [(0,), (0.02,), (0.04,), (0.12,)], 2, "converge", 100, 0.01,
     {0: (0,), 1: (0.06,)}, [0.0056], [0, 0, 1, 1]),
    ("fixed ignores tolerance", [(0,), (0.02,), (0.04,), (0.12,)], 2, "fixed", 100, 0.01,
     {0: (0.02,), 1: (0.12,)}, None, [0, 0, 0, 1]),
    ("cap of one", [(0,), (2,), (4,), (12,)], 2, "converge", 1, 0.01, {0: (0,), 1: (6,)}, [56], [0, 0, 1, 1]),
    ("k above n", [(1,), (3,)], 5, "converge", 100, 0.01, {0: (1,), 1: (3,)}, [0], [0, 1]),
]


def small_points(spark, pts):
    rows = [(i, "g", [float(x) for x in p]) for i, p in enumerate(pts)]
    return spark.createDataFrame(rows, "id BIGINT, g STRING, point ARRAY<DOUBLE>")


@pytest.mark.parametrize("case", CASES, ids=[c[0] for c in CASES])
def test_small_cases(spark, case):
    _, pts, k, variant, cap, tol, want_cents, want_losses, want_labels = case
    df = small_points(spark, pts)
    seeds = {i: [float(x) for x in p] for i, p in enumerate(pts[:k])}
    (res,) = fit_models(
        df, [ModelSpec(key="m", group="g", seeds=seeds, variant=variant, max_iterations=cap, tolerance=tol)],
        group_col="g", final_stats=True,
    )
    assert sorted(res.centroids) == sorted(want_cents)
    for c, v in want_cents.items():
        assert np.allclose(res.centroids[c], v, atol=1e-12)
    if want_losses is not None:
        assert [round(h[1], 9) for h in res.history] == [round(x, 9) for x in want_losses]
        assert res.iterations == len(want_losses)
        assert [h[3] for h in res.history][:-1] == [False] * (len(want_losses) - 1)
    else:
        assert res.iterations == cap and res.history == []
    cents = spark.createDataFrame(
        [("g", c, [float(x) for x in v]) for c, v in res.centroids.items()], "g STRING, cluster INT, centroid ARRAY<DOUBLE>"
    )
    labels = {r["id"]: r["cluster"] for r in fits.label_points(df, cents, ["g"]).collect()}
    assert [labels[i] for i in range(len(pts))] == want_labels


def test_invalid_parameters_are_rejected(spark):
    df = small_points(spark, [(0,), (1,)])
    for bad in (dict(max_iterations=0), dict(tolerance=-1.0), dict(variant="kmeans++")):
        spec = ModelSpec(key="m", group="g", seeds={0: [0.0]}, **bad)
        with pytest.raises(ValueError):
            fit_models(df, [spec], group_col="g")


# -- brute force on the typed vector table ---------------------------------------

def brute_lloyd(x, seeds, variant, cap, tol):
    ids = np.array(sorted(seeds))
    cents = np.array([seeds[i] for i in ids], dtype=float)
    prev, hist = 0.0, []
    for t in range(1, cap + 1):
        d = ((x[:, None, :] - cents[None, :, :]) ** 2).sum(-1)
        a = d.argmin(1)
        keep = sorted(set(a))
        new_ids = ids[keep]
        new = np.array([x[a == j].mean(0) for j in keep])
        if variant == "converge":
            pos = {j: i for i, j in enumerate(keep)}
            loss = float(sum(((x[n] - new[pos[a[n]]]) ** 2).sum() for n in range(len(x))))
            hist.append(loss)
            if abs(prev - loss) <= tol:
                return dict(zip(new_ids.tolist(), new)), t, hist
            prev = loss
        ids, cents = new_ids, new
    return dict(zip(ids.tolist(), cents)), cap, hist


def valid_by_dataset(spark, root):
    dims = {r["dataset"]: r["dim"] for r in spark.read.parquet(f"{root}/point_datasets.parquet").collect()}
    out = {}
    for r in spark.read.parquet(f"{root}/feature_vectors.parquet").collect():
        f, dim = r["features"], dims.get(r["dataset"])
        if dim is None or f is None or len(f) != dim or any(v is None or not math.isfinite(v) for v in f):
            continue
        out.setdefault(r["dataset"], []).append((r["vector_id"], f))
    return {ds: sorted(rows) for ds, rows in out.items()}


@pytest.mark.parametrize("variant", ["fixed", "converge"])
def test_dataset_fits_match_brute_force(spark, sf001, variant):
    data = valid_by_dataset(spark, sf001)
    if variant == "fixed":
        got_df = fits.kmeans_fixed(spark, sf001)
    else:
        got_df = fits.kmeans_converge(spark, sf001)
    got = {}
    for r in got_df.collect():
        got.setdefault(r["dataset"], {})[r["cluster"]] = np.array(r["centroid"])
    assert set(got) == set(data)
    for ds, rows in data.items():
        x = np.array([f for _, f in rows], dtype=float)
        seeds = {i: rows[i][1] for i in range(min(4, len(rows)))}
        want, _, _ = brute_lloyd(x, seeds, variant, 100, 0.01)
        assert sorted(got[ds]) == sorted(want), ds
        for c in want:
            scale = max(1.0, float(np.abs(want[c]).max()))
            assert np.allclose(got[ds][c], want[c], rtol=1e-9, atol=1e-9 * scale), (ds, c)


def test_loss_history_matches_brute_force(spark, sf001):
    data = valid_by_dataset(spark, sf001)
    hist = {}
    for r in fits.loss_history(spark, sf001).orderBy("dataset", "iteration").collect():
        hist.setdefault(r["dataset"], []).append(r)
    for ds, rows in data.items():
        x = np.array([f for _, f in rows], dtype=float)
        seeds = {i: rows[i][1] for i in range(min(4, len(rows)))}
        _, steps, losses = brute_lloyd(x, seeds, "converge", 100, 0.01)
        got = hist[ds]
        assert [r["iteration"] for r in got] == list(range(1, steps + 1))
        assert np.allclose([r["loss"] for r in got], losses, rtol=1e-9)
        assert [r["converged"] for r in got][:-1] == [False] * (steps - 1)


def test_embedding_profile_sizes(spark, sf0001):
    got = {r["cluster"]: r["num_points"] for r in fits.embedding_cluster_profile(spark, sf0001).collect()}
    assert got == {0: 96, 1: 139, 2: 140, 3: 125}


def test_embedding_history(spark, sf0001):
    rows = fits.embedding_kmeans_history(spark, sf0001).orderBy("iteration").collect()
    assert [round(r["loss"], 6) for r in rows[:3]] == [484.609503, 481.868559, 480.654979]
    assert len(rows) == 15 and round(rows[-1]["loss"], 6) == 478.625942 and rows[-1]["converged"]


def test_join_and_partition_labellers_agree(spark, sf001):
    from centroidal.operators.validation import latest_models, usable_centroids, valid_vectors

    fv = spark.read.parquet(f"{sf001}/feature_vectors.parquet")
    pds = spark.read.parquet(f"{sf001}/point_datasets.parquet")
    cs = spark.read.parquet(f"{sf001}/centroid_sets.parquet")
    points = valid_vectors(fv, pds)
    by_join = {r["vector_id"]: r["cluster"] for r in reports.assign_latest(points, cs, pds).collect()}
    cents = usable_centroids(cs, pds).join(latest_models(cs), ["dataset", "model_id"]).select(
        "dataset", "model_id", "cluster", "centroid"
    )
    by_part = {
        r["vector_id"]: r["cluster"]
        for r in assign_by_partition(
            points.repartition(5), cents, group_col="dataset", vector_col="point", keep=["vector_id"]
        ).collect()
    }
    assert by_join == by_part and len(by_join) > 0


def test_models_in_many_blocks_give_the_same_labels(spark):
    # Centroids 0 and 3 are equal: ties between blocks go to the lowest id.
    cents = [("a", 7, c, [float(x), 0.0]) for c, x in enumerate([5, 1, 9, 5, 20])] + [("b", 8, 4, [0.0])]
    cents = spark.createDataFrame(cents, "g STRING, model_id BIGINT, cluster INT, centroid ARRAY<DOUBLE>")
    rows = [(i, "a", [i * 0.7, 1.0]) for i in range(40)] + [(50, "b", [3.0]), (51, "c", [3.0]), (52, None, [1.0])]
    points = spark.createDataFrame(rows, "i INT, g STRING, p ARRAY<DOUBLE>").repartition(3)
    label = lambda size: sorted(
        tuple(r) for r in assign_by_partition(points, cents, group_col="g", vector_col="p", keep=["i"], block_bytes=size).collect()
    )
    whole = label(1 << 20)
    assert len(whole) == 41 and (7, 7, 0) in {r[:3] for r in whole} and whole[-1] == (50, 8, 4, 9.0)
    assert label(130) == whole


def test_vector_sums_by_several_keys(spark):
    rows = [(k % 3 or None, "xy"[k % 2], [float(k)] * (1 + k % 2)) for k in range(600)] + [(1, "x", None), (1, "y", [])]
    df = spark.createDataFrame(rows, "a INT, b STRING, v ARRAY<DOUBLE>").repartition(4)
    want = {}
    for a, b, v in rows:
        if v:
            total, n = want.get((a, b), ([0.0] * len(v), 0))
            want[a, b] = [x + y for x, y in zip(total, v, strict=True)], n + 1
    got = {(r["a"], r["b"]): (r["point_sum"], r["num_points"]) for r in vector_sum_by(df, ["a", "b"], "v").collect()}
    assert got == want


def test_partial_sums_total_to_cluster_spread(spark, sf001):
    ps = reports.partial_sums(spark, sf001)
    totals = {(r["model_id"], r["cluster"]): r["n"] for r in ps.groupBy("model_id", "cluster").agg(F.sum("num_points").alias("n")).collect()}
    spread = {(r["model_id"], r["cluster"]): r["num_points"] for r in reports.cluster_spread(spark, sf001).collect()}
    assert {k: v for k, v in totals.items() if v > 0} == spread
    assert ps.filter(F.col("num_points") == 0).filter(F.exists("point_sum", lambda x: x != 0)).count() == 0


def test_merge_partials_is_sum_over_count(spark):
    rows = [(0, [3.0, 3.0], 3), (0, [5.0, 9.0], 1), (1, [0.0, 0.0], 0), (1, [8.0, 4.0], 2), (2, [0.0, 0.0], 0)]
    df = spark.createDataFrame(rows, "cluster INT, point_sum ARRAY<DOUBLE>, num_points BIGINT").filter("num_points > 0")
    sums = {r["cluster"]: r["point_sum"] for r in vector_sum_by(df, ["cluster"], "point_sum").collect()}
    counts = {r["cluster"]: r["n"] for r in df.groupBy("cluster").agg(F.sum("num_points").alias("n")).collect()}
    merged = {c: [v / counts[c] for v in s] for c, s in sums.items()}
    assert merged == {0: [2.0, 3.0], 1: [4.0, 2.0]}


def test_models_over_the_broadcast_limit_run_in_chunks(spark, monkeypatch):
    from centroidal.plans import kmeans

    pts = [(0,), (2,), (4,), (12,)]
    df = small_points(spark, pts)
    specs = [
        ModelSpec(key=i, group="g", seeds={0: [0.0], 1: [2.0]}, variant="converge") for i in range(3)
    ]
    whole = fit_models(df, specs, group_col="g")
    monkeypatch.setattr(kmeans, "MAX_BROADCAST_BYTES", 40)
    chunked = fit_models(df, specs, group_col="g")
    for a, b in zip(whole, chunked):
        assert a.iterations == b.iterations and a.history == b.history
        assert {c: list(v) for c, v in a.centroids.items()} == {c: list(v) for c, v in b.centroids.items()}


def test_lineitem_clusters_match_brute_force(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/lineitem.parquet").select(
        "l_orderkey", "l_linenumber", "l_quantity", "l_extendedprice", "l_discount", "l_tax"
    ).collect()
    pts = [
        (r[0], r[1], [float(v) for v in r[2:]])
        for r in rows
        if all(v is not None and math.isfinite(v) for v in r[2:])
    ]
    x = np.array([p for _, _, p in pts])
    seeds = [p for _, _, p in sorted(pts, key=lambda t: (t[0], t[1], *t[2]))[:8]]
    want, _, _ = brute_lloyd(x, {i: s for i, s in enumerate(seeds)}, "fixed", 100, 0.01)
    got = {r["cluster"]: r for r in fits.lineitem_kmeans(spark, sf0001).collect()}
    assert sorted(got) == sorted(want)
    for c, v in want.items():
        assert np.allclose(got[c]["centroid"], v, rtol=1e-9)
    labels = ((x[:, None, :] - np.array([want[c] for c in sorted(want)])[None]) ** 2).sum(-1).argmin(1)
    counts = np.bincount(labels, minlength=len(want))
    assert [got[c]["num_points"] for c in sorted(want)] == counts.tolist()


def test_first_k_beyond_the_partial_limit_threshold(spark):
    from centroidal.operators.seeding import first_k

    df = spark.range(0, 3000).select((F.col("id") % 3).alias("g"), F.col("id"))
    small = {(r["g"], r["seed_index"]): r["id"] for r in first_k(df, ["g"], ["id"], 5).collect()}
    assert small == {(g, i): g + 3 * i for g in range(3) for i in range(5)}
    spark.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", "2")
    try:
        salted = {(r["g"], r["seed_index"]): r["id"] for r in first_k(df, ["g"], ["id"], 5).collect()}
        many = first_k(df, ["g"], ["id"], 900)
        assert many.count() == 2700
        assert many.groupBy("g").agg(F.max("id").alias("m")).orderBy("g").collect()[0]["m"] == 2697
    finally:
        spark.conf.unset("spark.sql.optimizer.windowGroupLimitThreshold")
    assert salted == small


def test_every_fixed_step_runs_and_is_seen_before_the_next(spark):
    points = spark.createDataFrame([("g", [1e9 + x]) for x in (0.0, 1.0, 10.0, 11.0)], "g string, point array<double>")
    seen = []
    spec = ModelSpec(key=1, group="g", seeds={0: [1e9], 1: [1e9 + 10]}, variant="fixed", max_iterations=12)
    (result,) = fit_models(points, [spec], group_col="g", on_steps=lambda steps: seen.extend(s[1] for s in steps))
    assert result.iterations == 12 and seen == list(range(1, 13))
    assert {c: v.tolist() for c, v in result.centroids.items()} == {0: [1e9 + 0.5], 1: [1e9 + 10.5]}


def test_loss_of_far_points_is_exact_at_every_step(spark):
    points = spark.createDataFrame([("g", [1e9 + x]) for x in (0.0, 1.0, 4.0)], "g string, point array<double>")
    spec = ModelSpec(key=1, group="g", seeds={0: [1e9]}, variant="converge", max_iterations=5, tolerance=0.0)
    (result,) = fit_models(points, [spec], group_col="g")
    assert np.allclose([h[1] for h in result.history], 26 / 3, rtol=1e-9) and result.iterations == 2


def test_scalability_varies_size_dimension_and_clusters(spark, sf0001):
    from centroidal.plans import fits

    base, larger, wider, finer = fits.scalability_benchmark(
        spark, sf0001, settings=((1, 1, 2), (2, 1, 2), (1, 2, 2), (1, 1, 3)), steps=1
    ).collect()
    typed = spark.read.parquet(f"{sf0001}/feature_vectors.parquet").count()
    assert base["points"] > typed / 2 and base["models"] > 1
    assert larger["points"] == 2 * base["points"] and larger["max_dim"] == base["max_dim"]
    assert wider["max_dim"] == 2 * base["max_dim"] and wider["points"] == base["points"]
    assert finer["k"] == 3 and finer["points"] == base["points"]


def test_scalability_parses_points_once_and_seeds_different_clusters(spark, sf0001, monkeypatch):
    from centroidal.plans import fits

    plans, clusters = [], []

    def watched(points, specs, **options):
        plans.append(points._jdf.queryExecution().optimizedPlan().toString())
        results = fit_models(points, specs, **options)
        clusters.append(sum(len(r.centroids) for r in results) / len(results))
        return results

    monkeypatch.setattr(fits, "fit_models", watched)
    fits.scalability_benchmark(spark, sf0001, settings=((1, 1, 2), (2, 1, 2)), steps=1).collect()
    assert len(plans) == 3 and all("InMemoryRelation" in plan for plan in plans)
    assert clusters[2] == clusters[1] > 1.5


def test_loss_is_right_when_seeds_lie_far_from_the_points(spark):
    """Points near a million, spread by 0.1, started from the origin and from a third of the way."""
    points = (1_000_000 + np.random.default_rng(8).normal(0, 0.1, (2000, 2))).tolist()
    df = spark.createDataFrame([(0, p) for p in points], "g int, point array<double>")
    exact = float(((np.array(points) - np.mean(points, axis=0)) ** 2).sum())
    (found,) = fit_models(df, [ModelSpec("m", 0, {0: [0.0, 0.0]}, variant="converge")], group_col="g")
    assert found.iterations == 2
    assert [loss for _, loss, _, _ in found.history] == pytest.approx([exact, exact], rel=1e-9)


@pytest.mark.parametrize("bad", [None, [1.0, None], [1.0, float("inf")], [1.0, float("nan")], [1.0], [1.0, 2.0, 3.0]])
def test_unusable_points_fail_the_fit(spark, bad):
    """Also where the lengths of bad vectors cancel out."""
    rows = [(0, [1.0, 2.0]), (0, bad), (0, [1.0, 2.0, 3.0] if bad == [1.0] else [3.0, 4.0])]
    with pytest.raises(Exception, match="must all have 2 finite coordinates"):
        fit_models(spark.createDataFrame(rows, "g int, point array<double>"), [ModelSpec("m", 0, {0: [0.0, 0.0]})], group_col="g")
