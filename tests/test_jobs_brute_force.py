import numpy as np
import pytest

from centroidal.plans import jobs, lines, reports


def lloyd(x, seeds, variant, cap, tol):
    ids = np.arange(len(seeds))
    cents = np.array(seeds, dtype=float)
    prev, hist, steps = 0.0, [], 0
    for t in range(1, cap + 1):
        a = ((x[:, None, :] - cents[None]) ** 2).sum(-1).argmin(1)
        keep = sorted(set(a))
        new = np.array([x[a == j].mean(0) for j in keep])
        steps = t
        if variant == "converge":
            pos = {j: i for i, j in enumerate(keep)}
            loss = float(sum(((x[n] - new[pos[a[n]]]) ** 2).sum() for n in range(len(x))))
            hist.append(loss)
            ids, cents = ids[keep], new
            if abs(prev - loss) <= tol:
                break
            prev = loss
        else:
            ids, cents = ids[keep], new
    return dict(zip(ids.tolist(), cents)), steps, hist


@pytest.fixture(scope="module")
def expected(spark, sf001):
    import tempfile

    scratch = tempfile.mkdtemp(prefix="centroidal-jobs-")
    configs = {r["run_id"]: r for r in reports.run_config_validation(spark, sf001).collect()}
    bad = {r["dataset"] for r in lines.point_line_validation(spark, sf001, f"{scratch}/q").collect() if not r["valid"]}
    points = {}
    for r in lines.read_points(spark, sf001, f"{scratch}/q2").collect():
        points.setdefault(r["dataset"], []).append((r["file_path"].encode(), r["line_no"], r["point"]))
    out = {}
    for rid, c in configs.items():
        if not c["valid"] or c["dataset"] in bad:
            continue
        rows = sorted(points.get(c["dataset"], []))
        if not rows:
            out[rid] = None
            continue
        x = np.array([p for _, _, p in rows])
        seeds = [p for _, _, p in rows[: c["k"]]]
        out[rid] = (c, rows, x) + lloyd(x, seeds, c["variant"], c["max_iterations"], c["tolerance"])
    return out


def test_run_status_steps_and_clusters(spark, sf001, expected):
    status = {r["run_id"]: r for r in jobs.run_status(spark, sf001).collect()}
    ok = {rid for rid, s in status.items() if s["status"] == "ok"}
    assert ok == set(expected)
    for rid, e in expected.items():
        if e is None:
            assert (status[rid]["lines"], status[rid]["clusters"], status[rid]["steps"]) == (0, 0, 0)
            continue
        _, rows, _, cents, steps, _ = e
        assert status[rid]["lines"] == len(rows)
        assert status[rid]["clusters"] == len(cents) and status[rid]["steps"] == steps


def test_run_centroids_and_histories(spark, sf001, expected):
    got = {}
    for r in jobs.run_centroids(spark, sf001).collect():
        got.setdefault(r["run_id"], {})[r["cluster"]] = r
    hist = {}
    for r in jobs.run_loss_history(spark, sf001).orderBy("run_id", "iteration").collect():
        hist.setdefault(r["run_id"], []).append(r["loss"])
    for rid, e in expected.items():
        if e is None:
            assert rid not in got
            continue
        c, _, x, cents, steps, losses = e
        assert sorted(got[rid]) == sorted(cents), rid
        ids = sorted(cents)
        labels = ((x[:, None, :] - np.array([cents[i] for i in ids])[None]) ** 2).sum(-1).argmin(1)
        for j, cid in enumerate(ids):
            assert np.allclose(got[rid][cid]["centroid"], cents[cid], rtol=1e-9, atol=1e-9)
            assert got[rid][cid]["num_points"] == int((labels == j).sum())
        if c["variant"] == "converge":
            assert np.allclose(hist[rid], losses, rtol=1e-9, atol=1e-9)
        else:
            assert rid not in hist


def test_fixed_job_labels_and_text(spark, sf001, expected):
    got = {}
    for r in jobs.kmeans_fixed_job(spark, sf001).collect():
        got[(r["run_id"], r["file_path"].encode(), r["line_no"])] = (r["cluster"], r["value"])
    want_runs = {rid for rid, e in expected.items() if e is not None and e[0]["variant"] == "fixed"}
    assert {k[0] for k in got} == want_runs
    for rid in want_runs:
        _, rows, x, cents, _, _ = expected[rid]
        ids = sorted(cents)
        labels = ((x[:, None, :] - np.array([cents[i] for i in ids])[None]) ** 2).sum(-1).argmin(1)
        for (path, line_no, point), j in zip(rows, labels):
            cluster, value = got[(rid, path, line_no)]
            assert cluster == ids[j]
            fields = value.split(",")
            assert [float(v) for v in fields[:-1]] == point and fields[-1] == str(cluster)


def test_seed_centroids(spark, sf001, expected):
    got = {(r["run_id"], r["cluster"]): r["point"] for r in lines.seed_centroids(spark, sf001).collect()}
    for rid, e in expected.items():
        if e is None:
            continue
        c, rows, _, _, _, _ = e
        for i, (_, _, p) in enumerate(rows[: c["k"]]):
            assert got[(rid, i)] == p


def test_lines_that_change_cluster_are_counted_per_step(spark, sf001, expected):
    want = {}
    for rid, found in expected.items():
        if found is None:
            continue
        x, steps = found[2], found[4]
        cents, ids, before = np.array([p for _, _, p in found[1][: found[0]["k"]]], dtype=float), None, None
        ids = np.arange(len(cents))
        for t in range(1, steps + 1):
            nearest = ((x[:, None, :] - cents[None]) ** 2).sum(-1).argmin(1)
            labels = ids[nearest]
            if before is not None:
                want[rid, t] = int((labels != before).sum())
            keep = sorted(set(nearest))
            cents, ids, before = np.array([x[nearest == j].mean(0) for j in keep]), ids[keep], labels
    got = {(r["run_id"], r["iteration"]): r["changed_lines"] for r in jobs.run_label_changes(spark, sf001).collect()}
    assert got == want and any(got.values())
