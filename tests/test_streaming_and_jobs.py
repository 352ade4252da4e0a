from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from centroidal.plans import jobs, lines, reports
from centroidal.streaming import anomalies, files, ingest
from centroidal.streaming.keyed_table import KeyedTable, LayeredTable


@pytest.fixture(scope="module")
def landing(spark, sf001):
    """The point lines split into monthly arrival files, in arrival order."""
    import tempfile

    folder = tempfile.mkdtemp(prefix="centroidal-landing-")
    pl = spark.read.parquet(f"{sf001}/point_lines.parquet")
    months = [r[0] for r in pl.select(F.date_trunc("month", "landed_at").alias("m")).distinct().orderBy("m").collect()]
    for i, m in enumerate(months):
        pl.filter(F.date_trunc("month", "landed_at") == m).coalesce(1).write.parquet(f"{folder}/part-{i:03d}")
    return folder, len(months)


def _stream_in_two_runs(spark, landing, run, scratch):
    """Stream the first three arrival files, stop, then restart on the same checkpoint for the rest."""
    folder, n = landing
    staged = f"{scratch}/landing"
    for i in range(3):
        spark.read.parquet(f"{folder}/part-{i:03d}").write.parquet(f"{staged}/part-{i:03d}")
    run(ingest.line_stream(spark, f"{staged}/*", max_files_per_trigger=1))
    for i in range(3, n):
        spark.read.parquet(f"{folder}/part-{i:03d}").write.parquet(f"{staged}/part-{i:03d}")
    run(ingest.line_stream(spark, f"{staged}/*", max_files_per_trigger=1))


def test_stream_read_points_survives_a_restart(spark, sf001, landing, scratch):
    pds = spark.read.parquet(f"{sf001}/point_datasets.parquet")
    out, quarantine, ckpt = f"{scratch}/points", f"{scratch}/quarantine", f"{scratch}/ckpt"
    _stream_in_two_runs(spark, landing, lambda s: ingest.stream_read_points(s, pds, out, quarantine, ckpt), scratch)
    assert spark.read.parquet(out).select("batch_id").distinct().count() > 3
    got = ingest.read_streamed(spark, out, ["file_path", "line_no"])
    rows = {(r["file_path"], r["line_no"]): r for r in got.collect()}
    assert len(rows) == got.count()
    want_points = {(r["file_path"], r["line_no"]): r["point"] for r in lines.read_points(spark, sf001, f"{scratch}/q").collect()}
    first = {(r["file_path"], r["line_no"]): r["first_landed_at"] for r in lines.scan_lines(spark, sf001).collect()}
    assert rows.keys() == want_points.keys()
    for key, r in rows.items():
        assert r["point"] == want_points[key]
        assert r["first_landed_at"] == first[key]
    bad = spark.read.parquet(quarantine)
    assert bad.count() == bad.select("file_path", "line_no").distinct().count()
    invalid = lines.point_line_validation(spark, sf001, f"{scratch}/q2").filter("NOT valid").count()
    assert bad.count() == invalid


def test_label_stream_and_totals_match_batch_labelling(spark, sf001, landing, scratch):
    pds = spark.read.parquet(f"{sf001}/point_datasets.parquet")
    cs = spark.read.parquet(f"{sf001}/centroid_sets.parquet")
    out, ckpt = f"{scratch}/labelled", f"{scratch}/ckpt"
    _stream_in_two_runs(spark, landing, lambda s: ingest.label_stream(s, pds, cs, out, ckpt), scratch + "/a")
    table = ingest.read_streamed(spark, out, ["line_id"])
    got = {r["line_id"]: r["cluster"] for r in table.collect()}
    assert len(got) == table.count()
    want = {}
    pl = spark.read.parquet(f"{sf001}/point_lines.parquet")
    ids = {(r["file_path"], r["line_no"]): r["line_id"] for r in pl.select("file_path", "line_no", "line_id").distinct().collect()}
    for r in lines.assign_by_partition(spark, sf001).collect():
        want[ids[(r["file_path"], r["line_no"])]] = r["cluster"]
    assert got == want

    totals_out, totals_ckpt = f"{scratch}/totals", f"{scratch}/ckpt_totals"
    _stream_in_two_runs(
        spark, landing, lambda s: ingest.stream_cluster_totals(s, pds, cs, totals_out, totals_ckpt), scratch + "/b"
    )
    totals = {(r["dataset"], r["cluster"]): r["num_lines"] for r in ingest.latest_totals(spark, totals_out).collect()}
    counts = {}
    labelled = table.collect()
    for r in labelled:
        counts[(r["dataset"], r["cluster"])] = counts.get((r["dataset"], r["cluster"]), 0) + 1
    assert totals == counts


def test_an_earlier_delivery_in_a_later_batch_counts(spark, sf001, scratch):
    pds = spark.read.parquet(f"{sf001}/point_datasets.parquet")
    lines_ = spark.read.parquet(f"{sf001}/point_lines.parquet")
    position = lines.read_points(spark, sf001, f"{scratch}/q").select("file_path", "line_no").limit(1)
    line = lines_.join(position, ["file_path", "line_no"], "left_semi").limit(1).cache()
    out = f"{scratch}/points"
    for n, landed in enumerate(("2024-05-09", "2024-05-03", "2024-05-12")):  # made-up times; each run is a restart
        delivery = line.withColumn("landed_at", F.lit(landed).cast(lines_.schema["landed_at"].dataType))
        delivery.coalesce(1).write.parquet(f"{scratch}/landing/part-{n}")
        stream = ingest.line_stream(spark, f"{scratch}/landing/*")
        ingest.stream_read_points(stream, pds, out, f"{scratch}/bad", f"{scratch}/ckpt")
    (row,) = ingest.read_streamed(spark, out, ["file_path", "line_no"]).collect()
    assert str(row["first_landed_at"])[:10] == "2024-05-03"


def test_upsert_does_not_depend_on_period(spark, sf001, scratch):
    pl, pds, cs = (spark.read.parquet(f"{sf001}/{n}.parquet") for n in ("point_lines", "point_datasets", "centroid_sets"))
    by_month = ingest.label_upsert(spark, pl, pds, cs, f"{scratch}/m", period="month")
    by_year = ingest.label_upsert(spark, pl, pds, cs, f"{scratch}/y", period="year")
    cols = ["file_path", "line_no", "dataset", "model_id", "cluster", "first_landed_at", "last_landed_at", "deliveries"]
    a = sorted(tuple(r) for r in by_month.select(*cols).collect())
    b = sorted(tuple(r) for r in by_year.select(*cols).collect())
    assert a == b and len(a) > 0
    scan = {(r["file_path"], r["line_no"]): r["deliveries"] for r in lines.scan_lines(spark, sf001).collect()}
    assert all(scan[(r[0], r[1])] == r[7] for r in a)


def test_resume_equals_uninterrupted_run(spark, sf001, scratch):
    pl, pds, rc = (spark.read.parquet(f"{sf001}/{n}.parquet") for n in ("point_lines", "point_datasets", "run_configs"))
    full = jobs.run_jobs(spark, pl, pds, rc, step_log=f"{scratch}/steps", write_output=False)
    assert full.results
    log = spark.read.parquet(f"{scratch}/steps")
    # Keep the first two steps of every run, as if each run had stopped there.
    stopped = log.filter(F.col("iteration") <= 2)
    resumed = jobs.resume_runs(spark, stopped, pl, pds, rc)
    final = {r.key: r for r in full.results}
    assert {r.key for r in resumed} <= set(final)
    for r in resumed:
        want = final[r.key]
        assert r.iterations == want.iterations
        assert sorted(r.centroids) == sorted(want.centroids)
        for c in r.centroids:
            assert np.allclose(r.centroids[c], want.centroids[c], rtol=1e-9, atol=1e-9)


def test_run_status_and_job_output(spark, sf001):
    status = {r["run_id"]: r for r in jobs.run_status(spark, sf001).collect()}
    rc = {r["run_id"]: r for r in reports.run_config_validation(spark, sf001).collect()}
    assert status.keys() == rc.keys()
    for rid, s in status.items():
        if not rc[rid]["valid"]:
            assert s["status"] == "invalid_config" and s["lines"] is None and s["steps"] is None
        if s["status"] == "ok" and s["lines"]:
            assert 1 <= s["clusters"] <= min(rc[rid]["k"], s["lines"])
            if rc[rid]["variant"] == "fixed":
                assert s["steps"] == rc[rid]["max_iterations"]
            else:
                assert 1 <= s["steps"] <= rc[rid]["max_iterations"]
    fixed = jobs.kmeans_fixed_job(spark, sf001)
    ok_fixed = {rid for rid, s in status.items() if s["status"] == "ok" and rc[rid]["variant"] == "fixed"}
    assert set(r["run_id"] for r in fixed.select("run_id").distinct().collect()) <= ok_fixed
    row = fixed.first()
    assert row["value"].endswith("," + str(row["cluster"]))


def _batch_labels(spark, sf001):
    """Distinct valid lines labelled against the latest models, with squared distances."""
    from centroidal.operators.assign import assign_by_partition
    from centroidal.operators.validation import latest_models, usable_centroids
    from centroidal.sources import text

    pl, pds, cs = (spark.read.parquet(f"{sf001}/{n}.parquet") for n in ("point_lines", "point_datasets", "centroid_sets"))
    points = text.parse_valid_lines(text.validate_lines(text.distinct_lines(pl), pds))
    cents = usable_centroids(cs, pds).join(latest_models(cs), ["dataset", "model_id"]).select(
        "dataset", "model_id", "cluster", "centroid"
    )
    return assign_by_partition(
        points, cents, group_col="dataset", vector_col="point", keep=["file_path", "line_no", "dataset"]
    ).collect()


def test_stream_loss_matches_batch_distances(spark, sf001):
    want = {}
    for r in _batch_labels(spark, sf001):
        n, loss, dist = want.get((r["dataset"], r["cluster"]), (0, 0.0, 0.0))
        want[(r["dataset"], r["cluster"])] = (n + 1, loss + r["squared_distance"], dist + np.sqrt(r["squared_distance"]))
    got = {(r["dataset"], r["cluster"]): r for r in ingest.stream_cluster_loss_query(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for key, (n, loss, dist) in want.items():
        assert got[key]["num_lines"] == n
        assert np.isclose(got[key]["loss"], loss, rtol=1e-9)
        assert np.isclose(got[key]["mean_distance"], dist / n, rtol=1e-9)


def test_upsert_labels_and_deliveries(spark, sf001, scratch):
    pl, pds, cs = (spark.read.parquet(f"{sf001}/{n}.parquet") for n in ("point_lines", "point_datasets", "centroid_sets"))
    table = {(r["file_path"], r["line_no"]): r for r in ingest.label_upsert(spark, pl, pds, cs, f"{scratch}/t", period="month").collect()}
    labels = {(r["file_path"], r["line_no"]): r["cluster"] for r in _batch_labels(spark, sf001)}
    assert table.keys() == labels.keys()
    stamps = {}
    for r in pl.select("file_path", "line_no", "landed_at").collect():
        stamps.setdefault((r[0], r[1]), set()).add(r[2])
    for key, row in table.items():
        assert row["cluster"] == labels[key]
        assert row["first_landed_at"] == min(stamps[key]) and row["last_landed_at"] == max(stamps[key])
        assert row["deliveries"] == len(stamps[key])


def test_each_day_is_merged_once(spark, sf0001, scratch):
    pl, pds, cs = (spark.read.parquet(f"{sf0001}/{n}.parquet") for n in ("point_lines", "point_datasets", "centroid_sets"))
    some = pl.filter("dataset = 'meter_readings'").orderBy("landed_at", "line_id").limit(60)
    days = ingest.label_upsert(spark, some, pds, cs, f"{scratch}/d").collect()
    arrival_days = {r["first_landed_at"].date() for r in days} | {r["last_landed_at"].date() for r in days}
    assert spark.read.parquet(f"{scratch}/d/labelled/versions").count() == len(arrival_days) > 1
    whole = ingest.label_upsert(spark, some, pds, cs, f"{scratch}/m", period="month").collect()
    assert sorted(map(tuple, days)) == sorted(map(tuple, whole))


def test_daily_merges_rewrite_few_rows_of_the_table(spark, scratch):
    """Eight days bring a new line each to one file, the last also the first line again; all made up for the test."""
    stamp = lambda day: datetime(2024, 5, day, 12)
    landed = [(day, "d", "f", day, f"{day}.0", stamp(day)) for day in range(1, 9)] + [(1, "d", "f", 1, "1.0", stamp(8))]
    pl = spark.createDataFrame(landed, "line_id long, dataset string, file_path string, line_no long, value string, landed_at timestamp")
    pds = spark.createDataFrame([("d", 1)], "dataset string, dim int")
    cs = spark.createDataFrame(
        [(1, "r", "d", stamp(1), 0, [0.0]), (1, "r", "d", stamp(1), 1, [9.0])],
        "model_id long, run_id string, dataset string, created_at timestamp, cluster int, centroid array<double>")
    found = {r["line_no"]: r for r in ingest.label_upsert(spark, pl, pds, cs, f"{scratch}/t").collect()}
    assert {n: (r["cluster"], r["deliveries"]) for n, r in found.items()} == {n: (int(n > 4), 1 + (n == 1)) for n in range(1, 9)}
    assert found[1]["last_landed_at"] - found[1]["first_landed_at"] == timedelta(days=7)
    written = spark.read.option("recursiveFileLookup", True).parquet(f"{scratch}/t/labelled/merge-*").count()
    assert written <= 8 * 3  # rewriting the table every day takes 36


def test_a_layered_table_is_current_after_every_merge(spark, scratch):
    fold = lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n"))
    for number in range(5):  # opened anew each time, as after a stop
        table = LayeredTable(spark, f"{scratch}/t", "k INT, n BIGINT", fold)
        changes = spark.createDataFrame([(0, 1), (number + 1, 1)], "k INT, n BIGINT")
        table.merge(number, changes)
        table.merge(number, changes)  # a replay changes nothing
        assert {r["k"]: r["n"] for r in table.read().collect()} == {0: number + 1} | dict.fromkeys(range(1, number + 2), 1)


def test_a_merge_rewrites_what_it_touches_and_runs_once(spark, scratch):
    rows = lambda *r: spark.createDataFrame(r, "k INT, n INT")
    add = lambda old, new: old.unionByName(new).groupBy("k").agg({"n": "sum"}).toDF("k", "n").selectExpr("k", "int(n) AS n")
    table = KeyedTable(spark, f"{scratch}/t", "k INT, n INT", "k", buckets=64)
    table.merge(0, rows(*((k, 1) for k in range(40))), add)
    before = dict(table.folders)
    (touched,) = table.merge(1, rows((7, 5)), add)
    assert {b for b in before if table.folders[b] != before[b]} == {touched}
    again = KeyedTable(spark, f"{scratch}/t", "k INT, n INT", "k", buckets=64)
    assert again.merge(1, rows((7, 5)), add) == [] and again.merge(2, rows(), add) == []
    assert {r["k"]: r["n"] for r in again.read().collect()} == {k: 6 if k == 7 else 1 for k in range(40)}


def test_files_are_released_once_when_complete(spark, sf001, landing, scratch):
    manifests = spark.read.parquet(f"{sf001}/file_manifests.parquet")
    _stream_in_two_runs(spark, landing, lambda s: files.watch_files(s, manifests, f"{scratch}/out", f"{scratch}/ck", buckets=4), scratch)
    positions = KeyedTable(spark, f"{scratch}/out/positions", files.POSITIONS, "file_path", buckets=4).read()
    found = {r["file_path"]: r for r in files.file_states(positions, manifests).collect()}
    arrivals = lines.file_arrivals(spark, sf001)
    assert {p: tuple(r[c] for c in arrivals.columns) for p, r in found.items()} == {r["file_path"]: tuple(r) for r in arrivals.collect()}
    landed, announced = {}, {}
    for r in spark.read.parquet(f"{sf001}/point_lines.parquet").select("file_path", "line_no").collect():
        landed.setdefault(r[0], set()).add(r[1])
    for r in sorted(manifests.collect(), key=lambda r: (r["sent_at"], r["manifest_id"])):
        announced[r["file_path"]] = r["expected_lines"]
    complete = {p for p, own in landed.items() if p in announced and set(range(1, announced[p] + 1)) <= own}
    assert {p: r["expected_lines"] for p, r in found.items()} == {p: announced.get(p) for p in landed}
    assert {p for p, r in found.items() if r["complete"]} == complete and 0 < len(complete) < len(landed)
    released = files.released_files(spark, f"{scratch}/out").collect()
    assert sorted(r["file_path"] for r in released) == sorted(complete) and len({r["batch"] for r in released}) > 1


def test_distant_lines_are_reported_once(spark, sf001, landing, scratch):
    """Over a restart and repeated deliveries; distances and limits are worked out in NumPy."""
    tables = {n: spark.read.parquet(f"{sf001}/{n}.parquet") for n in ("feature_vectors", "point_datasets", "centroid_sets")}
    vectors = tables["feature_vectors"].filter("dataset != 'gps_fixes'")  # its clusters have no known range
    anomalies.distance_limits(vectors, tables["point_datasets"], tables["centroid_sets"]).write.parquet(f"{scratch}/limits")
    limits = spark.read.parquet(f"{scratch}/limits")
    run = lambda s: anomalies.stream_anomalies(
        s, tables["point_datasets"], tables["centroid_sets"], limits, f"{scratch}/far", f"{scratch}/ckpt")
    _stream_in_two_runs(spark, landing, run, scratch)
    rows = spark.read.schema(anomalies.ANOMALIES).parquet(f"{scratch}/far").collect()
    found = {r["line_id"]: r for r in rows}
    assert len(found) == len(rows) > 0

    models = {}
    for r in reports.latest_usable_centroids(tables["centroid_sets"], tables["point_datasets"]).collect():
        models.setdefault(r["dataset"], []).append((r["cluster"], np.array(r["centroid"])))
    def nearest(dataset, point):
        return min((float(np.sqrt(((np.array(point) - c) ** 2).sum())), k) for k, c in models[dataset])
    known = {}
    for r in reports.valid_vectors(vectors, tables["point_datasets"]).collect():
        if r["dataset"] in models:
            distance, cluster = nearest(r["dataset"], r["point"])
            known.setdefault((r["dataset"], cluster), []).append(distance)
    want = {}
    for r in lines.read_points(spark, sf001, f"{scratch}/q").collect():
        if r["dataset"] in models:
            distance, cluster = nearest(r["dataset"], r["point"])
            own = known.get((r["dataset"], cluster))
            limit = np.mean(own) + 3 * np.std(own) if own else None
            if limit is None or distance > limit:
                want[r["line_id"]] = (cluster, distance, limit)
    assert found.keys() == want.keys()
    assert any(limit is None for _, _, limit in want.values()) and any(limit is not None for _, _, limit in want.values())
    for key, (cluster, distance, limit) in want.items():
        r = found[key]
        assert r["cluster"] == cluster and r["distance"] == pytest.approx(distance, rel=1e-9)
        assert r["limit_distance"] == (None if limit is None else pytest.approx(limit, rel=1e-6))
