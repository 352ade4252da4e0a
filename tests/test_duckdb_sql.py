import datetime
import math
import os

import duckdb
import pytest

from centroidal.plans import jobs, lines, reports, vector_ops

TABLES = [
    "point_datasets", "run_configs", "point_lines", "feature_vectors", "centroid_sets", "partial_sums",
    "vector_pairs", "clustered_lines", "fit_state",
]

CASES = [
    ("scan_lines", lines.scan_lines, lines.SCAN_LINES_SQL, ["file_path", "line_no"]),
    ("file_arrivals", lines.file_arrivals, lines.FILE_ARRIVALS_SQL, ["file_path"]),
    ("dataset_dimension_profile", lines.dataset_dimension_profile, lines.DATASET_DIMENSION_PROFILE_SQL, ["dataset", "fields"]),
    ("point_line_validation", None, lines.POINT_LINE_VALIDATION_SQL, ["file_path", "line_no"]),
    ("read_points", lines.read_points, lines.READ_POINTS_SQL, ["file_path", "line_no"]),
    ("seed_centroids", lines.seed_centroids, lines.SEED_CENTROIDS_SQL, ["run_id", "cluster"]),
    ("run_config_validation", reports.run_config_validation, reports.RUN_CONFIG_VALIDATION_SQL, ["run_id"]),
    ("ragged_vectors", reports.ragged_vectors, reports.RAGGED_VECTORS_SQL, ["vector_id"]),
    ("vector_quarantine", reports.vector_quarantine, reports.VECTOR_QUARANTINE_SQL, ["vector_id"]),
    ("merge_partials", reports.merge_partials, reports.MERGE_PARTIALS_SQL, ["run_id", "step", "cluster"]),
    ("centroid_distances", reports.centroid_distances, reports.CENTROID_DISTANCES_SQL, ["model_id", "cluster_a", "cluster_b"]),
    ("assign_nearest", reports.assign_nearest, reports.ASSIGN_NEAREST_SQL, ["vector_id"]),
    ("cluster_spread", reports.cluster_spread, reports.CLUSTER_SPREAD_SQL, ["dataset", "cluster"]),
    ("first_k", reports.first_k_vectors, reports.FIRST_K_SQL, ["dataset", "seed_index"]),
    ("residuals", reports.residuals, reports.RESIDUALS_SQL, ["vector_id"]),
    ("partial_sums", reports.partial_sums, reports.PARTIAL_SUMS_SQL, ["model_id", "shard", "cluster"]),
    ("model_validation", reports.model_validation, reports.MODEL_VALIDATION_SQL, ["model_id"]),
    ("cluster_outliers", reports.cluster_outliers, reports.CLUSTER_OUTLIERS_SQL, ["dataset", "outlier_rank"]),
    ("centroid_shift", reports.centroid_shift, reports.CENTROID_SHIFT_SQL, ["dataset", "cluster"]),
    ("read_clustered", reports.read_clustered, reports.READ_CLUSTERED_SQL, ["line_id"]),
    ("cluster_sums", reports.cluster_sums, reports.CLUSTER_SUMS_SQL, ["run_id", "cluster"]),
    ("update_centroids", reports.update_centroids, reports.UPDATE_CENTROIDS_SQL, ["run_id", "cluster"]),
    ("member_distances", reports.member_distances, reports.MEMBER_DISTANCES_SQL, ["line_id", "model_id"]),
    ("cluster_loss", reports.cluster_loss, reports.CLUSTER_LOSS_SQL, ["run_id", "model_id", "cluster"]),
    ("total_loss", reports.total_loss, reports.TOTAL_LOSS_SQL, ["run_id", "model_id"]),
    ("label_agreement", reports.label_agreement, reports.LABEL_AGREEMENT_SQL, ["run_id", "model_id"]),
    ("vec_squared_distance", vector_ops.vec_squared_distance, vector_ops.VEC_SQUARED_DISTANCE_SQL, ["pair_id"]),
    ("vec_dim", vector_ops.vec_dim, vector_ops.VEC_DIM_SQL, ["pair_id"]),
    ("vec_add", vector_ops.vec_add, vector_ops.VEC_ADD_SQL, ["pair_id"]),
    ("vec_mul_scalar", vector_ops.vec_mul_scalar, vector_ops.VEC_MUL_SCALAR_SQL, ["pair_id"]),
    ("vec_sub", vector_ops.vec_sub, vector_ops.VEC_SUB_SQL, ["pair_id"]),
    ("vec_mul", vector_ops.vec_mul, vector_ops.VEC_MUL_SQL, ["pair_id"]),
    ("vec_add_scalar", vector_ops.vec_add_scalar, vector_ops.VEC_ADD_SCALAR_SQL, ["pair_id"]),
    ("vec_sub_scalar", vector_ops.vec_sub_scalar, vector_ops.VEC_SUB_SCALAR_SQL, ["pair_id"]),
    ("vec_distance", vector_ops.vec_distance, vector_ops.VEC_DISTANCE_SQL, ["pair_id"]),
    ("vec_approx_equal", vector_ops.vec_approx_equal, vector_ops.VEC_APPROX_EQUAL_SQL, ["pair_id"]),
    ("vec_not_equal", vector_ops.vec_not_equal, vector_ops.VEC_NOT_EQUAL_SQL, ["pair_id"]),
    ("fit_state_shift", jobs.fit_state_shift, jobs.FIT_STATE_SHIFT_SQL, ["run_id", "iteration"]),
]


def duck(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [dict(zip(names, row)) for row in cur.fetchall()]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return [norm(x) for x in v]
    return v


def close(a, b):
    if isinstance(a, list) or isinstance(b, list):
        return isinstance(a, list) and isinstance(b, list) and len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_by_key(records, key, cols):
    out = {}
    for rec in records:
        rec = {c: norm(rec[c]) for c in cols}
        out[tuple(rec[k] for k in key)] = rec
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("case", CASES, ids=[c[0] for c in CASES])
def test_query_matches_duckdb_sql(spark, data_root, folder, case, scratch):
    name, query, sql, key = case
    root = os.path.join(data_root, folder)
    if query is None:
        got_df = lines.point_line_validation(spark, root, quarantine_path=f"{scratch}/q")
    else:
        got_df = query(spark, root)
    got = [r.asDict() for r in got_df.collect()]
    want_cols, want = duck(root, sql)
    cols = got_df.columns
    assert sorted(cols) == sorted(want_cols), (name, cols, want_cols)
    g, w = rows_by_key(got, key, cols), rows_by_key(want, key, cols)
    assert len(g) == len(got) and len(w) == len(want)
    assert g.keys() == w.keys(), name
    bad = [(k, c, g[k][c], w[k][c]) for k in g for c in cols if not close(g[k][c], w[k][c])]
    assert not bad, bad[:5]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_vec_assemble_matches_as_a_bag(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    got = sorted(
        (r["l_orderkey"], r["l_linenumber"] if r["l_linenumber"] is not None else -1, repr(list(r["point"])))
        for r in vector_ops.vec_assemble(spark, root).collect()
    )
    con = duckdb.connect()
    con.execute(f"CREATE VIEW lineitem AS SELECT * FROM read_parquet('{root}/lineitem.parquet')")
    want = sorted(
        (k, n if n is not None else -1, repr(list(p))) for k, n, p in con.execute(vector_ops.VEC_ASSEMBLE_SQL).fetchall()
    )
    assert got == want
