"""Reports over saved models, typed vectors and labelled output.

The saved models (``centroid_sets``) are small: one row per centroid.  They
are folded into one sorted centroid list per model, and every point is
matched with its model's list by an equi-join on the dataset (or run) - Spark
broadcasts the list side when its estimated size is below the broadcast
threshold and otherwise shuffles both sides, with adaptive skew splitting for
a hot dataset.  The nearest centroid is then a per-row array expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.functions.vectors import (
    nearest_centroid,
    vec_distance,
    vec_not_equal,
    vec_squared_distance,
    vec_sub,
    vector_sum_by,
)
from centroidal.operators.joins import join_models
from centroidal.operators.seeding import first_k
from centroidal.operators.validation import (
    latest_models,
    model_centroid_lists,
    model_order,
    model_validation as _model_validation,
    ragged_vectors as _ragged_vectors,
    run_config_validation as _run_config_validation,
    split_vectors,
    usable_centroids,
    valid_vectors,
)
from centroidal.session import new_work_dir
from centroidal.sources.tables import read_table
from centroidal.sources.text import read_clustered as _read_clustered
from centroidal.sources.text import rejected_per_run


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def latest_usable_centroids(centroid_sets: DataFrame, point_datasets: DataFrame) -> DataFrame:
    """Usable centroid rows of each dataset's latest model."""
    return usable_centroids(centroid_sets, point_datasets).join(
        latest_models(centroid_sets), ["dataset", "model_id"], "inner"
    )


def latest_model_lists(centroid_sets: DataFrame, point_datasets: DataFrame) -> DataFrame:
    """``(dataset, model_id, centroids)`` of each dataset's latest model, usable centroids only."""
    return model_centroid_lists(latest_usable_centroids(centroid_sets, point_datasets), ["dataset", "model_id"])


def assign_latest(
    points: DataFrame, centroid_sets: DataFrame, point_datasets: DataFrame, with_centroid: bool = False
) -> DataFrame:
    """Points labelled against their dataset's latest model: adds model_id, cluster, distance."""
    rows = latest_usable_centroids(centroid_sets, point_datasets)
    lists = model_centroid_lists(rows, ["dataset", "model_id"])
    near = nearest_centroid(F.col("point"), F.col("centroids"), with_centroid=with_centroid)
    out = (
        join_models(points, lists, ["dataset"], rows)
        .withColumn("_near", near)
        .withColumn("cluster", F.col("_near.cluster"))
        .withColumn("squared_distance", F.col("_near.d2"))
        .withColumn("distance", F.sqrt("_near.d2"))
    )
    if with_centroid:
        out = out.withColumn("centroid", F.col("_near.centroid"))
    return out.drop("_near", "centroids")


def assign_nearest(spark: SparkSession, root: str) -> DataFrame:
    """Each valid vector with the nearest centroid of its dataset's latest model."""
    fv, pds, cs = _tables(spark, root, "feature_vectors", "point_datasets", "centroid_sets")
    return assign_latest(valid_vectors(fv, pds), cs, pds).select(
        "vector_id", "dataset", "model_id", "cluster", "distance"
    )


def residuals(spark: SparkSession, root: str) -> DataFrame:
    """Each valid vector minus its assigned centroid."""
    fv, pds, cs = _tables(spark, root, "feature_vectors", "point_datasets", "centroid_sets")
    labelled = assign_latest(valid_vectors(fv, pds), cs, pds, with_centroid=True)
    return labelled.select("vector_id", "model_id", "cluster", vec_sub("point", "centroid").alias("residual"))


def cluster_spread(spark: SparkSession, root: str) -> DataFrame:
    """Size, loss, mean and largest distance of each cluster of every latest model."""
    fv, pds, cs = _tables(spark, root, "feature_vectors", "point_datasets", "centroid_sets")
    labelled = assign_latest(valid_vectors(fv, pds), cs, pds)
    return labelled.groupBy("dataset", "model_id", "cluster").agg(
        F.count("*").alias("num_points"),
        F.sum("squared_distance").alias("loss"),
        F.avg("distance").alias("mean_distance"),
        F.max("distance").alias("max_distance"),
    )


def cluster_outliers(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """Per dataset, the ``top`` vectors farthest from their nearest centroid."""
    fv, pds, cs = _tables(spark, root, "feature_vectors", "point_datasets", "centroid_sets")
    labelled = assign_latest(valid_vectors(fv, pds), cs, pds)
    ranked = first_k(labelled, ["dataset"], [F.col("distance").desc(), F.col("vector_id")], top, "outlier_rank")
    return ranked.select(
        "dataset", (F.col("outlier_rank") + 1).cast("int").alias("outlier_rank"), "vector_id", "cluster", "distance"
    )


def partial_sums(spark: SparkSession, root: str, shards: int = 16) -> DataFrame:
    """Per (model, shard) of the latest models: sum and count of the vectors of every usable cluster.

    Clusters without vectors in a shard get a zero vector and 0, so summing
    the rows per (model, cluster) gives the cluster totals.
    """
    fv, pds, cs = _tables(spark, root, "feature_vectors", "point_datasets", "centroid_sets")
    labelled = assign_latest(valid_vectors(fv, pds), cs, pds).withColumn(
        "shard", F.pmod(F.col("vector_id"), F.lit(shards)).cast("int")
    )
    sums = vector_sum_by(labelled, ["model_id", "shard", "cluster"], "point")
    found = F.map_from_entries(F.collect_list(F.struct("cluster", F.struct("point_sum", "num_points"))))
    shards_found = sums.groupBy("model_id", "shard").agg(found.alias("found"))
    usable = usable_centroids(cs, pds).join(latest_models(cs), ["dataset", "model_id"], "inner").select(
        "model_id", "cluster", F.size("centroid").alias("_dim")
    )
    own = F.col("found")[F.col("cluster")]
    return shards_found.join(usable, "model_id", "inner").select(
        "model_id",
        "shard",
        "cluster",
        F.coalesce(own["point_sum"], F.array_repeat(F.lit(0.0), F.col("_dim"))).alias("point_sum"),
        F.coalesce(own["num_points"], F.lit(0)).cast("long").alias("num_points"),
    )


def merge_partials(spark: SparkSession, root: str) -> DataFrame:
    """Global centroids from per-partition partial sums: sum of sums over sum of counts."""
    (ps,) = _tables(spark, root, "partial_sums")
    rows = ps.dropDuplicates().filter(F.col("num_points") > 0)
    merged = vector_sum_by(rows, ["run_id", "step", "cluster"], "point_sum", "num_points")
    return merged.select(
        "run_id",
        "step",
        "cluster",
        F.transform("point_sum", lambda x: x / F.col("num_points")).alias("centroid"),
        "num_points",
    )


def centroid_shift(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset and cluster: distance between the latest model's centroid and the previous one's."""
    cs, pds = _tables(spark, root, "centroid_sets", "point_datasets")
    order = model_order(cs)
    usable = usable_centroids(cs, pds)
    new = usable.join(order.filter("recency = 1").select("model_id"), "model_id").select(
        "dataset", "cluster", F.col("model_id").alias("new_model_id"), F.col("centroid").alias("new_c")
    )
    old = usable.join(order.filter("recency = 2").select("model_id"), "model_id").select(
        "dataset", "cluster", F.col("model_id").alias("old_model_id"), F.col("centroid").alias("old_c")
    )
    both = new.join(old, ["dataset", "cluster"], "inner")
    return both.select(
        "dataset",
        "cluster",
        "old_model_id",
        "new_model_id",
        vec_distance("new_c", "old_c").alias("distance"),
        vec_not_equal("new_c", "old_c").alias("moved"),
    )


def centroid_distances(spark: SparkSession, root: str) -> DataFrame:
    """Distance between every two usable centroids of each saved model (k^2/2 rows per model)."""
    cs, pds = _tables(spark, root, "centroid_sets", "point_datasets")
    usable = usable_centroids(cs, pds).select("model_id", "cluster", "centroid")
    a = usable.select("model_id", F.col("cluster").alias("cluster_a"), F.col("centroid").alias("ca"))
    b = usable.select("model_id", F.col("cluster").alias("cluster_b"), F.col("centroid").alias("cb"))
    pairs = a.join(b, "model_id").filter(F.col("cluster_a") < F.col("cluster_b"))
    return pairs.select("model_id", "cluster_a", "cluster_b", vec_distance("ca", "cb").alias("distance"))


def model_switch_flows(spark: SparkSession, root: str) -> DataFrame:
    """How vectors move between the clusters of each dataset's previous and latest model."""
    fv, pds, cs = _tables(spark, root, "feature_vectors", "point_datasets", "centroid_sets")
    order = model_order(cs)
    usable = usable_centroids(cs, pds)
    lists = model_centroid_lists(usable, ["dataset", "model_id"]).join(
        order.select("model_id", "recency"), "model_id"
    )
    new = lists.filter("recency = 1").select("dataset", F.col("model_id").alias("new_model_id"), F.col("centroids").alias("new_cs"))
    old = lists.filter("recency = 2").select("dataset", F.col("model_id").alias("old_model_id"), F.col("centroids").alias("old_cs"))
    models = new.join(old, "dataset", "inner")
    points = join_models(valid_vectors(fv, pds), models, ["dataset"], usable)
    flows = points.select(
        "dataset",
        "old_model_id",
        "new_model_id",
        nearest_centroid("point", "old_cs")["cluster"].alias("old_cluster"),
        nearest_centroid("point", "new_cs")["cluster"].alias("new_cluster"),
    )
    return flows.groupBy("dataset", "old_model_id", "new_model_id", "old_cluster", "new_cluster").agg(
        F.count("*").alias("vectors")
    )


def model_validation(spark: SparkSession, root: str) -> DataFrame:
    """Per saved model: duplicate rows, unusable centroids, id gaps, tied centroids, latest flag."""
    cs, pds = _tables(spark, root, "centroid_sets", "point_datasets")
    return _model_validation(cs, pds)


def duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of valid vectors of one dataset that are equal at every position.

    The group key is the vector itself (``-0.0`` normalised to ``0.0``).  The
    id list of a group is its output, so a group of many copies yields one
    long row; the count is found first, map-side combined, and only groups
    of two or more gather their ids.
    """
    fv, pds = _tables(spark, root, "feature_vectors", "point_datasets")
    keyed = valid_vectors(fv, pds).select(
        "vector_id", "dataset", F.transform("point", lambda x: x + F.lit(0.0)).alias("_key")
    )
    counts = keyed.groupBy("dataset", "_key").agg(F.count("*").alias("copies")).filter("copies >= 2")
    dups = keyed.join(counts, ["dataset", "_key"], "left_semi")
    grouped = dups.groupBy("dataset", "_key").agg(
        F.min("vector_id").alias("vector_id"),
        F.count("*").alias("copies"),
        F.array_sort(F.collect_list("vector_id")).alias("ids"),
    )
    return grouped.select("vector_id", "dataset", F.col("copies").cast("long").alias("copies"), "ids")


def ragged_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Typed vectors whose length differs from their dataset's dimension."""
    fv, pds = _tables(spark, root, "feature_vectors", "point_datasets")
    return _ragged_vectors(fv, pds)


def vector_quarantine(spark: SparkSession, root: str, clean_path: str | None = None) -> DataFrame:
    """Unusable typed vectors with the first reason that applies.

    The valid rows are written unchanged to ``clean_path`` (a new folder under
    the checkpoint root when not given).
    """
    fv, pds = _tables(spark, root, "feature_vectors", "point_datasets")
    return split_vectors(fv, pds, clean_path or new_work_dir(spark, "clean-vectors") + "/clean")


def run_config_validation(spark: SparkSession, root: str) -> DataFrame:
    """Each clustering request with effective parameters and its first error."""
    rc, pds = _tables(spark, root, "run_configs", "point_datasets")
    return _run_config_validation(rc, pds)


def first_k_vectors(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """The first ``k`` valid vectors of each dataset by ``vector_id``: seed candidates."""
    fv, pds = _tables(spark, root, "feature_vectors", "point_datasets")
    return first_k(valid_vectors(fv, pds), ["dataset"], ["vector_id"], k).select(
        "dataset", "seed_index", "vector_id", "point"
    )


# -- labelled output of earlier runs -------------------------------------------

def read_clustered(spark: SparkSession, root: str, rejects_path: str | None = None) -> DataFrame:
    """Earlier runs' labelled text as coordinates plus cluster label.

    The number of rejected lines per run is written to ``rejects_path`` (a new
    folder under the checkpoint root when not given).
    """
    cl, rc, pds = _tables(spark, root, "clustered_lines", "run_configs", "point_datasets")
    rejected_per_run(cl, rc, pds).write.mode("errorifexists").parquet(rejects_path or new_work_dir(spark, "clustered-rejects") + "/rejects")
    return _read_clustered(cl, rc, pds)


def clustered_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Per run of the labelled output, how many lines fail to parse and are left out."""
    cl, rc, pds = _tables(spark, root, "clustered_lines", "run_configs", "point_datasets")
    return rejected_per_run(cl, rc, pds)


def cluster_sums(spark: SparkSession, root: str) -> DataFrame:
    """Vector sum and count per (run, cluster) of earlier runs' labelled output."""
    cl, rc, pds = _tables(spark, root, "clustered_lines", "run_configs", "point_datasets")
    return vector_sum_by(_read_clustered(cl, rc, pds), ["run_id", "cluster"], "point")


def update_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Mean vector per (run, cluster) of earlier runs' labelled output."""
    sums = cluster_sums(spark, root)
    return sums.select(
        "run_id",
        "cluster",
        F.transform("point_sum", lambda x: x / F.col("num_points")).alias("centroid"),
        "num_points",
    )


def run_model_centroids(centroid_sets: DataFrame) -> DataFrame:
    """Distinct non-null, finite centroids of models that name a run."""
    from centroidal.functions.vectors import all_finite

    rows = centroid_sets.filter(F.col("run_id").isNotNull()).dropDuplicates(["model_id", "cluster", "centroid"])
    return rows.filter(F.col("centroid").isNotNull() & all_finite("centroid")).select(
        "run_id", "model_id", "cluster", "centroid"
    )


def member_distances(spark: SparkSession, root: str) -> DataFrame:
    """Labelled points joined to their own cluster's centroid in every model of their run."""
    cl, rc, pds, cs = _tables(spark, root, "clustered_lines", "run_configs", "point_datasets", "centroid_sets")
    points = _read_clustered(cl, rc, pds)
    cents = run_model_centroids(cs)
    joined = join_models(points, cents, ["run_id", "cluster"], cents).filter(F.size("centroid") == F.size("point"))
    return joined.select(
        "line_id", "run_id", "model_id", "cluster", vec_squared_distance("point", "centroid").alias("squared_distance")
    )


def cluster_loss(spark: SparkSession, root: str) -> DataFrame:
    """Within-cluster sum of squared distances per (run, model, cluster)."""
    md = member_distances(spark, root)
    return md.groupBy("run_id", "model_id", "cluster").agg(
        F.sum("squared_distance").alias("loss"), F.count("*").alias("num_points")
    )


def total_loss(spark: SparkSession, root: str) -> DataFrame:
    """Total within-cluster loss per (run, model): the sum of the cluster losses, not divided."""
    cl = cluster_loss(spark, root)
    return cl.groupBy("run_id", "model_id").agg(
        F.sum("loss").alias("loss"),
        F.count("*").cast("int").alias("clusters"),
        F.sum("num_points").cast("long").alias("num_points"),
    )


def label_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How many saved labels equal the nearest centroid of each saved model of the same run."""
    cl, rc, pds, cs = _tables(spark, root, "clustered_lines", "run_configs", "point_datasets", "centroid_sets")
    points = _read_clustered(cl, rc, pds)
    cents = run_model_centroids(cs)
    lists = model_centroid_lists(cents, ["run_id", "model_id"])
    joined = join_models(points, lists, ["run_id"], cents).withColumn(
        "_usable", F.filter("centroids", lambda c: F.size(c["centroid"]) == F.size(F.col("point")))
    ).filter(F.size("_usable") > 0)
    scored = joined.select(
        "run_id",
        "model_id",
        (nearest_centroid("point", "_usable")["cluster"] == F.col("cluster")).alias("_agree"),
        F.exists("_usable", lambda c: c["cluster"] == F.col("cluster")).alias("_known"),
    )
    return scored.groupBy("run_id", "model_id").agg(
        F.count("*").alias("num_points"),
        F.sum(F.col("_agree").cast("long")).alias("agreeing"),
        F.sum((~F.col("_known")).cast("long")).alias("unknown_label"),
    )


# DuckDB SQL stating the result of the reports, over the tables by their names.
RUN_CONFIG_VALIDATION_SQL = """
SELECT r.run_id, r.dataset, r.num_clusters AS k,
       coalesce(r.max_iterations, 100) AS max_iterations, coalesce(r.tolerance, 0.01) AS tolerance,
       coalesce(lower(trim(r.variant)), 'fixed') AS variant,
       CASE WHEN d.dataset IS NULL THEN 'unknown_dataset'
            WHEN r.num_clusters IS NULL THEN 'missing_k'
            WHEN r.num_clusters < 1 THEN 'bad_k'
            WHEN coalesce(r.max_iterations, 100) < 1 THEN 'bad_max_iterations'
            WHEN coalesce(r.tolerance, 0.01) < 0 THEN 'bad_tolerance'
            WHEN coalesce(lower(trim(r.variant)), 'fixed') NOT IN ('fixed', 'converge') THEN 'bad_variant'
            WHEN r.output_path IS NULL THEN 'missing_output'
       END AS error
FROM run_configs r LEFT JOIN point_datasets d ON r.dataset = d.dataset
"""
RUN_CONFIG_VALIDATION_SQL = f"""
SELECT run_id, dataset, k, max_iterations, tolerance, variant, error IS NULL AS valid, error
FROM ({RUN_CONFIG_VALIDATION_SQL})
"""

RAGGED_VECTORS_SQL = """
SELECT f.vector_id, f.dataset, len(f.features)::INTEGER AS dim, d.dim AS expected_dim
FROM feature_vectors f JOIN point_datasets d USING (dataset)
WHERE f.features IS NOT NULL AND len(f.features) <> d.dim
"""

VECTOR_QUARANTINE_SQL = """
WITH checked AS (
    SELECT f.vector_id, f.dataset, f.source,
           CASE WHEN f.features IS NULL THEN NULL ELSE len(f.features)::INTEGER END AS length,
           CASE WHEN d.dataset IS NULL THEN 'unknown_dataset'
                WHEN f.features IS NULL THEN 'null_features'
                WHEN len(f.features) <> d.dim THEN 'wrong_dim'
                WHEN len(list_filter(f.features, lambda x: x IS NULL)) > 0 THEN 'null_element'
                WHEN len(list_filter(f.features, lambda x: NOT isfinite(x))) > 0 THEN 'not_finite'
           END AS reason
    FROM feature_vectors f LEFT JOIN point_datasets d USING (dataset)
)
SELECT * FROM checked WHERE reason IS NOT NULL
"""

MERGE_PARTIALS_SQL = """
WITH rows AS (SELECT DISTINCT * FROM partial_sums WHERE num_points > 0),
cells AS (
    SELECT run_id, step, cluster, generate_subscripts(point_sum, 1) AS pos, unnest(point_sum) AS x FROM rows
),
sums AS (SELECT run_id, step, cluster, pos, sum(x) AS sx FROM cells GROUP BY run_id, step, cluster, pos),
counts AS (SELECT run_id, step, cluster, sum(num_points) AS num_points FROM rows GROUP BY run_id, step, cluster)
SELECT s.run_id, s.step, s.cluster, list(s.sx / c.num_points ORDER BY s.pos) AS centroid, c.num_points::BIGINT AS num_points
FROM sums s JOIN counts c USING (run_id, step, cluster)
GROUP BY s.run_id, s.step, s.cluster, c.num_points
"""

_USABLE_CENTROIDS_SQL = """
    SELECT DISTINCT c.model_id, c.dataset, c.created_at, c.cluster, c.centroid
    FROM centroid_sets c JOIN point_datasets d USING (dataset)
    WHERE c.centroid IS NOT NULL AND len(c.centroid) = d.dim
      AND len(list_filter(c.centroid, lambda x: x IS NULL OR NOT isfinite(x))) = 0
"""

CENTROID_DISTANCES_SQL = f"""
WITH usable AS ({_USABLE_CENTROIDS_SQL})
SELECT a.model_id, a.cluster AS cluster_a, b.cluster AS cluster_b,
       sqrt(list_reduce(list_transform(range(1, len(a.centroid) + 1),
            lambda i: (a.centroid[i] - b.centroid[i]) * (a.centroid[i] - b.centroid[i])), lambda x, y: x + y)) AS distance
FROM usable a JOIN usable b ON a.model_id = b.model_id AND a.cluster < b.cluster
"""

_LATEST_ASSIGNMENT_SQL = f"""
WITH usable AS ({_USABLE_CENTROIDS_SQL}),
latest AS (SELECT dataset, arg_max(model_id, created_at) AS model_id FROM centroid_sets GROUP BY dataset),
vectors AS (
    SELECT f.vector_id, f.dataset, f.features AS point
    FROM feature_vectors f JOIN point_datasets d USING (dataset)
    WHERE f.features IS NOT NULL AND len(f.features) = d.dim
      AND len(list_filter(f.features, lambda x: x IS NULL OR NOT isfinite(x))) = 0
),
scored AS (
    SELECT v.vector_id, v.dataset, u.model_id, u.cluster,
           list_reduce(list_transform(range(1, len(v.point) + 1),
               lambda i: (v.point[i] - u.centroid[i]) * (v.point[i] - u.centroid[i])), lambda x, y: x + y) AS d2
    FROM vectors v JOIN latest l USING (dataset) JOIN usable u ON u.model_id = l.model_id
),
nearest AS (
    SELECT *, row_number() OVER (PARTITION BY vector_id ORDER BY d2, cluster) AS rn FROM scored
)
"""

ASSIGN_NEAREST_SQL = _LATEST_ASSIGNMENT_SQL + """
SELECT vector_id, dataset, model_id, cluster, sqrt(d2) AS distance FROM nearest WHERE rn = 1
"""

CLUSTER_SPREAD_SQL = _LATEST_ASSIGNMENT_SQL + """
SELECT dataset, model_id, cluster, count(*) AS num_points, sum(d2) AS loss,
       avg(sqrt(d2)) AS mean_distance, max(sqrt(d2)) AS max_distance
FROM nearest WHERE rn = 1 GROUP BY dataset, model_id, cluster
"""

FIRST_K_SQL = """
WITH vectors AS (
    SELECT f.vector_id, f.dataset, f.features AS point
    FROM feature_vectors f JOIN point_datasets d USING (dataset)
    WHERE f.features IS NOT NULL AND len(f.features) = d.dim
      AND len(list_filter(f.features, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY vector_id) - 1 AS seed_index FROM vectors
)
SELECT dataset, seed_index::INTEGER AS seed_index, vector_id, point FROM ranked WHERE seed_index < 4
"""

MODEL_VALIDATION_SQL = """
WITH d AS (SELECT DISTINCT * FROM centroid_sets),
u AS (
    SELECT d.*, coalesce(p.dim IS NOT NULL AND d.centroid IS NOT NULL AND len(d.centroid) = p.dim
           AND len(list_filter(d.centroid, lambda x: x IS NULL OR NOT isfinite(x))) = 0, false) AS usable
    FROM d LEFT JOIN point_datasets p USING (dataset)
),
base AS (
    SELECT model_id, min(dataset) AS dataset, min(created_at) AS created_at, count(*) AS rows,
           max(cluster) - min(cluster) + 1 - count(DISTINCT cluster) AS id_gaps
    FROM centroid_sets GROUP BY model_id
),
dist AS (
    SELECT model_id, count(*) AS n_distinct, sum(CASE WHEN usable THEN 0 ELSE 1 END) AS bad_centroids,
           sum(CASE WHEN usable THEN 1 ELSE 0 END) AS clusters
    FROM u GROUP BY model_id
),
ties AS (
    SELECT a.model_id, count(*) AS tied_pairs
    FROM u a JOIN u b ON a.model_id = b.model_id AND a.cluster < b.cluster AND a.usable AND b.usable
     AND list_transform(a.centroid, lambda x: x + 0.0) = list_transform(b.centroid, lambda x: x + 0.0)
    GROUP BY a.model_id
),
latest AS (SELECT dataset, arg_max(model_id, created_at) AS model_id FROM base GROUP BY dataset)
SELECT b.model_id, b.dataset, b.created_at, b.rows, b.rows - dist.n_distinct AS duplicate_rows,
       dist.bad_centroids, dist.clusters, b.id_gaps, coalesce(ties.tied_pairs, 0) AS tied_pairs,
       b.model_id = l.model_id AS is_latest
FROM base b JOIN dist USING (model_id) LEFT JOIN ties USING (model_id) LEFT JOIN latest l ON l.dataset = b.dataset
"""

CLUSTER_OUTLIERS_SQL = _LATEST_ASSIGNMENT_SQL + """
, assigned AS (SELECT * FROM nearest WHERE rn = 1),
ranked AS (
    SELECT dataset, vector_id, cluster, sqrt(d2) AS distance,
           row_number() OVER (PARTITION BY dataset ORDER BY sqrt(d2) DESC, vector_id) AS outlier_rank
    FROM assigned
)
SELECT dataset, outlier_rank::INTEGER AS outlier_rank, vector_id, cluster, distance FROM ranked WHERE outlier_rank <= 10
"""

CENTROID_SHIFT_SQL = f"""
WITH usable AS ({_USABLE_CENTROIDS_SQL}),
models AS (SELECT DISTINCT model_id, dataset, created_at FROM centroid_sets),
ordered AS (SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY created_at DESC, model_id DESC) AS recency FROM models),
new AS (SELECT u.* FROM usable u JOIN ordered o USING (model_id) WHERE o.recency = 1),
old AS (SELECT u.* FROM usable u JOIN ordered o USING (model_id) WHERE o.recency = 2)
SELECT n.dataset, n.cluster, o.model_id AS old_model_id, n.model_id AS new_model_id,
       sqrt(list_reduce(list_transform(range(1, len(n.centroid) + 1),
            lambda i: (n.centroid[i] - o.centroid[i]) * (n.centroid[i] - o.centroid[i])), lambda x, y: x + y)) AS distance,
       len(list_filter(range(1, len(n.centroid) + 1), lambda i: abs(n.centroid[i] - o.centroid[i]) >= 1e-14)) > 0 AS moved
FROM new n JOIN old o ON n.dataset = o.dataset AND n.cluster = o.cluster
"""

_CLUSTERED_POINTS_SQL = r"""
WITH run_dims AS (SELECT r.run_id, p.dim FROM run_configs r JOIN point_datasets p USING (dataset)),
split AS (
    SELECT c.line_id, c.run_id, d.dim,
           list_transform(
               CASE WHEN regexp_replace(c.value, ',+$', '') = '' THEN []::VARCHAR[]
                    ELSE string_split(regexp_replace(c.value, ',+$', ''), ',') END,
               lambda f: regexp_replace(f, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS fields
    FROM clustered_lines c JOIN run_dims d USING (run_id)
),
parsed AS (
    SELECT line_id, run_id, dim, list_transform(fields, lambda f: TRY_CAST(f AS DOUBLE)) AS x
    FROM split
    WHERE len(fields) = dim + 1
      AND len(list_filter(fields, lambda f: NOT (
              regexp_full_match(f, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
              AND isfinite(TRY_CAST(f AS DOUBLE))))) = 0
),
clustered AS (
    SELECT line_id, run_id, x[1:dim] AS point, x[dim + 1]::INTEGER AS cluster
    FROM parsed
    WHERE x[dim + 1] BETWEEN -2147483648 AND 2147483647 AND x[dim + 1] = round(x[dim + 1])
)
"""

READ_CLUSTERED_SQL = _CLUSTERED_POINTS_SQL + "SELECT line_id, run_id, point, cluster FROM clustered"

_CLUSTERED_SUMS_SQL = _CLUSTERED_POINTS_SQL + """
, cells AS (SELECT run_id, cluster, generate_subscripts(point, 1) AS pos, unnest(point) AS x FROM clustered),
sums AS (SELECT run_id, cluster, pos, sum(x) AS sx FROM cells GROUP BY run_id, cluster, pos),
counts AS (SELECT run_id, cluster, count(*) AS num_points FROM clustered GROUP BY run_id, cluster)
"""

CLUSTER_SUMS_SQL = _CLUSTERED_SUMS_SQL + """
SELECT s.run_id, s.cluster, list(s.sx ORDER BY s.pos) AS point_sum, c.num_points
FROM sums s JOIN counts c USING (run_id, cluster) GROUP BY s.run_id, s.cluster, c.num_points
"""

UPDATE_CENTROIDS_SQL = _CLUSTERED_SUMS_SQL + """
SELECT s.run_id, s.cluster, list(s.sx / c.num_points ORDER BY s.pos) AS centroid, c.num_points
FROM sums s JOIN counts c USING (run_id, cluster) GROUP BY s.run_id, s.cluster, c.num_points
"""

_MEMBER_DISTANCES_SQL = _CLUSTERED_POINTS_SQL + """
, models AS (
    SELECT DISTINCT run_id, model_id, cluster, centroid FROM centroid_sets
    WHERE run_id IS NOT NULL AND centroid IS NOT NULL
      AND len(list_filter(centroid, lambda x: x IS NULL OR NOT isfinite(x))) = 0
),
members AS (
    SELECT p.line_id, p.run_id, m.model_id, p.cluster,
           list_reduce(list_transform(range(1, len(p.point) + 1),
               lambda i: (p.point[i] - m.centroid[i]) * (p.point[i] - m.centroid[i])), lambda x, y: x + y) AS squared_distance
    FROM clustered p JOIN models m ON m.run_id = p.run_id AND m.cluster = p.cluster AND len(m.centroid) = len(p.point)
)
"""

MEMBER_DISTANCES_SQL = _MEMBER_DISTANCES_SQL + "SELECT * FROM members"

CLUSTER_LOSS_SQL = _MEMBER_DISTANCES_SQL + """
SELECT run_id, model_id, cluster, sum(squared_distance) AS loss, count(*) AS num_points
FROM members GROUP BY run_id, model_id, cluster
"""

TOTAL_LOSS_SQL = _MEMBER_DISTANCES_SQL + """
, per_cluster AS (
    SELECT run_id, model_id, cluster, sum(squared_distance) AS loss, count(*) AS num_points
    FROM members GROUP BY run_id, model_id, cluster
)
SELECT run_id, model_id, sum(loss) AS loss, count(*)::INTEGER AS clusters, sum(num_points)::BIGINT AS num_points
FROM per_cluster GROUP BY run_id, model_id
"""

LABEL_AGREEMENT_SQL = _CLUSTERED_POINTS_SQL + """
, models AS (
    SELECT DISTINCT run_id, model_id, cluster, centroid FROM centroid_sets
    WHERE run_id IS NOT NULL AND centroid IS NOT NULL
      AND len(list_filter(centroid, lambda x: x IS NULL OR NOT isfinite(x))) = 0
),
scored AS (
    SELECT p.line_id, p.run_id, m.model_id, p.cluster AS label, m.cluster,
           list_reduce(list_transform(range(1, len(p.point) + 1),
               lambda i: (p.point[i] - m.centroid[i]) * (p.point[i] - m.centroid[i])), lambda x, y: x + y) AS d2
    FROM clustered p JOIN models m ON m.run_id = p.run_id AND len(m.centroid) = len(p.point)
),
per_point AS (
    SELECT line_id, run_id, model_id, any_value(label) AS label,
           arg_min(cluster, struct_pack(d2 := d2, c := cluster)) AS nearest,
           bool_or(cluster = label) AS known
    FROM scored GROUP BY line_id, run_id, model_id
)
SELECT run_id, model_id, count(*) AS num_points,
       sum(CASE WHEN nearest = label THEN 1 ELSE 0 END) AS agreeing,
       sum(CASE WHEN known THEN 0 ELSE 1 END) AS unknown_label
FROM per_point GROUP BY run_id, model_id
"""

RESIDUALS_SQL = _LATEST_ASSIGNMENT_SQL + """
SELECT n.vector_id, n.model_id, n.cluster,
       list_transform(range(1, len(v.point) + 1), lambda i: v.point[i] - u.centroid[i]) AS residual
FROM nearest n
JOIN vectors v USING (vector_id)
JOIN usable u ON u.model_id = n.model_id AND u.cluster = n.cluster
WHERE n.rn = 1
"""

PARTIAL_SUMS_SQL = _LATEST_ASSIGNMENT_SQL + """
, assigned AS (
    SELECT n.model_id, n.cluster, ((n.vector_id % 16) + 16) % 16 AS shard, v.point
    FROM nearest n JOIN vectors v USING (vector_id) WHERE n.rn = 1
),
cells AS (SELECT model_id, shard, cluster, generate_subscripts(point, 1) AS pos, unnest(point) AS x FROM assigned),
sums AS (
    SELECT model_id, shard, cluster, list(sx ORDER BY pos) AS point_sum
    FROM (SELECT model_id, shard, cluster, pos, sum(x) AS sx FROM cells GROUP BY model_id, shard, cluster, pos)
    GROUP BY model_id, shard, cluster
),
counts AS (SELECT model_id, shard, cluster, count(*) AS n FROM assigned GROUP BY model_id, shard, cluster),
grid AS (
    SELECT DISTINCT a.model_id, a.shard, u.cluster, len(u.centroid) AS dim
    FROM assigned a JOIN usable u ON u.model_id = a.model_id
)
SELECT g.model_id, g.shard::INTEGER AS shard, g.cluster,
       coalesce(s.point_sum, list_transform(range(g.dim), lambda i: 0.0)) AS point_sum,
       coalesce(c.n, 0)::BIGINT AS num_points
FROM grid g
LEFT JOIN sums s USING (model_id, shard, cluster)
LEFT JOIN counts c USING (model_id, shard, cluster)
"""
