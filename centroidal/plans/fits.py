"""k-means fits over typed vector tables, one model per dataset (or per dataset and k).

Every function here reads its tables, builds the valid points with column
expressions, takes the seeds with a per-group top-k, and hands all models to
:func:`centroidal.plans.kmeans.fit_models`, which fits them together.  Results
are small (k rows per model) and come back as DataFrames; labelling the
points against the final centroids is a distributed join again.
"""

from __future__ import annotations

from dataclasses import replace
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centroidal.functions.vectors import all_finite, nearest_centroid, vec_assemble, vec_distance
from centroidal.operators.joins import join_models
from centroidal.operators.seeding import first_k
from centroidal.operators.validation import (
    DEFAULT_MAX_ITERATIONS,
    DEFAULT_TOLERANCE,
    valid_vectors,
)
from centroidal.plans.kmeans import ModelResult, ModelSpec, fit_models
from centroidal.sources import text
from centroidal.sources.tables import read_table

DEFAULT_K = 4


def _collect_seeds(seeds: DataFrame, key_cols: list[str]) -> dict[tuple, dict[int, list[float]]]:
    """Seed rows (at most k per group, so bounded by the models) gathered per group."""
    out: dict[tuple, dict[int, list[float]]] = {}
    for r in seeds.select(*key_cols, "seed_index", "point").collect():
        out.setdefault(tuple(r[c] for c in key_cols), {})[int(r["seed_index"])] = list(r["point"])
    return out


def centroid_frame(spark: SparkSession, results: list[ModelResult], key_fields: list[T.StructField]) -> DataFrame:
    """Final centroids of ``results`` as ``(*keys, cluster, centroid, iterations)``."""
    rows = []
    for res in results:
        key = res.key if isinstance(res.key, tuple) else (res.key,)
        for c in sorted(res.centroids):
            rows.append((*key, int(c), [float(v) for v in res.centroids[c]], res.iterations))
    schema = T.StructType(
        key_fields
        + [
            T.StructField("cluster", T.IntegerType()),
            T.StructField("centroid", T.ArrayType(T.DoubleType())),
            T.StructField("iterations", T.IntegerType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def history_frame(spark: SparkSession, results: list[ModelResult], key_fields: list[T.StructField]) -> DataFrame:
    rows = []
    for res in results:
        key = res.key if isinstance(res.key, tuple) else (res.key,)
        for t, loss, delta, conv in res.history:
            rows.append((*key, int(t), float(loss), float(delta), bool(conv)))
    schema = T.StructType(
        key_fields
        + [
            T.StructField("iteration", T.IntegerType()),
            T.StructField("loss", T.DoubleType()),
            T.StructField("delta", T.DoubleType()),
            T.StructField("converged", T.BooleanType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def label_points(
    points: DataFrame,
    centroids: DataFrame,
    join_cols: list[str],
    vector_col: str = "point",
    model_cols: list[str] = (),
) -> DataFrame:
    """Label each point with its nearest centroid among those sharing ``join_cols``.

    ``centroids`` is ``(*join_cols, *model_cols, cluster, centroid)``; it is
    folded into one sorted list per model and joined to the points, so the
    points are never shuffled when the list side is small enough for Spark to
    broadcast.  With several models per join key (``model_cols``) a point
    gets one row per model.  Adds ``cluster`` and ``squared_distance``;
    points without centroids drop out.
    """
    lists = centroids.groupBy(*join_cols, *model_cols).agg(
        F.array_sort(F.collect_list(F.struct("cluster", "centroid"))).alias("_cents")
    )
    near = nearest_centroid(F.col(vector_col), F.col("_cents"))
    return (
        join_models(points, lists, list(join_cols), centroids)
        .withColumn("_near", near)
        .withColumn("cluster", F.col("_near.cluster"))
        .withColumn("squared_distance", F.col("_near.d2"))
        .drop("_near", "_cents")
    )


# -- fits over feature_vectors ------------------------------------------------

def _vector_specs(
    points: DataFrame, ks: list[int], variants: list[str], max_iterations: int, tolerance: float
) -> list[ModelSpec]:
    seeds = _collect_seeds(first_k(points, ["dataset"], ["vector_id"], max(ks)), ["dataset"])
    specs = []
    for (dataset,), seed in sorted(seeds.items()):
        for k in ks:
            for variant in variants:
                chosen = {c: p for c, p in seed.items() if c < k}
                specs.append(
                    ModelSpec(
                        key=(dataset, k, variant),
                        group=dataset,
                        seeds=chosen,
                        variant=variant,
                        max_iterations=max_iterations,
                        tolerance=tolerance,
                    )
                )
    return specs


def fit_datasets(
    feature_vectors: DataFrame,
    point_datasets: DataFrame,
    *,
    ks: list[int] = (DEFAULT_K,),
    variants: list[str] = ("fixed",),
    max_iterations: int = DEFAULT_MAX_ITERATIONS,
    tolerance: float = DEFAULT_TOLERANCE,
    final_stats: bool = False,
) -> list[ModelResult]:
    """Fit one model per (dataset, k, variant) over the valid vectors, seeded by lowest ``vector_id``."""
    points = valid_vectors(feature_vectors, point_datasets)
    specs = _vector_specs(points, list(ks), list(variants), max_iterations, tolerance)
    return fit_models(points, specs, group_col="dataset", final_stats=final_stats)


_DATASET = [T.StructField("dataset", T.StringType())]


def _by_dataset(spark: SparkSession, results: list[ModelResult]) -> DataFrame:
    for r in results:
        r.key = (r.key[0],)
    return centroid_frame(spark, results, _DATASET)


def kmeans_fixed(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset, k=4 centroids after exactly 100 Lloyd steps (no loss computed)."""
    results = fit_datasets(read_table(spark, root, "feature_vectors"), read_table(spark, root, "point_datasets"))
    return _by_dataset(spark, results).select("dataset", "cluster", "centroid")


def converge_results(spark: SparkSession, root: str, final_stats: bool = False) -> list[ModelResult]:
    return fit_datasets(
        read_table(spark, root, "feature_vectors"),
        read_table(spark, root, "point_datasets"),
        variants=["converge"],
        final_stats=final_stats,
    )


def kmeans_converge(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset, k=4 centroids of the fit that stops when the loss settles (tolerance 0.01)."""
    return _by_dataset(spark, converge_results(spark, root))


def loss_history(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset and step of the converging fit: loss, change and stop decision."""
    results = converge_results(spark, root)
    for r in results:
        r.key = (r.key[0],)
    return history_frame(spark, results, _DATASET)


def kmeans_label(spark: SparkSession, root: str) -> DataFrame:
    """Every valid vector labelled afresh with its nearest final centroid of the converging fit."""
    fv = read_table(spark, root, "feature_vectors")
    pds = read_table(spark, root, "point_datasets")
    cents = _by_dataset(spark, fit_datasets(fv, pds, variants=["converge"]))
    labelled = label_points(valid_vectors(fv, pds), cents.select("dataset", "cluster", "centroid"), ["dataset"])
    return labelled.select("vector_id", "dataset", "cluster")


def loss_by_k(spark: SparkSession, root: str) -> DataFrame:
    """Loss of the converging fit for k = 2..8 per dataset, from one shared scan per step."""
    results = fit_datasets(
        read_table(spark, root, "feature_vectors"),
        read_table(spark, root, "point_datasets"),
        ks=list(range(2, 9)),
        variants=["converge"],
        final_stats=True,
    )
    rows = [
        (r.key[0], int(r.key[1]), float(sum(r.final_loss.values())), len(r.centroids), r.iterations)
        for r in results
    ]
    schema = "dataset STRING, k INT, loss DOUBLE, clusters INT, iterations INT"
    return spark.createDataFrame(rows, schema)


def variant_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Both variants from the same seeds per dataset, and how far their centroids end apart."""
    results = fit_datasets(
        read_table(spark, root, "feature_vectors"),
        read_table(spark, root, "point_datasets"),
        variants=["fixed", "converge"],
    )
    fixed_results = [r for r in results if r.key[2] == "fixed"]
    converge_results_ = [r for r in results if r.key[2] == "converge"]
    fixed = centroid_frame(spark, [_rekey(r) for r in fixed_results], _DATASET)
    conv = centroid_frame(spark, [_rekey(r) for r in converge_results_], _DATASET)
    joined = fixed.select("dataset", "cluster", F.col("centroid").alias("fixed_centroid")).join(
        conv.select("dataset", "cluster", F.col("centroid").alias("converge_centroid")),
        ["dataset", "cluster"],
        "full",
    )
    return joined.select(
        "dataset", "cluster", "fixed_centroid", "converge_centroid",
        vec_distance("fixed_centroid", "converge_centroid").alias("distance"),
    )


def _rekey(r: ModelResult) -> ModelResult:
    r.key = (r.key[0],)
    return r


def kmeans_warm_start(spark: SparkSession, root: str) -> DataFrame:
    """Refit each dataset's latest saved model from its own centroids until the loss settles."""
    from centroidal.operators.validation import latest_models, usable_centroids

    fv = read_table(spark, root, "feature_vectors")
    pds = read_table(spark, root, "point_datasets")
    cs = read_table(spark, root, "centroid_sets")
    seeds = usable_centroids(cs, pds).join(latest_models(cs), ["dataset", "model_id"], "inner")
    specs: dict[Any, ModelSpec] = {}
    for r in seeds.select("dataset", "model_id", "cluster", "centroid").collect():
        spec = specs.setdefault(
            r["dataset"], ModelSpec(key=(r["dataset"], r["model_id"]), group=r["dataset"], seeds={}, variant="converge")
        )
        spec.seeds[int(r["cluster"])] = list(r["centroid"])
    results = fit_models(valid_vectors(fv, pds), list(specs.values()), group_col="dataset")
    rows = []
    for res in results:
        for c in sorted(res.centroids):
            rows.append(
                (res.key[0], int(res.key[1]), int(c), [float(v) for v in res.centroids[c]],
                 int(res.last_counts.get(c, 0)), res.iterations)
            )
    schema = "dataset STRING, model_id BIGINT, cluster INT, centroid ARRAY<DOUBLE>, num_points BIGINT, iterations INT"
    return spark.createDataFrame(rows, schema)


# -- fits over the shared tables ----------------------------------------------

def _embedding_points(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings as double vectors, without those that are null or have a null or non-finite element.

    One of another length fails the fit.
    """
    emb = read_table(spark, root, "embeddings")
    points = emb.select("vec_id", F.col("embedding").cast("array<double>").alias("point"), F.lit("embeddings").alias("g"))
    return points.filter(all_finite("point"))


def _embedding_spec(points: DataFrame, k: int, variant: str, max_iterations: int) -> ModelSpec:
    seeds = {int(r["seed_index"]): list(r["point"]) for r in first_k(points, ["g"], ["vec_id"], k).collect()}
    return ModelSpec(key="embeddings", group="embeddings", seeds=seeds, variant=variant, max_iterations=max_iterations)


def embedding_cluster_profile(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings split into four groups by three fixed steps: size and loss of each group."""
    points = _embedding_points(spark, root)
    results = fit_models(points, [_embedding_spec(points, 4, "fixed", 3)], group_col="g", final_stats=True)
    rows = [
        (int(c), int(res.final_counts[c]), float(res.final_loss[c]))
        for res in results for c in sorted(res.centroids) if res.final_counts[c] > 0
    ]
    return spark.createDataFrame(rows, "cluster INT, num_points BIGINT, loss DOUBLE")


def embedding_kmeans_history(spark: SparkSession, root: str) -> DataFrame:
    """Loss per step of the converging four-cluster fit on the embeddings."""
    points = _embedding_points(spark, root)
    results = fit_models(points, [_embedding_spec(points, 4, "converge", 100)], group_col="g")
    rows = [(int(t), float(loss), float(delta), bool(conv)) for res in results for t, loss, delta, conv in res.history]
    return spark.createDataFrame(rows, "iteration INT, loss DOUBLE, delta DOUBLE, converged BOOLEAN")


LINEITEM_MEASURES = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]


def lineitem_points(lineitem: DataFrame) -> DataFrame:
    """The four measures of each order line as a point; rows with a null or non-finite measure drop out."""
    point = vec_assemble(*LINEITEM_MEASURES)
    return lineitem.select("l_orderkey", "l_linenumber", point.alias("point")).filter(all_finite("point"))


def lineitem_kmeans(spark: SparkSession, root: str, k: int = 8, max_iterations: int = 100) -> DataFrame:
    """Volume test: eight clusters of order lines by their four measures, fixed step count."""
    points = lineitem_points(read_table(spark, root, "lineitem")).withColumn("g", F.lit(0))
    order = ["l_orderkey", "l_linenumber"] + [F.col("point")[i] for i in range(4)]
    seeds = {int(r["seed_index"]): list(r["point"]) for r in first_k(points, ["g"], order, k).collect()}
    spec = ModelSpec(key="lineitem", group=0, seeds=seeds, variant="fixed", max_iterations=max_iterations)
    results = fit_models(points, [spec], group_col="g", final_stats=True)
    rows = [
        (int(c), [float(v) for v in res.centroids[c]], int(res.final_counts.get(c, 0)), float(res.final_loss.get(c, 0.0)))
        for res in results for c in sorted(res.centroids)
    ]
    return spark.createDataFrame(rows, "cluster INT, centroid ARRAY<DOUBLE>, num_points BIGINT, loss DOUBLE")


def scalability_benchmark(
    spark: SparkSession,
    root: str,
    settings: tuple[tuple[int, int, int], ...] = ((1, 1, 2), (2, 1, 2), (4, 1, 2), (1, 2, 2), (1, 4, 2), (1, 1, 8)),
    steps: int = 3,
) -> DataFrame:
    """Time the fixed-variant fit as the data, the dimension and the cluster count grow, one at a time.

    The points are all valid typed vectors and all valid text lines, each
    dataset of either kind with a model of its own.  A setting is ``(scale,
    width, k)``: every point is repeated ``scale`` times and its coordinates
    ``width`` times, so the work grows with the tables.  Seeds are taken before
    points are repeated, as equal seeds would leave one cluster.  Rows report the
    points and coordinates fitted, the widest dimension, and wall-clock seconds in
    total and per step.
    """
    import time

    pds = read_table(spark, root, "point_datasets")
    typed = valid_vectors(read_table(spark, root, "feature_vectors"), pds)
    checked = text.validate_lines(text.distinct_lines(read_table(spark, root, "point_lines")), pds.select("dataset", "dim"))
    parsed = text.parse_valid_lines(checked)
    base = typed.select("vector_id", F.concat(F.lit("vectors/"), "dataset").alias("dataset"), "point").unionByName(
        parsed.select(F.col("line_id").alias("vector_id"), F.concat(F.lit("lines/"), "dataset").alias("dataset"), "point")
    )
    # Checked and parsed once for all settings, so that the clock sees the fits alone.
    base = base.persist(StorageLevel.MEMORY_AND_DISK)
    rows = []
    try:
        specs = _vector_specs(base, sorted({k for _, _, k in settings}), ["fixed"], steps, DEFAULT_TOLERANCE)
        # One fit before the clock starts, so the first setting does not pay for compiling code.
        fit_models(base, [replace(s, max_iterations=1) for s in specs if s.key[1] == settings[0][2]], group_col="dataset")
        for scale, width, k in settings:
            points = base.select("dataset", F.flatten(F.array_repeat("point", width)).alias("point"))
            points = points.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(scale)))).drop("_copy")
            own = [replace(s, seeds={c: p * width for c, p in s.seeds.items()}) for s in specs if s.key[1] == k]
            start = time.time()
            results = fit_models(points, own, group_col="dataset")
            seconds = time.time() - start
            fitted = [(sum(r.last_counts.values()), len(next(iter(r.centroids.values())))) for r in results]
            rows.append((scale, width, sum(n for n, _ in fitted), sum(n * dim for n, dim in fitted),
                         max((dim for _, dim in fitted), default=0), k, len(own), steps, seconds, seconds / steps))
    finally:
        base.unpersist()
    schema = (
        "scale INT, width INT, points BIGINT, coordinates BIGINT, max_dim INT, k INT, models INT, steps INT, "
        "seconds DOUBLE, seconds_per_step DOUBLE"
    )
    return spark.createDataFrame(rows, schema)
