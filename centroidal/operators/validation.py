"""Validation of typed vectors, saved models and clustering requests.

A *valid vector* is a non-null array with exactly its dataset's dimension,
whose elements are all non-null and finite.  A *usable centroid* is a
distinct saved ``(cluster, centroid)`` row of a model with a non-null, finite
centroid of the dataset's dimension.  Both rules are column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from centroidal.functions.vectors import all_finite

# Defaults of a clustering request: iteration cap, absolute loss tolerance, variant.
DEFAULT_MAX_ITERATIONS = 100
DEFAULT_TOLERANCE = 0.01
DEFAULT_VARIANT = "fixed"
VARIANTS = ("fixed", "converge")


def vector_reason(features: Column, dim: Column, known: Column) -> Column:
    """First reason a typed vector is unusable, or null when it is valid."""
    return (
        F.when(~known, F.lit("unknown_dataset"))
        .when(features.isNull(), F.lit("null_features"))
        .when(F.size(features) != dim, F.lit("wrong_dim"))
        .when(F.exists(features, lambda x: x.isNull()), F.lit("null_element"))
        .when(~all_finite(features), F.lit("not_finite"))
    )


def _registry(point_datasets: DataFrame) -> DataFrame:
    return point_datasets.select("dataset", F.col("dim").alias("dim"), F.lit(True).alias("_known"))


def check_vectors(feature_vectors: DataFrame, point_datasets: DataFrame) -> DataFrame:
    """Feature vectors with ``dim`` and ``reason`` (null when valid) attached."""
    joined = feature_vectors.join(_registry(point_datasets), "dataset", "left")
    reason = vector_reason(F.col("features"), F.col("dim"), F.coalesce(F.col("_known"), F.lit(False)))
    return joined.withColumn("reason", reason).drop("_known")


def valid_vectors(feature_vectors: DataFrame, point_datasets: DataFrame) -> DataFrame:
    """``(vector_id, dataset, dim, point)`` for every valid feature vector."""
    return (
        check_vectors(feature_vectors.select("vector_id", "dataset", "features"), point_datasets)
        .filter(F.col("reason").isNull())
        .select("vector_id", "dataset", "dim", F.col("features").alias("point"))
    )


def vector_quarantine(feature_vectors: DataFrame, point_datasets: DataFrame) -> DataFrame:
    """Unusable feature vectors, each with the first reason that applies."""
    checked = check_vectors(feature_vectors.select("vector_id", "dataset", "source", "features"), point_datasets)
    return checked.filter(F.col("reason").isNotNull()).select(
        "vector_id",
        "dataset",
        "source",
        F.when(F.col("features").isNotNull(), F.size("features")).alias("length"),
        "reason",
    )


def split_vectors(feature_vectors: DataFrame, point_datasets: DataFrame, clean_path: str) -> DataFrame:
    """Write the valid rows unchanged to ``clean_path``; return the quarantine."""
    checked = check_vectors(feature_vectors, point_datasets)
    checked.filter(F.col("reason").isNull()).select(*feature_vectors.columns).write.mode("errorifexists").parquet(clean_path)
    return vector_quarantine(feature_vectors, point_datasets)


def ragged_vectors(feature_vectors: DataFrame, point_datasets: DataFrame) -> DataFrame:
    """Non-null vectors of registered datasets whose length differs from the dimension."""
    joined = feature_vectors.select("vector_id", "dataset", "features").join(
        point_datasets.select("dataset", F.col("dim").alias("expected_dim")), "dataset", "inner"
    )
    return joined.filter(
        F.col("features").isNotNull() & (F.size("features") != F.col("expected_dim"))
    ).select("vector_id", "dataset", F.size("features").alias("dim"), "expected_dim")


# -- saved models -------------------------------------------------------------

def usable_centroid(centroid: Column, dim: Column) -> Column:
    return F.coalesce(centroid.isNotNull() & (F.size(centroid) == dim) & all_finite(centroid), F.lit(False))


def model_rows(centroid_sets: DataFrame, point_datasets: DataFrame) -> DataFrame:
    """Distinct saved centroid rows with the dataset's ``dim`` and a ``usable`` flag."""
    distinct = centroid_sets.dropDuplicates(["model_id", "cluster", "centroid"])
    joined = distinct.join(point_datasets.select("dataset", "dim"), "dataset", "left")
    return joined.withColumn("usable", usable_centroid(F.col("centroid"), F.col("dim")))


def usable_centroids(centroid_sets: DataFrame, point_datasets: DataFrame) -> DataFrame:
    """``(model_id, run_id, dataset, created_at, cluster, centroid)`` of usable rows."""
    return model_rows(centroid_sets, point_datasets).filter("usable").select(
        "model_id", "run_id", "dataset", "created_at", "cluster", "centroid"
    )


def model_order(centroid_sets: DataFrame) -> DataFrame:
    """One row per model with ``recency``: 1 for a dataset's latest model, 2 for the one before."""
    models = centroid_sets.groupBy("model_id").agg(
        F.min("dataset").alias("dataset"), F.min("created_at").alias("created_at")
    )
    w = Window.partitionBy("dataset").orderBy(F.col("created_at").desc(), F.col("model_id").desc())
    return models.withColumn("recency", F.row_number().over(w))


def latest_models(centroid_sets: DataFrame) -> DataFrame:
    """``(dataset, model_id)`` of each dataset's model with the greatest ``created_at``."""
    return model_order(centroid_sets).filter("recency = 1").select("dataset", "model_id")


def model_centroid_lists(usable: DataFrame, keys: list[str]) -> DataFrame:
    """Usable centroids folded into ``centroids ARRAY<STRUCT<cluster, centroid>>`` per key.

    The list is sorted by cluster id.  There is one row per model, so the
    result is as small as the saved models themselves.
    """
    return usable.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("cluster", "centroid"))).alias("centroids")
    )


def model_validation(centroid_sets: DataFrame, point_datasets: DataFrame) -> DataFrame:
    """Per saved model: duplicates, unusable centroids, id gaps, tied centroids, latest flag."""
    base = centroid_sets.groupBy("model_id").agg(
        F.min("dataset").alias("dataset"),
        F.min("created_at").alias("created_at"),
        F.count("*").alias("rows"),
        (F.max("cluster") - F.min("cluster") + 1 - F.count_distinct("cluster")).cast("long").alias("id_gaps"),
    )
    rows = model_rows(centroid_sets, point_datasets)
    distinct_stats = rows.groupBy("model_id").agg(
        F.count("*").alias("_distinct"),
        F.sum(F.when(F.col("usable"), 0).otherwise(1)).cast("long").alias("bad_centroids"),
        F.sum(F.when(F.col("usable"), 1).otherwise(0)).cast("long").alias("clusters"),
    )
    # Ties: usable rows of one model with equal centroids (compared as numbers,
    # so -0.0 equals 0.0) under different cluster ids.  Grouping by the
    # normalised centroid counts each group's pairs without a self-join.
    normalised = F.transform("centroid", lambda x: x + F.lit(0.0))
    tie_groups = (
        rows.filter("usable")
        .groupBy("model_id", normalised.alias("_c"))
        .agg(F.count_distinct("cluster").alias("_n"))
        .groupBy("model_id")
        .agg(F.sum(F.col("_n") * (F.col("_n") - 1) / 2).cast("long").alias("tied_pairs"))
    )
    order = model_order(centroid_sets).select("model_id", (F.col("recency") == 1).alias("is_latest"))
    return (
        base.join(distinct_stats, "model_id", "left")
        .join(tie_groups, "model_id", "left")
        .join(order, "model_id", "left")
        .select(
            "model_id",
            "dataset",
            "created_at",
            "rows",
            (F.col("rows") - F.col("_distinct")).alias("duplicate_rows"),
            "bad_centroids",
            "clusters",
            "id_gaps",
            F.coalesce("tied_pairs", F.lit(0)).cast("long").alias("tied_pairs"),
            "is_latest",
        )
    )


# -- clustering requests ------------------------------------------------------

def run_config_validation(run_configs: DataFrame, point_datasets: DataFrame) -> DataFrame:
    """Effective parameters of each request with defaults applied, and the first error."""
    registry = point_datasets.select("dataset", F.lit(True).alias("_known"))
    joined = run_configs.join(registry, "dataset", "left")
    k = F.col("num_clusters")
    max_it = F.coalesce(F.col("max_iterations"), F.lit(DEFAULT_MAX_ITERATIONS))
    tol = F.coalesce(F.col("tolerance"), F.lit(DEFAULT_TOLERANCE))
    variant = F.coalesce(F.lower(F.trim(F.col("variant"))), F.lit(DEFAULT_VARIANT))
    error = (
        F.when(F.col("_known").isNull(), F.lit("unknown_dataset"))
        .when(k.isNull(), F.lit("missing_k"))
        .when(k < 1, F.lit("bad_k"))
        .when(max_it < 1, F.lit("bad_max_iterations"))
        .when(tol < 0, F.lit("bad_tolerance"))
        .when(~variant.isin(*VARIANTS), F.lit("bad_variant"))
        .when(F.col("output_path").isNull(), F.lit("missing_output"))
    )
    return joined.select(
        "run_id",
        "dataset",
        k.cast("int").alias("k"),
        max_it.cast("int").alias("max_iterations"),
        tol.cast("double").alias("tolerance"),
        variant.alias("variant"),
        error.isNull().alias("valid"),
        error.alias("error"),
    )
