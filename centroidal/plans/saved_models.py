"""Reports over all saved models of a dataset: labels of their time, lineage of clusters, and scores."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centroidal.functions.vectors import nearest_centroid, vec_squared_distance
from centroidal.operators.joins import join_models
from centroidal.operators.validation import check_vectors, model_centroid_lists, usable_centroids, valid_vectors
from centroidal.sources.tables import read_table


def model_timelines(usable: DataFrame) -> DataFrame:
    """``(dataset, models)``: each dataset's models with a usable centroid, in ``created_at`` order."""
    lists = model_centroid_lists(usable, ["dataset", "created_at", "model_id"])
    return lists.groupBy("dataset").agg(
        F.array_sort(F.collect_list(F.struct("created_at", "model_id", "centroids"))).alias("models")
    )


def label_as_of(feature_vectors: DataFrame, point_datasets: DataFrame, centroid_sets: DataFrame) -> DataFrame:
    """Each valid vector with its nearest cluster in the model that was in force when it was observed.

    That is the dataset's newest model created at or before ``observed_at``.  A
    vector meets its dataset's timeline once and looks its time up there, so it is
    never repeated for each model.  ``model_id``, ``cluster`` and ``distance`` are
    null if no model was in force, or if ``observed_at`` is null.
    """
    usable = usable_centroids(centroid_sets, point_datasets)
    columns = ["vector_id", "dataset", "observed_at", "features"]
    vectors = check_vectors(feature_vectors.select(*columns), point_datasets).filter("reason IS NULL").select(*columns)
    in_force = F.filter("models", lambda m: m["created_at"] <= F.col("observed_at"))
    found = join_models(vectors, model_timelines(usable), ["dataset"], usable, "left").withColumn(
        "model", F.try_element_at(in_force, F.lit(-1))
    )
    near = nearest_centroid("features", F.col("model.centroids"))
    return found.select("vector_id", "dataset", "observed_at", "model.model_id", near.alias("near")).select(
        "vector_id", "dataset", "observed_at", "model_id", "near.cluster", F.sqrt("near.d2").alias("distance")
    )


def label_as_of_query(spark: SparkSession, root: str) -> DataFrame:
    """Labels of all valid vectors by the models of their time."""
    return label_as_of(*(read_table(spark, root, n) for n in ("feature_vectors", "point_datasets", "centroid_sets")))


def match_clusters(old: np.ndarray, new: np.ndarray) -> list[tuple[int, int, float]]:
    """Pair rows of ``old`` and ``new`` one to one, the closest pair first; ties go to the first old, then the first new row."""
    apart = np.sqrt(((old[:, None] - new[None]) ** 2).sum(axis=2))
    pairs, used_old, used_new = [], set(), set()
    for flat in np.argsort(apart, axis=None, kind="stable").tolist():
        a, b = divmod(flat, len(new))
        if a not in used_old and b not in used_new:
            pairs.append((a, b, float(apart[a, b])))
            used_old.add(a)
            used_new.add(b)
            if len(pairs) == min(len(old), len(new)):
                break
    return pairs


def cluster_lineage(centroid_sets: DataFrame, point_datasets: DataFrame) -> DataFrame:
    """Ids that clusters keep from one saved model of a dataset to the next, although each fit numbers them anew.

    The clusters of the first model keep their own ids.  Each later model is matched
    with the one before, closest centroids first; a matched cluster takes over the
    old ``stable_id`` and others get new ones.  ``distance`` is how far the centroid
    moved, null for new clusters.  A task holds the saved models of one dataset.
    """
    result = "dataset string, model_id long, cluster int, stable_id int, distance double"

    def follow(table: pa.Table) -> pa.Table:
        rows = sorted(table.to_pylist(), key=lambda r: (r["created_at"], r["model_id"], r["cluster"]))
        models: dict[int, list[dict]] = {}
        for row in rows:
            models.setdefault(row["model_id"], []).append(row)
        before, greatest = [], None
        for own in models.values():
            for row in own:
                row["stable_id"] = row["distance"] = None
            if before:
                centroids = [np.array([r["centroid"] for r in side]) for side in (before, own)]
                for a, b, distance in match_clusters(*centroids):
                    own[b] |= {"stable_id": before[a]["stable_id"], "distance": distance}
            for row in own:
                if row["stable_id"] is None:
                    row["stable_id"] = greatest + 1 if before else row["cluster"]
                greatest = row["stable_id"] if greatest is None else max(greatest, row["stable_id"])
            before = sorted(own, key=lambda r: r["stable_id"])
        kinds = [("dataset", pa.string()), ("model_id", pa.int64()), ("cluster", pa.int32()), ("stable_id", pa.int32()), ("distance", pa.float64())]
        return pa.table({name: pa.array([r[name] for r in rows], kind) for name, kind in kinds})

    usable = usable_centroids(centroid_sets, point_datasets).select("dataset", "created_at", "model_id", "cluster", "centroid")
    return usable.groupBy("dataset").applyInArrow(follow, result)


def cluster_lineage_query(spark: SparkSession, root: str) -> DataFrame:
    """Lineage of the clusters of all saved models."""
    return cluster_lineage(read_table(spark, root, "centroid_sets"), read_table(spark, root, "point_datasets"))


def model_scorecard(centroid_sets: DataFrame, point_datasets: DataFrame, feature_vectors: DataFrame) -> DataFrame:
    """Loss and simplified silhouette of every saved model on its dataset's current vectors, and the best per dataset.

    The silhouette of a vector is ``(b - a) / b`` for its distances ``a`` and ``b`` to
    the nearest and second nearest centroid.  One scan scores all models.
    """
    usable = usable_centroids(centroid_sets, point_datasets)
    vectors = valid_vectors(feature_vectors, point_datasets)
    scored = join_models(vectors, model_timelines(usable), ["dataset"], usable).select("dataset", "point", F.explode("models").alias("m"))
    apart = F.array_sort(F.transform("m.centroids", lambda c: vec_squared_distance(F.col("point"), c["centroid"])))
    scored = scored.select(
        "dataset", "m.model_id", "m.created_at", F.size("m.centroids").alias("clusters"), apart.alias("apart")
    ).withColumn("a", F.col("apart")[0]).withColumn("b", F.try_element_at("apart", F.lit(2)))
    silhouette = F.when(F.col("b") == 0, 0.0).otherwise((F.sqrt("b") - F.sqrt("a")) / F.sqrt("b"))
    models = scored.groupBy("model_id", "dataset", "created_at", "clusters").agg(
        F.count("*").alias("num_points"), F.sum("a").alias("loss"), F.avg(silhouette).alias("silhouette")
    )
    order = Window.partitionBy("dataset").orderBy(F.col("silhouette").desc_nulls_last(), F.col("created_at").desc())
    return models.withColumn("best", F.row_number().over(order) == 1).drop("created_at").select(
        "model_id", "dataset", "clusters", "num_points", "loss", "silhouette", "best"
    )


def model_scorecard_query(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all saved models on the current vectors."""
    return model_scorecard(*(read_table(spark, root, n) for n in ("centroid_sets", "point_datasets", "feature_vectors")))
