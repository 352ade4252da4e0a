"""A single k-means model over one DataFrame: ``fit`` and ``KMeansModel.transform``.

This is the everyday entry point for a user with one vector column; it uses
the same engine as the multi-model jobs.  Seeds are the first ``k`` rows in
``order_by`` order (then by the vector itself), or given centroids.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centroidal.functions.vectors import nearest_centroid
from centroidal.operators.seeding import first_k
from centroidal.plans.kmeans import ModelResult, ModelSpec, fit_models

_GROUP = "_model_group"


@dataclass
class KMeansModel:
    """Fitted centroids with the loss history of the fit."""

    result: ModelResult
    vector_col: str

    @property
    def iterations(self) -> int:
        return self.result.iterations

    def centroid_rows(self) -> list[tuple[int, list[float]]]:
        return [(int(c), [float(v) for v in self.result.centroids[c]]) for c in sorted(self.result.centroids)]

    def centroids(self, spark) -> DataFrame:
        """``(cluster INT, centroid ARRAY<DOUBLE>)``."""
        return spark.createDataFrame(self.centroid_rows(), "cluster INT, centroid ARRAY<DOUBLE>")

    def history(self, spark) -> DataFrame:
        """``(iteration, loss, delta, converged)`` of the converging variant; empty for the fixed one."""
        rows = [(int(t), float(l), float(d), bool(c)) for t, l, d, c in self.result.history]
        return spark.createDataFrame(rows, "iteration INT, loss DOUBLE, delta DOUBLE, converged BOOLEAN")

    def transform(self, df: DataFrame, output_col: str = "cluster") -> DataFrame:
        """Add the nearest centroid's id (ties to the lowest id) as ``output_col``.

        The centroids travel as one literal array in the plan - a projection
        with no join and no shuffle; their size is bounded by the model.
        """
        rows = self.centroid_rows()
        literal = F.array(
            *[
                F.struct(F.lit(c).alias("cluster"), F.array(*[F.lit(v) for v in vec]).cast("array<double>").alias("centroid"))
                for c, vec in rows
            ]
        ).cast("array<struct<cluster: int, centroid: array<double>>>")  # also without any centroid
        return df.withColumn(output_col, nearest_centroid(F.col(self.vector_col), literal)["cluster"])


def fit(
    df: DataFrame,
    k: int,
    *,
    vector_col: str = "point",
    order_by: list[str | Column] | None = None,
    initial_centroids: dict[int, list[float]] | None = None,
    variant: str = "fixed",
    max_iterations: int = 100,
    tolerance: float = 0.01,
) -> KMeansModel:
    """Fit k-means on ``df[vector_col]`` (finite vectors of one length).

    Seeds: ``initial_centroids`` if given, else the first ``k`` rows by
    ``order_by`` and then by the vector (``k`` above the row count gives as
    many clusters as rows).  Raises ``ValueError`` for ``k < 1``,
    ``max_iterations < 1`` or a negative tolerance.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    points = df.select(F.col(vector_col).cast("array<double>").alias("point")).withColumn(_GROUP, F.lit(0))
    if initial_centroids is None:
        order = list(order_by or []) + [F.col("point")[i] for i in range(_dimension(points))]
        source = df.withColumn(_GROUP, F.lit(0)).withColumn("point", F.col(vector_col).cast("array<double>"))
        rows = first_k(source, [_GROUP], order, k).select("seed_index", "point").collect()
        seeds = {int(r["seed_index"]): list(r["point"]) for r in rows}
    else:
        seeds = {int(c): [float(v) for v in p] for c, p in initial_centroids.items()}
    spec = ModelSpec(key="model", group=0, seeds=seeds, variant=variant, max_iterations=max_iterations, tolerance=tolerance)
    results = fit_models(points, [spec], group_col=_GROUP, final_stats=True)
    if not results:
        empty = ModelResult(key="model", group=0, centroids={}, iterations=0)
        return KMeansModel(empty, vector_col)
    return KMeansModel(results[0], vector_col)


def _dimension(points: DataFrame) -> int:
    row = points.select(F.max(F.size("point")).alias("d")).first()
    return int(row["d"] or 0)
