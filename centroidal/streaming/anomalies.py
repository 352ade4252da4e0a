"""Landing lines that lie unusually far from their cluster's centroid, reported as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.functions.vectors import nearest_centroid
from centroidal.operators.validation import valid_vectors
from centroidal.plans.reports import assign_latest
from centroidal.session import new_work_dir
from centroidal.sources import text
from centroidal.sources.tables import read_table
from centroidal.streaming.ingest import latest_models_for_join, line_stream, table_glob

ANOMALIES = "line_id BIGINT, dataset STRING, model_id BIGINT, cluster INT, distance DOUBLE, limit_distance DOUBLE"


def distance_limits(
    feature_vectors: DataFrame, point_datasets: DataFrame, centroid_sets: DataFrame, deviations: float = 3.0
) -> DataFrame:
    """``dataset, model_id, cluster, limit_distance``: mean distance of a cluster's vectors plus ``deviations`` standard deviations.

    Clusters of the latest models without any valid vector have no row.
    """
    labelled = assign_latest(valid_vectors(feature_vectors, point_datasets), centroid_sets, point_datasets)
    limit = F.avg("distance") + deviations * F.stddev_pop("distance")
    return labelled.groupBy("dataset", "model_id", "cluster").agg(limit.alias("limit_distance"))


def stream_anomalies(
    lines: DataFrame, point_datasets: DataFrame, centroid_sets: DataFrame, limits: DataFrame, output: str, checkpoint: str
) -> None:
    """Append every valid line farther from its centroid than its cluster's limit to ``output``, each ``line_id`` once.

    ``limits`` is a written table from :func:`distance_limits`, so that no batch
    works it out again.  Lines of clusters without a limit all appear, with a
    null ``limit_distance``.  A repeated delivery has the same text and thus the
    same distance, so only the ids of anomalies are kept as state.  After a stop,
    the same checkpoint goes on where the last batch ended.
    """
    checked = text.validate_lines(
        lines.select("line_id", "dataset", "file_path", "line_no", "value"), point_datasets.select("dataset", "dim")
    )
    near = nearest_centroid("point", "centroids")
    labelled = text.parse_valid_lines(checked).join(latest_models_for_join(centroid_sets, point_datasets), "dataset").select(
        "line_id", "dataset", "model_id", near["cluster"].alias("cluster"), F.sqrt(near["d2"]).alias("distance")
    )
    judged = labelled.join(limits, ["dataset", "model_id", "cluster"], "left")
    far = judged.filter(F.col("limit_distance").isNull() | (F.col("distance") > F.col("limit_distance")))
    writer = far.dropDuplicates(["line_id"]).select("line_id", "dataset", "model_id", "cluster", "distance", "limit_distance").writeStream
    writer = writer.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()


def stream_anomalies_query(spark: SparkSession, root: str) -> DataFrame:
    """Unusually distant lines after the whole line feed has streamed, judged by the typed vectors' distances."""
    vectors, datasets, models = (read_table(spark, root, n) for n in ("feature_vectors", "point_datasets", "centroid_sets"))
    work = new_work_dir(spark, "anomalies")
    distance_limits(vectors, datasets, models).write.parquet(f"{work}/limits")
    stream_anomalies(
        line_stream(spark, table_glob(root, "point_lines")), datasets, models,
        spark.read.parquet(f"{work}/limits"), f"{work}/anomalies", f"{work}/_checkpoint",
    )
    return spark.read.schema(ANOMALIES).parquet(f"{work}/anomalies")
