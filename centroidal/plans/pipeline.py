"""The file-to-file clustering job: text points in, labelled text out.

Reads every text file under ``input_path`` as ``x1,...,xd`` lines, fails on
any line that does not parse or has another dimension, seeds with the first
``k`` lines in file order (file path, then line number), fits k-means with
the chosen variant, labels every line with its nearest final centroid and
writes ``x1,...,xd,cluster`` lines into the folder ``output_path``, in place of
what it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.plans.kmeans import ModelResult
from centroidal.plans.model import KMeansModel, fit
from centroidal.sources import text


class InvalidInput(ValueError):
    """Raised when an input line does not parse as a point of the common dimension."""


def _write(lines: DataFrame, path: str) -> None:
    text.replace_folder(lines.sparkSession, path, lambda folder: text.write_text(lines, folder))


def kmeans_pipeline(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    num_clusters: int,
    *,
    max_iterations: int = 100,
    tolerance: float = 0.01,
    variant: str = "fixed",
) -> KMeansModel:
    """Cluster the points of the text files under ``input_path``; return the fitted model."""
    lines = text.read_text_lines(spark, input_path)
    fields = text.split_fields(F.col("value"))
    checked = lines.select(
        "file_path",
        "line_no",
        "value",
        F.exists(fields, lambda f: ~text.is_numeral(f)).alias("_bad"),
        F.size(fields).alias("_fields"),
    )
    summary = checked.agg(
        F.sum(F.col("_bad").cast("long")).alias("bad"),
        F.min("_fields").alias("lo"),
        F.max("_fields").alias("hi"),
        F.count("*").alias("n"),
    ).first()
    if summary["n"] and (summary["bad"] or summary["lo"] != summary["hi"] or summary["lo"] == 0):
        raise InvalidInput(
            f"{summary['bad']} unparsable line(s); field counts from {summary['lo']} to {summary['hi']}"
        )
    points = checked.select("file_path", "line_no", text.parse_fields(fields).alias("point"))
    if not summary["n"]:
        _write(spark.createDataFrame([], "value STRING"), output_path)
        return KMeansModel(ModelResult(key="model", group=0, centroids={}, iterations=0), "point")
    model = fit(
        points,
        num_clusters,
        order_by=["file_path", "line_no"],
        variant=variant,
        max_iterations=max_iterations,
        tolerance=tolerance,
    )
    labelled = text.clustered_text(model.transform(points))
    _write(labelled, output_path)
    return model
