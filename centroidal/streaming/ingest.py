"""Incremental ingestion and labelling of landing point lines.

Lines land continuously and may be delivered again later (same position and
text, later ``landed_at``) or stored twice.  Four incremental jobs:

* :func:`stream_read_points` - parse lines as they land into a point table,
  each file position once, invalid lines once into a quarantine;
* :func:`label_stream` - label lines as they land against each dataset's
  latest saved model, each line once;
* :func:`stream_cluster_totals` - running number of lines and loss per
  cluster, a stateful streaming aggregate over de-duplicated lines;
* :func:`label_upsert` - a labelled table keyed by file position, merged
  day by day with the new and repeated deliveries.

The append-once jobs write every micro-batch into its own ``batch_id=N``
folder (overwritten if the batch is replayed after a failure) without reading
the lines of earlier batches, so a batch costs the same however long the
history is.  :func:`read_streamed` folds repeated deliveries to one row with the
earliest ``landed_at``, in whatever order they arrived.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from centroidal.functions.vectors import nearest_centroid
from centroidal.operators.joins import MAX_BROADCAST_MODEL_BYTES, model_bytes
from centroidal.operators.validation import model_centroid_lists
from centroidal.plans.reports import latest_usable_centroids
from centroidal.session import new_work_dir
from centroidal.sources import text
from centroidal.sources.tables import read_table
from centroidal.streaming.keyed_table import LayeredTable


def line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the landing files at ``path`` (a folder or a glob) with the point-line schema."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def table_glob(root: str, name: str) -> str:
    """A glob naming exactly one table file, usable as a streaming file source."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def latest_models_for_join(centroid_sets: DataFrame, point_datasets: DataFrame) -> DataFrame:
    """Latest model lists per dataset, marked for broadcast when their measured size allows."""
    rows = latest_usable_centroids(centroid_sets, point_datasets)
    lists = model_centroid_lists(rows, ["dataset", "model_id"])
    return F.broadcast(lists) if model_bytes(rows) <= MAX_BROADCAST_MODEL_BYTES else lists


def read_streamed(spark: SparkSession, path: str, key: list[str]) -> DataFrame:
    """One row per ``key`` of an appended table: values as first written, ``first_landed_at`` the earliest of all."""
    table = spark.read.parquet(path)
    values = [c for c in table.columns if c not in (*key, "first_landed_at", "batch_id")]
    folded = table.groupBy(*key).agg(
        F.min_by(F.struct(*values), "batch_id").alias("_written"), F.min("first_landed_at").alias("first_landed_at")
    )
    return folded.select(*[F.col(f"_written.{c}") if c in values else c for c in table.columns if c != "batch_id"])


def _fold_batch(batch: DataFrame) -> DataFrame:
    """One row per line of a micro-batch with its earliest delivery in the batch."""
    return batch.groupBy(*text.POSITION_COLUMNS).agg(F.min("landed_at").alias("first_landed_at"))


def _run(stream_writer, checkpoint: str, once: bool = True) -> None:
    writer = stream_writer.option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start() if once else writer.start()
    query.awaitTermination()


def stream_read_points(
    lines: DataFrame, point_datasets: DataFrame, output: str, quarantine: str, checkpoint: str
) -> None:
    """Append the valid positions of a line stream to ``output`` and each bad one once to ``quarantine``.

    Read ``output`` with :func:`read_streamed`, keyed by ``file_path, line_no``.
    """
    registry = point_datasets.select("dataset", "dim").cache()

    def process(batch: DataFrame, batch_id: int) -> None:
        # Each batch owns its batch_id folder; overwriting happens only when
        # Spark replays that same batch after a failure.
        spark = batch.sparkSession
        folded = _fold_batch(batch)
        checked = text.validate_lines(folded, registry).cache()
        text.parse_valid_lines(checked).select(
            "line_id", "dataset", "file_path", "line_no", "point", "first_landed_at"
        ).write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")
        bad = text.quarantine_lines(checked)
        if batch_id:  # the first batch has made the folder; only bad lines are looked up, to write each once
            earlier = spark.read.parquet(quarantine).filter(F.col("batch_id") < batch_id)
            bad = bad.join(earlier.select("file_path", "line_no"), ["file_path", "line_no"], "left_anti").select(*bad.columns)
        bad.write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
        checked.unpersist()

    _run(lines.writeStream.foreachBatch(process), checkpoint)


def label_stream(
    lines: DataFrame, point_datasets: DataFrame, centroid_sets: DataFrame, output: str, checkpoint: str
) -> None:
    """Append the valid lines, labelled against their dataset's latest model, to ``output``.

    Read ``output`` with :func:`read_streamed`, keyed by ``line_id``.
    """
    registry = point_datasets.select("dataset", "dim").cache()
    models = latest_models_for_join(centroid_sets, point_datasets).cache()

    def process(batch: DataFrame, batch_id: int) -> None:
        # Each batch owns its batch_id folder; overwriting happens only when
        # Spark replays that same batch after a failure.
        folded = _fold_batch(batch)
        points = text.parse_valid_lines(text.validate_lines(folded, registry))
        labelled = points.join(models, "dataset", "inner").select(
            "line_id", "dataset", "model_id",
            nearest_centroid("point", "centroids")["cluster"].alias("cluster"),
            "first_landed_at",
        )
        labelled.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    _run(lines.writeStream.foreachBatch(process), checkpoint)


def stream_cluster_totals(
    lines: DataFrame, point_datasets: DataFrame, centroid_sets: DataFrame, output: str, checkpoint: str
) -> None:
    """Running lines, loss and distance sum per (dataset, cluster) of the latest models.

    A stateful streaming plan: de-duplicate by ``line_id`` (state store),
    validate and parse, label by a stream-static join with the model lists,
    and aggregate.  Each batch writes the complete totals table - one row per
    cluster - as a new version, and the checkpoint makes the counts
    exactly-once across restarts.
    """
    registry = point_datasets.select("dataset", "dim")
    models = latest_models_for_join(centroid_sets, point_datasets)
    distinct = lines.dropDuplicates(["line_id"])
    checked = text.validate_lines(distinct.select("line_id", "dataset", "file_path", "line_no", "value"), registry)
    points = text.parse_valid_lines(checked)
    near = nearest_centroid("point", "centroids")
    labelled = points.join(models, "dataset", "inner").select(
        "dataset", "model_id", near["cluster"].alias("cluster"), near["d2"].alias("d2")
    )
    totals = labelled.groupBy("dataset", "model_id", "cluster").agg(
        F.count("*").alias("num_lines"),
        F.sum("d2").alias("loss"),
        F.sum(F.sqrt("d2")).alias("distance_sum"),
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        # The batch's own version folder, rewritten only if the batch is replayed.
        batch.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    _run(totals.writeStream.outputMode("complete").foreachBatch(process), checkpoint)


def latest_totals(spark: SparkSession, output: str) -> DataFrame:
    """The totals table as of the last completed batch."""
    table = spark.read.parquet(output)
    last = table.agg(F.max("batch_id")).first()[0]
    return table.filter(F.col("batch_id") == last).drop("batch_id")


def _read_batches(spark: SparkSession, path: str, key: list[str], schema: str) -> DataFrame:
    try:
        return read_streamed(spark, path, key)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


# -- keyed merge -----------------------------------------------------------------

UPSERT_SCHEMA = (
    "file_path STRING, line_no BIGINT, dataset STRING, model_id BIGINT, cluster INT, "
    "first_landed_at TIMESTAMP, last_landed_at TIMESTAMP, deliveries BIGINT"
)


_LABELLED = ["file_path", "line_no", "dataset", "model_id", "cluster"]


def label_arrivals(arrivals: DataFrame, point_datasets: DataFrame, models: DataFrame, *period: str) -> DataFrame:
    """Valid lines of raw arrivals with their label and deliveries, as rows of the table; one per line and ``period``.

    Identical repeated rows count once.
    """
    arrived = arrivals.select(*text.POSITION_COLUMNS, *period, "landed_at").distinct().groupBy(*text.POSITION_COLUMNS, *period).agg(
        F.min("landed_at").alias("first_landed_at"), F.max("landed_at").alias("last_landed_at"), F.count("*").alias("deliveries")
    )
    points = text.parse_valid_lines(text.validate_lines(arrived, point_datasets.select("dataset", "dim")))
    near = nearest_centroid("point", "centroids")["cluster"].alias("cluster")
    return points.join(models, "dataset", "inner").select(
        "file_path", "line_no", "dataset", "model_id", near, "first_landed_at", "last_landed_at", "deliveries", *period
    )


def fold_labelled(rows: DataFrame) -> DataFrame:
    """One row per line from rows of the table that count different deliveries."""
    return rows.groupBy(*_LABELLED).agg(
        F.min("first_landed_at").alias("first_landed_at"), F.max("last_landed_at").alias("last_landed_at"),
        F.sum("deliveries").alias("deliveries"),
    )


def label_upsert(
    spark: SparkSession,
    point_lines: DataFrame,
    point_datasets: DataFrame,
    centroid_sets: DataFrame,
    table_path: str,
    period: str = "day",
) -> DataFrame:
    """Merge the arrivals of each ``period`` (``day``, ``week``, ``month``) in order; return the final table.

    Lines are labelled once and kept by period.  What a merge costs depends on its
    arrivals, not on the size of the table: see :class:`LayeredTable`.
    """
    models = latest_models_for_join(centroid_sets, point_datasets)
    stamped = point_lines.withColumn("period", F.date_format(F.date_trunc(period, "landed_at"), "yyyyMMdd"))
    by_period = f"{table_path}/arrivals"
    labelled = label_arrivals(stamped, point_datasets, models, "period")
    # Rebalancing splits a period with very many lines over several tasks.
    labelled.hint("rebalance", F.col("period")).write.partitionBy("period").parquet(by_period)
    table = LayeredTable(spark, f"{table_path}/labelled", UPSERT_SCHEMA, fold_labelled)
    arrived = spark.read.schema(f"{UPSERT_SCHEMA}, period STRING").parquet(by_period)
    for number, (own,) in enumerate(arrived.select("period").distinct().orderBy("period").collect()):
        table.merge(number, arrived.filter(F.col("period").eqNullSafe(own)).drop("period"))
    return table.read()


# -- registered queries over the table catalogue ---------------------------------

def _stream_job(spark: SparkSession, root: str, purpose: str, run: Callable[[DataFrame, str], None]) -> str:
    work = new_work_dir(spark, purpose)
    run(line_stream(spark, table_glob(root, "point_lines")), work)
    return work


def stream_read_points_query(spark: SparkSession, root: str) -> DataFrame:
    """Point table after the whole line feed has streamed through ingestion."""
    pds = read_table(spark, root, "point_datasets")
    work = _stream_job(
        spark, root, "stream-points",
        lambda s, w: stream_read_points(s, pds, f"{w}/points", f"{w}/quarantine", f"{w}/_checkpoint"),
    )
    return _read_batches(
        spark, f"{work}/points", ["file_path", "line_no"],
        "line_id BIGINT, dataset STRING, file_path STRING, line_no BIGINT, point ARRAY<DOUBLE>, first_landed_at TIMESTAMP",
    )


def label_stream_query(spark: SparkSession, root: str) -> DataFrame:
    """Labelled lines after the whole line feed has streamed through the labeller."""
    pds, cs = read_table(spark, root, "point_datasets"), read_table(spark, root, "centroid_sets")
    work = _stream_job(
        spark, root, "label-stream",
        lambda s, w: label_stream(s, pds, cs, f"{w}/labelled", f"{w}/_checkpoint"),
    )
    return _read_batches(
        spark, f"{work}/labelled", ["line_id"],
        "line_id BIGINT, dataset STRING, model_id BIGINT, cluster INT, first_landed_at TIMESTAMP",
    )


def _totals(spark: SparkSession, root: str) -> DataFrame:
    pds, cs = read_table(spark, root, "point_datasets"), read_table(spark, root, "centroid_sets")
    work = _stream_job(
        spark, root, "stream-totals",
        lambda s, w: stream_cluster_totals(s, pds, cs, f"{w}/totals", f"{w}/_checkpoint"),
    )
    try:
        return latest_totals(spark, f"{work}/totals")
    except AnalysisException:
        return spark.createDataFrame(
            [], "dataset STRING, model_id BIGINT, cluster INT, num_lines BIGINT, loss DOUBLE, distance_sum DOUBLE"
        )


def stream_cluster_counts_query(spark: SparkSession, root: str) -> DataFrame:
    """Running number of distinct valid lines per cluster of each dataset's latest model."""
    return _totals(spark, root).select("dataset", "model_id", "cluster", "num_lines")


def stream_cluster_loss_query(spark: SparkSession, root: str) -> DataFrame:
    """Running loss and mean distance per cluster of each dataset's latest model."""
    t = _totals(spark, root)
    return t.select(
        "dataset", "model_id", "cluster", "num_lines", "loss",
        (F.col("distance_sum") / F.col("num_lines")).alias("mean_distance"),
    )


def label_upsert_query(spark: SparkSession, root: str) -> DataFrame:
    """Labelled line table after merging every day's arrivals in order."""
    pl, pds, cs = (read_table(spark, root, n) for n in ("point_lines", "point_datasets", "centroid_sets"))
    return label_upsert(spark, pl, pds, cs, new_work_dir(spark, "label-upsert"))
