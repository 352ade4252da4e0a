"""Arrival state of landed files, kept up to date from the line stream, to release each file once it is complete."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.session import new_work_dir
from centroidal.sources.tables import read_table
from centroidal.streaming.ingest import line_stream, table_glob
from centroidal.streaming.keyed_table import KeyedTable

POSITIONS = "file_path STRING, dataset STRING, line_no BIGINT, first_at TIMESTAMP, last_at TIMESTAMP"
_POSITION = ["file_path", "dataset", "line_no"]


def fold_positions(known: DataFrame, arrived: DataFrame) -> DataFrame:
    """First and last delivery of each position; the same whatever the order and however often a row comes."""
    return known.unionByName(arrived).groupBy(*_POSITION).agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))


def announced_lines(file_manifests: DataFrame) -> DataFrame:
    """``file_path, expected_lines`` of each file's latest manifest."""
    latest = F.max_by("expected_lines", F.struct("sent_at", "manifest_id"))
    return file_manifests.groupBy("file_path").agg(latest.alias("expected_lines"))


def file_states(positions: DataFrame, file_manifests: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per file its positions, gaps, arrival times, and whether every announced line has landed."""
    files = positions.groupBy("file_path").agg(F.min("first_at").alias("first_landed_at"))
    late = F.col("first_at") > F.col("first_landed_at") + F.expr(f"INTERVAL {late_after_hours} HOURS")
    joined = positions.join(files, "file_path").join(announced_lines(file_manifests), "file_path", "left")
    states = joined.groupBy("file_path", "dataset", "first_landed_at", "expected_lines").agg(
        F.count("*").alias("lines"), F.max("line_no").alias("max_line_no"), F.max("first_at").alias("complete_at"),
        F.count_if(late).alias("late_lines"), F.count_if(F.col("last_at") > F.col("first_at")).alias("redelivered"),
        F.count_if(F.col("line_no").between(1, F.col("expected_lines"))).alias("_expected_here"),
    )
    return states.select(
        "file_path", "dataset", "lines", "max_line_no", (F.col("max_line_no") - F.col("lines")).alias("missing"),
        "first_landed_at", "complete_at", "late_lines", "redelivered", "expected_lines",
        F.coalesce(F.col("_expected_here") >= F.col("expected_lines"), F.lit(False)).alias("complete"),
    )


def watch_files(lines: DataFrame, file_manifests: DataFrame, output: str, checkpoint: str, buckets: int = 16) -> None:
    """Keep the positions of all landed files at ``output`` and release each file as soon as it is complete.

    Each batch rewrites the buckets of its files alone.  Files that it completes are
    appended to ``output/released``; :func:`released_files` gives each once, also if
    a batch was replayed after a stop.
    """
    spark = lines.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        table = KeyedTable(spark, f"{output}/positions", POSITIONS, "file_path", buckets)
        arrived = batch.groupBy(*_POSITION).agg(F.min("landed_at").alias("first_at"), F.max("landed_at").alias("last_at")).persist()
        try:
            table.merge(batch_id, arrived, fold_positions)
            own = table.read().join(arrived.select("file_path").distinct(), "file_path", "left_semi")
            done = file_states(own, file_manifests).filter("complete").select("file_path", "complete_at")
            done.withColumn("batch", F.lit(batch_id)).write.mode("append").parquet(f"{output}/released")
        finally:
            arrived.unpersist()

    writer = lines.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()


def released_files(spark: SparkSession, output: str) -> DataFrame:
    """``file_path, batch``: each complete file with the batch that released it."""
    return spark.read.parquet(f"{output}/released").groupBy("file_path").agg(F.min("batch").alias("batch"))


def stream_file_completeness(spark: SparkSession, root: str) -> DataFrame:
    """State of every landed file after the whole line feed has streamed."""
    manifests, work = read_table(spark, root, "file_manifests"), new_work_dir(spark, "file-watch")
    watch_files(line_stream(spark, table_glob(root, "point_lines")), manifests, f"{work}/files", f"{work}/_checkpoint")
    return file_states(KeyedTable(spark, f"{work}/files/positions", POSITIONS, "file_path").read(), manifests)
