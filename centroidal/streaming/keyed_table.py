"""Tables that grow by merges which rewrite only a small part of them."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


class KeyedTable:
    """Rows in hash buckets of one column, with a list of the folder that holds each bucket's current rows.

    A merge reads and rewrites the buckets of its changes alone, then adds a new
    list.  Until that is written, readers see the table as it was; a merge whose
    number is already in the list has been done and is skipped, so a stream can
    replay its last batch.  Older folders stay until the table's owner removes them.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, by: str, buckets: int = 16):
        self.spark, self.path, self.schema, self.by, self.buckets = spark, path.rstrip("/"), schema, by, buckets
        self.merged, self.folders = -1, {}
        try:
            last = spark.read.parquet(f"{self.path}/versions").orderBy(F.desc("merged")).first()
            self.merged, self.folders = last["merged"], dict(last["folders"])
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":  # a new table has no list yet
                raise

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """The current rows, of all buckets or some."""
        held: dict[str, list[int]] = {}
        for bucket, folder in self.folders.items():
            if buckets is None or bucket in buckets:
                held.setdefault(folder, []).append(bucket)
        parts = [
            self.spark.read.schema(f"{self.schema}, bucket INT").parquet(folder).filter(F.col("bucket").isin(own)).drop("bucket")
            for folder, own in held.items()
        ]
        return reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame([], self.schema)

    def bucket(self) -> Column:
        """The bucket of a row."""
        return F.pmod(F.xxhash64(self.by), F.lit(self.buckets)).cast("int")

    def merge(
        self, number: int, changes: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame], touched: list[int] | None = None
    ) -> list[int]:
        """Replace the touched buckets by ``combine(their rows, changes)``; the buckets rewritten.

        Merges are numbered in ascending order.  ``changes`` is read once more to
        find its buckets, unless ``touched`` names them.
        """
        if number <= self.merged:
            return []
        if touched is None:
            touched = sorted(r[0] for r in changes.select(self.bucket()).distinct().collect())
        if touched:
            folder = f"{self.path}/merge-{number:06d}-{uuid.uuid4().hex}"
            rows = combine(self.read(touched), changes).withColumn("bucket", self.bucket())
            rows.repartition(len(touched), "bucket").write.partitionBy("bucket").parquet(folder)
            self.folders |= dict.fromkeys(touched, folder)
        folders = F.create_map(*[F.lit(x) for entry in self.folders.items() for x in entry]).cast("map<int,string>")
        listed = self.spark.range(number, number + 1, 1, 1).select(F.col("id").alias("merged"), folders.alias("folders"))
        listed.write.mode("append").parquet(f"{self.path}/versions")
        self.merged = number
        return touched


class LayeredTable:
    """Rows in layers, one row per key in each, for tables that take in many merges.

    A merge folds its changes with the newest layers that stand for as many merges
    as it has gathered so far, as a binary counter carries, and writes one layer in
    their place.  So a row is rewritten at most log2(merges) times, however many rows
    the table holds.  Reading folds the few layers left to one row per key, which
    shows every merge's updates at once.  ``fold`` makes one row per key of any rows
    of the table.

    Readers see a merge once its list of layers is written; a merge whose number is
    already there is skipped.  Older folders stay until the table's owner removes them.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, fold: Callable[[DataFrame], DataFrame]):
        self.spark, self.path, self.schema, self.fold = spark, path.rstrip("/"), schema, fold
        self.merged, self.layers = -1, []
        try:
            last = spark.read.parquet(f"{self.path}/versions").orderBy(F.desc("merged")).first()
            self.merged, self.layers = last["merged"], [(x["carries"], x["folder"]) for x in last["layers"]]
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":  # a new table has no list yet
                raise

    def read(self) -> DataFrame:
        """The current rows, one per key."""
        if not self.layers:
            return self.spark.createDataFrame([], self.schema)
        return self.fold(self._rows(self.layers))

    def _rows(self, layers: list[tuple[int, str]]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*[folder for _, folder in layers])

    def merge(self, number: int, changes: DataFrame) -> None:
        """Update the rows whose keys are in ``changes`` and insert the others.  Merges are numbered in ascending order."""
        if number <= self.merged:
            return
        kept, carries = list(self.layers), 0
        while kept and kept[-1][0] == carries:
            kept.pop()
            carries += 1
        taken = self.layers[len(kept):]
        folder = f"{self.path}/merge-{number:06d}-{uuid.uuid4().hex}"
        self.fold(self._rows(taken).unionByName(changes) if taken else changes).write.parquet(folder)
        layers = [*kept, (carries, folder)]
        listed = F.array(*[F.struct(F.lit(n).alias("carries"), F.lit(f).alias("folder")) for n, f in layers])
        version = self.spark.range(number, number + 1, 1, 1).select(F.col("id").alias("merged"), listed.alias("layers"))
        version.write.mode("append").parquet(f"{self.path}/versions")
        self.merged, self.layers = number, layers
