"""Nearest-centroid labelling one partition at a time with an Arrow kernel.

The column-expression labeller (:func:`centroidal.functions.vectors.nearest_centroid`)
joins each row with its model's centroid list.  This operator gives the same
labels from a different plan: centroids travel to the tasks as NumPy matrices,
and each Arrow batch is labelled with vectorised distance computations.  It suits
large k * d, where per-row array expressions get expensive.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centroidal.operators.joins import MAX_BROADCAST_MODEL_BYTES, model_bytes
from centroidal.session import new_work_dir

LABEL = ["model_id", "cluster", "squared_distance"]


def collect_models(centroids: DataFrame, group_col: str) -> dict[Any, list[tuple[int, int, np.ndarray]]]:
    """``{group: [(model_id, cluster, centroid), ...]}`` by ascending cluster, from one block of centroid rows."""
    models: dict[Any, list] = {}
    for r in centroids.select(group_col, "model_id", "cluster", "centroid").collect():
        models.setdefault(r[group_col], []).append((r["model_id"], r["cluster"], np.array(r["centroid"], dtype=float)))
    return {group: sorted(rows, key=lambda row: row[1]) for group, rows in models.items()}


def assign_by_partition(
    points: DataFrame, centroids: DataFrame, *, group_col: str, vector_col: str, keep: list[str],
    block_bytes: int = MAX_BROADCAST_MODEL_BYTES,
) -> DataFrame:
    """Label every point with its group's nearest centroid, one partition at a time.

    Returns ``keep`` columns plus ``model_id BIGINT, cluster INT,
    squared_distance DOUBLE``.  Points whose group has no model drop out.
    Ties go to the lowest cluster id.

    The centroids are dealt by hash into blocks of about ``block_bytes``, and each
    block is broadcast for one pass over the points that carries the nearest
    centroid so far.  Models of any size are thus labelled alike, and the driver
    and the tasks hold one block at a time; points are written between passes.
    """
    spark = points.sparkSession
    blocks = max(1, math.ceil(model_bytes(centroids) / block_bytes))
    number = F.pmod(F.xxhash64(group_col, "model_id", "cluster"), F.lit(blocks))
    carried = list(dict.fromkeys([*keep, group_col, vector_col]))
    found = points.select(
        *carried, *[F.lit(None).cast(t).alias(c) for c, t in zip(LABEL, ("long", "int", "double"), strict=True)]
    )
    for block in range(blocks):
        models = spark.sparkContext.broadcast(collect_models(centroids.filter(number == block), group_col))
        last = block == blocks - 1
        out = found.select(*(keep if last else carried), *LABEL)
        found = found.mapInArrow(_nearer(models, group_col, vector_col, out.columns), out.schema)
        if not last:
            path = new_work_dir(spark, "nearest-so-far") + "/rows"
            found.write.parquet(path)
            models.unpersist()
            found = spark.read.schema(out.schema).parquet(path)
    return found.filter(F.col("cluster").isNotNull())


def _nearer(models_bc, group_col: str, vector_col: str, columns: list[str]):
    """A kernel that replaces a row's label wherever a centroid of the broadcast block lies nearer."""

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labelled = batch["cluster"].is_valid().to_numpy(zero_copy_only=False)
            model_id, cluster = (batch[c].fill_null(0).to_numpy().copy() for c in ("model_id", "cluster"))
            best = batch["squared_distance"].fill_null(float("inf")).to_numpy().copy()
            groups = batch[group_col].dictionary_encode()
            codes = groups.indices.fill_null(-1).to_numpy()
            for code, group in enumerate(groups.dictionary.to_pylist()):
                own = models_bc.value.get(group)
                if not own:
                    continue
                rows = np.flatnonzero(codes == code)
                x = batch[vector_col].take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
                for number, label, centroid in own:
                    apart = x - centroid
                    distance = np.einsum("ij,ij->i", apart, apart)
                    tie = (distance == best[rows]) & (label < cluster[rows])
                    nearer = (distance < best[rows]) | tie | ~labelled[rows]
                    changed = rows[nearer]
                    best[changed], model_id[changed], cluster[changed] = distance[nearer], number, label
                    labelled[changed] = True
            labels = {
                name: pa.array(values, mask=~labelled)
                for name, values in zip(LABEL, (model_id, cluster, best), strict=True)
            }
            yield pa.RecordBatch.from_arrays([labels[c] if c in labels else batch[c] for c in columns], names=columns)

    return kernel
