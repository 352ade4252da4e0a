"""Joining points to the centroid lists of their models.

Saved and fitted models are small next to the points, but Spark cannot bound
the size of a per-model ``collect_list`` from plan statistics alone and
would otherwise shuffle every point by its dataset - sending a hot dataset
to one task.  The model lists are therefore broadcast, but only after their
size is measured on the (small) centroid rows: the number of rows and the
widest centroid bound the bytes shipped.  Above the limit the join falls
back to a shuffle join, where adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest model-list payload broadcast to every task.
MAX_BROADCAST_MODEL_BYTES = 64 * 1024 * 1024
# Per-row overhead added to the coordinates when estimating the payload.
ROW_OVERHEAD_BYTES = 64


def model_bytes(centroid_rows: DataFrame, centroid_col: str = "centroid") -> int:
    """Upper estimate of the bytes of the centroid rows (count times widest centroid)."""
    stats = centroid_rows.agg(F.count("*").alias("n"), F.max(F.size(centroid_col)).alias("d")).first()
    n, d = stats["n"] or 0, stats["d"] or 0
    return int(n * (max(d, 0) * 8 + ROW_OVERHEAD_BYTES))


def join_models(points: DataFrame, lists: DataFrame, on: list[str], centroid_rows: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``points`` to per-model ``lists`` on ``on``, broadcasting the lists when provably small."""
    if model_bytes(centroid_rows) <= MAX_BROADCAST_MODEL_BYTES:
        return points.join(F.broadcast(lists), on, how)
    return points.join(lists, on, how)
