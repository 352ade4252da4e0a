"""Seeding: the first k rows of each group become the starting centroids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Slices a group is split into when k is too large for Spark's partial top-k.
SALT_SLICES = 64


def first_k(
    df: DataFrame,
    partition_cols: list[str],
    order_cols: list[Column | str],
    k: int | Column,
    index_col: str = "seed_index",
) -> DataFrame:
    """The first ``k`` rows of each partition in ``order_cols`` order, numbered from 0.

    No sampling and no de-duplication: equal rows are separate seeds.  With a
    literal ``k`` up to Spark's window-group-limit threshold, Spark plans a
    partial top-k before the shuffle (``WindowGroupLimit``), so each task
    forwards at most ``k`` rows per group and a hot group does not funnel its
    rows into one task.  Larger (or per-row) ``k`` goes through salted slices
    first.  Ties in ``order_cols`` are broken arbitrarily; pass a unique order.
    """
    threshold = int(df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", "1000"))
    if not isinstance(k, int) or k > threshold:
        # Beyond the partial-limit threshold, first keep the top k of each
        # (group, salt) slice - the slices spread a hot group over many tasks -
        # then rank the at most SALT_SLICES * k survivors of each group.
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(SALT_SLICES))
        sliced = Window.partitionBy(*partition_cols, "_salt").orderBy(*order_cols)
        limit = F.lit(k) if isinstance(k, int) else k
        df = (
            df.withColumn("_salt", salt)
            .withColumn("_rn", F.row_number().over(sliced))
            .filter(F.col("_rn") <= limit)
            .drop("_rn", "_salt")
        )
    w = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    ranked = df.withColumn("_rn", F.row_number().over(w))
    limit = F.lit(k) if isinstance(k, int) else k
    return ranked.filter(F.col("_rn") <= limit).withColumn(index_col, (F.col("_rn") - 1).cast("int")).drop("_rn")


def seed_centroids(rows: DataFrame, partition_cols: list[str], order_cols: list[Column | str], k: int | Column) -> DataFrame:
    """First ``k`` rows per group as centroids numbered ``cluster`` 0, 1, ... in order."""
    return first_k(rows, partition_cols, order_cols, k, index_col="cluster")
