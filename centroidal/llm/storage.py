"""Intermediate tables of the text operators, kept in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from centroidal.session import new_work_dir

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def save(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and return the written table.

    Later steps start from files that every executor can read, so a lost
    executor costs its running tasks only.  The write's shuffle files go as
    soon as it has ended.
    """
    spark = df.sparkSession
    path = f"{new_work_dir(spark, purpose)}/rows"
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
