"""Reports and exports over the landed text lines and typed vectors.

Raw lines arrive with repeats (the same file position delivered again, or
stored twice); every report first folds them to one row per file position
with a map-side combined aggregate keyed by ``(file_path, line_no)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.operators.assign import assign_by_partition as _assign_by_partition
from centroidal.operators.seeding import first_k
from centroidal.operators.validation import latest_models, run_config_validation, usable_centroids, valid_vectors
from centroidal.plans.reports import RUN_CONFIG_VALIDATION_SQL, assign_latest
from centroidal.session import new_work_dir
from centroidal.sources import text
from centroidal.sources.tables import read_table


def _lines(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, root, "point_lines"), read_table(spark, root, "point_datasets")


def scan_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct file position with its text and delivery history."""
    return text.scan_lines(read_table(spark, root, "point_lines"))


def _checked_table(spark: SparkSession, root: str, quarantine_path: str | None, purpose: str) -> DataFrame:
    """Validate the distinct lines once, write them, and write the quarantine from that table.

    The feed is scanned and shuffled once; the quarantine and the caller's
    result both read the written table, which also cuts the lineage.
    """
    pl, pds = _lines(spark, root)
    work = new_work_dir(spark, purpose)
    text.validate_lines(text.distinct_lines(pl), pds).write.mode("errorifexists").parquet(f"{work}/checked")
    checked = spark.read.parquet(f"{work}/checked")
    text.quarantine_lines(checked).write.mode("errorifexists").parquet(quarantine_path or f"{work}/quarantine")
    return checked


def point_line_validation(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Every distinct line checked against the parse rule and its dataset's dimension.

    Invalid lines are also written with their reason to ``quarantine_path``
    (a new folder under the checkpoint root when not given).
    """
    checked = _checked_table(spark, root, quarantine_path, "line-validation")
    return checked.select("line_id", "dataset", "file_path", "line_no", "fields", "valid", "reason")


def read_points(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Typed points of the valid distinct lines; invalid lines go to the quarantine folder."""
    checked = _checked_table(spark, root, quarantine_path, "read-points")
    return text.parse_valid_lines(checked).select("line_id", "dataset", "file_path", "line_no", "point")


def dataset_dimension_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per dataset, how many distinct lines have each field count, against the registered dim."""
    pl, pds = _lines(spark, root)
    positions = pl.select("file_path", "line_no", "dataset", "value").distinct()
    lines = positions.select("dataset", F.size(text.split_fields(F.col("value"))).alias("fields"))
    counts = lines.groupBy("dataset", "fields").agg(F.count("*").alias("lines"))
    joined = counts.join(pds.select("dataset", F.col("dim").alias("expected_dim")), "dataset", "left")
    return joined.select(
        "dataset",
        F.col("fields").cast("int").alias("fields"),
        "lines",
        "expected_dim",
        F.coalesce(F.col("fields") == F.col("expected_dim"), F.lit(False)).alias("matches"),
    )


def file_arrivals(spark: SparkSession, root: str, late_after_hours: int = 24) -> DataFrame:
    """Per landed file: positions delivered, gaps, first and last arrival, late and repeated lines.

    The per-file first arrival is a small table (one row per file) joined back
    to the positions, so no file's positions are ever gathered into one task.
    """
    pl = read_table(spark, root, "point_lines")
    # Each file holds one dataset, so the dataset rides in the grouping keys
    # (hash aggregates only; no string aggregation buffers).
    deliveries = pl.select("file_path", "dataset", "line_no", "landed_at").distinct()
    positions = deliveries.groupBy("file_path", "dataset", "line_no").agg(
        F.min("landed_at").alias("arrival"),
        F.count("*").alias("_deliveries"),
    )
    firsts = pl.groupBy("file_path").agg(F.min("landed_at").alias("_first"))
    joined = positions.join(firsts, "file_path")
    late = F.col("arrival") > F.col("_first") + F.expr(f"INTERVAL {late_after_hours} HOURS")
    per_file = joined.groupBy("file_path", "dataset").agg(
        F.count("*").alias("lines"),
        F.max("line_no").alias("max_line_no"),
        F.min("arrival").alias("first_landed_at"),
        F.max("arrival").alias("complete_at"),
        F.sum(late.cast("long")).alias("late_lines"),
        F.sum((F.col("_deliveries") > 1).cast("long")).alias("redelivered"),
    )
    return per_file.select(
        "file_path",
        "dataset",
        "lines",
        "max_line_no",
        (F.col("max_line_no") - F.col("lines")).alias("missing"),
        "first_landed_at",
        "complete_at",
        "late_lines",
        "redelivered",
    )


def _materialize(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_points(spark: SparkSession, root: str, output_path: str | None = None) -> DataFrame:
    """Valid typed vectors exported as headerless text lines; returns ``(vector_id, value)``.

    The lines take the place of what ``output_path`` holds, once all are written.

    The rendered rows are written once to a staging table next to the text
    output and both the text and the returned frame are read from it.
    """
    fv, pds = read_table(spark, root, "feature_vectors"), read_table(spark, root, "point_datasets")
    out = output_path or new_work_dir(spark, "points-text") + "/text"
    rendered = text.point_text(valid_vectors(fv, pds)).select("vector_id", "value")
    staged = _materialize(rendered, new_work_dir(spark, "points-text") + "/rows")
    text.replace_folder(spark, out, lambda folder: text.write_text(staged, folder))
    return staged


def write_clustered(spark: SparkSession, root: str, output_path: str | None = None) -> DataFrame:
    """Valid vectors labelled against the latest model, exported as ``x1,...,xd,cluster`` lines."""
    fv, pds, cs = (read_table(spark, root, n) for n in ("feature_vectors", "point_datasets", "centroid_sets"))
    out = output_path or new_work_dir(spark, "clustered-text") + "/text"
    labelled = assign_latest(valid_vectors(fv, pds), cs, pds)
    rendered = text.clustered_text(labelled).select("vector_id", "cluster", "value")
    staged = _materialize(rendered, new_work_dir(spark, "clustered-text") + "/rows")
    text.replace_folder(spark, out, lambda folder: text.write_text(staged, folder))
    return staged


def assign_by_partition(spark: SparkSession, root: str) -> DataFrame:
    """Distinct valid raw lines labelled against their dataset's latest model, per partition."""
    pl, pds = _lines(spark, root)
    cs = read_table(spark, root, "centroid_sets")
    points = text.parse_valid_lines(text.validate_lines(text.distinct_lines(pl), pds))
    cents = usable_centroids(cs, pds).join(latest_models(cs), ["dataset", "model_id"], "inner").select(
        "dataset", "model_id", "cluster", "centroid"
    )
    labelled = _assign_by_partition(
        points, cents, group_col="dataset", vector_col="point", keep=["file_path", "line_no", "dataset"]
    )
    return labelled.select("file_path", "line_no", "dataset", "model_id", "cluster")


def seed_centroids(spark: SparkSession, root: str) -> DataFrame:
    """First min(k, n) valid lines of each valid request's dataset in file order, numbered from 0."""
    pl, pds = _lines(spark, root)
    runs = run_config_validation(read_table(spark, root, "run_configs"), pds).filter("valid")
    max_k = runs.agg(F.max("k")).first()[0]
    if not max_k:
        return spark.createDataFrame([], "run_id BIGINT, cluster INT, file_path STRING, line_no BIGINT, point ARRAY<DOUBLE>")
    points = text.parse_valid_lines(text.validate_lines(text.distinct_lines(pl), pds))
    firsts = first_k(points, ["dataset"], ["file_path", "line_no"], int(max_k), "cluster")
    joined = firsts.join(runs.select("run_id", "dataset", "k"), "dataset").filter(F.col("cluster") < F.col("k"))
    return joined.select("run_id", "cluster", "file_path", "line_no", "point")


# DuckDB SQL stating the result of the line reports, over the tables by their names.
SCAN_LINES_SQL = """
SELECT min(line_id) AS line_id, min(dataset) AS dataset, file_path, line_no, min(value) AS value,
       min(landed_at) AS first_landed_at, count(DISTINCT landed_at) AS deliveries
FROM point_lines
GROUP BY file_path, line_no
"""

FILE_ARRIVALS_SQL = """
WITH pos AS (
    SELECT file_path, line_no, min(dataset) AS dataset, min(landed_at) AS arrival,
           count(DISTINCT landed_at) AS n
    FROM point_lines GROUP BY file_path, line_no
), firsts AS (
    SELECT file_path, min(arrival) AS first_at FROM pos GROUP BY file_path
)
SELECT p.file_path, min(p.dataset) AS dataset, count(*) AS lines, max(p.line_no) AS max_line_no,
       max(p.line_no) - count(*) AS missing, min(p.arrival) AS first_landed_at, max(p.arrival) AS complete_at,
       sum(CASE WHEN p.arrival > f.first_at + INTERVAL 24 HOUR THEN 1 ELSE 0 END) AS late_lines,
       sum(CASE WHEN p.n > 1 THEN 1 ELSE 0 END) AS redelivered
FROM pos p JOIN firsts f USING (file_path)
GROUP BY p.file_path
"""

DATASET_DIMENSION_PROFILE_SQL = """
WITH lines AS (
    SELECT file_path, line_no, min(dataset) AS dataset, min(value) AS value
    FROM point_lines GROUP BY file_path, line_no
), counted AS (
    SELECT dataset,
           CASE WHEN regexp_replace(value, ',+$', '') = '' THEN 0
                ELSE len(string_split(regexp_replace(value, ',+$', ''), ',')) END AS fields
    FROM lines
)
SELECT c.dataset, c.fields::INTEGER AS fields, count(*) AS lines, d.dim AS expected_dim,
       coalesce(c.fields = d.dim, false) AS matches
FROM counted c LEFT JOIN point_datasets d USING (dataset)
GROUP BY c.dataset, c.fields, d.dim
"""

_LINE_CHECK_SQL = r"""
WITH lines AS (
    SELECT file_path, line_no, min(line_id) AS line_id, min(dataset) AS dataset, min(value) AS value
    FROM point_lines GROUP BY file_path, line_no
), split AS (
    SELECT l.*, d.dim,
           CASE WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS parts
    FROM lines l LEFT JOIN point_datasets d USING (dataset)
), checked AS (
    SELECT *,
           len(list_filter(parts, lambda f: NOT (
               regexp_full_match(regexp_replace(f, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                                 '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
               AND isfinite(TRY_CAST(regexp_replace(f, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE))
           ))) AS bad_fields
    FROM split
), reasons AS (
    SELECT *,
           CASE WHEN dim IS NULL THEN 'unknown_dataset'
                WHEN regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') = '' THEN 'blank'
                WHEN bad_fields > 0 THEN 'not_a_number'
                WHEN len(parts) <> dim THEN 'wrong_dim'
           END AS reason
    FROM checked
)
"""

POINT_LINE_VALIDATION_SQL = _LINE_CHECK_SQL + """
SELECT line_id, dataset, file_path, line_no, len(parts)::INTEGER AS fields, reason IS NULL AS valid, reason
FROM reasons
"""

READ_POINTS_SQL = _LINE_CHECK_SQL + r"""
SELECT line_id, dataset, file_path, line_no,
       list_transform(parts, lambda f: TRY_CAST(regexp_replace(f, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) AS point
FROM reasons WHERE reason IS NULL
"""


SEED_CENTROIDS_SQL = (
    _LINE_CHECK_SQL
    + r"""
, points AS (
    SELECT dataset, file_path, line_no,
           list_transform(parts, lambda f: TRY_CAST(regexp_replace(f, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE)) AS point
    FROM reasons WHERE reason IS NULL
),
runs AS (SELECT run_id, dataset, k FROM ("""
    + RUN_CONFIG_VALIDATION_SQL
    + """) WHERE valid),
ranked AS (
    SELECT r.run_id, r.k, p.file_path, p.line_no, p.point,
           row_number() OVER (PARTITION BY r.run_id ORDER BY p.file_path, p.line_no) - 1 AS cluster
    FROM runs r JOIN points p USING (dataset)
)
SELECT run_id, cluster::INTEGER AS cluster, file_path, line_no, point FROM ranked WHERE cluster < k
"""
)
