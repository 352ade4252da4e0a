"""Point feeds as text: scanning lines, the parse rule, and text sinks.

A point line is ``x1,...,xd``: fields split at every comma, with empty fields
at the end dropped (so a trailing comma changes nothing and a line of only
commas has no fields).  Each field, stripped of leading and trailing
characters at or below U+0020 (spaces, tabs, carriage returns), must be a
finite decimal numeral: optional sign, digits with at most one point and at
least one digit, optional exponent.  ``NaN``, ``Infinity``, no-break spaces,
byte-order marks and full-width digits are rejected.

All rules are column expressions, so parsing runs inside whole-stage code
generation and scales with the scan.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from centroidal.functions.formatting import labelled_line, vec_to_csv

# A finite decimal numeral (ASCII digits only).  \z is the very end; $ would also match before a final line end.
NUMERAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# Leading or trailing characters at or below U+0020.
EDGE_CONTROL_PATTERN = r"^[\x00-\x20]+|[\x00-\x20]+\z"



def strip_controls(c: Column) -> Column:
    """Remove leading and trailing characters at or below U+0020."""
    return F.regexp_replace(c, EDGE_CONTROL_PATTERN, "")


def split_fields(value: Column) -> Column:
    """Comma-separated fields with empty fields at the end dropped."""
    trimmed = F.regexp_replace(value, r",+\z", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, ",", -1))


def is_numeral(field: Column) -> Column:
    """True when a stripped field is a numeral whose double value is finite."""
    stripped = strip_controls(field)
    number = stripped.try_cast("double")
    return (
        stripped.rlike(NUMERAL_PATTERN)
        & number.isNotNull()
        & (F.abs(number) < F.lit(float("inf")))
    )


def parse_fields(fields: Column) -> Column:
    """Fields as ``ARRAY<DOUBLE>``, each the double nearest to its decimal value."""
    return F.transform(fields, lambda f: strip_controls(f).try_cast("double"))


def has_bad_field(fields: Column) -> Column:
    """True when some field is not a finite decimal numeral.

    Each field is stripped once and cast once; one that does not parse is bad too.
    """
    stripped = F.transform(fields, strip_controls)
    return F.exists(
        stripped,
        lambda f: ~(
            f.rlike(NUMERAL_PATTERN) & F.coalesce(F.abs(f.try_cast("double")) < F.lit(float("inf")), F.lit(False))
        ),
    )


def line_check(value: Column, dim: Column, known: Column) -> dict[str, Column]:
    """Field count, first failing reason and validity of a raw line.

    ``known`` is true when the line's dataset is registered and ``dim`` its
    dimension.  Reasons, first that applies: ``unknown_dataset``, ``blank``,
    ``not_a_number``, ``wrong_dim``; null for a valid line.
    """
    fields = split_fields(value)
    n_fields = F.size(fields)
    reason = (
        F.when(~known, F.lit("unknown_dataset"))
        .when(strip_controls(value) == "", F.lit("blank"))
        .when(has_bad_field(fields), F.lit("not_a_number"))
        .when(n_fields != dim, F.lit("wrong_dim"))
    )
    return {"fields": n_fields, "reason": reason, "valid": reason.isNull()}


# -- line tables --------------------------------------------------------------

# Deliveries of one file position always carry the same line id, dataset and
# text, so these columns travel in the grouping key: the de-duplication is a
# hash aggregate with map-side combining (no string aggregation buffers,
# which would force a sort-based aggregate).
POSITION_COLUMNS = ["file_path", "line_no", "line_id", "dataset", "value"]


def distinct_lines(point_lines: DataFrame) -> DataFrame:
    """One row per file position ``(file_path, line_no)``; repeated deliveries share text.

    Copies are folded map-side; the shuffle is keyed by the position, which
    stays evenly spread even when one feed or one file is hot.
    """
    return point_lines.select(*POSITION_COLUMNS).distinct()


def scan_lines(point_lines: DataFrame) -> DataFrame:
    """Distinct file positions with their text and delivery history.

    Two hash aggregates: distinct deliveries ``(position, landed_at)`` first,
    so identical stored copies count once, then one row per position.
    """
    deliveries = point_lines.select(*POSITION_COLUMNS, "landed_at").distinct()
    return (
        deliveries.groupBy(*POSITION_COLUMNS)
        .agg(F.min("landed_at").alias("first_landed_at"), F.count("*").alias("deliveries"))
        .select("line_id", "dataset", "file_path", "line_no", "value", "first_landed_at", "deliveries")
    )


def validate_lines(lines: DataFrame, point_datasets: DataFrame) -> DataFrame:
    """Attach ``fields``, ``valid`` and ``reason`` (and ``dim``) to distinct lines.

    The reason is computed in its own projection and ``valid`` derived from
    it, so the per-field checks run once per line.
    """
    registry = point_datasets.select("dataset", F.col("dim").alias("_dim"), F.lit(True).alias("_known"))
    joined = lines.join(registry, "dataset", "left")
    check = line_check(F.col("value"), F.col("_dim"), F.coalesce(F.col("_known"), F.lit(False)))
    reasoned = joined.select(
        *lines.columns,
        F.col("_dim").alias("dim"),
        check["fields"].alias("fields"),
        check["reason"].alias("reason"),
    )
    return reasoned.select(*lines.columns, "dim", "fields", F.col("reason").isNull().alias("valid"), "reason")


def point_line_validation(point_lines: DataFrame, point_datasets: DataFrame) -> DataFrame:
    """Every distinct raw line with its field count, validity and first failing reason."""
    checked = validate_lines(distinct_lines(point_lines), point_datasets)
    return checked.select("line_id", "dataset", "file_path", "line_no", "fields", "valid", "reason")


def parse_valid_lines(checked: DataFrame) -> DataFrame:
    """Valid rows of :func:`validate_lines` with ``point ARRAY<DOUBLE>``."""
    return checked.filter("valid").withColumn("point", parse_fields(split_fields(F.col("value"))))


def read_points(point_lines: DataFrame, point_datasets: DataFrame) -> DataFrame:
    """Typed vector table of the valid distinct lines; invalid lines are left out."""
    checked = validate_lines(distinct_lines(point_lines), point_datasets)
    return parse_valid_lines(checked).select("line_id", "dataset", "file_path", "line_no", "point")


def quarantine_lines(checked: DataFrame) -> DataFrame:
    """Invalid rows of :func:`validate_lines`, each with its reason."""
    return checked.filter(~F.col("valid")).select(
        "line_id", "dataset", "file_path", "line_no", "value", "reason"
    )


def read_points_with_quarantine(
    point_lines: DataFrame, point_datasets: DataFrame, quarantine_path: str
) -> DataFrame:
    """As :func:`read_points`, also writing invalid lines with their reason to ``quarantine_path``."""
    checked = validate_lines(distinct_lines(point_lines), point_datasets)
    quarantine_lines(checked).write.mode("errorifexists").parquet(quarantine_path)
    return parse_valid_lines(checked).select("line_id", "dataset", "file_path", "line_no", "point")


# -- labelled output ----------------------------------------------------------

def parse_labelled(value: Column, dim: Column) -> dict[str, Column]:
    """Split a labelled line ``x1,...,xd,cluster`` into point and label.

    Valid when every field is a numeral, there are exactly ``dim + 1`` fields
    and the last is a whole number in INT range (``2.0`` reads as 2).
    """
    fields = split_fields(value)
    numbers = parse_fields(fields)
    label = F.try_element_at(numbers, F.lit(-1))
    ok = (
        dim.isNotNull()
        & (F.size(fields) == dim + 1)
        & F.forall(fields, lambda f: is_numeral(f))
        & (label >= F.lit(-2147483648.0))
        & (label <= F.lit(2147483647.0))
        & (F.rint(label) == label)
    )
    point = F.slice(numbers, 1, F.greatest(F.size(numbers) - 1, F.lit(0)))
    return {"ok": ok, "point": point, "cluster": label.cast("int")}


def read_clustered(clustered_lines: DataFrame, run_configs: DataFrame, point_datasets: DataFrame) -> DataFrame:
    """Earlier runs' labelled text as ``(line_id, run_id, point, cluster)``; bad lines drop out."""
    run_dims = run_configs.select("run_id", "dataset").join(
        point_datasets.select("dataset", "dim"), "dataset", "inner"
    )
    joined = clustered_lines.select("line_id", "run_id", "value").join(run_dims.select("run_id", "dim"), "run_id", "inner")
    parsed = parse_labelled(F.col("value"), F.col("dim"))
    return joined.filter(F.coalesce(parsed["ok"], F.lit(False))).select(
        "line_id", "run_id", parsed["point"].alias("point"), parsed["cluster"].alias("cluster")
    )


def rejected_per_run(clustered_lines: DataFrame, run_configs: DataFrame, point_datasets: DataFrame) -> DataFrame:
    """Number of labelled lines per run that fail to parse (the reject counter)."""
    run_dims = run_configs.select("run_id", "dataset").join(
        point_datasets.select("dataset", "dim"), "dataset", "left"
    )
    joined = clustered_lines.select("run_id", "value").join(run_dims.select("run_id", "dim"), "run_id", "left")
    parsed = parse_labelled(F.col("value"), F.col("dim"))
    return joined.groupBy("run_id").agg(
        F.sum(F.when(F.coalesce(parsed["ok"], F.lit(False)), 0).otherwise(1)).cast("long").alias("rejected")
    )


# -- text files ---------------------------------------------------------------

def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files under ``path`` as ``(file_path, line_no, value)``, ``line_no`` 1-based.

    Each split is read in file order; line numbers come from counting the
    lines of every split (a small table), a running total over the splits of
    each file, and the position within the split.  Row ids are stable because
    a split is always read by one task in file order, so the lines themselves
    are never shuffled; only the per-split counts are.
    """
    raw = (
        spark.read.text(path)
        .select(
            "value",
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("_row"),
        )
        .withColumn("_part", F.spark_partition_id())
    )
    counts = raw.groupBy("file_path", "block_start").agg(
        F.count("*").alias("_n"), F.min("_row").alias("_first_row")
    )
    w = Window.partitionBy("file_path").orderBy("block_start")
    offsets = counts.withColumn(
        "_before", F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    joined = raw.join(offsets.select("file_path", "block_start", "_before", "_first_row"), ["file_path", "block_start"])
    return joined.select(
        "file_path",
        (F.col("_before") + F.col("_row") - F.col("_first_row") + 1).alias("line_no"),
        "value",
    )


def write_text(lines: DataFrame, path: str, column: str = "value") -> None:
    """Write one string column as headerless text files into a new folder.

    The folder must not exist yet: existing data is never replaced.
    """
    lines.select(F.col(column).alias("value")).write.mode("errorifexists").text(path)


def replace_folder(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Let the folder ``path`` hold what ``write`` puts into a new folder, in place of what it held.

    Everything is written before anything moves, so a run that fails on the way
    leaves ``path`` as it was.  Nothing is deleted: what stood there moves to a
    subfolder ``_replaced-...``, which Spark's readers skip and its owner may remove.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs
    target, token = hadoop.Path(path), uuid.uuid4().hex
    staged, earlier = hadoop.Path(target, f"_new-{token}"), hadoop.Path(target, f"_replaced-{token}")
    write(str(staged))
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())

    def move(source, into, skip: tuple[str, ...] = ()) -> None:
        for entry in files.listStatus(source):
            if entry.getPath().getName().startswith(skip or "/"):
                continue
            files.mkdirs(into)
            if not files.rename(entry.getPath(), hadoop.Path(into, entry.getPath().getName())):
                raise OSError(f"{entry.getPath()} could not be moved to {into}")

    move(target, earlier, skip=("_new-", "_replaced-"))
    move(staged, target)
    files.delete(staged, False)  # the empty folder made above


def point_text(points: DataFrame, vector_col: str = "point") -> DataFrame:
    """Vectors rendered as text lines ``x1,...,xd``."""
    return points.withColumn("value", vec_to_csv(vector_col))


def clustered_text(points: DataFrame, vector_col: str = "point", cluster_col: str = "cluster") -> DataFrame:
    """Labelled vectors rendered as ``x1,...,xd,cluster``."""
    return points.withColumn("value", labelled_line(vector_col, cluster_col))


def random_points(spark: SparkSession, size: int, dim: int, seed: int = 0, partitions: int | None = None) -> DataFrame:
    """``size`` points of dimension ``dim``, uniform in [0, 10), as ``(id, point)``.

    Coordinate ``j`` of row ``id`` is ``10 * u`` with ``u`` the first 13 hex
    digits of ``md5("seed:id:j")`` over 2^52, so the data does not depend on
    how the range is partitioned and can be reproduced anywhere.
    """
    ids = spark.range(0, size, 1, partitions)
    coords = [
        F.conv(F.substring(F.md5(F.format_string("%d:%d:%d", F.lit(seed), F.col("id"), F.lit(j))), 1, 13), 16, 10)
        .cast("double") / F.lit(float(2 ** 52)) * F.lit(10.0)
        for j in range(dim)
    ]
    return ids.select("id", F.array(*coords).alias("point"))

