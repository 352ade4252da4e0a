"""The clustering job over landed text lines, driven by a table of requests.

For every valid request (``run_configs`` after defaults and checks) the job
reads its dataset's distinct text lines, fails the run if any line is
invalid, seeds with the first k lines in file order, fits k-means with the
request's variant and parameters, labels every line with its nearest final
centroid, and writes ``x1,...,xd,cluster`` lines into the request's output path, in
place of what it holds.  Subfolders ``_centroids`` and ``_loss_history``, which
readers of the lines skip, hold the model.  All runs are fitted together, so runs
on the same dataset share one scan per step.

Each completed step's centroids (and loss, for the converging variant) are
appended to a step log, so a stopped run can resume from its last committed
step (:func:`kmeans_resume`).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from centroidal.functions.formatting import labelled_line
from centroidal.operators.seeding import first_k
from centroidal.operators.validation import run_config_validation
from centroidal.plans.fits import centroid_frame, label_points
from centroidal.plans.kmeans import ModelResult, ModelSpec, fit_models
from centroidal.session import new_work_dir
from centroidal.sources import text
from centroidal.sources.tables import read_table

STEP_LOG_TYPES = {
    "run_id": pa.int64(), "iteration": pa.int32(), "cluster": pa.int32(), "centroid": pa.list_(pa.float64()),
    "loss": pa.float64(), "committed": pa.bool_(),
}


class StepLog:
    """Append-only table of fitted steps, written by Spark before the next step starts.

    An append shows up as a whole or not at all, so every row that can be read
    is committed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def append(self, steps: list[tuple[Any, int, dict[int, np.ndarray], float | None]]) -> None:
        rows = [
            (int(key), int(iteration), int(c), cents[c].tolist(), None if loss is None else float(loss), True)
            for key, iteration, cents, loss in steps
            for c in sorted(cents)
        ]
        if rows:
            # An Arrow table becomes part of the plan, so saving takes one task and no Python process.
            table = pa.table(dict(zip(STEP_LOG_TYPES, zip(*rows, strict=True), strict=True)), pa.schema(STEP_LOG_TYPES))
            saved = self.spark.createDataFrame(table).withColumn("saved_at", F.current_timestamp())
            saved.coalesce(1).write.mode("append").parquet(self.path)


@dataclass
class JobRun:
    """Outcome of the job for the requested runs."""

    status: DataFrame
    results: list[ModelResult]
    labelled: DataFrame | None
    output_root: str


def request_status(
    point_lines: DataFrame, point_datasets: DataFrame, run_configs: DataFrame, checked: DataFrame | None = None
) -> DataFrame:
    """Per request: validated parameters, distinct line count and the run status.

    ``invalid_config`` when the request fails validation, ``bad_lines`` when
    any distinct line of its dataset is invalid, else ``ok``.  The per-dataset
    line counts are a small aggregate joined to the requests.  ``checked``
    may pass in already validated distinct lines.
    """
    if checked is None:
        checked = text.validate_lines(text.distinct_lines(point_lines), point_datasets)
    per_dataset = checked.groupBy("dataset").agg(
        F.count("*").alias("_lines"), F.sum((~F.col("valid")).cast("long")).alias("_bad")
    )
    runs = run_config_validation(run_configs, point_datasets)
    joined = runs.join(per_dataset, "dataset", "left")
    status = (
        F.when(~F.col("valid"), F.lit("invalid_config"))
        .when(F.coalesce(F.col("_bad"), F.lit(0)) > 0, F.lit("bad_lines"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        "run_id", "dataset", "k", "max_iterations", "tolerance", "variant",
        status.alias("status"),
        F.when(F.col("valid"), F.coalesce(F.col("_lines"), F.lit(0))).cast("long").alias("lines"),
    )


def run_jobs(
    spark: SparkSession,
    point_lines: DataFrame,
    point_datasets: DataFrame,
    run_configs: DataFrame,
    *,
    variants: tuple[str, ...] = ("fixed", "converge"),
    file_order: bool = True,
    output_root: str | None = None,
    step_log: str | None = None,
    write_output: bool = True,
    count_changes: bool = False,
) -> JobRun:
    """Run every ok request of the given variants; optionally write text output and the step log.

    ``count_changes`` adds to the results how many lines changed cluster in each step.

    The distinct lines are validated once and persisted: the run status, the
    seeds, the fit and the final labelling all read that one table.
    """
    checked = text.validate_lines(text.distinct_lines(point_lines), point_datasets).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        return _run_jobs(
            spark, checked, point_datasets, run_configs, variants, file_order, output_root, step_log, write_output, count_changes
        )
    finally:
        checked.unpersist()


def _run_jobs(spark, checked, point_datasets, run_configs, variants, file_order, output_root, step_log, write_output, count_changes):
    status = request_status(None, point_datasets, run_configs, checked=checked)
    runs = [r.asDict() for r in status.filter("status = 'ok'").filter(F.col("variant").isin(*variants)).collect()]
    datasets = sorted({r["dataset"] for r in runs})
    root = output_root or new_work_dir(spark, "kmeans-job")
    if not runs:
        return JobRun(status, [], None, root)

    points = text.parse_valid_lines(checked.filter(F.col("dataset").isin(datasets))).select(
        "dataset", "file_path", "line_no", "point"
    )
    max_k = max(int(r["k"]) for r in runs)
    if file_order:
        order = ["file_path", "line_no"]
    else:
        # Whichever lines the scan yields first, as when seeds are taken on arrival.
        points = points.withColumn("_arrival", F.monotonically_increasing_id())
        order = ["_arrival"]
    wanted: dict[str, int] = {}
    for r in runs:
        wanted[r["dataset"]] = max(int(r["k"]), wanted.get(r["dataset"], 0))
    limits = spark.createDataFrame(list(wanted.items()), "dataset STRING, _k INT")
    firsts = first_k(points, ["dataset"], order, max_k).join(F.broadcast(limits), "dataset").filter("seed_index < _k")
    seed_rows = firsts.select("dataset", "seed_index", "point").collect()
    seeds: dict[str, dict[int, list[float]]] = {}
    for r in seed_rows:
        seeds.setdefault(r["dataset"], {})[int(r["seed_index"])] = list(r["point"])
    specs = [
        ModelSpec(
            key=int(r["run_id"]),
            group=r["dataset"],
            seeds={c: p for c, p in seeds.get(r["dataset"], {}).items() if c < int(r["k"])},
            variant=r["variant"],
            max_iterations=int(r["max_iterations"]),
            tolerance=float(r["tolerance"]),
        )
        for r in runs
    ]
    log = StepLog(spark, step_log) if step_log else None
    results = fit_models(
        points.select("dataset", "point"),
        specs,
        group_col="dataset",
        final_stats=True,
        on_steps=log.append if log else None,
        count_changes=count_changes,
    )
    cents = centroid_frame(spark, results, [T.StructField("run_id", T.LongType())])
    run_ds = spark.createDataFrame([(int(r["run_id"]), r["dataset"]) for r in runs], "run_id BIGINT, dataset STRING")
    labelled = label_points(
        points,
        cents.join(run_ds, "run_id").select("dataset", "run_id", "cluster", "centroid"),
        ["dataset"],
        model_cols=["run_id"],
    )
    labelled = labelled.select(
        "run_id", "file_path", "line_no", "cluster", labelled_line("point", "cluster").alias("value")
    )
    if write_output:
        staged_path = f"{new_work_dir(spark, 'labelled')}/rows"
        labelled.write.partitionBy("run_id").parquet(staged_path)
        staged = spark.read.parquet(staged_path).withColumn("run_id", F.col("run_id").cast("long"))
        outputs = {int(r["run_id"]): r["output_path"] for r in run_configs.select("run_id", "output_path").collect()}
        targets: dict[str, list[ModelResult]] = {}
        for result in sorted(results, key=lambda r: r.key):
            own = outputs[int(result.key)] or f"run-{result.key}"
            targets.setdefault(f"{root}/{own.strip('/')}", []).append(result)

        def write_runs(target: str) -> None:
            for result in targets[target]:  # requests that share a folder replace each other in order

                def fill(folder: str, result: ModelResult = result) -> None:
                    text.write_text(staged.filter(F.col("run_id") == int(result.key)), folder)
                    spark.createDataFrame(centroid_rows([result]), RUN_CENTROID_SCHEMA).write.parquet(f"{folder}/_centroids")
                    spark.createDataFrame(history_rows([result]), HISTORY_SCHEMA).write.parquet(f"{folder}/_loss_history")

                text.replace_folder(spark, target, fill)

        # Folders are independent: their write jobs are submitted together so Spark runs them side by side.
        with ThreadPoolExecutor(max_workers=min(8, len(targets))) as pool:
            list(pool.map(write_runs, targets))
        labelled = staged.select("run_id", "file_path", "line_no", "cluster", "value")
    return JobRun(status, results, labelled, root)


def history_rows(results: list[ModelResult]) -> list[tuple]:
    return [(int(r.key), int(t), float(l), float(d), bool(c)) for r in results for t, l, d, c in r.history]


HISTORY_SCHEMA = "run_id BIGINT, iteration INT, loss DOUBLE, delta DOUBLE, converged BOOLEAN"
RUN_CENTROID_SCHEMA = "run_id BIGINT, cluster INT, centroid ARRAY<DOUBLE>, num_points BIGINT"


def centroid_rows(results: list[ModelResult]) -> list[tuple]:
    return [
        (int(r.key), int(c), [float(v) for v in r.centroids[c]], int((r.final_counts or {}).get(c, 0)))
        for r in results
        for c in sorted(r.centroids)
    ]


def _tables(spark: SparkSession, root: str):
    return (read_table(spark, root, n) for n in ("point_lines", "point_datasets", "run_configs"))


def _job(spark: SparkSession, root: str, variant: str) -> DataFrame:
    pl, pds, rc = _tables(spark, root)
    work = new_work_dir(spark, f"kmeans-{variant}-job")
    out = run_jobs(spark, pl, pds, rc, variants=(variant,), output_root=work, step_log=f"{work}/_steps")
    if out.labelled is None:
        return spark.createDataFrame([], "run_id BIGINT, file_path STRING, line_no BIGINT, cluster INT, value STRING")
    return out.labelled


def kmeans_fixed_job(spark: SparkSession, root: str) -> DataFrame:
    """The command-line job for fixed-variant requests: labelled text lines of each successful run."""
    return _job(spark, root, "fixed")


def kmeans_converge_job(spark: SparkSession, root: str) -> DataFrame:
    """The converging job: labelled text lines of each successful converge request."""
    return _job(spark, root, "converge")


def _all_runs(spark: SparkSession, root: str) -> JobRun:
    pl, pds, rc = _tables(spark, root)
    return run_jobs(spark, pl, pds, rc, write_output=False)


def run_status(spark: SparkSession, root: str) -> DataFrame:
    """Per request: status, distinct lines read, final cluster count and steps run."""
    out = _all_runs(spark, root)
    rows = [(int(r.key), len(r.centroids), int(r.iterations)) for r in out.results]
    fitted = spark.createDataFrame(rows, "run_id BIGINT, _clusters INT, _steps INT")
    joined = out.status.join(fitted, "run_id", "left")
    ok = F.col("status") == "ok"
    return joined.select(
        "run_id",
        "status",
        "lines",
        F.when(ok, F.coalesce("_clusters", F.lit(0))).cast("int").alias("clusters"),
        F.when(ok, F.coalesce("_steps", F.lit(0))).cast("int").alias("steps"),
    )


def run_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Final centroids of every successful run with the number of lines labelled to each.

    The job writes them next to each run's output, replacing earlier ones.
    """
    pl, pds, rc = _tables(spark, root)
    out = run_jobs(spark, pl, pds, rc, output_root=new_work_dir(spark, "kmeans-runs"))
    return spark.createDataFrame(centroid_rows(out.results), RUN_CENTROID_SCHEMA)


def run_loss_history(spark: SparkSession, root: str) -> DataFrame:
    """Loss per step of every successful converging run, with its change and the stop decision."""
    pl, pds, rc = _tables(spark, root)
    out = run_jobs(spark, pl, pds, rc, variants=("converge",), write_output=False)
    return spark.createDataFrame(history_rows(out.results), HISTORY_SCHEMA)


def run_label_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per successful run and step from the second on, how many lines changed cluster: 0 once the run has settled."""
    pl, pds, rc = _tables(spark, root)
    out = run_jobs(spark, pl, pds, rc, write_output=False, count_changes=True)
    rows = [(int(r.key), int(t), int(changed)) for r in out.results for t, changed in r.changes]
    return spark.createDataFrame(rows, "run_id BIGINT, iteration INT, changed_lines BIGINT")


def kmeans_unordered_seeds(spark: SparkSession, root: str) -> DataFrame:
    """The job with seeds taken as lines arrive (no ordering), then the usual fit and labelling."""
    pl, pds, rc = _tables(spark, root)
    out = run_jobs(spark, pl, pds, rc, file_order=False, write_output=False)
    if out.labelled is None:
        return spark.createDataFrame([], "run_id BIGINT, file_path STRING, line_no BIGINT, cluster INT, value STRING")
    return out.labelled


# -- resuming stopped runs -----------------------------------------------------

def last_committed_steps(fit_state: DataFrame) -> DataFrame:
    """Per run: its last step whose rows are all committed, with ``L(t)`` and ``L(t-1)``."""
    steps = fit_state.groupBy("run_id", "iteration").agg(
        F.min(F.col("committed").cast("int")).alias("_all"), F.max("loss").alias("loss")
    )
    done = steps.filter("_all = 1")
    last = done.groupBy("run_id").agg(F.max("iteration").alias("iteration"))
    prev = done.select("run_id", (F.col("iteration") + 1).alias("iteration"), F.col("loss").alias("prev_loss"))
    return last.join(done.select("run_id", "iteration", "loss"), ["run_id", "iteration"]).join(
        prev, ["run_id", "iteration"], "left"
    )


def resume_runs(
    spark: SparkSession,
    fit_state: DataFrame,
    point_lines: DataFrame,
    point_datasets: DataFrame,
    run_configs: DataFrame,
    step_log: str | None = None,
) -> list[ModelResult]:
    """Continue stopped runs from their last committed step until their variant stops."""
    status = request_status(point_lines, point_datasets, run_configs).filter("status = 'ok'")
    last = last_committed_steps(fit_state)
    starts = last.join(status, "run_id", "inner").collect()
    if not starts:
        return []
    committed = fit_state.filter("committed").dropDuplicates(["run_id", "iteration", "cluster", "centroid"])
    state_rows = committed.join(last.select("run_id", "iteration"), ["run_id", "iteration"], "inner").collect()
    seeds: dict[int, dict[int, list[float]]] = {}
    for r in state_rows:
        seeds.setdefault(int(r["run_id"]), {})[int(r["cluster"])] = list(r["centroid"])
    specs = []
    for r in starts:
        t = int(r["iteration"])
        prev = 0.0 if t <= 1 else (r["prev_loss"] if r["prev_loss"] is not None else float("nan"))
        cur = r["loss"] if r["loss"] is not None else float("nan")
        specs.append(
            ModelSpec(
                key=int(r["run_id"]),
                group=r["dataset"],
                seeds=seeds.get(int(r["run_id"]), {}),
                variant=r["variant"],
                max_iterations=int(r["max_iterations"]),
                tolerance=float(r["tolerance"]),
                start_iteration=t,
                start_losses=(float(prev), float(cur)),
            )
        )
    datasets = sorted({s.group for s in specs})
    lines = text.distinct_lines(point_lines.filter(F.col("dataset").isin(datasets)))
    points = text.parse_valid_lines(text.validate_lines(lines, point_datasets)).select("dataset", "point")
    log = StepLog(spark, step_log) if step_log else None
    return fit_models(points, specs, group_col="dataset", on_steps=log.append if log else None)


def kmeans_resume(spark: SparkSession, root: str) -> DataFrame:
    """Stopped runs finished from their last committed saved step."""
    pl, pds, rc = _tables(spark, root)
    fs = read_table(spark, root, "fit_state")
    work = new_work_dir(spark, "kmeans-resume")
    results = resume_runs(spark, fs, pl, pds, rc, step_log=f"{work}/_steps")
    rows = [
        (int(r.key), int(c), [float(v) for v in r.centroids[c]], int(r.iterations))
        for r in results
        for c in sorted(r.centroids)
    ]
    return spark.createDataFrame(rows, "run_id BIGINT, cluster INT, centroid ARRAY<DOUBLE>, last_iteration INT")


def step_shift(fit_state: DataFrame) -> DataFrame:
    """Per run and committed step t >= 2: how far its centroids moved since step t-1.

    Matches clusters of consecutive committed steps by id (an equi-join on
    run, cluster and step, one row per centroid).  ``clusters`` counts the
    clusters present in both steps, ``moved`` those with some coordinate
    changed by at least 1e-14, ``max_shift`` the largest Euclidean move.
    """
    from centroidal.functions.vectors import vec_distance, vec_not_equal

    rows = fit_state.filter("committed").dropDuplicates(["run_id", "iteration", "cluster", "centroid"])
    cur = rows.select("run_id", "iteration", "cluster", F.col("centroid").alias("c"))
    prev = rows.select("run_id", (F.col("iteration") + 1).alias("iteration"), "cluster", F.col("centroid").alias("p"))
    pairs = cur.join(prev, ["run_id", "iteration", "cluster"], "inner").filter(F.size("c") == F.size("p"))
    return pairs.groupBy("run_id", "iteration").agg(
        F.count("*").cast("int").alias("clusters"),
        F.sum(vec_not_equal("c", "p").cast("int")).cast("int").alias("moved"),
        F.max(vec_distance("c", "p")).alias("max_shift"),
    )


def fit_state_shift(spark: SparkSession, root: str) -> DataFrame:
    """Centroid movement between consecutive saved steps of every stopped run."""
    return step_shift(read_table(spark, root, "fit_state"))


# DuckDB SQL stating the result of the step movement report, over ``fit_state``.
FIT_STATE_SHIFT_SQL = """
WITH rows AS (SELECT DISTINCT run_id, iteration, cluster, centroid FROM fit_state WHERE committed),
pairs AS (
    SELECT c.run_id, c.iteration, c.cluster, c.centroid AS c, p.centroid AS p
    FROM rows c JOIN rows p ON p.run_id = c.run_id AND p.cluster = c.cluster AND p.iteration + 1 = c.iteration
    WHERE len(c.centroid) = len(p.centroid)
)
SELECT run_id, iteration, count(*)::INTEGER AS clusters,
       sum(CASE WHEN len(list_filter(range(1, len(c) + 1),
                    lambda i: NOT isnan(abs(c[i] - p[i])) AND abs(c[i] - p[i]) >= 1e-14)) > 0 THEN 1 ELSE 0 END)::INTEGER AS moved,
       max(sqrt(CASE WHEN len(c) = 0 THEN 0.0 ELSE list_reduce(list_transform(range(1, len(c) + 1),
           lambda i: (c[i] - p[i]) * (c[i] - p[i])), lambda x, y: x + y) END)) AS max_shift
FROM pairs GROUP BY run_id, iteration
"""
