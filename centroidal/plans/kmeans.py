"""Distributed Lloyd's k-means for many independent models at once.

One *model* is one k-means fit: a group of points (a dataset, say), seeds,
a variant and its stopping parameters.  Many models are fitted together:
each step is a single Spark job over the cached points of all groups, so a
deployment with dozens of datasets, runs or candidate cluster counts pays for
one scan per step instead of one per model, and models that share a group
(several runs on one dataset, ``k = 2..8``) share the scan too.

Step ``t`` (``C(0)`` the seeds, ``L(0) = 0``):

1. ``a_t(p)``: the centroid of ``C(t-1)`` nearest to ``p`` (squared Euclidean
   distance, ties to the lowest cluster id);
2. ``C(t)[c]``: the mean of the points with ``a_t(p) = c``; a cluster with no
   points is dropped for good, other ids are kept;
3. ``L(t)``: the sum over points of the squared distance from ``p`` to
   ``C(t)[a_t(p)]`` (old labels against new centroids).

The *fixed* variant runs exactly ``max_iterations`` steps.  The *converge*
variant stops after step ``t`` when ``|L(t-1) - L(t)| <= tolerance`` or at
the cap.

Physical plan:

* the points are packed once into binary blocks, each holding vectors of one
  group coordinate by coordinate, and persisted;
* in every step each task reads its blocks, assigns their points and sums up each
  cluster by its count, its mean and the squared distances to that mean.  Such
  summaries merge without subtracting large numbers, so the loss is exact from one
  distance evaluation, however far the points or the last centroids lie;
* the merged summaries, bounded by the models' ``k * d``, reach the driver, in two
  levels where there are many partitions.  Every step that is asked for runs, and
  ``on_steps`` sees it before the next one starts.

Every pass starts from the same persisted blocks and from centroids in a broadcast
variable, so lineage never grows; models whose centroids together exceed
``MAX_BROADCAST_BYTES`` are fitted in chunks, one scan per chunk.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Any, Callable

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Centroids (bytes of doubles) shipped to executors per pass; a larger model has a pass of its own.
MAX_BROADCAST_BYTES = 256 * 1024 * 1024
# Coordinates per block, per partition the blocks aim for, and the fewest worth a
# task of their own (below that, task start-up dominates a step).
VALUES_PER_BLOCK = 65_536
TARGET_VALUES_PER_PARTITION = 2_000_000
MIN_VALUES_PER_PARTITION = 50_000
# Partitions whose summaries the driver merges directly; with more, tasks merge them first.
MAX_DIRECT_SUMMARIES = 64


@dataclass
class ModelSpec:
    """One k-means fit.

    ``seeds`` maps cluster id to its starting centroid.  A resumed fit gives
    ``start_iteration`` (the step its seeds come from) and the losses
    ``L(t-1)`` and ``L(t)`` of the converging variant as ``start_losses``.
    """

    key: Any
    group: Any
    seeds: dict[int, list[float]]
    variant: str = "fixed"
    max_iterations: int = 100
    tolerance: float = 0.01
    start_iteration: int = 0
    start_losses: tuple[float, float] = (0.0, 0.0)


@dataclass
class ModelResult:
    """Final centroids, step count and loss history of one fit."""

    key: Any
    group: Any
    centroids: dict[int, np.ndarray]
    iterations: int
    history: list[tuple[int, float, float, bool]] = field(default_factory=list)
    last_counts: dict[int, int] = field(default_factory=dict)
    final_counts: dict[int, int] | None = None
    final_loss: dict[int, float] | None = None
    changes: list[tuple[int, int]] = field(default_factory=list)


@dataclass
class _State:
    spec: ModelSpec
    index: int
    ids: np.ndarray
    cents: np.ndarray
    t: int
    loss: float = 0.0
    history: list[tuple[int, float, float, bool]] = field(default_factory=list)
    last_counts: dict[int, int] = field(default_factory=dict)
    result: ModelResult | None = None
    before: tuple[np.ndarray, np.ndarray] | None = None
    changes: list[tuple[int, int]] = field(default_factory=list)


def _make_packer(dims: dict[Any, int], values_per_block: int):
    """Arrow kernel: gather the vectors of each group into blocks of about ``values_per_block`` coordinates.

    Self-contained so that it can be shipped to executors by value.
    """

    def pack(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        held: dict[Any, list] = {}

        def block(group, kind):
            content = np.concatenate(held.pop(group), axis=1).tobytes()
            return pa.RecordBatch.from_arrays([pa.array([group], kind), pa.array([content], pa.binary())], ["_group", "_block"])

        kind = None
        for batch in batches:
            groups, vectors = batch.column(0), batch.column(1)
            kind = groups.type
            for group in pc.unique(groups).to_pylist():
                own = vectors.filter(pc.equal(groups, pa.scalar(group, kind)))
                flat = own.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
                lengths = pc.fill_null(pc.list_value_length(own), -1).to_numpy()
                if (lengths != dims[group]).any() or not np.isfinite(flat).all():
                    raise ValueError(f"points of group {group!r} must all have {dims[group]} finite coordinates")
                held.setdefault(group, []).append(flat.reshape(len(own), -1).T)
                if sum(x.size for x in held[group]) >= values_per_block:
                    yield block(group, kind)
        for group in list(held):
            yield block(group, kind)

    return pack


def _make_summary(payload_bc):
    """The function of one task of a pass, and the one that merges two results of it.

    A result holds, per model, the count of each cluster, its mean minus the current
    centroid, and the squared distances of its points to that mean; then how many
    points had another cluster under the centroids before, if the model gives them.
    """

    def nearest(x, cents):
        """Position of the nearest centroid of each column of ``x``, the first of equal ones."""
        import numpy as np

        labels = np.zeros(x.shape[1], dtype=np.int64)
        step = max(256, 32_768 // len(x))
        for a in range(0, x.shape[1], step):
            part = x[:, a : a + step]
            best = np.full(part.shape[1], np.inf)
            for j, c in enumerate(cents):
                apart = part - c[:, None]
                squares = np.einsum("dn,dn->n", apart, apart)
                np.copyto(labels[a : a + step], j, where=squares < best)
                np.minimum(best, squares, out=best)
        return labels

    def merge(a, b):
        import numpy as np

        for index, (count, shift, spread, changed) in b.items():
            if index in a:
                own, own_shift, own_spread, own_changed = a[index]
                changed += own_changed
                part = count / np.maximum(own + count, 1)
                apart = shift - own_shift
                spread = own_spread + spread + np.einsum("kd,kd->k", apart, apart) * own * part
                count, shift = own + count, own_shift + apart * part[:, None]
            a[index] = (count, shift, spread, changed)
        return a

    def summarise(blocks):
        import numpy as np

        found = {}
        for group, content in blocks:
            for index, ids, cents, before in payload_bc.value.get(group, ()):
                k, dim = cents.shape
                x = np.frombuffer(content).reshape(dim, -1)
                labels = nearest(x, cents)
                count = np.bincount(labels, minlength=k)
                used = np.flatnonzero(count)
                starts = (np.cumsum(count) - count)[used]
                order = np.argsort(labels, kind="stable")
                apart = x[:, order] - cents[labels[order]].T
                shift, spread = np.zeros((k, dim)), np.zeros(k)
                shift[used] = (np.add.reduceat(apart, starts, axis=1) / count[used]).T
                apart -= shift[labels[order]].T
                spread[used] = np.add.reduceat(np.einsum("dn,dn->n", apart, apart), starts)
                changed = 0
                if before is not None and not (np.array_equal(before[0], ids) and np.array_equal(before[1], cents)):
                    changed = int((before[0][nearest(x, before[1])] != ids[labels]).sum())
                merge(found, {index: (count, shift, spread, changed)})
        yield found

    return summarise, merge


def _chunks(states: list[_State]) -> list[list[_State]]:
    """Split the active models into groups whose centroids fit the broadcast limit together."""
    chunks: list[list[_State]] = [[]]
    size = 0
    for s in states:
        own = s.cents.nbytes
        if chunks[-1] and size + own > MAX_BROADCAST_BYTES:
            chunks.append([])
            size = 0
        chunks[-1].append(s)
        size += own
    return chunks


def _run_pass(spark: SparkSession, blocks: RDD, states: list[_State]) -> dict[int, tuple]:
    """Assign against each model's current centroids; per model the summaries of its clusters.

    Normally one scan for all models; when their centroids together exceed
    the broadcast limit the models are split into chunks, one scan each.
    """
    out: dict[int, tuple] = {}
    for chunk in _chunks(states):
        payload: dict[Any, list] = {}
        for s in chunk:
            payload.setdefault(s.spec.group, []).append((s.index, s.ids, s.cents, s.before))
        bc = spark.sparkContext.broadcast(payload)
        try:
            summarise, merge = _make_summary(bc)
            levels = 1 if blocks.getNumPartitions() <= MAX_DIRECT_SUMMARIES else 2
            out.update(blocks.mapPartitions(summarise).treeReduce(merge, levels))
        finally:
            bc.destroy()
    return out


def pack_points(points: DataFrame, dims: dict[Any, int], group_col: str, vector_col: str) -> RDD:
    """The points of the groups in ``dims`` as persisted blocks ``(group, content)``; the caller releases them.

    Raises ``ValueError`` if a vector is null, has a null or non-finite coordinate
    or another length than ``dims`` says.  The input is evaluated once; blocks are
    spread so that a coarse input (a single big file) uses every core and a tiny
    one few tasks.
    """
    spark = points.sparkSession
    chosen = points.filter(F.col(group_col).isin(list(dims))).select(F.col(group_col), F.col(vector_col))
    schema = T.StructType([T.StructField("_group", chosen.schema[0].dataType), T.StructField("_block", T.BinaryType())])
    packed = chosen.mapInArrow(_make_packer(dims, VALUES_PER_BLOCK), schema).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        values = (packed.agg(F.sum(F.length("_block"))).first()[0] or 0) // 8
        current, parallelism = packed.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism
        wanted = max(-(-values // TARGET_VALUES_PER_PARTITION), min(parallelism, -(-values // MIN_VALUES_PER_PARTITION)), 1)
        spread = packed.coalesce(wanted) if wanted <= current else packed.repartition(min(wanted, max(current, parallelism)))
        blocks = spread.rdd.map(lambda row: (row[0], bytes(row[1]))).persist(StorageLevel.MEMORY_AND_DISK)
        blocks.count()
    finally:
        packed.unpersist()
    return blocks


def fit_models(
    points: DataFrame,
    specs: list[ModelSpec],
    *,
    group_col: str,
    vector_col: str = "point",
    final_stats: bool = False,
    on_steps: Callable[[list[tuple[Any, int, dict[int, np.ndarray], float | None]]], None] | None = None,
    count_changes: bool = False,
) -> list[ModelResult]:
    """Fit every model in ``specs`` over ``points``; return one result per model.

    Raises ``ValueError`` if a vector is null, not finite or not as long as its group's seeds.
    ``final_stats`` adds the member count and loss of a fresh labelling
    against the final centroids.  ``on_steps`` receives, once per pass, the
    steps completed in it as ``(key, iteration, centroids, loss)``; the loss
    is None for the fixed variant.  ``count_changes`` records for each step after
    the first how many points left the cluster of the step before, found in the
    same pass from the centroids of both steps.
    """
    spark = points.sparkSession
    states: list[_State] = []
    for i, spec in enumerate(specs):
        if spec.variant not in ("fixed", "converge"):
            raise ValueError(f"unknown variant {spec.variant!r}")
        if spec.max_iterations < 1:
            raise ValueError("max_iterations must be at least 1")
        if spec.tolerance < 0:
            raise ValueError("tolerance must not be negative")
        if not spec.seeds:
            continue
        ids = np.array(sorted(spec.seeds), dtype=np.int64)
        cents = np.array([spec.seeds[c] for c in ids], dtype=np.float64)
        st = _State(spec=spec, index=i, ids=ids, cents=cents, t=spec.start_iteration)
        if spec.start_iteration > 0:
            st.loss = spec.start_losses[1]
        _check_resumed(st)
        states.append(st)

    if not states:
        return []
    blocks = pack_points(points, {s.spec.group: s.cents.shape[1] for s in states}, group_col, vector_col)
    try:
        active = [s for s in states if s.result is None]
        while active:
            stats = _run_pass(spark, blocks, active)
            steps_done = []
            for s in active:
                before = (s.ids, s.cents) if count_changes else None
                steps_done.extend(_advance(s, stats.get(s.index)))
                s.before = before
            if on_steps and steps_done:
                on_steps(steps_done)
            active = [s for s in states if s.result is None]
        need = [s for s in states if final_stats and s.result.centroids]
        for s in need:
            s.ids, s.before = np.array(sorted(s.result.centroids), dtype=np.int64), None
            s.cents = np.array([s.result.centroids[c] for c in s.ids])
        stats = _run_pass(spark, blocks, need) if need else {}
        for s in need:
            zero = np.zeros(len(s.ids))
            count, shift, spread, _ = stats.get(s.index, (zero, np.zeros_like(s.cents), zero, 0))
            loss = spread + count * np.einsum("kd,kd->k", shift, shift)
            s.result.final_counts = dict(zip(s.ids.tolist(), map(int, count), strict=True))
            s.result.final_loss = dict(zip(s.ids.tolist(), loss.tolist(), strict=True))
    finally:
        blocks.unpersist()
    return [s.result for s in states]


def _finish(s: _State) -> None:
    s.result = ModelResult(
        key=s.spec.key,
        group=s.spec.group,
        centroids={int(c): s.cents[i] for i, c in enumerate(s.ids)},
        iterations=s.t,
        history=list(s.history),
        last_counts=dict(s.last_counts),
        changes=list(s.changes),
    )


def _check_resumed(s: _State) -> None:
    """A resumed fit that already met its stop rule runs no step."""
    spec = s.spec
    if spec.start_iteration <= 0:
        return
    if spec.start_iteration >= spec.max_iterations:
        _finish(s)
    elif spec.variant == "converge":
        l_prev, l_cur = spec.start_losses
        if abs(l_prev - l_cur) <= spec.tolerance:
            _finish(s)


def _advance(s: _State, summary: tuple | None) -> list:
    """Apply one pass to a model: record the step it completed and decide whether to stop."""
    spec = s.spec
    if summary is None:
        # The group has no points: nothing to fit.
        s.ids, s.cents = s.ids[:0], s.cents[:0]
        _finish(s)
        return []
    count, shift, spread, changed = summary
    keep = count > 0
    s.ids, s.cents, s.t = s.ids[keep], s.cents[keep] + shift[keep], s.t + 1
    s.last_counts = dict(zip(s.ids.tolist(), map(int, count[keep]), strict=True))
    if s.before is not None:
        s.changes.append((s.t, changed))
    loss = float(spread.sum())
    converged = False
    if spec.variant == "converge":
        delta = abs(s.loss - loss)
        converged = delta <= spec.tolerance
        s.history.append((s.t, loss, delta, converged))
    s.loss = loss
    if converged or s.t >= spec.max_iterations:
        _finish(s)
    return [(spec.key, s.t, {int(c): s.cents[i] for i, c in enumerate(s.ids)}, loss if spec.variant == "converge" else None)]
