"""Near-duplicate embeddings, found by sorted projection passes and counted exactly.

A pass orders the vectors of each label by the signs of random projections and
compares every vector with its neighbours in that order.  Passes with other
projections find the pairs that one order keeps apart.  How many passes that takes
depends on how the vectors are spread, so passes are added until further ones
find hardly any new pair.  The pairs found join vectors into components, in which
all pairs are then compared, so groups wider than a window lose no link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.llm.graph import components, count_links, smallest_linked
from centroidal.llm.storage import save
from centroidal.sources.tables import read_table

BITS = 62


def number_of_passes(vectors: int, window: int, least_cosine: float, recall: float) -> int:
    """Passes after which a pair at ``least_cosine`` has been neighbours with chance ``recall``.

    Two vectors are neighbours if they agree on so many leading signs that no
    more than ``window`` of evenly spread vectors share them.  Vectors that share a
    direction agree on more signs and need more passes.
    """
    agree = 1 - math.acos(least_cosine) / math.pi
    near = agree ** max(1.0, math.log2(max(vectors, 1) / window) + 1)
    return max(4, math.ceil(math.log(1 - recall) / math.log(1 - near)))


def newly_joined(found: DataFrame, before: DataFrame, window: int) -> float:
    """The share of the links that hold the components of ``found`` together which ``before`` lacks.

    Components wider than ``window`` are counted apart from the others, whose pairs
    they would outnumber; the larger of both shares counts.
    """
    first = F.col("earlier").isNull() | (F.col("earlier") == F.col("id"))
    groups = found.join(before.select("id", F.col("component").alias("earlier")), "id", "left").groupBy("component").agg(
        (F.count("*") - 1).alias("links"), (F.count_if(first) - 1).alias("fresh")
    )
    shares = groups.groupBy(F.col("links") >= window).agg(F.sum("fresh") / F.sum("links"))
    return max((r[1] for r in shares.collect()), default=0.0)


def linked_vectors(least_cosine: float):
    """The link matrix of vectors given as bytes of unit length in double precision."""

    def linked(contents: list[bytes]) -> np.ndarray:
        unit = np.frombuffer(b"".join(contents), dtype=np.float64).reshape(len(contents), -1)
        return unit @ unit.T >= least_cosine

    return linked


def near_vectors(
    vectors: DataFrame, least_cosine: float = 0.93, window: int = 256, recall: float = 0.9999, rows_per_part: int = 1024
) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``least_cosine``.

    ``vectors`` has ``vec_id, embedding, label``; other columns are not read.
    Returns one row per input row: ``vec_id``, ``n_links`` (others linked to it
    directly, equal ones included), ``component_id`` (the smallest id reachable
    by links, its own included) and ``kept`` (it is that smallest one).

    Vectors with a null id or label, and those that are null, zero or hold null
    or non-finite numbers, link with nothing; nor do vectors of unequal length.
    Rows that repeat a vector under one id count as further copies of it.

    Passes end when half as many again find at most a share of ``1 - recall`` new links.
    """
    number = F.col("embedding").cast("array<double>")
    finite = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists(number, lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    usable = F.coalesce(usable, F.lit(False))
    rows = vectors.filter(usable).select("vec_id", "label", number.alias("vector"))
    unique = save(
        rows.groupBy("label", "vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors"
    )
    largest = unique.groupBy("label").count().agg(F.max("count")).first()[0] or 0

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch["vector"]).to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                values = part["vector"].flatten().to_numpy().reshape(-1, size)
                values = values / np.abs(values).max(axis=1, keepdims=True)
                unit = values / np.sqrt((values * values).sum(axis=1, keepdims=True))
                content = pa.array([row.tobytes() for row in unit], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [part["id"], part["copies"], part["label"], pa.array(np.full(len(part), size), pa.int32()), content],
                    ["id", "copies", "label", "size", "content"],
                )

    label_type = unique.schema["label"].dataType.simpleString()
    units = save(
        unique.select("id", "copies", "label", "vector").mapInArrow(
            scale, f"id long, copies long, label {label_type}, size int, content binary"
        ),
        "unit-vectors",
    )

    def project(seeds: np.ndarray):
        """Adds to each row its signs under the projections of each seed, as numbers."""
        places = 2 ** np.arange(BITS - 1, -1, -1)

        def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sizes = batch["size"].to_numpy()
                for size in np.unique(sizes):
                    part = batch.filter(pa.array(sizes == size))
                    unit = np.frombuffer(b"".join(part["content"].to_pylist()), dtype=np.float64).reshape(-1, size)
                    found = np.stack([
                        (unit @ np.random.default_rng((seed, size)).standard_normal((size, BITS)) > 0) @ places for seed in seeds
                    ], axis=1)
                    found = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), len(seeds)).cast(pa.list_(pa.int64()))
                    yield pa.RecordBatch.from_arrays([*part.columns, found], [*part.schema.names, "keys"])

        return keys

    linked = linked_vectors(least_cosine)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare each block of ``window`` rows with itself and the block before it."""
        group, ids, contents = None, [], []
        for batch in batches:
            keys = zip(*(batch[c].to_pylist() for c in ("turn", "label", "size", "id", "content")), strict=True)
            for *key, one, content in keys:
                if key != group or len(ids) == 2 * window:
                    yield from links(ids, contents)
                    keep = window if key == group else 0
                    group, ids, contents = key, ids[len(ids) - keep :], contents[len(contents) - keep :]
                ids.append(one)
                contents.append(content)
        yield from links(ids, contents)

    def links(ids: list[int], contents: list[bytes]) -> Iterator[pa.RecordBatch]:
        if len(ids) > 1:
            own = np.array(ids)
            reached = smallest_linked(linked(contents), own)
            far = reached != own
            if far.any():
                yield pa.RecordBatch.from_arrays([pa.array(own[far]), pa.array(reached[far])], ["a", "b"])

    order = ["turn", "label", "size", "key", "id"]

    def neighbours(seeds: np.ndarray) -> DataFrame:
        rows = units.select("id", "label", "size", "content")
        keyed = rows.mapInArrow(project(seeds), f"id long, label {label_type}, size int, content binary, keys array<long>")
        turns = keyed.select("id", "label", "size", "content", F.posexplode("keys").alias("turn", "key"))
        ordered = turns.repartitionByRange(*order).sortWithinPartitions(*order)
        return save(ordered.mapInArrow(compare, "a long, b long"), "neighbours")

    random = np.random.default_rng(11)
    passes = number_of_passes(largest, window, least_cosine, recall)
    found, fresh = components(neighbours(random.integers(0, 2**31, passes))), 1.0
    while fresh > 1 - recall:
        further = math.ceil(passes / 2)
        known = found.select(F.col("id").alias("a"), F.col("component").alias("b"))
        before, found = found, components(known.unionByName(neighbours(random.integers(0, 2**31, further))))
        fresh, passes = newly_joined(found, before, window), passes + further

    members = units.select("id", "copies", "content").join(found, "id").withColumnRenamed("component", "cluster")
    counted = count_links(members, "cluster", rows_per_part, linked)
    groups = unique.join(counted, "id", "left").select(
        "label", "vector", (F.col("copies") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    alone = vectors.filter(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    together = rows.join(groups, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    return together.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_vectors_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the near-duplicates among all embeddings."""
    return near_vectors(read_table(spark, sf_dir, "embeddings"))
