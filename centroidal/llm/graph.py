"""Connected components of large link tables, and exact comparison inside groups."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centroidal.llm.storage import save


def components(links: DataFrame) -> DataFrame:
    """Columns ``id`` and ``component``: for each linked id the smallest id it can reach.

    ``links`` has columns ``a`` and ``b``; links of an id to itself and links
    with a null are ignored, and ids without a link do not appear.  Each round
    ties all neighbours of an id to the smallest of them, first the larger ones
    and then the smaller ones, until only stars are left; the number of rounds
    grows with the logarithm of the longest chain.  Minima are combined before
    each shuffle, so an id with very many links is no hot group.
    """
    edges = links.filter("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()
    while True:
        edges = save(edges, "links")
        lowest = edges.groupBy("hi").agg(F.min("lo").alias("m"), (F.min("lo") < F.max("lo")).alias("several"))
        centres = lowest.select(F.col("hi").alias("lo"), "m")
        if not lowest.select(F.max("several")).first()[0] and edges.join(centres, "lo", "left_semi").isEmpty():
            return edges.select(F.col("hi").alias("id"), F.col("lo").alias("component")).unionByName(
                edges.select(F.col("lo").alias("id"), F.col("lo").alias("component")).distinct()
            )
        large = edges.join(centres, "lo", "left").select("hi", F.coalesce("m", "lo").alias("lo"))
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(least, "hi").select(F.explode(F.array(
            F.struct(F.col("hi"), F.col("m").alias("lo")), F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        )).alias("e")).select("e.*")
        edges = small.filter("hi <> lo").distinct()


def spread_groups(rows: DataFrame, group: str, key: str, rows_per_part: int) -> DataFrame:
    """Send each row to every pair of parts of its group that it belongs to.

    A group of at most ``rows_per_part`` rows has one part.  A larger one is
    cut by a hash of ``key``, and each two parts meet in one task under columns
    ``part_a`` and ``part_b``, so all pairs of rows of a group meet exactly once
    and no task holds more than two parts.  Column ``part`` is the row's own.
    """
    sizes = rows.groupBy(group).agg(F.ceil(F.count("*") / F.lit(rows_per_part)).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64(key, F.lit("part")), F.col("parts")).cast("int")
    return (
        rows.join(sizes, group)
        .withColumn("part", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("part_a", F.least("part", "other"))
        .withColumn("part_b", F.greatest("part", "other"))
        .drop("parts", "other")
    )


def smallest_linked(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix the smallest id it reaches by links."""
    order = np.argsort(ids, kind="stable")
    linked = linked[np.ix_(order, order)]
    label = np.arange(len(ids))
    todo = linked.any(axis=1)
    for start in np.flatnonzero(todo):
        if todo[start]:
            reached = linked[start] & todo
            reached[start] = True
            fresh = reached.copy()
            while fresh.any():
                fresh = linked[fresh].any(axis=0) & todo & ~reached
                reached |= fresh
            label[reached] = start
            todo &= ~reached
    out = np.empty(len(ids), dtype=ids.dtype)
    out[order] = ids[order][label]
    return out


def count_links(
    rows: DataFrame, group: str, rows_per_part: int, linked: Callable[[list[bytes]], np.ndarray]
) -> DataFrame:
    """Compare all rows of each group exactly: columns ``id``, ``n_links`` and ``component``.

    ``rows`` has a long ``id``, a long ``copies`` (how many input rows it stands
    for), the ``group`` and a binary ``content``.  ``linked`` turns the contents
    of one task into a symmetric matrix of links.  ``n_links`` counts the copies
    of linked rows.  Ids without a link do not appear.
    """

    def compare(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        part = table["part"].to_numpy()
        matrix = linked(table["content"].to_pylist())
        np.fill_diagonal(matrix, False)
        reached = smallest_linked(matrix, ids)
        if table["part_a"][0] != table["part_b"][0]:
            matrix &= part[:, None] != part[None, :]  # pairs within a part meet in that part's own task
        counts = matrix @ table["copies"].to_numpy()
        keep = (counts > 0) | (reached != ids)
        return pa.table({"id": ids[keep], "n": counts[keep], "other": reached[keep]})

    spread = spread_groups(rows.select("id", "copies", group, "content"), group, "id", rows_per_part)
    # Dealt anew, as the join on the group alone would leave all parts of a large group in one task.
    blocks = spread.repartition(group, "part_a", "part_b").groupBy(group, "part_a", "part_b")
    found = save(blocks.applyInArrow(compare, "id long, n long, other long"), "compared")
    classes = components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    return found.groupBy("id").agg(F.sum("n").alias("n_links")).join(classes, "id")
