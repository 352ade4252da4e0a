"""Joining documents whose sets of word n-grams overlap, with a forest of MinHash tries.

Each tree of the forest orders documents by a path of minimum hashes.  Documents
that share the start of a path are candidates.  The join begins with long common
starts and shortens them until a further step finds hardly any new link; every
link is verified on the exact n-gram sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.llm.graph import components, count_links
from centroidal.llm.storage import save
from centroidal.llm.words import text_slices, window_hashes, word_hashes
from centroidal.sources.tables import read_table

#: Minimum hashes on a path, and the bits kept of each; a path is one number.
PATH, PATH_BITS = 6, 10

#: Size limit of the filter that goes to all tasks: 64 MB.
MOST_BITS = 1 << 29


def shingles(words: np.ndarray, length: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``length`` words; a shorter text has itself as its only run."""
    return np.unique(window_hashes(words, min(length, len(words)))) if len(words) else words


def overlap_matrix(least: float, columns: int = 4096):
    """The link matrix of n-gram sets given as bytes: Jaccard similarity of at least ``least``."""

    def linked(contents: list[bytes]) -> np.ndarray:
        sizes = np.array([len(c) // 8 for c in contents])
        grams, column = np.unique(np.frombuffer(b"".join(contents), dtype=np.uint64), return_inverse=True)
        row = np.repeat(np.arange(len(contents)), sizes)
        shared = np.bincount(column, minlength=len(grams)) > 1
        column, row = (np.cumsum(shared) - 1)[column[shared[column]]], row[shared[column]]
        order = np.argsort(column, kind="stable")
        column, row = column[order], row[order]
        both = np.zeros((len(contents), len(contents)), dtype=np.float64)
        for start in range(0, int(shared.sum()), columns):
            a, b = np.searchsorted(column, (start, start + columns))
            part = np.zeros((len(contents), columns), dtype=np.float32)
            part[row[a:b], column[a:b] - start] = 1
            both += part @ part.T
        return both >= least * (sizes[:, None] + sizes[None, :] - both) - 1e-9

    return linked


def forest_paths(texts: DataFrame, length: int, trees: int) -> DataFrame:
    """``doc_id``, a 128-bit ``digest`` of the words, and one path per tree, for each text with words."""
    random = np.random.default_rng(5)
    factors = random.integers(0, 2**31, (trees * PATH, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    offsets = random.integers(0, 2**32, (trees * PATH, 1), dtype=np.uint32)
    shifts = np.arange(PATH - 1, -1, -1, dtype=np.int64) * PATH_BITS

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                words, bounds = word_hashes(part["text"])
                ids, digests, found = [], [], []
                for doc_id, start, end in zip(part["doc_id"].to_pylist(), bounds[:-1], bounds[1:], strict=True):
                    if start == end:
                        continue
                    own = words[start:end]
                    grams = (window_hashes(own, min(length, len(own))) >> np.uint64(32)).astype(np.uint32)
                    least = np.full(trees * PATH, 2**32 - 1, dtype=np.uint32)
                    for k in range(0, len(grams), 2048):
                        least = np.minimum(least, (grams[None, k : k + 2048] * factors + offsets).min(axis=1))
                    # The lowest bits of a minimum are as good as random, its highest are mostly zero.
                    values = (least * np.uint32(0x9E3779B1) >> np.uint32(32 - PATH_BITS)).astype(np.int64)
                    ids.append(doc_id)
                    digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
                    found.append((values.reshape(trees, PATH) << shifts).sum(axis=1))
                if ids:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids, pa.int64()), pa.array(digests, pa.binary()), pa.array(found, pa.list_(pa.int64()))],
                        ["doc_id", "digest", "paths"],
                    )

    return texts.mapInArrow(paths, "doc_id long, digest binary, paths array<long>")


def id_filter(ids: DataFrame, count: int) -> np.ndarray:
    """A table of bits that is set for all ``ids`` and, with 16 bits for each, for about one in 16 others.

    It has at most ``MOST_BITS``; beyond that it lets more of the others pass.
    """
    bits = min(max(1 << 15, 1 << (16 * count).bit_length()), MOST_BITS)
    slot = F.pmod(F.xxhash64("id"), F.lit(bits)) + 1
    found = ids.groupBy(F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    out = np.zeros(bits // 8, dtype=np.uint8)
    for part, content in zip(*(column.to_pylist() for column in found.toArrow().columns), strict=True):
        out[(part - 1) * 4096 : part * 4096] = np.frombuffer(content, np.uint8)
    return out


def near_texts(
    docs: DataFrame,
    least_jaccard: float = 0.8,
    length: int = 5,
    trees: int = 24,
    recall: float = 0.999,
    rows_per_part: int = 512,
) -> DataFrame:
    """Link documents whose sets of ``length``-word runs have a Jaccard similarity of ``least_jaccard`` or more.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read.  Returns one
    row per input row: ``doc_id``, ``n_links`` (other documents linked directly,
    copies included), ``class_id`` (the smallest id reachable by links) and
    ``kept`` (it is that smallest one).

    Documents with the same words take part once and stand for all their copies.
    A text shorter than ``length`` words links with its copies alone.  Null and
    wordless texts, and rows with a null ``doc_id``, link with nothing and are
    kept.  The shared starts are shortened until the links found before make up
    ``recall`` of those found with the shorter start, which are returned.
    """
    spark = docs.sparkSession
    known = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    signed = save(forest_paths(known, length, trees), "paths")
    unique = save(
        signed.groupBy("digest").agg(
            F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.any_value("paths").alias("paths")
        ),
        "distinct-texts",
    )

    def members(grown: DataFrame) -> DataFrame:
        """The n-gram sets of all texts in ``grown``; texts that the filter keeps out never leave their task."""
        bits = id_filter(grown, grown.count())
        wanted = spark.sparkContext.broadcast(bits)
        slotted = known.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(len(bits) * 8)).alias("slot"))

        def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                slot = batch["slot"].to_numpy()
                here = wanted.value[slot >> 3] >> (slot & 7).astype(np.uint8) & 1
                for part in text_slices(batch.filter(pa.array(here.astype(bool))), "text"):
                    words, bounds = word_hashes(part["text"])
                    sets = [shingles(words[a:b], length).tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                    yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(sets, pa.binary())], ["id", "content"])

        found = slotted.mapInArrow(grams, "id long, content binary")
        return save(found.join(grown, "id").select("id", "copies", "cluster", "content"), "n-grams")

    # Every text starts as a cluster of its own.  A shorter start can only merge
    # clusters, so each depth compares the members of merged clusters alone.
    clusters = unique.select("id", "copies", F.col("id").alias("cluster"))
    found, before = None, None
    for depth in range(PATH, 0, -1):
        forest = clusters.join(unique.select("id", "paths"), "id").select("cluster", F.posexplode("paths").alias("tree", "path"))
        starts = forest.select("cluster", "tree", F.shiftright("path", (PATH - depth) * PATH_BITS).alias("start"))
        shared = starts.groupBy("tree", "start").agg(F.min("cluster").alias("first"), F.max("cluster").alias("last"))
        pairs = starts.join(shared.filter("first < last"), ["tree", "start"]).select(
            F.col("cluster").alias("a"), F.col("first").alias("b")
        )
        merged = components(pairs).withColumnRenamed("id", "cluster")
        clusters = save(clusters.join(merged, "cluster", "left").select(
            "id", "copies", F.coalesce("component", "cluster").alias("cluster"), F.col("component").isNotNull().alias("grown")
        ), "candidates")
        grown = clusters.filter("grown")
        links = save(count_links(members(grown), "cluster", rows_per_part, overlap_matrix(least_jaccard)), "links")
        found = links if found is None else found.join(grown, "id", "left_anti").unionByName(links)
        total = found.agg(F.sum("n_links")).first()[0] or 0
        if before is not None and before >= recall * total:
            break
        before = total

    groups = unique.join(found, "id", "left").select(
        "digest", (F.col("copies") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "id").alias("class_id"),
    )
    classes = signed.select("doc_id", "digest").join(groups, "digest").groupBy("doc_id").agg(
        F.max("n_links").alias("n_links"), F.min("class_id").alias("class_id")
    )
    return docs.select("doc_id").join(classes, "doc_id", "left").select(
        "doc_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("class_id", "doc_id").alias("class_id"),
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``near_texts`` keeps, with all their columns; rows with a null ``doc_id`` stay."""
    dropped = near_texts(docs).filter("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def near_texts_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link all documents with near copies: five words, similarity 0.8."""
    return near_texts(read_table(spark, sf_dir, "documents"))
