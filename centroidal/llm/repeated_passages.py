"""Removing passages that occur more than once, found by doubling the length of repeated windows.

Short windows are looked up first, at positions that equal passages share.  Those
that repeat are extended to twice their length, and so on; only texts around
windows that still repeat reach the full length, where every window is judged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.llm.storage import save
from centroidal.llm.words import text_slices, window_hashes, word_hashes
from centroidal.sources.tables import read_table


def anchor_length(window: int) -> int:
    """The first length: it reaches ``window`` after two doublings."""
    return -(-window // 4)


def anchors(words: np.ndarray, bounds: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the short windows that stand for all full windows.

    Of the short windows inside a full one, that with the smallest hash is
    chosen, the first if several have it.  Equal full windows choose the same.
    """
    short = anchor_length(window)
    hashes = window_hashes(words, short)
    if len(words) < window:
        return np.zeros(0, dtype=np.int64), hashes[:0]
    inside = np.lib.stride_tricks.sliding_window_view(hashes, window - short + 1)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    first = np.flatnonzero(text[: len(inside)] == text[window - 1 :])
    chosen = np.unique(first + inside[first].argmin(axis=1))
    return chosen, hashes[chosen]


def repeated(windows: DataFrame) -> DataFrame:
    """The rows ``hash, text_key, at, copies`` whose hash starts at more than one place."""
    several = windows.groupBy("hash").agg(F.sum("copies").alias("n")).filter("n > 1").select("hash")
    return windows.join(several, "hash", "left_semi")


def runs(at: np.ndarray, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every window of ``length`` words among kept words at positions ``at``."""
    found = window_hashes(hashes, length)
    whole = at[length - 1 :] - at[: len(found)] == length - 1
    return at[: len(found)][whole], found[whole]


def around(at: np.ndarray, before: int, after: int, words: int) -> np.ndarray:
    """All positions from ``before`` ahead of each of ``at`` up to ``after`` behind it."""
    edges = np.zeros(words + 1, dtype=np.int64)
    np.add.at(edges, np.maximum(at - before, 0), 1)
    np.add.at(edges, np.minimum(at + after, words), -1)
    return np.flatnonzero(np.cumsum(edges[:-1]) > 0)


def repeated_windows(texts: DataFrame, window: int) -> DataFrame:
    """``text_key`` and ``starts``: where windows of ``window`` words start that also start elsewhere.

    ``texts`` has ``text`` and its 64-bit hash ``text_key``.  Equal texts are
    taken together after the first lookup.
    """
    short = anchor_length(window)
    double = 2 * short
    columns = "hash long, text_key long, at int"

    def rows(hashes: np.ndarray, keys: np.ndarray, at: np.ndarray, *more: pa.Array) -> pa.RecordBatch:
        names = ["hash", "text_key", "at", "copies"]
        own = [pa.array(hashes.view(np.int64)), pa.array(keys), pa.array(at.astype(np.int32)), *more]
        return pa.RecordBatch.from_arrays(own, names[: len(own)])

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                words, bounds = word_hashes(part["text"])
                at, hashes = anchors(words, bounds, window)
                text = np.searchsorted(bounds, at, side="right") - 1
                yield rows(hashes, part["text_key"].to_numpy()[text], at - bounds[text])

    found = save(texts.select("text_key", "text").mapInArrow(find_anchors, columns), "anchors")
    hits = repeated(found.withColumn("copies", F.lit(1))).select("text_key", "at").distinct()
    hits = hits.groupBy("text_key").agg(F.collect_list("at").alias("at"))

    @F.arrow_udf("anchors binary, at binary, words binary")
    def surroundings(texts: pa.Array, at: pa.Array) -> pa.Array:
        words, bounds = word_hashes(texts)
        out = []
        for k, own in enumerate(at):
            own = np.sort(own.values.to_numpy().astype(np.int32))
            text = words[bounds[k] : bounds[k + 1]]
            near = around(own, window - short, window, len(text)).astype(np.int32)
            out.append({"anchors": own.tobytes(), "at": near.tobytes(), "words": text[near].tobytes()})
        return pa.array(out, pa.struct([("anchors", pa.binary()), ("at", pa.binary()), ("words", pa.binary())]))

    regions = texts.join(hits, "text_key").select("text_key", surroundings("text", "at").alias("r"))
    regions = save(regions.groupBy("text_key").agg(F.any_value("r").alias("r"), F.count("*").alias("copies")), "regions")
    regions = regions.select("text_key", "r.*", F.least("copies", F.lit(2)).cast("int").alias("copies"))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Twice the length, once to the right of each anchor and once to its left."""
        for batch in batches:
            for key, own, at, words, copies in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                own, at = np.frombuffer(own, np.int32), np.frombuffer(at, np.int32)
                starts, hashes = runs(at, np.frombuffer(words, np.uint64), double)
                for side, first in enumerate((own, own + short - double)):
                    k = np.searchsorted(starts, first)
                    there = (k < len(starts)) & (starts[np.minimum(k, len(starts) - 1)] == first) if len(starts) else k < 0
                    n = int(there.sum())
                    yield rows(
                        hashes[k[there]] ^ np.uint64(side), np.full(n, key), own[there], pa.array(np.full(n, copies, np.int32))
                    )

    longer = repeated(regions.mapInArrow(extend, f"{columns}, copies int"))
    longer = longer.select("text_key", "at").distinct().groupBy("text_key").agg(F.collect_list("at").alias("left"))
    left = save(longer, "longer-anchors")

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every full window around the anchors that are left."""
        for batch in batches:
            for key, at, words, copies, own in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                at, own = np.frombuffer(at, np.int32), np.sort(np.array(own, dtype=np.int32))
                starts, hashes = runs(at, np.frombuffer(words, np.uint64), window)
                # A full window holds an anchor if one starts within its first places.
                near = np.searchsorted(own, starts + window - short, side="right") > np.searchsorted(own, starts)
                n = int(near.sum())
                yield rows(hashes[near], np.full(n, key), starts[near], pa.array(np.full(n, copies, np.int32)))

    windows = regions.join(left, "text_key").select("text_key", "at", "words", "copies", "left")
    final = repeated(save(windows.mapInArrow(full, f"{columns}, copies int"), "windows"))
    return save(final.groupBy("text_key").agg(F.collect_list("at").alias("starts")), "repeats")


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word inside a run of ``window`` words that also starts anywhere else in ``docs``.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read.  All
    occurrences go, the first included, and repeats within one text count.
    Returns one row per input row: ``doc_id, n_words, n_removed, kept`` (the
    words left, joined by one space; null and empty texts give an empty one).

    Words and windows are compared by 64-bit hashes, so among n windows two
    different ones are taken for equal with a chance of about n * n / 2**65.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    starts = repeated_windows(texts.select("text_key", "text"), window)

    @F.arrow_udf("n_words long, n_removed long, kept string")
    def cut(texts: pa.Array, starts: pa.Array) -> pa.Array:
        out = []
        for text, first in zip(texts.to_pylist(), starts, strict=True):
            words = text.encode().split()  # bytes split at exactly the six separators
            total = len(words)
            if first.is_valid:
                gone = set(around(first.values.to_numpy(), 0, window, total).tolist())
                words = [word for k, word in enumerate(words) if k not in gone]
            out.append({"n_words": total, "n_removed": total - len(words), "kept": b" ".join(words).decode()})
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())]))

    return texts.join(starts, "text_key", "left").select("doc_id", cut("text", "starts").alias("c")).select("doc_id", "c.*")


def remove_repeats_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove the passages of 35 words and more that repeat anywhere in the documents."""
    kept = remove_repeats(read_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
