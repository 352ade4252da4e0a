"""Scoring texts with a Katz backoff model of word pairs.

Texts are packed into chunks of some million words, each with the sorted hashes
of its distinct words.  Whatever a chunk needs to know about all chunks, it asks
for by key: keys are cut into ranges, each range is added up in one task, and
the sums return in the order in which the chunk sent its keys.  A word or pair
crosses the network once per chunk and not once per occurrence, however frequent
it is.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.llm.storage import save
from centroidal.llm.words import mix, text_slices, word_hashes
from centroidal.sources.tables import read_table

#: Keys of the start of a text (a history only) and of its end (a token).
START, END = np.uint64(1), np.uint64(2)
#: Counts above this are taken as they are; smaller ones are discounted.
RELIABLE = 5
PACKED = (
    "chunk long, doc_ids array<long>, held binary, bounds binary, words binary, codes binary, n_words long, n_pairs long"
)


def discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Good-Turing factors for counts 1 to ``RELIABLE``, given how many items occur 0, 1, 2, ... times.

    Where too few items are seen for a factor between 0 and 1, a fixed part of
    an occurrence is taken off instead.
    """
    n = np.concatenate((counts_of_counts, np.zeros(RELIABLE + 2)))
    rest = (RELIABLE + 1) * n[RELIABLE + 1] / n[1] if n[1] else 1.0
    part = n[1] / (n[1] + 2 * n[2]) if n[1] and n[2] else 0.5
    out = np.ones(RELIABLE + 1)
    for r in range(1, RELIABLE + 1):
        factor = ((r + 1) * n[r + 1] / (r * n[r]) - rest) / (1 - rest) if n[r] and rest < 1 else 0.0
        out[r] = factor if 0 < factor < 1 else (r - part) / r
    return out


def discounted(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Counts after discounting; those above ``RELIABLE`` stay."""
    return counts * np.where(counts <= RELIABLE, factors[np.minimum(counts, RELIABLE).astype(np.int64)], 1.0)


def pack(docs: DataFrame, chunk_bytes: int) -> DataFrame:
    """Chunks of documents, columns ``PACKED``: each token as the place of its word in the chunk's list of words."""

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", chunk_bytes):
                hashes, sizes = [], []
                for piece in text_slices(part, "text", 3_000_000):
                    own, bounds = word_hashes(piece["text"], lower=True)
                    hashes.append(np.insert(own, bounds[1:], END))
                    sizes.append(np.diff(bounds) + 1)
                tokens, bounds = np.concatenate(hashes), np.concatenate(([0], np.cumsum(np.concatenate(sizes))))
                words, codes, often = np.unique(np.append(tokens, START), return_inverse=True, return_counts=True)
                # Frequent words get small numbers, whose bytes pack well.
                order = np.argsort(-often, kind="stable")
                rank = np.empty(len(words), dtype=np.int32)
                rank[order] = np.arange(len(words))
                codes = np.ascontiguousarray(rank[codes[:-1]].view(np.uint8).reshape(-1, 4).T)
                row = {
                    "chunk": uuid.uuid4().int >> 66, "doc_ids": part["doc_id"].to_pylist(),
                    "held": np.asarray(part["held_out"].to_pylist(), dtype=bool).tobytes(),
                    "bounds": bounds.tobytes(), "words": squeezed_keys(words[order]), "codes": compressed(codes),
                    "n_words": len(words), "n_pairs": len(tokens),
                }
                yield pa.RecordBatch.from_pylist([row], _PACKED)

    return docs.mapInArrow(chunks, PACKED)


_PACKED = pa.schema([
    ("chunk", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("held", pa.binary()), ("bounds", pa.binary()),
    ("words", pa.binary()), ("codes", pa.binary()), ("n_words", pa.int64()), ("n_pairs", pa.int64()),
])


class Chunk:
    """The arrays of one packed chunk."""

    def __init__(self, row: dict):
        words = unpacked_keys(row["words"])
        order = np.argsort(words)
        place = np.empty(len(words), dtype=np.int32)
        place[order] = np.arange(len(words))
        self.words = words[order]
        packed = expanded(row["codes"]).reshape(4, -1)
        self.codes = place[np.ascontiguousarray(packed.T).view(np.int32).ravel()]
        self.bounds = np.frombuffer(row["bounds"], np.int64)
        self.held = np.frombuffer(row["held"], bool)
        self.trained = np.repeat(~self.held, np.diff(self.bounds))
        start = np.int32(np.searchsorted(self.words, START))
        self.before = np.concatenate(([start], self.codes[:-1])).astype(np.int32)
        self.before[self.bounds[:-1]] = start

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted keys of the distinct word pairs, the first token of each, and every token's pair."""
        keys = mix(self.words[self.before] * np.uint64(0xA0761D6478BD642F) + self.words[self.codes])
        return np.unique(keys, return_index=True, return_inverse=True)


def ask(
    rows: DataFrame, request: Callable[[dict], tuple[np.ndarray, np.ndarray]], keys: int, keys_per_task: int,
    answer: Callable[[np.ndarray], np.ndarray] = lambda sums: sums[0],
) -> DataFrame:
    """Add up values by key over all rows: ``chunk``, ``sums`` and ``first`` for every chunk.

    ``request`` gives a row's sorted 64-bit keys and an array with one or more
    lines of numbers for them.  ``answer`` makes one number for each key of the
    totals of these lines; ``sums`` has those of a chunk's keys in the same order.
    ``first`` has a bit for each key, set in exactly one of the chunks that have it.
    ``keys`` is the number of keys of all rows together.
    """
    bits = max(0, math.ceil(math.log2(max(keys, 1) / keys_per_task)))
    schema = pa.schema([("part", pa.int64()), ("chunk", pa.int64()), ("keys", pa.binary()), ("numbers", pa.binary())])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = batch.slice(k, 1).to_pylist()[0]
                own, numbers = request(row)
                part = (own >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(own), np.int64)
                edges = np.concatenate((np.flatnonzero(np.diff(part, prepend=-1)), [len(own)]))
                out = [
                    {"part": int(part[a]), "chunk": row["chunk"], "keys": squeezed_keys(own[a:b]), "numbers": squeezed(numbers[:, a:b])}
                    for a, b in zip(edges[:-1], edges[1:], strict=True)
                ]
                yield pa.RecordBatch.from_pylist(out, schema)

    def add(table: pa.Table) -> pa.Table:
        contents = [unpacked_keys(k) for k in table["keys"].to_pylist()]
        numbers = np.concatenate(
            [unpacked(n).reshape(-1, len(k)) for n, k in zip(table["numbers"].to_pylist(), contents, strict=True)], axis=1
        )
        _, first, which = np.unique(np.concatenate(contents), return_index=True, return_inverse=True)
        sums = answer(np.stack([np.bincount(which, weights=line) for line in numbers]))[which]
        owner = np.zeros(len(which), dtype=bool)
        owner[first] = True
        ends = np.cumsum([0] + [len(c) for c in contents])
        spans = list(zip(ends[:-1], ends[1:], strict=True))
        return pa.table({
            "part": table["part"], "chunk": table["chunk"],
            "sums": pa.array([squeezed(sums[a:b]) for a, b in spans], pa.binary()),
            "first": pa.array([owner[a:b].tobytes() for a, b in spans], pa.binary()),
        })

    def collect(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        sums = squeezed(np.concatenate([unpacked(part) for part in table["sums"].to_pylist()]))
        first = np.packbits(np.frombuffer(b"".join(table["first"].to_pylist()), bool)).tobytes()
        return pa.table({"chunk": table["chunk"][:1], "sums": pa.array([sums], pa.binary()), "first": pa.array([first], pa.binary())})

    parts = rows.mapInArrow(split, "part long, chunk long, keys binary, numbers binary")
    added = parts.groupBy("part").applyInArrow(add, "part long, chunk long, sums binary, first binary")
    return added.groupBy("chunk").applyInArrow(collect, "chunk long, sums binary, first binary")


def compressed(data: np.ndarray) -> bytes:
    return pa.compress(data, codec="zstd", asbytes=True)


def expanded(data: bytes) -> np.ndarray:
    return np.frombuffer(pa.input_stream(pa.py_buffer(data), compression="zstd").read(), np.uint8)


def squeezed(numbers: np.ndarray) -> bytes:
    """Compress numbers byte by byte: small counts differ in two of their eight bytes alone."""
    return compressed(np.ascontiguousarray(np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, 8).T))


def unpacked(numbers: bytes, kind: type = np.float64) -> np.ndarray:
    return np.ascontiguousarray(expanded(numbers).reshape(8, -1).T).view(kind).ravel()


def squeezed_keys(keys: np.ndarray) -> bytes:
    """Compress keys by the steps between them, whose high bytes are 0 wherever many keys rise."""
    return squeezed(np.diff(keys, prepend=np.uint64(0)))


def unpacked_keys(steps: bytes) -> np.ndarray:
    return np.cumsum(unpacked(steps, np.uint64), dtype=np.uint64)


def marked(first: bytes, size: int) -> np.ndarray:
    """Which of ``size`` keys a chunk has been chosen to count for all."""
    return np.unpackbits(np.frombuffer(first, np.uint8), count=size).astype(bool)


def totals(rows: DataFrame, skip: int) -> tuple[float, float, np.ndarray]:
    """Sum, number and counts-of-counts of all different keys, from the sums the chunks got back."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros(RELIABLE + 4)
            for sums, first in zip(batch["sums"].to_pylist(), batch["first"].to_pylist(), strict=True):
                own = unpacked(sums)
                own = own[skip:][marked(first, len(own))[skip:]]
                out[:2] += own.sum(), (own > 0).sum()
                out[2:] += np.bincount(own[own < RELIABLE + 2].astype(np.int64), minlength=RELIABLE + 2)
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in out], [f"n{k}" for k in range(len(out))])

    names = [f"n{k}" for k in range(RELIABLE + 4)]
    summed = rows.select("sums", "first").mapInArrow(count, ", ".join(f"{n} double" for n in names))
    values = np.array([x or 0.0 for x in summed.agg(*[F.sum(n) for n in names]).first()])
    return values[0], values[1], values[2:]


def score_texts(docs: DataFrame, chunk_bytes: int = 8_000_000, keys_per_task: int = 2_000_000) -> DataFrame:
    """The log10 probability of every text under a model learned from rows whose ``held_out`` is false.

    ``docs`` has ``doc_id``, ``text`` (null counts as empty) and ``held_out``;
    other columns are not read.  Tokens are words with A to Z lower-cased, then
    one end.  A token follows its predecessor, or the start of the text, with its
    discounted share of what followed there.  Tokens never seen there share what
    the discounts left over, in proportion to their own discounted frequency;
    words never learned share the part that single words lost.  The
    probabilities after any token thus sum to 1.

    Returns one row per input row: ``doc_id, held_out, n_tokens, n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` (single tokens, one added
    to every count) and ``score``.  With nothing to learn from, all tokens are
    unknown and both scores are 0.
    """
    chunks = save(pack(docs.select("doc_id", "text", "held_out"), chunk_bytes), "chunks")
    n_words, n_pairs = (x or 0 for x in chunks.agg(F.sum("n_words"), F.sum("n_pairs")).first())

    def word_counts(row: dict) -> tuple[np.ndarray, np.ndarray]:
        chunk = Chunk(row)
        counts = np.bincount(chunk.codes[chunk.trained], minlength=len(chunk.words)).astype(float)
        counts[0] = (~chunk.held).sum()  # the start is the smallest key
        return chunk.words, counts[None]

    def pair_counts(row: dict) -> tuple[np.ndarray, np.ndarray]:
        chunk = Chunk(row)
        keys, _, which = chunk.pairs()
        return keys, np.bincount(which, weights=chunk.trained, minlength=len(keys))[None]

    words = save(ask(chunks, word_counts, n_words, keys_per_task), "word-counts")
    pairs = save(ask(chunks, pair_counts, n_pairs, keys_per_task), "pair-counts")
    tokens, distinct, word_spectrum = totals(words, 1)
    _, _, pair_spectrum = totals(pairs, 0)
    word_factors, pair_factors = discounts(word_spectrum), discounts(pair_spectrum)
    small = np.arange(RELIABLE + 1)
    lost = float(((small - discounted(small, word_factors)) * word_spectrum[: RELIABLE + 1]).sum())
    unknown = lost if lost > 0 else 1.0

    def frequency(counts: np.ndarray) -> np.ndarray:
        """The probability of single tokens, given how often each was learned."""
        return np.where(counts > 0, discounted(counts, word_factors), unknown) / (tokens - lost + unknown)

    joined = chunks.join(words.select("chunk", F.col("sums").alias("word_sums")), "chunk").join(
        pairs.select("chunk", F.col("sums").alias("pair_sums"), F.col("first").alias("pair_first")), "chunk"
    )

    def followers(row: dict) -> tuple[np.ndarray, np.ndarray]:
        """For each word the frequency of what follows it, and what the discounts took there; each pair counted once."""
        chunk = Chunk(row)
        _, place, _ = chunk.pairs()
        counts = unpacked(row["pair_sums"])
        own = marked(row["pair_first"], len(counts)) & (counts > 0)
        place, counts = place[own], counts[own]
        after = frequency(unpacked(row["word_sums"]))[chunk.codes[place]]
        history, size = chunk.before[place], len(chunk.words)
        return chunk.words, np.stack([
            np.bincount(history, weights=after, minlength=size),
            np.bincount(history, weights=counts - discounted(counts, pair_factors), minlength=size),
        ])

    def left_over(sums: np.ndarray) -> np.ndarray:
        """What a word gives to each unit of frequency that never followed it.

        Where discounts took nothing, it is one more occurrence, marked by a minus sign.
        """
        seen, taken = sums
        return np.where(taken > 0, taken, -1.0) / (1 - seen)

    histories = save(ask(joined, followers, n_words, keys_per_task, left_over), "histories")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = batch.slice(k, 1).to_pylist()[0]
                chunk = Chunk(row)
                _, _, which = chunk.pairs()
                counts = unpacked(row["word_sums"])
                spare = unpacked(row["history_sums"])
                total = counts + (spare < 0)
                backoff = np.where(counts > 0, np.abs(spare) / total, 1.0)
                together = unpacked(row["pair_sums"])[which]
                chance = np.where(
                    together > 0,
                    discounted(together, pair_factors) / total[chunk.before],
                    backoff[chunk.before] * frequency(counts)[chunk.codes],
                )
                known = counts[chunk.codes]
                base = np.log10((known + 1) / (tokens + distinct + 1))
                add = lambda values, starts=chunk.bounds[:-1]: pa.array(np.add.reduceat(values, starts))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()), pa.array(chunk.held), pa.array(np.diff(chunk.bounds)),
                        add((known > 0).astype(np.int64)), add(base), add(np.log10(chance)),
                    ],
                    ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"],
                )

    complete = joined.drop("pair_first").join(histories.select("chunk", F.col("sums").alias("history_sums")), "chunk")
    scored = complete.mapInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(int(tokens)).cast("long").alias("train_tokens"), "base_score", "score"
    )


def score_texts_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents; those whose crc32 of the id leaves 2 when divided by 7 are not learned from."""
    docs = read_table(spark, sf_dir, "documents")
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    return score_texts(docs.withColumn("held_out", F.coalesce(remainder == 2, F.lit(True))))
