"""Finding stretches of text that repeat the same words over and over, by block convolution.

A run with period q holds words that equal those q places further on.  Periods are
searched by scale: a run with a period between 2B and 4B contains an aligned block
of B words that occurs again at the distance of the period.  The sum of squared
differences between a block and every place of the window behind it comes from one
convolution, done exactly in integers by a number-theoretic transform; places where
it is zero give distances, and each distance is extended to a whole run.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centroidal.llm.words import mix, text_slices, window_hashes, word_hashes

#: A prime with transforms of up to 2**23 values, and a generator of its powers.
PRIME, GENERATOR = 998_244_353, 3

RUNS = "n_words long, runs array<struct<start long, length long, period long>>, collapsed string"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Number-theoretic transform of each row (not divided by the length if ``inverse``)."""
    count, size = rows.shape
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    if inverse:
        root = pow(root, -1, PRIME)
    prime, half, stride = np.uint64(PRIME), size // 2, 1
    while half:
        turns = np.ones(half, dtype=np.uint64)
        for k in (1 << b for b in range(half.bit_length() - 1)):
            turns[k : 2 * k] = turns[:k] * np.uint64(pow(root, stride * k, PRIME)) % prime
        a, b = np.moveaxis(rows.reshape(count, 2, half, stride), 1, 0)
        out = np.empty((count, half, 2, stride), dtype=np.uint64)
        out[:, :, 0] = (a + b) % prime
        out[:, :, 1] = (a + prime - b) * turns[:, None] % prime
        rows, half, stride = out, half // 2, stride * 2
    return rows.reshape(count, size)


def differences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Sum of squared differences between each block and every place of its window where it fits.

    Sums must stay below ``PRIME``.
    """
    length, width = blocks.shape[1], windows.shape[1]
    size, prime = 1 << (width - 1).bit_length(), np.uint64(PRIME)
    wide = lambda rows: np.pad(rows, ((0, 0), (0, size - rows.shape[1])))
    products = transform(wide(blocks), inverse=True) * transform(wide(windows)) % prime
    products = transform(products, inverse=True)[:, : width - length + 1] * np.uint64(pow(size, -1, PRIME)) % prime
    squares = np.pad(np.cumsum(windows * windows, axis=1), ((0, 0), (1, 0)))
    own = (blocks * blocks).sum(axis=1, keepdims=True)
    return (own + squares[:, length:] - squares[:, : width - length + 1] + np.uint64(2) * (prime - products)) % prime


def next_same(values: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Distance from each value to the next equal one of the same text; very large if there is none."""
    keys = mix(values + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    out = np.full(len(values), np.iinfo(np.int64).max)
    same = keys[order[1:]] == keys[order[:-1]]
    out[order[:-1][same]] = (order[1:] - order[:-1])[same]
    return out


def repeated_blocks(
    words: np.ndarray, bounds: np.ndarray, returns: np.ndarray, length: int, least: int, most: int
) -> tuple[np.ndarray, np.ndarray]:
    """Places of aligned blocks of ``length`` words that occur again, and at which distances below ``most``.

    ``returns`` tells how soon the three words at each place come again; a block
    can only occur again if all its threes do.
    """
    counts = np.maximum(np.diff(bounds) - least, 0) // length  # a block and what follows it must fit into its text
    offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    at, end = np.repeat(bounds[:-1], counts) + offset * length, np.repeat(bounds[1:], counts)
    if not len(at):
        return at, at
    # reduceat takes ranges by pairs of edges; the odd ones lie between blocks.
    edges = np.stack([at, at + length - 2], axis=1).ravel()
    again = np.maximum.reduceat(np.append(returns, 0), edges)[::2] < most
    at, end = at[again], end[again]
    bits = min(8, (PRIME.bit_length() - 1 - length.bit_length()) // 2)
    values = np.append(words & np.uint64(2**bits - 1), np.zeros(most + length, np.uint64))
    width = most - least + length - 1
    found = []
    step = max(1, (1 << 19) // (4 * length))
    for k in range(0, len(at), step):
        own = at[k : k + step, None]
        zero = differences(values[own + np.arange(length)], values[own + least + np.arange(width)]) == 0
        block, distance = np.nonzero(zero)
        start, distance = at[k + block], distance + least
        inside = start + distance + length <= end[k + block]
        found.append((start[inside], distance[inside]))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True)) if found else (at, at)


def first_difference(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading values are equal, looked up in growing steps."""
    start, step = 0, 64
    while start < len(a):
        differ = a[start : start + step] != b[start : start + step]
        if differ.any():
            return start + int(differ.argmax())
        start, step = start + step, step * 2
    return len(a)


def extend(words: np.ndarray, at: np.ndarray, distance: np.ndarray, length: int, runs: dict, shortest: int) -> None:
    """Add to ``runs`` (start and end to period) the runs of one text that its repeated blocks lie in."""

    def left(start: int, end: int, period: int) -> np.ndarray:
        """The blocks that do not lie in this stretch, which a multiple of the period cannot extend."""
        return (at < start) | (at + length + distance > end) | (distance % period != 0)

    order = np.lexsort((at, distance))
    at, distance = at[order], distance[order]
    for (start, end), period in runs.items():
        keep = left(start, end, period)
        at, distance = at[keep], distance[keep]
    while len(at):
        own, period = int(at[0]), int(distance[0])
        after = first_difference(words[own : len(words) - period], words[own + period :])
        before = first_difference(words[:own][::-1], words[period : own + period][::-1])
        start, end = own - before, own + after + period
        if after < length:  # the shortened values agreed, the words do not
            keep = np.arange(len(at)) > 0
        elif end - start >= 2 * period:
            if end - start >= shortest:
                runs.setdefault((start, end), period)
            keep = left(start, end, period)
        else:
            keep = (distance != period) | (at < start) | (at + length + period > end)
        at, distance = at[keep], distance[keep]


def find_runs(words: np.ndarray, bounds: np.ndarray, shortest: int = 12) -> list[list[tuple[int, int, int]]]:
    """For each text its runs as ``start, length, period``, sorted.

    ``words`` holds the hashes of all words, text after text.  A run is as long as
    its period allows, at least two periods and ``shortest`` words.
    """
    if shortest < 9:
        raise ValueError("runs of fewer than 9 words can lie between the blocks of the first scale")
    runs: list[dict[tuple[int, int], int]] = [{} for _ in bounds[1:]]
    text = np.repeat(np.arange(len(runs)), np.diff(bounds))
    returns = next_same(window_hashes(words, 3), text[: max(len(words) - 2, 0)])
    returns = np.append(returns, np.full(len(words) - len(returns), np.iinfo(np.int64).max))
    longest = int(np.diff(bounds).max(initial=0))
    # Runs with periods below 8 repeat at least 5 words in a row, which hold an aligned block of 3.
    length, least, most = 3, 1, 8
    while 2 * least <= longest:
        at, distance = repeated_blocks(words, bounds, returns, length, least, most)
        owner = text[at]
        order = np.argsort(owner, kind="stable")
        for a, b in itertools.pairwise(np.flatnonzero(np.diff(owner[order], prepend=-1, append=-1))):
            k, own = owner[order[a]], order[a:b]
            extend(words[bounds[k] : bounds[k + 1]], at[own] - bounds[k], distance[own], length, runs[k], shortest)
        length, least, most = most // 2, most, most * 2
    return [sorted((start, end - start, period) for (start, end), period in own.items()) for own in runs]


def periodic_runs(text: Column | str, shortest: int = 12) -> Column:
    """A struct ``RUNS`` for a text column: its number of words, its runs, and the text with each run cut to one period.

    A word is a run of characters other than space and tab to carriage return,
    counted from 0.  A run is a stretch of ``shortest`` words or more that repeats
    its first ``period`` words, the fewest possible, at least twice, and that no
    neighbouring word extends.  Runs are sorted by start, then period.  ``collapsed``
    leaves out each word that lies in any run behind the run's first ``period``
    words, and joins the others by one space.  Null and empty texts have no words.

    Words are compared by 64-bit hashes.
    """

    @F.arrow_udf(RUNS)
    def find(texts: pa.Array) -> pa.Array:
        counts, found, collapsed = [], [], []
        for part in text_slices(pa.record_batch([texts], ["text"]), "text"):
            words, bounds = word_hashes(part["text"])
            counts.append(np.diff(bounds))
            own = find_runs(words, bounds, shortest)
            found.append(pa.array([[dict(zip(_RUN.names, run, strict=True)) for run in runs] for runs in own], pa.list_(_RUN)))
            left = []
            for content, runs in zip(part["text"].to_pylist(), own, strict=True):
                content = (content or "").encode().split()  # bytes split at exactly the six separators
                edges = np.zeros(len(content) + 1, dtype=np.int64)
                for start, length, period in runs:
                    edges[start + period] += 1
                    edges[start + length] -= 1
                if runs:
                    content = list(itertools.compress(content, np.cumsum(edges[:-1]) == 0))
                left.append(b" ".join(content).decode())
            collapsed.append(pa.array(left, pa.string()))
        if not counts:
            return pa.array([], pa.struct([("n_words", pa.int64()), ("runs", pa.list_(_RUN)), ("collapsed", pa.string())]))
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(counts)), pa.concat_arrays(found), pa.concat_arrays(collapsed)],
            ["n_words", "runs", "collapsed"],
        )

    return find(text)


def collapse_runs(docs: DataFrame, shortest: int = 12) -> DataFrame:
    """``doc_id`` and the columns of ``periodic_runs`` for every row of ``docs``; other columns are not read."""
    return docs.select("doc_id", periodic_runs("text", shortest).alias("r")).select("doc_id", "r.*")
