"""Words of whole texts as 64-bit hashes, computed for many texts at once.

A word is a run of bytes other than space and the five control characters
from tab to carriage return.  Texts are handled as UTF-8 bytes, in which those
separators never occur inside a character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The pattern of a word, for the same rule in SQL and DataFrame expressions.
WORD = r"[^\x20\x09-\x0D]+"

_RANDOM = np.random.default_rng(20240517)
_BYTE = _RANDOM.integers(0, 2**64, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def powers(base: np.uint64, count: int) -> np.ndarray:
    """``base`` to the powers 0 to ``count - 1``, modulo 2**64."""
    out = np.full(max(count, 1), base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the information of each value over all of its 64 bits."""
    values = (values ^ (values >> np.uint64(30))) * _MIX
    return values ^ (values >> np.uint64(29))


def text_slices(batch: pa.RecordBatch, column: str, limit: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text each (one row at least)."""
    if not len(batch):
        return
    sizes = np.nan_to_num(np.asarray(pc.binary_length(batch[column]).to_numpy(zero_copy_only=False), dtype=float))
    group = np.cumsum(sizes) // limit
    starts = np.flatnonzero(np.diff(group, prepend=-1.0))
    for start, end in zip(starts, [*starts[1:], len(sizes)], strict=True):
        yield batch.slice(start, end - start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, joined, and the bounds of each; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_bounds(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and for each text the number of words before it."""
    inside = ~_SPACE[data]
    first = np.zeros(len(data) + 1, dtype=bool)
    first[bounds] = True  # a text's end always ends its last word
    before = np.concatenate(([False], inside))
    after = np.concatenate((inside, [False]))
    starts = np.flatnonzero(after & (first | ~before))
    ends = np.flatnonzero(before & (first | ~after))
    return starts, ends, np.searchsorted(starts, bounds)


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of all texts, and the bounds of each text in that list.

    ``lower`` treats the letters A to Z like a to z.
    """
    data, bounds = text_bytes(texts)
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
    starts, ends, per_text = word_bounds(data, bounds)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), per_text
    lengths = ends - starts
    within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    terms = _BYTE[data[np.repeat(starts, lengths) + within]] * powers(_BASE, int(lengths.max()))[within]
    return mix(np.add.reduceat(terms, np.cumsum(lengths) - lengths)), per_text


def window_hashes(words: np.ndarray, length: int, base: int = 0xD6E8FEB86659FD93) -> np.ndarray:
    """A hash of each run of ``length`` words; run i starts at word i."""
    count = max(len(words) - length + 1, 0)
    out = np.zeros(count, dtype=np.uint64)
    for k in range(length if count else 0):
        out = out * np.uint64(base) + words[k : k + count]
    return mix(out)
