"""Encoding texts as SentencePiece pieces with further segmentations, and decoding them.

The ids of a text are those of the model's own merges, found once for every
distinct word of many texts.  Its scores are merge ranks, whose best sum is often
another segmentation, so the sums only rank the further ones.  For these, the
pieces that match inside a word form a lattice.  Forward Viterbi scores give the
best path of all distinct words at once; then an A* search runs backward through
a word's lattice, with the forward scores as its exact heuristic, so paths leave
the queue from best to worst.
"""

from __future__ import annotations

import functools
import heapq
import itertools
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.llm.words import mix, text_slices
from centroidal.sources.tables import read_table

GAP = "▁"
_BASE = np.uint64(0xD1342543DE82EF95)
_SLOT = 20

ENCODED = "ids array<int>, nbest array<struct<score double, changes array<struct<at int, pieces int, ids array<int>>>>>"
_CHANGE = pa.struct([("at", pa.int32()), ("pieces", pa.int32()), ("ids", pa.list_(pa.int32()))])
_NBEST = pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(_CHANGE))]))


def expand(counts: np.ndarray) -> np.ndarray:
    """0 to ``count - 1`` for each of ``counts``, one after the other."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def word_hashes(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, step: int = 100_000) -> np.ndarray:
    """A hash of each word of a text of code points; about ``step`` of these are widened at a time, to save memory."""
    powers = np.multiply.accumulate(np.full(lengths.max(), _BASE, dtype=np.uint64))
    edges = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(codes), step)), len(starts)))
    out = np.empty(len(starts), dtype=np.uint64)
    for a, b in itertools.pairwise(edges):
        own = codes[starts[a] : starts[b - 1] + lengths[b - 1]].astype(np.uint64) + np.uint64(1)
        out[a:b] = np.add.reduceat(mix(own) * powers[expand(lengths[a:b])], starts[a:b] - starts[a])
    return mix(out)


def repeated(ids: np.ndarray, counts: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the words ``which``, joined, and where each word starts; ``ids`` holds ``counts`` for each distinct one."""
    offset, used = np.cumsum(counts) - counts, counts[which]
    return ids[np.repeat(offset[which], used) + expand(used)], np.concatenate(([0], np.cumsum(used)))


def change(old: np.ndarray, new: np.ndarray) -> dict:
    """The single change that turns ``old`` into ``new``, without the ids they share at both ends."""
    short = min(len(old), len(new))
    differ = np.flatnonzero(old[:short] != new[:short])
    at = int(differ[0]) if len(differ) else short
    differ = np.flatnonzero(old[len(old) - short + at :][::-1] != new[len(new) - short + at :][::-1])
    same = int(differ[0]) if len(differ) else short - at
    return {"at": at, "pieces": len(old) - at - same, "ids": new[at : len(new) - same]}


@dataclass(frozen=True)
class Paths:
    """Segmentations of distinct words: ids joined, their number, the score, and how much less the second best scores."""

    ids: np.ndarray
    counts: np.ndarray
    score: np.ndarray
    less: np.ndarray


@functools.lru_cache(maxsize=2)
def merger(content: bytes) -> sentencepiece.SentencePieceProcessor:
    """The model with the given file content, read once per process."""
    return sentencepiece.SentencePieceProcessor(model_proto=content)


@dataclass(frozen=True)
class PieceModel:
    """Pieces and scores of a model file and its content; byte pieces spell characters that no piece covers."""

    pieces: list[str]
    scores: np.ndarray
    normal: np.ndarray
    first_byte: int
    content: bytes

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a model whose pieces keep the text as it is, with byte pieces for unknown characters."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        count = model.get_piece_size()
        pieces = [model.id_to_piece(k) for k in range(count)]
        if model.normalize(" Ａ  b\t") != f"{GAP}{GAP}Ａ{GAP}{GAP}b\t" or "<0x00>" not in pieces:
            raise ValueError(f"{path} changes texts or has no byte pieces")
        if any(GAP in piece.lstrip(GAP) for piece in pieces):
            raise ValueError(f"{path} has pieces that reach over the end of a word")
        special = [model.is_byte(k) or model.is_control(k) or model.is_unknown(k) for k in range(count)]
        scores = np.array([model.get_score(k) for k in range(count)])
        return cls(pieces, scores, ~np.array(special), pieces.index("<0x00>"), model.serialized_model_proto())

    @cached_property
    def unknown(self) -> float:
        """The score of a character that no piece covers."""
        return float(self.scores[self.normal].min()) - 10

    @cached_property
    def padded_scores(self) -> np.ndarray:
        """All scores, and minus infinity for -1."""
        return np.append(self.scores, -np.inf)

    @cached_property
    def id_scores(self) -> np.ndarray:
        """What each id adds to a score: the first byte of a character without piece counts for all of them."""
        out = np.where(self.normal, self.scores, 0.0)
        lead = np.arange(256) & 0xC0 != 0x80
        out[self.first_byte : self.first_byte + 256] = np.where(lead, self.unknown, 0.0)
        return out

    @cached_property
    def numbers(self) -> dict[str, int]:
        return {self.pieces[k]: int(k) for k in np.flatnonzero(self.normal)}

    @cached_property
    def longest(self) -> int:
        return max(map(len, self.numbers))

    @cached_property
    def table(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
        """Sorted hashes of all pieces, their ids, where each range of hashes starts, and the fullest range."""
        hashes = []
        for piece in self.numbers:
            value = np.zeros(1, dtype=np.uint64)
            for code in piece:
                value = value * _BASE + np.uint64(ord(code) + 1)
            hashes.append(mix(value)[0])
        order = np.argsort(hashes)
        hashes, ids = np.array(hashes, dtype=np.uint64)[order], np.array([*self.numbers.values()], dtype=np.int32)[order]
        slots = (hashes >> np.uint64(64 - _SLOT)).astype(np.int64)
        first = np.full(1 << _SLOT, -1, dtype=np.int32)
        first[slots[::-1]] = np.arange(len(slots))[::-1]
        return hashes, ids, first, int(np.bincount(slots).max())

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """The id of the piece with each hash, or -1."""
        known, ids, first, fullest = self.table
        flat = hashes.ravel()
        found = np.full(flat.shape, -1, dtype=np.int32)
        start = first[(flat >> np.uint64(64 - _SLOT)).view(np.int64)]
        there = np.flatnonzero(start >= 0)
        start, wanted = start[there], flat[there]
        for k in range(fullest):
            at = np.minimum(start + k, len(known) - 1)
            same = np.flatnonzero(known[at] == wanted)
            found[there[same]] = ids[at[same]]
        return found.reshape(hashes.shape)

    def best(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Best segmentation of words of one length, given as rows of code points.

        Returns the ids of all words joined (a character without piece as -1 minus
        its code point), their number per word, the score, and how much less the
        second best segmentation scores.
        """
        codes = np.ascontiguousarray(codes.T)  # one row per position, so steps run over all words at once
        length, words = codes.shape
        spans = min(self.longest, length)
        ids, gain, value = [], [], np.zeros((length, words), dtype=np.uint64)
        for span in range(1, spans + 1):
            value = value[: length - span + 1] * _BASE + codes[span - 1 :] + np.uint64(1)
            found = self.lookup(mix(value))
            score = self.padded_scores[found]
            if span == 1:
                score = np.where(found >= 0, score, self.unknown)
                found = np.where(found >= 0, found, -codes.astype(np.int64) - 1).astype(np.int32)
            ids.append(found)
            gain.append(score)
        forward = np.full((length + 1, words), -np.inf)
        forward[0] = 0
        last = np.zeros((length + 1, words), dtype=np.int8)
        backward = np.full((length + 1, words), -np.inf)
        backward[length] = 0
        for end in range(1, length + 1):
            for span in range(1, min(spans, end) + 1):
                score = forward[end - span] + gain[span - 1][end - span]
                np.copyto(last[end], span, where=score > forward[end])
                np.maximum(forward[end], score, out=forward[end])
                start = length - end
                np.maximum(backward[start], gain[span - 1][start] + backward[start + span], out=backward[start])
        rows, end, path, owner = np.arange(words), np.full(words, length), [], []
        while len(rows):
            span = last[end, rows]
            end = end - span
            taken = np.empty(len(rows), dtype=np.int32)
            for k in np.flatnonzero(np.bincount(span)):
                same = np.flatnonzero(span == k)
                at = (end[same], rows[same])
                taken[same] = ids[k - 1][at]
                gain[k - 1][at] = -np.inf  # what is left belongs to other segmentations
            path.append(taken)
            owner.append(rows)
            rows, end = rows[end > 0], end[end > 0]
        second = np.full(words, -np.inf)
        for span in range(1, spans + 1):
            through = forward[: length - span + 1] + gain[span - 1] + backward[span:]
            np.maximum(second, through.max(axis=0), out=second)
        order = np.argsort(np.concatenate(owner[::-1]), kind="stable")
        counts = np.bincount(np.concatenate(owner), minlength=words)
        return np.concatenate(path[::-1])[order], counts, forward[length], forward[length] - second

    def spelled(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters without piece by their byte pieces."""
        missing = np.flatnonzero(ids < 0)
        if not len(missing):
            return ids, counts
        spelt = [chr(-ids[k] - 1).encode("utf-8", "replace") for k in missing]
        more = np.ones(len(ids), dtype=np.int64)
        more[missing] = [len(b) for b in spelt]
        owner = np.repeat(np.arange(len(counts)), counts)
        out = np.repeat(ids, more)
        out[out < 0] = np.frombuffer(b"".join(spelt), dtype=np.uint8).astype(np.int32) + self.first_byte
        return out, np.bincount(owner, weights=more, minlength=len(counts)).astype(np.int64)

    def merged(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids that merging gives for some words that start with ``GAP``, joined, and their number per word."""
        found = merger(self.content).encode([word[1:] for word in words], out_type=int, num_threads=1)
        found = [ids or [self.numbers[GAP]] for ids in found]  # the library puts the first gap back, but not before nothing
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(itertools.chain.from_iterable(found), np.int32, counts.sum()), counts

    def search(self, word: str, n: int) -> list[tuple[float, list[int]]]:
        """The ``n`` best segmentations of a word (its spaces as ``GAP``), best first."""
        into: list[list[tuple[int, float, int]]] = [[] for _ in range(len(word) + 1)]
        forward = [0.0] + [-np.inf] * len(word)
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - self.longest), end):
                piece = self.numbers.get(word[start:end])
                if piece is None and end - start > 1:
                    continue
                score = self.unknown if piece is None else float(self.scores[piece])
                into[end].append((start, score, -ord(word[start]) - 1 if piece is None else piece))
                forward[end] = max(forward[end], forward[start] + score)
        queue: list[tuple[float, int, int, float, tuple]] = [(-forward[-1], 0, len(word), 0.0, ())]
        found, turn = [], 0
        while queue and len(found) < n:
            _, _, at, behind, path = heapq.heappop(queue)
            if at == 0:
                ids = []
                while path:
                    piece, path = path
                    ids += [piece] if piece >= 0 else [self.first_byte + b for b in chr(-piece - 1).encode("utf-8", "replace")]
                found.append((behind, ids))
                continue
            for start, score, piece in into[at]:
                turn += 1
                total = behind + score
                heapq.heappush(queue, (-(forward[start] + total), turn, start, total, (piece, path)))
        return found

    def encode(self, texts: list[str | None], n: int = 1) -> list[dict]:
        """``ids``, ``score`` and ``nbest`` for some texts; null and empty ones have no pieces and score 0."""
        texts = [f"{GAP}{text.replace(' ', GAP)}" if text else "" for text in texts]
        content = "".join(texts).encode("utf-32-le", "replace")
        whole, codes = content.decode("utf-32-le"), np.frombuffer(content, dtype=np.uint32)
        bounds = np.concatenate(([0], np.cumsum([len(text) for text in texts])))
        if not len(codes):
            return [{"ids": np.zeros(0, np.int32), "score": 0.0, "nbest": []} for _ in texts]
        gap = codes == ord(GAP)
        first = gap & ~np.concatenate(([False], gap[:-1]))
        first[bounds[:-1][np.diff(bounds) > 0]] = True
        starts = np.flatnonzero(first)
        lengths = np.diff(np.concatenate((starts, [len(codes)])))
        _, one, which = np.unique(word_hashes(codes, starts, lengths), return_index=True, return_inverse=True)
        distinct = [whole[k : k + size] for k, size in zip(starts[one].tolist(), lengths[one].tolist(), strict=True)]
        ids, counts = self.merged(distinct)
        joined, before = repeated(ids, counts, which)
        word_scores = np.add.reduceat(self.id_scores[ids], np.cumsum(counts) - counts)
        words = np.searchsorted(starts, bounds)
        if n > 1:
            lattice = self.lattice_paths(codes, starts[one], lengths[one])
            others, others_before = repeated(lattice.ids, lattice.counts, which)
        out = []
        for a, b in itertools.pairwise(words):
            best, nbest = joined[before[a] : before[b]], []
            if n > 1 and b > a:
                own = which[a:b]
                nbest = self.alternatives(
                    best, others[others_before[a] : others_before[b]], others_before[a : b + 1] - others_before[a],
                    float(lattice.score[own].sum()), lattice.less[own], lambda w, own=own: distinct[own[w]], n,
                )
            out.append({"ids": best, "score": float(word_scores[which[a:b]].sum()), "nbest": nbest})
        return out

    def lattice_paths(self, codes: np.ndarray, starts: np.ndarray, size: np.ndarray) -> Paths:
        """The path with the best score for each word, given by its start and size; words of one length go together."""
        ids, counts, score, less = [], np.zeros(len(size), np.int64), np.zeros(len(size)), np.zeros(len(size))
        order = np.argsort(size, kind="stable")
        edges = np.flatnonzero(np.diff(size[order], prepend=0, append=0))
        for a, b in itertools.pairwise(edges):
            step = max(1, 60_000 // int(size[order[a]]))
            for k in range(a, b, step):
                own = order[k : min(k + step, b)]
                own_ids, own_counts, score[own], less[own] = self.best(codes[starts[own, None] + np.arange(size[own[0]])])
                own_ids, counts[own] = self.spelled(own_ids, own_counts)
                ids.append(own_ids)
        place = np.empty(len(size), np.int64)
        place[order] = np.cumsum(counts[order]) - counts[order]
        return Paths(np.concatenate(ids)[np.repeat(place, counts) + expand(counts)], counts, score, less)

    def alternatives(
        self, best: np.ndarray, path: np.ndarray, before: np.ndarray, total: float, less: np.ndarray, word, n: int
    ) -> list[dict]:
        """The ``n - 1`` segmentations of a text with the best scores, other than ``best``, each as changes to the one before.

        ``path`` is the one with the best score, ``total``; its word ``w`` starts at
        ``before[w]``.  In the ``n`` best, at most the ``n - 1`` words whose second
        best path costs least differ from it.
        """
        near = np.argsort(less, kind="stable")[: n - 1] if len(less) <= n else np.argpartition(less, n - 2)[: n - 1]
        near = [int(w) for w in sorted(near) if np.isfinite(less[w])]
        paths = [self.search(word(w), n) for w in near]
        cost = lambda choice: sum(p[0][0] - p[c][0] for p, c in zip(paths, choice, strict=True))
        start = (0,) * len(near)
        queue, seen, out, last = [(0.0, start)], {start}, [], best
        while queue and len(out) < n - 1:
            less_by, choice = heapq.heappop(queue)
            parts, end = [], 0
            for w, p, c in zip(near, paths, choice, strict=True):
                if c or p[0][1] != path[before[w] : before[w + 1]].tolist():
                    parts += [path[end : before[w]], np.array(p[c][1], np.int32)]
                    end = before[w + 1]
            ids = np.concatenate([*parts, path[end:]])
            if not np.array_equal(ids, best):
                out.append({"score": total - less_by, "changes": [change(last, ids)]})
                last = ids
            for k in range(len(near)):
                following = (*choice[:k], choice[k] + 1, *choice[k + 1 :])
                if following[k] < len(paths[k]) and following not in seen:
                    seen.add(following)
                    heapq.heappush(queue, (cost(following), following))
        return out

    @cached_property
    def spelling(self) -> list[bytes]:
        """What each id stands for: nothing for control pieces."""
        out = [piece.replace(GAP, " ").encode() if own else b"" for piece, own in zip(self.pieces, self.normal, strict=True)]
        out[self.first_byte : self.first_byte + 256] = [bytes([b]) for b in range(256)]
        return out

    def decode(self, ids: list[int]) -> str:
        """The text of some ids, without the space put before its first word."""
        return b"".join(map(self.spelling.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


def encode_documents(docs: DataFrame, model: PieceModel, n: int = 3, slice_bytes: int = 1_000_000) -> DataFrame:
    """Encode every row of ``docs`` and decode it again: ``doc_id, n_pieces, score, ids, nbest, restored``.

    The ``ids`` are those that the model's merges give.  ``nbest`` has the ``n - 1``
    other segmentations with the best sums of piece scores, which can pass that of
    the ids.  Each is given by its changes to the one before, the first to the ids:
    from piece ``at`` on, ``pieces`` pieces become ``ids``.  ``restored`` tells
    whether decoding the ids gives back the text; null counts as empty.

    Rows with null or repeated ids are encoded like others; other columns of
    ``docs`` are not read.  Results leave a task for every ``slice_bytes`` of text.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", slice_bytes):
                texts = [text or "" for text in part["text"].to_pylist()]
                rows = model.encode(texts, n)
                counts = [len(r["ids"]) for r in rows]
                bounds = pa.array(np.concatenate(([0], np.cumsum(counts))).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"], pa.array(counts, pa.int32()), pa.array([r["score"] for r in rows], pa.float64()),
                        pa.ListArray.from_arrays(bounds, pa.array(np.concatenate([r["ids"] for r in rows]).astype(np.int32))),
                        pa.array([r["nbest"] for r in rows], _NBEST),
                        pa.array([model.decode(r["ids"].tolist()) == text for r, text in zip(rows, texts, strict=True)]),
                    ],
                    ["doc_id", "n_pieces", "score", "ids", "nbest", "restored"],
                )

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, n_pieces int, score double, {ENCODED}, restored boolean")


def decode_pieces(ids: Column | str, model: PieceModel) -> Column:
    """The text of a column of ids; a null list gives null."""

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        return pa.array([model.decode(own.values.to_numpy().tolist()) if own.is_valid else None for own in lists], pa.string())

    return decode(ids)


def default_path() -> str:
    """The piece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def default_model() -> PieceModel:
    return PieceModel.load(default_path())


def encode_documents_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode all documents, with two further segmentations each, and decode them."""
    return encode_documents(read_table(spark, sf_dir, "documents"), default_model())
