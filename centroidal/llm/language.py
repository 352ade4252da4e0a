"""Language identification with error-correcting output codes.

Every language has a codeword of bits.  One linear classifier per bit reads the
letter n-grams of a text; the language whose codeword costs the least loss wins,
with reliable bits weighing more.  A text whose bits lie further from every
codeword than the code can correct is flagged as ambiguous.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from centroidal.llm.storage import save
from centroidal.sources.tables import read_table

FEATURES = 1 << 14
UNKNOWN = "und"
#: Texts in no learned language score little more than chance; below this multiple of it an ambiguous text has none.
LEAST_OVER_CHANCE = 4 / 3
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint32)


@functools.cache
def _letters() -> np.ndarray:
    """For each code point its number if it is a letter, else 0."""
    return np.array([k if chr(k).isalpha() else 0 for k in range(0x110000)], dtype=np.uint32)


def ngram_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed letter pairs and triples of the whole text and the root of each one's share.

    Letters are lower-cased; everything between two letters counts as one gap.
    Both arrays are empty if the text is null or has no letter.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    codes = _letters()[codes]
    codes = np.concatenate((np.zeros(1, np.uint32), codes, np.zeros(1, np.uint32)))
    codes = codes[np.concatenate(([True], (codes[1:] > 0) | (codes[:-1] > 0)))]
    if len(codes) < 3:
        return np.zeros(0, np.uint16), np.zeros(0, np.float32)
    pairs = codes[:-1] * _FACTORS[0] + codes[1:] * _FACTORS[1]
    triples = pairs[:-1] * _FACTORS[2] + codes[2:] * _FACTORS[0]
    hashed = np.concatenate((pairs, triples))
    hashed = (hashed ^ (hashed >> np.uint32(15))) * _FACTORS[1] >> np.uint32(18)
    counts = np.bincount(hashed, minlength=FEATURES)
    used = np.flatnonzero(counts)
    return used.astype(np.uint16), np.sqrt(counts[used] / len(hashed)).astype(np.float32)


def codewords(languages: int, bits: int = 31) -> np.ndarray:
    """One row of +1 and -1 per language.

    Up to five languages get every way to split them in two; more get the
    random code, of 200 drawn with a fixed seed, whose closest rows differ most.
    """
    if languages <= 5:
        splits = np.arange(1, max(2 ** (languages - 1), 2))
        return np.where(splits[None, :] >> np.arange(languages)[:, None] & 1, 1, -1)
    draws = np.random.default_rng(7).choice((-1, 1), (200, languages, bits))
    apart = [(bits - code @ code.T + 2 * bits * np.eye(languages)).min() for code in draws]
    return draws[int(np.argmax(apart))]


@dataclass(frozen=True)
class LanguageModel:
    """Learned languages, their codewords, the bit classifiers and each bit's reliability."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score from 0 to 1 and ambiguity of each text."""
        names, scores, unsure = [], np.zeros(len(texts)), np.zeros(len(texts), dtype=bool)
        if self.languages:
            apart = (self.code.shape[1] - self.code @ self.code.T) / 2 + len(self.code.T) * np.eye(len(self.code))
            correctable = (apart.min() - 1) // 2
        for k, text in enumerate(texts):
            used, values = ngram_features(text)
            if not len(used) or not self.languages:
                names.append(UNKNOWN)
                continue
            bits = values @ self.weights[used] + self.weights[-1]
            loss = np.exp(-self.code * bits) @ self.reliability
            best = int(np.argmin(loss))
            names.append(self.languages[best])
            share = np.exp(4 * (loss[best] - loss))
            scores[k] = 1 / share.sum()
            wrong = (self.code[best] * bits <= 0).sum()
            unsure[k] = len(self.languages) > 1 and wrong > correctable
        return names, scores, unsure

    def identify(self, text: Column | str) -> Column:
        """A struct of ``lang``, ``score``, ``ambiguous`` and ``known`` for a text column.

        ``known`` is false for texts without letters and for ambiguous ones whose
        best language scores below ``LEAST_OVER_CHANCE`` times an even share.
        """

        @F.arrow_udf("lang string, score double, ambiguous boolean, known boolean")
        def predicted(texts: pa.Array) -> pa.Array:
            names, scores, unsure = self.predict(texts.to_pylist())
            known = ~unsure | (scores * len(self.languages) >= LEAST_OVER_CHANCE)
            known &= np.array([name != UNKNOWN for name in names], dtype=bool)
            return pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(scores), pa.array(unsure), pa.array(known)],
                ["lang", "score", "ambiguous", "known"],
            )

        return predicted(text)


def fit(labelled: DataFrame, rows_per_language: int = 400, sample_rows: int = 4000) -> LanguageModel:
    """Learn from rows ``doc_id, text, lang``; rows without text, letters or ``lang`` teach nothing.

    The classifiers are fitted on a bounded sample: per language the
    ``rows_per_language`` rows with the smallest hash of ``doc_id``, fewer if all
    languages together would pass ``sample_rows``.  Whole texts are read.  An
    empty table gives a model that calls every text ``und``.
    """
    usable = labelled.filter("lang IS NOT NULL AND text IS NOT NULL")
    known = [r[0] for r in usable.select("lang").distinct().orderBy("lang").limit(sample_rows).collect()]
    each = max(1, min(rows_per_language, sample_rows // max(len(known), 1)))
    order = W.partitionBy("lang").orderBy(F.xxhash64("doc_id", F.lit("language")), "doc_id")
    chosen = usable.select("doc_id", "lang").withColumn("n", F.row_number().over(order)).filter(F.col("n") <= each)
    chosen = save(chosen.select("doc_id").distinct(), "language-sample")

    @F.arrow_udf("used binary, share binary")
    def features(texts: pa.Array) -> pa.Array:
        pairs = [ngram_features(text) for text in texts.to_pylist()]
        columns = [pa.array([pair[k].tobytes() for pair in pairs], pa.binary()) for k in (0, 1)]
        return pa.StructArray.from_arrays(columns, ["used", "share"])

    sample = usable.join(chosen, "doc_id", "left_semi").select("doc_id", "lang", features("text").alias("f"))
    rows = sorted(r for r in sample.collect() if r["f"]["used"])
    languages = sorted({r["lang"] for r in rows})
    code = codewords(len(languages)) if languages else np.zeros((0, 1))
    inputs = np.zeros((len(rows), FEATURES + 1), dtype=np.float32)
    inputs[:, -1] = 1
    for k, r in enumerate(rows):
        inputs[k, np.frombuffer(r["f"]["used"], np.uint16)] = np.frombuffer(r["f"]["share"], np.float32)
    wanted = code[[languages.index(r["lang"]) for r in rows]].astype(float)
    inverse = np.linalg.inv((inputs @ inputs.T).astype(float) + 0.01 * np.eye(len(rows)))
    dual = inverse @ wanted
    # Each row's output had it been left out tells how far a bit can be trusted.
    unseen = wanted - dual / np.diag(inverse)[:, None]
    error = np.clip(((unseen * wanted) <= 0).mean(axis=0) if len(rows) else np.zeros(code.shape[1]), 0.001, 0.499)
    trust = np.log((1 - error) / error)
    return LanguageModel(languages, code, (inputs.T @ dual).astype(np.float32), trust / trust.sum())


def identify_languages(docs: DataFrame, holdout: int = 5) -> DataFrame:
    """Predict the language of every row of ``docs`` from its text alone.

    Rows whose crc32 of ``doc_id`` leaves 0 when divided by ``holdout`` are never
    learned from (a null ``doc_id`` is held out too).  Returns ``doc_id,
    held_out, lang_pred, score, ambiguous``; a text that is null or has no letter
    is ``und`` with score 0.
    """
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % holdout
    held_out = F.coalesce(remainder == 0, F.lit(True))
    model = fit(docs.filter(~held_out).select("doc_id", "text", "lang"))
    found = docs.select("doc_id", held_out.alias("held_out"), model.identify("text").alias("found"))
    return found.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous"
    )


def identify_languages_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of all documents."""
    return identify_languages(read_table(spark, sf_dir, "documents"))
