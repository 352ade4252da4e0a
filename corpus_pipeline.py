"""A training corpus from raw documents: the stages and a function that runs them all.

Each stage takes the documents that its predecessor kept.  All but the last
return them with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from centroidal.llm import exact_copies, language, mixing, near_texts, pieces
from centroidal.llm.storage import save
from centroidal.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in one of the languages that the documents name.

    Texts without letters go, and so do those that fit none of these languages.
    If no document names its language, none can be learned, and every text with a letter stays.
    """
    model = language.fit(docs)
    if not model.languages:
        return docs.filter(docs["text"].rlike(r"\p{L}"))
    return docs.filter(model.identify("text")["known"])


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of all documents with an equal text."""
    return exact_copies.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by a similarity of 0.8 on five-word runs."""
    return near_texts.drop_near_copies(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take the documents of every source as often as its weight asks."""
    return mixing.take_mix(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents as pieces."""
    return pieces.encode_documents(docs, pieces.default_model())


STAGES = [
    ("language", known_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("mix", mixed),
    ("pieces", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the table ``documents``; each stage's result is written before the next starts."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
