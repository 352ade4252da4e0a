"""Finding license notices by diagonal voting: runs of words shared with templates vote for where one lies.

Every run of ``length`` words of a text is joined to the places of the same run
in the templates.  A hit votes for the diagonal ``place in text - place in
template``.  A verbatim copy puts all its votes on one diagonal; each word left
out or put in moves the rest to a neighbouring one, so neighbours are merged.
All steps are DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from centroidal.sources.tables import read_table

#: A word of a lower-cased text: letters a to z, digits, and everything outside ASCII.
#: Java matches this list of ranges several times faster than the same class negated.
WORD = "[a-z0-9\x80-\U0010FFFF]+"

#: Names of licenses, found where all their words stand in a row.
PHRASES = [("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license")]

#: Usual notices, found also with some words changed.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
]


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def run_at(words: Column, place: Column, length: int) -> Column:
    """The ``length`` words from ``place`` (counted from 0) on, joined by spaces; fewer at the end."""
    return F.array_join(F.slice(words, place + 1, length), " ")


def runs_of(words: Column, length: int) -> Column:
    """All runs of ``length`` words, each joined by spaces; none if there are fewer words."""
    starts = F.slice(words, 1, F.greatest(F.size(words) - length + 1, F.lit(0)))
    return F.transform(starts, lambda _, k: run_at(words, k, length))


def template_runs(
    spark: SparkSession, phrases: Iterable[tuple[str, str]], notices: Iterable[tuple[str, str]], length: int
) -> DataFrame:
    """The runs of all templates: ``template, label, whole, total, place, run, run_hash``."""
    rows = [(*t, True) for t in phrases] + [(*t, False) for t in notices]
    short = [text for _, text, _ in rows if len(text.split(" ")) < length]
    if short:
        raise ValueError(f"templates need {length} words at least: {short}")
    templates = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], "template int, label string, text string, whole boolean")
    runs = runs_of(F.split("text", " "), length)
    found = templates.select("template", "label", "whole", F.size(runs).alias("total"), F.posexplode(runs).alias("place", "run"))
    return found.withColumn("run_hash", F.xxhash64("run"))


def license_places(
    docs: DataFrame,
    phrases: Iterable[tuple[str, str]] = PHRASES,
    notices: Iterable[tuple[str, str]] = NOTICES,
    length: int = 2,
    slack: int = 4,
    least: float = 0.8,
) -> DataFrame:
    """Every place in ``docs`` where a template stands.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read.  Returns
    ``doc_id``, ``text_key`` (a hash of the text, which tells apart rows with the
    same ``doc_id``), ``label``, ``whole``, ``start`` and ``end`` (words from 0,
    ``end`` excluded) and ``share``, the part of the template's runs found there.

    A phrase counts where all its words stand in a row.  A notice counts where
    ``least`` of its runs lie on diagonals within ``slack`` of the strongest one.
    Words are compared as well as their hashes.  Equal rows give their places once.
    """
    phrases, notices = list(phrases), list(notices)
    templates = F.broadcast(template_runs(docs.sparkSession, phrases, notices, length))  # as large as the templates given
    words = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"), words_of(F.col("text")).alias("words"))
    # Most words stand in no template, so no run is built from them on.  The outer form gives a text without
    # words a null; for the other form Spark would look for such texts first and cut each into words once more.
    places = words.select("doc_id", "text_key", "words", F.posexplode_outer("words").alias("at", "word"))
    known = sorted({word for _, template in [*phrases, *notices] for word in template.split(" ")})
    runs = places.filter(F.col("word").isin(known)).withColumn("found", run_at(F.col("words"), F.col("at"), length))
    same = (F.xxhash64("found") == F.col("run_hash")) & (F.col("found") == F.col("run"))
    text = ["doc_id", "text_key", "template", "label", "whole", "total"]
    diagonals = (
        runs.join(templates, same)
        .groupBy(*text, (F.col("at") - F.col("place")).alias("diagonal"))
        .agg(F.collect_set("place").alias("places"))
    )
    # Phrases and notices go through the same steps, so the texts are read once.
    near = Window.partitionBy("doc_id", "text_key", "template").orderBy("diagonal").rangeBetween(-slack, slack)
    merged = (
        diagonals.withColumn("start", F.col("diagonal") + F.array_min("places"))
        .withColumn("end", F.col("diagonal") + F.array_max("places") + length)
        .withColumn("strongest", F.max(F.struct(F.size("places").alias("votes"), (-F.col("diagonal")).alias("first"))).over(near))
        .withColumn("first", F.min("start").over(near))
        .withColumn("last", F.max("end").over(near))
        .withColumn("shared", F.size(F.array_distinct(F.flatten(F.collect_list("places").over(near)))))
    )
    own = lambda phrase, notice: F.when(F.col("whole"), phrase).otherwise(notice)
    share = own(F.size("places"), F.col("shared")) / F.col("total")
    found = F.col("share") >= own(F.lit(1.0), F.lit(least))
    strongest = F.col("whole") | (F.col("strongest.first") == -F.col("diagonal"))
    return merged.withColumn("share", share).filter(found & strongest).select(
        "doc_id", "text_key", "label", "whole", own(F.col("start"), F.col("first")).alias("start"),
        own(F.col("end"), F.col("last")).alias("end"), "share",
    )


def scan_licenses(docs: DataFrame, **options) -> DataFrame:
    """Licenses named in each text; ``options`` are those of ``license_places``.

    Returns one row per input row: ``doc_id, n_words``; ``n_base, first_word,
    last_word, base_labels`` for the phrases (their number, the smallest and the
    largest start, their labels); ``labels`` with those of the notices as well,
    and ``score``, the largest share of a template found (0 if none).  Labels are
    distinct, sorted and joined by commas.  Null and empty texts have no words.
    """
    whole = lambda value: F.when(F.col("whole"), value)
    joined = lambda value: F.array_join(F.sort_array(F.collect_set(value)), ",")
    found = license_places(docs, **options).groupBy("doc_id", "text_key").agg(
        F.count_if("whole").alias("n_base"),
        F.min(whole(F.col("start"))).cast("long").alias("first_word"),
        F.max(whole(F.col("start"))).cast("long").alias("last_word"),
        joined(whole(F.col("label"))).alias("base_labels"),
        joined("label").alias("labels"),
        F.max("share").alias("score"),
    )
    texts = docs.select(
        "doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"), F.size(words_of(F.col("text"))).cast("long").alias("n_words")
    )
    same = texts["doc_id"].eqNullSafe(found["doc_id"]) & (texts["text_key"] == found["text_key"])
    return texts.join(found, same, "left").select(
        texts["doc_id"], "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def scan_licenses_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the licenses named in all documents."""
    return scan_licenses(read_table(spark, sf_dir, "documents"))
