"""License notices against a plain search for the phrases, on texts made up for these tests."""

import re

import pytest
from pyspark.sql import functions as F

from centroidal.llm import licenses

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def plain(text):
    words = re.findall(licenses.WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places, labels = [], set()
    for phrase, label in PHRASES.items():
        phrase = phrase.split()
        own = [k for k in range(len(words)) if words[k : k + len(phrase)] == phrase]
        places += own
        labels |= {label} if own else set()
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))


@pytest.fixture(scope="module")
def texts():
    mit = licenses.NOTICES[0][1].split()
    changed = ["Permission", *mit[1:8], "and", "gladly", *mit[8:15], *mit[16:]]
    return [
        None, "", "...", "license", "MIT-License", "the mit license, MIT LICENSE; mit (license)", "mit x license",
        "GNU General Public License, general public\tlicense", "general public x public license", "Ünder the Apache License",
        " ".join(["word"] * 20_000 + ["Apache", "License"] + ["of", "the"] * 5_000), "x " + " ".join(changed) + " y",
        " ".join(mit[::2]), "mit license apache license",
    ]


def test_phrases_are_found_wherever_their_words_stand_in_a_row(spark, texts):
    rows = [(k, t, "clash") for k, t in enumerate(texts)]
    rows += [rows[5], (None, "mit license", None), (5, "apache license", None), (None, None, None)]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, label string")).collect()
    base = lambda r: (r["doc_id"], r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"])
    assert sorted(map(base, found), key=str) == sorted(((r[0], *plain(r[1])) for r in rows), key=str)
    assert all(set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(",")) for r in found)
    assert all((r["score"] == 1) == (r["n_base"] > 0) or r["doc_id"] == 11 for r in found)


def test_only_small_letters_digits_and_characters_outside_ascii_make_words(spark):
    marks = [chr(k) for k in (*range(128), 0x80, 0xA0, 0xFF, 0x100, 0x2028, 0xD7FF, 0xE000, 0xFFFF, 0x10000, 0x10FFFF)]
    rows = spark.createDataFrame([(k, f"a{mark}b") for k, mark in enumerate(marks)], "k int, text string")
    joined = {r["k"] for r in rows.withColumn("words", licenses.words_of(F.col("text"))).filter("size(words) = 1").collect()}
    assert joined == {k for k, mark in enumerate(marks) if mark > "\x7f" or mark.isalnum()}


def test_a_notice_is_found_with_changed_words_and_not_by_half_of_them(spark, texts):
    rows = [(k, t) for k, t in enumerate(texts)]
    found = licenses.license_places(spark.createDataFrame(rows, "doc_id long, text string")).filter("NOT whole").collect()
    (place,) = found
    assert (place["doc_id"], place["label"], place["start"]) == (11, "mit", 1)
    assert place["end"] == len(texts[11].split()) - 1 and 0.8 <= place["share"] < 1


def test_texts_are_cut_into_words_once_and_only_templates_into_all_their_runs(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    plan = licenses.license_places(docs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("regexp_extract_all(") == 1
    assert plan.count("posexplode(transform(") == 1


@pytest.mark.parametrize("length", [1, 2, 3])
def test_runs_of_any_length_up_to_the_end_of_a_text(spark, length):
    docs = spark.createDataFrame([(1, "a b c"), (2, "a b"), (3, "x a b c a b c"), (4, "c"), (5, "a b x")], "doc_id int, text string")
    found = licenses.license_places(docs, phrases=[("abc", "a b c")], notices=[], length=length).collect()
    assert sorted((r["doc_id"], r["start"], r["end"]) for r in found) == [(1, 0, 3), (3, 1, 4), (3, 4, 7)]


def test_no_documents_and_short_templates(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert licenses.scan_licenses(nothing).count() == 0
    with pytest.raises(ValueError):
        licenses.scan_licenses(nothing, phrases=[("x", "word")])
