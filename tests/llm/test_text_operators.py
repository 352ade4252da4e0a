"""The text operators against plain Python versions, on small rows made up for these tests."""

import base64
import gzip
import hashlib
import io
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from centroidal.llm import (
    backoff_model, exact_copies, language, mixing, near_texts, near_vectors, pieces, repeated_passages, url_filter, warc,
)

DOCS = "doc_id long, text string, lang string, source string, target string, hash int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(seed, count, vocabulary=400):
    return [f"w{k}" for k in np.random.default_rng(seed).integers(0, vocabulary, count)]


@pytest.fixture(scope="module")
def rows():
    """Texts with copies, near copies, shared passages, nulls, empty and long ones; two columns clash with results."""
    base, shared = words(1, 120), words(2, 50)
    texts = [" ".join(base), "\t".join(base), " ".join(base[:60] + ["x"] + base[61:]), None, "", "  ", "one two", "one  two"]
    texts += [" ".join(words(k, 30) + shared + words(k + 50, 20)) for k in (10, 11)]
    texts += [" ".join(words(20, 20_000, 5_000)), "Ünï\u0085cödé 😀 \x00 A", "aa " * 80]
    found = [(k, t, "en", None if k % 5 == 0 else f"s{k % 3}", "t", 1) for k, t in enumerate(texts)]
    return [*found, found[0], (None, "no id", None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_exact_copies_keep_the_longest_text_even_if_hashes_collide(docs, rows, nothing):
    content = lambda t: re.sub(r"[\x20\x09-\x0D]+", "", t or "")
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(content(text), []).append((-len(text or ""), doc_id))
    for digest in (F.md5, lambda c: F.substring(F.md5(c), 1, 1)):
        for r in exact_copies.exact_copies(docs, digest).collect():
            (key,) = [k for k in groups if hashlib.sha256(k.encode()).hexdigest() == r["text_sha256"]]
            assert (r["keep_id"], r["group_size"]) == (min(groups[key])[1], len(groups[key]))
            assert r["kept"] == (r["doc_id"] == r["keep_id"])
    assert exact_copies.exact_copies(nothing).count() == 0
    assert exact_copies.drop_copies(docs).columns == docs.columns


def test_one_copy_stays_of_repeated_rows_and_rows_without_id(spark, docs, rows):
    more = [(None, "no  id", "en", None, None, 2), (None, "x", None, None, None, 1), (None, "x", None, None, None, 1), (0, rows[0][1], "en", None, "t", 1)]
    left = exact_copies.drop_copies(docs.unionByName(spark.createDataFrame(more, DOCS))).collect()
    content = lambda t: re.sub(r"[\x20\x09-\x0D]+", "", t or "")
    assert sorted(content(r["text"]) for r in left) == sorted({content(r[1]) for r in [*rows, *more]})
    assert [r["text"] for r in left if content(r["text"]) == "noid"] == ["no  id"]


def test_mix_comes_near_its_targets(spark, docs, rows, nothing):
    found = mixing.mix_sources(docs).collect()
    assert Counter(r["size"] for r in found) == Counter(len(WORD.findall(t or "")) for _, t, *_ in rows)
    many = spark.createDataFrame([(k, "a b c", "x" if k % 3 else None) for k in range(900)], "doc_id long, text string, source string")
    taken = mixing.mix_sources(many, (1, 9)).groupBy("source_size", "target").agg(F.sum("taken").alias("n")).collect()
    # The null source weighs 9 of 10 and stays below three times its 900 words.
    assert {(r["source_size"], round(r["target"])) for r in taken} == {(1800, 270), (900, 2430)}
    assert all(abs(r["n"] - r["target"]) <= 3 for r in taken)
    assert mixing.take_mix(many, (1, 9)).count() == sum(r["n"] for r in taken) / 3
    assert mixing.mix_sources(nothing).count() == 0


def test_repeated_passages_go_and_nothing_else(docs, rows, nothing):
    tokens = [WORD.findall(t or "") for _, t, *_ in rows]
    windows = Counter(tuple(t[k : k + 35]) for t in tokens for k in range(len(t) - 34))
    want = []
    for (doc_id, *_), t in zip(rows, tokens, strict=True):
        gone = {k + j for k in range(len(t) - 34) if windows[tuple(t[k : k + 35])] > 1 for j in range(35)}
        want.append((doc_id, len(t), len(gone), " ".join(w for k, w in enumerate(t) if k not in gone)))
    assert Counter(map(tuple, repeated_passages.remove_repeats(docs).collect())) == Counter(want)
    assert repeated_passages.remove_repeats(nothing).count() == 0


def test_near_texts_match_all_pairs(docs, rows, nothing):
    sets = {}
    for doc_id, text, *_ in rows[:-2]:
        t = WORD.findall(text or "")
        sets[doc_id] = {tuple(t[k : k + 5]) for k in range(max(len(t) - 4, min(len(t), 1)))}
    links = lambda a: sum(
        b != a and bool(sets[a]) and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) for b in sets
    )
    found = {r["doc_id"]: r for r in near_texts.near_texts(docs.limit(len(rows) - 2)).collect()}
    assert {k: found[k]["n_links"] for k in sets} == {k: links(k) for k in sets}
    assert found[2]["class_id"] == 0 and found[3]["kept"] and found[4]["kept"]
    assert near_texts.near_texts(nothing).count() == 0
    assert near_texts.drop_near_copies(docs).columns == docs.columns


def test_near_vectors_match_all_pairs(spark):
    random = np.random.default_rng(3)
    centre = random.standard_normal(16)
    vectors = [centre + random.standard_normal(16) * 0.2 for _ in range(60)] + [random.standard_normal(16) for _ in range(60)]
    rows = [(k, v.tolist(), k % 2) for k, v in enumerate(vectors)]
    odd = [(200, None, 1), (201, [0.0] * 16, 1), (202, [float("nan")] * 16, 1), (203, rows[0][1], None), (204, [None], 0)]
    frame = spark.createDataFrame(rows + odd + [(205, rows[0][1], 0)], "vec_id long, embedding array<double>, label int")
    unit = np.array([v / np.linalg.norm(v) for v in [*vectors, vectors[0]]])
    label = np.array([k % 2 for k in range(120)] + [0])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label[None, :])
    found = {r["vec_id"]: r for r in near_vectors.near_vectors(frame, window=8, rows_per_part=16).collect()}
    assert [found[k]["n_links"] for k in [*range(120), 205]] == (linked.sum(axis=1) - 1).tolist()
    assert all(found[r[0]]["kept"] and found[r[0]]["n_links"] == 0 for r in odd)
    assert near_vectors.near_vectors(frame.limit(0)).count() == 0


def test_near_vectors_of_a_large_label_that_share_a_direction(spark):
    random = np.random.default_rng(5)
    unit = lambda v: v / np.linalg.norm(v, axis=-1, keepdims=True)
    shared = unit(random.standard_normal(64))
    first = unit(np.sqrt(0.7) * shared + np.sqrt(0.3) * unit(random.standard_normal((1500, 64))))
    second = unit(first + 0.37 * unit(random.standard_normal((1500, 64))))
    vectors = np.concatenate((first, second))
    want = (unit(vectors) @ unit(vectors).T >= 0.93).sum(axis=1) - 1
    frame = spark.createDataFrame([(k, v.tolist(), 1) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    found = {r["vec_id"]: r["n_links"] for r in near_vectors.near_vectors(frame, window=16).collect()}
    assert want.sum() > 1000
    assert sum(found[k] for k in range(len(want))) >= 0.999 * want.sum()


def test_scores_follow_the_backoff_rule(docs, rows, nothing):
    frame = docs.withColumn("held_out", F.coalesce(F.col("doc_id") % 4 == 3, F.lit(True)))
    for chunk in (8_000_000, 500):
        found = {r["doc_id"]: r for r in backoff_model.score_texts(frame, chunk_bytes=chunk, keys_per_task=1000).collect()}
        lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
        trained = [WORD.findall(lower(t)) + [None] for k, t, *_ in rows if k is not None and k % 4 != 3]
        counts = Counter(w for t in trained for w in t)
        total, distinct = sum(counts.values()), len(counts)
        for doc_id, text, *_ in rows:
            own = WORD.findall(lower(text)) + [None]
            base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own)
            r = found[doc_id]
            assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(w in counts for w in own), total)
            assert math.isclose(r["base_score"], base, rel_tol=1e-9) and -math.inf < r["score"] < 0
    assert found[0]["score"] > found[0]["base_score"]
    assert backoff_model.score_texts(nothing.withColumn("held_out", F.lit(False))).count() == 0


def test_best_segmentations_match_the_library():
    sentencepiece = pytest.importorskip("sentencepiece")
    from sentencepiece import sentencepiece_model_pb2 as proto

    model = pieces.default_model()
    spec = proto.ModelProto()
    spec.ParseFromString(sentencepiece.SentencePieceProcessor(model_file=pieces.default_path()).serialized_model_proto())
    spec.trainer_spec.model_type = 1  # read the same pieces as a lattice
    library = sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())
    for word in ("segmentation", "unbelievable", "lattices", "Übergang"):
        want = [sum(model.scores[k] for k in ids) for ids in library.nbest_encode_as_ids(word, 4)]
        assert [score for score, _ in model.search(pieces.GAP + word, 4)] == want
        # With one more asked for than the library gave, leaving out the merged one keeps its order.
        found, merged = model.encode([word], 5)[0], sentencepiece.SentencePieceProcessor(model_file=pieces.default_path()).encode(word)
        others = segmentations(found)
        lattice = [ids for _, ids in model.search(pieces.GAP + word, 5)]
        assert found["ids"].tolist() == merged and others == [ids for ids in lattice if ids != merged][:4]
        assert [other["score"] for other in found["nbest"]] == [sum(model.scores[k] for k in ids) for ids in others]


def segmentations(found):
    """The further segmentations, each made from the one before."""
    ids, out = found["ids"].tolist(), []
    for other in found["nbest"]:
        for c in other["changes"]:
            ids = [*ids[: c["at"]], *c["ids"], *ids[c["at"] + c["pieces"] :]]
        out.append(ids)
    return out


def test_ids_are_those_of_the_library(rows):
    sentencepiece = pytest.importorskip("sentencepiece")
    library, model = sentencepiece.SentencePieceProcessor(model_file=pieces.default_path()), pieces.default_model()
    texts = [r[1] for r in rows if r[1]] + ["information about  segmentation ", " ", "   two", "日本語 😀😀 ༄ end"]
    for n in (1, 3):
        found = model.encode(texts, n)
        assert [f["ids"].tolist() for f in found] == library.encode(texts)
    assert [library.id_to_piece(int(k)) for k in model.encode(["information"])[0]["ids"]] == ["▁information"]
    for text, f in zip(texts, found, strict=True):
        others = segmentations(f)
        assert all(model.decode(ids) == text for ids in others)
        assert len({tuple(ids) for ids in [f["ids"].tolist(), *others]}) == 1 + len(others)


def test_pieces_restore_every_text(docs, nothing):
    found = pieces.encode_documents(docs, pieces.default_model()).collect()
    assert len(found) == docs.count() and all(r["restored"] for r in found)
    assert pieces.encode_documents(nothing, pieces.default_model()).count() == 0


def test_language_of_held_out_texts(spark, nothing):
    syllables = {"aa": ["ka", "lo", "mi"], "bb": ["str", "un", "ge"], "cc": ["qui", "eau", "oi"]}  # made-up languages
    random = np.random.default_rng(4)
    text = lambda lang: " ".join("".join(random.choice(syllables[lang], 3)) for _ in range(30))
    rows = [(k, text(lang), lang) for k, lang in enumerate(list(syllables) * 60)]
    frame = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !?", "bb"), (902, rows[0][1], None)], "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in language.identify_languages(frame).collect()}
    assert all(found[k]["lang_pred"] == lang and 0.5 < found[k]["score"] <= 1 for k, _, lang in rows)
    assert [found[k]["lang_pred"] for k in (900, 901, 902)] == ["und", "und", "aa"]
    assert language.identify_languages(nothing).count() == 0


def test_documents_stay_if_none_names_its_language(spark):
    texts = ["one two", "日本", "12 !", "", None]
    frame = spark.createDataFrame([(k, t, None) for k, t in enumerate(texts)], "doc_id long, text string, lang string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.known_language(spark, frame, "").collect()) == [0, 1]


def test_the_whole_pipeline_on_odd_rows(spark, tmp_path):
    """Made-up languages: one has no labelled rows, so its text is rejected."""
    syllables = {"aa": ["ka", "lo", "mi"], "bb": ["str", "un", "ge"], "cc": ["qui", "eau", "oi"], "dd": ["zy", "py", "vv"]}
    random = np.random.default_rng(4)
    text = lambda lang, n=60: " ".join("".join(random.choice(syllables[lang], 3)) for _ in range(n))
    rows = [(k, text(lang), lang, f"s{k % 2}") for k, lang in enumerate(["aa", "bb", "cc", "dd"] * 15) if lang != "dd"]
    near = rows[0][1].rsplit(" ", 1)[0] + " milolo"
    odd = [(100, rows[0][1] + "\n", "aa", None), (101, near, None, "s0"), (102, None, "aa", "s0"), (103, "", None, None)]
    odd += [(104, "12 !", "bb", "s1"), (105, text("dd"), None, "s0"), (106, text("bb", 20_000), "bb", "s1"), rows[1]]
    frame = spark.createDataFrame([*rows, *odd], "doc_id long, text string, lang string, source string")
    frame.write.parquet(str(tmp_path / "documents.parquet"))
    known = {r["doc_id"] for r in corpus_pipeline.known_language(spark, frame, "").collect()}
    assert known == {r[0] for r in [*rows, *odd]} - {102, 103, 104, 105}
    once = corpus_pipeline.without_near_copies(spark, corpus_pipeline.without_copies(spark, frame.filter(F.col("doc_id").isin(*known)), ""), "")
    kept = [r["doc_id"] for r in once.collect()]
    assert len(kept) == len(set(kept)) == len(rows) + 1 and len({0, 100, 101} & set(kept)) == 1
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert found and {r["doc_id"] for r in found} <= set(kept) and all(r["restored"] for r in found)


def test_distrust_flows_back_to_hosts_that_link_to_blocked_ones(spark):
    page = lambda k, url, *links: (k, url, "".join(f'<a href="{link}">x</a>' for link in links), "clash")
    rows = [
        page(1, "http://Bad.net/es/1"), page(2, "http://farm.org/a", "http://bad.net/x", "//bad.net/y"),
        page(3, "http://fine.org/?q=1", "https://good.com/"), page(4, "http://good.com/1", "http://fine.org/"),
        page(5, None), page(6, "no address"), page(7, "http://www.example.com/en/1"), page(8, "http://good.com"),
    ]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, trust string")
    found = {r["page_id"]: (r["host"], r["rule"], r["verdict"]) for r in url_filter.filter_urls(frame).collect()}
    assert found == {
        1: ("bad.net", "net/es/", "block"), 2: ("farm.org", None, "block"), 3: ("fine.org", None, "allow"),
        4: ("good.com", "com/", "allow"), 5: ("", None, "allow"), 6: ("", None, "allow"),
        7: ("www.example.com", "www.example.com/en/", "allow"), 8: ("good.com", None, "allow"),
    }
    assert url_filter.filter_urls(frame.limit(0)).count() == 0


def test_archives_give_back_every_page(spark, tmp_path):
    long = "é\r\n\r\nWARC/1.1\r\n" * 9_000  # looks like a record's start
    rows = [(1, "u", "<p>a</p>"), (2, None, "<p>a</p>"), (3, "u\r\nx", None), (4, "u", ""), (5, "u", long), (None, "u", "<p>a</p>"), (5, "u", long)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.write_archives(frame, str(tmp_path / "warc"), segment=1000)
    pages = warc.read_pages(spark, str(tmp_path / "warc")).filter("type = 'response'").collect()
    assert sorted((r["page_id"], r["payload"].decode()) for r in pages) == [(2, "<p>a</p>"), (4, ""), (5, long), (5, long)]
    digest = lambda t: base64.b32encode(hashlib.sha1((t or "").encode()).digest()).decode()
    last = {"<p>a</p>": 2, "": 4, long: 5}
    want = Counter(
        (k, len((t or "").encode()), digest(t), *(("response", None) if k == last[t or ""] else ("revisit", last[t or ""]))) for k, _, t in rows
    )
    assert Counter(map(tuple, warc.archive_pages(frame).collect())) == want
    assert warc.archive_pages(frame.limit(0)).count() == 0


def test_a_missing_segment_is_an_error():
    with pytest.raises(ValueError):
        warc.unchunked(b"5\r\nabc\r\n0\r\n\r\n")
    table = warc.pa.table({"origin_id": ["a"], "number": [2], "total": [9], "block": [b"x"]})
    with pytest.raises(ValueError):
        warc.joined_segments(table)


def test_scores_are_those_of_a_plain_model(spark):
    """Good-Turing discounts and backoff weights worked out word by word; what may follow a word sums to 1."""
    random = np.random.default_rng(12)
    vocabulary = [f"w{k}" for k in range(30)]
    weights = 1 / np.arange(1, 31) ** 1.2
    texts = [" ".join(random.choice(vocabulary, 40, p=weights / weights.sum())) for _ in range(60)]
    texts += ["w0 never seen before", ""]
    rows = [(k, t, k % 5 == 0) for k, t in enumerate(texts)]
    found = {r["doc_id"]: r["score"] for r in backoff_model.score_texts(
        spark.createDataFrame(rows, "doc_id long, text string, held_out boolean"), chunk_bytes=2000, keys_per_task=50).collect()}

    tokens = {k: [*t.split(), "</s>"] for k, t, _ in rows}
    single = Counter(w for k, _, held in rows if not held for w in tokens[k])
    pairs = Counter(p for k, _, held in rows if not held for p in zip(["<s>", *tokens[k]], tokens[k], strict=False))
    spectrum = lambda counts: np.bincount([c for c in counts.values() if c < 7], minlength=7)
    off = lambda count, factors: count * (factors[count] if count <= 5 else 1)
    one, two = backoff_model.discounts(spectrum(single)), backoff_model.discounts(spectrum(pairs))
    kept = sum(off(c, one) for c in single.values())
    lost = sum(single.values()) - kept or 1.0
    unseen = lost / (kept + lost)
    chance = {w: off(c, one) / (kept + lost) for w, c in single.items()}

    def follows(before, word):
        own = {b: off(c, two) for (a, b), c in pairs.items() if a == before}
        count = sum(c for (a, _), c in pairs.items() if a == before)
        if not own:
            return chance.get(word, unseen)
        mass = sum(own.values())
        count += 1 if count - mass < 1e-9 * count else 0
        left = (count - mass) / count / (1 - sum(chance[b] for b in own))
        return own[word] / count if word in own else left * chance.get(word, unseen)

    for before in ("<s>", "w0", "w29"):
        assert sum(follows(before, w) for w in single) + follows(before, "unseen") == pytest.approx(1)
    for k, own in tokens.items():
        plain = sum(math.log10(follows(a, b)) for a, b in zip(["<s>", *own], own, strict=False))
        assert found[k] == pytest.approx(plain, rel=1e-9), texts[k]


def test_archives_compressed_record_by_record_are_read_whole(spark, tmp_path):
    page = lambda k: (
        f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:{k}>\r\nWARC-Target-URI: http://a/{k}\r\n"
        f"Content-Length: 2\r\n\r\nx{k}\r\n\r\n"
    ).encode()
    (tmp_path / "part-0.warc.gz").write_bytes(b"".join(gzip.compress(page(k)) for k in range(3)))
    assert sorted(bytes(r["block"]) for r in warc.read_records(spark, str(tmp_path)).collect()) == [b"x0", b"x1", b"x2"]
    for cut in (-5, 40):
        with pytest.raises(ValueError, match="cut off"):
            list(warc.parse_records(io.BytesIO(page(1)[:cut])))


def test_a_mix_keeps_a_column_named_like_an_unnamed_one(spark):
    docs = spark.createDataFrame([(k, "a b", "s", k) for k in range(5)], "doc_id long, text string, source string, col int")
    assert mixing.take_mix(docs).columns == docs.columns and mixing.take_mix(docs).count() == 5
