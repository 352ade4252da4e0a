"""Periodic runs against a plain search over all periods."""

import numpy as np

from centroidal.llm import periodic_runs


def plain(words, shortest=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        k = 0
        while k < len(words) - period:
            start = k
            while k < len(words) - period and words[k] == words[k + period]:
                k += 1
            if k > start and k + period - start >= max(shortest, 2 * period):
                found.setdefault((start, k + period), period)
            k += 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def test_runs_equal_those_of_a_search_over_all_periods():
    random = np.random.default_rng(3)
    hashes = random.integers(0, 2**64, 50, dtype=np.uint64)
    for shortest in (9, 12, 20):
        texts = []
        for _ in range(150):
            own = random.integers(0, random.choice([1, 2, 3, 5, 50]), random.integers(0, 200))
            if len(own) and random.random() < 0.6:
                start = random.integers(0, len(own))
                period = 1 + random.integers(0, max(1, (len(own) - start) // 2))
                own[start:] = own[start + np.arange(len(own) - start) % period]
            texts.append(own)
        bounds = np.concatenate(([0], np.cumsum([len(t) for t in texts])))
        found = periodic_runs.find_runs(hashes[np.concatenate(texts)], bounds, shortest)
        assert found == [plain(t.tolist(), shortest) for t in texts]
    assert periodic_runs.find_runs(hashes[:0], np.array([0])) == []


def test_convolution_is_exact():
    random = np.random.default_rng(4)
    blocks, windows = random.integers(0, 256, (5, 7), dtype=np.uint64), random.integers(0, 256, (5, 30), dtype=np.uint64)
    places = np.lib.stride_tricks.sliding_window_view(windows.astype(int), 7, axis=1)
    wanted = ((places - blocks[:, None].astype(int)) ** 2).sum(axis=2)
    assert (periodic_runs.differences(blocks, windows) == wanted).all()


def test_repeats_are_cut_to_one_period(spark):
    long = " ".join(f"w{k % 7000}" for k in range(20_000))
    texts = [None, "", " \t", "one", "a " * 11, "a\t" * 12, "x " + "b c d\n" * 4 + "b y", "Ü \u0085 " * 6, long, "a " * 50_000]
    rows = [(k, t, [1]) for k, t in enumerate(texts)]
    rows += [rows[5], (None, "a " * 12, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs array<int>")
    found = {(r["doc_id"], r["collapsed"]): r for r in periodic_runs.collapse_runs(docs).collect()}
    cut = {
        0: "", 1: "", 2: "", 3: "one", 4: " ".join("a" * 11), 5: "a", 6: "x b c d y", 7: "Ü \u0085",
        8: " ".join(f"w{k}" for k in range(7000)), 9: "a", None: "a",
    }
    assert set(found) == set(cut.items())
    assert [tuple(r) for r in found[6, cut[6]]["runs"]] == [(1, 13, 3)]
    assert [tuple(r) for r in found[8, cut[8]]["runs"]] == [(0, 20_000, 7000)]
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0
