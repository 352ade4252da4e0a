"""Whitened vectors against NumPy."""

import numpy as np

from centroidal.llm.whitening import whiten

ROWS = "vec_id long, x array<long>, row int, own string"


def test_projections_equal_those_of_numpy(spark):
    random = np.random.default_rng(5)
    x = (random.normal(0, 100, (700, 6)) @ random.normal(0, 1, (6, 6))).astype(int) + 100_000
    rows = [(k // 2, v.tolist(), 1, "clash") for k, v in enumerate(x)]
    odd = [(1, None, 1, ""), (2, [1, None, 3, 4, 5, 6], 1, ""), (3, [1, 2], 1, ""), (4, [], 1, "")]
    found = whiten(spark.createDataFrame(rows + odd, ROWS).repartition(5), components=4, rows_per_block=64).collect()
    n, centred = len(x), x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    wanted = centred @ directions[:, :4] / np.sqrt(values[:4])
    order = lambda deviation, ids: np.lexsort((deviation, ids))
    deviation = ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)
    own = np.array([int(r["deviation"]) for r in found])
    assert len(found) == n and sorted(own) == sorted(deviation)
    projected = np.array([r["whitened"] for r in found])[order(own, [r["vec_id"] for r in found])]
    wanted = wanted[order(deviation, [r[0] for r in rows])]
    signs = np.sign((projected * wanted).sum(axis=0))
    assert np.abs(projected * signs - wanted).max() < 1e-9
    assert np.allclose(found[0]["explained"], values[:4] / values.sum(), rtol=1e-9)
    assert found[0]["identity_error"] < 1e-9 and found[0]["n"] == n


def test_equal_vectors_and_empty_tables(spark):
    assert whiten(spark.createDataFrame([], ROWS)).count() == 0
    equal = whiten(spark.createDataFrame([(1, [1, 2], 0, ""), (1, [1, 2], 0, ""), (None, [1, 2], 0, "")], ROWS)).collect()
    assert len(equal) == 3 and all(r["whitened"] == [] and r["deviation"] == 0 for r in equal)
    line = whiten(spark.createDataFrame([(1, [1, 2], 0, ""), (2, [3, 2], 0, "")], ROWS)).collect()
    assert sorted(abs(r["whitened"][0]) for r in line) == [1, 1] and len(line[0]["whitened"]) == 1
