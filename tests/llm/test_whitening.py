"""Whitened components against NumPy's eigenvectors, on vectors that the tests make up."""

from __future__ import annotations

import numpy as np
import pytest

from featureline.llm.whitening import fixed_point, principal_components, whiten

DRAW = np.random.default_rng(7)


def test_components_match_eigenvectors(spark):
    entries = DRAW.normal(size=(300, 7)) * [9, 5, 3, 2, 1, 0.5, 0]
    entries[:, 6] = entries[:, 0]  # a dimension without variance of its own
    rows = [(i, v.tolist(), "x", 0) for i, v in enumerate(entries)]
    odd = [(900, None, "x", 0), (901, [1.0, None, *[0.0] * 5], "x", 0), (902, [float("nan")] * 7, "x", 0),
           (903, [float("inf")] * 7, "x", 0), (904, [1.0, 2.0], "x", 0), (905, [], "x", 0), (5, rows[5][1], "x", 0), (None, rows[6][1], "x", 0)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, id string, deviation int")
    got = whiten(df.select("*", fixed_point("embedding").alias("x")), "vec_id", "x", components=5).collect()

    x = np.floor(64 * np.concatenate([entries, entries[5:7]])).astype(int) + 1_000_000
    n, centred = len(x), x - x.mean(0)
    values, units = np.linalg.eigh(centred.T @ centred / n)
    values, units = values[::-1], units[:, ::-1]
    want = centred @ units[:, :5] / np.sqrt(values[:5])
    assert len(got) == 5 * n and {r["n"] for r in got} == {n}
    by_key = {}
    for r in got:
        by_key.setdefault((r["vec_id"], r["component"]), []).append(r)
    assert len(by_key[5, 1]) == 2 and len(by_key[None, 1]) == 1
    for k in range(5):
        own = np.array([by_key[i, k + 1][0]["whitened"] for i in range(300)])
        assert min(np.abs(own - want[:300, k]).max(), np.abs(own + want[:300, k]).max()) < 1e-8
        assert by_key[0, k + 1][0]["explained"] == pytest.approx(values[k] / values.sum())
    assert all(r["deviation"] == int(((n * x[r["vec_id"]] - x.sum(0)) ** 2).sum()) for r in got if r["vec_id"] is not None)
    assert max(r["identity_error"] for r in got) < 1e-9


def test_no_variance_gives_no_components(spark):
    same = spark.createDataFrame([(i, [1, 2]) for i in range(4)], "vec_id long, x array<long>")
    assert whiten(same, "vec_id", "x").collect() == []
    empty = whiten(same.limit(0), "vec_id", "x")
    assert empty.collect() == [] and empty.columns == whiten(same, "vec_id", "x").columns


@pytest.mark.parametrize("size, rank", [(1, 1), (5, 5), (12, 4)])
def test_small_eigenvalues_stay_exact(size, rank):
    basis, _ = np.linalg.qr(DRAW.normal(size=(size, size)))
    values = 10.0 ** -np.arange(rank)
    found, units = principal_components(basis[:, :rank] * values @ basis[:, :rank].T)
    assert found == pytest.approx(values, rel=1e-9)
    assert np.abs(np.abs((units * basis[:, :rank]).sum(0)) - 1).max() < 1e-9
