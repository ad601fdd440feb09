"""Whitening against numpy's eigenvectors. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from feedlens.llm import whitening
from feedlens.llm.queries import whitened_embeddings
from feedlens.llm.spectrum import Spectrum


@pytest.mark.parametrize("kind", ["plain", "few", "repeated", "scales"])
def test_spectrum_follows_the_scatter_matrix(kind):
    draw = np.random.default_rng(2)
    x = np.floor(draw.normal(size=(200, 12)) * 50)
    x = {"plain": x, "few": x[:5], "repeated": np.repeat(x[:4], 30, axis=0), "scales": x * 10.0 ** draw.integers(0, 5, 12)}[kind]
    whole, other = Spectrum(12), Spectrum(12)
    for k, row in enumerate(x):
        (whole if k % 3 else other).add(row)
    whole.merge(other)
    scatter = (x - x.mean(0)).T @ (x - x.mean(0))
    assert np.allclose(whole.vectors * whole.values @ whole.vectors.T, scatter, atol=1e-10 * scatter.max())
    assert np.allclose(whole.vectors.T @ whole.vectors, np.eye(12), atol=1e-12)
    assert whole.n == len(x) and np.allclose(whole.mean, x.mean(0))


def table(spark, rows, folder):
    df = spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v], "x") for i, v in enumerate(rows)],
                               "vec_id long, embedding array<float>, deviation string")
    df.repartition(5).write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


def test_query_equals_numpy(spark, tmp_path):
    draw = np.random.default_rng(5)
    good = (draw.normal(size=(400, 40)) * np.linspace(1, 3, 40)).astype(np.float32)
    good[200:] = good[0]
    bad = [None, [], [None] * 40, [float("nan")] * 40, [float("inf")] * 40, [1.0] * 39 + [None]]
    rows = whitened_embeddings(spark, table(spark, [*good, *bad], tmp_path)).collect()
    x = np.floor(64 * good.astype(float)).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(0)
    centred = (n * x - sums) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1][:32], vectors[:, ::-1][:, :32]
    want = centred @ vectors / np.sqrt(values)
    got = np.full((n, 32), np.nan)
    for r in rows:
        got[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["n"] == n and r["deviation"] == ((n * x[r["vec_id"]] - sums) ** 2).sum()
        assert r["explained"] == pytest.approx(values[r["component"] - 1] / np.trace(centred.T @ centred / n), rel=1e-9)
        assert r["identity_error"] < 1e-10
    assert len(rows) == n * 32
    signs = np.sign((got * want).sum(0))
    assert np.allclose(got, want * signs, atol=1e-8)


def test_without_rows_or_variance(spark, tmp_path):
    assert whitened_embeddings(spark, table(spark, [None, []], tmp_path / "none")).count() == 0
    assert whitened_embeddings(spark, table(spark, [[1.0, 2.0]] * 3, tmp_path / "same")).count() == 0
    rows = whitened_embeddings(spark, table(spark, [[1.0, 2.0], [3.0, 2.0]], tmp_path / "line")).collect()
    assert sorted(round(abs(r["whitened"]), 9) for r in rows) == [1.0, 1.0]
