"""Whitened embeddings against a dense decomposition, with exact sums and odd rows."""

import numpy as np
import pytest

from contrail.llm.whitening import fit_whitening, leading_directions, whiten, whitened_embeddings


def dense(x):
    centred = x - x.sum(axis=0) / len(x)
    values, basis = np.linalg.eigh(centred.T @ centred / len(x))
    return centred, values[::-1], basis[:, ::-1]


def test_equals_a_dense_decomposition(spark):
    draw = np.random.default_rng(1)
    c = (draw.standard_normal((400, 20)) * np.linspace(1, 3, 20)) @ draw.standard_normal((20, 20))
    bad = [None, [None] + [0.0] * 19, [float("nan")] * 20, [float("inf")] * 20, [1.0], []]
    rows = [(i, v.tolist(), 5) for i, v in enumerate(c)] + [(1000 + i, v, 5) for i, v in enumerate(bad)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, deviation int").repartition(5)
    model = fit_whitening(df, components=4)
    x = np.floor(64 * c).astype(np.int64)
    centred, values, basis = dense(x)
    assert model.n == 400 and (model.sums == x.sum(axis=0)).all() and model.identity_error < 1e-9
    assert np.allclose(model.values, values[:4], rtol=1e-12) and np.isclose(model.trace, values.sum())
    got = {r.vec_id: r for r in whiten(df, model).collect()}
    assert sorted(got) == list(range(400))
    white = np.array([got[i].whitened for i in range(400)])
    expected = centred @ basis[:, :4] / np.sqrt(values[:4])
    expected *= np.sign((white * expected).sum(axis=0))
    assert np.allclose(white, expected, atol=1e-9)
    for i in range(400):
        assert got[i].deviation == sum((400 * int(a) - int(s)) ** 2 for a, s in zip(x[i], x.sum(axis=0)))


@pytest.mark.parametrize("spectrum", [np.linspace(1, 2, 90), 0.9 ** np.arange(90), np.repeat([5.0, 1.0, 0.0], 30)])
def test_directions_of_flat_steep_and_repeated_spectra(spectrum):
    turn = np.linalg.qr(np.random.default_rng(2).standard_normal((90, 90)))[0]
    matrix = turn * spectrum @ turn.T
    values, basis = leading_directions(lambda q: matrix @ q, 90, 12)
    assert np.allclose(values, np.sort(spectrum)[::-1][:12], atol=1e-12)
    assert np.abs(matrix @ basis - basis * values).max() < 1e-10


def test_few_dimensions_and_no_rows(spark, small):
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 1.0]) for i in range(9)], "vec_id long, embedding array<double>")
    assert len(fit_whitening(line).values) == 1
    assert fit_whitening(line.limit(0)) is None and fit_whitening(line.filter("vec_id = 3")) is None
    assert fit_whitening(line.filter("vec_id = 3").union(line.filter("vec_id = 3"))) is None
    got = whitened_embeddings(spark, small)
    n = spark.read.parquet(f"{small}/embeddings.parquet").count()
    assert got.count() == 32 * n == 32 * got.first().n
