"""Whitening against numpy's eigenvectors, far from the origin, with ties, few vectors and none."""

from __future__ import annotations

import numpy as np
import pytest

from cadenza.llm.whitening import fit_whitening, leading_directions

VECTOR = "vec_id long, v array<double>, whitened string, x int"


def _table(llm, vectors):
    return llm.createDataFrame([(i, v, "mine", i) for i, v in enumerate(vectors)], VECTOR).repartition(3)


def test_coordinates_equal_those_of_the_whole_covariance(llm):
    random = np.random.default_rng(1)
    data = random.standard_normal((400, 30)) * np.linspace(3, 1, 30) + 1e6
    odd = [None, [None] * 30, [float("nan")] * 30, [float("inf"), *[0.0] * 29]]
    table = _table(llm, [*data.tolist(), *odd])
    model = fit_whitening(table, "v", components=6)
    centred = data - 1e6 - (data - 1e6).mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 400)
    want = (centred @ vectors[:, ::-1] / np.sqrt(values[::-1]))[:, :6]
    rows = sorted(model.transform(table, "v").collect(), key=lambda r: r.vec_id)
    assert [r.whitened for r in rows[400:]] == [None] * 4
    got = np.array([r.whitened for r in rows[:400]])
    assert np.abs(got * np.sign((got * want).sum(0)) - want).max() < 1e-7
    assert np.allclose(model.explained, values[::-1][:6] / values.sum(), rtol=1e-9)
    assert model.n == 400 and model.identity_error < 1e-9


@pytest.mark.parametrize("spectrum", [[5.0] * 60, [9.0] * 4 + [1.0] * 56, [2.0**-i for i in range(60)], [1.0, 0.5] + [0.0] * 58, np.linspace(2, 1, 60)])
def test_directions_of_any_spectrum(spectrum):
    turn = np.linalg.qr(np.random.default_rng(2).standard_normal((60, 60)))[0]
    matrix = turn * np.array(spectrum) @ turn.T
    values, vectors = leading_directions(lambda block: matrix @ block, 60, 5)
    assert np.allclose(values, sorted(spectrum, reverse=True)[:5], atol=1e-11)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-11
    assert np.allclose(vectors.T @ vectors, np.eye(5))


def test_few_equal_or_no_vectors(llm):
    assert fit_whitening(_table(llm, []), "v").explained == []
    same = _table(llm, [[1.0, 2.0, 3.0]] * 5)
    assert [r.whitened for r in fit_whitening(same, "v").transform(same, "v").collect()] == [[]] * 5
    line = _table(llm, [[1.0, 0.0, 1.0], [3.0, 0.0, 1.0], None])
    model = fit_whitening(line, "v")
    assert model.explained == pytest.approx([1.0])
    assert sorted(abs(r.whitened[0]) if r.whitened else -1 for r in model.transform(line, "v").collect()) == pytest.approx([-1, 1, 1])


def test_vectors_of_two_lengths_are_refused(llm):
    with pytest.raises(ValueError, match="length"):
        fit_whitening(_table(llm, [[1.0], [1.0, 2.0]]), "v")
