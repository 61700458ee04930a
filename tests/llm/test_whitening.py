"""Whitening and spectrum slicing against numpy's own eigensolver."""

from __future__ import annotations

import math

import numpy as np
import pytest

from debitflow.llm import spectrum, whitening

SCHEMA = "id long, embedding array<float>, whitened string"


@pytest.mark.parametrize("values", [
    range(1, 13), [5, 5, 5, 1, 1, 0, 0, 0], [1e9, 1, 1e-3, 0], [3, 3 - 1e-9, 2, -4, -9], [0, 0, 0], [7]])
def test_leading_eigenpairs(values):
    values = np.array(sorted(values, reverse=True), float)
    turn, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))
    matrix = turn * values @ turn.T
    for shift in (-5.5, -1e-6, 0.5, 2.5, 6.5):
        assert spectrum.count_below(matrix, shift) == (np.linalg.eigvalsh(matrix) < shift).sum()
    found, vectors = spectrum.leading_eigenpairs(matrix, 4)
    expected = [v for v in values[:4] if v > 1e-10 * values[0]]
    assert found == pytest.approx(expected, rel=1e-9, abs=1e-13 * abs(values).max())
    assert np.abs(vectors @ vectors.T - np.eye(len(found))).max(initial=0) < 1e-12
    assert np.abs(matrix @ vectors.T - vectors.T * found).max(initial=0) <= 1e-12 * abs(values).max()


def test_whitened_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((300, 12)) * np.arange(1, 13) / 9 + 0.3).astype(np.float32)
    vectors[100:200] = vectors[100]  # a third of all rows are copies
    vectors[:, 3] = vectors[:, 5]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(900, None, None), (901, [None] * 12, "x"), (902, [math.nan] * 12, "x"), (903, [math.inf] + [0.0] * 11, "x"),
           (904, [], "x"), (905, [1.0], "x")]
    frame, found = whitening.whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(4))
    assert frame.columns == ["id", "embedding", "whitened", "deviation"]
    got = sorted(frame.collect())
    assert [r.id for r in got] == list(range(300)) and found.n == 300

    grid = np.floor(1024 * vectors.astype(np.float64)).astype(int) + 100_000
    off = 300 * grid - grid.sum(axis=0)
    assert [r.deviation for r in got] == (off ** 2).sum(axis=1).tolist()
    centred = grid - grid.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / 300)
    assert found.values == pytest.approx(values[::-1][:8], rel=1e-10) and found.total == pytest.approx(values.sum())
    white = np.array([r.whitened for r in got])
    assert np.abs(white) == pytest.approx(np.abs(centred @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])), abs=1e-8)
    assert np.abs(np.cov(white.T, bias=True) - np.eye(8)).max() < 1e-9 and found.identity_error < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, None, None)], [(1, [1.0, 2.0], "x")], [(1, [1.0, 2.0], "x")] * 3])
def test_vectors_without_spread(spark, rows):
    frame, found = whitening.whiten(spark.createDataFrame(rows, SCHEMA))
    assert [(r.whitened, r.deviation) for r in frame.collect()] == [([], 0) for r in rows if r[1]]
    assert found.identity_error == 0


def test_few_dimensions_give_few_components(spark):
    frame, found = whitening.whiten(spark.createDataFrame([(i, [float(i), 2.0 * i, 1e30], "x") for i in range(5)], SCHEMA))
    assert len(found.values) == 1 and {len(r.whitened) for r in frame.collect()} == {1}
