"""Whitening against plain numpy in extended precision, with close and equal eigenvalues."""

import math

import numpy as np
import pytest

from harmpulse.llm.whitening import leading_components, whiten


def rows_of(matrix):
    return [(i, [float(c) for c in v]) for i, v in enumerate(matrix)]


def test_components_are_exact_and_white(spark):
    rng = np.random.default_rng(9)
    matrix = (rng.normal(size=(400, 20)) * np.linspace(0.1, 2, 20)).astype(np.float32)
    broken = [(1000, None), (1001, [0.0] * 19 + [None]), (1002, [math.nan] * 20), (1003, [math.inf] * 20), (1004, []), (1005, [1.0] * 3)]
    copies = [(2000 + i, rows_of(matrix)[0][1]) for i in range(100)]
    table = spark.createDataFrame(rows_of(matrix) + broken + copies, "vec_id long, embedding array<float>").repartition(3)
    found = whiten(table).toPandas()
    x = np.floor(64 * matrix.astype(float)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T.astype(float), bias=True))
    assert len(found) == 500 * 16 and (found.n == n).all() and found.identity_error.nunique() == 1 and found.identity_error[0] < 1e-9
    by_id = {i: own.sort_values("component") for i, own in found.groupby("vec_id")}
    exact = {i: int(((n * x[i] - total) ** 2).sum()) for i in range(400)}
    expected = (x - total / n) @ axes[:, ::-1][:, :16] / np.sqrt(values[::-1][:16])
    got = np.array([by_id[i].whitened for i in range(400)])
    assert {i: by_id[i].deviation.iloc[0] for i in range(400)} == exact
    assert np.abs(got * np.sign((got * expected).sum(axis=0)) - expected).max() < 1e-8
    assert np.allclose(by_id[0].explained, values[::-1][:16] / values.sum(), rtol=1e-9)
    assert (by_id[2000].whitened.to_numpy() == by_id[0].whitened.to_numpy()).all()


@pytest.mark.parametrize("gap", [0.0, 1e-12, 1e-9, 1e-5])
def test_close_eigenvalues_are_told_apart(gap):
    rng = np.random.default_rng(4)
    axes = np.linalg.qr(rng.normal(size=(30, 30)))[0].astype(np.longdouble)
    for _ in range(3):  # orthogonal beyond double precision
        axes = axes @ (1.5 * np.eye(30) - 0.5 * axes.T @ axes)
    values = np.concatenate([[3 + 2 * gap, 3 + gap, 3], np.linspace(2, 0.01, 24), [0.005] * 3])
    matrix = ((axes * values) @ axes.T).astype(float)
    got_values, got = leading_components((matrix + matrix.T) / 2)
    assert np.abs(got_values - values).max() < 1e-14
    assert np.abs(got.T @ got - np.eye(30)).max() < 1e-15
    assert np.abs(matrix @ got - got * got_values).max() < 3e-15
    if gap > 1e-10:  # a vector is as exact as the rounded matrix tells it
        assert (1 - np.abs((axes[:, :3] * got[:, :3]).sum(axis=0))).max() < (1e-14 / gap) ** 2 + 1e-15


def test_odd_tables(spark):
    table = lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<float>, n string")
    assert whiten(table([(1, None, "x")])).count() == 0
    same = whiten(table([(1, [1.0, 2.0], "x"), (None, [1.0, 2.0], None)])).collect()
    assert len(same) == 4 and all(r["whitened"] is None and r["explained"] is None and r["deviation"] == 0 and r["n"] == 1 for r in same)
    line = whiten(table([(i, [float(i), 2.0 * i], None) for i in range(5)])).collect()
    assert [r["whitened"] is None for r in sorted(line, key=lambda r: (r["component"], r["vec_id"]))] == [False] * 5 + [True] * 5
