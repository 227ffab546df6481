"""Whitening against a dense eigensolver, on small made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reachlytics.llm import whitening


@pytest.mark.parametrize("kind", ["full", "low rank", "two levels", "diagonal", "zero"])
@pytest.mark.parametrize("size", [1, 2, 7, 40])
def test_split_spectrum_gives_eigenvectors(size, kind):
    draw = np.random.default_rng(size).standard_normal((size, size))
    turn = np.linalg.qr(draw)[0]
    levels = {"full": np.arange(size) + 1.0, "low rank": np.arange(size) % 3 * 1.0, "two levels": np.arange(size) % 2 + 1.0,
              "diagonal": np.arange(size) * 1.0, "zero": np.zeros(size)}[kind]
    matrix = np.diag(levels) if kind == "diagonal" else turn @ np.diag(levels) @ turn.T
    axes = whitening.split_spectrum((matrix + matrix.T) / 2)
    assert np.allclose(axes @ axes.T, np.eye(size), atol=1e-13)
    assert np.allclose(axes @ matrix @ axes.T, np.diag(np.diag(axes @ matrix @ axes.T)), atol=1e-12 * size)


def test_whitening_of_odd_tables(spark):
    draw = np.random.default_rng(4)
    vectors = [[*v, 0.5] for v in (draw.standard_normal((60, 4)) @ draw.standard_normal((4, 4))).tolist()]
    odd = [None, [], [1.0] * 3, [1.0, None, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("-inf")] * 5]
    rows = list(enumerate([*vectors, *[vectors[0]] * 40, *odd]))
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>").withColumn("whitened_", F.lit(1)).repartition(4)
    table = table.withColumn("x", whitening.quantised(F.col("vector")))
    model = whitening.fit(table, components=5)
    fit = np.array(sorted({tuple(np.floor(256 * np.array(v)).astype(int)) for v in vectors}))
    centred = fit - fit.mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / len(fit))
    assert model.n == len(fit) and model.identity_error < 1e-12 and np.allclose(model.variances, variances[::-1], atol=1e-9)
    found = {r.vec_id: r for r in whitening.whiten(table, model).collect()}
    assert len(found) == len(rows)
    for i, vector in rows:
        if i >= 100:
            assert found[i].whitened is None and found[i].deviation is None
            continue
        x = np.floor(256 * np.array(vector)).astype(int)
        assert found[i].deviation == int(((len(fit) * x - fit.sum(axis=0)) ** 2).sum())
        expected = np.abs((x - fit.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4]))
        assert np.allclose(np.abs(np.array(found[i].whitened[:4])), expected, atol=1e-9) and found[i].whitened[4] is None


def test_no_vectors_and_equal_vectors(spark):
    table = spark.createDataFrame([(1, [1, 2]), (2, [1, 2]), (3, None)], "vec_id long, x array<long>")
    none = table.where("x is null")
    assert [r.whitened for r in whitening.whiten(none, whitening.fit(none)).collect()] == [None]
    found = {r.vec_id: (r.whitened, r.deviation) for r in whitening.whiten(table, whitening.fit(table)).collect()}
    assert found == {1: ([None, None], 0), 2: ([None, None], 0), 3: (None, None)}
