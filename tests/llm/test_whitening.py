"""Whitening of embeddings against numpy's own eigenvectors."""

import numpy as np
import pytest

from tidemark.llm.whitening import leading_eigenpairs, whiten, whiten_embeddings_job

ROWS = "vec_id long, embedding array<float>, n string"


def expected(vectors):
    """(Distinct whole-number vectors, eigenvalues falling, eigenvectors, covariance)."""
    x = np.unique(np.floor(256 * np.array(vectors, np.float32).astype(float)).astype(int), axis=0)
    centred = x - x.mean(0)
    covariance = centred.T @ centred / len(x)
    values, axes = np.linalg.eigh(covariance)
    return x, values[::-1], axes[:, ::-1], covariance


def test_equals_a_direct_decomposition(spark):
    draw = np.random.default_rng(5)
    vectors = (draw.standard_normal((300, 9)) * np.arange(1, 10) / 10).astype(np.float32).tolist()
    vectors += [vectors[0]] * 200  # copies must not shift the statistics
    rows = [(i, v, "x") for i, v in enumerate(vectors)]
    odd = [(900, None, "x"), (901, [1.0, None] + [0.0] * 7, "x"), (902, [float("nan")] * 9, "x"), (903, [float("inf")] * 9, "x"), (904, [], "x"), (905, [1.0], "x")]
    found = whiten(spark.createDataFrame(rows + odd, ROWS)).collect()
    x, values, axes, covariance = expected(vectors)
    assert len(found) == 4 * len(vectors)
    own = np.floor(256 * np.array(vectors)).astype(int)
    whitened = (own - x.mean(0)) @ axes[:, :4] / np.sqrt(values[:4])
    deviation = ((len(x) * own - x.sum(0)) ** 2).sum(1).tolist()
    signs = {}
    for r in found:
        want = whitened[r.vec_id, r.component - 1]
        if abs(want) > 0.1:
            signs.setdefault(r.component, set()).add(np.sign(want) == np.sign(r.whitened))
        assert abs(r.whitened) == pytest.approx(abs(want), abs=1e-9)
        assert (r.n, r.deviation) == (len(x), deviation[r.vec_id])
        assert r.explained == pytest.approx(values[r.component - 1] / np.trace(covariance), rel=1e-9)
        assert r.identity_error < 1e-9
    assert all(len(s) == 1 for s in signs.values())


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_without_variance_nothing_is_left(spark, vectors):
    assert whiten(spark.createDataFrame([(1, v, "x") for v in vectors], ROWS)).collect() == []


def test_flat_directions_are_left_out(spark):
    rows = [(i, [float(i), 2.0 * i, 5.0], "x") for i in range(5)] + [(None, [1.0, 2.0, 5.0], "x")]
    found = whiten(spark.createDataFrame(rows, ROWS)).collect()
    assert {r.component for r in found} == {1} and len(found) == 6
    assert all(r.explained == pytest.approx(1) for r in found)


@pytest.mark.parametrize("values", [[5, 5, 5, 5, 5, 5], [9, 4, 4, 1, 0, 0], [1e6, 10, 1, 1, 1, 1, 1, 1, 1]])
def test_equal_and_spread_eigenvalues(values):
    turned = np.linalg.qr(np.random.default_rng(3).standard_normal((len(values),) * 2))[0]
    matrix = turned @ np.diag(np.array(values, float)) @ turned.T
    found, axes = leading_eigenpairs(lambda v: matrix @ v, len(values), 4)
    assert found == pytest.approx([v for v in values[:4] if v], rel=1e-8)
    assert np.abs(matrix @ axes - axes * found).max() < 1e-12 * values[0]


def test_whole_table(spark, small_dir):
    found = whiten_embeddings_job(spark, small_dir)
    assert found.schema["deviation"].dataType.simpleString() == "bigint"
    assert found.groupBy("vec_id").count().filter("count <> 4").isEmpty()
