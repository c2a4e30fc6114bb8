"""Whitening against numpy's eigenvectors of the covariance, on made-up vectors."""

import numpy as np
import pytest

from popweave.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def whiten(spark, rows, **options):
    frame = spark.createDataFrame([(i, v, None) for i, v in rows], SCHEMA)
    return whitening.whiten(frame, **options).toPandas()


def check(found, vectors, width):
    x = np.floor(np.array(vectors, np.float32).astype(float) * 1024).astype(np.int64) + 100_000
    n = len(x)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True).reshape(x.shape[1], -1))
    order = np.argsort(-values)[:width]
    assert len(found) == n * width and (found.n == n).all()
    assert (found.identity_error < 1e-9).all()
    by_row = found.sort_values(["vec_id", "component"])
    white = by_row.whitened.to_numpy().reshape(n, width)
    explained = by_row.explained.to_numpy().reshape(n, width)
    np.testing.assert_allclose(explained, np.tile(values[order] / values.sum(), (n, 1)), rtol=1e-9)
    exact = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(0))) for row in x]
    assert by_row.deviation.to_numpy().reshape(n, width)[:, 0].tolist() == exact
    return white, (x - x.mean(0)) @ directions[:, order] / np.sqrt(values[order])


def test_components_are_the_eigenvectors_of_the_covariance(spark):
    random = np.random.default_rng(1)
    vectors = (random.standard_normal((300, 12)) * np.linspace(0.1, 1, 12) + 0.3).tolist()
    odd = [(900, None), (901, [1.0] * 11 + [None]), (902, [float("nan")] * 12), (903, [float("inf")] * 12), (904, []), (905, [1.0] * 5)]
    white, expected = check(whiten(spark, list(enumerate(vectors)) + odd), vectors, 8)
    signs = np.sign((white * expected).sum(0))
    np.testing.assert_allclose(white * signs, expected, atol=1e-8)


def test_equal_deviations_are_all_found(spark):
    # Three directions with the same deviation, and repeated rows.
    vectors = [[s * (i == k) for i in range(3)] for k in range(3) for s in (1.0, -1.0)] * 5
    check(whiten(spark, list(enumerate(vectors))), vectors, 3)


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (None, [1.0, 2.0])], [(1, None)]])
def test_vectors_without_deviation_give_no_rows(spark, rows):
    assert len(whiten(spark, rows)) == 0


def test_directions_without_deviation_are_left_out(spark):
    random = np.random.default_rng(2)
    flat = random.standard_normal((40, 2))
    vectors = np.c_[flat, flat[:, 0], np.ones(40)].astype(np.float32).tolist()
    found = whiten(spark, list(enumerate(vectors)))
    assert sorted(set(found.component)) == [1, 2] and (found.identity_error < 1e-9).all()
