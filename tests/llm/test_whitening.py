"""Whitening against exact sums and a general eigenvalue routine."""

import math

import numpy as np
import pytest

from playlake.llm.whitening import orthogonal_columns, pivoted_cholesky, whitened


@pytest.mark.parametrize(("size", "rank"), [(1, 1), (2, 2), (7, 7), (8, 3), (40, 40), (40, 11)])
def test_rotated_factor_holds_the_eigenvectors(size, rank):
    rng = np.random.default_rng(size + rank)
    half = rng.normal(size=(size, rank)) * 10.0 ** rng.uniform(-4, 2, rank)
    matrix = half @ half.T
    factor = pivoted_cholesky(matrix)
    assert factor.shape[1] <= size
    np.testing.assert_allclose(factor @ factor.T, matrix, atol=1e-12 * np.trace(matrix))
    columns = orthogonal_columns(factor)
    products = columns.T @ columns
    lengths = np.sqrt(np.diag(products))
    assert np.abs(products / np.outer(lengths, lengths) - np.eye(len(lengths))).max() < 1e-12
    expected = np.linalg.eigvalsh(matrix)[::-1][: len(lengths)]
    np.testing.assert_allclose(np.diag(products), expected, atol=1e-13 * expected[0])


def test_whitened_vectors(spark):
    rng = np.random.default_rng(3)
    mixing = rng.normal(size=(6, 6))
    vectors = (rng.normal(size=(400, 6)) @ mixing).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000 + i, rows[0][1]) for i in range(200)] + [(None, rows[1][1])]
    odd = [(2000, None), (2001, []), (2002, [1.0] * 5), (2003, [math.nan] * 6), (2004, [math.inf] + [0.0] * 5), (2005, [None] + [0.0] * 5)]
    given = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, embedding array<float>, x int")
    found = whitened(given, most=4).collect()

    x = [tuple(math.floor(64 * c) + 1_000_000 for c in v) for _, v in rows]
    different = [list(v) for v in dict.fromkeys(x)]
    n, sums = len(different), [sum(column) for column in zip(*different, strict=True)]
    centred = np.array([[v - s / n for v, s in zip(row, sums, strict=True)] for row in different])
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    assert len(found) == 4 * len(rows)
    by_id = {i: v for (i, _), v in zip(rows, x, strict=True)}
    signs = {}
    for r in found:
        own, k = by_id[r.vec_id], -r.component
        assert (r.n, r.deviation) == (n, sum((n * v - s) ** 2 for v, s in zip(own, sums, strict=True)))
        expected = np.dot([v - s / n for v, s in zip(own, sums, strict=True)], directions[:, k]) / math.sqrt(values[k])
        if abs(expected) > 1e-3:
            assert signs.setdefault(k, r.whitened * expected > 0) == (r.whitened * expected > 0)
        assert abs(abs(r.whitened) - abs(expected)) < 1e-8
        assert abs(r.explained - values[k] / values.sum()) < 1e-9
        assert r.identity_error < 1e-9


@pytest.mark.parametrize("vectors", [[], [[0.5, 1.0]], [[0.5, 1.0]] * 3, [[1e7, 1.0], [-1e7, 1.0], [3.0, 2.0]]])
def test_few_or_far_vectors(spark, vectors):
    given = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    directions = min(2, len({tuple(v) for v in vectors}) - 1) if vectors else 0
    found = whitened(given).collect()
    assert len(found) == len(vectors) * directions
    assert all(r.identity_error < 1e-6 for r in found)
