import math
import random
from fractions import Fraction

import numpy as np
import pytest

from martlens.llm import whitening
from martlens.llm.whitening import characteristic_polynomial, fit, largest_roots, null_space, scatter, sum_of_powers, whitened


def table(spark, rows, parts=3):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(parts)


def rounded(vector):
    return [math.floor(64 * float(np.float32(c))) + 1_000_000 for c in vector]


def determinant(matrix):
    """By elimination in fractions."""
    m, out = [[Fraction(int(x)) for x in row] for row in matrix], Fraction(1)
    for k in range(len(m)):
        pivot = next((i for i in range(k, len(m)) if m[i][k]), None)
        if pivot is None:
            return 0
        if pivot != k:
            m[k], m[pivot], out = m[pivot], m[k], -out
        out *= m[k][k]
        for i in range(k + 1, len(m)):
            f = m[i][k] / m[k][k]
            m[i] = [a - f * b for a, b in zip(m[i], m[k])]
    return out


def test_polynomial_is_exact(spark):
    rng = np.random.default_rng(1)
    for x in (rng.integers(-9, 9, (30, 7)), rng.integers(-(10**9), 10**9, (20, 6)), np.diag([3, 3, 0, 5]), np.eye(1, dtype=int), np.zeros((3, 3), int)):
        matrix = scatter(x)
        found = characteristic_polynomial(spark, matrix)
        for at in (-3, 0, 2, 10**7):
            assert sum_of_powers(found, at) == determinant(at * np.eye(len(matrix), dtype=int).astype(object) - matrix)


def test_repeated_roots_and_their_directions(spark):
    # Roots 9 (twice), 4 and 0 in turned coordinates that stay whole.
    turn = np.array([[2, -1, 2, 0], [2, 2, -1, 0], [-1, 2, 2, 0], [0, 0, 0, 3]])
    matrix = (turn @ np.diag([9, 9, 4, 0]) @ turn.T).astype(object)
    roots = largest_roots(characteristic_polynomial(spark, matrix), 4)
    assert [(r / 2**whitening.ROOT_BITS, m) for r, m in roots] == [(81, 2), (36, 1)]
    for root, m in roots:
        found = null_space(matrix, root, m)
        assert np.allclose(matrix.astype(float) @ found, found * (root / 2**whitening.ROOT_BITS), atol=1e-12)
        assert np.allclose(found.T @ found, np.eye(m), atol=1e-14)


def expected(rows, components):
    usable = [(i, rounded(v)) for i, v in rows if v and len(v) == 5 and all(c is not None and math.isfinite(c) for c in v)]
    distinct = np.array(sorted({tuple(x) for _, x in usable}))
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = distinct - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-values)[:components]
    deviation = {i: sum((n * a - int(s)) ** 2 for a, s in zip(x, sums)) for i, x in usable}
    return n, deviation, {i: (np.array(x) - sums / n) @ vectors[:, order] / np.sqrt(values[order]) for i, x in usable}, values[order] / values.sum()


@pytest.mark.parametrize("spread", [1, 1e-1, 1e12])
def test_equals_dense_algebra_on_odd_rows(spark, spread):
    rng = random.Random(5)
    vector = lambda: [rng.gauss(0, spread * (k + 1)) for k in range(5)]
    rows = [(i, vector()) for i in range(400)]
    rows += [(1000 + i, rows[3][1]) for i in range(300)]  # one vector in many rows
    rows += [(2000, None), (2001, []), (2002, [1.0, None, 0.0, 0.0, 0.0]), (2003, [math.nan] * 5), (2004, [math.inf, 0.0, 0.0, 0.0, 0.0]), (2005, [1.0, 2.0])]
    n, deviation, projected, explained = expected(rows, 4)
    data = table(spark, rows)
    model = fit(data, 4)
    found = whitened(data, model).collect()
    assert model.n == n and np.allclose(model.explained, explained, rtol=1e-9) and model.identity_error < 1e-9
    assert {r.vec_id for r in found} == set(deviation) and len(found) == 700
    signs = np.sign(sum(np.array(r.whitened) * projected[r.vec_id] for r in found))
    for r in found:
        assert np.allclose(np.array(r.whitened) * signs, projected[r.vec_id], atol=1e-6)
        assert r.deviation == (deviation[r.vec_id] if deviation[r.vec_id] < 2**63 else None)


def test_no_variance_and_no_rows(spark):
    for rows, n in (([], 0), ([(1, None)], 0), ([(1, [1.0, 2.0]), (2, [1.0, 2.0])], 1)):
        model = fit(table(spark, rows))
        found = whitened(table(spark, rows), model).collect()
        assert model.n == n and not len(model.spread)
        assert [(r.deviation, r.whitened) for r in found] == [(0, [])] * (2 * n)


def test_constant_dimension_gives_fewer_components(spark):
    rng = random.Random(6)
    data = table(spark, [(i, [rng.random() * 9, 7.0, rng.random()]) for i in range(50)])
    model = fit(data)
    assert len(model.spread) == 2 and model.identity_error < 1e-12 and math.isclose(sum(model.explained), 1)
