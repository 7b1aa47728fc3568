"""Whitening against dense eigenvectors, and the qd solver on matrices with equal and tiny values."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from estatemill.llm.singular import right_singular
from estatemill.llm.whitening import quantised, whiten

SCHEMA = "vec_id long, embedding array<float>, component string, n string, vector string"


def whitened(spark, rows, **options):
    made = spark.createDataFrame([(*r, "x", None, "y") for r in rows], SCHEMA).repartition(3)
    return whiten(made.select("vec_id", quantised(F.col("embedding")).alias("vector")), **options).collect()


def test_coordinates_equal_those_of_dense_eigenvectors(spark):
    rnd = np.random.default_rng(3)
    vectors = (rnd.standard_normal((700, 12)) @ np.diag(np.linspace(1, 3, 12)) @ rnd.standard_normal((12, 12))).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, vectors[0].tolist()) for i in range(300)]
    odd = [(None, vectors[1].tolist()), (5, vectors[1].tolist()), (5, vectors[1].tolist())]
    dropped = [(1, None), (2, [None] * 12), (3, [math.nan] * 12), (4, [math.inf] + [0.0] * 11), (6, []), (7, [1.0])]
    found = whitened(spark, rows + odd + dropped, components=5)

    as_long = {i: [math.floor(64 * float(c)) + 1_000_000 for c in v] for i, v in rows}
    fit = np.array(sorted({tuple(v) for v in as_long.values()}))
    n, sums = len(fit), [int(s) for s in fit.sum(0)]
    centred = fit - fit.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    assert len(found) == 5 * (len(rows) + len(odd))
    signs = {}
    for r in found:
        x = as_long[r.vec_id if r.vec_id not in (None, 5) else 1] if r.vec_id != 5 else None
        if x is None:
            continue
        want = (np.array(x) - fit.mean(0)) @ directions[:, r.component - 1] / math.sqrt(values[r.component - 1])
        if abs(want) > 0.01:
            signs.setdefault(r.component, math.copysign(1, want * r.whitened))
        assert r.whitened * signs.get(r.component, 1) == pytest.approx(want, abs=1e-8) or abs(want) <= 0.01
        assert r.n == n and r.deviation == sum((n * a - s) ** 2 for a, s in zip(x, sums))
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9) and r.identity_error < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_fewer_than_two_distinct_vectors_have_no_components(spark, rows):
    assert whitened(spark, rows) == []


def test_huge_entries_and_few_rows(spark):
    found = whitened(spark, [(1, [3e38, 0.0, 1.0]), (2, [-3e38, 0.0, 1.0]), (3, [0.0, 0.0, 1.0])])
    assert {(r.vec_id, r.component) for r in found} == {(1, 1), (2, 1), (3, 1)}
    assert {r.deviation is None for r in found if r.vec_id != 3} == {True}


def rotated(rnd, values):
    left, right = (np.linalg.qr(rnd.standard_normal((len(values),) * 2))[0] for _ in range(2))
    return left * values @ right


@pytest.mark.parametrize("values", [np.ones(20), np.repeat([5.0, 3, 1, 1e-3], 6), np.array([4.0, 4, 0, 0]), np.geomspace(1, 1e-6, 30), np.zeros(3), np.array([2.0])])
def test_singular_values_and_orthogonal_vectors(values):
    matrix = rotated(np.random.default_rng(1), values)
    squares, vectors = right_singular(matrix, len(values))
    want = np.sort(values[values > 0])[::-1]
    assert np.sqrt(squares) == pytest.approx(want, rel=1e-9)
    assert np.abs(vectors.T @ vectors - np.eye(len(want))).max(initial=0) < 1e-11
    assert np.linalg.norm(matrix @ vectors, axis=0) == pytest.approx(want, rel=1e-7)
