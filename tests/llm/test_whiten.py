"""Whitening against numpy in double precision and exact whole numbers."""

import math
from fractions import Fraction

import numpy as np
import pytest

from tradeflow.llm.whiten import eigenvectors, whiten


def symmetric(values, seed=3):
    q = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values),) * 2))[0].astype(np.longdouble)
    for _ in range(4):
        q = q + q @ (np.eye(len(values)) - q.T @ q) / 2
    return (q * np.array(values, np.longdouble)) @ q.T


@pytest.mark.parametrize("values", [
    np.linspace(1, 9, 40), [1] * 5 + [2] * 5 + [3], [1e6, 1, 1, 1e-6, 0, 0, 0], [3.0] * 8, [7.0], [0.0, 0, 0, 1],
    [5, 5 + 1e-9, 5 + 2e-9, 1, 1 + 1e-13] + [0.1 + 1e-7 * i for i in range(20)],
], ids=["spread", "repeated", "graded", "equal", "single", "rank one", "clustered"])
def test_eigenvectors_are_right_beyond_double_precision(values):
    a = symmetric(values)
    found, x = eigenvectors((a + a.T) / 2)
    top = max(values)
    assert np.abs(found - np.sort(np.array(values, np.longdouble))[::-1]).max() < 1e-17 * top
    assert np.abs(x.T @ x - np.eye(len(values))).max() < 1e-17
    assert np.abs(a @ x - x * found).max() < 1e-16 * top


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, "x", 1) for i, v in enumerate(vectors)],
                                 "vec_id long, embedding array<float>, component string, n int")


def test_given_vectors(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/embeddings.parquet")
    got = whiten(rows, "embedding").toPandas()
    kept = [(r.vec_id, r.embedding) for r in rows.collect()
            if r.embedding is not None and all(c is not None and math.isfinite(c) for c in r.embedding)]
    x = np.floor(np.array([v for _, v in kept], float) * 1024).astype(np.int64) + 100_000
    n, centred = len(x), x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    assert len(got) == 8 * n and set(got.n) == {n} and got.identity_error.max() < 1e-9
    assert sorted(got[got.component == 1].vec_id) == sorted(i for i, _ in kept)
    for k in range(1, 9):
        one = got[got.component == k]
        want = centred @ vectors[:, -k] / math.sqrt(values[-k])
        # Either sign of a direction is right.
        assert min(np.abs(np.sort(one.whitened) - np.sort(sign * want)).max() for sign in (1, -1)) < 1e-8
        assert abs(one.explained.iloc[0] - values[-k] / values.sum()) < 1e-12
    exact = sorted(sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(axis=0))) for row in x)
    assert sorted(got[got.component == 1].deviation) == exact


def test_few_and_odd_vectors(spark):
    odd = [None, [1.0, None], [float("nan"), 0.0], [float("inf"), 1.0]]
    assert whiten(frame(spark, odd), "embedding").count() == 0
    same = whiten(frame(spark, odd + [[0.5, 0.25]] * 3), "embedding").collect()
    assert len(same) == 6 and {(r.n, r.deviation, r.whitened, r.explained) for r in same} == {(3, 0, None, 0.0)}
    # The shorter vector counts as (1, 0).
    two = whiten(frame(spark, [[1.0], [0.0, 1.0]]), "embedding").collect()
    assert {(r.vec_id, r.component): r.whitened and round(abs(r.whitened), 12) for r in two} == {
        (0, 1): 1.0, (1, 1): 1.0, (0, 2): None, (1, 2): None}


def test_deviation_beyond_64_bits_is_null(spark):
    far = [[0.0], [1e6]]
    got = whiten(frame(spark, far), "embedding").collect()
    assert {r.deviation for r in got} == {int(Fraction(1024 * 10**6) ** 2)}
    assert {r.deviation for r in whiten(frame(spark, [[0.0], [4e6]]), "embedding").collect()} == {None}
