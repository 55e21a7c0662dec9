"""Whitening and clustering of vectors against brute force (all rows are made up for the tests)."""

import hashlib
import math

import numpy as np
import pytest

from motionmetrics.llm.hadamard_clusters import clusters
from motionmetrics.llm.whitening import leading_components, whiten

ODD = [(2000, None, 1), (2001, [], 1), (2002, [1.0, None], 1), (2003, [float("nan")] * 64, 1), (2004, [float("inf")] * 64, 1)]


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(6)
    points = rng.normal(size=(700, 64)) * np.linspace(0.05, 0.3, 64)
    points[200:420] = points[7]  # a vector that many rows share
    return [(i, p.tolist(), 1) for i, p in enumerate(points)] + [(5, points[5].tolist(), 1)]


SCHEMA = "vec_id long, embedding array<double>, component int"


def test_whitened_vectors_equal_a_full_eigendecomposition(spark, rows):
    used = [r for r in rows] + [(2001, [0.0] * 64, 1)]  # the empty vector counts as zeros
    whole = {i: [math.floor(256 * c) for c in v] for i, v, _ in used}
    fit = np.array(sorted(set(map(tuple, whole.values()))))
    n, sums = len(fit), fit.sum(0)
    centred = fit - sums / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    found = whiten(spark.createDataFrame(rows + ODD, SCHEMA)).collect()
    assert len(found) == 4 * len(used)
    signs: dict[int, float] = {}
    for r in found:
        x, k = np.array(whole[r.vec_id]), -r.component
        assert r.n == n and int(r.deviation) == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x, sums))
        white = float((x - sums / n) @ vectors[:, k] / math.sqrt(values[k]))
        if abs(white) > 1e-3:
            assert signs.setdefault(k, math.copysign(1, white * r.whitened)) == math.copysign(1, white * r.whitened)
        assert abs(r.whitened) == pytest.approx(abs(white), abs=1e-9)
        assert r.explained == pytest.approx(values[k] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9


def test_whitening_without_spread_or_rows(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    assert whiten(table.limit(0)).count() == 0
    assert whiten(table.where("vec_id = 5")).count() == 0
    line = [(i, [float(i), 2.0 * i], 1) for i in range(9)]  # rank 1
    assert {r.component for r in whiten(spark.createDataFrame(line, SCHEMA)).collect()} == {1}


@pytest.mark.parametrize("spectrum", [[5, 5, 4, 3, 2, 1], [5] * 10 + [1] * 50, list(range(1, 40)), [3, 2] + [0] * 20])
def test_components_of_repeated_and_missing_values(spectrum):
    turn, _ = np.linalg.qr(np.random.default_rng(2).normal(size=(len(spectrum),) * 2))
    matrix = turn @ np.diag(np.array(spectrum, float)) @ turn.T
    values, vectors = leading_components(lambda v: matrix @ v, len(spectrum), 4, float(sum(spectrum)))
    expected = [v for v in sorted(spectrum, reverse=True)[:4] if v]
    assert values == pytest.approx(expected)
    assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-9)


def by_hand(rows, k=8, rounds=10):
    """Lloyd's algorithm in plain Python."""
    whole = [(i, [math.floor(1024 * c) for c in v]) for i, v, _ in rows]
    order = sorted(whole, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centers = [v for _, v in order[:k]]

    def assign():
        far = [[sum((a - b) ** 2 for a, b in zip(v, c)) for c in centers] for _, v in whole]
        return [(d.index(min(d)), min(d)) for d in far]

    for _ in range(rounds):
        own = assign()
        for c in range(len(centers)):
            if members := [v for (_, v), (b, _) in zip(whole, own) if b == c]:
                centers[c] = [sum(col) // len(members) for col in zip(*members)]
    return whole, assign(), centers


@pytest.mark.parametrize("size", [5, 250])
def test_clusters_equal_plain_python(spark, rows, size):
    part = rows[: size // 2] + rows[-size // 2 :]
    whole, own, centers = by_hand(part)
    expected = sorted((i, c, d, sum(e for b, e in own if b == c), sum(e for _, e in own),
                       hashlib.sha256(",".join(map(str, centers[c])).encode()).hexdigest()) for (i, _), (c, d) in zip(whole, own))
    assert sorted(map(tuple, clusters(spark.createDataFrame(part + ODD, SCHEMA)).collect())) == expected


def test_no_vectors_give_no_clusters(spark, rows):
    assert clusters(spark.createDataFrame(rows, SCHEMA).limit(0)).count() == 0
