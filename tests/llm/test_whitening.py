"""Whitened embeddings against exact sums and NumPy's eigenvalues, on small invented vectors."""

from __future__ import annotations

import math

import numpy as np

from cohortkit.llm import whitening as W

SCHEMA = "vec_id long, n string, embedding array<float>"


def vectors(count: int, size: int) -> list[list[float]]:
    rng = np.random.default_rng(3)
    mixed = rng.normal(size=(count, size)) @ rng.normal(size=(size, size)) * np.geomspace(3, 0.05, size)
    return np.float32(mixed).tolist()


def test_equals_exact_sums_and_eigenvalues(spark):
    good = vectors(400, 40)
    rows = [(i, "extra", v) for i, v in enumerate(good)] + [(7, "again", good[7])]
    odd = [None, [], [None] * 40, [1.0] * 39 + [None], [1.0] * 39 + [math.nan], [1.0] * 39 + [math.inf], [1e38] * 40, [1.0] * 3]
    frame = spark.createDataFrame(rows + [(1000 + i, None, v) for i, v in enumerate(odd)], SCHEMA).repartition(7)
    found = W.whiten(frame).collect()

    x = [[math.floor(64 * c) + 1_000_000 for c in r[2]] for r in rows]
    n, sums = len(x), [sum(c) for c in zip(*x)]
    deviation = sorted((r[0], sum((n * c - s) ** 2 for c, s in zip(v, sums))) for r, v in zip(rows, x))
    assert len(found) == n * 32 and {r["n"] for r in found} == {n}
    assert sorted((r["vec_id"], r["deviation"]) for r in found if r["component"] == 1) == deviation

    y = np.array(x) - np.array(sums) / n
    values, directions = np.linalg.eigh(y.T @ y / n)
    values, directions = values[::-1], directions[:, ::-1]
    for component in range(1, 33):
        mine = sorted((r["vec_id"], r["whitened"], r["explained"], r["identity_error"]) for r in found if r["component"] == component)
        theirs = sorted(zip([r[0] for r in rows], y @ directions[:, component - 1] / math.sqrt(values[component - 1])))
        a, b = np.array([m[1] for m in mine]), np.array([t[1] for t in theirs])
        assert np.allclose(a, b, atol=1e-8) or np.allclose(a, -b, atol=1e-8)
        assert math.isclose(mine[0][2], values[component - 1] / values.sum(), rel_tol=1e-9) and mine[0][3] < 1e-9


def test_dependent_dimensions_and_none(spark):
    """Repeated and constant dimensions add no component; without variance there are no rows."""
    rows = [(i, None, [v[0], v[1], v[0], 2.0]) for i, v in enumerate(vectors(50, 2))]
    found = W.whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["component"] for r in found} == {1, 2} and len(found) == 100
    assert found[0]["identity_error"] < 1e-9
    for few in ([], rows[:1], [(1, None, None)], [rows[3]] * 4):
        result = W.whiten(spark.createDataFrame(few, SCHEMA))
        assert result.collect() == [] and result.columns[:2] == ["vec_id", "component"]


def test_components_of_near_equal_and_tiny_eigenvalues():
    rng = np.random.default_rng(1)
    q, _ = np.linalg.qr(rng.normal(size=(31, 31)))
    values = np.concatenate(([5.0, 5.0, 5.0 - 1e-9], np.geomspace(1, 1e-7, 28)))
    found, directions = W.principal_components(q * values @ q.T)
    assert np.allclose(found, values, rtol=1e-7)
    assert np.allclose(directions.T @ directions, np.eye(31), atol=1e-9)


def test_deviation_beyond_a_long_is_null():
    moments = W.Moments(10, np.array([0, 0]))
    found = W.deviations(np.array([[2**40, 1], [3, 4]]), moments)
    assert found.mask.tolist() == [True, False] and found[1] == 2500
