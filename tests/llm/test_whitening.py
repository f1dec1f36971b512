"""Whitening against a direct eigendecomposition, on small vectors with odd rows."""

import numpy as np
import pytest

from botsieve.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string, n string"


def frame_of(spark, vectors):
    return spark.createDataFrame([(k, v, "clash", "clash") for k, v in enumerate(vectors)], SCHEMA)


def test_rank_one_updates_equal_a_full_decomposition():
    random = np.random.default_rng(0)
    rows = random.normal(size=(80, 12)) * 10.0 ** random.integers(-4, 4, 12)
    rows = np.vstack([rows, rows[:9], np.zeros((2, 12)), np.eye(12)[:3]])
    found = whitening.Spectrum.empty(12)
    for row in rows:
        found.update(row)
    scatter = rows.T @ rows
    largest = np.linalg.eigvalsh(scatter)[-1]
    assert np.abs(found.vectors.T @ found.vectors - np.eye(12)).max() < 1e-12
    assert np.abs((found.vectors * found.values) @ found.vectors.T - scatter).max() < 1e-11 * largest


def test_whitened_components_equal_brute_force(spark):
    random = np.random.default_rng(1)
    points = (random.normal(size=(400, 20)) * np.linspace(0.05, 2, 20)).astype(np.float32)
    vectors = [*points.tolist(), *points[:50].tolist(), None, [], [1.0] * 19 + [None], [1.0] * 19 + [float("nan")],
               [1.0] * 19 + [float("-inf")], [1.0, 2.0], [0.0] * 20]
    found = {r["vec_id"]: r for r in whitening.whiten(frame_of(spark, vectors).repartition(40)).collect()}
    assert set(found) == {*range(450), 456}
    x = np.floor(64 * np.array([*points, np.zeros(20)], float)).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, centred = len(fit), fit - fit.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-values)[:16]
    expected = (x - fit.mean(0)) @ axes[:, order] / np.sqrt(values[order])
    got = np.array([found[k]["whitened"] for k in [*range(400), 456]])
    signs = np.sign((got * expected).sum(0))
    assert np.abs(got - expected * signs).max() < 1e-8
    assert np.allclose(found[0]["explained"], values[order] / values.sum(), rtol=1e-10)
    assert found[0]["n"] == n and found[0]["identity_error"] < 1e-10 and found[7]["whitened"] == found[407]["whitened"]
    for k in range(0, 400, 57):
        assert int(found[k]["deviation"]) == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[k], fit.sum(0)))


@pytest.mark.parametrize("vectors, components", [([], None), ([None, []], None), ([[0.5, 2.0]] * 3, 0), ([[0.0, 1.0], [1.0, 1.0]], 1)])
def test_few_vectors(spark, vectors, components):
    found = whitening.whiten(frame_of(spark, vectors)).collect()
    assert len(found) == (0 if components is None else len(vectors))
    assert all(len(r["whitened"]) == len(r["explained"]) == components for r in found)


def test_large_entries_have_exact_deviations(spark):
    vectors = [[float(2**k), 1.0] for k in range(24)]
    found = {r["vec_id"]: r for r in whitening.whiten(frame_of(spark, vectors)).collect()}
    x = [64 * 2**k + 1_000_000 for k in range(24)]
    assert [int(found[k]["deviation"]) for k in range(24)] == [(24 * a - sum(x)) ** 2 for a in x]
