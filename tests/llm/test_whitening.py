import numpy as np
import pytest

from thermostream.llm.eigen import leading_eigenvectors
from thermostream.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, point string"


@pytest.mark.parametrize(
    "spectrum",
    [
        np.linspace(1, 30, 30),
        np.r_[np.ones(10) * 5, np.linspace(0, 1, 20)],  # equal leading eigenvalues
        np.r_[7 + np.arange(6) * 1e-9, np.ones(14)],  # nearly equal ones
        np.r_[1e-12, 1e8, 3.0, np.zeros(5)],
        np.array([2.0]),
        np.array([1.0, 4.0]),
        np.zeros(4),
    ],
)
def test_eigenvectors(spectrum):
    size = len(spectrum)
    basis, _ = np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))
    matrix = basis * spectrum @ basis.T
    matrix = (matrix + matrix.T) / 2
    count = min(8, size)
    values, vectors = leading_eigenvectors(matrix, count)
    scale = max(spectrum.max(), 1e-300)
    assert np.allclose(values, np.sort(spectrum)[::-1][:count], atol=1e-13 * scale * size, rtol=0)
    assert np.abs(matrix @ vectors - vectors * values).max() <= 1e-13 * scale * size
    assert np.abs(vectors.T @ vectors - np.eye(count)).max() < 1e-12


def test_diagonal_matrix_with_repeated_entries():
    values, vectors = leading_eigenvectors(np.diag([3.0, 3.0, 1.0, 3.0]), 3)
    assert np.allclose(values, 3)
    assert np.allclose(vectors.T @ vectors, np.eye(3)) and np.allclose(vectors[2], 0)


def expected(rows, components):
    """The same by NumPy's eigenvalue routine, over all rows at once."""
    usable = {i: np.float32(v).astype(float) for i, v, _ in rows if v and None not in v and len(v) == 6 and np.isfinite(v).all()}
    points = {i: np.floor(64 * v).astype(int) + 1_000_000 for i, v in usable.items()}
    fit = np.unique(np.array(list(points.values())), axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    spread = np.cov(fit.T, bias=True)
    values, vectors = np.linalg.eigh(spread)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    return {
        (i, c + 1): (n, int(((n * x - sums) ** 2).sum()), (x - sums / n) @ vectors[:, c] / values[c] ** 0.5, values[c] / np.trace(spread))
        for i, x in points.items()
        for c in range(components)
    }


def test_matches_numpy(spark):
    chance = np.random.default_rng(1)
    mixed = chance.normal(size=(300, 6)) @ chance.normal(size=(6, 6)) + chance.normal(size=6)
    rows = [(n, vector.tolist(), "x") for n, vector in enumerate(mixed)]
    rows += [(1000 + n, mixed[7].tolist(), "copy") for n in range(400)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [1.0] * 5 + [None], [nan] * 6, [1.0] * 5 + [inf], [1.0, 2.0]]
    rows += [(2000 + n, vector, None) for n, vector in enumerate(odd)]
    out = whiten(spark.createDataFrame(rows, SCHEMA).repartition(5), 4).collect()
    wanted = expected(rows, 4)
    assert len(out) == len(wanted) == 2800
    signs = {row.component: np.sign(row.whitened * wanted[0, row.component][2]) for row in out if row.vec_id == 0}
    for row in out:
        n, deviation, whitened, explained = wanted[row.vec_id, row.component]
        assert (row.n, row.deviation) == (n, deviation)
        assert row.whitened * signs[row.component] == pytest.approx(whitened, abs=1e-9)
        assert row.explained == pytest.approx(explained, rel=1e-9)
        assert row.identity_error < 1e-9


def test_without_spread_there_are_no_components(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")], SCHEMA)).count() == 0
    line = [(n, [float(n), 2.0 * n, 0.0], "") for n in range(5)]
    assert {row.component for row in whiten(spark.createDataFrame(line, SCHEMA)).collect()} == {1}


def test_deviation_beyond_a_long_is_null(spark):
    rows = [(n, [float(n % 2) * 1e8, float(n)], "") for n in range(100)]
    assert {row.deviation for row in whiten(spark.createDataFrame(rows, SCHEMA)).collect()} == {None}
