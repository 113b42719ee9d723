"""Leading eigenvalues and eigenvectors of a symmetric matrix.

The matrix is reduced to tridiagonal form, of which only the wanted eigenvalues and vectors are
computed.
"""

from __future__ import annotations

import numpy as np

# Eigenvalues closer than this share of the matrix's size get orthogonal vectors explicitly.
CLUSTER = 1e-3
ITERATIONS = 5


def tridiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Householder reduction: the diagonal, the off-diagonal and the mirror vectors used."""
    rest = np.array(matrix, dtype=float)
    diagonal, beside, mirrors = [], [], []
    while len(rest) > 1:
        diagonal.append(rest[0, 0])
        mirror = rest[1:, 0].copy()
        length = np.linalg.norm(mirror)
        beside.append(-length if mirror[0] > 0 else length)
        mirror[0] -= beside[-1]
        if size := np.linalg.norm(mirror):
            mirror /= size
        rest = rest[1:, 1:]
        across = rest @ mirror
        across -= (mirror @ across) * mirror
        rest = rest - 2 * (np.outer(mirror, across) + np.outer(across, mirror))
        mirrors.append(mirror)
    return np.array([*diagonal, rest[0, 0]]), np.array(beside), mirrors


def count_above(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """For each shift, how many eigenvalues are larger: positive terms of the Sturm sequence."""
    tiny = np.finfo(float).tiny ** 0.5
    term = diagonal[0] - shifts
    count = (term > 0).astype(int)
    for value, link in zip(diagonal[1:], beside):
        term = value - shifts - link * (link / np.where(np.abs(term) < tiny, tiny, term))
        count += term > 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The largest eigenvalues in falling order, by bisection of all at once."""
    reach = np.abs(np.append(beside, 0)) + np.abs(np.insert(beside, 0, 0))
    low = np.full(count, (diagonal - reach).min())
    high = np.full(count, (diagonal + reach).max())
    rank = np.arange(1, count + 1)
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        above = count_above(diagonal, beside, middle) >= rank
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def solve_shifted(diagonal: np.ndarray, beside: np.ndarray, shift: float, right: np.ndarray) -> np.ndarray:
    """Solves (T - shift) x = right for a tridiagonal T, with row exchanges."""
    size = np.abs(diagonal).max() + np.abs(beside).max(initial=0)
    least = np.finfo(float).eps * size or 1.0
    links = [*beside.tolist(), 0.0]
    rows = []
    here, after, value = float(diagonal[0]) - shift, links[0], float(right[0])
    for n in range(1, len(diagonal)):
        below, own, beyond, other = links[n - 1], float(diagonal[n]) - shift, links[n], float(right[n])
        if abs(below) > abs(here):
            rows.append((below, own, beyond, other))
            factor = here / below
            here, after, value = after - factor * own, -factor * beyond, value - factor * other
        else:
            here = here or least
            rows.append((here, after, 0.0, value))
            factor = below / here
            here, after, value = own - factor * after, beyond, other - factor * value
    rows.append((here if abs(here) > least else least, 0.0, 0.0, value))
    solution = [0.0, 0.0]
    for here, after, beyond, value in reversed(rows):
        solution.append((value - after * solution[-1] - beyond * solution[-2]) / here)
    return np.array(solution[:1:-1])


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit vectors as columns.

    Vectors come from inverse iteration; those of a cluster of eigenvalues are made orthogonal to
    each other in every iteration.
    """
    diagonal, beside, mirrors = tridiagonalise(matrix)
    values = leading_eigenvalues(diagonal, beside, count)
    size = np.abs(diagonal).max() + np.abs(beside).max(initial=0)
    start = np.random.default_rng(5).normal(size=(count, len(diagonal)))
    vectors: list[np.ndarray] = []
    for place, value in enumerate(values):
        cluster = [vectors[n] for n in range(place) if values[n] - value <= CLUSTER * size]
        vector = start[place] / np.linalg.norm(start[place])
        for _ in range(ITERATIONS):
            vector = solve_shifted(diagonal, beside, float(value), vector)
            vector /= np.abs(vector).max()
            for _ in range(2):
                for other in cluster:
                    vector -= (other @ vector) * other
            vector /= np.linalg.norm(vector)
        vectors.append(vector)
    columns = np.array(vectors).T
    for place in reversed(range(len(mirrors))):
        columns[place + 1 :] -= 2 * np.outer(mirrors[place], mirrors[place] @ columns[place + 1 :])
    return values, columns
