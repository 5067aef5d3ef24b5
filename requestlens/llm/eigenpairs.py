"""The largest eigenvalues of a symmetric matrix and their vectors, by contour integration."""

from __future__ import annotations

import numpy as np

NODES, WEIGHTS = np.polynomial.legendre.leggauss(8)
AT_ONCE = 8  # eigenvalues sought in one interval, unless more lie too close to be told apart


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues, by Householder reflections."""
    a, size = matrix.copy(), len(matrix)
    for k in range(size - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        if length := np.linalg.norm(v):
            v /= length
            a[k + 1 :] -= 2 * np.outer(v, v @ a[k + 1 :])
            a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def count_above(diagonal: np.ndarray, off: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """Eigenvalues above each shift: the positive pivots of the shifted matrix, by Sylvester's law of inertia."""
    tiny = np.finfo(float).tiny ** 0.5
    pivot = diagonal[0] - shifts
    found = (pivot > 0).astype(int)
    for d, o in zip(diagonal[1:], off):
        pivot = d - shifts - o * o / np.where(np.abs(pivot) < tiny, -tiny, pivot)
        found += pivot > 0
    return found


def _intervals(diagonal: np.ndarray, off: np.ndarray, wanted: int) -> list[tuple[float, float, int]]:
    """Intervals that together hold the ``wanted`` largest eigenvalues, with the number in each, from the top down."""
    size = len(diagonal)
    reach = np.abs(diagonal).max() + 2 * np.abs(off).max(initial=0.0)
    low, high = np.full(size, -1.01 * reach), np.full(size, 1.01 * reach)
    for _ in range(40):  # halve the bracket of every eigenvalue
        middle = (low + high) / 2
        above = count_above(diagonal, off, middle) > np.arange(size)
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    values = np.append((low + high) / 2, -1.1 * reach)
    gaps, found, top, start = values[:-1] - values[1:], [], 1.1 * reach, 0
    while start < wanted:
        ends = np.arange(start, size)
        apart = ends[gaps[start:] > 1e-7 * reach]
        near = apart[apart < min(start + AT_ONCE, max(wanted, start + 1))]
        end = int(near[np.argmax(gaps[near] * (near - start + 1))]) if len(near) else int(apart[0])
        border = (values[end] + values[end + 1]) / 2
        found.append((float(border), float(top), end + 1 - start))
        top, start = border, end + 1
    return found


def _pairs_between(matrix: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """Unit eigenvectors, as columns, of the ``count`` eigenvalues between ``low`` and ``high``."""
    size, centre, radius = len(matrix), (low + high) / 2, (high - low) / 2
    turns = np.exp(0.5j * np.pi * (NODES + 1))
    basis = np.random.default_rng(0).standard_normal((size, min(size, 2 * count + 8)))
    enough, last = 4 * size * np.finfo(float).eps * np.abs(matrix).sum(axis=0).max(), np.inf
    for _ in range(100):
        projected = sum(
            weight / 2 * (radius * turn * np.linalg.solve((centre + radius * turn) * np.eye(size) - matrix, basis)).real
            for turn, weight in zip(turns, WEIGHTS)
        )
        frame = np.linalg.qr(projected)[0]
        values, mixed = np.linalg.eigh(frame.T @ matrix @ frame)
        basis = frame @ mixed
        inside = (values > low) & (values < high)
        error = np.abs(matrix @ basis[:, inside] - basis[:, inside] * values[inside]).max(initial=0.0)
        if inside.sum() == count and (error <= enough or error >= last / 2 and error <= 100 * enough):
            return basis[:, inside]
        last = error
    raise ArithmeticError(f"{count} eigenvalues lie between {low} and {high}, {inside.sum()} were found with an error of {error}")


def largest_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    Inertia counts place borders between eigenvalues and tell how many lie
    between two of them. For each interval, the resolvent is integrated around it
    by quadrature, which projects a random basis onto its eigenvectors; a
    Rayleigh-Ritz step takes them out of the basis. An interval with too few is an error.
    """
    wanted = min(wanted, len(matrix))
    if not wanted or not matrix.any():
        return np.zeros(wanted), np.eye(len(matrix))[:, :wanted]
    scale = np.abs(matrix).max()
    scaled = matrix / scale
    parts = [_pairs_between(scaled, *interval) for interval in _intervals(*tridiagonal(scaled), wanted)]
    frame = np.linalg.qr(np.hstack(parts))[0]
    values, mixed = np.linalg.eigh(frame.T @ scaled @ frame)
    order = np.argsort(-values, kind="stable")[:wanted]
    return values[order] * scale, frame @ mixed[:, order]
