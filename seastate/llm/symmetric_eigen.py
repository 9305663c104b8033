"""Leading eigenpairs of a symmetric matrix: tridiagonal form, bisection, inverse iteration.

The matrix is as large as the vectors' dimension squared, so this part runs where the summed
covariance arrives.  All wanted eigenpairs are worked on side by side as NumPy arrays.
"""

from __future__ import annotations

import numpy as np

EPS = float(np.finfo(float).eps)
CLUSTER_GAP = 1e-3
STEPS = 5


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and the unit normals of the Householder reflections that lead there."""
    a, n, normals = np.array(matrix, dtype=float), len(matrix), []
    for k in range(n - 2):
        v = a[k + 1:, k].copy()
        length = np.sqrt(v @ v)
        v[0] += np.copysign(length, v[0])
        size = np.sqrt(v @ v)
        v = v / size if size > 0 else v
        normals.append(v)
        block = a[k + 1:, k + 1:]
        p = block @ v
        w = 2 * (p - (v @ p) * v)
        block -= np.outer(v, w) + np.outer(w, v)
        a[k + 1:, k] -= 2 * v * (v @ a[k + 1:, k])
    return np.diag(a).copy(), np.diag(a, -1).copy(), normals


def leading_values(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues, falling, by bisection on Sturm counts."""
    n = len(diagonal)
    reach = np.abs(np.concatenate((off, [0]))) + np.abs(np.concatenate(([0], off)))
    low, high = np.full(count, (diagonal - reach).min()), np.full(count, (diagonal + reach).max())
    squares = np.concatenate(([0], off * off))
    tiny = max(np.abs(diagonal).max() + reach.max(), 1.0) * EPS * EPS
    wanted = n - np.arange(count)  # eigenvalue number i is the smallest x with this many at or below it
    for _ in range(120):
        middle = (low + high) / 2
        below, q = np.zeros(count, dtype=int), np.ones(count)
        for i in range(n):
            q = diagonal[i] - middle - squares[i] / q
            q = np.where(np.abs(q) < tiny, -tiny, q)
            below += q < 0
        enough = below >= wanted
        low, high = np.where(enough, low, middle), np.where(enough, middle, high)
        if (high - low <= 2 * EPS * np.maximum(np.abs(low), np.abs(high))).all():
            break
    return (low + high) / 2


def _solve(diagonal: np.ndarray, off: np.ndarray, shifts: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """Column ``j``: solution of (T - shifts[j]) x = right[:, j], by Givens rotations."""
    n, k = right.shape
    right = right.copy()
    main, upper, second = np.zeros((n, k)), np.zeros((n, k)), np.zeros((n, k))
    pivot, beside = diagonal[0] - shifts, np.full(k, off[0] if n > 1 else 0.0)
    for i in range(n - 1):
        under, next_main = off[i], diagonal[i + 1] - shifts
        next_beside = off[i + 1] if i + 2 < n else 0.0
        r = np.hypot(pivot, under)
        flat, r = r < least, np.maximum(r, least)
        c, s = np.where(flat, 1.0, pivot / r), np.where(flat, 0.0, under / r)
        main[i], upper[i], second[i] = r, c * beside + s * next_main, s * next_beside
        pivot, beside = c * next_main - s * beside, c * next_beside
        right[i], right[i + 1] = c * right[i] + s * right[i + 1], c * right[i + 1] - s * right[i]
    main[n - 1] = np.where(np.abs(pivot) < least, least, pivot)
    x = np.zeros((n + 2, k))
    for i in range(n - 1, -1, -1):
        x[i] = (right[i] - upper[i] * x[i + 1] - second[i] * x[i + 2]) / main[i]
    return x[:n]


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    Vectors whose eigenvalues lie close together are made orthogonal to each other in every
    step of the inverse iteration, so equal eigenvalues give a basis of their space.
    """
    n, unit = len(matrix), float(np.abs(matrix).max()) or 1.0
    diagonal, off, normals = tridiagonal(matrix / unit)
    values = leading_values(diagonal, off, count)
    scale = 1.0 + np.abs(diagonal).max() + 2 * np.abs(off).max(initial=0.0)
    starts = np.concatenate(([True], values[:-1] - values[1:] > CLUSTER_GAP * scale)) if count else np.zeros(0, bool)
    first = np.maximum.accumulate(np.where(starts, np.arange(count), 0))
    x = np.random.default_rng(7).standard_normal((n, count))
    for _ in range(STEPS):
        x = _solve(diagonal, off, values, x / np.abs(x).max(axis=0), scale * EPS)
        x /= np.abs(x).max(axis=0)
        for j in range(count):
            x[:, j] /= np.sqrt(x[:, j] @ x[:, j])
            for _ in range(2):
                x[:, j] -= x[:, first[j]:j] @ (x[:, first[j]:j].T @ x[:, j])
                x[:, j] /= np.sqrt(x[:, j] @ x[:, j])
    for k in range(len(normals) - 1, -1, -1):
        x[k + 1:] -= 2 * np.outer(normals[k], normals[k] @ x[k + 1:])
    return values * unit, x
