"""Singular values and right singular vectors of a small matrix, to high relative accuracy.

Householder reflections make the matrix bidiagonal.  The differential qd algorithm with shifts
then finds every singular value of the bidiagonal matrix, small ones as accurately as large
ones, and twisted factorisations give a vector for each value.
"""

from __future__ import annotations

import numpy as np

_TINY = np.finfo(float).tiny
_EPS = np.finfo(float).eps
#: Stands for a pivot that cancels out; matrices are scaled to entries of about one.
_PIVOT = 1e-100


def _reflector(x: np.ndarray) -> tuple[np.ndarray, float]:
    """A unit vector whose reflection maps ``x`` to a multiple of the first axis, and the multiple."""
    length = float(np.linalg.norm(x))
    v = x.copy()
    v[0] += length if x[0] >= 0 else -length
    size = float(np.linalg.norm(v))
    return (v / size if size else v), (-length if x[0] >= 0 else length)


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(a, b, v)``: the diagonals of an upper bidiagonal matrix ``u.T @ matrix @ v`` for
    orthogonal ``u`` and ``v``.  ``matrix`` is square."""
    work, n = matrix.astype(float), len(matrix)
    a, b, v = np.zeros(n), np.zeros(max(n - 1, 0)), np.eye(n)
    for k in range(n):
        h, a[k] = _reflector(work[k:, k])
        work[k:, k:] -= 2 * np.outer(h, h @ work[k:, k:])
        if k < n - 1:
            h, b[k] = _reflector(work[k, k + 1 :])
            work[k:, k + 1 :] -= 2 * np.outer(work[k:, k + 1 :] @ h, h)
            v[:, k + 1 :] -= 2 * np.outer(v[:, k + 1 :] @ h, h)
    return a, b, v


def _qd(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]] | None:
    """One differential qd step and its pivots; None if the shift exceeds the smallest value."""
    new_q, new_e, pivots, d = [], [], [], q[0] - shift
    for i in range(len(e)):
        if d < 0:
            return None
        pivots.append(d)
        new_q.append(max(d + e[i], _TINY))
        ratio = q[i + 1] / new_q[-1]
        new_e.append(e[i] * ratio)
        d = d * ratio - shift
    if d < 0:
        return None
    return [*new_q, d], new_e, [*pivots, d]


def squared_singular_values(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The squared singular values of a bidiagonal matrix, largest first."""
    q, e = (a * a).tolist(), (b * b).tolist()
    found, total = [], 0.0
    while q:
        if not e or e[-1] <= _EPS * _EPS * (total + q[-1]):
            found.append(total + q.pop())
            e = e[:-1]
            continue
        # The pivots of a step without a shift are the inverse's diagonal, turned over: their
        # harmonic sum is a lower bound of the smallest value, and close to it in the end.
        plain = _qd(q, e, 0.0)
        pivots = plain[2]
        shift = 0.0 if min(pivots) <= _TINY else (1 - 4 * len(q) * _EPS) / sum(1 / d for d in pivots)
        q, e = plain[:2]
        if total + shift > total and (shifted := _qd(q, e, shift)):
            q, e, total = *shifted[:2], total + shift
    return np.sort(np.array(found))[::-1]


def _twisted(a: np.ndarray, b: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factors of ``B.T @ B - value`` from the top and from the bottom, and for every row the
    pivot that is left where the two meet."""
    n, solid = len(a), lambda x: x if abs(x) > _PIVOT else _PIVOT
    up, down, s, p = np.zeros(n), np.zeros(n), np.zeros(n), np.zeros(n)
    s[0] = -value
    for i in range(n - 1):
        pivot = solid(s[i] + a[i] ** 2)
        up[i] = a[i] * b[i] / pivot
        s[i + 1] = b[i] ** 2 * (s[i] / pivot) - value
    p[-1] = solid(a[-1] ** 2 - value)
    for i in range(n - 2, -1, -1):
        pivot = solid(b[i] ** 2 + p[i + 1])
        down[i] = a[i] * b[i] / pivot
        p[i] = solid(a[i] ** 2 * (p[i + 1] / pivot) - value)
    return up, down, s + p + value


def right_vectors(a: np.ndarray, b: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit right singular vectors of a bidiagonal matrix as columns, for the first ``values``
    of its squared singular values.

    Vectors of close values are made orthogonal to each other.  If one is lost by this, as the
    values are equal, the factorisation is twisted at the next best row.
    """
    found = np.zeros((len(a), len(values)))
    for k, value in enumerate(values):
        up, down, pivots = _twisted(a, b, value)
        close = found[:, :k][:, np.abs(values[:k] - value) <= 1e-3 * values[0]]
        best, kept = found[:, k], 0.0
        for row in np.argsort(np.abs(pivots)):
            z = np.zeros(len(a))
            z[row] = 1.0
            for i in range(row - 1, -1, -1):
                z[i] = -up[i] * z[i + 1]
            for i in range(row, len(a) - 1):
                z[i + 1] = -down[i] * z[i]
            z /= np.linalg.norm(z)
            for _ in range(2):
                z -= close @ (close.T @ z)
            if (left := float(np.linalg.norm(z))) > kept:
                best, kept = z / left, left
            if kept > 0.1:
                break
        found[:, k] = best
    return found


def principal_axes(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of ``matrix.T @ matrix``, all of them with the largest first, and unit
    eigenvectors of the first ``count`` as columns.  ``matrix`` is square."""
    scale = float(np.abs(matrix).max(initial=0)) or 1.0
    a, b, v = bidiagonal(matrix / scale)
    # Rounding leaves no exact zeros; a zero on the diagonal would only stop the qd steps.
    floor = _EPS * max(np.abs(a).max(initial=0), np.abs(b).max(initial=0)) * 1e-3
    a = np.where(np.abs(a) > floor, a, floor)
    values = squared_singular_values(a, b)
    return values * scale * scale, v @ right_vectors(a, b, values[:count])
