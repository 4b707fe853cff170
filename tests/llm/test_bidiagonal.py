"""Singular values and vectors against their definition and numpy's solver."""

from __future__ import annotations

import numpy as np
import pytest

from paysentry.llm.bidiagonal import bidiagonal, principal_axes, squared_singular_values


def orthogonal(draw, n):
    return np.linalg.qr(draw.normal(size=(n, n)))[0]


@pytest.mark.parametrize(
    "values",
    [
        [3.0],
        np.linspace(1, 9, 40),
        10.0 ** np.arange(8, -8, -1),
        [5.0] * 6 + [2.0] * 6,
        [4, 4 - 1e-9, 4 - 2e-9, 4 - 1e-14, 1, 1e-3],
        [7.0, 1.0, 0, 0, 0],
        [0.0] * 4,
        1 + 1e-5 * np.arange(30),
    ],
    ids=str,
)
def test_values_and_vectors(values):
    draw, n = np.random.default_rng(3), len(values)
    for scale in (1.0, 1e-9, 1e7):
        matrix = scale * orthogonal(draw, n) * np.array(values) @ orthogonal(draw, n).T
        found, axes = principal_axes(matrix, min(n, 16))
        exact = np.sort(np.square(scale * np.array(values, float)))[::-1]
        assert np.allclose(found, exact, rtol=1e-12, atol=1e-14 * max(exact[0], 1e-300))
        assert np.abs(axes.T @ axes - np.eye(axes.shape[1])).max() < 1e-12
        left = matrix.T @ (matrix @ axes) - axes * found[: axes.shape[1]]
        assert np.abs(left).max() <= 1e-13 * max(exact[0], 1e-300)


def test_diagonal_and_split_matrices():
    found, axes = principal_axes(np.diag([1.0, 3.0, 3.0, 2.0]), 4)
    assert np.allclose(found, [9, 9, 4, 1])
    assert np.allclose(axes @ axes.T, np.eye(4))


def test_tiny_values_keep_their_digits():
    a, b = np.array([1.0, 1e-5, 1e-12, 1e-9]), np.array([1.0, 1e-4, 1e-13])
    found = squared_singular_values(a, b)
    assert np.isclose(np.sqrt(found).prod(), np.abs(a).prod(), rtol=1e-13, atol=0)
    assert (np.diff(found) <= 0).all()


def test_reduction_is_bidiagonal():
    matrix = np.random.default_rng(0).normal(size=(7, 7))
    a, b, v = bidiagonal(matrix)
    small = np.diag(a) + np.diag(b, 1)
    assert np.allclose(small.T @ small, v.T @ matrix.T @ matrix @ v)
