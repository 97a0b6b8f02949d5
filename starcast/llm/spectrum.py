"""Leading eigenpairs of a symmetric matrix by spectrum slicing.

By Sylvester's law of inertia, factoring ``A - s I`` as ``L D L'`` tells how
many eigenvalues lie above ``s``: as many as ``D`` has positive entries.
Bisection on these counts isolates the k-th largest eigenvalue, Rayleigh
quotient iteration then converges to it cubically, and two last counts just
beside the result certify that it is the k-th. Counts use the tridiagonal
form of the matrix, whose factors take linear time and need no pivoting.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps


def _tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared off-diagonal of a tridiagonal matrix with the same eigenvalues (Householder)."""
    a = a.copy()
    for k in range(len(a) - 2):
        x = a[k + 1 :, k].copy()
        length = np.linalg.norm(x)
        x[0] += np.copysign(length, x[0])
        norm = np.linalg.norm(x)
        if norm == 0:
            continue
        x /= norm
        rest = a[k + 1 :, k + 1 :]
        w = rest @ x
        w -= (x @ w) * x
        rest -= 2 * (np.outer(x, w) + np.outer(w, x))
        a[k + 1, k] = length
    return np.diag(a).copy(), np.diag(a, -1) ** 2


class SlicedSpectrum:
    """Counts and eigenpairs of one symmetric matrix."""

    def __init__(self, matrix: np.ndarray):
        self.matrix = matrix
        self.diagonal, self.squares = _tridiagonal(matrix)
        self.scale = max(float(np.abs(matrix).sum(axis=1).max()), np.finfo(float).tiny) if len(matrix) else 0.0

    def count_above(self, shift: float) -> int:
        """Number of eigenvalues above ``shift``: positive pivots of the shifted matrix."""
        count, pivot, least = 0, 1.0, _EPS * self.scale * _EPS
        for d, square in zip(self.diagonal.tolist(), [0.0, *self.squares.tolist()]):
            pivot = d - shift - square / pivot
            if abs(pivot) < least:
                pivot = -least
            count += pivot > 0
        return count

    def _isolate(self, k: int, width: float) -> tuple[float, float]:
        """An interval at most ``width`` wide with the k-th largest eigenvalue, alone unless others coincide with it."""
        low, high = -1.01 * self.scale, 1.01 * self.scale
        above_low, above_high = len(self.matrix), 0
        while high - low > 4 * _EPS * self.scale and (high - low > width or above_low > k or above_high < k - 1):
            middle = (low + high) / 2
            above = self.count_above(middle)
            if above >= k:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        return low, high

    def _polish(self, shift: float, found: np.ndarray, rng: np.random.Generator) -> tuple[float, np.ndarray]:
        """Rayleigh quotient iteration from ``shift``, kept orthogonal to the eigenvectors already found."""

        def step(s: float, v: np.ndarray) -> np.ndarray:
            shifted = self.matrix - (s + _EPS * self.scale) * np.eye(len(v))
            try:
                v = np.linalg.solve(shifted, v)
            except np.linalg.LinAlgError:
                v = np.linalg.solve(shifted - 8 * _EPS * self.scale * np.eye(len(v)), v)
            v = v / np.linalg.norm(v)
            for _ in range(2):
                v = v - found.T @ (found @ v)
                v = v / np.linalg.norm(v)
            return v

        v = rng.normal(size=len(self.matrix))
        for _ in range(2):
            v = step(shift, v)
        value = float(v @ self.matrix @ v)
        for _ in range(20):
            v = step(value, v)
            before, value = value, float(v @ self.matrix @ v)
            if abs(value - before) <= 2 * _EPS * self.scale:
                break
        return value, v

    def leading(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k largest eigenvalues, falling, and their unit eigenvectors as rows (largest entry positive)."""
        rng = np.random.default_rng(3)
        values, found = [], np.zeros((0, len(self.matrix)))
        beside = 64 * _EPS * self.scale * max(1, len(self.matrix)) ** 0.5
        for number in range(1, min(k, len(self.matrix)) + 1):
            width = 1e-2 * self.scale
            while True:
                low, high = self._isolate(number, width)
                value, v = self._polish((low + high) / 2, found, rng)
                if self.count_above(value + beside) < number <= self.count_above(value - beside):
                    break
                if width < _EPS * self.scale:
                    raise ArithmeticError(f"eigenvalue {number} could not be certified")
                width /= 64
            values.append(value)
            found = np.vstack([found, v * np.sign(v[np.argmax(np.abs(v))])])
        return np.array(values), found
