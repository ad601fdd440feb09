"""Eigenvalues and eigenvectors of a scatter matrix that takes in one vector at a time."""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps


class Spectrum:
    """The spectrum of the scatter matrix of ``n`` vectors about their mean.

    ``values`` rise and ``vectors`` holds the eigenvectors as columns. Each
    update adds a multiple of one vector's outer product, which keeps the
    decomposition and moves it, instead of computing a new one.
    """

    def __init__(self, size: int):
        self.n, self.mean = 0, np.zeros(size)
        self.values, self.vectors = np.zeros(size), np.eye(size)

    def add(self, x: np.ndarray) -> None:
        """Take in a vector."""
        away = x - self.mean
        self._update(away * np.sqrt(self.n / (self.n + 1)))
        self.n += 1
        self.mean = self.mean + away / self.n

    def merge(self, other: Spectrum) -> None:
        """Take in all vectors of another spectrum, as one update per eigenvector and one for the distance of the means."""
        total = self.n + other.n
        if not other.n:
            return
        away = other.mean - self.mean
        self._update(away * np.sqrt(self.n * other.n / total))
        for value, vector in zip(other.values, other.vectors.T):
            if value > 0:
                self._update(vector * np.sqrt(value))
        self.mean = self.mean + away * (other.n / total)
        self.n = total

    def _update(self, v: np.ndarray) -> None:
        """Add the outer product of ``v`` with itself."""
        z = v @ self.vectors
        size = z @ z
        if not size:
            return
        z = self._deflate(z, 8 * _EPS * max(self.values[-1], size))
        moving = np.flatnonzero(z)
        if not len(moving):
            return
        poles, weights = self.values[moving], z[moving]
        near, step = secular_roots(poles, weights ** 2)
        gaps = (poles[:, None] - poles[near]) - step  # pole i minus root j, without cancellation
        self.values[moving] = poles[near] + step
        # The update whose exact eigenvalues are the computed ones: its eigenvectors are orthogonal however close the roots are.
        spread = poles[:, None] - poles
        np.fill_diagonal(spread, -1)
        weights = np.sqrt(np.abs(np.prod(gaps / spread, axis=1))) * np.sign(weights)
        rotation = weights[:, None] / gaps
        self.vectors[:, moving] = self.vectors[:, moving] @ (rotation / np.linalg.norm(rotation, axis=0))
        order = np.argsort(self.values, kind="stable")
        self.values, self.vectors = self.values[order], self.vectors[:, order]

    def _deflate(self, z: np.ndarray, close: float) -> np.ndarray:
        """Set to zero what doesn't move an eigenvalue: tiny parts of ``z``, and all but one part within equal eigenvalues.

        A reflection turns the eigenvectors of equal eigenvalues so that only the last of them meets the update.
        """
        z = np.where(np.abs(z) * np.sqrt(z @ z) > close, z, 0)
        active = np.flatnonzero(z)
        joined = np.diff(self.values[active]) <= close
        if joined.any():
            for group in (g for g in np.split(active, np.flatnonzero(~joined) + 1) if len(g) > 1):
                part = z[group]
                length = np.copysign(np.linalg.norm(part), part[-1])
                mirror = part.copy()
                mirror[-1] += length
                mirror /= np.linalg.norm(mirror)
                self.vectors[:, group] -= np.outer(self.vectors[:, group] @ mirror, 2 * mirror)
                self.values[group] = self.values[group].mean()
                z[group] = 0
                z[group[-1]] = -length
        return z


def secular_roots(poles: np.ndarray, weights: np.ndarray, rounds: int = 100, accuracy: float = 1e-12) -> tuple[np.ndarray, np.ndarray]:
    """Roots of ``1 + sum(weights / (poles - x))``: the nearest pole's number and the distance from it, per root.

    ``poles`` rise and are distinct, ``weights`` are positive; one root follows
    each pole. All roots are found together, by fitting the poles on both sides
    of each with two fractions; a step that leaves the known interval halves it instead.
    """
    k = len(poles)
    right = np.append(poles[1:], poles[-1] + weights.sum())
    middle = (poles + right) / 2
    at_middle = 1 + (weights / (poles - middle[:, None])).sum(axis=1)
    near = np.arange(k) + ((at_middle < 0) & (np.arange(k) < k - 1))
    shifted = poles - poles[near][:, None]
    low, high = poles - poles[near], right - poles[near]
    half = (low + high) / 2
    low, high = np.where(at_middle < 0, half, low), np.where(at_middle < 0, high, half)
    x = (low + high) / 2
    rows = np.arange(k)
    left = np.clip(rows, 0, max(k - 2, 0))  # the last root lies beyond all poles and is fitted by the last two
    after = np.minimum(left + 1, k - 1)
    below = (rows <= left[:, None]).astype(float)
    side = np.where((rows == k - 1) & (k > 1), -1, 1)
    for _ in range(rounds):
        part = 1 / (shifted - x[:, None])
        square = part * part
        value = 1 + part @ weights
        done = np.abs(value) <= accuracy * (1 + np.abs(part) @ weights)
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        if (done | (high - low <= 2 * _EPS * np.abs(x))).all():
            break
        g1, g2 = 1 / part[rows, left], 1 / part[rows, after]
        slope, s1 = square @ weights, (square * below) @ weights
        a = (g1 + g2) * value - g1 * g2 * slope
        b, c = g1 * g2 * value, value - g1 * s1 - g2 * (slope - s1)
        with np.errstate(divide="ignore", invalid="ignore"):
            root = np.sqrt(np.maximum(a * a - 4 * b * c, 0)) * side
            step = np.where(a * side <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        moved = x + step
        x = np.where(done, x, np.where((moved > low) & (moved < high), moved, (low + high) / 2))
    return near, x
