"""Singular values and right singular vectors of a small triangular matrix, by quotient-difference methods.

Householder reflections make the matrix bidiagonal, dqds finds the singular values to high relative
accuracy, and twisted factorisations give a vector for each.  The work depends on the number of
columns only.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
TINY = np.finfo(float).tiny


def bidiagonalise(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal ``a``, superdiagonal ``b`` and orthogonal ``v`` with ``r = u B v.T`` for a square ``r``."""
    work, n = r.astype(float).copy(), len(r)
    v = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray | None:
        norm = np.linalg.norm(x)
        if not norm:
            return None
        w = x / norm
        w[0] += np.copysign(1.0, w[0])
        return w / np.linalg.norm(w)

    for k in range(n):
        if (w := reflector(work[k:, k])) is not None:
            work[k:, k:] -= 2 * np.outer(w, w @ work[k:, k:])
        if k < n - 2 and (w := reflector(work[k, k + 1 :])) is not None:
            work[k:, k + 1 :] -= 2 * np.outer(work[k:, k + 1 :] @ w, w)
            v[:, k + 1 :] -= 2 * np.outer(v[:, k + 1 :] @ w, w)
    return np.diag(work).copy(), np.diag(work, 1).copy(), v


def _qd_step(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray, float, bool]:
    """One differential step with a shift; last remainder, and whether all earlier ones stayed positive."""
    new_q, new_e = np.empty_like(q), np.empty_like(e)
    d = q[0] - shift
    for i in range(len(e)):
        if d < 0:
            return new_q, new_e, d, False
        new_q[i] = d + e[i]
        ratio = q[i + 1] / new_q[i]
        new_e[i] = e[i] * ratio
        d = d * ratio - shift
    new_q[-1] = d
    return new_q, new_e, d, True


def squared_singular_values(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squares of the singular values of the bidiagonal matrix, in any order, by dqds."""
    found, blocks = [], [(a * a, b * b, 0.0)]
    while blocks:
        q, e, shifted = blocks.pop()
        while len(q) > 1:
            small = np.flatnonzero(e <= (10 * EPS) ** 2 * (shifted + np.minimum(q[:-1], q[1:])) + TINY)
            if len(small):
                cut = small[-1] + 1
                blocks.append((q[:cut], e[: cut - 1], shifted))
                q, e = q[cut:], e[cut:]
                continue
            if 1.5 * q[0] < q[-1]:
                # The transposed matrix read from its other end has the same values, largest first.
                q, e = q[::-1].copy(), e[::-1].copy()
            # The smaller eigenvalue of the last two rows is close to the smallest of all.
            mean, gap = (q[-2] + e[-1] + q[-1]) / 2, q[-2] * q[-1]
            shift = gap / (mean + np.sqrt(max(mean * mean - gap, 0.0))) if mean else 0.0
            while True:
                new_q, new_e, last, reached = _qd_step(q, e, shift)
                if reached and last >= 0:
                    break
                # A shift that only the last remainder rules out is too large by no more than that remainder.
                lower = shift + last if reached else shift / 4
                shift = lower if 0 < lower < shift * (1 - 4 * EPS) and shift > EPS * shifted else 0.0
            q, e, shifted = new_q, new_e, shifted + shift
        found.append(shifted + q[0])
    return np.array(found)


class Twisted:
    """Twisted factorisation of ``B.T B - value``, whose smallest pivot marks the vector's largest entry."""

    def __init__(self, a: np.ndarray, b: np.ndarray, value: float):
        n = len(a)
        scale = TINY / EPS + EPS * EPS * value
        d = np.maximum(a * a, scale)
        ratio = b / np.copysign(np.sqrt(d[:-1]), a[:-1])
        self.down, self.lower, self.up, self.upper = np.empty(n), np.empty(n - 1), np.empty(n), np.empty(n - 1)
        s, p = np.empty(n), np.empty(n)

        def pivot(x: float) -> float:
            return x if abs(x) > scale else np.copysign(scale, x)

        s[0] = -value
        for i in range(n - 1):
            self.down[i] = pivot(s[i] + d[i])
            self.lower[i] = ratio[i] * d[i] / self.down[i]
            s[i + 1] = self.lower[i] * ratio[i] * s[i] - value
        p[-1] = d[-1] - value
        for i in range(n - 2, -1, -1):
            self.up[i + 1] = pivot(d[i] * ratio[i] ** 2 + p[i + 1])
            self.upper[i] = ratio[i] * d[i] / self.up[i + 1]
            p[i] = p[i + 1] * d[i] / self.up[i + 1] - value
        twists = s + p + value
        self.at = int(np.argmin(np.abs(twists)))
        self.twist = pivot(twists[self.at])

    def _spread(self, x: np.ndarray) -> np.ndarray:
        for i in range(self.at - 1, -1, -1):
            x[i] -= self.lower[i] * x[i + 1]
        for i in range(self.at, len(x) - 1):
            x[i + 1] -= self.upper[i] * x[i]
        return x / np.linalg.norm(x)

    def vector(self) -> np.ndarray:
        x = np.zeros(len(self.down))
        x[self.at] = 1.0
        return self._spread(x)

    def solve(self, right: np.ndarray) -> np.ndarray:
        """Direction of the solution for a right-hand side: one step of inverse iteration."""
        y, k = right.copy(), self.at
        for i in range(1, k + 1):
            y[i] -= self.lower[i - 1] * y[i - 1]
        for i in range(len(y) - 2, k - 1, -1):
            y[i] -= self.upper[i] * y[i + 1]
        # Scaled by the twist, so that a nearly zero one can't overflow.
        x = np.concatenate([y[:k] / self.down[:k] * self.twist, y[k : k + 1], y[k + 1 :] / self.up[k + 1 :] * self.twist])
        return self._spread(x)


def _orthogonal(x: np.ndarray, others: np.ndarray) -> np.ndarray | None:
    """Unit vector of what ``x`` has outside the span of ``others``; None if that is only rounding noise."""
    before = np.linalg.norm(x)
    x = x - others @ (others.T @ x)
    if (norm := np.linalg.norm(x)) <= 100 * EPS * before:
        return None
    x = x / norm
    x = x - others @ (others.T @ x)
    return x / np.linalg.norm(x)


def right_singular(r: np.ndarray, most: int, least_ratio: float = 1e-11) -> tuple[np.ndarray, np.ndarray]:
    """Squares of the ``most`` largest singular values, falling, and their right vectors as columns.

    Values below ``least_ratio`` of the largest are rounding noise and left out.  Equal values get
    orthogonal vectors.
    """
    n = len(r)
    norm = np.abs(r).max(initial=0.0)
    if not norm:
        return np.zeros(0), np.zeros((n, 0))
    a, b, v = bidiagonalise(r / norm)
    edges = np.flatnonzero(np.abs(b) <= 4 * EPS * (np.abs(a[:-1]) + np.abs(a[1:])))
    starts, ends = [0, *(edges + 1)], [*(edges + 1), n]
    values = [(x, lo, hi) for lo, hi in zip(starts, ends) for x in squared_singular_values(a[lo:hi], b[lo : hi - 1])]
    values.sort(reverse=True)
    values = [x for x in values[:most] if x[0] > least_ratio**2 * values[0][0]]
    columns = np.zeros((n, len(values)))
    for j, (value, lo, hi) in enumerate(values):
        factors = Twisted(a[lo:hi], b[lo : hi - 1], value)
        x = factors.vector()
        near = [i for i in range(j) if values[i][1] == lo and values[i][0] - value < 1e-3 * value]
        if near:
            # Vectors of close values come out nearly alike: iterate on what the earlier ones leave over.
            others, start = columns[lo:hi, near], np.random.default_rng(j)
            for _ in range(4):
                rest = _orthogonal(x, others)
                x = factors.solve(rest if rest is not None else _orthogonal(start.standard_normal(hi - lo), others))
            rest = _orthogonal(x, others)
            x = rest if rest is not None else _orthogonal(start.standard_normal(hi - lo), others)
        columns[lo:hi, j] = x
    return np.array([x for x, _, _ in values]) * norm**2, v @ columns
