"""Largest singular values of a square matrix and their right singular vectors.

Householder reflections make the matrix bidiagonal. Its singular values come
from dqds, a transform of quotients and differences that subtracts nothing but
the shift, so that small values are as accurate as large ones. Each vector comes
from a twisted factorisation: one elimination from the top and one from the
bottom meet where the pivot is smallest. Values that nearly coincide have no
single vectors of their own; theirs are made orthogonal by inverse iteration.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(np.float64).eps
#: Squared values closer than this, relative to their size, share their vectors' space.
CLOSE = 1e-5


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, superdiagonal, right): ``matrix`` = left @ bidiagonal @ right.T."""
    b = np.array(matrix, np.float64)
    size = len(b)
    right = np.eye(size)

    def reflector(x: np.ndarray) -> np.ndarray:
        """Unit vector whose reflection leaves only the first entry of ``x`` (zero if there is nothing to do)."""
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        norm = np.linalg.norm(v)
        return v / norm if norm and np.abs(x[1:]).max(initial=0) else np.zeros_like(v)

    for k in range(size):
        v = reflector(b[k:, k])
        b[k:, k:] -= 2 * np.outer(v, v @ b[k:, k:])
        if k < size - 2:
            w = reflector(b[k, k + 1 :])
            b[k:, k + 1 :] -= 2 * np.outer(b[k:, k + 1 :] @ w, w)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ w, w)
    return np.diag(b).copy(), np.diag(b, 1).copy(), right


def _lower_bound(q: list[float], e: list[float]) -> float:
    """Laguerre's bound below the smallest eigenvalue; 0 if one is zero.

    With p the characteristic polynomial, p'/p and its derivative at 0 give the
    sums of the eigenvalues' inverses and of their squares.
    """
    first = second = 0.0
    d, d1, d2 = q[0], -1.0, 0.0  # pivot without e, and its two derivatives by the shift
    for k in range(len(q)):
        pivot = d + e[k] if k < len(e) else d
        if pivot <= 0:
            return 0.0
        first -= d1 / pivot
        second += (d1 / pivot) ** 2 - d2 / pivot
        if k < len(e):
            share = e[k] / pivot
            d2 = q[k + 1] * share * (d2 / pivot - 2 * (d1 / pivot) ** 2)
            d1 = q[k + 1] * share * d1 / pivot - 1
            d = q[k + 1] * (d / pivot)
    size = len(q)
    spread = max(0.0, (size - 1) * (size * second - first * first))
    bound = size / (first + spread**0.5)
    return bound if np.isfinite(bound) else 0.0


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of a bidiagonal matrix's singular values, largest first, by dqds."""
    q, e = (diagonal**2).tolist(), (above**2).tolist()
    found, blocks = [], [(q, e, 0.0)]
    while blocks:
        q, e, shifted = blocks.pop()
        while q:
            small = [k for k in range(len(e)) if e[k] <= EPS**2 * (shifted + max(q[k], q[k + 1]))]
            if small:
                # nothing links the parts on both sides of a vanished entry
                blocks.append((q[: small[-1] + 1], e[: small[-1]], shifted))
                q, e = q[small[-1] + 1 :], e[small[-1] + 1 :]
                continue
            if len(q) == 1:
                found.append(shifted + q[0])
                break
            shift = _lower_bound(q, e) * (1 - 8 * EPS * len(q))
            while (step := _dqds(q, e, shift)) is None:
                shift = shift / 2 if shift > EPS * max(q) else 0.0
            (q, e), shifted = step, shifted + shift
    return np.sort(np.array(found))[::-1]


def _dqds(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One transform with a shift; None if the shift exceeds the smallest eigenvalue."""
    new_q, new_e = [], []
    d = q[0] - shift
    for k in range(len(e)):
        if d < 0:
            return None
        pivot = d + e[k]
        ratio = q[k + 1] / pivot
        new_q.append(pivot)
        new_e.append(e[k] * ratio)
        d = d * ratio - shift
    if d < 0:
        return None
    return [*new_q, d], new_e


class _Twisted:
    """The matrix B'B - value * I, eliminated from both ends."""

    def __init__(self, diagonal: np.ndarray, above: np.ndarray, value: float):
        size, tiny = len(diagonal), EPS**2 * max(value, np.finfo(np.float64).tiny)
        a, b, ab = diagonal**2, above**2, diagonal[:-1] * above
        top, bottom = np.empty(size), np.empty(size)
        self.down, self.up = np.empty(size - 1), np.empty(size - 1)
        s = -value
        for i in range(size - 1):
            top[i] = s
            pivot = s + a[i] or tiny
            self.down[i] = ab[i] / pivot
            s = b[i] * (s / pivot) - value
        top[-1] = s
        p = a[-1] - value
        for i in range(size - 2, -1, -1):
            bottom[i + 1] = p
            pivot = b[i] + p or tiny
            self.up[i] = ab[i] / pivot
            p = a[i] * (p / pivot) - value
        bottom[0] = p
        self.pivots = top + bottom + value
        self.meet = int(np.abs(self.pivots).argmin())

    def vector(self) -> np.ndarray:
        z = np.zeros(len(self.pivots))
        z[self.meet] = 1.0
        for i in range(self.meet - 1, -1, -1):
            z[i] = -self.down[i] * z[i + 1]
        for i in range(self.meet, len(z) - 1):
            z[i + 1] = -self.up[i] * z[i]
        return z / np.linalg.norm(z)


def _shared_space(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Orthonormal vectors of values that nearly coincide, largest first."""
    b = np.diag(diagonal) + np.diag(above, 1)
    shift = values.mean() * (1 + 4 * EPS)
    shifted = b.T @ b - shift * np.eye(len(b))
    shifted[np.diag_indices_from(shifted)] += EPS * values[0]
    start = np.random.default_rng(0).standard_normal(vectors.shape)
    space = np.linalg.qr(vectors + 1e-3 * start)[0]
    for _ in range(3):
        space = np.linalg.qr(np.linalg.solve(shifted, space))[0]
    # turn the basis so that each vector belongs to one value
    return space @ np.linalg.svd(b @ space, full_matrices=False)[2].T


def largest(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``count`` largest non-zero singular values, and their right vectors as columns."""
    diagonal, above, right = bidiagonal(matrix)
    # a negligible link is none: elimination from either end then stays within its part
    above[np.abs(above) <= EPS * (np.abs(diagonal[:-1]) + np.abs(diagonal[1:]))] = 0.0
    values = squared_singular_values(diagonal, above)
    known = values[values > (len(values) * EPS) ** 2 * values[0]]
    vectors, at = [], 0
    while at < min(count, len(known)):
        end = at + 1
        while end < len(known) and known[end - 1] - known[end] <= CLOSE * known[end - 1]:
            end += 1
        found = np.stack([_Twisted(diagonal, above, v).vector() for v in known[at:end]], axis=1)
        vectors.append(found if end == at + 1 else _shared_space(diagonal, above, known[at:end], found))
        at = end
    if not vectors:
        return np.empty(0), np.empty((len(matrix), 0))
    return np.sqrt(known[:count]), right @ np.concatenate(vectors, axis=1)[:, :count]
