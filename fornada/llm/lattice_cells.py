"""Cells of the E8 lattice that vectors fall into, for finding close ones.

The E8 lattice packs eight dimensions as densely as a lattice can, so its cells
are nearly round. A vector is projected to random directions, eight of which make
a block; the nearest lattice points of a table's blocks name its cell. Close
vectors share a cell of some table, or one of them lies just beside the other's.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SIDE = 8


@dataclass(frozen=True)
class Tables:
    """Number of tables, blocks in each, and the width of a cell for unit vectors.

    The defaults find two vectors of cosine 0.95 with probability 0.9 and of cosine
    0.98 almost always; two unrelated ones share a given cell once in 30 million.
    """

    tables: int = 16
    blocks: int = 2
    width: float = 1.2
    seed: int = 8


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """Nearest whole-number points of even sum."""
    near = np.rint(x)
    error = x - near
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    worst = np.abs(error[odd]).argmax(axis=1)
    near[odd, worst] += np.where(error[odd, worst] >= 0, 1, -1)
    return near


def nearest_points(x: np.ndarray) -> np.ndarray:
    """Nearest E8 point of each row: whole numbers of even sum, or all of them moved by a half."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    nearer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(nearer[:, None], whole, half)


def nearest_steps(rest: np.ndarray) -> np.ndarray:
    """Step from a cell's centre to the neighbouring one that ``rest``, the offset from it, leans to most."""
    size, sign = np.abs(rest), np.where(rest < 0, -1.0, 1.0)
    rows = np.arange(len(rest))
    # two whole steps along the largest offsets, or half a step along every one, with an even number of minus signs
    top = np.argpartition(-size, 1, axis=1)[:, :2]
    whole = np.zeros_like(rest)
    whole[rows[:, None], top] = sign[rows[:, None], top]
    half = sign / 2
    odd = np.flatnonzero((rest < 0).sum(axis=1) % 2)
    half[odd, size[odd].argmin(axis=1)] *= -1
    return np.where(((whole * rest).sum(axis=1) >= (half * rest).sum(axis=1))[:, None], whole, half)


class CellFinder:
    """Names the cells of unit vectors, the same in every task."""

    def __init__(self, dimensions: int, tables: Tables):
        random = np.random.default_rng(tables.seed)
        self.shape = (tables.tables, tables.blocks, SIDE)
        self.directions = random.standard_normal((dimensions, int(np.prod(self.shape)))) / tables.width
        self.offsets = random.uniform(0, 2, int(np.prod(self.shape)))
        # odd factors mix a cell's coordinates into one number
        self.factors = random.integers(-(2**62), 2**62, self.shape) * 2 + 1

    def cells(self, unit: np.ndarray) -> np.ndarray:
        """(rows, tables, 1 + blocks) cell names: the vector's own, then one neighbour for each block."""
        x = (unit @ self.directions + self.offsets).reshape(-1, SIDE)
        points = nearest_points(x)
        steps = nearest_steps(x - points)

        def names(doubled: np.ndarray) -> np.ndarray:
            return (doubled.astype(np.int64).reshape(-1, *self.shape) * self.factors).sum(axis=3)

        own, step = names(2 * points), names(2 * steps)
        table = np.arange(self.shape[0]) * 0x9E3779B97F4A7
        home = own.sum(axis=2) + table
        return np.concatenate([home[:, :, None], home[:, :, None] + step], axis=2)
