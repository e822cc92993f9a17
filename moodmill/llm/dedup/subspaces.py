"""Geometry helpers for the subspace pigeonhole similarity join.

Unit vectors with cosine similarity c have squared distance 2 - 2c. A rotation preserves that
distance and spreads it across all coordinates. The coordinates are split into blocks, each with a
proportional share of the distance budget, so a similar pair is within budget in at least one block.
"""

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

from moodmill.llm.common.arrays import mix64

# Coordinates are quantised to multiples of 1 / _SCALE. This makes dot products exact in double
# precision, so all tasks agree on which one owns a given pair.
_SCALE = 2.0**20
_CELL_RADII = 2
_SWEEP_ROWS = 256


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise finite, non-zero vectors, rescaling first to avoid overflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


@lru_cache(maxsize=4)
def _rotation(dims: int) -> np.ndarray:
    basis, _ = np.linalg.qr(np.random.default_rng(dims).standard_normal((dims, dims)))
    return np.rint(basis * _SCALE)


class Subspaces:
    """Coordinate blocks for vectors of a given dimension, each with a distance budget and grid."""

    def __init__(self, dims: int, block_dims: int, min_cosine: float):
        self.min_cosine = min_cosine
        self.blocks = np.array_split(np.arange(dims), math.ceil(dims / block_dims))
        self._dims = dims
        rounding_margin = 2 * math.sqrt(dims) + 2
        axis_radius = math.sqrt((2 - 2 * min_cosine) / dims) * _SCALE + rounding_margin
        self._radii = [
            math.ceil(axis_radius * math.sqrt(len(block))) for block in self.blocks
        ]

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        """Rotate and quantise unit vectors into the points used for the search."""
        return np.rint(np.rint(vectors * _SCALE) @ _rotation(self._dims) / _SCALE)

    def cells(
        self, points: np.ndarray, block: int, num_axes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and codes of all cells within half the block's radius of each point.

        A pair is owned by the cell containing its midpoint, so both points are assigned to that
        cell. The grid spans the first `num_axes` coordinates of the block.
        """
        radius = self._radii[block]
        width = _CELL_RADII * radius
        rows = np.arange(len(points))
        cells = np.zeros(len(points), np.int64)
        sq_dist = np.zeros(len(points))
        for axis in self.blocks[block][:num_axes]:
            index, offset = np.divmod(points[rows, axis], width)
            neighbour_sq_dist = sq_dist + np.minimum(offset, width - offset) ** 2
            near = 4 * neighbour_sq_dist <= radius**2
            neighbour_index = (index + np.where(2 * offset < width, -1, 1))[near]
            cells = _cell_code(
                np.append(cells, cells[near]), np.append(index, neighbour_index)
            )
            rows = np.append(rows, rows[near])
            sq_dist = np.append(sq_dist, neighbour_sq_dist[near])
        return rows, cells

    def links(
        self,
        vectors: np.ndarray,
        sides: tuple[np.ndarray, np.ndarray],
        bucket: tuple[int, int, int],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield similar pairs between two sets of rows that `bucket` (block, num_axes, cell) owns.

        A sweep along the block's last coordinate finds candidates within its distance budget.
        Candidates not also found by an earlier block are verified against the full unit vectors.
        """
        block, num_axes, cell = bucket
        points = self.rotate(vectors)
        radius = self._radii[block]
        coords = points[:, self.blocks[block][-1]]
        left, right = (side[np.argsort(coords[side])] for side in sides)
        right_coords = coords[right]
        for start in range(0, len(left), _SWEEP_ROWS):
            a = left[start : start + _SWEEP_ROWS]
            low, high = np.searchsorted(
                right_coords, [coords[a[0]] - radius, coords[a[-1]] + radius + 1]
            )
            b = right[low:high]
            candidates = self._within_budget(points, a, b, block) & (a[:, None] != b)
            mask_a = candidates.any(axis=1)
            mask_b = candidates.any(axis=0)
            a = a[mask_a]
            b = b[mask_b]
            candidates = candidates[mask_a][:, mask_b]
            for earlier_block in range(block):
                if candidates.any():
                    candidates &= ~self._within_budget(points, a, b, earlier_block)
            if candidates.any():
                idx_a, idx_b = np.nonzero(
                    candidates & (vectors[a] @ vectors[b].T >= self.min_cosine)
                )
                a, b = a[idx_a], b[idx_b]
                in_cell = self._midpoint_cells(points, a, b, block, num_axes) == cell
                yield a[in_cell], b[in_cell]

    def _within_budget(
        self, points: np.ndarray, a: np.ndarray, b: np.ndarray, block: int
    ) -> np.ndarray:
        p, q = (points[np.ix_(rows, self.blocks[block])] for rows in (a, b))
        thresholds = self._radii[block] ** 2 - (p * p).sum(axis=1)
        return (q * q).sum(axis=1) - 2 * p @ q.T <= thresholds[:, None]

    def _midpoint_cells(
        self,
        points: np.ndarray,
        a: np.ndarray,
        b: np.ndarray,
        block: int,
        num_axes: int,
    ) -> np.ndarray:
        cells = np.zeros(len(a), np.int64)
        width = _CELL_RADII * self._radii[block]
        for axis in self.blocks[block][:num_axes]:
            cells = _cell_code(
                cells, (points[a, axis] + points[b, axis]) // (2 * width)
            )
        return cells


def _cell_code(cells: np.ndarray, index: np.ndarray) -> np.ndarray:
    """Combine cell hash codes with the grid index along the next axis."""
    return mix64(cells).view(np.int64) + index.astype(np.int64)
