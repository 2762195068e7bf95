"""Cross-polytope locality-sensitive hashing (LSH) of unit vectors (Andoni et al., 2015).

Each vector is randomly rotated and rounded to the nearest signed axis. The rotation is approximated by
three passes of random sign flips and the fast Hadamard transform. Each hash table combines several
such hashes into a cell id, and each vector probes its nearest few cells (multi-probe LSH).
"""

from dataclasses import dataclass
from math import ceil, log
from typing import Self

import numpy as np

SIGN_PASSES = 3
PROBES = 4
# Shorter vectors are padded to this length because the transform mixes poorly in low dimensions.
MIN_WIDTH = 32
# Minimum number of cells per vector in each table, so that unrelated vectors rarely collide.
CELLS_PER_VECTOR = 256
MAX_BATCH_ELEMENTS = 1 << 17


def padded_width(dimension: int) -> int:
    """Return the power-of-two width that vectors of the given dimension are padded to."""
    return max(MIN_WIDTH, 1 << (dimension - 1).bit_length())


def hadamard_transform(values: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform along the first axis, whose length must be a power of two."""
    width = len(values)
    current = values * values.dtype.type(width**-0.5)
    buffer = np.empty(values.shape, values.dtype)
    for stage in range(width.bit_length() - 1):
        halves = current.reshape(1 << stage, 2, -1)
        result = buffer.reshape(1 << stage, 2, -1)
        np.add(halves[:, 0], halves[:, 1], out=result[:, 0])
        np.subtract(halves[:, 0], halves[:, 1], out=result[:, 1])
        current, buffer = buffer, np.ascontiguousarray(current)
    return current


@dataclass(frozen=True)
class CrossPolytopeHash:
    """A cross-polytope hash defined by random signs of shape (passes, components, tables, polytopes)."""

    signs: np.ndarray

    @classmethod
    def draw(
        cls, width: int, num_tables: int, num_polytopes: int, seed: int = 0
    ) -> Self:
        """Create a random hash for vectors of up to ``width`` components."""
        return cls(
            np.random.default_rng(seed).choice(
                np.float32([-1, 1]), (SIGN_PASSES, width, num_tables, num_polytopes)
            )
        )

    @classmethod
    def tuned(cls, width: int, num_vectors: int, cosine: float, recall: float) -> Self:
        """Create a hash with enough cells for ``num_vectors`` and enough tables to reach ``recall`` at ``cosine``.

        The per-table collision probability is estimated from random pairs with exactly that cosine similarity.
        """
        num_polytopes = ceil(log(CELLS_PER_VECTOR * num_vectors, 2 * width))
        base, orthogonal = np.linalg.qr(
            np.random.default_rng(1).normal(size=(400, width, 2))
        )[0].transpose(2, 0, 1)
        trial_hash = cls.draw(width, 8, num_polytopes, seed=1)
        base_cells = trial_hash.cells(base)
        neighbor_cells = trial_hash.cells(
            cosine * base + np.sqrt(1 - cosine**2) * orthogonal
        )
        collisions = (base_cells[..., :, None] == neighbor_cells[..., None, :]).any(
            axis=(2, 3)
        )
        if collisions.sum() < 20:
            raise ValueError(
                f"A cosine of {cosine} is too low to find by hashing among {num_vectors} vectors."
            )
        return cls.draw(
            width,
            ceil(log(1 - recall) / log(1 - min(collisions.mean(), 0.9))),
            num_polytopes,
        )

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the cell ids to probe, with shape (vectors, tables, probes)."""
        batch_size = max(MAX_BATCH_ELEMENTS // self.signs[0].size, 1)
        return np.concatenate(
            [
                self._probe(self._rotate(unit_vectors[i : i + batch_size]))
                for i in range(0, len(unit_vectors), batch_size)
            ]
        )

    def _rotate(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Apply all rotations to each vector, returning shape (polytopes, vectors, tables, components)."""
        rotated = np.zeros((*self.signs.shape[1:], len(unit_vectors)), np.float32)
        rotated[: unit_vectors.shape[1]] = unit_vectors.T[:, None, None, :]
        for signs in self.signs:
            rotated = hadamard_transform(rotated * signs[..., None])
        return np.ascontiguousarray(rotated.transpose(2, 3, 1, 0))

    @staticmethod
    def _probe(rotated: np.ndarray) -> np.ndarray:
        """Select the lowest-cost cells. An axis's cost is its squared difference in magnitude from the largest component."""
        axes = np.argsort(-np.abs(rotated), axis=-1)[..., :PROBES]
        top_components = np.take_along_axis(rotated, axes, -1)
        vertices = (2 * axes + (top_components < 0)).astype(np.uint64)
        penalties = (np.abs(top_components[..., :1]) - np.abs(top_components)) ** 2
        cells, costs = vertices[0], penalties[0]
        for vertex, penalty in zip(vertices[1:], penalties[1:]):
            shape = (*cells.shape[:2], -1)
            cells = (
                cells[..., :, None] * np.uint64(2 * rotated.shape[-1] + 1)
                + vertex[..., None, :]
            ).reshape(shape)
            costs = (costs[..., :, None] + penalty[..., None, :]).reshape(shape)
            best_indices = np.argsort(costs, axis=-1, kind="stable")[..., :PROBES]
            cells = np.take_along_axis(cells, best_indices, -1)
            costs = np.take_along_axis(costs, best_indices, -1)
        return cells
