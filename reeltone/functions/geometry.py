"""Vectorized Euclidean distance computations on Arrow batches.

Spark evaluates higher-order array functions element by element, without code generation.
Distances to many centres can be computed as one matrix product, so tasks pass whole batches to
NumPy instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bound on the rounding error of a squared distance, relative to the points' squared norms.
ROUNDING_TOLERANCE = 1e-13
# Vectors per block, small enough for the intermediate arrays to fit in the CPU cache.
BLOCK_ROWS = 512
# Sentinel cluster id for a vector that is not assigned to any cluster.
UNASSIGNED = -1

# Maps a matrix of vectors to each row's cluster id and its distance to that cluster.
AssignmentRule = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


class DistanceBlock(NamedTuple):
    """Squared distances for a block of vectors, computed by a fast but inexact matrix product."""

    vectors: np.ndarray
    squared: np.ndarray
    # Per-vector error bound, below which a squared distance is indistinguishable from 0.
    noise: np.ndarray


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column without nulls to NumPy; equal-length lists become a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not pa.types.is_list(column.type):
        return column.to_numpy(zero_copy_only=False)
    elements = column.flatten().to_numpy()
    return elements.reshape(len(column), len(elements) // max(1, len(column)))


def to_arrow(values: np.ndarray) -> pa.Array:
    """Convert a NumPy array to an Arrow column; the inverse of :func:`to_numpy`."""
    if values.ndim == 1:
        return pa.array(values)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, values.ravel())


def groups(labels: np.ndarray) -> list[np.ndarray]:
    """Return the row indices for each distinct label, in ascending label order."""
    order = np.argsort(labels, kind="stable")
    return (
        np.split(order, np.flatnonzero(np.diff(labels[order])) + 1)
        if len(labels)
        else []
    )


def sort_order(*keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort lexicographically by ``keys``, most significant key first."""
    return np.lexsort(keys[::-1])


def row_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return row-wise distances, exactly 0 for equal rows. ``b`` may be a single point."""
    difference = a - b
    return np.sqrt(np.einsum("ij,ij->i", difference, difference))


def squared_distances(a: np.ndarray, b: np.ndarray) -> Iterator[DistanceBlock]:
    """Yield pairwise squared distances from ``a`` to ``b``, one block of ``a`` at a time."""
    origin = b.mean(axis=0)
    b = b - origin
    # Augment each matrix with two columns so that a single product gives |a|^2 - 2ab + |b|^2.
    right = np.column_stack([-2 * b, np.ones(len(b)), np.einsum("ij,ij->i", b, b)]).T
    for block in iter_blocks(a):
        centred = block - origin
        sq_norms = np.einsum("ij,ij->i", centred, centred)
        left = np.column_stack([centred, sq_norms, np.ones(len(block))])
        yield DistanceBlock(block, left @ right, ROUNDING_TOLERANCE * sq_norms[:, None])


def nearest_neighbors(
    a: np.ndarray, b: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of the ``k`` nearest rows of ``b`` for each row of ``a``.

    Neighbours are sorted nearest first.
    """
    k, results = min(k, len(b)), []
    for block in squared_distances(a, b):
        indices = np.argpartition(block.squared, k - 1)[:, :k]
        distances = np.column_stack(
            [row_distances(block.vectors, b[column]) for column in indices.T]
        )
        order = sort_order(distances, indices)
        results.append(
            [np.take_along_axis(values, order, 1) for values in (indices, distances)]
        )
    return tuple(map(np.concatenate, zip(*results, strict=True)))


def weighted_distance_sums(
    a: np.ndarray, b: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Multiply the ``a``-to-``b`` distance matrix by ``weights`` without materializing it."""
    return np.concatenate(
        [distances @ weights for distances in _iter_distance_blocks(a, b)]
    )


def mutual_distance_sums(
    a: np.ndarray, weights_a: np.ndarray, b: np.ndarray, weights_b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return :func:`weighted_distance_sums` in both directions, computing each distance once."""
    sums_a, sums_b = [], 0
    for distances, weights in zip(
        _iter_distance_blocks(a, b), iter_blocks(weights_a), strict=True
    ):
        sums_a.append(distances @ weights_b)
        sums_b += distances.T @ weights
    return np.concatenate(sums_a), sums_b


def _iter_distance_blocks(a: np.ndarray, b: np.ndarray) -> Iterator[np.ndarray]:
    for _, squared, error_bound in squared_distances(a, b):
        squared[squared <= error_bound] = 0
        yield np.sqrt(squared, out=squared)


def iter_blocks(rows: np.ndarray) -> Iterator[np.ndarray]:
    """Iterate over ``rows`` in blocks of at most :data:`BLOCK_ROWS`."""
    return (
        rows[start : start + BLOCK_ROWS] for start in range(0, len(rows), BLOCK_ROWS)
    )


@dataclass(frozen=True)
class ClusterCentres:
    """Cluster ids in ascending order, with one centre point per id."""

    ids: np.ndarray
    points: np.ndarray

    @classmethod
    def numbered(cls, points) -> ClusterCentres:
        """Create centres from ``points`` with sequential cluster ids starting at 0."""
        return cls(
            np.arange(len(points), dtype=np.int32), np.array(points, dtype=float)
        )

    def __len__(self) -> int:
        return len(self.ids)

    def of(self, ids: np.ndarray) -> np.ndarray:
        """Look up the centre of each cluster in ``ids``."""
        return self.points[np.searchsorted(self.ids, ids)]

    def moved_to(self, updates: ClusterCentres) -> ClusterCentres:
        """Return a copy with the points of the clusters in ``updates`` replaced."""
        points = self.points.copy()
        if len(updates):
            points[np.searchsorted(self.ids, updates.ids)] = updates.points
        return ClusterCentres(self.ids, points)

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """Return the exact distance matrix, with one row per vector and one column per centre."""
        blocks = [
            [row_distances(block, point) for point in self.points]
            for block in iter_blocks(vectors)
        ]
        return np.concatenate(blocks, axis=1).T

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the id of each vector's nearest centre and its distance; ties go to the lowest id.

        Near-ties within the rounding error of the matrix product are resolved with exact
        distances, so the result does not depend on batch boundaries.
        """
        results = []
        for block, squared, error_bound in squared_distances(vectors, self.points):
            best_idx = squared.argmin(axis=1)
            min_squared = squared.min(axis=1, keepdims=True)
            is_near_tie = (
                squared
                <= min_squared
                + 8 * (error_bound + ROUNDING_TOLERANCE * np.abs(min_squared))
            ).sum(axis=1) != 1
            if is_near_tie.any():
                best_idx[is_near_tie] = self.distances(block[is_near_tie]).argmin(
                    axis=1
                )
            results.append(
                (self.ids[best_idx], row_distances(block, self.points[best_idx]))
            )
        return tuple(map(np.concatenate, zip(*results, strict=True)))

    def within(self, threshold: float) -> AssignmentRule:
        """Return a :meth:`nearest` rule that marks vectors beyond ``threshold`` :data:`UNASSIGNED`."""

        def assign(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            ids, distances = self.nearest(vectors)
            return np.where(distances > threshold, UNASSIGNED, ids), distances

        return assign
