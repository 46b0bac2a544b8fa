"""Per-task embedding search: find all pairs across two blocks whose cosine similarity meets a threshold.

Unit vectors are rotated onto their principal axes, so the leading coordinates carry the most energy. After a partial
dot product, the remainder is at most the product of the two residual norms (Cauchy-Schwarz), and pairs whose upper
bound is below the threshold are pruned. Pruning is lossless, so the axes affect only performance, never the result.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

NUM_STAGES = 4
BATCH_ROWS = 384
# Bounds are computed in single precision; this per-dimension tolerance safely covers the rounding error.
TOLERANCE_PER_DIMENSION = 4 * float(np.finfo(np.float32).eps)


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to double precision and scale each vector by a power of two so that squaring cannot overflow."""
    vectors_f64 = vectors.astype(np.float64)
    return np.ldexp(
        vectors_f64, -np.frexp(np.abs(vectors_f64).max(axis=1, keepdims=True))[1]
    )


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class Tile:
    """Finite, non-zero vectors to compare. `axes` has one principal axis per column, used if the dimensions match."""

    def __init__(self, vectors: np.ndarray, axes: np.ndarray, threshold: float):
        dimensions = vectors.shape[1]
        self._threshold = threshold
        self._lenient = threshold - TOLERANCE_PER_DIMENSION * dimensions
        self._vectors = rescale_vectors(vectors)
        self._squares = np.einsum("ij,ij->i", self._vectors, self._vectors)
        rotated = (
            unit(self._vectors) @ axes
            if len(axes) == dimensions
            else unit(self._vectors)
        )
        boundaries = sorted(
            {-(-dimensions * stage // NUM_STAGES) for stage in range(NUM_STAGES + 1)}
        )
        self._stages = [
            (
                rotated[:, start:end].astype(np.float32),
                np.linalg.norm(rotated[:, end:], axis=1).astype(np.float32),
            )
            for start, end in pairwise(boundaries)
        ]

    def links(
        self, left: range, right: range
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of index pairs i < j that meet the threshold, with i in `left` and j in `right`."""
        for row_start in range(left.start, left.stop, BATCH_ROWS):
            for column_start in range(
                max(right.start, row_start), right.stop, BATCH_ROWS
            ):
                rows = slice(row_start, min(row_start + BATCH_ROWS, left.stop))
                columns = slice(
                    column_start, min(column_start + BATCH_ROWS, right.stop)
                )
                left_idx, right_idx = self.within_reach(rows, columns)
                if len(left_idx):
                    is_match = self._cosines(left_idx, right_idx) >= self._threshold
                    yield left_idx[is_match], right_idx[is_match]

    def within_reach(
        self, rows: slice, columns: slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the unpruned candidate pairs. The first stage is a matrix product; later ones check only survivors."""
        leading, residual_norms = self._stages[0]
        products = leading[rows] @ leading[columns].T
        candidates = np.flatnonzero(
            products + np.outer(residual_norms[rows], residual_norms[columns])
            >= self._lenient
        )
        left_idx, right_idx = np.divmod(candidates, products.shape[1])
        left_idx = left_idx + rows.start
        right_idx = right_idx + columns.start
        sums = products.ravel()[candidates]
        for coordinates, residual_norms in self._stages[1:]:
            sums = sums + np.einsum(
                "ij,ij->i", coordinates[left_idx], coordinates[right_idx]
            )
            candidates = (
                sums + residual_norms[left_idx] * residual_norms[right_idx]
                >= self._lenient
            )
            left_idx = left_idx[candidates]
            right_idx = right_idx[candidates]
            sums = sums[candidates]
        return left_idx[left_idx < right_idx], right_idx[left_idx < right_idx]

    def _cosines(self, left_idx: np.ndarray, right_idx: np.ndarray) -> np.ndarray:
        """Compute each pair's cosine similarity in double precision from the unrotated vectors."""
        rows, row_inverse = np.unique(left_idx, return_inverse=True)
        columns, column_inverse = np.unique(right_idx, return_inverse=True)
        products = (self._vectors[rows] @ self._vectors[columns].T)[
            row_inverse, column_inverse
        ]
        return products / np.sqrt(self._squares[left_idx] * self._squares[right_idx])
