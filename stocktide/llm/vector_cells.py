"""Partition the embedding space into cells so that nearby vectors are routed to the same tasks.

This is an inverted multi-index (Babenko and Lempitsky, 2012). Each half of the dimensions has its
own k-means centroids and a cell is a pair of them, so a few thousand centroids define millions of
cells.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.llm.batches import matrix_to_list_array, map_values, to_matrix
from stocktide.llm.fitting import score_centroids, kmeans
from stocktide.llm.frames import bounded_sample

_CHUNK_SIZE = 2**19


class CellQuantizer(NamedTuple):
    """Product quantizer with centroids for the even and odd dimensions of unit vectors."""

    even: np.ndarray
    odd: np.ndarray

    def size(self) -> int:
        """Return the number of cells."""
        return len(self.even) * len(self.odd)

    def nearest(self, vector: Column | str, k: int) -> Column:
        """Return an array of the ``k`` cells nearest to a vector, nearest first."""

        def find_nearest_cells(vectors: pa.Array) -> pa.Array:
            points = normalize_vectors(vectors)
            even_ids, even_scores = _top_k(
                score_centroids(points[:, 0::2], self.even), k
            )
            odd_ids, odd_scores = _top_k(score_centroids(points[:, 1::2], self.odd), k)
            # Prune candidates: the centroid pair ranked (i, j) has at least i * j - 1 better pairs.
            min_ranks = np.outer(
                np.arange(even_ids.shape[1]) + 1, np.arange(odd_ids.shape[1]) + 1
            )
            i, j = np.nonzero(min_ranks <= k)
            top_pairs, _ = _top_k(even_scores[:, i] + odd_scores[:, j], k)
            return matrix_to_list_array(
                np.take_along_axis(
                    even_ids[:, i] * len(self.odd) + odd_ids[:, j], top_pairs, 1
                )
            )

        dim = self.even.shape[1] + self.odd.shape[1]
        return map_values(
            _pad_or_truncate(vector, dim),
            find_nearest_cells,
            "array<long>",
            _CHUNK_SIZE,
        )


def fit_cells(points: DataFrame, n_cells: int, sample_rows: int) -> CellQuantizer:
    """Fit a quantizer with about ``n_cells`` cells on up to ``sample_rows`` rows.

    ``points`` must be non-empty and have a ``vector`` column.
    """
    dim = points.agg(F.mode(F.size("vector"), deterministic=True)).first()[0]
    sample = bounded_sample(points, "vector", sample_rows).select(
        _pad_or_truncate("vector", dim)
    )
    vectors = normalize_vectors(sample.toArrow()[0])
    n_even = math.ceil(math.sqrt(n_cells))
    n_odd = math.ceil(n_cells / n_even)
    return CellQuantizer(
        kmeans(vectors[:, 0::2], n_even), kmeans(vectors[:, 1::2], n_odd)
    )


def normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize vectors of equal dimension in double precision. Zero vectors stay zero."""
    points = to_matrix(vectors).astype(np.float64)
    # Scale by the largest component first to avoid overflow or underflow when squaring.
    max_abs = np.abs(points).max(axis=1, keepdims=True)
    points /= np.where(max_abs > 0, max_abs, 1)
    return points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1)


def group_by_dimension(vectors: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each vector dimension to its row indices and L2-normalized vectors."""
    dims = pc.list_value_length(vectors).to_numpy()
    indices_by_dim = {dim: np.flatnonzero(dims == dim) for dim in set(dims.tolist())}
    return {
        dim: (indices, normalize_vectors(vectors.take(indices)))
        for dim, indices in indices_by_dim.items()
    }


def _pad_or_truncate(vector: Column | str, dim: int) -> Column:
    """Zero-pad or truncate to ``dim`` for cell assignment only; comparisons use full vectors."""
    return F.slice(
        F.concat(vector, F.array_repeat(F.lit(0).cast("float"), dim)), 1, dim
    )


def _top_k(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    indices = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    return indices, np.take_along_axis(scores, indices, axis=1)
