"""Conversions between Arrow vector columns and NumPy matrices, for use on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

Batches = Iterable[pa.RecordBatch]
BatchTransform = Callable[[Batches], Batches]

# Number of query-item pairs scored per batch (2 MB of doubles).
MAX_PAIRS_PER_BATCH = 1 << 18

# With fewer queries per batch, reading the item matrix would dominate the multiplication time.
_MIN_BATCH_ROWS = 16

# Sum rows in batches to limit memory use, since each value needs an 8-byte scatter index.
_SUM_BATCH_SIZE = 1_024


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Copy a column of equal-length vectors into a matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(dtype)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow vector column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def sum_rows_by_group(
    group_ids: np.ndarray, matrix: np.ndarray, n_groups: int
) -> np.ndarray:
    """Sum the rows of each group, accumulating in input order."""
    n_cols = matrix.shape[1]
    sums = np.zeros(n_groups * n_cols, dtype=matrix.dtype)
    for start in range(0, len(matrix), _SUM_BATCH_SIZE):
        rows = slice(start, start + _SUM_BATCH_SIZE)
        indices = (
            group_ids[rows].astype(np.int64)[:, None] * n_cols + np.arange(n_cols)
        ).ravel()
        # NumPy's scatter-add is several times faster on a flat array than on a 2-D one.
        np.add.at(sums, indices, matrix[rows].ravel())
    return sums.reshape(n_groups, n_cols)


def iter_score_batches(
    queries: np.ndarray, items: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the start row and the query-item inner products for each batch of queries."""
    batch_size = max(MAX_PAIRS_PER_BATCH // max(len(items), 1), _MIN_BATCH_ROWS)
    for start in range(0, len(queries), batch_size):
        yield start, queries[start : start + batch_size] @ items.T


def bottom_k_indices(matrix: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's `k` smallest values, smallest first."""
    if k == 1:
        return matrix.argmin(axis=1)[:, None]
    unsorted_indices = np.argpartition(matrix, k - 1, axis=1)[:, :k]
    order = np.argsort(np.take_along_axis(matrix, unsorted_indices, axis=1), axis=1)
    return np.take_along_axis(unsorted_indices, order, axis=1)
