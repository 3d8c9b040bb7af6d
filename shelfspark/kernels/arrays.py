"""Conversions between Arrow columns and NumPy matrices, and small array helpers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def flatten_lists(column: ArrowColumn) -> np.ndarray:
    """Flatten a list column into a single array."""
    return np.asarray(pc.list_flatten(column))


def list_sizes(column: ArrowColumn) -> np.ndarray:
    """Return the length of each list, or 0 for a null list."""
    return np.asarray(pc.fill_null(pc.list_value_length(column), 0), dtype=np.int64)


def to_matrix(column: ArrowColumn) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    sizes = list_sizes(column)
    width = sizes.max(initial=0)
    if (sizes != width).any():
        raise ValueError("vectors must all have the same length")
    return (
        flatten_lists(column).astype(np.float64, copy=False).reshape(len(sizes), width)
    )


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to a list column."""
    return to_ragged_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def to_ragged_lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Split values into consecutive lists of the given sizes."""
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def ragged_range(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's list index and offset within that list, given the list sizes."""
    list_idx = np.repeat(np.arange(len(sizes)), sizes)
    return list_idx, np.arange(len(list_idx)) - (np.cumsum(sizes) - sizes)[list_idx]


def row_sums(terms: np.ndarray) -> np.ndarray:
    """Sum each row left to right, so identical rows give identical sums at any position."""
    return np.cumsum(terms, axis=1)[:, -1] if terms.size else np.zeros(len(terms))


def row_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row."""
    return np.sqrt(row_sums(matrix * matrix))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit norm, leaving all-zero rows unchanged."""
    norms = row_norms(matrix)
    return matrix / np.where(norms > 0, norms, 1.0)[:, None]


def mark_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row where any key differs from the previous row."""
    return np.append(True, np.any([key[1:] != key[:-1] for key in keys], axis=0))


def positions_in_runs(keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index in its run of equal keys; `keys` must be sorted."""
    return np.arange(len(keys)) - np.searchsorted(keys, keys)


def find_ids(
    sorted_ids: np.ndarray, query_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query id's insertion index in `sorted_ids`, and a mask of the ids found."""
    positions = np.searchsorted(sorted_ids, query_ids)
    found = positions < len(sorted_ids)
    found[found] = sorted_ids[positions[found]] == query_ids[found]
    return positions, found


def vectors_by_id(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the `id` and `features` columns as arrays, sorted by id."""
    ids = np.asarray(table["id"])
    order = np.argsort(ids)
    return ids[order], to_matrix(table["features"])[order]
