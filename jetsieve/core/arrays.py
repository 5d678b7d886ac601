"""Executor-side conversions between Arrow list arrays and NumPy matrices, without intermediate Python lists."""

import numpy as np
import pyarrow as pa


def to_matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """Convert equal-length lists without nulls to a matrix with one row per list."""
    return vectors.flatten().to_numpy().reshape(-1, size)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
