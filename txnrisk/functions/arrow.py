"""Conversions between Arrow list columns and NumPy matrices, for the vectorised helpers."""

import numpy as np
import pyarrow as pa


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    list_array = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    values = (
        list_array.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False)
    )
    return values.reshape(len(list_array), len(values) // max(len(list_array), 1))


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )
