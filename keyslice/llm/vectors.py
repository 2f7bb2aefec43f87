"""Helpers for filtering embedding vectors and converting them between Arrow and NumPy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_max,
    coalesce,
    col,
    lit,
    posexplode,
)

from keyslice.llm.arrays import sizes_to_segment_ids, ranges


def filter_finite_vectors(df: DataFrame, column: str) -> DataFrame:
    """Drop rows whose vector is null or contains a null, infinite or NaN value."""
    vector = col(column).cast("array<double>")
    # NaN sorts above infinity, and array_contains returns null if there is a null but no match.
    below_infinity = coalesce(array_max(vector) < float("inf"), lit(True))
    return df.where(below_infinity & ~array_contains(vector, float("-inf")))


def as_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Return a float64 matrix with one row per vector, truncated or zero-padded to ``width``."""
    sizes = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy().astype(np.float64)
    if np.all(sizes == width):
        return values.reshape(len(sizes), width)
    matrix = np.zeros((len(sizes), width))
    col_indices = ranges(0, sizes)
    in_bounds = col_indices < width
    matrix[sizes_to_segment_ids(sizes)[in_bounds], col_indices[in_bounds]] = values[
        in_bounds
    ]
    return matrix


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def to_binary_records(array: np.ndarray, dtype: str) -> pa.BinaryArray:
    """Serialize each row of an array into one binary value."""
    packed = np.ascontiguousarray(array, dtype)
    offsets = np.arange(len(packed) + 1, dtype=np.int32) * packed[0].nbytes
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(packed.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(packed), buffers)


def from_binary_records(records: pa.Array, dtype: str, *shape: int) -> np.ndarray:
    """Deserialize the output of ``to_binary_records``, reshaping each row to ``shape``."""
    return np.frombuffer(b"".join(records.to_pylist()), dtype).reshape(
        len(records), *shape
    )


def sum_arrays_elementwise(df: DataFrame, array_col: Column) -> list:
    """Sum an array column element-wise in Spark and collect the result. Null arrays are skipped."""
    exploded_df = df.select(posexplode(array_col).alias("place", "term"))
    return [
        total for _, total in sorted(exploded_df.groupBy("place").sum("term").collect())
    ]
