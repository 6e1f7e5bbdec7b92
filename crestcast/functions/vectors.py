"""Executor-side conversion of fixed-length vectors between Arrow arrays and NumPy matrices."""

import numpy as np
import pyarrow as pa


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert to a matrix with one row per vector. Zero-copy if the Arrow data is contiguous."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    if values.size != len(vectors) * width:
        raise ValueError(f"expected vectors of {width} values each")
    return values.reshape(len(vectors), width)


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """One `array<double>` per row of the matrix."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between the rows of `left` and `right`."""
    # Shift the origin close to the data so small distances are not lost to rounding error.
    left, right = left - right[0], right - right[0]
    sq_distances = left @ (-2 * right.T)
    sq_distances += np.einsum("ij,ij->i", right, right)
    sq_distances += np.einsum("ij,ij->i", left, left)[:, None]
    return np.maximum(sq_distances, 0, out=sq_distances)


def row_slices(
    num_rows: int, values_per_row: int, values_per_slice: int = 1 << 18
) -> list[slice]:
    """Split `num_rows` rows into slices of about `values_per_slice` intermediate values each."""
    step = max(1, values_per_slice // values_per_row)
    return [slice(start, start + step) for start in range(0, num_rows, step)]
