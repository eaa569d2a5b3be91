"""Moving between Arrow batches and NumPy arrays inside tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BATCH_BYTES = 2 * 2**20


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = _BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slices with about ``limit`` bytes in ``column`` each, and more only to end a long value."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy().astype(np.int64)
        starts = np.unique((np.cumsum(sizes) - sizes) // limit, return_index=True)[1]
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def apply_in_slices(
    work: Callable[[pa.Array], pa.Array], texts: pa.Array, limit: int = _BATCH_BYTES
) -> pa.Array:
    """Apply ``work`` to about ``limit`` bytes of texts at a time, and join its results."""
    parts = split_batches([pa.record_batch({"text": texts})], limit=limit)
    return pa.concat_arrays([work(part["text"]) for part in parts])


def iter_list_views(lists: pa.ListArray) -> Iterator[np.ndarray]:
    """Each list of numbers as an array, without copying."""
    values = lists.values.to_numpy()
    return (values[start:end] for start, end in pairwise(lists.offsets.to_pylist()))


def lists_to_matrix(
    vectors: pa.ListArray, dimensions: int, dtype: type = float
) -> np.ndarray:
    """Vectors as the rows of a matrix; shorter ones are padded with zeros."""
    matrix = np.zeros((len(vectors), dimensions), dtype)
    is_given = np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]
    matrix[is_given] = vectors.flatten().to_numpy()
    return matrix


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Each row of a matrix as a list."""
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """The bytes of the values between each bound and the next."""
    offsets = (bounds * values.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(
    packed: pa.BinaryArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Undo ``as_binary``."""
    _, offsets, content = pa.concat_arrays([packed.cast(pa.large_binary())]).buffers()
    bounds = np.frombuffer(offsets, np.int64, len(packed) + 1) // dtype.itemsize
    return np.frombuffer(content, dtype, bounds[-1]), bounds
