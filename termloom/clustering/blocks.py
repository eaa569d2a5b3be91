"""Dense linear algebra on the Arrow batches of vectors in each partition.

Spark's array functions work element by element; one matrix product per batch is much faster.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.workspace.scratch import materialize

_FACTORS_PER_MERGE = 64


def column_to_matrix(weights: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix with one row per array."""
    return weights.flatten().to_numpy().reshape(len(weights), width)


def matrix_to_column(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow column with one array per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each non-zero row, rescaling first so tiny values don't underflow when squared."""
    max_abs = np.abs(matrix).max(axis=1, initial=0.0, keepdims=True)
    scaled = matrix / np.where(max_abs > 0, max_abs, 1.0)
    return scaled / np.maximum(row_norms(scaled), 1.0)[:, None]


def row_norms(matrix: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row."""
    return np.sqrt(np.einsum("ij,ij->i", matrix, matrix))


def sum_rows_by_group(
    group_ids: np.ndarray, rows: np.ndarray, n_groups: int
) -> np.ndarray:
    """Sum rows by group id. Row ``g`` of the result is the sum for group ``g``."""
    order = np.argsort(group_ids, kind="stable")
    unique_ids, group_starts = np.unique(group_ids[order], return_index=True)
    sums = np.zeros((n_groups, rows.shape[1]))
    for group_id, row_indices in zip(unique_ids, np.split(order, group_starts[1:])):
        sums[group_id] = rows[row_indices].sum(axis=0)
    return sums


def sum_over_blocks(
    vectors: DataFrame,
    width: int,
    shape: tuple[int, ...],
    block_fn: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Sum ``block_fn(block)``, an array of the given shape, over all blocks of ``weights``.

    Each partition emits one partial sum, and these are aggregated with a shuffle on array position.
    Only the total is collected to the driver, regardless of partition count or group skew.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            total += block_fn(column_to_matrix(batch["weights"], width))
        positions = np.flatnonzero(total)
        yield pa.record_batch({"position": positions, "value": total.flat[positions]})

    partial_sums = vectors.select("weights").mapInArrow(
        sum_partition, "position long, value double"
    )
    sums = partial_sums.groupBy("position").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(shape)
    total.flat[sums["position"].to_numpy()] = sums["value"].to_numpy()
    return total


def compute_r_factor(
    vectors: DataFrame, width: int, basis: np.ndarray | None = None
) -> np.ndarray:
    """Compute R in the QR decomposition of the ``weights`` matrix, times ``basis`` if given.

    Uses tall-skinny QR (TSQR): each partition is reduced to one factor. The stacked factors have
    the same R as the input, so they are tree-reduced until few enough remain to collect.
    """
    n_cols = width if basis is None else basis.shape[1]

    def factorize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        r_factor = np.zeros((0, n_cols))
        for batch in batches:
            block = column_to_matrix(batch["weights"], width)
            rows = block if basis is None else block @ basis
            r_factor = np.linalg.qr(np.concatenate([r_factor, rows]), mode="r")
        yield pa.record_batch({"weights": matrix_to_column(r_factor)})

    factors = vectors.select("weights").mapInArrow(
        factorize_partition, "weights array<double>"
    )
    factors = materialize(factors, "factors")
    if n_partitions := factors.count() // (_FACTORS_PER_MERGE * max(n_cols, 1)):
        return compute_r_factor(factors.repartition(n_partitions), n_cols)
    return np.linalg.qr(
        column_to_matrix(factors.toArrow()["weights"].combine_chunks(), n_cols),
        mode="r",
    )
