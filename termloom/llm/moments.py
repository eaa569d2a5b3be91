"""Vector sums, means and covariances, aggregated per partition and merged in Spark."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.llm.batches import matrix_to_lists, lists_to_matrix

# A covariance matrix of this dimension takes 128 MiB in every task and on the driver.
MAX_DIMENSIONS = 4096


@dataclass(frozen=True)
class Moments:
    """The count, mean and population covariance of a set of vectors.

    The mean is ``anchor + drift``: an initial estimate plus a correction. They are stored
    separately so that vectors far from the origin can be centred without losing precision.
    """

    count: int
    anchor: np.ndarray
    drift: np.ndarray
    covariance: np.ndarray


def is_finite_vector(vector_col: str) -> Column:
    """Return whether the vector is non-null and contains only finite numbers."""
    values = F.col(vector_col).cast("array<double>")
    # Spark orders NaN above infinity, and array_contains returns null if there are null elements
    # and no match, so these checks also reject NaNs and nulls.
    has_no_neg_inf = ~F.array_contains(values, -math.inf)
    return (has_no_neg_inf & (F.zeroifnull(F.array_max(values)) < math.inf)).eqNullSafe(
        True
    )


def compute_moments(vectors: DataFrame, vector_col: str) -> Moments:
    """Compute the moments of valid vectors, centring them before taking products.

    Shorter vectors are zero-padded. The input is scanned three times.
    """
    count, width = vectors.agg(F.count("*"), F.max(F.size(vector_col))).first()
    if not width:
        return Moments(count, np.zeros(0), np.zeros(0), np.zeros((0, 0)))
    if width > MAX_DIMENSIONS:
        raise ValueError(
            f"vectors may have up to {MAX_DIMENSIONS} dimensions, not {width}"
        )
    df = vectors.select(vector_col)
    (initial_mean,) = (
        _sum_block_matrices(df, width, lambda block: block.sum(axis=0, keepdims=True))
        / count
    )

    def sum_and_scatter(block: np.ndarray) -> np.ndarray:
        centred = block - initial_mean
        return np.vstack([centred.sum(axis=0), centred.T @ centred])

    means = _sum_block_matrices(df, width, sum_and_scatter) / count
    return Moments(
        count, initial_mean, means[0], means[1:] - np.outer(means[0], means[0])
    )


def exact_squared_deviation(vectors: DataFrame, vector_col: str) -> Column:
    """Return sum((n * x - S)^2) for each integer vector x, where S is the sum of all n ``vectors``.

    This is n^2 times the vector's squared distance from the mean, computed without rounding. The
    result is null on 64-bit overflow.
    """
    elements = vectors.select(F.posexplode(vector_col))
    sums = elements.groupBy("pos").agg(
        F.sum(F.col("col").cast("decimal(28)")).alias("total")
    )
    count = vectors.count()
    mean_parts = [
        divmod(int(total), count) for _, total in sorted(sums.take(MAX_DIMENSIONS))
    ]
    quotients, remainders = np.array(mean_parts, np.int64).reshape(-1, 2).T

    @F.arrow_udf("bigint")
    def deviation(column: pa.Array) -> pa.Array:
        points = lists_to_matrix(column, len(quotients), np.int64)
        exact = ((count * (points - quotients) - remainders) ** 2).sum(axis=1)
        # Integer overflow wraps silently, so repeat the sum in doubles to detect it.
        approx = ((float(count) * (points - quotients) - remainders) ** 2).sum(axis=1)
        is_out_of_range = (np.abs(points.astype(float) - quotients) > 2**32).any(axis=1)
        return pa.array(
            exact, mask=is_out_of_range | (approx > 1.5 * 2**63) | (exact < 0)
        )

    return deviation(F.slice(vector_col, 1, len(quotients)))


def _sum_block_matrices(
    df: DataFrame, width: int, block_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum ``block_fn`` over all blocks of vectors, merging the result's rows in parallel."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            block_fn(lists_to_matrix(batch.column(0), width)) for batch in batches
        )
        if np.ndim(total):
            yield pa.record_batch(
                {"line": np.arange(len(total)), "sums": matrix_to_lists(total)}
            )

    def merge_sums(
        key: tuple, parts: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            lists_to_matrix(part["sums"], width).sum(axis=0, keepdims=True)
            for part in parts
        )
        yield pa.record_batch({"line": [key[0]], "sums": matrix_to_lists(total)})

    schema = "line bigint, sums array<double>"
    merged = (
        df.mapInArrow(sum_partition, schema)
        .groupBy("line")
        .applyInArrow(merge_sums, schema)
    )
    return lists_to_matrix(
        merged.toArrow().sort_by("line")["sums"].combine_chunks(), width
    )
