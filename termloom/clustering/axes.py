"""Latent semantic analysis: the leading right singular vectors of the document-term matrix A."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.clustering.blocks import (
    matrix_to_column,
    column_to_matrix,
    sum_over_blocks,
    compute_r_factor,
)
from termloom.clustering.seeding import DEFAULT_SEED
from termloom.plans.sizing import model_size_limit
from termloom.workspace.tables import create_local_df

DEFAULT_NUM_AXES = 10

# Approximate size of floating-point error, relative to the largest singular value.
_RANK_TOLERANCE = 256 * np.finfo(float).eps
# Subspace iteration converges when every axis is an eigenvector of A'A within this relative error.
_RESIDUAL_TOLERANCE = 1e-6
_BASIS_VECTORS_PER_AXIS = 8


@dataclass(frozen=True)
class TruncatedSVD:
    """Singular values in descending order, with their unit axes as the columns of ``loadings``."""

    singular_values: np.ndarray
    loadings: np.ndarray

    def project(self, vectors: DataFrame) -> DataFrame:
        """Project the vectors onto the axes, replacing ``weights`` with ``coordinates``."""
        loadings = self.loadings

        @F.arrow_udf("array<double>")
        def project_batch(weights: pa.Array) -> pa.Array:
            return matrix_to_column(column_to_matrix(weights, len(loadings)) @ loadings)

        return vectors.withColumn("coordinates", project_batch("weights")).drop(
            "weights"
        )

    def table(self, spark: SparkSession, terms: list[str]) -> DataFrame:
        """Return the loadings with one row per axis and dimension. Axes are numbered from 1."""
        rows = [
            (axis + 1, idx, term, singular_value, self.loadings[idx, axis])
            for axis, singular_value in enumerate(self.singular_values)
            for idx, term in enumerate(terms)
        ]
        schema = (
            "axis_no int, idx int, term string, singular_value double, loading double"
        )
        return create_local_df(spark, rows, schema)


def compute_truncated_svd(
    vectors: DataFrame, width: int, k: int = DEFAULT_NUM_AXES
) -> TruncatedSVD:
    """Compute the top ``k`` axes without centring or scaling, or fewer if the rank is lower.

    The SVD is computed from the R factor of A, because forming A'A would lose singular values that
    are small relative to the largest. If R exceeds the model size limit, falls back to subspace
    iteration, which refines a low-dimensional basis over repeated scans until it converges.
    """
    if width * width <= model_size_limit(vectors.sparkSession):
        singular_values, loadings = _rank_revealing_svd(
            compute_r_factor(vectors, width)
        )
    else:
        singular_values, loadings = _run_subspace_iteration(vectors, width, k)
    singular_values = singular_values[:k]
    loadings = loadings[:, :k]
    for axis in loadings.T:
        axis *= np.sign(axis[np.abs(axis).argmax()])
    return TruncatedSVD(singular_values, loadings)


def _run_subspace_iteration(
    vectors: DataFrame, width: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    def multiply_by_gramian(basis: np.ndarray) -> np.ndarray:
        return sum_over_blocks(
            vectors, width, basis.shape, lambda block: block.T @ (block @ basis)
        )

    product = np.random.default_rng(DEFAULT_SEED).normal(
        size=(width, min(_BASIS_VECTORS_PER_AXIS * k, width))
    )
    while True:
        basis = np.linalg.qr(product).Q
        sigma, rotation = _rank_revealing_svd(compute_r_factor(vectors, width, basis))
        loadings = basis @ rotation
        product = multiply_by_gramian(loadings)
        residuals = np.linalg.norm(product - basis @ (basis.T @ product), axis=0)
        tolerances = sigma * (
            _RESIDUAL_TOLERANCE * sigma + _RANK_TOLERANCE * sigma.max(initial=0.0)
        )
        if (residuals <= tolerances)[:k].all():
            return sigma, loadings


def _rank_revealing_svd(r_factor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return singular values above the rank tolerance and their right singular vectors as columns."""
    _, sigma, vt = np.linalg.svd(r_factor, full_matrices=False)
    above_tolerance = sigma > _RANK_TOLERANCE * sigma.max(initial=0.0)
    return sigma[above_tolerance], vt[above_tolerance].T
