"""PCA whitening of embeddings, making their top components uncorrelated with unit variance.

Spark aggregates the covariance matrix. Inertia-based eigenvalue counts split the top of its
spectrum into intervals, and FEAST computes each interval's eigenvectors in a separate task.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions.expressions import typed_literal
from termloom.llm import moments
from termloom.llm.batches import matrix_to_lists, lists_to_matrix
from termloom.llm.columns import unnest_columns, nest_columns
from termloom.llm.feast import EigenvalueCounter, solve_interval
from termloom.workspace.scratch import materialize


@dataclass(frozen=True)
class WhiteningModel:
    """Component ``variances`` in descending order, with unit eigenvectors as columns of ``axes``.

    ``fit_list`` is the materialized table of distinct vectors that the model was fitted on.
    """

    fit_list: DataFrame
    moments: moments.Moments
    variances: np.ndarray
    axes: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component, relative to the total variance."""
        return self.variances / self.moments.covariance.trace()

    def apply(self, vectors: DataFrame) -> DataFrame:
        """Add ``whitened``, with one value per component, to the rows with a valid ``embedding``.

        Rows whose vector is null, or contains a null or non-finite value, are dropped. Shorter
        vectors are zero-padded and longer ones are truncated. No shuffle is required.
        """
        anchor = self.moments.anchor
        drift = self.moments.drift
        projection = self.axes / np.sqrt(self.variances)

        @F.arrow_udf("array<double>")
        def project(embeddings: pa.Array) -> pa.Array:
            return matrix_to_lists(
                (lists_to_matrix(embeddings, len(anchor)) - anchor - drift) @ projection
            )

        valid_df = vectors.filter(moments.is_finite_vector("embedding"))
        whitened = project(F.slice("embedding", 1, len(anchor)))
        return unnest_columns(nest_columns(valid_df, whitened=whitened), "whitened")

    def identity_error(self) -> float:
        """Return the maximum absolute deviation of the whitened fit covariance from the identity."""
        covariance = moments.compute_moments(
            self.apply(self.fit_list), "whitened"
        ).covariance
        return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0.0))


def fit_whitening(vectors: DataFrame, components: int) -> WhiteningModel:
    """Fit up to ``components`` components on the distinct valid values of ``embedding``.

    Deduplication keeps repeated vectors from biasing the axes. Directions with less than
    ``feast.RESOLUTION`` of the variance can't be whitened and are dropped, so an empty table or a
    single vector yields no components. Tied variances get arbitrary orthogonal axes. Signs are
    chosen so that each axis's largest-magnitude entry is positive.
    """
    valid_df = vectors.filter(moments.is_finite_vector("embedding")).select("embedding")
    dim = valid_df.agg(F.max(F.size("embedding"))).first()[0] or 0
    zero = F.lit(0).cast(valid_df.schema["embedding"].dataType.elementType)
    padded = F.concat("embedding", F.array_repeat(zero, dim - F.size("embedding")))
    fit_df = materialize(
        valid_df.select(padded.alias("embedding")).distinct(), "fit-list"
    )
    fit_moments = moments.compute_moments(fit_df, "embedding")
    variances, axes = leading_eigenpairs(
        vectors.sparkSession, fit_moments.covariance, components
    )
    return WhiteningModel(fit_df, fit_moments, variances, axes)


def leading_eigenpairs(
    spark: SparkSession, covariance: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``count`` of the largest eigenvalues, and their eigenvectors as columns."""
    dim, trace = len(covariance), covariance.trace()
    if not np.isfinite(trace):
        raise ValueError("the vectors are too large for their squares to be doubles")
    if trace <= 0 or count < 1:
        return np.zeros(0), np.zeros((dim, 0))
    counter = EigenvalueCounter(covariance / trace)
    intervals = list(
        takewhile(lambda interval: interval.above < count, counter.intervals())
    )
    covariance_bc = spark.sparkContext.broadcast(covariance / trace)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for index in (index for batch in batches for index in batch["id"].to_pylist()):
            values, axes = solve_interval(
                covariance_bc.value, intervals[index], counter
            )
            ranks = intervals[index].above + np.arange(len(values))
            yield pa.record_batch(
                {"rank": ranks, "value": values, "axis": matrix_to_lists(axes.T)}
            )

    tasks = spark.range(0, len(intervals), numPartitions=len(intervals))
    solved = tasks.mapInArrow(solve, "rank bigint, value double, axis array<double>")
    eigenpairs = solved.filter(F.col("rank") < count).toArrow().sort_by("rank")
    covariance_bc.destroy()
    axes = lists_to_matrix(eigenpairs["axis"].combine_chunks(), dim)
    largest_entries = np.take_along_axis(
        axes, np.abs(axes).argmax(axis=1, keepdims=True), axis=1
    )
    return trace * eigenpairs["value"].to_numpy(), (axes * np.sign(largest_entries)).T


def audit_whitening(vectors: DataFrame, components: int) -> DataFrame:
    """Fit on ``(vec_id, embedding)`` and return one row per valid input row and component.

    Returns ``vec_id``, the 1-based ``component``, the number ``n`` of fit vectors, the ``whitened``
    value, the ``explained`` variance ratio and the model's ``identity_error``. Integer vectors also
    get their ``deviation``, as defined by ``moments.exact_squared_deviation``.
    """
    model = fit_whitening(vectors, components)
    rows = model.apply(vectors.select("vec_id", "embedding"))
    if is_integral := rows.schema["embedding"].dataType.simpleString().endswith("int>"):
        rows = rows.withColumn(
            "deviation", moments.exact_squared_deviation(model.fit_list, "embedding")
        )
    return rows.select("*", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(model.moments.count).cast("bigint").alias("n"),
        *["deviation"] * is_integral,
        F.col("col").alias("whitened"),
        typed_literal(model.explained.tolist(), "array<double>")[F.col("pos")].alias(
            "explained"
        ),
        F.lit(model.identity_error()).alias("identity_error"),
    )
