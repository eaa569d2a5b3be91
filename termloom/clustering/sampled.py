"""Fit centroids on samples, so the full data is read once for assignment, not every iteration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.clustering import kmeans
from termloom.clustering.dense import vector_space
from termloom.clustering.seeding import DEFAULT_SEED
from termloom.operators.vectors import to_dense_vectors
from termloom.workspace.scratch import materialize

# Fitting stages as (vectors sampled per centroid, iterations). Many cheap iterations locate the
# clusters, then a few on a larger sample refine their centroids.
SCHEDULE = ((500, 5), (5_000, 2))

_TICKETS = 2**53


def fit_on_samples(
    vectors: DataFrame, key: str, width: int, start: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Refine ``(cluster_id, weights)`` on growing samples, selected by a seeded hash of ``key``."""
    vectors_per_centroid = vectors.count() / max(start.count(), 1)
    # The sampling key is uniformly distributed between 0 and the number of vectors per centroid.
    sampling_key = (
        F.pmod(F.xxhash64(F.lit(seed), key), _TICKETS) / _TICKETS * vectors_per_centroid
    )
    largest_sample = materialize(
        vectors.filter(sampling_key < SCHEDULE[-1][0]).select(key, "weights"), "sample"
    )

    centroids = start
    for sample_size, iterations in SCHEDULE:
        space, (initial_centroids,) = vector_space(
            largest_sample.filter(sampling_key < sample_size), key, width, centroids
        )
        fitted = kmeans.fit(space, initial_centroids, iterations).centroids
        centroids = to_dense_vectors(space.cells(fitted), ["cluster_id"], width)
    return centroids
