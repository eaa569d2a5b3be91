"""Independent cosine k-means within each group, for any number of groups of any size.

Each group's centroids are stored as one row of a lookup table that is joined to its vectors. No
group is ever gathered into a single task: an iteration shuffles only the partial sums per cluster
and dimension.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.clustering.kmeans import (
    COSINE_DECIMALS,
    DEFAULT_ITERATIONS,
    validate_iterations,
)
from termloom.functions.vectors import length, to_sparse
from termloom.operators.vectors import to_dense_vectors
from termloom.plans.lookup import Lookup
from termloom.plans.ordering import top_per_group
from termloom.workspace.scratch import materialize

DEFAULT_NUM_SUBTOPICS = 3

_PROJECTION_SQL = (
    "aggregate(cells, 0D, (sum, x) -> sum + x.weight * (c.weights[x.idx] / c.length))"
)
_NEAREST_CENTROID_SQL = f"""array_min(transform(centroids, c -> struct(
    -round(try_divide({_PROJECTION_SQL}, length), {COSINE_DECIMALS}), c.cluster_id AS cluster_id
))).cluster_id"""


def kmeans_within_groups(
    vectors: DataFrame,
    group_col: str,
    key_col: str,
    width: int,
    k: int = DEFAULT_NUM_SUBTOPICS,
    passes: int = DEFAULT_ITERATIONS,
) -> DataFrame:
    """Cluster the non-zero vectors in ``weights`` within each group.

    Returns ``(key_col, group_col, cluster_id)`` from the last iteration. Each group is initialized
    from its ``k`` vectors with the lowest keys, and those keys become the cluster ids.
    """
    validate_iterations(passes)
    sparse_df = vectors.select(key_col, group_col, to_sparse("weights").alias("cells"))
    sparse_df = materialize(
        sparse_df.withColumn("length", length("cells.weight")), "vectors"
    )

    assignments = top_per_group(
        sparse_df, [group_col], [key_col], k, "place"
    ).withColumn("cluster_id", F.col(key_col))
    for _ in range(passes):
        centroids = Lookup.save(
            _compute_group_centroids(assignments, group_col, width), group_col
        )
        joined_df = centroids.attach(
            sparse_df, "centroids", spread_by=[key_col], how="left"
        )
        assignments = joined_df.withColumn("cluster_id", F.expr(_NEAREST_CENTROID_SQL))
    return assignments.select(key_col, group_col, "cluster_id")


def _compute_group_centroids(
    assignments: DataFrame, group_col: str, width: int
) -> DataFrame:
    """Return one row of centroids per group. Uses sums, not means, as cosine is scale-invariant."""
    sums = (
        assignments.select(group_col, "cluster_id", F.inline("cells"))
        .groupBy(group_col, "cluster_id", "idx")
        .agg(F.sum("weight").alias("weight"))
        .filter("weight != 0")
    )
    clusters = to_dense_vectors(
        sums.repartition(group_col), [group_col, "cluster_id"], width
    )
    # Norms are summed in array order so that identical centroids get exactly equal norms and tie.
    centroids = F.collect_list(
        F.struct("cluster_id", "weights", length("weights").alias("length"))
    )
    return clusters.groupBy(group_col).agg(centroids.alias("centroids"))
