"""Single-pass online cosine k-means with exponential decay.

A centroid is the weighted mean of all vectors ever assigned to it. A vector's weight decays with
its age, measured as the number of later vectors. Vectors are assigned by cosine similarity to the
*anchors*: snapshots of the centroids taken at fixed stream offsets, at most one half-life apart.
This lets the anchors track drift and makes the result independent of the input batch size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.clustering.dense import vector_space
from termloom.operators.vectors import to_dense_vectors, vector_cells
from termloom.plans.ordering import Order, with_running_totals
from termloom.workspace.scratch import materialize

# Number of later vectors after which a vector's weight is halved.
DEFAULT_HALF_LIFE = 10_000.0
# Anchors are refreshed after this many vectors, then each time the vector count doubles, until the
# interval reaches the maximum batch size.
INITIAL_BATCH_SIZE = 256
MAX_BATCH_SIZE = 2**20

STATE_SCHEMA = "cluster_id string, weights array<double>, anchor array<double>, mass double, seen bigint"


def initial_state(centroids: DataFrame) -> DataFrame:
    """Build the initial state from ``(cluster_id, weights)`` rows."""
    return centroids.selectExpr("*", "weights AS anchor", "0D AS mass", "0L AS seen")


def update_state(
    state: DataFrame, batch: DataFrame, order_by: Order, width: int, half_life: float
) -> DataFrame:
    """Update the state with a batch of non-zero ``weights``, processed in ``order_by`` order.

    ``mass`` is the total decayed weight of a centroid's vectors. A centroid is left unchanged until
    a vector is assigned to it, and whenever its mean would be the zero vector.
    """
    offset = state.first()["seen"]
    numbered = with_running_totals(batch, order_by, place=F.lit(1))
    numbered = materialize(
        numbered.select((F.col("place") + offset).alias("place"), "weights"), "batch"
    )
    final_offset = offset + numbered.count()
    while offset < final_offset:
        batch_size = min(
            max(2 ** offset.bit_length(), INITIAL_BATCH_SIZE),
            _max_batch_size(half_life),
        )
        refresh_offset = (offset // batch_size + 1) * batch_size
        end_offset = min(refresh_offset, final_offset)
        mini_batch = numbered.filter(F.col("place").between(offset + 1, end_offset))
        state = _apply_mini_batch(state, mini_batch, end_offset, width, half_life)
        if end_offset == refresh_offset:
            state = state.withColumn("anchor", F.col("weights"))
        state = materialize(state, "centroids")
        offset = end_offset
    return state


def _max_batch_size(half_life: float) -> int:
    """Return the largest power of two up to ``min(half_life, MAX_BATCH_SIZE)``, and at least 1."""
    upper_bound = int(min(max(half_life, 1), MAX_BATCH_SIZE))
    return 2 ** (upper_bound.bit_length() - 1)


def _apply_mini_batch(
    state: DataFrame, vectors: DataFrame, end_offset: int, width: int, half_life: float
) -> DataFrame:
    def decay_factor(offset_col: str) -> Column:
        return F.pow(0.5, (end_offset - F.col(offset_col)) / half_life)

    anchors = state.selectExpr("cluster_id", "anchor AS weights")
    space, (loaded_anchors,) = vector_space(vectors, "place", width, anchors)
    # Append a constant dimension of 1 so that the same weighted sum also yields the mass.
    assigned = space.assign(loaded_anchors).withColumn(
        "weights", F.array_append("weights", 1.0)
    )
    grouped_cells = vector_cells(assigned, "cluster_id", "place").groupBy(
        "cluster_id", "idx"
    )
    sums = grouped_cells.agg(
        F.sum(F.col("weight") * decay_factor("place")).alias("weight")
    )
    sums = to_dense_vectors(sums, ["cluster_id"], width + 1).withColumnRenamed(
        "weights", "sums"
    )

    decayed_mass = F.col("mass") * decay_factor("seen")
    batch_mass = F.nvl(F.get("sums", width), F.lit(0.0))

    def weighted_mean(old_weight: Column, idx: Column) -> Column:
        return (old_weight * decayed_mass + F.get("sums", idx)) / (
            decayed_mass + batch_mass
        )

    means = F.when(batch_mass > 0, F.transform("weights", weighted_mean))
    is_nonzero = F.exists("means", lambda weight: weight != 0)
    return (
        state.join(sums, "cluster_id", "left")
        .withColumn("means", means)
        .select(
            "cluster_id",
            F.when(is_nonzero, F.col("means"))
            .otherwise(F.col("weights"))
            .alias("weights"),
            "anchor",
            (decayed_mass + batch_mass).alias("mass"),
            F.lit(end_offset).cast("bigint").alias("seen"),
        )
    )
