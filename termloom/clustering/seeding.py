"""Select the initial centroids for k-means."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.plans.bounded import MAX_GROUPS
from termloom.plans.ordering import top_per_group

DEFAULT_SEED = 42


def sample_documents(
    vectors: DataFrame,
    k: int,
    seeds: Sequence[int],
    doc: str = "doc",
    key: str = "line_id",
) -> list[dict]:
    """For each seed, sample ``k`` distinct documents and map each to its lowest ``key``.

    Documents are ordered by a seeded hash, so each is equally likely regardless of its number of
    vectors, and the sample does not depend on input ordering or partitioning.
    """
    if not 1 <= k <= MAX_GROUPS:
        raise ValueError(f"k must be from 1 to {MAX_GROUPS}, not {k}")
    docs = vectors.groupBy(F.col(doc).alias("doc")).agg(F.min(key).alias("key"))
    order_by = [F.xxhash64("seed", "doc"), "doc"]
    if k <= int(
        vectors.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        seed_col = F.explode(F.lit(sorted(set(seeds))).cast("array<bigint>"))
        sample_dfs = [
            top_per_group(
                docs.withColumn("seed", seed_col), ["seed"], order_by, k, "draw"
            )
        ]
    else:
        # Above this threshold, Spark no longer applies the window group limit before the shuffle.
        seeded_dfs = (
            docs.withColumn("seed", F.lit(seed).cast("bigint")) for seed in set(seeds)
        )
        sample_dfs = [df.orderBy(*order_by).limit(k) for df in seeded_dfs]
    rows = [row for df in sample_dfs for row in df.collect()]
    samples = [
        {row["doc"]: row["key"] for row in rows if row["seed"] == seed}
        for seed in seeds
    ]
    if len(samples[0]) < k:
        raise ValueError(
            f"can't draw {k} starting vectors from {len(samples[0])} documents"
        )
    return samples


def select_sampled_rows(
    rows: DataFrame, draw: Mapping, doc: str = "doc", key: str = "line_id"
) -> DataFrame:
    """Filter to the rows sampled in ``draw``, using each row's document as its ``cluster_id``."""
    return rows.filter(F.col(key).isin(list(draw.values()))).withColumn(
        "cluster_id", F.col(doc)
    )


def sample_seeds(vectors: DataFrame, k: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sample ``k`` vectors from distinct documents as ``(draw_no, cluster_id, line_id, weights)``."""
    (sample,) = sample_documents(vectors, k, [seed])
    draw_no = F.array_position(F.lit(sorted(sample)), F.col("doc")).cast("int")
    return select_sampled_rows(vectors, sample).select(
        draw_no.alias("draw_no"), "cluster_id", "line_id", "weights"
    )


def seed_from_lowest_keys(vectors: DataFrame, key: str, k: int) -> DataFrame:
    """Return ``(cluster_id, weights)`` for the ``k`` lowest keys, using each key as the id."""
    return (
        vectors.orderBy(key).limit(k).select(F.col(key).alias("cluster_id"), "weights")
    )
