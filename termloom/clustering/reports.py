"""Reports for evaluating and labelling document clusters."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termloom.clustering.kmeans import COSINE_DECIMALS
from termloom.functions.keys import doc_class
from termloom.functions.vectors import dot
from termloom.plans.bounded import collect_groups, join_groups
from termloom.plans.lookup import Lookup
from termloom.plans.ordering import top_per_group
from termloom.workspace.scratch import materialize

DEFAULT_NUM_EXEMPLARS = 5


def clustering_loss(assigned: DataFrame) -> DataFrame:
    """Compute ``loss``, the sum of unsquared distances from the vectors to their centroids."""
    return assigned.agg(F.expr("coalesce(sum(distance), 0D) AS loss"))


def build_contingency_table(assigned: DataFrame) -> DataFrame:
    """Count the ``members`` of each (cluster, class) pair, with their share of both totals."""
    counts = assigned.groupBy("cluster_id", doc_class("doc").alias("label"))
    counts = materialize(counts.agg(F.count("*").alias("members")), "cluster-classes")
    cluster_sizes = collect_groups(
        counts.groupBy("cluster_id").sum("members"), "clusters"
    )
    # A window by class is bounded at one row per cluster, but a cluster may contain any number of
    # classes.
    class_size = F.sum("members").over(Window.partitionBy("label"))
    return join_groups(counts, "cluster_id", cluster_sizes, "in_cluster bigint").select(
        "cluster_id",
        "label",
        "members",
        (F.col("members") / F.col("in_cluster")).alias("cluster_share"),
        (F.col("members") / class_size).alias("class_share"),
    )


def cluster_exemplars(
    assigned: DataFrame, centroids: DataFrame, k: int = DEFAULT_NUM_EXEMPLARS
) -> DataFrame:
    """Return the ``k`` documents in each cluster that are most similar to its centroid.

    Both inputs must have dense ``weights``. A document with several vectors in a cluster is ranked
    once, by its highest similarity.
    """
    norm = F.sqrt(dot("weights", "weights"))
    centroids_with_norm = centroids.withColumn("length", norm).withColumnRenamed(
        "weights", "centroid"
    )
    joined = Lookup.save(centroids_with_norm, "cluster_id").attach(
        assigned, "centroid", "length", spread_by=["line_id"], how="left"
    )
    cosine = F.try_divide(dot("weights", "centroid"), norm * F.col("length"))
    doc_scores = joined.groupBy("cluster_id", "doc").agg(
        F.max(cosine).alias("similarity")
    )
    order_by = [F.round("similarity", COSINE_DECIMALS).desc(), "doc"]
    ranked = top_per_group(
        doc_scores.dropna(subset="similarity"), ["cluster_id"], order_by, k, "doc_rank"
    )
    return ranked.select("cluster_id", "doc_rank", "doc", "similarity")
