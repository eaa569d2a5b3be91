"""Analyses that treat the labelled classes of a corpus as clusters of TF-IDF vectors.

The input has one row per file, with ``file_path``, ``label`` and ``tokens``. A class centroid is
the mean of its files' vectors, with missing terms and empty files counted as zeros.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.clustering import kmeans
from termloom.clustering.sparse import SparseCentroids, SparseSpace, euclidean_distance
from termloom.functions.expressions import with_pushdown_barrier
from termloom.operators.counting import class_sizes, count_terms_per_row
from termloom.operators.weighting import (
    inverse_document_frequency,
    compute_row_tfidf,
    tf_relative,
    tfidf,
)
from termloom.plans.concurrency import run_together
from termloom.plans.lookup import Lookup
from termloom.workspace.scratch import materialize
from termloom.workspace.tables import create_local_df

_DECIMALS = 9


def class_centroids(docs: DataFrame) -> DataFrame:
    """Return ``(label, term, weight, members)`` for each non-zero entry of the class centroids.

    IDF is the same for all documents, so it is applied after aggregation. As a result, the only
    large shuffle is of the partial sums per class and term.
    """
    grouped_tf = tf_relative(count_terms_per_row(docs, "label")).groupBy(
        "label", "term"
    )
    aggregated_tf = grouped_tf.agg(
        F.sum("tf").alias("tf"), F.count("*").alias("holders")
    )
    tf_sums, size_lookup = run_together(
        docs.sparkSession,
        lambda: materialize(aggregated_tf, "class-sums"),
        lambda: Lookup.save(
            docs.groupBy("label").agg(F.count("*").alias("members")), "label"
        ),
    )
    n_docs = size_lookup.table.agg(F.sum("members")).scalar()
    term_stats = tf_sums.groupBy("term").agg(
        F.sum("holders").alias("df"), F.count("*").alias("classes")
    )
    idf_lookup = Lookup.save(
        term_stats.withColumn("idf", inverse_document_frequency(n_docs)),
        "term",
        "classes",
    )
    weights = size_lookup.attach(
        tfidf(tf_sums, idf_lookup, "label"), "members", spread_by=["term"]
    )
    means = weights.selectExpr("label", "term", "weight / members AS weight", "members")
    return means.filter("weight != 0")


def class_similarity(docs: DataFrame) -> DataFrame:
    """Return cosine similarity, distance and shared term count for each pair of class centroids.

    The similarity is null if either centroid is a zero vector.
    """
    unit_sizes = dict.fromkeys(class_sizes(docs), 1)
    cells = materialize(class_centroids(docs).drop("members"), "class-centroids")
    centroids = SparseCentroids.of_groups(
        cells, "label", unit_sizes, for_same_cells=True
    )

    # Add a zero-weight placeholder per class so classes with no non-zero entries still get a row.
    placeholders = [(label, "", 0.0) for label in unit_sizes]
    cells = cells.union(
        create_local_df(docs.sparkSession, placeholders, cells.schema.toDDL())
    )
    products = centroids.sums.multiply(
        cells,
        ["label"],
        dots="weight * {entry}",
        shared="signum(weight) * signum({entry})",
    )
    pairs = products.withColumn("b", F.explode(centroids.heads())).filter(
        "label < b.cluster_id"
    )
    sq_norm_a = F.col("square")
    sq_norm_b = F.col("b.square")
    dot = F.expr("dots[b.slot]")
    return pairs.select(
        F.col("label").alias("label_a"),
        F.col("b.cluster_id").alias("label_b"),
        F.try_divide(dot, F.sqrt(sq_norm_a) * F.sqrt(sq_norm_b)).alias("similarity"),
        euclidean_distance(sq_norm_a, sq_norm_b, dot).alias("distance"),
        F.expr("CAST(shared[b.slot] AS bigint) AS shared_terms"),
    )


def misfiled_documents(docs: DataFrame) -> DataFrame:
    """Return files more similar to another class's centroid than to the rest of their own class.

    The leave-one-out similarity is derived algebraically from the dot product, so the centroids
    are computed once and reused for all files.
    """
    cells = materialize(compute_row_tfidf(docs, "file_path", "label"), "weights")
    centroids = SparseCentroids.of_groups(
        cells, "label", class_sizes(docs), for_same_cells=True
    )
    centroid_metadata = centroids.heads()
    sq_norm = F.col("square")

    def cosine_similarity(dot: Column, centroid_norm: Column) -> Column:
        similarity = F.try_divide(dot, F.sqrt(sq_norm) * centroid_norm)
        return F.when(similarity >= 10.0**-_DECIMALS, similarity).otherwise(0.0)

    def score_candidate(centroid: Column) -> Column:
        similarity = cosine_similarity(
            F.col("dots")[centroid["slot"]], F.sqrt(centroid["square"])
        )
        sort_key = -F.round(similarity, _DECIMALS)
        return F.struct(
            sort_key, centroid["cluster_id"].alias("label"), similarity.alias("cosine")
        )

    def leave_one_out_similarity(centroid: Column) -> Column:
        dot = F.col("dots")[centroid["slot"]]
        return cosine_similarity(
            dot - sq_norm, euclidean_distance(centroid["square"], sq_norm, dot)
        )

    own_class = F.filter(
        centroid_metadata, lambda centroid: centroid["cluster_id"] == F.col("label")
    )
    other_classes = F.filter(
        centroid_metadata, lambda centroid: centroid["cluster_id"] != F.col("label")
    )
    scored_df = (
        centroids.dots(cells, ["file_path", "label"])
        .withColumn(
            "own_similarity",
            F.explode(F.transform(own_class, leave_one_out_similarity)),
        )
        .withColumn(
            "best",
            with_pushdown_barrier(
                F.array_min(F.transform(other_classes, score_candidate))
            ),
        )
    )
    is_mislabelled = F.round("best.cosine", _DECIMALS) > F.round(
        "own_similarity", _DECIMALS
    )
    return scored_df.filter(is_mislabelled).selectExpr(
        "file_path",
        "label",
        "own_similarity",
        "best.label AS best_label",
        "best.cosine AS best_similarity",
    )


def kmeans_from_classes(
    docs: DataFrame, passes: int = kmeans.DEFAULT_ITERATIONS
) -> DataFrame:
    """Run k-means from the class centroids and return ``(file_path, label, cluster_id, similarity)``."""
    cells = materialize(compute_row_tfidf(docs, "file_path", "label"), "weights")
    initial_centroids = SparseCentroids.of_groups(
        cells, "label", class_sizes(docs), for_same_cells=True
    )
    with SparseSpace.for_passes(
        docs.select("file_path", "label"), cells, "file_path"
    ) as space:
        assignments = kmeans.fit(space, initial_centroids, passes).assignments()
        return materialize(assignments.drop("distance"), "memberships")
