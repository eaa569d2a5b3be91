"""Cosine k-means on document vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.clustering import classes, grouped, kmeans, reports, seeding
from termloom.clustering.dense import vector_space
from termloom.functions.keys import doc_class
from termloom.jobs import documents as jobs
from termloom.operators.cleaning import tokenize_normalized
from termloom.operators.vectors import (
    to_dense_vectors,
    label_dimensions,
    filter_valid_vectors,
    vector_centroids,
)
from termloom.queries import catalog
from termloom.sources.vectors import read_labelled_vectors
from termloom.workspace.scratch import materialize, new_scratch_path

EMBEDDING_DIM = 64
EMBEDDING_CLUSTERS = 10

_VECTOR_TABLES = ("vector_lines", "vocabulary_lines")
_VECTOR_AND_CENTROID_TABLES = (*_VECTOR_TABLES, "centroid_lines")


def parsed_dense_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Return the well-formed, non-zero dense vectors."""
    _, vectors_df = catalog.load_dense_vectors(spark, tables)
    return vectors_df


def parsed_labelled_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Return the well-formed, non-zero term:value vectors."""
    return read_labelled_vectors(spark, catalog.path(tables, "labelled_lines"))


def dense_class_centroids(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the centroid of each class's dense vectors, one row per class and term."""
    vocabulary, vectors_df = catalog.load_dense_vectors(spark, tables)
    centroids_df = vector_centroids(
        vectors_df.withColumn("label", doc_class("doc")), "label"
    )
    return label_dimensions(centroids_df, vocabulary).select(
        "label", "idx", "term", "weight", "members"
    )


def assign_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each dense vector to the most similar saved centroid."""
    input_paths = catalog.table_paths(tables, *_VECTOR_AND_CENTROID_TABLES)
    return jobs.assign_documents(spark, *input_paths, _work_dir(spark))


def assign_least_similar(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each dense vector to the least similar saved centroid."""
    input_paths = catalog.table_paths(tables, *_VECTOR_AND_CENTROID_TABLES)
    return jobs.assign_documents(
        spark, *input_paths, _work_dir(spark), least_similar=True
    )


def clustering_loss(spark: SparkSession, tables: str) -> DataFrame:
    """Sum the distances from the dense vectors to their most similar saved centroids."""
    return reports.clustering_loss(assign_documents(spark, tables))


def sample_start_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Randomly sample five document vectors to use as initial centroids."""
    return jobs.sample_start_vectors(
        spark, *catalog.table_paths(tables, *_VECTOR_TABLES), _work_dir(spark)
    )


def kmeans_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster the dense vectors for five iterations, initialized from five random documents."""
    return jobs.kmeans_documents(
        spark, *catalog.table_paths(tables, *_VECTOR_TABLES), _work_dir(spark)
    )


def kmeans_documents_from_file(spark: SparkSession, tables: str) -> DataFrame:
    """Return centroid term weights after five iterations from the saved centroids."""
    input_paths = catalog.table_paths(tables, *_VECTOR_AND_CENTROID_TABLES)
    return jobs.kmeans_documents_from_file(spark, *input_paths, _work_dir(spark))


def kmeans_documents_until_stable(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster the dense vectors until the loss converges and return the assignments."""
    input_paths = catalog.table_paths(tables, *_VECTOR_AND_CENTROID_TABLES)
    return jobs.kmeans_documents_until_stable(spark, *input_paths, _work_dir(spark))


def kmeans_documents_best_start(spark: SparkSession, tables: str) -> DataFrame:
    """Return the losses of four randomly initialized runs and flag the best run."""
    return jobs.kmeans_documents_best_start(
        spark, *catalog.table_paths(tables, *_VECTOR_TABLES), _work_dir(spark)
    )


def approx_kmeans_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each dense vector to a cluster using centroids fitted on samples."""
    input_paths = catalog.table_paths(tables, *_VECTOR_AND_CENTROID_TABLES)
    assignments_df = jobs.kmeans_documents_on_samples(
        spark, *input_paths, _work_dir(spark)
    )
    return assignments_df.select("line_id", "doc", "cluster_id")


def kmeans_labelled(spark: SparkSession, tables: str) -> DataFrame:
    """Return the term:value vector centroids after one iteration from three random documents."""
    return jobs.kmeans_labelled(
        spark, catalog.path(tables, "labelled_lines"), _work_dir(spark)
    )


def kmeans_labelled_least_similar(spark: SparkSession, tables: str) -> DataFrame:
    """Return the centroids after assigning each term:value vector to the least similar one."""
    vectors_path = catalog.path(tables, "labelled_lines")
    return jobs.kmeans_labelled(
        spark, vectors_path, _work_dir(spark), least_similar=True
    )


def cluster_assignments(spark: SparkSession, tables: str) -> DataFrame:
    """Return each dense vector's cluster in the fifth iteration from the saved centroids."""
    _, run = catalog.run_kmeans_from_saved_centroids(spark, tables)
    return run.assignments().drop("weights")


def cluster_loss_history(spark: SparkSession, tables: str) -> DataFrame:
    """Return the loss for each of five iterations from the saved centroids."""
    _, run = catalog.run_kmeans_from_saved_centroids(spark, tables)
    return jobs.write_loss_report(run, _work_dir(spark))


def cluster_term_history(spark: SparkSession, tables: str) -> DataFrame:
    """Return each cluster's top ten terms for each of five iterations from the saved centroids."""
    vocabulary, run = catalog.run_kmeans_from_saved_centroids(spark, tables)
    return jobs.write_term_report(
        label_dimensions(run.centroid_history(), vocabulary), _work_dir(spark)
    )


def cluster_class_table(spark: SparkSession, tables: str) -> DataFrame:
    """Build a contingency table of clusters against known classes to show cluster purity."""
    _, run = catalog.run_kmeans_from_saved_centroids(spark, tables)
    return reports.build_contingency_table(run.assignments())


def cluster_exemplars(spark: SparkSession, tables: str) -> DataFrame:
    """Return the five documents in each cluster that are most similar to its centroid."""
    vocabulary, run = catalog.run_kmeans_from_saved_centroids(spark, tables)
    final_centroids_df = to_dense_vectors(
        run.space.cells(run.centroids), ["cluster_id"], len(vocabulary)
    )
    return reports.cluster_exemplars(run.assignments(), final_centroids_df)


def kmeans_within_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each dense vector to a subtopic by running k-means separately within each class."""
    vocabulary, vectors_df = catalog.load_dense_vectors(spark, tables)
    labelled_df = vectors_df.withColumn("label", doc_class("doc"))
    return grouped.kmeans_within_groups(
        labelled_df, "label", "line_id", len(vocabulary)
    )


def kmeans_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster the embeddings for five iterations, initialized from the ten with the lowest IDs."""
    embeddings_df = spark.read.parquet(catalog.path(tables, "embeddings"))
    vectors_df = embeddings_df.select(
        "vec_id", F.col("embedding").cast("array<double>").alias("weights")
    )
    vectors_df = materialize(
        filter_valid_vectors(vectors_df, EMBEDDING_DIM), "embeddings"
    )
    seed_vectors = seeding.seed_from_lowest_keys(
        vectors_df, "vec_id", EMBEDDING_CLUSTERS
    )
    space, (initial_centroids,) = vector_space(
        vectors_df, "vec_id", EMBEDDING_DIM, seed_vectors
    )
    return (
        kmeans.fit(space, initial_centroids)
        .assignments()
        .select("vec_id", "cluster_id", "similarity")
    )


def corpus_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster the .txt files from raw text, using the full stemmed vocabulary."""
    input_paths = catalog.table_paths(tables, "news_files", "stop_words")
    return jobs.corpus_clusters(spark, *input_paths, _work_dir(spark))


def kmeans_from_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Return each file's cluster when k-means is initialized from the class centroids."""
    return classes.kmeans_from_classes(tokenize_normalized(catalog.news(spark, tables)))


def _work_dir(spark: SparkSession) -> str:
    return new_scratch_path(spark, "clusters")
