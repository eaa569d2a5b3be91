"""Queries for classification, latent semantic analysis, topic modelling and document similarity."""

from pyspark.sql import DataFrame, SparkSession

from termloom.jobs import learning as jobs
from termloom.queries import catalog
from termloom.workspace.scratch import new_scratch_path


def classify_naive_bayes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each incoming file with a naive Bayes model trained on the corpus term counts."""
    input_paths = catalog.table_paths(tables_dir, "news_files", "news_changes")
    return jobs.classify_naive_bayes(
        spark, *input_paths, new_scratch_path(spark, "naive-bayes")
    )


def classify_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each incoming file's class and its probability with a tuned TF-IDF classifier."""
    input_paths = catalog.table_paths(tables_dir, "news_files", "news_changes")
    return jobs.classify_tfidf(
        spark, *input_paths, new_scratch_path(spark, "classifier")
    )


def latent_semantic_axes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top ten latent semantic components of the dense vectors."""
    input_paths = catalog.table_paths(tables_dir, "vector_lines", "vocabulary_lines")
    return jobs.latent_semantic_axes(
        spark, *input_paths, new_scratch_path(spark, "axes")
    )


def cluster_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster the dense vectors into a topic tree of depth three, with each node's top terms."""
    input_paths = catalog.table_paths(tables_dir, "vector_lines", "vocabulary_lines")
    return jobs.cluster_hierarchy(
        spark, *input_paths, new_scratch_path(spark, "topic-tree")
    )


def approx_related_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the five approximate nearest neighbours of each dense document vector."""
    input_paths = catalog.table_paths(tables_dir, "vector_lines", "vocabulary_lines")
    return jobs.related_documents(
        spark, *input_paths, new_scratch_path(spark, "related")
    )


def topic_mixtures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each cleaned file's distribution over eight topics, with each topic's top stems."""
    input_paths = catalog.table_paths(tables_dir, "news_files", "stop_words")
    return jobs.topic_mixtures(spark, *input_paths, new_scratch_path(spark, "topics"))
