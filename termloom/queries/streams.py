"""Queries that run each streaming job over a whole table and return its final output."""

from pyspark.sql import DataFrame, SparkSession

from termloom.queries import catalog
from termloom.streaming import arrivals, clusters, terms
from termloom.workspace.scratch import new_scratch_path


def stream_clean_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean each incoming .txt file exactly once."""
    input_paths = catalog.table_paths(tables_dir, "news_changes", "stop_words")
    return arrivals.clean_arrivals(spark, *input_paths, _create_work_dir(spark))


def stream_tfidf_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute TF-IDF weights for incoming files using the corpus's static document frequencies."""
    input_paths = catalog.table_paths(tables_dir, "news_changes", "news_files")
    return arrivals.score_arrivals(spark, *input_paths, _create_work_dir(spark))


def stream_route_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each incoming file to the class with the most similar centroid."""
    input_paths = catalog.table_paths(tables_dir, "news_changes", "news_files")
    return arrivals.route_arrivals(spark, *input_paths, _create_work_dir(spark))


def stream_term_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the running total of each term in the count files and rank the top ten."""
    return terms.running_term_totals(
        spark, catalog.path(tables_dir, "triple_lines"), _create_work_dir(spark)
    )


def stream_daily_class_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the five most frequent terms per class and event-time day."""
    input_paths = catalog.table_paths(tables_dir, "news_changes", "stop_words")
    return terms.daily_class_terms(spark, *input_paths, _create_work_dir(spark))


def stream_live_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count terms per class over the current version of each file in the change feed."""
    return terms.live_class_counts(
        spark, catalog.path(tables_dir, "news_changes"), _create_work_dir(spark)
    )


def stream_new_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the out-of-vocabulary terms that occur at least three times across incoming files."""
    input_paths = catalog.table_paths(tables_dir, "news_changes", "news_files")
    return terms.new_terms(spark, *input_paths, _create_work_dir(spark))


def stream_centre_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure each centre's distance to the mean of its points and flag when a refit is needed."""
    input_paths = catalog.table_paths(tables_dir, "point_lines", "centre_lines")
    return clusters.track_centre_drift(spark, *input_paths, _create_work_dir(spark))


def stream_online_kmeans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run online k-means over all dense vectors and return the centroid weights by term."""
    input_paths = catalog.table_paths(
        tables_dir, "vector_lines", "vocabulary_lines", "centroid_lines"
    )
    return clusters.online_kmeans(spark, *input_paths, _create_work_dir(spark))


def _create_work_dir(spark: SparkSession) -> str:
    return new_scratch_path(spark, "stream")
