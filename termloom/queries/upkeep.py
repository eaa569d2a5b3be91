"""Queries for validating and loading input files and incrementally updating stored tables."""

from pyspark.sql import DataFrame, SparkSession

from termloom.jobs import loading, upkeep
from termloom.queries import catalog
from termloom.sources.corpus import read_changes
from termloom.workspace.scratch import new_scratch_path


def validate_line_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the malformed lines of the count, point and vector files, with rejection reasons."""
    input_paths = catalog.table_paths(
        tables_dir,
        "triple_lines",
        "point_lines",
        "vector_lines",
        "vocabulary_lines",
        "labelled_lines",
    )
    quarantine = loading.validate_line_inputs(
        spark, new_scratch_path(spark, "validated"), *input_paths
    )
    return quarantine.drop("raw_line")


def load_dense_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the non-zero entries of the dense vectors, each with its vocabulary term."""
    input_paths = catalog.table_paths(tables_dir, "vector_lines", "vocabulary_lines")
    return loading.load_dense_vectors(
        spark, *input_paths, new_scratch_path(spark, "dense-weights")
    )


def load_labelled_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the non-zero entries of the term:value vectors."""
    vectors_path = catalog.path(tables_dir, "labelled_lines")
    return loading.load_labelled_vectors(
        spark, vectors_path, new_scratch_path(spark, "labelled-weights")
    )


def merge_count_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the count files into the archived counts and report each (term, doc) pair's outcome."""
    store_path = new_scratch_path(spark, "counts-store")
    upkeep.store_counts(spark, catalog.path(tables_dir, "archive_counts"), store_path)
    return upkeep.merge_count_files(
        spark, catalog.path(tables_dir, "triple_lines"), store_path
    )


def upsert_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the change feed into the corpus in two batches: the backlog, then the last day."""
    news_path, changes_path = catalog.table_paths(
        tables_dir, "news_files", "news_changes"
    )
    store_path = new_scratch_path(spark, "corpus-store")
    (last_day,) = (
        read_changes(spark, changes_path)
        .selectExpr("string(date(max(logged_at)))")
        .first()
    )
    upkeep.store_corpus(spark, news_path, store_path)
    upkeep.upsert_corpus(spark, changes_path, store_path, before=last_day)
    return upkeep.upsert_corpus(spark, changes_path, store_path, since=last_day)


def refresh_term_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incrementally update term totals, document frequencies and IDF from the changed files."""
    news_path, changes_path = catalog.table_paths(
        tables_dir, "news_files", "news_changes"
    )
    store_path = new_scratch_path(spark, "statistics-store")
    upkeep.store_term_statistics(spark, news_path, store_path)
    return upkeep.refresh_term_statistics(spark, changes_path, store_path)
