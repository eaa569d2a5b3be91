"""Loaders for the standard tables and for derived inputs shared by several queries."""

from pyspark.sql import DataFrame, SparkSession

from termloom.clustering import kmeans
from termloom.clustering.dense import vector_space
from termloom.operators.cleaning import StopList
from termloom.sources.corpus import read_corpus
from termloom.sources.counts import read_partial_counts
from termloom.sources.lines import read_stopwords, read_vocabulary
from termloom.sources.vectors import read_dense_vectors, read_run_inputs
from termloom.workspace import files
from termloom.workspace.tables import read_table, spread


def path(tables: str, table_name: str) -> str:
    """Return the Parquet path of a table."""
    return files.join(tables, f"{table_name}.parquet")


def table_paths(tables: str, *table_names: str) -> list[str]:
    """Return the Parquet paths of the given tables."""
    return [path(tables, table_name) for table_name in table_names]


def news(spark: SparkSession, tables: str) -> DataFrame:
    """Load the news corpus, one row per file."""
    return read_corpus(spark, path(tables, "news_files"))


def stop_words(spark: SparkSession, tables: str) -> DataFrame:
    """Load the stop words table."""
    return read_stopwords(spark, path(tables, "stop_words"))


def stop_list(spark: SparkSession, tables: str) -> StopList:
    """Load the stop words as a ``StopList`` filter."""
    return StopList(stop_words(spark, tables))


def archive(spark: SparkSession, tables: str) -> DataFrame:
    """Load the valid partial counts from the archive."""
    return read_partial_counts(spark, path(tables, "archive_counts"))


def documents(spark: SparkSession, tables: str) -> DataFrame:
    """Load the multilingual collection with columns ``doc_id`` and ``body``."""
    table_path = path(tables, "documents")
    docs_df = spread(
        read_table(spark, table_path, "doc_id bigint, text string"),
        table_path,
        "doc_id",
    )
    return docs_df.withColumnRenamed("text", "body")


def load_dense_vectors(spark: SparkSession, tables: str) -> tuple[list[str], DataFrame]:
    """Load the vocabulary and the valid dense vectors."""
    vocabulary = read_vocabulary(spark, path(tables, "vocabulary_lines"))
    return vocabulary, read_dense_vectors(
        spark, path(tables, "vector_lines"), len(vocabulary)
    )


def run_kmeans_from_saved_centroids(
    spark: SparkSession, tables: str
) -> tuple[list[str], kmeans.KMeansRun]:
    """Run five k-means iterations from the saved centroids and return the vocabulary and run."""
    input_paths = table_paths(
        tables, "vector_lines", "vocabulary_lines", "centroid_lines"
    )
    vocabulary, vectors_df, saved_centroids = read_run_inputs(spark, *input_paths)
    space, (initial_centroids,) = vector_space(
        vectors_df, "line_id", len(vocabulary), saved_centroids
    )
    return vocabulary, kmeans.fit(space, initial_centroids)
