"""Queries for keyword search, related terms and phrase detection."""

from pyspark.sql import DataFrame, SparkSession

from termloom.jobs import retrieval as jobs
from termloom.queries import catalog
from termloom.workspace.scratch import new_scratch_path

SEARCH_QUERIES = [
    "mutroul zoneerk",
    "Kefleelted PROUSKOTS, juprar",
    "the poskov and poskovs bromaled",
    "with Brélune",
    "the qqq",
]


def search_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index the corpus and return the top ten files for each query in ``SEARCH_QUERIES``."""
    index_path = new_scratch_path(spark, "search-index")
    jobs.index_corpus(
        spark, *catalog.table_paths(tables_dir, "news_files", "stop_words"), index_path
    )
    return jobs.search_corpus(spark, index_path, SEARCH_QUERIES)


def related_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top five related terms for each archived term, by document co-occurrence."""
    archive_path = catalog.path(tables_dir, "archive_counts")
    return jobs.related_terms(spark, archive_path, new_scratch_path(spark, "thesaurus"))


def corpus_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the stem bigrams that occur at least three times and have a lift of at least ten."""
    input_paths = catalog.table_paths(tables_dir, "news_files", "stop_words")
    return jobs.corpus_phrases(spark, *input_paths, new_scratch_path(spark, "phrases"))
