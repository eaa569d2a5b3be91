"""Queries for term counting, low-frequency filtering and term ranking."""

from pyspark.sql import DataFrame, SparkSession

from termloom.jobs import frequency as jobs
from termloom.operators import counting, profiling, ranking, sketches
from termloom.operators.cleaning import tokenize_whitespace
from termloom.queries import catalog
from termloom.sources.counts import read_triples
from termloom.sources.parsing import filter_valid_lines
from termloom.workspace.scratch import new_scratch_path
from termloom.workspace.tables import create_local_df


def count_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the occurrences of each term in each document."""
    news_path = catalog.path(tables_dir, "news_files")
    return jobs.count_terms(spark, news_path, new_scratch_path(spark, "counts"))


def collection_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the term counts and length of each multilingual document."""
    return counting.count_terms_per_row(
        tokenize_whitespace(catalog.documents(spark, tables_dir)), "doc_id"
    )


def parsed_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the valid lines of the count files into term, doc and value columns."""
    return filter_valid_lines(
        read_triples(spark, catalog.path(tables_dir, "triple_lines"))
    )


def merged_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate the count files by (term, doc), truncating each value before summing."""
    return counting.merge_counts(
        counting.truncate_counts(parsed_triples(spark, tables_dir))
    )


def doc_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the tokens and distinct terms in each non-empty document."""
    return counting.doc_lengths(counting.term_counts(catalog.news(spark, tables_dir)))


def doc_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the documents that contain each term."""
    return counting.doc_frequency(counting.term_counts(catalog.news(spark, tables_dir)))


def corpus_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the documents, treating files with the same document key as one."""
    n_docs = counting.corpus_size(catalog.news(spark, tables_dir))
    return create_local_df(spark, [(n_docs,)], "n_docs bigint")


def filter_rare_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the (term, doc) pairs in the count files with a total count of at least three."""
    counts_path = catalog.path(tables_dir, "triple_lines")
    return jobs.filter_rare_pairs(
        spark, counts_path, new_scratch_path(spark, "filtered")
    )


def filter_rare_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the archived counts of terms that occur at least three times across all documents."""
    return counting.merge_counts(
        counting.filter_rare_terms(catalog.archive(spark, tables_dir))
    )


def rare_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report how much of the archive each low-frequency filter retains at thresholds 1 to 10."""
    return profiling.rare_threshold_sweep(
        counting.merge_counts(catalog.archive(spark, tables_dir))
    )


def term_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the total count of each term in the count files."""
    counts_path = catalog.path(tables_dir, "triple_lines")
    return jobs.term_totals(spark, counts_path, new_scratch_path(spark, "totals"))


def most_frequent_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ten most frequent terms in the multilingual collection."""
    return ranking.top_terms(_collection_term_totals(spark, tables_dir))


def term_rank_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank the multilingual vocabulary by frequency and compute cumulative token coverage."""
    return profiling.term_rank_coverage(_collection_term_totals(spark, tables_dir))


def corpus_top_stems(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ten most frequent stems, ignoring per-document counts below three."""
    input_paths = catalog.table_paths(tables_dir, "news_files", "stop_words")
    return jobs.corpus_top_stems(
        spark, *input_paths, new_scratch_path(spark, "top-stems")
    )


def class_top_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the five highest distinct mean values per class in the count files."""
    output_paths = new_scratch_path(spark, "class-means"), new_scratch_path(
        spark, "class-top"
    )
    return jobs.class_top_averages(
        spark, catalog.path(tables_dir, "triple_lines"), *output_paths
    )


def class_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the mean value per class and term over the lines of the count files."""
    return ranking.class_term_average(parsed_triples(spark, tables_dir)).drop("docs")


def top_class_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each class's top five count-file terms by mean value, without deduplicating ties."""
    return ranking.top_class_terms(class_means(spark, tables_dir))


def class_most_frequent_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the five most frequent terms per class in the archive."""
    return ranking.most_frequent_class_terms(catalog.archive(spark, tables_dir))


def class_term_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each term's mean count per class over the archived documents that contain it."""
    return ranking.class_term_average(
        counting.merge_counts(catalog.archive(spark, tables_dir)), "n"
    )


def class_distinctive_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ten most distinctive terms per class in the archive, by chi-square score."""
    return ranking.distinctive_terms(catalog.archive(spark, tables_dir))


def approx_vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the number of distinct terms per class and in the whole corpus."""
    news_path = catalog.path(tables_dir, "news_files")
    return jobs.estimate_vocabulary(
        spark, news_path, new_scratch_path(spark, "sketches")
    )


def approx_frequent_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the terms that account for at least 0.1% of all tokens, using bounded memory."""
    return sketches.approx_frequent_terms(
        tokenize_whitespace(catalog.news(spark, tables_dir))
    )


def _collection_term_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counting.token_totals(
        tokenize_whitespace(catalog.documents(spark, tables_dir))
    )
