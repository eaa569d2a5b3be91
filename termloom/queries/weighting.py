"""Queries for TF-IDF weights and the vectors, keywords and class centroids derived from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.clustering import classes
from termloom.jobs import weighting as jobs
from termloom.operators import counting, ranking, sketches, weighting
from termloom.operators.cleaning import (
    remove_stopwords,
    tokenize_boundaries,
    tokenize_normalized,
    tokenize_whitespace,
)
from termloom.queries import catalog
from termloom.workspace.scratch import new_scratch_path


def relative_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the relative frequency of each term in each document."""
    counts = counting.term_counts(catalog.news(spark, tables_dir))
    return weighting.tf_relative(counts).select("term", "doc", "tf")


def log_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute log-scaled term frequencies per file, tokenizing on word boundaries."""
    counts = counting.count_terms_per_row(
        tokenize_boundaries(catalog.news(spark, tables_dir)), "file_path"
    )
    return weighting.tf_log(counts).select("term", "file_path", "tf")


def tfidf_relative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the relative TF and TF-IDF weight of each term in each document."""
    output_paths = new_scratch_path(spark, "tf"), new_scratch_path(spark, "weights")
    return jobs.tfidf_relative(
        spark, catalog.path(tables_dir, "news_files"), *output_paths
    )


def tfidf_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute log-scaled TF and TF-IDF weights per file, tokenizing on word boundaries."""
    return jobs.tfidf_log(
        spark, catalog.path(tables_dir, "news_files"), new_scratch_path(spark, "tfidf")
    )


def corpus_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each corpus term's document frequency and IDF, counting distinct document keys."""
    news = catalog.news(spark, tables_dir)
    return weighting.idf(counting.term_counts(news), counting.corpus_size(news))


def collection_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the relative TF-IDF weight of each term in each multilingual document."""
    return weighting.compute_row_tfidf(
        tokenize_whitespace(catalog.documents(spark, tables_dir)), "doc_id"
    )


def idf_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the document frequency and IDF of each term in the multilingual collection."""
    docs = tokenize_whitespace(catalog.documents(spark, tables_dir))
    n_docs = docs.count()
    idf_df = weighting.idf(weighting.explode_distinct_terms(docs), n_docs)
    return idf_df.select(
        "term", "df", F.lit(n_docs).cast("bigint").alias("n_docs"), "idf"
    )


def approx_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate document frequency and IDF directly from the archive's partial counts."""
    return sketches.approx_idf(catalog.archive(spark, tables_dir))


def tfidf_from_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute TF-IDF from the archived counts, excluding terms that are rare across the archive."""
    return weighting.tfidf_without_rare_terms(
        counting.merge_counts(catalog.archive(spark, tables_dir))
    )


def approx_weight_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate TF-IDF weight percentiles per class, for use in choosing a threshold."""
    docs = tokenize_whitespace(catalog.news(spark, tables_dir))
    return sketches.approx_weight_quantiles(
        weighting.compute_row_tfidf(docs, "file_path", "label")
    )


def document_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top five terms per file by TF-IDF, excluding stop words."""
    docs = remove_stopwords(
        _load_normalized_tokens(spark, tables_dir), catalog.stop_list(spark, tables_dir)
    )
    return ranking.top_keywords(weighting.compute_row_tfidf(docs, "file_path"))


def top_class_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the five highest distinct mean TF-IDF weights per class in the archive."""
    means = ranking.class_term_average(tfidf_from_counts(spark, tables_dir), "weight")
    return ranking.top_class_scores(means)


def corpus_class_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top five stems per class by mean TF-IDF, computed from the raw files."""
    input_paths = catalog.table_paths(tables_dir, "news_files", "stop_words")
    return jobs.corpus_class_keywords(
        spark, *input_paths, new_scratch_path(spark, "class-keywords")
    )


def build_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the distinct corpus terms, indexed from 0 in code point order."""
    news_path = catalog.path(tables_dir, "news_files")
    return jobs.build_vocabulary(
        spark, news_path, new_scratch_path(spark, "vocabulary")
    )


def doc_term_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build one sparse TF-IDF vector per document over the full vocabulary."""
    news_path = catalog.path(tables_dir, "news_files")
    return jobs.doc_term_matrix(spark, news_path, new_scratch_path(spark, "matrix"))


def export_dense_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export one dense TF-IDF vector per document over the top 200 terms by document frequency."""
    input_paths = catalog.table_paths(tables_dir, "news_files", "stop_words")
    return jobs.export_dense_matrix(
        spark, *input_paths, new_scratch_path(spark, "dense-matrix")
    )


def class_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the mean TF-IDF vector of each class over the full vocabulary."""
    return classes.class_centroids(_load_normalized_tokens(spark, tables_dir))


def centroid_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ten highest-weighted terms in each class centroid."""
    return ranking.top_cluster_terms(
        class_centroids(spark, tables_dir), group=["label"]
    )


def class_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the pairwise similarity of the class centroids."""
    return classes.class_similarity(_load_normalized_tokens(spark, tables_dir))


def misfiled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the files that are more similar to another class than to the rest of their own."""
    return classes.misfiled_documents(_load_normalized_tokens(spark, tables_dir))


def _load_normalized_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tokenize_normalized(catalog.news(spark, tables_dir))
