"""Queries for corpus cleaning, tokenization and data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from termloom.functions.keys import doc_class, is_text_file
from termloom.jobs import corpus as jobs
from termloom.operators import cleaning, profiling
from termloom.operators.counting import token_totals
from termloom.queries import catalog
from termloom.workspace.scratch import new_scratch_path


def clean_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Lowercase each .txt file, remove punctuation and stop words, and apply stemming."""
    return _run_clean_corpus(spark, tables, stem=True)


def clean_corpus_unstemmed(spark: SparkSession, tables: str) -> DataFrame:
    """Clean each .txt file without stemming, so that words stay readable."""
    return _run_clean_corpus(spark, tables, stem=False)


def document_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Return each file's document key, directory label, and the class parsed from the key."""
    docs_df = catalog.news(spark, tables)
    return docs_df.select(
        "file_path", "doc", "label", doc_class("doc").alias("key_class")
    )


def document_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Return the class of each archived document, parsed from its key."""
    docs_df = catalog.archive(spark, tables).select("doc").distinct()
    return docs_df.withColumn("label", doc_class("doc"))


def normalized_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each file's text, lowercased and with punctuation removed."""
    return cleaning.normalize_text(catalog.news(spark, tables)).select(
        "file_path", "body"
    )


def whitespace_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Return each file's raw whitespace-delimited tokens with their positions."""
    docs_df = cleaning.tokenize_whitespace(catalog.news(spark, tables))
    return cleaning.explode_tokens(docs_df, "file_path")


def boundary_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Return each file's words and punctuation sequences with their positions."""
    docs_df = cleaning.tokenize_boundaries(catalog.news(spark, tables))
    return cleaning.explode_tokens(docs_df, "file_path")


def content_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Return each file's normalized tokens as an ordered array, excluding stop words."""
    docs_df = cleaning.tokenize_normalized(catalog.news(spark, tables)).select(
        "file_path", "tokens"
    )
    return cleaning.remove_stopwords(docs_df, catalog.stop_list(spark, tables))


def stemmed_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Return each file's stemmed tokens with their positions, including stop words."""
    docs_df = cleaning.stem_terms(
        cleaning.tokenize_normalized(catalog.news(spark, tables))
    )
    return cleaning.explode_tokens(docs_df, "file_path")


def token_positions(spark: SparkSession, tables: str) -> DataFrame:
    """Return each file's normalized tokens at their original positions, excluding stop words."""
    docs_df = cleaning.tokenize_normalized(catalog.news(spark, tables))
    tokens_df = cleaning.explode_tokens(docs_df, "file_path")
    return catalog.stop_list(spark, tables).filter_rows(tokens_df, "file_path")


def stem_dictionary(spark: SparkSession, tables: str) -> DataFrame:
    """Map each word to its stem, flagging each stem's most frequent word for use in reports."""
    docs_df = cleaning.tokenize_normalized(catalog.news(spark, tables))
    return cleaning.stem_dictionary(token_totals(docs_df))


def audit_document_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Find files whose paths would cause key collisions, break a file format or bypass cleaning."""
    return profiling.audit_document_keys(catalog.news(spark, tables))


def corpus_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Return file, length, vocabulary and term-document pair statistics per class and overall."""
    return profiling.corpus_profile(
        cleaning.tokenize_whitespace(catalog.news(spark, tables))
    )


def cleaning_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """Count the tokens, terms and non-empty .txt files remaining after each cleaning stage."""
    text_files_df = catalog.news(spark, tables).filter(is_text_file("file_path"))
    return profiling.cleaning_funnel(text_files_df, catalog.stop_list(spark, tables))


def stop_list_review(spark: SparkSession, tables: str) -> DataFrame:
    """Report stop word match counts, unused stop words, and common terms missing from the list."""
    docs_df = cleaning.tokenize_normalized(catalog.news(spark, tables))
    return profiling.stop_list_review(docs_df, catalog.stop_words(spark, tables))


def _run_clean_corpus(spark: SparkSession, tables: str, stem: bool) -> DataFrame:
    news_path, stop_words_path = catalog.table_paths(tables, "news_files", "stop_words")
    return jobs.clean_corpus(
        spark, [news_path], stop_words_path, new_scratch_path(spark, "cleaned"), stem
    )
