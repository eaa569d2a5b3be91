"""Streaming jobs that clean, score and classify the files put in a change feed."""

from pyspark.sql import DataFrame, SparkSession

from termloom.clustering.sparse import SparseCentroids, SparseSpace
from termloom.functions.keys import to_folder_name, is_text_file
from termloom.operators.cleaning import (
    StopList,
    clean_corpus,
    tokenize_normalized,
    tokenize_whitespace,
)
from termloom.operators.counting import class_sizes
from termloom.operators.weighting import compute_row_tfidf, save_row_idf
from termloom.plans.lookup import Lookup
from termloom.sources.corpus import read_corpus
from termloom.sources.lines import read_stopwords
from termloom.sources.store import TableStore
from termloom.streaming import runner
from termloom.workspace import files
from termloom.workspace.progress import StageCheckpoint

_CLEANED_SCHEMA = "change_id bigint, file_path string, clean_text string"
_WEIGHTS_SCHEMA = "change_id bigint, term string, weight double"
_ROUTES_SCHEMA = "change_id bigint, routed_label string, similarity double"


def clean_arrivals(
    spark: SparkSession, feed: str, stop_words: str, work: str, follow: bool = False
) -> DataFrame:
    """Clean each incoming .txt file and append it, exactly once, to the ``cleaned`` table."""
    files.register_outputs(spark, [feed, stop_words], [work])
    stop_list = StopList(read_stopwords(spark, stop_words))
    table_path = files.join(work, "cleaned")

    def clean_batch(batch_df: DataFrame, batch_id: int, _: TableStore) -> None:
        text_df = batch_df.filter(is_text_file("file_path")).select(
            "change_id", "file_path", "body"
        )
        runner.append_batch(
            clean_corpus(text_df, stop_list, key="change_id"), table_path, batch_id
        )

    runner.run(
        spark, follow, runner.build_deduplicating_writer(spark, feed, work, clean_batch)
    )
    return runner.read_batches(spark, table_path, _CLEANED_SCHEMA)


def score_arrivals(
    spark: SparkSession, feed: str, corpus: str, work: str, follow: bool = False
) -> DataFrame:
    """Score incoming files by TF-IDF against a corpus and append them to the ``weights`` table.

    The corpus's ``idf`` table is saved on the first run and never updated. Out-of-vocabulary
    terms produce no rows but still count toward document length.
    """
    files.register_outputs(spark, [feed, corpus], [work])
    idf_path = files.join(work, "idf")
    table_path = files.join(work, "weights")

    def fit_idf() -> None:
        save_row_idf(tokenize_whitespace(read_corpus(spark, corpus)), idf_path)

    StageCheckpoint(spark, work, inputs=[]).once("idf", fit_idf)
    idf_table = Lookup.load(spark, idf_path, "term")

    def score_batch(batch_df: DataFrame, batch_id: int, _: TableStore) -> None:
        tfidf_df = compute_row_tfidf(
            tokenize_whitespace(batch_df), "change_id", idf_table=idf_table
        )
        runner.append_batch(tfidf_df, table_path, batch_id)

    runner.run(
        spark, follow, runner.build_deduplicating_writer(spark, feed, work, score_batch)
    )
    return runner.read_batches(spark, table_path, _WEIGHTS_SCHEMA)


def route_arrivals(
    spark: SparkSession, feed: str, corpus: str, work: str, follow: bool = False
) -> DataFrame:
    """Classify each incoming file by its most similar class centroid and append it to ``routed``.

    The corpus's ``idf`` and class ``centroids`` are saved on the first run and never updated.
    Files with no weighted terms are left unclassified.
    """
    files.register_outputs(spark, [feed, corpus], [work])
    idf_path = files.join(work, "idf")
    centroids_path = files.join(work, "centroids")
    table_path = files.join(work, "routed")

    def fit_model() -> dict:
        docs_df = tokenize_normalized(read_corpus(spark, corpus))
        tfidf_df = compute_row_tfidf(
            docs_df, "file_path", "label", idf_table=save_row_idf(docs_df, idf_path)
        )
        options = {"folder": centroids_path, "for_same_cells": True}
        return SparseCentroids.of_groups(
            tfidf_df, "label", class_sizes(docs_df), **options
        ).summary()

    summary = StageCheckpoint(spark, work, inputs=[]).once("model", fit_model)
    centroids = SparseCentroids.load(spark, centroids_path, summary)
    idf_table = Lookup.load(spark, idf_path, "term")

    def route_batch(batch_df: DataFrame, batch_id: int, _: TableStore) -> None:
        tfidf_df = compute_row_tfidf(
            tokenize_normalized(batch_df), "change_id", idf_table=idf_table
        )
        routed_df = SparseSpace(batch_df, tfidf_df, "change_id").assign(centroids)
        routed_df = routed_df.selectExpr(
            "change_id", "file_path", "body", "similarity", "cluster_id AS routed_label"
        )
        output_df = routed_df.withColumn(
            "class", to_folder_name(routed_df.routed_label)
        )
        # Rebalance so each batch writes few files per class; AQE splits skewed classes.
        runner.append_batch(
            output_df.hint("rebalance", "class"),
            table_path,
            batch_id,
            divide_by="class",
        )

    runner.run(
        spark, follow, runner.build_deduplicating_writer(spark, feed, work, route_batch)
    )
    return runner.read_batches(spark, table_path, _ROUTES_SCHEMA).drop("class")
