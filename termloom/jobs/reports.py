"""Profiling and evaluation reports for tuning a run's parameters and assessing its results."""

from pyspark.sql import DataFrame, SparkSession

from termloom.clustering import classes, grouped, reports
from termloom.clustering import points as point_kmeans
from termloom.clustering.dense import vector_space
from termloom.clustering.kmeans import DEFAULT_ITERATIONS
from termloom.functions.keys import doc_class, is_text_file
from termloom.operators import cleaning, counting, profiling, ranking, weighting
from termloom.operators.cleaning import (
    StopList,
    tokenize_normalized,
    tokenize_whitespace,
)
from termloom.sources.corpus import read_corpus
from termloom.sources.counts import read_triples
from termloom.sources.lines import read_stopwords, vocabulary_size
from termloom.sources.sinks import save_tables, materialize_valid_lines
from termloom.sources.vectors import (
    read_centres,
    read_dense_vectors,
    read_points,
    read_run_inputs,
)
from termloom.workspace import files


def profile_corpus(
    spark: SparkSession, corpus: str, stop_words: str, out: str
) -> DataFrame:
    """Profile a corpus and report how cleaning would affect it.

    Writes the tables ``profile``, ``funnel``, ``stop_list`` and ``stems``, and returns the first.
    """
    files.register_outputs(spark, [corpus, stop_words], [out])
    docs = read_corpus(spark, corpus)
    stop_words_df = read_stopwords(spark, stop_words)
    normalized_df = tokenize_normalized(docs)
    return save_tables(
        out,
        profile=profiling.corpus_profile(tokenize_whitespace(docs)),
        funnel=profiling.cleaning_funnel(
            docs.filter(is_text_file("file_path")), StopList(stop_words_df)
        ),
        stop_list=profiling.stop_list_review(normalized_df, stop_words_df),
        stems=cleaning.stem_dictionary(counting.token_totals(normalized_df)),
    )


def profile_counts(spark: SparkSession, counts: str, out: str) -> DataFrame:
    """Profile count files: retention at each threshold and the distinctive terms of each class.

    Writes the tables ``thresholds``, ``coverage`` and ``distinctive``, and returns the first.
    """
    files.register_outputs(spark, [counts], [out])
    valid_df = counting.filter_valid_counts(
        counting.truncate_counts(
            materialize_valid_lines(read_triples(spark, counts), out)
        )
    )
    return save_tables(
        out,
        thresholds=profiling.rare_threshold_sweep(counting.merge_counts(valid_df)),
        coverage=profiling.term_rank_coverage(counting.term_totals(valid_df)),
        distinctive=ranking.distinctive_terms(valid_df),
    )


def document_keywords(
    spark: SparkSession,
    corpus: str,
    stop_words: str,
    out: str,
    k: int = ranking.KEYWORDS,
) -> DataFrame:
    """Write each file's top k words by TF-IDF to the ``keywords`` table."""
    files.register_outputs(spark, [corpus, stop_words], [out])
    docs = tokenize_normalized(read_corpus(spark, corpus))
    docs = cleaning.remove_stopwords(docs, StopList(read_stopwords(spark, stop_words)))
    weights_df = weighting.compute_row_tfidf(docs, "file_path")
    return save_tables(out, keywords=ranking.top_keywords(weights_df, k))


def compare_classes(spark: SparkSession, corpus: str, out: str) -> DataFrame:
    """Compute the similarity between classes and list the files that are likely mislabelled.

    Writes the tables ``similarity`` and ``misfiled``, and returns the first.
    """
    files.register_outputs(spark, [corpus], [out])
    docs = tokenize_normalized(read_corpus(spark, corpus))
    return save_tables(
        out,
        similarity=classes.class_similarity(docs),
        misfiled=classes.misfiled_documents(docs),
    )


def refine_classes(
    spark: SparkSession, corpus: str, out: str, passes: int = DEFAULT_ITERATIONS
) -> DataFrame:
    """Run k-means from the class centroids and write each file's cluster to ``memberships``."""
    files.register_outputs(spark, [corpus], [out])
    docs = tokenize_normalized(read_corpus(spark, corpus))
    return save_tables(out, memberships=classes.kmeans_from_classes(docs, passes))


def split_classes(
    spark: SparkSession,
    vectors: str,
    vocabulary: str,
    out: str,
    k: int = grouped.DEFAULT_NUM_SUBTOPICS,
    passes: int = DEFAULT_ITERATIONS,
) -> DataFrame:
    """Cluster each class's dense vectors into k subtopics and write the ``memberships`` table."""
    files.register_outputs(spark, [vectors, vocabulary], [out])
    vocab_size = vocabulary_size(spark, vocabulary)
    vectors_df = read_dense_vectors(spark, vectors, vocab_size, out).withColumn(
        "label", doc_class("doc")
    )
    memberships = grouped.kmeans_within_groups(
        vectors_df, "label", "line_id", vocab_size, k, passes
    )
    return save_tables(out, memberships=memberships)


def assess_centroids(
    spark: SparkSession, vectors: str, vocabulary: str, centroids: str, out: str
) -> DataFrame:
    """Report the class distribution and most representative documents for each saved centroid.

    Writes the tables ``classes`` and ``exemplars``, and returns the first.
    """
    files.register_outputs(spark, [vectors, vocabulary, centroids], [out])
    terms, vectors_df, centroids_df = read_run_inputs(
        spark, vectors, vocabulary, centroids, out
    )
    space, (saved_centroids,) = vector_space(
        vectors_df, "line_id", len(terms), centroids_df
    )
    assignments = space.assign(saved_centroids)
    return save_tables(
        out,
        classes=reports.build_contingency_table(assignments),
        exemplars=reports.cluster_exemplars(assignments, centroids_df),
    )


def assess_centres(
    spark: SparkSession, points: str, centres: str, out: str
) -> DataFrame:
    """Compute silhouette scores for saved centres and list the points far from their centre.

    Writes the tables ``silhouette`` and ``outliers``, and returns the first.
    """
    files.register_outputs(spark, [points, centres], [out])
    saved_centres = read_centres(spark, centres)
    points_df = read_points(spark, points, out)
    return save_tables(
        out,
        silhouette=point_kmeans.point_silhouette(points_df, saved_centres),
        outliers=point_kmeans.find_point_outliers(points_df, saved_centres),
    )


def sweep_centres(
    spark: SparkSession, points: str, centres: str, out: str
) -> DataFrame:
    """Run k-means from the first k saved centres for each k >= 2, and write the ``costs`` table."""
    files.register_outputs(spark, [points, centres], [out])
    initial_centres = read_centres(spark, centres)
    return save_tables(
        out,
        costs=point_kmeans.k_sweep(read_points(spark, points, out), initial_centres),
    )
