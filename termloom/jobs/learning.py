"""Jobs for classification, latent semantic analysis, topic modelling and hierarchical clustering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.clustering import axes, hierarchy, neighbours, topics
from termloom.clustering.seeding import DEFAULT_SEED
from termloom.functions.keys import folder_label
from termloom.jobs.corpus import run_cleaning_stage
from termloom.operators import classifiers
from termloom.operators.changes import arrivals
from termloom.operators.cleaning import tokenize_normalized, tokenize_whitespace
from termloom.sources import layouts
from termloom.sources.corpus import read_changes, read_corpus
from termloom.sources.lines import read_vocabulary, vocabulary_size
from termloom.sources.sinks import write_lines
from termloom.sources.vectors import read_dense_vectors
from termloom.workspace import files
from termloom.workspace.progress import StageCheckpoint
from termloom.workspace.tables import save_table


def classify_naive_bayes(
    spark: SparkSession, corpus: str, feed: str, out: str
) -> DataFrame:
    """Train naive Bayes on term counts and classify each file upserted by a change feed.

    Writes the ``model``, then uses the saved model to write the ``predictions`` table.
    """
    files.register_outputs(spark, [corpus, feed], [out])
    model_path = files.join(out, "model")
    classifiers.train_on_counts(
        tokenize_normalized(read_corpus(spark, corpus)), model_path
    )
    predictions = classifiers.predict_from_counts(
        _read_incoming_documents(spark, feed), "change_id", model_path
    )
    return save_table(predictions, files.join(out, "predictions"))


def classify_tfidf(spark: SparkSession, corpus: str, feed: str, out: str) -> DataFrame:
    """Train and tune a TF-IDF classifier, and predict a class and confidence per upserted file.

    Writes the ``model``, the ``predictions`` table, and ``confusion``, a confusion matrix of file
    counts by folder label and predicted label.
    """
    files.register_outputs(spark, [corpus, feed], [out])
    model_path = files.join(out, "model")
    classifiers.train_on_tfidf(
        tokenize_normalized(read_corpus(spark, corpus)), "file_path", model_path
    )
    predictions = classifiers.predict_from_tfidf(
        _read_incoming_documents(spark, feed), "change_id", model_path
    )
    predictions = save_table(predictions, files.join(out, "predictions"))
    confusion_matrix = predictions.groupBy("folder_label", "predicted_label").count()
    save_table(
        confusion_matrix.withColumnRenamed("count", "files"),
        files.join(out, "confusion"),
    )
    return predictions


def latent_semantic_axes(
    spark: SparkSession,
    vectors: str,
    vocabulary: str,
    out: str,
    k: int = axes.DEFAULT_NUM_AXES,
) -> DataFrame:
    """Compute the top k latent semantic axes of dense document vectors using truncated SVD.

    Writes the ``axes`` and ``coordinates`` tables. The first two coordinates are also written to
    ``points`` as ``id,x,y`` lines, the input format of the 2-D jobs.
    """
    files.register_outputs(spark, [vectors, vocabulary], [out])
    terms = read_vocabulary(spark, vocabulary)
    vectors_df = read_dense_vectors(spark, vectors, len(terms), out)
    svd = axes.compute_truncated_svd(vectors_df, len(terms), k)
    projected_df = save_table(svd.project(vectors_df), files.join(out, "coordinates"))
    points_df = projected_df.selectExpr(
        "line_id", "get(coordinates, 0) AS x", "get(coordinates, 1) AS y"
    )
    write_lines(points_df.fillna(0.0), layouts.POINTS, files.join(out, "points"))
    return save_table(svd.table(spark, terms), files.join(out, "axes"))


def cluster_hierarchy(
    spark: SparkSession,
    vectors: str,
    vocabulary: str,
    out: str,
    depth: int = hierarchy.DEFAULT_DEPTH,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build a topic tree over dense document vectors by bisecting clusters to the given depth.

    Writes the tables ``nodes`` (top terms per node) and ``leaves`` (leaf assignment per vector).
    """
    files.register_outputs(spark, [vectors, vocabulary], [out])
    terms = read_vocabulary(spark, vocabulary)
    vectors_df = read_dense_vectors(spark, vectors, len(terms), out)
    tree = hierarchy.build_topic_tree(vectors_df, len(terms), depth, seed=seed)
    save_table(tree.assign(vectors_df).drop("weights"), files.join(out, "leaves"))
    return save_table(tree.nodes(spark, terms), files.join(out, "nodes"))


def related_documents(
    spark: SparkSession,
    vectors: str,
    vocabulary: str,
    out: str,
    k: int = neighbours.NEIGHBOURS,
) -> DataFrame:
    """Write the approximate k nearest neighbours of each dense document vector to ``related``."""
    files.register_outputs(spark, [vectors, vocabulary], [out])
    vocab_size = vocabulary_size(spark, vocabulary)
    related_df = neighbours.find_related_documents(
        read_dense_vectors(spark, vectors, vocab_size, out), vocab_size, k
    )
    return save_table(related_df, files.join(out, "related"))


def topic_mixtures(
    spark: SparkSession,
    corpus: str,
    stop_words: str,
    work: str,
    k: int = topics.DEFAULT_NUM_TOPICS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Clean a corpus, fit k topics to its stems, and return each file's topic distribution.

    Writes the ``mixtures`` and ``topic_terms`` tables. A rerun resumes after the last completed one.
    """
    files.register_outputs(spark, [corpus, stop_words], [work])
    checkpoint = StageCheckpoint(
        spark, work, [corpus, stop_words], job="topics", k=k, seed=seed
    )
    cleaned_df = run_cleaning_stage(checkpoint, corpus, stop_words)
    docs = tokenize_whitespace(cleaned_df).select("file_path", "label", "tokens")
    mixtures_df = checkpoint.table(
        "mixtures", lambda: topics.topic_mixtures(docs, "file_path", k, seed)
    )
    terms_df = checkpoint.table(
        "topic_terms", lambda: topics.topic_terms(mixtures_df, k)
    )
    checkpoint.close()

    terms_by_rank = F.sort_array(F.collect_list(F.struct("term_rank", "term")))["term"]
    top_terms_df = terms_df.groupBy("topic_no").agg(
        F.array_join(terms_by_rank, " ").alias("top_terms")
    )
    shares_df = mixtures_df.select(
        "file_path", "label", F.posexplode("shares").alias("place", "share")
    )
    joined_df = shares_df.withColumn("topic_no", F.col("place") + 1).join(
        top_terms_df, "topic_no", "left"
    )
    return joined_df.select("file_path", "label", "topic_no", "share", "top_terms")


def _read_incoming_documents(spark: SparkSession, feed: str) -> DataFrame:
    docs = tokenize_normalized(arrivals(read_changes(spark, feed)))
    return docs.select(
        "change_id", folder_label("file_path").alias("folder_label"), "tokens"
    )
