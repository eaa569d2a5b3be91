"""Round-trip queries that write output files and read them back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions.expressions import typed_literal
from termloom.jobs import documents as document_jobs
from termloom.jobs import frequency as frequency_jobs
from termloom.operators.vectors import label_dimensions
from termloom.queries import catalog
from termloom.sources import layouts
from termloom.sources.corpus import write_corpus
from termloom.sources.lines import read_lines
from termloom.sources.parsing import filter_valid_lines, parse_labelled_vectors
from termloom.sources.sinks import format_labelled_cells, write_lines
from termloom.workspace import files
from termloom.workspace.scratch import new_scratch_path


def saved_corpus(spark: SparkSession, tables: str) -> DataFrame:
    """Write the corpus partitioned by class and read it back."""
    return write_corpus(catalog.news(spark, tables), _output_dir(spark))


def count_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Write the corpus term counts and return the output lines."""
    output_dir = _output_dir(spark)
    frequency_jobs.count_terms(spark, catalog.path(tables, "news_files"), output_dir)
    return _read_lines(spark, output_dir, "lines")


def top_term_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top ten terms in the count files by chaining three jobs via their text output."""
    input_path = catalog.path(tables, "triple_lines")
    jobs = (
        frequency_jobs.filter_rare_pairs,
        frequency_jobs.term_totals,
        frequency_jobs.top_terms,
    )
    for job in jobs:
        output_dir = _output_dir(spark)
        job(spark, input_path, output_dir)
        input_path = files.join(output_dir, "lines")
    return _read_lines(spark, input_path)


def relabelled_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Write the dense vectors as term:value lines and parse them back."""
    output_dir = _output_dir(spark)
    vocabulary, vectors_df = catalog.load_dense_vectors(spark, tables)
    formatted_df = vectors_df.select(
        "doc",
        format_labelled_cells(typed_literal(vocabulary, "array<string>"), "weights"),
    )
    write_lines(formatted_df, layouts.LABELLED_VECTORS, output_dir)
    return filter_valid_lines(
        parse_labelled_vectors(read_lines(spark, output_dir, numbered=False))
    ).drop("line_id")


def membership_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Return the output lines that assign each dense vector to its most similar saved centroid."""
    output_dir = _output_dir(spark)
    input_paths = catalog.table_paths(
        tables, "vector_lines", "vocabulary_lines", "centroid_lines"
    )
    document_jobs.assign_documents(spark, *input_paths, output_dir)
    return _read_lines(spark, output_dir, "memberships", "lines")


def cluster_term_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Return each cluster's top-terms report lines for five iterations from the saved centroids."""
    output_dir = _output_dir(spark)
    vocabulary, run = catalog.run_kmeans_from_saved_centroids(spark, tables)
    document_jobs.write_term_report(
        label_dimensions(run.centroid_history(), vocabulary), output_dir
    )
    return _read_lines(spark, output_dir, "top_terms").select("iteration", "line")


def reported_losses(spark: SparkSession, tables: str) -> DataFrame:
    """Write the loss report for five iterations and parse each line into a heading and a loss."""
    output_dir = _output_dir(spark)
    _, run = catalog.run_kmeans_from_saved_centroids(spark, tables)
    document_jobs.write_loss_report(run, output_dir)
    heading, loss = (F.substring_index("line", ": ", count) for count in (1, -1))
    report_df = _read_lines(spark, output_dir, "loss")
    return report_df.select(heading.alias("heading"), loss.cast("double").alias("loss"))


def _output_dir(spark: SparkSession) -> str:
    return new_scratch_path(spark, "export")


def _read_lines(spark: SparkSession, *path_parts: str) -> DataFrame:
    return spark.read.text(files.join(*path_parts)).withColumnRenamed("value", "line")
