"""Read and write the points, vectors and centroids used by the clustering jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.clustering.points import Centre
from termloom.operators.vectors import to_dense_vectors, explode_labelled_vectors
from termloom.plans.bounded import collect_groups
from termloom.sources import layouts
from termloom.sources.lines import read_lines, read_vocabulary
from termloom.sources.parsing import (
    filter_valid_lines,
    parse_centres,
    parse_dense_vectors,
    parse_labelled_vectors,
    parse_points,
    reject_zero_vectors,
)
from termloom.sources.sinks import (
    format_labelled_cells,
    materialize_valid_lines,
    write_lines,
)
from termloom.workspace import files


def read_points(
    spark: SparkSession, source: str, quarantine_folder: str | None = None
) -> DataFrame:
    """Read valid ``id,x,y`` lines as ``(line_id, x, y)``."""
    return materialize_valid_lines(
        parse_points(read_lines(spark, source)), quarantine_folder
    )


def read_centres(spark: SparkSession, source: str) -> list[Centre]:
    """Read valid ``id x y`` lines as centres numbered from 0 in line order. Raise if none exist."""
    rows = collect_groups(
        filter_valid_lines(parse_centres(read_lines(spark, source))), "centres"
    )
    if not rows:
        raise ValueError(f"{source} holds no usable centre")
    return [
        Centre(cluster_id, x, y) for cluster_id, (_, x, y) in enumerate(sorted(rows))
    ]


def write_centres(spark: SparkSession, centres: Sequence[Centre], path: str) -> None:
    """Write centres as ``id<TAB>x y`` lines that can seed a later run."""
    files.write_text(
        spark, path, "".join(f"{c.cluster_id}\t{c.x} {c.y}\n" for c in centres)
    )


def read_dense_vectors(
    spark: SparkSession, source: str, width: int, quarantine_folder: str | None = None
) -> DataFrame:
    """Read valid, non-zero ``doc v0 v1 ...`` lines as ``(line_id, doc, weights)``."""
    parsed_df = parse_dense_vectors(read_lines(spark, source), width)
    return materialize_valid_lines(reject_zero_vectors(parsed_df), quarantine_folder)


def read_labelled_vectors(
    spark: SparkSession, source: str, quarantine_folder: str | None = None
) -> DataFrame:
    """Read valid, non-zero ``doc term:v ...`` lines as ``(line_id, doc, terms, weights)``."""
    parsed_df = parse_labelled_vectors(read_lines(spark, source))
    return materialize_valid_lines(reject_zero_vectors(parsed_df), quarantine_folder)


def read_centroids(spark: SparkSession, source: str, width: int) -> DataFrame:
    """Read ``id v0 v1 ...`` lines as ``(cluster_id, weights)``. Raise if none are valid.

    Skips malformed and all-zero lines, then deduplicates by id, keeping the last line.
    """
    valid_df = filter_valid_lines(
        reject_zero_vectors(parse_dense_vectors(read_lines(spark, source), width))
    )
    if valid_df.isEmpty():
        raise ValueError(f"{source} holds no usable centroid")
    return valid_df.groupBy(F.col("doc").alias("cluster_id")).agg(
        F.max_by("weights", "line_id").alias("weights")
    )


def read_labelled_centroids(spark: SparkSession, source: str) -> DataFrame:
    """Read ``id term:v ...`` lines as non-zero ``(cluster_id, term, weight)`` rows.

    Lines are validated and deduplicated as in ``read_centroids``.
    """
    valid_df = read_labelled_vectors(
        spark, files.resolve_job_output(spark, source, "centroids")
    )
    if valid_df.isEmpty():
        raise ValueError(f"{source} holds no usable centroid")
    last_vector = F.max_by(F.struct("terms", "weights"), "line_id").alias("last")
    centroids_df = valid_df.groupBy(F.col("doc").alias("cluster_id")).agg(last_vector)
    return explode_labelled_vectors(
        centroids_df.select("cluster_id", "last.*"), "cluster_id"
    ).drop("idx")


def read_run_inputs(
    spark: SparkSession,
    vectors_path: str,
    vocabulary: str,
    centroids_path: str,
    quarantine_folder: str | None = None,
) -> tuple[list[str], DataFrame, DataFrame]:
    """Read the vocabulary, non-zero vectors and initial centroids for a run seeded from a file."""
    terms = read_vocabulary(spark, vocabulary)
    initial_centroids_df = read_centroids(spark, centroids_path, len(terms))
    return (
        terms,
        read_dense_vectors(spark, vectors_path, len(terms), quarantine_folder),
        initial_centroids_df,
    )


def write_centroids(cells: DataFrame, folder: str, width: int) -> None:
    """Write ``(cluster_id, idx, weight)`` cells as ``id v0 v1 ...`` lines."""
    write_lines(
        to_dense_vectors(cells, ["cluster_id"], width), layouts.DENSE_CENTROIDS, folder
    )


def write_labelled_centroids(cells: DataFrame, folder: str) -> None:
    """Write ``(cluster_id, term, weight)`` cells as one ``id term:v ...`` line per cluster."""
    sorted_pairs = F.sort_array(F.collect_list(F.struct("term", "weight")))
    lines = cells.groupBy("cluster_id").agg(sorted_pairs.alias("pairs"))
    lines = lines.select(
        "cluster_id", format_labelled_cells("pairs.term", "pairs.weight")
    )
    write_lines(lines, layouts.LABELLED_CENTROIDS, folder)
