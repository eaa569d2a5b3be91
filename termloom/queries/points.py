"""Queries for k-means clustering of 2-D points."""

from pyspark.sql import DataFrame, SparkSession

from termloom.clustering import points as point_kmeans
from termloom.jobs import points as jobs
from termloom.plans.concurrency import run_together
from termloom.queries import catalog
from termloom.sources.lines import read_lines
from termloom.sources.parsing import filter_valid_lines, parse_points
from termloom.sources.vectors import read_centres, read_points
from termloom.workspace.scratch import new_scratch_path


def parsed_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the valid lines of the point files into x and y columns."""
    return filter_valid_lines(
        parse_points(read_lines(spark, catalog.path(tables_dir, "point_lines")))
    )


def assign_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each point with its nearest initial centre and the distance to it."""
    centres = read_centres(spark, catalog.path(tables_dir, "centre_lines"))
    return point_kmeans.assign_points(parsed_points(spark, tables_dir), centres)


def point_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the centroid of the points assigned to each initial centre."""
    return point_kmeans.point_centroids(assign_points(spark, tables_dir))


def kmeans_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the centres after k-means converges or reaches twenty iterations."""
    return jobs.kmeans_points(
        spark, *_input_paths(tables_dir), _create_work_dir(spark)
    ).drop("moved")


def kmeans_points_one_pass(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the centres after one iteration, with the distance each one moved."""
    return jobs.kmeans_points_one_pass(
        spark, *_input_paths(tables_dir), _create_work_dir(spark)
    )


def kmeans_points_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stop k-means after one iteration, resume it, and return the centre shift per iteration."""
    work_dir = _create_work_dir(spark)
    jobs.kmeans_points(spark, *_input_paths(tables_dir), work_dir, stop_after=1)
    jobs.kmeans_points(spark, *_input_paths(tables_dir), work_dir)
    return jobs.read_history(spark, work_dir)


def kmeans_points_k_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the k-means cost for each k >= 2, starting from the first k initial centres."""
    return point_kmeans.k_sweep(*_read_points_and_centres(spark, tables_dir))


def point_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the points more than three cluster radii from their final centre."""
    points, centres = _read_points_and_centres(spark, tables_dir)
    result = point_kmeans.kmeans_points(points, centres)
    outliers = point_kmeans.find_point_outliers(points, result.centres)
    return outliers.select("line_id", "cluster_id", "distance", "radius")


def point_silhouette(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the mean silhouette score of each cluster in the final iteration."""
    points, centres = _read_points_and_centres(spark, tables_dir)
    return point_kmeans.point_silhouette(
        points, point_kmeans.kmeans_points(points, centres).joined
    )


def learn_point_centres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit eight centres to the points without using the supplied initial centres."""
    return jobs.learn_point_centres(
        spark, catalog.path(tables_dir, "point_lines"), _create_work_dir(spark)
    )


def _input_paths(tables_dir: str) -> list[str]:
    return catalog.table_paths(tables_dir, "point_lines", "centre_lines")


def _read_points_and_centres(spark: SparkSession, tables_dir: str) -> list:
    points_path, centres_path = _input_paths(tables_dir)
    return run_together(
        spark,
        lambda: read_points(spark, points_path),
        lambda: read_centres(spark, centres_path),
    )


def _create_work_dir(spark: SparkSession) -> str:
    return new_scratch_path(spark, "points")
