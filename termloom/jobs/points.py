"""k-means on 2-D points from headerless ``id,x,y`` files and ``id x y`` centre files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.clustering import point_seeding
from termloom.clustering import points as point_kmeans
from termloom.clustering.kmeans import MAX_ITERATIONS, validate_iterations
from termloom.clustering.points import (
    SETTLED_SHIFT,
    Centre,
    PointKMeansRun,
    centroid_shift,
)
from termloom.clustering.seeding import DEFAULT_SEED
from termloom.sources.lines import read_lines
from termloom.sources.parsing import parse_points
from termloom.sources.sinks import run_with_quarantine
from termloom.sources.vectors import read_centres, read_points, write_centres
from termloom.workspace import files
from termloom.workspace.progress import StageCheckpoint
from termloom.workspace.tables import create_local_df, read_table, save_table

_CENTRES_FILE = "centres.txt"
_HISTORY_FILE = "history.csv"


def kmeans_points(
    spark: SparkSession,
    points: str,
    centres: str,
    work: str,
    max_passes: int = MAX_ITERATIONS,
    tolerance: float = SETTLED_SHIFT,
    stop_after: int | None = None,
) -> DataFrame:
    """Run k-means from the initial centres in a file until the centroid shift is below the tolerance.

    Each iteration is checkpointed under ``passes`` as ``id<TAB>x y`` lines, and a restart resumes
    after the last completed one. ``stop_after`` pauses the run after that iteration. On exit,
    ``centres.txt`` holds the latest centres and ``history.csv`` the centroid shift per iteration.
    """
    files.register_outputs(spark, [points, centres], [work])
    iteration_limit = max_passes if stop_after is None else min(stop_after, max_passes)
    validate_iterations(iteration_limit)
    checkpoint = StageCheckpoint(
        spark, work, [points, centres], max_passes=max_passes, tolerance=tolerance
    )
    points_table_path = files.join(work, "points")

    def load_points() -> None:
        parsed_df = parse_points(read_lines(spark, points, numbered=False))
        run_with_quarantine(
            parsed_df,
            work,
            lambda valid_df: save_table(valid_df.select("x", "y"), points_table_path),
        )

    def checkpoint_iteration(run: PointKMeansRun) -> None:
        filename = f"pass-{len(run.passes):04d}.txt"
        write_centres(
            spark, run.centres, files.join(checkpoint.passes_folder, filename)
        )
        checkpoint.finish("passes", run.passes)

    initial_centres = checkpoint.once("start", lambda: read_centres(spark, centres))
    checkpoint.once("points", load_points)
    run = PointKMeansRun(
        _deserialize_centres(initial_centres),
        list(map(_deserialize_centres, checkpoint.finished.get("passes", []))),
    )
    coordinates_df = read_table(spark, points_table_path, "x double, y double")
    point_kmeans.run_until_converged(
        coordinates_df, [run], iteration_limit, tolerance, checkpoint_iteration
    )
    checkpoint.once(
        f"report-{len(run.passes)}", lambda: _write_run_report(spark, run, work)
    )
    return (
        _centres_to_dataframe(spark, run.centres)
        .drop("cost")
        .withColumn("passes", F.lit(len(run.passes)))
    )


def read_history(spark: SparkSession, work: str) -> DataFrame:
    """Read ``(iteration, clusters, shift)`` for each iteration of the run in a work directory."""
    schema = "iteration int, clusters int, shift double"
    return spark.read.csv(files.join(work, _HISTORY_FILE), schema)


def kmeans_points_one_pass(
    spark: SparkSession, points: str, centres: str, out: str
) -> DataFrame:
    """Update the centres from a file with one k-means iteration and write them to ``centres.txt``."""
    files.register_outputs(spark, [points, centres], [out])
    initial_centres = read_centres(spark, centres)
    parsed_df = parse_points(read_lines(spark, points, numbered=False))
    (updated_centres,) = run_with_quarantine(
        parsed_df,
        out,
        lambda valid_df: point_kmeans.move_centres(valid_df, [initial_centres]),
    )
    write_centres(spark, updated_centres, files.join(out, _CENTRES_FILE))
    return _centres_to_dataframe(spark, updated_centres).drop("cost")


def assign_points(
    spark: SparkSession, points: str, centres: str, out: str
) -> DataFrame:
    """Assign each point to its nearest centre and write the ``assignments`` table."""
    files.register_outputs(spark, [points, centres], [out])
    fixed_centres = read_centres(spark, centres)

    def write_assignments(valid_df: DataFrame) -> DataFrame:
        return save_table(
            point_kmeans.assign_points(valid_df, fixed_centres),
            files.join(out, "assignments"),
        )

    return run_with_quarantine(
        parse_points(read_lines(spark, points)), out, write_assignments
    )


def learn_point_centres(
    spark: SparkSession,
    points: str,
    out: str,
    k: int = point_seeding.DEFAULT_NUM_CENTRES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit k centres to the points without an initial centres file and write them to ``centres.txt``."""
    files.register_outputs(spark, [points], [out])
    fitted_centres = point_seeding.fit_centres(read_points(spark, points, out), k, seed)
    write_centres(spark, fitted_centres, files.join(out, _CENTRES_FILE))
    return _centres_to_dataframe(spark, fitted_centres).drop("moved")


def _write_run_report(spark: SparkSession, run: PointKMeansRun, work: str) -> None:
    history_lines = (
        f"{iteration},{len(centres)},{centroid_shift(centres)}\n"
        for iteration, centres in enumerate(run.passes, 1)
    )
    files.write_text(spark, files.join(work, _HISTORY_FILE), "".join(history_lines))
    write_centres(spark, run.centres, files.join(work, _CENTRES_FILE))


def _deserialize_centres(saved: list[list]) -> list[Centre]:
    return [Centre(*centre) for centre in saved]


def _centres_to_dataframe(spark: SparkSession, centres: list[Centre]) -> DataFrame:
    schema = (
        "cluster_id int, x double, y double, members bigint, moved double, cost double"
    )
    return create_local_df(spark, centres, schema)
