"""Streaming jobs for cluster drift monitoring and online k-means."""

from pyspark.sql import DataFrame, SparkSession

from termloom.clustering.online import (
    DEFAULT_HALF_LIFE,
    STATE_SCHEMA,
    update_state,
    initial_state,
)
from termloom.clustering.points import (
    Centre,
    assign_points,
    centre_drift,
    point_centroids,
)
from termloom.operators.vectors import label_dimensions, vector_cells
from termloom.sources.lines import read_vocabulary
from termloom.sources.parsing import (
    filter_valid_lines,
    parse_dense_vectors,
    parse_points,
    reject_zero_vectors,
)
from termloom.sources.store import Table, TableStore
from termloom.sources.vectors import read_centres, read_centroids
from termloom.streaming import runner
from termloom.workspace import files
from termloom.workspace.progress import StageCheckpoint
from termloom.workspace.tables import is_table

DRIFT = Table(
    "drift",
    "cluster_id int, members bigint, drift double, needs_refit boolean",
    ("cluster_id",),
)
CENTROIDS = Table("centroids", STATE_SCHEMA, ("cluster_id",))


def track_centre_drift(
    spark: SparkSession, points: str, centres: str, work: str, follow: bool = False
) -> DataFrame:
    """Assign streaming points to fixed centres and track the drift of each cluster's running mean.

    The centres are read on the first run and never updated. The drift table is committed after
    every batch; ``needs_refit`` flags drift that would fail the k-means convergence check.
    """
    files.register_outputs(spark, [points, centres], [work])
    saved_centres = StageCheckpoint(spark, work, inputs=[]).once(
        "centres", lambda: read_centres(spark, centres)
    )
    fixed_centres = [Centre(*centre) for centre in saved_centres]
    parsed_df = parse_points(runner.read_line_stream(spark, points))
    means_df = point_centroids(
        assign_points(filter_valid_lines(parsed_df), fixed_centres)
    )

    def stage_drift(running_means_df: DataFrame, _: int, store: TableStore) -> None:
        store.stage(
            DRIFT, centre_drift(spark, fixed_centres, running_means_df.collect())
        )

    writer = runner.build_transactional_writer(means_df, work, stage_drift).outputMode(
        "complete"
    )
    runner.run(spark, follow, writer, runner.build_quarantine_writer(parsed_df, work))
    store = runner.open_store(spark, work)
    return (
        store.read(DRIFT)
        if store.holds(DRIFT)
        else centre_drift(spark, fixed_centres, [])
    )


def online_kmeans(
    spark: SparkSession,
    vectors: str,
    vocabulary: str,
    centroids: str,
    work: str,
    half_life: float = DEFAULT_HALF_LIFE,
    follow: bool = False,
) -> DataFrame:
    """Update document centroids from each batch of dense vectors, with exponential decay.

    A vector's weight halves after every ``half_life`` subsequent vectors. Vectors are ordered by
    ``line_id``, or by file name and doc for text input. If files arrive in that order, the result
    is independent of batch boundaries.
    Returns the non-zero centroid coordinates, along with each centroid's decayed ``mass``.
    """
    files.register_outputs(spark, [vectors, vocabulary, centroids], [work])
    if half_life <= 0:
        raise ValueError(f"the half-life must be positive, not {half_life}")
    terms = read_vocabulary(spark, vocabulary)
    initial_store = runner.open_store(spark, work)
    if not initial_store.holds(CENTROIDS):
        initial_centroids = read_centroids(spark, centroids, len(terms))
        initial_store.stage(CENTROIDS, initial_state(initial_centroids))
        initial_store.commit()

    def update_centroids(batch_df: DataFrame, _: int, store: TableStore) -> None:
        sort_cols = (
            ["line_id"] if is_table(vectors) else ["source_file", "doc", "weights"]
        )
        store.stage(
            CENTROIDS,
            update_state(
                store.read(CENTROIDS), batch_df, sort_cols, len(terms), half_life
            ),
        )

    lines_df = runner.read_line_stream(spark, vectors)
    parsed_df = reject_zero_vectors(parse_dense_vectors(lines_df, len(terms)))
    writer = runner.build_transactional_writer(
        parsed_df.filter("reason IS NULL").drop("raw_line"), work, update_centroids
    )
    runner.run(spark, follow, writer, runner.build_quarantine_writer(parsed_df, work))

    coordinates_df = vector_cells(
        runner.open_store(spark, work).read(CENTROIDS), "cluster_id", "mass"
    )
    return label_dimensions(coordinates_df, terms).select(
        "cluster_id", "idx", "term", "weight", "mass"
    )
