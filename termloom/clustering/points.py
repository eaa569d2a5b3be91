"""Euclidean k-means on points with the columns ``x`` and ``y``.

Each iteration assigns every point to its nearest centre, breaking ties by lowest id, then moves
each centre to the mean of its points. Empty clusters are dropped; ids never change. The centres are
literals in the query plan, so an iteration shuffles only one partial sum per task and centre.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from termloom.clustering.kmeans import MAX_ITERATIONS, validate_iterations
from termloom.functions.expressions import with_pushdown_barrier, typed_literal
from termloom.plans.bounded import join_groups
from termloom.workspace.tables import create_local_df

# A run has converged when the total centre shift in an iteration is below this tolerance.
SETTLED_SHIFT = 0.8

# A total shift below this is treated as floating-point error.
_NO_SHIFT = 1e-9
# Distances use Spark code generation for up to this many centres, and NumPy above that.
_COMPILED_CENTRES = 24


class Centre(NamedTuple):
    """A cluster centre with statistics from the iteration that produced it.

    ``cost`` is the sum of squared distances from its ``members`` to its previous position, and
    ``moved`` is its distance from that position.
    """

    cluster_id: int
    x: float
    y: float
    members: int = 0
    moved: float = 0.0
    cost: float = 0.0


@dataclass
class PointKMeansRun:
    """The history of a k-means run: initial centres and those remaining after each iteration."""

    start: list[Centre]
    passes: list[list[Centre]] = field(default_factory=list)

    @property
    def centres(self) -> list[Centre]:
        """The centres after the last iteration."""
        return [self.start, *self.passes][-1]

    @property
    def joined(self) -> list[Centre]:
        """The centres that points were assigned to in the last iteration."""
        return [self.start, *self.passes][-2]

    def is_finished(self, max_passes: int, tolerance: float) -> bool:
        """Return whether the run has converged or reached the iteration limit."""
        converged = bool(self.passes) and centroid_shift(self.centres) < tolerance
        return converged or len(self.passes) >= max_passes


def centroid_shift(centres: Sequence[Centre]) -> float:
    """Return the total distance the centres moved in their last iteration."""
    shift = math.fsum(centre.moved for centre in centres)
    return shift if shift >= _NO_SHIFT else 0.0


def assign_points(points: DataFrame, centres: Sequence[Centre]) -> DataFrame:
    """Add the nearest centre's ``cluster_id`` and the ``distance`` to it. Supports streaming."""
    nearest = _assign_nearest_centres(points, [centres])
    return nearest.select(
        *points.columns, "cluster_id", F.sqrt("squared").alias("distance")
    )


def point_centroids(assigned: DataFrame) -> DataFrame:
    """Return each cluster's mean and size as ``(cluster_id, x, y, members)``. Supports streaming."""
    return assigned.groupBy("cluster_id").agg(
        F.avg("x").alias("x"), F.avg("y").alias("y"), F.count("*").alias("members")
    )


def centre_drift(
    spark: SparkSession, centres: Sequence[Centre], means: Sequence[Row]
) -> DataFrame:
    """Return each centre's distance to its cluster mean and whether total drift requires a refit."""
    positions = {centre.cluster_id: (centre.x, centre.y) for centre in centres}
    stats = {
        cluster_id: (members, math.dist(positions[cluster_id], (x, y)))
        for cluster_id, x, y, members in means
    }
    needs_refit = math.fsum(drift for _, drift in stats.values()) >= SETTLED_SHIFT
    return create_local_df(
        spark,
        [
            (cluster_id, *stats.get(cluster_id, (0, None)), needs_refit)
            for cluster_id in positions
        ],
        "cluster_id int, members bigint, drift double, needs_refit boolean",
    )


def move_centres(
    points: DataFrame, runs: Sequence[Sequence[Centre]]
) -> list[list[Centre]]:
    """Run one k-means iteration for each set of centres, in a single scan of the points."""
    clusters = _assign_nearest_centres(points, runs).groupBy("run", "cluster_id")
    means = clusters.agg(
        F.avg("x"), F.avg("y"), F.count("*"), F.sum("squared")
    ).collect()
    previous = [{centre.cluster_id: centre for centre in centres} for centres in runs]
    updated = [[] for _ in runs]
    for run, cluster_id, x, y, members, cost in sorted(means):
        old = previous[run][cluster_id]
        updated[run].append(
            Centre(cluster_id, x, y, members, math.hypot(x - old.x, y - old.y), cost)
        )
    return updated


def run_until_converged(
    points: DataFrame,
    runs: Sequence[PointKMeansRun],
    max_passes: int = MAX_ITERATIONS,
    tolerance: float = SETTLED_SHIFT,
    on_iteration: Callable[[PointKMeansRun], None] | None = None,
) -> None:
    """Iterate the runs in place until all are finished. Active runs share each scan."""
    validate_iterations(max_passes)
    while active := [run for run in runs if not run.is_finished(max_passes, tolerance)]:
        for run, centres in zip(
            active, move_centres(points, [run.centres for run in active])
        ):
            run.passes.append(centres)
            if on_iteration:
                on_iteration(run)


def kmeans_points(
    points: DataFrame,
    centres: Sequence[Centre],
    max_passes: int = MAX_ITERATIONS,
    tolerance: float = SETTLED_SHIFT,
) -> PointKMeansRun:
    """Run k-means from the given centres until convergence or the iteration limit."""
    run = PointKMeansRun(list(centres))
    run_until_converged(points, [run], max_passes, tolerance)
    return run


def k_sweep(points: DataFrame, centres: Sequence[Centre]) -> DataFrame:
    """Run k-means from the first k centres, for every k from 2 to ``len(centres)``.

    ``cost`` is the sum of squared distances from each point to its nearest final centre.
    """
    runs = [PointKMeansRun(list(centres[:k])) for k in range(2, len(centres) + 1)]
    run_until_converged(points, runs)
    evaluated = move_centres(points, [run.centres for run in runs])
    rows = [
        (
            len(run.start),
            len(run.passes),
            len(run.centres),
            math.fsum(c.cost for c in final),
        )
        for run, final in zip(runs, evaluated)
    ]
    return create_local_df(
        points.sparkSession, rows, "k int, passes int, clusters int, cost double"
    )


def find_point_outliers(
    points: DataFrame, centres: Sequence[Centre], threshold: float = 3.0
) -> DataFrame:
    """Return points more than ``threshold`` times the cluster's RMS ``radius`` from their centre."""
    assigned = assign_points(points, centres)
    radii = (
        assigned.groupBy("cluster_id")
        .agg(F.expr("sqrt(avg(distance * distance))"))
        .collect()
    )
    with_radius = join_groups(assigned, "cluster_id", radii, "radius double")
    return with_radius.filter(F.col("distance") > threshold * F.col("radius"))


def point_silhouette(points: DataFrame, centres: Sequence[Centre]) -> DataFrame:
    """Compute each cluster's mean ``silhouette`` score using squared Euclidean distance.

    A point's mean squared distance to a cluster is its squared distance to the cluster's mean
    plus the cluster's variance, so two scans replace an all-pairs comparison.
    """
    assigned = assign_points(points, centres)
    moments = assigned.groupBy("cluster_id").agg(
        F.expr("count(1) AS n"),
        F.expr("avg(x) AS x"),
        F.expr("avg(y) AS y"),
        F.expr("var_pop(x) + var_pop(y) AS variance"),
    )
    clusters = typed_literal(
        [row.asDict() for row in moments.collect()],
        f"array<{moments.schema.simpleString()}>",
    )

    def mean_squared_distance(cluster: Column) -> Column:
        dx = F.col("x") - cluster["x"]
        dy = F.col("y") - cluster["y"]
        return dx * dx + dy * dy + cluster["variance"]

    def intra_cluster_distance(cluster: Column) -> Column:
        return F.try_divide(
            mean_squared_distance(cluster) * cluster["n"], cluster["n"] - 1
        )

    own_cluster = F.filter(
        clusters, lambda cluster: cluster["cluster_id"] == F.col("cluster_id")
    )
    other_clusters = F.filter(
        clusters, lambda cluster: cluster["cluster_id"] != F.col("cluster_id")
    )
    mean_distances = assigned.select(
        "cluster_id",
        F.array_min(F.transform(own_cluster, intra_cluster_distance)).alias("a"),
        F.array_min(F.transform(other_clusters, mean_squared_distance)).alias("b"),
    )
    return mean_distances.groupBy("cluster_id").agg(
        F.count("*").alias("members"),
        F.expr("avg(coalesce(try_divide(b - a, greatest(a, b)), 0D)) AS silhouette"),
    )


def _assign_nearest_centres(
    points: DataFrame, runs: Sequence[Sequence[Centre]]
) -> DataFrame:
    """Return the nearest ``cluster_id`` and ``squared`` distance for each point and ``run``."""
    sorted_runs = {run: sorted(centres) for run, centres in enumerate(runs) if centres}
    k = max(map(len, sorted_runs.values()), default=1)
    assigned = (
        _assign_nearest_small_k(points, sorted_runs, k)
        if k <= _COMPILED_CENTRES
        else _assign_nearest_large_k(points, sorted_runs)
    )
    return assigned.select(*points.columns, "run", "cluster_id", "squared")


def _assign_nearest_small_k(
    points: DataFrame, runs: dict[int, list[Centre]], k: int
) -> DataFrame:
    """Assign points using ``k`` unrolled distance expressions over one array literal of centres.

    The coordinates are passed as data, so the generated code is the same in every iteration and is
    compiled once. Runs with fewer centres are padded with centres at infinity.
    """
    run_rows = [
        {
            "run": run,
            "ids": [centre.cluster_id for centre in centres],
            "xs": [centre.x for centre in centres] + [math.inf] * (k - len(centres)),
            "ys": [centre.y for centre in centres] + [math.inf] * (k - len(centres)),
        }
        for run, centres in runs.items()
    ]
    fields = "run: int, ids: array<int>, xs: array<double>, ys: array<double>"
    distance_exprs = (
        f"(x - xs[{i}]) * (x - xs[{i}]) + (y - ys[{i}]) * (y - ys[{i}])"
        for i in range(k)
    )
    return (
        points.select(
            "*", F.inline(typed_literal(run_rows, f"array<struct<{fields}>>"))
        )
        .withColumn(
            "squares",
            with_pushdown_barrier(F.expr(f"array({', '.join(distance_exprs)})")),
        )
        .withColumn("squared", F.array_min("squares"))
        .withColumn("cluster_id", F.expr("ids[array_position(squares, squared) - 1]"))
    )


def _assign_nearest_large_k(
    points: DataFrame, runs: dict[int, list[Centre]]
) -> DataFrame:
    def build_nearest_col(run: int, centres: list[tuple[int, float, float]]) -> Column:
        @F.arrow_udf("run long, cluster_id int, squared double")
        def find_nearest(xs: pa.Array, ys: pa.Array) -> pa.Array:
            xs, ys = xs.to_numpy(), ys.to_numpy()
            ids = np.zeros(len(xs), np.int32)
            min_squared = np.full(len(xs), np.inf)
            for cluster_id, x, y in centres:
                squared = (xs - x) ** 2 + (ys - y) ** 2
                ids[squared < min_squared] = cluster_id
                min_squared = np.minimum(min_squared, squared)
            names = ["run", "cluster_id", "squared"]
            return pa.StructArray.from_arrays(
                [np.full(len(xs), run), ids, min_squared], names
            )

        return find_nearest("x", "y")

    nearest_cols = [
        build_nearest_col(run, [centre[:3] for centre in centres])
        for run, centres in runs.items()
    ]
    return points.select("*", F.inline(F.array(*nearest_cols)))
