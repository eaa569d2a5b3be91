"""Cosine k-means, independent of the vector representation.

Each iteration assigns every vector to the centroid with the highest cosine similarity, rounded to
12 decimals with ties broken by lowest id. Each centroid is then updated to the arithmetic mean of
its members, and is dropped if it has no members or the mean is a zero vector. The loss of an
iteration is the sum of unsquared Euclidean distances to the assigned centroids before the update;
it is not guaranteed to decrease.

MLlib's k-means is not suitable here: it does not accept initial centroids and normalizes its own.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.plans.bounded import join_groups
from termloom.workspace import files
from termloom.workspace.progress import StageCheckpoint
from termloom.workspace.tables import create_local_df

DEFAULT_ITERATIONS = 5
COSINE_DECIMALS = 12
# A run to convergence stops when the loss changes by less than the tolerance, or at the iteration cap.
CONVERGENCE_TOLERANCE = 0.5
MAX_ITERATIONS = 20

# Each vector space defines its own centroid representation.
Centroids = Any


@dataclass(frozen=True)
class IterationResult:
    """The result of one iteration. ``members`` maps each non-empty cluster to its size."""

    centroids: Centroids
    members: dict[Any, int]
    loss: float


class VectorSpace(Protocol):
    """A set of vectors and the operations for comparing them to centroids."""

    spark: SparkSession

    def load(self, cells: DataFrame) -> Centroids:
        """Load centroids from rows of ``cluster_id``, dimension and ``weight``."""

    def cells(self, centroids: Centroids) -> DataFrame:
        """Return the non-zero centroid entries in the format that ``load`` accepts."""

    def assign(self, centroids: Centroids, least: bool = False) -> DataFrame:
        """Return the vectors with their assigned ``cluster_id``, ``similarity`` and ``distance``.

        All three are null for a zero vector. If ``least`` is set, assign the least similar centroid.
        """

    def advance(
        self, runs: Sequence[Centroids], least: bool = False
    ) -> list[IterationResult]:
        """Run one iteration for each set of centroids."""


@dataclass
class KMeansRun:
    """A k-means run: its initial centroids and the result of every iteration."""

    space: VectorSpace
    start: Centroids
    least: bool = False
    steps: list[IterationResult] = field(default_factory=list)

    @property
    def centroids(self) -> Centroids:
        """The centroids after the last update."""
        return self.steps[-1].centroids if self.steps else self.start

    def is_stable(self, tolerance: float) -> bool:
        """Return whether the last iteration changed the loss by less than ``tolerance``."""
        return (
            len(self.steps) > 1
            and abs(self.steps[-1].loss - self.steps[-2].loss) < tolerance
        )

    def assignments(self) -> DataFrame:
        """Return the last iteration's cluster assignments, made before its centroid update."""
        previous_centroids = (
            self.steps[-2].centroids if len(self.steps) > 1 else self.start
        )
        return self.space.assign(previous_centroids, self.least)

    def final_centroids(self) -> DataFrame:
        """Return the non-zero entries of the final centroids, with cluster sizes in ``members``."""
        cluster_sizes = self.steps[-1].members.items()
        return join_groups(
            self.space.cells(self.centroids),
            "cluster_id",
            cluster_sizes,
            "members bigint",
        )

    def centroid_history(self) -> DataFrame:
        """Return the non-zero centroid entries after each ``iteration``, numbered from 1."""
        iteration_dfs = (
            self.space.cells(step.centroids).withColumn("iteration", F.lit(iteration))
            for iteration, step in enumerate(self.steps, 1)
        )
        return reduce(DataFrame.unionByName, iteration_dfs)

    def loss_history(self) -> DataFrame:
        """Return ``(iteration, clusters, loss)``, where ``clusters`` counts non-empty clusters."""
        rows = [
            (iteration, len(step.members), step.loss)
            for iteration, step in enumerate(self.steps, 1)
        ]
        return create_local_df(
            self.space.spark, rows, "iteration int, clusters int, loss double"
        )


class IterationCheckpoint(ABC):
    """Checkpoints each iteration to a work directory, so an interrupted run loses at most one."""

    def __init__(self, progress: StageCheckpoint):
        self.progress = progress

    def advance(self, run: KMeansRun) -> IterationResult:
        """Run the next iteration, marking it complete only after its centroids are written."""
        iteration = len(run.steps) + 1
        step, summary = self._save(
            run.space, run.centroids, run.least, self._folder(iteration)
        )
        metadata = {
            "members": list(step.members.items()),
            "loss": step.loss,
            "summary": summary,
        }
        self.progress.finish(self._name(iteration), metadata)
        return step

    def restore(self, space: VectorSpace) -> list[IterationResult]:
        """Load the completed iterations from the checkpoint."""
        steps = []
        while metadata := self.progress.finished.get(self._name(len(steps) + 1)):
            centroids = self._open(
                space, self._folder(len(steps) + 1), metadata["summary"]
            )
            steps.append(
                IterationResult(centroids, dict(metadata["members"]), metadata["loss"])
            )
        return steps

    @abstractmethod
    def _save(
        self, space: VectorSpace, centroids: Centroids, least: bool, folder: str
    ) -> tuple[IterationResult, Any]:
        """Run one iteration and write its centroids; return the result and metadata to reload them."""

    @abstractmethod
    def _open(self, space: VectorSpace, folder: str, summary: Any) -> Centroids:
        """Load the centroids written by ``_save``."""

    def _name(self, iteration: int) -> str:
        return f"pass-{iteration:04d}"

    def _folder(self, iteration: int) -> str:
        return files.join(self.progress.passes_folder, self._name(iteration))


class CellIterationCheckpoint(IterationCheckpoint):
    """Checkpoints centroids as rows of non-zero entries, using ``write_fn`` and ``read_fn`` for I/O."""

    def __init__(
        self,
        progress: StageCheckpoint,
        write_fn: Callable[[DataFrame, str], Any],
        read_fn: Callable[[str], DataFrame],
    ):
        super().__init__(progress)
        self._write, self._read = write_fn, read_fn

    def _save(
        self, space: VectorSpace, centroids: Centroids, least: bool, folder: str
    ) -> tuple[IterationResult, Any]:
        (step,) = space.advance([centroids], least)
        self._write(space.cells(step.centroids), folder)
        return step, None

    def _open(self, space: VectorSpace, folder: str, summary: Any) -> Centroids:
        return space.load(self._read(folder))


def validate_iterations(passes: int) -> None:
    """Raise ``ValueError`` if the iteration count is less than 1."""
    if passes < 1:
        raise ValueError(f"k-means needs at least one pass, not {passes}")


def fit(
    space: VectorSpace,
    initial_centroids: Centroids,
    passes: int = DEFAULT_ITERATIONS,
    tolerance: float = 0.0,
    least: bool = False,
    log: IterationCheckpoint | None = None,
) -> KMeansRun:
    """Run up to ``passes`` iterations, stopping early if the loss changes by less than ``tolerance``."""
    validate_iterations(passes)
    run = KMeansRun(space, initial_centroids, least, log.restore(space) if log else [])
    while len(run.steps) < passes and not run.is_stable(tolerance):
        run.steps += (
            [log.advance(run)] if log else space.advance([run.centroids], least)
        )
    return run


def fit_many(
    space: VectorSpace,
    initializations: Sequence[Centroids],
    passes: int = DEFAULT_ITERATIONS,
) -> list[KMeansRun]:
    """Fit one run per initialization in lockstep, so the runs can share each scan of the vectors."""
    validate_iterations(passes)
    runs = [
        KMeansRun(space, initial_centroids) for initial_centroids in initializations
    ]
    for _ in range(passes):
        for run, step in zip(runs, space.advance([run.centroids for run in runs])):
            run.steps.append(step)
    return runs
