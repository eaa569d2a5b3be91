"""Cosine k-means on sparse vectors stored as one row per cell, for any vocabulary size.

Vectors and centroids both stay distributed. Only a count, a loss and a norm per cluster are
collected to the driver.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.clustering.kmeans import (
    COSINE_DECIMALS,
    IterationCheckpoint,
    IterationResult,
)
from termloom.functions.expressions import typed_literal
from termloom.operators.term_matrix import TermMatrix, with_slots
from termloom.plans.bounded import collect_groups
from termloom.plans.caching import cached_by
from termloom.plans.concurrency import run_together
from termloom.plans.lookup import Lookup
from termloom.workspace.scratch import materialize

# A squared distance below this fraction of the summed squared norms is treated as rounding error.
_ROUNDING_TOLERANCE = 1e-12
# Below this fraction, cancellation loses too much precision, so the distance is computed per term.
_NEAR_ZERO_THRESHOLD = 1e-6


def euclidean_distance(
    squared_norm_a: Column, squared_norm_b: Column, dot: Column
) -> Column:
    """Compute the norm of ``a - b`` from the two vectors' squared norms and dot product."""
    squared_norm_sum = squared_norm_a + squared_norm_b
    squared_distance = squared_norm_sum - 2 * dot
    return F.when(
        squared_distance > _ROUNDING_TOLERANCE * squared_norm_sum,
        F.sqrt(squared_distance),
    ).otherwise(0.0)


@dataclass(frozen=True)
class SparseCentroids:
    """Centroids stored as sums of their member vectors, one matrix column per ascending id.

    The column of an empty cluster is all zero.
    """

    sums: TermMatrix
    ids: list
    id_type: str
    members: list[int]

    @classmethod
    def of_groups(
        cls,
        cells: DataFrame,
        group: str,
        sizes: Mapping[Any, int],
        **matrix_options: Any,
    ) -> "SparseCentroids":
        """Build the centroid of each group from its cells and its vector count."""
        ids = sorted(sizes)
        sums = TermMatrix.save(
            with_slots(cells, group, ids), len(ids), **matrix_options
        )
        id_type = cells.schema[group].dataType.simpleString()
        return cls(sums, ids, id_type, [sizes[group_id] for group_id in ids])

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, metadata: Mapping
    ) -> "SparseCentroids":
        """Load centroids whose sums were saved at ``path``."""
        return cls(TermMatrix.load(spark, path, len(metadata["ids"])), **metadata)

    def summary(self) -> dict[str, Any]:
        """Return the metadata needed by ``load``: every field except ``sums``."""
        return {name: value for name, value in vars(self).items() if name != "sums"}

    def heads(self) -> Column:
        """Return a literal array of ``(slot, cluster_id, members, square, length)``, by slot."""
        names = ("slot", "cluster_id", "members", "square", "length")
        rows = zip(
            count(), self.ids, self.members, self.sums.squares, self.sums.lengths
        )
        fields = f"slot int, cluster_id {self.id_type}, members long, square double, length double"
        return typed_literal(
            [dict(zip(names, row)) for row in rows], f"array<struct<{fields}>>"
        )

    def cells(self) -> DataFrame:
        """Return the non-zero coordinates of the mean vectors."""
        cells = self.sums.cells().withColumn("head", self.heads()[F.col("slot")])
        dimension = self.sums.lookup.on
        return cells.selectExpr(
            "head.cluster_id", dimension, "weight / head.members AS weight"
        )

    def dots(self, cells: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return ``(*key, square, dots)``: each non-zero vector's dot products with the sums."""
        return self.sums.multiply(cells, key, dots="weight * {entry}").filter(
            "square > 0"
        )


class SparseSpace:
    """Sparse vectors as ``(key, dimension, weight)`` cells; ``rows`` has one row per key."""

    def __init__(
        self, rows: DataFrame, cells: DataFrame, key: str, dimension: str = "term"
    ):
        self.spark = rows.sparkSession
        self._rows = rows
        self._cells = cells.select(key, dimension, "weight")
        self._key = key
        self._dimension = dimension
        self._last_asked = (None, False)
        self._last_choices = None

    @classmethod
    @contextmanager
    def for_passes(
        cls, rows: DataFrame, cells: DataFrame, key: str
    ) -> Iterator["SparseSpace"]:
        """Yield a space whose saved cells are cached by key, avoiding a shuffle per iteration."""
        with cached_by(cells.select(key, "term", "weight"), key) as cached_cells:
            yield cls(rows, cached_cells, key)

    def load(self, cells: DataFrame) -> SparseCentroids:
        ids = collect_groups(cells.select("cluster_id").distinct(), "centroids")
        sizes = {cluster_id: 1 for (cluster_id,) in ids}
        return SparseCentroids.of_groups(cells, "cluster_id", sizes, on=self._dimension)

    def cells(self, centroids: SparseCentroids) -> DataFrame:
        return centroids.cells()

    def assign(
        self, centroids: SparseCentroids, least_similar: bool = False
    ) -> DataFrame:
        assigned = self._choices(centroids, least_similar)
        if not assigned.filter("is_close").isEmpty():
            recomputed = assigned.drop("distance").join(
                self._distances(assigned, centroids), self._key
            )
            assigned = assigned.filter("NOT is_close").unionByName(recomputed)
        assigned = assigned.select(self._key, "cluster_id", "similarity", "distance")
        return self._rows.join(assigned, self._key, "left")

    def lengths(self) -> DataFrame:
        """Return the non-zero vectors' norms as ``(key, length)``, from the latest assignment."""
        return self._last_choices.select(self._key, "length")

    def advance(
        self,
        runs: Sequence[SparseCentroids],
        least_similar: bool = False,
        path: str | None = None,
    ) -> list[IterationResult]:
        """Run one iteration per run. With a single run, the new sums can be saved at ``path``."""
        return [self._advance(centroids, least_similar, path) for centroids in runs]

    def _advance(
        self, centroids: SparseCentroids, least_similar: bool, path: str | None
    ) -> IterationResult:
        assigned = self._choices(centroids, least_similar)
        # A shuffle hash join on one slot per vector avoids sorting all the cells by key.
        assigned_cells = self._cells.join(
            assigned.select(self._key, "slot").hint("shuffle_hash"), self._key
        )

        def compute_sizes_and_loss() -> tuple[dict, float]:
            aggregates = F.count("*"), F.sum("distance"), F.bool_or("is_close")
            clusters = sorted(assigned.groupBy("slot").agg(*aggregates).collect())
            loss = sum((distance or 0.0 for _, _, distance, _ in clusters), 0.0)
            if any(has_close for *_, has_close in clusters):
                loss += (
                    self._distances(assigned, centroids)
                    .agg(F.sum("distance"))
                    .first()[0]
                )
            return {
                centroids.ids[slot]: members for slot, members, *_ in clusters
            }, loss

        def compute_sums() -> TermMatrix:
            num_columns = len(centroids.ids)
            return TermMatrix.save(
                assigned_cells, num_columns, self._dimension, path, for_same_cells=True
            )

        sums, (sizes, loss) = run_together(
            self.spark, compute_sums, compute_sizes_and_loss
        )
        members = [sizes.get(cluster_id, 0) for cluster_id in centroids.ids]
        return IterationResult(
            SparseCentroids(sums, centroids.ids, centroids.id_type, members),
            sizes,
            loss,
        )

    def _choices(self, centroids: SparseCentroids, least_similar: bool) -> DataFrame:
        """Return the cluster assignments, memoized so the report after an iteration reuses them."""
        if self._last_asked[0] is not centroids or self._last_asked[1] != least_similar:
            self._last_choices = materialize(
                self._choose(centroids, least_similar), "choices"
            )
            self._last_asked = centroids, least_similar
        return self._last_choices

    def _choose(self, centroids: SparseCentroids, least_similar: bool) -> DataFrame:
        def score_centroid(centroid: Column) -> Column:
            cosine = F.col("shadows")[centroid["slot"]] / F.col("length")
            sort_key = F.round(cosine if least_similar else -cosine, COSINE_DECIMALS)
            return F.struct(sort_key, centroid.alias("head"), cosine.alias("cosine"))

        nonzero_centroids = F.filter(
            centroids.heads(), lambda centroid: centroid["length"] > 0
        )
        projection_expr = "weight * try_divide({entry}, {length})"
        best_matches = (
            centroids.sums.multiply(
                self._cells, [self._key], with_length=True, shadows=projection_expr
            )
            .filter((F.col("length") > 0) & any(centroids.sums.lengths))
            .withColumn(
                "best", F.array_min(F.transform(nonzero_centroids, score_centroid))
            )
        )
        vector_norm = F.col("length")
        centroid_norm = F.expr("best.head.length / best.head.members")
        squared_norm_sum = vector_norm * vector_norm + centroid_norm * centroid_norm
        squared_distance = squared_norm_sum - 2 * vector_norm * centroid_norm * F.col(
            "best.cosine"
        )
        is_close = squared_distance < _NEAR_ZERO_THRESHOLD * squared_norm_sum
        return best_matches.select(
            self._key,
            "length",
            "best.head.slot",
            "best.head.cluster_id",
            F.col("best.cosine").alias("similarity"),
            F.when(~is_close, F.sqrt(squared_distance)).alias("distance"),
            is_close.alias("is_close"),
        )

    def _distances(self, assigned: DataFrame, centroids: SparseCentroids) -> DataFrame:
        """Return full-precision ``(key, distance)`` for the vectors close to their centroid.

        Terms missing from a vector contribute the centroid's total squared weight minus its squared
        weight on shared terms. To avoid catastrophic cancellation in that subtraction, each square
        is split into a coarse part, which sums exactly, and a fine remainder.
        """
        centroid = centroids.heads()[F.col("slot")]
        join_key = F.struct("slot", self._dimension)
        mean = F.col("weight") / centroid["members"]
        rounding_offset = 4 * centroid["square"] / centroid["members"] ** 2
        coarse = mean * mean + rounding_offset - rounding_offset
        columns = {
            "_entry": join_key,
            "mean": mean,
            "coarse": coarse,
            "fine": mean * mean - coarse,
        }
        means = Lookup.save(centroids.sums.cells().withColumns(columns), "_entry")
        totals = means.table.groupBy("slot").agg(
            F.sum("coarse").alias("all_coarse"), F.sum("fine").alias("all_fine")
        )
        close_cells = self._cells.join(
            assigned.filter("is_close").select(self._key, "slot"), self._key
        )
        close_cells = close_cells.withColumn("_entry", join_key)
        return (
            means.attach(
                close_cells, "mean", "coarse", "fine", spread_by=[self._key], how="left"
            )
            .fillna(0.0, ["mean", "coarse", "fine"])
            .join(F.broadcast(totals), "slot")
            .groupBy(self._key, "all_coarse", "all_fine")
            .agg(
                F.expr("sum(pow(weight - mean, 2)) AS met"),
                F.expr(
                    "(all_coarse - sum(coarse)) + (all_fine - sum(fine)) AS lacking"
                ),
            )
            .selectExpr(self._key, "sqrt(met + greatest(lacking, 0)) AS distance")
        )


class SparseIterationCheckpoint(IterationCheckpoint):
    """A checkpoint that writes each iteration's sums directly to that iteration's directory."""

    def _save(
        self,
        space: SparseSpace,
        centroids: SparseCentroids,
        least_similar: bool,
        path: str,
    ) -> tuple[IterationResult, Any]:
        (result,) = space.advance([centroids], least_similar, path)
        return result, result.centroids.summary()

    def _open(self, space: SparseSpace, path: str, metadata: Any) -> SparseCentroids:
        return SparseCentroids.load(space.spark, path, metadata)
