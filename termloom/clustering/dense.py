"""Cosine k-means on dense array vectors, with centroids small enough to send to every task."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termloom.clustering.blocks import (
    column_to_matrix,
    row_norms,
    sum_over_blocks,
    sum_rows_by_group,
    normalize_rows,
)
from termloom.clustering.kmeans import (
    COSINE_DECIMALS,
    Centroids,
    VectorSpace,
    IterationResult,
)
from termloom.clustering.sparse import SparseSpace
from termloom.functions.expressions import typed_literal
from termloom.operators.vectors import vector_cells
from termloom.plans.bounded import collect_if_few
from termloom.plans.concurrency import run_together
from termloom.plans.sizing import model_size_limit

# Approximate upper bound on the number of cosine similarities a task holds in memory at once.
_COSINES_AT_ONCE = 2**22


@dataclass(frozen=True)
class DenseCentroids:
    """Non-zero centroids stored as matrix rows, sorted by ascending id."""

    ids: list
    matrix: np.ndarray

    def choose(
        self, block: np.ndarray, least: bool
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the index, cosine similarity and distance of the centroid assigned to each row."""
        # Deduplicate the normalized centroids, keeping the first. A matrix product can differ in
        # the last digit for duplicates, which would break the tie wrongly at a rounding boundary.
        unit_centroids = normalize_rows(self.matrix)
        candidates = np.sort(np.unique(unit_centroids, axis=0, return_index=True)[1])
        indices, similarities = [], []
        for chunk in np.array_split(
            block, 1 + len(block) * len(candidates) // _COSINES_AT_ONCE
        ):
            cosines = normalize_rows(chunk) @ unit_centroids[candidates].T
            best = (np.argmin if least else np.argmax)(
                cosines.round(COSINE_DECIMALS), axis=1
            )
            indices.append(candidates[best])
            similarities.append(cosines[np.arange(len(chunk)), best])
        indices = np.concatenate(indices)
        return (
            indices,
            np.concatenate(similarities),
            row_norms(block - self.matrix[indices]),
        )


class DenseSpace:
    """Dense vectors in the ``weights`` column. Each iteration scans them once without shuffling them."""

    def __init__(self, vectors: DataFrame, width: int, id_type: str = "string"):
        self.spark = vectors.sparkSession
        self._vectors = vectors
        self._width = width
        self._id_type = id_type

    def load(self, cells: DataFrame) -> DenseCentroids:
        table = cells.select("cluster_id", "idx", "weight").toArrow()
        ids, row_idx = np.unique(table["cluster_id"].to_numpy(), return_inverse=True)
        matrix = np.zeros((len(ids), self._width))
        matrix[row_idx, table["idx"].to_numpy()] = table["weight"].to_numpy()
        return DenseCentroids(ids.tolist(), matrix)

    def cells(self, centroids: DenseCentroids) -> DataFrame:
        row_idx, col_idx = np.nonzero(centroids.matrix)
        table = pa.table(
            {
                "cluster_id": pa.array(centroids.ids).take(row_idx),
                "idx": col_idx,
                "weight": centroids.matrix[row_idx, col_idx],
            }
        )
        schema = StructType.fromDDL(
            f"cluster_id {self._id_type}, idx int, weight double"
        )
        return self.spark.createDataFrame(table, schema).coalesce(1)

    def assign(self, centroids: DenseCentroids, least: bool = False) -> DataFrame:
        width = self._width

        @F.arrow_udf("slot long, similarity double, distance double")
        def assign_batch(weights: pa.Array) -> pa.Array:
            block = column_to_matrix(weights, width)
            is_unassigned = ~block.any(axis=1) | (not centroids.ids)
            if is_unassigned.all():
                arrays = (
                    np.zeros(len(block), np.int64),
                    np.zeros(len(block)),
                    np.zeros(len(block)),
                )
            else:
                arrays = centroids.choose(block, least)
            field_names = ["slot", "similarity", "distance"]
            return pa.StructArray.from_arrays(
                arrays, field_names, mask=pa.array(is_unassigned)
            )

        ids = typed_literal(centroids.ids, f"array<{self._id_type}>")
        return self._vectors.withColumn("best", assign_batch("weights")).select(
            *self._vectors.columns,
            ids[F.col("best.slot")].alias("cluster_id"),
            "best.similarity",
            "best.distance",
        )

    def advance(
        self, runs: Sequence[DenseCentroids], least: bool = False
    ) -> list[IterationResult]:
        def aggregate_block(block: np.ndarray) -> np.ndarray:
            """Return one row per centroid of each run: member count, distance sum and vector sum."""
            block = block[block.any(axis=1)]
            sums = []
            for run in filter(lambda run: run.ids, runs):
                indices, _, distances = run.choose(block, least)
                rows = np.column_stack([np.ones(len(block)), distances, block])
                sums.append(sum_rows_by_group(indices, rows, len(run.ids)))
            return np.concatenate(sums)

        end_offsets = np.cumsum([len(run.ids) for run in runs])
        if end_offsets[-1] == 0:
            return [IterationResult(run, {}, 0.0) for run in runs]
        totals = sum_over_blocks(
            self._vectors,
            self._width,
            (end_offsets[-1], self._width + 2),
            aggregate_block,
        )
        return [
            _build_iteration_result(run.ids, part)
            for run, part in zip(runs, np.split(totals, end_offsets[:-1]))
        ]


def vector_space(
    vectors: DataFrame, key: str, width: int, *initial_dfs: DataFrame
) -> tuple[VectorSpace, list[Centroids]]:
    """Select a dense or sparse space for vectors with a unique ``key`` and load the initial centroids.

    Each of ``initial_dfs`` has rows of ``cluster_id`` and non-zero ``weights``. If together they
    fit within the model size limit, they are collected and sent to every task. Otherwise they stay
    in a table that is joined to the vectors on the dimension index.
    """
    spark = vectors.sparkSession
    max_rows = model_size_limit(spark) // (max(width, 1) * len(initial_dfs))
    collect_fns = [
        partial(collect_if_few, df.select("cluster_id", "weights"), max_rows)
        for df in initial_dfs
    ]
    collected = run_together(spark, *collect_fns)
    if None in collected:
        space = SparseSpace(vectors, vector_cells(vectors, key), key, "idx")
        return space, [space.load(vector_cells(df, "cluster_id")) for df in initial_dfs]

    id_type = initial_dfs[0].schema["cluster_id"].dataType.simpleString()
    return DenseSpace(vectors, width, id_type), [
        _to_dense_centroids(rows, width) for rows in collected
    ]


def _to_dense_centroids(rows: list[Row], width: int) -> DenseCentroids:
    weights_by_id = dict(sorted(rows))
    return DenseCentroids(
        list(weights_by_id),
        np.reshape(list(weights_by_id.values()), (len(weights_by_id), width)),
    )


def _build_iteration_result(ids: list, totals: np.ndarray) -> IterationResult:
    counts = totals[:, 0]
    distances = totals[:, 1]
    sums = totals[:, 2:]
    nonzero_idx = np.flatnonzero(sums.any(axis=1))
    centroids = DenseCentroids(
        [ids[i] for i in nonzero_idx], sums[nonzero_idx] / counts[nonzero_idx, None]
    )
    cluster_sizes = {ids[i]: int(counts[i]) for i in np.flatnonzero(counts)}
    return IterationResult(centroids, cluster_sizes, float(distances.sum()))
