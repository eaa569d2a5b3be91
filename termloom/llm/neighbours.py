"""Approximate nearest neighbour search by inner product, using multiprobe cross-polytope LSH."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termloom.llm.batches import matrix_to_lists, lists_to_matrix
from termloom.llm.cell_search import search_cell
from termloom.llm.cross_polytope import CrossPolytopeHash
from termloom.llm.probe_plans import ProbePlan, GroundTruth, plan_probes
from termloom.llm.reranking import SCORES_SCHEMA, top_k_matches
from termloom.plans.lookup import Lookup
from termloom.plans.ordering import top_per_group
from termloom.plans.skew import count_rows_per_key
from termloom.workspace.scratch import materialize

_MIN_CELL_BITS = 3
_ROWS_PER_BUCKET = 2
_BANDS_PER_DOUBLING = 4
_VALUES_PER_BATCH = 2**20


class NeighbourIndex:
    """A two-level LSH index over ``(vec_id, embedding)`` rows.

    A coarse hash partitions the rows into *cells* of about ``cell_rows``, so each row is shuffled
    once, and each query once per probed cell. Within a cell, ``tables`` fine hashes select the
    candidates to score. The hashes depend only on direction, so rows are grouped into *bands* of
    similar norm, and bands with larger norms get more probes. A cell with more than ``tile_rows``
    rows or queries is searched in tiles of that size rather than truncated.

    Indexed rows and queries are skipped if the id is null or the vector is null, all zero, or
    contains a null or non-finite value. Shorter vectors are zero-padded. Rows that share an id are
    treated as one item with their maximum score. Other columns are ignored.
    """

    def __init__(
        self,
        vectors: DataFrame,
        tables: int = 32,
        cell_rows: int = 2**14,
        tile_rows: int = 2**15,
        seed: int = 0,
    ):
        valid_df = _filter_valid_vectors(vectors)
        count, dimensions = valid_df.agg(
            F.count("*"), F.max(F.size("embedding"))
        ).first()
        cell_bits = max((count // cell_rows).bit_length(), _MIN_CELL_BITS)
        bucket_bits = max(((count >> cell_bits) // _ROWS_PER_BUCKET).bit_length(), 1)
        self._cells = CrossPolytopeHash(dimensions or 1, cell_bits, 1, seed)
        self._buckets = CrossPolytopeHash(
            dimensions or 1, bucket_bits, tables, seed + 1
        )
        self._tile_rows, self._seed = tile_rows, seed
        self._rows = materialize(self._with_cells(valid_df, 1), "cells")
        self._scored = vectors.sparkSession.sparkContext.accumulator(0)

    @property
    def pairs_scored(self) -> int:
        """The number of LSH candidate pairs scored so far, for comparison with brute force."""
        return self._scored.value

    def search(
        self, queries: DataFrame, k: int, recall: float = 0.95, sample_size: int = 256
    ) -> DataFrame:
        """Return each query's top ``k`` as ``(query_id, rank, vec_id, score)``, excluding itself.

        Scores are exact inner products in double precision, and ties go to the smaller id. Probe
        depth is tuned on ``sample_size`` queries to reach the target ``recall``. Queries with fewer
        than ``k`` results fall back to brute force over progressively more cells, up to all of them.
        """
        if k < 1 or not 0 < recall <= 1:
            raise ValueError("k must be positive, and the recall above 0 and at most 1")
        hash_family = self._buckets
        pair_counter = self._scored
        truncated = F.slice("embedding", 1, hash_family.dimensions).alias("embedding")
        pending = _filter_valid_vectors(
            _filter_valid_vectors(queries).select("vec_id", truncated)
        )
        candidates = self._contenders(k)
        plan = self._plan(pending, candidates, k, recall, sample_size)

        def search_lsh(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
            matches, n_pairs = search_cell(
                tile_queries, tile_candidates, hash_family, plan.buckets, k
            )
            pair_counter.add(n_pairs)
            return matches

        def search_brute_force(
            tile_queries: pa.Table, tile_candidates: pa.Table
        ) -> pa.Table:
            return top_k_matches(
                tile_queries, tile_candidates, hash_family.dimensions, k
            )

        probed_df = candidates.filter(F.col("band").isin(list(plan.buckets)))
        lsh_matches = self._meet(pending, probed_df, plan.cells, search_lsh)
        top_k = materialize(_merge_top_k(lsh_matches, k), "best")
        n_cells = 0
        while n_cells < self._cells.buckets:
            completed = top_k.filter(F.col("rank") == k).select(
                F.col("query_id").alias("vec_id")
            )
            pending = materialize(
                pending.join(completed, "vec_id", "left_anti"), "short-queries"
            )
            if pending.isEmpty():
                break
            n_cells = min(8 * max(n_cells, 1), self._cells.buckets)
            new_matches = self._meet(pending, candidates, n_cells, search_brute_force)
            top_k = materialize(
                _merge_top_k(top_k.drop("rank").unionByName(new_matches), k), "best"
            )
        return top_k

    def _contenders(self, k: int) -> DataFrame:
        """Return rows that can reach a top ``k``: the ``k + 1`` lowest ids per distinct vector."""
        hashed_df = self._rows.withColumn("digest", F.xxhash64("embedding"))
        hot_keys = Lookup.save(
            count_rows_per_key(hashed_df, "digest").filter(F.col("_rows") > k + 1),
            "digest",
        )
        if hot_keys.table.isEmpty():
            return self._rows
        duplicates = hot_keys.attach(hashed_df, spread_by=["vec_id"])
        capped_df = top_per_group(
            duplicates, ["embedding"], ["vec_id"], k + 1, "place"
        ).drop("place")
        remaining_df = hot_keys.attach(hashed_df, spread_by=["vec_id"], how="left_anti")
        return remaining_df.unionByName(materialize(capped_df, "first-copies")).drop(
            "digest"
        )

    def _plan(
        self,
        queries: DataFrame,
        candidates: DataFrame,
        k: int,
        recall: float,
        sample_size: int,
    ) -> ProbePlan:
        """Build a probe plan from the brute-force nearest neighbours of a sample of queries."""
        dimensions = self._cells.dimensions
        sample_key = F.xxhash64(F.lit(self._seed), "vec_id", "embedding")
        sample = queries.orderBy(sample_key).limit(sample_size).toArrow()

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from top_k_matches(
                    sample, pa.table(batch), dimensions, k
                ).to_batches()

        nearest = _merge_top_k(
            candidates.select("vec_id", "embedding").mapInArrow(
                score_partition, SCORES_SCHEMA
            ),
            k,
        )
        pairs = candidates.join(F.broadcast(nearest), "vec_id").groupBy(
            "query_id", "vec_id"
        )
        max_band_row = F.max(F.struct("band", "embedding")).alias("row")
        true_neighbours = pairs.agg(max_band_row).select("query_id", "row.*").toArrow()
        if not len(true_neighbours):
            return ProbePlan(1, {})
        ground_truth = GroundTruth(
            lists_to_matrix(sample["embedding"].combine_chunks(), dimensions),
            pc.index_in(true_neighbours["query_id"], sample["vec_id"]).to_numpy(),
            lists_to_matrix(true_neighbours["embedding"].combine_chunks(), dimensions),
            true_neighbours["band"].to_numpy(),
        )
        # Safe to collect: doubles span about 2,100 powers of two, which bounds the number of bands.
        band_sizes = dict(candidates.groupBy("band").count().collect())
        return plan_probes(ground_truth, self._cells, self._buckets, band_sizes, recall)

    def _meet(
        self,
        queries: DataFrame,
        candidates: DataFrame,
        n_cells: int,
        search_tile: Callable[[pa.Table, pa.Table], pa.Table],
    ) -> DataFrame:
        """Cogroup each query with the rows of its top ``n_cells`` cells and search each tile."""
        columns = "vec_id", "embedding", "band"
        index_df = candidates.select(*columns, F.explode("cells").alias("cell"))
        probe_df = materialize(self._with_cells(queries, n_cells), "visits")
        probe_df = probe_df.select(*columns, F.explode("cells").alias("cell"))

        def count_blocks(df: DataFrame, name: str) -> DataFrame:
            return df.groupBy("cell").agg(
                F.ceil(F.count("*") / self._tile_rows).alias(name)
            )

        block_counts = count_blocks(index_df, "member_blocks").join(
            count_blocks(probe_df, "visitor_blocks"), "cell"
        )
        block_lookup = Lookup.save(block_counts, "cell")
        tile_keys = ["cell", "member", "visitor"]

        def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
            """Hash each row to a block on its side and replicate it across the other's blocks."""
            df = block_lookup.attach(
                df, "member_blocks", "visitor_blocks", spread_by=["vec_id"]
            )
            return df.select(
                *columns,
                "cell",
                F.pmod(
                    F.xxhash64("vec_id", "embedding"), F.col(f"{side}_blocks")
                ).alias(side),
                F.explode(
                    F.sequence(F.lit(0), F.col(f"{other_side}_blocks") - 1)
                ).alias(other_side),
            )

        return (
            assign_tiles(probe_df, "visitor", "member")
            .groupBy(tile_keys)
            .cogroup(assign_tiles(index_df, "member", "visitor").groupBy(tile_keys))
            .applyInArrow(search_tile, SCORES_SCHEMA)
        )

    def _with_cells(self, df: DataFrame, n_cells: int) -> DataFrame:
        """Deduplicate rows and add their norm ``band`` and ``cells`` to probe, own cell first."""
        hash_family = self._cells
        chunk_size = max(_VALUES_PER_BATCH // max(n_cells, hash_family.dimensions), 1)

        def add_band_and_cells(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in (
                part
                for batch in batches
                for part in pa.table(batch).to_batches(chunk_size)
            ):
                vectors = lists_to_matrix(chunk["embedding"], hash_family.dimensions)
                banded = chunk.append_column(
                    "band", pa.array(_compute_norm_bands(vectors))
                )
                yield banded.append_column(
                    "cells", matrix_to_lists(hash_family.probe(vectors, n_cells)[:, 0])
                )

        new_columns = (
            "CAST(NULL AS int) AS band",
            "CAST(NULL AS array<bigint>) AS cells",
        )
        return df.distinct().mapInArrow(
            add_band_and_cells, df.selectExpr("*", *new_columns).schema
        )


def _compute_norm_bands(vectors: np.ndarray) -> np.ndarray:
    """Bucket vector norms on a logarithmic scale, with band 0 centred on unit vectors."""
    max_abs = np.abs(vectors).max(axis=1)
    log2_norms = np.log2(max_abs) + np.log2(
        np.linalg.norm(vectors / max_abs[:, None], axis=1)
    )
    return np.rint(_BANDS_PER_DOUBLING * log2_norms).astype(np.int32)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    df = vectors.select(F.col("vec_id").cast("bigint"), "embedding")
    return df.filter(F.isnotnull("vec_id") & is_finite & is_nonzero)


def _merge_top_k(scores: DataFrame, k: int) -> DataFrame:
    """Merge the matches from all hash tables and tiles into the top ``k`` for each query."""
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        scores.groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )
