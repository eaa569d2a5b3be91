"""Approximate nearest neighbour search over document vectors, avoiding an all-pairs comparison.

Vectors are sorted by their highest-weight dimensions, which places similar vectors close together,
and are compared only within blocks of that ordering. Several orderings, each with random dimension
scaling, give a pair several chances to share a block. Blocks are assigned by rank, so their size
is unaffected by data skew and the cost is linear in the number of vectors.

Search quality depends on the data, so it is measured against an exact search for a small sample of
probe vectors, and more orderings are added until the probes reach the target quality. If all
attempts are exhausted first, the search falls back to comparing progressively more pairs of
blocks, up to an exhaustive search.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.clustering.blocks import (
    matrix_to_column,
    column_to_matrix,
    normalize_rows,
)
from termloom.clustering.kmeans import COSINE_DECIMALS
from termloom.clustering.seeding import DEFAULT_SEED
from termloom.functions.expressions import typed_literal
from termloom.plans.concurrency import run_together
from termloom.plans.lookup import Lookup
from termloom.plans.ordering import top_per_group, with_running_totals
from termloom.workspace.scratch import materialize

NEIGHBOURS = 5
# Fraction of the exact search's total similarity that the probes must reach.
QUALITY = 0.95
# Block size for each attempt. Later attempts run only if the target quality has not been reached.
BLOCK_SIZES = (512, 1024, 2048, 2048, 4096, 4096, 4096, 4096)

_ORDERS_PER_ATTEMPT = 4
_SORT_DIMENSIONS = 5
_PROBES = 256
_PAIRS = "original string, related_line_id bigint, similarity double"


def find_related_documents(
    vectors: DataFrame, width: int, k: int = NEIGHBOURS
) -> DataFrame:
    """Return ``(line_id, related_rank, related_line_id, similarity)`` for non-zero vectors.

    Each vector is matched with up to ``k`` vectors from other documents. The reported cosine
    similarities are exact and positive.
    """
    # Duplicate vectors within a document have the same neighbours and cannot match each other.
    # They share one "original" key, and only k are kept, as no other vector can match more.
    vectors = vectors.withColumn(
        "original", F.concat_ws(" ", "doc", F.xxhash64("weights"))
    )
    candidates = materialize(
        top_per_group(vectors, ["original"], ["line_id"], k, "copy"), "originals"
    )
    neighbours, (probe_keys, exact_total) = run_together(
        vectors.sparkSession,
        lambda: Lookup.save(
            _best(_search_blocks(candidates, width, k, attempt=0), k), "original"
        ),
        lambda: _sample_exact_neighbours(candidates, width, k),
    )

    is_probe = F.array_contains(
        typed_literal(probe_keys, "array<string>"), F.col("original")
    )
    searches = _iter_additional_searches(candidates, width, k)
    while _total_similarity(neighbours.table.filter(is_probe)) < QUALITY * exact_total:
        pairs = next(searches)
        neighbours = Lookup.save(
            _best(pairs.union(neighbours.table.select(pairs.columns)), k), "original"
        )

    columns = ["related_rank", "related_line_id", "similarity"]
    return neighbours.attach(vectors, *columns, spread_by=["line_id"]).select(
        "line_id", *columns
    )


def _iter_additional_searches(
    candidates: DataFrame, width: int, k: int
) -> Iterator[DataFrame]:
    """Yield the results of further searches until every pair of vectors has been compared."""
    for attempt in range(1, len(BLOCK_SIZES)):
        yield _search_blocks(candidates, width, k, attempt)

    block_size = BLOCK_SIZES[-1]
    ranked = with_running_totals(candidates, ["line_id"], place=F.lit(1))
    blocked = ranked.withColumn("block", F.expr(f"(place - 1) DIV {block_size}"))
    num_blocks = -(-candidates.count() // block_size)
    for exponent in range(num_blocks.bit_length()):
        min_shift = 2**exponent - 1
        max_shift = min(2 ** (exponent + 1) - 1, num_blocks) - 1
        queries = blocked.withColumn(
            "shift", F.explode(F.sequence(F.lit(min_shift), F.lit(max_shift)))
        )
        shifted = queries.withColumn(
            "block", (F.col("block") + F.col("shift")) % num_blocks
        )
        block_pairs = queries.groupBy("shift", "block").cogroup(
            shifted.groupBy("shift", "block")
        )
        yield block_pairs.applyInArrow(
            lambda left, right: _find_top_k_similar(left, right, width, k), _PAIRS
        )


def _search_blocks(
    candidates: DataFrame, width: int, k: int, attempt: int
) -> DataFrame:
    # With these scale factors, a dimension ranks first with probability proportional to weight^4.
    rng = np.random.default_rng([DEFAULT_SEED, attempt])
    scale_factors = rng.exponential(size=(_ORDERS_PER_ATTEMPT, width)) ** -0.25

    def compute_sort_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = column_to_matrix(batch["weights"], width)
            for order_no, scale in enumerate(scale_factors):
                top_dims = np.argsort(-np.abs(matrix) * scale, axis=1)[
                    :, :_SORT_DIMENSIONS
                ]
                is_negative = np.take_along_axis(matrix, top_dims, axis=1) < 0
                yield pa.record_batch(
                    {
                        "order_no": np.full(len(matrix), order_no),
                        "heaviest": matrix_to_column(2 * top_dims + is_negative),
                        "line_id": batch["line_id"],
                    }
                )

    def search_block(block: pa.Table) -> pa.Table:
        return _find_top_k_similar(block, block, width, k)

    sort_keys = candidates.select("line_id", "weights").mapInArrow(
        compute_sort_keys, "order_no long, heaviest array<long>, line_id long"
    )
    order_by = ["order_no", "heaviest", F.xxhash64("line_id", "order_no"), "line_id"]
    ranked = with_running_totals(
        materialize(sort_keys, "sort-keys"), order_by, place=F.lit(1)
    )
    blocks = ranked.selectExpr(
        "line_id", "order_no", f"place DIV {BLOCK_SIZES[attempt]} AS block"
    )
    return (
        candidates.join(blocks, "line_id")
        .groupBy("order_no", "block")
        .applyInArrow(search_block, _PAIRS)
    )


def _sample_exact_neighbours(
    candidates: DataFrame, width: int, k: int
) -> tuple[list[str], float]:
    """Return sampled probe keys and their exact neighbours' total similarity, found in one scan."""
    probes = (
        candidates.filter("copy = 1")
        .orderBy(F.xxhash64("original"))
        .limit(_PROBES)
        .toArrow()
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_top_k_similar(
                probes, pa.table(batch), width, k
            ).to_batches()

    exact_neighbours = _best(candidates.mapInArrow(search_partition, _PAIRS), k)
    return probes["original"].to_pylist(), _total_similarity(exact_neighbours)


def _find_top_k_similar(
    queries: pa.Table, candidates: pa.Table, width: int, k: int
) -> pa.Table:
    """Return each query's top ``k`` candidates from other documents with positive similarity."""
    query_matrix, candidate_matrix = (
        normalize_rows(column_to_matrix(table["weights"].combine_chunks(), width))
        for table in (queries, candidates)
    )
    query_docs, candidate_docs = (
        pc.index_in(table["doc"], queries["doc"]).fill_null(-1).to_numpy()
        for table in (queries, candidates)
    )
    similarities = query_matrix @ candidate_matrix.T
    similarities[query_docs[:, None] == candidate_docs] = 0
    k = min(k, len(candidate_matrix))
    query_indices = np.repeat(np.arange(len(query_matrix)), k)
    candidate_indices = np.argpartition(similarities, -k, axis=1)[:, -k:].ravel()
    pairs = {
        "original": queries["original"].take(query_indices),
        "related_line_id": candidates["line_id"].take(candidate_indices),
        "similarity": similarities[query_indices, candidate_indices],
    }
    return pa.table(pairs).filter(pairs["similarity"].round(COSINE_DECIMALS) > 0)


def _best(pairs: DataFrame, k: int) -> DataFrame:
    deduplicated = pairs.groupBy("original", "related_line_id").agg(
        F.max("similarity").alias("similarity")
    )
    order_by = [F.round("similarity", COSINE_DECIMALS).desc(), "related_line_id"]
    return top_per_group(deduplicated, ["original"], order_by, k, "related_rank")


def _total_similarity(pairs: DataFrame) -> float:
    return pairs.agg(F.sum("similarity")).first()[0] or 0.0
