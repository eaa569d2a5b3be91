"""Exact inner-product scoring of a block of queries against a block of vectors, within one task."""

import numpy as np
import pyarrow as pa

from termloom.llm.batches import lists_to_matrix

SCORES_SCHEMA = "query_id bigint, vec_id bigint, score double"
_MAX_CELLS_PER_BATCH = 2**20
# Conservative bound on a score's rounding error, relative to the magnitude of the products.
_ROUNDING_TOLERANCE = 1e-10


def to_scores_table(
    batches: list[tuple[np.ndarray, np.ndarray, np.ndarray]],
) -> pa.Table:
    """Concatenate batches of query ids, vector ids and scores into a ``SCORES_SCHEMA`` table."""
    empty_batch = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    columns = [np.concatenate(chunks) for chunks in zip(empty_batch, *batches)]
    return pa.table(columns, ["query_id", "vec_id", "score"])


def top_k_matches(
    queries: pa.Table, candidates: pa.Table, dimensions: int, k: int
) -> pa.Table:
    """Return each query's top ``k`` ids by score, excluding its own. Ties go to the smaller id.

    Both tables have ``vec_id`` and ``embedding``. An id with several rows gets its highest score.
    """
    batches = []
    if len(queries) and len(candidates):
        query_ids, query_vectors = _to_ids_and_matrix(queries, dimensions)
        ids, vectors = _to_ids_and_matrix(candidates.sort_by("vec_id"), dimensions)
        batch_size = max(_MAX_CELLS_PER_BATCH // len(ids), 1)
        for start in range(0, len(query_vectors), batch_size):
            batch_slice = slice(start, start + batch_size)
            batches.append(
                _best(
                    query_ids[batch_slice], query_vectors[batch_slice], ids, vectors, k
                )
            )
    return to_scores_table(batches)


def _to_ids_and_matrix(
    table: pa.Table, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    return table["vec_id"].to_numpy(), lists_to_matrix(
        table["embedding"].combine_chunks(), dimensions
    )


def _best(
    query_ids: np.ndarray,
    query_vectors: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shortlist candidates with a matrix product, then rescore each pair to select the top ``k``.

    Rounding in the matrix product depends on a pair's position in the block, so using its scores
    directly would break ties nondeterministically.
    """
    unique_ids, first_row_idx, inverse_idx = np.unique(
        ids, return_index=True, return_inverse=True
    )
    approx_scores = query_vectors @ vectors.T
    is_not_self = query_ids[:, None] != ids
    max_score_by_id = np.maximum.reduceat(
        np.where(is_not_self, approx_scores, -np.inf), first_row_idx, axis=1
    )
    effective_k = min(k, len(unique_ids))
    tolerance = (
        _ROUNDING_TOLERANCE * np.abs(query_vectors).sum(axis=1) * np.abs(vectors).max()
    )
    threshold = (
        np.partition(max_score_by_id, -effective_k, axis=1)[:, -effective_k] - tolerance
    )
    query_idx, row_idx = np.nonzero(is_not_self & (approx_scores >= threshold[:, None]))

    scores = np.zeros(len(query_idx))
    for query_component, vector_component in zip(query_vectors.T, vectors.T):
        scores += query_component[query_idx] * vector_component[row_idx]
    order = np.lexsort((row_idx, -scores, query_idx))
    best_pair_idx = np.unique(
        (query_idx * len(unique_ids) + inverse_idx[row_idx])[order], return_index=True
    )[1]
    order = order[np.sort(best_pair_idx)]
    top_k_idx = order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]
    return query_ids[query_idx[top_k_idx]], ids[row_idx[top_k_idx]], scores[top_k_idx]
