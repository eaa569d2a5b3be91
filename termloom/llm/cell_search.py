"""Multi-probe LSH search within one cell, using hash tables built inside the task."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa

from termloom.llm.batches import lists_to_matrix
from termloom.llm.cross_polytope import CrossPolytopeHash
from termloom.llm.reranking import to_scores_table

_BUCKETS_PER_BATCH = 2**20


class _HashTables:
    """Row indices grouped by hash bucket, searched with a fixed number of probes per table."""

    def __init__(
        self, rows: np.ndarray, bucket_ids: np.ndarray, n_buckets: int, n_probes: int
    ):
        n_tables = bucket_ids.shape[1]
        self._probes = n_probes
        self._rows = rows[np.argsort(bucket_ids, axis=None) // n_tables]
        self._sizes = np.bincount(bucket_ids.ravel(), minlength=n_tables * n_buckets)
        self._ends = np.cumsum(self._sizes)

    def members(self, probe_buckets: np.ndarray) -> np.ndarray:
        buckets = probe_buckets[:, : self._probes].ravel()
        sizes = self._sizes[buckets]
        offsets = np.repeat(self._ends[buckets] - np.cumsum(sizes), sizes)
        return self._rows[offsets + np.arange(len(offsets))]


def search_cell(
    queries: pa.Table,
    rows: pa.Table,
    hash_family: CrossPolytopeHash,
    probes_by_band: Mapping[int, int],
    k: int,
) -> tuple[pa.Table, int]:
    """Return each query's top ``k`` rows from its probed buckets, and the number of pairs scored.

    ``probes_by_band`` maps each ``band`` of the rows to the number of buckets probed per table.
    Candidates are deduplicated across tables, and a row's score does not depend on its position.
    """
    if not len(queries) or not len(rows):
        return to_scores_table([]), 0
    rows = rows.sort_by("vec_id")
    ids = rows["vec_id"].to_numpy()
    bands = rows["band"].to_numpy()
    vectors = lists_to_matrix(
        rows["embedding"].combine_chunks(), hash_family.dimensions
    )
    bucket_ids = hash_family.probe(vectors, 1)[:, :, 0]
    band_tables = [
        _HashTables(
            np.flatnonzero(bands == band),
            bucket_ids[bands == band],
            hash_family.buckets,
            probes_by_band[band],
        )
        for band in np.unique(bands)
    ]
    shortlist_size = k + len(ids) - len(np.unique(ids))

    results, n_scored = [], 0
    max_probes = max(probes_by_band.values())
    for batch in queries.to_batches(
        max(_BUCKETS_PER_BATCH // (max_probes * bucket_ids.shape[1]), 1)
    ):
        query_vectors = lists_to_matrix(batch["embedding"], hash_family.dimensions)
        query_buckets = hash_family.probe(query_vectors, max_probes)
        for query_id, query_vector, probe_buckets in zip(
            batch["vec_id"].to_pylist(), query_vectors, query_buckets
        ):
            is_candidate = np.zeros(len(ids), bool)
            for tables in band_tables:
                is_candidate[tables.members(probe_buckets)] = True
            candidates = np.flatnonzero(is_candidate & (ids != query_id))
            scores = np.einsum(
                "ij,j->i", vectors.take(candidates, axis=0), query_vector
            )
            top_k = _top_unique_indices(ids[candidates], scores, shortlist_size)[:k]
            results.append(
                (np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k])
            )
            n_scored += len(candidates)
    return to_scores_table(results), n_scored


def _top_unique_indices(
    ids: np.ndarray, scores: np.ndarray, shortlist_size: int
) -> np.ndarray:
    """Return the indices of the top ``shortlist_size`` scores plus ties, deduplicated by id."""
    threshold = (
        np.partition(scores, -shortlist_size)[-shortlist_size]
        if len(scores) > shortlist_size
        else -np.inf
    )
    shortlist = np.flatnonzero(scores >= threshold)
    order = shortlist[np.argsort(-scores[shortlist], kind="stable")]
    return order[np.sort(np.unique(ids[order], return_index=True)[1])]
