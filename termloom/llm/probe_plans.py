"""Tune multi-probe LSH depths using the ground-truth neighbours of a sample of queries."""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

from termloom.llm.cross_polytope import CrossPolytopeHash

# Fraction of the allowed misses (1 - recall) allocated to cell selection.
_CELL_MISS_FRACTION = 0.2
_PROBES_PER_BATCH = 2**15


class GroundTruth(NamedTuple):
    """Sampled queries, plus the query index (``owners``), vector and band of each true neighbour."""

    queries: np.ndarray
    owners: np.ndarray
    neighbours: np.ndarray
    bands: np.ndarray


class ProbePlan(NamedTuple):
    """The number of ``cells`` to probe per query, and of ``buckets`` per table for each band.

    Bands that get no probes are omitted.
    """

    cells: int
    buckets: dict[int, int]


def plan_probes(
    ground_truth: GroundTruth,
    cell_hash: CrossPolytopeHash,
    bucket_hash: CrossPolytopeHash,
    band_sizes: Mapping[int, int],
    recall: float,
) -> ProbePlan:
    """Return the plan that reaches the target ``recall`` on the sample by scoring the fewest rows.

    A probe's cost is the row count of its band, so bands of low-norm vectors, which are rarely top
    matches, get few probes or none. The per-row penalty is lowered until the target is met.
    """
    cell_ranks = _probes_to_first_hit(cell_hash, ground_truth)
    bucket_ranks = _probes_to_first_hit(bucket_hash, ground_truth)
    bands = ground_truth.bands
    num_cells = np.quantile(
        cell_ranks, 1 - (1 - recall) * _CELL_MISS_FRACTION, method="higher"
    )
    depths_by_band = {
        band: np.append(
            0, np.sort(bucket_ranks[(bands == band) & (cell_ranks <= num_cells)])
        )
        for band in np.unique(bands).tolist()
    }
    row_penalty = float(len(bucket_ranks))
    while True:
        hits = {
            band: int(
                (
                    np.arange(len(depths)) - row_penalty * band_sizes[band] * depths
                ).argmax()
            )
            for band, depths in depths_by_band.items()
        }
        if sum(hits.values()) >= recall * len(bucket_ranks):
            return ProbePlan(
                int(num_cells),
                {b: int(depths_by_band[b][n]) for b, n in hits.items() if n},
            )
        row_penalty *= 0.95


def _probes_to_first_hit(
    hash_family: CrossPolytopeHash, ground_truth: GroundTruth
) -> np.ndarray:
    """Return the minimum number of probes per table needed to find each neighbour."""
    neighbour_buckets = hash_family.probe(ground_truth.neighbours, 1)
    ranks = np.zeros(len(ground_truth.owners), int)
    num_probes = 8
    while len(pending_queries := np.unique(ground_truth.owners[ranks == 0])):
        num_probes = min(4 * num_probes, hash_family.buckets)
        batch_size = max(_PROBES_PER_BATCH // num_probes, 1)
        for batch in np.split(
            pending_queries, range(batch_size, len(pending_queries), batch_size)
        ):
            for query_index, probed_buckets in zip(
                batch, hash_family.probe(ground_truth.queries[batch], num_probes)
            ):
                is_hit = (
                    probed_buckets
                    == neighbour_buckets[ground_truth.owners == query_index]
                ).any(axis=1)
                ranks[ground_truth.owners == query_index] = (
                    is_hit.argmax(axis=1) + 1
                ) * is_hit.any(axis=1)
    return ranks
