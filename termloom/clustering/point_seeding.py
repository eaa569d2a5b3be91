"""Fit 2-D cluster centres when no initial centres are provided.

This follows k-means|| (Bahmani et al., "Scalable k-means++", VLDB 2012). A few scans sample
candidate points far from those already sampled. Their clusters form a small, weighted summary of
the data, on which many restarts can be run cheaply. The best result is then refined on all points.
"""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.clustering.points import Centre, assign_points, move_centres
from termloom.clustering.seeding import DEFAULT_SEED

DEFAULT_NUM_CENTRES = 8

_SAMPLING_ROUNDS = 4
_SAMPLES_PER_CENTRE = 6
_NUM_RESTARTS = 50
_MAX_ITERATIONS = 100
# Refinement stops when updating the centres would reduce the cost by less than this fraction.
_MIN_IMPROVEMENT = 0.001
_RANDOM_RESOLUTION = 2**53


def fit_centres(
    points: DataFrame, k: int = DEFAULT_NUM_CENTRES, seed: int = DEFAULT_SEED
) -> list[Centre]:
    """Fit ``k`` centres, or one per distinct position if there are fewer, numbered by x and then y.

    Each centre includes its ``members`` count and ``cost``. Points must have a unique ``line_id``.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    candidates = _sample_candidate_centres(points, k, seed)
    if len(candidates) <= k:
        return _refine_centres(points, candidates, len(candidates))
    (weighted_candidates,) = move_centres(points, [_to_numbered_centres(candidates)])
    return _refine_centres(
        points,
        _cluster_weighted_candidates(
            weighted_candidates, k, np.random.default_rng(seed)
        ),
        k,
    )


def _sample_candidate_centres(
    points: DataFrame, k: int, seed: int
) -> set[tuple[float, float]]:
    """Sample points with probability proportional to squared distance from the nearest candidate.

    Dividing each weight by an exponential variate and taking the largest results gives a weighted
    sample without having to compute the total weight.
    """
    positions: set[tuple[float, float]] = set()
    round_no = 0
    while round_no < _SAMPLING_ROUNDS or len(positions) < k:
        if positions:
            weighted = assign_points(points, _to_numbered_centres(positions)).filter(
                "distance > 0"
            )
        else:
            weighted = points.withColumn("distance", F.lit(1.0))
        random_int = (
            F.pmod(
                F.xxhash64(F.lit(seed), F.lit(round_no), "line_id"),
                _RANDOM_RESOLUTION - 1,
            )
            + 1
        )
        priority = (
            F.col("distance")
            * F.col("distance")
            / -F.log(random_int / _RANDOM_RESOLUTION)
        )
        ranked = weighted.orderBy(priority.desc(), "line_id").select("x", "y")
        if not (sampled := ranked.take(_SAMPLES_PER_CENTRE * k)):
            break
        positions.update(map(tuple, sampled))
        round_no += 1
    return positions


def _cluster_weighted_candidates(
    candidates: list[Centre], k: int, rng: np.random.Generator
) -> set[tuple[float, float]]:
    """Return the best of many weighted k-means++ runs on the candidates (a few dozen per centre)."""
    positions = np.array([(centre.x, centre.y) for centre in candidates])
    weights = np.array([centre.members for centre in candidates], dtype=float)

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((positions[:, None] - centres) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centres, scores = np.empty((0, 2)), weights
        for _ in range(k):
            centres = np.vstack(
                [centres, rng.choice(positions, p=scores / scores.sum())]
            )
            scores = weights * squared_distances(centres).min(axis=1)
        for _ in range(_MAX_ITERATIONS):
            membership = (
                squared_distances(centres).argmin(axis=1) == np.arange(k)[:, None]
            ) * weights
            sizes = membership.sum(axis=1, keepdims=True)
            means = np.where(
                sizes > 0, membership @ positions / np.maximum(sizes, 1), centres
            )
            if np.array_equal(means, centres):
                break
            centres = means
        return centres

    runs = [run_kmeans() for _ in range(_NUM_RESTARTS)]
    best_centres = min(
        runs, key=lambda centres: weights @ squared_distances(centres).min(axis=1)
    )
    return set(map(tuple, best_centres.tolist()))


def _refine_centres(
    points: DataFrame, positions: set[tuple[float, float]], k: int
) -> list[Centre]:
    """Run k-means until the cost converges, reseeding empty clusters with the furthest point."""
    while True:
        centres = _to_numbered_centres(positions)
        if len(centres) < k:
            furthest = (
                assign_points(points, centres)
                .orderBy(F.desc("distance"), "x", "y")
                .first()
            )
            positions = {*positions, (furthest["x"], furthest["y"])}
            continue
        (means,) = move_centres(points, [centres])
        improvement = math.fsum(
            min(mean.members * mean.moved**2, mean.cost) for mean in means
        )
        if len(means) == k and improvement <= _MIN_IMPROVEMENT * math.fsum(
            mean.cost for mean in means
        ):
            return [
                mean._replace(x=centre.x, y=centre.y, moved=0.0)
                for mean, centre in zip(means, centres)
            ]
        positions = {(mean.x, mean.y) for mean in means}


def _to_numbered_centres(positions: set[tuple[float, float]]) -> list[Centre]:
    return [
        Centre(cluster_id, x, y) for cluster_id, (x, y) in enumerate(sorted(positions))
    ]
