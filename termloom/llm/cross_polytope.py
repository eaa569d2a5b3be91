"""Cross-polytope hashing (Andoni et al., "Practical and Optimal LSH for Angular Distance", 2015).

Each hash function rotates a unit vector with three rounds of random sign flips and Hadamard
transforms, then returns the nearest signed axis. A table's bucket ID concatenates enough hashes to
fill its bits; the last hash may use only a subset of the axes.
"""

import numpy as np

_ROTATION_ROUNDS = 3
# Lower dimensions allow too few distinct rotations.
_MIN_WIDTH = 16
_CELLS_PER_BATCH = 2**17
_RADIX = 16
_HADAMARD_KERNEL = np.float32(
    [[(-1) ** (i & j).bit_count() for j in range(_RADIX)] for i in range(_RADIX)]
)


class CrossPolytopeHash:
    """Hashes vectors of size ``dimensions`` into ``tables`` independent tables of 2**``bits`` buckets."""

    def __init__(self, dimensions: int, bits: int, tables: int, seed: int):
        self.dimensions = dimensions
        self.buckets = 2**bits
        self._width = max(2 ** (dimensions - 1).bit_length(), _MIN_WIDTH)
        num_full_hashes, remaining_bits = divmod(bits, self._width.bit_length())
        self._axes = [self._width] * num_full_hashes + [2 ** (remaining_bits - 1)] * (
            remaining_bits > 0
        )
        shape = (tables, len(self._axes), _ROTATION_ROUNDS, self._width, 1)
        self._signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)

    def probe(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the multi-probe bucket sequence for each vector and table.

        The vector's own bucket comes first, followed by those most likely to hold its neighbours.
        Bucket IDs are unique across tables. All vectors must be nonzero.
        """
        batch_size = max(_CELLS_PER_BATCH // (self._width + num_probes), 1)
        tables, results = range(len(self._signs)), []
        for start in range(0, len(vectors), batch_size):
            unit_vectors = self._units(vectors[start : start + batch_size])
            results.append(
                np.stack(
                    [self._best(unit_vectors, table, num_probes) for table in tables],
                    axis=1,
                )
            )
        return np.concatenate(results)

    def _units(self, vectors: np.ndarray) -> np.ndarray:
        """Return unit vectors as columns. Scaling first avoids underflow and overflow in the norm."""
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit_vectors = np.zeros((self._width, len(vectors)), np.float32)
        unit_vectors[: vectors.shape[1]] = (
            scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        ).T
        return unit_vectors

    def _best(
        self, unit_vectors: np.ndarray, table: int, num_probes: int
    ) -> np.ndarray:
        """Return the ``num_probes`` lowest-cost buckets in one table for each vector.

        An axis's cost is the squared gap between its projection and the largest projection. A
        bucket's cost is the sum of its axis costs.
        """
        num_vectors = unit_vectors.shape[1]
        buckets, costs = np.full((num_vectors, 1), table), np.zeros(
            (num_vectors, 1), np.float32
        )
        for num_axes, signs in zip(self._axes, self._signs[table]):
            rotated = unit_vectors
            for sign_flips in signs:
                rotated = hadamard_transform(rotated * sign_flips)
            projections = np.concatenate(
                [rotated[:num_axes], -rotated[:num_axes]]
            ).T.copy()
            if num_probes == 1:
                buckets = buckets * (2 * num_axes) + projections.argmax(
                    axis=1, keepdims=True
                )
                continue
            nearest_axes = np.argsort(-projections, axis=1)[:, :num_probes]
            top_projections = np.take_along_axis(projections, nearest_axes, 1)
            axis_costs = (top_projections[:, :1] - top_projections) ** 2
            # Prune candidates: i * j - 1 pairs rank ahead of (i-th best prefix, j-th best axis).
            ranks = (
                np.arange(1, options.shape[1] + 1) for options in (costs, axis_costs)
            )
            prefix_idx, axis_idx = np.nonzero(np.multiply.outer(*ranks) <= num_probes)
            candidate_costs = costs[:, prefix_idx] + axis_costs[:, axis_idx]
            best_idx = candidate_costs.argsort(axis=1)[:, :num_probes]
            buckets = np.take_along_axis(buckets, prefix_idx[best_idx], 1) * (
                2 * num_axes
            )
            buckets += np.take_along_axis(nearest_axes, axis_idx[best_idx], 1)
            costs = np.take_along_axis(candidate_costs, best_idx, 1)
        return buckets


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column in log n butterfly stages."""
    width, num_blocks = len(columns), 1
    while num_blocks < width:
        radix = min(width // num_blocks, _RADIX)
        columns = _HADAMARD_KERNEL[:radix, :radix] @ columns.reshape(
            num_blocks, radix, -1
        )
        num_blocks *= radix
    return columns.reshape(width, -1) * width**-0.5
