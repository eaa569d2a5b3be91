"""The FEAST eigensolver (Polizzi, 2009) for one interval of a symmetric matrix's spectrum.

The contour integral of the resolvent around an interval projects onto that interval's eigenspace.
Matrices must be positive semi-definite and scaled to unit trace, so all tolerances are absolute.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Eigenvalues within this distance of zero, or of each other, are indistinguishable.
RESOLUTION = 1e-11

_QUADRATURE_NODES = 8
_MAX_ITERATIONS = 12
_RESIDUAL_TOLERANCE = 2e-14
# Minimum distance between an eigenvalue and an interval boundary.
_BOUNDARY_MARGIN = 1e-13
_EIGENVALUES_PER_INTERVAL = 8


class Interval(NamedTuple):
    """An interval of the spectrum, with the number of eigenvalues ``inside`` and ``above`` it."""

    low: float
    high: float
    inside: int
    above: int


class EigenvalueCounter:
    """Counts eigenvalues without computing them, using Sylvester's law of inertia.

    The matrix is tridiagonalised once with Householder reflections. For any shift, the signs of
    the pivots in the LDL' factorisation can then be computed in a single pass.
    """

    def __init__(self, matrix: np.ndarray):
        submatrix = matrix.copy()
        self._rows = [(float(matrix[0, 0]), 0.0)]
        while len(submatrix) > 1:
            reflector = submatrix[1:, 0].copy()
            submatrix = submatrix[1:, 1:]
            off_diagonal = float(np.linalg.norm(reflector))
            if off_diagonal > np.finfo(float).eps ** 2:
                reflector[0] += np.copysign(off_diagonal, reflector[0])
                reflector /= np.linalg.norm(reflector)
                update = 2 * (submatrix @ reflector)
                update -= (reflector @ update) * reflector
                submatrix -= np.column_stack([reflector, update]) @ np.stack(
                    [update, reflector]
                )
            self._rows.append((float(submatrix[0, 0]), off_diagonal**2))

    def above(self, shift: float) -> int:
        """Return the number of eigenvalues greater than ``shift``."""
        pivot, num_positive = 1.0, 0
        for diagonal, off_diagonal_sq in self._rows:
            pivot = (diagonal - shift - off_diagonal_sq / pivot) or -1e-100
            num_positive += pivot > 0
        return num_positive

    def intervals(self) -> Iterator[Interval]:
        """Yield intervals in descending order, down to ``RESOLUTION``.

        Each contains a few eigenvalues, or one cluster of indistinguishable eigenvalues.
        """
        stack = [(self._clear_of_eigenvalues(RESOLUTION), 2.0)]
        while stack:
            low, high = stack.pop()
            num_inside = self.above(low) - self.above(high)
            midpoint = self._clear_of_eigenvalues(np.sqrt(low * high))
            needs_split = num_inside > _EIGENVALUES_PER_INTERVAL or high > 4 * low
            if num_inside and needs_split and high - midpoint > RESOLUTION / 4:
                stack += [(low, midpoint), (midpoint, high)]
            elif num_inside:
                yield Interval(low, high, num_inside, self.above(high))

    def _clear_of_eigenvalues(self, shift: float) -> float:
        while self.above(shift - _BOUNDARY_MARGIN) != self.above(
            shift + _BOUNDARY_MARGIN
        ):
            shift += 2 * _BOUNDARY_MARGIN
        return float(shift)


def solve_interval(
    matrix: np.ndarray, interval: Interval, counter: EigenvalueCounter
) -> tuple[np.ndarray, np.ndarray]:
    """Return the interval's eigenvalues in descending order, and unit eigenvectors as columns.

    A random subspace is filtered until the number of converged Rayleigh-Ritz pairs in the interval
    matches the inertia count. The subspace is sized to cover all eigenvalues that pass the filter.
    """
    low, high, num_inside, _ = interval
    projector = contour_projector(matrix, low, high)
    margin = (high - low) / 2
    subspace_dim = counter.above(low - margin) - counter.above(high + margin)
    basis = np.random.default_rng(0).normal(size=(len(matrix), subspace_dim))
    for _ in range(_MAX_ITERATIONS):
        basis = np.linalg.qr(projector @ (projector @ basis)).Q
        values, rotation = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ rotation
        residuals = np.linalg.norm(matrix @ basis - basis * values, axis=0)
        converged = np.flatnonzero(
            (values > low) & (values < high) & (residuals < _RESIDUAL_TOLERANCE)
        )[::-1]
        if len(converged) == num_inside:
            return values[converged], basis[:, converged]
    raise ArithmeticError(
        f"found {len(converged)} of the {num_inside} eigenvalues from {low} to {high}"
    )


def contour_projector(matrix: np.ndarray, low: float, high: float) -> np.ndarray:
    """Approximate the spectral projector by Gauss-Legendre quadrature of the resolvent.

    The contour is the circle through ``low`` and ``high``. Its lower half is the complex conjugate
    of the upper half, so each node needs only one complex solve.
    """
    centre = (low + high) / 2
    radius = (high - low) / 2
    identity = np.eye(len(matrix))
    projector = np.zeros_like(matrix)
    for node, weight in zip(*np.polynomial.legendre.leggauss(_QUADRATURE_NODES)):
        offset = radius * np.exp(0.5j * np.pi * (1 + node))
        resolvent = np.linalg.solve((centre + offset) * identity - matrix, identity)
        projector += weight / 2 * (offset * resolvent).real
    return projector
