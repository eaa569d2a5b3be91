"""Conversions between dense and sparse vector columns, and basic vector arithmetic.

A dense vector is an ``array<double>``. A sparse vector is an array of ``(idx, weight)`` cells.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from termloom.functions.expressions import bind


def to_sparse(weights: Column | str) -> Column:
    """Convert a dense vector to a sparse vector of its non-zero cells."""
    cells = F.transform(
        weights, lambda w, i: F.struct(i.alias("idx"), w.alias("weight"))
    )
    return F.filter(cells, lambda cell: cell["weight"] != 0)


def to_dense(cells: Column | str, width: int) -> Column:
    """Convert sparse cells, in any order, to a dense vector by zero-filling the gaps."""
    sentinel = F.struct(F.lit(width).alias("idx"), F.lit(0.0).alias("weight"))
    with_sentinel = F.concat(F.coalesce(cells, F.array()), F.array(sentinel))

    def fill_gaps(sorted_cells: Column) -> Column:
        def pad_cell(cell: Column, i: Column) -> Column:
            gap = cell["idx"] - F.coalesce(
                F.get(sorted_cells, i - 1)["idx"] + 1, F.lit(0)
            )
            return F.concat(F.array_repeat(F.lit(0.0), gap), F.array(cell["weight"]))

        return F.flatten(F.transform(sorted_cells, pad_cell))

    return F.slice(bind(F.sort_array(with_sentinel), fill_gaps), 1, width)


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two dense vectors."""
    products = F.zip_with(left, right, lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def length(weights: Column | str) -> Column:
    """Return the L2 norm of a dense vector, rescaling before squaring to avoid underflow."""

    def compute_norm(max_abs: Column) -> Column:
        squares = F.transform(
            weights, lambda weight: F.try_divide(weight, max_abs) ** 2
        )
        return max_abs * F.sqrt(
            F.aggregate(squares, F.lit(0.0), lambda acc, x: acc + x)
        )

    return bind(F.greatest(F.array_max(weights), -F.array_min(weights)), compute_norm)
