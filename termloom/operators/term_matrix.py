"""A distributed matrix with a row per term and a column per class or cluster, stored as a table.

Centroids and classifiers over a full vocabulary grow with the corpus, so they are never
collected to the driver. Multiplying document vectors by the matrix is a join on the term.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from termloom.functions.expressions import typed_literal
from termloom.plans.bounded import join_groups
from termloom.plans.lookup import Lookup
from termloom.plans.sizing import broadcast_limit, estimate_row_bytes
from termloom.workspace.scratch import new_scratch_path
from termloom.workspace.tables import save_table

# Each table row stores a block of up to this many matrix columns. A cell then joins to one row per
# block instead of one per column, and blocks in which a term is absent are not stored.
BLOCK_COLUMNS = 16

# Squaring very small weights underflows, so an upscaled sum of squares is computed as well. It is
# used for the L2 norm whenever the unscaled sum is below this threshold.
_UNDERFLOW_THRESHOLD = 1e-200
_UPSCALE_FACTOR = 2.0**600
_UPSCALED_SQUARE_SQL = (
    f"({{entry}} * {_UPSCALE_FACTOR}D) * ({{entry}} * {_UPSCALE_FACTOR}D)"
)


def with_slots(df: DataFrame, column: str, ids: Sequence) -> DataFrame:
    """Add ``slot``, the index of the column's value in ``ids``."""
    return join_groups(df, column, zip(ids, range(len(ids))), "slot int")


@dataclass(frozen=True)
class TermMatrix:
    """A saved matrix table and its column L2 norms. Columns are indexed by zero-based ``slot``."""

    lookup: Lookup
    squares: list[float]
    lengths: list[float]

    @property
    def columns(self) -> int:
        return len(self.lengths)

    @classmethod
    def save(
        cls,
        cells: DataFrame,
        columns: int,
        on: str = "term",
        folder: str | None = None,
        for_same_cells: bool = False,
    ) -> "TermMatrix":
        """Sum ``(on, slot, weight)`` rows into a matrix and save it.

        Set ``for_same_cells`` if it will multiply the same cells, to avoid recounting hot keys.
        """
        lanes = _lane_count(columns)
        entries = _array_expr(
            f"sum(if(slot % {lanes} = {lane}, weight, 0D))" for lane in range(lanes)
        )
        table = cells.groupBy(
            on, F.expr(f"CAST(slot DIV {lanes} AS int) AS block")
        ).agg(entries.alias("entries"), F.count("*").alias("n_cells"))
        saved = save_table(
            table, folder or new_scratch_path(cells.sparkSession, "matrix")
        )
        return cls._measured(saved, columns, on, "n_cells" if for_same_cells else None)

    @classmethod
    def load(cls, spark: SparkSession, folder: str, columns: int) -> "TermMatrix":
        """Load a previously saved matrix keyed by term."""
        return cls._measured(spark.read.parquet(folder), columns, "term", None)

    @classmethod
    def _measured(
        cls, table: DataFrame, columns: int, on: str, count_col: str | None
    ) -> "TermMatrix":
        """Build a ``TermMatrix``, computing the table size and column norms in a single scan."""
        square_aggs = (
            _lane_sums(f, columns) for f in ("{entry} * {entry}", _UPSCALED_SQUARE_SQL)
        )
        sums = (
            table.groupBy("block")
            .agg(*square_aggs, F.sum(estimate_row_bytes(table)))
            .collect()
        )
        squares, upscaled_squares = (
            _values_by_slot(sums, field, columns) for field in (1, 2)
        )
        norms = [
            (
                math.sqrt(square)
                if square > _UNDERFLOW_THRESHOLD
                else math.sqrt(upscaled) / _UPSCALE_FACTOR
            )
            for square, upscaled in zip(squares, upscaled_squares)
        ]
        is_small = sum(row[3] for row in sums) <= broadcast_limit(table.sparkSession)
        return cls(Lookup(table, is_small, on, count_col), squares, norms)

    def cells(self) -> DataFrame:
        """Return the non-zero entries as ``(term, slot, weight)``."""
        entries = self.lookup.table.select(
            "*", F.posexplode("entries").alias("lane", "weight")
        )
        slot = f"block * {_lane_count(self.columns)} + lane AS slot"
        return entries.filter("weight != 0").selectExpr(self.lookup.on, slot, "weight")

    def column_sums(self, *formulas: str) -> list[list[float]]:
        """Sum each SQL formula of ``{entry}`` per matrix column. Formulas must map 0 to 0."""
        lane_aggs = (_lane_sums(formula, self.columns) for formula in formulas)
        sums = self.lookup.table.groupBy("block").agg(*lane_aggs).collect()
        return [
            _values_by_slot(sums, field + 1, self.columns)
            for field in range(len(formulas))
        ]

    def multiply(
        self,
        cells: DataFrame,
        key: Sequence[str],
        with_length: bool = False,
        **formulas: str,
    ) -> DataFrame:
        """Multiply sparse vectors, given as ``(*key, term, weight)`` cells, by this matrix.

        Returns one row per vector, even if none of its terms are in the matrix. Each formula is a
        SQL expression of ``weight`` and ``{entry}`` that must be 0 where the entry is 0, and yields
        an array with one sum per matrix column. ``square`` is the vector's squared L2 norm.
        ``with_length`` adds its norm as ``length``, and exposes the matrix column's norm to
        formulas as ``{length}``.
        """
        joined = self.lookup.attach(
            cells, "block", "entries", spread_by=key, how="left"
        )
        squared_norm = F.expr("sum(weight * weight)")
        norms = {"square": squared_norm}
        if with_length:
            joined = joined.withColumn(
                "lengths", typed_literal(self.lengths, "array<double>")
            )
            rescaled_norm = (
                F.sqrt(F.sum(F.expr(_UPSCALED_SQUARE_SQL.format(entry="weight"))))
                / _UPSCALE_FACTOR
            )
            norms["length"] = F.when(
                squared_norm > _UNDERFLOW_THRESHOLD, F.sqrt(squared_norm)
            ).otherwise(rescaled_norm)
        norm_aggs = [norm.alias(name) for name, norm in norms.items()]
        sums = [
            _lane_sums(formula, self.columns).alias(name)
            for name, formula in formulas.items()
        ]
        if self._blocks == 1:
            return joined.groupBy(*key).agg(*norm_aggs, *sums)

        by_block = joined.filter("block IS NOT NULL").groupBy(*key, "block").agg(*sums)
        block_map = F.map_from_entries(
            F.collect_list(F.struct("block", F.struct(*formulas)))
        )
        matched = by_block.groupBy(*key).agg(block_map.alias("blocks"))
        arrays = [
            f"flatten(transform(sequence(0, {self._blocks - 1}), block -> coalesce("
            f"blocks[block].{name}, array_repeat(0D, {BLOCK_COLUMNS}))))"
            for name in formulas
        ]
        return (
            cells.groupBy(*key)
            .agg(*norm_aggs)
            .join(matched, list(key), "left")
            .selectExpr(
                *key,
                *norms,
                *(
                    f"slice({a}, 1, {self.columns}) AS {name}"
                    for a, name in zip(arrays, formulas)
                ),
            )
        )

    @property
    def _blocks(self) -> int:
        return max(1, math.ceil(self.columns / BLOCK_COLUMNS))


def _lane_sums(formula: str, columns: int) -> Column:
    lanes = _lane_count(columns)
    lane_exprs = (
        formula.format(
            entry=f"entries[{lane}]", length=f"get(lengths, block * {lanes} + {lane})"
        )
        for lane in range(lanes)
    )
    return _array_expr(f"coalesce(sum({expr}), 0D)" for expr in lane_exprs)


def _values_by_slot(block_rows: list[Row], field: int, columns: int) -> list[float]:
    lanes = _lane_count(columns)
    by_block = {row["block"]: row[field] for row in block_rows}
    return [
        by_block.get(slot // lanes, [0.0] * lanes)[slot % lanes]
        for slot in range(columns)
    ]


def _lane_count(columns: int) -> int:
    return max(1, min(columns, BLOCK_COLUMNS))


def _array_expr(expressions: Iterable[str]) -> Column:
    return F.expr(f"array({', '.join(expressions)})")
