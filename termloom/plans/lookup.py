"""Skew-aware joins of a fact table to a lookup table that may be too large to broadcast."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.plans.sizing import broadcast_limit, fits_broadcast, estimate_row_bytes
from termloom.plans.skew import count_rows_per_key, salted_join
from termloom.workspace import files
from termloom.workspace.scratch import (
    materialize,
    limit_output_partitions,
    new_scratch_path,
)
from termloom.workspace.tables import save_table

# Joining hot keys separately scans the fact table twice, so only do it when at least this fraction
# of rows avoids the shuffle.
_MIN_BROADCAST_SHARE = 0.3


@dataclass(frozen=True)
class Lookup:
    """A saved lookup table, such as IDF by term, joined to a larger fact table on column ``on``.

    If it is within the broadcast limit, the fact table is not shuffled. Otherwise, as many hot keys
    as fit are still broadcast; in text data, those account for most rows. Only the remaining rows
    are shuffled, and any skewed key among them that would overload a task is salted.

    ``rows`` names a column holding the number of fact rows per key. Without it, the fact table's
    keys are counted. If there are few, as in a streaming micro-batch, a large lookup table is
    pre-filtered to those keys before the shuffle.
    """

    table: DataFrame
    is_small: bool
    on: str
    rows: str | None = None

    @classmethod
    def save(
        cls,
        table: DataFrame,
        on: str,
        rows: str | None = None,
        folder: str | None = None,
    ) -> "Lookup":
        """Write the table to ``folder`` or a scratch folder, and check if it can be broadcast."""
        folder = folder or new_scratch_path(table.sparkSession, f"by-{on}")
        saved = save_table(limit_output_partitions(table), folder)
        return cls(saved, _fits_broadcast_limit(saved, folder), on, rows)

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, on: str, rows: str | None = None
    ) -> "Lookup":
        """Load a previously saved table and check if it can be broadcast."""
        saved = spark.read.parquet(folder)
        return cls(saved, _fits_broadcast_limit(saved, folder), on, rows)

    def attach(
        self,
        facts: DataFrame,
        *columns: str,
        spread_by: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join ``columns`` of this table to ``facts``; ``how`` is inner, left or left_anti.

        ``spread_by`` names the columns of ``facts`` used for salting. They should vary among rows
        with the same join key.
        """
        on = self.on
        table = self.table.select(self.on, *columns)
        if self.is_small:
            return facts.join(F.broadcast(table), on, how)
        if self.rows is None:
            key_stats = materialize(count_rows_per_key(facts, on), "load")
            if fits_broadcast(key_stats.select(on)):
                table = table.join(F.broadcast(key_stats.select(on)), on, "left_semi")
            return salted_join(facts, table, key_stats, on, spread_by, how)

        size_aggs = F.sum(self.rows).alias("_rows"), F.sum(
            estimate_row_bytes(table)
        ).alias("_bytes")
        key_stats = materialize(self.table.groupBy(on).agg(*size_aggs), "load")
        threshold = _hot_key_threshold(key_stats)
        if threshold is None:
            return salted_join(facts, table, key_stats, on, spread_by, how)

        is_hot = F.col("_rows") >= threshold
        hot_keys = F.broadcast(key_stats.filter(is_hot).select(on))
        cold_facts = facts.join(hot_keys, on, "left_anti")
        shuffled = salted_join(
            cold_facts, table, key_stats.filter(~is_hot), on, spread_by, how
        )
        if how == "left_anti":
            return shuffled
        hot_lookup = F.broadcast(table.join(hot_keys, on, "left_semi"))
        return facts.join(hot_lookup, on).unionByName(shuffled)


def _fits_broadcast_limit(table: DataFrame, folder: str) -> bool:
    """Check the on-disk size, then scan to confirm, as decompressed data can be much larger."""
    spark = table.sparkSession
    return files.size(spark, folder) <= broadcast_limit(spark) and fits_broadcast(table)


def _hot_key_threshold(key_stats: DataFrame) -> int | None:
    """Return the smallest power-of-two row count such that all keys reaching it fit a broadcast.

    Returns None if no keys fit, or if they cover less than ``_MIN_BROADCAST_SHARE`` of the rows.
    """
    log2_bucket = F.length(F.bin("_rows")) - 1
    histogram = (
        key_stats.groupBy(log2_bucket).agg(F.sum("_rows"), F.sum("_bytes")).collect()
    )
    budget = broadcast_limit(key_stats.sparkSession)
    hot_rows = 0
    threshold = None
    for exponent, rows, n_bytes in sorted(histogram, reverse=True):
        if n_bytes > budget:
            break
        budget = budget - n_bytes
        hot_rows = hot_rows + rows
        threshold = 2**exponent
    return (
        threshold
        if hot_rows >= _MIN_BROADCAST_SHARE * sum(rows for _, rows, _ in histogram)
        else None
    )
