"""Running totals within groups that may be heavily skewed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termloom.workspace.scratch import materialize


class SlicedGroups:
    """Computes per-group totals and running sums, ordered by the 64-bit hash column ``draw``.

    The leading bits of the hash split each group into about one slice per shuffle partition.
    Slices are summed in parallel, and only their subtotals are combined in one task. The number of
    slices does not affect the result. The ``group`` and ``amount`` columns must not contain nulls.
    """

    def __init__(self, rows: DataFrame, group: str, amount: str):
        n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self._group, self._amount = group, amount
        self._rows = rows.withColumn(
            "slice", F.shiftright("draw", 64 - n_partitions.bit_length())
        )
        subtotals = self._rows.groupBy(group, "slice").agg(
            F.sum(amount).alias("subtotal")
        )
        self._subtotals = materialize(subtotals, "slices")

    def totals(self) -> DataFrame:
        """Return one row per group, with the sum of its amounts as ``total``."""
        return self._subtotals.groupBy(self._group).agg(
            F.sum("subtotal").alias("total")
        )

    def accumulate(self, group_attributes: DataFrame | None = None) -> DataFrame:
        """Add ``before``, the exclusive running sum of the amounts within each group.

        ``group_attributes`` is joined to the slices rather than directly to the rows, which avoids
        both a broadcast and a join on a hot key.
        """
        slice_key = [self._group, "slice"]
        slice_start = _exclusive_running_sum("subtotal", [self._group], "slice")
        slices = self._subtotals.select(*slice_key, slice_start.alias("slice_start"))
        if group_attributes is not None:
            slices = slices.join(group_attributes, self._group)
        running_sum = F.col("slice_start") + _exclusive_running_sum(
            self._amount, slice_key, "draw"
        )
        rows = self._rows.join(slices, slice_key).withColumn("before", running_sum)
        return rows.drop("slice", "slice_start")


def _exclusive_running_sum(amount: str, group: list[str], order_by: str) -> Column:
    window = Window.partitionBy(*group).orderBy(order_by, amount)
    return F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, 0)) - F.col(
        amount
    )
