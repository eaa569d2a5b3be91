"""Ranks and running totals that avoid shuffling a table or large group into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termloom.functions.expressions import typed_literal
from termloom.workspace.scratch import materialize

Order = Sequence[Column | str]


def top_per_group(
    df: DataFrame, group: Sequence[str], order: Order, k: int, rank_col: str
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit before the shuffle as well, so each task sends at most ``k`` rows per
    group, for any ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def global_top_k(
    df: DataFrame, score_col: str, name_col: str, k: int, rank_col: str
) -> DataFrame:
    """Return the top ``k`` rows by score as ``(rank_col, name_col, score_col)``.

    Ties are broken by name. Each task keeps its local top ``k``, which avoids a global sort.
    """
    top_k = df.select(name_col, score_col).orderBy(F.desc(score_col), name_col).limit(k)
    entry = F.struct((-F.col(score_col)).alias("lowest_first"), name_col, score_col)
    ranked = top_k.select(F.posexplode(F.sort_array(F.collect_list(entry))))
    return ranked.select(
        (F.col("pos") + 1).alias(rank_col), f"col.{name_col}", f"col.{score_col}"
    )


def with_running_totals(df: DataFrame, order: Order, **amounts: Column) -> DataFrame:
    """Add an inclusive cumulative sum, in the given order, for each integer amount.

    An amount of 1 yields row numbers. Rows are range-partitioned and summed in parallel; only one
    subtotal per partition is collected. The partitions are materialized first because Spark
    resamples the boundaries each time it runs a range partitioning.
    """
    partitioned = df.repartitionByRange(*order).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    sums = [F.sum(amount).alias(name) for name, amount in amounts.items()]
    subtotals = {
        row["_range"]: row for row in partitioned.groupBy("_range").agg(*sums).collect()
    }

    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {}
    for name, amount in amounts.items():
        offsets = [0]
        for range_id in range(max(subtotals, default=0)):
            offsets.append(
                offsets[-1]
                + (subtotals[range_id][name] if range_id in subtotals else 0)
            )
        offset = typed_literal(offsets, "array<bigint>")[F.col("_range")]
        totals[name] = offset + F.sum(amount).over(window)
    return partitioned.withColumns(totals).drop("_range")
