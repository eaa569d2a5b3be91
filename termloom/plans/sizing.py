"""Broadcast size limits, task count calculation and DataFrame size estimation."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

BROADCAST_CONFIG_KEY = "spark.termloom.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 128 * 2**20
# Work below this fraction of a full task does not justify the overhead of a separate task.
_MIN_SHARE = 1 / 32


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(spark.conf.get(BROADCAST_CONFIG_KEY, str(_DEFAULT_BROADCAST_BYTES)))


def model_size_limit(spark: SparkSession) -> int:
    """Return the maximum number of doubles in a per-task model copy (1/8 of the broadcast limit)."""
    return broadcast_limit(spark) // 8 // 8


def compute_num_tasks(
    spark: SparkSession, total_work: float, max_work_per_task: int
) -> int:
    """Return a task count that keeps each task within ``max_work_per_task``.

    The count is rounded up to a multiple of the core count, unless tasks would become too small.
    """
    num_cores = spark.sparkContext.defaultParallelism
    rounded_num_tasks = num_cores * math.ceil(
        total_work / max_work_per_task / num_cores
    )
    return max(
        min(rounded_num_tasks, math.ceil(total_work / max_work_per_task / _MIN_SHARE)),
        1,
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the estimated size of ``df`` is within the broadcast limit. Runs a Spark job."""
    return (df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0) <= broadcast_limit(
        df.sparkSession
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the limit; otherwise leave it to a shuffle join."""
    return F.broadcast(df) if fits_broadcast(df) else df


def estimate_row_bytes(df: DataFrame) -> Column:
    """Return a column that estimates the in-memory size of each row in bytes."""
    return F.lit(sum(_bytes(F.col(field.name), field.dataType) for field in df.schema))


def _bytes(column: Column, data_type: DataType) -> Column | int:
    if isinstance(data_type, (StringType, BinaryType)):
        return 16 + F.coalesce(F.octet_length(column), F.lit(0))
    if isinstance(data_type, StructType):
        return 16 + sum(
            _bytes(column[field.name], field.dataType) for field in data_type
        )
    if not isinstance(data_type, ArrayType):
        return 8
    if not isinstance(
        data_type.elementType, (StringType, BinaryType, StructType, ArrayType)
    ):
        return 24 + 8 * F.coalesce(F.array_size(column), F.lit(0))
    element_sizes = F.transform(
        column, lambda element: _bytes(element, data_type.elementType)
    )
    return F.coalesce(
        F.aggregate(element_sizes, F.lit(24), lambda acc, size: acc + size), F.lit(8)
    )
