"""Reading and writing Parquet tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termloom.workspace import files

# Spark's minimum input split size, regardless of how many cores are idle.
_MIN_SPLIT_BYTES = 4 * 2**20
# Minimum input size that justifies the overhead of a separate task.
_MIN_TASK_BYTES = 2**17


def is_table(path: str) -> bool:
    """Return whether a path refers to a Parquet file or directory rather than plain text."""
    return path.rstrip("/").endswith(".parquet")


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table with an explicit schema."""
    return spark.read.schema(schema).parquet(path)


def spread(rows: DataFrame, path: str, key: str) -> DataFrame:
    """Repartition expensive-to-parse rows by key if their files are too small to use all cores.

    Input of a few megabytes per core or more is never shuffled.
    """
    spark = rows.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    input_bytes = files.size(spark, path)
    num_partitions = min(num_cores, input_bytes // _MIN_TASK_BYTES)
    if num_partitions < 2 or input_bytes >= num_cores * _MIN_SPLIT_BYTES:
        return rows
    return rows.repartition(num_partitions, key)


def save_table(rows: DataFrame, folder: str, divide_by: str | None = None) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame that reads it back.

    If ``divide_by`` is set, the output is partitioned by that column, and each task writes its
    own file per partition. Spark reads an empty string in the partition column back as null.
    """
    build_overwrite_writer(rows, folder).parquet(folder, partitionBy=divide_by)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(folder).select(rows.columns)
    )


def build_overwrite_writer(rows: DataFrame, folder: str) -> DataFrameWriter:
    """Return a writer that overwrites all existing partitions, regardless of session config."""
    files.require_safe_overwrite(rows.sparkSession, folder)
    return rows.write.mode("overwrite").option("partitionOverwriteMode", "static")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows, with size statistics for the optimiser."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
    return df if records else df.limit(0)
