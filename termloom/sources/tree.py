"""Read a directory tree of many small files in parallel, with similar bytes per Spark task."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.sources.listing import list_tree
from termloom.workspace.storage import open_filesystem

_BYTES_PER_TASK = 64 * 2**20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_OPEN_COST_BYTES = 16 * 2**10
_BYTES_PER_BATCH = 16 * 2**20


def read_tree(
    spark: SparkSession, roots: Sequence[str], recursive: bool = True, suffix: str = ""
) -> DataFrame:
    """Read files with the suffix as ``(root, path, body, n_bytes)``; paths are root-relative."""
    listing_df = list_tree(spark, roots, recursive, suffix)
    total_cost_bytes = (
        listing_df.agg(F.sum(F.col("size") + _OPEN_COST_BYTES)).first()[0] or 0
    )
    num_partitions = max(
        total_cost_bytes // _BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return listing_df.repartition(num_partitions, "root", "path").mapInArrow(
        _read_files, "root string, path string, body string, n_bytes bigint"
    )


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    filesystems, rows, buffered_bytes = {}, [], 0
    for batch in batches:
        for root, path in zip(batch["root"].to_pylist(), batch["path"].to_pylist()):
            if root not in filesystems:
                filesystems[root] = open_filesystem(root)
            with filesystems[root].open_input_stream(path, compression=None) as stream:
                content = stream.read()
            rows.append((root, path, content.decode(errors="replace"), len(content)))
            buffered_bytes += len(content) + _OPEN_COST_BYTES
            if buffered_bytes >= _BYTES_PER_BATCH:
                yield _to_record_batch(rows)
                rows, buffered_bytes = [], 0
    if rows:
        yield _to_record_batch(rows)


def _to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = [pa.array(column) for column in zip(*rows)]
    return pa.record_batch(columns, ["root", "path", "body", "n_bytes"])
