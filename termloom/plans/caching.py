"""Context managers that cache a DataFrame and unpersist it on exit."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame in memory or on disk for the duration of a ``with`` block.

    Lineage is preserved, so partitions are recomputed if an executor is lost or a result is used
    after the block exits.
    """
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def cached_by(rows: DataFrame, key: str) -> Iterator[DataFrame]:
    """Hash-partition by ``key`` and cache, so aggregations and joins on it avoid a shuffle."""
    spark = rows.sparkSession
    default_parallelism = str(spark.sparkContext.defaultParallelism)
    num_partitions = int(
        spark.conf.get("spark.sql.shuffle.partitions", default_parallelism)
    )
    with cached(rows.repartition(num_partitions, key)) as cached_df:
        # Materialize the cache; the planner only knows its partitioning once it is populated.
        cached_df.write.format("noop").mode("append").save()
        yield cached_df
