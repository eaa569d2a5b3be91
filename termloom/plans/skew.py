"""Hot key detection and salting for skewed joins and aggregations.

A key is *hot* if its row count exceeds half the average shuffle partition size. The number of hot
keys is therefore less than twice the partition count, so they are safe to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.plans.sizing import compute_num_tasks

ROWS_PER_TASK = 1_000_000

_SAMPLED_PER_TASK = 1_000


def repartition_by_key(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition by key into partitions of about ``ROWS_PER_TASK`` rows ahead of a ``groupBy``.

    When most groups are small, map-side aggregation would hold nearly a whole input split in
    memory, uncompressed. The partition count is estimated from a sample. If any key exceeds
    ``ROWS_PER_TASK``, rows are salted with their input partition ID, and the downstream
    aggregation merges them in an additional shuffle.
    """
    fraction = min(_SAMPLED_PER_TASK / ROWS_PER_TASK, 1.0)
    key_counts_df = (
        rows.select(*key)
        .sample(fraction, seed=0)
        .groupBy(*key)
        .agg(F.count("*").alias("_rows"))
    )
    total, max_key_rows = (
        (n or 0) / fraction
        for n in key_counts_df.agg(F.sum("_rows"), F.max("_rows")).first()
    )
    if total <= ROWS_PER_TASK:
        return rows
    salt_cols = [F.spark_partition_id()] if max_key_rows > ROWS_PER_TASK else []
    return rows.repartition(
        compute_num_tasks(rows.sparkSession, total, ROWS_PER_TASK), *key, *salt_cols
    )


def count_rows_per_key(rows: DataFrame, key: str) -> DataFrame:
    """Return the row count for each key as ``(key, _rows)``."""
    return rows.groupBy(key).agg(F.count("*").alias("_rows"))


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    key_counts_df: DataFrame,
    on: str,
    spread_by: Sequence[str],
    how: str,
) -> DataFrame:
    """Shuffle join that salts hot keys and replicates their lookup rows for each salt value.

    ``key_counts_df`` holds the row count (``_rows``) of each key in ``fact_df``. ``spread_by``
    names the ``fact_df`` columns hashed to compute the salt, which must vary within a key.
    """
    hot_keys_df = F.broadcast(
        _slices(key_counts_df, on, key_counts_df.agg(F.sum("_rows")).first()[0])
    )
    num_salts = F.coalesce("_slices", F.lit(1))
    row_salt = F.pmod(F.xxhash64(*spread_by), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    salted_df = (
        fact_df.join(hot_keys_df, on, "left")
        .withColumn("_salt", row_salt)
        .drop("_slices")
    )
    replicated_df = (
        lookup_df.join(hot_keys_df, on, "left")
        .withColumn("_salt", all_salts)
        .drop("_slices")
    )
    return salted_df.join(replicated_df, [on, "_salt"], how).drop("_salt")


def _slices(key_counts_df: DataFrame, key: str, total: int | None) -> DataFrame:
    max_salts = 2 * int(
        key_counts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_salts = F.ceil(F.col("_rows") / (total or 1) * max_salts)
    return key_counts_df.select(key, num_salts.alias("_slices")).filter("_slices > 1")
