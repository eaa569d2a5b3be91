"""Parquet tables with upsert support, used by the incremental jobs.

An update writes only the changed rows to a new folder (a part), then appends one commit log
record that lists the parts of every table. A failure at any point leaves the previous version
readable, and related tables are updated atomically. Large parts are bucketed by a hash of the
key, so a lookup of a few keys scans only a few partitions.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termloom.plans.sizing import broadcast_if_small
from termloom.workspace import files
from termloom.workspace.journal import CommitLog
from termloom.workspace.scratch import materialize
from termloom.workspace.tables import create_local_df

# A table is compacted when it has more parts than this.
MAX_PARTS = 8
# Target bucket size. Parts over twice this size are split into at most 2**16 buckets.
BUCKET_BYTES = 64 * 2**20
_MOST_BUCKET_BITS = 16
# Maximum bytes written per task, since rows are several times larger in a shuffle than on disk.
TASK_BYTES = 8 * 2**20
_DIVIDED = "-by-key"

# Filters rows by key. Applied to each part of a table as it is scanned.
KeyFilter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Table:
    """A table definition. ``key`` is the primary key: unique and never null."""

    name: str
    schema: str
    key: tuple[str, ...]


class TableStore:
    """A set of tables in one folder. Supports a single writer and any number of readers."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._journal = CommitLog(spark, files.join(folder, "commits"))
        self._staged: dict[str, list[str]] = {}

    @property
    def notes(self) -> dict[str, Any]:
        """Metadata recorded by previous commits, such as the batches applied so far."""
        return self._journal.latest.get("notes", {})

    def holds(self, table: Table) -> bool:
        """Return whether anything has been committed to the table."""
        return bool(self._parts(table))

    def read(self, table: Table, key_filter: KeyFilter | None = None) -> DataFrame:
        """Read the committed rows of a table, optionally filtered by key."""
        rows = self._merge(table, self._parts(table), key_filter)
        return rows.filter("NOT _removed").drop("_removed", "_commit")

    def matching(self, table: Table, rows: DataFrame) -> DataFrame:
        """Return the committed rows whose key appears in ``rows``, scanning only their buckets."""
        if not self.holds(table):
            return self.read(table)
        keys_df = broadcast_if_small(rows.select(*table.key))
        bucket_ids = []
        if any(part.endswith(_DIVIDED) for part in self._parts(table)):
            finest_buckets = (
                rows.select(_bucket(table, _MOST_BUCKET_BITS)).distinct().collect()
            )
            shifts = range(_MOST_BUCKET_BITS)
            bucket_ids = sorted(
                {
                    bucket_id >> shift
                    for (bucket_id,) in finest_buckets
                    for shift in shifts
                }
            )

        def filter_by_keys(part_df: DataFrame) -> DataFrame:
            if "_bucket" in part_df.columns:
                part_df = part_df.filter(
                    f"_bucket IN ({', '.join(map(str, bucket_ids or [0]))})"
                )
            return part_df.join(keys_df, list(table.key), "left_semi")

        return self.read(table, filter_by_keys)

    def combine(
        self, table: Table, rows: DataFrame, **how: Callable[[str], Column]
    ) -> DataFrame:
        """Merge stored values into ``rows`` (unique by key), using one aggregate per column."""
        if not self.holds(table):
            return rows
        rows = materialize(rows, "increments")
        agg_exprs = [aggregate(name).alias(name) for name, aggregate in how.items()]
        return (
            self.matching(table, rows)
            .unionByName(rows)
            .groupBy(*table.key)
            .agg(*agg_exprs)
        )

    def stage(
        self, table: Table, rows: DataFrame, removed: Column | None = None
    ) -> DataFrame:
        """Stage rows to be upserted by the next commit, and return the written rows.

        Rows for which ``removed`` is true are written as tombstones that delete their key.
        """
        metadata_columns = {
            "_removed": F.lit(False) if removed is None else removed,
            "_commit": F.lit(self._journal.next_number).cast("bigint"),
        }
        part = self._write(table, rows.withColumns(metadata_columns))
        self._staged[table.name] = self._fold(table, [*self._parts(table), part])
        return self._scan(table, [part]).drop(*metadata_columns)

    def commit(self, **notes: Any) -> None:
        """Atomically publish all staged rows."""
        tables = {**self._journal.latest.get("tables", {}), **self._staged}
        self._journal.append(tables=tables, notes={**self.notes, **notes})
        self._staged = {}

    def folders_in_use(self) -> list[str]:
        """Return the latest commit's data folders. Others can be deleted once no job reads them."""
        tables = self._journal.latest.get("tables", {})
        return [
            files.join(self._folder, part)
            for parts in tables.values()
            for part in parts
        ]

    def _parts(self, table: Table) -> list[str]:
        return self._journal.latest.get("tables", {}).get(table.name, [])

    def _merge(
        self, table: Table, parts: list[str], key_filter: KeyFilter | None = None
    ) -> DataFrame:
        """Return the latest row for each key. The first (base) part is usually much the largest."""
        base_df = self._scan(table, parts[:1], key_filter)
        if len(parts) < 2:
            return base_df
        key_columns = list(table.key)
        updates_df = self._scan(table, parts[1:], key_filter)
        unchanged_df = base_df.join(
            broadcast_if_small(updates_df.select(key_columns)), key_columns, "left_anti"
        )
        if len(parts) > 2:
            values = F.struct(
                *(name for name in updates_df.columns if name not in key_columns)
            )
            latest_df = updates_df.groupBy(key_columns).agg(
                F.max_by(values, "_commit").alias("latest")
            )
            updates_df = latest_df.select(*key_columns, "latest.*")
        return unchanged_df.unionByName(updates_df)

    def _fold(self, table: Table, parts: list[str]) -> list[str]:
        """Compact excess parts. The base is rewritten only once updates reach half its size."""
        if len(parts) <= MAX_PARTS:
            return parts
        base_size, *update_sizes = (
            files.size(self._spark, files.join(self._folder, part)) for part in parts
        )
        if 2 * sum(update_sizes) < base_size:
            return [parts[0], self._write(table, self._merge(table, parts[1:]))]
        return [self._write(table, self._merge(table, parts).filter("NOT _removed"))]

    def _scan(
        self, table: Table, parts: list[str], key_filter: KeyFilter | None = None
    ) -> DataFrame:
        schema = f"{table.schema}, _removed boolean, _commit bigint"
        if not parts:
            return create_local_df(self._spark, [], schema)

        def scan_part(part: str) -> DataFrame:
            part_schema = (
                f"{schema}, _bucket int" if part.endswith(_DIVIDED) else schema
            )
            rows = self._spark.read.schema(part_schema).parquet(
                files.join(self._folder, part)
            )
            return (rows if key_filter is None else key_filter(rows)).drop("_bucket")

        return reduce(DataFrame.unionByName, map(scan_part, parts))

    def _write(self, table: Table, rows: DataFrame) -> str:
        part = files.join(
            table.name, f"{self._journal.next_number:010d}-{uuid.uuid4().hex[:8]}"
        )
        folder = files.join(self._folder, part)
        rows.write.parquet(folder)
        size = files.size(self._spark, folder)
        bits = min((size // (2 * BUCKET_BYTES)).bit_length(), _MOST_BUCKET_BITS)
        if not bits:
            return part

        # The size is only known after writing. The unbucketed copy is uncommitted, so safe to delete.
        task_bits = max((size // TASK_BYTES).bit_length(), bits)
        bucketed_df = self._spark.read.parquet(folder).withColumn(
            "_bucket", _bucket(table, bits)
        )
        repartitioned_df = bucketed_df.repartitionById(
            2**task_bits, _bucket(table, task_bits) - 2**task_bits
        )
        repartitioned_df.write.parquet(folder + _DIVIDED, partitionBy="_bucket")
        files.remove_owned_folder(self._spark, folder)
        return part + _DIVIDED


def _bucket(table: Table, bits: int) -> Column:
    """Return the key hash's top bits prefixed with a 1 bit, so halving gives the parent bucket."""
    column_types = {
        field.name: field.dataType for field in StructType.fromDDL(table.schema)
    }
    key_hash = F.xxhash64(*(F.col(name).cast(column_types[name]) for name in table.key))
    return (F.shiftrightunsigned(key_hash, 64 - bits) + 2**bits).cast("int")
