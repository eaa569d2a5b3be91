"""Distributed file listing for directory trees with many small files.

Spark's built-in file sources hold the whole listing on the driver, and skip empty files and
names that start with ``_`` or ``.``. A corpus must include every file, since even an empty one
counts towards IDF.

The listing runs in steps, each of which is materialized. A step distributes its work items across
tasks, and returns the files it found along with the work items for the next step:

- every subfolder;
- the rest of a large object store folder, split into key ranges that are listed independently;
- the file names in a large mounted folder, whose sizes are then fetched in parallel.
"""

import sys
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import islice, pairwise
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from termloom.workspace import files
from termloom.workspace.scratch import materialize
from termloom.workspace.storage import Storage, get_listing_storage
from termloom.workspace.tables import create_local_df

# Maximum entries per Arrow batch, per storage list request, and per task for a single folder.
ENTRIES_PER_BATCH = 10_000
ENTRIES_PER_PAGE = 1_000
ENTRIES_PER_TASK = 20_000

_FEWEST_CUTS, _MOST_CUTS_PER_DEPTH = 8, 64
# Appending this to a prefix gives an upper bound for the names with that prefix.
_LAST_CHARACTER = chr(sys.maxunicode)
_ITEMS = (
    "root string, path string, is_folder boolean, size bigint, modified bigint, "
    "after string, until string"
)


class _ListingItem(NamedTuple):
    """A file, or the entries of a folder with names in the range ``(after, until]``."""

    root: str
    path: str
    is_folder: bool
    size: int | None = None
    modified: int | None = None
    after: str = ""
    until: str | None = None


def list_tree(
    spark: SparkSession, roots: Sequence[str], recursive: bool = True, suffix: str = ""
) -> DataFrame:
    """List files with the suffix as ``(root, path, size, modified)``; paths are root-relative."""
    for root in roots:
        files.require_direct_access(spark, root)
    qualified_roots = sorted({files.qualify_path(spark, root) for root in roots})
    pending_df = create_local_df(
        spark, [_ListingItem(root, "", True) for root in qualified_roots], _ITEMS
    )
    storages = {root: get_listing_storage(root) for root in qualified_roots}
    limits = ENTRIES_PER_BATCH, ENTRIES_PER_PAGE, ENTRIES_PER_TASK
    lister = _Lister(
        storages, to_arrow_schema(pending_df.schema), recursive, suffix, *limits
    )

    file_dfs, num_pending = [], len(qualified_roots)
    while num_pending:
        num_partitions = min(num_pending, 4 * spark.sparkContext.defaultParallelism)
        repartitioned_df = pending_df.repartition(
            num_partitions, "root", "path", "after"
        )
        listing_df = materialize(
            repartitioned_df.mapInArrow(lister.step, _ITEMS), "listing"
        )
        file_dfs.append(
            listing_df.where("size IS NOT NULL").select(
                "root", "path", "size", "modified"
            )
        )
        pending_df = listing_df.where("size IS NULL")
        num_pending = pending_df.count()
    return reduce(DataFrame.unionByName, file_dfs)


def find_split_points(
    storage: Storage, folder: str, after: str, until: str | None
) -> list[str]:
    """Return sorted split points for a range of names, based on their shortest distinct prefixes.

    Makes no assumptions about the names. Requesting the first name past a prefix finds the next
    existing prefix of that length, and longer prefixes are probed until there are enough points.
    """

    def is_in_range(name: str) -> bool:
        return until is None or name <= until

    split_points = set()
    for depth in range(len(commonprefix([after, until or ""])), len(after)):
        name = after
        for _ in range(_MOST_CUTS_PER_DEPTH):
            split_point = max(name[: depth + 1] + _LAST_CHARACTER, name)
            next_entry = next(storage.entries(folder, split_point, 1), None)
            if next_entry is None or not is_in_range(next_entry.name):
                break
            split_points.add(split_point)
            name = next_entry.name
        if len(split_points) >= _FEWEST_CUTS:
            break
    return sorted(split_points)


@dataclass(frozen=True)
class _Lister:
    """Runs one listing step inside a Spark task."""

    storages: Mapping[str, Storage]
    schema: pa.Schema
    recursive: bool
    suffix: str
    per_batch: int
    per_page: int
    per_task: int

    def step(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work_items = (
            _ListingItem(**row) for batch in batches for row in batch.to_pylist()
        )
        results = (
            result
            for item in work_items
            for result in (self._list(item) if item.is_folder else self._measure(item))
        )
        while chunk := list(islice(results, self.per_batch)):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=self.schema)

    def _list(self, folder: _ListingItem) -> Iterator[_ListingItem]:
        storage = self.storages[folder.root]
        entries = storage.entries(folder.path, folder.after, self.per_page)
        for count, (name, size, modified) in enumerate(entries, 1):
            if folder.until is not None and name > folder.until:
                return
            item = _ListingItem(
                folder.root, folder.path + name, name.endswith("/"), size, modified
            )
            if self.recursive if item.is_folder else name.endswith(self.suffix):
                should_stat = (
                    size is None and not item.is_folder and count <= self.per_task
                )
                yield from self._measure(item) if should_stat else [item]
            if storage.is_ordered and count == self.per_task:
                bounds = [
                    name,
                    *find_split_points(storage, folder.path, name, folder.until),
                    folder.until,
                ]
                yield from (
                    folder._replace(after=lower, until=upper)
                    for lower, upper in pairwise(bounds)
                )
                return

    def _measure(self, file: _ListingItem) -> Iterator[_ListingItem]:
        """Yield the file with its size and modification time, unless deleted since listing."""
        file_info = self.storages[file.root].system.get_file_info(file.path)
        if file_info.is_file:
            yield file._replace(size=file_info.size, modified=file_info.mtime_ns)
