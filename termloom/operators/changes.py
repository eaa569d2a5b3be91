"""Process a change feed of added, updated and deleted files.

A *version* of a file is ``(file_path, body, modified_at, change_id, deleted)``. The latest
timestamp wins, with null treated as oldest. Ties go to the higher ``change_id``, which is null for
stored files. Deletes are kept as tombstones so that a late-arriving older put can't restore a file.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.keys import folder_label
from termloom.functions.text import tally
from termloom.operators.cleaning import Tokenizer
from termloom.sources.store import Table, TableStore

VERSION_COLUMNS = (
    "file_path string, modified_at timestamp, change_id bigint, deleted boolean"
)

_FILE_COUNTS = Table(
    "file_counts",
    f"{VERSION_COLUMNS}, cells array<struct<term: string, n: bigint>>",
    ("file_path",),
)
_REJECTION_REASON_SQL = """CASE
    WHEN change_kind IS NULL OR change_kind NOT IN ('put', 'delete') THEN 'kind'
    WHEN file_path IS NULL THEN 'path'
    WHEN changed_at IS NULL THEN 'time'
END"""


def arrivals(feed: DataFrame) -> DataFrame:
    """Return the puts with a non-null path, deduplicating repeated deliveries."""
    return feed.filter("change_kind = 'put' AND file_path IS NOT NULL").distinct()


def get_invalid_changes(feed: DataFrame) -> DataFrame:
    """Return the invalid changes with a rejection ``reason``: kind, path or time."""
    return feed.withColumn("reason", F.expr(_REJECTION_REASON_SQL)).filter(
        "reason IS NOT NULL"
    )


def get_stored_versions(stored_files: DataFrame) -> DataFrame:
    """Convert the files of a stored corpus to the version schema."""
    return stored_files.selectExpr(
        "file_path",
        "body",
        "modified_at",
        "CAST(NULL AS bigint) AS change_id",
        "false AS deleted",
    )


def get_latest_versions(feed: DataFrame) -> DataFrame:
    """Return the latest version of each path, using partial aggregation to reduce the shuffle."""
    version = F.expr(
        "struct(changed_at AS modified_at, change_id, change_kind = 'delete' AS deleted, body)"
    )
    latest = (
        feed.filter(f"{_REJECTION_REASON_SQL} IS NULL")
        .groupBy("file_path")
        .agg(F.max(version).alias("latest"))
    )
    return latest.select("file_path", "latest.*")


def filter_newer_versions(incoming: DataFrame, current: DataFrame) -> DataFrame:
    """Keep incoming versions that are new or supersede the current one, whose body is not read."""
    version_key = F.struct("modified_at", "change_id")
    joined = incoming.join(
        current.select("file_path", version_key.alias("current")), "file_path", "left"
    )
    return joined.filter(
        F.col("current").isNull() | (version_key > F.col("current"))
    ).drop("current")


@dataclass(frozen=True)
class IncrementalTermStatistics:
    """Term totals and document frequencies of the current files, maintained in a table store.

    Per-file counts are stored too. When a file changes, its old counts are subtracted and its new
    ones added. Only changed files are tokenised, and only affected terms are written.
    """

    tokenize: Tokenizer
    per_class: bool = False

    @property
    def table(self) -> Table:
        """The statistics table: ``total`` and ``df`` keyed by term, or by class and term."""
        key = ("label", "term") if self.per_class else ("term",)
        columns = [f"{name} string" for name in key]
        return Table(
            "term_statistics", ", ".join([*columns, "total bigint", "df bigint"]), key
        )

    def live_files(self, store: TableStore) -> DataFrame:
        """Return the non-deleted files with their counts, including empty files."""
        return store.read(_FILE_COUNTS).filter("NOT deleted")

    def stage(self, store: TableStore, versions: DataFrame) -> None:
        """Stage updates for ``versions``, at most one per path. Replayed or stale ones are ignored."""
        current = store.matching(_FILE_COUNTS, versions)
        newer_versions = self.tokenize(filter_newer_versions(versions, current))
        counted = newer_versions.withColumn(
            "cells", F.when(~F.col("deleted"), tally("tokens"))
        )
        added = store.stage(_FILE_COUNTS, counted.select(current.columns))
        replaced = current.join(added.select("file_path"), "file_path", "left_semi")

        deltas = (
            added.withColumn("sign", F.lit(1))
            .unionByName(replaced.withColumn("sign", F.lit(-1)))
            .withColumn("label", folder_label("file_path"))
            .select("sign", "label", F.inline("cells"))
            .groupBy(*self.table.key)
            .agg(F.expr("sum(sign * n) AS total"), F.expr("sum(sign) AS df"))
            .filter("total != 0 OR df != 0")
        )
        updated = store.combine(self.table, deltas, total=F.sum, df=F.sum)
        store.stage(self.table, updated, removed=F.col("df") == 0)
