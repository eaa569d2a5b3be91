"""Incremental maintenance of the stored counts, corpus and term statistics.

Each table has one job for the initial load and one that applies an incremental delivery. Applying
a delivery is idempotent, and an interrupted job leaves the previously committed tables readable.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.operators import changes
from termloom.operators.changes import VERSION_COLUMNS, IncrementalTermStatistics
from termloom.operators.cleaning import tokenize_whitespace
from termloom.operators.counting import (
    merge_counts,
    filter_valid_counts,
    truncate_counts,
)
from termloom.operators.weighting import inverse_document_frequency
from termloom.plans.concurrency import run_together
from termloom.sources.corpus import read_changes, read_stored_files
from termloom.sources.counts import read_partial_counts
from termloom.sources.lines import read_lines
from termloom.sources.parsing import filter_valid_lines, malformed, parse_triples
from termloom.sources.store import Table, TableStore
from termloom.workspace import files
from termloom.workspace.tables import create_local_df, save_table

COUNTS_TABLE = Table(
    "counts",
    "term string, doc string, n bigint, first_in int, last_in int",
    ("term", "doc"),
)
DELIVERIES_TABLE = Table("deliveries", "name string, number int", ("name",))
CORPUS_TABLE = Table("corpus", f"{VERSION_COLUMNS}, body string", ("file_path",))
TERM_STATISTICS = IncrementalTermStatistics(tokenize_whitespace)


def store_counts(spark: SparkSession, archive: str, store: str) -> DataFrame:
    """Initialize the counts table from (term, doc, n) rows, aggregated by (term, doc)."""
    table_store = _open(spark, archive, store)
    if not table_store.holds(COUNTS_TABLE):
        table_store.stage(
            COUNTS_TABLE,
            _with_delivery_numbers(read_partial_counts(spark, archive), number=0),
        )
        table_store.commit()
    return table_store.read(COUNTS_TABLE).select("term", "doc", "n")


def merge_count_files(
    spark: SparkSession, delivery: str, store: str, name: str | None = None
) -> DataFrame:
    """Merge count files into the stored counts, labelling each pair kept, updated or inserted.

    A delivery is identified by its ``name``, which defaults to a checksum of its lines. The
    outcomes refer to the most recently merged delivery.
    """
    table_store = _open(spark, delivery, store)
    lines = read_lines(spark, delivery, numbered=False)
    name = name or _column_checksum(lines, "raw_line")
    delivery_number = table_store.notes.get("count_files", 0)
    if (
        not delivery_number
        or table_store.read(
            DELIVERIES_TABLE, lambda df: df.filter(df.name == name)
        ).isEmpty()
    ):
        delivery_number += 1
        parsed = parse_triples(lines)
        delivery_record = create_local_df(
            spark, [(name, delivery_number)], DELIVERIES_TABLE.schema
        )
        run_together(
            spark,
            lambda: _stage_counts(
                table_store,
                truncate_counts(filter_valid_lines(parsed)),
                delivery_number,
            ),
            lambda: _write_quarantine(
                malformed(parsed), store, "lines", delivery_number
            ),
            lambda: table_store.stage(DELIVERIES_TABLE, delivery_record),
        )
        table_store.commit(count_files=delivery_number)

    outcome = (
        F.when(F.col("first_in") == delivery_number, "inserted")
        .when(F.col("last_in") == delivery_number, "updated")
        .otherwise("kept")
    )
    return table_store.read(COUNTS_TABLE).select(
        "term", "doc", "n", outcome.alias("outcome")
    )


def store_corpus(spark: SparkSession, stored_files: str, store: str) -> DataFrame:
    """Initialize the corpus table from a table of (file_path, body, modified_at) rows."""
    table_store = _open(spark, stored_files, store)
    if not table_store.holds(CORPUS_TABLE):
        table_store.stage(
            CORPUS_TABLE,
            changes.get_stored_versions(read_stored_files(spark, stored_files)),
        )
        table_store.commit()
    return _read_current_files(table_store)


def upsert_corpus(
    spark: SparkSession,
    feed: str,
    store: str,
    since: str | None = None,
    before: str | None = None,
) -> DataFrame:
    """Apply a change feed of file inserts, updates and deletes to the stored corpus.

    ``since`` and ``before`` restrict the delivery to the changes logged in that time range.
    """
    table_store = _open(spark, feed, store)
    delivery = read_changes(spark, feed, since, before)
    incoming = changes.get_latest_versions(delivery)
    newer_versions = changes.filter_newer_versions(
        incoming, table_store.matching(CORPUS_TABLE, incoming)
    )
    run_together(
        spark,
        lambda: table_store.stage(CORPUS_TABLE, newer_versions),
        lambda: _quarantine_invalid_records(delivery, store),
    )
    table_store.commit()
    return _read_current_files(table_store)


def store_term_statistics(
    spark: SparkSession, stored_files: str, store: str
) -> DataFrame:
    """Initialize the per-file counts and the term statistics from a table of stored files."""
    table_store = _open(spark, stored_files, store)
    if not table_store.holds(TERM_STATISTICS.table):
        TERM_STATISTICS.stage(
            table_store,
            changes.get_stored_versions(read_stored_files(spark, stored_files)),
        )
        table_store.commit()
    return _read_current_statistics(table_store)


def refresh_term_statistics(
    spark: SparkSession,
    feed: str,
    store: str,
    since: str | None = None,
    before: str | None = None,
) -> DataFrame:
    """Incrementally update totals, document frequencies and IDF, recounting only changed files.

    ``since`` and ``before`` restrict the delivery to the changes logged in that time range.
    """
    table_store = _open(spark, feed, store)
    delivery = read_changes(spark, feed, since, before)
    run_together(
        spark,
        lambda: TERM_STATISTICS.stage(
            table_store, changes.get_latest_versions(delivery)
        ),
        lambda: _quarantine_invalid_records(delivery, store),
    )
    table_store.commit()
    return _read_current_statistics(table_store)


def _open(spark: SparkSession, source_path: str, store: str) -> TableStore:
    files.register_outputs(spark, [source_path], [store])
    return TableStore(spark, store)


def _with_delivery_numbers(partial_counts: DataFrame, number: int) -> DataFrame:
    """Merge valid counts and set each pair's first and last delivery number to ``number``."""
    delivery_columns = {"first_in": F.lit(number), "last_in": F.lit(number)}
    return merge_counts(filter_valid_counts(partial_counts)).withColumns(
        delivery_columns
    )


def _stage_counts(
    table_store: TableStore, partial_counts: DataFrame, number: int
) -> None:
    counts = _with_delivery_numbers(partial_counts, number)
    table_store.stage(
        COUNTS_TABLE,
        table_store.combine(
            COUNTS_TABLE, counts, n=F.sum, first_in=F.min, last_in=F.max
        ),
    )


def _read_current_files(table_store: TableStore) -> DataFrame:
    active_files = table_store.read(CORPUS_TABLE).filter("NOT deleted")
    return active_files.select("file_path", "body", "modified_at", "change_id")


def _read_current_statistics(table_store: TableStore) -> DataFrame:
    """Read the term statistics, computing IDF on read because a change in N affects every term."""
    n_docs = TERM_STATISTICS.live_files(table_store).agg(F.count("*")).scalar()
    return table_store.read(TERM_STATISTICS.table).withColumn(
        "idf", inverse_document_frequency(n_docs)
    )


def _quarantine_invalid_records(delivery: DataFrame, store: str) -> None:
    _write_quarantine(
        changes.get_invalid_changes(delivery),
        store,
        "changes",
        _column_checksum(delivery, "change_id"),
    )


def _write_quarantine(
    df: DataFrame, store: str, record_type: str, delivery: int | str
) -> None:
    save_table(df, files.join(store, "quarantine", record_type, f"delivery={delivery}"))


def _column_checksum(df: DataFrame, column: str) -> str:
    """Return a checksum of a column's values that is independent of row order and partitioning."""
    row_count, hash_sum = df.agg(
        F.count("*"), F.sum(F.xxhash64(column).cast("decimal(38)"))
    ).first()
    return f"{row_count}x{int(hash_sum or 0) % 2**64:016x}"
