"""Helpers for reading streams and running them with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from termloom.operators.changes import arrivals
from termloom.plans.concurrency import run_together
from termloom.session import defaulting
from termloom.sources.corpus import CHANGES_SCHEMA
from termloom.sources.lines import LINES_SCHEMA, to_unnumbered_lines
from termloom.sources.parsing import malformed
from termloom.sources.store import Table, TableStore
from termloom.workspace import files
from termloom.workspace.scratch import materialize, passing_scratch
from termloom.workspace.tables import is_table, create_local_df, read_table, save_table

BATCH_BYTES_SETTING = "spark.termloom.batchBytes"
_BATCH_BYTES_PER_CORE = 256 * 2**20
# A file stream tracks seen files for this long and ignores any that lag the newest file by more.
# Spark's default of one week would silently drop late files, so the default here is unlimited.
FILE_AGE_SETTING = "spark.termloom.maxFileAge"
_UNLIMITED_FILE_AGE = "36500d"
_TRIGGER_INTERVAL = "30 seconds"

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Store the time as a bigint, because Parquet has no statistics for Spark's default timestamps.
_SEEN_CHANGES = Table(
    "seen", "change_id bigint, logged_micros bigint", ("change_id", "logged_micros")
)

# Callback that takes a micro-batch, its batch ID and the store in which to stage changes.
BatchAction = Callable[[DataFrame, int, TableStore], object]


def read_feed_stream(spark: SparkSession, source: str) -> DataFrame:
    """Read the Parquet files of a change feed as a stream."""
    return (
        _build_stream_reader(spark)
        .schema(CHANGES_SCHEMA)
        .parquet(_to_glob_pattern(source))
    )


def read_line_stream(spark: SparkSession, source: str) -> DataFrame:
    """Read text files or a Parquet table of lines as a stream of ``(line_id, raw_line)``."""
    if is_table(source):
        return (
            _build_stream_reader(spark)
            .schema(LINES_SCHEMA)
            .parquet(_to_glob_pattern(source))
        )
    return to_unnumbered_lines(
        _build_stream_reader(spark).text(_to_glob_pattern(source))
    )


def open_store(spark: SparkSession, work: str) -> TableStore:
    """Open the table store in a stream's work directory."""
    return TableStore(spark, files.join(work, "store"))


def build_transactional_writer(
    stream_df: DataFrame, work: str, action: BatchAction
) -> DataStreamWriter:
    """Build a writer that runs ``action`` per batch and commits staged changes with the batch ID.

    On restart, Spark replays the last batch. If it was already committed, it is skipped. Otherwise
    the action reruns against the same table state, so any other writes must be idempotent.
    """
    spark = stream_df.sparkSession
    store = open_store(spark, work)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_committed_id = store.notes.get("batch", -1)
        if batch_id < last_committed_id:
            raise RuntimeError(f"the checkpoint in {work} is behind the tables there")
        if batch_id == last_committed_id:
            # A stateful query only saves its state when the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            with passing_scratch(spark):
                action(batch_df, batch_id, store)
            store.commit(batch=batch_id)

    checkpoint_path = files.join(work, "checkpoints", "main")
    return stream_df.writeStream.option(
        "checkpointLocation", checkpoint_path
    ).foreachBatch(process_batch)


def build_deduplicating_writer(
    spark: SparkSession, feed: str, work: str, action: BatchAction
) -> DataStreamWriter:
    """Build a transactional writer that passes a feed's deduplicated put events to ``action``.

    Duplicates can arrive arbitrarily late, so no watermark could safely evict IDs from Spark's
    state store. Seen IDs go in a table instead, and each batch reads only its ``logged_at`` range.
    """
    logged_micros = F.unix_micros("logged_at")

    def process_batch(batch_df: DataFrame, batch_id: int, store: TableStore) -> None:
        unseen_df = arrivals(batch_df)
        if store.holds(_SEEN_CHANGES):
            time_range = batch_df.agg(
                F.min(logged_micros), F.max(logged_micros)
            ).first()
            seen_df = store.read(
                _SEEN_CHANGES,
                lambda df: df.filter(df.logged_micros.between(*time_range)),
            )
            unseen_df = unseen_df.join(
                seen_df.select("change_id"), "change_id", "left_anti"
            )
        deduped_df = materialize(unseen_df, "arrivals")
        new_ids_df = deduped_df.select(
            "change_id", logged_micros.alias("logged_micros")
        )
        run_together(
            spark,
            lambda: action(deduped_df, batch_id, store),
            lambda: store.stage(_SEEN_CHANGES, new_ids_df),
        )

    return build_transactional_writer(
        read_feed_stream(spark, feed), work, process_batch
    )


def build_quarantine_writer(parsed_df: DataFrame, work: str) -> DataStreamWriter:
    """Build a writer that appends a stream's malformed lines to the ``quarantine`` table."""
    writer = malformed(parsed_df).writeStream.format("parquet")
    return writer.options(
        path=files.join(work, "quarantine"),
        checkpointLocation=files.join(work, "checkpoints", "quarantine"),
    )


def run(spark: SparkSession, follow: bool, *writers: DataStreamWriter) -> None:
    """Run streaming queries until all have caught up or, with ``follow``, until one terminates."""
    trigger = (
        {"processingTime": _TRIGGER_INTERVAL} if follow else {"availableNow": True}
    )
    queries = []
    try:
        with defaulting(spark, {_STATE_STORE_SETTING: _ROCKSDB_PROVIDER}):
            for writer in writers:
                queries.append(writer.trigger(**trigger).start())
        should_stop = any if follow else all
        while not should_stop([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def append_batch(
    df: DataFrame, table_path: str, batch_id: int, divide_by: str | None = None
) -> None:
    """Append a batch to a table as its own partition, which a replay overwrites."""
    save_table(df, files.join(table_path, f"batch={batch_id}"), divide_by)


def read_batches(spark: SparkSession, table_path: str, schema: str) -> DataFrame:
    """Read all batches appended to a table so far."""
    if not files.exists(spark, table_path):
        return create_local_df(spark, [], schema)
    return read_table(spark, table_path, schema).drop("batch")


def _build_stream_reader(spark: SparkSession) -> DataStreamReader:
    default_batch_bytes = spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
    return spark.readStream.options(
        maxBytesPerTrigger=spark.conf.get(
            BATCH_BYTES_SETTING, str(default_batch_bytes)
        ),
        recursiveFileLookup=True,
        maxFileAge=spark.conf.get(FILE_AGE_SETTING, _UNLIMITED_FILE_AGE),
    )


def _to_glob_pattern(source: str) -> str:
    """Return a glob matching only ``source``. Streams accept a glob or directory, not a file."""
    parent, separator, name = source.rstrip("/").rpartition("/")
    return f"{parent}{separator}{{{name}}}"
