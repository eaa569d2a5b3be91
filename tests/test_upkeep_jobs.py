"""Test incremental update jobs with replayed, out-of-order and interrupted batches."""

import pyarrow.parquet as pq
import pytest

from termloom.jobs import upkeep
from termloom.queries import upkeep_sql
from termloom.sources import store as store_module
from termloom.sources.store import TableStore
from tests import odd_tables
from tests.helpers import assert_rows_equal, failing, rows, run_sql, write_file


def test_merge_count_files_is_idempotent(spark, tmp_path):
    counts = [("a", "d.1", 1), ("a", "d.1", 1), ("b", "d.1", 5)]
    archive_path = odd_tables.write_table(
        tmp_path / "archive.parquet", odd_tables.COUNTS_SCHEMA, counts
    )
    store_path = str(tmp_path / "store")
    initial_rows = rows(upkeep.store_counts(spark, archive_path, store_path))

    batch_path = write_file(tmp_path / "monday/part", "a d.1\t3.0\nc d.2 1.9\nbroken\n")
    with failing(TableStore, "commit"):
        upkeep.merge_count_files(spark, batch_path, store_path)
    assert rows(upkeep.store_counts(spark, archive_path, store_path)) == initial_rows

    expected = [
        ("a", "d.1", 5, "updated"),
        ("b", "d.1", 5, "kept"),
        ("c", "d.2", 1, "inserted"),
    ]
    replay_path = write_file(
        tmp_path / "resent/part", "broken\nc d.2 1.9\na d.1\t3.0\n"
    )
    for source_path in (batch_path, replay_path):
        assert_rows_equal(
            upkeep.merge_count_files(spark, source_path, store_path), expected
        )
    assert_rows_equal(
        spark.read.parquet(f"{store_path}/quarantine/lines").select("raw_line"),
        [("broken",)],
    )


def test_processed_batches_are_tracked_without_growing_commit_metadata(spark, tmp_path):
    store_path = str(tmp_path / "store")
    batch_path = write_file(tmp_path / "day/part", "a d.1\t3\n")
    for batch_name in ("monday", "tuesday", "monday"):
        merged_df = upkeep.merge_count_files(spark, batch_path, store_path, batch_name)
    assert_rows_equal(merged_df, [("a", "d.1", 6, "updated")])
    store = TableStore(spark, store_path)
    assert store.notes == {"count_files": 2}
    assert_rows_equal(
        store.read(upkeep.DELIVERIES_TABLE), [("monday", 1), ("tuesday", 2)]
    )


@pytest.mark.parametrize(
    "start, apply, statement",
    [
        (upkeep.store_corpus, upkeep.upsert_corpus, upkeep_sql.UPSERT_CORPUS),
        (
            upkeep.store_term_statistics,
            upkeep.refresh_term_statistics,
            upkeep_sql.REFRESH_TERM_STATISTICS,
        ),
    ],
    ids=["corpus", "statistics"],
)
def test_result_is_unaffected_by_batch_order_replays_and_failures(
    spark, setups, tmp_path, start, apply, statement
):
    _, tables = setups["odd"]
    news_path = f"{tables}/news_files.parquet"
    feed_path = f"{tables}/news_changes.parquet"
    store_path = str(tmp_path)
    cutoff = "2025-01-02 00:00:00Z"
    initial_rows = rows(start(spark, news_path, store_path))

    with failing(TableStore, "commit"):
        apply(spark, feed_path, store_path, since=cutoff)
    assert rows(start(spark, news_path, store_path)) == initial_rows

    apply(spark, feed_path, store_path, since=cutoff)
    apply(spark, feed_path, store_path, before=cutoff)
    assert_rows_equal(
        apply(spark, feed_path, store_path, since=cutoff),
        rows(run_sql(tables, statement)),
    )
    assert_rows_equal(
        spark.read.parquet(f"{store_path}/quarantine/changes").select(
            "change_id", "reason"
        ),
        [(12, "kind"), (13, "kind"), (14, "path"), (15, "time")],
    )


def test_large_file_counts_table_is_written_by_small_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "BUCKET_BYTES", 16_000)
    monkeypatch.setattr(store_module, "TASK_BYTES", 4000)
    texts = [(f"a/{i}.txt", f"all w{i}", None) for i in range(4000)]
    news_path = odd_tables.write_table(
        tmp_path / "news.parquet", odd_tables.FILES_SCHEMA, texts
    )
    statistics_df = upkeep.store_term_statistics(spark, news_path, f"{tmp_path}/store")

    part_files = (tmp_path / "store/file_counts").glob("*/_bucket=*/part-*.parquet")
    assert max(pq.read_metadata(path).num_rows for path in part_files) < 400
    expected = [("all", 4000, 4000), *((f"w{i}", 1, 1) for i in range(4000))]
    assert_rows_equal(statistics_df.drop("idf"), expected)
