"""Test upserts, commits, compaction and bucketing in ``TableStore``."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from termloom.sources import store as store_module
from termloom.sources.store import Table, TableStore
from termloom.workspace.tables import create_local_df
from tests.helpers import assert_rows_equal, new_session, get_executed_plan

STOCK = Table("stock", "item bigint, amount bigint", ("item",))


def stock(spark, amounts):
    return create_local_df(spark, amounts.items(), STOCK.schema)


def test_staged_rows_are_invisible_until_committed(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.stage(STOCK, stock(spark, {1: 10}))
    store.commit(delivery="first")
    store.stage(STOCK, stock(spark, {1: 99, 2: 99}))

    reopened_store = TableStore(spark, str(tmp_path))
    assert reopened_store.notes == {"delivery": "first"}
    reopened_store.stage(
        STOCK, reopened_store.combine(STOCK, stock(spark, {1: 5, 3: 7}), amount=F.sum)
    )
    reopened_store.commit()
    assert_rows_equal(reopened_store.read(STOCK), [(1, 15), (3, 7)])
    with pytest.raises(FileExistsError):
        store.commit()


@pytest.mark.parametrize("first_size", [3, 5000])
def test_compaction_preserves_updates_and_deletes(
    spark, tmp_path, monkeypatch, first_size
):
    monkeypatch.setattr(store_module, "MAX_PARTS", 3)
    store, expected = TableStore(spark, str(tmp_path)), {}
    for amounts in [
        dict.fromkeys(range(first_size), 1),
        {0: 0, 1: 2},
        {1: 0},
        {1: 4},
        {2: 0},
    ]:
        store.stage(STOCK, stock(spark, amounts), removed=F.col("amount") == 0)
        store.commit()
        expected |= amounts
    assert len(store.folders_in_use()) <= 3
    assert_rows_equal(
        store.read(STOCK),
        [(item, amount) for item, amount in expected.items() if amount],
    )


def test_small_key_lookup_avoids_shuffle(spark, tmp_path):
    session = new_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    store = TableStore(session, str(tmp_path))
    for amounts in [{1: 1, 2: 2, 3: 3}, {2: 20}]:
        store.stage(STOCK, stock(session, amounts))
        store.commit()
    matched_df = store.matching(STOCK, stock(session, {2: 0, 3: 0, 4: 0}))
    assert "Exchange hashpartitioning" not in get_executed_plan(matched_df)
    assert_rows_equal(matched_df, [(2, 20), (3, 3)])


def test_small_upsert_reads_only_matching_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "BUCKET_BYTES", 4000)
    store = TableStore(spark, str(tmp_path))
    store.stage(STOCK, spark.range(5000).selectExpr("id AS item", "id AS amount"))
    store.commit()
    assert store.read(STOCK).count() == 5000

    part_files = list(tmp_path.rglob("part-*.parquet"))
    unmatched_files = [
        path for path in part_files if 7 not in pq.read_table(path)["item"].to_pylist()
    ]
    assert len(unmatched_files) == len(part_files) - 1 > 4
    for path in unmatched_files:
        path.write_text("damaged on purpose, so that reading it would fail")
    combined_df = store.combine(STOCK, stock(spark, {7: 1}), amount=F.sum)
    assert_rows_equal(store.stage(STOCK, combined_df), [(7, 8)])


def test_large_bucket_is_written_by_multiple_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "BUCKET_BYTES", 16_000)
    monkeypatch.setattr(store_module, "TASK_BYTES", 4000)
    store = TableStore(spark, str(tmp_path))
    store.stage(
        STOCK,
        spark.range(5000, numPartitions=2).selectExpr("id AS item", "id AS amount"),
    )
    store.commit()

    part_files = list(tmp_path.rglob("part-*.parquet"))
    task_ids = {path.name.split("-")[1] for path in part_files}
    assert (
        len(task_ids)
        == len(part_files)
        == 8 * len({path.parent for path in part_files})
    )
    assert max(pq.read_metadata(path).num_rows for path in part_files) < 500
    assert_rows_equal(store.read(STOCK), [(item, item) for item in range(5000)])
    assert_rows_equal(
        store.matching(STOCK, stock(spark, {7: 0, 4999: 0})), [(7, 7), (4999, 4999)]
    )
