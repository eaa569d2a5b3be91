"""Test streaming jobs across restarts, including failures before and after a commit."""

import operator
import os
from contextlib import contextmanager
from unittest import mock

import pytest

from termloom.queries import streams_sql
from termloom.sources.store import TableStore
from termloom.streaming import arrivals, clusters, runner, terms
from tests import odd_tables
from tests.helpers import (
    assert_rows_equal,
    failing,
    read_output_lines,
    new_session,
    rows,
    run_sql,
    write_file,
)


@contextmanager
def stopping_just_after_a_commit():
    """Inject a failure after the tables are committed but before Spark marks the batch complete."""
    original_commit = TableStore.commit

    def commit_and_fail(store, **metadata):
        original_commit(store, **metadata)
        raise OSError("a failure made up for the test")

    with mock.patch.object(TableStore, "commit", commit_and_fail):
        with pytest.raises(Exception, match="made up"):
            yield


@pytest.mark.parametrize(
    "job, side_table, statement",
    [
        (arrivals.clean_arrivals, "stop_words", streams_sql.STREAM_CLEAN_ARRIVALS),
        (terms.new_terms, "news_files", streams_sql.STREAM_NEW_TERMS),
        (arrivals.score_arrivals, "news_files", streams_sql.STREAM_TFIDF_SCORES),
        (arrivals.route_arrivals, "news_files", streams_sql.STREAM_ROUTE_ARRIVALS),
        (terms.daily_class_terms, "stop_words", streams_sql.STREAM_DAILY_CLASS_TERMS),
        (terms.live_class_counts, None, streams_sql.STREAM_LIVE_CLASS_COUNTS),
    ],
    ids=["cleaning", "new-terms", "scoring", "routing", "daily-terms", "live-counts"],
)
def test_change_feed_is_processed_exactly_once(
    spark, setups, tmp_path, job, side_table, statement
):
    _, tables = setups["odd"]

    def write_batch_and_run(name, changes):
        odd_tables.write_table(
            tmp_path / "feed" / f"{name}.parquet", odd_tables.CHANGES_SCHEMA, changes
        )
        side_inputs = [f"{tables}/{side_table}.parquet"] if side_table else []
        return job(spark, f"{tmp_path}/feed", *side_inputs, f"{tmp_path}/work")

    with stopping_just_after_a_commit():
        write_batch_and_run("first", odd_tables.CHANGE_FEED[:4])
    with failing(TableStore, "commit"):
        write_batch_and_run("second", odd_tables.CHANGE_FEED[4:9])
    assert_rows_equal(
        write_batch_and_run("all-again", odd_tables.CHANGE_FEED),
        rows(run_sql(tables, statement)),
    )


def test_late_events_are_written_to_separate_table(spark, setups, tmp_path):
    _, tables = setups["odd"]
    input_paths = f"{tables}/news_changes.parquet", f"{tables}/stop_words.parquet"
    terms.daily_class_terms(spark, *input_paths, str(tmp_path))
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/late").select("change_id"), zip([3, 5, 9, 15])
    )


def test_running_totals_survive_restarts(spark, tmp_path):
    def write_batch_and_run(name, text):
        write_file(tmp_path / "counts" / name, text)
        return terms.running_term_totals(
            spark, f"{tmp_path}/counts", f"{tmp_path}/work"
        )

    with stopping_just_after_a_commit():
        write_batch_and_run("first", "a d.1\t5.0\nb d.1 3\nbroken\n")
    assert read_output_lines(tmp_path / "work/top") == ["a 5", "b 3"]
    with failing(TableStore, "commit"):
        write_batch_and_run("second", "a d.2 -4\nc d.2 2\n")

    assert_rows_equal(
        write_batch_and_run("third", "c d.3 0.9\n"),
        [("b", 3, 1), ("c", 2, 2), ("a", 1, 3)],
    )
    assert read_output_lines(tmp_path / "work/top") == ["b 3", "c 2", "a 1"]
    (quarantined_row,) = spark.read.parquet(f"{tmp_path}/work/quarantine").collect()
    assert (
        quarantined_row.raw_line == "broken"
        and quarantined_row.source_file.endswith("counts/first")
    )


def test_drift_is_reported_before_and_after_points_arrive(spark, tmp_path):
    centres_path = write_file(tmp_path / "centres.txt", "0 0 0\n1 10 0\n")
    (tmp_path / "points").mkdir()

    def run_job():
        return clusters.track_centre_drift(
            spark, f"{tmp_path}/points", centres_path, f"{tmp_path}/work"
        )

    assert_rows_equal(run_job(), [(0, 0, None, False), (1, 0, None, False)])
    write_file(tmp_path / "points/first.csv", "p,0.5,0\n")
    assert_rows_equal(run_job(), [(0, 1, 0.5, False), (1, 0, None, False)])
    write_file(tmp_path / "points/second.csv", "p,1.5,0\n")
    assert_rows_equal(run_job(), [(0, 2, 1.0, True), (1, 0, None, True)])


def test_online_kmeans_applies_exponential_decay_to_old_vectors(spark, tmp_path):
    vocabulary_path = write_file(tmp_path / "terms.txt", "a b\n")
    centroids_path = write_file(tmp_path / "centroids.txt", "x 1 0\nidle 0 1\n")

    def write_batch_and_run(name, text):
        write_file(tmp_path / "vectors" / name, text)
        input_paths = f"{tmp_path}/vectors", vocabulary_path, centroids_path
        return clusters.online_kmeans(
            spark, *input_paths, f"{tmp_path}/work", half_life=2
        )

    write_batch_and_run("first", "d1 2 0\nd2 4 0\n")
    decay_weights = [0.5**1.5, 0.5, 0.5**0.5, 1]
    weighted_mean = sum(map(operator.mul, [2, 4, 8, 10], decay_weights)) / sum(
        decay_weights
    )
    assert_rows_equal(
        write_batch_and_run("second", "d3 8 0\nd4 10 0\n"),
        [("x", 0, "a", weighted_mean, sum(decay_weights)), ("idle", 1, "b", 1.0, 0.0)],
    )


@pytest.mark.parametrize(
    "settings, read", [({}, 2), ({runner.FILE_AGE_SETTING: "30d"}, 1)]
)
def test_late_file_is_read_unless_max_file_age_is_set(spark, tmp_path, settings, read):
    session = new_session(spark, settings)
    output_dir = str(tmp_path / "out")
    for name, mtime in ("new.txt", 1.7e9), ("late.txt", 1.6e9):
        os.utime(write_file(tmp_path / "in" / name, "a line"), (mtime, mtime))
        writer = runner.read_line_stream(session, str(tmp_path / "in")).writeStream
        runner.run(
            session,
            False,
            writer.options(path=output_dir, checkpointLocation=f"{tmp_path}/state"),
        )
    assert session.read.parquet(output_dir).count() == read
