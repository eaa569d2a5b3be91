"""Tests for path utilities, scratch directories, stage checkpoints and the commit log."""

from pathlib import Path
from unittest import mock

import pytest

from termloom.plans.concurrency import run_together
from termloom.session import defaulting
from termloom.sources.lines import read_lines
from termloom.workspace import files, scratch
from termloom.workspace.journal import CommitLog
from termloom.workspace.progress import StageCheckpoint
from termloom.workspace.tables import save_table
from tests.helpers import NO_BROADCAST_SETTINGS, new_session, write_file, write_files


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first, second = (scratch.new_scratch_path(spark, "test") for _ in range(2))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first != second and first.startswith(checkpoint_dir)


def test_scratch_scope_cleans_up_only_its_own_directories(spark):
    def write_scratch_file():
        path = files.join(scratch.new_scratch_path(spark, "test"), "note.txt")
        files.write_text(spark, path, "")
        return path

    unscoped_path = write_scratch_file()
    with scratch.passing_scratch(spark):
        scoped_paths = [write_scratch_file(), *run_together(spark, write_scratch_file)]
    assert [files.exists(spark, path) for path in (unscoped_path, *scoped_paths)] == [
        True,
        False,
        False,
    ]


def test_scratch_file_count_scales_with_max_bytes_without_coalescing(spark):
    cores = spark.sparkContext.defaultParallelism
    session = new_session(
        spark, {**NO_BROADCAST_SETTINGS, "spark.sql.shuffle.partitions": 3 * cores}
    )
    for max_bytes, expected_file_count in [
        (0, cores),
        (cores * 2**26 - 1, 2 * cores),
        (2**50, 3 * cores),
    ]:
        with scratch.scratch_tables_within(session, max_bytes):
            materialized_df = scratch.materialize(
                session.range(100 * cores).repartition("id"), "test"
            )
        assert len(materialized_df.inputFiles()) == expected_file_count


def test_default_settings_are_scoped_and_do_not_override_session_config(spark):
    session = new_session(spark, {"spark.termloom.chosen": "own"})
    defaults = {"spark.termloom.chosen": "default", "spark.termloom.open": "default"}
    with defaulting(session, defaults):
        assert list(map(session.conf.get, defaults)) == ["own", "default"]
    assert [session.conf.get(key, None) for key in defaults] == ["own", None]


@pytest.mark.parametrize("prefix", ["", "file:", "file://"])
def test_qualify_path_returns_normalized_absolute_path(spark, tmp_path, prefix):
    assert (
        files.qualify_path(spark, f"{prefix}{tmp_path}/a/../b c/")
        == f"file:{tmp_path}/b c"
    )
    assert files.qualify_path(spark, "s3a://bucket/a/../b/") == "s3a://bucket/b"


def test_reads_fall_back_to_spark_when_path_is_not_directly_accessible(spark, tmp_path):
    source = write_files(tmp_path / "in", {"a.txt": "one", "deep/b.txt": "three"})
    assert not files.is_directly_accessible(spark, "unheard-of://host/in")
    with mock.patch.object(
        files, "locate", side_effect=OSError("a failure made up for the test")
    ):
        assert files.exists(spark, source) and not files.exists(
            spark, f"{source}/nothing"
        )
        assert (
            files.size(spark, source),
            files.read_text(spark, f"{source}/a.txt"),
        ) == (8, "one")
        assert sorted(read_lines(spark, source).collect()) == [(1, "one"), (2, "three")]
        with pytest.raises(ValueError, match="can't open"):
            files.write_text(spark, f"{source}/c.txt", "")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = mock.Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(cluster_session, "test")


@pytest.mark.parametrize("output", ["in", "in/below", ".", "other/../in", "link/below"])
def test_rejects_output_path_overlapping_input(spark, tmp_path, output):
    (tmp_path / "in").mkdir()
    (tmp_path / "link").symlink_to(tmp_path / "in")
    files.register_outputs(spark, [f"{tmp_path}/in"], [f"{tmp_path}/inner"])
    with pytest.raises(ValueError, match="overlaps"):
        files.register_outputs(spark, [f"{tmp_path}/in"], [f"{tmp_path}/{output}"])


def test_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    notes_path = write_file(tmp_path / "table" / "notes.txt", "keep me")
    with pytest.raises(FileExistsError):
        save_table(spark.range(1), str(tmp_path / "table"))
    with pytest.raises(FileExistsError):
        files.register_outputs(spark, [], [str(tmp_path)])
    assert Path(notes_path).read_text() == "keep me"


def test_checkpoint_is_reused_only_for_same_inputs_and_settings(spark, tmp_path):
    source = write_file(tmp_path / "input.txt", "one")

    def run(result, k):
        return StageCheckpoint(spark, str(tmp_path / "work"), [source], k=k).once(
            "stage", lambda: result
        )

    assert [run("a", k=1), run("b", k=1), run("c", k=2), run("d", k=1)] == [
        "a",
        "a",
        "c",
        "d",
    ]
    write_file(tmp_path / "input.txt", "another")
    assert run("e", k=1) == "e"


@pytest.mark.parametrize("name", ["texts", "texts.parquet"])
def test_same_size_edit_or_move_of_nested_file_starts_new_run(spark, tmp_path, name):
    source = write_files(tmp_path / name, {"a/x/1.txt": "one", "a/y/2.txt": "two"})

    def run(result):
        checkpoint = StageCheckpoint(spark, str(tmp_path / "work"), [source])
        return (
            checkpoint.once("stage", lambda: result),
            Path(checkpoint.passes_folder).name,
        )

    assert run("first") == run("same") == ("first", "run-0001")
    write_file(tmp_path / name / "a/x/1.txt", "eno")
    assert run("edited") == ("edited", "run-0002")
    (tmp_path / name / "a/x/1.txt").rename(tmp_path / name / "a/y/1.txt")
    assert run("moved") == ("moved", "run-0003")


def test_closed_run_is_not_resumed(spark, tmp_path):
    checkpoint = StageCheckpoint(spark, str(tmp_path), [])
    checkpoint.finish("stage")
    checkpoint.close()
    assert StageCheckpoint(spark, str(tmp_path), []).finished == {}


def test_commit_log_finds_latest_record_without_listing_directory(spark, tmp_path):
    commit_log = CommitLog(spark, str(tmp_path))
    with mock.patch.object(files, "last_match", side_effect=AssertionError):
        for number in range(1, 19):
            commit_log.append()
            assert CommitLog(spark, str(tmp_path)).latest == {"number": number}


def test_commit_log_continues_numbering_when_oldest_records_are_missing(
    spark, tmp_path
):
    for number in (6, 7):
        write_file(tmp_path / f"{number:010d}.json", f'{{"number": {number}}}')
    assert CommitLog(spark, str(tmp_path)).next_number == 8
