"""Tests for the command-line interface."""

import pytest

from termloom import cli
from tests.helpers import read_output_lines, write_file


def test_job_parameters_are_parsed_as_typed_arguments():
    parse_args = cli.build_parser().parse_args
    clean_args = parse_args("clean-corpus a b stop.txt out --no-stem".split())
    assert (clean_args.folders, clean_args.stop_words, clean_args.stem) == (
        ["a", "b"],
        "stop.txt",
        False,
    )
    kmeans_args = parse_args(
        "kmeans-points p c work --tolerance 0.5 --stop-after 2".split()
    )
    assert (kmeans_args.max_passes, kmeans_args.tolerance, kmeans_args.stop_after) == (
        20,
        0.5,
        2,
    )


def test_every_command_has_help(capsys):
    parser = cli.build_parser()
    for job in cli.JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job.__name__.replace("_", "-"), "--help"])
        assert job.__doc__.split()[0] in capsys.readouterr().out


def test_command_runs_job(spark, tmp_path, capsys):
    totals_path = write_file(tmp_path / "totals.txt", "goal 5\nteam 1\n")
    cli.main(["--show", "5", "top-terms", totals_path, f"{tmp_path}/top", "--k", "1"])
    assert read_output_lines(tmp_path / "top/lines") == ["goal 5"]
    assert "goal" in capsys.readouterr().out


def test_missing_input_exits_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="nowhere does not exist"):
        cli.main(["count-terms", f"{tmp_path}/nowhere", f"{tmp_path}/out"])


def test_query_result_is_written_under_query_name(spark, sample_tables, tmp_path):
    cli.main(["query", "class_most_frequent_terms", sample_tables, str(tmp_path)])
    assert not spark.read.parquet(f"{tmp_path}/class_most_frequent_terms").isEmpty()
