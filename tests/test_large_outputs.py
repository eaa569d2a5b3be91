"""Tests that the text output of large tables is gzipped and matches the uncompressed output."""

import gzip

import pytest

from termloom.jobs import weighting
from termloom.sources.counts import read_triples
from termloom.sources.parsing import filter_valid_lines
from termloom.sources.sinks import PLAIN_LINES_SETTING
from tests.helpers import (
    assert_rows_equal,
    read_output_lines,
    new_session,
    rows,
    write_files,
)


@pytest.fixture
def gzipping(spark):
    return new_session(spark, {PLAIN_LINES_SETTING: "0"})


@pytest.fixture
def corpus(tmp_path):
    return write_files(
        tmp_path / "news", {"a.txt": "red ox red", "b.txt": "ox café", "c.txt": ""}
    )


def read_gzip_lines(directory):
    part_files = sorted(directory.glob("part-*"))
    return (
        b"".join(gzip.decompress(part.read_bytes()) for part in part_files)
        .decode()
        .splitlines()
    )


def test_gzipped_relative_tfidf_preserves_lines_and_order(
    spark, gzipping, corpus, tmp_path
):
    weighting.tfidf_relative(spark, corpus, f"{tmp_path}/plain-tf", f"{tmp_path}/plain")
    weights_df = weighting.tfidf_relative(
        gzipping, corpus, f"{tmp_path}/tf", f"{tmp_path}/weights"
    )
    tf_lines = sorted(read_gzip_lines(tmp_path / "tf/lines"))
    assert tf_lines == sorted(read_output_lines(tmp_path / "plain-tf/lines"))
    assert read_gzip_lines(tmp_path / "weights/lines") == read_output_lines(
        tmp_path / "plain/lines"
    )
    reloaded_df = filter_valid_lines(read_triples(spark, f"{tmp_path}/weights"))
    assert_rows_equal(
        reloaded_df.select("term", "doc", "value"), rows(weights_df.drop("tf"))
    )


def test_log_tfidf_second_stage_reads_gzipped_input(spark, gzipping, corpus, tmp_path):
    weights_df = weighting.tfidf_log(gzipping, corpus, f"{tmp_path}/log")
    recomputed_df = weighting.weigh_log_frequencies(
        spark, f"{tmp_path}/log/tf", f"{tmp_path}/again"
    )
    assert len(read_gzip_lines(tmp_path / "log/tf/lines")) == 4
    assert read_gzip_lines(tmp_path / "log/weights/lines") == read_output_lines(
        tmp_path / "again/lines"
    )
    assert_rows_equal(recomputed_df, rows(weights_df))
