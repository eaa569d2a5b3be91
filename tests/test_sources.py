"""Reading and writing real files. Their contents, malformed or not, are made up for the tests."""

import pytest

from termloom.jobs.corpus import ingest_corpus
from termloom.jobs.loading import load_dense_vectors, validate_line_inputs
from termloom.sources import layouts, listing
from termloom.sources.corpus import (
    to_corpus,
    read_corpus,
    read_flat_corpus,
    write_corpus,
)
from termloom.sources.lines import (
    read_lines,
    read_stopwords,
    read_vocabulary,
    vocabulary_size,
)
from termloom.sources.sinks import write_lines
from termloom.sources.vectors import read_centres, read_centroids
from termloom.workspace import files
from termloom.workspace.tables import create_local_df
from tests.helpers import (
    assert_rows_equal,
    read_output_lines,
    new_session,
    rows,
    write_file,
    write_files,
)

EDGE_CASE_FILES = {
    "top.txt": "lies in the root",
    "top.md": "so does this",
    "a/Sport/empty.txt": "",
    "a/Sport/a+b %20 è.txt": "line\r\nends\rstay\n",
    "a/b/c/sport/empty.txt": "shares a key",
    "a/_hidden/.dot.txt": "😀",
    "a/007/[1]{2}*:?.txt.gz": "is not compressed",
}


def test_ingest_corpus_includes_every_file(spark, tmp_path):
    root = write_files(tmp_path / "the root", EDGE_CASE_FILES)
    output_dir = str(tmp_path / "out")
    corpus_df = ingest_corpus(spark, root, output_dir)
    assert_rows_equal(
        corpus_df.select("file_path", "body", "n_bytes"),
        [(path, body, len(body.encode())) for path, body in EDGE_CASE_FILES.items()],
    )
    assert {row.label for row in corpus_df.collect()} == {"", "sport", "_hidden", "007"}
    assert rows(read_corpus(spark, f"{output_dir}/corpus.parquet")) == rows(
        corpus_df.drop("n_bytes")
    )

    flat_df = ingest_corpus(spark, root, output_dir, flat=True, only_txt=True)
    assert rows(flat_df.select("file_path")) == [("top.txt",)]


def test_list_tree_returns_all_files_regardless_of_batch_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(listing, "ENTRIES_PER_BATCH", 1)
    listing_df = listing.list_tree(spark, [write_files(tmp_path, EDGE_CASE_FILES)])
    assert_rows_equal(listing_df.select("path"), zip(EDGE_CASE_FILES))


def test_class_directories_are_listed_by_multiple_tasks(spark, tmp_path):
    root = write_files(tmp_path, {f"class{i}/1.txt": "" for i in range(8)})
    listing_df = spark.read.parquet(*listing.list_tree(spark, [root]).inputFiles())
    assert (
        listing_df.filter("NOT is_folder")
        .select("_metadata.file_path")
        .distinct()
        .count()
        > 2
    )


def test_flat_corpus_uses_file_name_as_path(spark, tmp_path):
    corpus_df = read_flat_corpus(spark, write_files(tmp_path, EDGE_CASE_FILES))
    assert_rows_equal(corpus_df.select("file_path"), [("top.txt",), ("top.md",)])


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    lines = [f"line {i}" for i in range(1, 401)]
    parts = {"a": lines[:3], "b/c": lines[3:350], "d": lines[350:]}
    root = write_files(
        tmp_path, {name: "\n".join(part) for name, part in parts.items()}
    )
    assert_rows_equal(read_lines(session, root), enumerate(lines, 1))


@pytest.mark.parametrize("text", ["\ufeffa\r\n\rb\n\n", "a", "\n", ""])
def test_small_file_line_splitting_matches_spark_text_reader(spark, tmp_path, text):
    path = write_file(tmp_path / "short.txt", text)
    lines = [line for (line,) in spark.read.text(path).collect()]
    assert_rows_equal(read_lines(spark, path), enumerate(lines, 1))


def test_write_lines_sorts_by_key_across_part_files(no_broadcast_spark, tmp_path):
    totals_df = no_broadcast_spark.range(2000).selectExpr(
        "string(id) AS term", "id AS total"
    )
    write_lines(totals_df, layouts.TOTALS, str(tmp_path))
    assert len(list(tmp_path.glob("part-*"))) > 1
    assert read_output_lines(tmp_path) == [
        f"{term}\t{term}" for term in sorted(map(str, range(2000)))
    ]


def test_read_lines_rejects_incomplete_job_output(spark, tmp_path):
    files.register_outputs(spark, [], [str(tmp_path)])
    write_file(tmp_path / "lines/part-00000", "half d.1 1\n")
    with pytest.raises(FileNotFoundError, match="no finished lines"):
        read_lines(spark, str(tmp_path))


def test_stop_words_are_read_verbatim(spark, tmp_path):
    path = write_file(tmp_path / "stop.txt", "The\r\n of \ndon't\n")
    assert_rows_equal(read_stopwords(spark, path), [("The",), (" of ",), ("don't",)])


def test_files_without_a_valid_centre_or_centroid_are_rejected(spark, tmp_path):
    path = write_file(tmp_path / "start.txt", "id x y\n\nzero 0\n")
    with pytest.raises(ValueError, match="no usable centre"):
        read_centres(spark, path)
    with pytest.raises(ValueError, match="no usable centroid"):
        read_centroids(spark, path, width=1)


def test_dense_vector_terms_come_from_first_vocabulary_line(spark, tmp_path):
    vectors_path = write_file(
        tmp_path / "data.csv", "d1 4 0\nragged 1\nd2 0.0\t-2.5E0\nd3 1 x\n"
    )
    vocabulary_path = write_file(tmp_path / "terms.txt", "b a\nignored line here\n")
    weights_df = load_dense_vectors(
        spark, vectors_path, vocabulary_path, str(tmp_path / "out")
    )
    assert_rows_equal(weights_df, [(1, "d1", 0, "b", 4.0), (3, "d2", 1, "a", -2.5)])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out/quarantine"),
        [(2, "ragged 1", "shape"), (4, "d3 1 x", "number")],
    )


def test_validation_classifies_every_line_and_strict_failure_writes_nothing(
    spark, tmp_path
):
    points_path = write_file(tmp_path / "points.csv", "id,x,y\np, 1 ,2\n\n1;2;3\n")
    output_dir = tmp_path / "out"
    with pytest.raises(ValueError, match="malformed"):
        validate_line_inputs(spark, str(output_dir), points=points_path, strict=True)
    assert not output_dir.exists()

    malformed_df = validate_line_inputs(
        spark, str(output_dir), points=points_path
    ).drop("input_name")
    assert_rows_equal(
        malformed_df, [(1, "id,x,y", "number"), (3, "", "blank"), (4, "1;2;3", "shape")]
    )
    assert_rows_equal(
        spark.read.parquet(f"{output_dir}/accepted/point_lines"), [(2, 1.0, 2.0)]
    )


def test_long_labels_get_distinct_partitions_and_rerun_drops_stale_partitions(
    spark, tmp_path
):
    session = new_session(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    )
    labels = ["x" * 60 + "a", "x" * 60 + "b", "%" * 99 + "a", "%" * 99 + "b", "\0", ""]
    for run_labels in (["earlier"], labels):
        texts = [(f"{label}/1.txt", "") for label in run_labels]
        corpus_df = to_corpus(
            create_local_df(session, texts, "file_path string, body string")
        )
        write_corpus(corpus_df, str(tmp_path))
    assert_rows_equal(spark.read.parquet(str(tmp_path)).select("label"), zip(labels))
    assert len(list(tmp_path.glob("class=*"))) == len(labels)
    assert (tmp_path / f"class={labels[0]}").exists()


@pytest.mark.parametrize(
    "text, size", [("goal\tteam  news\nnot counted at all", 3), ("", 0)]
)
def test_vocabulary_size_matches_read_vocabulary(spark, tmp_path, text, size):
    path = write_file(tmp_path / "vocabulary.txt", text)
    assert vocabulary_size(spark, path) == len(read_vocabulary(spark, path)) == size
