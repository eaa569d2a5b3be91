"""Tests for the clustering jobs on small examples, including reports and checkpoint recovery."""

from pathlib import Path

import pytest

from termloom.clustering import points as point_kmeans
from termloom.clustering.dense import DenseSpace
from termloom.clustering.sparse import SparseSpace
from termloom.jobs import documents, learning, points
from termloom.sources.vectors import write_labelled_centroids
from tests import odd_tables
from tests.helpers import (
    assert_rows_equal,
    count_calls,
    failing,
    read_output_lines,
    rows,
    write_file,
)

VECTORS = [
    "d1 4 0 0",
    "d2 3 4 0",
    "d3 0 0 2",
    "d4 0 3 4",
    "d5 0 5 0",
    "zero 0 0 0",
    "short 1",
]


def write_lines_table(output_dir, name, lines):
    return odd_tables.write_table(
        output_dir / f"{name}.parquet", odd_tables.LINES_SCHEMA, enumerate(lines, 1)
    )


@pytest.fixture
def point_files(tmp_path):
    csv_text = "id,x,y\n" + "".join(f"p,{x},0\n" for x in (0, 1, 2, 10, 11, 12))
    centres_path = write_file(tmp_path / "centres.txt", "0 0 0\n1 1 0\n2 100 100\n")
    return write_file(tmp_path / "points/part.csv", csv_text), centres_path


@pytest.fixture
def vector_files(tmp_path):
    return (
        write_lines_table(tmp_path, "vectors", VECTORS),
        write_lines_table(tmp_path, "vocabulary", ["a b c"]),
        write_lines_table(tmp_path, "centroids", [VECTORS[0], VECTORS[2]]),
    )


def test_point_kmeans_resumes_without_repeating_iterations(
    spark, tmp_path, point_files
):
    work_dir = tmp_path / "work"
    with failing(point_kmeans, "move_centres", after_calls=1):
        points.kmeans_points(spark, *point_files, str(work_dir))
    assert (
        work_dir / "passes/run-0001/pass-0001.txt"
    ).read_text() == "0\t0.0 0.0\n1\t7.2 0.0\n"

    with count_calls(point_kmeans, "move_centres") as move_centres_spy:
        for _ in range(2):
            centres_df = points.kmeans_points(spark, *point_files, str(work_dir))
    assert move_centres_spy.call_count == 2
    assert_rows_equal(
        centres_df.drop("moved"), [(0, 1.0, 0.0, 3, 3), (1, 11.0, 0.0, 3, 3)]
    )
    assert_rows_equal(
        points.read_history(spark, str(work_dir)),
        [(1, 2, 6.2), (2, 2, 4.8), (3, 2, 0.0)],
    )
    quarantine_df = spark.read.parquet(f"{work_dir}/quarantine")
    assert_rows_equal(
        quarantine_df, [(None, "id,x,y", f"file:{point_files[0]}", "number")]
    )


def test_single_iteration_writes_centres_readable_by_next_job(
    spark, tmp_path, point_files
):
    points.kmeans_points_one_pass(spark, *point_files, f"{tmp_path}/first")
    assignments_df = points.assign_points(
        spark, point_files[0], f"{tmp_path}/first/centres.txt", f"{tmp_path}/second"
    )
    assert_rows_equal(
        assignments_df.select("line_id", "cluster_id", "distance"),
        [(2, 0, 0.0), (3, 0, 1.0), (4, 0, 2.0), (5, 1, 2.8), (6, 1, 3.8), (7, 1, 4.8)],
    )


def test_document_kmeans_resumes_and_reports_each_iteration_once(
    spark, tmp_path, vector_files
):
    work_dir = tmp_path / "work"
    with failing(DenseSpace, "advance", after_calls=1):
        documents.kmeans_documents_from_file(
            spark, *vector_files, str(work_dir), passes=2
        )
    assert (
        read_output_lines(work_dir / "passes/run-0001/pass-0001")[1] == "d3 0.0 1.5 3.0"
    )

    with count_calls(DenseSpace, "advance") as advance_spy:
        for _ in range(2):
            documents.kmeans_documents_from_file(
                spark, *vector_files, str(work_dir), passes=2
            )
    assert advance_spy.call_count == 1

    assert read_output_lines(work_dir / "centroids") == [
        "d1 2.3333333333333335 3.0 0.0",
        "d3 0.0 1.5 3.0",
    ]
    assert sorted(read_output_lines(work_dir / "memberships/lines")) == [
        f"Cluster:  {cluster} | docID: {doc}"
        for cluster, doc in [
            ("d1", "d1"),
            ("d1", "d2"),
            ("d1", "d5"),
            ("d3", "d3"),
            ("d3", "d4"),
        ]
    ]
    top_terms = ["Cluster d1 top 10 terms: b a", "Cluster d3 top 10 terms: c b"]
    assert [
        read_output_lines(work_dir / f"top_terms/iteration={i}") for i in (1, 2)
    ] == [top_terms] * 2
    losses = [line[:21] for line in read_output_lines(work_dir / "loss")]
    assert losses == ["Iteration 1: 14.13178", "Iteration 2: 11.31245"]
    assert_rows_equal(
        spark.read.parquet(f"{work_dir}/quarantine"),
        [(6, VECTORS[5], "zero"), (7, VECTORS[6], "shape")],
    )


def test_least_similar_assignment_considers_centroids_without_shared_terms(
    spark, tmp_path, vector_files
):
    documents.assign_documents(
        spark, *vector_files, f"{tmp_path}/out", least_similar=True
    )
    memberships = sorted(read_output_lines(tmp_path / "out/memberships/lines"))
    assert memberships == ["d1 d3", "d1 d4", "d1 d5", "d3 d1", "d3 d2"]


def test_document_kmeans_rejects_invalid_parameters(spark, tmp_path, vector_files):
    with pytest.raises(ValueError, match="at least one pass"):
        documents.kmeans_documents(
            spark, *vector_files[:2], f"{tmp_path}/work", passes=0
        )
    with pytest.raises(ValueError, match="6 starting vectors from 5 documents"):
        documents.kmeans_documents(spark, *vector_files[:2], f"{tmp_path}/work", k=6)


def test_labelled_kmeans_writes_every_term_of_each_centroid(spark, tmp_path):
    vectors_path = write_lines_table(
        tmp_path, "vectors", ["d1 a:4 b:0", "d2 b:4 a:3", "d3 10:30:2"]
    )
    documents.kmeans_labelled(
        spark, vectors_path, f"{tmp_path}/work", least_similar=True
    )
    assert sorted(read_output_lines(tmp_path / "work/memberships/lines")) == [
        "d1 d3",
        "d3 d1",
        "d3 d2",
    ]
    assert sorted(read_output_lines(tmp_path / "work/centroids")) == [
        "d1 10:30:2.0 a:0.0 b:0.0",
        "d3 10:30:0.0 a:3.5 b:2.0",
    ]
    assert (
        read_output_lines(tmp_path / "work/top_terms")[1]
        == "Cluster d3 top 10 terms: a b"
    )
    assert read_output_lines(tmp_path / "work/loss")[0].startswith(
        "Iteration 1: 14.3294"
    )


def test_clustering_pipeline_resumes_from_last_iteration(spark, tmp_path):
    texts = ["goal team", "goal goal team match", "bank market", "market profit", "the"]
    news_rows = [(f"c/{i}.txt", body, None) for i, body in enumerate(texts)]
    corpus_path = odd_tables.write_table(
        tmp_path / "news.parquet", odd_tables.FILES_SCHEMA, news_rows
    )
    stop_words_path = write_file(tmp_path / "stop.txt", "the\n")

    def run_pipeline(work_dir):
        result_df = documents.corpus_clusters(
            spark, corpus_path, stop_words_path, str(work_dir), passes=2, k=2
        )
        return rows(result_df), read_output_lines(work_dir / "top_terms")

    with failing(SparseSpace, "advance", after_calls=1):
        run_pipeline(tmp_path / "stopped")
    with count_calls(SparseSpace, "advance") as advance_spy:
        resumed_result = run_pipeline(tmp_path / "stopped")
    assert advance_spy.call_count == 1
    assert resumed_result == run_pipeline(tmp_path / "unbroken")


def test_latent_coordinates_are_valid_input_for_point_jobs(
    spark, tmp_path, vector_files
):
    learning.latent_semantic_axes(spark, *vector_files[:2], f"{tmp_path}/axes")
    projections = spark.read.parquet(f"{tmp_path}/axes/coordinates").collect()
    squared_norms = {
        row.doc: sum(value**2 for value in row.coordinates) for row in projections
    }
    assert squared_norms == pytest.approx(
        {"d1": 16, "d2": 25, "d3": 4, "d4": 25, "d5": 25}
    )

    centres_df = points.learn_point_centres(
        spark, f"{tmp_path}/axes/points", f"{tmp_path}/learned"
    )
    assert_rows_equal(centres_df.select("members", "cost"), [(1, 0.0)] * 5)
    assert len(Path(tmp_path, "learned/centres.txt").read_text().splitlines()) == 5


def test_labelled_kmeans_warm_starts_from_previous_centroids(spark, tmp_path):
    vectors_path = write_lines_table(
        tmp_path, "vectors", ["d1 a:4", "d2 b:4 a:3", "d3 b:1 c:9", "d4 c:2", "bad"]
    )
    seeds_path = write_file(
        tmp_path / "start.txt", "x c:1\nx a:1 other:1\ny b:1\nzero a:0\n"
    )
    first_df = documents.kmeans_labelled_from_file(
        spark, vectors_path, seeds_path, f"{tmp_path}/1"
    )
    assert [row[2] for row in rows(first_df)] == ["x", "y", "y", "x"]
    centroid_lines = sorted(read_output_lines(tmp_path / "1/centroids"))
    assert centroid_lines == ["x a:2.0 b:0.0 c:1.0", "y a:1.5 b:2.5 c:4.5"]

    second_df = documents.kmeans_labelled_from_file(
        spark, vectors_path, f"{tmp_path}/1", f"{tmp_path}/2"
    )
    assert [row[2] for row in rows(second_df)] == ["x", "y", "y", "y"]
    assert rows(second_df)[0] == (1, "d1", "x", pytest.approx(2 / 5**0.5))
    with pytest.raises(ValueError, match="no usable centroid"):
        zero_seed_path = write_file(tmp_path / "empty.txt", "zero a:0\n")
        documents.kmeans_labelled_from_file(
            spark, vectors_path, zero_seed_path, f"{tmp_path}/3"
        )


def test_high_dimensional_labelled_centroid_is_written_as_one_line(spark, tmp_path):
    cells_df = spark.range(1_000_001).selectExpr(
        "1 AS cluster_id", "hex(id) AS term", "1D AS weight"
    )
    write_labelled_centroids(cells_df, str(tmp_path))
    assert [line.count(":") for line in read_output_lines(tmp_path)] == [1_000_001]
