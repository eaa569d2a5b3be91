"""Check that each report job writes all of its tables and that they match the reference SQL."""

import pyarrow.parquet as pq
import pytest

from termloom.jobs import corpus, reports
from termloom.queries import (
    catalog,
    corpus_sql,
    documents_sql,
    points_sql,
    weighting_sql,
)
from tests.helpers import assert_rows_equal, rows, run_sql, write_file

JOBS = [
    (corpus.audit_corpus, "news_files", {"problems": corpus_sql.AUDIT_DOCUMENT_KEYS}),
    (
        reports.profile_corpus,
        "news_files stop_words",
        {
            "profile": corpus_sql.CORPUS_PROFILE,
            "funnel": corpus_sql.CLEANING_FUNNEL,
            "stop_list": corpus_sql.STOP_LIST_REVIEW,
            "stems": corpus_sql.STEM_DICTIONARY,
        },
    ),
    (
        reports.document_keywords,
        "news_files stop_words",
        {"keywords": weighting_sql.DOCUMENT_KEYWORDS},
    ),
    (
        reports.compare_classes,
        "news_files",
        {
            "similarity": weighting_sql.CLASS_SIMILARITY,
            "misfiled": weighting_sql.MISFILED_DOCUMENTS,
        },
    ),
    (
        reports.refine_classes,
        "news_files",
        {"memberships": documents_sql.KMEANS_FROM_CLASSES},
    ),
    (
        reports.split_classes,
        "vector_lines vocabulary_lines",
        {"memberships": documents_sql.KMEANS_WITHIN_CLASSES},
    ),
    (
        reports.sweep_centres,
        "point_lines centre_lines",
        {"costs": points_sql.KMEANS_POINTS_K_SWEEP},
    ),
]


@pytest.mark.parametrize(
    "job, inputs, outputs", JOBS, ids=[job.__name__ for job, _, _ in JOBS]
)
def test_report_job_outputs_match_reference_sql(
    spark, setups, tmp_path, job, inputs, outputs
):
    _, tables = setups["odd"]
    job(spark, *catalog.table_paths(tables, *inputs.split()), str(tmp_path))
    for table_name, statement in outputs.items():
        assert_rows_equal(
            pq.read_table(tmp_path / table_name), rows(run_sql(tables, statement))
        )


def test_profile_counts(spark, tmp_path):
    counts_path = write_file(
        tmp_path / "counts", "a x.1 2\na y.1 1\nb y.1 1\nnever y.2 0\n"
    )
    thresholds_df = reports.profile_counts(
        spark, counts_path, f"{tmp_path}/out"
    ).filter("min_count = 3")
    assert_rows_equal(
        thresholds_df,
        [("per_document", 3, 0, 0, 0, 0), ("whole_corpus", 3, 2, 1, 2, 3)],
    )
    assert_rows_equal(
        pq.read_table(tmp_path / "out/coverage"), [("a", 3, 1, 0.75), ("b", 1, 2, 1.0)]
    )
    assert_rows_equal(
        pq.read_table(tmp_path / "out/distinctive"), [("y", 1, "b", 1, 2.0)]
    )


def test_assess_saved_centroids(spark, tmp_path):
    contents = {
        "vectors": "x.1 3 4\ny.1 0 1\ny.2 2 0\n",
        "terms": "a b\n",
        "saved": "a 1 0\nb 0 1\n",
    }
    input_paths = [write_file(tmp_path / name, text) for name, text in contents.items()]
    assert_rows_equal(
        reports.assess_centroids(spark, *input_paths, f"{tmp_path}/out"),
        [("a", "y", 1, 1.0, 0.5), ("b", "x", 1, 0.5, 1.0), ("b", "y", 1, 0.5, 0.5)],
    )
    assert_rows_equal(
        pq.read_table(tmp_path / "out/exemplars"),
        [("a", 1, "y.2", 1.0), ("b", 1, "y.1", 1.0), ("b", 2, "x.1", 0.8)],
    )


def test_assess_saved_centres(spark, tmp_path):
    points_path = write_file(tmp_path / "points", "far,4,0\n" + "p,0,0\n" * 15)
    centres_path = write_file(tmp_path / "centres", "0 0 0\n")
    assert_rows_equal(
        reports.assess_centres(spark, points_path, centres_path, f"{tmp_path}/out"),
        [(0, 16, 0.0)],
    )
    outliers = pq.read_table(
        tmp_path / "out/outliers", columns=["line_id", "distance", "radius"]
    )
    assert_rows_equal(outliers, [(1, 4.0, 1.0)])
