"""Tests that every deterministic query returns the same result as its reference SQL."""

from importlib import import_module
from importlib.util import find_spec

from termloom.queries import all_queries
from tests.helpers import assert_rows_equal, parametrize_queries, rows, run_sql

SQL_BY_QUERY = {
    name: statement
    for name, query in all_queries().items()
    if find_spec(f"{query.__module__}_sql")
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}
STREAMING_QUERIES = [name for name in SQL_BY_QUERY if name.startswith("stream_")]

# Queries that use a different plan when a table is too large to broadcast.
SIZE_DEPENDENT_QUERIES = """
    assign_documents assign_least_similar audit_document_keys class_centroids
    class_distinctive_terms class_similarity classify_naive_bayes cluster_exemplars doc_term_matrix
    document_keywords filter_rare_terms kmeans_from_classes kmeans_within_classes merge_count_files
    misfiled_documents rare_threshold_sweep refresh_term_statistics stream_daily_class_terms
    stream_new_terms stream_route_arrivals term_rank_coverage tfidf_from_counts tfidf_relative
    upsert_corpus
""".split()


def get_column_types(table):
    return [
        (field.name, getattr(field.type, "value_type", field.type))
        for field in table.schema
    ]


def assert_matches_sql(case, result, tables):
    expected = run_sql(tables, SQL_BY_QUERY[case[0]])
    assert get_column_types(result) == get_column_types(expected)
    assert_rows_equal(result, rows(expected))


@parametrize_queries(SIZE_DEPENDENT_QUERIES, "odd-no-broadcast")
def test_query_matches_sql_with_broadcast_disabled(case, result, tables):
    assert_matches_sql(case, result, tables)


@parametrize_queries(SQL_BY_QUERY, "sample", "odd")
def test_query_matches_sql(case, result, tables):
    assert_matches_sql(case, result, tables)


@parametrize_queries(STREAMING_QUERIES, "odd-in-batches")
def test_streaming_query_matches_sql_across_micro_batches(case, result, tables):
    assert_matches_sql(case, result, tables)
