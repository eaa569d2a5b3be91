"""Tests for the physical plan properties that the jobs rely on to scale."""

import pytest
from pyspark.sql import functions as F

from termloom.clustering.points import Centre, assign_points
from termloom.operators import cleaning, counting, ranking, weighting
from termloom.operators.term_matrix import BLOCK_COLUMNS, TermMatrix
from termloom.plans import bounded
from termloom.plans.lookup import Lookup
from termloom.plans.ordering import with_running_totals
from termloom.plans.sizing import BROADCAST_CONFIG_KEY
from termloom.queries import catalog
from termloom.queries import corpus as corpus_queries
from termloom.workspace.tables import create_local_df
from tests.helpers import (
    NO_BROADCAST_SETTINGS,
    assert_rows_equal,
    new_session,
    get_executed_plan,
    rows,
)


def make_skewed_facts(session):
    """Build a fact table with a third of its rows on one key. Keys >= 900 are not in the lookup."""
    return session.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id % 1000) AS key")


def make_lookup(session):
    columns = "id AS key", "2 * id AS value", "if(id = 0, 10020, 20) AS n"
    return Lookup.save(session.range(900).selectExpr(*columns), "key", "n")


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_join_result_is_independent_of_broadcast_threshold(spark, how):
    def join_with_threshold(threshold):
        session = new_session(
            spark, {**NO_BROADCAST_SETTINGS, BROADCAST_CONFIG_KEY: threshold}
        )
        return make_lookup(session).attach(
            make_skewed_facts(session), "value", spread_by=["id"], how=how
        )

    broadcast_df, hot_key_broadcast_df, shuffled_df = map(
        join_with_threshold, ["100000", "100", "0"]
    )
    assert "Exchange hashpartitioning" not in get_executed_plan(broadcast_df)
    assert ">= 8192" in get_executed_plan(
        hot_key_broadcast_df
    ) and ">= 8192" not in get_executed_plan(shuffled_df)
    assert rows(broadcast_df) == rows(hot_key_broadcast_df) == rows(shuffled_df)


def test_table_that_is_small_only_when_compressed_is_not_broadcast(spark):
    session = new_session(spark, {BROADCAST_CONFIG_KEY: "100000"})
    padded_df = session.range(200).selectExpr(
        "id AS key", "array(repeat('x', 1000)) AS padding"
    )
    assert Lookup.save(padded_df.drop("padding"), "key").is_small
    assert not Lookup.save(padded_df, "key").is_small


def test_salting_spreads_hot_key_across_partitions(spark):
    session = new_session(
        spark, {**NO_BROADCAST_SETTINGS, "spark.sql.shuffle.partitions": "24"}
    )
    joined_df = make_lookup(session).attach(
        make_skewed_facts(session), "value", spread_by=["id"]
    )
    partition_sizes = [
        n for _, n in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 8


def test_running_totals_span_partitions_without_global_window(no_broadcast_spark):
    numbers_df = no_broadcast_spark.range(1000).repartition(3)
    totals_df = with_running_totals(
        numbers_df, [F.desc("id")], place=F.lit(1), total=F.col("id")
    )
    assert "SinglePartition" not in get_executed_plan(totals_df)
    assert_rows_equal(
        totals_df, [(n, 1000 - n, sum(range(n, 1000))) for n in range(1000)]
    )


def test_per_file_cleaning_and_counting_avoids_shuffles_and_python_udfs(
    spark, sample_tables
):
    cleaned_df = cleaning.clean_corpus(
        catalog.news(spark, sample_tables), catalog.stop_list(spark, sample_tables)
    )
    docs_df = cleaning.tokenize_whitespace(
        cleaned_df.withColumnRenamed("clean_text", "body")
    )
    plan = get_executed_plan(
        weighting.tf_relative(counting.count_terms_per_row(docs_df, "file_path"))
    )
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("lower(body") == 1


def test_term_counts_does_not_shuffle_document_text(spark, sample_tables, capsys):
    counting.term_counts(catalog.news(spark, sample_tables)).explain("formatted")
    exchanges = [
        node for node in capsys.readouterr().out.split("\n\n") if ") Exchange\n" in node
    ]
    assert exchanges and not any(
        "body" in node or "tokens" in node for node in exchanges
    )


def test_term_counts_spreads_hot_key_across_partitions(no_broadcast_spark):
    texts_df = no_broadcast_spark.range(300).selectExpr(
        "id", "concat('a a w', id) AS body"
    )
    counts_df = counting.term_counts(
        texts_df.withColumn("doc", F.expr("least(id, 200)"))
    )
    hot_key_rows = (
        counts_df.withColumn("task", F.spark_partition_id())
        .filter("doc = 200")
        .collect()
    )
    assert len({row.task for row in hot_key_rows}) > 1 and {
        row.length for row in hot_key_rows
    } == {300}
    assert {row.term: row.n for row in hot_key_rows} == {"a": 200} | {
        f"w{i}": 1 for i in range(200, 300)
    }


def test_assign_points_avoids_shuffles_and_joins(spark):
    points_df = spark.range(10).selectExpr("double(id) AS x", "0D AS y")
    plan = get_executed_plan(
        assign_points(points_df, [Centre(0, 0.0, 0.0), Centre(1, 5.0, 0.0)])
    )
    assert "Exchange" not in plan and "Join" not in plan


def test_top_k_limit_is_applied_before_shuffle(spark, sample_tables):
    totals_df = ranking.class_term_totals(catalog.archive(spark, sample_tables))
    assert ", 5, Partial" in get_executed_plan(
        ranking.top_terms_per_group(totals_df, ["label"], "total", 5)
    )
    assert "TakeOrderedAndProject" in get_executed_plan(ranking.top_terms(totals_df))


def test_top_keywords_prunes_each_arrow_batch_before_sorting(spark):
    session = new_session(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"})
    terms = [f"{letter}{number}" for letter in "zé\uffff😀" for number in range(10)]
    weights = [(term, number % 3 + number * 1e-12) for number, term in enumerate(terms)]
    records = [(path, *entry) for path in ("a", "b", None) for entry in weights]
    weights_df = create_local_df(
        session, records, "file_path string, term string, weight double"
    )
    keywords_df = ranking.top_keywords(weights_df.coalesce(1))
    _, pre_pruning_plan = get_executed_plan(keywords_df).split("MapInArrow")
    assert "Sort" not in pre_pruning_plan and "Exchange" not in pre_pruning_plan

    top_entries = sorted(weights, key=lambda entry: (-round(entry[1], 9), entry[0]))[:5]
    ranked = list(enumerate(top_entries, 1))
    assert_rows_equal(
        keywords_df,
        [(path, n, *entry) for path in ("a", "b", None) for n, entry in ranked],
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_tables):
    assert "body" not in get_executed_plan(
        corpus_queries.audit_document_keys(spark, sample_tables)
    )
    assert "GreaterThanOrEqual(n,1)" in get_executed_plan(
        catalog.archive(spark, sample_tables)
    )


def test_large_stop_list_uses_anti_join_with_same_result(
    spark, sample_tables, monkeypatch
):
    docs_df = catalog.news(spark, sample_tables)
    inlined_df = cleaning.clean_corpus(docs_df, catalog.stop_list(spark, sample_tables))
    monkeypatch.setattr(cleaning, "INLINE_STOP_WORDS", 10)
    joined_df = cleaning.clean_corpus(docs_df, catalog.stop_list(spark, sample_tables))
    assert "LeftAnti" in get_executed_plan(joined_df)
    assert rows(joined_df) == rows(inlined_df)


def test_multi_block_term_matrix_matches_dense_multiplication(spark):
    n_columns = 2 * BLOCK_COLUMNS + 3
    entries = [("all", slot, slot + 1.0) for slot in range(n_columns)] + [
        ("last", n_columns - 1, 5.0)
    ]
    entries_df = create_local_df(spark, entries, "term string, slot int, weight double")
    matrix = TermMatrix.save(entries_df, n_columns)
    cells = [(1, "all", 2.0), (1, "last", 1.0), (2, "last", 3.0), (3, "unknown", 4.0)]
    cells = create_local_df(spark, cells, "id int, term string, weight double")

    first_row_dots = [2.0 * (slot + 1) for slot in range(n_columns - 1)] + [
        2.0 * n_columns + 5
    ]
    zeros = [0.0] * (n_columns - 1)
    assert_rows_equal(
        matrix.multiply(cells, ["id"], dots="weight * {entry}"),
        [(1, 5.0, first_row_dots), (2, 9.0, zeros + [15.0]), (3, 16.0, zeros + [0.0])],
    )
    assert_rows_equal(matrix.cells(), entries)
    assert matrix.column_sums("signum({entry})") == [[1.0] * (n_columns - 1) + [2.0]]


def test_collecting_more_than_max_groups_raises(spark, monkeypatch):
    monkeypatch.setattr(bounded, "MAX_GROUPS", 5)
    with pytest.raises(ValueError, match="more than 5 classes"):
        counting.class_sizes(spark.range(6).selectExpr("string(id) AS label"))
