"""Tests for aggregating partial counts in partitions of bounded size."""

from pyspark.sql import functions as F

from termloom.operators import counting
from termloom.plans import skew
from tests.helpers import assert_rows_equal, get_executed_plan


def test_counts_are_aggregated_after_single_shuffle_into_bounded_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 500)
    columns = "string(id % 50) AS term", "string(id DIV 100) AS doc", "1L AS n"
    counts_df = spark.range(6000, numPartitions=1).selectExpr(*columns)
    merged_df = counting.merge_counts(counting.filter_rare_terms(counts_df))
    _, pre_shuffle_plan = get_executed_plan(merged_df).split(
        "Exchange hashpartitioning"
    )
    assert "Aggregate" not in pre_shuffle_plan
    assert (
        max(n for _, n in merged_df.groupBy(F.spark_partition_id()).sum("n").collect())
        < 750
    )
    assert_rows_equal(
        merged_df, [(str(term), str(doc), 2) for term in range(50) for doc in range(60)]
    )


def test_skewed_key_is_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 500)
    columns = "string(id DIV 5999) AS term", "'d' AS doc", "1L AS n"
    counts_df = spark.range(6000, numPartitions=20).selectExpr(*columns)
    repartitioned_df = skew.repartition_by_key(counts_df, "term", "doc")
    assert (
        max(
            n
            for _, n in repartitioned_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        < 3000
    )
    assert_rows_equal(
        counting.merge_counts(counts_df), [("0", "d", 5999), ("1", "d", 1)]
    )
