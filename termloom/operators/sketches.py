"""Approximate aggregations using mergeable, bounded-size sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.operators.cleaning import explode_tokens
from termloom.operators.profiling import CORPUS_SCOPE
from termloom.operators.weighting import inverse_document_frequency

# HyperLogLog with 2^14 registers takes at most 16 KiB and has a standard error of 0.8%.
_REGISTER_BITS = 14
# Frequent-items sketches are merged in two stages: into this many groups, then into one sketch.
_MERGE_GROUPS = 256

FREQUENT_SHARE = 0.001
PERCENTILES = (10, 25, 50, 75, 90, 99)


def build_vocabulary_sketches(docs: DataFrame) -> DataFrame:
    """Return ``(label, n_tokens, sketch)`` with a HyperLogLog sketch of each class's ``tokens``."""
    terms = docs.select("label", F.explode_outer("tokens").alias("term"))
    return terms.groupBy("label").agg(
        F.count("term").alias("n_tokens"),
        F.hll_sketch_agg("term", _REGISTER_BITS).alias("sketch"),
    )


def estimate_vocabulary(sketches: DataFrame) -> DataFrame:
    """Estimate ``est_terms`` per class and corpus-wide. A class may have any number of sketches."""
    scopes = sketches.withColumn(
        "label", F.explode(F.array("label", F.lit(CORPUS_SCOPE)))
    )
    return scopes.groupBy("label").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("est_terms"),
    )


def approx_idf(partial_counts: DataFrame) -> DataFrame:
    """Estimate IDF from partial counts without first merging duplicate term-document pairs."""
    n_docs = partial_counts.agg(_approx_distinct_docs()).scalar()
    terms = partial_counts.groupBy("term").agg(
        F.sum("n").alias("total"), _approx_distinct_docs().alias("est_df")
    )
    est_idf = F.greatest(
        inverse_document_frequency(F.col("est_docs"), "est_df"), F.lit(0.0)
    )
    return terms.withColumn("est_docs", n_docs).withColumn("est_idf", est_idf)


def approx_frequent_terms(
    docs: DataFrame, min_share: float = FREQUENT_SHARE
) -> DataFrame:
    """Return every term with at least ``min_share`` of all ``tokens``, and none below half that.

    A frequent-items sketch with capacity m has an error below 3 / m of all tokens. A capacity of
    12 / min_share keeps it below min_share / 4, so the cutoff can sit midway between the bounds.
    """
    capacity = math.ceil(12 / min_share)
    max_results = math.ceil(2 / min_share)
    tokens = explode_tokens(docs).withColumn(
        "group", F.spark_partition_id() % _MERGE_GROUPS
    )
    partial_sketches = tokens.groupBy("group").agg(
        F.expr(f"approx_top_k_accumulate(term, {capacity}) AS sketch"),
        F.count("*").alias("n"),
    )
    # Group by a constant so that empty input yields no rows; combining zero sketches would fail.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {capacity}) AS sketch"),
        F.sum("n").alias("n_tokens"),
    )
    estimates = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {max_results})) AS (term, est_total)",
        "n_tokens",
    )
    return estimates.filter(F.col("est_total") >= 0.75 * min_share * F.col("n_tokens"))


def approx_weight_quantiles(
    weights: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of ``weight`` per class, with a rank error of at most 0.1%."""
    probabilities = [percentile / 100 for percentile in percentiles]
    summary = weights.groupBy("label").agg(
        F.lit(list(percentiles)).alias("pct"),
        F.percentile_approx("weight", probabilities, 1_000).alias("weight"),
        F.count("*").alias("n_weights"),
    )
    return summary.select("label", F.inline(F.arrays_zip("pct", "weight")), "n_weights")


def _approx_distinct_docs() -> Column:
    # Hash the key first because the sketch ignores empty strings.
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("doc"), _REGISTER_BITS))
