"""Top-k terms overall, per class, per document and per cluster.

``term_rank`` starts at 1 and is ordered by score descending, then by term. Floating-point scores
are rounded before comparison, so rankings don't depend on Spark's summation order.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions.keys import doc_class
from termloom.functions.numbers import round_to_significant_digits
from termloom.plans.concurrency import run_together
from termloom.plans.lookup import Lookup
from termloom.plans.ordering import global_top_k, top_per_group
from termloom.workspace.scratch import materialize

TOP_TERMS = 10
TOP_CLASS_TERMS = 5
TOP_CLUSTER_TERMS = 10
KEYWORDS = 5

SCORE_DECIMALS = 9
CENTROID_DECIMALS = 12


def top_terms(totals: DataFrame, k: int = TOP_TERMS) -> DataFrame:
    """Return ``(term_rank, term, total)`` for the ``k`` largest totals."""
    return global_top_k(totals, "total", "term", k, "term_rank")


def top_terms_per_group(
    rows: DataFrame,
    group: Sequence[str],
    score: str,
    k: int,
    decimals: int | None = None,
) -> DataFrame:
    """Return ``(*group, term_rank, term, score)`` for the top ``k`` terms in each group."""
    sort_key = F.col(score) if decimals is None else F.round(score, decimals)
    return _rank_terms(rows, group, sort_key, k).select(
        *group, "term_rank", "term", score
    )


def class_term_average(rows: DataFrame, value: str = "value") -> DataFrame:
    """Return ``(label, term, docs, score)``: the row count and mean value per class and term.

    Documents that don't contain the term are excluded from its mean.
    """
    return rows.groupBy(doc_class("doc").alias("label"), "term").agg(
        F.count("*").alias("docs"), F.avg(value).alias("score")
    )


def class_term_totals(counts: DataFrame) -> DataFrame:
    """Sum counts into ``(label, term, total)``. Duplicate term-document pairs are allowed."""
    return counts.groupBy(doc_class("doc").alias("label"), "term").agg(
        F.sum("n").alias("total")
    )


def most_frequent_class_terms(counts: DataFrame, k: int = TOP_CLASS_TERMS) -> DataFrame:
    """Return the top ``k`` terms per class by ``total``. Term-document pairs may repeat."""
    return top_terms_per_group(class_term_totals(counts), ["label"], "total", k)


def top_class_terms(scores: DataFrame, k: int = TOP_CLASS_TERMS) -> DataFrame:
    """Return the top ``k`` terms per class by ``score``. Tied terms get distinct ranks."""
    return top_terms_per_group(scores, ["label"], "score", k, SCORE_DECIMALS)


def top_class_scores(scores: DataFrame, k: int = TOP_CLASS_TERMS) -> DataFrame:
    """Return the top ``k`` distinct scores per class. On ties, keep the term that sorts last."""
    by_score = scores.groupBy("label", F.round("score", SCORE_DECIMALS))
    deduplicated = by_score.agg(F.max(F.struct("term", "score")).alias("greatest"))
    return top_class_terms(deduplicated.select("label", "greatest.*"), k)


def top_keywords(weights: DataFrame, k: int = KEYWORDS) -> DataFrame:
    """Return the top ``k`` terms by weight for each ``file_path``.

    Spark would sort all rows in a task before applying the per-file limit, so each Arrow batch is
    pre-filtered to its top ``k`` per file. Few rows remain, as a file's are usually contiguous.
    """
    rows = weights.select("file_path", "term", "weight")
    rows = rows.withColumn("rounded", F.round("weight", SCORE_DECIMALS))
    candidates = rows.mapInArrow(partial(_top_keywords_per_batch, k=k), rows.schema)
    return top_terms_per_group(candidates, ["file_path"], "weight", k, SCORE_DECIMALS)


def top_cluster_terms(
    centroids: DataFrame,
    k: int = TOP_CLUSTER_TERMS,
    group: Sequence[str] = ("cluster_id",),
) -> DataFrame:
    """Return the ``k`` largest non-zero coordinates of each centroid."""
    return top_terms_per_group(
        centroids.filter("weight != 0"), group, "weight", k, CENTROID_DECIMALS
    )


def distinctive_terms(counts: DataFrame, k: int = TOP_TERMS) -> DataFrame:
    """Return the top ``k`` terms per class by one-vs-rest chi-square on term presence.

    A term qualifies only if it appears in a larger fraction of documents inside the class than
    outside it. Duplicate term-document pairs are allowed.
    """
    labelled = counts.select(doc_class("doc").alias("label"), "term", "doc")

    def count_docs(alias: str, *key: str) -> DataFrame:
        return labelled.groupBy(*key).agg(F.count_distinct("doc").alias(alias))

    class_doc_freqs, class_sizes = run_together(
        counts.sparkSession,
        lambda: materialize(count_docs("docs", "label", "term"), "holders"),
        lambda: Lookup.save(count_docs("in_class", "label"), "label"),
    )
    doc_freqs = Lookup.save(
        class_doc_freqs.groupBy("term").agg(F.sum("docs").alias("with_term")), "term"
    )
    contingency = doc_freqs.attach(class_doc_freqs, "with_term", spread_by=["label"])
    contingency = class_sizes.attach(contingency, "in_class", spread_by=["term"])
    contingency = contingency.withColumn(
        "n", class_sizes.table.agg(F.sum("in_class")).scalar()
    )

    # ad - bc of the 2x2 contingency table. Use decimals because the products can overflow 64 bits.
    determinant = (
        "CAST(docs AS decimal(18)) * n - CAST(in_class AS decimal(18)) * with_term"
    )
    marginal_product = "1D * in_class * (n - in_class) * with_term * (n - with_term)"
    scored = (
        contingency.withColumn("excess", F.expr(determinant).cast("double"))
        .filter("excess > 0")
        .withColumn("chi_square", F.expr(f"n * excess * excess / ({marginal_product})"))
    )
    ranked = _rank_terms(
        scored, ["label"], round_to_significant_digits("chi_square", SCORE_DECIMALS), k
    )
    return ranked.select("label", "term_rank", "term", "docs", "chi_square")


def _rank_terms(
    rows: DataFrame, group: Sequence[str], score: Column, k: int
) -> DataFrame:
    return top_per_group(rows, group, [score.desc(), "term"], k, "term_rank")


def _top_keywords_per_batch(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    sort_keys = [
        ("file", "ascending"),
        ("rounded", "descending"),
        ("term", "ascending"),
    ]
    for batch in batches:
        file_ids = batch["file_path"].dictionary_encode("encode").indices
        order = pc.sort_indices(
            batch.append_column("file", file_ids), sort_keys
        ).to_numpy()
        group_sizes = np.bincount(file_ids.to_numpy())
        ranks = np.arange(len(batch)) - (np.cumsum(group_sizes) - group_sizes).repeat(
            group_sizes
        )
        yield batch.take(order[ranks < k])
