"""Topic modeling as soft clustering: each document is a mixture of term distributions.

The model is fitted by expectation-maximisation with Dirichlet priors and stores each term's
expected count per topic. It is initialised from a hash of the term, so the result doesn't depend
on how the input is partitioned.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.clustering.seeding import DEFAULT_SEED
from termloom.clustering.term_blocks import Block, TermBlocks
from termloom.operators.counting import count_terms_per_row
from termloom.operators.ranking import (
    SCORE_DECIMALS,
    TOP_CLUSTER_TERMS,
    top_terms_per_group,
)
from termloom.operators.weighting import inverse_document_frequency, tf_relative
from termloom.workspace.scratch import materialize

DEFAULT_NUM_TOPICS = 8
DEFAULT_ITERATIONS = 15

# Pseudocounts added to every document-topic and term-topic count. They keep documents and rare
# terms from getting stuck in the random topics of the first iterations.
_DOCUMENT_PRIOR = 1.0
_TERM_PRIOR = 0.5
_INFERENCE_ITERATIONS = 20
# Small enough for a batch to stay in the CPU cache across all inference iterations.
_CELLS_PER_BATCH = 2**13


def topic_mixtures(
    docs: DataFrame,
    key: str,
    topics: int = DEFAULT_NUM_TOPICS,
    seed: int = DEFAULT_SEED,
    passes: int = DEFAULT_ITERATIONS,
) -> DataFrame:
    """Fit a topic model and add ``shares``, an array of topic proportions that sums to 1.

    ``docs`` must have a ``tokens`` column and a unique key. Only documents without tokens fall back
    to the uniform prior.
    """

    def initial_share(topic: int) -> Column:
        return (1 + F.xxhash64(F.lit(seed), F.lit(topic), "term") / 2.0**64) / topics

    initial_counts = F.array(
        *(F.col("total") * initial_share(topic) for topic in range(topics))
    )
    with TermBlocks.of(docs, key) as blocks:
        model = blocks.start(initial_counts, topics, _smoothed_topic_totals)
        for _ in range(passes):
            model = blocks.advance(model, _expected_counts, _smoothed_topic_totals)
        shares_df = materialize(
            blocks.apply(model, _infer_topic_proportions, "shares"), "shares"
        )
    shares = F.coalesce("shares", F.array_repeat(F.lit(1 / topics), topics))
    return docs.join(shares_df, key, "left").withColumn("shares", shares)


def topic_terms(
    mixtures: DataFrame, topics: int = DEFAULT_NUM_TOPICS, k: int = TOP_CLUSTER_TERMS
) -> DataFrame:
    """Return the top ``k`` terms for each ``topic_no`` (1-based).

    A term's ``weight`` is its TF-IDF summed over documents, weighted by their topic proportions.
    """
    tf_sums = F.array(
        *(F.expr(f"sum(tf * shares[{topic}])") for topic in range(topics))
    )
    term_stats_df = (
        tf_relative(count_terms_per_row(mixtures, "shares"))
        .groupBy("term")
        .agg(tf_sums.alias("sums"), F.count("*").alias("df"))
    )
    weights_df = term_stats_df.select(
        "*", F.posexplode("sums").alias("topic", "tf")
    ).select(
        (F.col("topic") + 1).alias("topic_no"),
        "term",
        (F.col("tf") * inverse_document_frequency(mixtures.count())).alias("weight"),
    )
    return top_terms_per_group(weights_df, ["topic_no"], "weight", k, SCORE_DECIMALS)


def _smoothed_topic_totals(counts: np.ndarray) -> np.ndarray:
    return (counts + _TERM_PRIOR).sum(axis=0)


def _infer_topic_proportions(
    block: Block, counts: np.ndarray, masses: np.ndarray
) -> np.ndarray:
    return _run_e_step(block, (counts + _TERM_PRIOR) / masses)[0]


def _expected_counts(
    block: Block, counts: np.ndarray, masses: np.ndarray
) -> np.ndarray:
    """Return the expected count per topic for each term in a block."""
    term_probs = (counts + _TERM_PRIOR) / masses
    shares, ratios = _run_e_step(block, term_probs)
    sums = [
        np.bincount(block.terms, ratios * share.repeat(block.lengths))
        for share in shares.T
    ]
    return term_probs * np.column_stack(sums)


def _run_e_step(block: Block, term_probs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's MAP topic proportions and each cell's count-to-probability ratio.

    Documents with the same number of cells are batched, so an iteration is two matrix products.
    """
    shares = np.empty((len(block.lengths), term_probs.shape[1]))
    ratios = np.empty(len(block.terms))
    for doc_indices, cell_indices in block.stacks(_CELLS_PER_BATCH):
        counts = block.counts[cell_indices][:, None].astype(float)
        probs = np.ascontiguousarray(
            term_probs.take(block.terms[cell_indices], axis=0).mT
        )
        theta = np.ones((len(doc_indices), 1, term_probs.shape[1]))
        for _ in range(_INFERENCE_ITERATIONS):
            theta *= (counts / (theta @ probs)) @ probs.mT
            theta += _DOCUMENT_PRIOR
        theta /= theta.sum(axis=2, keepdims=True)
        shares[doc_indices], ratios[cell_indices] = (
            theta[:, 0],
            (counts / (theta @ probs))[:, 0],
        )
    return shares, ratios
