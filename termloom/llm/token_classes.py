"""Cluster tokens into classes so that a language model can avoid a full-vocabulary softmax.

The model predicts the next token's class, and the token's probability within that class is
estimated from the corpus (Goodman, 2001). Tokens share a class if they tend to follow the same
tokens.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

# A token's context is the previous token's id modulo this prime.
NUM_CONTEXTS = 61

_CLUSTERING_ITERATIONS = 12
_PSEUDO_COUNT = 0.1


class TokenTable(NamedTuple):
    """Input symbol, class and log2 within-class probability for each token id."""

    symbols: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray


def count_contexts(
    streams: Iterable[np.ndarray], vocab_size: int, end_id: int
) -> np.ndarray:
    """Count how often each token id follows each context. Streams must contain whole documents."""
    counts = np.zeros(vocab_size * NUM_CONTEXTS, np.int64)
    for ids in streams:
        prev_ids = np.append(end_id, ids)[:-1]
        np.add.at(
            counts, ids.astype(np.int64) * NUM_CONTEXTS + prev_ids % NUM_CONTEXTS, 1
        )
    return counts


def classify_tokens(
    counts: np.ndarray, num_symbols: int, num_classes: int
) -> tuple[TokenTable, np.ndarray]:
    """Return the token table and class priors for a matrix of counts by token id and context.

    The most frequent tokens get dedicated input symbols, and the rest are represented by their
    class. Smoothing gives every id a nonzero probability, including unseen ones.
    """
    frequencies = counts.sum(axis=1) + _PSEUDO_COUNT
    ids_by_frequency = np.argsort(-frequencies, kind="stable")
    assignments = _cluster_tokens(counts, ids_by_frequency[:num_classes])
    class_totals = np.maximum(
        np.bincount(assignments, frequencies, num_classes), _PSEUDO_COUNT
    )

    input_symbols = assignments.copy()
    frequent_ids = ids_by_frequency[: num_symbols - num_classes]
    input_symbols[frequent_ids] = num_classes + np.arange(len(frequent_ids))
    table = TokenTable(
        input_symbols, assignments, np.log2(frequencies / class_totals[assignments])
    )
    return table, class_totals / class_totals.sum()


def _cluster_tokens(counts: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Iteratively assign each token to the class that maximizes the likelihood of its contexts.

    Each seed is pinned to its class, so no class is empty. Unseen tokens go in the last class.
    """
    assignments = np.full(len(counts), len(seeds) - 1)
    seen_ids = np.flatnonzero(counts.any(axis=1))
    seen_counts = counts[seen_ids].astype(float)
    class_counts = counts[seeds]
    for _ in range(_CLUSTERING_ITERATIONS):
        smoothed = class_counts + _PSEUDO_COUNT
        assignments[seen_ids] = (
            seen_counts @ np.log(smoothed.T / smoothed.sum(axis=1))
        ).argmax(axis=1)
        assignments[seeds] = np.arange(len(seeds))
        class_counts = (
            assignments[seen_ids] == np.arange(len(seeds))[:, None]
        ) @ seen_counts
    return assignments
