"""Order MinHash (Marçais et al., "Locality-sensitive hashing for the edit distance", 2019).

This code runs on the executors. Each text is represented as an array of 32-bit word hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from termloom.llm.alignment import BitParallelLCS, is_within_edit_distance
from termloom.llm.batches import matrix_to_lists, iter_list_views

# Absorbs the floating-point rounding error of decimal thresholds.
_TOLERANCE = 1e-9

# SplitMix64 generator constants.
_SPLITMIX_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_CELLS_PER_BATCH = 2**20


class Text(NamedTuple):
    """A text's current cluster label, word hashes and occurrence-indexed bag of words."""

    label: int
    words: np.ndarray
    bag: np.ndarray


@dataclass(frozen=True)
class OrderMinHash:
    """Near-duplicate criteria and the LSH parameters for candidate generation.

    Two texts are near-duplicates if their edit similarity, 1 - word edit distance / word count of
    the longer text, is at least ``min_similarity``. Words are lower-cased. The decision depends
    only on alignment, so texts with a few scattered edits match, while reordered passages do not.

    A *shingle* is an n-gram of ``shingle_words`` words, tagged with its occurrence index in the
    text; a shorter text is a single shingle. Each of the ``sketches`` selects the ``picks``
    shingles with the smallest hashes, in text order. Texts that share a sketch are candidates. For
    shingle sets with Jaccard similarity J, the false negative rate is approximately
    (1 - J ** picks) ** sketches. With random word changes, that is 4 in a million at an edit
    similarity of 0.9, 0.5% at 0.85, and 8% at 0.8.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    picks: int = 2
    sketches: int = 64
    seed: int = 0

    @property
    def edit_share(self) -> float:
        """The maximum number of edits allowed per word of the longer text."""
        return 1 - self.min_similarity + _TOLERANCE

    def shingles(self, words: np.ndarray) -> np.ndarray:
        """Return a text's shingle hashes in order. Repeated shingles get distinct hashes."""
        return hash_with_occurrence_index(
            hash_shingles(words, min(self.shingle_words, len(words)))
        )

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key for each sketch of a text."""
        batch_size = max(_CELLS_PER_BATCH // len(shingles), 1)
        shingles32 = shingles.astype(np.uint32)
        min_indices = np.empty(
            (min(self.picks, len(shingles)), self.sketches), np.int64
        )
        for start in range(0, self.sketches, batch_size):
            ranks = self._orders[start : start + batch_size, None] * shingles32
            for indices in min_indices[:, start : start + batch_size]:
                ranks[np.arange(len(ranks)), ranks.argmin(axis=1, out=indices)] = (
                    2**32 - 1
                )
        keys = self._orders.astype(np.uint64)
        for selected in shingles[np.sort(min_indices, axis=0)]:
            keys = keys * _SPLITMIX_INCREMENT + selected
        return keys.view(np.int64)

    def edit_limit(self, num_words: int) -> int:
        """Return the maximum edit distance allowed when the longer text has ``num_words`` words."""
        return math.floor(self.edit_share * num_words)

    def aligns(
        self, first: Text, second: Text, lcs_bound: BitParallelLCS | None = None
    ) -> bool:
        """Return whether two texts are near-duplicates.

        Each unmatched word of the longer text costs an edit, which rejects most non-matches early.
        ``lcs_bound``, if given, must have been built from ``first``.
        """
        max_length = max(len(first.words), len(second.words))
        max_edits = self.edit_limit(max_length)
        if (
            max_length - len(np.intersect1d(first.bag, second.bag, assume_unique=True))
            > max_edits
        ):
            return False
        if lcs_bound and max_length - lcs_bound.at_most(second.words) > max_edits:
            return False
        return is_within_edit_distance(first.words, second.words, max_edits)

    @cached_property
    def _orders(self) -> np.ndarray:
        """Random odd multipliers, each defining a different permutation of the shingle hashes."""
        return (
            np.random.default_rng(self.seed).integers(
                2**32, size=self.sketches, dtype="u4"
            )
            | 1
        )


def hash_shingles(words: np.ndarray, length: int) -> np.ndarray:
    """Return the hash of each n-gram of ``length`` words, in text order."""
    hashes = np.zeros(max(len(words) - length + 1, 0), np.uint64)
    mixed_words = _mix64(words.astype(np.uint64) + _SPLITMIX_INCREMENT)
    for offset in range(length):
        hashes = (
            hashes * _SPLITMIX_INCREMENT + mixed_words[offset : offset + len(hashes)]
        )
    return hashes


def hash_with_occurrence_index(hashes: np.ndarray) -> np.ndarray:
    """Hash each value together with its number of previous occurrences."""
    sorted_hashes = np.sort(hashes)
    if (sorted_hashes[1:] == sorted_hashes[:-1]).any():
        occurrences = np.empty_like(hashes)
        sorted_occurrences = np.arange(len(hashes)) - np.searchsorted(
            sorted_hashes, sorted_hashes
        )
        occurrences[np.argsort(hashes, kind="stable")] = sorted_occurrences
        hashes = hashes + occurrences
    return _mix64(hashes)


def sketch_texts(
    batches: Iterator[pa.RecordBatch], method: OrderMinHash
) -> Iterator[pa.RecordBatch]:
    """Replace the ``words`` column with ``size`` (word count) and ``buckets`` (LSH keys)."""
    for batch in batches:
        buckets = [
            method.buckets(method.shingles(words))
            for words in iter_list_views(batch["words"])
        ]
        with_size = batch.drop_columns("words").append_column(
            "size", batch["words"].value_lengths()
        )
        yield with_size.append_column("buckets", matrix_to_lists(np.array(buckets)))


def _mix64(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * _SPLITMIX_MULTIPLIERS[0]
    values = (values ^ values >> 27) * _SPLITMIX_MULTIPLIERS[1]
    return values ^ values >> 31
