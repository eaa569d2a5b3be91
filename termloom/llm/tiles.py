"""Align the texts of each tile within a task. A tile's rows must be contiguous, build side first.

The output is label pairs ``(a, b)`` that connect the tile's near-duplicates. Texts that are already
in the same connected component are not aligned, so there are fewer edges than texts.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

from termloom.llm.alignment import BitParallelLCS
from termloom.llm.batches import iter_list_views
from termloom.llm.order_minhash import (
    OrderMinHash,
    Text,
    hash_shingles,
    hash_with_occurrence_index,
)

_MIN_EXTRA_WORDS = 6

Tile = Iterable[tuple[dict, Text]]


class _LabelComponents:
    """Union-find structure that tracks the connected components of a tile's labels."""

    def __init__(self):
        self.parents: dict[int, int] = {}

    def differ(self, first: Text, second: Text) -> bool:
        return self._root(first.label) != self._root(second.label)

    def merge(self, first: Text, second: Text) -> None:
        min_root, max_root = sorted([self._root(first.label), self._root(second.label)])
        self.parents[max_root] = min_root

    def links(self) -> list[tuple[int, int]]:
        return [(label, self._root(label)) for label in self.parents]

    def _root(self, label: int) -> int:
        while (parent := self.parents.get(label)) is not None:
            self.parents[label] = label = self.parents.get(parent, parent)
        return label


class _IndexedBlock:
    """Inverted index over the occurrence-numbered words of a block of texts."""

    def __init__(self, texts: list[Text]):
        self._sizes = np.array([len(text.bag) for text in texts])
        self._labels = np.array([text.label for text in texts])
        words = np.concatenate([text.bag for text in texts])
        order = np.argsort(words)
        self._words, self._owners = (
            words[order],
            np.arange(len(texts)).repeat(self._sizes)[order],
        )

    def rivals(self, text: Text, method: OrderMinHash) -> np.ndarray:
        """Return indices of texts with other labels that share enough of this text's rarest words.

        The edit limit for this text's length bounds how many of its words a near-duplicate can
        lack, even if the near-duplicate is longer.
        """
        size, bag = len(text.bag), np.sort(text.bag)
        ends = np.searchsorted(self._words, bag, "right")
        doc_freqs = ends - np.searchsorted(self._words, bag, "left")
        max_edits = method.edit_limit(size)
        rarest = np.argsort(doc_freqs)[
            : max_edits + max(max_edits // 2, _MIN_EXTRA_WORDS) + 1
        ]
        offsets = np.repeat(
            ends[rarest] - np.cumsum(doc_freqs[rarest]), doc_freqs[rarest]
        )
        hits = np.bincount(
            self._owners[offsets + np.arange(len(offsets))], None, len(self._sizes)
        )
        length_ok = np.abs(self._sizes - size) <= method.edit_share * np.maximum(
            self._sizes, size
        )
        return np.flatnonzero(
            (hits >= len(rarest) - max_edits) & length_ok & (self._labels != text.label)
        )


def link_tiles(
    batches: Iterator[pa.RecordBatch],
    link: Callable[[Tile, _LabelComponents, OrderMinHash], None],
    method: OrderMinHash,
) -> Iterator[pa.RecordBatch]:
    """Apply ``link`` to each tile. Rows must have ``tile``, ``label`` and ``words`` columns."""

    def iter_rows() -> Iterator[tuple]:
        for batch in batches:
            rows = batch.drop_columns("words").to_pylist()
            for row, words in zip(rows, iter_list_views(batch["words"])):
                bag = hash_with_occurrence_index(hash_shingles(words, 1))
                yield row["tile"], (row, Text(row["label"], words, bag))

    for _, tile in groupby(iter_rows(), itemgetter(0)):
        classes = _LabelComponents()
        link(map(itemgetter(1), tile), classes, method)
        if classes.parents:
            yield pa.record_batch(
                list(np.array(classes.links(), np.int64).T), ["a", "b"]
            )


def link_partners(tile: Tile, classes: _LabelComponents, method: OrderMinHash) -> None:
    """Align each probe row with the build-side rows whose ``node`` is in its ``partners``."""
    texts_by_node = {}
    for row, text in tile:
        if row["partners"] is None:
            texts_by_node[row["node"]] = text
        for partner in map(texts_by_node.get, row["partners"] or ()):
            if classes.differ(text, partner) and method.aligns(text, partner):
                classes.merge(text, partner)


def link_rivals(tile: Tile, classes: _LabelComponents, method: OrderMinHash) -> None:
    """Index the ``is_held`` rows, then align each ``visits`` row with its candidates in the index.

    Most candidates narrowly miss the threshold, and a longest common subsequence (LCS) check
    rejects them much faster than a full alignment.
    """
    rows = list(tile)
    indexed_texts = [text for row, text in rows if row["is_held"]]
    block = _IndexedBlock(indexed_texts) if indexed_texts else None
    for position, (row, text) in enumerate(rows):
        if block and row["visits"]:
            candidates, lcs = block.rivals(text, method), BitParallelLCS(text.words)
            for candidate in (
                indexed_texts[i] for i in candidates[candidates < position]
            ):
                if classes.differ(text, candidate) and method.aligns(
                    text, candidate, lcs
                ):
                    classes.merge(text, candidate)
