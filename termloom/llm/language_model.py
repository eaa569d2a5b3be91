"""Character n-gram features, linear SVMs, and the multiclass classifiers built from them."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

UNDETERMINED = "und"

_LONGEST_GRAM = 4
_CHARACTERS_AT_ONCE = 2**17
_CELLS_AT_ONCE = 2**21
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
# Sigmoid slope: a decision value of 1 (the SVM margin) maps to a score of 0.98.
_STEEPNESS = 4.0


class Features(NamedTuple):
    """A sparse matrix with one row per text, stored as row sizes, column indices and values."""

    sizes: np.ndarray
    indices: np.ndarray
    values: np.ndarray

    def pick(self, row_mask: np.ndarray) -> "Features":
        entry_mask = row_mask.repeat(self.sizes)
        return Features(
            self.sizes[row_mask], self.indices[entry_mask], self.values[entry_mask]
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix. Each row's result is independent of the other rows."""
        row_starts = np.cumsum(self.sizes) - self.sizes
        block_size = _CELLS_AT_ONCE // len(self.values) + 1
        blocks = (
            weights.T[start : start + block_size]
            for start in range(0, weights.shape[1], block_size)
        )
        products = (block.take(self.indices, axis=1) * self.values for block in blocks)
        return np.concatenate(
            [np.add.reduceat(product, row_starts, axis=1) for product in products]
        ).T


def extract_ngram_features(texts: Sequence[str], bits: int) -> Features:
    """Return the square roots of the relative frequencies of each text's hashed 1- to 4-grams.

    The texts are concatenated for hashing, and the n-grams are counted by sorting on text and hash.
    """
    padded = [f" {text.lower()} " for text in texts]
    points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    key_dtype = np.promote_types(np.min_scalar_type(len(texts) << bits), np.uint32)
    key_offsets = np.arange(len(texts) + 1, dtype=key_dtype) << bits
    text_keys = key_offsets[:-1].repeat(list(map(len, padded)))

    keys, counts = _count_ngrams(points, text_keys, bits)
    for start in range(_CHARACTERS_AT_ONCE, len(points), _CHARACTERS_AT_ONCE):
        chunk_keys, chunk_counts = _count_ngrams(
            points[start:], text_keys[start:], bits
        )
        keys, inverse = np.unique(np.append(keys, chunk_keys), return_inverse=True)
        counts = np.bincount(inverse, np.append(counts, chunk_counts))

    row_offsets = np.searchsorted(keys, key_offsets)
    frequencies = counts / np.add.reduceat(counts, row_offsets[:-1]).repeat(
        np.diff(row_offsets)
    )
    indices = (keys & (2**bits - 1)).astype(np.intp)
    return Features(
        np.diff(row_offsets), indices, np.sqrt(frequencies, dtype=np.float32)
    )


def _count_ngrams(
    points: np.ndarray, text_keys: np.ndarray, bits: int
) -> tuple[np.ndarray, ...]:
    """Return keys and counts of the n-grams that start in the first chunk and lie within one text."""
    hashes = np.zeros(min(len(points), _CHARACTERS_AT_ONCE), np.uint32)
    keys = []
    for offset in range(_LONGEST_GRAM):
        next_points = points[offset : offset + len(hashes)]
        hashes = hashes[: len(next_points)]
        start_keys = text_keys[: len(next_points)]
        hashes = ((hashes >> 15 ^ hashes) + next_points) * _GOLDEN_RATIO
        keys.append(
            (start_keys | hashes >> (32 - bits))[
                start_keys == text_keys[offset : offset + len(start_keys)]
            ]
        )
    return np.unique(np.concatenate(keys), return_counts=True)


def fit_svm(
    examples: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: Sequence[int],
    bits: int,
    cost: float,
    tolerance: float = 0.02,
    max_passes: int = 100,
) -> np.ndarray:
    """Return weights that minimise |w|^2 / 2 + ``cost`` * hinge loss, for unit-norm examples.

    Uses dual coordinate descent (Hsieh et al., 2008), shuffling the examples with a fixed seed.
    """
    weights = np.zeros(2**bits)
    duals = np.zeros(len(examples))
    rng = np.random.default_rng(0)
    for _ in range(max_passes):
        max_step = 0.0
        for i in rng.permutation(len(examples)):
            indices, values = examples[i]
            margin_violation = 1 - labels[i] * (weights[indices] @ values)
            step = min(max(margin_violation, -duals[i]), cost - duals[i])
            if step:
                duals[i] += step
                weights[indices] += step * labels[i] * values
                max_step = max(max_step, abs(step))
        if max_step < tolerance:
            break
    return weights.astype(np.float32)


@dataclass(frozen=True)
class OneVsRestClassifier:
    """One SVM per class against the rest, so model size is linear in the number of classes.

    ``weights`` has a row for each feature and a column for each class.
    """

    classes: Sequence[str]
    weights: np.ndarray

    def decide(self, features: Features) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's highest-margin class, and a score from the gap to the runner-up."""
        if len(self.classes) == 1:
            return _predict_single_class(features)
        margins = features.times(self.weights)
        second_best, best = np.sort(margins, axis=1)[:, -2:].T
        return margins.argmax(axis=1), _margin_to_confidence((best - second_best) / 2)


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One SVM per pair of classes; a positive margin is a vote for the first class in the pair.

    ``weights`` has a row for each feature and a column for each of ``combinations(classes, 2)``.
    """

    classes: Sequence[str]
    weights: np.ndarray

    def decide(self, features: Features) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's most-voted class, and a score from its smallest pairwise margin.

        Ties are broken by the sum of margins.
        """
        num_classes = len(self.classes)
        row_idx = np.arange(len(features.sizes))
        if num_classes == 1:
            return _predict_single_class(features)
        margins = np.zeros((len(row_idx), num_classes, num_classes))
        margins[:, *np.triu_indices(num_classes, 1)] = features.times(self.weights)
        margins -= margins.mT
        predictions = np.lexsort((-margins.sum(axis=2), -(margins > 0).sum(axis=2)))[
            :, 0
        ]
        margins[row_idx, predictions, predictions] = np.inf
        return predictions, _margin_to_confidence(
            margins[row_idx, predictions].min(axis=1)
        )


@dataclass(frozen=True)
class LanguageIdModel:
    """A one-vs-rest family classifier, plus a one-vs-one language classifier ``within`` each family."""

    bits: int
    families: OneVsRestClassifier
    within: dict[str, OneVsOneClassifier]

    def predict(
        self, texts: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's family, its language, and the product of the two stages' scores."""
        families, languages = np.full((2, len(texts)), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_rows = np.flatnonzero([any(map(str.isalpha, text)) for text in texts])
        if not self.within or not len(valid_rows):
            return families, languages, scores
        features = extract_ngram_features([texts[i] for i in valid_rows], self.bits)
        family_ids, scores[valid_rows] = self.families.decide(features)
        for family_id in np.unique(family_ids):
            family = self.families.classes[family_id]
            family_rows = valid_rows[family_ids == family_id]
            language_ids, language_scores = self.within[family].decide(
                features.pick(family_ids == family_id)
            )
            languages[family_rows] = np.array(self.within[family].classes, object)[
                language_ids
            ]
            families[family_rows], scores[family_rows] = (
                family,
                scores[family_rows] * language_scores,
            )
        return families, languages, scores


def _predict_single_class(features: Features) -> tuple[np.ndarray, np.ndarray]:
    return np.zeros(len(features.sizes), np.intp), np.ones(len(features.sizes))


def _margin_to_confidence(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(_STEEPNESS * margins.astype(float) / 2)) / 2
