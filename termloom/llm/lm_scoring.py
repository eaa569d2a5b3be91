"""Score texts with a causal self-attention model trained on the corpus's subword ids.

Training makes one pass over every token of every training document. Documents are assigned to a few
training rounds by hash. In each round, every task trains a model replica on its partition, and the
replicas are averaged, weighted by token count. A task starts from the latest average and keeps no
other state, so tasks from a lost executor can simply be retried.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.llm.attention import Adam, AttentionNetwork
from termloom.llm.batches import to_binary, from_binary, apply_in_slices, split_batches
from termloom.llm.columns import unnest_columns, to_valid_utf8, nest_columns
from termloom.llm.token_classes import (
    NUM_CONTEXTS,
    TokenTable,
    classify_tokens,
    count_contexts,
)
from termloom.llm.tokens import Vocabulary

_WINDOWS_PER_STEP = 128
_SAMPLING_BUCKETS = 2**20


@dataclass(frozen=True)
class TrainingSchedule:
    """The cumulative corpus fraction (``stints``) and learning rate (``rates``) of each round.

    Replicas are averaged after every round. Early rounds are short so that the replicas learn
    common features before they diverge.
    """

    stints: Sequence[float] = (0.04, 0.12, 0.28, 0.6, 1.0)
    rates: Sequence[float] = (0.03, 0.03, 0.02, 0.015, 0.01)
    seed: int = 0

    def __post_init__(self):
        if len(self.stints) != len(self.rates) or self.stints[-1] != 1:
            raise ValueError("each stint needs a rate, and the last must end at 1")


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its token table. Size scales with the vocabulary, not the corpus."""

    network: AttentionNetwork
    parameters: np.ndarray
    tokens: TokenTable
    id_type: np.dtype
    end_id: int
    trained_tokens: int = 0


class WindowBatch(NamedTuple):
    """Each window's document index, with the input id, target id and loss mask per position."""

    documents: np.ndarray
    before: np.ndarray
    ids: np.ndarray
    counted: np.ndarray


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``ids``: the full text's subword ids plus the end id, in the vocabulary's compact dtype.

    Persist the result, since training reads it several times.
    """

    def encode_slice(texts: pa.Array) -> pa.Array:
        ids, offsets = vocabulary.encode(texts)
        return to_binary(ids.astype(vocabulary.compact_type()), offsets)

    @F.arrow_udf("binary")
    def to_ids(texts: pa.Array) -> pa.Array:
        return apply_in_slices(encode_slice, texts)

    return unnest_columns(nest_columns(docs, ids=to_ids(to_valid_utf8())), "ids")


def train(
    encoded: DataFrame,
    vocabulary: Vocabulary,
    network: AttentionNetwork = AttentionNetwork(),
    schedule: TrainingSchedule = TrainingSchedule(),
) -> LanguageModel:
    """Train a language model on the ``ids`` of all rows, including duplicates.

    Empty input yields a uniform distribution over tokens. The result varies slightly with
    partitioning, since stochastic gradient descent is sensitive to input order.
    """
    corpus = encoded.select("ids")
    id_type = vocabulary.compact_type()
    counts = _context_counts(
        corpus, vocabulary.largest_id() + 1, id_type, vocabulary.end_id
    )
    tokens, class_priors = classify_tokens(counts, network.symbols, network.classes)
    parameters = network.initial(class_priors, schedule.seed)
    model = LanguageModel(network, parameters, tokens, id_type, vocabulary.end_id)

    sample_key = (
        F.pmod(F.xxhash64(F.lit(schedule.seed), "ids"), _SAMPLING_BUCKETS)
        / _SAMPLING_BUCKETS
    )
    for (start, end), rate in zip(pairwise([0, *schedule.stints]), schedule.rates):
        model = _train_round(
            corpus.filter((sample_key >= start) & (sample_key < end)), model, rate
        )
    return model


def score(encoded: DataFrame, model: LanguageModel, overlap: int = 8) -> DataFrame:
    """Add ``score``, the log10 probability of a row's ``ids``, and ``n_subwords``, their count.

    Texts of any length are scored in sliding windows. Each window after the first reuses the last
    ``overlap`` tokens of the previous one as context only, so every token is scored exactly once.
    A null or empty text is scored on its end id alone. No shuffle is required.
    """
    if not 0 <= overlap < model.network.window:
        raise ValueError("windows must overlap by less than their length")

    @F.arrow_udf("double")
    def log_probability(packed_ids: pa.Array) -> pa.Array:
        return pa.array(
            score_ids(model, *from_binary(packed_ids, model.id_type), overlap)
        )

    n_subwords = (F.length("ids") / model.id_type.itemsize).cast("bigint")
    scored_df = nest_columns(
        encoded, score=log_probability("ids"), n_subwords=n_subwords
    )
    return unnest_columns(scored_df, "score", "n_subwords")


def score_ids(
    model: LanguageModel, ids: np.ndarray, offsets: np.ndarray, overlap: int
) -> np.ndarray:
    """Return the log10 probability of each document in ``ids``, as delimited by ``offsets``."""
    network, tokens = model.network, model.tokens
    weights = network.unpack(model.parameters)
    totals = np.zeros(len(offsets) - 1)
    for windows in iter_window_batches(
        ids, offsets, model.end_id, network.window, overlap
    ):
        symbols = tokens.symbols.take(windows.before)
        targets = tokens.classes.take(windows.ids)
        class_log_probs = network.log2_probabilities(weights, symbols, targets)
        log_probs = (
            class_log_probs + tokens.log_shares.take(windows.ids)
        ) * windows.counted
        np.add.at(totals, windows.documents, log_probs.sum(axis=1))
    return totals * math.log10(2)


def iter_window_batches(
    ids: np.ndarray, offsets: np.ndarray, end_id: int, length: int, overlap: int
) -> Iterator[WindowBatch]:
    """Yield batches of windows, masked so that each id counts once, in its own document's context.

    A document's first token is preceded by the end id. Windows are interleaved across batches, so
    every batch samples from the whole input.
    """
    stride = length - overlap
    windows_per_doc = 1 + np.maximum(np.diff(offsets) - overlap - 1, 0) // stride
    doc_idx = np.repeat(np.arange(len(windows_per_doc)), windows_per_doc)
    idx_in_doc = (
        np.arange(len(doc_idx))
        - (np.cumsum(windows_per_doc) - windows_per_doc)[doc_idx]
    )
    starts = offsets[doc_idx] + idx_in_doc * stride
    padded = np.concatenate([[end_id], ids, np.full(length, end_id)])
    spans = np.lib.stride_tricks.sliding_window_view(padded, length + 1)
    positions = np.arange(length)

    n_batches = -(-len(doc_idx) // _WINDOWS_PER_STEP)
    for slots in (
        np.arange(n_batches * _WINDOWS_PER_STEP).reshape(_WINDOWS_PER_STEP, n_batches).T
    ):
        # Pad with repeated, fully masked windows so that all batches have the same shape.
        window_idx = slots % len(doc_idx)
        remaining = (offsets[doc_idx[window_idx] + 1] - starts[window_idx]) * (
            slots == window_idx
        )
        is_new = (positions >= overlap) | (idx_in_doc[window_idx, None] == 0)
        windows = spans[starts[window_idx]]
        loss_mask = is_new & (positions < remaining[:, None])
        yield WindowBatch(
            doc_idx[window_idx], windows[:, :-1], windows[:, 1:], loss_mask
        )


def _context_counts(
    corpus: DataFrame, vocab_size: int, id_type: np.dtype, end_id: int
) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        streams = (
            from_binary(batch["ids"], id_type)[0]
            for batch in split_batches(batches, "ids")
        )
        counts = count_contexts(streams, vocab_size, end_id)
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    cells = (
        corpus.mapInArrow(count_partition, "cell bigint, n bigint")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros((vocab_size, NUM_CONTEXTS), np.int64)
    counts.put(*(column.to_numpy() for column in cells.columns))
    return counts


def _train_round(
    shard_df: DataFrame, model: LanguageModel, rate: float
) -> LanguageModel:
    """Train one round, averaging updates in Spark so the driver collects only one parameter set."""
    train_fn = partial(_train_partition, model=model, rate=rate)
    deltas_df = shard_df.mapInArrow(
        train_fn, "parameter bigint, change float, tokens bigint"
    )
    weighted_mean = F.sum(F.col("change").cast("double") * F.col("tokens")) / F.sum(
        "tokens"
    )
    means = deltas_df.groupBy("parameter").agg(weighted_mean, F.sum("tokens")).toArrow()
    if not len(means):
        return model
    _, delta, token_counts = (
        column.to_numpy() for column in means.sort_by("parameter").columns
    )
    parameters = model.parameters + delta.astype(np.float32)
    n_tokens = int(token_counts[0])
    return replace(
        model, parameters=parameters, trained_tokens=model.trained_tokens + n_tokens
    )


def _train_partition(
    batches: Iterator[pa.RecordBatch], model: LanguageModel, rate: float
) -> Iterator[pa.RecordBatch]:
    network, tokens = model.network, model.tokens
    parameters = model.parameters.copy()
    gradient = np.zeros_like(model.parameters)
    weights = network.unpack(parameters)
    weight_grads = network.unpack(gradient)
    optimiser, n_tokens = Adam(parameters), 0
    for batch in split_batches(batches, "ids"):
        ids, offsets = from_binary(batch["ids"], model.id_type)
        for windows in iter_window_batches(
            ids, offsets, model.end_id, network.window, 0
        ):
            symbols = tokens.symbols.take(windows.before)
            targets = tokens.classes.take(windows.ids)
            network.backpropagate(
                weights, weight_grads, symbols, targets, windows.counted
            )
            optimiser.step(gradient, rate)
            network.constrain(weights)
        n_tokens += len(ids)
    if n_tokens:
        columns = (
            np.arange(len(gradient)),
            parameters - model.parameters,
            [n_tokens] * len(gradient),
        )
        yield pa.record_batch(list(columns), ["parameter", "change", "tokens"])
