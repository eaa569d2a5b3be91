"""A word unigram model with add-one smoothing, used as a baseline for language models.

A text is tokenized into its words, with A to Z lowercased, followed by one end token.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.llm.batches import apply_in_slices, split_batches
from termloom.llm.columns import unnest_columns, to_valid_utf8, nest_columns
from termloom.plans.sizing import broadcast_limit
from termloom.plans.skew import count_rows_per_key, salted_join
from termloom.session import ARROW_BATCH_SETTINGS, defaulting
from termloom.workspace.scratch import materialize

# The most frequent words are broadcast, using up to this fraction of the broadcast limit.
_COMMON_SHARE = 1 / 16
_BYTES_PER_WORD = 12
# A task buffers this many word counts before pre-aggregating and flushing them to Spark.
_MAX_BUFFERED_WORDS = 2**19
# Every batch of texts requires a scan of all common words, so use larger batches than usual.
_LOOKUP_BYTES = 8 * 2**20


@dataclass(frozen=True)
class UnigramModel:
    """Materialized word ``counts``, plus the number of training documents, tokens and types."""

    counts: DataFrame
    documents: int
    tokens: int
    types: int


def train(docs: DataFrame) -> UnigramModel:
    """Count the tokens in ``text``. Nulls are treated as empty, and duplicate rows all count."""
    texts = docs.select(to_valid_utf8().alias("text"))
    partial_counts = texts.mapInArrow(_count_words, "word string, n bigint")
    with defaulting(docs.sparkSession, ARROW_BATCH_SETTINGS):
        counts = materialize(
            partial_counts.groupBy("word").agg(F.sum("n").alias("n")), "counts"
        )
    n_words, n_types = counts.agg(F.sum("n"), F.count("*")).first()
    n_docs = docs.count()
    return UnigramModel(counts, n_docs, (n_words or 0) + n_docs, n_types + (n_docs > 0))


def score(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``.

    The score is the sum of log10((count + 1) / (tokens + types + 1)) over a text's tokens, and a
    token is known if its count is nonzero. Common words use a map-side broadcast lookup. Only the
    remaining words are shuffled to join with their counts, with salting for skewed keys.
    """
    common_words = docs.sparkSession.sparkContext.broadcast(
        _collect_common_words(model.counts)
    )

    @F.arrow_udf("words bigint, known bigint, logs double, rare array<string>")
    def look_up(texts: pa.Array) -> pa.Array:
        return apply_in_slices(
            lambda chunk: _look_up(chunk, common_words.value), texts, _LOOKUP_BYTES
        )

    rows = nest_columns(
        docs, found=look_up(to_valid_utf8()), no=F.monotonically_increasing_id()
    )
    row_without_text = F.col("row").withField("text", F.lit("")).alias("row")
    with defaulting(
        docs.sparkSession, dict.fromkeys(ARROW_BATCH_SETTINGS, str(_LOOKUP_BYTES))
    ):
        rows = materialize(rows.select(row_without_text, "found.*", "no"), "looked-up")

    rare_words = rows.select("no", F.explode("rare").alias("word"))
    rare_sums = (
        salted_join(
            rare_words,
            model.counts,
            count_rows_per_key(rare_words, "word"),
            "word",
            ["no"],
            "inner",
        )
        .groupBy("no")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"),
        )
    )
    n_tokens = F.col("words") + 1
    log_count_sum = (
        F.col("logs") + F.zeroifnull("rare_logs") + math.log10(model.documents + 1)
    )
    results = {
        "n_tokens": n_tokens,
        "n_known": F.col("known")
        + F.zeroifnull("rare_known")
        + int(model.documents > 0),
        "train_tokens": F.lit(model.tokens).cast("bigint"),
        "base_score": log_count_sum
        - n_tokens * math.log10(model.tokens + model.types + 1),
    }
    return unnest_columns(
        rows.join(rare_sums, "no", "left").withColumns(results), *results
    ).drop("text")


def _split_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Return the flattened words of all texts and the index of each word's source text."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    text_indices = word_lists.value_parent_indices()
    is_word = pc.greater(pc.binary_length(words), 0)
    return words.filter(is_word), text_indices.filter(is_word).to_numpy()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_counts(parts: list[pa.Table]) -> list[pa.RecordBatch]:
        sums = (
            pa.concat_tables(parts)
            .group_by("word", use_threads=False)
            .aggregate([("n", "sum")])
        )
        return sums.rename_columns({"n_sum": "n"}).to_batches()

    buffer = []
    for batch in split_batches(batches):
        buffer.append(
            pa.table(
                _split_words(batch["text"])[0].value_counts().flatten(), ["word", "n"]
            )
        )
        if sum(map(len, buffer)) >= _MAX_BUFFERED_WORDS:
            yield from merge_counts(buffer)
            buffer = []
    if buffer:
        yield from merge_counts(buffer)


def _collect_common_words(counts: DataFrame) -> pa.Table:
    """Collect word counts at or above the lowest power-of-two cutoff that fits the size budget."""
    bit_length = F.length(F.bin("n"))
    sizes = (
        counts.groupBy(bit_length)
        .agg(F.sum(F.octet_length("word") + _BYTES_PER_WORD))
        .collect()
    )
    budget = _COMMON_SHARE * broadcast_limit(counts.sparkSession)
    min_bits = math.inf
    for bits, size in sorted(sizes, reverse=True):
        if (budget := budget - size) < 0:
            break
        min_bits = bits
    return counts.filter(bit_length >= min_bits).toArrow().combine_chunks()


def _look_up(texts: pa.StringArray, common_words: pa.Table) -> pa.StructArray:
    """Return each text's word count, common-word count and log-count sum, and its rare words."""
    words, text_indices = _split_words(texts)
    dict_array = words.dictionary_encode()
    indices = (
        pc.index_in(common_words["word"], dict_array.dictionary)
        .fill_null(-1)
        .to_numpy()
    )
    log_count_by_word = np.zeros(len(dict_array.dictionary))
    log_count_by_word[indices[indices >= 0]] = np.log10(
        common_words["n"].to_numpy()[indices >= 0] + 1
    )
    log_counts = log_count_by_word[dict_array.indices.to_numpy()]

    is_rare = log_counts == 0
    n_words, n_rare = (
        np.bincount(idx, None, len(texts))
        for idx in (text_indices, text_indices[is_rare])
    )
    offsets = np.append(0, np.cumsum(n_rare)).astype(np.int32)
    fields = {
        "words": n_words,
        "known": n_words - n_rare,
        "logs": np.bincount(text_indices, log_counts, len(texts)).astype(float),
        "rare": pa.ListArray.from_arrays(offsets, words.filter(is_rare)),
    }
    return pa.record_batch(fields).to_struct_array()
