"""Exact prefix filter that finds candidate near-duplicate pairs across different clusters.

A text's *chunks* are its non-overlapping n-grams of one, two or three words. An edit changes at
most one chunk, so a text within d edits contains at least one of any d + 1 chunks (Qin et al.,
2011). Each text probes with the d + 1 chunks that occur in the fewest texts outside its cluster,
and is joined only with those texts (counted in ``rivals``). Boilerplate chunks have many matches
and are skipped; chunks unique to the text's own cluster have none. If t more chunks are cheap to
probe, they are added, and a candidate must then match t + 1.

The cost is therefore linear for groups of duplicates and for unrelated texts that share a passage.
Only texts that share most of their words without being near-duplicates have many matches, and
those are joined by id, without their contents.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.llm.batches import iter_list_views
from termloom.llm.bloom import BloomFilter
from termloom.llm.order_minhash import (
    OrderMinHash,
    hash_shingles,
    hash_with_occurrence_index,
)
from termloom.plans.skew import count_rows_per_key, salted_join
from termloom.workspace.scratch import materialize

# Long chunks are more selective, but the required number covers much of a text. Texts for which
# they are too costly fall back to shorter chunks.
_CHUNK_LENGTHS = (3,), (2, 1)
_RARE_GRAM_THRESHOLD = 2
# Joining this many extra ids is cheaper than fetching one more text for alignment.
_CHEAP_GRAM_THRESHOLD = 16
_MAX_EXTRA_CHUNKS = 6
_NGRAMS_SCHEMA = (
    "node bigint, label bigint, size int, length bigint, gram bigint, chunks bigint"
)


def find_candidate_pairs(texts: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return ``(node, other)`` pairs with different labels that may be within the edit threshold.

    ``texts`` is a materialized table of ``(node, label, size, words)``. In each pair, ``node`` is
    the longer text.
    """
    pending, postings, probe_options = texts, [], []
    for lengths in _CHUNK_LENGTHS:
        bloom_filter = None
        if pending is not texts:
            bloom_filter = BloomFilter(
                _explode_ngrams(pending, lengths).filter("chunks > 0").select("gram")
            )
        postings.append(
            materialize(
                _filter_shared_ngrams(_explode_ngrams(texts, lengths, bloom_filter)),
                "postings",
            )
        )
        probe_options.append(
            materialize(_probes(pending, postings[-1], lengths, method), "probes")
        )
        costly_probes = probe_options[-1].filter(F.col("cost") > _RARE_GRAM_THRESHOLD)
        if lengths == _CHUNK_LENGTHS[-1] or costly_probes.isEmpty():
            break
        pending = materialize(texts.join(costly_probes, "node", "left_semi"), "waiting")

    options_by_node = reduce(DataFrame.union, probe_options).groupBy(
        "node", "label", "size"
    )
    probes = options_by_node.agg(F.min(F.struct("cost", "hits", "keys")).alias("way"))
    probes = probes.select(
        "node", "label", "size", "way.hits", F.explode("way.keys").alias("key")
    )
    inverted_index = reduce(DataFrame.union, postings).selectExpr(
        "key", "node AS other", "label AS other_label", "size AS other_size"
    )
    inverted_index = inverted_index.join(
        probes.select("key").distinct(), "key", "left_semi"
    )
    matches = salted_join(
        inverted_index,
        probes,
        count_rows_per_key(inverted_index, "key"),
        "key",
        ["other"],
        "inner",
    )
    return (
        matches.filter("label != other_label AND (other_size, other) < (size, node)")
        .filter(
            F.col("size") - F.col("other_size") <= method.edit_share * F.col("size")
        )
        .groupBy("node", "other", "hits")
        .count()
        .filter("count >= hits")
        .select("node", "other")
    )


def _filter_shared_ngrams(ngrams: DataFrame) -> DataFrame:
    """Keep the n-grams that occur in multiple clusters, adding their match count as ``rivals``.

    Each n-gram's postings are split across two join keys: one for the cluster with the most
    postings (the major cluster) and one for the rest. The major cluster probes only the second
    key, so its members are never joined with each other.
    """
    cluster_counts = ngrams.groupBy("gram", "label").agg(F.count("*").alias("holders"))
    ngram_stats = cluster_counts.groupBy("gram").agg(
        F.sum("holders").alias("total"),
        F.max(F.struct("holders", "label")).alias("major"),
    )
    shared_ngrams = materialize(
        ngram_stats.filter("total > major.holders"), "contested"
    )
    row_counts = shared_ngrams.selectExpr("gram", "total AS _rows")
    is_major = F.col("label") == F.col("major.label")
    gram = F.col("gram")
    minor_key = F.bitwise_not(gram)
    return salted_join(
        ngrams, shared_ngrams, row_counts, "gram", ["node"], "inner"
    ).select(
        *("node", "label", "size", "length", "chunks"),
        (F.col("total") - F.when(is_major, F.col("major.holders")).otherwise(1)).alias(
            "rivals"
        ),
        F.when(is_major, gram).otherwise(minor_key).alias("key"),
        is_major.alias("is_major"),
    )


def _probes(
    texts: DataFrame, postings: DataFrame, lengths: Sequence[int], method: OrderMinHash
) -> DataFrame:
    """Return the probe ``keys``, their ``cost`` and required ``hits`` per text and chunk length."""
    entries = F.array_repeat(
        F.struct("rivals", "key", "is_major"), F.col("chunks").cast("int")
    )
    chunks_by_cost_desc = F.sort_array(
        F.flatten(F.collect_list(entries)), asc=False
    ).alias("contested")
    chunk_postings = postings.filter("chunks > 0").join(
        texts.select("node"), "node", "left_semi"
    )
    options = texts.select(
        "node", "label", "size", F.explode(F.lit(list(lengths))).alias("length")
    )
    options = options.join(
        chunk_postings.groupBy("node", "length").agg(chunks_by_cost_desc),
        ["node", "length"],
        "left",
    )

    num_surplus = (
        F.expr("size DIV length") - F.floor(method.edit_share * F.col("size")) - 1
    )
    shared_chunks = F.coalesce("contested", F.array())
    num_skipped = F.greatest(num_surplus.cast("int"), F.lit(0))
    options = options.withColumn(
        "needed", F.slice(shared_chunks, num_skipped + 1, F.col("size"))
    )
    options = options.withColumn(
        "cost", F.aggregate("needed.rivals", F.lit(0.0), lambda acc, x: acc + x)
    )
    next_cheapest = F.slice(
        F.reverse(F.slice(shared_chunks, 1, num_skipped)), 1, _MAX_EXTRA_CHUNKS
    )
    max_extra_cost = F.when(
        F.col("cost") > 0, F.col("cost") / 2 + _CHEAP_GRAM_THRESHOLD
    )
    extra_chunks = F.filter(
        next_cheapest, lambda chunk: chunk["rivals"] <= max_extra_cost
    )
    options = options.withColumn("sought", F.concat("needed", extra_chunks))
    complement_keys = F.transform("sought.key", lambda key: F.bitwise_not(key))
    minor_keys = F.filter("sought", lambda chunk: ~chunk["is_major"])["key"]
    return options.select(
        *("node", "label", "size"),
        F.when(num_surplus >= 0, F.col("cost")).otherwise(math.inf).alias("cost"),
        (1 + F.size("sought") - F.size("needed")).alias("hits"),
        F.concat(complement_keys, minor_keys).alias("keys"),
    )


def _explode_ngrams(
    texts: DataFrame, lengths: Sequence[int], bloom_filter: BloomFilter | None = None
) -> DataFrame:
    """Return one row per distinct n-gram in each text, with the count of ``chunks`` equal to it."""

    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, length in (
            (batch, length) for batch in batches for length in lengths
        ):
            ngrams, chunk_counts = zip(
                *(
                    _hash_ngrams(words, length)
                    for words in iter_list_views(batch["words"])
                )
            )
            row_indices = np.repeat(np.arange(len(batch)), list(map(len, ngrams)))
            columns = batch.select(["node", "label", "size"]).take(row_indices).columns
            columns += [
                np.full(len(row_indices), length),
                *map(np.concatenate, (ngrams, chunk_counts)),
            ]
            rows = pa.record_batch(
                columns, ["node", "label", "size", "length", "gram", "chunks"]
            )
            yield (
                rows.filter(bloom_filter.passes(rows["gram"].to_numpy()))
                if bloom_filter
                else rows
            )

    return texts.mapInArrow(extract_ngrams, _NGRAMS_SCHEMA)


def _hash_ngrams(words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct n-gram hashes and the number of chunks equal to each.

    Unigrams are tagged with their occurrence index, since an edit can only remove a word's highest
    index.
    """
    hashes = hash_shingles(words, length)
    tagged_hashes = hash_with_occurrence_index(hashes) if length == 1 else hashes
    ngrams, inverse = np.unique(tagged_hashes, return_inverse=True)
    return ngrams.view(np.int64), np.bincount(inverse[::length], minlength=len(ngrams))
