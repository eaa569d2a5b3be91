"""Count the documents shared by each pair of term groups.

Groups are numbered from 0 by descending document frequency and assigned to *shards* round-robin.
A pair is counted in the shard of its rarer group, to which each document sends a prefix of its
sorted group list. This keeps a term that occurs in every document from becoming a hot key. Since a
shard's counts are final, it emits only the pairs that can be in the top k of either group.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.operators.ranking import CENTROID_DECIMALS
from termloom.plans.sizing import compute_num_tasks

PAIRS_PER_SHARD = 2**25

_PAIRS_AT_ONCE = 2**20
# Scores within this tolerance may tie after rounding.
_NEAR_TIE = 2 * 10.0**-CENTROID_DECIMALS
_PAIRS = "group bigint, other bigint, shared_docs bigint, score double, is_best boolean"


class GroupMetadata(NamedTuple):
    """Run-length encoded group metadata: each run's first ID, df and excluded-document bitmask."""

    firsts: np.ndarray
    dfs: np.ndarray
    masks: np.ndarray

    def of(self, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        runs = self.firsts.searchsorted(groups, "right") - 1
        return self.dfs[runs].astype(float), self.masks[runs]


def top_k_pairs(
    group_lists: DataFrame, metadata: GroupMetadata, k: int, min_shared: int
) -> DataFrame:
    """Return ``(group, other, shared_docs)`` from materialized, sorted ``groups`` per document.

    A pair appears once if it shares at least ``min_shared`` documents and is in the top ``k`` by
    cosine similarity for either group, including ties. A few extra pairs may also be returned.
    """
    estimated_pairs = group_lists.agg(F.sum(F.size("groups") ** 2 / 2)).first()[0]
    num_shards = compute_num_tasks(
        group_lists.sparkSession, estimated_pairs or 0, PAIRS_PER_SHARD
    )

    def count_pairs(payloads: pa.Table) -> pa.Table:
        buffer, pruned_size = [], 0
        for group, other, shared_docs in _count_shard_pairs(payloads, num_shards):
            (df, mask), (other_df, other_mask) = metadata.of(group), metadata.of(other)
            shared_docs += np.bitwise_count(mask & other_mask)
            columns = group, other, shared_docs, shared_docs / np.sqrt(df * other_df)
            pairs = pa.table(columns, ["group", "other", "shared_docs", "score"])
            pairs = pairs.filter(shared_docs >= min_shared)
            buffer.append(
                pairs.append_column("is_best", pa.array(_top_k_mask(pairs, "group", k)))
            )
            if sum(map(len, buffer)) > 2 * pruned_size + _PAIRS_AT_ONCE:
                buffer = [prune_pairs(pa.concat_tables(buffer))]
                pruned_size = len(buffer[0])
        return prune_pairs(pa.concat_tables(buffer))

    def prune_pairs(pairs: pa.Table) -> pa.Table:
        return pairs.filter(
            pairs["is_best"].to_numpy() | _top_k_mask(pairs, "other", k)
        )

    payloads = group_lists.mapInArrow(
        lambda batches: _split_into_shards(batches, num_shards),
        "shard int, groups binary, sizes binary",
    )
    counted = (
        payloads.repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(count_pairs, _PAIRS)
    )
    by_other = counted.withColumn("shard", (F.col("other") % num_shards).cast("int"))
    by_other = by_other.repartitionById(num_shards, "shard").groupBy("shard")
    top_pairs = by_other.applyInArrow(prune_pairs, f"{_PAIRS}, shard int")
    return top_pairs.select("group", "other", "shared_docs")


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], num_shards: int
) -> Iterator[pa.RecordBatch]:
    """For each batch and shard, yield every document's list up to its last group in that shard."""
    for batch in batches:
        groups = batch["groups"].flatten().to_numpy()
        sizes = batch["groups"].value_lengths().to_numpy()
        starts = _start_offsets(sizes).repeat(sizes)
        indices = np.flatnonzero(np.arange(len(groups)) > starts)
        indices = indices[np.argsort(groups[indices] % num_shards, kind="stable")]
        shard_ids, shard_offsets = np.unique(
            groups[indices] % num_shards, return_index=True
        )
        for shard, shard_indices in zip(
            shard_ids.tolist(), np.split(indices, shard_offsets[1:])
        ):
            last_indices = shard_indices[np.diff(starts[shard_indices], append=-1) != 0]
            lengths = last_indices + 1 - starts[last_indices]
            payload = {
                "shard": pa.array([shard], pa.int32()),
                "groups": [
                    _gather_slices(groups, starts[last_indices], lengths).tobytes()
                ],
                "sizes": [lengths.astype(np.int32).tobytes()],
            }
            yield pa.record_batch(payload)


def _count_shard_pairs(
    payloads: pa.Table, num_shards: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield ``(group, other, doc_count)`` for all pairs in one shard, in chunks of whole groups."""
    groups = _unpack_int32(payloads["groups"])
    sizes = _unpack_int32(payloads["sizes"])
    indices = np.flatnonzero(groups % num_shards == groups[-1] % num_shards)
    starts = _start_offsets(sizes)[np.cumsum(sizes).searchsorted(indices, "right")]
    order = np.argsort(groups[indices], kind="stable")
    shard_groups, starts, lengths = (
        groups[indices[order]],
        starts[order],
        (indices - starts)[order],
    )
    group_offsets = np.unique(shard_groups, return_index=True)[1]
    chunk_offsets = group_offsets[
        np.unique(
            _start_offsets(lengths)[group_offsets] // _PAIRS_AT_ONCE, return_index=True
        )[1]
    ]
    for chunk in np.split(np.arange(len(shard_groups)), chunk_offsets[1:]):
        pair_keys = (shard_groups[chunk].astype(np.int64) << 32).repeat(lengths[chunk])
        pair_keys |= _gather_slices(groups, starts[chunk], lengths[chunk])
        pair_keys, counts = np.unique(pair_keys, return_counts=True)
        yield pair_keys >> 32, pair_keys & (2**32 - 1), counts


def _top_k_mask(pairs: pa.Table, group_col: str, k: int) -> np.ndarray:
    """Return a mask of the top ``k`` pairs by score per ``group_col``, including possible ties."""
    groups = pairs[group_col].to_numpy()
    scores = pairs["score"].to_numpy()
    order = np.lexsort((-scores, groups))
    sizes = np.unique(groups, return_counts=True)[1]
    thresholds = scores[order[_start_offsets(sizes) + np.minimum(sizes, k) - 1]]
    is_top_k = np.empty(len(pairs), bool)
    is_top_k[order] = scores[order] >= thresholds.repeat(sizes) - _NEAR_TIE
    return is_top_k


def _gather_slices(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    return values[
        (starts - _start_offsets(lengths)).repeat(lengths) + np.arange(lengths.sum())
    ]


def _start_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths) - lengths


def _unpack_int32(packed: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), np.int32)
