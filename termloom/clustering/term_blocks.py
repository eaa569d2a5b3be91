"""Iterative training of a per-term model over sparse documents, where both may be large.

Documents are partitioned into *blocks* of bounded size, and terms into *shards*. The documents are
not shuffled again. In each iteration, a block receives one model row per distinct term it contains
and sends one row back to that term's shard, regardless of how often the term occurs. Nothing is
broadcast or collected.

A *model* is a DataFrame of slices, one per block and shard. A slice holds its ``rows`` in term
order, their indices within the shard's terms (``places``), and the ``summary`` of the whole shard.
"""

import math
import zlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termloom.clustering.blocks import matrix_to_column, column_to_matrix
from termloom.functions.expressions import with_pushdown_barrier
from termloom.functions.text import tally
from termloom.plans.caching import cached
from termloom.plans.sizing import compute_num_tasks
from termloom.workspace.scratch import materialize

TOKENS_PER_BLOCK = 8_000_000

_BLOCKS_PER_SHARD = 2
_PARCEL = "block int, shard int, places binary, rows binary"
_MODEL = f"{_PARCEL}, summary binary"


class Block(NamedTuple):
    """Sparse documents of ``lengths`` consecutive cells each. ``terms`` are block-local indices."""

    lengths: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    def stacks(self, max_cells: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield document indices and cell indices for batches of equal-length documents."""
        starts = np.cumsum(self.lengths) - self.lengths
        order = np.argsort(self.lengths)
        lengths, group_starts = np.unique(self.lengths[order], return_index=True)
        for length, doc_indices in zip(
            lengths.tolist(), np.split(order, group_starts[1:])
        ):
            batch_size = max(max_cells // length, 1)
            for batch in np.split(
                doc_indices, range(batch_size, len(doc_indices), batch_size)
            ):
                yield batch, starts[batch, None] + np.arange(length)


# Reduces model rows to one value per column. Must be additive across shards.
SummaryFn = Callable[[np.ndarray], np.ndarray]
# Takes a block, the model rows for its terms, and the summary of the whole model.
BlockFn = Callable[[Block, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class TermBlocks:
    """The cached ``docs`` of all blocks, and each block's materialized ``terms`` and totals."""

    docs: DataFrame
    terms: DataFrame
    key: str
    blocks: int
    shards: int

    @classmethod
    @contextmanager
    def of(cls, df: DataFrame, key: str) -> Iterator["TermBlocks"]:
        """Count each row's ``tokens`` and partition into blocks, cached until the context exits."""
        spark = df.sparkSession
        df = df.select(F.col(key).alias("key"), "tokens")
        (num_tokens,) = df.agg(F.sum(F.array_size("tokens"))).first()
        num_blocks = compute_num_tasks(spark, num_tokens or 0, TOKENS_PER_BLOCK)
        num_cores = spark.sparkContext.defaultParallelism
        num_shards = max(
            min(num_blocks, num_cores), math.ceil(num_blocks / _BLOCKS_PER_SHARD)
        )

        counts_df = df.select(
            "key", with_pushdown_barrier(tally("tokens")).alias("cells")
        )
        block_id = F.pmod(F.hash("key"), num_blocks).alias("block")
        assigned_df = counts_df.where("size(cells) > 0").select(
            block_id, "key", "cells.term", "cells.n"
        )
        doc_fields = (
            f"{df.select('key').schema.toNullable().toDDL()}, terms binary, n binary"
        )
        indexed_df = _group_by_partition_id(
            assigned_df, "block", num_blocks
        ).applyInArrow(
            lambda rows: _index_block_terms(rows, num_shards),
            f"block int, {doc_fields}, shard int, term string, total double",
        )
        saved_df = materialize(indexed_df, "blocks")
        terms_df = saved_df.where("shard IS NOT NULL").select(
            "block", "shard", "term", "total"
        )
        docs_df = saved_df.where("shard IS NULL").selectExpr(
            "block AS home", "key", "terms", "n"
        )
        with cached(docs_df.repartitionById(num_blocks, "home")) as cached_df:
            # The planner only knows a cache's partitioning once the cache is populated.
            cached_df.write.format("noop").mode("append").save()
            yield cls(cached_df, terms_df, key, num_blocks, num_shards)

    def start(self, row_expr: Column, width: int, summary_fn: SummaryFn) -> DataFrame:
        """Build the initial model by summing ``row_expr`` across blocks for each term.

        ``row_expr`` is an array expression over the ``term`` and ``total`` columns.
        """
        num_blocks = self.blocks

        def init_shard(terms: pa.Table) -> pa.Table:
            terms = terms.sort_by([("block", "ascending"), ("term", "ascending")])
            indices = (
                pc.rank(terms["term"], tiebreaker="dense").to_numpy().astype(np.int32)
                - 1
            )
            ends = np.cumsum(
                np.bincount(terms["block"].to_numpy(), minlength=num_blocks)
            )
            rows = column_to_matrix(terms["row"].combine_chunks(), width)
            indices_by_block = dict(enumerate(np.split(indices, ends[:-1])))
            return _aggregate_shard(
                terms["shard"][0], indices_by_block, rows, summary_fn
            )

        by_shard = _group_by_partition_id(
            self.terms.withColumn("row", row_expr), "shard", self.shards
        )
        return by_shard.applyInArrow(init_shard, _MODEL)

    def advance(
        self, model: DataFrame, block_fn: BlockFn, summary_fn: SummaryFn
    ) -> DataFrame:
        """Build the next model by summing the per-term rows of ``block_fn`` across blocks."""

        def compute_updates(docs: pa.Table, slices: pa.Table) -> pa.Table:
            slices = slices.sort_by("shard")
            ends = np.cumsum(
                [
                    len(indices)
                    for indices in _deserialize_arrays(slices["places"], np.int32)
                ]
            )
            rows = np.split(block_fn(*_open(docs, slices)), ends[:-1])
            return slices.select(["block", "shard", "places"]).append_column(
                "rows", _serialize_arrays(rows)
            )

        def merge_updates(updates: pa.Table) -> pa.Table:
            updates = updates.sort_by("block")
            indices = _deserialize_arrays(updates["places"], np.int32)
            rows = _deserialize_concatenated(updates["rows"], float).reshape(
                sum(map(len, indices)), -1
            )
            indices_by_block = dict(zip(updates["block"].to_pylist(), indices))
            return _aggregate_shard(
                updates["shard"][0], indices_by_block, rows, summary_fn
            )

        updates_df = self._meet(model, compute_updates, _PARCEL)
        return _group_by_partition_id(updates_df, "shard", self.shards).applyInArrow(
            merge_updates, _MODEL
        )

    def apply(self, model: DataFrame, block_fn: BlockFn, name: str) -> DataFrame:
        """Return ``(key, name)`` rows with the vector that ``block_fn`` computes per document."""

        def transform_block(docs: pa.Table, slices: pa.Table) -> pa.Table:
            rows = block_fn(*_open(docs, slices.sort_by("shard")))
            return pa.table({"key": docs["key"], name: matrix_to_column(rows)})

        schema = f"{self.docs.select('key').schema.toDDL()}, {name} array<double>"
        return self._meet(model, transform_block, schema).withColumnRenamed(
            "key", self.key
        )

    def _meet(self, model: DataFrame, func: Callable, schema: str) -> DataFrame:
        cogrouped = self.docs.groupBy("home").cogroup(
            _group_by_partition_id(model, "block", self.blocks)
        )
        empty_table = to_arrow_schema(StructType.fromDDL(schema)).empty_table()
        return cogrouped.applyInArrow(
            lambda docs, slices: func(docs, slices) if len(docs) else empty_table,
            schema,
        )


def _group_by_partition_id(
    rows: DataFrame, number: str, num_partitions: int
) -> GroupedData:
    """Group by the ID column ``number``, one partition per ID, to avoid hash partitioning skew."""
    return rows.repartitionById(num_partitions, number).groupBy(number)


def _index_block_terms(term_counts: pa.Table, num_shards: int) -> pa.Table:
    """Index a block's terms by shard and term, returning a row per document and a row per term."""
    encoded = pc.list_flatten(term_counts["term"]).combine_chunks().dictionary_encode()
    hashes = map(zlib.crc32, encoded.dictionary.cast(pa.binary()).to_pylist())
    shard_ids = pa.array([term_hash % num_shards for term_hash in hashes], pa.int32())
    codes = encoded.indices.to_numpy()
    counts = pc.list_flatten(term_counts["n"]).to_numpy()
    totals = np.bincount(codes, counts)
    terms = pa.table({"shard": shard_ids, "term": encoded.dictionary, "total": totals})
    term_order = pc.sort_indices(terms, [("shard", "ascending"), ("term", "ascending")])
    term_indices = np.argsort(term_order.to_numpy()).astype(np.int32)[codes]

    keys = term_counts["key"].combine_chunks().dictionary_encode("encode")
    doc_indices = keys.indices.to_numpy().repeat(
        pc.list_value_length(term_counts["n"]).to_numpy()
    )
    cell_order = np.argsort(doc_indices, kind="stable")
    ends = np.cumsum(np.bincount(doc_indices))
    docs = pa.table({"key": keys.dictionary})
    for name, values in ("terms", term_indices), ("n", counts.astype(np.int32)):
        docs = docs.append_column(
            name, _serialize_arrays(np.split(values[cell_order], ends[:-1]))
        )
    combined = pa.concat_tables([docs, terms], promote_options="default")
    return combined.add_column(
        0, "block", pa.repeat(term_counts["block"][0], len(combined))
    )


def _open(docs: pa.Table, slices: pa.Table) -> tuple[Block, np.ndarray, np.ndarray]:
    lengths = pc.binary_length(docs["terms"]).to_numpy() // np.dtype(np.int32).itemsize
    terms = _deserialize_concatenated(docs["terms"], np.int32).astype(np.intp)
    counts = _deserialize_concatenated(docs["n"], np.int32)
    summary = np.sum(_deserialize_arrays(slices["summary"], float), axis=0)
    rows = _deserialize_concatenated(slices["rows"], float).reshape(-1, len(summary))
    return Block(lengths, terms, counts), rows, summary


def _aggregate_shard(
    shard: pa.Scalar,
    places: dict[int, np.ndarray],
    rows: np.ndarray,
    summary_fn: SummaryFn,
) -> pa.Table:
    """Sum the rows by term and return a model slice per block, for its term indices in ``places``.

    A block with no terms in this shard still receives the shard's summary.
    """
    all_indices = np.concatenate(list(places.values()))
    sums = np.column_stack([np.bincount(all_indices, column) for column in rows.T])
    slices = {
        "block": pa.array(list(places), pa.int32()),
        "shard": pa.repeat(shard, len(places)),
        "places": _serialize_arrays(list(places.values())),
        "rows": _serialize_arrays([sums[indices] for indices in places.values()]),
        "summary": _serialize_arrays([summary_fn(sums)] * len(places)),
    }
    return pa.table(slices)


def _serialize_arrays(arrays: list[np.ndarray]) -> pa.Array:
    return pa.array([array.tobytes() for array in arrays], pa.binary())


def _deserialize_arrays(serialized: pa.ChunkedArray, dtype: type) -> list[np.ndarray]:
    return [np.frombuffer(buffer, dtype) for buffer in serialized.to_pylist()]


def _deserialize_concatenated(serialized: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(serialized.to_pylist()), dtype)
