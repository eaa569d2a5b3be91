"""Pack documents into training sequences, splitting only those longer than a sequence."""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termloom.llm.batches import to_binary, split_batches
from termloom.llm.columns import unnest_columns, to_valid_utf8, nest_columns
from termloom.llm.packing_plan import PackingPlan, plan_sequences
from termloom.llm.slices import SlicedGroups
from termloom.llm.tokens import Vocabulary
from termloom.plans.bounded import collect_groups, join_groups
from termloom.session import ARROW_BATCH_SETTINGS, defaulting
from termloom.workspace.scratch import materialize

# Minimum number of sequences per phase, since each phase wastes about half a sequence.
SEQUENCES_PER_PHASE = 16

_PIECES_SCHEMA = "piece int, start bigint, length bigint, ids binary"
_SLOT_COLUMNS = "first_rank", "end_rank", "each", "first_sequence", "first_offset"
_INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2


def split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int, keep: Sequence[str] = ()
) -> DataFrame:
    """Tokenize documents and split them into ``(doc_id, piece, start, length, ids)`` rows.

    ``ids`` is encoded as ``tokens.ID_TYPE``. Every piece of a document except the last has
    ``capacity`` token ids. A null or empty text yields one piece containing only the end-of-text
    id, and duplicate rows each produce their own pieces. Columns listed in ``keep`` are appended
    to the output; all others are dropped.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    texts = docs.select(
        F.col("doc_id").cast("bigint"), to_valid_utf8().alias("text"), *keep
    )
    doc_id_field, _, *extra_fields = texts.schema
    schema = StructType(
        [doc_id_field, *StructType.fromDDL(_PIECES_SCHEMA), *extra_fields]
    )
    return texts.mapInArrow(
        partial(_cut, vocabulary=vocabulary, capacity=capacity), schema
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, order: str | None = None, max_phases: int = 100
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    The packing plan is built from the length histogram alone and assigns a position to the n-th
    piece of each length. Pieces of equal length are ranked in hash order, slice by slice.
    Sequences are numbered from 0, and the pieces within a sequence are contiguous.

    ``order`` names a numeric column to order sequences by, such as a curriculum position. Its range
    is split into up to ``max_phases`` equal-width *phases*, with nulls in the last. Each phase is
    packed independently, and its sequences are shuffled and numbered after the previous phase's.

    Duplicate rows each get a position. Raises ``ValueError`` if any length is not between 1 and
    ``capacity``.
    """
    length = F.col("length").cast("bigint")
    order_col = F.col(order) if order else F.lit(None)
    rows = nest_columns(
        pieces,
        length=F.when(length.between(1, capacity), length),
        time=order_col.cast("double"),
        draw=F.xxhash64("doc_id", "piece", order_col),
    )
    with defaulting(pieces.sparkSession, ARROW_BATCH_SETTINGS):
        rows = materialize(rows, "pieces")
    num_invalid, num_tokens, min_order, max_order = rows.agg(
        F.count_if(F.isnull("length")), F.sum("length"), F.min("time"), F.max("time")
    ).first()
    if num_invalid:
        raise ValueError(
            f"{num_invalid} pieces don't have a length from 1 to {capacity}"
        )

    num_phases = max(
        min((num_tokens or 0) // (SEQUENCES_PER_PHASE * capacity), max_phases), 1
    )
    phase = F.least(
        F.width_bucket("time", F.lit(min_order), F.lit(max_order), num_phases),
        F.lit(num_phases),
    )
    group_key = (F.col("phase") * capacity + F.col("length") - 1).alias("kind")
    keyed_rows = rows.withColumn("phase", phase).select(
        "*", group_key, F.lit(1).alias("n")
    )
    groups = SlicedGroups(keyed_rows, "kind", "n")
    histograms = groups.totals().selectExpr(
        f"kind DIV {capacity} AS phase", f"kind % {capacity} + 1 AS length", "total"
    )
    schema = ", ".join(
        f"{name} bigint" for name in ("phase", "sequences", "length", *_SLOT_COLUMNS)
    )
    by_phase = histograms.repartition(num_phases, "phase").groupBy("phase")
    plans = by_phase.applyInArrow(
        lambda histogram: _plan_phase(histogram, capacity), schema
    )
    plans = materialize(plans, "slots")
    slots = plans.groupBy(group_key).agg(
        F.collect_list(F.struct(*_SLOT_COLUMNS)).alias("slots")
    )

    ranked = groups.accumulate(slots).select(
        "row", "phase", "length", "before", F.inline("slots")
    )
    phase_offsets = _iter_phase_offsets(
        plans.select("phase", "sequences").distinct(), bool(order)
    )
    index_in_phase = (
        "CAST(first_sequence + (before - first_rank) DIV each AS decimal(18))"
    )
    packed = (
        join_groups(
            ranked,
            "phase",
            phase_offsets,
            "sequences bigint, earlier bigint, stride bigint",
        )
        .filter("before >= first_rank AND before < end_rank")
        .withColumn(
            "sequence_id",
            F.expr(f"earlier + bigint({index_in_phase} * stride % sequences)"),
        )
        .withColumn(
            "offset", F.expr("first_offset + (before - first_rank) % each * length")
        )
    )
    return unnest_columns(packed, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate pieces in offset order into ``(sequence_id, doc_ids, lengths, ids)`` rows."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
            F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "ids"
            ),
        )
    )


def _plan_phase(histogram: pa.Table, capacity: int) -> pa.Table:
    """Compute a phase's slots from its length histogram, which has at most ``capacity`` rows."""
    counts = dict(zip(histogram["length"].to_pylist(), histogram["total"].to_pylist()))
    plan = plan_sequences(counts, capacity)
    phase_values = histogram["phase"][0].as_py(), sum(
        num_sequences for _, num_sequences in plan
    )
    rows = np.array([(*phase_values, *slot) for slot in _iter_slots(plan)])
    return pa.table(list(rows.T), ["phase", "sequences", "length", *_SLOT_COLUMNS])


def _iter_phase_offsets(
    phases: DataFrame, shuffle: bool
) -> Iterator[tuple[int, int, int, int]]:
    """Yield each phase with its sequence count, first sequence id and shuffle stride.

    Plans run from long pieces to short ones, so without shuffling they would impose an unintended
    length-based curriculum.
    """
    offset = 0
    for phase, num_sequences in sorted(collect_groups(phases, "phases")):
        strides = count(round(num_sequences * _INVERSE_GOLDEN_RATIO) if shuffle else 1)
        yield phase, num_sequences, offset, next(
            n for n in strides if math.gcd(n, num_sequences) == 1
        )
        offset += num_sequences


def _iter_slots(plan: PackingPlan) -> Iterator[tuple[int, ...]]:
    """For each length in each layout, yield the rank range of its pieces and their placement."""
    assigned_counts, first_sequence = Counter(), 0
    for layout, num_sequences in plan:
        offset = 0
        for length, per_sequence in layout:
            first_rank = assigned_counts[length]
            assigned_counts[length] += per_sequence * num_sequences
            yield length, first_rank, assigned_counts[
                length
            ], per_sequence, first_sequence, offset
            offset += per_sequence * length
        first_sequence += num_sequences


def _cut(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, capacity: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        ids, doc_offsets = vocabulary.encode(batch["text"])
        piece_counts = -(-np.diff(doc_offsets) // capacity)
        row_indices = np.repeat(np.arange(len(batch)), piece_counts)
        piece_indices = (
            np.arange(len(row_indices))
            - (np.cumsum(piece_counts) - piece_counts)[row_indices]
        )
        piece_offsets = np.append(
            doc_offsets[row_indices] + piece_indices * capacity, len(ids)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": np.diff(piece_offsets),
                "ids": to_binary(ids, piece_offsets),
                **{
                    name: batch[name].take(row_indices)
                    for name in batch.column_names[2:]
                },
            }
        )
