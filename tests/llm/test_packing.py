import random
from collections import Counter

import numpy as np
import pytest

from termloom.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from termloom.llm.packing_plan import pack_best_fit, pack_exact_fit, plan_sequences
from termloom.llm.tokens import ID_TYPE, Vocabulary
from tests.helpers import get_executed_plan
from tests.llm.samples import documents, load_tokenizer, prose


def count_sequences(plan):
    return sum(n_sequences for _, n_sequences in plan)


def count_pieces(plan):
    counts = Counter()
    for layout, n_sequences in plan:
        for length, count in layout:
            counts[length] += count * n_sequences
    return counts


def reference_best_fit(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_fit = min((space for space in free_space if space >= length), default=None)
        if best_fit is None:
            free_space.append(capacity - length)
        else:
            free_space[free_space.index(best_fit)] -= length
    return len(free_space)


def test_plan_packs_every_piece_and_is_no_worse_than_best_fit_decreasing():
    for seed in range(300):
        rng = random.Random(seed)
        capacity = rng.randint(1, 60)
        lengths = [rng.randint(1, capacity) for _ in range(rng.randint(1, 30))]
        counts = Counter(rng.choices(lengths, k=rng.randint(0, 120)))
        plan, (exact_plan, residual) = plan_sequences(counts, capacity), pack_exact_fit(
            counts, capacity
        )
        assert (
            count_pieces(plan) == count_pieces(exact_plan) + Counter(residual) == counts
        )
        assert all(
            sum(length * count for length, count in layout) <= capacity
            for layout, _ in plan
        )
        assert all(
            sum(length * count for length, count in layout) == capacity
            for layout, _ in exact_plan
        )
        reference_count = reference_best_fit(counts.elements(), capacity)
        assert (
            count_sequences(plan)
            <= count_sequences(pack_best_fit(counts, capacity))
            == reference_count
        )


def test_exact_fit_uses_fewer_sequences_than_best_fit_at_scale():
    scale = 10**12
    counts = {51: 6 * scale, 27: 6 * scale, 26: 6 * scale, 23: 12 * scale}
    assert count_sequences(pack_best_fit(counts, 100)) == 11 * scale
    assert plan_sequences(counts, 100) == [
        (((51, 1), (26, 1), (23, 1)), 6 * scale),
        (((27, 2), (23, 2)), 3 * scale),
    ]


def test_documents_round_trip_through_packed_sequences(spark):
    rows = [(n, prose(n, n % 41)) for n in range(400)] + [
        (n, "hot") for n in range(400, 700)
    ]
    rows += [(None, "no id"), (700, None), (701, "a " * 63), (702, "a " * 64), rows[9]]
    rows += [(703, prose(0, 20_000))]
    vocabulary = Vocabulary(spark, "word_bpe_49k.json", end_id=1)
    packed_df = pack_pieces(
        split_into_pieces(documents(spark, rows), vocabulary, 64), 64
    )
    sequence_rows = assemble_sequences(packed_df).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, ID_TYPE) for row in sequence_rows
    }

    expected = Counter()
    tokenizer = load_tokenizer("word_bpe_49k.json")
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        expected.update(
            (doc_id, pos // 64, pos, *ids[pos : pos + 64])
            for pos in range(0, len(ids), 64)
        )
    pieces = packed_df.collect()
    stored_ids = (
        sequences[p.sequence_id][p.offset : p.offset + p.length].tolist()
        for p in pieces
    )
    assert (
        Counter(
            (p.doc_id, p.piece, p.start, *ids) for p, ids in zip(pieces, stored_ids)
        )
        == expected
    )
    assert len({(piece.sequence_id, piece.offset) for piece in pieces}) == len(pieces)
    assert sorted(sequences) == list(range(len(sequences)))
    assert max(map(len, sequences.values())) == 64
    assert len(sequences) <= 1.005 * sum(piece.length for piece in pieces) / 64


def test_preserves_extra_columns_and_rejects_invalid_lengths(spark):
    pieces_df = spark.range(4).selectExpr(
        "id AS doc_id", "0 AS piece", "id + 1 AS length"
    )
    packed_df = pack_pieces(
        pieces_df.selectExpr("*", "9 AS each", "'old' AS offset"), 5
    )
    assert sorted(
        packed_df.select("each", "sequence_id", "offset", "length").collect()
    ) == [
        (9, 0, 0, 4),
        (9, 0, 4, 1),
        (9, 1, 0, 3),
        (9, 1, 3, 2),
    ]
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(pieces_df, 3)


def test_sequences_follow_order_column_rather_than_piece_length(spark):
    due_expr = "if(id = 0, NULL, id * 7919 % 6000) AS due"
    length_expr = "1 + id % 47 AS length"
    pieces_df = spark.range(6000).selectExpr(
        "id AS doc_id", "0 AS piece", length_expr, due_expr
    )
    packed_pdf = pack_pieces(pieces_df, 64, "due", max_phases=20).toPandas()
    sequence_stats = packed_pdf.groupby("sequence_id").agg(
        {"length": ["sum", "max"], "due": np.ptp}
    )
    assert list(sequence_stats.index) == list(range(len(sequence_stats)))
    assert (
        sequence_stats["length", "sum"].max() == 64
        and len(sequence_stats) < 1.01 * 6000 * 24 / 64
    )
    assert (
        sequence_stats["due", "ptp"].max() < 6000 / 20
        and packed_pdf.due.corr(packed_pdf.sequence_id) > 0.99
    )
    assert abs(sequence_stats["length", "max"].autocorr()) < 0.6
    assert packed_pdf.sequence_id[packed_pdf.due.isna()].item() > 0.94 * len(
        sequence_stats
    )


def test_pieces_are_shuffled_only_once(no_broadcast_spark):
    pieces_df = no_broadcast_spark.range(9).selectExpr(
        "id AS doc_id", "0 AS piece", "1 AS length"
    )
    plan_above_scan = get_executed_plan(pack_pieces(pieces_df, 4, "doc_id")).partition(
        "FileScan"
    )[0]
    assert plan_above_scan.count("- Exchange") == 1


def test_empty_input_returns_no_pieces(spark):
    vocabulary = Vocabulary(spark, "word_bpe_49k.json", end_id=1)
    assert pack_pieces(
        split_into_pieces(documents(spark, []), vocabulary, 8), 8
    ).isEmpty()
