import math

import numpy as np
import pytest

from termloom.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from termloom.llm.neighbours import NeighbourIndex
from termloom.workspace.tables import create_local_df

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def table(spark, rows):
    return create_local_df(spark, rows, VECTORS_SCHEMA).selectExpr(
        "*", "1 AS bucket", "2 AS score"
    )


def test_fast_hadamard_transform_matches_matrix_product():
    matrix = np.array(
        [[(-1) ** (i & j).bit_count() for j in range(32)] for i in range(32)]
    )
    columns = np.random.default_rng(0).normal(size=(32, 5))
    assert hadamard_transform(columns) == pytest.approx(
        matrix @ columns / math.sqrt(32)
    )


def test_probe_sequence_starts_at_own_bucket_and_covers_all_buckets():
    hash_family = CrossPolytopeHash(dimensions=10, bits=8, tables=2, seed=0)
    vectors = np.random.default_rng(0).normal(size=(20, 10))
    all_probes = hash_family.probe(vectors, 256)
    assert (all_probes[:, :, :1] == hash_family.probe(vectors * 1e-200, 1)).all()
    assert (all_probes[:, :, :9] == hash_family.probe(vectors, 9)).all()
    assert (np.sort(all_probes.reshape(20, -1)) == np.arange(512)).all()


@pytest.mark.parametrize("spread, most_scored", [(0, 0.2), (0.3, 0.1), (1, 0.02)])
def test_inner_product_search_has_high_recall_with_few_pairs_scored(
    spark, spread, most_scored
):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(4000, 24)) * rng.lognormal(0, spread, (4000, 1))
    vectors_df = table(spark, list(enumerate(vectors.tolist())))
    index = NeighbourIndex(vectors_df)
    actual = sorted(index.search(vectors_df.filter("vec_id % 5 = 0"), 10).collect())
    assert index.pairs_scored < most_scored * 800 * 4000

    exact_scores = vectors @ vectors.T - np.diag(np.full(len(vectors), np.inf))
    assert [row[:2] for row in actual] == [
        (q, r) for q in range(0, 4000, 5) for r in range(1, 11)
    ]
    scores = np.array([row.score for row in actual])
    assert scores == pytest.approx(
        [exact_scores[row.query_id, row.vec_id] for row in actual]
    )
    assert (np.diff(scores.reshape(-1, 10)) <= 0).all()
    top_k_threshold = np.sort(exact_scores[::5])[:, -10, None]
    assert (scores.reshape(-1, 10) >= top_k_threshold - 1e-9).mean() >= 0.92


def test_searches_entire_bucket_of_duplicates_and_breaks_ties_by_lowest_id(
    no_broadcast_spark,
):
    vector = np.random.default_rng(0).normal(size=50).tolist()
    vectors_df = table(
        no_broadcast_spark, [(n, vector) for n in [*range(300), 1, 1, 2]]
    )
    index = NeighbourIndex(vectors_df, tables=2, tile_rows=3)
    neighbours_df = index.search(vectors_df.filter("vec_id % 3 = 0"), 4)
    assert index.pairs_scored <= 100 * 5
    nearest_ids = {q: [n for n in range(5) if n != q][:4] for q in range(0, 300, 3)}
    expected = [
        (q, rank, n) for q, ids in nearest_ids.items() for rank, n in enumerate(ids, 1)
    ]
    assert sorted(row[:3] for row in neighbours_df.collect()) == expected


def test_small_input_returns_all_valid_candidates(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [-1.0, 0.0]),
        (2, [0.0, 1e-200]),
        (3, [2.0]),
        (3, [5.0, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    vectors_df = table(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 1.0])]
    )
    neighbours_df = NeighbourIndex(vectors_df).search(
        vectors_df.filter("vec_id NOT BETWEEN 1 AND 3"), 20
    )
    assert sorted(neighbours_df.collect()) == [
        (0, 1, 3, 5.0),
        (0, 2, 2, 0.0),
        (0, 3, 1, -1.0),
    ]


def test_empty_input_returns_no_neighbours(spark):
    assert NeighbourIndex(table(spark, [])).search(table(spark, []), 3).isEmpty()
