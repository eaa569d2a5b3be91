"""Tests for edge cases and fallback code paths in the clustering operators."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from termloom.clustering import (
    axes,
    grouped,
    hierarchy,
    kmeans,
    neighbours,
    sampled,
    term_blocks,
    topics,
)
from termloom.clustering.dense import DenseSpace, vector_space
from termloom.clustering.online import DEFAULT_HALF_LIFE, update_state, initial_state
from termloom.clustering.point_seeding import fit_centres
from termloom.clustering.points import Centre, assign_points
from termloom.clustering.seeding import sample_documents, seed_from_lowest_keys
from termloom.clustering.sparse import SparseSpace
from termloom.operators.term_matrix import TermMatrix
from termloom.operators.vectors import vector_cells
from termloom.plans.lookup import Lookup
from termloom.plans.sizing import BROADCAST_CONFIG_KEY, model_size_limit
from termloom.workspace.tables import create_local_df
from tests import brute_force
from tests.brute_force import cosine_kmeans, l2_normalize
from tests.helpers import assert_rows_equal, count_calls, new_session, get_executed_plan


def make_vectors_df(spark, matrix, docs=None):
    docs = docs or [f"d{line_id}" for line_id in range(len(matrix))]
    rows = zip(range(len(matrix)), docs, np.array(matrix, float).tolist())
    return create_local_df(
        spark, rows, "line_id bigint, doc string, weights array<double>"
    )


def make_centroids_df(spark, centroids):
    rows = [
        (cluster_id, list(map(float, weights)))
        for cluster_id, weights in centroids.items()
    ]
    return create_local_df(spark, rows, "cluster_id string, weights array<double>")


def make_topic_matrix(num_rows, topics=4, width=24):
    """Generate noisy vectors, each concentrated on the dimensions of topic ``row % topics``."""
    topic_mask = np.arange(num_rows)[:, None] % topics == np.arange(width) % topics
    return np.random.default_rng(3).exponential(size=(num_rows, width)) * np.where(
        topic_mask, 1, 0.1
    )


def test_dense_and_sparse_spaces_match_reference_kmeans(spark, no_broadcast_spark):
    matrix = np.random.default_rng(0).normal(size=(150, 6))
    seeds = {f"c{i:02d}": matrix[i] for i in range(20)}
    expected = cosine_kmeans(matrix, seeds, 2)
    for session, space_type in [(spark, DenseSpace), (no_broadcast_spark, SparseSpace)]:
        vectors_df = make_vectors_df(session, matrix)
        space, (centroids,) = vector_space(
            vectors_df, "line_id", 6, make_centroids_df(session, seeds)
        )
        run = kmeans.fit(space, centroids, 2)
        assert isinstance(space, space_type)
        assert [step.loss for step in run.steps] == pytest.approx(expected.losses)
        assert_rows_equal(
            run.assignments().select("line_id", "cluster_id"),
            enumerate(expected.joined),
        )


def test_sparse_kmeans_recovers_from_lost_caches_and_shuffle_files(spark, monkeypatch):
    def save_after_executor_loss(*args, **kwargs):
        jsc = spark.sparkContext._jsc
        spark_env = jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert jsc.getPersistentRDDs()
        for rdd_id in jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        return original_save(*args, **kwargs)

    matrix = make_topic_matrix(60)
    seeds = {i: matrix[i] for i in range(3)}
    vectors_df = make_vectors_df(spark, matrix)
    cells_df = vector_cells(vectors_df, "line_id").withColumnRenamed("idx", "term")
    with SparseSpace.for_passes(vectors_df, cells_df, "line_id") as space:
        centroids = space.load(
            cells_df.where("line_id < 3").withColumnRenamed("line_id", "cluster_id")
        )
        original_save = TermMatrix.save
        monkeypatch.setattr(TermMatrix, "save", save_after_executor_loss)
        losses = [step.loss for step in kmeans.fit(space, centroids, 2).steps]
    assert losses == pytest.approx(cosine_kmeans(matrix, seeds, 2).losses)


def test_centroid_is_dropped_when_members_sum_to_zero(spark):
    vectors_df = make_vectors_df(spark, [[1, 0, 0], [-1, 0, 0], [0, 1, 0]])
    seeds_df = make_centroids_df(spark, {"a": [0, 0, 1], "b": [0, 1, 0]})
    space, (centroids,) = vector_space(vectors_df, "line_id", 3, seeds_df)
    run = kmeans.fit(space, centroids, 2)
    assert [step.members for step in run.steps] == [{"a": 2, "b": 1}, {"b": 3}]


def test_ties_between_duplicate_centroids_resolve_to_lowest_id(
    spark, no_broadcast_spark
):
    weights_expr = (
        "transform(sequence(1, 40), i -> abs(hash(i, if(id < 60, id % 20, id))) / 1e9D)"
    )
    columns = "id AS line_id", "id % 20 AS label", f"{weights_expr} AS weights"
    vectors_df = no_broadcast_spark.range(60_000).selectExpr(*columns)
    assignments_df = grouped.kmeans_within_groups(
        vectors_df, "label", "line_id", 40, passes=1
    )
    assert assignments_df.where("cluster_id != label").count() == 0

    vectors_df = spark.range(60_000).selectExpr(*columns)
    space, (centroids,) = vector_space(
        vectors_df, "line_id", 40, seed_from_lowest_keys(vectors_df, "line_id", 60)
    )
    assert set(kmeans.fit(space, centroids, 1).steps[0].members) == set(range(20))


def test_document_sampling_is_uniform_regardless_of_vector_count(spark):
    docs = ["often"] * 90 + [f"once{i}" for i in range(9)]
    vectors_df = make_vectors_df(spark, np.ones((99, 1)), docs)
    samples = sample_documents(vectors_df, 2, range(1000))
    assert samples == sample_documents(vectors_df.repartition(7), 2, range(1000))
    doc_counts = Counter(doc for sample in samples for doc in sample)
    assert len(doc_counts) == 10 and all(
        150 < count < 250 for count in doc_counts.values()
    )


def test_fit_on_small_samples_approximates_full_fit(spark, monkeypatch):
    monkeypatch.setattr(sampled, "SCHEDULE", ((20, 2), (60, 1)))
    matrix = make_topic_matrix(2000)
    seeds = {f"c{i}": matrix[i] for i in range(4)}
    fitted_df = sampled.fit_on_samples(
        make_vectors_df(spark, matrix), "line_id", 24, make_centroids_df(spark, seeds)
    )
    sampled_cohesion, full_cohesion = (
        brute_force.cohesion(matrix, cosine_kmeans(matrix, centroids, passes).joined)
        for centroids, passes in [(dict(fitted_df.collect()), 1), (seeds, 5)]
    )
    assert sampled_cohesion >= 0.97 * full_cohesion


def test_topic_tree_has_one_leaf_per_topic(spark):
    centres = np.array([[4, 1, 0, 0], [4, 0, 1, 0], [0, 1, 0, 4], [0, 0, 1, 4]])
    noise = np.random.default_rng(4).uniform(0, 0.1, size=(200, 4))
    vectors_df = make_vectors_df(spark, centres[np.arange(200) % 4] + noise)
    assignments = (
        hierarchy.build_topic_tree(vectors_df, 4, depth=2).assign(vectors_df).collect()
    )
    topic_leaf_pairs = {(row.line_id % 4, row.node_id) for row in assignments}
    assert sorted(node_id for _, node_id in topic_leaf_pairs) == [4, 5, 6, 7]


@pytest.mark.parametrize("quality", [0.95, 1 - 1e-9])
def test_neighbour_search_reaches_quality_threshold(spark, monkeypatch, quality):
    monkeypatch.setattr(neighbours, "BLOCK_SIZES", (2, 128))
    monkeypatch.setattr(neighbours, "QUALITY", quality)
    monkeypatch.setattr(neighbours, "_PROBES", 256 if quality == 0.95 else 600)
    matrix = make_topic_matrix(600)
    matrix[:200] = matrix[0]
    docs = ["copied"] * 200 + [f"d{i}" for i in range(400)]
    result = neighbours.find_related_documents(
        make_vectors_df(spark, matrix, docs), 24
    ).toPandas()

    similarities = np.where(
        np.equal.outer(docs, docs), 0, l2_normalize(matrix) @ l2_normalize(matrix).T
    )
    assert (
        set(result.groupby("line_id").size()) == {5} and result.line_id.nunique() == 600
    )
    assert (
        result.similarity.sum() >= quality * np.sort(similarities, axis=1)[:, -5:].sum()
    )


def test_svd_of_wide_matrix_does_not_require_gram_matrix(spark):
    session = new_session(spark, {BROADCAST_CONFIG_KEY: "76800"})
    assert model_size_limit(session) == 60 * 20
    matrix = make_topic_matrix(80, topics=2, width=60)
    svd = axes.compute_truncated_svd(make_vectors_df(session, matrix), 60, k=2)
    assert svd.singular_values == pytest.approx(np.linalg.svd(matrix).S[:2])


def test_svd_component_count_is_capped_at_rank(spark):
    svd = axes.compute_truncated_svd(
        make_vectors_df(spark, [[1, 2, 3], [2, 4, 6], [0.1, 0.2, 0.3]]), 3
    )
    assert svd.loadings == pytest.approx(l2_normalize(np.array([[1.0, 2, 3]])).T)


def test_assign_points_finds_nearest_among_many_centres(spark):
    points_df = spark.range(100).selectExpr("id / 2 AS x", "0D AS y")
    centres = [Centre(i, float(i), 0.0) for i in range(50)]
    assignments_df = assign_points(points_df, centres).select("x", "cluster_id")
    assert_rows_equal(assignments_df, [(i / 2, i // 2) for i in range(100)])


def test_fit_centres_finds_all_distinct_points_in_skewed_data(spark):
    points_df = spark.range(3000).selectExpr(
        "id AS line_id", "if(id < 4, id, 0.1D) AS x", "0.3D AS y"
    )
    result = [
        (centre.x, centre.members, centre.cost) for centre in fit_centres(points_df)
    ]
    assert result == [(0, 1, 0), (0.1, 2996, 0), (1, 1, 0), (2, 1, 0), (3, 1, 0)]


def test_topic_mixtures_use_all_terms_regardless_of_partitioning(
    spark, no_broadcast_spark
):
    texts = [
        "goal team goal",
        "team goal",
        "bank loan",
        "loan bank bank",
        "unique " * 9,
        "",
    ]
    rows = [(doc_id, text.split()) for doc_id, text in enumerate(texts)]

    def compute_mixtures(session, num_partitions):
        docs_df = create_local_df(
            session, rows, "id int, tokens array<string>"
        ).repartition(num_partitions)
        result = (
            topics.topic_mixtures(docs_df, "id", topics=2, passes=2)
            .orderBy("id")
            .collect()
        )
        return np.array([row.shares for row in result])

    baseline = compute_mixtures(spark, 1)
    assert compute_mixtures(no_broadcast_spark, 5) == pytest.approx(baseline, abs=1e-12)
    assert [first_share == 0.5 for first_share, _ in baseline] == [False] * 5 + [True]


@pytest.mark.parametrize("tokens_per_block", [40, 10**6])
def test_blockwise_topic_fit_matches_dense_fit(
    no_broadcast_spark, monkeypatch, tokens_per_block
):
    monkeypatch.setattr(term_blocks, "TOKENS_PER_BLOCK", tokens_per_block)
    counts = np.random.default_rng(0).poisson(0.4, (9, 30)) + np.eye(9, 30, dtype=int)
    counts = counts[:, counts.any(axis=0)]
    vocabulary = np.array([f"t{i}" for i in range(counts.shape[1])])
    rows = [
        (doc_id, vocabulary.repeat(row).tolist()) for doc_id, row in enumerate(counts)
    ]
    docs_df = create_local_df(no_broadcast_spark, rows, "id int, tokens array<string>")
    with count_calls(Lookup, "attach") as attach_spy:
        result_df = topics.topic_mixtures(
            docs_df, "id", topics=3, seed=1, passes=2
        ).orderBy("id")
    assert attach_spy.call_count == 0

    hash_exprs = [f"xxhash64(1, {topic}, term)" for topic in range(3)]
    terms_df = create_local_df(
        no_broadcast_spark, zip(vocabulary.tolist()), "term string"
    )
    hashes = np.array(terms_df.selectExpr(*hash_exprs).collect())
    model = counts.sum(axis=0)[:, None] * (1 + hashes / 2.0**64) / 3
    for _ in range(3):
        term_probs = (model + 0.5) / (model + 0.5).sum(axis=0)
        mixtures = np.ones((9, 3))
        for _ in range(20):
            mixtures = mixtures * (counts / (mixtures @ term_probs.T) @ term_probs) + 1
        mixtures /= mixtures.sum(axis=1, keepdims=True)
        model = term_probs * ((counts / (mixtures @ term_probs.T)).T @ mixtures)
    assert np.array([row.shares for row in result_df.collect()]) == pytest.approx(
        mixtures, abs=1e-12
    )


def test_sparse_iteration_plan_has_no_sort(no_broadcast_spark):
    entries = [("a", "x", 1.0), ("a", "y", 0.5), ("b", "x", 3.0), ("c", "y", 2.0)]
    cells_df = create_local_df(
        no_broadcast_spark, entries, "doc string, term string, weight double"
    )
    seeds_df = create_local_df(
        no_broadcast_spark,
        [(0, "x", 1.0), (1, "y", 1.0)],
        "cluster_id int, term string, weight double",
    )
    with SparseSpace.for_passes(
        cells_df.select("doc").distinct(), cells_df, "doc"
    ) as space:
        with count_calls(TermMatrix, "save") as save_spy:
            run = kmeans.fit(space, space.load(seeds_df), passes=1)
        assert "Sort" not in get_executed_plan(save_spy.call_args.args[0])
    assert_rows_equal(
        space.cells(run.centroids), [(0, "x", 2.0), (0, "y", 0.25), (1, "y", 2.0)]
    )


def test_corpus_without_tokens_gets_uniform_topic_mixtures(spark):
    docs_df = create_local_df(
        spark, [(1, []), (2, None)], "id int, tokens array<string>"
    )
    result_df = topics.topic_mixtures(docs_df, "id", topics=2, passes=1)
    assert_rows_equal(result_df.drop("tokens"), [(1, [0.5, 0.5]), (2, [0.5, 0.5])])


@pytest.mark.parametrize("session", ["spark", "no_broadcast_spark"])
def test_svd_recovers_all_components_despite_outlier_weight(
    request, monkeypatch, session
):
    monkeypatch.setattr("termloom.clustering.blocks._FACTORS_PER_MERGE", 2)
    matrix = make_topic_matrix(300, topics=3, width=30)
    matrix[0, 0] = 1e9
    vectors_df = make_vectors_df(request.getfixturevalue(session), matrix)
    actual = axes.compute_truncated_svd(vectors_df, 30, k=3)
    expected = np.linalg.svd(matrix)
    assert actual.singular_values == pytest.approx(expected.S[:3])
    assert np.abs(expected.Vh[:3] @ actual.loadings) == pytest.approx(
        np.eye(3), abs=1e-4
    )
    assert (
        hierarchy.build_topic_tree(vectors_df, 30, depth=1, passes=1).members[1] == 300
    )


def test_large_sample_avoids_window_and_extends_small_sample(spark, monkeypatch):
    vectors_df = spark.range(5000).selectExpr("id AS line_id", "string(id) AS doc")
    (small_sample,) = sample_documents(vectors_df, 1000, [7])
    monkeypatch.delattr("termloom.clustering.seeding.top_per_group")
    (large_sample,) = sample_documents(vectors_df, 2000, [7])
    assert len(large_sample) == 2000 and set(list(large_sample)[:1000]) == set(
        small_sample
    )


@pytest.mark.parametrize("session", ["spark", "no_broadcast_spark"])
def test_kmeans_implementations_agree_on_tiny_weights_and_distances(request, session):
    spark = request.getfixturevalue(session)
    seeds = {"a": [1000, 0, 0, 0], "b": [0, 1e-200, 0, 0], "c": [0, 0, 1000, 0.0005]}
    matrix = [[1000, 0.0005, 0, 0], [0, 1e-200, 0, 0], [0, 0, 1000, 0], [0, 3, 0, 0]]
    vectors_df = make_vectors_df(spark, matrix, ["one"] * 4)
    space, (centroids,) = vector_space(
        vectors_df, "line_id", 4, make_centroids_df(spark, seeds)
    )
    run = kmeans.fit(space, centroids, 1)
    assert run.steps[0].loss == pytest.approx(3.001, abs=1e-12)
    expected = [(0, "a", 0.0005), (1, "b", 0.0), (2, "c", 0.0005), (3, "b", 3.0)]
    assert_rows_equal(
        run.assignments().select("line_id", "cluster_id", "distance"), expected, 1e-12
    )
    assignments_df = grouped.kmeans_within_groups(
        vectors_df, "doc", "line_id", 4, passes=1
    )
    assert_rows_equal(assignments_df.drop("doc"), [(0, 0), (1, 1), (2, 2), (3, 1)])


@pytest.mark.parametrize(
    "half_life, seen, batches", [(DEFAULT_HALF_LIFE, 2**20, 1), (5.0, 0, 2)]
)
def test_online_centroids_track_drift_within_one_half_life(
    spark, half_life, seen, batches
):
    # The later vectors are closer to "idle" than to the position of "moving" one half-life earlier.
    num_vectors = 2 * int(half_life)
    vectors_df = spark.range(num_vectors).selectExpr(
        "id", f"IF(id < {half_life}, array(5D, 4D), array(4D, 5D)) AS weights"
    )
    state_df = initial_state(
        make_centroids_df(spark, {"moving": [1, 0], "idle": [0, 1]})
    )
    state_df = state_df.withColumn("seen", F.lit(seen).cast("bigint"))
    for batch_id in range(batches):
        batch_df = vectors_df.where(f"id * {batches} DIV {num_vectors} = {batch_id}")
        state_df = update_state(state_df, batch_df, ["id"], 2, half_life)

    expected_mass = sum(0.5 ** (age / half_life) for age in range(num_vectors))
    assert_rows_equal(
        state_df.selectExpr("cluster_id", "weights[0]", "weights[1]", "mass"),
        [("moving", 13 / 3, 14 / 3, expected_mass), ("idle", 0.0, 1.0, 0.0)],
    )
