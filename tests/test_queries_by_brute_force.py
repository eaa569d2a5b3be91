"""Tests for randomized, approximate, ML and optimized queries against brute-force references."""

import math
from collections import Counter

import numpy as np
import pytest

from termloom.queries import (
    catalog_sql,
    corpus_sql,
    documents_sql,
    frequency_sql,
    learning_sql,
)
from tests import brute_force
from tests.brute_force import cosine_kmeans, load_dense_matrix, l2_normalize
from tests.helpers import assert_rows_equal, parametrize_queries, run_sql


def frame(tables, statement):
    return run_sql(tables, statement).to_pandas()


def load_saved_centroids(tables):
    _, ids, matrix = load_dense_matrix(tables, "centroid")
    return dict(zip(ids, matrix))


def cluster_purity(clusters, labels):
    pair_counts = Counter(zip(clusters, labels))
    majority_counts = [
        max(n for (other, _), n in pair_counts.items() if other == cluster)
        for cluster in set(clusters)
    ]
    return sum(majority_counts) / len(labels)


@parametrize_queries("corpus_clusters", "sample", "odd")
def test_corpus_clusters_match_reference_kmeans_from_same_seed_files(result, tables):
    weights_cte = catalog_sql.relative_weights("clean_tokens", "file_path", "texts")
    cells = frame(
        tables,
        f"""WITH {catalog_sql.CLEAN_TOKENS}, {weights_cte}
        FROM texts LEFT JOIN weights USING (file_path)""",
    )
    vectors = cells.pivot(index="file_path", columns="term", values="weight").fillna(0)
    norms = dict(zip(vectors.index, np.linalg.norm(vectors, axis=1)))
    seed_paths = result.filter(result["is_start"])["file_path"].to_pylist()
    assert len(seed_paths) == 5

    nonzero_vectors = vectors[vectors.any(axis=1)]
    run = cosine_kmeans(
        nonzero_vectors.values,
        {path: nonzero_vectors.loc[path].values for path in seed_paths},
        5,
    )
    assignments = dict(zip(nonzero_vectors.index, run.joined))
    assert_rows_equal(
        result,
        [(p, norm, p in seed_paths, assignments.get(p)) for p, norm in norms.items()],
    )


@parametrize_queries("kmeans_documents", "sample", "odd")
def test_document_clusters_match_reference_kmeans_from_same_seed_vectors(
    result, tables
):
    ids, docs, matrix = load_dense_matrix(tables)
    seed_ids = result.filter(result["is_start"])["line_id"].to_pylist()
    initial_centroids = {
        docs[ids.index(line_id)]: matrix[ids.index(line_id)] for line_id in seed_ids
    }
    assert len(seed_ids) == len(initial_centroids) == 5
    assignments = cosine_kmeans(matrix, initial_centroids, 5).joined
    assert_rows_equal(
        result, zip(ids, docs, [line_id in seed_ids for line_id in ids], assignments)
    )


@parametrize_queries("kmeans_documents_best_start", "sample", "odd")
def test_best_initialization_has_lowest_loss(result, tables):
    ids, docs, matrix = load_dense_matrix(tables)
    runs = result.sort_by("run_no").to_pylist()
    assert [run["run_no"] for run in runs] == [1, 2, 3, 4]
    assert len({tuple(run["start_line_ids"]) for run in runs}) > 1
    for run in runs:
        initial_centroids = {
            docs[ids.index(line_id)]: matrix[ids.index(line_id)]
            for line_id in run["start_line_ids"]
        }
        assert len(initial_centroids) == 5
        assert run["loss"] == pytest.approx(
            cosine_kmeans(matrix, initial_centroids, 5).losses[-1]
        )
        assert run["is_best"] == (run is min(runs, key=lambda other: other["loss"]))


@parametrize_queries("sample_start_vectors", "sample", "odd")
def test_sample_contains_five_vectors_from_distinct_docs(result, tables):
    ids, docs, matrix = load_dense_matrix(tables)
    indices = sorted(
        map(ids.index, result["line_id"].to_pylist()), key=docs.__getitem__
    )
    assert len({docs[i] for i in indices}) == 5
    assert_rows_equal(
        result,
        [(n, docs[i], ids[i], list(matrix[i])) for n, i in enumerate(indices, 1)],
    )


@parametrize_queries("kmeans_labelled", "sample", "odd", "odd-no-broadcast")
def test_labelled_centroids_match_reference_kmeans_from_same_seed_vectors(
    result, tables
):
    cells = frame(
        tables,
        f"""SELECT line_id, unnest(terms) AS term, unnest(weights) AS weight
        FROM ({documents_sql.PARSED_LABELLED_VECTORS})""",
    )
    vectors = cells.pivot(index="line_id", columns="term", values="weight").fillna(0)
    seed_ids = dict(
        zip(result["cluster_id"].to_pylist(), result["start_line_id"].to_pylist())
    )
    assert len(seed_ids) == 3
    initial_centroids = {
        doc: vectors.loc[line_id].values for doc, line_id in seed_ids.items()
    }
    run = cosine_kmeans(vectors.values, initial_centroids, 1)
    assert_rows_equal(
        result,
        [
            (cluster_no, doc, seed_ids[doc], run.joined.count(doc), term, weight)
            for cluster_no, doc in enumerate(sorted(seed_ids), 1)
            for term, weight in zip(vectors.columns, run.centroids[doc])
        ],
    )


@parametrize_queries("approx_kmeans_documents", "larger", "odd")
def test_sampled_kmeans_cohesion_is_close_to_full_kmeans(result, tables):
    ids, docs, matrix = load_dense_matrix(tables)
    actual = result.sort_by("line_id").to_pydict()
    assert (actual["line_id"], actual["doc"]) == (ids, docs)
    assert set(actual["cluster_id"]) <= set(load_saved_centroids(tables))
    full_assignments = cosine_kmeans(matrix, load_saved_centroids(tables), 5).joined
    actual_cohesion = brute_force.cohesion(matrix, actual["cluster_id"])
    assert actual_cohesion >= 0.97 * brute_force.cohesion(matrix, full_assignments)


@parametrize_queries("stream_online_kmeans", "larger", "odd", "odd-no-broadcast")
def test_online_kmeans_centroids_match_sequential_updates(result, tables):
    centroid_snapshot = load_saved_centroids(tables)
    centroids, decayed_counts = dict(centroid_snapshot), dict.fromkeys(
        centroid_snapshot, 0.0
    )
    for n_seen, vector in enumerate(load_dense_matrix(tables)[2], 1):
        (nearest,) = cosine_kmeans(vector[None], centroid_snapshot, 1).joined
        decayed_counts = {
            cluster_id: count * 0.5 ** (1 / 10_000)
            for cluster_id, count in decayed_counts.items()
        }
        decayed_counts[nearest] += 1
        centroids[nearest] = (
            centroids[nearest] + (vector - centroids[nearest]) / decayed_counts[nearest]
        )
        if n_seen >= 256 and n_seen.bit_count() == 1:
            centroid_snapshot = dict(centroids)
    assert_rows_equal(
        result.drop_columns("term"),
        [
            (cluster_id, idx, weight, decayed_counts[cluster_id])
            for cluster_id, centroid in centroids.items()
            for idx, weight in enumerate(centroid)
            if weight != 0
        ],
    )


@parametrize_queries("approx_related_documents", "larger", "odd", "odd-no-broadcast")
def test_related_documents_approximate_exact_nearest_neighbours(result, tables):
    ids, docs, matrix = load_dense_matrix(tables)
    similarities = np.where(
        np.equal.outer(docs, docs), 0, l2_normalize(matrix) @ l2_normalize(matrix).T
    )
    actual = result.to_pandas().sort_values(["line_id", "related_rank"])
    exact = similarities[
        tuple(np.searchsorted(ids, [actual.line_id, actual.related_line_id]))
    ]
    assert actual.similarity.values == pytest.approx(exact)
    assert exact.min() > 0
    assert exact.sum() >= 0.9 * np.sort(similarities.clip(0), axis=1)[:, -5:].sum()
    for _, related in actual.groupby("line_id"):
        sort_keys = list(zip(-related.similarity.round(12), related.related_line_id))
        assert sort_keys == sorted(set(sort_keys))
        assert list(related.related_rank) == [1, 2, 3, 4, 5][: len(related)]


@parametrize_queries("latent_semantic_axes", "sample", "odd")
def test_latent_axes_are_leading_singular_vectors(result, tables):
    matrix = load_dense_matrix(tables)[2]
    actual = result.to_pandas()
    axes = actual.pivot(index="idx", columns="axis_no", values="loading").values
    singular_values = actual.groupby("axis_no").singular_value.first().values
    assert singular_values == pytest.approx(np.linalg.svd(matrix).S[:10])
    assert axes.T @ axes == pytest.approx(np.eye(len(singular_values)), abs=1e-9)
    assert matrix.T @ matrix @ axes == pytest.approx(
        axes * singular_values**2, abs=1e-9
    )


@parametrize_queries("cluster_hierarchy", "larger", "odd")
def test_hierarchy_splits_partition_members_and_increase_cohesion(result, tables):
    nodes = {node["node_id"]: node for node in result.to_pylist()}
    assert nodes[1]["members"] == len(load_dense_matrix(tables)[0])
    assert max(node["depth"] for node in nodes.values()) >= 2
    for node_id, node in nodes.items():
        children = [child for child in nodes.values() if child["parent_id"] == node_id]
        assert len(children) == (0 if node["is_leaf"] else 2)
        assert 1 <= len(node["top_terms"]) <= 10
        if children:
            sizes = [child["members"] for child in children]
            assert sum(sizes) == node["members"]
            assert (
                np.average([c["cohesion"] for c in children], weights=sizes)
                > node["cohesion"]
            )


@parametrize_queries("learn_point_centres", "sample", "odd")
def test_learned_centres_are_converged_and_near_optimal(result, tables):
    points = frame(tables, f"WITH {catalog_sql.POINTS} SELECT x, y FROM points").values
    centres = sorted(zip(result["x"].to_pylist(), result["y"].to_pylist()))
    assert len(centres) == 8
    squared_distances = ((points[:, None] - np.array(centres)) ** 2).sum(axis=2)
    assignments = squared_distances.argmin(axis=1)
    costs = squared_distances.min(axis=1)
    assert_rows_equal(
        result,
        [
            (i, *centre, int(sum(assignments == i)), costs[assignments == i].sum())
            for i, centre in enumerate(centres)
        ],
    )
    cost_at_means = sum(
        points[assignments == i].var(axis=0).sum() * sum(assignments == i)
        for i in range(8)
    )
    assert cost_at_means >= 0.99 * costs.sum()
    assert costs.sum() <= 1.1 * brute_force.min_kmeans_cost(points, 8)


@parametrize_queries("point_silhouette", "sample", "odd")
def test_silhouette_scores_match_pairwise_computation(result, tables):
    points = frame(tables, f"WITH {catalog_sql.POINTS} SELECT x, y FROM points").values
    centres = frame(
        tables, f"WITH {catalog_sql.CENTRES} FROM centres ORDER BY cluster_id"
    )
    assignments = brute_force.assign_point_clusters(
        points, dict(enumerate(centres[["x", "y"]].values))
    )
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)

    def compute_silhouette(i):
        same_cluster_mask = (assignments == assignments[i]) & (
            np.arange(len(points)) != i
        )
        if not same_cluster_mask.any():
            return 0.0
        a = squared_distances[i, same_cluster_mask].mean()
        b = min(
            squared_distances[i, assignments == other].mean()
            for other in set(assignments) - {assignments[i]}
        )
        return (b - a) / max(a, b)

    members = {
        cluster: np.flatnonzero(assignments == cluster)
        for cluster in set(assignments.tolist())
    }
    assert_rows_equal(
        result,
        [
            (c, len(m), np.mean([*map(compute_silhouette, m)]))
            for c, m in members.items()
        ],
    )


@parametrize_queries("misfiled_documents", "sample", "odd")
def test_misfiled_documents_match_leave_one_out_reference(result, tables):
    cells = frame(
        tables, f"WITH {catalog_sql.CLASS_CELLS} FROM weights NATURAL JOIN files"
    )
    vectors = cells.pivot(
        index=["file_path", "label"], columns="term", values="weight"
    ).fillna(0)
    expected = []
    for (path, label), vector in vectors[vectors.any(axis=1)].iterrows():
        class_sums = vectors.drop(path).groupby("label").sum()
        similarities = dict(
            zip(
                class_sums.index,
                l2_normalize(class_sums.values) @ l2_normalize(vector.values),
            )
        )
        own_similarity = similarities.pop(label, 0.0)
        best_label = max(similarities, key=similarities.get)
        if similarities[best_label] > own_similarity:
            expected.append(
                (path, label, own_similarity, best_label, similarities[best_label])
            )
    assert_rows_equal(result, expected)


@parametrize_queries("classify_tfidf", "larger")
def test_tuned_classifier_accuracy_is_comparable_to_naive_bayes(result, tables):
    baseline = (
        frame(tables, learning_sql.CLASSIFY_NAIVE_BAYES)
        .set_index("change_id")
        .sort_index()
    )
    actual = result.to_pandas().set_index("change_id").sort_index()
    accuracy = (actual.predicted_label == actual.folder_label).mean()
    assert accuracy >= (baseline.predicted_label == actual.folder_label).mean() - 0.05
    assert actual.confidence.mean() == pytest.approx(accuracy, abs=0.15)


@parametrize_queries("classify_tfidf", "odd")
def test_every_incoming_document_gets_known_label_and_valid_probability(result, tables):
    arrivals = frame(tables, f"WITH {catalog_sql.ARRIVALS} FROM arrivals")
    actual = result.to_pandas()
    assert sorted(actual.change_id) == sorted(arrivals.change_id)
    assert set(actual.predicted_label) <= set(
        frame(tables, corpus_sql.DOCUMENT_KEYS).label
    )
    assert actual.confidence.between(0, 1).all()


@parametrize_queries("topic_mixtures", "larger", "odd")
def test_topic_shares_cover_every_file_and_sum_to_one(result, tables):
    share_sums = result.to_pandas().groupby("file_path").share.sum()
    assert sorted(share_sums.index) == sorted(
        frame(tables, corpus_sql.CLEAN_CORPUS_UNSTEMMED).file_path
    )
    assert share_sums.values == pytest.approx(1)


@parametrize_queries("topic_mixtures", "larger")
def test_unsupervised_topics_recover_class_labels(result):
    dominant_topics = (
        result.to_pandas().sort_values("share").groupby("file_path").last()
    )
    baseline_purity = dominant_topics.label.value_counts(normalize=True).max()
    assert (
        cluster_purity(list(dominant_topics.topic_no), list(dominant_topics.label))
        > baseline_purity + 0.25
    )


@parametrize_queries("approx_vocabulary_size", "larger", "odd")
def test_vocabulary_estimates_are_within_five_percent(result, tables):
    exact = frame(tables, corpus_sql.CORPUS_PROFILE).sort_values("label")
    actual = result.to_pandas().sort_values("label")
    assert list(zip(actual.label, actual.n_tokens)) == list(
        zip(exact.label, exact.n_tokens)
    )
    assert list(actual.est_terms) == pytest.approx(list(exact.n_terms), rel=0.05)


@parametrize_queries("approx_idf", "larger", "odd")
def test_estimated_document_frequencies_are_within_five_percent(result, tables):
    archive = frame(tables, f"WITH {catalog_sql.ARCHIVE} FROM archive")
    exact = archive.groupby("term").n.agg(["sum", "size"])
    actual = result.to_pandas().set_index("term").sort_index()
    assert dict(actual.total) == dict(exact["sum"])
    assert actual.est_df.values == pytest.approx(exact["size"].values, rel=0.05)
    assert actual.est_docs.values == pytest.approx(archive.doc.nunique(), rel=0.05)
    idf = np.log10(actual.est_docs / actual.est_df).clip(0)
    assert actual.est_idf.values == pytest.approx(idf.values)


@parametrize_queries("approx_frequent_terms", "larger", "odd")
def test_approx_frequent_terms_includes_all_frequent_and_no_rare_terms(result, tables):
    totals = frame(tables, frequency_sql.COUNT_TERMS).groupby("term").n.sum()
    actual = result.to_pandas().set_index("term")
    assert set(actual.n_tokens) == {totals.sum()}
    assert set(totals[totals >= 0.001 * totals.sum()].index) <= set(actual.index)
    assert totals[actual.index].min() >= 0.0005 * totals.sum()
    assert (
        actual.est_total - totals[actual.index]
    ).abs().max() <= 0.0005 * totals.sum()


@parametrize_queries("approx_weight_quantiles", "larger", "odd")
def test_weight_percentiles_are_within_rank_error_bound(result, tables):
    weights = frame(
        tables,
        f"""WITH {catalog_sql.FILES}, {catalog_sql.RAW_TOKENS},
        {catalog_sql.relative_weights('raw_tokens', 'file_path')}
        SELECT label, weight FROM weights JOIN files USING (file_path)""",
    )
    assert result.num_rows == 6 * weights.label.nunique()
    for label, pct, weight, n_weights in result.to_pandas().itertuples(index=False):
        class_weights = np.sort(weights.weight[weights.label == label])
        ranks = 1 + np.flatnonzero(
            np.isclose(class_weights, weight, rtol=1e-12, atol=0)
        )
        assert n_weights == len(class_weights)
        assert np.abs(ranks - pct / 100 * len(class_weights)).min() <= math.ceil(
            0.002 * len(class_weights)
        )
