"""Dense NumPy reference implementations used to verify the Spark clustering jobs."""

from collections import namedtuple

import numpy as np

from termloom.queries import catalog_sql
from tests.helpers import run_sql

Outcome = namedtuple("Outcome", "joined centroids losses")


def l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def cosine_kmeans(matrix, centroids, num_iterations):
    """Run cosine k-means on the rows of a matrix, given a dictionary of initial centroids."""
    losses = []
    for _ in range(num_iterations):
        ids = sorted(centroids)
        centroid_matrix = np.array([centroids[cluster_id] for cluster_id in ids])
        labels = (
            (l2_normalize(matrix) @ l2_normalize(centroid_matrix).T)
            .round(12)
            .argmax(axis=1)
        )
        losses.append(np.linalg.norm(matrix - centroid_matrix[labels], axis=1).sum())
        means = {
            ids[label]: matrix[labels == label].mean(axis=0) for label in set(labels)
        }
        centroids = {
            cluster_id: mean for cluster_id, mean in means.items() if mean.any()
        }
    return Outcome([ids[label] for label in labels], centroids, losses)


def last_pass_assignments(matrix, centroids, num_iterations):
    """Return each row's assigned centroid ID and cosine similarity in the final iteration."""
    prev_centroids = (
        cosine_kmeans(matrix, centroids, num_iterations - 1).centroids
        if num_iterations > 1
        else centroids
    )
    assignments = cosine_kmeans(matrix, prev_centroids, 1).joined
    return [
        (cluster_id, l2_normalize(row) @ l2_normalize(prev_centroids[cluster_id]))
        for row, cluster_id in zip(matrix, assignments)
    ]


def cohesion(matrix, labels):
    """Return the mean cosine similarity between each row and its cluster mean."""
    clusters = [matrix[np.array(labels) == label] for label in set(labels)]
    return sum(
        (l2_normalize(cluster) @ l2_normalize(cluster.mean(axis=0))).sum()
        for cluster in clusters
    ) / len(matrix)


def load_dense_matrix(tables_dir, name="vector"):
    """Return the line IDs, docs and matrix for the valid lines in a table of dense vectors."""
    columns = run_sql(
        tables_dir,
        f"""WITH {catalog_sql.VOCABULARY}, {catalog_sql.dense_vector_ctes(name)}
        SELECT line_id, doc, numbers FROM {name}_parsed SEMI JOIN {name}_cells USING (line_id)
        ORDER BY line_id""",
    ).to_pydict()
    return columns["line_id"], columns["doc"], np.array(columns["numbers"])


def assign_point_clusters(points, centroids):
    """Run k-means from a dictionary of centroids and return the final cluster assignments."""
    for _ in range(20):
        squared_distances = (
            (points[:, None] - np.array(list(centroids.values()))) ** 2
        ).sum(axis=2)
        assignments = np.array(list(centroids))[squared_distances.argmin(axis=1)]
        means = {
            cluster: points[assignments == cluster].mean(axis=0)
            for cluster in np.unique(assignments)
        }
        if (
            sum(
                np.linalg.norm(means[cluster] - centroids[cluster]) for cluster in means
            )
            < 0.8
        ):
            break
        centroids = means
    return assignments


def min_kmeans_cost(points, k, num_restarts=60):
    """Return the lowest cost over multiple k-means++ restarts."""
    rng = np.random.default_rng(1)

    def squared_distances(centroids):
        return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)

    costs = []
    for _ in range(num_restarts):
        centroids = [rng.choice(points)]
        while len(centroids) < k:
            weights = squared_distances(centroids).min(axis=1)
            centroids.append(rng.choice(points, p=weights / weights.sum()))
        for _ in range(25):
            labels = squared_distances(centroids).argmin(axis=1)
            centroids = [
                points[labels == label].mean(axis=0) for label in np.unique(labels)
            ]
        costs.append(squared_distances(centroids).min(axis=1).sum())
    return min(costs)
