"""Hierarchical topic clustering with bisecting cosine k-means.

Nodes use binary heap numbering: the root is 1, and the children of ``n`` are ``2n`` and ``2n + 1``.
Picking the more similar of two centroids is equivalent to testing which side of a hyperplane a
vector is on, so the tree needs only one hyperplane per node. Vectors traverse the tree within each
task, so all nodes of a level share each scan and the vectors are never shuffled.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.clustering.blocks import (
    column_to_matrix,
    row_norms,
    sum_over_blocks,
    sum_rows_by_group,
    normalize_rows,
)
from termloom.clustering.kmeans import DEFAULT_ITERATIONS, validate_iterations
from termloom.clustering.seeding import DEFAULT_SEED
from termloom.operators.ranking import TOP_CLUSTER_TERMS
from termloom.workspace.tables import create_local_df

DEFAULT_DEPTH = 3
# The tree stores one vector per node; at this depth that is still fewer than one input batch holds.
MAX_DEPTH = 12
# Clusters with fewer vectors than this are not split.
MIN_SPLIT_SIZE = 4
# Vectors this close to a hyperplane go left, so rounding error can't separate parallel vectors.
_SPLIT_TOLERANCE = 1e-12


@dataclass(frozen=True)
class TopicTree:
    """Arrays indexed by node id: splitting hyperplane, vector count and sum of unit vectors."""

    planes: np.ndarray
    members: np.ndarray
    sums: np.ndarray

    def assign(self, vectors: DataFrame) -> DataFrame:
        """Add a ``node_id`` column with the leaf that each vector is assigned to."""
        planes = self.planes

        @F.arrow_udf("long")
        def find_leaf(weights: pa.Array) -> pa.Array:
            return pa.array(
                _assign_tree_nodes(
                    normalize_rows(column_to_matrix(weights, planes.shape[1])), planes
                )
            )

        return vectors.withColumn("node_id", find_leaf("weights"))

    def nodes(
        self, spark: SparkSession, terms: list[str], k: int = TOP_CLUSTER_TERMS
    ) -> DataFrame:
        """Return one row per node. ``cohesion`` is its vectors' mean cosine to their mean direction."""
        rows = []
        for node in np.flatnonzero(self.members).tolist():
            node_sum = self.sums[node]
            top_indices = [
                idx
                for idx in np.argsort(-node_sum, kind="stable")[:k]
                if node_sum[idx] > 0
            ]
            rows.append(
                (
                    node,
                    node // 2 or None,
                    node.bit_length() - 1,
                    not self.planes[node].any(),
                    int(self.members[node]),
                    float(np.linalg.norm(node_sum) / self.members[node]),
                    [terms[idx] for idx in top_indices],
                )
            )
        schema = (
            "node_id bigint, parent_id bigint, depth int, is_leaf boolean, members bigint, "
            "cohesion double, top_terms array<string>"
        )
        return create_local_df(spark, rows, schema)


def build_topic_tree(
    vectors: DataFrame,
    width: int,
    depth: int = DEFAULT_DEPTH,
    passes: int = DEFAULT_ITERATIONS,
    seed: int = DEFAULT_SEED,
) -> TopicTree:
    """Bisect non-zero vectors for up to ``depth`` levels, with ``passes`` iterations per level."""
    validate_iterations(passes)
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"the depth must be from 0 to {MAX_DEPTH}, not {depth}")
    n_nodes = 2 ** (depth + 1)
    rng = np.random.default_rng(seed)
    tree = _measure(vectors, np.zeros((n_nodes, width)))
    for level in range(depth):
        nodes = np.arange(2**level, 2 ** (level + 1))
        nodes = nodes[tree.members[nodes] >= MIN_SPLIT_SIZE]
        if not len(nodes):
            break
        # A random hyperplane through a node's mean direction has some of its vectors on each side.
        planes = tree.planes.copy()
        means = normalize_rows(tree.sums[nodes])
        samples = rng.normal(size=(len(nodes), width))
        planes[nodes] = normalize_rows(
            samples - means * (samples * means).sum(axis=1, keepdims=True)
        )
        tree = _measure(vectors, planes)
        for _ in range(passes - 1):
            nodes = nodes[row_norms(tree.planes[nodes]) > 0]
            planes = tree.planes.copy()
            planes[nodes] = normalize_rows(tree.sums[2 * nodes + 1]) - normalize_rows(
                tree.sums[2 * nodes]
            )
            tree = _measure(vectors, planes)
    return tree


def _assign_tree_nodes(unit_vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    is_split = planes.any(axis=1)
    nodes = np.ones(len(unit_vectors), np.int64)
    while (at_internal_node := is_split[nodes]).any():
        goes_right = (
            np.einsum("ij,ij->i", unit_vectors, planes[nodes]) > _SPLIT_TOLERANCE
        )
        nodes = np.where(at_internal_node, 2 * nodes + goes_right, nodes)
    return nodes


def _measure(vectors: DataFrame, planes: np.ndarray) -> TopicTree:
    """Compute per-node counts and sums in one scan, and prune splits that leave a child empty."""
    n_nodes, width = planes.shape

    def aggregate_block(block: np.ndarray) -> np.ndarray:
        unit_vectors = normalize_rows(block)
        rows = np.column_stack([np.ones(len(block)), unit_vectors])
        return sum_rows_by_group(
            _assign_tree_nodes(unit_vectors, planes), rows, n_nodes
        )

    totals = sum_over_blocks(vectors, width, (n_nodes, width + 1), aggregate_block)
    pruned_planes = planes.copy()
    for node in range(n_nodes // 2 - 1, 0, -1):
        child_totals = totals[2 * node : 2 * node + 2]
        totals[node] += child_totals.sum(axis=0)
        if not child_totals[:, 0].all():
            pruned_planes[node] = child_totals[:] = 0
    return TopicTree(pruned_planes, totals[:, 0], totals[:, 1:])
