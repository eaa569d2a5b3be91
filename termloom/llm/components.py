"""Distributed connected components over an edge DataFrame."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.plans.lookup import Lookup
from termloom.workspace.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node in the edges ``(a, b)``.

    A component's root is its smallest node, and a node's parent is its smallest neighbour below
    itself. Each iteration redirects parent edges to the grandparent and moves all other edges to
    the parents of their endpoints (based on Liu and Tarjan, 2019), until every component is a star.
    Path lengths halve in each iteration. Adjacency lists are never collected, and each iteration is
    materialized, so losing an executor only recomputes its share of that iteration.
    """
    edges = materialize(_distinct_edges(input_edges, F.col("a"), F.col("b")), "edges")
    while True:
        parents = Lookup.save(
            edges.groupBy("node").agg(F.min("root").alias("parent")), "node"
        )
        root_parents_df = parents.table.toDF("root", "next_root")
        joined_df = Lookup(root_parents_df, parents.is_small, "root").attach(
            parents.attach(edges, "parent", spread_by=["root"]),
            "next_root",
            spread_by=["node"],
            how="left",
        )
        is_parent_edge = F.col("root") == F.col("parent")
        if joined_df.filter(~is_parent_edge | F.isnotnull("next_root")).isEmpty():
            return edges
        new_source = F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent"))
        edges = materialize(
            _distinct_edges(joined_df, new_source, F.coalesce("next_root", "root")),
            "edges",
        )


def _distinct_edges(df: DataFrame, a: Column, b: Column) -> DataFrame:
    endpoints = F.greatest(a, b).alias("node"), F.least(a, b).alias("root")
    return df.filter(a != b).select(*endpoints).distinct()
