"""Find all word pairs at edit distance 1 by breadth-first traversal of a table of trie edges.

Each word searches for same-length words (substitutions) and words one letter shorter (deletions).
Insertions are covered by symmetry with deletions. A single edit leaves either the first or the
second half of the target word intact (Mihov and Schulz, 2004), so there is a forward trie for each
length and first half, and a reversed trie for each length and second half. Traversal therefore
skips the dense top levels, where nearly every letter follows every other.

Nodes are keyed by their path. The tries are path-compressed: where a trie has no branch, one edge
spans several letters, so long words need few levels.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termloom.plans.lookup import Lookup
from termloom.plans.skew import count_rows_per_key, salted_join
from termloom.workspace.scratch import materialize


def find_one_edit_pairs(words: DataFrame) -> DataFrame:
    """Return each ``(word, near)`` pair once, from a materialized table of distinct non-null words.

    Each level is materialized, so losing an executor only costs its part of one level. Nodes
    reached by many states are salted, and a node's fan-out is roughly bounded by the alphabet size.
    """
    edges = materialize(_build_trie_edges(words), "edges")
    states = words.select(
        "word", F.explode(F.array(F.lit(0), F.lit(1))).alias("surplus")
    )
    states = _initial_frontier(
        states.filter(F.length("word") >= F.col("surplus")), F.col("surplus")
    )
    states = states.withColumn("edits", F.lit(0))
    pairs_by_level = []
    for level in count():
        outgoing = edges.filter(F.col("level") == level).drop("level")
        transitions = salted_join(
            states,
            outgoing,
            count_rows_per_key(states, "node"),
            "node",
            ["word"],
            "inner",
        )
        frontier = materialize(_advance(transitions), "frontier")
        pairs_by_level.append(
            frontier.filter(F.isnotnull("near")).select("word", "near")
        )
        states = frontier.filter(F.isnull("near")).drop("near")
        if states.isEmpty():
            return reduce(DataFrame.union, pairs_by_level)


def _initial_frontier(words: DataFrame, length_diff: Column) -> DataFrame:
    """Add the starting ``node`` and ``position`` for each word's forward and backward traversals.

    The target words are ``length_diff`` letters shorter than the source word.
    """
    target_length = F.length("word") - length_diff
    half_length = F.shiftright(target_length, 1)
    position = F.when(F.col("backwards"), target_length - half_length).otherwise(
        half_length
    )
    direction = F.when(F.col("backwards"), "<").otherwise(">")
    node = F.concat(
        target_length.cast("string"), direction, F.left(_spelling(), position)
    )
    with_direction = words.withColumn(
        "backwards", F.explode(F.array(F.lit(False), F.lit(True)))
    )
    return with_direction.withColumns({"position": position, "node": node})


def _build_trie_edges(words: DataFrame) -> DataFrame:
    """Return ``(level, node, label, near)``; ``near`` is the word the edge completes, if any."""
    suffix = F.substr(_spelling(), F.col("position") + 1).alias("rest")
    paths = _initial_frontier(words, F.lit(0)).select("word", "node", suffix)
    branches = Lookup.save(_branch_depths(paths), "node")
    splits = F.array_union(F.array(F.lit(0)), F.coalesce("depths", F.array()))
    paths = branches.attach(paths, "depths", spread_by=["word"], how="left").withColumn(
        "cuts", splits
    )

    end = F.get("cuts", F.col("level") + 1)
    label = F.substr(
        F.left("rest", F.coalesce(end, F.length("rest"))), F.col("start") + 1
    )
    return (
        paths.select("*", F.posexplode("cuts").alias("level", "start"))
        .select(
            "level",
            F.concat("node", F.left("rest", "start")).alias("node"),
            label.alias("label"),
            F.when(end.isNull(), F.col("word")).alias("near"),
        )
        .distinct()
    )


def _branch_depths(paths: DataFrame) -> DataFrame:
    """Return each trie's branch ``depths``: the common prefix lengths of adjacent sorted suffixes.

    Range partitioning spreads a large trie across tasks. A branch that is only visible across a
    partition boundary is missed, which just leaves two edges with the same first letter.
    """
    partitioned = paths.repartitionByRange("node", "rest").withColumn(
        "range", F.spark_partition_id()
    )
    prev_suffix = F.lag("rest").over(
        Window.partitionBy("range", "node").orderBy("rest")
    )
    char_matches = F.zip_with(
        F.split("rest", ""), F.split("before", ""), lambda x, y: x == y
    )
    depth = (F.array_position(char_matches, False) - 1).cast("int")
    adjacent = partitioned.withColumn("before", prev_suffix).filter(
        F.isnotnull("before")
    )
    return adjacent.groupBy("node").agg(
        F.sort_array(F.collect_set(depth)).alias("depths")
    )


def _advance(transitions: DataFrame) -> DataFrame:
    """Compute the next frontier from states joined to their nodes' outgoing edges.

    To avoid duplicate pairs, only the greater of two same-length words finds the other, and the
    backward traversal skips matches with the same first half, which the forward traversal finds.
    """
    label_length = F.length("label")
    position = F.col("position")
    label = F.col("label")
    lookahead = F.substr(_spelling(), position + 1, label_length + F.col("surplus"))
    is_exact = lookahead.startswith(label)
    can_edit = (F.col("edits") == 0) & ((F.col("surplus") == 1) | (label < lookahead))
    matched = transitions.filter(
        is_exact | (can_edit & (F.levenshtein(lookahead, label, 1) == 1))
    )
    next_states = matched.withColumns(
        {
            "node": F.when(F.isnull("near"), F.concat("node", label)),
            "position": position
            + F.when(is_exact, label_length).otherwise(F.length(lookahead)),
            "edits": F.when(is_exact, F.col("edits")).otherwise(1),
        }
    )
    # If a longer word reaches a leaf with no edits, the edit is the deletion of its last letter.
    is_one_edit = (F.col("edits") == 1) | (F.col("surplus") == 1)
    first_half = F.left("near", F.shiftright(F.length("near"), 1))
    is_unique = ~F.col("backwards") | ~F.col("word").startswith(first_half)
    return next_states.filter(F.isnull("near") | (is_one_edit & is_unique)).drop(
        "label"
    )


def _spelling() -> Column:
    return F.when(F.col("backwards"), F.reverse("word")).otherwise(F.col("word"))
