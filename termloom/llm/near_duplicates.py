"""Cluster exact and near duplicates using Order MinHash and banded alignment.

A cluster is a connected component of the match relation defined by ``OrderMinHash``. Exact
duplicates are merged first, so each distinct text is one *node*. Candidate buckets have no size
cap, but their pairs are never fully enumerated:

1. Each bucket member is compared with one *pivot*. This resolves two-member buckets, and groups of
   near duplicates of any size, in linear time.
2. Buckets that still span several clusters, e.g. because of a shared passage, are merged into
   *bucket groups* (the ``crowd`` column) so that two texts are compared once, however many buckets
   they share. An exact filter on rare words then selects the few cross-cluster pairs left to align.
   A group of a few blocks is filtered within tasks, one block pair at a time. Larger groups use the
   joins in ``prefix_filter``, whose cost per word is higher but doesn't grow with the group size.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termloom.functions.text import words
from termloom.llm.bloom import BloomFilter
from termloom.llm.columns import (
    fingerprint,
    unnest_columns,
    to_valid_utf8,
    nest_columns,
)
from termloom.llm.components import connected_components
from termloom.llm.order_minhash import OrderMinHash, sketch_texts
from termloom.llm.prefix_filter import find_candidate_pairs
from termloom.llm.tiles import link_partners, link_rivals, link_tiles
from termloom.plans.lookup import Lookup
from termloom.plans.ordering import top_per_group
from termloom.plans.skew import count_rows_per_key, salted_join
from termloom.session import ARROW_BATCH_SETTINGS, defaulting
from termloom.workspace.scratch import (
    materialize,
    passing_scratch,
    new_scratch_path,
    scratch_tables_within,
)

# A task holds one or two blocks of about this many words. Each text counts as at least 64 words.
BLOCK_WORDS, _LEAST_WORDS = 2**18, 64
# Each word is shuffled once per block in its group. Prefix filtering breaks even around this count.
MOST_BLOCKS = 28
# Approximate row size of the largest intermediate tables, which have one row per word or sketch.
_ROW_BYTES = 24
# Lower the 10 MB broadcast threshold: these narrow rows grow more than tenfold in a hash table.
_SETTINGS = {**ARROW_BATCH_SETTINGS, "spark.sql.autoBroadcastJoinThreshold": "2MB"}


def cluster_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Add ``class_id`` and ``class_size``: the minimum ``doc_id`` and row count of each cluster.

    Null, empty and blank texts form one cluster. Identical rows count as duplicates. Rows with the
    same id but different texts are clustered by text, and ``class_id`` is null if all of a
    cluster's ids are null.
    """
    clustered_df = _with_duplicate_clusters(docs, method).withColumns(
        {
            "class_id": F.coalesce("class_id", "doc_id"),
            "class_size": F.nvl("class_size", F.lit(1)),
        }
    )
    return unnest_columns(clustered_df, "class_id", "class_size")


def deduplicate_documents(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep exactly one row per cluster: the one with the lowest id, breaking ties by row content."""
    df = _with_duplicate_clusters(docs, method)
    candidates = df.filter(
        F.col("is_first_text") & F.col("doc_id").eqNullSafe(F.col("class_id"))
    )
    canonical_df = top_per_group(
        candidates, ["fingerprint"], [F.xxhash64(F.to_json("row"))], 1, "place"
    )
    return unnest_columns(
        df.filter(F.isnull("class_size"))
        .select("row")
        .union(canonical_df.select("row"))
    )


def _with_duplicate_clusters(docs: DataFrame, method: OrderMinHash) -> DataFrame:
    """Nest the documents and add the ``_summarise_duplicate_clusters`` columns, null if unique."""
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("bigint"), to_valid_utf8().alias("text"))
    texts = texts.withColumn("fingerprint", fingerprint(F.col("text")))
    clusters_path = new_scratch_path(spark, "classes")
    with passing_scratch(spark), defaulting(spark, _SETTINGS):
        nodes = _sketch_distinct_texts(texts, method)
        n_nodes, n_words = nodes.agg(F.count("*"), F.zeroifnull(F.sum("size"))).first()
        with scratch_tables_within(
            spark, _ROW_BYTES * max(n_words, n_nodes * method.sketches)
        ):
            clusters = _summarise_duplicate_clusters(
                nodes, _find_duplicate_components(nodes, texts, method)
            )
            clusters = Lookup.save(clusters, "fingerprint", folder=clusters_path)
    nested_df = nest_columns(
        docs,
        doc_id=F.col("doc_id").cast("bigint"),
        fingerprint=fingerprint(to_valid_utf8()),
    )
    columns = "class_id", "class_size", "is_first_text"
    return clusters.attach(nested_df, *columns, spread_by=["doc_id"], how="left")


def _sketch_distinct_texts(texts: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return one row per distinct text, sketching before deduplication to avoid shuffling texts."""
    sketches = texts.select("doc_id", "fingerprint", _word_hashes()).mapInArrow(
        partial(sketch_texts, method=method),
        "doc_id bigint, fingerprint binary, size int, buckets array<bigint>",
    )
    distinct_df = sketches.groupBy("fingerprint", "size", "buckets").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    return materialize(
        distinct_df.withColumn("node", F.monotonically_increasing_id()), "nodes"
    )


def _find_duplicate_components(
    nodes: DataFrame, texts: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return ``(node, root)`` for nodes that match a lower-id node, directly or transitively."""
    members = _bucket_members(nodes)
    candidates = members.select(
        F.explode(F.array("node", "pivot.node")).alias("node")
    ).distinct()
    candidate_keys = nodes.join(candidates, "node").select("fingerprint", "node")
    candidate_texts = Lookup.save(candidate_keys, "fingerprint").attach(
        texts, "node", spread_by=["doc_id"]
    )
    words_df = materialize(
        candidate_texts.select("node", _word_hashes()).dropDuplicates(["node"]), "words"
    )

    singletons = words_df.withColumn("label", F.col("node"))
    roots = connected_components(
        _verify(_pivot_candidate_pairs(members, method), singletons, method)
    )
    groups = materialize(_unresolved_bucket_members(members, roots), "crowds")
    if groups.isEmpty():
        return roots

    weight = F.least(F.greatest("size", F.lit(_LEAST_WORDS)), F.lit(BLOCK_WORDS))
    block_counts = groups.groupBy("crowd").agg(
        F.ceil(F.sum(weight) / BLOCK_WORDS).alias("blocks")
    )
    block_lookup = Lookup.save(block_counts, "crowd")
    is_large = F.col("blocks") > MOST_BLOCKS
    group_members = block_lookup.attach(groups, "blocks", spread_by=["node"])
    edges = _verify_blocks(
        group_members.filter(~is_large).join(words_df, "node"), method
    )
    if not block_lookup.table.filter(is_large).isEmpty():
        large_groups = (
            group_members.filter(is_large).select("node", "label", "size").distinct()
        )
        large_groups = materialize(large_groups.join(words_df, "node"), "large-crowds")
        edges = edges.union(
            _verify(find_candidate_pairs(large_groups, method), large_groups, method)
        )
    return connected_components(edges.union(roots))


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return ``(bucket, node, size, pivot)`` for every bucket member except the pivot.

    The pivot is the member whose shared buckets have the largest total size (``company``). It tends
    to be the text that the others derive from, and to be the pivot in all of its buckets, which
    keeps the number of comparisons low.
    """
    bucket_sizes = count_rows_per_key(
        nodes.select(F.explode("buckets").alias("bucket")), "bucket"
    )
    shared_buckets = materialize(bucket_sizes.filter("_rows > 1"), "shared")
    bloom_filter = BloomFilter(shared_buckets.select("bucket"))

    def explode_shared_buckets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = batch["buckets"].flatten().to_numpy()
            match_idx = np.flatnonzero(bloom_filter.passes(buckets))
            row_idx = batch["buckets"].value_parent_indices().take(match_idx)
            parent_rows = batch.drop_columns("buckets").take(row_idx)
            yield parent_rows.append_column("bucket", pa.array(buckets[match_idx]))

    entries = nodes.select("node", "size", "buckets").mapInArrow(
        explode_shared_buckets, "node bigint, size int, bucket bigint"
    )
    members = salted_join(
        entries, shared_buckets, shared_buckets, "bucket", ["node"], "inner"
    )
    total_bucket_size = F.sum("_rows").over(Window.partitionBy("node"))
    members = materialize(
        members.withColumn("company", total_bucket_size).drop("_rows"), "members"
    )

    pivot = F.max(F.struct("company", "node", "size")).alias("pivot")
    pivots = members.groupBy("bucket").agg(pivot)
    with_pivots = salted_join(
        members.drop("company"), pivots, shared_buckets, "bucket", ["node"], "inner"
    )
    return materialize(with_pivots.filter("node != pivot.node"), "members")


def _pivot_candidate_pairs(members: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return ``(node, other)`` for each pivot and member close enough in length to match."""
    max_edits = method.edit_share * F.greatest("size", "pivot.size")
    pairs = members.filter(F.expr("abs(size - pivot.size)") <= max_edits)
    return pairs.select(F.col("pivot.node").alias("node"), F.col("node").alias("other"))


def _unresolved_bucket_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return ``(crowd, node, label, size)`` for members of buckets that span several clusters.

    A bucket's group id, ``crowd``, is the highest-ranked pivot of any of its members in any bucket.
    """
    labelled = members.join(roots, "node", "left").select(
        *("bucket", "node", "size", F.coalesce("root", "node").alias("label")),
        F.max("pivot").over(Window.partitionBy("node")).alias("leader"),
    )
    buckets = labelled.groupBy("bucket").agg(
        F.max("leader")["node"].alias("crowd"),
        (F.min("label") < F.max("label")).alias("is_mixed"),
    )
    mixed_buckets = Lookup.save(buckets.filter("is_mixed"), "bucket")
    group_members = mixed_buckets.attach(labelled, "crowd", spread_by=["node"])
    return group_members.select("crowd", "node", "label", "size").distinct()


def _verify_blocks(group_members: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return the edges ``(a, b)`` within bucket groups, using one tile per pair of ``blocks``."""
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    other_block = F.col("other")
    tile_df = group_members.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    tile = F.xxhash64(
        "crowd", F.least(block, other_block), F.greatest(block, other_block)
    ).alias("tile")
    side_flags = (block <= other_block).alias("is_held"), (block >= other_block).alias(
        "visits"
    )
    tile_df = tile_df.select(tile, *side_flags, "label", "words")
    return _verify_tiles(tile_df, ~F.col("is_held"), link_rivals, method)


def _verify(pairs: DataFrame, texts: DataFrame, method: OrderMinHash) -> DataFrame:
    """Verify pairs of ``(node, label, words)`` texts and return edges ``(a, b)`` between labels.

    Each ``other`` (build side) is hashed to one tile, and each ``node`` (probe side) is replicated
    to the tiles that hold its candidates. A text is therefore sent to each tile at most once per
    side, and a large group is spread across all tasks.
    """
    n_partitions = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_tiles = max(
        (texts.agg(F.sum(F.size("words"))).first()[0] or 0) // BLOCK_WORDS, n_partitions
    )
    probe_df = pairs.groupBy("node", F.pmod(F.xxhash64("other"), n_tiles).alias("tile"))
    probe_df = materialize(
        probe_df.agg(F.collect_set("other").alias("partners")), "visits"
    )
    build_df = probe_df.select(F.explode("partners").alias("node"), "tile").distinct()
    tile_df = probe_df.unionByName(build_df, allowMissingColumns=True)
    tile_df = salted_join(
        tile_df, texts, count_rows_per_key(probe_df, "node"), "node", ["tile"], "inner"
    )
    return _verify_tiles(tile_df, F.isnotnull("partners"), link_partners, method)


def _verify_tiles(
    tile_df: DataFrame, order: Column, link: Callable, method: OrderMinHash
) -> DataFrame:
    """Run ``link`` on each tile and return the resulting edges.

    Alignment is CPU-heavy for its input size, so the partition count is fixed to stop AQE from
    coalescing the tiles into a few tasks.
    """
    n_partitions = int(tile_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = tile_df.repartition(n_partitions, "tile").sortWithinPartitions(
        "tile", order
    )
    return sorted_df.mapInArrow(
        partial(link_tiles, link=link, method=method), "a bigint, b bigint"
    )


def _summarise_duplicate_clusters(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Return ``(fingerprint, class_id, class_size, is_first_text)`` for texts with duplicates."""
    labelled = nodes.join(roots, "node", "left").select(
        "fingerprint", "first_id", "copies", F.coalesce("root", "node").alias("label")
    )
    canonical = F.min(F.struct(F.isnull("first_id"), "first_id", "fingerprint"))
    summaries = labelled.groupBy("label").agg(
        canonical["first_id"].alias("class_id"),
        canonical["fingerprint"].alias("first_text"),
        F.sum("copies").alias("class_size"),
    )
    clustered_df = Lookup.save(summaries.filter("class_size > 1"), "label").attach(
        labelled, "class_id", "class_size", "first_text", spread_by=["fingerprint"]
    )
    is_first_text = (F.col("fingerprint") == F.col("first_text")).alias("is_first_text")
    return clustered_df.select("fingerprint", "class_id", "class_size", is_first_text)


def _word_hashes() -> Column:
    return F.transform(words(F.lower("text")), lambda word: F.hash(word)).alias("words")
