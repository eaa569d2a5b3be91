"""Term co-occurrence: terms that share documents, and phrases of adjacent tokens."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions.expressions import bind
from termloom.operators.counting import MIN_COUNT, count_terms_per_row, term_statistics
from termloom.operators.pair_counts import GroupMetadata, top_k_pairs
from termloom.operators.ranking import CENTROID_DECIMALS, SCORE_DECIMALS
from termloom.plans.lookup import Lookup
from termloom.plans.ordering import top_per_group, with_running_totals
from termloom.plans.skew import repartition_by_key, count_rows_per_key
from termloom.workspace.scratch import materialize

RELATED_TERMS = 5
MIN_LIFT = 10.0

_MOST_SPARED = 4


def related_terms(
    counts: DataFrame, k: int = RELATED_TERMS, min_shared: int = MIN_COUNT
) -> DataFrame:
    """Return each term's top ``k`` related terms by cosine similarity of their document sets.

    Two terms are related if they co-occur in at least ``min_shared`` documents. Counts are exact
    and cover every term and document. Terms with identical document sets form a *group* that is
    counted only once, so the many rare terms of a few long documents are cheap to process.
    """
    postings = repartition_by_key(counts.select("term", "doc"), "doc").distinct()
    postings = materialize(postings, "cells")
    masked_docs = _longest_documents(postings, min(min_shared - 1, _MOST_SPARED))
    terms, groups = _group_terms_by_doc_set(postings, masked_docs, min_shared)
    shared = materialize(
        _count_shared_documents(postings, masked_docs, groups, k + 1, min_shared),
        "pairs",
    )
    nearest = _nearest_groups(shared, groups, k + 1)

    # Keep k + 1 candidates, because a term's match with itself is filtered out below.
    first_terms = top_per_group(terms, ["documents"], ["term"], k + 1, "place").select(
        F.col("documents").alias("other_documents"), F.col("term").alias("related_term")
    )
    candidates = Lookup.save(first_terms, "other_documents").attach(
        nearest, "related_term", spread_by=["documents"]
    )
    top_candidates = top_per_group(
        candidates, ["documents"], _score_ordering(), k + 1, "place"
    )
    related = Lookup.save(top_candidates, "documents").attach(
        terms, "related_term", "shared_docs", "score", spread_by=["term"]
    )
    neighbors = related.filter("term != related_term")
    ranked = top_per_group(neighbors, ["term"], _score_ordering(), k, "related_rank")
    return ranked.select("term", "related_rank", "related_term", "shared_docs", "score")


def phrases(
    docs: DataFrame, min_count: int = MIN_COUNT, min_lift: float = MIN_LIFT
) -> DataFrame:
    """Return ``(first_term, second_term, n, df, lift)`` for the phrases in rows of ``tokens``.

    A bigram occurs ``n`` times, in ``df`` rows. Its ``lift`` is ``n`` divided by the count expected
    under independence, based on the marginal counts of its first and second terms. It is a phrase
    if it reaches both ``min_count`` and ``min_lift``. Tokens must not contain spaces.
    """

    def to_bigrams(tokens: Column) -> Column:
        bigrams = F.transform(
            tokens, lambda token, i: F.concat(token, F.lit(" "), F.get(tokens, i + 1))
        )
        return F.array_compact(bigrams)

    row_counts = count_terms_per_row(
        docs.select(bind(F.col("tokens"), to_bigrams).alias("tokens"))
    )
    bigram_stats = term_statistics(row_counts).select(
        F.substring_index("term", " ", 1).alias("first_term"),
        F.substring_index("term", " ", -1).alias("second_term"),
        F.col("total").alias("n"),
        "df",
    )
    bigrams = materialize(bigram_stats, "pairs")
    is_frequent = F.col("n") >= min_count
    candidates = bigrams.filter(is_frequent)
    for term_col, total_col in ("first_term", "starting"), ("second_term", "ending"):
        marginals = bigrams.groupBy(term_col).agg(
            F.sum("n").alias(total_col), F.count_if(is_frequent).alias("kept")
        )
        marginal_lookup = Lookup.save(marginals.filter("kept > 0"), term_col, "kept")
        candidates = marginal_lookup.attach(
            candidates, total_col, spread_by=["first_term", "second_term"]
        )

    total_bigrams = float(bigrams.agg(F.sum("n")).first()[0] or 0)
    lift = (
        F.col("n")
        * total_bigrams
        / (F.col("starting").cast("double") * F.col("ending"))
    )
    scored = candidates.select(*bigrams.columns, lift.alias("lift"))
    return scored.filter(F.round("lift", SCORE_DECIMALS) >= min_lift)


def _longest_documents(postings: DataFrame, limit: int) -> Column:
    longest = (
        count_rows_per_key(postings, "doc").orderBy(F.desc("_rows"), "doc").take(limit)
    )
    return F.lit([row["doc"] for row in longest]).cast("array<string>")


def _group_terms_by_doc_set(
    postings: DataFrame, masked_docs: Column, min_shared: int
) -> tuple[DataFrame, Lookup]:
    """Return the candidate terms, and a lookup of groups with their first term, ID and df.

    ``documents`` fingerprints a document set by its size and two 64-bit hashes. A group's ``mask``
    has a bit set for each of the ``masked_docs`` that contains it. IDs follow descending df.
    """
    digests = (
        F.bit_xor(F.xxhash64(F.lit(n), "doc")).alias(f"digest_{n}") for n in range(2)
    )
    fingerprint = F.struct(F.count("*").alias("df"), *digests).alias("documents")
    indexed = postings.withColumn(
        "place", F.array_position(masked_docs, F.col("doc")).cast("int")
    )
    mask = F.expr("bit_or(if(place > 0, 1 << place, 0)) AS mask")
    terms = (
        indexed.groupBy("term")
        .agg(fingerprint, mask)
        .filter(F.col("documents.df") >= min_shared)
    )
    terms = materialize(terms, "terms")
    groups = terms.groupBy("documents", "mask").agg(F.min("term").alias("term"))
    order = [F.desc("df"), "mask", "term"]
    numbered = with_running_totals(
        groups.select("*", "documents.df"), order, group=F.lit(1)
    )
    numbered = numbered.withColumn("group", F.col("group") - 1)
    return terms.drop("mask"), Lookup.save(numbered, "term", "df")


def _count_shared_documents(
    postings: DataFrame, masked_docs: Column, groups: Lookup, k: int, min_shared: int
) -> DataFrame:
    """Return ``(group, other, shared_docs)`` once for each pair that may be in a group's top ``k``.

    ``masked_docs`` are excluded from pair generation. There are fewer than ``min_shared`` of them,
    so related groups also co-occur in another document, and their bitmasks complete the count.
    """
    unmasked = postings.filter(
        F.col("doc").isNotNull() & ~F.array_contains(masked_docs, F.col("doc"))
    )
    doc_groups = groups.attach(unmasked, "group", spread_by=["doc"])
    doc_groups = repartition_by_key(
        doc_groups.selectExpr("doc", "int(group) AS group"), "doc"
    )
    sorted_groups = F.sort_array(F.collect_list("group")).alias("groups")
    group_lists = materialize(
        doc_groups.groupBy("doc").agg(sorted_groups).drop("doc"), "lists"
    )

    # Safe to collect: the number of distinct dfs grows only as the square root of the posting count.
    runs = groups.table.groupBy("df", "mask").agg(F.min("group").alias("first"))
    runs = runs.select("first", "df", "mask").toArrow().sort_by("first")
    return top_k_pairs(
        group_lists,
        GroupMetadata(*(column.to_numpy() for column in runs.columns)),
        k,
        min_shared,
    )


def _nearest_groups(shared: DataFrame, groups: Lookup, k: int) -> DataFrame:
    """Return the ``k`` most similar groups for each group, including the group itself."""
    reversed_pairs = shared.select("other", "group", "shared_docs")
    pairs = shared.union(reversed_pairs).union(
        groups.table.select("group", "group", "df")
    )
    group_lookup = Lookup(groups.table, groups.is_small, "group")
    renames = {"group": "other", "documents": "other_documents", "term": "related_term"}
    other_lookup = Lookup(
        groups.table.withColumnsRenamed(renames), groups.is_small, "other"
    )
    pairs = group_lookup.attach(pairs, "documents", spread_by=["other"])
    pairs = other_lookup.attach(
        pairs, "other_documents", "related_term", spread_by=["group"]
    )
    score = F.expr("shared_docs / sqrt(double(documents.df) * other_documents.df)")
    top_pairs = top_per_group(
        pairs.withColumn("score", score), ["group"], _score_ordering(), k, "place"
    )
    return top_pairs.select("documents", "other_documents", "shared_docs", "score")


def _score_ordering() -> list[Column | str]:
    return [F.round("score", CENTROID_DECIMALS).desc(), "related_term"]
