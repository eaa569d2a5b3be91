"""Count terms and filter out rare ones.

Counts have one row per term and document, with the number of occurrences in ``n``.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.text import tally
from termloom.operators.cleaning import Tokenizer, explode_tokens, tokenize_whitespace
from termloom.plans.bounded import collect_groups, collect_if_few
from termloom.plans.lookup import Lookup
from termloom.plans.skew import repartition_by_key, count_rows_per_key
from termloom.workspace.scratch import materialize

# Terms with fewer occurrences than this are considered rare.
MIN_COUNT = 3
# Up to this many duplicate keys are inlined in the query plan; more are materialized and joined.
INLINE_KEYS = 1_000


def term_counts(
    corpus: DataFrame, tokenize: Tokenizer = tokenize_whitespace, key: str = "doc"
) -> DataFrame:
    """Return ``(term, key, n, length)``, treating files that share a key as one document.

    Terms are counted within each file's row, so no text is shuffled. Only the counts of files with
    duplicate keys are merged. Grouping them by term and key avoids skew from large documents.
    """

    def count_terms(texts: DataFrame) -> DataFrame:
        return count_terms_per_row(tokenize(texts), key).select(
            "term", key, "n", "length"
        )

    duplicate_keys = count_rows_per_key(corpus, key).filter("_rows > 1")
    collected_keys = collect_if_few(duplicate_keys.select(key), INLINE_KEYS)
    if collected_keys is None:
        lookup = Lookup.save(duplicate_keys, key, "_rows")
        join_keys = partial(lookup.attach, corpus, spread_by=corpus.columns)
        single_file = count_terms(join_keys(how="left_anti"))
        multi_file = count_terms(join_keys())
        is_small = lookup.is_small
    elif collected_keys:
        is_duplicate = (
            F.col(key).isin([name for (name,) in collected_keys]).eqNullSafe(True)
        )
        single_file = count_terms(corpus[~is_duplicate])
        multi_file = count_terms(corpus[is_duplicate])
        is_small = True
    else:
        return count_terms(corpus)
    merged = multi_file.groupBy("term", key).agg(F.sum("n").alias("n"))
    if not is_small:
        return single_file.unionByName(
            with_lengths(materialize(merged, "merged-counts"), key)
        )
    # Safe to broadcast: there is one length per duplicate key, and that key set is known to be small.
    lengths = F.broadcast(doc_lengths(merged, key).drop("n_terms"))
    return single_file.unionByName(merged.join(lengths, key))


def count_terms_per_row(docs: DataFrame, *columns: str) -> DataFrame:
    """Return ``(*columns, length, term, n)``, treating each row of ``tokens`` as one document.

    No shuffle is required. Every output row includes the document's ``length`` in tokens.
    """
    length = F.size("tokens").cast("bigint").alias("length")
    return docs.select(*columns, "tokens", length).select(
        *columns, "length", F.inline(tally("tokens"))
    )


def truncate_counts(triples: DataFrame) -> DataFrame:
    """Convert each triple to ``(term, doc, n)``, truncating its ``value`` toward zero."""
    return triples.select("term", "doc", F.col("value").cast("bigint").alias("n"))


def filter_valid_counts(partial_counts: DataFrame) -> DataFrame:
    """Keep the rows of ``(term, doc, n)`` with non-null keys and a count of at least one."""
    return partial_counts.filter("term IS NOT NULL AND doc IS NOT NULL AND n >= 1")


def merge_counts(partial_counts: DataFrame) -> DataFrame:
    """Sum the counts of each (term, doc) pair, repartitioning to keep task size bounded."""
    repartitioned = repartition_by_key(partial_counts, "term", "doc")
    return repartitioned.groupBy("term", "doc").agg(F.sum("n").alias("n"))


def term_totals(counts: DataFrame) -> DataFrame:
    """Return ``(term, total)`` over all documents. The input may repeat (term, doc) pairs."""
    return counts.groupBy("term").agg(F.sum("n").alias("total"))


def token_totals(docs: DataFrame, *group: str) -> DataFrame:
    """Compute ``(*group, term, total)`` directly from rows of ``tokens``."""
    return (
        explode_tokens(docs, *group)
        .groupBy(*group, "term")
        .agg(F.count("*").alias("total"))
    )


def term_statistics(counts: DataFrame, *group: str) -> DataFrame:
    """Return ``(*group, term, total, df)``: each term's total count and document frequency."""
    return counts.groupBy(*group, "term").agg(
        F.sum("n").alias("total"), F.count("*").alias("df")
    )


def doc_lengths(counts: DataFrame, key: str = "doc") -> DataFrame:
    """Return ``(key, length, n_terms)``: each document's token count and distinct term count."""
    return counts.groupBy(key).agg(
        F.sum("n").alias("length"), F.count("*").alias("n_terms")
    )


def with_lengths(counts: DataFrame, key: str = "doc") -> DataFrame:
    """Add each document's ``length`` to its counts, avoiding join skew from large documents."""
    lengths = Lookup.save(doc_lengths(counts, key), key, "n_terms")
    return lengths.attach(counts, "length", spread_by=["term"])


def doc_frequency(counts: DataFrame) -> DataFrame:
    """Return ``(term, df)``: the exact number of documents containing each term."""
    return counts.groupBy("term").agg(F.count("*").alias("df"))


def corpus_size(corpus: DataFrame, key: str = "doc") -> int:
    """Return the number of documents, including empty ones. This is N in the IDF formula."""
    return corpus.select(key).distinct().count()


def class_sizes(corpus: DataFrame) -> dict[str, int]:
    """Return the number of rows for each ``label``."""
    return dict(collect_groups(corpus.groupBy("label").count(), "classes"))


def filter_rare_pairs(counts: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Keep the terms that occur at least ``min_count`` times within a document."""
    return counts.filter(F.col("n") >= min_count)


def filter_rare_terms(counts: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Keep all rows of the terms that occur at least ``min_count`` times over all documents."""
    totals = counts.groupBy("term").agg(
        F.sum("n").alias("total"), F.count("*").alias("n_rows")
    )
    # A rare term can have many zero-count rows. Keep it in the lookup so it is detected as a hot key.
    lookup = Lookup.save(
        totals.filter(F.greatest("total", "n_rows") >= min_count), "term", "n_rows"
    )
    joined = lookup.attach(counts, "total", spread_by=["doc"])
    return joined.filter(F.col("total") >= min_count).drop("total")
