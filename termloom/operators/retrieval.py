"""Keyword search over log-scaled TF-IDF."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.operators.counting import count_terms_per_row
from termloom.operators.ranking import SCORE_DECIMALS
from termloom.operators.weighting import save_row_idf, tf_log, tfidf
from termloom.plans.bounded import collect_if_few
from termloom.plans.lookup import Lookup
from termloom.plans.ordering import top_per_group

DEFAULT_TOP_K = 10

# Maximum number of distinct query terms to push down as a filter on the index scan.
_MAX_PUSHDOWN_TERMS = 1_000


def search_index(docs: DataFrame) -> DataFrame:
    """Build an inverted index of ``(term, file_path, weight)``, sorted by term.

    Each input row holds the ``tokens`` of one file.
    """
    weights = tfidf(
        tf_log(count_terms_per_row(docs, "file_path")), save_row_idf(docs), "file_path"
    )
    return weights.select("term", "file_path", "weight").orderBy("term", "file_path")


def search_top_k(
    index: DataFrame, queries: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` files for each ``(search_no, tokens)`` query by summed term weight."""
    terms = queries.select(
        "search_no", F.explode(F.array_distinct("tokens")).alias("term")
    )
    query_terms = Lookup.save(terms, "term")
    if (
        term_rows := collect_if_few(
            query_terms.table.select("term").distinct(), _MAX_PUSHDOWN_TERMS
        )
    ) is not None:
        index = index.filter(F.col("term").isin([term for (term,) in term_rows]))
    hits = (
        query_terms.attach(index, "search_no", spread_by=["file_path"])
        .groupBy("search_no", "file_path")
        .agg(F.count("*").cast("int").alias("matched"), F.sum("weight").alias("score"))
    )
    order = [F.round("score", SCORE_DECIMALS).desc(), "file_path"]
    ranked = top_per_group(hits, ["search_no"], order, k, "hit_rank")
    return ranked.select("search_no", "hit_rank", "file_path", "matched", "score")
