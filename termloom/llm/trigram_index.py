"""An inverted index from trigrams to texts, and Boolean queries against it."""

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions.expressions import bind
from termloom.llm.columns import to_valid_utf8
from termloom.llm.trigram_queries import Clause, Query, trigrams_in
from termloom.workspace.tables import save_table

# Texts are split into overlapping blocks first, so that no row holds every offset of a long text.
_BLOCK_BYTES = 4096


def text_key(text: Column) -> Column:
    """Hash a text to its index key. Collisions only produce extra candidates."""
    return F.xxhash64(text)


def postings(docs: DataFrame) -> DataFrame:
    """Return ``(trigram, text_key)`` for every trigram of every distinct text.

    Letters are lowercased, and each run of non-ASCII characters is replaced by a single ``?``. The
    result is lazy, so Spark pushes a search's trigram filter below the shuffle.
    """

    def split_blocks(content: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(content) - 2, F.lit(_BLOCK_BYTES))
        blocks = F.transform(
            starts, lambda start: F.substring(content, start, _BLOCK_BYTES + 2)
        )
        return F.when(F.length(content) >= 3, blocks)

    # Binary values allow constant-time access by offset, while strings are scanned from the start.
    normalized = F.lower(F.regexp_replace("text", r"\P{ASCII}++", "?")).cast("binary")
    trigram = F.substring("block", F.col("start"), 3).cast("string")
    return (
        docs.select(to_valid_utf8().alias("text"))
        .select(text_key(F.col("text")).alias("text_key"), "text")
        .select("text_key", F.explode(bind(normalized, split_blocks)).alias("block"))
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.length("block") - 2)))
        .select(trigram.alias("trigram"), "text_key")
        .distinct()
    )


def save_index(docs: DataFrame, folder: str) -> DataFrame:
    """Write all postings sorted by trigram, so a search reads only the posting lists it needs."""
    return save_table(postings(docs).orderBy("trigram", "text_key"), folder)


def search(index: DataFrame, queries: Mapping[int, Query]) -> DataFrame:
    """Return ``(text_key, satisfied)``: each matching text and the ids of the queries it matches.

    Posting lists are intersected by grouping on the text key, so common trigrams don't cause skew.
    """
    query_trigrams = sorted(set().union(*map(trigrams_in, queries.values())))
    satisfied = F.array(
        *(
            F.when(_matches_query(query), query_id)
            for query_id, query in queries.items()
        )
    )
    return (
        index.filter(F.col("trigram").isin(query_trigrams))
        .groupBy("text_key")
        .agg(F.collect_set("trigram").alias("trigrams"))
        .select(
            "text_key", F.array_compact(satisfied.cast("array<int>")).alias("satisfied")
        )
        .filter(F.size("satisfied") > 0)
    )


def _matches_query(query: Query) -> Column:
    if isinstance(query, Clause):
        return reduce(
            operator.and_ if query.needs_all else operator.or_,
            map(_matches_query, query.parts),
        )
    return F.array_contains("trigrams", query)
