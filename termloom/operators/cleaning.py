"""Clean and tokenise the ``body`` of each document into an array of ``tokens``.

Each document stays in one row, so tokenising needs no shuffle. Other columns pass through.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions.stemming import stem_words
from termloom.functions.text import boundary_words, normalize, words
from termloom.plans.bounded import collect_if_few
from termloom.plans.lookup import Lookup

# Adds ``tokens`` to rows that have a ``body``.
Tokenizer = Callable[[DataFrame], DataFrame]

# Stop lists up to this size are inlined in the query plan as a set; larger ones use a join.
INLINE_STOP_WORDS = 2_000


class StopList:
    """A table of stop words in the column ``term``, matched exactly as written."""

    def __init__(self, entries: DataFrame):
        terms = entries.select("term")
        collected = collect_if_few(terms, INLINE_STOP_WORDS)
        self._words = (
            None
            if collected is None
            else sorted({term for (term,) in collected if term})
        )
        self._lookup = (
            Lookup.save(terms.distinct(), "term") if collected is None else None
        )

    def filter_rows(self, rows: DataFrame, key: str) -> DataFrame:
        """Drop the rows whose ``term`` is a stop word. ``key`` is the document key column."""
        if self._lookup is None:
            return rows.filter(self._is_unlisted(F.col("term")))
        filtered = self._lookup.attach(rows, spread_by=[key], how="left_anti")
        return filtered.select(rows.columns)

    def filter_tokens(self, docs: DataFrame, key: str) -> DataFrame:
        """Drop stop words from ``tokens``, preserving order and duplicates. ``key`` must be unique."""
        if self._lookup is None:
            return docs.withColumn("tokens", F.filter("tokens", self._is_unlisted))
        ordered_terms = F.sort_array(F.collect_list(F.struct("pos", "term")))["term"]
        filtered = (
            self.filter_rows(explode_tokens(docs, key), key)
            .groupBy(key)
            .agg(ordered_terms.alias("kept"))
        )
        tokens = F.coalesce("kept", F.array().cast("array<string>"))
        return (
            docs.join(filtered, key, "left")
            .withColumn("tokens", tokens)
            .select(docs.columns)
        )

    def _is_unlisted(self, term: Column) -> Column:
        return ~term.isin(self._words)


def normalize_text(docs: DataFrame) -> DataFrame:
    """Lowercase each body and remove its punctuation."""
    return docs.withColumn("body", normalize("body"))


def tokenize_whitespace(docs: DataFrame) -> DataFrame:
    """Split each body on whitespace, without normalising."""
    return docs.withColumn("tokens", words("body"))


def tokenize_boundaries(docs: DataFrame) -> DataFrame:
    """Split each body at word boundaries, without normalising. Punctuation forms separate tokens."""
    return docs.withColumn("tokens", boundary_words("body"))


def tokenize_normalized(docs: DataFrame) -> DataFrame:
    """Split each body into lowercase tokens without punctuation."""
    return docs.withColumn("tokens", words(normalize("body")))


def remove_stopwords(
    docs: DataFrame, stop_list: StopList, key: str = "file_path"
) -> DataFrame:
    """Drop the tokens that exactly match a stop word."""
    return stop_list.filter_tokens(docs, key)


def stem_terms(docs: DataFrame) -> DataFrame:
    """Replace every token with its Porter stem."""
    return docs.withColumn("tokens", words(stem_words(F.array_join("tokens", " "))))


def clean_corpus(
    docs: DataFrame, stop_list: StopList, stem: bool = True, key: str = "file_path"
) -> DataFrame:
    """Replace ``body`` with ``clean_text``: normalised, without stop words, and optionally stemmed.

    Stop words are matched after punctuation is removed, so an entry such as ``don't`` never matches.
    Documents with no remaining tokens are kept with empty text.
    """
    filtered = remove_stopwords(tokenize_normalized(docs).drop("body"), stop_list, key)
    text = F.array_join("tokens", " ")
    return filtered.withColumn("clean_text", stem_words(text) if stem else text).drop(
        "tokens"
    )


def explode_tokens(docs: DataFrame, *key: str) -> DataFrame:
    """Return one row per token, with the key columns, 0-based ``pos`` and ``term``."""
    # A non-outer explode makes Spark add an empty-array filter, which would tokenise each row twice.
    return docs.select(*key, F.posexplode_outer("tokens").alias("pos", "term")).dropna(
        subset="pos"
    )


def stem_dictionary(totals: DataFrame) -> DataFrame:
    """Add ``stem`` to rows of ``(term, total)`` and flag the most frequent term for each stem.

    The suffix rules map only a bounded number of terms to one stem, so window partitions stay
    small regardless of term frequency.
    """
    stems = totals.select("term", stem_words("term").alias("stem"), "total")
    is_most_frequent = (
        "row_number() OVER (PARTITION BY stem ORDER BY total DESC, term) = 1"
    )
    return stems.withColumn("is_commonest", F.expr(is_most_frequent))
