"""Term frequency (TF), inverse document frequency (IDF) and TF-IDF weighting.

IDF is ``log10(N / df)`` without smoothing, so a term found in every document has weight 0. Zero
weights are kept, and vectors are not normalised.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.operators.counting import (
    MIN_COUNT,
    corpus_size,
    doc_frequency,
    count_terms_per_row,
    term_statistics,
    with_lengths,
)
from termloom.plans.lookup import Lookup
from termloom.workspace.scratch import materialize


def tf_relative(counts: DataFrame) -> DataFrame:
    """Add ``tf`` as the term count divided by the document ``length``."""
    return counts.withColumn("tf", F.col("n") / F.col("length"))


def tf_log(counts: DataFrame) -> DataFrame:
    """Add ``tf`` as ``1 + log10(n)``."""
    return counts.withColumn("tf", 1 + F.log10("n"))


def inverse_document_frequency(
    n_docs: int | Column, doc_freq_col: str = "df"
) -> Column:
    """Return the IDF expression for the given corpus size and document frequency column."""
    return F.log10(F.lit(n_docs) / F.col(doc_freq_col))


def idf(counts: DataFrame, n_docs: int) -> DataFrame:
    """Compute ``(term, df, idf)`` from counts with one row per term and document."""
    return doc_frequency(counts).withColumn("idf", inverse_document_frequency(n_docs))


def save_idf(counts: DataFrame, n_docs: int, folder: str | None = None) -> Lookup:
    """Compute and save an IDF lookup table for weighting these counts or new documents."""
    return Lookup.save(idf(counts, n_docs), "term", "df", folder)


def tfidf(frequencies: DataFrame, idf_table: Lookup, key: str = "doc") -> DataFrame:
    """Add ``weight`` as ``tf`` times IDF. Terms missing from the IDF table are dropped."""
    joined = idf_table.attach(frequencies, "idf", spread_by=[key])
    return joined.withColumn("weight", F.col("tf") * F.col("idf")).drop("idf")


def compute_row_tfidf(
    docs: DataFrame, key: str, *columns: str, idf_table: Lookup | None = None
) -> DataFrame:
    """Compute relative TF-IDF as ``(key, *columns, term, weight)``.

    Each row of ``tokens`` is one document. IDF is computed from ``docs`` unless ``idf_table`` is
    given.
    """
    frequencies = tf_relative(count_terms_per_row(docs, key, *columns))
    weights = tfidf(frequencies, idf_table or save_row_idf(docs), key)
    return weights.select(key, *columns, "term", "weight")


def save_row_idf(docs: DataFrame, folder: str | None = None) -> Lookup:
    """Compute and save IDF, treating each row of ``tokens`` as one document."""
    return save_idf(explode_distinct_terms(docs), docs.count(), folder)


def explode_distinct_terms(docs: DataFrame) -> DataFrame:
    """Return one ``term`` row per distinct token in each input row, which is all IDF needs."""
    return docs.select(F.explode(F.array_distinct("tokens")).alias("term"))


def tfidf_without_rare_terms(
    counts: DataFrame, min_count: int = MIN_COUNT
) -> DataFrame:
    """Compute ``(term, doc, weight)`` for terms with a corpus-wide count of at least ``min_count``.

    N is computed before rare terms are dropped; document lengths are computed afterwards.
    """
    counts = materialize(counts, "counts")
    frequent_terms = term_statistics(counts).filter(F.col("total") >= min_count)
    frequent_terms = frequent_terms.withColumn(
        "idf", inverse_document_frequency(corpus_size(counts))
    )
    filtered = Lookup.save(frequent_terms, "term", "df").attach(
        counts, "idf", spread_by=["doc"]
    )
    return tf_relative(with_lengths(filtered)).selectExpr(
        "term", "doc", "tf * idf AS weight"
    )
