"""Jobs that count terms, filter out rare ones and rank the rest.

Each job writes its rows as a Parquet ``table`` and as text ``lines``, which downstream jobs read.
Rows that the text format cannot represent go to ``rejects``, and malformed input to ``quarantine``.
"""

from pyspark.sql import DataFrame, SparkSession

from termloom.jobs.corpus import run_cleaning_stage
from termloom.operators import counting, ranking, sketches
from termloom.operators.cleaning import tokenize_whitespace
from termloom.operators.counting import MIN_COUNT
from termloom.operators.ranking import TOP_CLASS_TERMS, TOP_TERMS
from termloom.sources import layouts
from termloom.sources.corpus import read_corpus
from termloom.sources.counts import read_totals, read_triples
from termloom.sources.sinks import run_with_quarantine, write_report, write_term_table
from termloom.workspace import files
from termloom.workspace.progress import StageCheckpoint
from termloom.workspace.tables import save_table


def count_terms(spark: SparkSession, corpus: str, out: str) -> DataFrame:
    """Count terms per document in a directory tree and write ``term doc<TAB>3.0`` lines."""
    files.register_outputs(spark, [corpus], [out])
    counts_df = counting.term_counts(read_corpus(spark, corpus)).drop("length")
    return write_term_table(counts_df, layouts.COUNTS, out)


def filter_rare_pairs(
    spark: SparkSession, counts: str, out: str, min_count: int = MIN_COUNT
) -> DataFrame:
    """Filter count files to the terms that occur at least ``min_count`` times within a document."""

    def filter_and_write(triples: DataFrame) -> DataFrame:
        merged_df = counting.merge_counts(counting.truncate_counts(triples))
        filtered_df = counting.filter_rare_pairs(merged_df, min_count)
        return write_term_table(filtered_df, layouts.FILTERED_COUNTS, out)

    files.register_outputs(spark, [counts], [out])
    return run_with_quarantine(read_triples(spark, counts), out, filter_and_write)


def filter_rare_terms(
    spark: SparkSession, counts: str, out: str, min_count: int = MIN_COUNT
) -> DataFrame:
    """Filter count files to the terms that occur at least ``min_count`` times across the corpus."""

    def filter_and_write(triples: DataFrame) -> DataFrame:
        filtered_df = counting.filter_rare_terms(
            counting.truncate_counts(triples), min_count
        )
        return write_term_table(
            counting.merge_counts(filtered_df), layouts.FILTERED_COUNTS, out
        )

    files.register_outputs(spark, [counts], [out])
    return run_with_quarantine(read_triples(spark, counts), out, filter_and_write)


def term_totals(spark: SparkSession, counts: str, out: str) -> DataFrame:
    """Sum filtered or unfiltered count files by term and write ``term<TAB>total`` lines."""

    def aggregate_and_write(triples: DataFrame) -> DataFrame:
        totals_df = counting.term_totals(counting.truncate_counts(triples))
        return write_term_table(totals_df, layouts.TOTALS, out)

    files.register_outputs(spark, [counts], [out])
    return run_with_quarantine(read_triples(spark, counts), out, aggregate_and_write)


def top_terms(
    spark: SparkSession, totals: str, out: str, k: int = TOP_TERMS
) -> DataFrame:
    """Write the k most frequent terms in a totals file as ``term total`` lines in rank order."""

    def rank_and_write(totals_df: DataFrame) -> DataFrame:
        return write_report(ranking.top_terms(totals_df, k), layouts.TOP_TERMS, out)

    files.register_outputs(spark, [totals], [out])
    return run_with_quarantine(read_totals(spark, totals), out, rank_and_write)


def class_top_averages(
    spark: SparkSession,
    triples: str,
    means_out: str,
    top_out: str,
    k: int = TOP_CLASS_TERMS,
) -> DataFrame:
    """Average count or weight files by class and term, and report the k highest distinct means.

    Writes ``term class<TAB>mean`` lines to ``means_out``, and ``class<TAB>term mean`` lines to
    ``top_out``, sorted by ascending mean within each class.
    """

    def aggregate_and_write(triples_df: DataFrame) -> DataFrame:
        means_df = write_term_table(
            ranking.class_term_average(triples_df), layouts.CLASS_MEANS, means_out
        )
        return write_report(
            ranking.top_class_scores(means_df, k), layouts.CLASS_TOP_TERMS, top_out
        )

    files.register_outputs(spark, [triples], [means_out, top_out])
    return run_with_quarantine(
        read_triples(spark, triples), means_out, aggregate_and_write
    )


def class_top_terms(
    spark: SparkSession, counts: str, out: str, k: int = TOP_CLASS_TERMS
) -> DataFrame:
    """Write each class's k most frequent terms in count files as ``class<TAB>term total`` lines."""

    def rank_and_write(triples: DataFrame) -> DataFrame:
        top_terms_df = ranking.most_frequent_class_terms(
            counting.truncate_counts(triples), k
        )
        return write_report(top_terms_df, layouts.CLASS_TOP_TOTALS, out)

    files.register_outputs(spark, [counts], [out])
    return run_with_quarantine(read_triples(spark, counts), out, rank_and_write)


def corpus_top_stems(
    spark: SparkSession,
    corpus: str,
    stop_words: str,
    work: str,
    min_count: int = MIN_COUNT,
    k: int = TOP_TERMS,
) -> DataFrame:
    """Find a raw corpus's k most frequent stems: clean, count, filter rare pairs, sum and rank.

    Stages are checkpointed in the work directory, and a rerun resumes after the last completed one.
    """
    files.register_outputs(spark, [corpus, stop_words], [work])
    checkpoint = StageCheckpoint(
        spark, work, [corpus, stop_words], job="top_stems", min_count=min_count
    )
    cleaned_df = run_cleaning_stage(checkpoint, corpus, stop_words)
    counts_df = checkpoint.table(
        "counts", lambda: counting.term_counts(cleaned_df).drop("length")
    )
    filtered_df = checkpoint.table(
        "filtered", lambda: counting.filter_rare_pairs(counts_df, min_count)
    )
    totals_df = checkpoint.table("totals", lambda: counting.term_totals(filtered_df))
    top_terms_df = write_report(
        ranking.top_terms(totals_df, k), layouts.TOP_TERMS, files.join(work, "top")
    )
    checkpoint.close()
    return top_terms_df


def estimate_vocabulary(spark: SparkSession, corpus: str, out: str) -> DataFrame:
    """Estimate the vocabulary of each class and of the whole corpus.

    Writes one sketch per class to ``sketches``; these can be merged with those of other corpora.
    """
    files.register_outputs(spark, [corpus], [out])
    sketches_df = sketches.build_vocabulary_sketches(
        tokenize_whitespace(read_corpus(spark, corpus))
    )
    return sketches.estimate_vocabulary(
        save_table(sketches_df, files.join(out, "sketches"))
    )
