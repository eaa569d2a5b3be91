"""Profiling reports for validating a corpus and tuning pipeline parameters."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions.keys import folder_label, is_text_file
from termloom.functions.text import tally
from termloom.operators.cleaning import (
    StopList,
    remove_stopwords,
    stem_terms,
    explode_tokens,
    tokenize_normalized,
    tokenize_whitespace,
)
from termloom.operators.counting import MIN_COUNT, count_terms_per_row, term_statistics
from termloom.plans.lookup import Lookup
from termloom.plans.ordering import with_running_totals
from termloom.workspace.scratch import materialize
from termloom.workspace.tables import create_local_df

# Label of the corpus-wide rollup row. It cannot collide with a folder name.
CORPUS_SCOPE = "/"
# A word that appears in at least one in this many documents is a stop word candidate.
WIDESPREAD_ONE_IN = 5

_CLEANING_STAGES = ["raw", "normalised", "stopped", "stemmed", "filtered"]
_RARE_TERM_RULES = ("per_document", "whole_corpus")


def folder_sizes(listing: DataFrame) -> DataFrame:
    """Aggregate ``(file_path, n_bytes)`` rows into file counts and sizes per non-empty folder."""
    folder = F.regexp_replace("file_path", r"/?[^/]*\z", "").alias("folder")
    return listing.groupBy(folder, folder_label("file_path").alias("label")).agg(
        F.count("*").alias("n_files"),
        F.count_if(is_text_file("file_path")).alias("n_text_files"),
        F.count_if(F.col("n_bytes") == 0).alias("n_empty_files"),
        F.sum("n_bytes").alias("total_bytes"),
        F.max("n_bytes").alias("largest_bytes"),
    )


def audit_document_keys(corpus: DataFrame) -> DataFrame:
    """Return one row per file and ``problem`` that its path would cause in downstream jobs.

    ``shared_key``: the document key collides with another file's, so the files get merged.
    ``white_space``: the key contains whitespace, which breaks line-based formats.
    ``class_cut``: a dot in the folder name truncates the class label.
    ``not_txt``: the file is not a text file, so cleaning skips it.
    """
    key_counts = corpus.groupBy("doc").agg(F.count("*").alias("files_with_key"))
    duplicate_keys = Lookup.save(
        key_counts.filter("files_with_key > 1"), "doc", "files_with_key"
    )
    joined = duplicate_keys.attach(
        corpus, "files_with_key", spread_by=["file_path"], how="left"
    )
    problems = F.array(
        F.when(F.col("files_with_key") > 1, "shared_key"),
        F.when(F.col("doc").rlike(r"\s"), "white_space"),
        F.when(F.col("label").contains("."), "class_cut"),
        F.when(~is_text_file("file_path"), "not_txt"),
    )
    return joined.fillna(1, ["files_with_key"]).select(
        "file_path",
        F.explode(F.array_compact(problems)).alias("problem"),
        "doc",
        "files_with_key",
    )


def corpus_profile(docs: DataFrame) -> DataFrame:
    """Compute exact size statistics per ``label`` and corpus-wide in one scan of ``tokens``."""
    counts = docs.select("label", "tokens", F.size("tokens").alias("length")).select(
        "label", "length", F.posexplode_outer(tally("tokens")).alias("pos", "cell")
    )
    # Count each file once: on its first term, or on the null term if the file is empty.
    by_class = counts.groupBy("label", "cell.term").agg(
        F.expr("count_if(coalesce(pos, 0) = 0) AS files"),
        F.expr("coalesce(sum(cell.n), 0) AS tokens"),
        F.expr("count(pos) AS pairs"),
        F.expr("max(length) AS longest"),
    )
    scopes = F.explode(F.array("label", F.lit(CORPUS_SCOPE)))
    by_scope = (
        by_class.withColumn("label", scopes)
        .groupBy("label", "term")
        .agg(
            *_sum_columns("files", "tokens", "pairs"), F.max("longest").alias("longest")
        )
    )
    corpus_row = create_local_df(docs.sparkSession, [(CORPUS_SCOPE,)], "label string")
    return (
        by_scope.unionByName(corpus_row, allowMissingColumns=True)
        .fillna(0)
        .groupBy("label")
        .agg(
            F.expr("sum(files) AS n_files"),
            F.expr("sum(if(term IS NULL, files, 0)) AS n_empty"),
            F.expr("sum(tokens) AS n_tokens"),
            F.expr("count(term) AS n_terms"),
            F.expr("sum(pairs) AS n_pairs"),
            F.expr("count_if(tokens = 1) AS n_singletons"),
            F.expr("try_divide(sum(tokens), sum(files)) AS mean_length"),
            F.expr("CAST(max(longest) AS bigint) AS max_length"),
        )
    )


def cleaning_funnel(
    corpus: DataFrame, stop_list: StopList, min_count: int = MIN_COUNT
) -> DataFrame:
    """Count the tokens, terms and non-empty files after each cleaning ``stage``, in one scan."""
    docs = tokenize_whitespace(corpus).withColumnRenamed("tokens", "raw")
    docs = tokenize_normalized(docs).withColumn("normalised", F.col("tokens"))
    docs = remove_stopwords(docs, stop_list).withColumn("stopped", F.col("tokens"))
    docs = stem_terms(docs).withColumnRenamed("tokens", "stemmed")
    frequent_terms = F.filter(tally("stemmed"), lambda x: x["n"] >= min_count)
    token_arrays = F.transform(
        frequent_terms, lambda x: F.array_repeat(x.term, x.n.cast("int"))
    )
    docs = docs.withColumn("filtered", F.flatten(token_arrays))

    stages = docs.unpivot([], _CLEANING_STAGES, "stage", "tokens")
    by_term = (
        explode_tokens(stages, "stage")
        .groupBy("stage", "term")
        .agg(F.count("*").alias("n_tokens"), F.expr("count_if(pos = 0) AS n_files"))
        .withColumn("n_terms", F.lit(1))
    )
    all_stages = create_local_df(
        corpus.sparkSession, zip(_CLEANING_STAGES), "stage string"
    )
    return _sum_by_key(
        [by_term, all_stages], ["stage"], "n_tokens", "n_terms", "n_files"
    )


def stop_list_review(docs: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Report how often each stop word occurs in ``tokens``, and suggest common unlisted words.

    ``verdict`` is ``used`` or ``never_matches`` for a listed word, and ``candidate`` otherwise.
    """
    listed_words = stop_words.select("term", F.lit(1).alias("entries"))
    term_stats = term_statistics(count_terms_per_row(docs))
    words = _sum_by_key([term_stats, listed_words], ["term"], "entries", "total", "df")
    is_listed = F.col("entries") > 0
    is_common = F.col("df") * WIDESPREAD_ONE_IN >= docs.count()
    verdict = F.when(~is_listed, "candidate").when(F.col("df") > 0, "used")
    return words.filter(is_listed | is_common).select(
        F.col("term").alias("word"),
        verdict.otherwise("never_matches").alias("verdict"),
        "total",
        "df",
    )


def rare_threshold_sweep(counts: DataFrame, max_threshold: int = 10) -> DataFrame:
    """Count what each ``filter_rule`` retains at every ``min_count`` from 1 to ``max_threshold``.

    Each term-document pair, term and document is counted once, at the highest threshold it passes.
    Counts for the lower thresholds are then accumulated from that small histogram.
    """
    counts = materialize(counts, "counts")
    terms = counts.groupBy("term").agg(
        F.sum("n").alias("total"), F.count("*").alias("df"), F.max("n").alias("peak")
    )
    terms = Lookup.save(terms, "term", "df")
    docs = terms.attach(counts, "total", spread_by=["doc"])
    docs = docs.groupBy("doc").agg(
        F.max("n").alias("peak"), F.max("total").alias("total")
    )

    metrics = ("n_pairs", "n_terms", "n_docs", "n_tokens")
    alias_clause = f"AS (filter_rule, survives, {', '.join(metrics)})"
    metric_dfs = [
        counts.selectExpr(f"stack(1, 'per_document', n, 1L, 0L, 0L, n) {alias_clause}"),
        terms.table.selectExpr(
            "stack(2, 'per_document', peak, 0L, 1L, 0L, 0L,"
            f" 'whole_corpus', total, df, 1L, 0L, total) {alias_clause}"
        ),
        docs.selectExpr(
            "stack(2, 'per_document', peak, 0L, 0L, 1L, 0L,"
            f" 'whole_corpus', total, 0L, 0L, 1L, 0L) {alias_clause}"
        ),
        create_local_df(
            counts.sparkSession,
            [(rule, max_threshold) for rule in _RARE_TERM_RULES],
            "filter_rule string, survives bigint",
        ),
    ]
    level = F.least("survives", F.lit(max_threshold)).cast("int")
    binned_dfs = [df.withColumn("level", level) for df in metric_dfs]
    histogram = _sum_by_key(binned_dfs, ["filter_rule", "level"], *metrics)
    thresholds = histogram.withColumn(
        "min_count", F.explode(F.sequence(F.lit(1), "level"))
    )
    return _sum_by_key([thresholds], ["filter_rule", "min_count"], *metrics)


def term_rank_coverage(totals: DataFrame) -> DataFrame:
    """Rank all ``(term, total)`` rows and add ``coverage``, the cumulative fraction of tokens."""
    totals = materialize(totals, "totals")
    ranked = with_running_totals(
        totals, [F.desc("total"), "term"], term_rank=F.lit(1), covered=F.col("total")
    )
    coverage = F.col("covered") / totals.agg(F.sum("total")).scalar()
    return ranked.select("term", "total", "term_rank", coverage.alias("coverage"))


def _sum_by_key(dfs: list[DataFrame], key: list[str], *metrics: str) -> DataFrame:
    """Union the DataFrames and sum the metrics by key. A missing metric column counts as 0."""
    unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
    return unioned.groupBy(key).agg(*_sum_columns(*metrics))


def _sum_columns(*metrics: str) -> list[Column]:
    return [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in metrics]
