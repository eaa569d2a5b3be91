"""Jobs for keyword search and term co-occurrence analysis."""

from pyspark.sql import DataFrame, SparkSession

from termloom.operators import cooccurrence, retrieval
from termloom.operators.cleaning import StopList, clean_corpus, tokenize_whitespace
from termloom.operators.counting import MIN_COUNT
from termloom.sources.corpus import read_corpus
from termloom.sources.counts import read_partial_counts
from termloom.sources.lines import read_stopwords
from termloom.workspace import files
from termloom.workspace.scratch import materialize
from termloom.workspace.tables import create_local_df, save_table


def index_corpus(
    spark: SparkSession, corpus: str, stop_words: str, out: str
) -> DataFrame:
    """Clean the .txt files and write an inverted ``index`` of stems with log-scaled TF-IDF.

    The ``stop_words`` are saved alongside it so that queries are cleaned the same way as the files.
    """
    files.register_outputs(spark, [corpus, stop_words], [out])
    stop_words_df = save_table(
        read_stopwords(spark, stop_words), files.join(out, "stop_words")
    )
    docs = _tokenize_and_stem(
        read_corpus(spark, corpus, only_txt=True), stop_words_df, "file_path"
    )
    return save_table(retrieval.search_index(docs), files.join(out, "index"))


def search_corpus(
    spark: SparkSession,
    index: str,
    searches: list[str],
    k: int = retrieval.DEFAULT_TOP_K,
) -> DataFrame:
    """Return the top k files per query, using only a saved index. Queries are numbered from 1."""
    postings = spark.read.parquet(files.resolve_job_output(spark, index, "index"))
    queries_df = create_local_df(
        spark, enumerate(searches, 1), "search_no int, body string"
    )
    query_tokens_df = _tokenize_and_stem(
        queries_df, spark.read.parquet(files.join(index, "stop_words")), "search_no"
    )
    return retrieval.search_top_k(postings, query_tokens_df, k)


def related_terms(
    spark: SparkSession, counts: str, out: str, k: int = cooccurrence.RELATED_TERMS
) -> DataFrame:
    """Write each term's k most related terms, by document co-occurrence, to ``related``."""
    files.register_outputs(spark, [counts], [out])
    related_df = cooccurrence.related_terms(read_partial_counts(spark, counts), k)
    return save_table(related_df, files.join(out, "related"))


def corpus_phrases(
    spark: SparkSession,
    corpus: str,
    stop_words: str,
    out: str,
    min_count: int = MIN_COUNT,
    min_lift: float = cooccurrence.MIN_LIFT,
) -> DataFrame:
    """Clean the .txt files and find collocations: stem bigrams far more frequent than chance.

    Writes ``phrases``: the bigrams that occur at least ``min_count`` times and have a lift of at
    least ``min_lift``. A bigram may span removed stop words and line breaks.
    """
    files.register_outputs(spark, [corpus, stop_words], [out])
    texts_df = read_corpus(spark, corpus, only_txt=True)
    docs = _tokenize_and_stem(texts_df, read_stopwords(spark, stop_words), "file_path")
    return save_table(
        cooccurrence.phrases(docs, min_count, min_lift), files.join(out, "phrases")
    )


def _tokenize_and_stem(
    texts_df: DataFrame, stop_words: DataFrame, key_col: str
) -> DataFrame:
    cleaned_df = clean_corpus(texts_df, StopList(stop_words), key=key_col)
    return tokenize_whitespace(
        materialize(cleaned_df.selectExpr(key_col, "clean_text AS body"), "stems")
    )
