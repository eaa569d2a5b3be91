"""Jobs that compute TF-IDF weights, vocabularies and document-term matrices."""

from pyspark.sql import DataFrame, SparkSession

from termloom.functions.expressions import typed_literal
from termloom.jobs.corpus import run_cleaning_stage
from termloom.operators import ranking, vectors
from termloom.operators.cleaning import (
    StopList,
    Tokenizer,
    remove_stopwords,
    tokenize_boundaries,
    tokenize_normalized,
    tokenize_whitespace,
)
from termloom.operators.counting import corpus_size, count_terms_per_row, term_counts
from termloom.operators.weighting import (
    explode_distinct_terms,
    idf,
    save_idf,
    tf_log,
    tf_relative,
    tfidf,
)
from termloom.plans.caching import cached
from termloom.plans.concurrency import run_together
from termloom.plans.lookup import Lookup
from termloom.sources import layouts
from termloom.sources.corpus import read_corpus, read_flat_corpus
from termloom.sources.lines import read_lines, read_stopwords
from termloom.sources.parsing import parse_file_triples
from termloom.sources.sinks import (
    format_labelled_cells,
    run_with_quarantine,
    write_validated_lines,
    write_report,
    write_term_table,
)
from termloom.workspace import files
from termloom.workspace.progress import StageCheckpoint
from termloom.workspace.scratch import materialize
from termloom.workspace.tables import read_table, save_table

_CORPUS_SIZE_FILE = "n_docs.json"


def tfidf_relative(
    spark: SparkSession,
    corpus: str,
    tf_out: str,
    weights_out: str,
    n_docs: int | None = None,
) -> DataFrame:
    """Compute TF-IDF for each term and document, with TF normalized by document length.

    Writes ``term doc<TAB>tf`` lines and, only once those are complete, ``term doc<TAB>weight``
    lines. ``n_docs`` overrides the N in IDF, which defaults to the corpus's document count.
    """
    files.validate_paths(spark, [corpus], [tf_out, weights_out])
    if n_docs is not None and n_docs < 1:
        raise ValueError(f"the number of documents must be at least 1, not {n_docs}")

    files.register_outputs(spark, [corpus], [tf_out])
    docs = read_corpus(spark, corpus)
    relative_tf = _relative_term_frequencies(docs)
    frequencies, doc_count = run_together(
        spark,
        lambda: write_term_table(relative_tf, layouts.FREQUENCIES, tf_out),
        lambda: n_docs or corpus_size(docs),
    )

    files.register_outputs(spark, [tf_out], [weights_out])
    weights = tfidf(frequencies, save_idf(frequencies, doc_count))
    return write_term_table(weights, layouts.WEIGHTS, weights_out)


def tfidf_log(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Compute (1 + log10 n) * IDF for each file in a folder, tokenizing on word boundaries.

    Writes ``term#####file<TAB>value`` lines under ``tf`` and then under ``weights``. Output for a
    large corpus is gzipped, and the second stage accepts both plain and gzipped input.
    """
    files.register_outputs(spark, [folder], [out])
    docs = tokenize_boundaries(read_flat_corpus(spark, folder))
    log_tf = tf_log(count_terms_per_row(docs, "file_path")).select(
        "term", "file_path", "tf"
    )
    tf_folder = files.join(out, "tf")
    frequencies, n_docs = run_together(
        spark,
        lambda: write_term_table(log_tf, layouts.LOG_FREQUENCIES, tf_folder),
        docs.count,
    )
    files.write_json(spark, files.join(tf_folder, _CORPUS_SIZE_FILE), n_docs)
    return _write_log_weights(frequencies, n_docs, files.join(out, "weights"))


def weigh_log_frequencies(
    spark: SparkSession, tf_folder: str, out: str, n_docs: int | None = None
) -> DataFrame:
    """Run only the second stage of log-scaled TF-IDF, using the first stage's output.

    Also reads the first stage's ``rejects``, if present, and its saved document count, unless
    ``n_docs`` is given. With ``n_docs``, the input can be any folder of lines in the same format.
    """
    files.register_outputs(spark, [tf_folder], [out])
    if n_docs is None:
        n_docs = files.read_json(spark, files.join(tf_folder, _CORPUS_SIZE_FILE))

    def write_weights(triples: DataFrame) -> DataFrame:
        frequencies = triples.selectExpr("term", "file_path", "value AS tf")
        if files.exists(spark, rejects_path := files.join(tf_folder, "rejects")):
            frequencies = frequencies.union(
                read_table(spark, rejects_path, frequencies.schema.toDDL())
            )
        return _write_log_weights(frequencies, n_docs, out)

    lines_path = files.join(tf_folder, "lines")
    lines = read_lines(
        spark,
        lines_path if files.exists(spark, lines_path) else tf_folder,
        numbered=False,
    )
    return run_with_quarantine(parse_file_triples(lines), out, write_weights)


def corpus_class_keywords(
    spark: SparkSession,
    corpus: str,
    stop_words: str,
    work: str,
    k: int = ranking.TOP_CLASS_TERMS,
) -> DataFrame:
    """Clean the raw files and return the top k stems per class, ranked by mean TF-IDF.

    Each stage is checkpointed in the work folder, and a restart resumes after the last completed
    stage.
    """
    files.register_outputs(spark, [corpus, stop_words], [work])
    checkpoint = StageCheckpoint(
        spark, work, [corpus, stop_words], job="class_keywords"
    )
    cleaned = run_cleaning_stage(checkpoint, corpus, stop_words)

    with cached(_relative_term_frequencies(cleaned)) as frequencies:

        def compute_weights() -> DataFrame:
            return tfidf(frequencies, save_idf(frequencies, corpus_size(cleaned))).drop(
                "tf"
            )

        weights = checkpoint.table("weights", compute_weights)
    class_means = checkpoint.table(
        "class_means", lambda: ranking.class_term_average(weights, "weight")
    )
    top_terms = ranking.top_class_terms(class_means, k)
    report = write_report(top_terms, layouts.CLASS_TOP_TERMS, files.join(work, "top"))
    checkpoint.close()
    return report


def build_vocabulary(spark: SparkSession, corpus: str, out: str) -> DataFrame:
    """Assign a zero-based index to each distinct term and write the ``vocabulary`` table."""
    files.register_outputs(spark, [corpus], [out])
    terms = explode_distinct_terms(
        tokenize_whitespace(read_corpus(spark, corpus))
    ).distinct()
    return save_table(vectors.build_vocabulary(terms), files.join(out, "vocabulary"))


def doc_term_matrix(spark: SparkSession, corpus: str, out: str) -> DataFrame:
    """Build a sparse TF-IDF vector per document; write ``vectors`` with their ``vocabulary``."""
    files.register_outputs(spark, [corpus], [out])
    docs = read_corpus(spark, corpus)
    counts, n_docs = _count_terms_and_documents(docs, tokenize_whitespace)
    terms = vectors.build_vocabulary(idf(counts, n_docs))
    vocabulary = Lookup.save(terms, "term", "df", files.join(out, "vocabulary"))
    return save_table(
        vectors.doc_term_matrix(docs, counts, vocabulary), files.join(out, "vectors")
    )


def export_dense_matrix(
    spark: SparkSession,
    corpus: str,
    stop_words: str,
    out: str,
    width: int = vectors.DENSE_WIDTH,
) -> DataFrame:
    """Export the document clustering inputs, using the terms with the highest document frequency.

    Writes ``vocabulary.txt``, ``dense/lines`` and ``labelled/lines``. Documents whose key is not
    valid in the line format go to the sibling ``rejects``. The ``matrix`` table has all documents.
    """
    files.register_outputs(spark, [corpus, stop_words], [out])
    stop_list = StopList(read_stopwords(spark, stop_words))
    docs = read_corpus(spark, corpus)
    counts, n_docs = _count_terms_and_documents(
        docs, lambda df: remove_stopwords(tokenize_normalized(df), stop_list)
    )
    terms, matrix = vectors.dense_doc_term_matrix(docs, counts, n_docs, width)
    matrix = save_table(matrix, files.join(out, "matrix"))
    labelled_vectors = matrix.select(
        "doc", format_labelled_cells(typed_literal(terms, "array<string>"), "weights")
    )
    run_together(
        spark,
        lambda: files.write_text(
            spark, files.join(out, "vocabulary.txt"), " ".join(terms) + "\n"
        ),
        lambda: write_validated_lines(
            matrix, layouts.DENSE_VECTORS, files.join(out, "dense")
        ),
        lambda: write_validated_lines(
            labelled_vectors, layouts.LABELLED_VECTORS, files.join(out, "labelled")
        ),
    )
    return matrix


def _relative_term_frequencies(corpus: DataFrame) -> DataFrame:
    return tf_relative(term_counts(corpus)).select("term", "doc", "tf")


def _count_terms_and_documents(corpus: DataFrame, tokenize: Tokenizer) -> list:
    """Return the term counts per ``doc``, materialized to scratch, and the document count."""
    return run_together(
        corpus.sparkSession,
        lambda: materialize(term_counts(corpus, tokenize), "counts"),
        lambda: corpus_size(corpus),
    )


def _write_log_weights(frequencies: DataFrame, n_docs: int, folder: str) -> DataFrame:
    weights = tfidf(frequencies, save_idf(frequencies, n_docs), "file_path")
    return write_term_table(weights, layouts.LOG_WEIGHTS, folder)
