"""Jobs for ingesting and cleaning a corpus."""

from pyspark.sql import DataFrame, SparkSession

from termloom.functions.keys import TEXT_SUFFIX
from termloom.operators import cleaning, profiling
from termloom.operators.cleaning import StopList
from termloom.sources.corpus import (
    CLEANED_TABLE,
    INGESTED_TABLE,
    to_corpus,
    read_class_folders,
    read_corpus,
    write_corpus,
)
from termloom.sources.lines import read_stopwords
from termloom.sources.listing import list_tree
from termloom.sources.tree import read_tree
from termloom.workspace import files
from termloom.workspace.progress import StageCheckpoint
from termloom.workspace.tables import save_table


def ingest_corpus(
    spark: SparkSession, root: str, out: str, flat: bool = False, only_txt: bool = False
) -> DataFrame:
    """Ingest a directory tree of text files into a single table without dropping any file.

    Writes ``corpus.parquet``, partitioned by label, which every job accepts in place of a folder of
    text files. With ``flat``, subfolders are skipped.
    """
    files.register_outputs(spark, [root], [out])
    files_df = read_tree(spark, [root], not flat, TEXT_SUFFIX if only_txt else "")
    corpus_df = to_corpus(files_df.withColumnRenamed("path", "file_path"), "n_bytes")
    return write_corpus(corpus_df, files.join(out, INGESTED_TABLE))


def inventory_corpus(
    spark: SparkSession, root: str, out: str, flat: bool = False
) -> DataFrame:
    """Profile a directory tree of text files from its listing, without opening any file.

    Writes ``listing``, with one row per file, and ``folders``, with the file count and total bytes
    per folder. With ``flat``, subfolders are skipped.
    """
    files.register_outputs(spark, [root], [out])
    files_df = list_tree(spark, [root], not flat).selectExpr(
        "path AS file_path",
        "size AS n_bytes",
        "timestamp_micros(modified DIV 1000) AS modified_at",
    )
    listing_df = save_table(files_df, files.join(out, "listing"))
    return save_table(profiling.folder_sizes(listing_df), files.join(out, "folders"))


def audit_corpus(spark: SparkSession, corpus: str, out: str) -> DataFrame:
    """List files whose paths would cause key collisions, break a layout or be skipped by cleaning.

    Writes the ``problems`` table.
    """
    files.register_outputs(spark, [corpus], [out])
    problems_df = profiling.audit_document_keys(read_corpus(spark, corpus))
    return save_table(problems_df, files.join(out, "problems"))


def clean_corpus(
    spark: SparkSession,
    folders: list[str],
    stop_words: str,
    out: str,
    stem: bool = True,
) -> DataFrame:
    """Clean the .txt files in class folders: lower-case, drop punctuation and stop words, stem.

    Writes ``cleaned.parquet``, partitioned by label. The cleaned text is stored as ``body``, so
    every job accepts the table in place of a folder of text files.
    """
    files.register_outputs(spark, [*folders, stop_words], [out])
    stop_list = StopList(read_stopwords(spark, stop_words))
    cleaned_df = cleaning.clean_corpus(
        read_class_folders(spark, folders), stop_list, stem
    )
    table_path = files.join(out, CLEANED_TABLE)
    saved_df = write_corpus(
        cleaned_df.withColumnRenamed("clean_text", "body"), table_path
    )
    return saved_df.selectExpr("file_path", "label", "body AS clean_text")


def run_cleaning_stage(
    checkpoint: StageCheckpoint, corpus: str, stop_words: str
) -> DataFrame:
    """Run the first pipeline stage: clean the .txt files and checkpoint them as a corpus."""

    def clean() -> DataFrame:
        corpus_df = read_corpus(checkpoint.spark, corpus, only_txt=True)
        stop_list = StopList(read_stopwords(checkpoint.spark, stop_words))
        return cleaning.clean_corpus(corpus_df, stop_list).withColumnRenamed(
            "clean_text", "body"
        )

    return checkpoint.table(CLEANED_TABLE, clean)
