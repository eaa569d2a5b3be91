"""Read and write a corpus, and read its change feed.

A corpus has one row per file: ``file_path`` (unique), ``doc``, ``label`` and ``body``. It is read
from a folder of text files or, if the path ends in ``.parquet``, from a table with the columns
``file_path`` and ``body``. Large collections are best ingested into such a table once. The
output folder of an ingest or cleaning job resolves to the table it contains.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions.keys import (
    TEXT_SUFFIX,
    to_folder_name,
    doc_key,
    folder_label,
    is_text_file,
)
from termloom.sources.tree import read_tree
from termloom.workspace import files
from termloom.workspace.scratch import materialize
from termloom.workspace.tables import is_table, read_table, save_table, spread

INGESTED_TABLE = "corpus.parquet"
CLEANED_TABLE = "cleaned.parquet"

FILES_SCHEMA = "file_path string, body string, modified_at timestamp"
CHANGES_SCHEMA = (
    "change_id bigint, file_path string, change_kind string, body string, "
    "changed_at timestamp, logged_at timestamp"
)


def read_corpus(
    spark: SparkSession, source: str, only_txt: bool = False, recursive: bool = True
) -> DataFrame:
    """Read a corpus from a table or directory tree. File paths are relative to the root.

    Small files are slow to open, so a tree is read once and materialized to a scratch table.
    """
    if table_path := _resolve_table_path(spark, source):
        corpus = to_corpus(read_stored_files(spark, table_path))
        return corpus.filter(is_text_file("file_path")) if only_txt else corpus
    files_df = read_tree(spark, [source], recursive, TEXT_SUFFIX if only_txt else "")
    return to_corpus(
        materialize(files_df.selectExpr("path AS file_path", "body"), "corpus")
    )


def read_flat_corpus(
    spark: SparkSession, source: str, only_txt: bool = False
) -> DataFrame:
    """Read a folder non-recursively, using each file's name as its ``file_path``."""
    return read_corpus(spark, source, only_txt, recursive=False)


def read_class_folders(spark: SparkSession, sources: Sequence[str]) -> DataFrame:
    """Recursively read the ``.txt`` files in several folders, using full paths as ``file_path``."""
    folders = [source for source in sources if not _resolve_table_path(spark, source)]
    corpus_dfs = [
        read_corpus(spark, source) for source in sources if source not in folders
    ]
    if folders:
        files_df = read_tree(spark, folders, suffix=TEXT_SUFFIX)
        corpus_dfs.append(
            to_corpus(
                files_df.withColumn("file_path", F.concat_ws("/", "root", "path"))
            )
        )
    return reduce(DataFrame.unionByName, corpus_dfs).filter(is_text_file("file_path"))


def to_corpus(files_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add the document key and class label to rows of ``file_path`` and ``body``."""
    return files_df.select(
        "file_path",
        doc_key("file_path").alias("doc"),
        folder_label("file_path").alias("label"),
        "body",
        *extra_columns,
    )


def read_stored_files(spark: SparkSession, table_path: str) -> DataFrame:
    """Read a table of files with their modification timestamps."""
    return spread(read_table(spark, table_path, FILES_SCHEMA), table_path, "file_path")


def read_changes(
    spark: SparkSession,
    table_path: str,
    since: str | None = None,
    before: str | None = None,
) -> DataFrame:
    """Read the feed of file inserts, updates and deletes, optionally filtered by ``logged_at``."""
    changes_df = read_table(spark, table_path, CHANGES_SCHEMA)
    if since:
        changes_df = changes_df.filter(
            F.col("logged_at") >= F.to_timestamp(F.lit(since))
        )
    if before:
        changes_df = changes_df.filter(
            F.col("logged_at") < F.to_timestamp(F.lit(before))
        )
    return changes_df


def write_corpus(corpus: DataFrame, folder: str) -> DataFrame:
    """Save a corpus as a table partitioned by class, and return the saved table."""
    with_class_df = corpus.withColumn("class", to_folder_name(F.col("label")))
    return save_table(with_class_df, folder, divide_by="class").drop("class")


def _resolve_table_path(spark: SparkSession, source: str) -> str | None:
    if not is_table(source):
        source = files.resolve_job_output(spark, source, INGESTED_TABLE, CLEANED_TABLE)
    return source if is_table(source) else None
