"""Read line-based input as ``(line_id, raw_line)``.

A source is a text file, a directory tree of text files or, if its path ends in ``.parquet``, a
table that already has those two columns. A job's output folder resolves to its ``lines`` subfolder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions.text import words
from termloom.plans.lookup import Lookup
from termloom.plans.ordering import with_running_totals
from termloom.workspace import files
from termloom.workspace.scratch import materialize
from termloom.workspace.tables import is_table, read_table, spread

LINES_SCHEMA = "line_id bigint, raw_line string"
# A single file up to this size is read as one record, so numbering its lines needs no extra pass.
SMALL_FILE_BYTES = 2**20


def read_lines(spark: SparkSession, source: str, numbered: bool = True) -> DataFrame:
    """Read the lines of a source. Text lines are numbered from 1 across files in name order.

    Numbering text files takes an extra pass. Jobs that don't use ``line_id`` can skip it with
    ``numbered=False``, which leaves that column null and adds a ``source_file`` column.
    """
    if is_table(source):
        return spread(read_table(spark, source, LINES_SCHEMA), source, "line_id")
    source = files.resolve_job_output(spark, source, "lines")
    text_df = spark.read.text(source, recursiveFileLookup=True)
    if not numbered:
        return to_unnumbered_lines(text_df)
    if files.size(spark, source) <= SMALL_FILE_BYTES and len(text_df.inputFiles()) == 1:
        return _split_into_lines(
            spark.read.text(source, wholetext=True, recursiveFileLookup=True)
        )
    return _number_lines(text_df)


def to_unnumbered_lines(text_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's text source to lines with ``source_file`` and null ``line_id``."""
    return text_df.selectExpr(
        "CAST(NULL AS bigint) AS line_id",
        "value AS raw_line",
        "_metadata.file_path AS source_file",
    )


def read_stopwords(spark: SparkSession, source: str) -> DataFrame:
    """Read stop words into a ``term`` column, without normalizing or deduplicating them.

    The source is a text file with one entry per line, or a table with a ``word`` column.
    """
    if is_table(source):
        return read_table(spark, source, "word string").toDF("term").dropna()
    return spark.read.text(source).toDF("term")


def read_vocabulary(spark: SparkSession, source: str) -> list[str]:
    """Return the terms on the first line of a source. A term's position is its vector index."""
    first_row = (
        read_lines(spark, source).orderBy("line_id").select(words("raw_line")).first()
    )
    return first_row[0] if first_row else []


def vocabulary_size(spark: SparkSession, source: str) -> int:
    """Count the terms on the first line of a source without collecting them to the driver."""
    term_count = F.min_by(F.size(words("raw_line")), "line_id")
    return read_lines(spark, source).agg(term_count).first()[0] or 0


def _split_into_lines(whole_text_df: DataFrame) -> DataFrame:
    """Split a file into lines like Spark's text source, dropping any BOM and trailing newline."""
    trimmed = F.regexp_replace("value", r"\A\uFEFF|(?:\r\n|\r|\n)\z", "")
    lines = whole_text_df.select(F.posexplode(F.split(trimmed, r"\r\n|\r|\n")))
    return lines.selectExpr("pos + 1L AS line_id", "col AS raw_line")


def _number_lines(text_df: DataFrame) -> DataFrame:
    """Number the lines within each file split, then offset by the line count of earlier splits."""
    split_key = F.struct("_metadata.file_path", "_metadata.file_block_start").alias(
        "split"
    )
    row_id = F.monotonically_increasing_id().alias("place")
    lines = materialize(text_df.select("value", split_key, row_id), "lines")

    splits_df = lines.groupBy("split").agg(
        F.count("*").alias("lines"), F.max("place").alias("last")
    )
    splits_df = with_running_totals(splits_df, ["split"], through=F.col("lines"))
    offsets_df = splits_df.selectExpr("split", "lines", "through - last AS shift")
    joined_df = Lookup.save(offsets_df, "split", "lines").attach(
        lines, "shift", spread_by=["place"]
    )
    return joined_df.selectExpr("place + shift AS line_id", "value AS raw_line")
