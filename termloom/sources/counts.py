"""Read term counts from text files or tables."""

from pyspark.sql import DataFrame, SparkSession

from termloom.operators.counting import filter_valid_counts
from termloom.sources.lines import read_lines
from termloom.sources.parsing import parse_totals, parse_triples
from termloom.workspace.tables import read_table


def read_triples(spark: SparkSession, source: str) -> DataFrame:
    """The parsed ``term doc value`` lines of count or weight files."""
    return parse_triples(read_lines(spark, source, numbered=False))


def read_totals(spark: SparkSession, source: str) -> DataFrame:
    """Read and parse ``term total`` lines from a totals file."""
    return parse_totals(read_lines(spark, source, numbered=False))


def read_partial_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the valid rows of a ``(term, doc, n)`` table. A ``(term, doc)`` pair may repeat."""
    return filter_valid_counts(
        read_table(spark, table_path, "term string, doc string, n bigint")
    )
