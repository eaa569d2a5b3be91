"""Write job results. Every writer overwrites its previous output, so reruns are idempotent."""

from collections.abc import Callable
from functools import partial
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.plans.concurrency import run_together
from termloom.sources import layouts
from termloom.sources.layouts import LineFormat
from termloom.sources.parsing import filter_valid_lines, malformed
from termloom.workspace import files
from termloom.workspace.scratch import materialize
from termloom.workspace.tables import build_overwrite_writer, save_table

Result = TypeVar("Result")

PLAIN_LINES_SETTING = "spark.termloom.plainLinesBytes"
_DEFAULT_PLAIN_LINES_BYTES = 16 * 2**20
# Gzip files are not splittable, so cap the number of records per file.
_GZIP = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 4_000_000,
}


def write_lines(
    rows: DataFrame,
    line_format: LineFormat,
    folder: str,
    divide_by: str | None = None,
    gzip: bool = False,
) -> None:
    """Write one line per row. The format's sort order, if any, holds across files in name order."""
    partition_columns = [divide_by] if divide_by else []
    if line_format.order:
        rows = rows.orderBy(*partition_columns, *line_format.order)
    lines = rows.select(line_format.line().alias("value"), *partition_columns)
    build_overwrite_writer(lines, folder).options(
        **(_GZIP if gzip else {})
    ).partitionBy(partition_columns).text(folder)


def write_validated_lines(
    rows: DataFrame, line_format: LineFormat, folder: str
) -> None:
    """Write rows that round-trip through the format to ``lines``, the rest to a ``rejects`` table."""
    _write_lines_and_rejects(
        _flag_writable_rows(rows, line_format), line_format, folder
    )


def write_term_table(
    rows: DataFrame, line_format: LineFormat, folder: str
) -> DataFrame:
    """Save all rows as ``table``, write their ``lines`` and ``rejects``, and return the table.

    The text output is several times larger than the table, so it is gzipped for large tables.
    """
    spark = rows.sparkSession
    table_path = files.join(folder, "table")
    table_df = save_table(_flag_writable_rows(rows, line_format), table_path)
    gzip_threshold = int(
        spark.conf.get(PLAIN_LINES_SETTING, str(_DEFAULT_PLAIN_LINES_BYTES))
    )
    _write_lines_and_rejects(
        table_df,
        line_format,
        folder,
        gzip=files.size(spark, table_path) > gzip_threshold,
    )
    return table_df.drop("has_line")


def write_report(rows: DataFrame, line_format: LineFormat, folder: str) -> DataFrame:
    """Save a ranking as both ``table`` and ``lines``, and return the table."""
    table_df = save_table(rows, files.join(folder, "table"))
    write_lines(table_df, line_format, files.join(folder, "lines"))
    return table_df


def save_tables(folder: str, **tables: DataFrame) -> DataFrame:
    """Save tables concurrently, each under its own name, and return the first saved table."""
    writes = [
        partial(save_table, df, files.join(folder, name)) for name, df in tables.items()
    ]
    return run_together(next(iter(tables.values())).sparkSession, *writes)[0]


def write_quarantine(parsed_df: DataFrame, folder: str) -> DataFrame:
    """Save malformed lines and their reject reasons to the ``quarantine`` table in ``folder``."""
    return save_table(malformed(parsed_df), files.join(folder, "quarantine"))


def run_with_quarantine(
    parsed_df: DataFrame, folder: str, process: Callable[[DataFrame], Result]
) -> Result:
    """Run ``process`` on the valid lines while a concurrent scan quarantines the malformed ones.

    For short lines that are read once, parsing twice is cheaper than materializing them.
    """
    result, _ = run_together(
        parsed_df.sparkSession,
        lambda: process(filter_valid_lines(parsed_df)),
        lambda: write_quarantine(parsed_df, folder),
    )
    return result


def materialize_valid_lines(parsed_df: DataFrame, folder: str | None) -> DataFrame:
    """Materialize parsed lines to a scratch table to avoid reparsing, and return the valid ones.

    If ``folder`` is given, malformed lines are written to its quarantine table.
    """
    raw_line_if_malformed = F.when(F.col("reason").isNotNull(), F.col("raw_line"))
    materialized_df = materialize(
        parsed_df.withColumn("raw_line", raw_line_if_malformed), "parsed"
    )
    if folder is not None:
        write_quarantine(materialized_df, folder)
    return filter_valid_lines(materialized_df)


def write_assignments(
    assignments_df: DataFrame, folder: str, bare: bool = False
) -> None:
    """Write each document's cluster assignment, skipping unassigned documents."""
    line_format = layouts.BARE_MEMBERSHIPS if bare else layouts.MEMBERSHIPS
    write_lines(assignments_df.filter("cluster_id IS NOT NULL"), line_format, folder)


def write_cluster_terms(history_df: DataFrame, folder: str, k: int) -> None:
    """Write each cluster's top ``k`` terms on one line, partitioned by iteration."""
    ranked_terms = F.sort_array(F.collect_list(F.struct("term_rank", "term")))
    lines = history_df.groupBy("iteration", "cluster_id").agg(
        ranked_terms["term"].alias("terms"), F.lit(k).alias("k")
    )
    write_lines(lines, layouts.CLUSTER_TERMS, folder, divide_by="iteration")


def format_labelled_cells(terms: Column | str, weights: Column | str) -> Column:
    """Zip terms and weights into a ``cells`` array of ``term:value`` strings."""
    cells = F.zip_with(
        terms, weights, lambda term, weight: F.concat_ws(":", term, weight)
    )
    return cells.alias("cells")


def _flag_writable_rows(rows: DataFrame, line_format: LineFormat) -> DataFrame:
    return rows.withColumn("has_line", F.expr(f"({line_format.fits}) IS TRUE"))


def _write_lines_and_rejects(
    rows: DataFrame, line_format: LineFormat, folder: str, gzip: bool = False
) -> None:
    rejects_df = rows.filter("NOT has_line").drop("has_line")
    run_together(
        rows.sparkSession,
        lambda: write_lines(
            rows.filter("has_line"), line_format, files.join(folder, "lines"), gzip=gzip
        ),
        lambda: save_table(rejects_df, files.join(folder, "rejects")),
    )
