"""Parse text lines into typed rows.

Every ``parse_`` function keeps the raw line and its source columns, adds the typed columns, and
sets ``reason`` on a malformed line to the first of these that applies:

* ``blank``: the line is null or contains only whitespace;
* ``shape``: the line has missing, extra or duplicate fields or cells;
* ``number``: a value is not numeric.

The parsers support both batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions.expressions import with_pushdown_barrier
from termloom.functions.numbers import all_numeric, parse_number
from termloom.functions.text import words

# Separates the term from the file name in log-scaled TF-IDF lines.
TERM_FILE_SEPARATOR = "#####"


def filter_valid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the valid lines, keeping ``line_id`` and the typed columns."""
    return parsed_df.filter("reason IS NULL").drop("raw_line", "source_file", "reason")


def malformed(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed raw lines with their reject reason."""
    return parsed_df.filter("reason IS NOT NULL").select(
        *_line_columns(parsed_df), "reason"
    )


def parse_triples(lines: DataFrame) -> DataFrame:
    """``term doc value`` lines. Further fields are ignored."""
    fields_df = _with_fields(lines).withColumn(
        "value", with_pushdown_barrier(_parse_number_at(2))
    )
    return _with_reject_reason(
        fields_df,
        shape="size(fields) < 3",
        number="value IS NULL",
        typed=["get(fields, 0) AS term", "get(fields, 1) AS doc", "value"],
    )


def parse_file_triples(lines: DataFrame) -> DataFrame:
    """Parse ``term#####file<TAB>value`` lines. Terms and file names may contain spaces."""
    pattern = rf"(?s)\A([^\t]+?){TERM_FILE_SEPARATOR}([^\t]*+)\t([^\t]*+)\z"
    fields = F.array(
        *(F.regexp_extract("raw_line", pattern, group) for group in (1, 2, 3))
    )
    fields_df = _with_fields(lines, fields).withColumn(
        "value", with_pushdown_barrier(_parse_number_at(2))
    )
    return _with_reject_reason(
        fields_df,
        shape="fields[0] = ''",
        number="value IS NULL",
        typed=["fields[0] AS term", "fields[1] AS file_path", "value"],
    )


def parse_totals(lines: DataFrame) -> DataFrame:
    """Parse ``term total`` lines. A total is a 64-bit integer with an optional ``.0`` suffix."""
    digits = F.regexp_extract(F.get("fields", 1), r"\A([+-]?[0-9]++)(?:\.0*+)?\z", 1)
    fields_df = _with_fields(lines).withColumn(
        "total", with_pushdown_barrier(digits.try_cast("bigint"))
    )
    return _with_reject_reason(
        fields_df,
        shape="size(fields) < 2",
        number="total IS NULL",
        typed=["get(fields, 0) AS term", "total"],
    )


def parse_points(lines: DataFrame) -> DataFrame:
    """Parse headerless, unquoted ``id,x,y`` lines, ignoring the id and any extra fields."""
    return _parse_coordinates(_with_fields(lines, F.split("raw_line", ",", 4)))


def parse_centres(lines: DataFrame) -> DataFrame:
    """Parse ``id x y`` lines. The id is ignored because centres are identified by line order."""
    return _parse_coordinates(_with_fields(lines))


def parse_dense_vectors(lines: DataFrame, width: int) -> DataFrame:
    """Parse ``doc v0 v1 ...`` lines with exactly ``width`` values into ``doc`` and ``weights``."""
    fields_df = _with_fields(lines).withColumn("values", _fields_after_first())
    return _parse_weights(fields_df, shape=f"size(fields) != {width + 1}", typed=[])


def parse_labelled_vectors(lines: DataFrame) -> DataFrame:
    """Parse ``doc term:v ...`` lines into ``doc`` and parallel ``terms`` and ``weights`` arrays.

    Each cell is split on its last colon. Terms must be non-empty and unique within a line.
    """
    cells = _fields_after_first()
    values = F.transform(cells, lambda cell: F.substring_index(cell, ":", -1))
    terms = F.zip_with(
        cells,
        "values",
        lambda cell, value: F.left(cell, F.length(cell) - F.length(value) - 1),
    )
    fields_df = (
        _with_fields(lines)
        .withColumn("values", with_pushdown_barrier(values))
        .withColumn("terms", with_pushdown_barrier(terms))
    )
    return _parse_weights(
        fields_df,
        shape="array_contains(terms, '') OR size(array_distinct(terms)) < size(terms)",
        typed=["terms"],
    )


def reject_zero_vectors(parsed_df: DataFrame) -> DataFrame:
    """Set the reject reason to ``zero`` for otherwise valid vectors that are empty or all zeros."""
    is_zero = "size(weights) = 0 OR (array_min(weights) = 0 AND array_max(weights) = 0)"
    return parsed_df.withColumn(
        "reason", F.coalesce("reason", F.when(F.expr(is_zero), "zero"))
    )


def _parse_coordinates(fields_df: DataFrame) -> DataFrame:
    fields_df = fields_df.withColumn(
        "position",
        with_pushdown_barrier(F.array(_parse_number_at(1), _parse_number_at(2))),
    )
    return _with_reject_reason(
        fields_df,
        shape="fields IS NULL OR size(fields) < 3",
        number="position[0] IS NULL OR position[1] IS NULL",
        typed=["position[0] AS x", "position[1] AS y"],
    )


def _parse_weights(fields_df: DataFrame, shape: str, typed: list[str]) -> DataFrame:
    fields_df = fields_df.withColumn(
        "weights", with_pushdown_barrier(F.col("values").try_cast("array<double>"))
    )
    fields_df = fields_df.withColumn(
        "numeric", with_pushdown_barrier(all_numeric("values", "weights"))
    )
    return _with_reject_reason(
        fields_df,
        shape=f"size(fields) = 0 OR {shape}",
        number="numeric IS NOT TRUE",
        typed=["get(fields, 0) AS doc", *typed, "weights"],
    )


def _with_reject_reason(
    fields_df: DataFrame, shape: str, number: str, typed: list[str]
) -> DataFrame:
    """Add ``reason``. Only shape failures are tested for ``blank``, as blank lines always fail."""
    shape_or_blank = F.when(F.col("raw_line").rlike(r"\S"), "shape").otherwise("blank")
    reason = F.when(F.expr(shape), shape_or_blank).when(F.expr(number), "number")
    return fields_df.withColumn("reason", reason).selectExpr(
        *_line_columns(fields_df), "reason", *typed
    )


def _line_columns(lines: DataFrame) -> list[str]:
    return [
        name for name in ("line_id", "raw_line", "source_file") if name in lines.columns
    ]


def _with_fields(lines: DataFrame, fields: Column | None = None) -> DataFrame:
    fields_col = words("raw_line") if fields is None else fields
    return lines.withColumn("fields", with_pushdown_barrier(fields_col))


def _fields_after_first() -> Column:
    return F.slice("fields", 2, F.size("fields"))


def _parse_number_at(index: int) -> Column:
    return parse_number(F.get("fields", index))
