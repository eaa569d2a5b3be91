"""Jobs that validate line-based files and load them into tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.operators.vectors import (
    label_dimensions,
    explode_labelled_vectors,
    vector_cells,
)
from termloom.sources import parsing
from termloom.sources.lines import read_lines, read_vocabulary, vocabulary_size
from termloom.sources.sinks import save_tables, materialize_valid_lines
from termloom.workspace import files
from termloom.workspace.tables import save_table


def validate_line_inputs(
    spark: SparkSession,
    out: str,
    triples: str | None = None,
    points: str | None = None,
    vectors: str | None = None,
    vocabulary: str | None = None,
    labelled: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate the format of count, point and vector files, and return the malformed lines.

    Valid lines go to one typed table per input under ``accepted``; malformed lines go unchanged to
    ``quarantine``. With ``strict``, a malformed line raises ``ValueError`` and nothing is written.
    """
    if not (triples or points or vectors or labelled):
        raise ValueError("there is no input to check")
    if vectors and not vocabulary:
        raise ValueError("dense vectors can only be checked against a vocabulary")
    input_paths = [
        path for path in (triples, points, vectors, vocabulary, labelled) if path
    ]
    files.validate_paths(spark, input_paths, [out])

    vocab_size = vocabulary_size(spark, vocabulary) if vectors else 0
    input_specs = [
        ("triple_lines", triples, parsing.parse_triples),
        ("point_lines", points, parsing.parse_points),
        (
            "vector_lines",
            vectors,
            partial(parsing.parse_dense_vectors, width=vocab_size),
        ),
        ("labelled_lines", labelled, parsing.parse_labelled_vectors),
    ]
    parsed_dfs = {
        name: parse(read_lines(spark, path))
        for name, path, parse in input_specs
        if path
    }
    malformed_df = reduce(
        DataFrame.union,
        (
            parsing.malformed(df).select(F.lit(name).alias("input_name"), "*")
            for name, df in parsed_dfs.items()
        ),
    )
    if strict and (bad_row := malformed_df.first()):
        raise ValueError(
            f"line {bad_row.line_id} of {bad_row.input_name} is malformed ({bad_row.reason})"
        )

    files.register_outputs(spark, input_paths, [out])
    valid_dfs = {
        f"accepted/{name}": parsing.filter_valid_lines(df)
        for name, df in parsed_dfs.items()
    }
    return save_tables(out, quarantine=malformed_df, **valid_dfs)


def load_dense_vectors(
    spark: SparkSession, vectors: str, vocabulary: str, out: str
) -> DataFrame:
    """Load ``doc v0 v1 ...`` lines into the ``weights`` table, one row per non-zero term weight."""
    files.register_outputs(spark, [vectors, vocabulary], [out])
    terms = read_vocabulary(spark, vocabulary)
    vectors_df = materialize_valid_lines(
        parsing.parse_dense_vectors(read_lines(spark, vectors), len(terms)), out
    )
    return _save_weights(
        label_dimensions(vector_cells(vectors_df, "line_id", "doc"), terms), out
    )


def load_labelled_vectors(spark: SparkSession, vectors: str, out: str) -> DataFrame:
    """Load ``doc term:v ...`` lines into the ``weights`` table, one row per non-zero term weight."""
    files.register_outputs(spark, [vectors], [out])
    vectors_df = materialize_valid_lines(
        parsing.parse_labelled_vectors(read_lines(spark, vectors)), out
    )
    return _save_weights(explode_labelled_vectors(vectors_df, "line_id", "doc"), out)


def _save_weights(df: DataFrame, out: str) -> DataFrame:
    weights_df = df.select("line_id", "doc", "idx", "term", "weight")
    return save_table(weights_df, files.join(out, "weights"))
